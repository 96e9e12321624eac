"""Near-duplicate detection using SimHash with pigeonhole blocking.

Fingerprints that differ in at most ``d`` bits differ in at most ``d`` blocks. Each combination of
all but ``d`` blocks is therefore used as a join key, and candidate pairs are filtered by Hamming
distance (Manku et al., "Detecting Near-Duplicates for Web Crawling", 2007). Fingerprints are
deduplicated first, so searching a million copies costs the same as searching one document.
"""

from dataclasses import dataclass
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_count,
    coalesce,
    col,
    count,
    explode,
    lit,
    posexplode,
    when,
)

from kerbstone.llm.frames import (
    document_key,
    keep_canonical_documents,
    stored,
    text_bytes,
)
from kerbstone.operators.graphs import connected_components
from kerbstone.operators.joins import join_skewed_groups

FINGERPRINT_BITS = 64
HASH_SEED = 42
SHINGLE_BATCH_SIZE = 1 << 16


@dataclass(frozen=True)
class SimHash:
    """Finds near-duplicate documents by the Hamming distance between their fingerprints.

    Text is split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than
    ``shingle_words`` words is one shingle. Null or blank text has fingerprint 0, which is matched
    like any other.

    The last two settings only affect performance. More ``blocks`` give more and longer join keys:
    5 give ten 38-bit keys, enough for about 10**11 documents. Buckets with more than
    ``pairwise_limit`` fingerprints use another exact search that avoids pairwise comparison.
    """

    shingle_words: int = 3
    max_distance: int = 2
    blocks: int = 5
    pairwise_limit: int = 64

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0 <= self.max_distance < self.blocks <= FINGERPRINT_BITS
        ):
            raise ValueError(
                "Shingles need a word, and blocks must outnumber the differing bits"
            )

    def fingerprint(self, text: Column) -> Column:
        """Return a ``bigint`` of the bits set in more than half of the shingles' XXH64 hashes."""

        @arrow_udf("bigint")
        def simhash(texts: pa.Array) -> pa.Array:
            fingerprints = (
                _compute_fingerprint(text.as_py(), self.shingle_words) for text in texts
            )
            return pa.array(fingerprints, pa.int64())

        return simhash(text_bytes(text))

    def groups(self, documents: DataFrame) -> DataFrame:
        """Return each row's ``document`` key, ``fingerprint`` and group ``leader``.

        A group is a connected component of near-duplicates. Its leader, or canonical document, is
        the key with the smallest id, with null ids last. Duplicate rows get the same result. Empty
        input returns no rows, and extra columns are ignored.
        """
        fingerprint = self.fingerprint(documents["text"]).alias("fingerprint")
        fingerprints = stored(
            documents.select(document_key(documents), fingerprint), "fingerprints"
        )
        fingerprint_counts = fingerprints.groupBy("fingerprint").agg(
            F.min("document").alias("leader"), count("*").alias("rows")
        )
        distinct_fingerprints = stored(fingerprint_counts, "distinct_fingerprints")
        components = connected_components(
            self.links(distinct_fingerprints.select("fingerprint"))
        )
        canonical_docs = _select_canonical_documents(distinct_fingerprints, components)
        return join_skewed_groups(
            fingerprints, canonical_docs, ["fingerprint"], "rows", "left"
        ).select(
            "document", "fingerprint", coalesce("leader", "document").alias("leader")
        )

    def drop_near_copies(self, documents: DataFrame) -> DataFrame:
        """Keep one unchanged row for the canonical document of each group in :meth:`groups`."""
        return keep_canonical_documents(documents, self.groups(documents))

    def links(self, fingerprints: DataFrame) -> DataFrame:
        """Return enough edges (``source``, ``target``) to connect all near-duplicates."""
        keys = array(
            *(col("fingerprint").bitwiseAND(mask) for mask in self._key_masks())
        )
        entries = fingerprints.select(
            "fingerprint", posexplode(keys).alias("choice", "key")
        )
        join_keys = ["choice", "key"]
        buckets = stored(
            entries.groupBy(join_keys).count().filter(col("count") > 1), "buckets"
        )
        members = stored(
            join_skewed_groups(entries, buckets, join_keys, "count"), "bucket_members"
        )
        is_skewed = col("count") > self.pairwise_limit

        small_buckets = members.filter(~is_skewed)
        sources = small_buckets.select(*join_keys, col("fingerprint").alias("source"))
        targets = small_buckets.select(*join_keys, col("fingerprint").alias("target"))
        distance = bit_count(col("source").bitwiseXOR(col("target")))
        is_match = (col("source") < col("target")) & (distance <= self.max_distance)
        pairs = (
            sources.join(targets, join_keys).filter(is_match).select("source", "target")
        )

        skewed = members.filter(is_skewed).select("fingerprint").distinct()
        return stored(pairs.union(self._links_by_midpoints(skewed)).distinct(), "links")

    def _key_masks(self) -> list[Column]:
        blocks = [
            range(start, FINGERPRINT_BITS, self.blocks) for start in range(self.blocks)
        ]
        subsets = combinations(blocks, self.blocks - self.max_distance)
        return [
            lit(_build_bitmask(bit for block in subset for bit in block))
            for subset in subsets
        ]

    def _links_by_midpoints(self, fingerprints: DataFrame) -> DataFrame:
        """Connect near-duplicate fingerprints with one star graph per Hamming midpoint.

        A fingerprint within ``floor(max_distance / 2)`` of a midpoint matches every fingerprint
        within ``ceil(max_distance / 2)`` of it. The number of fingerprints per midpoint is bounded:
        at most 65 for a distance of 2.
        """
        hub_radius = self.max_distance // 2
        radius = (self.max_distance + 1) // 2
        masks = [
            _build_bitmask(bits)
            for n in range(radius + 1)
            for bits in combinations(range(FINGERPRINT_BITS), n)
        ]
        probes = fingerprints.select(
            "*", explode(lit(np.array(masks, np.int64))).alias("flip")
        )
        window = Window.partitionBy(col("fingerprint").bitwiseXOR(col("flip")))
        hub = F.min(when(bit_count("flip") <= hub_radius, col("fingerprint"))).over(
            window
        )
        edges = probes.select(hub.alias("source"), col("fingerprint").alias("target"))
        return edges.filter(col("source") != col("target"))


def _select_canonical_documents(
    fingerprints: DataFrame, components: DataFrame
) -> DataFrame:
    """Return the ``leader`` of each distinct ``fingerprint`` with an edge or multiple rows."""
    nodes = components.withColumnRenamed("node", "fingerprint")
    joined = fingerprints.join(nodes, "fingerprint", "left")
    duplicates = joined.filter(col("component").isNotNull() | (col("rows") > 1))
    members = duplicates.withColumn("component", coalesce("component", "fingerprint"))
    members = stored(members, "grouped_fingerprints")
    canonical_docs = members.groupBy("component").agg(
        F.min("leader").alias("leader"), count("*").alias("members")
    )
    mapping = join_skewed_groups(
        members.drop("leader"),
        stored(canonical_docs, "firsts"),
        ["component"],
        "members",
    )
    return stored(mapping.select("fingerprint", "leader", "rows"), "leaders")


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = map(
        xxhash.xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(HASH_SEED)
    )
    votes = np.zeros(FINGERPRINT_BITS, np.int64)
    while len(batch := np.fromiter(islice(hashes, SHINGLE_BATCH_SIZE), "<u8")):
        bit_counts = (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, FINGERPRINT_BITS)
            .sum(axis=0, dtype=np.int32)
        )
        votes += 2 * bit_counts - len(batch)
    return int.from_bytes(np.packbits(votes > 0).tobytes(), "little", signed=True)


def _build_bitmask(bits) -> int:
    """Return a signed 64-bit integer with the given bits set."""
    return sum(-(1 << bit) if bit == FINGERPRINT_BITS - 1 else 1 << bit for bit in bits)
