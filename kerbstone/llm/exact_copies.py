"""Exact deduplication using content-defined chunking.

Each text is split at content-defined boundaries and represented by its *recipe*, the list of its
chunk digests, at about 1% of its size. Texts with different digest lists cannot be duplicates.
Chunks are shuffled only when the lists match, to check byte for byte for hash collisions.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from hashlib import sha256
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count,
    get,
    lit,
    posexplode_outer,
    size,
    sort_array,
    struct,
    xxhash64,
)

from kerbstone.llm.frames import (
    document_key,
    keep_canonical_documents,
    prefilter_by_key_hash,
    stored,
    text_bytes,
)
from kerbstone.llm.text_blocks import (
    TextBlock,
    expand_ragged_indices,
    sliding_uint_view,
    mix_bits,
    iter_text_blocks,
)
from kerbstone.operators.joins import broadcast_if_small, join_skewed_groups

BLOCK_BYTES = 1 << 20
BOUNDARY_WINDOW_BYTES = 16
PREFILTER_SPACING = 16
PREFILTER_MULTIPLIER = np.uint8(157)
DIGEST_SEED = 42
WHITESPACE_TO_SPACE = bytes.maketrans(b"\t\n\v\f\r", b"     ")
CHUNKED_FIELDS = {
    "chunks": "array<binary>",
    "text_sha256": "string",
    "digests": "array<bigint>",
}


@dataclass(frozen=True)
class ExactDeduplicator:
    """Finds texts that are identical after collapsing each run of ASCII whitespace to one space.

    The settings do not affect which texts match. Chunks are about ``chunk_bytes`` long, and at most
    eight times that. Chunks whose hashes collide on all ``digest_bits`` are compared byte for byte.
    """

    chunk_bytes: int = 1024
    digest_bits: int = 64

    def __post_init__(self) -> None:
        if self.chunk_bytes < 2 or not 1 <= self.digest_bits <= 64:
            raise ValueError("Chunks need at least 2 bytes, and digests 1 to 64 bits")

    def groups(self, documents_df: DataFrame) -> DataFrame:
        """Return each row's ``document`` key, group ``leader``, ``group_size`` and ``text_sha256``.

        Null text is treated as empty. The leader is the canonical key, the one with the smallest
        id; a null id is chosen only if no duplicate has an id. Identical rows are each counted and
        get the same result. Empty input produces no rows, and other columns are ignored.
        """
        recipes_df = self.recipes(documents_df)
        groups_df = recipes_df.groupBy("recipe").agg(
            F.min("document").alias("leader"), count("*").alias("group_size")
        )
        duplicates_df = stored(
            groups_df.filter(col("group_size") > 1), "shared_recipes"
        )
        return join_skewed_groups(
            recipes_df, duplicates_df, ["recipe"], "group_size", "left"
        ).select(
            "document",
            coalesce("leader", "document").alias("leader"),
            coalesce("group_size", lit(1)).alias("group_size"),
            "text_sha256",
        )

    def drop_copies(self, documents_df: DataFrame) -> DataFrame:
        """Deduplicate documents, keeping one unchanged canonical row for each of :meth:`groups`."""
        return keep_canonical_documents(documents_df, self.groups(documents_df))

    def recipes(self, documents_df: DataFrame) -> DataFrame:
        """Return each row's ``document`` key, ``text_sha256`` and ``recipe``.

        A recipe lists the chunk ``digests``. If documents share that list and a digest has a hash
        collision, ``variants`` records which chunk occurs at that position. Recipes are therefore
        equal if and only if the texts are.
        """
        digests_df = self._chunked_rows(documents_df, ["text_sha256", "digests"])
        recipes_df = stored(digests_df, "recipes")
        recipe_cols = ["digests"]

        chunks_df = self._chunks(
            prefilter_by_key_hash(documents_df, _find_duplicate_candidates(recipes_df))
        )
        contents = sort_array(collect_set("chunk")).alias("contents")
        chunk_index_df = chunks_df.groupBy("digest").agg(contents)
        collisions_df = stored(
            chunk_index_df.filter(size("contents") > 1), "clashing_chunks"
        )
        if not collisions_df.isEmpty():
            variants_df = broadcast_if_small(
                _get_collision_variants(chunks_df, collisions_df)
            )
            recipes_df = stored(
                recipes_df.join(variants_df, "document", "left"),
                "recipes_with_variants",
            )
            recipe_cols = ["digests", "variants"]
        return recipes_df.select(
            "document", "text_sha256", struct(*recipe_cols).alias("recipe")
        )

    def chunked(
        self, text: Column, fields: Sequence[str] = ("chunks", "text_sha256")
    ) -> Column:
        """Return a struct of the normalised text's ``chunks``, ``text_sha256`` or ``digests``.

        Only the requested ``fields`` are serialised back from the Python worker.
        """
        fields_ddl = ", ".join(f"{name}: {CHUNKED_FIELDS[name]}" for name in fields)

        @arrow_udf(f"struct<{fields_ddl}>")
        def content_defined_chunks(texts: pa.Array) -> pa.Array:
            blocks = map(_normalize_whitespace, iter_text_blocks(texts, BLOCK_BYTES))
            batches = (self._describe(block).select(fields) for block in blocks)
            return pa.concat_arrays([batch.to_struct_array() for batch in batches])

        return content_defined_chunks(text_bytes(text))

    def _chunked_rows(
        self, documents_df: DataFrame, fields: Sequence[str]
    ) -> DataFrame:
        chunked = self.chunked(documents_df["text"], fields).alias("chunked")
        return documents_df.select(document_key(documents_df), chunked).select(
            "document", "chunked.*"
        )

    def _chunks(self, documents_df: DataFrame) -> DataFrame:
        """Return a row per ``chunk`` with its ``digest``, ``document`` and position (``place``)."""
        chunked_df = self._chunked_rows(documents_df, ["chunks", "digests"])
        exploded_chunks = posexplode_outer("chunks").alias("place", "chunk")
        digest = get("digests", col("place")).alias("digest")
        return chunked_df.select("*", exploded_chunks).select(
            "document", "place", "chunk", digest
        )

    def _describe(self, block: TextBlock) -> pa.RecordBatch:
        starts = self._chunk_starts(block)
        data = memoryview(block.data)
        chunks = block.split(starts)
        slices = (
            data[start:end] for start, end in pairwise([*starts.tolist(), len(data)])
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, slices, repeat(DIGEST_SEED)), np.uint64
        )
        digests = (hashes >> np.uint64(64 - self.digest_bits)).view(np.int64)
        texts = (data[start:end] for start, end in pairwise(block.bounds.tolist()))
        return pa.record_batch(
            {
                "chunks": chunks,
                "text_sha256": [sha256(text).hexdigest() for text in texts],
                "digests": pa.ListArray.from_arrays(chunks.offsets, digests),
            }
        )

    def _chunk_starts(self, block: TextBlock) -> np.ndarray:
        """Find chunk boundaries where the window hash is low, skipping closely spaced ones."""
        is_candidate = block.first_bytes()
        for start in range(0, len(block.data), BLOCK_BYTES):
            segment = block.data[
                start : start + BLOCK_BYTES + BOUNDARY_WINDOW_BYTES - 1
            ]
            is_candidate[
                start + _find_boundary_candidates(segment, self.chunk_bytes)
            ] = True
        candidates = np.flatnonzero(is_candidate)
        text_ids = block.text_at(candidates)
        within_text = candidates + BOUNDARY_WINDOW_BYTES <= block.bounds[text_ids + 1]
        has_min_gap = np.diff(candidates, prepend=0) >= self.chunk_bytes // 8
        starts = candidates[
            (candidates == block.bounds[text_ids]) | (within_text & has_min_gap)
        ]

        max_bytes = 8 * self.chunk_bytes
        chunk_ids, split_ids = expand_ragged_indices(
            -(-np.diff(starts, append=len(block.data)) // max_bytes)
        )
        return starts[chunk_ids] + split_ids * max_bytes


def _find_boundary_candidates(data: np.ndarray, spacing: int) -> np.ndarray:
    """Select about one offset per ``spacing`` bytes by hashing the window at each offset.

    A one-byte hash filters out most offsets first, at a fraction of the cost of the full hash.
    """
    n_windows = max(len(data) - BOUNDARY_WINDOW_BYTES + 1, 0)
    prefilter_spacing = min(spacing, PREFILTER_SPACING)
    weak_hashes = np.zeros(n_windows, np.uint8)
    for offset in range(0, BOUNDARY_WINDOW_BYTES, 3):
        weak_hashes += data[offset : offset + n_windows]
        weak_hashes *= PREFILTER_MULTIPLIER
    candidates = np.flatnonzero(weak_hashes < 256 // prefilter_spacing)
    words = sliding_uint_view(data, 8)
    hashes = mix_bits(
        mix_bits(words[candidates]) + words[candidates + BOUNDARY_WINDOW_BYTES - 8]
    )
    return candidates[hashes <= np.uint64((2**64 - 1) * prefilter_spacing // spacing)]


def _find_duplicate_candidates(recipes_df: DataFrame) -> DataFrame:
    """Return each ``document`` whose ``digests`` list has the same hash as another row's."""
    hashed_df = recipes_df.select("document", xxhash64("digests").alias("list_hash"))
    duplicates_df = stored(
        hashed_df.groupBy("list_hash").count().filter(col("count") > 1), "shared_lists"
    )
    candidates_df = join_skewed_groups(hashed_df, duplicates_df, ["list_hash"], "count")
    return stored(candidates_df.select("document"), "possible_copies")


def _get_collision_variants(
    chunks_df: DataFrame, collisions_df: DataFrame
) -> DataFrame:
    """Return the positions and variant indices of hash-colliding chunks for each ``document``."""
    variant_index = array_position("contents", col("chunk")).alias("number")
    variants = sort_array(collect_set(struct("place", variant_index))).alias("variants")
    colliding_df = chunks_df.join(broadcast_if_small(collisions_df), "digest").filter(
        col("place") >= 0
    )
    return stored(colliding_df.groupBy("document").agg(variants), "chunk_variants")


def _normalize_whitespace(block: TextBlock) -> TextBlock:
    translated = block.translated(WHITESPACE_TO_SPACE)
    is_non_space = translated.data != ord(" ")
    return translated.filtered(
        is_non_space | np.roll(is_non_space, 1) | translated.first_bytes()
    )
