"""Exact substring deduplication using the suffix ranks of the corpus.

A byte is removed if it is covered by a sufficiently long window that also occurs earlier (Lee et
al., "Deduplicating Training Data Makes Language Models Better", 2022). This holds when the window's
suffix has the same rank as an earlier suffix. Ranks come from :mod:`kerbstone.llm.prefix_doubling`.

Sorting one row per byte would shuffle thirty times the corpus size in each step. Instead, texts are
split into :mod:`kerbstone.llm.passages`, and two kinds of suffixes with known ranks are skipped:

- Suffixes of a passage with a unique anchor are themselves unique.
- Suffixes of an exact duplicate passage have the same ranks as those of its first occurrence.
"""

from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    inline,
    length,
    lit,
    pmod,
    substring,
    xxhash64,
)

from kerbstone.llm import passages
from kerbstone.llm.frames import (
    DOCUMENT_KEY_TYPE,
    document_key,
    scratch_tables,
    stored,
    text_bytes,
)
from kerbstone.llm.prefix_doubling import find_repeated_windows
from kerbstone.operators.joins import broadcast_if_small, join_skewed_groups
from kerbstone.operators.ordering import SlicedGroups

REMOVAL_SCHEMA = (
    f"document {DOCUMENT_KEY_TYPE}, removed array<struct<start: bigint, end: bigint>>"
)


@dataclass(frozen=True)
class SuffixDeduplicator:
    """Finds bytes covered by a window of ``window_bytes`` UTF-8 bytes that also occurs earlier.

    Occurrences are ordered by document id, then by offset. Windows may overlap, never cross
    document boundaries, and are all evaluated against the original input.

    The other settings only affect performance: ``seed_bytes`` caps the initial prefix length for
    prefix doubling, and a task holds about ``passages_per_block`` passages at a time.
    """

    window_bytes: int = 100
    seed_bytes: int = 25
    passages_per_block: int = 4096

    def __post_init__(self) -> None:
        if min(self.window_bytes, self.seed_bytes, self.passages_per_block) < 1:
            raise ValueError("All settings must be positive")

    def remove_repeats(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_bytes``, the ``removed`` spans and the ``kept`` bytes per row.

        Spans are maximal byte ranges from ``start`` to ``end`` (exclusive). A span boundary can
        fall inside a multi-byte character, so ``kept`` is binary.

        Null text is treated as empty, and null ids sort last. Rows with the same id and text count
        as one document and get the same result. Different texts with the same id are ordered by
        hash. Empty input returns no rows, and extra columns are ignored.
        """
        text = text_bytes(documents["text"]).alias("text")
        texts = documents.select(document_key(documents), text)
        with scratch_tables(documents.sparkSession) as store_result:
            candidates = self._candidates(
                texts.filter(length("text") >= self.window_bytes)
            )
            originals = self._originals(candidates)
            passage_blocks = self._contested(originals)
            repeats = find_repeated_windows(
                passage_blocks, self.window_bytes, self.seed_bytes
            )
            removals = store_result(
                self._removals(candidates, originals, repeats), "removals"
            )

        removed = coalesce("removed", array())
        return texts.join(broadcast_if_small(removals), "document", "left").select(
            "document.doc_id",
            length("text").cast("bigint").alias("n_bytes"),
            removed.alias("removed"),
            _remove_spans(col("text"), removed).alias("kept"),
        )

    def _candidates(self, texts: DataFrame) -> DataFrame:
        """Assign global offsets to distinct documents and find passages that share an anchor."""
        sizes = stored(
            texts.groupBy("document", length("text").alias("size")).count(), "sizes"
        )
        total_bytes, max_count = sizes.agg(F.sum("size"), F.max("count")).first()
        offsets = SlicedGroups(sizes, [], ["document"]).with_sum_before(
            col("size"), "before"
        )
        origin = passages.origin_from_offset(col("before")).alias("origin")
        origins = stored(offsets.select("document", "count", origin), "origins")
        joined = texts.join(broadcast_if_small(origins), "document")
        is_unique = col("count") == 1
        if max_count != 1:
            joined = joined.filter(is_unique).union(
                joined.filter(~is_unique).distinct()
            )
        shared_passages = passages.find_shared_passages(
            joined, total_bytes or 0, self.window_bytes
        )
        return stored(shared_passages, "candidate_texts")

    def _originals(self, candidates: DataFrame) -> DataFrame:
        """Return the first ``position``, ``content`` and ``anchor`` of each distinct passage."""
        start, end = col("start"), col("end")
        content = substring("text", start + 1, end - start).alias("content")
        by_content = candidates.select("origin", "text", inline("spans")).groupBy(
            content
        )
        first_occurrences = by_content.agg(
            F.min(col("origin") + start).alias("position")
        )
        anchor = passages.compute_anchor(col("content"), self.window_bytes)
        return stored(
            first_occurrences.withColumn("anchor", anchor), "original_passages"
        )

    def _contested(self, originals: DataFrame) -> DataFrame:
        """Partition distinct passages that share an anchor into blocks for prefix doubling.

        Only passages with the same anchor can match, so they are assigned to the same block unless
        the anchor is skewed enough to require salting.
        """
        anchor_counts = originals.groupBy("anchor").count().filter(col("count") > 1)
        anchor_counts = stored(anchor_counts, "contested_anchors")
        num_blocks = ceil(
            (anchor_counts.agg(F.sum("count")).first()[0] or 1)
            / self.passages_per_block
        )
        num_salts = F.ceil(col("count") * 2 / self.passages_per_block)
        salted_key = xxhash64("anchor", pmod(xxhash64("position"), num_salts))
        return join_skewed_groups(originals, anchor_counts, ["anchor"], "count").select(
            pmod(salted_key, lit(num_blocks)).alias("block"),
            (num_salts > 1).alias("matches_elsewhere"),
            "position",
            "content",
        )

    def _removals(
        self, candidates: DataFrame, originals: DataFrame, repeats: DataFrame
    ) -> DataFrame:
        """Merge duplicate passages and repeated windows into maximal spans per ``document``."""
        end = (col("last_repeat") + self.window_bytes).alias("end")
        marks = repeats.select(col("first_repeat").alias("position"), end)
        marks = marks.unionByName(
            originals.select("position"), allowMissingColumns=True
        )
        shards = candidates.select(
            "document", "origin", "spans", passages.get_shard_id("origin")
        )
        shard_marks = marks.select("*", passages.get_shard_id("position")).groupBy(
            "shard"
        )
        return (
            shards.groupBy("shard")
            .cogroup(shard_marks)
            .applyInArrow(_find_longest_runs, REMOVAL_SCHEMA)
        )


def _find_longest_runs(shard: pa.Table, marks: pa.Table) -> pa.Table:
    """Merge the overlapping or adjacent duplicate spans of each document in a shard.

    A row of ``marks`` with an ``end`` is a repeated span. A row with a null ``end`` is the start of
    a passage's first occurrence.
    """
    shard = shard.sort_by("origin")
    origins = shard["origin"].to_numpy()
    spans = shard["spans"].combine_chunks()
    span_origins = origins[spans.value_parent_indices()]
    starts, ends = (
        span_origins + offsets.to_numpy() for offsets in spans.flatten().flatten()
    )
    is_original = pc.is_null(marks["end"])
    is_duplicate = ~np.isin(
        starts, marks["position"].filter(is_original), True, kind="sort"
    )
    repeats = marks.drop_null()

    # Spans are never nested, so starts and ends can be sorted independently.
    starts = np.sort(np.append(starts[is_duplicate], repeats["position"]))
    ends = np.sort(np.append(ends[is_duplicate], repeats["end"]))
    rows = np.searchsorted(origins, starts, "right") - 1
    is_run_start = (starts > np.roll(ends, 1)) | (np.diff(rows, prepend=-1) != 0)
    rows = rows[is_run_start]
    starts = starts[is_run_start]
    ends = ends[np.roll(is_run_start, -1)]
    keys = shard.select(["document"])
    return passages.with_spans(
        keys, "removed", rows, starts - origins[rows], ends - origins[rows]
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    def drop_spans(data: bytes, removed: list[dict]) -> bytes:
        starts = [0, *(span["end"] for span in removed)]
        ends = [*(span["start"] for span in removed), len(data)]
        return b"".join(data[start:end] for start, end in zip(starts, ends))

    @arrow_udf("binary")
    def remaining_bytes(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        return pa.array(
            map(drop_spans, texts.to_pylist(), span_lists.to_pylist()), pa.binary()
        )

    return remaining_bytes(text, spans)
