"""Split texts into passages so that identical windows fall in passages with the same anchor.

A *window* is any fixed-length substring. Its *anchor* (minimizer) is the minimum hash among its
substrings of half that length, so identical windows have the same anchor. A *passage* is a run of
windows whose anchors are at the same position. A new passage starts about every quarter window.

Each text has an ``origin``, the *position* of its first byte. Positions increase across the corpus,
and their high bits identify a *shard* of consecutive texts small enough for a single UDF call.
"""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    call_function,
    col,
    lit,
    shiftleft,
    shiftright,
)

from kerbstone.llm.frames import DOCUMENT_KEY_TYPE
from kerbstone.llm.text_blocks import (
    TILE_BYTES,
    pack_binary_array,
    unpack_binary_array,
    mix_bits,
    hash_windows,
)

SHARD_BYTES = 1 << 20
# Reserve enough positions per shard for the longest string Spark supports.
SHARD_SHIFT = 32
PASSAGES_PER_BUCKET = 500_000

SPANS_TYPE = "array<struct<start: int, end: int>>"
CANDIDATE_SCHEMA = (
    f"document {DOCUMENT_KEY_TYPE}, origin bigint, text binary, spans {SPANS_TYPE}"
)


def origin_from_offset(byte_offset: Column) -> Column:
    """Convert a text's byte offset in the corpus to its origin."""
    shard = call_function("div", byte_offset, lit(SHARD_BYTES))
    return shiftleft(shard, SHARD_SHIFT) + byte_offset % SHARD_BYTES


def get_shard_id(position: str) -> Column:
    """Return the ``shard`` id of the text that contains a position."""
    return shiftright(position, SHARD_SHIFT).alias("shard")


def compute_anchor(passage: Column, window_size: int) -> Column:
    """Compute a passage's anchor from its bytes."""

    @arrow_udf("bigint")
    def compute_anchor_udf(contents: pa.Array) -> pa.Array:
        return pa.array(cut(contents, window_size)[-1])

    return compute_anchor_udf(passage)


def find_shared_passages(
    texts: DataFrame, total_bytes: int, window_size: int
) -> DataFrame:
    """Return the texts that contain passages with a repeated anchor, and those passages' ``spans``.

    Anchors are deduplicated per batch and shuffled as packed arrays. Only the positions of unique
    anchors are joined back, so no task has to process every occurrence of a frequent anchor.
    """
    n_buckets = max(ceil(4 * total_bytes / window_size / PASSAGES_PER_BUCKET), 1)

    def bucket_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, starts, _, anchors = cut(batch["text"], window_size)
            anchors, positions = _deduplicate_anchors(
                anchors, batch["origin"].to_numpy()[rows] + starts
            )
            bucket_ids = ((anchors >> 32) + 2**31) * n_buckets >> 32
            yield _pack_by_key(
                "bucket", bucket_ids, anchors=anchors, positions=positions
            )

    def find_unique_passages(bucket: pa.Table) -> pa.Table:
        _, positions = _deduplicate_anchors(
            _unpack_int64(bucket["anchors"]), _unpack_int64(bucket["positions"])
        )
        unique_positions = np.sort(positions[positions >= 0])
        return pa.table(
            _pack_by_key(
                "shard", unique_positions >> SHARD_SHIFT, positions=unique_positions
            )
        )

    def find_shared_spans(shard: pa.Table, unique_passages: pa.Table) -> pa.Table:
        rows, starts, ends, _ = cut(shard["text"].combine_chunks(), window_size)
        positions = shard["origin"].to_numpy()[rows] + starts
        is_shared = ~np.isin(
            positions, _unpack_int64(unique_passages["positions"]), True, kind="sort"
        )
        fields = [offsets[is_shared].astype(np.int32) for offsets in (starts, ends)]
        return with_spans(
            shard.drop_columns("shard"), "spans", rows[is_shared], *fields
        )

    bucketed = texts.select("origin", "text").mapInArrow(
        bucket_anchors, "bucket bigint, anchors binary, positions binary"
    )
    unique_passages = bucketed.groupBy("bucket").applyInArrow(
        find_unique_passages, "shard bigint, positions binary"
    )
    document = col("document").cast(DOCUMENT_KEY_TYPE)
    shards = texts.select(document, "origin", "text", get_shard_id("origin")).groupBy(
        "shard"
    )
    return shards.cogroup(unique_passages.groupBy("shard")).applyInArrow(
        find_shared_spans, CANDIDATE_SCHEMA
    )


def with_spans(
    table: pa.Table,
    name: str,
    row_indices: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
) -> pa.Table:
    """Return each row referenced by the ascending ``row_indices`` with a list of its spans."""
    bounds = _find_run_bounds(row_indices)
    spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    selected_rows = table.take(row_indices[bounds[:-1]])
    return selected_rows.append_column(name, pa.ListArray.from_arrays(bounds, spans))


def cut(texts: pa.Array, window_size: int) -> tuple[np.ndarray, ...]:
    """Split binary ``texts`` into passages; return their row indices, starts, ends and anchors."""
    data, bounds = unpack_binary_array(texts)
    run_starts, anchor_offsets, anchors = _find_anchor_runs(data, window_size)
    ends = np.append(run_starts, len(data) - window_size + 1)[1:] + window_size - 1
    # Clip each run to the text that contains its anchor.
    rows = np.searchsorted(bounds, anchor_offsets, "right") - 1
    starts = np.maximum(run_starts - bounds[rows], 0)
    ends = np.minimum(ends, bounds[rows + 1]) - bounds[rows]
    is_valid = ends - starts >= window_size
    return (
        rows[is_valid],
        starts[is_valid],
        ends[is_valid],
        mix_bits(anchors[is_valid]).view(np.int64),
    )


def _find_anchor_runs(data: np.ndarray, window_size: int) -> tuple[np.ndarray, ...]:
    """Return the start, anchor offset and anchor hash of each run of windows sharing an anchor."""
    anchor_bytes = (window_size + 1) // 2
    hashes_per_window = window_size - anchor_bytes + 1
    # Pack each hash's offset into its low bits so the minimum also gives the leftmost argmin.
    tile_offsets = np.arange(TILE_BYTES + window_size, dtype=np.uint64)
    offset_mask = np.uint64((1 << len(tile_offsets).bit_length()) - 1)
    runs = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64))]
    for start in range(0, len(data) - window_size + 1, TILE_BYTES):
        hashes = hash_windows(
            data[start : start + TILE_BYTES + window_size - 1], anchor_bytes
        )
        minima = hashes & ~offset_mask | tile_offsets[: len(hashes)]
        covered = 1
        while covered < hashes_per_window:
            step = min(covered, hashes_per_window - covered)
            minima = np.minimum(minima[:-step], minima[step:])
            covered = covered + step
        run_starts = np.flatnonzero(np.append(True, minima[1:] != minima[:-1]))
        anchor_offsets = (minima[run_starts] & offset_mask).view(np.int64)
        runs.append(
            (start + run_starts, start + anchor_offsets, hashes[anchor_offsets])
        )
    run_starts, anchor_offsets, anchors = map(np.concatenate, zip(*runs))
    is_new_run = np.diff(anchor_offsets, prepend=-1) != 0
    return run_starts[is_new_run], anchor_offsets[is_new_run], anchors[is_new_run]


def _deduplicate_anchors(
    anchors: np.ndarray, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct anchors and their positions, using -1 for repeated anchors."""
    order = np.argsort(anchors)
    bounds = _find_run_bounds(anchors[order])
    first_indices = order[bounds[:-1]]
    return anchors[first_indices], np.where(
        np.diff(bounds) == 1, positions[first_indices], -1
    )


def _find_run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values, followed by the end of the last run."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def _pack_by_key(key: str, keys: np.ndarray, **numbers: np.ndarray) -> pa.RecordBatch:
    """Build one row per run of equal ``keys``, packing the matching ``numbers`` slices as bytes."""
    bounds = _find_run_bounds(keys)
    columns = {
        name: pack_binary_array(values, 8 * bounds) for name, values in numbers.items()
    }
    return pa.record_batch({key: keys[bounds[:-1]], **columns})


def _unpack_int64(column: pa.ChunkedArray) -> np.ndarray:
    return unpack_binary_array(column.combine_chunks())[0].view(np.int64)
