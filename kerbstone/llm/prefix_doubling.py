"""Rank suffixes up to a given prefix width using distributed prefix doubling.

Each step ranks the prefixes of one width. Spark sorts their positions by key, and equal keys share
a rank: the first corpus position with that key. In the first step the key is a few bytes of text.
In later steps it is the pair of ranks at a position and at a growing offset from it, which doubles
the width. Unique suffixes are discarded (Dementiev et al., "Better External Memory Suffix Array
Construction", 2008), and iteration stops when none remain or the target width is reached.

The input is a set of *passages* partitioned into blocks of bounded size. Each block deduplicates
its keys before the sort, so even a string that fills a third of the corpus costs one row per block.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, shiftright

from kerbstone.llm.frames import stored
from kerbstone.llm.text_blocks import pack_binary_array, unpack_binary_array

# Between steps, each byte's rank is stored as a delta (position - rank) or as this sentinel.
# Deltas are constant along a match, so they compress far better than absolute ranks.
UNIQUE_RANK = -1

PASSAGE_SCHEMA = (
    "block bigint, matches_elsewhere boolean, position bigint, content binary, "
    "first_repeat bigint, last_repeat bigint"
)
SORT_ENTRY_SCHEMA = "key binary, position bigint, sender bigint"
SLOT_BITS = 28


def find_repeated_windows(
    passages: DataFrame, window_size: int, seed_bytes: int
) -> DataFrame:
    """Find passages with a window of ``window_size`` bytes that also occurs at an earlier position.

    Each passage has a ``block``, the corpus ``position`` of its first byte and its ``content``.
    ``matches_elsewhere`` is true unless all possible matches are known to be in the same block. A
    window must not belong to two passages. Returns ``first_repeat`` and ``last_repeat``, the
    positions of the first and last repeated window in each matching passage.
    """
    for step in plan_doubling_steps(window_size, seed_bytes):
        passages = stored(step.rerank(passages), "suffix_ranks")
        if passages.isEmpty():
            break
    with_repeats = passages.filter(col("first_repeat") <= col("last_repeat"))
    return with_repeats.select("first_repeat", "last_repeat")


@dataclass(frozen=True)
class DoublingStep:
    """A step that ranks ``width``-byte prefixes at ``parts``, the offsets covering a ``window``.

    The sort key is the pair of previous ranks at a position and ``offset`` bytes later, or the raw
    text if ``offset`` is None.
    """

    window: int
    width: int
    parts: tuple[int, ...]
    offset: int | None

    def rerank(self, passages: DataFrame) -> DataFrame:
        """Update the ranks and keep the passages that still have a window with no unique part."""

        def get_distinct_keys(block: pa.Table) -> pa.Table:
            return _PassageBlock(block, self).sort_entries()

        def apply_ranks(block: pa.Table, block_updates: pa.Table) -> pa.Table:
            return _PassageBlock(block, self).reranked(block_updates)

        blocks = passages.groupBy("block")
        key_window = Window.partitionBy("key")
        ranked = blocks.applyInArrow(get_distinct_keys, SORT_ENTRY_SCHEMA).select(
            "sender",
            F.min("position").over(key_window).alias("rank"),
            count("*").over(key_window).alias("senders"),
        )
        rank_updates = ranked.filter(col("senders") > 1).select(
            shiftright("sender", SLOT_BITS).alias("block"),
            col("sender").bitwiseAND((1 << SLOT_BITS) - 1).alias("slot"),
            "rank",
        )
        return blocks.cogroup(rank_updates.groupBy("block")).applyInArrow(
            apply_ranks, PASSAGE_SCHEMA
        )


def plan_doubling_steps(window_size: int, seed_bytes: int) -> list[DoublingStep]:
    """Plan steps whose widths double from at most ``seed_bytes`` to exactly ``window_size``."""
    steps, width, parts = [], window_size, {0}
    while width > seed_bytes:
        offset = width // 2
        steps.append(DoublingStep(window_size, width, tuple(sorted(parts)), offset))
        width, parts = width - offset, parts | {part + offset for part in parts}
    return [
        DoublingStep(window_size, width, tuple(sorted(parts)), None),
        *reversed(steps),
    ]


class _PassageBlock:
    """A block's concatenated passages and their distinct sort keys for one doubling step."""

    def __init__(self, passages: pa.Table, step: DoublingStep) -> None:
        # Sort so that a key gets the same slot when it is emitted and when its rank is applied.
        self._passages = passages.sort_by("position")
        self._step = step
        content, bounds = unpack_binary_array(
            self._passages["content"].combine_chunks()
        )
        if step.offset is not None:
            content, bounds = content.view("<i8"), bounds // 8
        lengths = np.diff(bounds)
        indices = np.arange(len(content))
        self._bounds = bounds
        starts = self._passages["position"].to_numpy()
        self._positions = indices + np.repeat(starts - bounds[:-1], lengths)
        self._is_window = indices + step.window <= np.repeat(bounds[1:], lengths)

        if step.offset is None:
            self._places = np.flatnonzero(self._is_part())
            keys = sliding_window_view(content, step.width)[self._places]
        else:
            is_shared = content != UNIQUE_RANK
            self._is_window &= self._in_all_parts(
                is_shared & np.roll(is_shared, -step.offset)
            )
            self._places, ranks = (
                np.flatnonzero(self._is_part()),
                self._positions - content,
            )
            rank_pairs = np.stack(
                [ranks[self._places], ranks[self._places + step.offset]], axis=1
            )
            keys = rank_pairs.view(np.uint8)
        key_bounds = np.arange(len(keys) + 1) * keys.shape[1]
        encoded = pack_binary_array(keys.ravel(), key_bounds).dictionary_encode()
        self._keys = encoded.dictionary
        self._slots = encoded.indices.to_numpy().astype(np.int64)
        self._firsts = np.full(len(self._keys), np.iinfo(np.int64).max)
        np.minimum.at(self._firsts, self._slots, self._positions[self._places])

        # If no other block can match, windows with a locally unique key are pruned immediately.
        self._is_shared = np.bincount(self._slots) > 1
        is_candidate = np.repeat(
            self._passages["matches_elsewhere"].to_numpy(), lengths
        )
        is_candidate[self._places] |= self._is_shared[self._slots]
        self._is_window &= self._in_all_parts(is_candidate)

    def sort_entries(self) -> pa.Table:
        """Return the candidate windows' distinct keys with their first position and sender id."""
        slots = np.flatnonzero(np.bincount(self._slots[self._is_part()[self._places]]))
        sender_ids = self._passages["block"][0].as_py() << SLOT_BITS | slots
        keys = self._keys.take(slots)
        first_positions = self._firsts[slots]
        return pa.table(
            {"key": keys, "position": first_positions, "sender": sender_ids}
        )

    def reranked(self, rank_updates: pa.Table) -> pa.Table:
        """Rerank the passages, applying ``rank_updates`` for keys shared with other blocks."""
        ranks, is_shared = self._firsts, self._is_shared
        ranks[rank_updates["slot"].to_numpy()] = rank_updates["rank"].to_numpy()
        is_shared[rank_updates["slot"].to_numpy()] = True
        deltas = np.full(len(self._positions), UNIQUE_RANK, "<i8")
        part_deltas = self._positions[self._places] - ranks[self._slots]
        deltas[self._places] = np.where(
            is_shared[self._slots], part_deltas, UNIQUE_RANK
        )

        starts = self._bounds[:-1]
        is_candidate = self._is_window & self._in_all_parts(deltas != UNIQUE_RANK)
        repeats = np.ma.array(self._positions, mask=~is_candidate | (deltas == 0))
        passthrough_columns = ("block", "matches_elsewhere", "position")
        columns = {name: self._passages[name] for name in passthrough_columns}
        columns["content"] = pack_binary_array(deltas, 8 * self._bounds)
        columns["first_repeat"] = np.minimum.reduceat(repeats.filled(1 << 62), starts)
        columns["last_repeat"] = np.maximum.reduceat(repeats.filled(-1), starts)
        return pa.table(columns).filter(np.logical_or.reduceat(is_candidate, starts))

    def _in_all_parts(self, mask: np.ndarray) -> np.ndarray:
        return np.all([np.roll(mask, -part) for part in self._step.parts], axis=0)

    def _is_part(self) -> np.ndarray:
        return np.any(
            [np.roll(self._is_window, part) for part in self._step.parts], axis=0
        )
