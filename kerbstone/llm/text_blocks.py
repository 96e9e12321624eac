"""A task's texts as arrays of bytes, so that splitting and hashing need no loop in Python."""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa

# An odd multiplier with well-spread bits: 2**64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Hashes take eight bytes per byte of text. This many of them stay in the processor's cache.
TILE_BYTES = 1 << 15


@dataclass(frozen=True)
class TextBlock:
    """Consecutive ``rows`` of a batch, of which text ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    rows: slice
    data: np.ndarray
    bounds: np.ndarray

    def translated(self, table: bytes) -> "TextBlock":
        """The texts with each byte replaced by its entry in ``table``."""
        return replace(
            self, data=np.frombuffer(self.data.tobytes().translate(table), np.uint8)
        )

    def filtered(self, keep: np.ndarray) -> "TextBlock":
        """The texts with only the bytes that ``keep`` marks."""
        dropped_before = np.searchsorted(np.flatnonzero(~keep), self.bounds)
        return replace(self, data=self.data[keep], bounds=self.bounds - dropped_before)

    def first_bytes(self) -> np.ndarray:
        """A mask of the bytes that begin a text."""
        mask = np.zeros(len(self.data) + 1, bool)
        mask[self.bounds] = True
        return mask[:-1]

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        """The number of the text that each of ``positions`` lies in."""
        return np.searchsorted(self.bounds, positions, "right") - 1

    def split(self, starts: np.ndarray, keep: np.ndarray | None = None) -> pa.ListArray:
        """Each text's parts, or those that ``keep`` marks. Every text must begin with a part."""
        parts = pack_binary_array(self.data, np.append(starts, len(self.data)))
        if keep is not None:
            parts, starts = parts.filter(keep), starts[keep]
        firsts = np.searchsorted(starts, self.bounds).astype(np.int32)
        return pa.ListArray.from_arrays(firsts, parts)


def iter_text_blocks(texts: pa.Array, block_bytes: int) -> Iterator[TextBlock]:
    """Cut binary ``texts`` without nulls into blocks. A longer text is a block of its own."""
    if not len(texts):
        return
    data, bounds = unpack_binary_array(texts)
    for rows in iter_row_ranges(bounds, block_bytes):
        own = bounds[rows.start : rows.stop + 1]
        yield TextBlock(rows, data[own[0] : own[-1]], own - own[0])


def iter_row_ranges(bounds: np.ndarray, size: int) -> Iterator[slice]:
    """Runs of rows between whose ``bounds`` lies at most ``size``, or else a single row."""
    first = 0
    while first < len(bounds) - 1:
        fitting = int(np.searchsorted(bounds, int(bounds[first]) + size, "right")) - 1
        end = max(fitting, first + 1)
        yield slice(first, end)
        first = end


def unpack_binary_array(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of binary ``values`` without a copy, and where each value starts or ends."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(values) + 1, values.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def pack_binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.BinaryArray:
    """The inverse of :func:`bytes_and_bounds`."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def hash_windows(data: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of the ``width`` bytes at every position where that many are left."""
    covered = 8 if width >= 8 else 1
    if len(data) < width:
        return np.empty(0, np.uint64)
    hashes = sliding_uint_view(data, covered).astype(np.uint64) * HASH_MULTIPLIER
    while covered < width:
        step = min(covered, width - covered)
        hashes = mix_bits(hashes[:-step]) + hashes[step:]
        covered += step
    return mix_bits(hashes)


def sliding_uint_view(data: np.ndarray, width: int) -> np.ndarray:
    """The ``width`` bytes at every position as one unsigned number, without a copy."""
    return np.ndarray(max(len(data) - width + 1, 0), f"<u{width}", data, strides=(1,))


def mix_bits(numbers: np.ndarray) -> np.ndarray:
    """Unsigned 64-bit ``numbers``, mapped one to one so that the high bits depend on all bits."""
    return (numbers ^ (numbers >> np.uint64(31))) * HASH_MULTIPLIER


def expand_ragged_indices(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs ``(i, j)`` with ``j < lengths[i]``, in order, as two arrays."""
    owners = np.repeat(np.arange(len(lengths)), lengths)
    return owners, np.arange(len(owners)) - (np.cumsum(lengths) - lengths)[owners]
