"""Locate the members of a ZIP file with a few range reads, without extracting it."""

import struct
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa


@dataclass(frozen=True)
class _RecordLayout:
    """A ZIP record's signature and the ``struct`` format of the fields to read."""

    signature: bytes
    fields: str

    @property
    def size(self) -> int:
        return struct.calcsize(self.fields)

    def unpack(self, data: bytes, offset: int = 0) -> tuple:
        if not data.startswith(self.signature, offset) or offset + self.size > len(
            data
        ):
            raise ValueError(f"The ZIP record {self.signature!r} is missing")
        return struct.unpack_from(self.fields, data, offset)

    def read(self, archive: pa.NativeFile, offset: int) -> tuple:
        return self.unpack(archive.read_at(self.size, min(offset, archive.size())))


# Constants defined by the ZIP specification.
EOCD_RECORD = _RecordLayout(b"PK\x05\x06", "<10xHLLH")
ZIP64_LOCATOR = _RecordLayout(b"PK\x06\x07", "<8xQ4x")
ZIP64_EOCD_RECORD = _RecordLayout(b"PK\x06\x06", "<32xQQQ")
DIRECTORY_ENTRY = _RecordLayout(b"PK\x01\x02", "<8xHH8xLLHHH8xL")
LOCAL_HEADER = _RecordLayout(b"PK\x03\x04", "<26xHH")
MAX_COMMENT_BYTES = 0xFFFF
ZIP64_FIELD, SEE_ZIP64 = 0x0001, 0xFFFFFFFF
ENCRYPTED, UTF8_NAME = 0x0001, 0x0800
STORED, DEFLATED = 0, 8

RAW_DEFLATE, GZIP = -15, 31
READ_CHUNK_BYTES = 1 << 20


@dataclass(frozen=True)
class Member:
    """A ZIP member with its compression ``method`` and compressed ``size`` in bytes."""

    name: str
    method: int
    size: int
    header_offset: int

    def data_offset(self, archive: pa.NativeFile) -> int:
        """Return the data offset. Reads the local header, whose length is stored nowhere else."""
        name_size, extra_size = LOCAL_HEADER.read(archive, self.header_offset)
        return self.header_offset + LOCAL_HEADER.size + name_size + extra_size

    def content(self, archive: pa.NativeFile) -> Iterator[bytes]:
        """Return the decompressed content as an iterator of chunks."""
        if self.method not in (STORED, DEFLATED):
            raise ValueError(
                f"{self.name} is packed by the unknown method {self.method}"
            )
        start = self.data_offset(archive)
        chunks = (
            archive.read_at(min(READ_CHUNK_BYTES, self.size - offset), start + offset)
            for offset in range(0, self.size, READ_CHUNK_BYTES)
        )
        return (
            chunks if self.method == STORED else decompress_chunks(chunks, RAW_DEFLATE)
        )


def iter_members(archive: pa.NativeFile) -> Iterator[Member]:
    """Yield the central directory's entries. Raise ``ValueError`` if it is missing or corrupt."""
    count, size, offset = _find_directory(archive)
    if offset + size > archive.size():
        raise ValueError("The central directory lies beyond the end of the file")
    directory, pos = archive.read_at(size, offset), 0
    for _ in range(count):
        flags, method, compressed_size, file_size, *lengths, header_offset = (
            DIRECTORY_ENTRY.unpack(directory, pos)
        )
        name_start = pos + DIRECTORY_ENTRY.size
        name_end = name_start + lengths[0]
        name = directory[name_start:name_end].decode(
            "utf-8" if flags & UTF8_NAME else "cp437"
        )
        if flags & ENCRYPTED:
            raise ValueError(f"{name} is encrypted")
        extra = directory[name_end : name_end + lengths[1]]
        yield Member(
            name,
            method,
            *_resolve_zip64_values([file_size, compressed_size, header_offset], extra)[
                1:
            ],
        )
        pos = name_start + sum(lengths)


def decompress_chunks(chunks: Iterable[bytes], wbits: int) -> Iterator[bytes]:
    """Decompress one or more concatenated streams, yielding chunks of bounded size."""
    decompressor = None
    for chunk in chunks:
        while chunk:
            if decompressor is None or decompressor.eof:
                decompressor = zlib.decompressobj(wbits)
            yield decompressor.decompress(chunk, READ_CHUNK_BYTES)
            chunk = (
                decompressor.unused_data
                if decompressor.eof
                else decompressor.unconsumed_tail
            )
    if decompressor is not None and not decompressor.eof:
        yield decompressor.flush()
        if not decompressor.eof:
            raise ValueError("A compressed stream is cut off")


def _find_directory(archive: pa.NativeFile) -> tuple[int, int, int]:
    """Return the entry count, size and offset of the central directory."""
    tail_size = min(
        archive.size(), ZIP64_LOCATOR.size + EOCD_RECORD.size + MAX_COMMENT_BYTES
    )
    tail = archive.read_at(tail_size, archive.size() - tail_size)
    pos = len(tail)
    # The signature can also appear in a comment. Only the real record's comment ends at EOF.
    while (pos := tail.rfind(EOCD_RECORD.signature, 0, pos)) >= 0:
        comment_size = len(tail) - pos - EOCD_RECORD.size
        if comment_size >= 0 and EOCD_RECORD.unpack(tail, pos)[3] == comment_size:
            locator_pos = pos - ZIP64_LOCATOR.size
            if locator_pos >= 0 and tail.startswith(
                ZIP64_LOCATOR.signature, locator_pos
            ):
                return ZIP64_EOCD_RECORD.read(
                    archive, *ZIP64_LOCATOR.unpack(tail, locator_pos)
                )
            return EOCD_RECORD.unpack(tail, pos)[:3]
    raise ValueError("The file does not end with a ZIP directory")


def _resolve_zip64_values(values: list[int], extra: bytes) -> list[int]:
    """Return ``values``, reading those that overflow 32 bits from the ZIP64 extra field."""
    zip64_values = []
    while len(extra) >= 4:
        header_id, size = struct.unpack_from("<HH", extra)
        field = extra[4 : 4 + size]
        extra = extra[4 + size :]
        if header_id == ZIP64_FIELD:
            zip64_values = list(struct.unpack_from(f"<{len(field) // 8}Q", field))
    if values.count(SEE_ZIP64) > len(zip64_values):
        raise ValueError("A directory entry lacks its ZIP64 sizes")
    return [zip64_values.pop(0) if value == SEE_ZIP64 else value for value in values]
