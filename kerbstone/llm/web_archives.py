"""Web archives packaged as ZIP files in the WACZ layout: WARC members with an index beside them.

Reading extracts nothing. The ZIP directory tells where the stored WARC members and the indexes
lie, the indexes become a frame of byte ranges, and tasks read just the ranges that are left after
any filter on that frame. So one large package is read by many tasks, and a few pages cost a few
reads.
"""

import json
import uuid
import zipfile
import zlib
from collections.abc import Iterable, Iterator, Sequence
from datetime import UTC, datetime
from hashlib import sha256
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, nullif, sha2, struct, when
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from kerbstone.llm import warc_records, zip_directory
from kerbstone.llm.frames import stored, text_bytes
from kerbstone.operators.joins import broadcast_if_small, join_skewed_groups
from kerbstone.schemas import BINARY, LONG, STRING, schema
from kerbstone.session import get_shuffle_partitions
from kerbstone.sources import files
from kerbstone.sources.task_files import resolve_filesystem

MIN_REVISIT_BYTES = 1000
# A package's index is sorted in memory.
RECORDS_PER_PACKAGE = 100_000
# Records that start within one such stretch of a package go to the same task.
COALESCED_READ_BYTES = 4 << 20
ENTRIES_PER_BATCH = 10_000

INDEX_SUFFIXES = (".cdxj", ".cdx", ".cdxj.gz", ".cdx.gz")
CORRUPT_DATA_ERRORS = (KeyError, TypeError, ValueError, zlib.error)

INDEX_ENTRY_SCHEMA = schema(
    path=STRING, offset=LONG, length=LONG, url=STRING, problem=STRING
)
RECORD_SCHEMA = schema(
    INDEX_ENTRY_SCHEMA,
    record_type=STRING,
    record_id=STRING,
    refers_to=STRING,
    date=STRING,
    page_id=LONG,
    content_type=STRING,
    declared_digest=STRING,
    payload=BINARY,
)


def write_packages(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    records_per_package: int = RECORDS_PER_PACKAGE,
) -> DataFrame:
    """Write a record for each ``page_id``, ``url`` and ``html``; return each package's ``path``.

    Of equal payloads with at least ``min_revisit_bytes``, the page with the largest id is a
    response, and the others revisit it. A null id counts as the smallest, a null address becomes
    ``about:blank`` and null HTML an empty payload. Repeated rows give equal records, an empty table
    gives no package, and other columns are ignored.

    Every attempt of a task writes under new names. Only the returned packages count, because
    ``folder`` may also hold those of attempts that were lost.
    """
    folder = files.qualify_path(pages.sparkSession, folder)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = text_bytes(pages["html"])
    page = struct(pages["page_id"].cast("bigint").alias("page_id"), "url")
    keyed = pages.select(
        page.alias("page"),
        payload.alias("payload"),
        sha2(payload, 256).alias("content"),
    )
    original = F.max(when(F.length("payload") >= min_revisit_bytes, col("page")))
    counted = keyed.groupBy("content").agg(
        original.alias("original"), count("*").alias("pages")
    )
    shared = stored(counted.where(col("pages") > 1), "shared_payloads")
    planned = join_skewed_groups(keyed, shared, ["content"], "pages", "left").select(
        "page", "payload", nullif("original", "page").alias("original")
    )

    def write_task_packages(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = _rows(batches)
        for first in rows:
            path = f"{folder}/{uuid.uuid4().hex}.wacz"
            _write_package(
                path, chain([first], islice(rows, records_per_package - 1)), date
            )
            yield pa.record_batch({"path": [path]})

    return stored(planned.mapInArrow(write_task_packages, "path string"), "packages")


def read_index(packages: DataFrame) -> DataFrame:
    """For each record of the packages at ``path``, its ``url``, ``offset`` and ``length``.

    Offsets count from the start of the package. A damaged package adds a row with its ``problem``.
    Null paths are skipped, and a repeated path is read once.
    """

    def read_indexes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = chain.from_iterable(
            _read_index_entries(row["path"]) for row in _rows(batches)
        )
        while some := list(islice(entries, ENTRIES_PER_BATCH)):
            yield _to_record_batch(some, INDEX_ENTRY_SCHEMA)

    tasks = get_shuffle_partitions(packages.sparkSession)
    paths = packages.select("path").dropna().repartition(tasks, "path").distinct()
    return paths.mapInArrow(read_indexes, INDEX_ENTRY_SCHEMA)


def read_records(entries: DataFrame) -> DataFrame:
    """The record that each row of :func:`read_index` points to, or else its ``problem``."""

    def read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (path, stretch), rows in groupby(
            _rows(batches), itemgetter("path", "stretch")
        ):
            yield _to_record_batch(
                rows if stretch is None else _read_coalesced_records(path, rows),
                RECORD_SCHEMA,
            )

    stretch = floor(col("offset") / COALESCED_READ_BYTES).alias("stretch")
    return (
        entries.select(*INDEX_ENTRY_SCHEMA.names, stretch)
        .repartition(get_shuffle_partitions(entries.sparkSession), "path", "stretch")
        .sortWithinPartitions("path", "offset")
        .mapInArrow(read_ranges, RECORD_SCHEMA)
    )


def resolve_revisits(
    records: DataFrame, columns: Sequence[str] = ("payload",)
) -> DataFrame:
    """Give each revisit the ``columns`` of the record that it refers to, or nulls without one.

    Adds that record's id as ``original_page_id``. ``records`` is read three times.
    """
    is_revisit = col("record_type").eqNullSafe("revisit")
    wanted = (
        records.where(is_revisit).groupBy(col("refers_to").alias("source_id")).count()
    )
    offered = records.select(
        col("record_id").alias("source_id"),
        struct("page_id", *columns).alias("original"),
    )
    originals = offered.join(
        broadcast_if_small(stored(wanted, "revisited_ids")), "source_id"
    )
    originals = stored(originals.dropDuplicates(["source_id"]), "revisited")
    # Other records join by their own id, which spreads them evenly where a null key would not.
    source_id = when(is_revisit, col("refers_to")).otherwise(col("record_id"))
    keyed = records.withColumn("source_id", source_id)
    joined = join_skewed_groups(keyed, originals, ["source_id"], "count", "left")
    original = when(is_revisit, col("original"))
    filled = {
        name: when(is_revisit, original[name]).otherwise(col(name)) for name in columns
    }
    resolved = joined.withColumns({**filled, "original_page_id": original["page_id"]})
    return resolved.select(*records.columns, "original_page_id")


def _write_package(path: str, rows: Iterable[dict], date: str) -> None:
    index = []
    listing = [{"format": "json-pages-1.0", "id": "pages", "title": "All Pages"}]

    def records() -> Iterator[bytes]:
        offset = 0
        for row in rows:
            record, fields = warc_records.build_page_record(date=date, **row)
            place = {
                "filename": "data.warc.gz",
                "offset": offset,
                "length": len(record),
            }
            index.append(warc_records.format_index_line(fields | place, date).encode())
            listing.append({"url": fields["url"], "ts": date})
            offset += len(record)
            yield record

    system, inner = resolve_filesystem(path)
    system.create_dir(inner.rpartition("/")[0])
    stream = system.open_output_stream(
        inner, compression=None, buffer_size=COALESCED_READ_BYTES
    )
    with stream, zipfile.ZipFile(stream, "w", zipfile.ZIP_STORED) as package:
        resources = [
            _write_member(package, "archive/data.warc.gz", records()),
            _write_member(package, "indexes/index.cdxj", sorted(index)),
            _write_member(package, "pages/pages.jsonl", map(_to_json_line, listing)),
        ]
        manifest = {
            "profile": "data-package",
            "wacz_version": "1.1.1",
            "resources": resources,
        }
        _write_member(package, "datapackage.json", [_to_json_line(manifest)])


def _write_member(package: zipfile.ZipFile, name: str, pieces: Iterable[bytes]) -> dict:
    """Store a member, and return its entry for the package's manifest."""
    digest = sha256()
    with package.open(name, "w", force_zip64=True) as member:
        for piece in pieces:
            member.write(piece)
            digest.update(piece)
    return {
        "name": name.rpartition("/")[2],
        "path": name,
        "hash": f"sha256:{digest.hexdigest()}",
        "bytes": package.getinfo(name).file_size,
    }


def _read_index_entries(path: str) -> Iterator[dict]:
    system, inner = resolve_filesystem(path)
    try:
        with system.open_input_file(inner) as package:
            members = list(zip_directory.iter_members(package))
            indexes = [
                member for member in members if member.name.endswith(INDEX_SUFFIXES)
            ]
            if not indexes:
                raise ValueError("The package has no index")
            archives = {
                member.name.removeprefix("archive/"): (
                    member.data_offset(package),
                    member.size,
                )
                for member in members
                if member.name.startswith("archive/")
                and member.method == zip_directory.STORED
            }
            for index in indexes:
                for line in _read_index_lines(package, index):
                    yield {"path": path, **_parse_index_entry(line, archives)}
    except CORRUPT_DATA_ERRORS as error:
        yield {"path": path, "problem": repr(error)}


def _read_index_lines(
    package: pa.NativeFile, index: zip_directory.Member
) -> Iterator[bytes]:
    pieces, rest = index.content(package), b""
    if index.name.endswith(".gz"):
        pieces = zip_directory.decompress_chunks(pieces, zip_directory.GZIP)
    for piece in chain(pieces, [b"\n"]):
        *lines, rest = (rest + piece).split(b"\n")
        yield from (
            line for line in lines if line.strip() and not line.startswith(b"!meta ")
        )


def _parse_index_entry(line: bytes, archives: dict[str, tuple[int, int]]) -> dict:
    try:
        fields = warc_records.parse_index_line(line)
        start, size = archives.get(fields["filename"], (0, 0))
        offset = int(fields["offset"])
        length = int(fields["length"])
        if not 0 <= offset < offset + length <= size:
            raise ValueError(
                f"No stored member {fields['filename']} holds offset {offset}"
            )
        return {"url": fields.get("url"), "offset": start + offset, "length": length}
    except CORRUPT_DATA_ERRORS as error:
        return {"problem": repr(error)}


def _read_coalesced_records(path: str, entries: Iterable[dict]) -> Iterator[dict]:
    """The records of ``entries``, with one read for all that follow each other directly."""
    runs: list[list[dict]] = []
    end = None
    for entry in entries:
        if entry["offset"] != end:
            runs.append([])
        runs[-1].append(entry)
        end = entry["offset"] + entry["length"]

    system, inner = resolve_filesystem(path)
    with system.open_input_file(inner) as package:
        for run in runs:
            size = sum(entry["length"] for entry in run)
            data = pa.BufferReader(package.read_at(size, run[0]["offset"]))
            for entry in run:
                try:
                    yield entry | warc_records.parse_record(data.read(entry["length"]))
                except CORRUPT_DATA_ERRORS as error:
                    yield entry | {"problem": repr(error)}


def _to_json_line(value: dict) -> bytes:
    return json.dumps(value).encode() + b"\n"


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return chain.from_iterable(batch.to_pylist() for batch in batches)


def _to_record_batch(rows: Iterable[dict], columns: StructType) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(list(rows), to_arrow_schema(columns))
