import gzip
import io
import json
import zipfile
from hashlib import sha256

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, count

from kerbstone.llm import queries, sql, zip_directory
from kerbstone.llm.web_archives import (
    read_index,
    read_records,
    resolve_revisits,
    write_packages,
)
from tests.llm.support import assert_equals_sql, create_pages_df, generate_text
from tests.support import assert_rows_equal, create_df, collect_sorted_rows


def write_third_party_package(
    path, index_name, compress_index=bytes, warc_method=zipfile.ZIP_STORED
):
    """Write a simulated third-party WACZ package with one plain and one gzipped WARC member."""
    header_template = b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Target-URI: <u%d>\r\nContent-Length: 2\r\n"
    members = {"a.warc": header_template % 1 + b"\r\nhi\r\n\r\n"}
    members["b.warc.gz"] = gzip.compress(header_template % 2 + b"\r\nho\r\n\r\n")
    index_entries = (
        {"filename": n, "offset": "3", "length": str(len(r))}
        for n, r in members.items()
    )
    index = "!meta 0 {}\n" + "\n".join(
        f"key 2020 {json.dumps(entry)}" for entry in index_entries
    )
    with zipfile.ZipFile(path, "w") as package:
        package.comment = (
            b"PK\x05\x06 is also in this comment, which is long enough to pass for it"
        )
        package.writestr(
            index_name, compress_index(index.encode()), zipfile.ZIP_DEFLATED
        )
        for name, content in members.items():
            package.writestr(f"archive/{name}", b"\r\n\n" + content, warc_method)
    return (str(path),)


def test_query_matches_sql(spark, odd_corpus):
    actual_df = queries.web_archive_round_trip(spark, odd_corpus)
    assert_equals_sql(actual_df, sql.ARCHIVED_PAGES, odd_corpus, "pages")


def test_edge_case_pages_round_trip_byte_for_byte(spark, tmp_path, no_broadcast):
    large_text = "é" * 500
    small_text = "é" * 499 + "x"
    warc_like_text = "\r\n\r\nWARC/1.1\r\n\r\n\x00"
    very_long_text = generate_text(1, 1_500_000)
    rows = [
        (1, "http://a.example/ü x", large_text, 7),
        (None, "http://a.example/\r\nPage-ID: 5", large_text, 7),
        (7, None, large_text, None),
        (7, None, large_text, None),
        (2, "", small_text, None),
        (3, "b", small_text, None),
        (4, "c", None, None),
        (5, "d", warc_like_text, None),
        (6, "e", very_long_text, None),
    ]
    pages_df = create_pages_df(spark, [row[:3] for row in rows])
    packages_df = write_packages(pages_df, str(tmp_path), records_per_package=2)
    assert packages_df.count() >= 5
    records_df = resolve_revisits(read_records(read_index(packages_df)))
    expected = [(row[0], (row[2] or "").encode(), row[3], None) for row in rows]
    assert_rows_equal(
        records_df.select("page_id", "payload", "original_page_id", "problem"), expected
    )


def test_package_is_interoperable_and_supports_index_filtering(spark, tmp_path):
    rows = [
        (page_id, f"http://www.site.example/{page_id}", f"page {page_id}")
        for page_id in range(5)
    ]
    packages_df = write_packages(
        create_pages_df(spark, rows).coalesce(1), str(tmp_path)
    )
    with zipfile.ZipFile(next(tmp_path.glob("*.wacz"))) as package:
        for resource in json.loads(package.read("datapackage.json"))["resources"]:
            assert resource["hash"].endswith(
                sha256(package.read(resource["path"])).hexdigest()
            )
        assert (
            gzip.decompress(package.read("archive/data.warc.gz")).count(b"WARC/1.1\r\n")
            == 5
        )
        assert package.read("indexes/index.cdxj").startswith(b"example,site)/0 20")
    filtered_index_df = read_index(packages_df).filter(col("url").rlike("/[13]$"))
    assert collect_sorted_rows(read_records(filtered_index_df), "payload") == [
        (b"page 1",),
        (b"page 3",),
    ]


def test_reads_third_party_zip64_packages_with_compressed_indexes(
    spark, tmp_path, monkeypatch
):
    paths = [write_third_party_package(tmp_path / "plain.wacz", "indexes/index.cdx")]
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
    paths += [
        write_third_party_package(
            tmp_path / "wide.wacz", "indexes/index.cdx.gz", gzip.compress
        )
    ]
    assert (
        zip_directory.ZIP64_EOCD_RECORD.signature
        in (tmp_path / "wide.wacz").read_bytes()
    )
    records_df = read_records(
        read_index(create_df(spark, "path string", [*paths, *paths, (None,)]))
    )
    assert_rows_equal(
        records_df.select("url", "payload"), [("u1", b"hi"), ("u2", b"ho")] * 2
    )


def test_reports_corruption_and_still_reads_valid_records(spark, tmp_path):
    truncated, corrupted, deflated = (
        tmp_path / name for name in ("cut", "flipped", "deflated")
    )
    paths = [
        write_third_party_package(path, "indexes/i.cdxj")
        for path in (truncated, corrupted)
    ]
    paths += [
        write_third_party_package(
            deflated, "indexes/i.cdxj", warc_method=zipfile.ZIP_DEFLATED
        )
    ]
    truncated.write_bytes(truncated.read_bytes()[:-100])
    corrupted.write_bytes(corrupted.read_bytes().replace(b"WARC/1.0", b"XXXX/1.0"))
    records_df = read_records(read_index(create_df(spark, "path string", paths)))
    counts_df = records_df.groupBy("path").agg(count("payload"), count("problem"))
    assert_rows_equal(
        counts_df,
        [(str(truncated), 0, 1), (str(corrupted), 1, 1), (str(deflated), 0, 2)],
    )


def test_empty_table_produces_no_packages(spark, tmp_path):
    packages_df = write_packages(create_pages_df(spark, []), str(tmp_path))
    assert resolve_revisits(read_records(read_index(packages_df))).isEmpty()


def test_reads_archive_exceeding_standard_zip_member_limit():
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as package:
        for i in range(66_000):
            package.writestr(f"é{i}", str(i))
    archive = pa.BufferReader(buffer.getvalue())
    *_, last = members = list(zip_directory.iter_members(archive))
    assert (len(members), last.name, list(last.content(archive))) == (
        66_000,
        "é65999",
        [b"65999"],
    )


def test_decompression_raises_on_truncated_stream():
    compressed = gzip.compress(b"a" * 5_000_000) + gzip.compress(b"b")
    assert (
        len(b"".join(zip_directory.decompress_chunks([compressed], zip_directory.GZIP)))
        == 5_000_001
    )
    with pytest.raises(ValueError):
        list(zip_directory.decompress_chunks([compressed[:-3]], zip_directory.GZIP))
