"""Tests for CSV I/O, exports, downloads and the shared directory."""

import gzip
import hashlib
import io
import urllib.error
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, greatest, lit, when, xxhash64

from kerbstone import workspace
from kerbstone.schemas import DOUBLE, LONG, STRING, TIMESTAMP_NTZ, schema
from kerbstone.sources import delimited, exports
from tests.odd_rows import EDGE_CASE_TEXTS
from tests.support import (
    assert_rows_equal,
    at,
    get_data_file_mtimes,
    create_df,
    collect_sorted_rows,
)


def test_appended_csv_reads_back_unchanged(spark, tmp_path):
    csv_schema = schema(text=STRING, number=LONG, amount=DOUBLE, time=TIMESTAMP_NTZ)
    timestamp = at("2019-03-10 02:30:00.000001")
    rows = [
        (text, 2**62 + 1, 0.1 + 0.2, timestamp)
        for text in [*EDGE_CASE_TEXTS, "007", "x" * 9000]
    ]
    rows.append((None, None, None, None))
    delimited.write_csv(create_df(spark, csv_schema, rows[:5]), str(tmp_path))
    delimited.write_csv(
        create_df(spark, csv_schema, rows[5:]), str(tmp_path), compression="gzip"
    )
    assert_rows_equal(
        delimited.read_csv(spark, str(tmp_path), csv_schema, multi_line=True), rows
    )


def test_read_csv_supports_inferred_and_explicit_schemas(spark, tmp_path):
    path = tmp_path / "figures.csv.gz"
    path.write_bytes(gzip.compress(b"code;place;name\r\n007;264.0;a\r\n8;;b\r\n"))
    inferred_df = delimited.read_csv(spark, str(path), sep=";")
    assert inferred_df.dtypes == [
        ("code", "int"),
        ("place", "double"),
        ("name", "string"),
    ]
    csv_schema = schema(code=STRING, place=LONG, name=DOUBLE)
    explicit_df = delimited.read_csv(spark, [str(path)], csv_schema, sep=";")
    assert_rows_equal(explicit_df, [("007", 264, None), ("8", None, None)])


def test_read_lines_returns_byte_offsets_across_file_splits(spark, configure, tmp_path):
    configure("spark.sql.files.maxPartitionBytes", "200")
    expected = []
    for file_name, line_ending in [("a b+c.csv", "\n"), ("windows.csv", "\r\n")]:
        content = b""
        for line in [
            "header",
            "",
            *(f"é{number}" * (number % 4) for number in range(150)),
        ]:
            expected.append((file_name, len(content), line))
            content += (line + line_ending).encode()
        (tmp_path / file_name).write_bytes(content)
    assert_rows_equal(delimited.read_lines(spark, str(tmp_path)), expected)


def test_read_body_lines_skips_only_first_line_of_each_file(spark, configure, tmp_path):
    configure("spark.sql.files.maxPartitionBytes", "200")
    configure("spark.sql.files.openCostInBytes", "1")
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    bodies = [
        [f"{size} {row}" for row in range(size)] + ["header"] for size in (0, 1, 2, 150)
    ]
    for file_index, body in enumerate(bodies):
        (tmp_path / f"{file_index}.csv").write_text("\n".join(["header", *body]))
    assert_rows_equal(
        delimited.read_body_lines(spark, str(tmp_path)), zip(sum(bodies, []))
    )


def test_write_balanced_files_overwrites_existing_output(spark, tmp_path):
    exports.write_balanced_files(spark.range(5), str(tmp_path), 2)
    exports.write_balanced_files(spark.range(1200, numPartitions=2), str(tmp_path), 12)
    row_counts = [
        pq.read_metadata(tmp_path / name).num_rows
        for name in get_data_file_mtimes(tmp_path)
    ]
    assert row_counts == [100] * 12


@pytest.mark.parametrize("files_per_range", [exports.FILES_PER_RANGE, 2])
def test_write_sorted_orders_rows_globally_across_files(
    spark, monkeypatch, tmp_path, files_per_range
):
    monkeypatch.setattr(exports, "FILES_PER_RANGE", files_per_range)
    sort_key = when(col("id") >= 10, greatest(xxhash64("id") % 50, lit(0)))
    exports.write_sorted(
        spark.range(2000).withColumn("key", sort_key), str(tmp_path), ["key"], 6
    )
    written_rows = pq.read_table(
        [tmp_path / name for name in get_data_file_mtimes(tmp_path)]
    ).to_pylist()
    keys = [row["key"] for row in written_rows]
    expected_dirs = [f"sort_range={task // files_per_range:06}" for task in range(6)]
    assert [
        name.partition("/")[0] for name in get_data_file_mtimes(tmp_path)
    ] == expected_dirs
    assert keys == [None] * 10 + sorted(keys[10:])
    numbered_rows = collect_sorted_rows(
        exports.read_sorted(spark, str(tmp_path), "place"), "place", "id"
    )
    assert numbered_rows == [
        (row_number, row["id"]) for row_number, row in enumerate(written_rows, start=1)
    ]


class FakeResponse(io.BytesIO):
    """Fake HTTP response that reports ``length`` bytes remaining after its content is read."""

    def __init__(self, content, length=0):
        super().__init__(content)
        self.length = length
        self.headers = {"ETag": "first"}


def test_shared_dir_uses_session_config(spark):
    shared_dir = workspace.get_shared_dir(spark)
    assert shared_dir == spark.conf.get("spark.checkpoint.dir", shared_dir).rstrip("/")
    assert workspace.generate_scratch_path(
        spark, "a"
    ) != workspace.generate_scratch_path(spark, "a")


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(
        master="local-cluster[2,1,1024]", getCheckpointDir=lambda: None
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
