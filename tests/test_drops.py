"""Tests for reading CSV files from a landing zone. All corrupt files are synthetic."""

import gzip

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import spark_partition_id

from kerbstone.schemas import LONG, STRING, schema
from kerbstone.sources.delimited import write_csv
from kerbstone.sources.drops import CsvLandingZone
from tests.odd_rows import EDGE_CASE_TEXTS
from tests.support import assert_rows_equal, create_df, collect_sorted_rows

COLUMNS = schema(row_id=LONG, note=STRING)
JOB_FAILURE_EXCEPTIONS = (Py4JJavaError, PySparkException)

parametrize_multi_line = pytest.mark.parametrize("multi_line", [False, True])


def test_reads_only_requested_files(spark, tmp_path):
    (tmp_path / "good [one].csv.gz").write_bytes(gzip.compress(b"row_id,note\n1,a\n"))
    (tmp_path / "broken.csv.gz").write_bytes(b"not gzip at all")
    landing_zone = CsvLandingZone(spark, str(tmp_path), COLUMNS)
    assert_rows_equal(
        landing_zone.read(["good [one].csv.gz"]), [(1, "a", "good [one].csv.gz", None)]
    )
    assert list(landing_zone.problems(["good [one].csv.gz", "broken.csv.gz"])) == [
        "broken.csv.gz"
    ]


@parametrize_multi_line
def test_maps_columns_by_header_across_files_and_partition_dirs(
    spark, tmp_path, multi_line
):
    (tmp_path / "january.csv").write_text('\ufeffNOTE,extra,"RowID"\r\na,x,1.0\r\n')
    (tmp_path / "source_file=feb%3A 1.csv").mkdir()
    for row_id in (2, 3):
        (tmp_path / f"source_file=feb%3A 1.csv/{row_id}.csv").write_text(
            f"row_id,note\n{row_id},"
        )
    landing_zone = CsvLandingZone(spark, str(tmp_path), COLUMNS, multi_line)
    assert collect_sorted_rows(landing_zone.versions(), "source_file") == [
        ("feb: 1.csv",),
        ("january.csv",),
    ]
    expected = [
        (1, "a", "january.csv"),
        (2, None, "feb: 1.csv"),
        (3, None, "feb: 1.csv"),
    ]
    assert_rows_equal(landing_zone.read().drop("malformed_line"), expected)


@parametrize_multi_line
def test_csv_round_trip_preserves_values(spark, tmp_path, multi_line):
    texts = [
        None,
        'x"' * 20_000,
        *(t for t in EDGE_CASE_TEXTS if multi_line or "\n" not in t),
    ]
    write_csv(create_df(spark, COLUMNS, enumerate(texts)), str(tmp_path))
    result_df = CsvLandingZone(spark, str(tmp_path), COLUMNS, multi_line).read()
    assert_rows_equal(result_df.select(COLUMNS.names), enumerate(texts))


@parametrize_multi_line
def test_mismatched_part_file_header_fails_read(spark, tmp_path, multi_line):
    (tmp_path / "source_file=a").mkdir()
    (tmp_path / "source_file=a/1.csv").write_text("row_id,note\n1,2\n")
    (tmp_path / "source_file=a/2.csv").write_text("note,row_id\n3,4\n")
    with pytest.raises(JOB_FAILURE_EXCEPTIONS):
        CsvLandingZone(spark, str(tmp_path), COLUMNS, multi_line).read().collect()


def test_isolates_malformed_lines_and_splits_uncompressed_file(
    spark, configure, tmp_path
):
    configure("spark.sql.files.maxPartitionBytes", "8000")
    malformed_lines = ['6,"open', '7,"a"b', "8", "9" + "," * 21_000]
    valid_lines = [f'{row_id},"a,b"' for row_id in range(1000)]
    (tmp_path / "a.csv").write_text(
        "\n".join(
            ["row_id,note", *valid_lines[:5], *malformed_lines, "", *valid_lines[5:]]
        )
    )
    df = CsvLandingZone(spark, str(tmp_path / "a.csv"), COLUMNS).read()
    expected = [(n, "a,b", None) for n in range(1000)] + [
        (None, None, line) for line in malformed_lines
    ]
    assert_rows_equal(df.drop("source_file"), expected)
    assert len(set(collect_sorted_rows(df.select(spark_partition_id())))) > 1


@pytest.mark.parametrize("stray", ['"6,open', '6,"open'])
def test_unclosed_quote_fails_multi_line_read(spark, tmp_path, stray):
    (tmp_path / "a.csv").write_text(f"row_id,note\n5,a\n{stray}\n7,b\n8,c\n")
    with pytest.raises(JOB_FAILURE_EXCEPTIONS):
        CsvLandingZone(spark, str(tmp_path), COLUMNS, multi_line=True).read().count()
