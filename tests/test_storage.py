"""Tests for data lake datasets, ledgers, warehouse tables and databases."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error, xxhash64

from kerbstone.schemas import LONG, STRING, schema
from kerbstone.sources import files
from kerbstone.sources.lake import PartitionedDataset
from kerbstone.sources.warehouse import Warehouse, run_sql_with_views
from kerbstone.workspace import generate_unique_name
from tests.support import (
    assert_rows_equal,
    get_data_file_mtimes,
    create_df,
    create_warehouse,
    stopping_at,
    collect_sorted_rows,
)

COLUMNS = schema(part=STRING, key=LONG, value=STRING)


@pytest.fixture
def dataset(spark, tmp_path):
    partitioned_dataset = PartitionedDataset(
        spark, str(tmp_path / "data"), COLUMNS, ["part"]
    )
    assert partitioned_dataset.read().isEmpty()
    rows = [("a", 1, "old"), ("a", 2, "old"), ("b: 1/2", 3, "old"), ("c", 4, "old")]
    partitioned_dataset.replace_partitions(create_df(spark, COLUMNS, rows))
    return partitioned_dataset


def test_replace_partitions_overwrites_or_clears_only_target_partitions(spark, dataset):
    versions_before = dict(collect_sorted_rows(dataset.versions()))
    dataset.replace_partitions(
        create_df(spark, COLUMNS, [("a", 9, "new")]), [("a",), ("b: 1/2",)]
    )
    assert_rows_equal(dataset.read(), [("a", 9, "new"), ("c", 4, "old")])
    assert set(collect_sorted_rows(dataset.versions())) & versions_before.items() == {
        ("c", versions_before["c"])
    }


def test_failed_write_preserves_existing_partition(spark, dataset):
    failing_df = spark.range(9).select(
        lit("a"), "id", raise_error("made up").cast("string")
    )
    with pytest.raises(PySparkException):
        dataset.replace_partitions(failing_df.toDF(*COLUMNS.names), [("a",)])
    assert dataset.read().count() == 4


def test_upsert_rewrites_only_affected_partitions(spark, dataset):
    mtimes_before = get_data_file_mtimes(f"{dataset.path}/part=c")
    dataset.upsert(
        create_df(spark, COLUMNS, [("a", 2, "new"), ("d", 5, "new")]), ["key"]
    )
    expected = [(1, "old"), (2, "new"), (3, "old"), (4, "old"), (5, "new")]
    assert collect_sorted_rows(dataset.read(), "key", "value") == expected
    assert get_data_file_mtimes(f"{dataset.path}/part=c") == mtimes_before
    assert not get_data_file_mtimes(f"{dataset.path}/_staging")


def test_upsert_moves_staged_files_without_rewriting(spark, dataset):
    with stopping_at(files, "move"):
        dataset.upsert(create_df(spark, COLUMNS, [("a", 2, "new")]), ["key"])
    staged_files = {
        name.partition("/")[2]
        for name in get_data_file_mtimes(f"{dataset.path}/_staging")
    }
    dataset.upsert(create_df(spark, COLUMNS, []), ["key"])
    assert staged_files and staged_files < set(get_data_file_mtimes(dataset.path))


def test_interrupted_upsert_recovers_without_data_loss(spark, dataset):
    updates_df = create_df(spark, COLUMNS, [("a", 2, "new")])
    with stopping_at(files, "move"):
        dataset.upsert(updates_df, ["key"])
    assert dataset.read().count() == 2

    dataset.upsert(updates_df, ["key"])
    assert collect_sorted_rows(dataset.read().filter("part = 'a'"), "key", "value") == [
        (1, "old"),
        (2, "new"),
    ]
    dataset.upsert(create_df(spark, COLUMNS, [("a", 1, "newer")]), ["key"])
    dataset.upsert(updates_df.limit(0), ["key"])
    assert collect_sorted_rows(dataset.read().filter("part = 'a'"), "key", "value") == [
        (1, "newer"),
        (2, "new"),
    ]


def test_appended_and_replaced_tables_are_discovered_by_new_catalog(spark, tmp_path):
    df = create_df(spark, "key long, code string", [(1, "007")])
    warehouse = create_warehouse(spark, tmp_path)
    warehouse.append("Plain", df)
    warehouse.append("plain", df)
    warehouse.replace_table(
        "parted", create_df(spark, df.schema, [(2, "gone")]), ["code"]
    )
    warehouse.replace_table("parted", df, ["code"])

    reopened_warehouse = create_warehouse(spark, tmp_path)
    reopened_warehouse.append("parted", df)
    assert reopened_warehouse.stored_tables() == ["parted", "plain"]
    assert_rows_equal(
        reopened_warehouse.stack(["plain", "parted", "absent"], df.schema),
        [(1, "007")] * 4,
    )


def test_replace_table_preserves_data_on_failure_and_clusters_output(spark, tmp_path):
    warehouse = create_warehouse(spark, tmp_path)

    def rebuild_table(key_expr, parts):
        df = spark.range(400).select(
            key_expr.alias("key"), (col("id") % parts).alias("part")
        )
        return warehouse.replace_table("numbers", df, ["part"], ["key"])

    rebuild_table(col("id"), parts=3)
    with pytest.raises(PySparkException):
        rebuild_table(raise_error("made up").cast("long"), parts=3)
    assert warehouse.table("numbers").count() == 400

    assert collect_sorted_rows(
        rebuild_table(xxhash64("id"), 2).groupBy("part").count()
    ) == [(0, 200), (1, 200)]
    for file_name in get_data_file_mtimes(tmp_path):
        keys = pq.ParquetFile(tmp_path / file_name).read()["key"].to_pylist()
        assert keys == sorted(keys)


def test_replace_partitions_writes_multiple_tables(spark, tmp_path):
    warehouse = create_warehouse(spark, tmp_path)
    input_schema = "warehouse_table string, key long, part int"
    initial_df = create_df(
        spark, input_schema, [("One", 1, 1), ("One", 2, 2), ("two", 3, 1)]
    )
    warehouse.replace_partitions(initial_df, ["part"], [])
    assert warehouse.table("one").count() == 2
    replacement_df = create_df(spark, input_schema, [("One", 4, 2), ("One", 5, 3)])
    warehouse.replace_partitions(
        replacement_df, ["part"], [("One", 2), ("One", 3), ("two", 1)]
    )
    assert_rows_equal(warehouse.table("one"), [(1, 1), (4, 2), (5, 3)])
    assert warehouse.table("two").isEmpty()


def test_warehouse_path_supports_special_characters(spark, tmp_path):
    warehouse = Warehouse(
        spark, generate_unique_name("test"), str(tmp_path / "it's here")
    )
    df = create_df(spark, "warehouse_table string, key long, part int", [("one", 1, 1)])
    warehouse.replace_partitions(df, ["part"], [])
    assert_rows_equal(warehouse.replace_table("copy", warehouse.table("one")), [(1, 1)])


def test_run_sql_with_views_queries_named_dataframes(spark):
    query = """WITH high AS (SELECT id FROM numbers WHERE id > :least)
               SELECT id FROM high WHERE id = (SELECT min(id) FROM high)"""
    assert_rows_equal(
        run_sql_with_views(spark, query, {"least": 2}, numbers=spark.range(9)), [(3,)]
    )
