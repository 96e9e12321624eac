"""Helpers shared by the tests."""

import datetime as dt
import math
import os
import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from kerbstone.session import create_local_dataframe
from kerbstone.sources.inputs import TABLE_SCHEMAS
from kerbstone.sources.warehouse import Warehouse
from kerbstone.workspace import generate_unique_name


class SimulatedCrash(Exception):
    """Raised to simulate an application crash in the middle of a job."""


@contextmanager
def stopping_at(
    target_class: type, method_name: str, when: Callable | None = None
) -> Iterator[None]:
    """Patch a method to raise ``SimulatedCrash`` and assert that the block raises it.

    If ``when`` is given, only calls whose arguments satisfy that predicate raise.
    """
    original = getattr(target_class, method_name)

    def inject_crash(*args):
        if when is None or when(*args):
            raise SimulatedCrash
        return original(*args)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(target_class, method_name, inject_crash)
        yield


def create_warehouse(spark: SparkSession, directory: Path) -> Warehouse:
    """Create a warehouse in ``directory`` with a unique name that is not yet in the catalog."""
    return Warehouse(spark, generate_unique_name("test"), str(directory))


def get_data_dir(name: str) -> str:
    """Return the path to a directory of input tables under ``TEST_DATA_DIR``."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def create_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable
) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    normalized_rows = (
        [*map(row.get, schema.names)] if isinstance(row, dict) else row for row in rows
    )
    return create_local_dataframe(spark, normalized_rows, schema)


def at(text: str) -> dt.datetime:
    """Parse an ISO 8601 string into a wall-clock datetime."""
    return dt.datetime.fromisoformat(text)


def parse_date(text: str) -> dt.date:
    """Parse an ISO 8601 string into a date."""
    return dt.date.fromisoformat(text)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples with nulls first, selecting only ``columns`` if given."""
    table = (df.select(*columns) if columns else df).toArrow()
    return _sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def assert_rows_equal(actual_df: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that rows match in any order, with a tolerance for floating-point summation order."""
    actual_rows = collect_sorted_rows(actual_df)
    expected_rows = _sort_rows(map(tuple, expected))
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with the tables in ``data_dir`` registered as views."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        pattern = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(pattern)).create_view(name)
    return connection


def assert_matches_sql(actual_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the columns and rows match the result of running ``sql`` in DuckDB."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        assert actual_df.columns == expected.columns
        assert_rows_equal(actual_df, expected.fetchall())


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def get_scan_metric(df: DataFrame, name: str) -> int:
    """Execute a simple scan and return the named metric from its scan node."""
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply(name).value()


def get_data_file_mtimes(directory: Path | str) -> dict[str, int]:
    """Return modification times of non-hidden files under ``directory``, by relative path."""
    root = Path(str(directory).removeprefix("file:"))
    return {
        str(path.relative_to(root)): path.stat().st_mtime_ns
        for path in sorted(root.rglob("*"))
        if path.is_file()
        and not any(part[0] in "._" for part in path.relative_to(root).parts)
    }


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(value: object) -> tuple:
        if isinstance(value, float):
            return (2, 0) if math.isnan(value) else (1, float(f"{value:.9g}"))
        return (0, 0) if value is None else (1, value)

    return sorted(rows, key=lambda row: [sort_key(value) for value in row])


def _values_equal(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, (float, int)):
        both_nan = math.isnan(one) and math.isnan(other)
        return both_nan or math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other
