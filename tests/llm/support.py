"""Small synthetic corpora and the edge-case rows that every operator must handle."""

import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import assert_rows_equal, create_df

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "document leader fingerprint recipe chunks block bit bytes start end label score clauses words "
    "term segment phrase origin anchor span kept token_ids findings log_weight count page payload"
).split()


def generate_text(seed: int, num_words: int, vocab_size: int = 5000) -> str:
    """Generate deterministic pseudo-random text."""
    rng = random.Random(seed)
    words = (f"w{rng.randrange(vocab_size):x}é" for _ in range(num_words))
    return " ".join(word[: rng.randint(4, 6)] for word in words)


def make_edge_case_documents(long_words: int = 60_000) -> list[tuple]:
    """Return rows covering null and blank text, null IDs, duplicate rows and IDs, and long text."""
    return [
        (-7, None),
        (901, ""),
        (902, " \t\n"),
        (903, "One"),
        (None, generate_text(901, 40)),
        (None, None),
        (904, generate_text(902, 40)),
        (904, generate_text(902, 40)),
        (905, generate_text(903, 40)),
        (905, generate_text(904, 40)),
        (906, "nul\x00 İstanbul ẞ 😀 no\u00a0break\r\n"),
        (2**62, generate_text(905, long_words)),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names could collide with an operator's internal ones, and repartition."""
    return df.withColumns(
        {name: lit(name) for name in [*CONFLICTING_COLUMNS, "a.b"]}
    ).repartition(3)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a corpus DataFrame from ``(doc_id, text)`` rows."""
    return with_conflicting_columns(
        create_df(spark, "doc_id bigint, text string", rows)
    )


def create_pages_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a pages DataFrame from ``(page_id, url, html)`` rows."""
    return with_conflicting_columns(
        create_df(spark, "page_id bigint, url string, html string", rows)
    )


def read_table_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a Parquet table in ``data_dir`` as row tuples."""
    table = pq.read_table(Path(data_dir, f"{table_name}.parquet"))
    return list(zip(*(table[column].to_pylist() for column in columns)))


def assert_equals_sql(
    actual: DataFrame, sql: str, data_dir: str, table_name: str
) -> None:
    """Assert that ``actual`` has the columns and rows DuckDB returns for ``sql`` over one table."""
    with duckdb.connect() as connection:
        connection.read_parquet(
            str(Path(data_dir, f"{table_name}.parquet"))
        ).create_view(table_name)
        expected = connection.sql(sql)
        assert actual.columns == expected.columns
        assert_rows_equal(actual, expected.fetchall())
