"""Named tables and views in Spark's catalog, stored as Parquet."""

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, lower
from pyspark.sql.types import StructType

from kerbstone.functions.quoting import quote_name, quote_string_literal
from kerbstone.operators.ordering import range_partition_and_sort
from kerbstone.schemas import schema
from kerbstone.session import run_in_parallel, create_local_dataframe
from kerbstone.sources import files
from kerbstone.sources.lake import MAX_ROWS_PER_FILE, PartitionedDataset
from kerbstone.workspace import get_shared_dir, generate_unique_name

TABLE_COLUMN = "warehouse_table"


class Warehouse:
    """A catalog database whose tables are stored in ``<location>/warehouse_table=<name>``.

    This layout lets a single job write many tables. Table definitions are stored with the data, so
    later sessions can find the tables without a persistent metastore. Names are case-insensitive.
    """

    def __init__(self, spark: SparkSession, database: str, location: str) -> None:
        self.spark = spark
        self.database = database
        self.location = files.qualify_path(spark, location)
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quote_name(database)} "
            f"LOCATION {quote_string_literal(self.location)}"
        )

    @classmethod
    def scratch(cls, spark: SparkSession, name_prefix: str) -> "Warehouse":
        """Create an empty, uniquely named warehouse in the shared directory."""
        database = generate_unique_name(name_prefix)
        return cls(spark, database, f"{get_shared_dir(spark)}/{database}")

    def section(self, name: str) -> "Warehouse":
        """Return the child warehouse ``<database>_<name>``, stored under this one's location."""
        return Warehouse(
            self.spark, f"{self.database}_{name}", f"{self.location}/{name}"
        )

    def identifier(self, name: str) -> str:
        """Return the qualified name of a table or view, quoted for use in SQL."""
        return f"{quote_name(self.database)}.{quote_name(name)}"

    def folder(self, name: str) -> str:
        """Return a table's data directory."""
        return f"{self.location}/{TABLE_COLUMN}={name.lower()}"

    def stored_tables(self) -> list[str]:
        """List the lowercase names of the tables stored in this warehouse."""
        return list(files.list_partition_paths(self.spark, self.location, TABLE_COLUMN))

    def has(self, name: str) -> bool:
        """Return whether a table or view with this name exists."""
        return self._in_catalog(name) or bool(self._saved_definition(name))

    def attach(self, name: str) -> str:
        """Register a table from an earlier session in the catalog and return its qualified name."""
        if not self._in_catalog(name) and (definition := self._saved_definition(name)):
            self._register(name, definition)
        return self.identifier(name)

    def table(self, name: str) -> DataFrame:
        """Read a table or view by name."""
        return self.spark.table(self.attach(name))

    def stack(self, names: Iterable[str], output_schema: StructType) -> DataFrame:
        """Union the ``output_schema`` columns of the named tables, skipping missing tables."""
        dfs = [
            self.table(name).select(output_schema.names)
            for name in names
            if self.has(name)
        ]
        return (
            reduce(DataFrame.union, dfs)
            if dfs
            else create_local_dataframe(self.spark, [], output_schema)
        )

    def append(self, name: str, df: DataFrame) -> None:
        """Append ``df`` to a table, creating it if needed. Repeating the call duplicates rows."""
        if self.has(name):
            df.select(self.table(name).columns).write.insertInto(self.identifier(name))
        else:
            self.replace_table(name, df)

    def replace_table(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        cluster_by: Sequence[str] = (),
    ) -> DataFrame:
        """Create or replace a table and return it.

        Filters on ``partition_by`` prune partitions. Files are sorted by ``cluster_by`` and cover
        disjoint ranges, so filters on it skip row groups. A large partition is written by multiple
        tasks, in proportion to its row count. Unless the schema or partitioning changes, the old
        rows are kept until all new rows are written.
        """
        if partition_by or cluster_by:
            df = range_partition_and_sort(df, [*partition_by, *cluster_by])
        definition = _serialize_table_definition(df.schema, partition_by)
        if definition == self._saved_definition(name):
            tagged_df = df.withColumn(TABLE_COLUMN, lit(name))
            self.replace_partitions(tagged_df, partition_by, [(name,)])
            return self.table(name)
        df.write.format("parquet").mode("overwrite").partitionBy(
            *partition_by
        ).saveAsTable(
            self.identifier(name),
            path=self.folder(name),
            partitionOverwriteMode="static",
            maxRecordsPerFile=MAX_ROWS_PER_FILE,
        )
        files.write_text(self.spark, self._definition_path(name), definition)
        return self.table(name)

    def replace_partitions(
        self,
        df: DataFrame,
        partition_by: Sequence[str],
        scope: Sequence[Sequence],
        sort_by: Sequence[str] = (),
    ) -> None:
        """Write to multiple tables in one job, routing each row by its ``warehouse_table`` value.

        ``scope`` lists what to replace in existing tables, as ``(table, *partition values)``. The
        rest of each table is kept, and the write is idempotent. Without ``partition_by``, whole
        tables are replaced. Each partition's files are sorted by ``sort_by``.
        """
        df = df.withColumn(TABLE_COLUMN, lower(TABLE_COLUMN))
        if sort_by:
            # Sort last, partition columns first, so the writer does not re-sort and reorder ties.
            df = df.orderBy(TABLE_COLUMN, *partition_by, *sort_by)
        scope = [(name.lower(), *values) for name, *values in scope]
        dataset = PartitionedDataset(
            self.spark, self.location, df.schema, [TABLE_COLUMN, *partition_by]
        )
        dataset.replace_partitions(df, scope)
        definition = _serialize_table_definition(
            df.drop(TABLE_COLUMN).schema, partition_by
        )
        replaced_tables = {name for name, *_ in scope}
        written_tables = [
            name
            for name in self.stored_tables()
            if name in replaced_tables or not self.has(name)
        ]

        def register_table(name: str) -> None:
            files.write_text(self.spark, self._definition_path(name), definition)
            self._register(name, definition)

        run_in_parallel(self.spark, register_table, written_tables)

    def replace_view(self, name: str, query: str) -> DataFrame:
        """Create or replace a view from a SQL query and return it."""
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.identifier(name)} AS {query}")
        return self.table(name)

    def replace_external_table(
        self,
        name: str,
        pattern: str,
        table_schema: StructType,
        file_format: str = "parquet",
        options: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Create or replace an external table over the files matching ``pattern`` and return it.

        The files are left in place, even when the table is replaced or dropped.
        """
        self.spark.sql(f"DROP TABLE IF EXISTS {self.identifier(name)}")
        path = files.qualify_path(self.spark, pattern)
        return self.spark.catalog.createTable(
            self.identifier(name), path, file_format, table_schema, **(options or {})
        )

    def _in_catalog(self, name: str) -> bool:
        return self.spark.catalog.tableExists(self.identifier(name))

    def _definition_path(self, name: str) -> str:
        return f"{self.location}/_definitions/{name.lower()}.json"

    def _saved_definition(self, name: str) -> str:
        path = self._definition_path(name)
        return (
            files.read_text(self.spark, path) if files.exists(self.spark, path) else ""
        )

    def _register(self, name: str, definition: str) -> None:
        table = self.identifier(name)
        metadata = json.loads(definition)
        partition_columns = ", ".join(map(quote_name, metadata["partition_by"]))
        partition_clause = (
            f"PARTITIONED BY ({partition_columns})" if partition_columns else ""
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table} ({metadata['columns']}) USING parquet "
            f"{partition_clause} LOCATION {quote_string_literal(self.folder(name))}"
        )
        if partition_columns:
            self.spark.catalog.recoverPartitions(table)
        else:
            self.spark.catalog.refreshTable(table)


def run_sql_with_views(
    spark: SparkSession,
    query: str,
    args: Mapping[str, object] | None = None,
    **views: DataFrame,
) -> DataFrame:
    """Register ``views`` as temp views and run ``query``, binding ``:name`` markers to ``args``."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(query, args=dict(args or {}))


def _serialize_table_definition(
    table_schema: StructType, partition_by: Sequence[str]
) -> str:
    return json.dumps(
        {"columns": schema(table_schema).toDDL(), "partition_by": list(partition_by)}
    )
