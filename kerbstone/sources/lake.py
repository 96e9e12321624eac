"""Partitioned data lake datasets with idempotent writes."""

import json
import logging
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from kerbstone.functions.quoting import quote_string_literal
from kerbstone.operators.ordering import range_partition_and_sort
from kerbstone.session import run_in_parallel, create_local_dataframe
from kerbstone.sources import files

log = logging.getLogger(__name__)

GZIP_OPTIONS = {"compression": "gzip"}
MAX_ROWS_PER_FILE = 20_000_000

STREAM_METADATA_DIR = "_spark_metadata"
_PARTITIONS = "_PARTITIONS"
_READY_MARKER = "_READY"
_EMPTIED_MARKER = "_EMPTIED"


def build_partition_filter(
    columns: Sequence[str], partitions: Iterable[Sequence]
) -> Column:
    """Build a partition-pruning filter matching ``columns`` (SQL expressions) to ``partitions``."""
    in_list = ", ".join(
        quote_string_literal("/".join(map(str, values))) for values in partitions
    )
    return expr(
        f"concat_ws('/', {', '.join(columns)}) IN ({in_list})" if in_list else "false"
    )


@dataclass(frozen=True)
class PartitionedDataset:
    """Plain files in Hive-style ``column=value`` directories, readable by any engine.

    Partition values must be non-empty strings, integers or dates. Concurrent writers are not
    supported.
    """

    spark: SparkSession
    path: str
    columns: StructType
    partition_by: Sequence[str]
    file_format: str = "parquet"
    write_options: Mapping[str, str] = field(default_factory=dict)
    read_options: Mapping[str, str] = field(default_factory=dict)

    def read(self) -> DataFrame:
        """Read the dataset, or return an empty DataFrame if it has not been written yet."""
        if not files.exists(self.spark, self.path):
            return create_local_dataframe(self.spark, [], self.columns)
        reader = self.spark.read.format(self.file_format).options(**self.read_options)
        return reader.schema(self.columns).load(self.path).select(self.columns.names)

    def versions(self) -> DataFrame:
        """Return each partition with a ``version`` that changes whenever it is written."""
        partition_schema = StructType(
            [self.columns[name] for name in self.partition_by]
        )
        listing_df = files.list_files(self.spark, self.path, partition_schema)
        return listing_df.groupBy(*self.partition_by).agg(files.listing_fingerprint())

    def replace_partitions(self, df: DataFrame, scope: Iterable[Sequence] = ()) -> None:
        """Overwrite the partitions present in ``df`` once all tasks have succeeded.

        ``scope`` lists the partitions that ``df`` fully replaces, by all or just their leading
        values. Any of them that receive no rows are truncated. Other partitions are untouched.
        """
        self._refuse_stream_output()
        old_files = {
            path: files.find_any_data_file(self.spark, path)
            for path in self._folders(scope)
        }
        writer = self._writer(df.select(self.columns.names), "dynamic")
        writer.partitionBy(*self.partition_by).save(self.path)
        # Dynamic overwrite skips partitions with no new rows; detect them by a leftover old file.
        for partition_dir, name in old_files.items():
            if name and files.exists(self.spark, f"{partition_dir}/{name}"):
                self._empty(partition_dir)

    def upsert(self, updates_df: DataFrame, key_columns: Sequence[str]) -> None:
        """Upsert ``updates_df``, replacing rows that match on non-null ``key_columns``.

        The key must determine the partition. ``updates_df`` is read repeatedly, so checkpoint it.
        """

        def merge_updates(existing_df: DataFrame) -> DataFrame:
            merged_df = existing_df.join(
                updates_df, list(key_columns), "left_anti"
            ).unionByName(updates_df)
            return range_partition_and_sort(
                merged_df, [*self.partition_by, *key_columns]
            )

        self.rewrite(updates_df, merge_updates)

    def rewrite(
        self, affected_df: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Rewrite the partitions present in ``affected_df`` by applying ``transform`` to them.

        The existing rows have no other copy, so the result is fully staged before any partition is
        truncated and the staged files are moved in. If the application stops midway, the next call
        completes that publish first. ``transform`` must therefore be idempotent.
        """
        self._refuse_stream_output()
        staging_root = f"{self.path}/_staging"
        for name in files.list_directory(self.spark, staging_root):
            self._publish(f"{staging_root}/{name}")
        scope = affected_df.select(*self.partition_by).distinct().collect()
        if not scope:
            return
        updated_df = transform(
            self.read().filter(build_partition_filter(self.partition_by, scope))
        )
        partitions = {path.removeprefix(self.path) for path in self._folders(scope)}
        if not partitions:
            self.replace_partitions(updated_df)
            return
        with files.staging_folder(
            self.spark, staging_root, _READY_MARKER
        ) as staging_dir:
            staging_dataset = replace(self, path=staging_dir)
            staging_dataset.replace_partitions(updated_df)
            partitions |= {
                path.removeprefix(staging_dir)
                for path in staging_dataset._folders(scope)
            }
            files.write_text(
                self.spark,
                f"{staging_dir}/{_PARTITIONS}",
                json.dumps(sorted(partitions)),
            )
            files.touch(self.spark, f"{staging_dir}/{_READY_MARKER}")
            self._publish(staging_dir)

    def _publish(self, staging_dir: str) -> None:
        """Move fully staged files into the dataset. A retry skips steps that already completed."""

        def publish_partition(partition: str) -> None:
            source = staging_dir + partition
            target = self.path + partition
            if not files.exists(self.spark, f"{source}/{_EMPTIED_MARKER}"):
                self._empty(target)
                files.touch(self.spark, f"{source}/{_EMPTIED_MARKER}")
            for name in filter(
                files.is_visible, files.list_directory(self.spark, source)
            ):
                files.move(self.spark, f"{source}/{name}", f"{target}/{name}")

        if files.exists(self.spark, f"{staging_dir}/{_READY_MARKER}"):
            log.info("Publishing %s", staging_dir)
            partitions = json.loads(
                files.read_text(self.spark, f"{staging_dir}/{_PARTITIONS}")
            )
            run_in_parallel(self.spark, publish_partition, partitions)

    def _empty(self, partition_dir: str) -> None:
        empty_df = create_local_dataframe(self.spark, [], self.columns).drop(
            *self.partition_by
        )
        self._writer(empty_df, "static").save(partition_dir)

    def _refuse_stream_output(self) -> None:
        if files.exists(self.spark, f"{self.path}/{STREAM_METADATA_DIR}"):
            raise ValueError(
                f"{self.path} belongs to a stream, whose log would hide other writes"
            )

    def _writer(self, df: DataFrame, overwrite_mode: str) -> DataFrameWriter:
        writer = df.write.format(self.file_format).mode("overwrite")
        return writer.options(
            partitionOverwriteMode=overwrite_mode,
            maxRecordsPerFile=MAX_ROWS_PER_FILE,
            **self.write_options,
        )

    def _folders(self, scope: Iterable[Sequence]) -> list[str]:
        """List the existing partition directories within ``scope``."""
        prefixes = {tuple(map(str, values)) for values in scope}
        matched_dirs = {(): self.path} if prefixes else {}
        for depth, name in enumerate(self.partition_by, start=1):
            child_dirs = {
                (*values, value): child
                for values, directory in matched_dirs.items()
                for value, child in files.list_partition_paths(
                    self.spark, directory, name
                ).items()
            }
            level_prefixes = {prefix[:depth] for prefix in prefixes}
            matched_dirs = {
                values: directory
                for values, directory in child_dirs.items()
                if any(
                    values[:length] in level_prefixes for length in range(1, depth + 1)
                )
            }
        return list(matched_dirs.values())
