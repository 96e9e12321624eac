"""Streaming jobs and sinks with exactly-once semantics across restarts."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from kerbstone.session import (
    SHUFFLE_PARTITIONS_KEY,
    default_settings,
    get_shuffle_partitions,
)
from kerbstone.sources import files
from kerbstone.sources.lake import STREAM_METADATA_DIR, PartitionedDataset
from kerbstone.workspace import checkpoint_dataframe

# State grows without bound when there is no watermark, so keep it on disk instead of the heap.
STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamJob:
    """A streaming query configured with a sink and checkpoint. ``result`` reads its output.

    Progress is committed after each micro-batch, and every run resumes from the last commit. The
    checkpoint is tied to its sink; to start from scratch, use a new directory for both.
    """

    spark: SparkSession
    writer: DataStreamWriter
    checkpoint: str
    result: Callable[[], DataFrame]

    def drain(self) -> DataFrame:
        """Process all available data, stop the query, and return the result."""
        query = self._start(availableNow=True)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.result()

    def start(self, interval: str = "1 minute") -> StreamingQuery:
        """Run the query in the background, one micro-batch per ``interval``, until stopped."""
        return self._start(processingTime=interval)

    def _start(self, **trigger_options: str | bool) -> StreamingQuery:
        settings = {
            **STATE_STORE_CONF,
            SHUFFLE_PARTITIONS_KEY: str(get_shuffle_partitions(self.spark)),
        }
        with default_settings(self.spark, settings):
            return self.writer.trigger(**trigger_options).start(
                checkpointLocation=self.checkpoint
            )


def append_to_dataset(
    stream: DataFrame, dataset: PartitionedDataset, checkpoint_dir: str
) -> StreamJob:
    """Append a stream to a dataset exactly once. The dataset must have no other writer."""
    existing_entries = files.list_directory(dataset.spark, dataset.path)
    if existing_entries and STREAM_METADATA_DIR not in existing_entries:
        raise ValueError(
            f"A stream's log would hide the files that {dataset.path} already holds"
        )
    writer = stream.select(dataset.columns.names).writeStream.format(
        dataset.file_format
    )
    writer = writer.partitionBy(*dataset.partition_by).options(**dataset.write_options)
    return StreamJob(
        dataset.spark, writer.option("path", dataset.path), checkpoint_dir, dataset.read
    )


def append_to_folder(stream: DataFrame, output_dir: str) -> StreamJob:
    """Append a stream to ``<output_dir>/table``, checkpointing to ``<output_dir>/checkpoint``."""
    table = PartitionedDataset(
        stream.sparkSession, f"{output_dir}/table", stream.schema, []
    )
    return append_to_dataset(stream, table, f"{output_dir}/checkpoint")


def upsert_to_folder(
    updates: DataFrame,
    output_dir: str,
    key_columns: Sequence[str],
    partition_by: Sequence[str],
) -> StreamJob:
    """Upsert a streaming aggregate into ``<output_dir>/table``, rewriting only changed partitions."""
    table = PartitionedDataset(
        updates.sparkSession, f"{output_dir}/table", updates.schema, partition_by
    )

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        table.upsert(checkpoint_dataframe(batch_df), key_columns)

    return for_each_batch(updates, upsert_batch, output_dir, table.read)


def for_each_batch(
    stream: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    output_dir: str,
    read_result: Callable[[], DataFrame],
) -> StreamJob:
    """Pass each micro-batch and its batch ID to ``write_batch``, which must be idempotent."""
    writer = stream.writeStream.outputMode("update").foreachBatch(write_batch)
    return StreamJob(
        stream.sparkSession, writer, f"{output_dir}/checkpoint", read_result
    )


def deduplicate_stream(
    stream: DataFrame, key_columns: Sequence[str] | None = None
) -> DataFrame:
    """Deduplicate on ``key_columns`` (default: all columns), however late duplicates arrive.

    Unlike a batch query, a streaming query does no partial deduplication before the shuffle. Each
    task therefore deduplicates locally first, so a heavily repeated row cannot skew a state partition.
    """
    locally_deduplicated_df = stream.mapInArrow(_deduplicate_per_batch, stream.schema)
    return locally_deduplicated_df.dropDuplicates(list(key_columns or stream.columns))


def _deduplicate_per_batch(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
        yield from groups.aggregate([]).cast(batch.schema).to_batches()
