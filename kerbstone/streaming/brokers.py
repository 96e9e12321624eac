"""Message brokers for keyed topics, backed by Kafka or a directory.

Both brokers return messages with the :data:`kerbstone.schemas.MESSAGES` schema.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    current_timestamp,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from kerbstone.functions.times import to_utc_time
from kerbstone.schemas import INT, MESSAGES
from kerbstone.sources.inputs import BYTES_PER_BATCH, stream_parquet
from kerbstone.sources.lake import PartitionedDataset


@dataclass(frozen=True)
class KafkaBroker:
    """A Kafka cluster. ``settings`` are client settings such as ``bootstrap.servers``.

    Needs Spark's ``spark-sql-kafka-0-10`` package on the class path.
    """

    spark: SparkSession
    settings: Mapping[str, str] = field(repr=False)
    messages_per_batch: int = 500_000_000

    def publish(self, topic: str, messages: DataFrame) -> None:
        """Send ``msg_key`` and ``msg_value`` at least once. Blocks until all are acknowledged.

        The call fails if the broker still rejects a message after Spark's retries.
        """
        records_df = messages.select(
            col("msg_key").alias("key"), col("msg_value").alias("value")
        )
        records_df.write.format("kafka").options(**self.producer_options(topic)).save()

    def subscribe(self, topic: str | None = None) -> DataFrame:
        """Stream ``topic`` (default: all topics), starting from the earliest message."""
        reader = self.spark.readStream.format("kafka").options(
            **self.consumer_options(topic)
        )
        return from_kafka_records(reader.load())

    def producer_options(self, topic: str) -> dict[str, str]:
        """Return the options for Spark's Kafka sink."""
        reliability_defaults = {"kafka.acks": "all", "kafka.enable.idempotence": "true"}
        return {**reliability_defaults, **self._client_options(), "topic": topic}

    def consumer_options(self, topic: str | None) -> dict[str, str]:
        """Return the options for Spark's Kafka source."""
        return {
            **self._client_options(),
            **({"subscribePattern": ".*"} if topic is None else {"subscribe": topic}),
            "startingOffsets": "earliest",
            "maxOffsetsPerTrigger": str(self.messages_per_batch),
        }

    def _client_options(self) -> dict[str, str]:
        return {f"kafka.{name}": value for name, value in self.settings.items()}


@dataclass(frozen=True)
class FolderBroker:
    """A broker backed by a directory of Parquet files. Concurrent publishers are not supported."""

    spark: SparkSession
    path: str
    partitions: int = 6
    bytes_per_batch: int = BYTES_PER_BATCH

    def publish(self, topic: str, messages: DataFrame) -> None:
        """Append ``msg_key`` and ``msg_value`` to a topic. Blocks until all are written.

        A key always maps to the same partition. Offsets always increase but are not consecutive.
        """
        last_offset = (
            self.read(topic).agg(coalesce(F.max("msg_offset"), lit(-1))).scalar()
        )
        records_df = messages.withColumns(
            {
                "topic": lit(topic),
                "msg_partition": pmod(xxhash64("msg_key"), lit(self.partitions)).cast(
                    INT
                ),
                "msg_offset": last_offset + 1 + monotonically_increasing_id(),
                "produced_at": to_utc_time(current_timestamp()),
            }
        )
        records_df.select(MESSAGES.names).write.mode("append").parquet(self.path)

    def subscribe(self, topic: str | None = None) -> DataFrame:
        """Stream ``topic`` (default: all topics), starting from the earliest message."""
        messages = stream_parquet(self.spark, self.path, MESSAGES, self.bytes_per_batch)
        return _filter_by_topic(messages, topic)

    def read(self, topic: str | None = None) -> DataFrame:
        """Read the messages currently in ``topic`` (default: all topics) as a batch."""
        return _filter_by_topic(
            PartitionedDataset(self.spark, self.path, MESSAGES, []).read(), topic
        )


Broker = KafkaBroker | FolderBroker


def publish_rows(
    df: DataFrame, broker: Broker, topic: str, key: str, value: str
) -> None:
    """Publish each row as one message, encoding the ``key`` and ``value`` columns as UTF-8."""
    encoded_columns = (col(name).cast("string").cast("binary") for name in (key, value))
    broker.publish(topic, df.select(*encoded_columns).toDF("msg_key", "msg_value"))


def build_delivery_report(messages: DataFrame) -> DataFrame:
    """Count distinct messages, redeliveries and skipped offsets per topic and partition."""
    offset_counts_df = messages.groupBy("topic", "msg_partition", "msg_offset").count()
    offset_span = F.max("msg_offset") - F.min("msg_offset") + 1
    return offset_counts_df.groupBy("topic", "msg_partition").agg(
        count("*").alias("messages"),
        (F.sum("count") - count("*")).alias("redeliveries"),
        (offset_span - count("*")).alias("skipped_offsets"),
    )


def from_kafka_records(records_df: DataFrame) -> DataFrame:
    """Convert records from Spark's Kafka source to the ``MESSAGES`` schema."""
    columns = [
        "topic",
        "partition",
        "offset",
        to_utc_time(col("timestamp")),
        "key",
        "value",
    ]
    return records_df.select(columns).toDF(*MESSAGES.names)


def _filter_by_topic(messages: DataFrame, topic: str | None) -> DataFrame:
    return messages if topic is None else messages.filter(col("topic") == topic)
