"""Consuming keyed messages: decoding, resuming, replaying and auditing."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_distinct,
    lit,
    octet_length,
    struct,
    when,
    zeroifnull,
)

from kerbstone.functions.text import decode_utf8, is_invalid_utf8, pad_right
from kerbstone.schemas import LONG, MESSAGES, STRING, schema
from kerbstone.sources import files
from kerbstone.sources.lake import PartitionedDataset
from kerbstone.streaming.jobs import StreamJob, append_to_folder, for_each_batch

STATUS_OK = "ok"

# Minimum width of the key and value in a printed line.
FIELD_WIDTH = 12


def message_status() -> Column:
    """Return ``bad_key`` or ``bad_value`` for invalid UTF-8, otherwise ``ok``. Nulls are valid."""
    return (
        when(is_invalid_utf8(col("msg_key")), "bad_key")
        .when(is_invalid_utf8(col("msg_value")), "bad_value")
        .otherwise(STATUS_OK)
    )


def decode(messages: DataFrame) -> DataFrame:
    """Add ``status``, ``key_text``, ``value_text`` and, for valid messages, ``printed_line``."""
    decoded_df = messages.withColumns(
        {
            "status": message_status(),
            "key_text": decode_utf8(col("msg_key")),
            "value_text": decode_utf8(col("msg_value")),
        }
    )
    line = concat(
        lit("Consumed event from topic "),
        col("topic"),
        lit(": key = "),
        pad_right(col("key_text"), FIELD_WIDTH),
        lit(" value = "),
        pad_right(col("value_text"), FIELD_WIDTH),
    )
    return decoded_df.withColumn("printed_line", when(col("status") == STATUS_OK, line))


def consume(messages: DataFrame, job_dir: str, reset: bool = False) -> StreamJob:
    """Write each delivery exactly once, resuming from the checkpoint in ``job_dir``.

    ``reset`` starts a new *pass* that replays from the earliest message. Each pass has its own
    checkpoint and output, so earlier output stays intact. Later runs resume the latest pass.
    """
    latest_pass = files.get_max_partition_value(messages.sparkSession, job_dir, "pass")
    pass_number = latest_pass + 1 if reset or not latest_pass else latest_pass
    return append_to_folder(messages, f"{job_dir}/pass={pass_number}")


def consume_decoded(
    messages: DataFrame, job_dir: str, reset: bool = False
) -> StreamJob:
    """Decode and :func:`consume` messages. Undecodable ones are kept with status and raw bytes."""
    return consume(decode(messages), job_dir, reset)


def get_consumed_offset_ranges(consumed_df: DataFrame, *group_by: str) -> DataFrame:
    """Summarize consumed offsets, counts and bytes per partition and ``group_by`` columns."""
    return consumed_df.groupBy(*group_by, "msg_partition").agg(
        count("*").alias("deliveries"),
        count_distinct("msg_offset").alias("messages"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
        F.sum(zeroifnull(octet_length("msg_value"))).alias("value_bytes"),
    )


def audit(messages: DataFrame, job_dir: str) -> StreamJob:
    """Count deliveries per topic and status, and keep failures for :func:`read_failed_messages`.

    A single pass over each batch aggregates valid messages into counts and retains the details of
    failed ones. Results are partitioned by batch ID, so a retry overwrites the earlier attempt.
    """
    findings = _get_findings_dataset(messages.sparkSession, job_dir)
    failed_message = when(col("status") != STATUS_OK, struct(MESSAGES.names)).alias(
        "message"
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        counts_df = batch_df.groupBy("topic", "status", failed_message).agg(
            count("*").alias("deliveries")
        )
        findings.replace_partitions(counts_df.withColumn("batch", lit(batch_id)))

    def read_totals() -> DataFrame:
        deliveries = F.sum("deliveries").alias("deliveries")
        return findings.read().groupBy("topic", "status").agg(deliveries)

    return for_each_batch(
        messages.withColumn("status", message_status()),
        write_batch,
        job_dir,
        read_totals,
    )


def read_failed_messages(spark: SparkSession, job_dir: str) -> DataFrame:
    """Read the :func:`audit` failures in ``job_dir``, with partition, offset and raw bytes."""
    failed_df = (
        _get_findings_dataset(spark, job_dir).read().filter(col("status") != STATUS_OK)
    )
    return failed_df.select("message.*", "status", "batch", "deliveries")


def _get_findings_dataset(spark: SparkSession, job_dir: str) -> PartitionedDataset:
    findings_schema = schema(
        topic=STRING, status=STRING, message=MESSAGES, deliveries=LONG, batch=LONG
    )
    return PartitionedDataset(spark, f"{job_dir}/findings", findings_schema, ["batch"])
