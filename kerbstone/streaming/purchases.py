"""Streaming jobs for the purchase topic, where message keys are user IDs and values are products."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, pmod, struct, to_date, xxhash64

from kerbstone.functions.text import decode_utf8
from kerbstone.operators.ordering import range_partition_and_sort
from kerbstone.sources.lake import PartitionedDataset
from kerbstone.streaming.brokers import Broker, publish_rows
from kerbstone.streaming.jobs import (
    StreamJob,
    deduplicate_stream,
    for_each_batch,
    upsert_to_folder,
)
from kerbstone.workspace import checkpoint_dataframe

TOPIC = "topic_0_tutorial"
MESSAGE_POSITION_COLUMNS = ["msg_partition", "msg_offset"]
USER_KEY_COLUMNS = ["bucket", "user_id"]


def publish_purchases(purchases: DataFrame, broker: Broker, topic: str = TOPIC) -> None:
    """Publish purchases keyed by user ID, so each user's purchases go to the same partition."""
    publish_rows(purchases, broker, topic, key="user_id", value="product")


def stream_product_counts(messages: DataFrame, output_dir: str) -> StreamJob:
    """Maintain message and distinct buyer counts per day and product, ignoring redeliveries."""
    group_columns = ["purchase_date", "product"]
    purchases_df = messages.withColumns(
        {
            "purchase_date": to_date("produced_at"),
            "product": decode_utf8(col("msg_value")),
        }
    ).dropna(subset=group_columns)
    # Streaming queries do not support distinct aggregations, so deduplicate and then count.
    unique_messages_df = deduplicate_stream(
        purchases_df.select(*group_columns, *MESSAGE_POSITION_COLUMNS),
        MESSAGE_POSITION_COLUMNS,
    )
    unique_buyers_df = deduplicate_stream(
        purchases_df.select(*group_columns, "msg_key").dropna()
    )
    counts_df = (
        unique_messages_df.select(*group_columns, lit(True).alias("is_message"))
        .union(unique_buyers_df.select(*group_columns, lit(False)))
        .groupBy(group_columns)
        .agg(
            count_if("is_message").alias("messages"),
            count_if(~col("is_message")).alias("buyers"),
        )
    )
    return upsert_to_folder(counts_df, output_dir, group_columns, ["purchase_date"])


def upsert_latest_purchases(
    messages: DataFrame, output_dir: str, buckets: int = 16
) -> StreamJob:
    """Upsert each user's latest purchase (by time, partition, offset) into ``<output_dir>/table``.

    Users are hashed into ``buckets`` partitions, and each micro-batch rewrites only those it
    affects. The table is the only state. A row is replaced only by a later purchase, so late
    messages and replayed batches are safe. More buckets reduce how much a small batch rewrites,
    but the bucket count must never change for an existing table.
    """
    purchases_df = messages.select(
        decode_utf8(col("msg_key")).alias("user_id"),
        decode_utf8(col("msg_value")).alias("product"),
        "produced_at",
        *MESSAGE_POSITION_COLUMNS,
        pmod(xxhash64("msg_key"), lit(buckets)).alias("bucket"),
    ).dropna(subset=["user_id", "product"])
    table = PartitionedDataset(
        messages.sparkSession, f"{output_dir}/table", purchases_df.schema, ["bucket"]
    )

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        updates_df = checkpoint_dataframe(_get_latest_per_user(batch_df))
        table.rewrite(
            updates_df,
            lambda existing_df: range_partition_and_sort(
                _get_latest_per_user(existing_df.unionByName(updates_df)),
                USER_KEY_COLUMNS,
            ),
        )

    return for_each_batch(
        purchases_df, upsert_batch, output_dir, lambda: table.read().drop("bucket")
    )


def _get_latest_per_user(purchases: DataFrame) -> DataFrame:
    latest = F.max(struct("produced_at", *MESSAGE_POSITION_COLUMNS, "product")).alias(
        "newest"
    )
    return (
        purchases.groupBy(USER_KEY_COLUMNS)
        .agg(latest)
        .select(*USER_KEY_COLUMNS, "newest.*")
        .select(purchases.columns)
    )
