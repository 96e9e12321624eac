"""Queries that run the streaming jobs to completion over the tables in a data directory.

Each job writes to a new scratch path in the shared directory and returns its output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from kerbstone.plans.housing.datasets import DATASET_KINDS
from kerbstone.plans.trips.lake import TripLake
from kerbstone.plans.trips.services import GREEN
from kerbstone.sources.inputs import read_table, stream_table, get_table_path
from kerbstone.streaming import consumers, housing, purchases, trips
from kerbstone.streaming.brokers import FolderBroker, build_delivery_report
from kerbstone.workspace import generate_scratch_path


def publish_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish purchases to a file-backed topic and return the hex-encoded messages."""
    broker = FolderBroker(spark, generate_scratch_path(spark, "topics"))
    purchases.publish_purchases(read_table(spark, data_dir, "purchases"), broker)
    return broker.read(purchases.TOPIC).select(
        "topic",
        F.hex("msg_key").alias("key_hex"),
        F.hex("msg_value").alias("value_hex"),
    )


def consume_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the purchase topic and return the successfully decoded messages."""
    job = consumers.consume_decoded(
        _subscribe_to_purchases(spark, data_dir),
        generate_scratch_path(spark, "consumer"),
    )
    decoded_df = job.drain().filter(col("status") == consumers.STATUS_OK)
    renamed_df = decoded_df.withColumnsRenamed(
        {"key_text": "user_id", "value_text": "product"}
    )
    return renamed_df.select(
        *purchases.MESSAGE_POSITION_COLUMNS, "user_id", "product", "printed_line"
    )


def replay_consumer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the purchase topic, reset and replay it, and summarize the offsets of each pass."""
    messages_df = _subscribe_to_purchases(spark, data_dir)
    output_dir = generate_scratch_path(spark, "consumer")
    first_pass_df = consumers.consume(messages_df, output_dir).drain()
    replay_df = consumers.consume(messages_df, output_dir, reset=True).drain()
    combined_df = first_pass_df.withColumn("pass_name", lit("first")).union(
        replay_df.withColumn("pass_name", lit("replay"))
    )
    return consumers.get_consumed_offset_ranges(combined_df, "pass_name")


def message_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count deliveries per topic and decoding status."""
    return consumers.audit(
        _create_broker(spark, data_dir).subscribe(),
        generate_scratch_path(spark, "audit"),
    ).drain()


def topic_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report redeliveries and offset gaps per topic partition."""
    return build_delivery_report(_create_broker(spark, data_dir).read())


def product_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count purchases and distinct buyers per day and product."""
    output_dir = generate_scratch_path(spark, "product_counts")
    return purchases.stream_product_counts(
        _subscribe_to_purchases(spark, data_dir), output_dir
    ).drain()


def latest_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest purchase for each user."""
    output_dir = generate_scratch_path(spark, "latest_purchases")
    return purchases.upsert_latest_purchases(
        _subscribe_to_purchases(spark, data_dir), output_dir
    ).drain()


def green_to_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream green taxi trips into a data lake and return row counts per source file."""
    output_dir = generate_scratch_path(spark, "trip_stream")
    lake = TripLake(spark, f"{output_dir}/lake", GREEN)
    trip_stream = stream_table(spark, data_dir, "green_trips")
    trips.stream_trips_to_lake(trip_stream, lake, f"{output_dir}/checkpoint").drain()
    return lake.file_counts().drop("first_pickup")


def fact_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream for-hire vehicle trips into a fact table."""
    trip_stream = stream_table(spark, data_dir, "fhv_trips")
    zones_df = read_table(spark, data_dir, "taxi_zones")
    facts_df = trips.fact_trips(
        trip_stream, zones_df, generate_scratch_path(spark, "fact_stream")
    ).drain()
    return facts_df.drop("pickup_locationid", "dropoff_locationid")


def zone_hourly_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count for-hire vehicle pickups per hour and location."""
    trip_stream = stream_table(spark, data_dir, "fhv_trips")
    return (
        trips.hourly_pickups(trip_stream, generate_scratch_path(spark, "pickups"))
        .drain()
        .drop("pickup_month")
    )


def price_to_rent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute municipal price-to-rent ratios from the sales and lease streams."""
    sales_stream, lease_stream = (
        stream_table(spark, data_dir, kind.input_table) for kind in DATASET_KINDS
    )
    return housing.price_to_rent(
        sales_stream, lease_stream, generate_scratch_path(spark, "ratio_stream")
    ).drain()


def _create_broker(spark: SparkSession, data_dir: str) -> FolderBroker:
    return FolderBroker(spark, get_table_path(data_dir, "topic_messages"))


def _subscribe_to_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return _create_broker(spark, data_dir).subscribe(purchases.TOPIC)
