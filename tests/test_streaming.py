"""Streaming results match batch results regardless of arrival order, batching and restarts."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from kerbstone.plans.trips.lake import TripLake
from kerbstone.plans.trips.services import GREEN
from kerbstone.schemas import MESSAGES, PURCHASES
from kerbstone.sources.drops import CsvLandingZone
from kerbstone.sources.inputs import read_table, stream_table
from kerbstone.streaming import consumers, housing, purchases, sql, trips
from kerbstone.streaming.brokers import FolderBroker, KafkaBroker, from_kafka_records
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    at,
    get_data_file_mtimes,
    create_df,
    collect_sorted_rows,
)
from tests.trip_files import make_green_trip, write_monthly_trips


def delete_last_commit(checkpoint_dir):
    """Simulate a crash after the last micro-batch was written but before it was committed."""
    last_batch_id = max(
        int(path.name) for path in (checkpoint_dir / "commits").glob("[0-9]*")
    )
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (checkpoint_dir / "commits" / name).unlink(missing_ok=True)


def filter_purchase_topic(messages):
    return messages.filter(col("topic") == purchases.TOPIC)


@pytest.fixture
def run_in_pieces(spark, odd_tables, tmp_path):
    """Stream tables in two random halves, restarting in between, then replay the last batch."""

    def run(make_job, *table_names):
        def drain():
            streams = (stream_table(spark, str(tmp_path), name) for name in table_names)
            return make_job(*streams, str(tmp_path / "job")).drain()

        for split_index in range(2):
            for name in table_names:
                table = pq.read_table(f"{odd_tables}/{name}.parquet")
                shuffled_indices = random.Random(5).sample(
                    range(len(table)), len(table)
                )
                table_dir = tmp_path / f"{name}.parquet"
                table_dir.mkdir(exist_ok=True)
                pq.write_table(
                    table.take(shuffled_indices[split_index::2]),
                    table_dir / f"{split_index}.parquet",
                )
            drain()
        delete_last_commit(tmp_path / "job" / "checkpoint")
        return drain()

    return run


def test_product_counts_match_batch(run_in_pieces, odd_tables, tmp_path, spark):
    counts = run_in_pieces(
        lambda messages, job_dir: purchases.stream_product_counts(
            filter_purchase_topic(messages), job_dir
        ),
        "topic_messages",
    )
    assert_matches_sql(counts, sql.PRODUCT_COUNTS, odd_tables)
    assert (
        "RocksDBStateStoreProvider"
        in (tmp_path / "job/checkpoint/offsets/0").read_text()
    )
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_latest_purchases_match_batch(run_in_pieces, odd_tables):
    def make_job(messages, job_dir):
        return purchases.upsert_latest_purchases(
            filter_purchase_topic(messages), job_dir, buckets=3
        )

    assert_matches_sql(
        run_in_pieces(make_job, "topic_messages"), sql.LATEST_PURCHASES, odd_tables
    )


def test_single_row_upsert_rewrites_only_affected_bucket(spark, tmp_path):
    broker = FolderBroker(spark, f"{tmp_path}/topics")
    job_dir = tmp_path / "job"

    def upsert_and_read(product_by_user):
        if product_by_user:
            purchases.publish_purchases(
                create_df(spark, PURCHASES, product_by_user.items()), broker
            )
        purchases.upsert_latest_purchases(
            broker.subscribe(purchases.TOPIC), str(job_dir), 4
        ).drain()
        return dict(
            collect_sorted_rows(
                spark.read.parquet(f"{job_dir}/table"), "user_id", "product"
            )
        )

    initial_purchases = {f"user {n}": "lamp" for n in range(100)}
    assert upsert_and_read(initial_purchases) == initial_purchases
    mtimes_before = get_data_file_mtimes(job_dir / "table")
    assert upsert_and_read({"user 7": "desk"}) == initial_purchases | {"user 7": "desk"}
    delete_last_commit(job_dir / "checkpoint")
    assert upsert_and_read({}) == initial_purchases | {"user 7": "desk"}
    assert spark.read.parquet(f"{job_dir}/table").count() == 100
    changed_files = (
        mtimes_before.items() ^ get_data_file_mtimes(job_dir / "table").items()
    )
    assert len({name.partition("/")[0] for name, _ in changed_files}) == 1


def test_price_to_rent_matches_batch(run_in_pieces, odd_tables):
    ratios = run_in_pieces(
        housing.price_to_rent, "housing_transactions", "housing_leases"
    )
    assert_matches_sql(ratios, sql.MUNICIPAL_RATIOS, odd_tables)


def test_hourly_pickups_match_batch(run_in_pieces, odd_tables):
    counts = run_in_pieces(trips.hourly_pickups, "fhv_trips")
    assert_matches_sql(counts.drop("pickup_month"), sql.HOURLY_PICKUPS, odd_tables)


def test_fact_trips_match_batch(run_in_pieces, odd_tables, spark):
    zones = read_table(spark, odd_tables, "taxi_zones")
    facts = run_in_pieces(
        lambda df, job_dir: trips.fact_trips(df, zones, job_dir), "fhv_trips"
    )
    actual = facts.drop("pickup_locationid", "dropoff_locationid")
    assert_matches_sql(actual, sql.FACT_TRIPS, odd_tables)


def test_message_audit_matches_batch(run_in_pieces, odd_tables, spark, tmp_path):
    counts = run_in_pieces(consumers.audit, "topic_messages")
    assert_matches_sql(counts, sql.MESSAGE_AUDIT, odd_tables)
    failed_messages = consumers.read_failed_messages(
        spark, str(tmp_path / "job")
    ).select(MESSAGES.names)
    expected_sql = f"""{sql.DELIVERIES}
        SELECT DISTINCT {", ".join(MESSAGES.names)} FROM deliveries WHERE status <> 'ok'"""
    assert_matches_sql(failed_messages.distinct(), expected_sql, odd_tables)


def test_streamed_csv_rows_are_written_or_quarantined_exactly_once(spark, tmp_path):
    source_dir = tmp_path / "source"
    lake = TripLake(spark, f"{tmp_path}/lake", GREEN)

    def drain():
        csv_stream = CsvLandingZone(spark, str(source_dir), GREEN.columns).stream()
        trips.stream_trips_to_lake(csv_stream, lake, f"{tmp_path}/checkpoint").drain()

    write_monthly_trips(
        source_dir,
        GREEN,
        1,
        [make_green_trip(), make_green_trip(), make_green_trip("soon")],
    )
    drain()
    delete_last_commit(tmp_path / "checkpoint")
    write_monthly_trips(
        source_dir / "source_file=in pieces", GREEN, 2, [make_green_trip("NULL")]
    )
    drain()
    assert collect_sorted_rows(
        lake.file_counts(), "rows_written", "rows_quarantined"
    ) == [(1, 0), (2, 1)]
    assert collect_sorted_rows(lake.quarantine(), "pickup_text") == [("soon",)]
    with pytest.raises(ValueError, match="belongs to a stream"):
        lake.publish(str(source_dir))


def test_consumer_resumes_from_checkpoint_before_and_after_reset(spark, tmp_path):
    broker = FolderBroker(spark, f"{tmp_path}/topics")
    consumer_dir = tmp_path / "consumer"

    def publish(count, topic=purchases.TOPIC):
        df = create_df(
            spark, PURCHASES, [(f"user {n % 3}", "lamp") for n in range(count)]
        )
        purchases.publish_purchases(df, broker, topic)

    def consume(run_id, reset=False):
        messages = broker.subscribe(purchases.TOPIC).withColumn("run", lit(run_id))
        stored_messages = consumers.consume(messages, str(consumer_dir), reset).drain()
        return collect_sorted_rows(stored_messages.groupBy("run").count())

    assert consume(0) == []
    publish(10)
    publish(7, "other")
    assert consume(1) == [(1, 10)]
    publish(5)
    assert consume(2) == [(1, 10), (2, 5)]
    mtimes_before_reset = get_data_file_mtimes(consumer_dir)
    assert consume(3, reset=True) == [(3, 15)]
    publish(1)
    assert consume(4) == [(3, 15), (4, 1)]
    assert mtimes_before_reset.items() < get_data_file_mtimes(consumer_dir).items()

    topic_messages = broker.read(purchases.TOPIC)
    assert topic_messages.select("msg_offset").distinct().count() == 16
    assert topic_messages.select("msg_key", "msg_partition").distinct().count() == 3


def test_running_consumer_processes_new_messages(spark, tmp_path):
    broker = FolderBroker(spark, f"{tmp_path}/topics")
    job = consumers.consume_decoded(broker.subscribe("shop"), f"{tmp_path}/consumer")
    query = job.start("100 milliseconds")
    try:
        purchases.publish_purchases(
            create_df(spark, PURCHASES, [(None, "thé")]), broker, "shop"
        )
        query.processAllAvailable()
    finally:
        query.stop()
    expected_line = f"Consumed event from topic shop: key = {'':12} value = {'thé':12}"
    assert collect_sorted_rows(job.result(), "printed_line") == [(expected_line,)]


def test_kafka_options_and_record_conversion(spark):
    # Dummy broker address and password.
    settings = {
        "bootstrap.servers": "kafka.invalid:9092",
        "ssl.key.password": "made-up",
    }
    broker = KafkaBroker(spark, settings)
    assert "made-up" not in repr(broker)
    assert broker.producer_options("shop")["kafka.acks"] == "all"
    assert broker.consumer_options("shop").items() >= {
        ("kafka.bootstrap.servers", "kafka.invalid:9092"),
        ("subscribe", "shop"),
        ("startingOffsets", "earliest"),
    }
    records = spark.sql(
        """SELECT X'6B' AS key, X'76' AS value, 'shop' AS topic, 2 AS partition, 9L AS offset,
                  timestamp_seconds(60) AS timestamp, 0 AS timestampType"""
    )
    assert from_kafka_records(records).dtypes == create_df(spark, MESSAGES, []).dtypes
    assert_rows_equal(
        from_kafka_records(records),
        [("shop", 2, 9, at("1970-01-01 00:01"), b"k", b"v")],
    )
