"""Streaming jobs for trip data."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from kerbstone.functions.times import hour_start, month_start
from kerbstone.plans.models.definitions import stage_trips, transform_trip_facts
from kerbstone.plans.trips.lake import TripLake
from kerbstone.streaming.jobs import (
    StreamJob,
    append_to_dataset,
    append_to_folder,
    upsert_to_folder,
)


def stream_trips_to_lake(
    trips: DataFrame, lake: TripLake, checkpoint_dir: str
) -> StreamJob:
    """Append raw trips, e.g. from :meth:`CsvDrop.stream`, to a lake that has no other writer.

    Valid and quarantined trips share one commit, so both are written exactly once across restarts.
    """
    return append_to_dataset(lake.prepare(trips), lake.dataset, checkpoint_dir)


def fact_trips(trips: DataFrame, zones: DataFrame, output_dir: str) -> StreamJob:
    """Append for-hire trips between known zones to a fact table, enriched with both zone names."""
    return append_to_folder(transform_trip_facts(stage_trips(trips), zones), output_dir)


def hourly_pickups(trips: DataFrame, output_dir: str) -> StreamJob:
    """Maintain pickup counts per hour and location in a table partitioned by ``pickup_month``.

    The state is one counter per hour and location, so it grows with time rather than trip volume.
    """
    key_columns = ["hour_start", "pu_location_id"]
    counts_df = (
        trips.dropna(subset=["pickup_datetime", "pu_location_id"])
        .withColumn("hour_start", hour_start(col("pickup_datetime")))
        .groupBy(key_columns)
        .agg(count("*").alias("trips"))
        .withColumn("pickup_month", month_start(col("hour_start")))
    )
    return upsert_to_folder(counts_df, output_dir, key_columns, ["pickup_month"])
