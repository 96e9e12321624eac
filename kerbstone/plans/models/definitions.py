"""Model transformations that work on both batch and streaming DataFrames."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, lit, replace, when

from kerbstone.functions.numbers import money
from kerbstone.operators.joins import lookup_join
from kerbstone.plans.trips.zones import (
    ZONE_JOIN_KEYS,
    ROUTE_COLUMNS,
    is_known_zone,
    with_known_zones,
)

# Staging columns are SQL expressions because the catalog stores view definitions as text.
STAGED_COLUMNS = (
    "CAST(dispatching_base_num AS STRING) AS dispatching_base_num",
    "CAST(pu_location_id AS BIGINT) AS pickup_locationid",
    "CAST(do_location_id AS BIGINT) AS dropoff_locationid",
    "CAST(pickup_datetime AS TIMESTAMP_NTZ) AS pickup_datetime",
    "CAST(dropoff_datetime AS TIMESTAMP_NTZ) AS dropoff_datetime",
)
TIMESTAMP_COLUMNS = ("pickup_datetime", "dropoff_datetime")
AMOUNT_COLUMNS = ("fare_amount", "tip_amount", "total_amount")


def stage_trips(trips: DataFrame) -> DataFrame:
    """Rename and cast for-hire trip columns for downstream models."""
    return trips.selectExpr(*STAGED_COLUMNS)


def transform_zone_dimension(zones: DataFrame) -> DataFrame:
    """Replace ``Boro`` with ``Green`` in ``service_zone``, since green taxis serve those zones."""
    service_zone = replace("service_zone", lit("Boro"), lit("Green"))
    return zones.withColumn("service_zone", service_zone)


def transform_trip_facts(staged_trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return staged trips between known zones, with pickup and drop-off borough and zone names."""
    enriched = with_known_zones(
        staged_trips,
        zones,
        {prefix: f"{prefix}_locationid" for prefix in ZONE_JOIN_KEYS},
    )
    zone_columns = (
        f"{prefix}_{suffix}"
        for prefix in ZONE_JOIN_KEYS
        for suffix in ("locationid", "borough", "zone")
    )
    return enriched.select("dispatching_base_num", *zone_columns, *TIMESTAMP_COLUMNS)


def transform_taxi_facts(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return the combined taxi trips between known zones, with zone names and decimal amounts."""
    return with_known_zones(trips, zones).select(
        "service_type",
        *(
            f"{prefix}_{suffix}"
            for prefix in ZONE_JOIN_KEYS
            for suffix in ("borough", "zone")
        ),
        *TIMESTAMP_COLUMNS,
        "payment_type",
        *(money(col(name)).alias(name) for name in AMOUNT_COLUMNS),
    )


def count_drop_reasons(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Count raw trips by source file and location status to reconcile them with the fact table.

    A pickup or drop-off status is ``missing`` if the location ID is null, ``unlisted`` if the ID
    matches no zone, ``unknown`` if the zone has no known borough, and ``known`` otherwise.
    """
    statuses = zones.select(
        "location_id",
        when(is_known_zone(), "known").otherwise("unknown").alias("status"),
    )
    routes = lookup_join(
        trips.select("source_file", *ROUTE_COLUMNS),
        statuses,
        "location_id",
        ZONE_JOIN_KEYS,
        "left",
    )
    status_columns = (
        when(col(join_key).isNull(), "missing")
        .otherwise(coalesce(f"{prefix}_status", lit("unlisted")))
        .alias(f"{prefix}_status")
        for prefix, join_key in ZONE_JOIN_KEYS.items()
    )
    in_fact = (col("pickup_status") == "known") & (col("dropoff_status") == "known")
    counts = routes.groupBy("source_file", *status_columns).agg(
        count("*").alias("trips")
    )
    return counts.withColumn("in_fact", in_fact)
