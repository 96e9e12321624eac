"""Daily and monthly reports on trips."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    date_format,
    expr,
    lit,
    min_by,
    nullif,
    struct,
    to_date,
    when,
    zeroifnull,
)

from kerbstone.functions.bases import canonical_base
from kerbstone.functions.times import month_start
from kerbstone.operators.joins import lookup_join
from kerbstone.operators.profiling import summarize
from kerbstone.plans.trips.questions import trip_duration_hours, trip_duration_seconds
from kerbstone.plans.trips.zones import (
    PICKUP_JOIN_KEY,
    with_known_zones,
    select_zone_names,
)


def build_daily_report(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return the trip count, longest duration and busiest pickup zone name per pickup date."""
    location_stats = (
        trips.filter(col("pickup_datetime").isNotNull())
        .groupBy(to_date("pickup_datetime").alias("pickup_date"), "pu_location_id")
        .agg(
            count("*").alias("trips"),
            F.max(trip_duration_hours()).alias("longest_hours"),
        )
    )
    agg_exprs = [
        F.sum("trips").alias("trips"),
        F.max("longest_hours").alias("longest_hours"),
    ]
    zone_stats = (
        lookup_join(
            location_stats,
            select_zone_names(zones),
            "location_id",
            PICKUP_JOIN_KEY,
            "left",
        )
        .groupBy("pickup_date", "pickup_zone")
        .agg(*agg_exprs)
    )
    named_zone_trips = when(col("pickup_zone").isNotNull(), col("trips")).otherwise(0)
    return zone_stats.groupBy("pickup_date").agg(
        *agg_exprs,
        min_by("pickup_zone", struct(-named_zone_trips, "pickup_zone")).alias(
            "busiest_zone"
        ),
        F.max(named_zone_trips).alias("zone_trips"),
    )


def compute_monthly_zone_revenue(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return trip count, revenue, tips and mean distance per service, month and pickup zone."""
    return (
        with_known_zones(_with_pickup_month(trips), zones)
        .groupBy("service_type", "pickup_month", "pickup_zone")
        .agg(
            count("*").alias("trips"),
            F.sum("total_amount").alias("revenue"),
            F.sum("tip_amount").alias("tips"),
            avg("trip_distance").alias("mean_distance"),
        )
    )


def compute_borough_flows(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return monthly trip count, destination share and mean duration between known boroughs."""
    seconds = col("seconds")
    flows = (
        with_known_zones(
            _with_pickup_month(trips).withColumn("seconds", trip_duration_seconds()),
            zones,
        )
        .groupBy("pickup_month", "pickup_borough", "dropoff_borough")
        .agg(
            count("*").alias("trips"), avg(when(seconds > 0, seconds)).alias("seconds")
        )
    )
    total_pickups = F.sum("trips").over(
        Window.partitionBy("pickup_month", "pickup_borough")
    )
    metrics = {"trip_share": col("trips") / total_pickups, "mean_minutes": seconds / 60}
    return flows.withColumns(metrics).drop("seconds")


def compute_base_monthly_activity(trips: DataFrame) -> DataFrame:
    """Count trips, active days and pickup locations per dispatching base and month.

    Also computes the exact median duration. Trips without a valid base form one group per month.
    """
    # Use an empty string as a null-safe join key. It cannot collide with a valid base.
    base = coalesce(canonical_base(col("dispatching_base_num")), lit(""))
    trips = _with_pickup_month(trips).withColumn("base", base)
    group_cols = ["base", "pickup_month"]
    # A day-of-month bitmask counts distinct days without a separate aggregation.
    day_bit = expr("shiftleft(1L, day(pickup_datetime))")
    activity = (
        trips.groupBy(*group_cols, "pu_location_id")
        .agg(count("*").alias("trips"), bit_or(day_bit).alias("days"))
        .groupBy(group_cols)
        .agg(
            F.sum("trips").alias("trips"),
            bit_count(bit_or("days")).cast("bigint").alias("active_days"),
            count("pu_location_id").alias("pickup_locations"),
        )
    )
    trips_with_duration = trips.withColumn("seconds", trip_duration_seconds()).filter(
        col("seconds") > 0
    )
    medians = summarize(
        trips_with_duration, col("seconds"), group_cols, {"median_seconds": 0.5}
    )
    report = activity.join(
        medians.select(*group_cols, "median_seconds"), group_cols, "left"
    )
    return report.withColumn("base", nullif("base", lit("")))


def build_load_audit(trips: DataFrame) -> DataFrame:
    """Count rows and data quality issues in unioned trips per file, per service and overall.

    ``outside_month`` counts trips whose pickup month does not appear in the source file name.
    """
    month = col("pickup_month")
    row_count = col("count")
    group_cols = ["service_type", "source_file"]
    trips_with_month = trips.withColumn(
        "pickup_month", month_start(col("pickup_datetime"))
    )
    monthly_counts = trips_with_month.groupBy(*group_cols, month).count()
    is_outside_month = ~col("source_file").contains(date_format(month, "yyyy-MM"))
    agg_exprs = [
        zeroifnull(F.sum(row_count)).alias("row_count"),
        zeroifnull(F.sum(when(month.isNull(), row_count))).alias("no_pickup_time"),
        zeroifnull(F.sum(when(is_outside_month, row_count))).alias("outside_month"),
    ]
    # A rollup would omit the grand total on empty input. Both sides of the union share one scan.
    subtotals = monthly_counts.groupingSets(
        [group_cols, group_cols[:1]], *group_cols
    ).agg(*agg_exprs)
    return subtotals.unionByName(
        monthly_counts.agg(*agg_exprs), allowMissingColumns=True
    )


def _with_pickup_month(trips: DataFrame) -> DataFrame:
    pickup = col("pickup_datetime")
    return trips.filter(pickup.isNotNull()).withColumn(
        "pickup_month", month_start(pickup)
    )
