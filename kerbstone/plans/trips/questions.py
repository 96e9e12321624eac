"""Short questions about trips of any service.

Times are expected as ``pickup_datetime`` and ``dropoff_datetime``; see
:func:`kerbstone.plans.trips.services.with_common_times`.
"""

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count_if,
    desc,
    lit,
    struct,
    to_date,
)
from pyspark.sql.types import DataType

from kerbstone.functions.bases import base_id
from kerbstone.functions.times import (
    day_start,
    duration_hours,
    duration_seconds,
    is_on_date,
)
from kerbstone.operators.cleaning import apply_python_udf
from kerbstone.operators.joins import lookup_join
from kerbstone.operators.profiling import aggregate_to_rows
from kerbstone.operators.ranking import rows_with_max, top_k
from kerbstone.plans.trips.zones import (
    ZONE_JOIN_KEYS,
    PICKUP_JOIN_KEY,
    select_zone_names,
)
from kerbstone.sources.warehouse import run_sql_with_views

TRIPS_VIEW = "trips_data"

_COUNT_STARTED_ON_SQL = (
    f"SELECT count(*) AS trips FROM {TRIPS_VIEW} WHERE to_date(pickup_datetime) = :day"
)


def trip_duration_seconds() -> Column:
    """A trip's duration in whole seconds."""
    return duration_seconds(col("pickup_datetime"), col("dropoff_datetime"))


def trip_duration_hours() -> Column:
    """A trip's duration in hours."""
    return duration_hours(col("pickup_datetime"), col("dropoff_datetime"))


def lacks_locations() -> Column:
    """Whether a trip has neither a pickup nor a drop-off location."""
    return col("pu_location_id").isNull() & col("do_location_id").isNull()


def count_within_day(trips: DataFrame, day: dt.date) -> DataFrame:
    """How many trips both start and end on ``day``."""
    return count_started_on(trips.filter(is_on_date(col("dropoff_datetime"), day)), day)


def count_started_on(trips: DataFrame, day: dt.date) -> DataFrame:
    """How many trips start on ``day``."""
    return _count_trips(trips.filter(is_on_date(col("pickup_datetime"), day)))


def count_started_on_in_sql(trips: DataFrame, day: dt.date) -> DataFrame:
    """:func:`count_started_on` as SQL text over the view ``trips_data``, which stays available."""
    return run_sql_with_views(
        trips.sparkSession, _COUNT_STARTED_ON_SQL, {"day": day}, **{TRIPS_VIEW: trips}
    )


def count_without_locations(trips: DataFrame) -> DataFrame:
    """How many trips have no location at all."""
    return _count_trips(trips.filter(lacks_locations()))


def count_by_passengers(
    trips: DataFrame, day: dt.date, passengers: Sequence[int]
) -> DataFrame:
    """For each number of ``passengers``, how many such trips start on ``day``; possibly 0."""
    aboard = col("passenger_count")
    counts = [
        struct(
            lit(size).alias("passenger_count"), count_if(aboard == size).alias("trips")
        )
        for size in dict.fromkeys(passengers)
    ]
    chosen = trips.filter(
        aboard.isin(list(passengers)) & is_on_date(col("pickup_datetime"), day)
    )
    return aggregate_to_rows(chosen, counts)


def get_longest_distance_days(trips: DataFrame) -> DataFrame:
    """The pickup day of each trip with the largest distance."""
    return rows_with_max(trips, "trip_distance").select(
        day_start(col("pickup_datetime")).alias("pickup_day"), "trip_distance"
    )


def get_largest_tip_zones(
    trips: DataFrame, zones: DataFrame, pickup_zone: str
) -> DataFrame:
    """The drop-off zone of each trip with the largest tip among those from ``pickup_zone``.

    ``pickup_zone`` is a case-sensitive pattern: ``%`` stands for any text and ``_`` for any letter.
    """
    named = lookup_join(trips, select_zone_names(zones), "location_id", ZONE_JOIN_KEYS)
    considered = named.filter(col("pickup_zone").like(pickup_zone))
    return rows_with_max(considered, "tip_amount").select("dropoff_zone", "tip_amount")


def get_longest_trips(trips: DataFrame, count: int = 20) -> DataFrame:
    """The ``count`` largest durations in hours."""
    durations = trips.select(trip_duration_hours().alias("duration_hours")).dropna()
    longest = top_k(durations, [desc("duration_hours")], count, "trip_rank")
    return longest.select("trip_rank", "duration_hours")


def get_longest_trips_per_day(trips: DataFrame) -> DataFrame:
    """The longest trips of every pickup day, with all ties."""
    timed = trips.select(
        to_date("pickup_datetime").alias("pickup_date"),
        "dispatching_base_num",
        "pickup_datetime",
        trip_duration_hours().alias("duration_hours"),
    )
    return rows_with_max(timed, "duration_hours", ["pickup_date"])


def get_busiest_pickup_zones(
    trips: DataFrame, zones: DataFrame, count: int = 20
) -> DataFrame:
    """The ``count`` zone names with the most pickups. Locations that share a name add up."""
    pickups = trips.groupBy("pu_location_id").count()
    named = lookup_join(
        pickups, select_zone_names(zones), "location_id", PICKUP_JOIN_KEY
    )
    totals = named.groupBy("pickup_zone").agg(F.sum("count").alias("trips"))
    busiest = top_k(
        totals, [desc("trips"), asc_nulls_last("pickup_zone")], count, "zone_rank"
    )
    return busiest.select("zone_rank", "pickup_zone", "trips")


def with_base_id(trips: DataFrame) -> DataFrame:
    """Each for-hire trip's encoded dispatching base, two dates and two locations."""
    return trips.select(
        base_id(col("dispatching_base_num")).alias("base_id"),
        to_date("pickup_datetime").alias("pickup_date"),
        to_date("dropoff_datetime").alias("dropoff_date"),
        "pu_location_id",
        "do_location_id",
    )


def count_by_udf(
    trips: DataFrame,
    source: str,
    rule: Callable[..., object],
    result_type: DataType | str,
    name: str,
) -> DataFrame:
    """Trips and distinct non-null ``spellings`` of column ``source`` per result of a user's rule.

    Trips are counted first, so Python sees each distinct value once instead of each trip.
    """
    ruled = apply_python_udf(
        trips.groupBy(source).count(), rule, result_type, [source], name
    )
    return ruled.groupBy(name).agg(
        F.sum("count").alias("trips"), F.count(source).alias("spellings")
    )


def _count_trips(trips: DataFrame) -> DataFrame:
    return trips.agg(F.count("*").alias("trips"))
