"""Trip duration prediction model."""

import datetime as dt
import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, exp, greatest, hour, least, lit, ln

from kerbstone.functions.times import day_start
from kerbstone.operators.joins import lookup_join
from kerbstone.operators.learning import GroupEffects, fit_group_effects
from kerbstone.plans.trips.networks import has_route
from kerbstone.plans.trips.questions import trip_duration_seconds
from kerbstone.plans.trips.zones import ZONE_JOIN_KEYS, ROUTE_COLUMNS

# Durations outside this range, in minutes, are treated as recording errors.
SHORTEST, LONGEST = 1.0, 180.0
DEFAULT_DURATION_MINUTES = 15.0

# Ordered from coarse to fine. Both directions of a route are pooled to double the sample size.
FEATURE_GROUPS = (
    ("pickup_borough", "dropoff_borough", "within_zone"),
    ("pickup_hour",),
    ("pu_location_id", "dropoff_borough", "within_zone"),
    ("do_location_id", "pickup_borough", "within_zone"),
    ("lower_location_id", "upper_location_id"),
)
SHRINKAGE = 1.0


def prepare_labeled_trips(trips: DataFrame) -> DataFrame:
    """Add the ``actual_minutes`` label and keep trips with a route and a plausible duration."""
    labeled_trips = trips.filter(has_route()).withColumn(
        "actual_minutes", trip_duration_seconds() / 60
    )
    return labeled_trips.filter(col("actual_minutes").between(SHORTEST, LONGEST))


@dataclass(frozen=True)
class DurationModel:
    """Multiplicative model of duration in minutes, with borough, hour, zone and route effects.

    Rare or unseen routes fall back on their zone and borough effects.
    """

    zones: DataFrame
    effects: GroupEffects

    @classmethod
    def fit(cls, trips: DataFrame, zones: DataFrame) -> "DurationModel":
        """Fit on :func:`prepare_labeled_trips` output, aggregated by route and hour in one scan."""
        route_hour_stats = (
            prepare_labeled_trips(trips)
            .groupBy(*ROUTE_COLUMNS, hour("pickup_datetime").alias("pickup_hour"))
            .agg(count("*").alias("weight"), F.sum(ln("actual_minutes")).alias("total"))
        )
        fallback = math.log(DEFAULT_DURATION_MINUTES)
        return cls(
            zones,
            fit_group_effects(
                _with_location_features(route_hour_stats, zones),
                FEATURE_GROUPS,
                SHRINKAGE,
                fallback,
            ),
        )

    def predict(self, trips: DataFrame) -> DataFrame:
        """Add ``predicted_minutes`` using only each trip's locations and pickup time."""
        features = _with_location_features(
            trips.withColumn("pickup_hour", hour("pickup_datetime")), self.zones
        )
        clamped_minutes = least(
            greatest(exp("log_minutes"), lit(SHORTEST)), lit(LONGEST)
        )
        predictions = self.effects.predict(features, "log_minutes")
        return predictions.select(
            *trips.columns, clamped_minutes.alias("predicted_minutes")
        )


def backtest(trips: DataFrame, zones: DataFrame, cutoff: dt.date) -> DataFrame:
    """Train on trips before ``cutoff`` and return actual and predicted minutes for the rest."""
    is_before_cutoff = col("pickup_datetime") < day_start(lit(cutoff))
    model = DurationModel.fit(trips.filter(is_before_cutoff), zones)
    holdout_trips = prepare_labeled_trips(trips.filter(~is_before_cutoff))
    return model.predict(
        holdout_trips.select("pickup_datetime", *ROUTE_COLUMNS, "actual_minutes")
    )


def _with_location_features(df: DataFrame, zones: DataFrame) -> DataFrame:
    enriched = lookup_join(
        df,
        zones.select("location_id", "borough"),
        "location_id",
        ZONE_JOIN_KEYS,
        "left",
    )
    return enriched.fillna("", ["pickup_borough", "dropoff_borough"]).withColumns(
        {
            "within_zone": col("pu_location_id") == col("do_location_id"),
            "lower_location_id": least(*ROUTE_COLUMNS),
            "upper_location_id": greatest(*ROUTE_COLUMNS),
        }
    )
