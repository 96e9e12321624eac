"""Enrich trips with pickup and drop-off zones from the zone lookup table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from kerbstone.operators.joins import lookup_join
from kerbstone.schemas import ZONES
from kerbstone.sources.delimited import read_csv

# Placeholder borough that the lookup table uses for unmapped locations.
UNKNOWN_BOROUGH = "Unknown"

PICKUP_JOIN_KEY = {"pickup": "pu_location_id"}
ZONE_JOIN_KEYS = {**PICKUP_JOIN_KEY, "dropoff": "do_location_id"}
ROUTE_COLUMNS = tuple(ZONE_JOIN_KEYS.values())


def read_zones(spark: SparkSession, zones_csv: str) -> DataFrame:
    """Read the zone lookup CSV. Fail on malformed rows, as it is small and every row matters."""
    return read_csv(spark, zones_csv, ZONES, multi_line=True)


def is_known_zone() -> Column:
    """Return a predicate matching zones with a known borough."""
    return col("borough") != UNKNOWN_BOROUGH


def select_zone_names(zones: DataFrame) -> DataFrame:
    """Select ``location_id``, ``borough`` and ``zone_name`` (aliased to ``zone``)."""
    return zones.select("location_id", "borough", col("zone_name").alias("zone"))


def with_known_zones(
    trips: DataFrame, zones: DataFrame, join_keys: dict[str, str] = ZONE_JOIN_KEYS
) -> DataFrame:
    """Add borough and zone per join key, keeping only trips in known zones. Supports streaming."""
    return lookup_join(
        trips,
        select_zone_names(zones.filter(is_known_zone())),
        "location_id",
        join_keys,
    )
