"""Incrementally load metered trips from the data lake into a warehouse table."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, regexp_extract

from kerbstone.functions.numbers import nan_to_null
from kerbstone.plans.trips.lake import TripLake
from kerbstone.plans.trips.services import ACCEPTED
from kerbstone.schemas import DOUBLE, LONG, STRING, schema
from kerbstone.session import create_local_dataframe
from kerbstone.sources.ledger import Ledger
from kerbstone.sources.warehouse import TABLE_COLUMN, Warehouse

log = logging.getLogger(__name__)

PASSENGER_FILL_VALUES = {"passenger_count": 0}

LOAD_METRICS_SCHEMA = schema(
    rows_loaded=LONG,
    missing_before=LONG,
    missing_after=LONG,
    zero_passenger_rows=LONG,
    passengers=DOUBLE,
)
LOAD_PROGRESS_SCHEMA = schema(
    schema(load_period=STRING, version=LONG), LOAD_METRICS_SCHEMA
)


def append_months(
    lake: TripLake,
    warehouse: Warehouse,
    year: int,
    months: Sequence[int],
    table: str | None = None,
) -> DataFrame:
    """Load the given months of metered trips into ``table`` (default ``<service>_rides``).

    Missing passenger counts are filled with 0 and flagged in ``passenger_count_filled``. Each month
    overwrites its own ``load_period`` partition, so reruns are idempotent. Returns load metrics
    with one row per month plus a ``total`` row.
    """
    spark = lake.spark
    table = table or f"{lake.service.name}_rides"
    lake_keys = sorted(
        {f"{lake.service.dataset_key(year, month)}.parquet" for month in months}
    )
    ledger = Ledger(
        spark,
        f"{warehouse.location}/_loaded_{table}",
        LOAD_PROGRESS_SCHEMA,
        ["load_period"],
    )
    is_eligible = col("lake_key").isin(lake_keys) & (col("status") == ACCEPTED)
    available_versions = _with_load_period(lake.dataset.versions().filter(is_eligible))
    pending = ledger.pending(available_versions).collect()
    log.info("%d months of %s are new or changed", len(pending), table)
    if pending:
        metrics = _compute_load_metrics(_store(lake, warehouse, table, pending))
        versions = create_local_dataframe(spark, pending, available_versions.schema)
        ledger.record(versions.join(metrics, "load_period", "left"))

    requested_periods = _with_load_period(
        create_local_dataframe(spark, zip(lake_keys), schema(lake_key=STRING))
    )
    report = requested_periods.join(ledger.finished(), "load_period", "left").fillna(0)
    agg_exprs = (F.sum(name).alias(name) for name in LOAD_METRICS_SCHEMA.names)
    return report.rollup("load_period").agg(*agg_exprs).fillna("total")


def _store(
    lake: TripLake, warehouse: Warehouse, table: str, months: Sequence[Row]
) -> DataFrame:
    """Overwrite the table partitions for ``months`` and read back the written rows."""
    periods = [month.load_period for month in months]
    trips = lake.trips().filter(
        col("lake_key").isin([month.lake_key for month in months])
    )
    rides = (
        _with_load_period(trips)
        .withColumns(
            {
                "passenger_count_filled": _is_passenger_count_missing(),
                TABLE_COLUMN: lit(table),
            }
        )
        .fillna(PASSENGER_FILL_VALUES)
        .drop("lake_key")
    )
    warehouse.replace_partitions(
        rides, ["load_period"], [(table, period) for period in periods]
    )
    return warehouse.table(table).filter(col("load_period").isin(periods))


def _compute_load_metrics(rides: DataFrame) -> DataFrame:
    return rides.groupBy("load_period").agg(
        count("*").alias("rows_loaded"),
        count_if("passenger_count_filled").alias("missing_before"),
        count_if(_is_passenger_count_missing()).alias("missing_after"),
        count_if(col("passenger_count") == 0).alias("zero_passenger_rows"),
        F.sum("passenger_count").cast(DOUBLE).alias("passengers"),
    )


def _with_load_period(df: DataFrame) -> DataFrame:
    period = regexp_extract("lake_key", r"_([0-9]{4}-[0-9]{2})\.parquet$", 1)
    return df.withColumn("load_period", period)


def _is_passenger_count_missing() -> Column:
    return nan_to_null(col("passenger_count")).isNull()
