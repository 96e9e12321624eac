"""Warehouse table layouts for for-hire trips, and the cost of a date range scan in each."""

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    nullif,
    try_divide,
    when,
    zeroifnull,
)
from pyspark.sql.types import DecimalType

from kerbstone.functions.times import is_in_date_range
from kerbstone.operators.cleaning import cast_columns
from kerbstone.plans.trips.questions import lacks_locations
from kerbstone.plans.trips.zones import ROUTE_COLUMNS
from kerbstone.schemas import DATE, FHV_TRIPS, LONG, schema
from kerbstone.session import run_in_parallel
from kerbstone.sources import files
from kerbstone.sources.delimited import get_reader_options
from kerbstone.sources.warehouse import Warehouse

EXTERNAL_TABLE = "fhv_external"

# Some files contain IDs like 264.0, which Spark can parse as a decimal but not as an integer.
CSV_SCHEMA = schema(FHV_TRIPS, **dict.fromkeys(ROUTE_COLUMNS, DecimalType(19, 0)))


@dataclass(frozen=True)
class TableLayout:
    """Partitioning and clustering settings for the table ``fhv_<name>``."""

    name: str
    by_date: bool = False
    cluster_by: Sequence[str] = ()

    @property
    def table(self) -> str:
        """The name of the table."""
        return f"fhv_{self.name}"

    def store(self, warehouse: Warehouse, trips: DataFrame) -> DataFrame:
        """Create or replace the table with every trip, and return it."""
        if not self.by_date:
            return warehouse.replace_table(self.table, trips, [], self.cluster_by)
        trips_with_date = trips.withColumn(
            "pickup_date", col("pickup_datetime").cast(DATE)
        )
        return warehouse.replace_table(
            self.table, trips_with_date, ["pickup_date"], self.cluster_by
        )

    def read_days(
        self, warehouse: Warehouse, start_date: dt.date, end_date: dt.date
    ) -> DataFrame:
        """Read trips in the inclusive pickup date range, pruning partitions where possible."""
        trips = warehouse.table(self.table)
        if self.by_date:
            return trips.filter(_pickup_date_between(start_date, end_date))
        return trips.filter(
            is_in_date_range(col("pickup_datetime"), start_date, end_date)
        )


PLAIN = TableLayout("plain")
PARTITIONED = TableLayout("partitioned", by_date=True)
CLUSTERED = TableLayout(
    "clustered", by_date=True, cluster_by=("affiliated_base_number",)
)
LAYOUTS = (PLAIN, PARTITIONED, CLUSTERED)


def load_from_lake(
    warehouse: Warehouse, pattern: str, multi_line: bool = False
) -> DataFrame:
    """Create an external table over CSV files matching ``pattern`` and copy it to the plain table.

    Each line is one row, unless ``multi_line`` allows line breaks in quoted values. Returns the
    same metrics for both tables so they can be reconciled.
    """
    external = warehouse.replace_external_table(
        EXTERNAL_TABLE, pattern, CSV_SCHEMA, "csv", get_reader_options(multi_line)
    )
    plain = PLAIN.store(
        warehouse, cast_columns(external, dict.fromkeys(ROUTE_COLUMNS, LONG))
    )
    metrics = [
        count("*").alias("trips"),
        count_distinct(nullif("affiliated_base_number", lit(""))).alias(
            "affiliated_bases"
        ),
        count_if(lacks_locations()).alias("trips_without_locations"),
    ]
    return external.agg(lit("external").alias("table_kind"), *metrics).union(
        plain.agg(lit(PLAIN.name), *metrics)
    )


def write_all_layouts(warehouse: Warehouse, trips: DataFrame) -> None:
    """Write the trips in all three layouts in parallel."""
    run_in_parallel(
        warehouse.spark, lambda layout: layout.store(warehouse, trips), LAYOUTS
    )


def get_active_bases(
    warehouse: Warehouse, start_date: dt.date, end_date: dt.date
) -> DataFrame:
    """Return each layout's distinct affiliated bases (including null) with a pickup in the range."""
    bases_per_layout = (
        layout.read_days(warehouse, start_date, end_date).select(
            lit(layout.name).alias("layout"), "affiliated_base_number"
        )
        for layout in LAYOUTS
    )
    return reduce(DataFrame.union, bases_per_layout).distinct()


def build_scan_cost_report(
    warehouse: Warehouse, start_date: dt.date, end_date: dt.date
) -> DataFrame:
    """Report each layout's total files and bytes, and those scanned by a date range query.

    ``bytes_read`` is the size of the files left after partition pruning, as Spark reports it for
    the scan. Column pruning reduces the cost of all layouts equally.
    """

    def compute_scan_cost(layout: TableLayout) -> DataFrame:
        partition_schema = schema(pickup_date=DATE) if layout.by_date else schema()
        listing = files.list_files(
            warehouse.spark, warehouse.folder(layout.table), partition_schema
        )
        is_scanned = (
            _pickup_date_between(start_date, end_date) if layout.by_date else lit(True)
        )
        return listing.agg(
            lit(layout.name).alias("layout"),
            count("*").alias("file_count"),
            avg("length").alias("mean_file_bytes"),
            zeroifnull(F.sum("length")).alias("total_bytes"),
            count_if(is_scanned).alias("files_read"),
            zeroifnull(F.sum(when(is_scanned, col("length")))).alias("bytes_read"),
        )

    costs = reduce(
        DataFrame.union, run_in_parallel(warehouse.spark, compute_scan_cost, LAYOUTS)
    )
    return costs.withColumn("share_read", try_divide("bytes_read", "total_bytes"))


def _pickup_date_between(start_date: dt.date, end_date: dt.date) -> Column:
    return col("pickup_date").between(start_date, end_date)
