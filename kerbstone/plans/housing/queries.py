"""Housing jobs and reports that run on the tables in a data directory.

Jobs that write output use a new scratch path in the shared directory and return the stored result.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from kerbstone.plans.housing import dashboard, estimates, quality
from kerbstone.plans.housing.datasets import (
    DATASET_KINDS,
    LEASES,
    MUNICIPALITY,
    SALES,
    DatasetKind,
    Selection,
)
from kerbstone.plans.housing.landing import LandingTable
from kerbstone.plans.housing.lines import filter_usable_lines
from kerbstone.session import run_in_parallel
from kerbstone.sources.delimited import read_csv
from kerbstone.sources.inputs import read_table
from kerbstone.sources.warehouse import Warehouse
from kerbstone.workspace import generate_scratch_path

EXPECTED_YEARS = range(2016, 2024)


def release_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all releases to a landing table and return its log."""
    table = LandingTable(spark, generate_scratch_path(spark, "housing_landing"))
    table.apply(_read_releases(spark, data_dir))
    return table.log()


def price_rent_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean price and rent across all municipalities, per quarter."""
    return dashboard.price_rent_trend(*_read_usable_lines(spark, data_dir))


def ratio_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each municipality's lowest and highest price-to-rent ratio."""
    return dashboard.ratio_extremes(*_read_usable_lines(spark, data_dir))


def ratio_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each quarter's lowest and highest municipal price-to-rent ratio."""
    return dashboard.ratio_range(*_read_usable_lines(spark, data_dir))


def buy_or_rent_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each quarter's top ten municipalities for buying and for renting."""
    return dashboard.buy_or_rent_ranking(*_read_usable_lines(spark, data_dir))


def yearly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the year-over-year growth in municipal prices and rents."""
    return dashboard.yearly_growth(*_read_usable_lines(spark, data_dir))


def weighted_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly municipal ratios and yields, weighted by deal count."""
    return dashboard.weighted_ratio(*_read_usable_lines(spark, data_dir))


def price_trend_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each municipality's house price trend."""
    return estimates.fit_price_trend(
        filter_usable_lines(_parsed(spark, data_dir, SALES), SALES)
    )


def rent_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate municipal rents from house prices."""
    return estimates.estimate_rent(*_read_usable_lines(spark, data_dir))


def market_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster municipalities into four market segments by price and rent."""
    return estimates.cluster_market_segments(*_read_usable_lines(spark, data_dir))


def unit_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the complete sales lines of statistical units and return summary statistics per file."""
    return quality.profile_sales(
        _parsed(spark, data_dir, SALES), generate_scratch_path(spark, "unit_sales")
    )


def pending_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the expected files for 2016 to 2023 that are not loaded yet."""
    sales, leases = (_parsed(spark, data_dir, kind) for kind in DATASET_KINDS)
    return quality.find_pending_files(sales, leases, Selection(years=EXPECTED_YEARS))


def unique_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate natural keys in the sales data."""
    return quality.find_duplicate_sales_keys(_parsed(spark, data_dir, SALES))


def join_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many areas have no ratio because they lack usable sales or leases."""
    return quality.compute_join_coverage(
        *(_parsed(spark, data_dir, kind) for kind in DATASET_KINDS)
    )


def reload_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which files were fully or partially reloaded."""
    return quality.audit_reloads(
        *(_parsed(spark, data_dir, kind) for kind in DATASET_KINDS)
    )


def _read_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "housing_archives")


def _parsed(spark: SparkSession, data_dir: str, kind: DatasetKind) -> DataFrame:
    return read_table(spark, data_dir, kind.input_table)


def _read_usable_lines(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        filter_usable_lines(_parsed(spark, data_dir, kind), kind)
        for kind in DATASET_KINDS
    ]


def _union_sales_and_leases(
    reader: Callable[[DatasetKind], DataFrame], columns: list
) -> DataFrame:
    sales, leases = (
        reader(kind).select(
            *columns,
            col(kind.deals).alias("deals"),
            col(kind.median).alias("median_value")
        )
        for kind in DATASET_KINDS
    )
    return sales.union(leases)
