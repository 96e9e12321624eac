"""Reports for the buy-or-rent dashboard.

Each report takes valid sales and lease records, as stored in the warehouse tables, and covers all
municipalities or only those whose area code is in ``areas``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    day,
    explode,
    lag,
    lit,
    min_by,
    month,
    struct,
    try_divide,
    when,
)

from kerbstone.operators.ranking import top_k
from kerbstone.plans.housing.datasets import LEASES, SALES, DatasetKind
from kerbstone.plans.housing.lines import filter_municipal_lines, deduplicate_reloads
from kerbstone.plans.housing.ratios import municipal_price_to_rent

# Ratios equal to this many decimals count as ties, so that summation order never affects a rank.
TIE_DECIMALS = 6

Areas = Sequence[str] | None


def build_municipal_panel(
    sales: DataFrame, leases: DataFrame, areas: Areas = None
) -> DataFrame:
    """Return ``price``, ``rent``, ``ratio`` and transaction counts per municipality and quarter.

    Only municipality-quarters with both sales and leases are included.
    """
    return municipal_price_to_rent(sales, leases, areas).withColumnsRenamed(
        {"price_p50": "price", "rent_p50": "rent", "price_to_rent_ratio": "ratio"}
    )


def price_rent_trend(
    sales: DataFrame, leases: DataFrame, areas: Areas = None
) -> DataFrame:
    """Return the quarterly mean price, mean rent and transaction totals across municipalities."""
    return (
        build_municipal_panel(sales, leases, areas)
        .groupBy("quarter_end")
        .agg(
            count("*").alias("areas"),
            avg("price").alias("mean_price"),
            avg("rent").alias("mean_rent"),
            F.sum("parcels_number").alias("parcels_number"),
            F.sum("rents_number").alias("rents_number"),
        )
    )


def ratio_extremes(
    sales: DataFrame, leases: DataFrame, areas: Areas = None
) -> DataFrame:
    """Return each municipality's min and max ratio and the first quarter in which each occurred."""
    return (
        _get_valid_ratios(sales, leases, areas)
        .groupBy("nis_code")
        .agg(
            count("*").alias("quarters"),
            *_min_max_ratio_aggs(col("quarter_end"), "quarter"),
        )
    )


def ratio_range(sales: DataFrame, leases: DataFrame, areas: Areas = None) -> DataFrame:
    """Return each quarter's min and max ratio and the corresponding municipalities.

    Ties are broken by the smallest municipality code.
    """
    return (
        _get_valid_ratios(sales, leases, areas)
        .groupBy("quarter_end")
        .agg(count("*").alias("areas"), *_min_max_ratio_aggs(col("nis_code"), "area"))
    )


def buy_or_rent_ranking(
    sales: DataFrame, leases: DataFrame, areas: Areas = None, length: int = 10
) -> DataFrame:
    """Rank the municipalities with the lowest (``buy``) and highest (``rent``) ratios per quarter."""
    advice_df = _get_valid_ratios(sales, leases, areas).withColumn(
        "advice", explode(lit(["buy", "rent"]))
    )
    sort_key = when(col("advice") == "buy", _rounded_ratio()).otherwise(
        -_rounded_ratio()
    )
    group_cols = ["quarter_end", "advice"]
    ranked_df = top_k(
        advice_df, [sort_key, "nis_code"], length, "area_rank", group_cols
    )
    return ranked_df.select(*group_cols, "area_rank", "nis_code", "ratio")


def yearly_growth(
    sales: DataFrame, leases: DataFrame, areas: Areas = None
) -> DataFrame:
    """Return year-over-year price and rent growth factors, or null with no prior-year quarter."""
    year = F.year("quarter_end")
    quarter_window = Window.partitionBy(
        "nis_code", month("quarter_end"), day("quarter_end")
    )
    yoy_window = quarter_window.orderBy(year)

    def growth_factor(name: str) -> Column:
        prior_value = when(
            lag(year).over(yoy_window) == year - 1, lag(name).over(yoy_window)
        )
        return try_divide(name, prior_value).alias(f"{name}_factor")

    return build_municipal_panel(sales, leases, areas).select(
        "nis_code",
        "quarter_end",
        "price",
        "rent",
        growth_factor("price"),
        growth_factor("rent"),
    )


def weighted_ratio(
    sales: DataFrame, leases: DataFrame, areas: Areas = None
) -> DataFrame:
    """Return yearly price, rent, ratio and gross rental yield, weighted by transaction count."""
    prices = _aggregate_weighted_yearly(
        filter_municipal_lines(sales, areas), SALES, "price"
    )
    rents = _aggregate_weighted_yearly(
        filter_municipal_lines(leases, areas), LEASES, "rent"
    )
    return prices.join(rents, ["nis_code", "report_year"]).withColumns(
        {
            "ratio": try_divide("price", "rent"),
            "gross_yield": try_divide(12 * col("rent"), "price"),
        }
    )


def _get_valid_ratios(sales: DataFrame, leases: DataFrame, areas: Areas) -> DataFrame:
    return build_municipal_panel(sales, leases, areas).filter(col("rent") != 0)


def _rounded_ratio() -> Column:
    return F.round("ratio", TIE_DECIMALS)


def _min_max_ratio_aggs(key: Column, suffix: str) -> list[Column]:
    """Build aggregates for the min and max ratio and the ``key`` of each (the smallest on ties)."""
    return [
        F.min("ratio").alias("lowest_ratio"),
        min_by(key, struct(_rounded_ratio(), key)).alias(f"lowest_{suffix}"),
        F.max("ratio").alias("highest_ratio"),
        min_by(key, struct(-_rounded_ratio(), key)).alias(f"highest_{suffix}"),
    ]


def _aggregate_weighted_yearly(
    df: DataFrame, kind: DatasetKind, output_col: str
) -> DataFrame:
    median = col(kind.median)
    weight = col(kind.deals)
    return (
        deduplicate_reloads(
            df.filter(weight > 0), "nis_code", "quarter_end", kind.median, kind.deals
        )
        .groupBy("nis_code", F.year("quarter_end").alias("report_year"))
        .agg((F.sum(median * weight) / F.sum(weight)).alias(output_col))
    )
