"""Models of the municipal housing market, fitted on usable sales and lease lines."""

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    datediff,
    exp,
    lit,
    ln,
    regr_intercept,
    regr_slope,
)

from kerbstone.operators.learning import fit_k_means, fit_least_squares
from kerbstone.operators.ordering import SlicedGroups
from kerbstone.plans.housing.datasets import LEASES, MUNICIPALITY, SALES, DatasetKind
from kerbstone.plans.housing.lines import (
    filter_municipal_lines,
    belongs_to_dataset,
    deduplicate_reloads,
)
from kerbstone.workspace import checkpoint_dataframe

DAYS_PER_YEAR = 365.25
TIME_ORIGIN = dt.date(2016, 1, 1)
AREA_QUARTER_KEY = ["nis_code", "quarter_end"]


def fit_price_trend(sales: DataFrame, min_quarters: int = 8) -> DataFrame:
    """Fit each municipality's compound annual house price growth and forecast one year ahead.

    Regresses the log of the positive quarterly prices on time using least squares.
    ``fitted_price`` is the trend value at the municipality's ``last_quarter``.
    """
    municipal_sales = sales.filter(belongs_to_dataset(SALES.dataset(MUNICIPALITY)))
    prices = _average_medians(municipal_sales, SALES, AREA_QUARTER_KEY, "price").filter(
        col("price") > 0
    )
    trends = prices.groupBy("nis_code").agg(
        count("*").alias("quarters"),
        F.max("quarter_end").alias("last_quarter"),
        regr_slope(ln("price"), _years_since_origin("quarter_end")).alias("slope"),
        regr_intercept(ln("price"), _years_since_origin("quarter_end")).alias(
            "intercept"
        ),
    )
    fitted_log_price = col("intercept") + col("slope") * _years_since_origin(
        "last_quarter"
    )
    return trends.filter(col("quarters") >= min_quarters).select(
        "nis_code",
        "quarters",
        "last_quarter",
        exp("slope").alias("yearly_factor"),
        exp(fitted_log_price).alias("fitted_price"),
        exp(fitted_log_price + col("slope")).alias("next_year_price"),
    )


def estimate_rent(sales: DataFrame, leases: DataFrame) -> DataFrame:
    """Compute ``estimated_rent`` for every municipality and quarter with a positive house price.

    A single model, ``ln(rent) = a + b * ln(price) + c * years``, is fitted on the rows with a
    positive rent. All estimates are null if the model is underdetermined.
    """
    prices = _average_medians(
        filter_municipal_lines(sales), SALES, AREA_QUARTER_KEY, "price"
    ).filter(col("price") > 0)
    rents = _average_medians(
        filter_municipal_lines(leases), LEASES, AREA_QUARTER_KEY, "rent"
    )
    panel = checkpoint_dataframe(prices.join(rents, AREA_QUARTER_KEY, "left"))
    fitted_log_rent = fit_least_squares(
        panel.filter(col("rent") > 0),
        ln("rent"),
        [ln("price"), _years_since_origin("quarter_end")],
    )
    return panel.withColumn("estimated_rent", exp(fitted_log_rent))


def cluster_market_segments(
    sales: DataFrame, leases: DataFrame, num_segments: int = 4
) -> DataFrame:
    """Cluster municipalities with k-means on the logs of their overall price and rent.

    ``segment`` starts at 1 for the cheapest market. Clusters are initialized from equal-frequency
    price buckets instead of random centroids, so the result is deterministic.
    """
    prices = _average_medians(
        filter_municipal_lines(sales), SALES, ["nis_code"], "price"
    )
    rents = _average_medians(
        filter_municipal_lines(leases), LEASES, ["nis_code"], "rent"
    )
    markets = prices.join(rents, "nis_code").filter(
        (col("price") > 0) & (col("rent") > 0)
    )
    points = checkpoint_dataframe(
        SlicedGroups(markets, [], ["price", "nis_code"]).with_position("place")
    )
    bucket_size, remainder = divmod(points.count(), num_segments)
    bucket_starts = (
        index * bucket_size + min(index, remainder) for index in range(num_segments)
    )
    price_bucket = sum((col("place") >= start).cast("int") for start in bucket_starts)
    segment = fit_k_means(points, [ln("price"), ln("rent")], price_bucket)
    return points.select("nis_code", "price", "rent", segment.alias("segment"))


def _average_medians(
    lines: DataFrame, kind: DatasetKind, group_cols: list[str], output_col: str
) -> DataFrame:
    deduplicated = deduplicate_reloads(lines, *group_cols, kind.median)
    return deduplicated.groupBy(group_cols).agg(avg(kind.median).alias(output_col))


def _years_since_origin(date_col: str) -> Column:
    return datediff(date_col, lit(TIME_ORIGIN)) / DAYS_PER_YEAR
