"""Streaming job that maintains the municipal price-to-rent table from parsed records."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col

from kerbstone.plans.housing.datasets import LEASES, SALES, DatasetKind
from kerbstone.plans.housing.lines import (
    get_line_key_columns,
    filter_municipal_lines,
    filter_usable_lines,
)
from kerbstone.plans.housing.ratios import AREA_QUARTER, with_ratio
from kerbstone.streaming.jobs import StreamJob, deduplicate_stream, upsert_to_folder


def price_to_rent(sales: DataFrame, leases: DataFrame, output_dir: str) -> StreamJob:
    """Upsert the price-to-rent ratio per municipality and quarter as either stream adds records.

    The streams are unioned into one aggregation instead of joined. The aggregation keeps running
    averages, so arrival order does not matter and no quarter ever has to be finalized.
    """
    averages_df = (
        _deduplicate_usable_lines(sales, SALES)
        .unionByName(
            _deduplicate_usable_lines(leases, LEASES), allowMissingColumns=True
        )
        .groupBy(AREA_QUARTER)
        .agg(avg("price_p50").alias("price_p50"), avg("rent_p50").alias("rent_p50"))
        .filter(col("price_p50").isNotNull() & col("rent_p50").isNotNull())
    )
    return upsert_to_folder(
        with_ratio(averages_df), output_dir, AREA_QUARTER, ["quarter_end"]
    )


def _deduplicate_usable_lines(lines: DataFrame, kind: DatasetKind) -> DataFrame:
    key_columns = get_line_key_columns(lines)
    usable_df = filter_municipal_lines(filter_usable_lines(lines, kind)).select(
        *key_columns, *AREA_QUARTER, kind.median
    )
    return deduplicate_stream(usable_df, key_columns).drop(*key_columns)
