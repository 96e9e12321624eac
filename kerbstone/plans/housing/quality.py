"""Data quality checks on the parsed housing lines as loaded, before any cleaning."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    lit,
    when,
)

from kerbstone.operators.checks import find_duplicate_keys
from kerbstone.operators.cleaning import count_duplicates, drop_incomplete, is_complete
from kerbstone.operators.profiling import describe_groups
from kerbstone.plans.housing.datasets import (
    LEASES,
    SALES,
    DatasetKind,
    Selection,
    get_expected_files,
    extract_area_level,
    add_file_metadata,
)
from kerbstone.plans.housing.lines import is_comparable
from kerbstone.schemas import DOUBLE
from kerbstone.sources.lake import GZIP_OPTIONS

SALES_KEY = ["source_file", "nis_code", "fictious", "transaction_type", "parcel_nature"]


def find_pending_files(
    sales: DataFrame, leases: DataFrame, selection: Selection
) -> DataFrame:
    """Return the expected files of ``selection`` that have no loaded rows, with their ``lake_key``."""
    loaded_files = _union_with_kind(sales, leases, "source_file").distinct()
    return (
        get_expected_files(sales.sparkSession, selection)
        .join(loaded_files, ["kind", "source_file"], "left_anti")
        .withColumn("lake_key", concat_ws("/", "kind", "dataset", "source_file"))
        .select("kind", "dataset", "quarter_end", "lake_key")
    )


def audit_reloads(sales: DataFrame, leases: DataFrame) -> DataFrame:
    """Report how many times each file's lines were loaded.

    ``load_state`` is ``once``, ``repeated`` if all lines were reloaded the same number of times,
    or ``uneven`` if the counts differ, which indicates a partial load.
    """
    line_counts = count_duplicates(
        _union_with_kind(sales, leases, "source_file", "source_row")
    )
    min_copies = F.min("copies")
    max_copies = F.max("copies")
    load_state = (
        when(max_copies == 1, "once")
        .when(min_copies == max_copies, "repeated")
        .otherwise("uneven")
    )
    return line_counts.groupBy("kind", "source_file").agg(
        F.sum("copies").alias("row_count"),
        count("*").alias("source_lines"),
        count_if(col("copies") > 1).alias("reloaded_lines"),
        load_state.alias("load_state"),
    )


def find_duplicate_sales_keys(sales: DataFrame) -> DataFrame:
    """Return the natural keys that occur more than once.

    If ``source_lines`` is 1, the same line was reloaded; otherwise the file itself repeats the key.
    """
    return find_duplicate_keys(
        sales, SALES_KEY, count_distinct("source_row").alias("source_lines")
    )


def compute_join_coverage(sales: DataFrame, leases: DataFrame) -> DataFrame:
    """Count the areas with usable sales, usable leases, both or neither, per level and quarter."""
    has_sales = col("has_sales")
    has_leases = col("has_leases")
    areas = (
        _flag_usable_lines(sales, SALES)
        .union(_flag_usable_lines(leases, LEASES))
        .groupBy("area_level", "quarter_end", "nis_code")
        .agg(
            bool_or(has_sales).alias("has_sales"),
            bool_or(has_leases).alias("has_leases"),
        )
    )
    return areas.groupBy("area_level", "quarter_end").agg(
        count("*").alias("areas"),
        count_if(has_sales & has_leases).alias("with_both"),
        count_if(has_sales & ~has_leases).alias("sales_only"),
        count_if(~has_sales & has_leases).alias("leases_only"),
        count_if(~has_sales & ~has_leases).alias("with_neither"),
    )


def profile_sales(
    sales: DataFrame, output_path: str, level: str = "StatisticalUnit"
) -> DataFrame:
    """Write a level's complete sales lines as gzip Parquet and return summary statistics per file."""
    cleaned = drop_incomplete(sales.filter(col("source_file").startswith(level)))
    cleaned.write.mode("overwrite").options(**GZIP_OPTIONS).parquet(output_path)
    saved = sales.sparkSession.read.schema(cleaned.schema).parquet(output_path)
    numeric_cols = [field.name for field in SALES.columns if field.dataType == DOUBLE]
    return describe_groups(saved, numeric_cols, ["source_file"])


def _union_with_kind(sales: DataFrame, leases: DataFrame, *columns: str) -> DataFrame:
    return sales.select(lit(SALES.name).alias("kind"), *columns).union(
        leases.select(lit(LEASES.name), *columns)
    )


def _flag_usable_lines(lines: DataFrame, kind: DatasetKind) -> DataFrame:
    is_usable = is_complete(kind.columns) & is_comparable(kind)
    return add_file_metadata(lines.filter(col("nis_code").isNotNull())).select(
        extract_area_level(col("dataset")).alias("area_level"),
        "quarter_end",
        "nis_code",
        (is_usable & lit(kind is SALES)).alias("has_sales"),
        (is_usable & lit(kind is LEASES)).alias("has_leases"),
    )
