"""Housing dataset definitions and the provider's file naming conventions.

There are two *kinds* of data: transactions and leases. A *dataset* is one kind at one
geographic *level*, such as ``MunicipalityWideRealEstateRents``. Each dataset has one file per
quarter, whose level and date are only available from the file name.
"""

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    explode,
    format_string,
    lit,
    month,
    octet_length,
    replace,
    substring_index,
    when,
    year,
)
from pyspark.sql.types import StructType

from kerbstone import schemas
from kerbstone.functions.evaluation import evaluate_once
from kerbstone.functions.times import parse_date_from_name, date_key, month_end

DATASET_INFIX = "WideRealEstate"
DATASET_PATTERN = f"[A-Za-z]+?{DATASET_INFIX}(?:Transactions|Rents)"

# The archive name template (kind, date, territory) and the nationwide territory code.
ARCHIVE_NAME_TEMPLATE = "%s_%s_csv_NA_%s.zip"
NATIONAL_NIS_CODE = "01000"

MUNICIPALITY = "Municipality"
SHARED_LEVELS = ("National", "Regional", "Provincial", "Arrondissement", MUNICIPALITY)
ALL_LEVELS = (*SHARED_LEVELS, "Division", "StatisticalUnit")
QUARTER_MONTHS = (3, 6, 9, 12)


@dataclass(frozen=True)
class DatasetKind:
    """A kind of housing data, with its schema and its deal count and median amount columns."""

    name: str
    suffix: str
    levels: Sequence[str]
    columns: StructType
    deals: str
    median: str

    @property
    def input_table(self) -> str:
        """The name of the input table that holds this kind's parsed lines."""
        return f"housing_{self.name}"

    def dataset(self, level: str) -> str:
        """Return the name of this kind's dataset at ``level``."""
        return f"{level}{DATASET_INFIX}{self.suffix}"


SALES = DatasetKind(
    "transactions",
    "Transactions",
    ALL_LEVELS,
    schemas.HOUSING_SALES,
    "parcels_number",
    "price_p50",
)
LEASES = DatasetKind(
    "leases", "Rents", SHARED_LEVELS, schemas.HOUSING_LEASES, "rents_number", "rent_p50"
)
DATASET_KINDS = (SALES, LEASES)


@dataclass(frozen=True)
class Selection:
    """Filters on the data that a job processes. ``None`` selects all values."""

    kinds: Sequence[str] | None = None
    datasets: Sequence[str] | None = None
    years: Sequence[int] | None = None
    months: Sequence[int] | None = None

    def __post_init__(self) -> None:
        unknown = set(self.kinds or ()) - {kind.name for kind in DATASET_KINDS}
        if unknown:
            raise ValueError(f"Unknown kinds of housing figures: {sorted(unknown)}")

    def chosen_kinds(self) -> list[DatasetKind]:
        """Return the selected dataset kinds."""
        return [
            kind
            for kind in DATASET_KINDS
            if self.kinds is None or kind.name in self.kinds
        ]

    def covers(self) -> Column:
        """Return the selection as a predicate on ``kind``, ``dataset`` and ``quarter_end``."""
        filters = [
            (col("kind"), self.kinds),
            (col("dataset"), self.datasets),
            (year("quarter_end"), self.years),
            (month("quarter_end"), self.months),
        ]
        predicates = (
            column.isin(list(values))
            for column, values in filters
            if values is not None
        )
        return reduce(operator.and_, predicates, lit(True))


SELECT_ALL = Selection()


def add_file_metadata(df: DataFrame, file_name_col: str = "source_file") -> DataFrame:
    """Add ``dataset`` and ``quarter_end`` from the file name, dropping rows where it is invalid."""
    file_name = col(file_name_col)
    return (
        df.withColumn("quarter_end", evaluate_once(_extract_file_date(file_name)))
        .withColumn("dataset", substring_index(file_name, "_", 1))
        .filter(col("quarter_end").isNotNull())
    )


def is_dataset_file(file_name: Column) -> Column:
    """Check whether the file name matches ``<dataset>_<yyyyMMdd>.csv`` with a valid date."""
    return _extract_file_date(file_name).isNotNull()


def extract_area_level(name: Column) -> Column:
    """Extract the geographic level from a dataset name or file name."""
    infix_count = (
        octet_length(name) - octet_length(replace(name, lit(DATASET_INFIX)))
    ) / len(DATASET_INFIX)
    level = call_function(
        "substring_index", name, lit(DATASET_INFIX), infix_count.cast("int")
    )
    # A non-nullable result needs no null filter before a join, so Spark evaluates it only once.
    return coalesce(level, lit(""))


def get_dataset_kind(dataset: Column) -> Column:
    """Return the name of a dataset's kind."""
    return when(dataset.endswith(SALES.suffix), SALES.name).otherwise(LEASES.name)


def parse_archive_period(archive_name: Column) -> dict[str, Column]:
    """Parse ``kind`` and ``quarter_end`` from an archive name; both are null if it has no date."""
    date = parse_date_from_name(archive_name, "(?:transactions|leases)_", "_.*")
    kind = when(date.isNotNull(), substring_index(archive_name, "_", 1))
    return {"kind": kind, "quarter_end": date}


def with_expected_files(periods: DataFrame) -> DataFrame:
    """Explode each ``kind`` and ``quarter_end`` into its ``dataset`` and ``source_file`` names."""
    sales_datasets, lease_datasets = (
        lit([kind.dataset(level) for level in kind.levels]) for kind in DATASET_KINDS
    )
    datasets = when(col("kind") == SALES.name, sales_datasets).otherwise(lease_datasets)
    file_name = format_string("%s_%s.csv", "dataset", date_key(col("quarter_end")))
    return periods.withColumn("dataset", explode(datasets)).withColumn(
        "source_file", file_name
    )


def get_expected_archives(
    spark: SparkSession,
    selection: Selection,
    territories: Sequence[str] = (NATIONAL_NIS_CODE,),
) -> DataFrame:
    """Return the ``name`` of each archive covering :func:`get_expected_files` for ``territories``."""
    periods = (
        get_expected_files(spark, selection).select("kind", "quarter_end").distinct()
    )
    archive_name = format_string(
        ARCHIVE_NAME_TEMPLATE, "kind", date_key(col("quarter_end")), "territory"
    )
    archives = periods.withColumn("territory", explode(lit(list(territories))))
    return archives.select(archive_name.alias("name"))


def get_expected_files(spark: SparkSession, selection: Selection) -> DataFrame:
    """Return the files the provider should publish for ``selection``, which must specify years."""
    if selection.years is None:
        raise ValueError("The list of expected files needs years")
    periods = (
        spark.range(1)
        .select(explode(lit([kind.name for kind in DATASET_KINDS])).alias("kind"))
        .withColumn("year", explode(lit(sorted(set(selection.years)))))
        .withColumn("month", explode(lit(list(QUARTER_MONTHS))))
        .select("kind", month_end(col("year"), col("month")).alias("quarter_end"))
    )
    return with_expected_files(periods).filter(selection.covers())


def _extract_file_date(file_name: Column) -> Column:
    return parse_date_from_name(file_name, f"{DATASET_PATTERN}_", r"\.csv")
