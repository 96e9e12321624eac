"""Missing-value handling, type casting, duplicate counts and Python UDFs."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrays_overlap,
    count,
    expr,
    isnan,
    lit,
    udf,
    when,
)
from pyspark.sql.types import (
    DataType,
    DoubleType,
    FloatType,
    IntegralType,
    StringType,
    StructField,
    StructType,
)

from kerbstone.functions.numbers import strip_zero_fraction
from kerbstone.functions.quoting import column, quote_name
from kerbstone.functions.text import is_missing_text


def fields(df: DataFrame, columns: Sequence[str] | None = None) -> StructType:
    """Return the schema of ``columns`` (case-insensitive), or the full schema by default."""
    if columns is None:
        return df.schema
    by_name = {field.name.lower(): field for field in df.schema}
    return StructType([by_name[name.lower()] for name in columns])


def is_missing(field: StructField, marks: Sequence[str] = ()) -> Column:
    """Test whether the field is null, NaN or a string equal to a null marker in ``marks``."""
    value = column(field.name)
    if _is_float(field):
        return value.isNull() | isnan(value)
    if marks and _is_string(field):
        return is_missing_text(value, marks)
    return value.isNull()


def is_complete(schema: StructType) -> Column:
    """Test that no ``schema`` field is null or NaN. Unlike ``dropna``, this can be pushed down."""
    predicates = [f"{quote_name(field.name)} IS NOT NULL" for field in schema]
    predicates += [
        f"NOT isnan({quote_name(field.name)})" for field in schema if _is_float(field)
    ]
    return expr(" AND ".join(predicates) or "true")


def drop_incomplete(
    df: DataFrame, columns: Sequence[str] | None = None, marks: Sequence[str] = ()
) -> DataFrame:
    """Drop rows with a missing value in any of ``columns`` (all columns by default)."""
    schema = fields(df, columns)
    complete_df = df.filter(is_complete(schema))
    string_cols = [quote_name(field.name) for field in schema if _is_string(field)]
    if not (marks and string_cols):
        return complete_df
    return complete_df.filter(~arrays_overlap(array(string_cols), lit(list(marks))))


def normalize_missing(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    marks: Sequence[str] = (),
    count_as: str | None = None,
) -> DataFrame:
    """Replace NaN and the null marker strings in ``marks`` with null.

    If ``count_as`` is set, add a column of that name counting the values replaced in each row.
    """
    predicates = {field.name: is_missing(field, marks) for field in fields(df, columns)}
    updates = {
        name: when(~missing, column(name)) for name, missing in predicates.items()
    }
    if count_as:
        replaced_flags = (
            missing & column(name).isNotNull() for name, missing in predicates.items()
        )
        updates[count_as] = sum((flag.cast("int") for flag in replaced_flags), lit(0))
    return df.withColumns(updates)


def cast_columns(df: DataFrame, types: Mapping[str, DataType]) -> DataFrame:
    """Cast the named columns (case-insensitive), ignoring names that are not in ``df``.

    Values that cannot be cast become null. Strings like ``264.0`` are accepted as integers.
    """
    target_types = {name.lower(): data_type for name, data_type in types.items()}
    casts = {}
    for field in df.schema:
        target_type = target_types.get(field.name.lower(), field.dataType)
        if target_type != field.dataType:
            value = column(field.name)
            if _is_string(field) and isinstance(target_type, IntegralType):
                value = strip_zero_fraction(value)
            casts[field.name] = value.try_cast(target_type)
    return df.withColumns(casts)


def count_duplicates(df: DataFrame) -> DataFrame:
    """Count the ``copies`` of each distinct row, with partial aggregation before the shuffle."""
    return df.groupBy(*map(column, df.columns)).agg(count("*").alias("copies"))


def apply_python_udf(
    df: DataFrame,
    func: Callable[..., object],
    return_type: DataType | str,
    input_cols: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Add ``output_col`` by applying a Python function to ``input_cols``, with nulls as ``None``.

    Values are sent to Python in Arrow batches. If inputs repeat, aggregate by them first so
    that the function runs once per distinct value.
    """
    return df.withColumn(
        output_col, udf(func, return_type, useArrow=True)(*map(column, input_cols))
    )


def _is_float(field: StructField) -> bool:
    return isinstance(field.dataType, (DoubleType, FloatType))


def _is_string(field: StructField) -> bool:
    return isinstance(field.dataType, StringType)
