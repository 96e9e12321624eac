"""Broadcast and salted joins between large tables and lookup tables."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
    to_json,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from kerbstone.functions.quoting import column
from kerbstone.session import get_shuffle_partitions

BROADCAST_LIMIT_SETTING = "spark.kerbstone.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 32 * 1024 * 1024


def fits_broadcast(df: DataFrame) -> bool:
    """Scan ``df`` and return whether its uncompressed size is within the broadcast limit."""
    limit = df.sparkSession.conf.get(
        BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)
    )
    row_bytes = sum(
        (_estimate_field_bytes(field) for field in df.schema), lit(8).cast("bigint")
    )
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= int(limit)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to ``df`` if it is within the broadcast limit.

    Larger DataFrames fall back to a shuffle join, where adaptive execution splits skewed keys.
    The size check evaluates ``df``, so pass a materialized or checkpointed DataFrame.
    """
    return broadcast(df) if fits_broadcast(df) else df


def join_skewed_groups(
    df: DataFrame,
    groups_df: DataFrame,
    join_keys: Sequence[str],
    count_col: str,
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to a materialized ``groups_df`` that has each group's row count in ``count_col``.

    ``groups_df`` is broadcast if small enough. Otherwise, groups larger than an average partition
    are salted. There are fewer skewed groups than partitions, so their list is always broadcast.
    """
    if fits_broadcast(groups_df):
        return df.join(broadcast(groups_df), list(join_keys), how)
    rows_per_partition = (
        groups_df.agg(F.sum(count_col)).first()[0] or 0
    ) // get_shuffle_partitions(df.sparkSession) + 1
    key_hash = xxhash64(*join_keys).alias("_hash")
    skewed_keys = groups_df.filter(col(count_col) > rows_per_partition).groupBy(
        key_hash
    )
    skewed_keys = broadcast(
        skewed_keys.agg(ceil(F.max(count_col) / rows_per_partition).alias("_salts"))
    )
    num_salts = coalesce("_salts", lit(1))

    def add_salt(input_df: DataFrame, salt: Column) -> DataFrame:
        joined_df = input_df.select("*", key_hash).join(skewed_keys, "_hash", "left")
        return joined_df.withColumn("_salt", salt).drop("_hash", "_salts")

    replicated_df = add_salt(groups_df, explode(sequence(lit(0), num_salts - 1)))
    salted_df = add_salt(df, spark_partition_id() % num_salts)
    return salted_df.join(replicated_df, [*join_keys, "_salt"], how).drop("_salt")


def lookup_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    lookup_key: str,
    roles: Mapping[str, str],
    how: str = "inner",
) -> DataFrame:
    """Join ``lookup_df`` once per role, adding its non-key columns as ``<role>_<name>``.

    ``roles`` maps each role to the fact column that references ``lookup_key``. An inner join drops
    facts with a null or unmatched key. ``fact_df`` may be a streaming DataFrame.
    """
    lookup_df = broadcast_if_small(lookup_df)
    attributes = [name for name in lookup_df.columns if name != lookup_key]
    for role, fact_key in roles.items():
        prefixed_cols = (column(name).alias(f"{role}_{name}") for name in attributes)
        role_df = lookup_df.select(column(lookup_key).alias("_key"), *prefixed_cols)
        fact_df = fact_df.join(role_df, column(fact_key) == col("_key"), how).drop(
            "_key"
        )
    return fact_df


def _estimate_field_bytes(field: StructField) -> Column:
    value = column(field.name)
    if isinstance(field.dataType, (ArrayType, MapType, StructType)):
        value = to_json(value)
    elif not isinstance(field.dataType, (StringType, BinaryType)):
        return lit(8)
    return coalesce(octet_length(value), lit(0)) + 8
