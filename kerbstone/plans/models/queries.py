"""Queries that build the models in a new warehouse from the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from kerbstone.plans.models import build, definitions
from kerbstone.plans.trips.queries import read_combined_trips
from kerbstone.sources.inputs import TABLE_SCHEMAS, read_table, get_table_path
from kerbstone.sources.warehouse import Warehouse


def create_warehouse_with_source(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a scratch warehouse with the for-hire trips registered as the models' source table."""
    warehouse = Warehouse.scratch(spark, "models")
    path = get_table_path(data_dir, "fhv_trips")
    warehouse.replace_external_table(
        build.SOURCE_TABLE, path, TABLE_SCHEMAS["fhv_trips"]
    )
    return warehouse


def staged_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the staging view over all trips."""
    return build.build_staging(create_warehouse_with_source(spark, data_dir))


def staged_test_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the staging view in test-run mode."""
    return build.build_staging(
        create_warehouse_with_source(spark, data_dir), test_run=True
    )


def taxi_fact_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize and return the fact table of green and yellow trips."""
    return build.build_taxi_facts(
        Warehouse.scratch(spark, "models"),
        read_combined_trips(spark, data_dir, "green", "yellow"),
        read_table(spark, data_dir, "taxi_zones"),
    )


def fact_drop_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many trips in each for-hire file are excluded from the fact table, and why."""
    return definitions.count_drop_reasons(
        read_table(spark, data_dir, "fhv_trips"),
        read_table(spark, data_dir, "taxi_zones"),
    )
