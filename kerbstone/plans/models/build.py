"""Build and validate the warehouse models. Each model reads its upstream models by name."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from kerbstone.operators.checks import NOT_NULL, UNIQUE, Check, run_checks
from kerbstone.plans.models import definitions
from kerbstone.plans.trips.zones import read_zones
from kerbstone.sources.warehouse import Warehouse

SOURCE_TABLE = "fhv_tripdata"
LOOKUP_TABLE = "taxi_zone_lookup"
STAGING_VIEW = "stg_fhv_trips"
DIMENSION_TABLE = "dim_zones"
FACT_TABLE = "fact_trips"
TAXI_FACT_TABLE = "taxi_fact_trips"

TEST_RUN_ROWS = 100

CHECKS = (
    Check(DIMENSION_TABLE, "location_id", UNIQUE),
    Check(DIMENSION_TABLE, "location_id", NOT_NULL),
    Check(DIMENSION_TABLE, "zone_name", UNIQUE),
    Check(DIMENSION_TABLE, "zone_name", NOT_NULL),
    Check(STAGING_VIEW, "dispatching_base_num", NOT_NULL),
    Check(STAGING_VIEW, "pickup_locationid", NOT_NULL),
    Check(STAGING_VIEW, "dropoff_locationid", NOT_NULL),
    Check(FACT_TABLE, "pickup_datetime", NOT_NULL),
    Check(FACT_TABLE, "pickup_zone", NOT_NULL),
)


def build_models(
    warehouse: Warehouse,
    zones_csv: str,
    source_table: str = SOURCE_TABLE,
    test_run: bool = False,
    full_refresh: bool = True,
) -> DataFrame:
    """Build the lookup, staging view, dimension and fact table in order; return the fact table.

    ``source_table`` is the warehouse table of raw for-hire trips.
    """
    load_lookup(warehouse, zones_csv, full_refresh)
    build_staging(warehouse, source_table, test_run)
    build_dimension(warehouse)
    facts = definitions.transform_trip_facts(
        warehouse.table(STAGING_VIEW), warehouse.table(DIMENSION_TABLE)
    )
    return warehouse.replace_table(FACT_TABLE, facts)


def load_lookup(
    warehouse: Warehouse, zones_csv: str, full_refresh: bool = True
) -> DataFrame:
    """Load the zone lookup from CSV. Without ``full_refresh``, an existing table is kept."""
    if not full_refresh and warehouse.has(LOOKUP_TABLE):
        return warehouse.table(LOOKUP_TABLE)
    return warehouse.replace_table(LOOKUP_TABLE, read_zones(warehouse.spark, zones_csv))


def build_staging(
    warehouse: Warehouse, source_table: str = SOURCE_TABLE, test_run: bool = False
) -> DataFrame:
    """Create or replace the staging view, limited to 100 trips if ``test_run`` is set."""
    limit_clause = f" LIMIT {TEST_RUN_ROWS}" if test_run else ""
    columns = ", ".join(definitions.STAGED_COLUMNS)
    query = f"SELECT {columns} FROM {warehouse.attach(source_table)}{limit_clause}"
    return warehouse.replace_view(STAGING_VIEW, query)


def build_dimension(warehouse: Warehouse) -> DataFrame:
    """Create or replace the zone dimension from the lookup table."""
    return warehouse.replace_table(
        DIMENSION_TABLE,
        definitions.transform_zone_dimension(warehouse.table(LOOKUP_TABLE)),
    )


def build_taxi_facts(
    warehouse: Warehouse, trips: DataFrame, zones: DataFrame
) -> DataFrame:
    """Create or replace the fact table for the union of green and yellow trips."""
    return warehouse.replace_table(
        TAXI_FACT_TABLE, definitions.transform_taxi_facts(trips, zones)
    )


def check_models(warehouse: Warehouse, checks: Sequence[Check] = CHECKS) -> DataFrame:
    """Run the data quality checks on the built models and report the failures per check."""
    models = {name: warehouse.table(name) for name in {check.model for check in checks}}
    return run_checks(models, checks)
