from collections import Counter

from kerbstone.plans.models import build, queries
from kerbstone.schemas import FHV_TRIPS
from tests.support import create_df, create_warehouse, collect_sorted_rows
from tests.trip_files import write_zones


def test_build_models_joins_pickup_and_dropoff_zones_and_supports_reruns(
    spark, tmp_path
):
    routes = [(1, 2)] * 120 + [(1, 3), (1, 9), (None, 2)]
    trips = [
        {"pu_location_id": pickup_id, "do_location_id": dropoff_id}
        for pickup_id, dropoff_id in routes
    ]
    warehouse = create_warehouse(spark, tmp_path / "warehouse")
    warehouse.replace_table(build.SOURCE_TABLE, create_df(spark, FHV_TRIPS, trips))

    assert (
        build.build_models(warehouse, write_zones(tmp_path), test_run=True).count()
        <= 100
    )
    fact_df = build.build_models(
        warehouse, write_zones(tmp_path, "Dale"), full_refresh=False
    )
    assert (
        collect_sorted_rows(fact_df, "pickup_zone", "dropoff_zone")
        == [("Docks, East", "Hill")] * 120
    )

    build.build_models(warehouse, write_zones(tmp_path, "NA"))
    assert collect_sorted_rows(warehouse.table(build.DIMENSION_TABLE)) == [
        (1, "West", "Docks, East", "Green Zone"),
        (2, "West", "NA", None),
        (3, "Unknown", "NA", "N/A"),
    ]
    failed_checks_df = build.check_models(warehouse).filter("NOT passed")
    assert collect_sorted_rows(
        failed_checks_df, "column_name", "check_name", "failures"
    ) == [
        ("dispatching_base_num", "not_null", 123),
        ("pickup_datetime", "not_null", 120),
        ("pickup_locationid", "not_null", 1),
        ("zone_name", "unique", 1),
    ]


def test_staged_test_run_returns_100_row_subset(spark, odd_tables):
    sample_counts = Counter(
        collect_sorted_rows(queries.staged_test_run(spark, odd_tables))
    )
    assert sample_counts.total() == 100
    assert sample_counts <= Counter(
        collect_sorted_rows(queries.staged_trips(spark, odd_tables))
    )
