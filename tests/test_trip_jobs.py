"""Tests for trip job outputs and rerun behaviour."""

import gzip
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from kerbstone.plans.trips import layouts, queries, questions, raw_csv
from kerbstone.plans.trips.lake import TripLake
from kerbstone.plans.trips.services import FHV, GREEN, YELLOW
from kerbstone.schemas import FHV_TRIPS, ZONES
from kerbstone.sources.inputs import read_table
from tests.support import (
    assert_rows_equal,
    at,
    get_data_file_mtimes,
    parse_date,
    create_df,
    create_warehouse,
    get_physical_plan,
    get_scan_metric,
    collect_sorted_rows,
)
from tests.trip_files import make_green_trip, write_monthly_trips, write_zones


def test_large_gzip_input_is_written_by_multiple_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("kerbstone.plans.trips.lake.HUGE_FILE_BYTES", 1000)
    write_monthly_trips(
        tmp_path / "source",
        GREEN,
        1,
        [make_green_trip(vendor_id=n) for n in range(2000)],
    )
    write_monthly_trips(tmp_path / "source", GREEN, 2, [make_green_trip()] * 9)
    lake = TripLake(spark, f"{tmp_path}/lake", GREEN)
    assert collect_sorted_rows(lake.publish(f"{tmp_path}/source"), "rows_written") == [
        (9,),
        (2000,),
    ]
    assert len(get_data_file_mtimes(lake.dataset.path)) == 4 + 1


def test_files_differing_only_by_extension_do_not_overwrite_each_other(spark, tmp_path):
    source_dir = tmp_path / "source"
    lake = TripLake(spark, f"{tmp_path}/lake", GREEN)
    gzip_path = Path(write_monthly_trips(source_dir, GREEN, 1, [make_green_trip()]))
    lake.publish(str(source_dir))
    gzip_path.with_suffix("").write_bytes(gzip.decompress(gzip_path.read_bytes()))
    lake.publish(str(source_dir))
    assert lake.trips().count() == 2


def test_unclosed_quote_quarantines_only_malformed_row(spark, tmp_path):
    trips = [make_green_trip(store_and_fwd_flag=f"<{n}>") for n in range(1000)]
    path = Path(write_monthly_trips(tmp_path / "source", GREEN, 1, trips))
    # Simulate corruption by injecting an unclosed quote into one row.
    path.write_bytes(
        gzip.compress(gzip.decompress(path.read_bytes()).replace(b"<5>", b'"N'))
    )
    lake = TripLake(spark, f"{tmp_path}/lake", GREEN)
    assert collect_sorted_rows(
        lake.publish(str(path.parent)), "rows_written", "rows_quarantined"
    ) == [(999, 1)]
    assert ',"N,' in lake.quarantine().first().malformed_line


def test_publish_months_reports_status_for_mixed_directory_layouts(spark, tmp_path):
    source_dir = tmp_path / "source"
    lake = TripLake(spark, f"{tmp_path}/lake", FHV)
    write_monthly_trips(source_dir, FHV, 1, [{}] * 5)
    write_monthly_trips(
        source_dir / "source_file=fhv_tripdata_2019-02.csv.gz", FHV, 2, [{}] * 7
    )
    write_monthly_trips(source_dir / "misplaced", FHV, 3, [{}])
    (source_dir / "source_file=fhv_tripdata_2019-04.csv.gz").mkdir()
    report = lake.publish_months(str(source_dir), 2019, [1, 2, 3, 4])
    expected = [
        (1, "published", 5),
        (2, "published", 7),
        (3, "failed", 0),
        (4, "absent", 0),
    ]
    assert (
        collect_sorted_rows(report, "file_month", "status", "rows_written") == expected
    )


def test_failed_months_do_not_block_others_and_are_retried_on_rerun(spark, tmp_path):
    source_dir = tmp_path / "fhv"
    lake = TripLake(spark, f"{tmp_path}/lake", FHV)
    trips = [{"pu_location_id": n, "do_location_id": -1} for n in range(30_000)]
    paths = {
        month: Path(write_monthly_trips(source_dir, FHV, month, trips))
        for month in (1, 2, 3, 4)
    }
    # Simulate a truncated file, a file with missing columns, and an HTML error page.
    paths[2].write_bytes(paths[2].read_bytes()[:-2000])
    paths[3].write_bytes(gzip.compress(b"pu_location_id\n1\n"))
    paths[4].write_bytes(b"<html>Not now</html>")

    def ingest():
        report = lake.ingest_months(
            str(tmp_path), f"{tmp_path}/downloads", 2019, range(1, 6)
        )
        return [
            row[1:]
            for row in collect_sorted_rows(
                report, "file_month", "status", "rows_written"
            )
        ]

    assert ingest() == [("published", 30_000)] + [("failed", 0)] * 4
    assert lake.trips().count() == 30_000
    january_mtimes = get_data_file_mtimes(lake.dataset.path)
    for month in range(1, 6):
        write_monthly_trips(source_dir, FHV, month, trips[:month])
    assert ingest() == [("unchanged", 30_000)] + [
        ("published", month) for month in range(2, 6)
    ]
    assert january_mtimes.items() < get_data_file_mtimes(lake.dataset.path).items()


@pytest.mark.parametrize("service", [GREEN, YELLOW], ids=["green", "yellow"])
def test_strict_load_fails_on_invalid_timestamp_and_publishes_nothing(
    spark, tmp_path, service
):
    trips = [
        {service.pickup: pickup_time} for pickup_time in ("2019-01-01 10:00:00", "soon")
    ]
    write_monthly_trips(tmp_path / "source", service, 1, trips)
    lake = TripLake(spark, f"{tmp_path}/lake", service)
    with pytest.raises(PySparkException, match="soon"):
        lake.publish(f"{tmp_path}/source", strict=True)
    assert lake.trips().isEmpty()


def test_external_table_reload_does_not_modify_source_files(spark, tmp_path):
    bases = ["B1", "b1", "", "NA", ' say, "hi" ', "B1"]
    write_monthly_trips(
        tmp_path / "lake", FHV, 1, [{"affiliated_base_number": base} for base in bases]
    )
    write_monthly_trips(tmp_path / "lake", GREEN, 1, [make_green_trip()])
    warehouse = create_warehouse(spark, tmp_path / "w")
    source_glob = f"{tmp_path}/lake/fhv*.csv.gz"
    layouts.load_from_lake(warehouse, source_glob)
    write_monthly_trips(tmp_path / "lake", FHV, 2, [{"pu_location_id": "264.0"}])
    mtimes_before = get_data_file_mtimes(tmp_path / "lake")
    table_stats = layouts.load_from_lake(warehouse, source_glob)
    assert_rows_equal(table_stats, [("external", 7, 4, 6), ("plain", 7, 4, 6)])
    assert get_data_file_mtimes(tmp_path / "lake") == mtimes_before


def test_layouts_return_same_results_and_match_reported_scan_costs(spark, tmp_path):
    trips = [
        {
            "pickup_datetime": at(f"2019-03-{1 + n % 9:02} 23:59"),
            "affiliated_base_number": f"B{n}",
        }
        for n in range(90)
    ]
    warehouse = create_warehouse(spark, tmp_path)
    date_range = (parse_date("2019-03-02"), parse_date("2019-03-03"))
    layouts.write_all_layouts(warehouse, create_df(spark, FHV_TRIPS, [*trips, {}]))

    base_counts = (
        layouts.get_active_bases(warehouse, *date_range)
        .groupBy("affiliated_base_number")
        .count()
    )
    assert collect_sorted_rows(base_counts, "count") == [(3,)] * 20
    costs = {
        row.layout: row
        for row in layouts.build_scan_cost_report(warehouse, *date_range).collect()
    }
    for layout in layouts.LAYOUTS:
        cost = costs[layout.name]
        scan = layout.read_days(warehouse, *date_range)
        assert cost.file_count == len(
            get_data_file_mtimes(warehouse.folder(layout.table))
        )
        assert cost.bytes_read == get_scan_metric(scan, "filesSize")
        assert cost.share_read < 0.4 if layout.by_date else cost.share_read == 1
    for name in get_data_file_mtimes(tmp_path):
        if "clustered" in name and "2019" in name:
            bases = (
                pq.ParquetFile(tmp_path / name)
                .read()["affiliated_base_number"]
                .to_pylist()
            )
            assert bases == sorted(bases)


def test_raw_csv_produces_typed_parquet_and_daily_report(spark, tmp_path):
    (tmp_path / "raw").mkdir()
    header = "base,from,to,a,b,flag,other"
    lines = [
        header,
        '"B1 ,2021-07-01 10:00:00,2021-07-01 11:30:00,2.0,x,,NA,extra',
        "  ",
        header,
        "B2,2021-07-01 12:00:00,,1",
        "B3,2021-07-02 12:00:00",
    ]
    (tmp_path / "raw" / "july.csv").write_text("\r\n".join(lines))
    raw_dir = f"{tmp_path}/raw"
    output_dir = f"{tmp_path}/typed"
    assert collect_sorted_rows(
        raw_csv.csv_to_parquet(spark, raw_dir, output_dir, 2)
    ) == [
        ('"B1 ', at("2021-07-01 10:00"), at("2021-07-01 11:30"), 2, None, None, "NA"),
        ("B2", at("2021-07-01 12:00"), None, 1, None, None, None),
        ("B3", at("2021-07-02 12:00"), None, None, None, None, None),
        ("base", None, None, None, None, "flag", "other"),
    ]
    assert collect_sorted_rows(
        raw_csv.build_month_report(spark, raw_dir, write_zones(tmp_path), output_dir)
    ) == [
        (parse_date("2021-07-01"), 2, 1.5, "Docks, East", 1),
        (parse_date("2021-07-02"), 1, None, None, 0),
    ]


def test_zone_pattern_matches_exactly_unless_it_has_wildcards(spark):
    zone_names = ["Elm", "Elm Park", "elm"]
    zones = create_df(
        spark, ZONES, [(n, "West", name, None) for n, name in enumerate(zone_names)]
    )
    trip_rows = [(n, n, 1.0 + n) for n in range(3)]
    trips = create_df(
        spark, "pu_location_id long, do_location_id long, tip_amount double", trip_rows
    )
    assert_rows_equal(
        questions.get_largest_tip_zones(trips, zones, "Elm"), [("Elm", 1.0)]
    )
    assert_rows_equal(
        questions.get_largest_tip_zones(trips, zones, "Elm%"), [("Elm Park", 2.0)]
    )


def test_daily_count_matches_sql_and_uses_pushdown_and_column_pruning(
    spark, odd_tables
):
    trips = read_table(spark, odd_tables, "fhv_trips")
    df_result = questions.count_started_on(trips, parse_date("2021-06-15"))
    sql_result = queries.trips_started_on(spark, odd_tables)
    for result in (df_result, sql_result):
        assert "GreaterThanOrEqual(pickup_datetime" in get_physical_plan(result)
        assert "ReadSchema: struct<pickup_datetime:timestamp_ntz>" in get_physical_plan(
            result
        )
    assert collect_sorted_rows(df_result) == collect_sorted_rows(sql_result) != [(0,)]


@pytest.mark.parametrize(
    "query", [queries.trips_within_day, queries.trips_by_passengers]
)
def test_date_filter_is_pushed_down_for_string_timestamps(
    spark, configure, odd_tables, query
):
    configure("spark.sql.maxMetadataStringLength", "1000")
    assert "StringStartsWith(lpep_pickup_datetime,2019-01-" in get_physical_plan(
        query(spark, odd_tables)
    )


@pytest.mark.parametrize("query", [queries.load_audit, queries.approx_distinct_bases])
def test_totals_and_subtotals_reuse_exchange(spark, odd_tables, query):
    report = query(spark, odd_tables)
    report.collect()
    assert "ReusedExchange" in get_physical_plan(report)
