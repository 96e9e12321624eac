"""Entry points that run trip jobs, queries and reports on the tables in a data directory.

Jobs that write use a new scratch path in the shared directory and read their results back from it.
"""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from kerbstone import schemas
from kerbstone.functions.bases import base_id_rule
from kerbstone.functions.text import EXPORT_NULL_MARKERS
from kerbstone.operators import checks, cleaning, profiling
from kerbstone.plans.trips import (
    durations,
    layouts,
    networks,
    questions,
    raw_csv,
    reports,
)
from kerbstone.plans.trips.rides import PASSENGER_FILL_VALUES
from kerbstone.plans.trips.services import (
    FHV,
    GREEN,
    union_services,
    normalize_timestamps,
)
from kerbstone.plans.trips.zones import ROUTE_COLUMNS
from kerbstone.sources.exports import read_sorted, write_sorted
from kerbstone.sources.inputs import read_table, get_table_path
from kerbstone.sources.warehouse import Warehouse
from kerbstone.workspace import generate_scratch_path

MARCH_2019 = dt.date(2019, 3, 1), dt.date(2019, 3, 31)


def trips_within_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count green trips that start and end on 15 January 2019."""
    day = dt.date(2019, 1, 15)
    return questions.count_within_day(_read_green_trips(spark, data_dir, day), day)


def longest_distance_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pickup day of each green trip with the maximum distance."""
    return questions.get_longest_distance_days(_read_green_trips(spark, data_dir))


def trips_by_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count green trips with two and with three passengers on 1 January 2019."""
    day = dt.date(2019, 1, 1)
    return questions.count_by_passengers(
        _read_green_trips(spark, data_dir, day), day, [2, 3]
    )


def largest_tip_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the drop-off zones of the green trips from Orlavik with the largest tip."""
    return questions.get_largest_tip_zones(
        _read_green_trips(spark, data_dir), _read_zones(spark, data_dir), "Orlavik"
    )


def trips_without_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count for-hire trips with neither a pickup nor a drop-off location."""
    return questions.count_without_locations(_read_fhv_trips(spark, data_dir))


def trips_started_on(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count for-hire trips that start on 15 June 2021, using Spark SQL."""
    return questions.count_started_on_in_sql(
        _read_fhv_trips(spark, data_dir), dt.date(2021, 6, 15)
    )


def longest_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 longest for-hire trip durations."""
    return questions.get_longest_trips(_read_fhv_trips(spark, data_dir))


def longest_trip_each_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the longest for-hire trips for each pickup date."""
    return questions.get_longest_trips_per_day(_read_fhv_trips(spark, data_dir))


def busiest_pickup_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 zones with the most for-hire pickups."""
    return questions.get_busiest_pickup_zones(
        _read_fhv_trips(spark, data_dir), _read_zones(spark, data_dir)
    )


def trips_with_base_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every for-hire trip with its encoded base ID."""
    return questions.with_base_id(_read_fhv_trips(spark, data_dir))


def base_user_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count for-hire trips by affiliated base ID, encoded with a Python UDF."""
    return questions.count_by_udf(
        _read_fhv_trips(spark, data_dir),
        "affiliated_base_number",
        base_id_rule,
        "string",
        "base_id",
    )


def partitioned_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write for-hire trips partitioned by pickup date and summarize each partition."""
    table = layouts.PARTITIONED.store(
        Warehouse.scratch(spark, "trips"), _read_fhv_trips(spark, data_dir)
    )
    return table.groupBy("pickup_date").agg(
        count("*").alias("trips"),
        F.min("pickup_datetime").alias("first_pickup"),
        F.max("pickup_datetime").alias("last_pickup"),
    )


def clustered_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clustered for-hire table and count its rows by pickup date and affiliated base."""
    table = layouts.CLUSTERED.store(
        Warehouse.scratch(spark, "trips"), _read_fhv_trips(spark, data_dir)
    )
    return table.groupBy("pickup_date", "affiliated_base_number").agg(
        count("*").alias("trips")
    )


def active_bases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the affiliated bases active in March 2019 from each of the three layouts."""
    return layouts.get_active_bases(
        _build_layout_warehouse(spark, data_dir), *MARCH_2019
    )


def layout_cost_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the scan cost of a March 2019 query in each of the three layouts."""
    return layouts.build_scan_cost_report(
        _build_layout_warehouse(spark, data_dir), *MARCH_2019
    )


def sorted_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export for-hire trips sorted by affiliated base and pickup time, and return row positions."""
    path = generate_scratch_path(spark, "sorted_trips")
    sort_columns = ["affiliated_base_number", "pickup_datetime"]
    write_sorted(_read_fhv_trips(spark, data_dir), path, sort_columns)
    return read_sorted(spark, path, "sort_position").select(
        "sort_position", *sort_columns
    )


def csv_inferred_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each raw CSV file."""
    return raw_csv.infer_column_types(_read_csv_lines(spark, data_dir))


def csv_source_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every raw data line with its position in the source file."""
    return raw_csv.add_line_numbers(_read_csv_lines(spark, data_dir))


def csv_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return the raw lines that do not match the trip schema."""
    return raw_csv.quarantine_bad_lines(
        _read_csv_lines(spark, data_dir), generate_scratch_path(spark, "bad_lines")
    )


def stack_trip_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the green, yellow and for-hire trips."""
    service_columns = ["passenger_count", "total_amount", "dispatching_base_num"]
    trips = read_combined_trips(spark, data_dir, "green", "yellow", "fhv")
    return trips.select(
        "service_type", "source_file", *FHV.times, *ROUTE_COLUMNS, *service_columns
    )


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count loaded trips per file, per service and in total."""
    return reports.build_load_audit(
        read_combined_trips(spark, data_dir, "green", "yellow", "fhv")
    )


def green_numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics for every numeric measure of the green trips."""
    double_columns = [
        field.name for field in GREEN.columns if field.dataType == schemas.DOUBLE
    ]
    return profiling.describe(
        _read_green_trips(spark, data_dir), ["passenger_count", *double_columns]
    )


def yellow_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile yellow trips' stored types and missing values, before and after passenger imputation."""
    raw_trips = spark.read.parquet(get_table_path(data_dir, "yellow_trips"))
    return profiling.column_profile(raw_trips, PASSENGER_FILL_VALUES)


def normalize_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace markers like ``N/A`` with null in the string columns of the for-hire trips."""
    trips = _read_fhv_trips(spark, data_dir).select(
        "dispatching_base_num", "pickup_datetime", "sr_flag", "affiliated_base_number"
    )
    return cleaning.normalize_missing(
        trips, marks=EXPORT_NULL_MARKERS, count_as="marks_replaced"
    )


def dedupe_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the for-hire trips and count the occurrences of each."""
    return cleaning.count_duplicates(_read_fhv_trips(spark, data_dir))


def not_null_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one failure row per null base, timestamp or location in the for-hire trips."""
    required_columns = ["dispatching_base_num", *FHV.times, *ROUTE_COLUMNS]
    return checks.find_null_failures(
        _read_fhv_trips(spark, data_dir).select("source_file", *required_columns),
        required_columns,
    )


def monthly_zone_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute green and yellow revenue by month and pickup zone."""
    trips = read_combined_trips(spark, data_dir, "green", "yellow")
    return reports.compute_monthly_zone_revenue(trips, _read_zones(spark, data_dir))


def borough_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly for-hire traffic between boroughs."""
    return reports.compute_borough_flows(
        _read_fhv_trips(spark, data_dir), _read_zones(spark, data_dir)
    )


def base_monthly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly activity for each dispatching base."""
    return reports.compute_base_monthly_activity(_read_fhv_trips(spark, data_dir))


def approx_distinct_bases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct bases and routes per for-hire file and overall."""
    return networks.estimate_distinct_counts(_read_fhv_trips(spark, data_dir))


def approx_fare_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles of distance, fare, tip and total for green and yellow trips."""
    measures = ["trip_distance", "fare_amount", "tip_amount", "total_amount"]

    def estimate_quartiles(service: str) -> DataFrame:
        trips = read_table(spark, data_dir, f"{service}_trips")
        stats = profiling.describe_approximately(trips, measures)
        return stats.select(lit(service).alias("service_type"), "*")

    return estimate_quartiles("green").union(estimate_quartiles("yellow"))


def approx_frequent_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return routes that account for at least 0.1% of the for-hire trips with a route."""
    return networks.find_frequent_routes(_read_fhv_trips(spark, data_dir))


def base_affiliation_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each base to a fleet of affiliated bases."""
    return networks.group_bases_into_fleets(_read_fhv_trips(spark, data_dir))


def zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute zone PageRank from the for-hire trips."""
    return networks.compute_zone_pagerank(
        _read_fhv_trips(spark, data_dir), _read_zones(spark, data_dir)
    )


def duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict for-hire trip durations from 2020 onward with a model trained on earlier trips."""
    return durations.backtest(
        _read_fhv_trips(spark, data_dir),
        _read_zones(spark, data_dir),
        dt.date(2020, 1, 1),
    )


def read_combined_trips(
    spark: SparkSession, data_dir: str, *services: str
) -> DataFrame:
    """Read and union the trips of the given services."""
    return union_services(
        {name: read_table(spark, data_dir, f"{name}_trips") for name in services}
    )


def _read_fhv_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fhv_trips")


def _read_green_trips(
    spark: SparkSession, data_dir: str, day: dt.date | None = None
) -> DataFrame:
    return normalize_timestamps(read_table(spark, data_dir, "green_trips"), GREEN, day)


def _read_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "taxi_zones")


def _read_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fhv_csv_lines")


def _build_layout_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse.scratch(spark, "trips")
    layouts.write_all_layouts(warehouse, _read_fhv_trips(spark, data_dir))
    return warehouse
