"""Tests that approximate aggregations and fitted models stay within their error bounds."""

import numpy as np
import pytest
from pyspark.sql.functions import col

from kerbstone.operators.learning import fit_k_means, fit_least_squares
from kerbstone.plans.housing import queries as queries_of_housing
from kerbstone.plans.trips import queries
from kerbstone.plans.trips.durations import DurationModel
from kerbstone.plans.trips.sql import DURATION_SECONDS
from kerbstone.schemas import FHV_TRIPS, ZONES
from tests.support import (
    assert_rows_equal,
    at,
    get_data_dir,
    connect_duckdb,
    create_df,
    collect_sorted_rows,
)


def test_approx_distinct_counts_are_within_five_percent(spark, odd_tables):
    with connect_duckdb(odd_tables) as conn:
        exact = conn.sql(
            """SELECT source_file, count(*), count(DISTINCT affiliated_base_number),
                      count(DISTINCT pu_location_id || '>' || do_location_id)
               FROM fhv_trips GROUP BY ROLLUP (source_file) ORDER BY 1 NULLS FIRST"""
        ).fetchall()
    estimated = collect_sorted_rows(queries.approx_distinct_bases(spark, odd_tables))
    assert [row[:2] for row in estimated] == [row[:2] for row in exact]
    for estimated_row, exact_row in zip(estimated, exact):
        assert estimated_row[2:] == pytest.approx(exact_row[2:], rel=0.05, abs=2)


def test_approx_quartiles_are_within_rank_error_bound(spark):
    data_dir = get_data_dir("sf0.1")
    rows = collect_sorted_rows(queries.approx_fare_quartiles(spark, data_dir))
    assert len(rows) == 8
    for service, column, count, min_value, *quartiles, max_value in rows:
        with connect_duckdb(data_dir) as conn:
            finite = conn.sql(
                f"SELECT {column} FROM {service}_trips WHERE isfinite({column})"
            )
            values = finite.fetchnumpy()[column]
        assert (count, min_value, max_value) == (
            len(values),
            values.min(),
            values.max(),
        )
        for probability, quartile in zip((0.25, 0.5, 0.75), quartiles):
            assert quartile in values
            assert (values < quartile).sum() <= (probability + 0.001) * count + 1
            assert (values <= quartile).sum() >= (probability - 0.001) * count - 1


def test_least_squares_fits_linear_data_exactly(spark):
    points = [
        (x, y, 3 + 2 * x - y)
        for x, y in [(0.0, 0.0), (1.0, 0.0), (0.0, 1.0), (5.0, 9.0)]
    ]
    df = create_df(spark, "x double, y double, z double", points)
    prediction = fit_least_squares(df, col("z"), [col("x"), col("y")])
    assert_rows_equal(df.select("x", "y", prediction), points)


@pytest.mark.parametrize(
    "points",
    [
        [],
        [(1, 2), (2, 1)],
        [(1, 0.1), (2, 0.1), (3, 0.1)],
        [(0.1, 0.3), (0.2, 0.6), (0.7, 2.1)],
    ],
    ids=["no rows", "too few", "constant", "collinear"],
)
def test_least_squares_returns_null_when_rank_deficient(spark, points):
    df = create_df(spark, "x double, y double", points)
    prediction = fit_least_squares(df, col("x") ** 2, [col("x"), col("y")])
    assert collect_sorted_rows(spark.range(1).select(prediction)) == [(None,)]


def test_k_means_assigns_identical_points_to_same_cluster(spark):
    points_df = create_df(
        spark, "start int, x double", [(0, 1.0), (1, 1.0), (2, 1.0), (3, 9.0)]
    )
    cluster_id = fit_k_means(points_df, [col("x")], col("start"))
    assert collect_sorted_rows(points_df.select("x", cluster_id)) == [
        (1.0, 1),
        (1.0, 1),
        (1.0, 1),
        (9.0, 2),
    ]


def test_market_segments_converge_to_compact_clusters(spark):
    segments_df = queries_of_housing.market_segments(spark, get_data_dir("sf0.1"))
    rows = collect_sorted_rows(segments_df, "price", "nis_code", "rent", "segment")
    assert len({code for _, code, *_ in rows}) == len(rows) > 20
    assert_clusters_converged_and_compact(
        [(price, rent, segment) for price, _, rent, segment in rows]
    )


def assert_clusters_converged_and_compact(rows):
    """Assert 99% of points map to their nearest centroid and inertia is at most that of price quartiles."""
    points = np.log([row[:2] for row in rows])
    labels = np.array([row[2] for row in rows])
    clusters = [points[labels == label] for label in range(1, labels.max() + 1)]
    centroids = np.array([cluster.mean(axis=0) for cluster in clusters])
    assert len(clusters) <= 4 and (np.diff(centroids[:, 0]) > 0).all()
    nearest_labels = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) + 1
    assert (nearest_labels == labels).mean() >= 0.99

    def compute_inertia(groups):
        return sum(
            ((group - group.mean(axis=0)) ** 2).sum() for group in groups if len(group)
        )

    assert compute_inertia(clusters) <= compute_inertia(np.array_split(points, 4))


def test_duration_model_beats_median_baseline_on_holdout_set(spark):
    data_dir = get_data_dir("sf0.01")
    with connect_duckdb(data_dir) as conn:
        train_median, holdout_count = conn.sql(
            f"""SELECT median(minutes) FILTER (year(pickup_datetime) < 2020),
                       count(*) FILTER (year(pickup_datetime) >= 2020)
                FROM (SELECT *, {DURATION_SECONDS} / 60 AS minutes FROM fhv_trips)
                WHERE minutes BETWEEN 1 AND 180 AND pu_location_id + do_location_id IS NOT NULL"""
        ).fetchall()[0]
    rows = collect_sorted_rows(queries.duration_model(spark, data_dir))
    actual, predicted = np.array([row[3:] for row in rows]).T
    assert len(rows) == holdout_count
    assert (
        np.abs(actual - predicted).mean() <= 0.7 * np.abs(actual - train_median).mean()
    )
    assert 1 <= predicted.min() and predicted.max() <= 180
    assert len({row[:3] for row in rows}) == len({(*row[:3], row[4]) for row in rows})


def test_duration_model_predicts_default_without_training_data(spark):
    unseen_trip = {
        "pickup_datetime": at("2021-01-01 08:00"),
        "pu_location_id": 7,
        "do_location_id": 8,
    }
    model = DurationModel.fit(
        create_df(spark, FHV_TRIPS, []), create_df(spark, ZONES, [])
    )
    assert collect_sorted_rows(
        model.predict(create_df(spark, FHV_TRIPS, [unseen_trip])), "predicted_minutes"
    ) == [(pytest.approx(15),)]
