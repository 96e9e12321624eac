import random
from math import inf, nan

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, floor, least, lit, spark_partition_id, when

from kerbstone.functions.text import NULL_MARKERS
from kerbstone.operators import checks, cleaning, joins, profiling, ranking
from kerbstone.operators.ordering import SlicedGroups, range_partition_and_sort
from kerbstone.schemas import INT, STRING
from tests.support import (
    assert_rows_equal,
    create_df,
    get_physical_plan,
    collect_sorted_rows,
)

ROWS_WITH_MISSING_VALUES = [
    ("a", 1.0),
    (None, 2.0),
    ("b", nan),
    ("NA", 3.0),
    (" NA", 4.0),
]


def test_incomplete_rows_are_dropped(spark):
    df = create_df(spark, "`the.name` string, figure double", ROWS_WITH_MISSING_VALUES)
    assert collect_sorted_rows(cleaning.drop_incomplete(df), "figure") == [
        (1.0,),
        (3.0,),
        (4.0,),
    ]
    assert collect_sorted_rows(
        cleaning.drop_incomplete(df, marks=NULL_MARKERS), "figure"
    ) == [(1.0,), (4.0,)]
    assert cleaning.drop_incomplete(df, ["figure"]).count() == 4


def test_normalize_missing_converts_markers_and_nan_to_null_idempotently(spark):
    df = create_df(spark, "name string, figure double", ROWS_WITH_MISSING_VALUES)
    normalized_df = cleaning.normalize_missing(
        df, marks=NULL_MARKERS, count_as="changed"
    )
    expected = [
        ("a", 1.0, 0),
        (None, 2.0, 0),
        ("b", None, 1),
        (None, 3.0, 1),
        (" NA", 4.0, 0),
    ]
    assert_rows_equal(normalized_df, expected)
    assert_rows_equal(
        cleaning.normalize_missing(normalized_df, marks=NULL_MARKERS), expected
    )


def test_cast_columns_is_case_insensitive_and_skips_missing_columns(spark):
    df = create_df(spark, "Code int, place string", [(200, "264.0"), (7, "x")])
    cast_df = cleaning.cast_columns(
        df, {"CODE": STRING, "place": INT, "absent": STRING}
    )
    assert_rows_equal(cast_df, [("200", 264), ("7", None)])


def test_python_udf_receives_nulls_and_multiple_columns(spark):
    df = create_df(
        spark, "name string, times long", [("ab", 2), (None, 1), ("c", None)]
    )
    result_df = cleaning.apply_python_udf(
        df, lambda *values: repr(values), "string", df.columns, "seen"
    )
    assert collect_sorted_rows(result_df, "seen") == [
        ("('ab', 2)",),
        ("('c', None)",),
        ("(None, 1)",),
    ]


def join_endpoint_lookups(spark, how="inner"):
    fact_df = create_df(
        spark, "start long, end long", [(1, 2), (1, 1), (1, 9), (None, 2)]
    )
    lookup_df = create_df(spark, "id long, name string", [(1, "one"), (2, "two")])
    return joins.lookup_join(
        fact_df, lookup_df, "id", {"from": "start", "to": "end"}, how
    )


def test_small_lookup_uses_broadcast_join_for_each_role(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    joined_df = join_endpoint_lookups(spark)
    assert get_physical_plan(joined_df).count("BroadcastHashJoin") == 2
    assert_rows_equal(joined_df, [(1, 2, "one", "two"), (1, 1, "one", "one")])


def test_large_lookup_falls_back_to_shuffle_join(spark, no_broadcast):
    joined_df = join_endpoint_lookups(spark, "left")
    assert "Broadcast" not in get_physical_plan(joined_df)
    expected = [(None, "two"), ("one", None), ("one", "one"), ("one", "two")]
    assert collect_sorted_rows(joined_df, "from_name", "to_name") == expected


def test_skewed_join_spreads_hot_key_across_partitions(
    spark, no_broadcast, many_slices
):
    df = spark.range(4000, numPartitions=8).withColumn("key", least("id", lit(10)))
    group_sizes_df = create_df(spark, "key long, size long", [(10, 3990), (9, 1)])
    joined_df = joins.join_skewed_groups(df, group_sizes_df, ["key"], "size", "left")
    assert (
        collect_sorted_rows(joined_df, "size")
        == [(None,)] * 9 + [(1,)] + [(3990,)] * 3990
    )
    hot_key_partitions_df = joined_df.select(
        when(col("size") > 1, spark_partition_id())
    )
    assert len(set(collect_sorted_rows(hot_key_partitions_df)) - {(None,)}) > 1


def test_rows_with_max_keeps_all_ties(spark):
    rows = [("a", 2.0), ("a", 2.0), ("a", nan), (None, 1.0), (None, 0.0), ("b", None)]
    df = create_df(spark, "team string, score double", rows)
    assert_rows_equal(ranking.rows_with_max(df, "score"), rows[:2])
    assert_rows_equal(
        ranking.rows_with_max(df, "score", ["team"]), [*rows[:2], (None, 1.0)]
    )
    assert ranking.rows_with_max(df.filter("team = 'b'"), "score").isEmpty()


def test_top_k_applies_limit_before_shuffle(spark):
    df = spark.range(100).withColumn("is_low", col("id") < 50)
    global_top_df = ranking.top_k(df, [desc("id")], 2, "rank")
    group_top_df = ranking.top_k(df, [desc("id")], 1, "rank", ["is_low"])
    assert "TakeOrderedAndProject" in get_physical_plan(global_top_df)
    assert "Partial" in get_physical_plan(group_top_df)
    assert collect_sorted_rows(global_top_df, "rank", "id") == [(1, 99), (2, 98)]
    assert collect_sorted_rows(group_top_df, "rank", "id") == [(1, 49), (1, 99)]


def test_range_partitioning_spreads_hot_key_across_partitions(spark):
    df = spark.range(8000).withColumn(
        "key", when(col("id") < 6000, 0).otherwise(col("id"))
    )
    partition_sizes = collect_sorted_rows(
        range_partition_and_sort(df, ["key"], 8).groupBy(spark_partition_id()).count(),
        "count",
    )
    assert len(partition_sizes) == 8 and max(partition_sizes)[0] < 1600


@pytest.mark.parametrize("given_slices", [True, False])
def test_sliced_groups_match_single_window_per_group(spark, many_slices, given_slices):
    rng = random.Random(1)
    rows = [
        (rng.choice(["hot", "hot", "cold", None]), step, rng.choice([None, step % 17]))
        for step in range(300)
    ]
    df = create_df(spark, "team string, step int, value int", rows)
    slice_id = floor(col("step") / 7) if given_slices else None
    groups = SlicedGroups(df, ["team"], ["step"], slice_id)

    def get_preceding_values(team, step):
        return [
            value
            for row_team, row_step, value in rows
            if row_team == team and row_step < step
        ]

    def get_non_null_max(values):
        return max((value for value in values if value is not None), default=None)

    assert_rows_equal(
        groups.with_position("n"),
        [(*row, len(get_preceding_values(*row[:2]))) for row in rows],
    )
    expected_max_rows = [
        (*row, get_non_null_max(get_preceding_values(*row[:2]))) for row in rows
    ]
    assert_rows_equal(groups.with_max_before(col("value"), "peak"), expected_max_rows)


def test_summary_statistics_match_numpy(spark, many_slices):
    rng = np.random.default_rng(2)
    samples = {
        "wide": rng.normal(0, 1e6, 500),
        "narrow": 1e6 + rng.random(301),
        "mostly zero": np.append(np.zeros(400), rng.random(150)),
        "constant": np.full(9, 0.1),
        None: np.array([1.0, 2.0, 3.0, 4.0]),
    }
    rows = [
        (name, value) for name, sample in samples.items() for value in sample.tolist()
    ]
    edge_case_rows = [("wide", nan), ("wide", None), ("empty", None), ("single", 7.0)]
    df = create_df(spark, "name string, value double", rows + edge_case_rows)
    expected = [
        (
            name,
            len(x),
            x.mean(),
            x.std(ddof=1),
            *np.quantile(x, [0, 0.25, 0.5, 0.75, 1]),
        )
        for name, x in samples.items()
    ]
    single_value_stats = ("single", 1, 7.0, None, *[7.0] * 5)
    assert_rows_equal(
        profiling.summarize(df, col("value"), ["name"]), [*expected, single_value_stats]
    )


def test_describe_includes_columns_without_finite_values(spark):
    df = create_df(
        spark, "full int, void double", [(1, inf), (2, nan), (3, None), (4, -inf)]
    )
    exact_df = profiling.describe(df, df.columns)
    approx_df = profiling.describe_approximately(df, df.columns)
    stat_columns = ["column_name", "value_count", "p25", "p50", "p75"]
    empty_stats = ("void", 0, None, None, None)
    assert collect_sorted_rows(exact_df, *stat_columns) == [
        ("full", 4, 1.75, 2.5, 3.25),
        empty_stats,
    ]
    assert collect_sorted_rows(approx_df, *stat_columns) == [
        ("full", 4, 1.0, 2.0, 3.0),
        empty_stats,
    ]


def test_run_checks_continues_after_failed_check(spark):
    df = spark.sql("SELECT 1 AS id UNION ALL SELECT NULL")
    models = {"first": df, "second": df.filter("id = 1"), "doubled": df.union(df)}
    rules = (checks.UNIQUE, checks.NOT_NULL)
    quality_checks = [
        checks.Check(name, "id", rule) for name in models for rule in rules
    ]
    report_df = checks.run_checks(models, quality_checks)
    assert report_df.count() == 6
    assert collect_sorted_rows(
        report_df.filter("NOT passed"), "model_name", "check_name", "failures"
    ) == [
        ("doubled", "not_null", 2),
        ("doubled", "unique", 1),
        ("first", "not_null", 1),
    ]


def test_unknown_check_raises_value_error():
    with pytest.raises(ValueError, match="positive"):
        checks.Check("model", "id", "positive")
