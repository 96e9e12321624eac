from decimal import Decimal
from math import inf, nan

from pyspark.sql.functions import col, lit, timestamp_seconds

from kerbstone.functions import bases, numbers, text, times
from tests.odd_rows import EDGE_CASE_BASE_NUMBERS, EDGE_CASE_TEXTS, EDGE_CASE_TIMESTAMPS
from tests.support import at, parse_date, create_df, collect_sorted_rows


def evaluate_column_function(spark, column_function, data_type, values):
    df = create_df(spark, f"place int, value {data_type}", enumerate(values))
    return [
        result
        for _, result in collect_sorted_rows(
            df.select("place", column_function(col("value")))
        )
    ]


def test_parse_time_accepts_only_valid_timestamps_in_exact_format(spark):
    parsed = evaluate_column_function(
        spark,
        times.parse_time,
        "string",
        [*EDGE_CASE_TIMESTAMPS, "2019-01-15 10:00:00\n"],
    )
    assert parsed[:2] == [at("2019-01-15 23:59:59"), at("2019-03-10 02:30:00")]
    assert set(parsed[2:]) == {None}


def test_duration_truncates_inputs_to_seconds_and_ignores_dst(spark):
    intervals = [
        ("2019-01-01 00:00:00.900", "2019-01-01 00:00:01.100", 1),
        ("1969-12-31 23:59:59.500", "1970-01-01 00:00:00.500", 1),
        ("2019-03-10 01:30:00", "2019-03-10 03:30:00", 7200),
        ("2019-11-03 02:30:00", "2019-11-03 00:30:00", -7200),
    ]
    input_schema = "start timestamp_ntz, end timestamp_ntz, seconds long"
    df = create_df(
        spark,
        input_schema,
        [(at(start), at(end), seconds) for start, end, seconds in intervals],
    )
    duration = times.duration_seconds(col("start"), col("end"))
    assert collect_sorted_rows(df.select(duration - col("seconds"))) == [(0,)] * 4


def test_hour_start_preserves_hour_in_session_dst_gap(spark):
    dst_gap_times = [at("2019-03-10 02:59:59.999")]
    assert evaluate_column_function(
        spark, times.hour_start, "timestamp_ntz", dst_gap_times
    ) == [at("2019-03-10 02:00")]


def test_date_range_includes_full_start_and_end_dates(spark):
    def is_in_march(timestamp):
        return times.is_in_date_range(
            timestamp, parse_date("2019-03-01"), parse_date("2019-03-31")
        )

    boundaries = [
        "2019-02-28 23:59:59",
        "2019-03-01 00:00",
        "2019-03-31 23:59:59.999",
        "2019-04-01",
    ]
    assert evaluate_column_function(
        spark, is_in_march, "timestamp_ntz", map(at, boundaries)
    ) == [False, True, True, False]


def test_quarter_end_date_keys(spark):
    def build_month_end_key(month):
        return times.date_key(times.month_end(lit(2016), month))

    keys = evaluate_column_function(spark, build_month_end_key, "int", [3, 6, 9, 12])
    assert keys == ["20160331", "20160630", "20160930", "20161231"]


def test_parse_date_from_name_requires_full_match(spark):
    def extract_date(file_name):
        return times.parse_date_from_name(file_name, "X_", r"\.csv")

    file_names = [
        "X_20160331.csv",
        "X_20160231.csv",
        "X_20160331.csv\n",
        "2016-03-31",
        "",
        None,
    ]
    assert evaluate_column_function(spark, extract_date, "string", file_names) == [
        parse_date("2016-03-31"),
        *[None] * 5,
    ]


def test_converts_timestamp_to_utc(spark):
    def convert_epoch_to_utc(epoch_seconds):
        return times.to_utc_time(timestamp_seconds(epoch_seconds))

    assert evaluate_column_function(
        spark, convert_epoch_to_utc, "long", [1572762600]
    ) == [at("2019-11-03 06:30:00")]


def test_base_ids(spark):
    expected = {
        "B02884": "s/b44",
        "B00021": "s/015",
        "b00009": "a/009",
        "B00005": "e/005",
        "B70000": "s/11170",
        "B-7": "s/-07",
        "Bxyz": "n/0",
        None: "n/0",
    }
    assert evaluate_column_function(spark, bases.base_id, "string", expected) == list(
        expected.values()
    )


def test_base_id_expression_matches_python_implementation(spark):
    inputs = [
        *EDGE_CASE_BASE_NUMBERS,
        *EDGE_CASE_TEXTS,
        None,
        *(f"B{n}" for n in range(-300, 5000, 13)),
    ]
    assert evaluate_column_function(spark, bases.base_id, "string", inputs) == list(
        map(bases.base_id_rule, inputs)
    )


def test_canonical_base_normalizes_or_returns_null(spark):
    inputs = [" b00009 ", "B00009", "B0009", "B00009\n", "C00009"]
    actual = evaluate_column_function(spark, bases.canonical_base, "string", inputs)
    assert actual == ["B00009", "B00009", None, None, None]


def test_parse_id_accepts_only_digits_with_optional_zero_decimal(spark):
    inputs = ["41", "041.0", "41.5", "41.00", "-1", " 1", "9" * 19]
    assert evaluate_column_function(spark, numbers.parse_id, "string", inputs) == [
        41,
        41,
        *[None] * 5,
    ]


def test_money_returns_exact_decimal_or_null(spark):
    amounts = evaluate_column_function(
        spark, numbers.money, "double", [0.1, -2.0000000004, nan, inf, 1e29]
    )
    assert amounts == [Decimal("0.1"), Decimal("-2"), None, None, None]


def test_pad_right_counts_code_points_and_does_not_truncate(spark):
    padded = evaluate_column_function(
        spark, lambda value: text.pad_right(value, 3), "string", ["🚕", "long", None]
    )
    assert padded == ["🚕  ", "long", "   "]
