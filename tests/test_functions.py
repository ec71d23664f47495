"""Tests for column expression helpers."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from dailybars.functions import dates, numbers, quoted, statistics, tickers
from tests.builders import INF, NAN, NEW_YEAR_EPOCH
from tests.odd_tables import BAD_DATES


def evaluate(spark, column_fn, values, data_type):
    df = spark.createDataFrame([(value,) for value in values], f"x {data_type}")
    return [row[0] for row in df.select(column_fn("x")).collect()]


def test_iso_date_parses_only_valid_iso_dates(spark):
    date_strings = [
        "2024-02-29",
        "2023-02-29",
        "２０２４-01-01",
        "+2024-01-01",
        *BAD_DATES,
    ]
    assert evaluate(spark, dates.iso_date, date_strings, "string") == [
        date(2024, 2, 29)
    ] + [None] * (len(date_strings) - 1)


def test_epoch_seconds_convert_to_utc_dates(spark):
    actual = evaluate(
        spark, dates.utc_date, [NEW_YEAR_EPOCH, NEW_YEAR_EPOCH - 1, -1, 2**62], "bigint"
    )
    assert actual == [date(2024, 1, 1), date(2023, 12, 31), date(1969, 12, 31), None]


def test_time_bucket_ignores_session_timezone_dst_gap(spark):
    def truncate_to_hour(column):
        return dates.utc_time(dates.time_bucket(column, dates.HOUR) * dates.HOUR)

    timestamps = [
        datetime(2024, 3, 10, 2, 59, 59, 999999),
        datetime(1969, 12, 31, 23, 59, 59, 500000),
    ]
    assert evaluate(spark, truncate_to_hour, timestamps, "timestamp_ntz") == [
        datetime(2024, 3, 10, 2),
        datetime(1969, 12, 31, 23),
    ]


@pytest.mark.parametrize(
    "bound",
    ["2024-01-01", "2024-01-01T00:00:00Z", "2024-01-01T02:00+02:00", date(2024, 1, 1)],
)
def test_parse_bound_normalizes_to_utc(bound):
    assert dates.parse_bound(bound).timestamp() == NEW_YEAR_EPOCH


def test_numeric_guards_replace_invalid_values_with_null(spark):
    values = [2.0, 0.0, -1.0, INF, -INF, NAN, None]
    assert evaluate(spark, numbers.nan_to_null, values, "double") == [
        2.0,
        0.0,
        -1.0,
        INF,
        -INF,
        None,
        None,
    ]
    assert evaluate(spark, numbers.finite_or_null, values, "double") == [
        2.0,
        0.0,
        -1.0,
        None,
        None,
        None,
        None,
    ]
    assert (
        evaluate(spark, numbers.price_or_null, values, "double") == [2.0] + [None] * 6
    )


def test_is_ticker_rejects_blank_headers(spark):
    headers = [
        "IBIT",
        "^TNX",
        " A",
        "~A",
        "株",
        "NaN",
        "nan",
        "",
        " \t\n",
        "\u3000",
        None,
    ]
    assert evaluate(spark, tickers.is_ticker, headers, "string") == [True] * 6 + [
        False
    ] * 4 + [None]


def test_macro_tickers_map_to_metric_names(spark):
    actual = evaluate(
        spark,
        tickers.metric_name,
        ["^TNX", "DX-Y.NYB", "GC=F", "CL=F", "gc=f", "^VIX"],
        "string",
    )
    assert actual == [
        "US_10Y_TREASURY_YIELD",
        "US_DOLLAR_INDEX",
        "GOLD",
        "OIL_WTI",
        "gc=f",
        "^VIX",
    ]


@pytest.mark.parametrize("wanted", [[], (), "IBIT"])
def test_validate_tickers_rejects_empty_sequence_or_bare_string(wanted):
    with pytest.raises(ValueError):
        tickers.validate_tickers(wanted)


def test_quoted_escapes_column_names_with_dots_and_backticks(spark):
    assert spark.range(1).toDF("a.b`c").select(quoted("a.b`c")).first()[0] == 0


def test_correlation_and_beta_are_null_against_constant_series(spark):
    df = spark.range(0, 30, 1, 4).select(
        F.lit(0.1).alias("flat"), F.col("id").alias("x"), (-2 * F.col("id")).alias("y")
    )
    result_df = df.agg(
        *(
            agg_fn(a, b)
            for agg_fn in (statistics.correlation, statistics.beta)
            for a, b in ("yx", ("x", "flat"))
        )
    )
    assert tuple(result_df.first()) == (
        pytest.approx(-1),
        None,
        pytest.approx(-2),
        None,
    )
