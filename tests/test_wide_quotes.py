"""Tests for header handling, scanning and reshaping of wide quote tables."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from dailybars.errors import EmptyResultError, HeaderError
from dailybars.market import BAR_VALUES
from dailybars.operators import queries, reshape
from dailybars.schemas import QUOTE_FRAMES
from dailybars.sources import wide
from dailybars.sources.tables import read_wide_quotes
from tests.builders import NAN, make_bar_cells, make_quote_frame, save, collect_sorted
from tests.comparison import assert_matches

MONDAY = datetime(2024, 1, 1)
TUESDAY = datetime(2024, 1, 2)


def make_flat_quotes(spark, time_name="Date"):
    schema = f"{time_name} timestamp_ntz, `Close__DX-Y.NYB` double, `Adj Close__GC=F` double, Close__A__B double"
    return spark.createDataFrame(
        [(MONDAY, 1.0, 2.0, NAN), (TUESDAY, 4.0, None, 6.0)], schema
    )


@pytest.mark.parametrize("time_name", ["Date", "date", "Datetime"])
def test_scan_detects_date_column_and_preserves_flat_values(spark, time_name):
    result = wide.scan_quotes(
        make_flat_quotes(spark, time_name), ["DX-Y.NYB", "GC=F"], "2024-01-01"
    )
    assert result.columns == ["date", "Close__DX-Y.NYB", "Adj Close__GC=F"]
    assert collect_sorted(result) == [(MONDAY, 1.0, 2.0), (TUESDAY, 4.0, None)]


def test_scan_prefers_named_date_column_over_first_column(spark):
    quotes = spark.createDataFrame(
        [(1.0, "2024-01-02")], "Close__X double, Date string"
    )
    assert collect_sorted(wide.scan_quotes(quotes, ["X"], "2024-01-02")) == [
        (1.0, TUESDAY)
    ]


def test_scan_end_date_is_exclusive(spark):
    assert collect_sorted(
        wide.scan_quotes(make_flat_quotes(spark), ["GC=F"], MONDAY, TUESDAY), "date"
    ) == [(MONDAY,)]


def test_scan_raises_on_empty_ticker_list_or_empty_result(spark):
    with pytest.raises(ValueError):
        wide.scan_quotes(make_flat_quotes(spark), [], MONDAY)
    with pytest.raises(EmptyResultError):
        wide.scan_quotes(make_flat_quotes(spark), ["GC=F"], "2030-01-01")
    with pytest.raises(EmptyResultError):
        wide.scan_quotes(make_flat_quotes(spark), ["UNLISTED"], MONDAY)


def test_scan_handles_nested_tickers_with_punctuation(spark, odd_dir):
    result = wide.scan_quotes(
        read_wide_quotes(spark, odd_dir), ["^TNX", "DX-Y.NYB", "GC=F"], MONDAY
    )
    assert result.columns[:6] == [
        "download_id",
        "row_no",
        "date",
        "open__^TNX",
        "open__DX-Y.NYB",
        "open__GC=F",
    ]
    assert result.count() > 0


@pytest.mark.parametrize("member", [" ", "nan"])
def test_flatten_omits_suffix_when_ticker_is_missing(spark, member):
    nested = spark.createDataFrame(
        [((MONDAY,), (1.0,))],
        f"Date struct<`{member}`: timestamp_ntz>, Close struct<X: double>",
    )
    assert wide.flatten(nested).columns == ["Date", "Close__X"]


def test_unpivot_splits_on_first_separator_and_keeps_missing_values(spark):
    unpivoted = reshape.unpivot(make_flat_quotes(spark)).filter(F.day("Date") == 1)
    assert collect_sorted(unpivoted, "field", "symbol", "value") == [
        ("Adj Close", "GC=F", 2.0),
        ("Close", "A__B", None),
        ("Close", "DX-Y.NYB", 1.0),
    ]


def test_unpivot_close_excludes_adjusted_close(spark):
    assert {
        row.symbol
        for row in reshape.unpivot(make_flat_quotes(spark), "Close").collect()
    } == {"A__B", "DX-Y.NYB"}


def test_unpivot_requires_value_columns(spark):
    with pytest.raises(HeaderError):
        reshape.unpivot(
            spark.createDataFrame([(MONDAY, 1.0)], "Date timestamp_ntz, Close double")
        )
    with pytest.raises(HeaderError):
        reshape.unpivot(make_flat_quotes(spark), "Open")


def test_pivot_takes_first_non_missing_value(spark):
    rows = [
        ("A", "Close", value, position)
        for position, value in enumerate([None, NAN, 3.0, 4.0])
    ]
    rows += [
        ("UNLISTED", "Close", NAN, 0),
        (None, "Close", 1.0, 0),
        ("PAYING", "Dividends", 1.0, 0),
    ]
    unpivoted = spark.createDataFrame(
        rows[::-1], "symbol string, field string, value double, place int"
    )
    assert collect_sorted(
        reshape.pivot(unpivoted, ["symbol"], ["Close"], F.col("place"))
    ) == [("A", 3.0), ("PAYING", None)]


def test_coalesce_quotes_matches_unpivot_then_pivot(spark, odd_dir):
    quotes = read_wide_quotes(spark, odd_dir)
    order = F.struct(*wide.ROW_ID_COLUMNS)
    expected = reshape.pivot(
        reshape.unpivot(quotes), ["quote_time", "symbol"], BAR_VALUES, order
    )
    assert_matches(
        reshape.coalesce_quotes(quotes, "quote_time", wide.ROW_ID_COLUMNS),
        expected.toArrow(),
    )


def test_coalesce_quotes_accepts_tickers_with_missing_fields(spark):
    bars = reshape.coalesce_quotes(
        make_flat_quotes(spark).withColumn("n", F.lit(0)), "Date", ["n"]
    ).filter(F.day("Date") == 1)
    assert collect_sorted(bars) == [
        (MONDAY, "DX-Y.NYB", 1.0, None),
        (MONDAY, "GC=F", None, 2.0),
    ]


def test_only_adjusted_close_is_optional(spark):
    columns = ["time", "symbol", "Open", "High", "Low", "Close", "Volume", "Dividends"]
    bars = spark.createDataFrame(
        [("2024-01-01 23:30", "A", 1.0, 2.0, 3.0, 4.0, 5.0, 6.0)], columns
    )
    assert collect_sorted(reshape.conform_prices(bars, "time")) == [
        (date(2024, 1, 1), "A", 1.0, 2.0, 3.0, 4.0, 5.0, "yahoo_finance")
    ]
    with pytest.raises(HeaderError, match="volume"):
        reshape.conform_prices(bars.drop("Volume"), "time")


def test_flat_scan_prefers_first_column_over_quote_time_as_date(spark):
    schema = "Datetime timestamp_ntz, quote_time timestamp_ntz, Close__IBIT double"
    quotes = spark.createDataFrame([(TUESDAY, MONDAY, 1.0)], schema)
    assert collect_sorted(wide.scan_quotes(quotes, ["IBIT"], TUESDAY), "date") == [
        (TUESDAY,)
    ]


def test_pivot_omits_empty_fields_so_validation_detects_missing_columns(
    spark, tmp_path
):
    cells = [
        ("Close", "A", 1.0),
        ("close", "A", 2.0),
        ("CLOSE", "A", 3.0),
        ("Dividends", "A", 4.0),
        ("Open", "A", NAN),
    ]
    save(
        tmp_path / "etf_frames.parquet",
        [make_quote_frame(1, 0, MONDAY, cells)],
        QUOTE_FRAMES,
    )
    bar = (
        queries.prices_pivot(spark, str(tmp_path))
        .drop("download_id", "quote_time", "symbol")
        .first()
    )
    assert bar.asDict() == {
        "CLOSE_1": 3.0,
        "Close": 1.0,
        "Dividends": 4.0,
        "close_2": 2.0,
    }
    with pytest.raises(HeaderError, match="open, high, low, volume"):
        queries.prices_conform(spark, str(tmp_path))

    save(
        tmp_path / "etf_frames.parquet",
        [make_quote_frame(1, 0, MONDAY, cells + make_bar_cells("A", 9.0))],
        QUOTE_FRAMES,
    )
    assert collect_sorted(
        queries.prices_conform(spark, str(tmp_path)), "open", "close"
    ) == [(9.0, 1.0)]


def test_macro_close_unpivot_supports_any_ticker_with_vendor_column_names(
    spark, tmp_path
):
    schema = "Date timestamp_ntz, `Close__^VIX` double, `Close__GC=F` double, `Adj Close__GC=F` double"
    spark.createDataFrame([(MONDAY, 1.0, 2.0, 3.0)], schema).write.parquet(
        str(tmp_path / "quotes_nested.parquet")
    )
    assert collect_sorted(queries.macro_close_unpivot(spark, str(tmp_path))) == [
        (MONDAY, "GC=F", 2.0)
    ]
    assert collect_sorted(
        queries.macro_close_unpivot(spark, str(tmp_path), None), "symbol"
    ) == [("GC=F",), ("^VIX",)]
