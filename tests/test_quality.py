"""Tests for data quality checks, using inputs small enough to verify by hand."""

from pathlib import Path

import pytest

from dailybars import schemas
from dailybars.errors import InputError, KeyViolationError
from dailybars.quality import gaps, joins, queries, values, versions
from dailybars.quality.keys import verify_keys
from dailybars.quality.report import quality_report, raise_on_errors
from dailybars.sources.warehouse import Warehouse
from tests.builders import (
    NAN,
    make_price_fact,
    day,
    make_macro_fact,
    make_raw_row,
    save,
    to_dataframe,
    collect_sorted,
)

BITCOIN_ROW = {"date": day(1), "symbol": "BTC-USD", "close": 1.0}


def write_export(
    folder,
    assets=(BITCOIN_ROW,),
    prices=(BITCOIN_ROW,),
    macro_schema=schemas.FACT_MACRO,
):
    save(folder / "dim_asset.parquet" / "a", assets, schemas.DIM_ASSET)
    save(folder / "fact_prices_daily.parquet" / "a", prices, schemas.FACT_PRICES)
    save(
        folder / "fact_macro_market_daily.parquet" / "a",
        [{"date": day(1), "metric": "GOLD"}],
        macro_schema,
    )
    return str(folder)


def failed_checks(report_df):
    return {row.check_name for row in report_df.collect() if row.error}


def test_empty_warehouse_reports_zero_counts(spark, tmp_path):
    report_df = quality_report(spark, Warehouse(spark, str(tmp_path)).create().root)
    assert collect_sorted(report_df, "check_name", "n", "error") == [
        (name, 0, None)
        for name in (
            "btc_macro_join",
            "etf_btc_join",
            "row_count",
            "row_count",
            "row_count",
        )
    ]


def test_missing_column_fails_only_dependent_checks(spark, tmp_path):
    report_df = quality_report(
        spark, write_export(tmp_path, macro_schema=schemas.FACT_MACRO[:2])
    )
    assert failed_checks(report_df) == {"missing_value", "btc_macro_join"}
    assert ("macro_rows", "GOLD", 1) in collect_sorted(
        report_df, "check_name", "subject", "n"
    )
    with pytest.raises(InputError, match="value"):
        raise_on_errors(report_df)


def test_corrupt_file_fails_only_checks_on_affected_table(spark, tmp_path):
    # The deliberately corrupt file sorts after a valid one, so the error only surfaces when the data is scanned.
    (Path(write_export(tmp_path)) / "fact_macro_market_daily.parquet" / "b").write_text(
        "not Parquet at all"
    )
    report_df = quality_report(spark, str(tmp_path))
    assert failed_checks(report_df) == {
        "row_count",
        "macro_rows",
        "missing_value",
        "btc_macro_join",
    }
    assert ("price_rows", "BTC-USD", 1) in collect_sorted(
        report_df, "check_name", "subject", "n"
    )


def test_missing_warehouse_is_reported_and_not_created(spark, tmp_path):
    assert all(
        row.error for row in quality_report(spark, str(tmp_path / "nowhere")).collect()
    )
    assert not (tmp_path / "nowhere").exists()


@pytest.mark.parametrize(
    ("tables", "problem"),
    [
        ({"assets": []}, "a price has no asset"),
        ({"prices": [BITCOIN_ROW] * 2}, "fact_prices_daily has a broken key"),
        ({"assets": [BITCOIN_ROW, {}]}, "dim_asset has a broken key"),
    ],
)
def test_verify_keys_detects_primary_and_foreign_key_violations(
    spark, tmp_path, tables, problem
):
    with pytest.raises(KeyViolationError, match=problem):
        verify_keys(Warehouse(spark, write_export(tmp_path, **tables)))


@pytest.mark.parametrize("query", [queries.price_coverage, queries.macro_coverage])
def test_coverage_is_sorted_by_series(spark, odd_dir, query):
    series_names = [row[0] for row in query(spark, odd_dir).collect()]
    assert series_names == sorted(series_names)


def test_date_join_drops_unmatched_dates_and_breaks_ties_by_metric(spark):
    joined_df = joins.join_benchmark_to_macro(
        make_price_fact(spark, {"BTC-USD": [1.0] * 9}),
        make_macro_fact(spark, dict.fromkeys("CAB", [2.0] * 7)),
    )
    latest_keys = [
        (row.date, row.metric)
        for row in joins.latest_rows(joined_df, 20, "metric").collect()
    ]
    assert latest_keys[0] == (day(7), "A") and latest_keys[-2:] == [
        (day(1), "A"),
        (day(1), "B"),
    ]


def test_missing_close_ends_constant_close_run(spark):
    prices_df = make_price_fact(
        spark, {"STUCK": [1.0] * 5 + [None] + [1.0] * 4, "BLANK": [NAN] * 6}
    )
    assert collect_sorted(values.constant_close_runs(prices_df)) == [
        ("STUCK", day(1), day(5), 5, 1.0)
    ]


def test_gap_length_counts_only_trading_days(spark):
    days_by_symbol = {"A": (4, 5, 8, 9), "B": (4, 5, 8, 9), "HOLED": (4, 9)}
    prices_df = to_dataframe(
        spark,
        (
            {"symbol": symbol, "date": day(n)}
            for symbol, days in days_by_symbol.items()
            for n in days
        ),
        schemas.FACT_PRICES,
    )
    assert collect_sorted(
        gaps.gap_ranges(prices_df, to_dataframe(spark, [], schemas.DIM_ASSET))
    ) == [("HOLED", day(5), day(8), 2)]


def test_refetch_requests_merge_nearby_gaps_and_split_long_gaps(spark):
    prices_df = make_price_fact(
        spark, {"A": [1.0] * 20, "B": [1.0] * 20, "HOLED": [1.0, None, *[1.0] * 18]}
    )
    prices_df = prices_df.filter(
        ~((prices_df.symbol == "HOLED") & prices_df.date.between(day(4), day(13)))
    )
    assert collect_sorted(
        gaps.refetch_requests(
            prices_df, to_dataframe(spark, [], schemas.DIM_ASSET), max_days=5
        )
    ) == [
        ("HOLED", day(2), day(7), 2),
        ("HOLED", day(7), day(12), 1),
        ("HOLED", day(12), day(14), 1),
    ]


def test_reverting_to_earlier_value_creates_new_version(spark):
    rows = [
        make_raw_row(batch_id, 0, 1, "A", close)
        for batch_id, close in enumerate([1.0, 1.0, NAN, None, 1.0])
    ]
    history_df = versions.revision_history(
        to_dataframe(spark, rows * 2, schemas.RAW_PRICES)
    )
    assert collect_sorted(history_df, "version_no", "close", "n_batches") == [
        (1, 1.0, 2),
        (2, None, 2),
        (3, 1.0, 1),
    ]
