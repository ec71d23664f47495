"""Test queries against hand-computed results, using small inputs at and just beyond each rule's boundary."""

import math
from datetime import datetime

import pytest
from pytest import approx

from dailybars import schemas
from dailybars.catalog import named_queries
from tests.builders import (
    INF,
    NAN,
    NEW_YEAR_EPOCH,
    day,
    make_bar_cells,
    make_quote_frame,
    make_raw_row,
    response,
    save,
    collect_sorted,
)

TABLES = {
    "assets": ("dim_asset", schemas.DIM_ASSET),
    "prices": ("fact_prices_daily", schemas.FACT_PRICES),
    "macro": ("fact_macro_market_daily", schemas.FACT_MACRO),
    **{name: (name, schema) for name, schema in schemas.FEED_TABLES.items()},
}


@pytest.fixture
def query(spark, tmp_path):
    """Return a function that writes the given rows and runs a named query. Unspecified tables are empty."""

    def run_query(name, **rows_by_table):
        for key, (table, schema) in TABLES.items():
            save(tmp_path / f"{table}.parquet", rows_by_table.get(key, []), schema)
        return named_queries()[name](spark, str(tmp_path))

    return run_query


def bar(symbol, day_number, close=1.0, **extra_fields):
    return {"symbol": symbol, "date": day(day_number), "close": close, **extra_fields}


def bars(symbol, closes):
    return [
        bar(symbol, day_number, close)
        for day_number, close in enumerate(closes, start=1)
    ]


def make_macro_row(metric, day_number, value):
    return {"metric": metric, "date": day(day_number), "value": value}


def make_asset_rows(**asset_types):
    return [
        {"symbol": symbol, "asset_type": asset_type}
        for symbol, asset_type in asset_types.items()
    ]


def test_series_is_stale_only_when_lag_exceeds_five_days(query):
    prices = [bar("FIVE", 5), bar("SIX", 4), bar("SIX", 9, NAN), bar("NEVER", 10, None)]
    macro = [make_macro_row("FRESH", 40, 0.0), make_macro_row("OLD", 34, -1.0)]
    assert collect_sorted(
        query(
            "stale_series",
            prices=prices,
            macro=macro,
            assets=make_asset_rows(LISTED="ETF"),
        ).drop("table_name")
    ) == [
        ("LISTED", None, None),
        ("NEVER", None, None),
        ("OLD", day(34), 6),
        ("SIX", day(4), 6),
    ]


def test_join_coverage_counts_matched_date_as_usable_only_with_both_values(query):
    macro = [
        make_macro_row("GOLD", 1, 0.0),
        make_macro_row("GOLD", 2, 1.0),
        make_macro_row("GOLD", 3, None),
        make_macro_row("gold", 4, 1.0),
    ]
    result = collect_sorted(
        query(
            "macro_join_coverage", prices=bars("A", [1.0, NAN, 1.0, 1.0]), macro=macro
        )
    )
    assert result[0] == ("A", "GOLD", 4, 3, 1, day(3))
    assert [row[2:] for row in result[1:]] == [(4, 0, 0, None)] * 3


def test_orphans_include_case_and_whitespace_variants_but_not_null_symbols(query):
    raw = [
        make_raw_row(1, 0, 1, "A", 1.0),
        make_raw_row(1, 1, 1, None, 1.0),
        *[make_raw_row(1, 2, "soon", "a", 1.0)] * 2,
    ]
    assert collect_sorted(
        query(
            "orphan_prices",
            assets=make_asset_rows(A="ETF"),
            raw_prices=raw,
            prices=[bar("A ", 2)],
        )
    ) == [
        ("fact_prices_daily", None, None, "2024-01-02", "A "),
        ("raw_prices", 1, 2, "soon", "a"),
    ]


def test_reports_each_key_violation_type(query):
    raw = [
        make_raw_row(1, 0, 1, "SAME", NAN),
        make_raw_row(1, 1, 1, "SAME", None),
        make_raw_row(2, 0, 1, "SAME", 5.0),
    ]
    raw += [
        make_raw_row(1, 2, 1, "DIFFERS", 1.0),
        make_raw_row(1, 3, 1, "DIFFERS", 1.0, source=None),
    ]
    raw += [
        make_raw_row(1, 4, "2023-02-29", "LEAP", 1.0),
        make_raw_row(1, 5, "2024-02-29", "LEAP", 1.0),
    ]
    result = query(
        "key_violations", raw_macro=[*raw, make_raw_row(1, 6, "bad", None, 1.0)]
    )
    assert collect_sorted(result, "series", "n_rows", "n_versions", "problem") == [
        (None, 1, 1, "null_key"),
        ("DIFFERS", 2, 2, "conflict"),
        ("LEAP", 1, 1, "bad_date"),
        ("SAME", 2, 1, "duplicate"),
    ]


def test_candle_audit_flags_gaps_above_granularity_and_accepts_any_integer_timestamp(
    query,
):
    candles = [
        [timestamp, 1, 2, None, 2, 5]
        for timestamp in (NEW_YEAR_EPOCH * 10**6, 121, 60, 60, 0)
    ]
    payloads = [
        response(1, candles, granularity=60, http_status=399),
        response(2, candles, http_status=400),
    ]
    result = query(
        "candle_response_audit",
        candle_payloads=[*payloads, *payloads, response(3, " [ ] "), response(4, "")],
    )
    assert collect_sorted(result.drop("product_id", "granularity")) == [
        (1, "ok", 5, 0, NEW_YEAR_EPOCH * 10**6, 1, 2),
        *(
            (response_id, outcome, *[None] * 5)
            for response_id, outcome in enumerate(
                ["failed", "empty", "malformed"], start=2
            )
        ),
    ]


def test_download_audit_reports_each_outcome(query):
    quote_time = datetime(2020, 1, 1)
    partial_cells = make_bar_cells("A", 1.0, without="Low") + [
        ("Low", "B", NAN),
        ("low", "A", 1.0),
    ]
    etf_frames = [
        make_quote_frame(1, 0, None, partial_cells),
        make_quote_frame(2, 0, quote_time, make_bar_cells("nan", 1.0)),
    ]
    etf_frames += [make_quote_frame(3, 0, quote_time, partial_cells)] * 2
    result = query(
        "quote_download_audit",
        etf_frames=etf_frames,
        macro_frames=[make_quote_frame(4, 0, quote_time, partial_cells)],
    )
    assert collect_sorted(result.drop("table_name")) == [
        (1, 0, 0, 0, 0, "Close,High,Low,Open,Volume", "empty"),
        (2, 1, 0, 0, 0, "Close,High,Low,Open,Volume", "no_value_columns"),
        (3, 1, 7, 1, 2, "Low", "missing_fields"),
        (4, 1, 7, 1, 2, "", "ok"),
    ]


def test_load_preview_counts_null_overwrites_and_treats_nan_as_null(query):
    metadata = {"currency": "USD", "source": "test"}
    existing = [
        bar("A", 1, NAN, **metadata),
        bar("A", 2, 1.0, volume=7.0, open=NAN, **metadata),
    ]
    raw = [
        make_raw_row(1, 0, 1, "A", None),
        make_raw_row(1, 1, 2, "A", 2.0),
        make_raw_row(1, 2, 3, "A", 3.0),
    ]
    raw += [make_raw_row(2, 0, 1, "A", 9.0), make_raw_row(2, 1, None, "A", 9.0)]
    assert collect_sorted(
        query("price_load_preview", prices=existing, raw_prices=raw)
    ) == [
        (day(1), "A", 1, "unchanged", "", 0),
        (day(2), "A", 1, "update", "close,volume", 1),
        (day(3), "A", 1, "insert", "", 0),
    ]


def test_point_in_time_prices_include_rows_fetched_by_end_of_day(query):
    raw = [
        make_raw_row(1, 0, 5, "A", 5.0, fetched_at=datetime(2024, 1, 10, 23, 59, 59)),
        make_raw_row(2, 0, 4, "A", 4.0, fetched_at=datetime(2024, 1, 11)),
        make_raw_row(2, 1, 4, "B", 7.0, fetched_at=datetime(2024, 1, 11)),
        make_raw_row(3, 0, 5, "A", NAN, fetched_at=datetime(2024, 1, 20)),
    ]
    assert collect_sorted(query("prices_as_known_at", raw_prices=raw)) == [
        (day(10), "A", day(5), 1, 5.0),
        (day(11), "A", day(5), 1, 5.0),
        (day(11), "B", day(4), 2, 7.0),
        (day(20), "A", day(5), 3, None),
        (day(20), "B", day(4), 2, 7.0),
    ]


def test_reconciliation_flags_only_differences_above_half_a_percent(query):
    quotes = [
        make_raw_row(1, i, i, "A", close)
        for i, close in enumerate([1005.0, 1006.0, 1006.0, 1.0], start=1)
    ]
    candles = [
        *(make_raw_row(1, i, i, "A", 1000.0) for i in range(1, 5)),
        make_raw_row(2, 0, 4, "A", 0.0),
    ]
    result = query(
        "cross_source_reconciliation", raw_prices=quotes, raw_candles=candles
    )
    assert collect_sorted(result) == [
        ("A", 3, 2, approx(0.017 / 3), approx(0.006), day(2))
    ]


def test_bar_range_is_inclusive_and_infinite_values_violate_only_one_rule(query):
    prices = [
        bar("FLAT", 1, open=1.0, high=1.0, low=1.0, volume=0.0),
        bar("INFINITE", 1, INF, high=2.0, volume=-INF),
        bar("ONE_SIDED", 1, 3.0, high=2.0, adj_close=0.0, volume=-1.0),
        bar("SWAPPED", 1, None, open=1.5, high=1.0, low=2.0),
    ]
    assert collect_sorted(
        query("bar_rule_violations", prices=prices), "symbol", "rule"
    ) == [
        ("INFINITE", "not_finite"),
        *(
            ("ONE_SIDED", rule)
            for rule in ("close_outside_range", "negative_volume", "non_positive_price")
        ),
        *(("SWAPPED", rule) for rule in ("high_below_low", "open_outside_range")),
    ]


def test_spike_requires_twenty_returns_and_score_above_ten(query):
    # The median return and median absolute deviation are both 1, so returns of 11 and 12 score 10 and 11.
    returns = [0] * 8 + [1] * 3 + [2] * 7 + [11, 12]
    closes = [float(math.prod(1 + ret for ret in returns[:end])) for end in range(21)]
    result = query(
        "price_spike_outliers", prices=bars("A", closes) + bars("SHORT", closes[1:])
    )
    assert collect_sorted(result) == [("A", day(21), 12.0, 11.0)]


def test_adjustment_events_exclude_changes_of_exactly_twenty_basis_points(query):
    ratios = {"AT_TOP": 1.002, "AT_BOTTOM": 0.998, "ABOVE": 1.0021, "BELOW": 0.9979}
    prices = [
        bar(symbol, day_number, adj_close=factor)
        for symbol, ratio in ratios.items()
        for day_number, factor in ((1, 1.0), (2, 0.0), (9, ratio))
    ]
    assert collect_sorted(query("adjustment_events", prices=prices)) == [
        (symbol, day(9), day(1), ratios[symbol], ratios[symbol])
        for symbol in ("ABOVE", "BELOW")
    ]


def test_trading_day_requires_majority_of_active_symbols(query):
    prices = [
        bar("A", 1),
        bar("A", 3),
        bar("B", 1),
        bar("B", 2),
        bar("B", 3),
        bar("B", 4),
    ]
    assert collect_sorted(
        query("trading_calendar", prices=prices).drop("asset_type")
    ) == [
        (day(1), 2, 2, True),
        (day(2), 1, 2, False),
        (day(3), 2, 2, True),
        (day(4), 1, 1, True),
    ]


def test_daily_bars_deduplicate_refetched_candles_and_start_at_midnight(query):
    half_day = 43_200
    initial = [
        [NEW_YEAR_EPOCH, 2, 5, None, 3, 10],
        [NEW_YEAR_EPOCH + half_day, 0, 99, 9, 9, 99],
        [NEW_YEAR_EPOCH + 2 * half_day, 1, 1, 1, 1, None],
    ]
    refetched = [[NEW_YEAR_EPOCH + half_day, 1, 4, 3, None, 5]]
    payloads = [
        response(1, initial, granularity=half_day),
        response(2, refetched, granularity=half_day),
    ]
    assert collect_sorted(
        query("intraday_to_daily_bars", candle_payloads=payloads).drop(
            "symbol", "granularity"
        )
    ) == [
        (day(1), 3.0, 5.0, 1.0, 3.0, 15.0, 2, True),
        (day(2), 1.0, 1.0, 1.0, 1.0, None, 1, False),
    ]


def test_rolling_stats_are_null_until_window_is_full(query):
    result = collect_sorted(
        query("rolling_price_stats", prices=bars("A", [0.0, 2.0, *[1.0] * 49]))
    )
    assert [result[day_number - 1][2:] for day_number in (19, 20, 21, 49, 50)] == [
        (None, None, None, None, None),
        (1.05, None, 2.0, 1.0, None),
        (1.0, None, 1.0, 1.0, approx(0.5 / math.sqrt(20))),
        (1.0, None, 1.0, 1.0, 0.0),
        (1.0, 1.02, 1.0, 1.0, 0.0),
    ]


def test_snapshot_uses_as_of_lookbacks_and_365_day_year(query):
    closes = {
        35: 99.0,
        36: 16.0,
        370: 1.0,
        371: 3.0,
        393: 2.0,
        394: 4.0,
        400: 8.0,
        401: NAN,
    }
    prices = [bar("A", day_number, close) for day_number, close in closes.items()]
    assert collect_sorted(
        query(
            "latest_asset_snapshot",
            prices=prices,
            assets=make_asset_rows(A="ETF", UNPRICED=None),
        )
    ) == [
        ("A", "ETF", day(400), 8.0, 1.0, 3.0, 7.0, 16.0, 1.0),
        ("UNPRICED", *[None] * 8),
    ]


def test_turnover_counts_distinct_symbols_at_each_rollup_level(query):
    prices = [bar("A", 31, 2.0, volume=3.0), bar("A", 32, volume=0.0)]
    prices += [bar("B", 32, volume=4.0), bar("B", 1, volume=-1.0)]
    assert collect_sorted(
        query("turnover_rollup", prices=prices, assets=make_asset_rows(A="ETF"))
    ) == [
        ("month", "ALL", "2024-01", 1, 1, 6.0),
        ("month", "ALL", "2024-02", 2, 2, 4.0),
        ("total", "ALL", "ALL", 3, 2, 10.0),
        ("type", "ETF", "ALL", 2, 1, 6.0),
        ("type", "UNKNOWN", "ALL", 1, 1, 4.0),
        ("type_month", "ETF", "2024-01", 1, 1, 6.0),
        ("type_month", "ETF", "2024-02", 1, 1, 0.0),
        ("type_month", "UNKNOWN", "2024-02", 1, 1, 4.0),
    ]


def test_breadth_accumulates_and_index_compounds(query):
    prices = bars("A", [1.0, 2.0, 2.0]) + bars("B", [4.0, None, 2.0])
    assert collect_sorted(query("market_breadth_index", prices=prices)) == [
        ("UNKNOWN", day(2), 1, 0, 0, 1.0, 1, approx(200.0)),
        ("UNKNOWN", day(3), 0, 1, 1, -0.25, 0, approx(150.0)),
    ]


def test_etf_reopening_is_reported_after_two_days_with_or_without_btc_prices(query):
    etf_bars = [
        bar("F", 1, 9.0),
        bar("F", 2, 2.0, open=9.0),
        bar("F", 4, 4.0, open=3.0),
        bar("F", 8, None, open=2.0),
    ]
    prices = [
        *etf_bars,
        bar("F", 12, open=1.0),
        bar("BTC-USD", 2, 8.0),
        bar("BTC-USD", 4, open=10.0),
    ]
    assert collect_sorted(
        query("etf_reopening_gaps", prices=prices, assets=make_asset_rows(F="ETF"))
    ) == [
        ("F", day(4), day(2), 0.5, 0.25),
        ("F", day(8), day(4), -0.5, None),
    ]


def test_rolling_correlation_requires_thirty_paired_returns(query):
    # BTC returns alternate between 1 and -1/2; MIRROR returns alternate between -3/4 and 3.
    prices = (
        bars("BTC-USD", ([1.0, 2.0] * 16)[:31])
        + bars("MIRROR", [4.0, 1.0] * 16)
        + bars("FLAT", [1.0] * 31)
    )
    assert collect_sorted(
        query("rolling_btc_correlation", prices=prices + bars("SHORT", [1.0, 2.0] * 15))
    ) == [
        ("FLAT", day(31), None, 0.0),
        ("MIRROR", day(31), approx(-1), approx(-2.5)),
    ]


def test_loss_equal_to_value_at_risk_is_not_a_breach(query):
    factors = [1.0] * 95 + [0.25, 0.5, 0.5, 0.5, 0.5] + [0.5, 0.125]
    closes = [math.prod(factors[:end]) for end in range(len(factors) + 1)]
    assert collect_sorted(
        query("value_at_risk_backtest", prices=bars("A", closes))
    ) == [
        ("A", day(102), -0.5, 0.5, 0.55, False, 0.0),
        ("A", day(103), -0.875, 0.5, 0.55, True, 0.5),
    ]


def test_momentum_breaks_ties_by_symbol_and_uses_zero_return_for_missing_prices(query):
    month_end_closes = {
        "A": [1, 1, None, 2, 1, 3],
        "B": [1, 1, None, 2, 4, None],
        "C": [4, None, None, 1],
    }
    prices = [
        bar(symbol, 31 * i + 20, close)
        for symbol, closes in month_end_closes.items()
        for i, close in enumerate(closes)
    ]
    assert collect_sorted(
        query("momentum_backtest", prices=prices).drop("asset_type")
    ) == [
        ("2024-05", 1, 1, 1, 0.0, 1.0),
        ("2024-05", 2, 1, 1, -0.5, 0.5),
        ("2024-05", 4, 1, 1, 1.0, 2.0),
        ("2024-06", 1, 1, 1, 2.0, 3.0),
        ("2024-06", 3, 1, 1, 0.0, 1.0),
    ]


def test_raw_rows_are_sorted_by_series_and_date(query):
    keys = [("b", 1), ("B", 10), ("A", 3), ("B", 2), ("A", 1)]
    raw = [
        make_raw_row(1, row_no, day_number, series, 1.0)
        for row_no, (series, day_number) in enumerate(keys)
    ]
    result = query("series_sort", raw_macro=raw * 2)
    assert [row.row_no for row in result.collect()] == [4, 2, 3, 1, 0]
