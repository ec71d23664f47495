"""Tests for the analytics functions, using inputs small enough to verify by hand."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from dailybars import schemas
from dailybars.analytics import (
    alignment,
    benchmark,
    breadth,
    performance,
    periods,
    queries,
    regimes,
)
from dailybars.errors import InputError
from dailybars.market import BITCOIN, DOLLAR_INDEX, GOLD, OIL, TREASURY_YIELD
from dailybars.models.volatility import ewma_trends
from dailybars.sources.tables import table_path
from tests.builders import (
    NAN,
    make_price_fact,
    day,
    get_file_mtimes,
    make_macro_fact,
    to_dataframe,
    collect_sorted,
)


def make_etf_assets(spark, *symbols):
    return to_dataframe(
        spark,
        ({"symbol": symbol, "asset_type": "ETF"} for symbol in symbols),
        schemas.DIM_ASSET,
    )


def test_daily_returns_skip_invalid_closes(spark):
    result = performance.daily_returns(
        make_price_fact(spark, {"A": [2.0, None, 0.0, NAN, 3.0, 3.0]})
    )
    assert collect_sorted(result, "date", "previous_date", "simple_return") == [
        (day(5), day(1), 0.5),
        (day(6), day(5), 0.0),
    ]


def test_max_drawdown_uses_latest_peak_and_earliest_trough(spark):
    prices = make_price_fact(
        spark,
        {"BACK": [4.0, 4.0, 2.0, 3.0, 2.0, 4.0], "DOWN": [4.0, 1.0], "UP": [1.0, 2.0]},
    )
    assert collect_sorted(performance.max_drawdowns(prices)) == [
        ("BACK", 0.5, day(2), day(3), day(6)),
        ("DOWN", 0.75, day(1), day(2), None),
        ("UP", 0.0, None, None, None),
    ]


def test_split_adjustment_applies_to_bars_missing_adj_close(spark):
    prices = make_price_fact(spark, {"A": [100.0, 100.0, 100.0, 50.0]})
    prices = prices.withColumns(
        {"open": F.col("close"), "adj_close": F.when(F.day("date").isin(2, 4), 50.0)}
    )
    assert (
        collect_sorted(performance.adjusted_bars(prices), "open", "close")
        == [(50.0, 50.0)] * 4
    )


@pytest.mark.parametrize(
    "raw",
    [[100, 50, 50], [100, 100, 50], [100, 100, None, 50, 50, 50], [10, 10, 50, 50]],
)
def test_split_within_adj_close_gap_causes_no_spurious_price_drop(spark, raw):
    prices = make_price_fact(spark, {"A": [close and float(close) for close in raw]})
    prices = prices.withColumn(
        "adj_close", F.when(F.day("date").isin(1, len(raw)), 50.0)
    )
    assert set(
        collect_sorted(
            performance.adjusted_bars(prices).dropna(subset="close"), "close"
        )
    ) == {(50.0,)}


def test_ewma_is_seeded_with_first_close_and_volatility_with_first_return(spark):
    result = collect_sorted(
        ewma_trends(
            make_price_fact(spark, {"A": [2.0, -1.0, 4.0, 4.0], "B": [7.0]}),
            spans=[3],
            decay=0.25,
        )
    )
    assert [row[2:] for row in result] == [
        (2.0, None),
        (3.0, 1.0),
        (3.5, 0.5),
        (7.0, None),
    ]


def test_weekly_bar_spans_year_boundary(spark):
    prices = make_price_fact(
        spark, {"A": [float(day_no) for day_no in range(1, 373)]}
    ).filter(F.col("date") >= day(365))
    assert collect_sorted(
        periods.period_bars(prices, ["week"]), "period_start", "close", "n_days"
    ) == [
        (date(2024, 12, 30), 371.0, 7),
        (date(2025, 1, 6), 372.0, 1),
    ]


def test_closes_are_forward_filled_but_not_backfilled(spark):
    prices = make_price_fact(spark, {"A": [None, 1.0, 9.0, NAN, 2.0]}).filter(
        F.col("date") != day(3)
    )
    result = [
        row[1:]
        for row in collect_sorted(
            alignment.calendar_aligned(prices), "date", "close", "is_filled"
        )
    ]
    assert result == [
        (None, False),
        (1.0, False),
        (1.0, True),
        (1.0, True),
        (2.0, False),
    ]


def test_as_of_join_tracks_age_per_metric(spark):
    macro = make_macro_fact(spark, {GOLD: [None, 1.0, NAN], OIL: [None, None, 2.0]})
    result = alignment.with_macro_as_of(make_price_fact(spark, {"A": [5.0] * 4}), macro)
    assert [
        row[1:]
        for row in collect_sorted(result, "date", "gold", "oil_wti", "macro_age_days")
    ] == [
        (None, None, None),
        (1.0, None, 0),
        (1.0, 2.0, 1),
        (1.0, 2.0, 2),
    ]


def test_bitcoin_etf_has_no_tracking_error_across_weekends(spark):
    btc_closes = [100.0 + i**2 % 17 for i in range(50)]
    prices = make_price_fact(
        spark, {BITCOIN: btc_closes, "FUND": [close / 8 for close in btc_closes]}
    )
    prices = prices.filter((F.col("symbol") == BITCOIN) | (F.weekday("date") < 5))
    (result,) = benchmark.etf_tracking(prices, make_etf_assets(spark, "FUND")).collect()
    assert result[1:] == pytest.approx((35, 1, 1, 0, 0))


def test_lead_lag_detects_two_day_lead(spark):
    returns = [(i**2 % 23 - 11) / 100 for i in range(60)]
    btc_closes, metric_values = [1.0], [0.0]
    for daily_return, future_return in zip(returns, returns[2:]):
        btc_closes.append(btc_closes[-1] * (1 + daily_return))
        metric_values.append(metric_values[-1] + future_return)
    result = benchmark.macro_lead_lag(
        make_price_fact(spark, {BITCOIN: btc_closes}),
        make_macro_fact(spark, {"LEADER": metric_values}),
    )
    assert collect_sorted(result, "correlation", "lag_steps")[-1] == (
        pytest.approx(1),
        2,
    )


def test_top_movers_break_ties_by_symbol_and_exclude_zero_returns(spark):
    prices = make_price_fact(
        spark,
        {
            "b": [1.0, 2.0],
            "C": [2.0, 4.0],
            "D": [1.0, 1.5],
            "E": [2.0, 1.0],
            "FLAT": [1.0, 1.0],
        },
    )
    result = breadth.top_movers(prices, make_etf_assets(spark), count=2)
    assert collect_sorted(result, "direction", "place", "symbol") == [
        ("down", 1, "E"),
        ("up", 1, "C"),
        ("up", 2, "b"),
    ]


def test_safe_haven_gains_signal_risk_off_and_returns_use_previous_day_regime(spark):
    flat = [1.0] * 5
    prices = make_price_fact(spark, {BITCOIN: [1.0, 2.0, 4.0, 4.0, 4.0]})
    macro = make_macro_fact(
        spark,
        {
            GOLD: [1.0, 1.0, 1.0, 2.0, 2.0],
            OIL: flat,
            DOLLAR_INDEX: flat,
            TREASURY_YIELD: flat,
        },
    )
    regime_days = regimes.daily_regimes(prices, macro, lookback=1)
    assert [
        row[2:] for row in collect_sorted(regimes.with_regime_streaks(regime_days))
    ] == [
        ("risk_on", day(2), 1),
        ("risk_on", day(2), 2),
        ("risk_off", day(4), 1),
        ("neutral", day(5), 1),
    ]
    regime_returns = regimes.returns_by_regime(prices, regime_days)
    assert collect_sorted(regime_returns, "regime", "n_returns", "mean_return") == [
        ("risk_off", 1, 0.0),
        ("risk_on", 2, 0.5),
    ]


@pytest.mark.parametrize(
    "query",
    [
        queries.market_daily_panel,
        queries.calendar_aligned_prices,
        queries.prices_with_macro_asof,
    ],
)
def test_rerun_overwrites_published_dataset_but_never_a_source_table(
    spark, odd_dir, tmp_path, query
):
    output_dir = str(tmp_path / "dataset")
    n_rows = query(spark, odd_dir, output_dir).count()
    mtimes_before = get_file_mtimes(output_dir)
    assert (
        query(spark, odd_dir, output_dir).count()
        == spark.read.parquet(output_dir).count()
        == n_rows
    )
    assert mtimes_before.keys().isdisjoint(get_file_mtimes(output_dir))
    with pytest.raises(InputError, match="overlaps"):
        query(spark, odd_dir, table_path(odd_dir, "fact_prices_daily"))
