"""Tests for fitted models against brute-force references, synthetic ground truth and holdout data."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from dailybars import schemas
from dailybars.market import BITCOIN, MACRO_PROXIES
from dailybars.models import forecasts, queries
from dailybars.models.anomalies import anomaly_scores
from dailybars.models.betas import factor_betas
from dailybars.models.states import fit_two_state_hmm, detect_market_regimes
from dailybars.models.volatility import fit_garch
from dailybars.sources.tables import read_prices
from tests.brute_force import close_matrix, prices_from_log_returns, read, return_matrix
from tests.builders import (
    make_price_fact,
    day,
    make_macro_fact,
    to_dataframe,
    collect_sorted,
)
from tests.comparison import assert_matches, run_sql

SPLIT_DATE = date(2024, 11, 1)


def garch_loss(returns, alpha, beta):
    """Compute the loss and one-step-ahead volatility directly from the GARCH(1,1) recursion."""
    long_run_variance = variance = np.mean(returns**2)
    total_loss = 0
    for ret in returns:
        total_loss = total_loss + np.log(variance) + ret**2 / variance
        variance = (
            long_run_variance * (1 - alpha - beta) + alpha * ret**2 + beta * variance
        )
    return total_loss / len(returns), np.sqrt(variance)


def test_garch_fit_is_at_least_as_good_as_grid_search(spark, data_dir):
    returns_by_symbol = {
        symbol: returns.dropna().to_numpy()
        for symbol, returns in return_matrix(data_dir).items()
    }
    fits = queries.garch_volatility_fit(spark, data_dir).collect()
    assert sorted(fit.symbol for fit in fits) == sorted(
        symbol
        for symbol, returns in returns_by_symbol.items()
        if len(returns) >= 100 and returns.any()
    )
    grid = (
        np.array([(alpha, beta) for alpha in range(50) for beta in range(50 - alpha)]).T
        * 0.02
    )
    for fit in fits:
        returns = returns_by_symbol[fit.symbol]
        assert min(fit.alpha, fit.beta) >= 0 and fit.alpha + fit.beta <= 0.999
        assert (fit.n_returns, fit.mean_square) == pytest.approx(
            (len(returns), np.mean(returns**2)), rel=1e-9
        )
        assert (fit.loss, fit.next_volatility) == pytest.approx(
            garch_loss(returns, fit.alpha, fit.beta), rel=1e-9
        )
        assert fit.loss <= garch_loss(returns, *grid)[0].min() + 1e-9


def test_garch_recovers_known_parameters(spark):
    variance, closes = 1e-4, [1.0]
    for shock in np.random.default_rng(5).normal(size=6000):
        ret = shock * variance**0.5
        closes.append(closes[-1] * (1 + ret))
        variance = 0.05e-4 + 0.15 * ret**2 + 0.8 * variance
    (fit,) = fit_garch(make_price_fact(spark, {"A": closes})).collect()
    assert (fit.alpha, fit.beta) == pytest.approx((0.15, 0.8), abs=0.04)


def test_factor_betas_match_least_squares_solution(spark, data_dir):
    prices = close_matrix(data_dir)
    macro = read(data_dir, "fact_macro_market_daily").pivot(
        index="date", columns="metric", values="value"
    )
    expected = {}
    for symbol in prices.columns.drop(BITCOIN):
        aligned = pd.concat(
            [prices[[symbol, BITCOIN]], macro[list(MACRO_PROXIES)]], axis=1
        ).dropna()
        levels = aligned.sort_index().to_numpy()
        if len(levels) > 30:
            asset_returns, bitcoin_returns = (levels[1:, :2] / levels[:-1, :2] - 1).T
            design = np.column_stack(
                [
                    np.ones(len(asset_returns)),
                    bitcoin_returns,
                    np.diff(levels[:, 2:], axis=0),
                ]
            )
            coefficients, residual, rank, _ = np.linalg.lstsq(design, asset_returns)
            if rank == 6:
                r_squared = (
                    1 - residual[0] / (asset_returns.var() * len(asset_returns))
                    if asset_returns.var()
                    else None
                )
                expected[symbol] = (len(asset_returns), *coefficients, r_squared)
    actual = {
        row[0]: row[1:] for row in queries.macro_factor_betas(spark, data_dir).collect()
    }
    assert actual.keys() == expected.keys()
    for symbol, fit in actual.items():
        assert (fit[-1] is None) == (expected[symbol][-1] is None)
        np.testing.assert_allclose(
            np.array(fit, float),
            np.array(expected[symbol], float),
            rtol=1e-7,
            atol=1e-12,
        )


@pytest.mark.parametrize(
    "oil",
    [
        lambda gold: 3 * gold + 1,
        lambda gold: np.ones(50),
        lambda gold: 70 + 0.1 * np.arange(50),
    ],
)
def test_collinear_or_constant_factors_produce_no_betas(spark, oil):
    rng = np.random.default_rng(6)
    prices = make_price_fact(
        spark,
        {
            symbol: prices_from_log_returns(rng.normal(0, 0.02, 49))
            for symbol in ("A", BITCOIN)
        },
    )
    levels = {metric: rng.normal(50, 1, 50) for metric in MACRO_PROXIES}
    assert factor_betas(prices, make_macro_fact(spark, levels)).count() == 1
    assert (
        factor_betas(
            prices, make_macro_fact(spark, {**levels, "OIL_WTI": oil(levels["GOLD"])})
        ).count()
        == 0
    )


def test_range_forecast_outperforms_naive_baseline(spark, sample_dir):
    bars = (
        read(sample_dir, "fact_prices_daily")
        .query("high >= low > 0")
        .sort_values(["symbol", "date"])
    )
    bars["range"] = np.log(bars.high / bars.low)
    bars["last_range"] = bars.groupby("symbol").range.shift()
    holdout = bars[
        (bars.groupby("symbol").cumcount() >= 20) & (bars.date >= SPLIT_DATE)
    ]
    result_pdf = (
        queries.daily_range_forecast(spark, sample_dir)
        .toPandas()
        .merge(holdout, "outer", ["symbol", "date"])
    )
    np.testing.assert_allclose(result_pdf.actual_range, result_pdf.range, atol=1e-12)
    assert (result_pdf.predicted_range - result_pdf.range).abs().mean() <= 0.85 * (
        result_pdf.last_range - result_pdf.range
    ).abs().mean()


def test_range_forecast_has_no_lookahead_bias(spark, odd_dir):
    prices = read_prices(spark, odd_dir)
    cutoff_date = date(2024, 11, 4)
    perturbed_prices = prices.withColumn(
        "high",
        F.col("high")
        * F.when(
            (F.col("date") >= cutoff_date) & (prices.high >= prices.low), 3
        ).otherwise(1),
    )
    before, after = (
        forecasts.range_forecast(df).drop("actual_range")
        for df in (prices, perturbed_prices)
    )
    assert all(0 <= row.predicted_range < np.inf for row in before.collect())
    assert_matches(
        after.where(F.col("date") <= cutoff_date),
        before.where(F.col("date") <= cutoff_date).toArrow(),
    )


def test_close_estimates_outperform_midpoint_baseline(spark, sample_dir):
    result_pdf = queries.missing_close_estimates(spark, sample_dir).toPandas().dropna()
    holdout = result_pdf.merge(
        read(sample_dir, "fact_prices_daily"), on=["symbol", "date", "close"]
    )
    model_error, midpoint_error = (
        (estimate / holdout.close - 1).abs().mean()
        for estimate in (holdout.estimated_close, (holdout.high + holdout.low) / 2)
    )
    assert model_error <= 0.9 * midpoint_error


def test_close_estimates_cover_missing_and_holdout_closes_within_low_high_range(
    spark, data_dir
):
    expected = run_sql(
        data_dir,
        """SELECT symbol, date, close, low, high FROM fact_prices_daily
           WHERE isfinite(low + open + high) AND 0 < low AND low <= open AND open <= high
             AND (close IS NULL OR (close BETWEEN low AND high AND date >= '2024-11-01'))""",
    )
    result_df = queries.missing_close_estimates(spark, data_dir)
    assert_matches(result_df.drop("estimated_close"), expected.drop(["low", "high"]))
    bars = result_df.toPandas().merge(expected.to_pandas(), on=["symbol", "date"])
    assert bars.estimated_close.between(bars.low, bars.high).all()


def test_close_estimates_have_no_holdout_leakage(spark, odd_dir):
    prices = read_prices(spark, odd_dir)
    is_holdout = (prices.date >= SPLIT_DATE) & prices.close.between(
        prices.low, prices.high
    )
    perturbed_prices = prices.withColumns(
        {
            "close": F.when(is_holdout, prices.low).otherwise(prices.close),
            "adj_close": F.lit(1.0),
        }
    )
    assert_matches(
        forecasts.close_estimates(perturbed_prices).drop("close"),
        forecasts.close_estimates(prices).drop("close").toArrow(),
    )


@pytest.mark.parametrize("model", [forecasts.range_forecast, forecasts.close_estimates])
def test_model_falls_back_to_prior_without_training_data(spark, odd_dir, model):
    predictions = [
        row[-1]
        for row in model(read_prices(spark, odd_dir), split="2000-01-01").collect()
    ]
    assert predictions and all(0 < prediction < np.inf for prediction in predictions)


def test_detects_simulated_stress_regimes(spark):
    rng = np.random.default_rng(7)
    is_stressed = np.repeat([False, True, False, True, False], [60, 25, 70, 15, 30])

    def simulate_prices(n_symbols):
        return {
            f"S{n}": prices_from_log_returns(
                rng.normal(0, np.where(is_stressed, 0.025, 0.01))
            )
            for n in range(n_symbols)
        }

    prices = simulate_prices(25)
    prices["S0"][30] *= 100
    result_df = detect_market_regimes(
        make_price_fact(spark, prices),
        make_macro_fact(spark, simulate_prices(6)).where(F.weekday("date") < 5),
    )
    predicted_stressed = [
        state == "stressed" for _, state in collect_sorted(result_df, "date", "state")
    ]
    assert (predicted_stressed == is_stressed).mean() > 0.97 and not any(
        predicted_stressed[28:33]
    )


def test_returns_spanning_weekends_are_not_classified_as_stress(spark):
    rng = np.random.default_rng(9)
    volatility = np.repeat([0.01, 0.02, 0.01], [140, 40, 100])
    prices = make_price_fact(
        spark,
        {
            f"S{n}": prices_from_log_returns(rng.normal(0, volatility))
            for n in range(60)
        },
    )
    result_df = detect_market_regimes(
        prices.where(F.weekday("date") < 5), make_macro_fact(spark, {})
    )
    stressed_dates = [
        trade_date
        for trade_date, state in collect_sorted(result_df, "date", "state")
        if state == "stressed"
    ]
    assert (
        len(stressed_dates) >= 25
        and day(140) <= stressed_dates[0]
        and stressed_dates[-1] <= day(184)
    )


def test_regime_probabilities_are_valid(spark, data_dir):
    result_pdf = queries.learned_market_regimes(spark, data_dir).toPandas()
    assert result_pdf.date.is_unique
    assert (
        result_pdf.p_stressed.between(0, 1).all()
        and result_pdf.p_stressed_filtered.between(0, 1).all()
    )
    np.testing.assert_allclose(result_pdf.p_calm + result_pdf.p_stressed, 1)
    turbulence = result_pdf.groupby("state").asset_turbulence.mean()
    assert turbulence["stressed"] > turbulence["calm"]


@pytest.mark.parametrize(
    "observations",
    [
        np.empty((0, 2)),
        np.ones((1, 2)),
        np.ones((30, 2)),
        np.array([[1, np.nan], [2, np.nan]]),
    ],
)
def test_hmm_returns_valid_probabilities_for_degenerate_observations(observations):
    for probabilities in fit_two_state_hmm(observations):
        assert (
            len(probabilities) == len(observations)
            and ((0 <= probabilities) & (probabilities <= 1)).all()
        )


def test_hmm_fit_raises_when_not_converged():
    with pytest.raises(RuntimeError, match="converge"):
        fit_two_state_hmm(np.random.default_rng(0).normal(size=(200, 2)), max_passes=3)


def test_injected_vendor_errors_get_highest_anomaly_scores(spark):
    rng, bars = np.random.default_rng(8), {}
    for symbol in map(str, range(40)):
        price_paths = np.exp(
            np.cumsum(rng.normal(0, rng.uniform(0.001, 0.01), 200 * 24))
        ).reshape(200, 24)
        for day_number, path in enumerate(price_paths):
            ohlc = {
                "open": path[0],
                "high": path.max(),
                "low": path.min(),
                "close": path[-1],
            }
            bars[symbol, day(day_number)] = {
                "symbol": symbol,
                "date": day(day_number),
                "volume": rng.lognormal(9, 0.3),
                **ohlc,
            }
    # These errors are synthetic, and none of them violates a rule-based check.
    injected_errors = {
        ("1", day(50)): ("high", 10),
        ("2", day(60)): ("low", 0.1),
        ("3", day(70)): ("volume", 1000),
    }
    for key, (column, factor) in injected_errors.items():
        bars[key][column] *= factor
    stale_keys = [("4", day(day_number)) for day_number in range(81, 86)]
    bars.update({key: {**bars["4", day(80)], "date": key[1]} for key in stale_keys})

    scores = anomaly_scores(
        to_dataframe(spark, bars.values(), schemas.FACT_PRICES),
        to_dataframe(spark, [], schemas.DIM_ASSET),
    )
    result_pdf = scores.toPandas().set_index(["symbol", "date"])
    corrupted_pdf = result_pdf.loc[[*injected_errors, *stale_keys]]
    assert corrupted_pdf.is_anomaly.all() and corrupted_pdf.reason.iloc[2] == "volume"
    assert (
        corrupted_pdf.anomaly_score.min() > result_pdf.anomaly_score.quantile(0.99)
        and result_pdf.is_anomaly.mean() < 0.01
    )


def test_every_stored_bar_has_finite_anomaly_score(spark, data_dir):
    scores = queries.bar_anomaly_scores(spark, data_dir).toArrow()
    assert_matches(
        scores.select(["date", "symbol"]),
        run_sql(data_dir, "SELECT date, symbol FROM fact_prices_daily"),
    )
    assert np.isfinite(scores["anomaly_score"].to_numpy()).all()
