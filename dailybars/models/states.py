"""Detect calm and stressed market regimes with a two-state hidden Markov model.

Spark aggregates asset returns and macro changes into a few features per date. The model is then
fitted to that table, which has one row per date regardless of the size of the fact tables.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dailybars.functions.numbers import is_finite
from dailybars.operators.series import changes, compute_returns

# Clip moves to this multiple of the series' median absolute move, so one bad tick is not classified as stress.
MAX_MOVE = 6.0
MIN_TURBULENCE = 0.05
MIN_VARIANCE = 0.01


class RegimeFit(NamedTuple):
    """Stress probability per date, given all dates (`smoothed`) or only the dates up to it (`filtered`)."""

    smoothed: np.ndarray
    filtered: np.ndarray


def detect_market_regimes(prices: DataFrame, macro: DataFrame) -> DataFrame:
    """Return each date's market move statistics, both state probabilities and the most likely `state`.

    `p_stressed_filtered` uses no later observations, although the model parameters are fitted on all dates.
    """
    assets = _daily_moves(compute_returns(prices), "symbol", "daily_return", "asset")
    metrics = _daily_moves(changes(macro), "metric", "change", "macro").drop(
        "macro_direction"
    )
    daily_stats = (
        assets.join(metrics, "date", "full")
        .fillna(0, ["n_asset_moves", "n_macro_moves"])
        .toArrow()
        .sort_by("date")
    )

    fit = fit_two_state_hmm(
        np.column_stack(
            [_excess_turbulence(daily_stats, prefix) for prefix in ("asset", "macro")]
        )
    )
    daily_stats = daily_stats.append_column("p_stressed", [fit.smoothed]).append_column(
        "p_stressed_filtered", [fit.filtered]
    )
    p_stressed = F.col("p_stressed")
    return prices.sparkSession.createDataFrame(daily_stats).withColumns(
        {
            "p_calm": 1 - p_stressed,
            "state": F.when(p_stressed > 0.5, "stressed").otherwise("calm"),
        }
    )


def fit_two_state_hmm(observations: np.ndarray, max_passes: int = 10_000) -> RegimeFit:
    """Fit the HMM by Baum-Welch with independent Gaussian emissions, ignoring NaN.

    The stressed state is the one with the higher means. Raises RuntimeError if the fit has not converged
    after `max_passes` iterations.
    """
    if len(observations) < 2:
        return RegimeFit(
            np.full(len(observations), 0.5), np.full(len(observations), 0.5)
        )
    is_observed = ~np.isnan(observations)
    values = np.nan_to_num(observations)
    stress_score = (
        (values - values.sum(axis=0) / np.maximum(is_observed.sum(axis=0), 1))
        * is_observed
    ).sum(axis=1)
    posteriors = np.where(
        (stress_score > np.quantile(stress_score, 0.75))[:, None],
        [0.1, 0.9],
        [0.9, 0.1],
    )
    transitions = np.array([[0.95, 0.05], [0.1, 0.9]])
    prev_log_likelihood = -np.inf
    for _ in range(max_passes):
        state_counts = posteriors.T @ is_observed + 1e-9
        means = posteriors.T @ values / state_counts
        variances = np.maximum(
            posteriors.T @ values**2 / state_counts - means**2, MIN_VARIANCE
        )
        deviance = (
            (values[:, None] - means) ** 2 / variances + np.log(variances)
        ) * is_observed[:, None]
        filtered, posteriors, transition_counts, log_likelihood = _forward_backward(
            -0.5 * deviance.sum(axis=2), transitions
        )
        # Pseudocounts favour persistent states and keep every transition probability above zero.
        transition_counts += [[9, 1], [1, 9]]
        transitions = transition_counts / transition_counts.sum(axis=1, keepdims=True)
        if abs(log_likelihood - prev_log_likelihood) < 1e-6 * len(values):
            break
        prev_log_likelihood = log_likelihood
    else:
        raise RuntimeError(f"The market states did not converge in {max_passes} passes")
    stressed_state = int(means[1].sum() >= means[0].sum() - 1e-9)
    return RegimeFit(
        posteriors[:, stressed_state].copy(), filtered[:, stressed_state].copy()
    )


def _forward_backward(
    log_densities: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
    """Return the filtered and smoothed state probabilities, expected transition counts and log likelihood."""
    max_log_densities = log_densities.max(axis=1, keepdims=True)
    densities = np.exp(log_densities - max_log_densities)
    filtered = np.empty_like(densities)
    scales = np.empty(len(densities))
    backward = np.ones_like(densities)
    predicted = np.array([0.5, 0.5])
    for day, density in enumerate(densities):
        scales[day] = predicted @ density
        filtered[day] = predicted * density / scales[day]
        predicted = filtered[day] @ transitions
    scaled_densities = densities / scales[:, None]
    for day in range(len(densities) - 1, 0, -1):
        backward[day - 1] = transitions @ (scaled_densities[day] * backward[day])
    transition_counts = transitions * (
        filtered[:-1].T @ (scaled_densities * backward)[1:]
    )
    return (
        filtered,
        np.clip(filtered * backward, 0, 1),
        transition_counts,
        np.log(scales).sum() + max_log_densities.sum(),
    )


def _daily_moves(
    moves: DataFrame, series_col: str, move_col: str, prefix: str
) -> DataFrame:
    """Return each date's mean signed move, mean absolute move and geometric mean span in days.

    Moves are scaled by their series' median absolute move.
    """
    median_move = F.median(F.abs(move_col)).over(Window.partitionBy(series_col))
    scaled = moves.select(
        "date", "days", F.try_divide(move_col, median_move).alias("size")
    ).filter(is_finite("size"))
    clipped_move = F.greatest(F.least("size", F.lit(MAX_MOVE)), F.lit(-MAX_MOVE))
    return scaled.groupBy("date").agg(
        F.count("*").alias(f"n_{prefix}_moves"),
        F.avg(clipped_move).alias(f"{prefix}_direction"),
        F.avg(F.abs(clipped_move)).alias(f"{prefix}_turbulence"),
        F.exp(F.avg(F.log("days"))).alias(f"{prefix}_span_days"),
    )


def _excess_turbulence(daily_stats: pa.Table, prefix: str) -> np.ndarray:
    """Return the residuals of log turbulence regressed on log span, so that weekend gaps do not look like stress."""
    log_turbulence = np.log(
        np.maximum(daily_stats[f"{prefix}_turbulence"].to_numpy(), MIN_TURBULENCE)
    )
    design = np.column_stack(
        [
            np.ones(len(daily_stats)),
            np.log(daily_stats[f"{prefix}_span_days"].to_numpy()),
        ]
    )
    is_observed = ~np.isnan(log_turbulence)
    return (
        log_turbulence
        - design @ np.linalg.lstsq(design[is_observed], log_turbulence[is_observed])[0]
    )
