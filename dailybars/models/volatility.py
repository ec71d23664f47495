"""Recursive volatility models. Each step depends on the previous result, which window functions cannot express."""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dailybars.models.histories import RaggedArray, pack, to_ragged_array
from dailybars.operators.series import filter_valid_closes, compute_returns

MAX_PERSISTENCE = 0.999
COARSE_STEP = 0.02
# Sized so that a block's parameter grids fit in the CPU cache.
_SYMBOLS_PER_BLOCK = 24

_FIT_COLUMNS = ("mean_square", "alpha", "beta", "loss", "next_volatility")


def ewma_trends(
    prices: DataFrame, spans: Sequence[int] = (12, 26), decay: float = 0.94
) -> DataFrame:
    """Compute exponential moving averages of each symbol's closes and the EWMA volatility of its returns."""
    ema_schema = ", ".join(f"ema_{span} double" for span in spans)
    schema = f"symbol string, date date, {ema_schema}, ewma_volatility double"
    return pack(filter_valid_closes(prices), "symbol", "close").mapInArrow(
        partial(_ewma_batches, spans, decay), schema
    )


def fit_garch(prices: DataFrame, min_returns: int = 100) -> DataFrame:
    """Fit GARCH(1,1) per symbol, with the long-run variance fixed at the mean squared return.

    The likelihood has several local optima when a history contains an outlier, so a coarse grid search
    covers the whole feasible region before a finer one refines the best point.
    """
    packed = pack(compute_returns(prices), "symbol", "daily_return", min_returns)
    nonzero_series = packed.where(F.exists("values", lambda x: x != 0))
    # Histories are small but expensive to fit, so size-based partitioning would leave most cores idle.
    repartitioned = nonzero_series.repartition(
        4 * prices.sparkSession.sparkContext.defaultParallelism, F.xxhash64("name")
    )
    schema = ", ".join(
        [
            "symbol string, n_returns bigint",
            *(f"{name} double" for name in _FIT_COLUMNS),
        ]
    )
    return repartitioned.mapInArrow(_garch_batches, schema)


def _ewma_batches(
    spans: Sequence[int], decay: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        closes = to_ragged_array(batch, "values")
        squared_returns = (closes.flat / np.roll(closes.flat, 1) - 1) ** 2
        squared_returns[closes.starts] = np.nan
        variances = _exponential_smooth(
            RaggedArray(squared_returns, closes.starts + 1, closes.lengths - 1),
            1 - decay,
        )
        yield pa.record_batch(
            {
                "symbol": batch["name"].take(
                    np.repeat(np.arange(batch.num_rows), closes.lengths)
                ),
                "date": pa.array(to_ragged_array(batch, "days").flat, pa.date32()),
                **{
                    f"ema_{span}": _exponential_smooth(closes, 2 / (span + 1))
                    for span in spans
                },
                "ewma_volatility": pa.array(np.sqrt(variances), from_pandas=True),
            }
        )


def _exponential_smooth(series: RaggedArray, alpha: float) -> np.ndarray:
    """Apply exponential smoothing to all series at once, seeding each with its first value."""
    smoothed = series.flat.copy()
    for step in range(1, series.lengths.max(initial=0)):
        indices = series.starts[series.lengths > step] + step
        smoothed[indices] = (
            alpha * series.flat[indices] + (1 - alpha) * smoothed[indices - 1]
        )
    return smoothed


def _garch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sorted_batch = batch.take(np.argsort(-to_ragged_array(batch, "values").lengths))
        for start in range(0, batch.num_rows, _SYMBOLS_PER_BLOCK):
            block = sorted_batch.slice(start, _SYMBOLS_PER_BLOCK)
            returns = to_ragged_array(block, "values")
            fits = dict(zip(_FIT_COLUMNS, _fit_garch_block(returns)))
            yield pa.record_batch(
                {"symbol": block["name"], "n_returns": returns.lengths, **fits}
            )


def _fit_garch_block(returns: RaggedArray) -> tuple[np.ndarray, ...]:
    mean_squares = np.add.reduceat(returns.flat**2, returns.starts) / returns.lengths
    shocks = returns._replace(
        flat=returns.flat**2 / np.repeat(mean_squares, returns.lengths)
    )
    coarse_values = np.arange(0, 1, COARSE_STEP)
    fine_offsets = np.arange(-4, 5) * COARSE_STEP / 5
    coarse_grid = np.array(
        [
            point
            for point in product(coarse_values, repeat=2)
            if sum(point) <= MAX_PERSISTENCE
        ]
    ).T
    coarse_params, _, _ = _grid_search(
        shocks, np.repeat(coarse_grid[:, None], len(mean_squares), axis=1)
    )
    fine_grid = (
        coarse_params[:, :, None]
        + np.array(list(product(fine_offsets, repeat=2))).T[:, None]
    )
    (alpha, beta), loss, next_variance = _grid_search(shocks, fine_grid.clip(min=0))
    return (
        mean_squares,
        alpha,
        beta,
        loss + np.log(mean_squares),
        np.sqrt(next_variance * mean_squares),
    )


def _grid_search(
    shocks: RaggedArray, param_grid: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each symbol's best feasible parameters, their loss and the one-step-ahead variance.

    `shocks` holds squared returns scaled to a mean of 1. `param_grid` holds the candidate alphas and betas,
    with one row per symbol. Each day's update is vectorized over all symbols and grid points. Histories must
    be sorted longest first, so that the active ones always form a prefix.
    """
    alphas, betas = param_grid
    excess_variances, losses = np.zeros((2, *alphas.shape))
    for day in range(shocks.lengths[0]):
        n_active = np.count_nonzero(shocks.lengths > day)
        shock = shocks.flat[shocks.starts[:n_active] + day, None]
        variances = 1 + excess_variances[:n_active]
        with np.errstate(all="ignore"):
            losses[:n_active] += np.log(variances) + shock / variances
        excess_variances[:n_active] = (
            alphas[:n_active] * (shock - 1)
            + betas[:n_active] * excess_variances[:n_active]
        )
    best_idx = np.arange(len(losses)), np.where(
        alphas + betas <= MAX_PERSISTENCE, losses, np.inf
    ).argmin(axis=1)
    return (
        np.array([alphas[best_idx], betas[best_idx]]),
        losses[best_idx] / shocks.lengths,
        1 + excess_variances[best_idx],
    )
