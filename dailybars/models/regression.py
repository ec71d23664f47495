"""Least squares regression from moments. Spark aggregates the rows, leaving only a small linear system to solve."""

from collections.abc import Iterator, Mapping, Sequence
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dailybars.models.histories import to_ragged_array

# Features are collinear if their correlation matrix has an eigenvalue below this; a feature is constant
# if its standard deviation is less than this fraction of its mean.
SINGULARITY_TOLERANCE = 1e-12


def fit_pooled(df: DataFrame, target: str, prior: Mapping[str, float]) -> Column:
    """Fit one linear model with an intercept to all rows in a single pass and return its prediction column.

    `prior` maps feature names to the coefficients that a weak ridge penalty shrinks towards. The prior
    dominates when there are very few rows and is negligible otherwise.
    """
    features = [F.lit(1.0), *map(F.col, prior)]
    sums = df.agg(
        *(
            F.zeroifnull(F.sum(x * y))
            for x in features
            for y in [*features, F.col(target)]
        )
    ).first()
    moments = np.array(sums, dtype=float).reshape(len(features), -1)
    penalty = 1e-3
    coefficients = np.linalg.solve(
        moments[:, :-1] + penalty * np.eye(len(features)),
        moments[:, -1] + penalty * np.array([0, *prior.values()]),
    )
    # Round away floating-point noise from the task summation order so that predictions are reproducible.
    return sum(
        x * float(coefficient)
        for x, coefficient in zip(features, coefficients.round(6))
    )


def fit_per_group(
    df: DataFrame, key: str, target: str, features: Sequence[str], min_rows: int
) -> DataFrame:
    """Fit ordinary least squares per key.

    Returns `n_obs`, `intercept`, a coefficient named after each feature, and `r_squared`. Keys with too few
    rows or no unique solution are dropped.
    """
    columns = [*features, target]
    moments = df.groupBy(key).agg(
        F.count("*").alias("n_obs"),
        F.array(*map(F.avg, columns)).alias("means"),
        F.array(
            *(F.covar_pop(x, y) for x, y in combinations_with_replacement(columns, 2))
        ).alias("covariances"),
    )

    def solve_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            is_full_rank, intercepts, slopes, r_squared = _solve_normal_equations(
                batch, len(columns)
            )
            fits = {
                "intercept": intercepts,
                **dict(zip(features, slopes.T)),
                "r_squared": pa.array(r_squared, from_pandas=True),
            }
            yield pa.record_batch(
                {key: batch[key], "n_obs": batch["n_obs"], **fits}
            ).filter(is_full_rank)

    fit_schema = ", ".join(
        f"{name} double" for name in ("intercept", *features, "r_squared")
    )
    return moments.where(F.col("n_obs") >= min_rows).mapInArrow(
        solve_batches, f"{key} string, n_obs bigint, {fit_schema}"
    )


def _solve_normal_equations(
    batch: pa.RecordBatch, n_vars: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Solve all of a batch's normal equations at once, on standardised features. The target is the last variable."""
    means = to_ragged_array(batch, "means").flat.reshape(-1, n_vars)
    upper = np.triu_indices(n_vars)
    covariances = np.empty((len(means), n_vars, n_vars))
    covariances[:, *upper] = covariances[:, *upper[::-1]] = to_ragged_array(
        batch, "covariances"
    ).flat.reshape(len(means), -1)

    with np.errstate(all="ignore"):
        stddevs = np.sqrt(np.diagonal(covariances, axis1=1, axis2=2))[:, :-1]
        correlations = (
            covariances[:, :-1, :-1] / stddevs[:, :, None] / stddevs[:, None, :]
        )
        is_full_rank = (stddevs > SINGULARITY_TOLERANCE * np.abs(means[:, :-1])).all(
            axis=1
        )
        is_full_rank &= np.isfinite(correlations).all(axis=(1, 2))
        correlations[~is_full_rank] = 0
        is_full_rank &= np.linalg.eigvalsh(correlations)[:, 0] > SINGULARITY_TOLERANCE
        correlations[~is_full_rank] = np.eye(n_vars - 1)

        target_covariances = covariances[:, :-1, -1]
        target_variances = covariances[:, -1, -1]
        slopes = (
            np.linalg.solve(correlations, (target_covariances / stddevs)[:, :, None])[
                :, :, 0
            ]
            / stddevs
        )
        r_squared = np.where(
            target_variances > 0,
            (slopes * target_covariances).sum(axis=1) / target_variances,
            np.nan,
        )
        return (
            is_full_rank,
            means[:, -1] - (slopes * means[:, :-1]).sum(axis=1),
            slopes,
            r_squared,
        )
