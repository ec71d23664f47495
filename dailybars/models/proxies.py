"""Exact top-k correlation search between every asset and every macro metric.

Highly correlated metrics with identical dates, such as the tenors of one yield curve, form a group.
An asset is first compared with each group's leader. The followers are pruned if their angle to the
leader proves that none can reach the asset's k-th best correlation so far.

Uncorrelated metrics have no such bound. Their correlations are first estimated in single precision, with a known
error bound, and only the top-k candidates are recomputed in double precision.
"""

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from dailybars.models import tiles
from dailybars.models.histories import (
    MATRIX_CELLS,
    collect_calendar,
    to_dense_matrix,
    pack,
)
from dailybars.operators.series import changes, compute_returns
from dailybars.runtime.parallel import run_concurrently
from dailybars.runtime.scratch import materialize

RANKING_DECIMALS = 9
# A variance below this fraction of the raw sum of squares has lost too much precision to cancellation.
CONDITIONING_THRESHOLD = 1e-3
# Minimum follower count, and minimum absolute correlation with the leader, for a group to be worth its overhead.
MIN_FOLLOWERS, KINSHIP = 4, 0.9
_LSH_BITS = 10
# An estimate is reliable only if both variances exceed this fraction of their raw sums of squares and are far from underflow.
_ESTIMABLE_SHARE, _LEAST_SPREAD = 1 / 8, 1e-15
# Magnitudes above this, or below its inverse, may overflow or underflow even in double precision.
_MAX_SCALE = 1e50
# Number of symbols batched into one matrix product with the union of their candidate metrics.
_SUBMATRIX_ROWS = 32

_SCHEMA = (
    "name string, partner string, n_pairs bigint, correlation double, strength double"
)


class MetricGroup(NamedTuple):
    """Row indices of a leader and its followers, and the tangent of the largest leader-to-follower angle."""

    leader: int
    followers: np.ndarray
    spread: float


class CentredShard:
    """A shard of metrics, centred once and reused for every block of symbols."""

    def __init__(self, metrics: np.ndarray, groups: list[MetricGroup]):
        self.metrics = metrics
        self.families = groups
        is_direct = np.ones(len(metrics), bool)
        for group in groups:
            is_direct[group.followers] = False
        self.direct = np.flatnonzero(is_direct)
        self.sift = _make_candidate_filter(metrics[self.direct])
        self.is_leader = np.isin(self.direct, [group.leader for group in groups])
        self.followers = [
            _make_correlator(metrics[group.followers]) for group in groups
        ]
        self.leaders = _normalize_rows(metrics[[group.leader for group in groups]])

    def correlations(
        self, symbols: np.ndarray, count: int, min_pairs: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute `pruned_correlations` between these symbols and the shard's metrics."""
        results = np.full((2, len(symbols), len(self.metrics)), np.nan)
        n_pairs, correlations = results
        thresholds = np.zeros(len(symbols))
        for rows, candidates in _iter_submatrices(
            self.sift(symbols, count, min_pairs) | self.is_leader
        ):
            columns = self.direct[candidates]
            block_results = pairwise_correlations(
                symbols[rows], self.metrics[columns], min_pairs
            )
            results[:, rows[:, None], columns] = block_results
            thresholds[rows] = _kth_largest(
                np.nan_to_num(np.abs(block_results[1])), count
            ) - 10.0 ** (3 - RANKING_DECIMALS)

        present = (~np.isnan(symbols)).astype(float)
        with np.errstate(all="ignore"):
            for (leader, followers, max_tangent), unit_vector, correlate in zip(
                self.families, self.leaders, self.followers
            ):
                # Restricted to a symbol's dates, the leader shrinks to this norm, while a follower's deviation cannot grow.
                norm = np.sqrt(
                    present @ unit_vector**2
                    - (present @ unit_vector) ** 2 / n_pairs[:, leader]
                )
                min_angle = np.arccos(np.abs(correlations[:, leader])) - np.arcsin(
                    max_tangent / norm
                )
                rows = np.flatnonzero(
                    (n_pairs[:, leader] >= min_pairs)
                    & ~(np.cos(min_angle.clip(min=0)) < thresholds)
                )
                results[:, rows[:, None], followers] = correlate(
                    symbols[rows], min_pairs
                )
        return n_pairs, correlations


def best_macro_proxies(
    prices: DataFrame, macro: DataFrame, count: int = 3, min_pairs: int = 60
) -> DataFrame:
    """Return the `count` metrics whose daily changes have the highest absolute correlation with each symbol's returns.

    Each Pearson correlation uses only the dates common to both series.
    """

    def pack_series(
        df: DataFrame, series_col: str, value_col: str
    ) -> tiles.BucketedSeries:
        packed = materialize(pack(df, series_col, value_col, min_pairs))
        return tiles.single_bucket(packed, packed.count())

    symbols, metrics = run_concurrently(
        prices.sparkSession,
        lambda: pack_series(compute_returns(prices), "symbol", "daily_return"),
        lambda: pack_series(changes(macro), "metric", "change"),
    )
    calendar = collect_calendar(metrics.rows)

    def make_scorer(right: pa.Table) -> Callable[[pa.Table], pa.Table]:
        matrix = to_dense_matrix(right, calendar, absent=np.nan)
        return partial(
            score, right, CentredShard(matrix, group_similar_metrics(matrix))
        )

    def score(right: pa.Table, shard: CentredShard, left: pa.Table) -> pa.Table:
        returns = to_dense_matrix(left, calendar, absent=np.nan)
        n_pairs, correlations = shard.correlations(returns, count, min_pairs)
        candidates = np.flatnonzero(~np.isnan(correlations).all(axis=0))
        n_pairs = n_pairs[:, candidates]
        correlations = correlations[:, candidates]
        strengths = np.nan_to_num(
            np.abs(correlations).round(RANKING_DECIMALS), nan=-np.inf
        )
        top_k = tiles.top_k_indices(strengths, count)
        return pa.table(
            {
                "name": left["name"].take(top_k[0]),
                "partner": right["name"].take(candidates[top_k[1]]),
                "n_pairs": n_pairs[top_k].astype(np.int64),
                "correlation": correlations[top_k],
                "strength": strengths[top_k],
            }
        )

    matches = tiles.find_top_matches(
        symbols, metrics, make_scorer, _SCHEMA, count, len(calendar)
    )
    return matches.selectExpr(
        "name AS symbol", "place", "partner AS metric", "n_pairs", "correlation"
    )


def group_similar_metrics(metrics: np.ndarray) -> list[MetricGroup]:
    """Find disjoint groups of correlated rows, bucketing by missing-value mask and random-hyperplane LSH signature."""
    normalized = _normalize_rows(metrics)
    sign_bits = (
        normalized
        @ np.random.default_rng(0).standard_normal((metrics.shape[1], _LSH_BITS))
        > 0
    )
    keys = np.packbits(
        np.hstack([np.isnan(metrics), sign_bits ^ sign_bits[:, :1]]), axis=1
    )
    _, buckets, sizes = np.unique(keys, axis=0, return_inverse=True, return_counts=True)
    groups = []
    for bucket in np.flatnonzero(sizes > MIN_FOLLOWERS):
        members = np.flatnonzero(buckets == bucket)
        similarities = np.abs(normalized[members[1:]] @ normalized[members[0]])
        if np.count_nonzero(is_similar := similarities >= KINSHIP) >= MIN_FOLLOWERS:
            max_angle = np.arccos(similarities[is_similar].min() - 1e-12)
            groups.append(
                MetricGroup(members[0], members[1:][is_similar], np.tan(max_angle))
            )
    return groups


def pruned_correlations(
    symbols: np.ndarray,
    metrics: np.ndarray,
    groups: list[MetricGroup],
    count: int,
    min_pairs: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compute `pairwise_correlations`, leaving NaN for pairs pruned as provably outside a symbol's top `count`."""
    return CentredShard(metrics, groups).correlations(symbols, count, min_pairs)


def pairwise_correlations(
    left: np.ndarray, right: np.ndarray, min_pairs: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return pairwise-complete observation counts and correlations between the rows of `left` and `right`.

    The correlation is NaN if there are fewer than `min_pairs` observations or either side is constant over them.
    """
    return _make_correlator(right)(left, min_pairs)


def _make_correlator(
    right: np.ndarray,
) -> Callable[[np.ndarray, int], tuple[np.ndarray, np.ndarray]]:
    """Preprocess `right` and return a function of `left` and `min_pairs` that computes `pairwise_correlations`."""
    y, mask_y = _centred(right)
    with np.errstate(all="ignore"):
        squares_y = y**2

    def correlate(left: np.ndarray, min_pairs: int) -> tuple[np.ndarray, np.ndarray]:
        x, mask_x = _centred(left)
        with np.errstate(all="ignore"):
            n_pairs = mask_x @ mask_y.T
            sum_x, sum_y = x @ mask_y.T, mask_x @ y.T
            sum_sq_x = x**2 @ mask_y.T
            sum_sq_y = mask_x @ squares_y.T
            sq_dev_x = sum_sq_x - sum_x**2 / n_pairs
            sq_dev_y = sum_sq_y - sum_y**2 / n_pairs
            correlations = (x @ y.T - sum_x * sum_y / n_pairs) / np.sqrt(
                sq_dev_x * sq_dev_y
            )

            eligible = (n_pairs >= min_pairs) & (sum_sq_x != 0) & (sum_sq_y != 0)
            is_stable = (sq_dev_x > CONDITIONING_THRESHOLD * sum_sq_x) & (
                sq_dev_y > CONDITIONING_THRESHOLD * sum_sq_y
            )
            correlations[~eligible] = np.nan
            unstable = np.argwhere(eligible & ~is_stable).T
            for rows, columns in np.array_split(
                unstable, unstable.size * left.shape[1] // MATRIX_CELLS + 1, axis=1
            ):
                if rows.size:
                    correlations[rows, columns] = _two_pass_correlations(
                        left[rows], right[columns]
                    )
        return n_pairs, correlations

    return correlate


def _make_candidate_filter(
    right: np.ndarray,
) -> Callable[[np.ndarray, int, int], np.ndarray]:
    """Return a function of `left`, `count` and `min_pairs` that flags the pairs that may be in a left row's top `count`."""
    y, mask_y = _scale_to_float32(right)
    squares_y = y**2
    # A sum of n terms accumulates at most n rounding errors, and subtracting the means amplifies that by a bounded factor.
    error_bound = 4 * (right.shape[1] + 8) * np.finfo(np.float32).eps / _ESTIMABLE_SHARE

    def flag_candidates(left: np.ndarray, count: int, min_pairs: int) -> np.ndarray:
        x, mask_x = _scale_to_float32(left)
        with np.errstate(all="ignore"):
            n_pairs, sum_x, sum_sq_x = np.split(
                np.vstack([mask_x, x, x**2]) @ mask_y.T, 3
            )
            sum_y, sum_xy = np.split(np.vstack([mask_x, x]) @ y.T, 2)
            sum_sq_y = mask_x @ squares_y.T
            sq_dev_x = sum_sq_x - sum_x**2 / n_pairs
            sq_dev_y = sum_sq_y - sum_y**2 / n_pairs
            strengths = np.abs(sum_xy - sum_x * sum_y / n_pairs) / np.sqrt(
                sq_dev_x * sq_dev_y
            )

        eligible = n_pairs >= min_pairs
        is_stable = eligible & (sq_dev_x > _ESTIMABLE_SHARE * sum_sq_x + _LEAST_SPREAD)
        is_stable &= sq_dev_y > _ESTIMABLE_SHARE * sum_sq_y + _LEAST_SPREAD
        thresholds = (
            _kth_largest(np.where(is_stable, strengths, 0), count) - 2 * error_bound
        )
        return eligible & ~(is_stable & (strengths < thresholds[:, None]))

    return flag_candidates


def _scale_to_float32(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Like `_centred`, but scaled to [-1, 1] as float32. Constant rows are masked out, and rows of extreme magnitude are NaN."""
    centred, present = _centred(matrix)
    scales = np.abs(centred).max(axis=1, keepdims=True)
    centred /= np.where(
        (1 / _MAX_SCALE < scales) & (scales < _MAX_SCALE), scales, np.nan
    )
    return centred.astype(np.float32), present.astype(np.float32) * (scales != 0)


def _kth_largest(strengths: np.ndarray, count: int) -> np.ndarray:
    """Return each row's `count`-th largest entry, or 0 if it has fewer entries."""
    return np.partition(np.pad(strengths, [(0, 0), (0, count)]), -count, axis=1)[
        :, -count
    ]


def _iter_submatrices(
    candidate_mask: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of row indices, ordered by candidate count, each with the union of its candidate columns."""
    order = np.argsort(np.count_nonzero(candidate_mask, axis=1), kind="stable")
    for start in range(0, len(order), _SUBMATRIX_ROWS):
        rows = order[start : start + _SUBMATRIX_ROWS]
        yield rows, np.flatnonzero(candidate_mask[rows].any(axis=0))


def _centred(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return median-centred rows, with 0 for missing values, and a validity mask. A constant row becomes exactly 0."""
    present = ~np.isnan(matrix)
    medians = np.take_along_axis(
        np.sort(matrix, axis=1), present.sum(axis=1, keepdims=True) // 2, axis=1
    )
    return np.where(present, matrix - medians, 0.0), present.astype(float)


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """Mean-centre rows and scale them to unit length, with 0 for missing values. A constant row becomes NaN."""
    shifted, present = _centred(matrix)
    with np.errstate(all="ignore"):
        centred = (
            shifted - present * (shifted.sum(axis=1) / present.sum(axis=1))[:, None]
        )
        return centred / np.linalg.norm(centred, axis=1, keepdims=True)


def _two_pass_correlations(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Correlate corresponding rows of `x` and `y`, centring each pair on only the columns present in both."""
    missing = np.isnan(x) | np.isnan(y)
    return (
        _normalize_rows(np.where(missing, np.nan, x))
        * _normalize_rows(np.where(missing, np.nan, y))
    ).sum(axis=1)
