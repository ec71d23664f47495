"""K-means over return vectors. Each iteration is one Spark job that collects only per-cluster sums and counts."""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dailybars.models.histories import split_batches, to_dense_matrix
from dailybars.models.vectors import Vectors

OVERSAMPLING = 16
RESTARTS = 30
# Squared distances below this are rounding error, so the two vectors count as duplicates.
DUPLICATE_TOLERANCE = 1e-13


class IterationResult(NamedTuple):
    """Cluster means and sizes after a k-means iteration, and the number of reassigned vectors."""

    means: np.ndarray
    sizes: np.ndarray
    n_moved: int


def behaviour_clusters(
    vectors: Vectors, n_clusters: int = 8, tolerance: float = 0.01
) -> DataFrame:
    """Return each symbol's `cluster_no` and its squared `distance` to that cluster's mean. No cluster is empty.

    K-means is sensitive to initialization, so the vectors are first summarised as many micro-clusters.
    These are merged with several random restarts, and the best result seeds the full iterations, which
    stop when the fraction of symbols that would be reassigned is at most `tolerance`.
    """
    centres = means = np.zeros((1, len(vectors.calendar)))
    if vectors.count:
        summary = coarse_clusters(vectors, OVERSAMPLING * n_clusters)
        centres, means = _iterate_until_converged(
            vectors,
            _reseed_empty_clusters(
                vectors, _best_merged_centroids(summary, n_clusters), n_clusters
            ),
            tolerance,
        )
    labelled = _assign_clusters(vectors, centres, means)
    return labelled.selectExpr(
        "name AS symbol", "bigint(size(days)) AS n_returns", "cluster_no", "distance"
    )


def coarse_clusters(
    vectors: Vectors, n_clusters: int, passes: int = 1
) -> IterationResult:
    """Fit up to `n_clusters` non-empty clusters in `passes` iterations, seeded with distinct, pseudo-randomly chosen vectors."""
    distinct = vectors.rows.groupBy(F.xxhash64("days", "values").alias("digest")).agg(
        F.min("name").alias("name")
    )
    seeds = vectors.rows.join(
        distinct.orderBy("digest").limit(n_clusters), "name", "left_semi"
    )
    centres = _drop_near_duplicates(
        to_dense_matrix(seeds.toArrow().sort_by("name"), vectors.calendar)
    )
    for _ in range(passes):
        means, sizes, n_moved = _run_iteration(vectors, centres)
        centres = means[sizes > 0]
    return IterationResult(centres, sizes[sizes > 0], n_moved)


def _drop_near_duplicates(points: np.ndarray) -> np.ndarray:
    """Deduplicate by random projection, since proportional price histories give vectors that differ only by rounding."""
    projections = points @ np.random.default_rng(0).standard_normal(points.shape[1])
    order = projections.argsort()
    return points[
        order[np.diff(projections[order], prepend=-np.inf) ** 2 > DUPLICATE_TOLERANCE]
    ]


def _iterate_until_converged(
    vectors: Vectors, centres: np.ndarray, tolerance: float
) -> tuple[np.ndarray, np.ndarray]:
    """Run k-means to convergence. Return the centres that define the final clusters, and those clusters' means."""
    prev_centres = None
    while True:
        means, sizes, n_moved = _run_iteration(vectors, centres, prev_centres)
        if prev_centres is not None and n_moved <= tolerance * vectors.count:
            return prev_centres, centres
        if sizes.all():
            prev_centres, centres = centres, means
        else:
            prev_centres = None
            centres = _reseed_empty_clusters(vectors, means[sizes > 0], len(centres))


def _reseed_empty_clusters(
    vectors: Vectors, centres: np.ndarray, n_clusters: int
) -> np.ndarray:
    """Reseed empty clusters with the vectors furthest from any centre, stopping if every vector coincides with one."""
    while len(centres) < n_clusters:
        furthest = (
            _assign_clusters(vectors, centres, centres)
            .orderBy(F.desc("distance"), "name")
            .limit(1)
            .toArrow()
        )
        if furthest["distance"][0].as_py() < DUPLICATE_TOLERANCE:
            break
        centres = np.vstack([centres, to_dense_matrix(furthest, vectors.calendar)])
    return centres


def _run_iteration(
    vectors: Vectors, centres: np.ndarray, earlier: np.ndarray | None = None
) -> IterationResult:
    totals = vectors.total(
        partial(_cluster_totals, centres, earlier), (len(centres), centres.shape[1] + 2)
    )
    sizes = totals[:, -2]
    return IterationResult(
        totals[:, :-2] / np.maximum(sizes, 1)[:, None], sizes, int(totals[:, -1].sum())
    )


def _cluster_totals(
    centres: np.ndarray, earlier: np.ndarray | None, block: np.ndarray
) -> np.ndarray:
    """Return each cluster's vector sum, size, and number of vectors reassigned since the `earlier` centres."""
    labels = _nearest_centroids(block, centres)
    reassigned = (
        np.zeros(len(block))
        if earlier is None
        else labels != _nearest_centroids(block, earlier)
    )
    totals = np.zeros((len(centres), block.shape[1] + 2))
    np.add.at(totals, labels, np.column_stack([block, np.ones(len(block)), reassigned]))
    return totals


def _nearest_centroids(block: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres**2).sum(axis=1) - 2 * block @ centres.T).argmin(axis=1)


def _assign_clusters(
    vectors: Vectors, centres: np.ndarray, means: np.ndarray
) -> DataFrame:
    calendar = vectors.calendar

    def label_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, len(calendar)):
            block = to_dense_matrix(batch, calendar)
            labels = _nearest_centroids(block, centres)
            distances = ((block - means[labels]) ** 2).sum(axis=1)
            labelled = batch.append_column("cluster_no", pa.array(labels, pa.int32()))
            yield labelled.append_column("distance", pa.array(distances))

    return vectors.rows.mapInArrow(
        label_batches, f"{vectors.rows.schema.toDDL()}, cluster_no int, distance double"
    )


def _best_merged_centroids(summary: IterationResult, n_clusters: int) -> np.ndarray:
    """Merge the summary's micro-clusters into `n_clusters` clusters and return the means from the best restart."""
    if len(summary.means) <= n_clusters:
        return summary.means
    sums = summary.means * summary.sizes[:, None]
    gram = sums @ sums.T
    rng = np.random.default_rng(0)
    inits = (
        np.eye(n_clusters)[rng.permutation(len(sums)) % n_clusters]
        for _ in range(RESTARTS)
    )
    _, membership = max(
        (_hartigan_refine(init, gram, summary.sizes) for init in inits),
        key=lambda result: result[0],
    )
    return membership.T @ sums / (membership.T @ summary.sizes)[:, None]


def _hartigan_refine(
    membership: np.ndarray, gram: np.ndarray, sizes: np.ndarray
) -> tuple[float, np.ndarray]:
    """Apply Hartigan's method: reassign one micro-cluster at a time while the explained sum of squares increases.

    `membership` one-hot encodes each micro-cluster's group, and `gram` is the Gram matrix of the micro-cluster sums.
    Returns the explained sum of squares and the final `membership`.
    """
    weights = sizes @ membership
    sq_norms = np.einsum("ig,ij,jg->g", membership, gram, membership)
    improved = True
    while improved:
        improved = False
        for i, size in enumerate(sizes):
            source = membership[i].argmax()
            if weights[source] == size:
                continue
            signs = 1 - 2 * membership[i]
            new_sq_norms = sq_norms + 2 * signs * (gram[i] @ membership) + gram[i, i]
            new_weights = weights + signs * size
            gains = new_sq_norms / new_weights - sq_norms / weights
            target = np.where(signs > 0, gains, -np.inf).argmax()
            if gains[source] + gains[target] > 1e-9 * sizes.sum():
                pair, improved = [source, target], True
                membership[i, pair], sq_norms[pair], weights[pair] = (
                    (0, 1),
                    new_sq_norms[pair],
                    new_weights[pair],
                )
    return (sq_norms / weights).sum(), membership
