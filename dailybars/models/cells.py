"""Inverted-file (IVF) index that partitions return vectors into cells and ranks the cells to probe per query.

There are about sqrt(n) clusters. Their centres are shipped to every task, so the cluster count is capped.
An oversized cluster, whether caused by that cap or not, is split into cells according to which
neighbouring centre each vector is most similar to. This requires no additional centres.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dailybars.models.clusters import coarse_clusters
from dailybars.models.histories import MATRIX_CELLS, split_batches, to_dense_matrix
from dailybars.models.vectors import Vectors
from dailybars.runtime.scratch import materialize

# Approximate maximum cell size, as a multiple of the square root of the vector count.
CROWDING = 2
# Angles lose precision near 0, so an upper bound this close to a known similarity is not an improvement.
_ROUNDING_TOLERANCE = 1e-7


@dataclass(frozen=True)
class Cells:
    """Unit-length `centres` and, per cell, its parent centre, its neighbouring (guide) centre and its angular radius."""

    calendar: np.ndarray
    centres: np.ndarray
    parents: np.ndarray
    guides: np.ndarray
    radii: np.ndarray

    def place(self, rows: DataFrame) -> DataFrame:
        """Assign each vector to its highest-scoring `cell` and add its `angle` to that cell's centre."""

        def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch, scores, angles in self._compare(batches):
                cell_ids = scores.argmax(axis=1)
                yield batch.append_column("cell", cell_ids).append_column(
                    "angle", angles[np.arange(len(cell_ids)), cell_ids]
                )

        return rows.mapInArrow(
            assign_cells, f"{rows.schema.toDDL()}, cell bigint, angle double"
        )

    def route(self, queries: DataFrame, start: int, stop: int) -> DataFrame:
        """Add the `cells` to probe for each query vector: those ranked from `start` to `stop` (exclusive) by score.

        A cell is pruned if its centre and radius prove that no member exceeds the query's similarity threshold, `floor`.
        """

        def select_probe_cells(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch, scores, angles in self._compare(batches):
                order = np.argsort(-scores, axis=1, kind="stable")[:, start:stop]
                upper_bounds = np.cos(
                    np.take_along_axis(angles - self.radii, order, axis=1).clip(min=0)
                )
                should_probe = (
                    upper_bounds
                    > batch["floor"].to_numpy()[:, None] + _ROUNDING_TOLERANCE
                )
                offsets = np.append(0, should_probe.sum(axis=1).cumsum())
                yield batch.append_column(
                    "cells", pa.ListArray.from_arrays(offsets, order[should_probe])
                )

        return queries.mapInArrow(
            select_probe_cells, f"{queries.schema.toDDL()}, cells array<bigint>"
        )

    def _compare(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        """Yield each batch with, for every vector and cell, a ranking score and the angle to the cell's centre."""
        cluster_starts = np.searchsorted(self.parents, np.arange(len(self.centres)))
        for batch in split_batches(batches, 4 * len(self.parents) + len(self.calendar)):
            similarities = to_dense_matrix(batch, self.calendar) @ self.centres.T
            parent_sim = similarities[:, self.parents]
            guide_sim = similarities[:, self.guides]
            penalty = (
                np.maximum.reduceat(guide_sim, cluster_starts, axis=1)[:, self.parents]
                - guide_sim
            )
            yield batch, parent_sim - penalty / 2, np.arccos(parent_sim.clip(-1, 1))


def index_vectors(vectors: Vectors) -> tuple[Cells, DataFrame]:
    """Return the cell index and the materialized vectors with their assigned `cell`. Requires at least one vector."""
    target_size = math.isqrt(vectors.count)
    means, sizes, _ = coarse_clusters(
        vectors,
        max(1, min(target_size, MATRIX_CELLS // len(vectors.calendar))),
        passes=3,
    )
    centres = means / np.maximum(
        np.linalg.norm(means, axis=1, keepdims=True), np.finfo(float).tiny
    )
    cell_counts = np.ceil(sizes / (CROWDING * target_size)).astype(int)
    guides = [
        np.roll(np.argsort(-centres @ centre), -1)[:count]
        for centre, count in zip(centres, cell_counts)
    ]
    parents = np.repeat(np.arange(len(centres)), list(map(len, guides)))
    cells = Cells(
        vectors.calendar,
        centres,
        parents,
        np.concatenate(guides),
        np.zeros(len(parents)),
    )

    assigned = materialize(cells.place(vectors.rows))
    max_angles = dict(assigned.groupBy("cell").agg(F.max("angle")).collect())
    return (
        replace(
            cells,
            radii=np.array([max_angles.get(cell, 0.0) for cell in range(len(parents))]),
        ),
        assigned,
    )
