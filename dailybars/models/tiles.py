"""Top-k similarity search over series using tiled matrix multiplication.

Queries and candidates are hashed into shards, and each task multiplies one shard by another, block by block.
A tile emits only each series' top matches, so the full set of pairs is never materialized, and a large bucket
just has more tiles. Work per tile is also bounded, so a larger search runs more tasks rather than longer ones.
"""

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from dailybars.models.histories import MATRIX_CELLS

MAX_SHARD_ROWS = 16_384
MIN_SHARD_ROWS = 32
# Upper bound on pairs * days per tile.
MAX_TILE_PRODUCTS = 2**35
# Above this many tasks per core, small tiles share a task.
TASKS_PER_CORE = 16
# Maximum number of pairs scored at once.
BLOCK_PAIRS = 2_000_000

ScorerFactory = Callable[[pa.Table], Callable[[pa.Table], pa.Table]]


class BucketedSeries(NamedTuple):
    """Packed histories with a bucket ID in `cell`, and the number of series in each bucket."""

    rows: DataFrame
    cell_sizes: np.ndarray


def single_bucket(packed: DataFrame, count: int) -> BucketedSeries:
    """Assign all `count` series to one bucket, which makes the search exhaustive."""
    return BucketedSeries(packed.withColumn("cell", F.lit(0)), np.array([count]))


def from_buckets(bucketed: DataFrame, n_buckets: int) -> BucketedSeries:
    """Build a BucketedSeries from series that already have a `cell` bucket ID below `n_buckets`."""
    sizes = dict(bucketed.groupBy("cell").count().collect())
    return BucketedSeries(
        bucketed, np.array([sizes.get(bucket, 0) for bucket in range(n_buckets)])
    )


def find_top_matches(
    queries: BucketedSeries,
    candidates: BucketedSeries,
    scorer_factory: ScorerFactory,
    schema: str,
    count: int,
    n_days: int,
) -> DataFrame:
    """Return each query series' top `count` candidates from its buckets, with their rank in `place`.

    `scorer_factory` takes a shard of candidates sorted by name. The scorer it returns takes a block of queries
    and outputs at least `name`, `partner` and `strength`, as declared in `schema`. Ties in strength are broken
    by partner name.
    """
    n_cores = queries.rows.sparkSession.sparkContext.defaultParallelism
    n_pairs = queries.cell_sizes.astype(float) * candidates.cell_sizes
    shard_size = _choose_shard_size(n_pairs.sum() / n_cores, n_days)
    n_shards = {
        "row": -(-queries.cell_sizes // shard_size),
        "column": -(-candidates.cell_sizes // shard_size),
    }
    n_tiles = n_shards["row"] * n_shards["column"]
    # Tiles are small but compute-heavy, so derive the task count from the tile count rather than the data size.
    n_full_tiles = round(n_pairs.sum() / (n_pairs / n_tiles.clip(min=1)).max(initial=1))
    n_tasks = int(
        np.clip(n_tiles.sum(), 1, max(TASKS_PER_CORE * n_cores, n_full_tiles))
    )
    # Assign tiles to tasks round-robin by ID; hash partitioning would give some tasks several and others none.
    offset, grid_width = (
        F.lit(by_bucket)[F.col("cell")]
        for by_bucket in (np.cumsum(n_tiles) - n_tiles, n_shards["column"])
    )
    tile_id = offset + F.col("row") * grid_width + F.col("column")

    def group_by_tile(
        side: BucketedSeries, shard_axis: str, replica_axis: str
    ) -> GroupedData:
        n_side_shards, n_replicas = (
            F.lit(n_shards[axis])[F.col("cell")] for axis in (shard_axis, replica_axis)
        )
        sharded = side.rows.filter(n_replicas > 0).withColumn(
            shard_axis, F.pmod(F.xxhash64("name"), n_side_shards)
        )
        replicated = sharded.withColumn(
            replica_axis, F.explode(F.sequence(F.lit(0), n_replicas - 1))
        )
        # Re-alias the columns to avoid ambiguous references when both sides come from the same table.
        history_cols = (F.col(name).alias(name) for name in ("name", "days", "values"))
        assigned = replicated.select(
            tile_id.alias("tile"),
            (tile_id % n_tasks).cast("int").alias("task"),
            *history_cols,
        )
        return assigned.repartitionById(n_tasks, "task").groupBy("task", "tile")

    def score_tile(left: pa.Table, right: pa.Table) -> pa.Table:
        score = scorer_factory(right.sort_by("name"))
        block_size = BLOCK_PAIRS // max(right.num_rows, 1)
        return pa.concat_tables(
            score(left.slice(start, block_size))
            for start in range(0, max(left.num_rows, 1), block_size)
        )

    scored = (
        group_by_tile(queries, "row", "column")
        .cogroup(group_by_tile(candidates, "column", "row"))
        .applyInArrow(score_tile, schema)
    )
    return rank_top_matches(scored, count)


def rank_top_matches(scored: DataFrame, count: int) -> DataFrame:
    """Keep each name's top `count` matches by `strength`, with their rank in `place`."""
    rank = F.row_number().over(
        Window.partitionBy("name").orderBy(F.desc("strength"), "partner")
    )
    return scored.withColumn("place", rank).filter(F.col("place") <= count)


def top_k_indices(scores: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of each row's top `count` scores above -inf, taking the leftmost on ties."""
    remaining = scores.copy()
    rows = np.arange(len(scores))
    is_selected = np.zeros(scores.shape, dtype=bool)
    for _ in range(min(count, scores.shape[1])):
        columns = remaining.argmax(axis=1)
        is_selected[rows, columns] |= remaining[rows, columns] > -np.inf
        remaining[rows, columns] = -np.inf
    return np.nonzero(is_selected)


def _choose_shard_size(pairs_per_core: float, n_days: int) -> int:
    """Choose a shard size that gives every core a tile and respects the per-tile memory and compute limits."""
    target_size = max(math.ceil(math.sqrt(pairs_per_core)), MIN_SHARD_ROWS)
    n_days = max(n_days, 1)
    return max(
        1,
        min(
            target_size,
            MAX_SHARD_ROWS,
            MATRIX_CELLS // n_days,
            math.isqrt(MAX_TILE_PRODUCTS // n_days),
        ),
    )
