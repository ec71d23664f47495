"""Approximate nearest-neighbour search over assets, by the dot product of their return vectors.

The vectors are indexed into cells, and each symbol probes the highest-scoring ones first. Probe depth adapts per
symbol: it triples as long as the last round improved the symbol's peers, and cells that provably cannot
improve them are pruned. Symbols in a well-defined sector stop early, while outliers search further.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dailybars.models import tiles
from dailybars.models.cells import index_vectors
from dailybars.models.histories import to_dense_matrix
from dailybars.models.vectors import Vectors
from dailybars.runtime.scratch import materialize, release

FIRST_DEPTH, DEEPENING = 2, 3
_NO_THRESHOLD = -2.0
_PAIR_SCHEMA = "name string, partner string, strength double"


def correlated_peers(vectors: Vectors, k: int = 5) -> DataFrame:
    """Return each symbol's approximate top `k` peers with their rank (`place`) and exact `similarity`."""
    matches = vectors.rows.sparkSession.createDataFrame(
        [], f"{_PAIR_SCHEMA}, place int, depth int"
    ).limit(0)
    if vectors.count:
        matches = _refine_peers(vectors, matches, k)
    return matches.selectExpr(
        "name AS symbol", "place", "partner AS peer", "strength AS similarity"
    )


def _refine_peers(vectors: Vectors, matches: DataFrame, k: int) -> DataFrame:
    deduplicated = materialize(_limit_duplicate_vectors(vectors.rows, k + 1))
    cells, assigned = index_vectors(
        Vectors(deduplicated, deduplicated.count(), vectors.calendar)
    )
    n_cells = len(cells.parents)
    candidates = tiles.from_buckets(assigned, n_cells)

    queries = vectors.rows.withColumn("floor", F.lit(_NO_THRESHOLD))
    n_probed = 0
    depth = FIRST_DEPTH
    while n_probed < n_cells and not queries.isEmpty():
        routed = materialize(cells.route(queries, n_probed, depth))
        probes = tiles.from_buckets(
            routed.withColumn("cell", F.explode("cells")), n_cells
        )
        new_matches = _search_neighbours(
            probes, candidates, vectors.calendar, k
        ).withColumn("depth", F.lit(depth))
        prev_matches = matches
        matches = materialize(
            tiles.rank_top_matches(matches.unionByName(new_matches), k)
        )
        release(prev_matches, routed)

        threshold = F.when(F.count("*") == k, F.min("strength")).alias("floor")
        progress = matches.groupBy("name").agg(
            threshold, F.max("depth").alias("improved_at")
        )
        queries = vectors.rows.join(progress, "name", "left").filter(
            F.isnull("floor") | (F.col("improved_at") == depth)
        )
        queries = queries.fillna({"floor": _NO_THRESHOLD})
        n_probed = depth
        depth = depth * DEEPENING
    release(deduplicated, assigned)
    return matches


def _limit_duplicate_vectors(df: DataFrame, max_copies: int) -> DataFrame:
    """Keep at most `max_copies` of each vector. Duplicates tie, so extra copies never change the top-k similarities."""
    copy_no = F.row_number().over(
        Window.partitionBy(F.xxhash64("days", "values"), F.hash("values")).orderBy(
            "name"
        )
    )
    return (
        df.withColumn("copy_no", copy_no)
        .filter(F.col("copy_no") <= max_copies)
        .drop("copy_no")
    )


def _search_neighbours(
    queries: tiles.BucketedSeries,
    candidates: tiles.BucketedSeries,
    calendar: np.ndarray,
    k: int,
) -> DataFrame:
    def make_scorer(right: pa.Table) -> Callable[[pa.Table], pa.Table]:
        return partial(score, right, to_dense_matrix(right, calendar))

    def score(right: pa.Table, matrix: np.ndarray, left: pa.Table) -> pa.Table:
        similarities = to_dense_matrix(left, calendar) @ matrix.T
        self_indices = (
            pc.index_in(left["name"], right["name"].combine_chunks())
            .fill_null(-1)
            .to_numpy()
        )
        similarities[self_indices >= 0, self_indices[self_indices >= 0]] = -np.inf
        top_k = tiles.top_k_indices(similarities, k)
        pairs = {
            "name": left["name"].take(top_k[0]),
            "partner": right["name"].take(top_k[1]),
        }
        return pa.table({**pairs, "strength": similarities[top_k]})

    return tiles.find_top_matches(
        queries, candidates, make_scorer, _PAIR_SCHEMA, k, len(calendar)
    )
