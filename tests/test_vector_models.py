"""Test PCA, clustering, peer search and macro proxies against dense linear algebra references."""

from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark import TaskContext

from dailybars.models import cells, proxies, queries, sql, tiles
from dailybars.models.clusters import behaviour_clusters
from dailybars.models.factors import principal_components
from dailybars.models.peers import correlated_peers
from dailybars.models.proxies import (
    pruned_correlations,
    group_similar_metrics,
    pairwise_correlations,
)
from dailybars.models.vectors import return_vectors
from dailybars.sources.tables import read_prices
from tests.brute_force import prices_from_log_returns, unit_vectors
from tests.builders import make_price_fact, day, collect_sorted
from tests.comparison import assert_matches, run_sql


def make_duplicate_vectors(spark, n_distinct, n_copies):
    """Build return vectors from random price histories, each duplicated under `n_copies` symbols."""
    histories = [
        prices_from_log_returns(log_returns)
        for log_returns in np.random.default_rng(1).normal(0, 0.02, (n_distinct, 70))
    ]
    by_symbol = {
        f"{n}/{copy}": history
        for n, history in enumerate(histories)
        for copy in range(n_copies)
    }
    return return_vectors(
        make_price_fact(
            spark, {**by_symbol, "FLAT": [1.0] * 70, "SHORT": [1.0, 2.0] * 30}
        )
    )


def assert_components(actual: pd.DataFrame, vectors: pd.DataFrame):
    _, singular_values, directions = np.linalg.svd(vectors, full_matrices=False)
    scores = actual.pivot(index="component", columns="date", values="score")
    assert list(scores.index) == [1, 2, 3] and list(scores.columns) == list(
        vectors.columns
    )
    for score, direction in zip(scores.to_numpy(), directions):
        np.testing.assert_allclose(
            score, direction * np.sign(direction[np.abs(direction).argmax()]), atol=1e-8
        )
    np.testing.assert_allclose(
        actual.groupby("component").explained_share.max(),
        singular_values[:3] ** 2 / len(vectors),
    )


def test_components_match_leading_singular_vectors(spark, data_dir):
    assert_components(
        queries.return_principal_components(spark, data_dir).toPandas(),
        unit_vectors(data_dir),
    )


def test_pca_separates_components_with_close_singular_values(spark):
    returns = np.random.default_rng(5).normal(0, 0.02, (150, 200))
    prices = make_price_fact(
        spark,
        {str(i): prices_from_log_returns(history) for i, history in enumerate(returns)},
    )
    result = principal_components(return_vectors(prices))
    returns = np.expm1(returns)
    centred = pd.DataFrame(
        returns - returns.mean(axis=1, keepdims=True),
        columns=[day(2 + offset) for offset in range(200)],
    )
    assert_components(
        result.toPandas(), centred.div(np.linalg.norm(centred, axis=1), axis=0)
    )


@pytest.mark.parametrize("n_distinct", [0, 1, 2])
def test_component_and_cluster_counts_are_capped_by_distinct_vectors(spark, n_distinct):
    vectors = make_duplicate_vectors(spark, n_distinct, 5)
    assert principal_components(vectors).count() == 70 * n_distinct
    clusters = behaviour_clusters(vectors).collect()
    assert len(clusters) == 5 * n_distinct and all(
        row.distance < 1e-20 for row in clusters
    )
    assert {row.cluster_no for row in clusters} == set(range(n_distinct))


def test_proportional_histories_count_as_one_vector(spark):
    histories = [
        prices_from_log_returns(log_returns)
        for log_returns in np.random.default_rng(3).normal(0, 0.02, (3, 70))
    ]
    scaled = {
        f"0/{factor}": [close * factor for close in histories[0]]
        for factor in range(1, 600)
    }
    result = behaviour_clusters(
        return_vectors(
            make_price_fact(spark, {**scaled, "1": histories[1], "2": histories[2]})
        )
    )
    assert sorted(
        size for _, size in collect_sorted(result.groupBy("cluster_no").count())
    ) == [1, 1, 599]


def test_clusters_converge_and_explain_at_least_half_of_pca_variance_bound(
    spark, data_dir
):
    vectors = unit_vectors(data_dir)
    result = (
        queries.asset_behaviour_clusters(spark, data_dir).toPandas().set_index("symbol")
    )
    assert sorted(result.index) == sorted(vectors.index) and set(
        result.cluster_no
    ) == set(range(8))

    result = result.loc[vectors.index]
    centroids = vectors.groupby(result.cluster_no).mean().to_numpy()
    distances = ((vectors.to_numpy()[:, None] - centroids) ** 2).sum(axis=2)
    np.testing.assert_allclose(
        result.distance,
        distances[np.arange(len(result)), result.cluster_no],
        atol=1e-10,
    )
    assert (distances.argmin(axis=1) == result.cluster_no).mean() >= 0.98
    eigenvalues = np.linalg.svd(vectors - vectors.mean(), compute_uv=False) ** 2
    assert eigenvalues.sum() - result.distance.sum() >= 0.5 * eigenvalues[:7].sum()


def test_clustering_recovers_synthetic_sectors(spark):
    rng = np.random.default_rng(2)
    sectors = rng.normal(0, 0.02, (8, 80))
    histories = {
        f"{n % 8}/{n}": prices_from_log_returns(
            sectors[n % 8] + rng.normal(0, 0.015, 80)
        )
        for n in range(400)
    }
    result = collect_sorted(
        behaviour_clusters(return_vectors(make_price_fact(spark, histories))),
        "symbol",
        "cluster_no",
    )
    assert (
        len({(symbol[0], cluster) for symbol, cluster in result})
        == len({cluster for _, cluster in result})
        == 8
    )


def check_peers_and_get_recall(actual: pd.DataFrame, vectors: pd.DataFrame) -> float:
    """Assert each symbol has five ranked peers, excluding itself, with correct similarities; return recall@5."""
    similarities = (vectors @ vectors.T).mask(np.eye(len(vectors), dtype=bool), -np.inf)
    assert set(actual.symbol) == set(vectors.index)
    hits = []
    for symbol, peers in actual.sort_values("place").groupby("symbol"):
        assert list(peers.place) == [1, 2, 3, 4, 5]
        assert peers.peer.is_unique and peers.similarity.is_monotonic_decreasing
        np.testing.assert_allclose(
            peers.similarity, similarities.loc[symbol, peers.peer], atol=1e-12
        )
        hits += list(peers.similarity >= similarities[symbol].nlargest(5).min() - 1e-9)
    return np.mean(hits)


def test_approximate_peer_search_has_high_recall(spark, data_dir):
    assert (
        check_peers_and_get_recall(
            queries.approx_correlated_peers(spark, data_dir).toPandas(),
            unit_vectors(data_dir),
        )
        >= 0.9
    )


def test_tiny_and_empty_shards_do_not_affect_results(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(tiles, "MAX_SHARD_ROWS", 1)
    monkeypatch.setattr("dailybars.models.peers.FIRST_DEPTH", 1000)
    assert_matches(
        queries.best_macro_proxies(spark, odd_dir),
        run_sql(odd_dir, sql.BEST_MACRO_PROXIES),
    )
    assert (
        check_peers_and_get_recall(
            queries.approx_correlated_peers(spark, odd_dir).toPandas(),
            unit_vectors(odd_dir),
        )
        == 1
    )


def test_search_scales_out_with_one_bounded_tile_per_task(spark, monkeypatch):
    def make_scorer(right):
        def score(left):
            tile = {
                "partner": right["name"][0].as_py(),
                "strength": 1.0,
                "pairs": len(left) * len(right),
            }
            return pa.Table.from_pylist(
                [{"name": str(TaskContext.get().partitionId()), **tile}]
            )

        return score

    monkeypatch.setattr(tiles, "MAX_TILE_PRODUCTS", 10 * 100**2)
    monkeypatch.setattr(tiles, "TASKS_PER_CORE", 1)
    df = spark.range(600).selectExpr(
        "string(id) AS name", "array(1) AS days", "array(1d) AS values"
    )
    side = tiles.single_bucket(df, 600)
    schema = "name string, partner string, strength double, pairs bigint"
    result = tiles.find_top_matches(
        side, side, make_scorer, schema, count=100, n_days=10
    ).collect()
    assert len({tile.name for tile in result}) == len(result) >= 36
    assert (
        sum(tile.pairs for tile in result) == 600**2
        and max(tile.pairs for tile in result) < 1.5 * 100**2
    )


def test_metric_shard_is_centred_once_across_symbol_blocks(monkeypatch):
    sizes, original_centred = [], proxies._centred
    monkeypatch.setattr(
        proxies,
        "_centred",
        lambda matrix: sizes.append(len(matrix)) or original_centred(matrix),
    )
    rng = np.random.default_rng(7)
    shard = proxies.CentredShard(rng.normal(size=(50, 70)), [])
    for block in rng.normal(size=(3, 4, 70)):
        shard.correlations(block, count=3, min_pairs=60)
    assert sizes.count(50) == 1


def test_clusters_are_split_when_centroid_limit_is_reached(
    spark, sample_dir, monkeypatch
):
    larger_dir = str(Path(sample_dir).with_name("sf0.1"))
    vectors = return_vectors(read_prices(spark, larger_dir))
    monkeypatch.setattr(cells, "MATRIX_CELLS", 6 * len(vectors.calendar))
    index, _ = cells.index_vectors(vectors)
    assert len(index.centres) <= 6 and len(index.parents) > 12
    assert (
        check_peers_and_get_recall(
            correlated_peers(vectors).toPandas(), unit_vectors(larger_dir)
        )
        >= 0.9
    )


def test_duplicate_vectors_are_matched_as_peers(spark):
    result = correlated_peers(make_duplicate_vectors(spark, 3, 40)).collect()
    assert len(result) == 5 * 120
    assert all(
        row.symbol != row.peer and row.similarity == pytest.approx(1) for row in result
    )


@pytest.mark.parametrize("n_symbols", [0, 1, 3])
def test_small_input_returns_all_other_symbols_as_peers(spark, n_symbols):
    assert correlated_peers(
        make_duplicate_vectors(spark, n_symbols, 1)
    ).count() == n_symbols * (n_symbols - 1)


def test_pairwise_correlations_avoid_catastrophic_cancellation():
    rng = np.random.default_rng(4)
    left = rng.normal(size=(3, 40))
    right = rng.normal(size=(4, 40))
    left[:, 15:] = np.nan
    left[2, 4:] = np.nan
    right[0, :15] = 0.1
    right[1, :15] = 1e8 + right[1, :15]
    right[2, ::3] = np.nan
    n_pairs, actual = pairwise_correlations(left, right, min_pairs=5)
    assert n_pairs[0].tolist() == [15, 15, 10, 15]
    assert np.isnan(actual[2]).all() and np.isnan(actual[:, 0]).all()
    expected = [[pd.Series(x).corr(pd.Series(y)) for y in right[1:]] for x in left[:2]]
    np.testing.assert_allclose(actual[:2, 1:], expected, atol=1e-12)


def test_pruning_metric_groups_preserves_top_k():
    rng = np.random.default_rng(6)
    base_series = rng.normal(size=(30, 120))
    metrics = np.repeat(base_series, 40, axis=0) * rng.choice(
        [-2, 1], (1200, 1)
    ) + rng.normal(0, 0.05, (1200, 120))
    symbols = base_series[rng.integers(30, size=200)] + rng.normal(0, 0.7, (200, 120))
    symbols[rng.random(symbols.shape) < rng.random((200, 1)) * 0.6] = np.nan
    metrics[:400, ::7] = np.nan
    _, pruned = pruned_correlations(
        symbols, metrics, group_similar_metrics(metrics), count=3, min_pairs=60
    )
    _, exhaustive = pairwise_correlations(symbols, metrics, min_pairs=60)
    top_indices = [
        tiles.top_k_indices(np.nan_to_num(np.abs(corr), nan=-np.inf), 3)
        for corr in (pruned, exhaustive)
    ]
    np.testing.assert_array_equal(*top_indices)
    assert np.isfinite(pruned).sum() < 0.35 * np.isfinite(exhaustive).sum()


def assert_screening_keeps_top_metrics(symbols, metrics):
    """Assert screening preserves each symbol's top three metrics; return the fraction of pairs computed exactly."""
    screened = pruned_correlations(
        symbols, metrics, group_similar_metrics(metrics), count=3, min_pairs=60
    )
    exhaustive = pairwise_correlations(symbols, metrics, min_pairs=60)
    actual_top, expected_top = (
        tiles.top_k_indices(np.nan_to_num(np.abs(r).round(9), nan=-np.inf), 3)
        for _, r in (screened, exhaustive)
    )
    np.testing.assert_array_equal(actual_top, expected_top)
    for actual, expected in zip(screened, exhaustive):
        np.testing.assert_allclose(
            actual[expected_top], expected[expected_top], rtol=0, atol=1e-12
        )
    return np.isfinite(screened[1]).mean()


def test_fraction_of_pairs_computed_exactly_decreases_with_more_unrelated_metrics():
    rng = np.random.default_rng(8)
    series = np.where(
        rng.random((4100, 120)) < 0.2, np.nan, rng.standard_t(3, (4100, 120))
    )
    symbols, metrics = series[:100], series[100:]
    fraction_1k, fraction_4k = (
        assert_screening_keeps_top_metrics(symbols, metrics[:count])
        for count in (1000, 4000)
    )
    assert fraction_4k < 0.03 and fraction_4k < fraction_1k / 3


def test_screening_preserves_ranking_of_metrics_indistinguishable_in_float32():
    rng = np.random.default_rng(9)
    base_series = rng.normal(size=300)
    symbols = base_series + rng.normal(size=(1, 300))
    metrics = base_series + rng.normal(0, 1e-6, (200, 300))
    # Each metric is missing a different date, so none are grouped. The symbol is missing all of those dates.
    symbols[:, :200] = np.nan
    np.fill_diagonal(metrics, np.nan)
    assert_screening_keeps_top_metrics(symbols, np.vstack([metrics, -metrics]))


@pytest.mark.parametrize("n_metrics", [1, 2, 5, 40])
def test_screening_handles_constant_short_empty_duplicate_and_extreme_series(n_metrics):
    symbols, metrics = np.random.default_rng(10).normal(size=(2, 40, 200))
    for series in (symbols, metrics):
        series[0] = 0.5
        series[1, :90] += 1e8
        series[2] = np.nan
        series[3, 59:] = np.nan
        series[4, 60:] = np.nan
        series[5, :150] = 0
        series[6:9, 199] = [1e10, 1e30, np.inf]
        series[9:13] *= [[1e-200], [1e-40], [1e40], [1e200]]
        series[13] = series[14]
    with np.errstate(invalid="ignore"):
        for symbol in symbols:
            assert_screening_keeps_top_metrics(symbol[None], metrics[:n_metrics])
