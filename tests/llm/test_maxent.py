"""Tests for the maximum-entropy language model."""

import pickle
import random
from bisect import bisect_left

import numpy as np
import pyarrow as pa
import pytest

from dailybars.llm import maxent, queries
from dailybars.llm.arrays import scatter_add_rows
from dailybars.llm.maxent import score_maxent, train_maxent
from dailybars.llm.vocabulary import WordClasses, split_tokens
from tests.builders import collect_sorted
from tests.llm.corpus import documents


def make_skip_gram_text(seed):
    """Generate word triples in which the first word determines the third, regardless of the second."""
    rng = random.Random(seed)
    return " ".join(
        f"open{kind} filler{rng.randrange(600)} {kind}close"
        for kind in rng.choices("az", k=30)
    )


@pytest.fixture(scope="module")
def training(spark):
    return documents(
        spark,
        (make_skip_gram_text(seed).replace("opena", "begin") for seed in range(200)),
    )


@pytest.fixture(scope="module")
def model(training):
    return train_maxent(training, steps=3, table_bits=14)


def test_skip_gram_features_learn_non_adjacent_dependencies(spark, model):
    texts = [
        "begin filler1 aclose",
        "begin filler1 zclose",
        "openz filler1 zclose",
        "openz filler1 aclose",
    ]
    scores = [
        score
        for _, score in collect_sorted(
            score_maxent(documents(spark, texts), model), "doc_id", "score"
        )
    ]
    assert scores[0] > scores[1] + 0.2 and scores[2] > scores[3] + 0.2


def score_texts(spark, model, texts):
    return [
        score
        for _, score in collect_sorted(
            score_maxent(documents(spark, texts), model), "doc_id", "score"
        )
    ]


def test_bigrams_skip_grams_and_trigrams_distinguish_rare_words_in_same_leaf(spark):
    patterns = ["rare1{} {}", "rare2{} x {}", "rare3{} x x {}", "rare4{} rare5 {}"]
    pairs = [("a", "aclose", "zclose"), ("b", "zclose", "aclose")]
    cases = [
        [pattern.format(suffix, target) for target in targets]
        for pattern in patterns
        for suffix, *targets in pairs
    ]
    # Add reversed cases so that neither context word alone predicts the third.
    cases += [
        [f"rare4{suffix} rare6 {target}" for target in reversed(targets)]
        for suffix, *targets in pairs
    ]
    seen, swapped = zip(*cases)
    frequent_words = " ".join(f"filler{i}" for i in range(2100))
    model = train_maxent(
        documents(spark, [*seen * 40, *[frequent_words] * 100]), steps=3
    )
    assert not any(word.startswith(b"rare") for word in model.softmaxes.classes.anchors)
    seen_scores, swapped_scores = np.reshape(
        score_texts(spark, model, [*seen, *swapped]), (2, -1)
    )
    assert min(seen_scores - swapped_scores) > 0.2


def test_weight_table_grows_with_training_size(spark, training, monkeypatch):
    monkeypatch.setattr("dailybars.llm.maxent._MIN_TABLE_BITS", 2)
    small, large = (
        train_maxent(docs, steps=0)
        for docs in (documents(spark, [make_skip_gram_text(0)]), training)
    )
    assert len(large.softmaxes.weights) >= 8 * len(small.softmaxes.weights)


def test_total_gradient_table_size_grows_at_most_linearly_with_token_count():
    def slots_per_token(n_tokens):
        bits = maxent._table_bits(n_tokens)
        return (maxent._num_gradient_tasks(n_tokens, bits) << bits) / n_tokens

    assert max(
        slots_per_token(10**power) for power in range(9, 13)
    ) <= 1.05 * slots_per_token(10**8)


@pytest.mark.parametrize(("n_slots", "n_rows"), [(4, 1), (4, 300), (5000, 3000)])
def test_scatter_add_accumulates_duplicate_indices(n_slots, n_rows):
    rng = np.random.default_rng(0)
    slots = -rng.zipf(1.3, (5, n_rows)) % n_slots
    rows = rng.integers(9, size=(n_rows, 16)).astype(np.float32)
    actual, expected = np.ones((2, n_slots, 16), np.float32)
    scatter_add_rows(actual, slots, rows)
    for slot in slots:
        np.add.at(expected, slot, rows)
    np.testing.assert_array_equal(actual, expected)


def test_weights_are_cache_line_aligned_after_unpickling(model):
    weights = pickle.loads(pickle.dumps(model.softmaxes)).weights
    assert weights.ctypes.data % 64 == 0 and np.array_equal(
        weights, model.softmaxes.weights
    )


@pytest.mark.parametrize("n_anchors", [0, 1, 200])
def test_words_with_common_prefix_map_to_leaves_in_lexicographic_order(n_anchors):
    rng = random.Random(0)
    words = sorted(
        {bytes(rng.choices(b"\x00\xff", k=rng.randrange(12))) for _ in range(3000)}
    )
    anchors = sorted(rng.sample(words, n_anchors))
    expected = [2 * bisect_left(anchors, word) + (word in anchors) for word in words]
    assert WordClasses(anchors).leaves(pa.array(words)).tolist() == expected


def test_observed_minus_expected_counts_match_log_likelihood_gradient(model):
    softmaxes = model.softmaxes
    tokens = split_tokens(pa.array(["begin unseen aclose openz", ""]))
    observed, expected = np.zeros((2, *softmaxes.weights.shape))
    softmaxes.add_counts(tokens, observed, expected)
    delta = np.random.default_rng(0).normal(0, 1e-5, observed.shape)
    perturbed = [
        type(softmaxes)(softmaxes.classes, softmaxes.priors, softmaxes.weights + step)
        for step in (delta, -delta)
    ]
    central_difference = (
        (perturbed[0].log_lifts(tokens) - perturbed[1].log_lifts(tokens)).sum()
        * np.log(10)
        / 2
    )
    assert central_difference == pytest.approx(
        ((observed - expected) * delta).sum(), rel=1e-3
    )
    assert expected.sum() == pytest.approx(observed.sum())


def test_weights_are_independent_of_partitioning(training, model, monkeypatch):
    monkeypatch.setattr("dailybars.llm.maxent._TOKENS_PER_TASK", 1000)
    monkeypatch.setattr("dailybars.llm.maxent._TASKS_PER_TEAM", 2)
    retrained = train_maxent(training.repartition(5), steps=3, table_bits=14)
    np.testing.assert_allclose(
        retrained.softmaxes.weights, model.softmaxes.weights, atol=1e-4
    )


def test_outperforms_unigram_baseline_on_held_out_documents(spark, sample_dir):
    held_out_df = queries.maxent_scores(spark, sample_dir).filter("held_out")
    assert (
        held_out_df.selectExpr("sum(score - base_score) / sum(n_tokens)").first()[0]
        > 0.2
    )
