"""Tests for the Jaccard similarity join against a brute-force reference."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from dailybars.llm import jaccard_join
from dailybars.llm.jaccard_join import (
    drop_near_duplicates,
    near_duplicate_groups,
    similar_pairs,
)
from dailybars.llm.signatures import signatures
from tests.builders import collect_sorted
from tests.llm.corpus import documents, replace_words, random_text


def brute_force_links(texts, n_words, threshold):
    shingle_sets = [
        {tuple(words[i : i + n_words]) for i in range(max(len(words) - n_words + 1, 1))}
        - {()}
        for words in map(str.split, texts)
    ]
    pairs = combinations(enumerate(shingle_sets), 2)
    return {
        (a, b)
        for (a, x), (b, y) in pairs
        if x and len(x & y) >= Fraction(str(threshold)) * len(x | y)
    }


def connected_components(n_texts, edges):
    labels = list(range(n_texts))
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return list(enumerate(labels))


def make_near_duplicate_texts():
    """Build variants above and below the threshold, a chain of successive edits, and texts sharing a long passage."""
    base = random_text(1, 64)
    passage = random_text(2, 40)
    chain = [random_text(3, 80)]
    for step in range(20):
        chain.append(replace_words(chain[-1], 1000 + step, 1))
    variants = [replace_words(base, seed, 1 + seed % 4) for seed in range(330)]
    return [
        *variants,
        *chain,
        *(f"{passage} {random_text(seed, seed % 14)}" for seed in range(10, 50)),
        "",
        "a",
        "a",
        "a b",
    ]


@pytest.fixture
def small_blocks(monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK_NODES", 40)


@pytest.mark.parametrize(
    "threshold", [Fraction(1, 2), Fraction(4, 5), Fraction(17, 20), Fraction(1)]
)
def test_sets_at_threshold_share_signature_within_size_bounds(threshold):
    rng = random.Random(0)
    for _ in range(600):
        overlap = rng.randrange(1, 150)
        n_unshared = int(overlap / threshold) - overlap
        bucket_choices = rng.choice([(1,), (6,), (12,), (1, 6, 12), (6, 7, 12, 13)])
        tokens = sorted(
            (rng.choice(bucket_choices), rng.getrandbits(63))
            for _ in range(overlap + n_unshared)
        )
        # Worst-case pairs differ in their rarest tokens.
        unshared = rng.sample(
            tokens[: rng.choice([n_unshared, len(tokens)])], n_unshared
        )
        split = rng.randint(0, n_unshared)
        pair = [
            [token for token in tokens if token not in excluded]
            for excluded in (unshared[:split], unshared[split:])
        ]
        eligible_signatures = []
        for current, other in (pair, pair[::-1]):
            frequency_buckets, values = np.array(current).T
            signature_bounds = signatures(
                values, frequency_buckets, len(current), threshold
            )
            eligible_signatures.append(
                {
                    signature
                    for signature, max_size in signature_bounds
                    if max_size >= len(other)
                }
            )
        assert eligible_signatures[0] & eligible_signatures[1]


def test_frequent_token_is_never_a_standalone_signature():
    tokens = np.random.default_rng(0).integers(1 << 62, size=(2, 100))
    tokens[1, 0] = tokens[0, 0]
    for frequency_bucket, expect_shared in ((1, True), (6, False), (12, False)):
        left, right = (
            dict(
                signatures(
                    doc_tokens, np.full(100, frequency_bucket), 100, Fraction(4, 5)
                )
            )
            for doc_tokens in tokens
        )
        assert bool(left.keys() & right.keys()) == expect_shared


@pytest.mark.parametrize(("n_words", "threshold"), [(3, 0.8), (4, 0.85)])
def test_groups_match_brute_force(spark, small_blocks, n_words, threshold):
    texts = make_near_duplicate_texts()
    groups_df = near_duplicate_groups(documents(spark, texts), n_words, threshold)
    expected = connected_components(
        len(texts), brute_force_links(texts, n_words, threshold)
    )
    assert collect_sorted(groups_df, "doc_id", "component_id") == expected


def test_similar_pairs_match_brute_force_for_distinct_texts(spark, small_blocks):
    texts = make_near_duplicate_texts()[200:]
    edges_df, members_df = similar_pairs(documents(spark, texts), 3, 0.8)
    pairs_df = edges_df.join(members_df.toDF("a", "left_set"), "left_set").join(
        members_df.toDF("b", "right_set"), "right_set"
    )
    expected = sorted(
        (a, b)
        for a, b in brute_force_links(texts, 3, 0.8)
        if texts[a].split() != texts[b].split()
    )
    assert (
        collect_sorted(pairs_df.selectExpr("least(a, b)", "greatest(a, b)")) == expected
    )


def test_large_near_duplicate_group_has_bounded_tile_assignments_per_document(
    spark, small_blocks, monkeypatch
):
    base = random_text(1, 200)
    n_texts = 2000
    assignment_counts = []
    original_with_tokens = jaccard_join._with_tokens

    def count_assignments(tiles_df, nodes_df):
        assignment_counts.append(
            tiles_df.selectExpr("zeroifnull(sum(size(tiles)))").first()[0]
        )
        return original_with_tokens(tiles_df, nodes_df)

    monkeypatch.setattr(jaccard_join, "_with_tokens", count_assignments)
    groups_df = near_duplicate_groups(
        documents(
            spark, (replace_words(base, seed, 1 + seed % 2) for seed in range(n_texts))
        )
    )
    assert collect_sorted(groups_df.groupBy("component_id").count()) == [(0, n_texts)]
    assert sum(assignment_counts) < 20 * n_texts


def test_threshold_is_inclusive_and_blank_texts_are_kept(spark):
    docs = documents(spark, ["a b c d e", "a b c d", "p q r s", "p q r", None, "", " "])
    assert collect_sorted(drop_near_duplicates(docs, 1, 0.8), "doc_id") == [
        (0,),
        (2,),
        (3,),
        (4,),
        (5,),
        (6,),
    ]
