"""Tests for the suffix automaton and benchmark decontamination."""

import math

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from dailybars.llm.decontamination import (
    Limits,
    find_contamination,
    remove_contamination,
)
from dailybars.llm.documents import read_table
from dailybars.llm.suffix_automaton import SuffixAutomaton
from dailybars.llm.window_filter import build_filter
from dailybars.llm.words import PUNCTUATION_TABLE, split_words
from tests.builders import collect_sorted
from tests.llm.corpus import documents, random_text

sequences = st.lists(st.integers(0, 2), max_size=12)


def benchmark(spark, texts):
    return documents(spark, texts).withColumnRenamed("doc_id", "item_id")


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(st.lists(sequences, max_size=4), sequences)
def test_automaton_tracks_longest_match_within_single_sequence(items, tokens):
    substrings = {
        tuple(item[start:end])
        for item in items
        for end in range(len(item) + 1)
        for start in range(end)
    } | {()}
    ends = range(1, len(tokens) + 1)
    expected = [
        max(
            size
            for size in range(end + 1)
            if tuple(tokens[end - size : end]) in substrings
        )
        for end in ends
    ]
    assert [
        match_length for _, match_length in SuffixAutomaton(items).stream(tokens)
    ] == expected


@pytest.mark.parametrize(
    "limits",
    [
        Limits(5),
        Limits(6, coverage=0.5),
        Limits(5, shard_bytes=120),
        Limits(6, coverage=0.5, shard_bytes=120),
        Limits(5, shard_bytes=120, filter_bytes=8),
    ],
)
def test_contamination_matches_brute_force_on_small_vocabulary(spark, limits):
    items = [
        random_text(size, size, vocabulary=4) for size in (3, 4, 5, 7, 9, 12, 25, 40)
    ]
    texts = [random_text(100 + seed, seed, vocabulary=5) for seed in range(60)]
    result = (
        find_contamination(documents(spark, texts), benchmark(spark, items), limits)
        .orderBy("doc_id")
        .collect()
    )
    for row, words in zip(result, map(str.split, texts), strict=True):
        hit_positions, item_ids = set(), set()
        for item_id, item in enumerate(map(str.split, items)):
            size = min(limits.words, math.ceil(limits.coverage * len(item)))
            windows = [
                item[start : start + size] for start in range(len(item) - size + 1)
            ]
            for start in (
                start
                for start in range(len(words))
                if words[start : start + size] in windows
            ):
                hit_positions.update(range(start, start + size))
                item_ids.add(str(item_id))
        assert [pos for span in row.spans for pos in range(*span)] == sorted(
            hit_positions
        )
        assert (row.n_words, row.n_hit, row.item_ids) == (
            len(words),
            len(hit_positions),
            sorted(item_ids),
        )


def test_corpus_is_scanned_twice_regardless_of_shard_count(spark):
    items = [random_text(seed, 30) for seed in range(20)]
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    docs = documents(
        spark, (f"{random_text(100 + i, 40)} {item}" for i, item in enumerate(items))
    )
    result_df = find_contamination(
        docs.mapInArrow(count_rows, docs.schema),
        benchmark(spark, items),
        Limits(shard_bytes=700),
    )
    assert collect_sorted(result_df, "doc_id", "item_ids", "longest_match") == [
        (i, [str(i)], 30) for i in range(20)
    ]
    assert rows_read.value == 2 * len(items)


@pytest.mark.parametrize("folder", ["odd_corpus", "blank_corpus", "empty_corpus"])
def test_sharded_result_matches_unsharded_on_edge_case_tables(
    spark, request, odd_corpus, folder
):
    docs = read_table(spark, request.getfixturevalue(folder), "documents")
    benchmark_df = read_table(spark, odd_corpus, "benchmark")
    unsharded_df, sharded_df = (
        find_contamination(docs, benchmark_df, limits)
        for limits in (Limits(), Limits(shard_bytes=50))
    )
    assert sorted(map(repr, unsharded_df.collect())) == sorted(
        map(repr, sharded_df.collect())
    )


def test_filter_has_no_false_negatives_and_few_false_positives(spark):
    items = [random_text(seed, 40) for seed in range(500)]
    window_filter = build_filter(
        documents(spark, items), Limits().window, max_bytes=1 << 20
    )
    runs = list(
        window_filter.suspect_runs(
            split_words(
                pa.array([*items, random_text(1000, 200_000)]), PUNCTUATION_TABLE
            )
        )
    )
    assert runs[:500] == [(i, 40 * i, 40 * i + 40) for i in range(500)]
    assert len(runs[500:]) < 20


def test_longest_match_reports_short_item_inside_below_threshold_match(spark):
    result_df = find_contamination(
        documents(spark, ["a b c d e"]),
        benchmark(spark, ["a b c d e f g h i j k", "d e"]),
    )
    assert collect_sorted(result_df, "n_hit", "longest_match") == [(2, 2)]


def test_matches_do_not_cross_document_or_item_boundaries(spark):
    result_df = find_contamination(
        documents(spark, ["a b", "c d", "c d e f"]),
        benchmark(spark, ["a b c d", "e f g h"]),
    )
    assert collect_sorted(result_df, "n_hit") == [(0,)] * 3


def test_removes_contaminated_spans_and_preserves_clean_rows(spark):
    texts = [
        "Één: the SECRET, answer! And so it goes on.",
        "the secret answer, yes",
        "the secret",
        None,
    ]
    docs = documents(spark, texts).withColumns(
        {"n_chars": F.lit(-1).cast("bigint"), "found": F.lit("mine")}
    )
    cleaned_df = remove_contamination(docs, benchmark(spark, ["The secret answer"]))
    assert cleaned_df.dtypes == docs.dtypes
    assert collect_sorted(cleaned_df) == [
        (0, "Één: …! And so it goes on.", 26, "mine"),
        (2, "the secret", -1, "mine"),
        (3, None, -1, "mine"),
    ]


@pytest.mark.parametrize(
    ("stored", "after"),
    [
        ("'many'", "many"),
        ("array(7)", [7]),
        ("smallint(7)", 201),
        ("double(7)", 201.0),
        ("tinyint(7)", None),
    ],
)
def test_length_column_keeps_type_and_is_recomputed_only_if_numeric(
    spark, stored, after
):
    docs = documents(spark, ["the secret answer" + " more" * 40]).withColumn(
        "n_chars", F.expr(stored)
    )
    cleaned_df = remove_contamination(docs, benchmark(spark, ["The secret answer"]))
    assert cleaned_df.dtypes == docs.dtypes and cleaned_df.first().n_chars == after
