"""Tests for deduplicating a skewed corpus in which one repeated row makes up a third of the data."""

import pytest
from pyspark.sql import functions as F

from dailybars.llm import exact_dedup, jaccard_join
from dailybars.llm.repeats import MAX_REPEATS, collapse_duplicates, expand_duplicates
from tests.builders import collect_sorted
from tests.llm.corpus import CLASHING_COLUMNS, documents, replace_words, random_text

TEXT = random_text(0, 100)
ROWS = (
    [(None, TEXT)] * 150
    + [(7, TEXT)] * 30
    + [(None, None), (5, replace_words(TEXT, 1, 1))]
)
ROWS += [(100 + seed, random_text(1 + seed, 20)) for seed in range(250)]


@pytest.fixture
def docs(spark, monkeypatch):
    monkeypatch.setattr("dailybars.llm.repeats._ROWS_PER_BLOCK", 30)
    ids, texts = zip(*ROWS)
    extra_columns = (*CLASHING_COLUMNS, "n_rows", "copy_no", "count", "docs", "crowded")
    return documents(spark, texts, ids).withColumns(
        dict.fromkeys(extra_columns, F.lit("x"))
    )


def test_collapse_and_expand_round_trip(docs):
    assert collect_sorted(
        expand_duplicates(collapse_duplicates(docs)), "doc_id", "text"
    ) == collect_sorted(docs, "doc_id", "text")


@pytest.mark.parametrize(
    ("module", "operator"),
    [
        (exact_dedup, exact_dedup.exact_duplicates),
        (jaccard_join, jaccard_join.near_duplicate_groups),
    ],
)
def test_rows_per_key_are_capped_to_limit_skew(docs, monkeypatch, module, operator):
    staged_dfs, original_stage = [], module.stage
    monkeypatch.setattr(
        module, "stage", lambda df: staged_dfs.append(df) or original_stage(df)
    )
    assert operator(docs).count() == len(ROWS)
    assert (
        staged_dfs[0].groupBy("row_key").count().agg(F.max("count")).first()[0]
        <= MAX_REPEATS
    )


def test_exact_dedup_counts_all_duplicate_rows_and_keeps_one(docs):
    duplicates = exact_dedup.exact_duplicates(docs).filter("group_size > 1")
    assert collect_sorted(
        duplicates.groupBy("doc_id", "keep_id", "group_size", "kept").count()
    ) == [
        (None, 7, 180, False, 150),
        (7, 7, 180, False, 29),
        (7, 7, 180, True, 1),
    ]
    deduplicated = exact_dedup.drop_exact_duplicates(docs)
    assert (
        deduplicated.dtypes == docs.dtypes and deduplicated.count() == len(ROWS) - 179
    )


def test_near_dedup_groups_exact_and_near_duplicates_and_keeps_one(docs):
    assert (
        jaccard_join.near_duplicate_groups(docs).filter("component_id = 5").count()
        == 181
    )
    pairs, members = jaccard_join.similar_pairs(docs)
    assert pairs.count() == 1 and members.filter("set_id IS NOT NULL").count() == 181
    assert jaccard_join.drop_near_duplicates(docs).count() == len(ROWS) - 180
