"""Tests for sort-based exact deduplication."""

import pytest
from pyspark.sql import functions as F

from dailybars.llm import exact_dedup
from dailybars.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from tests.builders import collect_sorted
from tests.llm.corpus import documents


@pytest.fixture
def sorted_rows(monkeypatch):
    """Capture the intermediate DataFrames that the operator passes to `stage`."""
    staged_dfs, original_stage = [], exact_dedup.stage
    monkeypatch.setattr(
        exact_dedup, "stage", lambda df: staged_dfs.append(df) or original_stage(df)
    )
    return staged_dfs


@pytest.mark.parametrize(("keep", "keep_id"), [("smallest", 0), ("largest", 5997)])
def test_skewed_group_is_split_across_partitions_and_keeps_one_row(
    spark, sorted_rows, keep, keep_id
):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "20")
    texts = (f"all texts here open alike {i % 3 and i}" for i in range(6000))
    duplicates_df = exact_duplicates(documents(session, texts), keep).filter(
        "group_size > 1"
    )
    assert collect_sorted(
        duplicates_df.groupBy("keep_id", "group_size", "kept").count()
    ) == [
        (keep_id, 2000, False, 1999),
        (keep_id, 2000, True, 1),
    ]
    assert sorted_rows[0].groupBy("slice").count().agg(F.max("count")).first()[0] < 600


def test_plan_has_single_shuffle_and_no_python_udfs(spark, sorted_rows, capsys):
    exact_duplicates(documents(spark, "abcdefgh"))
    sorted_rows[0].explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and "Python" not in plan and "Arrow" not in plan


def test_keeps_one_row_per_group_with_duplicate_or_null_ids(spark):
    docs = documents(
        spark, ["a", "A", "a", "é", "É", None, ""], [1, 1, None, None, 5, 7, 6]
    )
    deduped_df = drop_exact_duplicates(docs.withColumn("row_key", F.lit(0)))
    assert collect_sorted(deduped_df, "doc_id", "row_key") == [
        (None, 0),
        (1, 0),
        (5, 0),
        (6, 0),
    ]


def test_supports_custom_normalisation(spark):
    docs = documents(spark, ["É ", "é"])
    assert collect_sorted(
        exact_duplicates(docs, normalise=lambda text: F.trim(F.lower(text))), "keep_id"
    ) == [(0,), (0,)]
