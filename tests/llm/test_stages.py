"""Tests for resuming an interrupted multi-stage pipeline."""

import pytest
from pyspark.sql import functions as F

from dailybars.errors import InputError
from dailybars.llm.stages import StagedRun
from tests.builders import collect_sorted
from tests.llm.corpus import write_corpus


def make_drop_doc_stage(doc_id):
    return lambda spark, docs, data_dir: docs.filter(
        ~F.col("doc_id").eqNullSafe(doc_id)
    )


def failing(spark, docs, data_dir):
    return docs.withColumn(
        "text",
        F.when(F.col("doc_id") == 2, F.raise_error(F.lit("stopped"))).otherwise("text"),
    )


@pytest.fixture
def tables(tmp_path):
    return write_corpus(
        tmp_path, [(0, "a"), (1, "b"), (2, "c"), (2, "c"), (None, None)]
    )


def test_failed_run_resumes_after_last_completed_stage(spark, tables, tmp_path):
    run_dir = str(tmp_path / "run")
    with pytest.raises(Exception, match="stopped"):
        StagedRun(
            spark,
            [("first", make_drop_doc_stage(0)), ("second", failing)],
            tables,
            run_dir,
        ).finish()

    run = StagedRun(
        spark, [("first", failing), ("second", make_drop_doc_stage(1))], tables, run_dir
    )
    assert collect_sorted(run.finish(), "doc_id", "text") == [
        (None, None),
        (2, "c"),
        (2, "c"),
    ]
    assert collect_sorted(run.fates()) == [
        (None, None),
        (0, "first"),
        (1, "second"),
        (2, None),
    ]


def test_rejects_mismatched_or_overlapping_run_dir(spark, tables, tmp_path):
    run_dir = str(tmp_path / "run")
    stages = [("first", make_drop_doc_stage(0))]
    StagedRun(spark, stages, tables, run_dir).finish()
    with pytest.raises(InputError, match="new folder"):
        StagedRun(spark, [("other", make_drop_doc_stage(0))], tables, run_dir).finish()
    with pytest.raises(InputError, match="new folder"):
        StagedRun(
            spark, stages, write_corpus(tmp_path, [(5, "changed")]), run_dir
        ).finish()
    with pytest.raises(InputError, match="overlaps"):
        StagedRun(spark, stages, tables, tables).finish()


def test_empty_corpus_produces_empty_output(spark, empty_corpus, tmp_path):
    run = StagedRun(
        spark,
        [("first", make_drop_doc_stage(0)), ("second", make_drop_doc_stage(1))],
        empty_corpus,
        str(tmp_path),
    )
    assert run.finish().isEmpty() and run.fates().isEmpty()
