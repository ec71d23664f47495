"""Per-stage and end-to-end tests for the corpus pipeline."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from dailybars.llm.documents import read_table, stage
from tests.builders import collect_sorted
from tests.llm.corpus import replace_words, random_text, write_corpus


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    # Clean texts, synthetic toxic texts, a duplicate, a near-duplicate, and partially and fully contaminated texts.
    clean = [random_text(seed, 120, vocabulary=300) for seed in range(40)]
    item = random_text(99, 20)
    toxic = [
        f"{random_text(seed, 60, vocabulary=300)} rotten" for seed in range(40, 50)
    ]
    injected = [
        clean[0].upper(),
        replace_words(clean[1], 1, 1),
        f"{random_text(98, 40)} {item}",
        item,
    ]
    corpus_dir = write_corpus(tmp_path, list(enumerate([*clean, *toxic, *injected])))
    pq.write_table(
        pa.table({"doc_id": range(48), "toxic": [0] * 40 + [1] * 8}),
        tmp_path / "labels.parquet",
    )
    pq.write_table(
        pa.table({"item_id": [1], "text": [item]}), tmp_path / "benchmark.parquet"
    )

    docs = original_df = read_table(spark, corpus_dir, "documents")
    for (_, transform), dropped_ids in zip(
        corpus_pipeline.STAGES, [range(40, 50), [50], [51], [53]]
    ):
        input_df = docs
        docs = stage(transform(spark, docs, corpus_dir))
        assert docs.dtypes == original_df.dtypes
        assert collect_sorted(input_df.join(docs, "doc_id", "left_anti"), "doc_id") == [
            (doc_id,) for doc_id in dropped_ids
        ]
    assert collect_sorted(docs.exceptAll(original_df), "doc_id", "text") == [
        (52, f"{random_text(98, 40)} …")
    ]
    assert collect_sorted(
        corpus_pipeline.packing(spark, docs, corpus_dir).select("doc_id").distinct()
    ) == collect_sorted(docs, "doc_id")


def test_keeps_all_documents_when_labels_and_benchmark_are_empty(
    spark, odd_corpus, empty_corpus
):
    docs = read_table(spark, odd_corpus, "documents")
    for transform in (corpus_pipeline.toxicity, corpus_pipeline.decontamination):
        assert docs.exceptAll(transform(spark, docs, empty_corpus)).isEmpty()


@pytest.mark.parametrize(
    ("folder", "has_rows"),
    [("odd_corpus", True), ("blank_corpus", True), ("empty_corpus", False)],
)
def test_pipeline_runs_end_to_end_on_edge_case_and_empty_tables(
    spark, request, folder, has_rows
):
    chunks_df = corpus_pipeline.run(spark, request.getfixturevalue(folder))
    assert (
        chunks_df.isEmpty() != has_rows
        and chunks_df.filter("length(ids) != 4 * length").isEmpty()
    )
