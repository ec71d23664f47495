"""Tests for language identification using prediction by partial matching (PPM)."""

import math
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from dailybars.llm import queries
from dailybars.llm.documents import training_sample
from dailybars.llm.language_id import identify_languages, train_languages
from tests.builders import collect_sorted
from tests.llm.corpus import documents, random_text

# Synthetic languages.
TRAINING_TEXTS = {"aa": "abracadabra abba cadabra é", "bb": "zyx zzy xyzzy àà"}


@pytest.fixture(scope="module")
def model(spark):
    docs = documents(spark, TRAINING_TEXTS.values())
    return train_languages(
        docs.withColumn("lang", F.lit(list(TRAINING_TEXTS))[F.col("doc_id")]), order=3
    )


def reference_bits(training_text, text, order):
    def extract_contexts(content):
        padded = b"\xff" * order + content.encode()
        return [
            ([padded[i - n : i] for n in range(order, -1, -1)], padded[i])
            for i in range(order, len(padded))
        ]

    counts_by_context = defaultdict(Counter)
    bits = 0.0
    for contexts, byte in extract_contexts(training_text):
        for context in contexts:
            counts_by_context[context][byte] += 1
    for contexts, byte in extract_contexts(text):
        excluded = set()
        for counts in filter(None, map(counts_by_context.get, contexts)):
            total = sum(
                count for symbol, count in counts.items() if symbol not in excluded
            ) + len(counts)
            bits -= math.log2(counts.get(byte, len(counts)) / total)
            if byte in counts:
                break
            excluded.update(counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


def test_code_lengths_match_bytewise_reference(model):
    texts = ["abra", "", "zzyzx cadé", None, "Q中", "a", ""]
    expected = [
        [
            reference_bits(training_text, text or "", 3)
            for training_text in TRAINING_TEXTS.values()
        ]
        for text in texts
    ]
    np.testing.assert_allclose(model.code_lengths(pa.array(texts)), expected)


@pytest.mark.parametrize("context", [b"abr", b"xab", b"qqq", b"\xff\xff\xff"])
def test_next_byte_probabilities_sum_to_one(model, context):
    assert np.exp2(
        -model.trees["aa"].bits((int.from_bytes(context) << 8) + np.arange(256))
    ).sum() == pytest.approx(1)


def test_prediction_uses_full_text_and_is_undetermined_without_letters(spark, model):
    docs = documents(spark, ["abra " * 500 + "xyzzy " * 5000, "12 ?", None])
    assert collect_sorted(identify_languages(docs, model), "doc_id", "lang_pred") == [
        (0, "bb"),
        (1, "und"),
        (2, "und"),
    ]


def test_accuracy_on_held_out_documents(spark, sample_dir):
    ground_truth_df = spark.read.parquet(str(Path(sample_dir) / "documents.parquet"))
    held_out_df = (
        queries.language_id(spark, sample_dir)
        .filter("held_out")
        .join(ground_truth_df, "doc_id")
    )
    assert held_out_df.selectExpr("avg(int(lang = lang_pred))").first()[0] > 0.97


def test_training_sample_respects_byte_budget_and_keeps_all_rare_label_rows(spark):
    docs = documents(spark, (random_text(seed, 50) for seed in range(1000))).withColumn(
        "label", F.col("doc_id") < 5
    )
    sizes_df = (
        training_sample(docs, 100_000)
        .groupBy("label")
        .agg(F.count("*"), F.sum(F.octet_length("text")))
    )
    (_, _, common_bytes), (_, n_rare, _) = collect_sorted(sizes_df)
    assert 40_000 < common_bytes <= 50_000 and n_rare == 5
