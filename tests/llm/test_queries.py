"""Tests for all corpus queries against SQL or Python references on sample, edge-case and empty tables."""

import math
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from tokenizers import Tokenizer

from dailybars.llm import queries, sql
from tests.comparison import assert_matches, run_sql
from tests.llm.corpus import tokenizer_path
from tests.test_lost_executors import simulate_executor_loss

REFERENCE_SQL = {
    queries.benchmark_contamination: sql.CONTAMINATION,
    queries.warc_round_trip: sql.ARCHIVED_PAGES,
    queries.jaccard_components: sql.SHINGLE_COMPONENTS,
    queries.exact_dedup: sql.EXACT_DUPLICATES,
}


def read_rows(corpus, table="documents"):
    return pq.read_table(Path(corpus) / f"{table}.parquet").to_pylist()


def assign_fold(doc_id, n_folds):
    return None if doc_id is None else zlib.crc32(str(doc_id).encode()) % n_folds


def encode_corpus(corpus, tokenizer_name, end_id):
    tokenizer = Tokenizer.from_file(tokenizer_path(tokenizer_name))
    for row in read_rows(corpus):
        yield row["doc_id"], [
            *tokenizer.encode(row["text"] or "", add_special_tokens=False).ids,
            end_id,
        ]


def checksum(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, corpus, query):
    assert_matches(query(spark, corpus), run_sql(corpus, REFERENCE_SQL[query]))


@pytest.mark.parametrize(
    "query",
    [queries.jaccard_components, queries.exact_dedup],
    ids=lambda query: query.__name__,
)
def test_query_tolerates_executor_loss_before_each_write(
    spark, odd_corpus, monkeypatch, query
):
    original_write = DataFrameWriter.parquet
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda *args: simulate_executor_loss(spark) or original_write(*args),
    )
    assert_matches(query(spark, odd_corpus), run_sql(odd_corpus, REFERENCE_SQL[query]))


def test_predicts_known_language_unless_text_has_no_letters(spark, corpus):
    rows = read_rows(corpus)
    result = queries.language_id(spark, corpus).collect()
    expected = Counter(
        (row["doc_id"], any(map(str.isalpha, row["text"] or ""))) for row in rows
    )
    assert Counter((row.doc_id, row.lang_pred != "und") for row in result) == expected
    assert {row.lang_pred for row in result} <= {
        "und",
        *(row["lang"] for row in rows),
    } - {None}
    assert all(
        0 <= row.score <= 1 and row.held_out == (assign_fold(row.doc_id, 3) == 1)
        for row in result
    )


def test_every_row_gets_a_toxicity_score(spark, corpus):
    result = queries.toxicity_scores(spark, corpus).collect()
    assert Counter(row.doc_id for row in result) == Counter(
        row["doc_id"] for row in read_rows(corpus)
    )
    for row in result:
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
        assert row.held_out == (assign_fold(row.doc_id, 5) == 0)


def test_license_scan_flags_rows_with_license_notice(spark, corpus):
    notice = "Released under the MIT License."
    expected = (
        (row["doc_id"], notice in (row["text"] or "").split("\n"))
        for row in read_rows(corpus)
    )
    actual = (
        (row.doc_id, "MIT" in row.licenses.split(","))
        for row in queries.license_scan(spark, corpus).collect()
    )
    assert Counter(actual) == Counter(expected)


def test_chunks_cover_every_token_once_and_fill_windows_without_gaps(spark, corpus):
    chunks = queries.packed_sequences(spark, corpus).collect()
    unmatched = defaultdict(list)
    windows = defaultdict(list)
    for chunk in chunks:
        unmatched[chunk.doc_id, chunk.doc_tokens, chunk.start].append(chunk)
        windows[chunk.sequence_id].append((chunk.offset, chunk.length))
    for doc_id, ids in encode_corpus(corpus, "byte_bpe_50k.json", 0):
        start = 0
        while start < len(ids):
            chunk = unmatched[doc_id, len(ids), start].pop()
            assert chunk.ids_crc32 == checksum(ids[start : start + chunk.length])
            start += chunk.length
        assert start == len(ids)
    assert not any(unmatched.values())

    assert sorted(windows) == list(range(len(windows)))
    for sequence_id, spans in windows.items():
        offsets, lengths = zip(*sorted(spans))
        assert list(offsets) == np.cumsum([0, *lengths[:-1]]).tolist()
        assert (1 if sequence_id == len(windows) - 1 else 1016) <= sum(lengths) <= 1024


def test_token_files_round_trip_all_documents_in_order(spark, corpus):
    result = queries.token_file_round_trip(spark, corpus).orderBy("start").collect()
    expected = Counter(
        (doc_id, len(ids), checksum(ids))
        for doc_id, ids in encode_corpus(corpus, "word_bpe_49k.json", 1)
    )
    assert (
        Counter((row.doc_id, row.n_tokens, row.ids_crc32) for row in result) == expected
    )
    assert [row.start for row in result] == np.cumsum(
        [0, *(row.n_tokens for row in result)]
    )[:-1].tolist()
    assert result == sorted(
        result, key=lambda row: -math.inf if row.doc_id is None else row.doc_id
    )


def test_token_counts_and_base_scores_are_exact(spark, corpus, monkeypatch):
    monkeypatch.setattr("dailybars.llm.maxent.BROADCAST_WORDS", 50)
    tokenized_docs = [
        (row["doc_id"], [*(row["text"] or "").encode().lower().split(), None])
        for row in read_rows(corpus)
    ]
    counts = Counter(
        token
        for doc_id, tokens in tokenized_docs
        if assign_fold(doc_id, 5) != 1
        for token in tokens
    )
    total = counts.total() + 0.5 * (len(counts) + 1)
    expected = sorted(
        (str(doc_id), len(tokens), sum(map(counts.__contains__, tokens)))
        + (sum(math.log10((counts[token] + 0.5) / total) for token in tokens),)
        for doc_id, tokens in tokenized_docs
    )
    result = queries.maxent_scores(spark, corpus).collect()
    actual = sorted(
        (str(row.doc_id), row.n_tokens, row.n_known, row.base_score) for row in result
    )
    assert actual == [pytest.approx(row) for row in expected]
    for row in result:
        assert (row.train_tokens, row.held_out) == (
            counts.total(),
            assign_fold(row.doc_id, 5) == 1,
        )
        assert -math.inf < row.score < 0
