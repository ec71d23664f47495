"""Tests for the corpus CLI."""

import shlex

import numpy as np
import pytest

from dailybars.llm.cli import main
from dailybars.llm.documents import read_table
from dailybars.llm.token_files import read_token_files
from dailybars.llm.warc import read_index
from dailybars.llm.warc_pages import write_pages
from tests.builders import collect_sorted
from tests.llm.corpus import replace_words, random_text, tokenizer_path, write_corpus

BASE, END_ID = random_text(1, 200), 50256
# Synthetic inputs: a base text, a duplicate, a near-duplicate, a benchmark item, and a text with a literal end token.
TEXTS = [
    BASE,
    BASE.upper(),
    replace_words(BASE, 1, 1),
    random_text(4, 14),
    "one <|endoftext|> two",
]
TOKENIZE_ARGS = (
    f"--input ~/documents.parquet --end-id {END_ID} --output ~/out --tokenizer"
)


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands ~ to a corpus directory built from `TEXTS`."""
    corpus_dir = write_corpus(tmp_path, list(enumerate(TEXTS)))
    return lambda line: main(
        [arg.replace("~", corpus_dir) for arg in shlex.split(line)]
    )


@pytest.mark.parametrize(
    ("line", "doc_ids", "column"),
    [
        (
            "drop-toxic --training ~/documents.parquet --labels ~/labels.parquet",
            range(5),
            "text",
        ),
        ("drop-copies --keep largest", [1, 2, 3, 4], "text"),
        ("drop-near-copies --threshold 0.9", [0, 3, 4], "text"),
        ("decontaminate --benchmark ~/benchmark.parquet", [0, 1, 2, 4], "text"),
        ("languages --training ~/documents.parquet", range(5), "lang_pred"),
        ("licenses", range(5), "licenses"),
        ("perplexity --training ~/documents.parquet", range(5), "perplexity"),
    ],
)
def test_command_writes_expected_rows(spark, tmp_path, run, line, doc_ids, column):
    assert run(f"{line} --input ~/documents.parquet --output ~/out") == 0
    output_df = spark.read.parquet(str(tmp_path / "out"))
    assert column in output_df.columns and collect_sorted(output_df, "doc_id") == [
        (doc_id,) for doc_id in doc_ids
    ]


@pytest.mark.parametrize("command", ["pack", "write-tokens"])
def test_end_id_is_emitted_only_at_document_boundaries(spark, tmp_path, run, command):
    assert run(f"{command} {TOKENIZE_ARGS} {tokenizer_path('byte_bpe_50k.json')}") == 0
    output_dir = str(tmp_path / "out")
    output_df = (
        spark.read.parquet(output_dir)
        if command == "pack"
        else read_token_files(spark, output_dir)
    )
    ids = np.frombuffer(b"".join(row.ids for row in output_df.collect()), "<u4")
    assert np.count_nonzero(ids == END_ID) == len(TEXTS)


def test_indexes_valid_archives_and_reports_corrupt_ones(spark, tmp_path, run):
    write_pages(read_table(spark, str(tmp_path), "pages"), str(tmp_path / "crawl"))
    # Deliberately invalid archive.
    (tmp_path / "crawl" / "broken.warc.gz").write_bytes(b"junk")
    assert run("index-archives --input ~/crawl --output ~/out") == 0
    assert read_index(spark, str(tmp_path / "out")).count() == len(TEXTS)
    ((source,),) = collect_sorted(
        spark.read.parquet(str(tmp_path / "out" / "_refused")), "source"
    )
    assert source.endswith("broken.warc.gz")


def test_missing_input_or_overlapping_output_fails_without_side_effects(
    spark, tmp_path, run
):
    assert run("licenses --input ~/absent --output ~/out") == 1
    assert run("drop-copies --input ~/documents.parquet --output ~") == 1
    assert (
        read_table(spark, str(tmp_path), "documents").count() == len(TEXTS)
        and not (tmp_path / "out").exists()
    )
