"""Builders for small test corpora. All texts, labels and pages are synthetic."""

import os
import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

# Column names that collide with the operators' internal columns.
CLASHING_COLUMNS = (
    "row",
    "row_key",
    "place",
    "size",
    "label",
    "toxic",
    "found",
    "content",
    "slice",
    "score",
    "a.b",
)


def documents(
    spark: SparkSession,
    texts: Iterable[str | None],
    ids: Iterable[int | None] | None = None,
) -> DataFrame:
    """Create a documents DataFrame, with sequential IDs from 0 unless `ids` is given."""
    texts = pa.array(texts, pa.string())
    doc_ids = pa.array(range(len(texts)) if ids is None else ids, pa.int64())
    return spark.createDataFrame(pa.table({"doc_id": doc_ids, "text": texts}))


def random_text(seed: int, n_words: int, vocabulary: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def replace_words(text: str, seed: int, n_edits: int) -> str:
    """Replace `n_edits` randomly chosen words with unique tokens."""
    words, rng = text.split(), random.Random(seed)
    for pos in rng.sample(range(len(words)), n_edits):
        words[pos] = f"edit{seed}x{pos}"
    return " ".join(words)


def tokenizer_path(name: str) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"]) / name)


def edge_case_documents() -> list[tuple[int | None, str | None]]:
    """Return rows covering nulls, blanks, case variants, very long texts, duplicate rows, and duplicate or null IDs."""
    base = random_text(1, 200)
    long = random_text(2, 30_000)
    texts = [
        None,
        "",
        "",
        " \t\n",
        "...",
        "one",
        "ONE",
        "École",
        "école",
        "a b c",
        "A\tb\nc",
    ]
    texts += ["\x00 \u00a0\u2003 中文 😀"]
    texts += [
        base,
        base.upper(),
        replace_words(base, 1, 1),
        replace_words(base, 2, 40),
        long,
        replace_words(long, 3, 5),
    ]
    texts += [
        f"{random_text(3, 50)}, {random_text(4, 14)}! {random_text(5, 30)}",
        "Released under the MIT License.\n" + random_text(6, 20),
    ]
    texts += ["copyright" + " " * 100_000, "x" * 100_000, "b c " * 20_000]
    boundary_rows = [(-(2**63), "lowest id"), (2**63 - 1, "highest id")]
    return [
        *enumerate(texts),
        (12, base),
        (12, "same id, other text"),
        (None, base),
        (None, "no id"),
        *boundary_rows,
    ]


def write_corpus(output_dir: Path, rows: list[tuple[int | None, str | None]]) -> str:
    """Write the four corpus tables derived from `rows`, adding `CLASHING_COLUMNS`, and return the directory."""
    ids = pa.array([row[0] for row in rows], pa.int64())
    texts = pa.array([row[1] for row in rows], pa.string())

    def cycle_values(values: list, dtype: pa.DataType) -> pa.Array:
        return pa.array([values[i % len(values)] for i in range(len(rows))], dtype)

    tables = {
        "documents": {
            "doc_id": ids,
            "text": texts,
            "lang": cycle_values(["en", None, "fr"], pa.string()),
        },
        "pages": {
            "page_id": ids,
            "url": cycle_values(["http://a.example/é x\r\n", None, ""], pa.string()),
            "html": texts,
        },
        "labels": {
            "doc_id": ids,
            "toxic": cycle_values([0, 0, None, 0, 1], pa.int32()),
        },
        "benchmark": {
            "item_id": cycle_values([2, 10, 3, 4, None], pa.int64()),
            "text": cycle_values(
                [random_text(4, 14), random_text(4, 11), None, "?", "B, c"], pa.string()
            ),
        },
    }
    for name, columns in tables.items():
        extra_columns = {
            name: cycle_values(["x", None], pa.string())
            for name in CLASHING_COLUMNS
            if name not in columns
        }
        pq.write_table(
            pa.table(columns | extra_columns), output_dir / f"{name}.parquet"
        )
    return str(output_dir)
