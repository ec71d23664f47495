"""Language identification using prediction by partial matching (PPM; Cleary and Witten, 1984; Moffat, 1990).

Each language has a tree of byte contexts. A byte is encoded in the longest context in which it was observed,
after escaping from every longer one, and a text is assigned the language with the shortest code length.
The model is static, so a byte's cost depends only on its preceding context. Each task therefore
scores each distinct n-gram only once per batch.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dailybars.llm.arrays import slice_by_bytes, split_batches, to_bytes
from dailybars.llm.documents import broadcast, prepare_workers, training_sample
from dailybars.runtime.scratch import release

UNDETERMINED = "und"
# This byte never occurs in valid UTF-8, so it is safe to use as start-of-text padding.
_START_PADDING_BYTE = 0xFF


@dataclass(frozen=True)
class _ContextLevel:
    """Statistics for one context length. Each n-gram packs a context and its next byte into a big-endian integer."""

    grams: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    totals: np.ndarray
    n_followers: np.ndarray
    # Total count of each context's successor bytes in the next shorter context, which excludes them after an escape.
    excluded: np.ndarray


class ContextTree:
    """PPM statistics for one language. A context's escape count is its number of distinct successors (method C)."""

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray, order: int):
        self.levels: list[_ContextLevel] = []
        for length in range(order + 1):
            suffixes, suffix_indices = np.unique(
                _last_bytes(ngrams, length + 1), return_inverse=True
            )
            suffix_counts = np.bincount(suffix_indices, counts)
            contexts, context_indices = np.unique(suffixes >> 8, return_inverse=True)
            lower_order_counts = np.zeros(len(suffixes))
            if length:
                lower_level = self.levels[-1]
                lower_order_counts = lower_level.counts[
                    np.searchsorted(lower_level.grams, _last_bytes(suffixes, length))
                ]
            context_stats = (
                np.bincount(context_indices, weights)
                for weights in (suffix_counts, None, lower_order_counts)
            )
            self.levels.append(
                _ContextLevel(suffixes, suffix_counts, contexts, *context_stats)
            )

    def bits(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the exact code length, in bits, of each n-gram's last byte."""
        bits, excluded_counts, n_excluded = (np.zeros(len(ngrams)) for _ in range(3))
        pending = np.ones(len(ngrams), bool)
        for length, level in reversed(list(enumerate(self.levels))):
            rows = np.flatnonzero(pending)
            context_indices, context_found = _search_sorted(
                level.contexts, _last_bytes(ngrams[rows] >> 8, length)
            )
            rows = rows[context_found]
            context_indices = context_indices[context_found]
            ngram_indices, ngram_found = _search_sorted(
                level.grams, _last_bytes(ngrams[rows], length + 1)
            )
            escape_counts = level.n_followers[context_indices]
            total_counts = (
                level.totals[context_indices] - excluded_counts[rows] + escape_counts
            )
            bits[rows] += np.log2(
                total_counts
                / np.where(ngram_found, level.counts[ngram_indices], escape_counts)
            )
            excluded_counts[rows], n_excluded[rows] = (
                level.excluded[context_indices],
                escape_counts,
            )
            pending[rows[ngram_found]] = False
        bits[pending] += np.log2(256 - n_excluded[pending])
        return bits


@dataclass(frozen=True)
class LanguageModel:
    """One context tree per language, in alphabetical order. Contexts are at most `order` bytes long."""

    order: int
    trees: dict[str, ContextTree]

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return code lengths in bits, with one row per text and one column per language."""
        ngrams, offsets = _byte_grams(texts, self.order)
        encoded = pa.array(ngrams).dictionary_encode()
        unique_ngrams = encoded.dictionary.to_numpy()
        codes = encoded.indices.to_numpy()
        lengths = np.zeros((len(texts), len(self.trees)))
        nonempty_rows = np.flatnonzero(np.diff(offsets))
        for lang_idx, tree in enumerate(self.trees.values()):
            lengths[nonempty_rows, lang_idx] = np.add.reduceat(
                tree.bits(unique_ngrams).take(codes), offsets[nonempty_rows]
            )
        return lengths


def train_languages(
    labelled_df: DataFrame, order: int = 4, max_training_bytes: int = 16 << 20
) -> LanguageModel:
    """Train a model on the `text` and `lang` columns, skipping null languages and counting duplicates once.

    At most `max_training_bytes` of text are used, split evenly across languages. This also bounds the
    model size, which is at most one entry per training byte and context length.
    """
    if not 0 <= order <= 6:
        raise ValueError("order must be between 0 and 6")

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            for label in batch["label"].unique():
                ngrams, _ = _byte_grams(
                    batch["text"].filter(pc.equal(batch["label"], label)), order
                )
                ngrams, counts = np.unique(ngrams, return_counts=True)
                yield pa.record_batch(
                    {
                        "label": pa.repeat(label, len(ngrams)),
                        "gram": ngrams,
                        "n": counts,
                    }
                )

    prepare_workers(labelled_df.sparkSession)
    sample_df = training_sample(
        labelled_df.select("doc_id", "text", F.col("lang").alias("label")),
        max_training_bytes,
    )
    partial_counts_df = sample_df.mapInArrow(
        count_ngrams, "label string, gram bigint, n bigint"
    )
    counts = (
        partial_counts_df.groupBy("label", "gram").agg(F.sum("n").alias("n")).toArrow()
    )
    release(sample_df)
    trees = {}
    for label in sorted(counts["label"].unique().to_pylist()):
        label_counts = counts.filter(pc.field("label") == label)
        trees[label] = ContextTree(
            label_counts["gram"].to_numpy(), label_counts["n"].to_numpy(), order
        )
    return LanguageModel(order, trees)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, `lang_pred`, `score` (posterior probability) and `bits` (code length) for each row.

    The prior is uniform, and ties are broken alphabetically. Texts that are null or contain no letters get
    `und`, a score of 0 and null `bits`, as do all texts if the model has no languages.
    """
    broadcast_model = broadcast(docs.sparkSession, model)

    @F.arrow_udf("lang_pred string, score double, bits double")
    def predict_language(texts: pa.Array) -> pa.Array:
        lengths = np.vstack(
            [
                broadcast_model.value.code_lengths(texts[chunk])
                for chunk in slice_by_bytes(texts)
            ]
        )
        min_lengths = lengths.min(axis=1)
        posterior = 1 / np.exp2(min_lengths[:, None] - lengths).sum(axis=1)
        languages = pa.array(list(broadcast_model.value.trees)).take(
            lengths.argmin(axis=1)
        )
        return pa.StructArray.from_arrays(
            [languages, posterior, min_lengths], ["lang_pred", "score", "bits"]
        )

    prediction = F.struct(
        F.lit(UNDETERMINED).alias("lang_pred"),
        F.lit(0.0).alias("score"),
        F.lit(None).cast("double").alias("bits"),
    )
    if model.trees:
        prediction = F.when(
            F.col("text").rlike(r"\p{L}"), predict_language("text")
        ).otherwise(prediction)
    return docs.select("doc_id", prediction.alias("guess")).select("doc_id", "guess.*")


def _byte_grams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return one packed n-gram per byte (the byte and the `order` bytes before it), and the text offsets."""
    data, offsets = to_bytes(texts)
    start_offsets = offsets[:-1][np.diff(offsets) > 0]
    ngrams = np.zeros((len(data), 8), np.uint8)
    ngrams[:, 0] = data
    for lag in range(1, order + 1):
        data = np.roll(data, 1)
        data[start_offsets] = _START_PADDING_BYTE
        ngrams[:, lag] = data
    return ngrams.view("<i8").ravel(), offsets


def _last_bytes(ngrams: np.ndarray, n_bytes: int) -> np.ndarray:
    return ngrams & ((1 << 8 * n_bytes) - 1)


def _search_sorted(
    keys: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each value's index in the sorted `keys`, and a mask of the values that were found."""
    indices = np.searchsorted(keys, values).clip(max=len(keys) - 1)
    return indices, keys[indices] == values
