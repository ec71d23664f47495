"""Exact token counts of a corpus, and the word classes that a language model predicts."""

from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dailybars.llm.arrays import lookup_indices, split_batches, to_bytes
from dailybars.llm.documents import prepare_workers, stage
from dailybars.llm.words import WHITESPACE_TABLE, Words, split_words

# End-of-text token. Words are never empty, so it cannot collide with one.
END = b""
# Additive smoothing applied to every count, including the zero count of an unknown word.
SMOOTHING = 0.5
_MAX_FREQUENT_WORD_BYTES = 64
_PREFIX_MASKS = np.array(
    [2**64 - 256 ** (8 - length) for length in range(9)], np.uint64
)


def split_tokens(texts: pa.Array) -> Words:
    """Lowercase A-Z, split on ASCII whitespace, and append an `END` token to each text."""
    words = split_words(texts, WHITESPACE_TABLE)
    return Words(
        pa.concat_arrays([words.vocabulary, pa.array([END])]),
        np.insert(words.codes, words.bounds[1:], len(words.vocabulary)),
        words.bounds + np.arange(len(words.bounds)),
    )


@dataclass(frozen=True)
class Vocabulary:
    """Every `word` and its count `n`. The table grows with the corpus, so it is not collected to the driver."""

    counts: DataFrame
    n_tokens: int
    n_words: int

    def most_frequent(self, limit: int) -> pa.Table:
        """Return up to `limit` short words and their counts, most frequent first. Ties across the limit are dropped."""
        short_words = self.counts.filter(F.length("word") <= _MAX_FREQUENT_WORD_BYTES)
        histogram = (
            short_words.groupBy("n")
            .count()
            .orderBy(F.desc("n"))
            .limit(limit + 1)
            .toArrow()
        )
        excluded_counts = histogram["n"].to_numpy()[
            np.cumsum(histogram["count"]) > limit
        ]
        top_words = short_words.filter(
            F.col("n") > int(excluded_counts.max(initial=0))
        ).toArrow()
        return top_words.sort_by([("n", "descending"), ("word", "ascending")])


def count_tokens(docs: DataFrame) -> Vocabulary:
    """Count token occurrences across all rows."""

    def count_per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            tokens = split_tokens(batch["text"])
            yield pa.record_batch(
                {"word": tokens.vocabulary, "n": np.bincount(tokens.codes)}
            )

    prepare_workers(docs.sparkSession)
    batch_counts = docs.select("text").mapInArrow(
        count_per_batch, "word binary, n bigint"
    )
    counts = stage(batch_counts.groupBy("word").agg(F.sum("n").alias("n")))
    return Vocabulary(
        counts, *counts.select(F.zeroifnull(F.sum("n")), F.count("*")).first()
    )


@dataclass(frozen=True)
class WordClasses:
    """Maps words to leaves in sort order. Each anchor has its own leaf; words between adjacent anchors share one."""

    anchors: list[bytes]

    def leaves(self, words: pa.Array) -> np.ndarray:
        """Return each word's leaf index. Compare 8-byte prefixes first, and full words only on a tie with an anchor."""
        anchors = pa.array(self.anchors, words.type)
        anchor_prefixes = _prefixes(anchors)
        word_prefixes = _prefixes(words)
        ranks = np.searchsorted(anchor_prefixes, word_prefixes)
        ties = np.flatnonzero(
            np.append(anchor_prefixes, np.uint64(0))[ranks] == word_prefixes
        )
        leaves, tied_words = 2 * ranks, words.take(ties)
        exact_ranks = map(
            partial(bisect_left, self.anchors),
            tied_words.to_numpy(zero_copy_only=False),
        )
        leaves[ties] = 2 * np.fromiter(exact_ranks, np.int64, len(ties)) + (
            lookup_indices(tied_words, anchors) >= 0
        )
        return leaves

    def masses(self, vocabulary: Vocabulary, n_leaves: int) -> np.ndarray:
        """Return the smoothed count of each leaf. Each shared leaf also reserves mass for one unknown word."""

        def sum_masses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            masses = np.zeros(n_leaves)
            for batch in batches:
                masses += np.bincount(
                    self.leaves(batch["word"]),
                    batch["n"].to_numpy() + SMOOTHING,
                    n_leaves,
                )
            yield pa.record_batch(
                {"leaf": np.flatnonzero(masses), "mass": masses[masses > 0]}
            )

        partition_masses = vocabulary.counts.mapInArrow(
            sum_masses, "leaf bigint, mass double"
        )
        observed = (
            partition_masses.groupBy("leaf").agg(F.sum("mass").alias("mass")).toArrow()
        )
        masses = np.zeros(n_leaves)
        masses[: 2 * len(self.anchors) + 1 : 2] = SMOOTHING
        masses[observed["leaf"].to_numpy()] += observed["mass"].to_numpy()
        return masses


def _prefixes(words: pa.Array) -> np.ndarray:
    """Encode each word's first eight bytes, zero-padded, as an integer that preserves their sort order."""
    data, offsets = to_bytes(words)
    windows = np.ndarray(len(data) + 1, ">u8", data.tobytes() + bytes(8), strides=1)
    return windows[offsets[:-1]] & _PREFIX_MASKS.take(np.diff(offsets), mode="clip")
