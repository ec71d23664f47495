"""A hashed maximum-entropy language model with a class-factored softmax (Goodman, 2001; Mikolov et al., 2011).

A word is predicted as a class, a subclass and a leaf, each by a 16-way softmax. Frequent words get their
own leaf; rarer words share one in proportion to their exact counts. Each softmax uses those counts as a
prior, adjusted by n-gram and skip-gram features of the preceding words. All features hash into one weight
table, sized from the training token count. Word features use the word itself, even if it shares a leaf.

Training runs one epoch in a few synchronous steps. In each step, tasks compute the gradient for their
partition of the documents, Spark sums the gradients, and the updated weights are broadcast for the next step.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import reduce
from itertools import repeat
from operator import iadd

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dailybars.llm.arrays import (
    scatter_add_rows,
    aligned_zeros,
    split_batches,
    to_binary,
    to_bytes,
)
from dailybars.llm.documents import broadcast, stage
from dailybars.llm.vocabulary import (
    SMOOTHING,
    Vocabulary,
    WordClasses,
    count_tokens,
    split_tokens,
)
from dailybars.llm.words import HASH_MULTIPLIER, Words
from dailybars.operators.skew import skew_join
from dailybars.runtime.scratch import release

FAN_OUT, DEPTH = 16, 3
N_LEAVES = FAN_OUT**DEPTH

# Each feature is a tuple of (distance back, "word" or "subclass") pairs. In order: bigram, subclass
# bigram, trigram, and skip-grams over one and two words.
FEATURES = (
    ((1, "word"),),
    ((1, "subclass"),),
    ((1, "word"), (2, "word")),
    ((2, "word"),),
    ((3, "word"),),
)

# Number of most frequent words whose counts are broadcast. The rest are looked up with a join.
BROADCAST_WORDS = 1 << 18
# Each task emits a full count table, so its input scales with the table size at this token-to-slot ratio.
_TOKENS_PER_TASK = 4_000_000
_SLOTS_PER_TASK = 1 << 18
# Small enough for a batch's matrices to fit in the CPU cache.
_TOKENS_PER_BATCH = 4096
_ALL_CHOICES = np.ones((FAN_OUT, FAN_OUT), np.float32)
_GRADIENT_BLOCKS, _TASKS_PER_TEAM = 64, 1024
# Damps updates to weights with fewer events than this.
_DAMPING = 4.0
_MIN_TABLE_BITS, _SLOTS_PER_ROOT_TOKEN = 16, 32


@dataclass(frozen=True)
class HierarchicalSoftmax:
    """Model parameters for predicting leaves. Each level's `priors` and the `weights` have a column per child node."""

    classes: WordClasses
    priors: list[np.ndarray]
    weights: np.ndarray

    def __setstate__(self, state: dict) -> None:
        """Align each weight slot to a cache line on unpickling, since workers access the weights randomly."""
        weights = aligned_zeros(state["weights"].shape, state["weights"].dtype)
        weights[:] = state["weights"]
        self.__dict__.update(state, weights=weights)

    def log_lifts(self, tokens: Words) -> np.ndarray:
        """Return each text's log10 likelihood ratio of the context model to the unigram prior."""
        lifts = np.zeros(len(tokens.codes))
        for batch_slice, _, targets, prior, probs in self._predict(tokens):
            target_indices = np.arange(0, prior.size, FAN_OUT) + targets
            lifts[batch_slice] += np.log10(
                probs.take(target_indices) / prior.take(target_indices)
            )
        return np.add.reduceat(lifts, tokens.bounds[:-1])

    def add_counts(
        self, tokens: Words, observed: np.ndarray, expected: np.ndarray
    ) -> None:
        """Accumulate each weight's observed and expected event counts in place. Their difference is the gradient."""
        prob_sums = aligned_zeros(expected.shape, np.float32)
        events = []
        for _, slots, targets, _, probs in self._predict(tokens):
            scatter_add_rows(prob_sums, slots, probs)
            events.append(
                (slots * FAN_OUT + targets).astype(np.min_scalar_type(observed.size))
            )
        expected += prob_sums
        # Sort the events so the table is updated in one sequential pass.
        events = np.concatenate(events, axis=None)
        events.sort()
        np.add.at(observed.ravel(), events, observed.dtype.type(1))

    def _predict(self, tokens: Words) -> Iterator[tuple]:
        """Yield (token slice, weight slots, targets, priors, predicted probabilities) for each batch and level."""
        leaves = (
            self.classes.leaves(tokens.vocabulary).astype(np.int16).take(tokens.codes)
        )
        contexts = _context_hashes(tokens, leaves)
        hash_shift = np.uint64(65 - len(self.weights).bit_length())
        for start in range(0, len(leaves), _TOKENS_PER_BATCH):
            batch_slice = slice(start, start + _TOKENS_PER_BATCH)
            for level, priors in enumerate(self.priors):
                paths = leaves[batch_slice] // FAN_OUT ** (DEPTH - 1 - level)
                nodes = paths // FAN_OUT
                slots = contexts[:, batch_slice] + (nodes * DEPTH + level).astype(
                    np.uint64
                )
                slots *= HASH_MULTIPLIER
                slots >>= hash_shift
                slots, prior = slots.view(np.int64), priors.take(nodes, axis=0)
                scores = reduce(
                    iadd, (self.weights.take(slot, axis=0) for slot in slots)
                )
                np.exp(scores, out=scores)
                scores *= prior
                scores /= scores @ _ALL_CHOICES
                yield batch_slice, slots, paths - nodes * FAN_OUT, prior, scores


@dataclass(frozen=True)
class MaxEntModel:
    """A trained model: exact word counts, their smoothed total, and the hierarchical softmax over word classes."""

    vocabulary: Vocabulary
    total_mass: float
    softmaxes: HierarchicalSoftmax


def train_maxent(
    docs: DataFrame, steps: int = 6, table_bits: int | None = None
) -> MaxEntModel:
    """Train on every token of every row, including duplicate rows. The weight table has `2**table_bits` slots.

    By default the table scales with the square root of the token count, as vocabulary size does (Heaps' law).
    Documents are assigned to steps by a hash of id and text, so the model does not depend on partitioning.
    """
    if table_bits is not None and table_bits < 2:
        raise ValueError("table_bits must be at least 2")
    vocabulary = count_tokens(docs)
    table_bits = table_bits or _table_bits(vocabulary.n_tokens)
    classes = WordClasses(
        sorted(vocabulary.most_frequent(N_LEAVES // 2 - 1)["word"].to_pylist())
    )
    masses = classes.masses(vocabulary, N_LEAVES)
    priors = []
    for level in range(DEPTH):
        children = masses.reshape(FAN_OUT**level, FAN_OUT, -1).sum(axis=2)
        priors.append(
            (children / children.sum(axis=1, keepdims=True).clip(min=SMOOTHING)).astype(
                np.float32
            )
        )

    softmaxes = HierarchicalSoftmax(
        classes, priors, np.zeros((1 << table_bits, FAN_OUT), np.float32)
    )
    for step in range(steps):
        step_docs = docs.filter(
            F.pmod(F.xxhash64("doc_id", "text"), F.lit(steps)) == step
        ).select("text")
        n_tasks = _num_gradient_tasks(vocabulary.n_tokens // steps, table_bits)
        observed, expected = _event_counts(step_docs, softmaxes, n_tasks)
        # Diagonal Newton step, divided by the feature count because all features affect the same prediction.
        update = (
            (observed - expected)
            / ((observed + expected) / 2 + _DAMPING)
            / len(FEATURES)
        )
        softmaxes = replace(softmaxes, weights=softmaxes.weights + update)
    return MaxEntModel(vocabulary, float(masses.sum()), softmaxes)


def score_maxent(docs: DataFrame, model: MaxEntModel) -> DataFrame:
    """Return each row's `doc_id`, `n_tokens`, `n_known`, `base_score`, `score` and `perplexity`.

    Tokens are the words plus an end token, so a null or empty text has one. `n_known` counts those seen in training.
    `score` is the text's log10 probability under the model. `base_score` is its log10 probability under the
    smoothed unigram counts, with all out-of-vocabulary words treated as one token.
    """
    vocabulary = model.vocabulary
    partial_scores = stage(
        _score_map_side(docs, model).withColumn("row", F.monotonically_increasing_id())
    )
    rare_df = skew_join(
        partial_scores.select("row", F.explode("rare_words").alias("word")),
        vocabulary.counts,
        ["word"],
    )
    rare_df = rare_df.groupBy("row").agg(
        F.count("*").alias("n_rare"),
        F.sum(F.log10(F.col("n") / SMOOTHING + 1)).alias("rare_familiarity"),
    )

    def unigram_score(total_mass: float) -> Column:
        oov_score = F.col("n_tokens") * math.log10(SMOOTHING / total_mass)
        return oov_score + F.col("familiarity") + F.zeroifnull("rare_familiarity")

    scored = partial_scores.join(rare_df, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_frequent") + F.zeroifnull("n_rare")).alias("n_known"),
        unigram_score(vocabulary.n_tokens + SMOOTHING * (vocabulary.n_words + 1)).alias(
            "base_score"
        ),
        (unigram_score(model.total_mass) + F.col("lift")).alias("score"),
    )
    return scored.withColumn(
        "perplexity", F.pow(10.0, -F.col("score") / F.col("n_tokens"))
    )


def _table_bits(n_tokens: int) -> int:
    return max(
        round(math.log2(_SLOTS_PER_ROOT_TOKEN * math.sqrt(n_tokens + 1))),
        _MIN_TABLE_BITS,
    )


def _num_gradient_tasks(n_tokens: int, table_bits: int) -> int:
    """Return a task count that keeps shuffle volume proportional to the token count, regardless of table size."""
    return n_tokens * _SLOTS_PER_TASK // (_TOKENS_PER_TASK << table_bits) + 1


def _context_hashes(tokens: Words, leaves: np.ndarray) -> np.ndarray:
    """Hash each token's preceding context, one row per feature. Context before the start of a text is zero-padded."""
    subclass_hashes = np.random.PCG64(0).random_raw(N_LEAVES // FAN_OUT)
    hashes = {
        "word": tokens.hashes(),
        "subclass": subclass_hashes.take(leaves // FAN_OUT),
    }
    positions = np.arange(len(leaves)) - np.repeat(
        tokens.bounds[:-1], np.diff(tokens.bounds)
    )
    contexts = np.repeat(
        np.random.PCG64(1).random_raw((len(FEATURES), 1)), len(leaves), axis=1
    )
    for context, feature in zip(contexts, FEATURES):
        for distance, kind in feature:
            shifted = context[distance:]
            np.bitwise_xor(
                shifted,
                hashes[kind][:-distance],
                out=shifted,
                where=positions[distance:] >= distance,
            )
            context *= HASH_MULTIPLIER
    return contexts


def _event_counts(
    docs: DataFrame, softmaxes: HierarchicalSoftmax, n_tasks: int
) -> np.ndarray:
    """Compute the observed and expected event counts for all weights.

    Per-task tables are summed block by block with a tree aggregation: within groups of tasks, then across groups.
    """
    softmaxes_bc = broadcast(docs.sparkSession, softmaxes)
    shape = (2, *softmaxes.weights.shape)

    def count_events(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        observed, expected = (
            np.zeros(shape[1:], dtype) for dtype in (np.uint32, np.float64)
        )
        for batch in split_batches(batches):
            softmaxes_bc.value.add_counts(
                split_tokens(batch["text"]), observed, expected
            )
        counts = np.stack([observed, expected], dtype=np.float32)
        bounds = np.arange(_GRADIENT_BLOCKS + 1) * (counts.size // _GRADIENT_BLOCKS)
        group_ids = np.full(
            _GRADIENT_BLOCKS, TaskContext.get().partitionId() // _TASKS_PER_TEAM
        )
        packed = to_binary(counts.ravel(), bounds)
        yield pa.record_batch(
            {"start": bounds[:-1], "team": group_ids, "counts": packed}
        )

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for batch in batches:
            total += (
                to_bytes(batch["counts"])[0]
                .view(np.float32)
                .reshape(len(batch), -1)
                .sum(axis=0, dtype=np.float64)
            )
        yield batch[:1].drop_columns("counts").append_column(
            "counts", pa.array([total.astype(np.float32).tobytes()])
        )

    schema = "start bigint, team bigint, counts binary"
    sums = (
        docs.coalesce(n_tasks)
        .mapInArrow(count_events, schema)
        .groupBy("start", "team")
        .applyInArrow(merge, schema)
    )
    blocks = stage(
        sums.groupBy("start").applyInArrow(merge, schema)
        if n_tasks > _TASKS_PER_TEAM
        else sums
    )
    packed, _ = to_bytes(blocks.toArrow().sort_by("start")["counts"].combine_chunks())
    release(blocks)
    softmaxes_bc.destroy()
    return (
        packed.view(np.float32).reshape(shape)
        if packed.size
        else np.zeros(shape, np.float32)
    )


def _score_map_side(docs: DataFrame, model: MaxEntModel) -> DataFrame:
    """Compute partial scores without a shuffle, and list the `rare_words` whose counts still need a lookup.

    `familiarity` is the log10 likelihood ratio of the frequent tokens to out-of-vocabulary tokens.
    """
    frequent_counts = dict(
        zip(*model.vocabulary.most_frequent(BROADCAST_WORDS).to_pydict().values())
    )
    model_bc = broadcast(docs.sparkSession, (model.softmaxes, frequent_counts))

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        softmaxes, word_counts = model_bc.value
        for batch in split_batches(batches):
            tokens = split_tokens(batch["text"])
            words = tokens.vocabulary.to_numpy(zero_copy_only=False)
            counts = np.fromiter(
                map(word_counts.get, words, repeat(0)), np.int64, len(words)
            )[tokens.codes]
            rare_idx = np.flatnonzero(counts == 0)
            rare_bounds = np.searchsorted(rare_idx, tokens.bounds)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_tokens": np.diff(tokens.bounds),
                    "n_frequent": np.diff(tokens.bounds - rare_bounds),
                    "familiarity": np.add.reduceat(
                        np.log10(counts / SMOOTHING + 1), tokens.bounds[:-1]
                    ),
                    "lift": softmaxes.log_lifts(tokens),
                    "rare_words": pa.ListArray.from_arrays(
                        rare_bounds, tokens.vocabulary.take(tokens.codes[rare_idx])
                    ),
                }
            )

    base_schema = "doc_id bigint, n_tokens bigint, n_frequent bigint"
    schema = f"{base_schema}, familiarity double, lift double, rare_words array<binary>"
    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        score_batches, schema
    )
