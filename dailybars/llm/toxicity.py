"""A toxicity classifier with counterfactual pairing (Garg et al., 2019).

Each distinct unigram, stem and bigram in a text has a non-negative weight. Their sum is the evidence,
and the score is `1 - exp(-evidence)`. An insult therefore contributes the same amount regardless of
text length, and padding cannot lower the score.

Abusive text often names the group it targets, so a naive classifier learns to flag identity terms. To
counter this, each labelled sentence with an identity term is paired with counterfactuals that use
another term or a neutral word, and the squared difference in evidence is added to the loss. Spark
extracts the features and aggregates those differences; the driver fits every feature associated with
toxicity, and the L1 penalty determines which weights stay non-zero.
"""

import re
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dailybars.llm.arrays import (
    slice_by_bytes,
    segment_ids,
    lookup_indices,
    split_batches,
    sorted_distinct,
    to_bytes,
)
from dailybars.llm.documents import broadcast, prepare_workers, stage, training_sample
from dailybars.llm.jaccard_join import near_duplicate_groups
from dailybars.llm.words import PUNCTUATION_TABLE, HASH_MULTIPLIER, split_words
from dailybars.runtime.scratch import release

THRESHOLD = 0.5

# Interchangeable English identity terms, keyed by a neutral word that can replace any of them.
IDENTITY_TERMS = {
    "people": (
        *("women", "men", "girls", "boys", "gays", "lesbians"),
        *(
            "muslims",
            "christians",
            "jews",
            "hindus",
            "buddhists",
            "sikhs",
            "catholics",
            "atheists",
        ),
        *(
            "africans",
            "americans",
            "arabs",
            "asians",
            "europeans",
            "latinos",
            "mexicans",
            "immigrants",
            "refugees",
        ),
    ),
    "person": ("woman", "man", "girl", "boy", "jew", "immigrant", "refugee"),
    "ordinary": (
        *(
            "female",
            "male",
            "transgender",
            "nonbinary",
            "gay",
            "lesbian",
            "bisexual",
            "queer",
            "heterosexual",
        ),
        *(
            "muslim",
            "christian",
            "jewish",
            "hindu",
            "buddhist",
            "sikh",
            "catholic",
            "atheist",
        ),
        *(
            "black",
            "white",
            "african",
            "american",
            "arab",
            "asian",
            "chinese",
            "european",
            "indian",
            "mexican",
        ),
        *("blind", "deaf", "disabled", "autistic", "elderly"),
    ),
}

_STEM_BYTES = (4, 5, 6)
_MIN_TOXIC_TEXTS = 2
_TOLERANCE = 1e-7
_LEAST_WEIGHT = 1e-12
_NEGLIGIBLE_WEIGHT = 1e-3
_FIRST_WEIGHT, _FIRST_ENTRANTS = 0.01, 256


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted feature hashes, their weights, and the `baseline` (intercept) added to every text's evidence."""

    features: np.ndarray
    weights: np.ndarray
    baseline: float

    def score(self, spark: SparkSession, text: Column) -> Column:
        """Return the probability that a text is toxic. Null or empty texts are scored on the baseline alone."""
        broadcast_model = broadcast(spark, self)

        @F.arrow_udf("double")
        def probability(texts: pa.Array) -> pa.Array:
            evidence = np.concatenate(
                [
                    broadcast_model.value._evidence(texts[rows])
                    for rows in slice_by_bytes(texts)
                ]
            )
            return pa.array(-np.expm1(-evidence))

        return probability(F.lower(text))

    def _evidence(self, texts: pa.Array) -> np.ndarray:
        rows, columns = _feature_occurrences(texts, self.features)
        return self.baseline + np.bincount(rows, self.weights[columns], len(texts))


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    pairing: float = 5.0,
    sparsity: float = 0.3,
    ridge: float = 0.5,
    identity_terms: Mapping[str, Sequence[str]] = IDENTITY_TERMS,
    max_training_bytes: int = 64 << 20,
) -> ToxicityModel:
    """Train a model on the documents whose `doc_id` has a `toxic` value of 0 or 1 in `labels`.

    Each group of exact or near duplicates from `near_duplicate_groups` contributes one example per label.
    An ID with both labels is treated as toxic. `pairing` weights a mention's counterfactual penalty relative to
    a document's loss. `sparsity` is the L1 penalty, which alone would select only the fewest insults that
    explain the labels. `ridge` is the L2 penalty, which spreads the weight across co-occurring features.

    Each label is capped at half of `max_training_bytes`, so on a large corpus the scores assume balanced
    classes. If there are no toxic examples, the model flags nothing.
    """
    if min(pairing, ridge) < 0 or sparsity <= 0:
        raise ValueError(
            "pairing and ridge must not be negative, and sparsity must be positive"
        )
    prepare_workers(docs.sparkSession)
    staged_sample = _deduplicated_sample(docs, labels, max_training_bytes)
    sample = staged_sample.select(
        (F.col("label") == 1).alias("toxic"), F.lower("text").alias("text")
    )
    n_toxic, n_clean = sample.select(
        F.count_if("toxic"), F.count_if(~F.col("toxic"))
    ).first()
    features, clean_counts = _select_features(
        sample, (n_toxic + 0.5) / (n_toxic + n_clean + 1)
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            rows, columns = _feature_occurrences(batch["text"], features)
            offsets = np.searchsorted(rows, np.arange(len(batch) + 1))
            feature_lists = pa.ListArray.from_arrays(
                offsets, pa.array(columns, pa.int32())
            )
            yield pa.record_batch({"columns": feature_lists})

    examples = (
        sample.filter("toxic")
        .mapInArrow(encode, "columns array<int>")
        .toArrow()["columns"]
    )
    penalty = _pairing_penalty(sample, features, identity_terms).withColumn(
        "value", F.col("value") * pairing
    )
    weights = _fit(
        examples, penalty.toArrow(), np.append(clean_counts, n_clean) + sparsity, ridge
    )
    release(staged_sample)
    is_nonzero = weights[:-1] > 0
    return ToxicityModel(
        features[is_nonzero], weights[:-1][is_nonzero], float(weights[-1])
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's `doc_id`, `score` (0 to 1) and `predicted` label (1 if the score is at least 0.5)."""
    scored = docs.select(
        "doc_id", model.score(docs.sparkSession, F.col("text")).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Filter out rows predicted to be toxic, keeping all columns."""
    return docs.filter(model.score(docs.sparkSession, F.col("text")) < THRESHOLD)


def _deduplicated_sample(
    docs: DataFrame, labels: DataFrame, max_bytes: int
) -> DataFrame:
    """Return a `training_sample` with one text per label from each near-duplicate group.

    All labelled texts are deduplicated before sampling, so a large group cannot exhaust the byte budget.
    """
    valid_labels = labels.select(
        "doc_id", F.col("toxic").cast("int").alias("label")
    ).filter("label IN (0, 1)")
    doc_labels = valid_labels.groupBy("doc_id").agg(F.max("label").alias("label"))
    texts = (
        docs.select("doc_id", "text")
        .join(doc_labels, "doc_id")
        .select("label", "text")
        .distinct()
    )
    # Unrelated texts may share a doc_id, so assign each a surrogate key.
    texts = stage(texts.withColumn("doc_id", F.xxhash64("label", "text")))
    groups = near_duplicate_groups(texts).join(
        texts.select("doc_id", "label"), "doc_id"
    )
    representatives = groups.groupBy("component_id", "label").agg(
        F.min("doc_id").alias("doc_id")
    )
    sample = training_sample(
        texts, max_bytes, representatives.select("doc_id", "label")
    )
    release(texts)
    return sample


def _extract_features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the text indices and hashes of all unigrams, bigrams and stems, one feature type at a time."""
    words = split_words(texts, PUNCTUATION_TABLE)
    rows = segment_ids(words.bounds)
    hashes = words.hashes()
    yield rows, hashes.view(np.int64)
    same_text = rows[1:] == rows[:-1]
    yield rows[1:][same_text], (hashes[:-1] * HASH_MULTIPLIER + hashes[1:])[
        same_text
    ].view(np.int64)

    word_bytes, offsets = to_bytes(words.vocabulary)
    stems = np.zeros(len(words.vocabulary), np.int64)
    for size in range(1, max(_STEM_BYTES) + 1):
        stems = stems << 8 | word_bytes.take(offsets[:-1] + size - 1, mode="clip")
        if size in _STEM_BYTES:
            long_enough = (np.diff(offsets) >= size)[words.codes]
            yield rows[long_enough], stems[words.codes[long_enough]]


def _feature_occurrences(
    texts: pa.Array, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (text index, feature index) pairs found in `texts`, as two arrays."""
    packed_indices = []
    for rows, hashes in _extract_features(texts):
        columns = _feature_indices(hashes, features)
        packed_indices.append(rows[columns >= 0] << 32 | columns[columns >= 0])
    return np.divmod(sorted_distinct(np.concatenate(packed_indices)), 1 << 32)


def _feature_indices(hashes: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Return each hash's index in the sorted `features`, or -1 if it is absent.

    Small inputs use binary search to avoid the cost of indexing all features.
    """
    if len(hashes) >= len(features):
        return lookup_indices(hashes, features)
    indices = np.searchsorted(features, hashes)
    return np.where(features.take(indices, mode="clip") == hashes, indices, -1)


def _select_features(
    sample: DataFrame, base_rate: float
) -> tuple[np.ndarray, np.ndarray]:
    """Select features that occur in multiple toxic texts and whose toxic rate exceeds `base_rate`.

    Return the sorted features and the number of clean texts containing each.
    """

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)
            for rows, hashes in _extract_features(batch["text"]):
                encoded = pa.array(hashes).dictionary_encode()
                rows, codes = np.divmod(
                    sorted_distinct(rows << 32 | encoded.indices.to_numpy()), 1 << 32
                )
                n_texts = np.bincount(codes)
                n_toxic = np.bincount(codes[is_toxic[rows]], minlength=len(n_texts))
                yield pa.record_batch(
                    {
                        "feature": encoded.dictionary,
                        "n_texts": n_texts,
                        "n_toxic": n_toxic,
                    }
                )

    partial = sample.mapInArrow(
        count_features, "feature bigint, n_texts bigint, n_toxic bigint"
    )
    counts = partial.groupBy("feature").agg(
        F.sum("n_texts").alias("n_texts"), F.sum("n_toxic").alias("n_toxic")
    )
    n_texts = F.col("n_texts")
    n_toxic = F.col("n_toxic")
    predictive = counts.filter(
        (n_toxic >= _MIN_TOXIC_TEXTS) & (n_toxic > n_texts * base_rate)
    )
    selected = (
        predictive.select("feature", (n_texts - n_toxic).alias("n_clean"))
        .toArrow()
        .sort_by("feature")
    )
    return selected["feature"].to_numpy(), selected["n_clean"].to_numpy()


def _pairing_penalty(
    sample: DataFrame, features: np.ndarray, terms: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return the entries (`row`, `column`, `value`) of the sparse matrix Q, where w'Qw is the penalty for weights w.

    The penalty is the mean squared change in evidence when an identity term is swapped, summed over all
    mentions in all sentences. The neutral word receives half of each mention's weight.
    """
    swaps = {
        term: {
            neutral: 0.5,
            **{other: 0.5 / (len(group) - 1) for other in group if other != term},
        }
        for neutral, group in terms.items()
        for term in group
    }
    term_re = rf"\b(?:{'|'.join(map(re.escape, swaps)) or '(?!)'})\b"
    # Features span at most two words, so one word of context on each side covers everything a swap can change.
    context_re = rf"(?=((?:\b\w+\W+|^\W*))({term_re})(\W+\w+|))"

    def compute_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            entries = Counter()
            for before, term, after, n in zip(*batch.to_pydict().values()):
                phrases = pa.array(
                    [before + word + after for word in (term, *swaps[term])]
                )
                feature_sets = [set() for _ in phrases]
                for phrase_id, column in zip(
                    *(ids.tolist() for ids in _feature_occurrences(phrases, features))
                ):
                    feature_sets[phrase_id].add(column)
                for swapped, weight in zip(feature_sets[1:], swaps[term].values()):
                    for row, column in product(feature_sets[0] ^ swapped, repeat=2):
                        entries[row, column] += (
                            n
                            * weight
                            * (1 if (row in swapped) == (column in swapped) else -1)
                        )
            if entries:
                yield pa.record_batch(
                    [*map(list, zip(*entries)), list(entries.values())],
                    ["row", "column", "value"],
                )

    sentences = sample.filter(F.col("text").rlike(term_re)).select(
        F.explode(F.split("text", r"[.!?\n]+")).alias("text")
    )
    captures = (
        F.regexp_extract_all("text", F.lit(f"(?U){context_re}"), group_index).alias(
            name
        )
        for group_index, name in enumerate(("before", "term", "after"), 1)
    )
    mentions = (
        sentences.select(F.inline(F.arrays_zip(*captures)))
        .groupBy("before", "term", "after")
        .count()
    )
    partial = mentions.mapInArrow(
        compute_entries, "row bigint, column bigint, value double"
    )
    return partial.groupBy("row", "column").agg(F.sum("value").alias("value"))


def _fit(
    examples: pa.ChunkedArray, penalty: pa.Table, linear_cost: np.ndarray, ridge: float
) -> np.ndarray:
    """Minimise the convex, penalised loss and return the weights, with the baseline as the last element.

    `examples` lists the features of each toxic text. Clean texts and the L1 penalty contribute a constant positive
    gradient, `linear_cost`. The solution is sparse, so this uses an active-set method: features are added in order
    of scaled negative gradient until no inactive feature would reduce the loss.
    """
    n_weights = len(linear_cost)
    n_texts = len(examples)
    q_rows, q_columns, q_values = (
        penalty[name].to_numpy() for name in ("row", "column", "value")
    )

    def iter_entries() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the text and column indices of all feature occurrences, one chunk at a time."""
        row_offset = 0
        for chunk in examples.chunks:
            yield row_offset + chunk.value_parent_indices().to_numpy(), chunk.flatten().to_numpy()
            row_offset += len(chunk)
        yield np.arange(n_texts), np.full(n_texts, n_weights - 1)

    weights = np.zeros(n_weights)
    active = np.zeros(n_weights, bool)
    to_activate = np.array([n_weights - 1])
    while len(to_activate):
        active[to_activate] = True
        active_index, q_active = (
            np.cumsum(active) - 1,
            active[q_rows] & active[q_columns],
        )
        entries = [
            (rows[active[columns]], active_index[columns[active[columns]]])
            for rows, columns in iter_entries()
        ]
        weights[active], text_neg_grad = _optimise_weights(
            # Multiplicative updates would be too slow to recover a near-zero weight.
            weights[active].clip(min=_FIRST_WEIGHT),
            tuple(map(np.concatenate, zip(*entries))),
            (
                active_index[q_rows[q_active]],
                active_index[q_columns[q_active]],
                q_values[q_active],
            ),
            linear_cost[active],
            ridge,
        )
        neg_grad = -linear_cost - 2.0 * np.bincount(
            q_rows, q_values * weights[q_columns], n_weights
        )
        for rows, columns in iter_entries():
            np.add.at(neg_grad, columns, text_neg_grad[rows])
        candidates = np.flatnonzero(~active & (neg_grad > 0))
        priority = neg_grad[candidates] / np.sqrt(linear_cost[candidates])
        to_activate = candidates[
            np.argsort(-priority, kind="stable")[: max(active.sum(), _FIRST_ENTRANTS)]
        ]
    weights[:-1][weights[:-1] < _NEGLIGIBLE_WEIGHT] = 0
    return weights


def _optimise_weights(
    weights: np.ndarray,
    entries: tuple,
    penalty: tuple,
    linear_cost: np.ndarray,
    ridge: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the optimised weights and the negative loss gradient with respect to each toxic text's evidence.

    Each update multiplies a weight by a power of the ratio between the negative and positive terms of its
    gradient, which keeps it positive. A backtracking line search halves the step size until the loss decreases.
    """
    (rows, columns), (q_rows, q_columns, q_values), n = entries, penalty, len(weights)

    def evaluate(weights: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the loss, each weight's update in log space, and each text's negative gradient."""
        evidence = np.bincount(rows, weights[columns]).clip(_LEAST_WEIGHT, 100)
        qw = q_values * weights[q_columns]
        neg_grad = 1 / np.expm1(evidence)
        loss = (
            (weights * (linear_cost + ridge * weights)).sum()
            + weights[q_rows] @ qw
            + np.log1p(neg_grad).sum()
        )
        numerator = (
            np.bincount(columns, neg_grad[rows], n)
            - 2 * np.bincount(q_rows, qw.clip(max=0), n)
            + _LEAST_WEIGHT
        )
        denominator = (
            linear_cost
            + 2 * ridge * weights
            + 2 * np.bincount(q_rows, qw.clip(min=0), n)
        )
        curvature = np.bincount(
            columns, (evidence * neg_grad * (1 + neg_grad))[rows], n
        )
        return (
            loss,
            np.log(numerator / denominator) * numerator / (numerator + curvature),
            neg_grad,
        )

    step_size = 1.0
    loss, step, neg_grad = evaluate(weights)
    while step_size > _TOLERANCE:
        trial = (weights * np.exp(step_size * step)).clip(min=_LEAST_WEIGHT)
        trial_loss, trial_step, trial_neg_grad = evaluate(trial)
        if trial_loss < loss - _TOLERANCE * max(loss, 1):
            weights, loss, step, neg_grad, step_size = (
                trial,
                trial_loss,
                trial_step,
                trial_neg_grad,
                min(2 * step_size, 1.0),
            )
        else:
            step_size /= 2
    return weights, neg_grad
