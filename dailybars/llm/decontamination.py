"""Detect and remove benchmark contamination in training documents.

The tokenized benchmark items are indexed in a suffix automaton. Each task streams its documents through it
and tracks the longest match ending at each word, so the corpus is not shuffled.

A benchmark that is too large for one automaton is split into shards. An extra scan extracts candidate
passages that might match any shard after the first, and only the deduplicated candidates are matched against
those shards. The corpus is therefore read twice, regardless of the number of shards.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type
from pyspark.sql.types import NumericType

from dailybars.llm.arrays import (
    slice_by_bytes,
    lookup_indices,
    to_record_batches,
    split_batches,
)
from dailybars.llm.documents import broadcast, row_key, stage, total_bytes
from dailybars.llm.suffix_automaton import ROOT, SuffixAutomaton
from dailybars.llm.window_filter import build_filter
from dailybars.llm.words import (
    PUNCTUATION_TABLE,
    marked_runs,
    split_words,
    word_offsets,
)
from dailybars.operators.merge import union_by_name
from dailybars.operators.skew import skew_join
from dailybars.runtime.scratch import release

# The marker counts as a word, so the text on either side of a removed passage cannot form a new match.
REDACTION_MARKER = "…"

_FINDINGS_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "n_hit": pa.int64(),
        "longest_match": pa.int64(),
        "item_ids": pa.list_(pa.string()),
        "spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
        "clean_text": pa.binary(),
    }
)
_CANDIDATE_SCHEMA = pa.schema(
    {"row_key": pa.binary(), "offset": pa.int64(), "passage": pa.binary()}
)


@dataclass(frozen=True)
class Limits:
    """Match thresholds and memory limits for contamination detection.

    A match counts as contamination if it has at least `words` words or covers at least the fraction `coverage`
    of an item. Each automaton indexes `shard_bytes` of item text and uses about 70x that much memory per worker.
    `filter_bytes` caps the prefilter for all shards after the first. Neither size affects the result.
    """

    words: int = 10
    coverage: float = 1.0
    shard_bytes: int = 2 << 20
    filter_bytes: int = 64 << 20

    def __post_init__(self):
        if self.words < 1 or not 0 < self.coverage <= 1:
            raise ValueError(
                "words must be positive, and coverage above 0 and at most 1"
            )

    def window(self, item_words: int) -> int:
        """Return the minimum match length, in words, that counts as contamination for an item."""
        return min(self.words, math.ceil(Fraction(str(self.coverage)) * item_words))


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, limits: Limits = Limits()
) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_hit`, `longest_match`, `item_ids`, `spans` and `clean_text` for each row.

    Text is lowercased (A-Z only) and split on non-alphanumeric ASCII characters. `spans` holds the merged
    contaminated word ranges (half-open), `n_hit` counts their words, and `clean_text` replaces each with an
    ellipsis. `longest_match` is the longest qualifying match against a single item, or 0; a match shorter than
    `limits.words` is reported as its item's window size. `item_ids` are sorted, distinct strings.

    `benchmark` must have `item_id` and `text`. Items with no words match nothing, and items with a null ID
    are matched but omitted from `item_ids`.
    """
    findings_df = _scan(docs.select("doc_id", "text"), benchmark, limits)
    finding_cols = (
        f"found.{name}" for name in _FINDINGS_TYPE.names if name != "clean_text"
    )
    return findings_df.select(
        "row.doc_id", *finding_cols, _clean_text().alias("clean_text")
    )


def remove_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    limits: Limits = Limits(),
    max_share: float = 0.5,
) -> DataFrame:
    """Redact contaminated spans from `text` and update a numeric `n_chars` column, preserving all other columns.

    Documents whose fraction of contaminated words exceeds `max_share` are dropped. Clean documents are unchanged.
    Column types are preserved, so `n_chars` becomes null if the new length overflows its type.
    """
    findings_df = _scan(docs, benchmark, limits).where(
        F.col("found.n_hit") <= max_share * F.col("found.n_words")
    )
    cleaned_row = F.col("row").withField("text", _clean_text())
    if "n_chars" in docs.columns and isinstance(
        data_type := docs.schema["n_chars"].dataType, NumericType
    ):
        updated_length = F.when(
            F.col("found.n_hit") > 0, F.length(_clean_text()).try_cast(data_type)
        )
        cleaned_row = cleaned_row.withField(
            "n_chars", updated_length.otherwise(F.col("row.n_chars"))
        )
    return findings_df.select(cleaned_row.alias("row")).select("row.*")


def _clean_text() -> Column:
    return F.coalesce(F.col("found.clean_text").cast("string"), "row.text")


def _scan(docs: DataFrame, benchmark: DataFrame, limits: Limits) -> DataFrame:
    """Return each document as a `row` struct, with its findings from all shards in `found`."""
    items_df = benchmark.select(F.col("item_id").cast("string"), "text").distinct()
    n_shards = max(math.ceil(total_bytes(items_df) / limits.shard_bytes), 1)
    items_df = items_df.withColumn("shard", F.pmod(F.xxhash64("*"), F.lit(n_shards)))
    keyed_df = docs.select(F.struct("*").alias("row"), row_key())
    prior_findings = _null_findings()
    if n_shards > 1:
        shard_findings_df = _search_shards(
            keyed_df.select("row_key", "row.text"), items_df, range(1, n_shards), limits
        )
        keyed_df = skew_join(keyed_df, shard_findings_df, ["row_key"], "left")
        prior_findings = F.col("found")
    return keyed_df.select(
        "row",
        _match_shard(
            F.col("row.text"), items_df.where("shard = 0"), limits, prior_findings
        ).alias("found"),
    )


def _search_shards(
    texts_df: DataFrame, items_df: DataFrame, shards: range, limits: Limits
) -> DataFrame:
    """Return `row_key` and the merged findings (`found`) for each text that matches any of the given shards."""
    items_df = stage(
        items_df.where(F.col("shard").between(shards[0], shards[-1])).orderBy("shard")
    )
    candidates_df = stage(_find_candidate_passages(texts_df, items_df, limits))
    passages_df = stage(candidates_df.select("passage").distinct())

    def find_shard_matches(shard: int) -> DataFrame:
        findings = _match_shard(
            F.col("passage"),
            items_df.where(F.col("shard") == shard),
            limits,
            _null_findings(),
        )
        return stage(passages_df.withColumn("found", findings).where("found.n_hit > 0"))

    def shift_span(span: Column) -> Column:
        return F.struct(
            *(
                (span[field] + F.col("offset")).alias(field)
                for field in ("start", "end")
            )
        )

    match_dfs = list(map(find_shard_matches, shards))
    matches_df = skew_join(
        candidates_df, _merged(union_by_name(match_dfs), "passage"), ["passage"]
    ).dropDuplicates(["row_key", "offset"])
    matches_df = matches_df.withColumn(
        "found",
        F.col("found").withField("spans", F.transform("found.spans", shift_span)),
    )
    findings_df = stage(_merged(matches_df, "row_key"))
    release(items_df, candidates_df, passages_df, *match_dfs)
    return findings_df


def _find_candidate_passages(
    texts_df: DataFrame, items_df: DataFrame, limits: Limits
) -> DataFrame:
    """Return each normalised `passage` that might match an item, with its `row_key` and starting word `offset`."""
    broadcast_filter = broadcast(
        texts_df.sparkSession,
        build_filter(items_df, limits.window, limits.filter_bytes),
    )

    def extract_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in split_batches(batches):
            words = split_words(batch["text"], PUNCTUATION_TABLE)
            row_keys = batch["row_key"].to_pylist()
            vocabulary = words.vocabulary.to_numpy(zero_copy_only=False)
            for text_idx, start, end in broadcast_filter.value.suspect_runs(words):
                yield row_keys[text_idx], start - int(
                    words.bounds[text_idx]
                ), b" ".join(vocabulary[words.codes[start:end]])

    return texts_df.mapInArrow(
        lambda batches: to_record_batches(
            extract_candidates(batches), _CANDIDATE_SCHEMA
        ),
        from_arrow_schema(_CANDIDATE_SCHEMA),
    )


def _merged(matches_df: DataFrame, key: str) -> DataFrame:
    """Aggregate findings into one row per passage or text. Row size is bounded by the text length and benchmark size."""
    item_ids, spans = (
        F.array_distinct(F.flatten(F.collect_set(f"found.{name}")))
        for name in ("item_ids", "spans")
    )
    agg_exprs = (
        F.max("found.longest_match").alias("longest_match"),
        item_ids.alias("item_ids"),
        spans.alias("spans"),
    )
    return matches_df.groupBy(key).agg(F.struct(*agg_exprs).alias("found"))


def _null_findings() -> Column:
    return F.lit(None).cast(from_arrow_type(_FINDINGS_TYPE))


def _match_shard(
    text: Column, shard_df: DataFrame, limits: Limits, prior_findings: Column
) -> Column:
    """Match `text` against one shard's automaton and merge the result with `prior_findings`."""
    broadcast_index = broadcast(
        shard_df.sparkSession, _ItemIndex(shard_df.toArrow(), limits)
    )

    @F.arrow_udf(from_arrow_type(_FINDINGS_TYPE))
    def match(texts: pa.Array, prior: pa.Array) -> pa.Array:
        findings = (
            row
            for chunk in slice_by_bytes(texts)
            for row in broadcast_index.value.search(texts[chunk], prior[chunk])
        )
        return pa.array(findings, _FINDINGS_TYPE)

    # Mark the UDF as nondeterministic so Spark does not re-evaluate it when filtering on its result.
    return match.asNondeterministic()(text, prior_findings)


class _ItemIndex:
    """A suffix automaton over benchmark items, with accepting states marked for qualifying matches."""

    def __init__(self, items: pa.Table, limits: Limits):
        words = split_words(items["text"].combine_chunks(), PUNCTUATION_TABLE)
        sequences = [
            codes.tolist() for codes in np.split(words.codes, words.bounds[1:-1])
        ]
        self.vocabulary = words.vocabulary
        self.automaton = SuffixAutomaton(sequences)
        self.shortest = self.longest = limits.words
        # A state represents at most one substring per length, so (state, size) uniquely identifies a window.
        self.marks: dict[int, dict[int, set[str]]] = defaultdict(dict)
        for item_id, sequence in zip(items["item_id"].to_pylist(), sequences):
            if sequence:
                window_size = limits.window(len(sequence))
                self.shortest = min(self.shortest, window_size)
                for state in self.automaton.windows(sequence, window_size):
                    self.marks[state].setdefault(window_size, set()).add(item_id)

        self.next_marked = [ROOT] * len(self.automaton.link)
        for state in np.argsort(self.automaton.length)[1:].tolist():
            suffix_link = self.automaton.link[state]
            self.next_marked[state] = (
                suffix_link
                if suffix_link in self.marks
                else self.next_marked[suffix_link]
            )

    def search(self, texts: pa.Array, prior_findings: pa.Array) -> Iterator[dict]:
        """Yield the findings for each text, merged with its prior findings."""
        words = split_words(texts, PUNCTUATION_TABLE)
        tokens = lookup_indices(words.vocabulary, self.vocabulary)[words.codes]
        batch_findings = [
            prior or {"longest_match": 0, "item_ids": [], "spans": []}
            for prior in prior_findings.to_pylist()
        ]
        # An out-of-vocabulary word resets the automaton to its root, so only scan in-vocabulary runs.
        for text_idx, start, end in marked_runs(
            tokens >= 0, words.bounds, self.shortest
        ):
            self._follow(
                tokens[start:end].tolist(),
                start - int(words.bounds[text_idx]),
                batch_findings[text_idx],
            )

        for text, n_words, findings in zip(
            texts, np.diff(words.bounds).tolist(), batch_findings
        ):
            spans = []
            for span in sorted(findings["spans"], key=lambda span: span["end"]):
                _extend(spans, **span)
            yield {
                "n_words": n_words,
                "n_hit": sum(span["end"] - span["start"] for span in spans),
                "longest_match": findings["longest_match"],
                "item_ids": sorted(set(findings["item_ids"]) - {None}),
                "spans": spans,
                "clean_text": (
                    _redact_spans(text.as_buffer().to_pybytes(), spans)
                    if spans
                    else None
                ),
            }

    def _follow(self, tokens: list[int], offset: int, findings: dict) -> None:
        """Update `findings` with the matches in a run of tokens that starts at word `offset` of its text."""
        windows, spans = set(), []
        for end, (state, match_length) in enumerate(
            self.automaton.stream(tokens), offset + 1
        ):
            while match_length >= self.shortest and state != ROOT:
                for window_size in self.marks.get(state, ()):
                    if window_size <= match_length:
                        windows.add((state, window_size))
                        _extend(spans, end - window_size, end)
                        # Below the word threshold, the full match may come from another item for which it does not qualify.
                        reported_length = (
                            match_length
                            if match_length >= self.longest
                            else window_size
                        )
                        findings["longest_match"] = max(
                            findings["longest_match"], reported_length
                        )
                state = self.next_marked[state]
        findings["spans"].extend(spans)
        findings["item_ids"].extend(
            set().union(
                *(self.marks[state][window_size] for state, window_size in windows)
            )
        )


def _extend(spans: list[dict], start: int, end: int) -> None:
    """Append a span, merging it with overlapping or adjacent spans. It must not end before any existing span."""
    while spans and spans[-1]["end"] >= start:
        start = min(start, spans.pop()["start"])
    spans.append({"start": start, "end": end})


def _redact_spans(text: bytes, spans: list[dict]) -> bytes:
    word_starts, word_ends = word_offsets(
        text.translate(PUNCTUATION_TABLE), np.array([0, len(text)])
    )
    clean_starts = [0, *(word_ends[span["end"] - 1] for span in spans)]
    clean_ends = [*(word_starts[span["start"]] for span in spans), len(text)]
    return REDACTION_MARKER.encode().join(
        text[start:end] for start, end in zip(clean_starts, clean_ends)
    )
