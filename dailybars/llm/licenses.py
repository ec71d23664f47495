"""Licence detection by the Dice coefficient over word bigrams, using only Spark SQL functions.

Templates are compared with each sentence, line and paragraph, and with the full text. They are also compared
with each run of consecutive sentences made up mostly of template bigrams, which detects a multi-paragraph
licence in the middle of a file.

Two filters prune most comparisons without false negatives. A text is split into passages only if it shares
enough bigrams with at least one template. Sets of sizes `a` and `b` have a coefficient of at most
`2 * min(a, b) / (a + b)`, so a passage is intersected only with templates of a similar size. The
templates are literals in the query plan, so the scan needs no shuffle or join.
"""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dailybars.llm.documents import text_or_empty
from dailybars.llm.license_templates import TEMPLATES

# Templates are sent with every task. This limit allows several hundred full licences.
MAX_TEMPLATE_CHARACTERS = 8 << 20

# Copyright statements are stripped because their holders and years vary between documents.
_COPYRIGHT_PATTERN = r"(?:copyright|©)(?:\(c\)|©| ){0,8}\d{4}[^\n]{0,80}?(?=all rights reserved|\. |\n|$)"
# A line containing only comment markers separates paragraphs, like a blank line.
_SENTENCE_END = r"\n|[.!?] "
_PARAGRAPH_END = r"\n[^\p{L}\p{N}\n]*\n"
_PASSAGE_DELIMITER = "\0"


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    threshold: float = 0.85,
) -> DataFrame:
    """Return each row's `doc_id`, best-matching `license`, its `dice` score, and all matched `licenses`, sorted.

    `templates` holds (name, text) pairs. Matching ignores case, punctuation, copyright statements and the
    spelling of "licence". A passage matches only its closest template, and only if it meets the threshold;
    ties are broken alphabetically by name. An unmatched text, including a null or empty one, gets a
    null licence and score and an empty list. Templates with fewer than two words never match.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    library = _template_sets(docs.sparkSession, templates)
    known_sql = (
        ", ".join(
            sorted(
                {f"{bigram}L" for template in library for bigram in template["bigrams"]}
            )
        )
        or "NULL"
    )
    templates_col = F.from_json(
        F.lit(json.dumps(library)),
        "array<struct<license: string, bigrams: array<bigint>>>",
    )

    def find_best_match(passage: Column) -> Column:
        def dice(overlap: Column, template: Column) -> Column:
            return 2 * overlap / (passage["size"] + F.size(template["bigrams"]))

        def could_match(template: Column) -> Column:
            return (
                dice(
                    F.least(F.size(passage["known"]), F.size(template["bigrams"])),
                    template,
                )
                >= threshold
            )

        def score_template(template: Column) -> Column:
            score = dice(
                F.size(F.array_intersect(passage["known"], template["bigrams"])),
                template,
            )
            return F.struct(
                (-score).alias("negated"), template["license"].alias("license")
            )

        return F.array_min(
            F.transform(F.filter(templates_col, could_match), score_template)
        )

    def is_candidate_passage(passage: Column) -> Column:
        """Check the Dice upper bound, reached by a template equal to the passage's known bigrams."""
        return (
            F.try_divide(
                2 * F.size(passage["known"]), passage["size"] + F.size(passage["known"])
            )
            >= threshold
        )

    def is_candidate_doc(doc: Column) -> Column:
        """Check whether the document shares enough bigrams with a template for any passage to meet the threshold."""

        def overlaps_template(template: Column) -> Column:
            def has_min_overlap(shared: Column) -> Column:
                return F.size(shared) >= F.floor(
                    F.size(template["bigrams"]) * threshold / (2 - threshold)
                )

            return has_min_overlap(doc["known"]) & has_min_overlap(
                F.array_intersect(doc["known"], template["bigrams"])
            )

        return (F.size(doc["known"]) > 0) & F.exists(templates_col, overlaps_template)

    def with_bigrams(df: DataFrame, name: str, passages: Column) -> DataFrame:
        """Add a column with each passage's bigram count (`size`) and its bigrams found in any template (`known`)."""
        sql = f"transform({name}, s -> named_struct('size', size(s), 'known', filter(s, b -> b IN ({known_sql}))))"
        return df.withColumn(name, _bigram_sets(passages)).withColumn(name, F.expr(sql))

    text = F.col("text")
    sentences = F.col("sentences")
    df = with_bigrams(
        docs.select("doc_id", _normalised(text_or_empty()).alias("text")),
        "whole",
        F.array(text),
    )
    df = df.select(
        "doc_id",
        F.when(F.exists("whole", is_candidate_doc), text).otherwise("").alias("text"),
    )
    df = with_bigrams(
        df.withColumn("sentences", F.split(text, _SENTENCE_END)), "shorter", sentences
    )
    sentence_runs = _candidate_passages(sentences, F.col("shorter"))
    long_passages = F.concat(
        F.split(text, "\n"), F.split(text, _PARAGRAPH_END), sentence_runs, F.array(text)
    )
    df = with_bigrams(df, "longer", F.array_distinct(long_passages))

    passages = F.filter(F.concat("shorter", "longer"), is_candidate_passage)
    matches = F.filter(
        F.transform(passages, find_best_match),
        lambda match: -match["negated"] >= threshold,
    )
    return df.select("doc_id", matches.alias("matches")).select(
        "doc_id",
        F.array_min("matches")["license"].alias("license"),
        (-F.array_min("matches")["negated"]).alias("dice"),
        F.array_sort(F.array_distinct("matches.license")).alias("licenses"),
    )


def _normalised(text: Column) -> Column:
    return F.replace(
        F.regexp_replace(F.lower(text), _COPYRIGHT_PATTERN, ""),
        F.lit("licenc"),
        F.lit("licens"),
    )


def _candidate_passages(sentences: Column, bigram_sets: Column) -> Column:
    """Return maximal runs of sentences that each have no bigrams or at least half of their bigrams in templates."""

    def mask_unmatched(sentence: Column, bigrams: Column) -> Column:
        return F.when(
            2 * F.size(bigrams["known"]) >= bigrams["size"], sentence
        ).otherwise(_PASSAGE_DELIMITER)

    return F.split(
        F.array_join(F.zip_with(sentences, bigram_sets, mask_unmatched), " "),
        _PASSAGE_DELIMITER,
    )


def _bigram_sets(passages: Column) -> Column:
    """Return the distinct hashed word bigrams of each passage in an array of normalised passages."""

    def hash_bigrams(words: Column) -> Column:
        next_words = F.slice(words, 2, F.size(words))
        return F.array_distinct(
            F.transform(
                next_words, lambda next_word, i: F.xxhash64(words[i], next_word)
            )
        )

    word_lists = F.transform(
        passages,
        lambda passage: F.regexp_extract_all(passage, F.lit(r"[\p{L}\p{N}]+"), 0),
    )
    return F.transform(word_lists, hash_bigrams)


def _template_sets(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> list[dict]:
    """Compute each template's bigrams with the same Spark expressions used for documents."""
    texts = [text for _, text in templates]
    if sum(map(len, texts)) > MAX_TEMPLATE_CHARACTERS:
        raise ValueError(
            f"Templates may have {MAX_TEMPLATE_CHARACTERS} characters in all; scan for them in parts"
        )
    normalised = F.transform(
        F.from_json(F.lit(json.dumps(texts)), "array<string>"), _normalised
    )
    bigram_sets = spark.range(1).select(_bigram_sets(normalised)).first()[0]
    return [
        {"license": name, "bigrams": bigrams}
        for (name, _), bigrams in zip(templates, bigram_sets)
        if bigrams
    ]
