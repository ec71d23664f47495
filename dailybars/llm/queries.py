"""Corpus queries over the `documents`, `labels`, `benchmark` and `pages` tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dailybars.errors import InputError
from dailybars.llm.decontamination import find_contamination
from dailybars.llm.documents import read_table
from dailybars.llm.exact_dedup import exact_duplicates
from dailybars.llm.jaccard_join import near_duplicate_groups
from dailybars.llm.language_id import identify_languages, train_languages
from dailybars.llm.licenses import scan_licenses
from dailybars.llm.maxent import score_maxent, train_maxent
from dailybars.llm.packing import pack_documents
from dailybars.llm.token_files import read_token_files, write_token_files
from dailybars.llm.tokens import Encoder, tokenizer_file
from dailybars.llm.toxicity import score_toxicity, train_toxicity
from dailybars.llm.warc import fetch_records, normalise_archives, read_index
from dailybars.llm.warc_pages import describe_pages, write_pages
from dailybars.runtime.scratch import new_scratch_path, temporary_folder


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and summarise the matching benchmark items."""
    matches = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return matches.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to WARC archives, make the archives seekable, and describe the pages read back."""
    with temporary_folder(spark, "archives") as archive_dir:
        with temporary_folder(spark, "crawl") as crawl_dir:
            write_pages(read_table(spark, data_dir, "pages"), crawl_dir)
            if (
                failure := normalise_archives(spark, crawl_dir, archive_dir)
                .filter("error IS NOT NULL")
                .first()
            ):
                raise InputError(f"{failure.source}: {failure.error}")
        return describe_pages(
            fetch_records(read_index(spark, archive_dir), archive_dir)
        )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on two thirds of the documents."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(1, of=3)
    predictions = identify_languages(docs, train_languages(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "bits"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on the labels of four fifths of the documents."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(0, of=5)
    model = train_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 1,024-token training windows and return each chunk's position and checksum."""
    encoder = Encoder(tokenizer_file("byte_bpe_50k.json", tokenizer_dir), end_id=0)
    chunks = pack_documents(
        read_table(spark, data_dir, "documents"), encoder, capacity=1024
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licences declared in each document."""
    matches = scan_licenses(read_table(spark, data_dir, "documents"))
    return matches.withColumn("licenses", F.array_join("licenses", ","))


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates into connected components at 85% Jaccard similarity over four-word shingles."""
    groups = near_duplicate_groups(
        read_table(spark, data_dir, "documents"), shingle_words=4, threshold=0.85
    )
    return groups.select("doc_id", "n_shingles", "component_id")


def maxent_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a language model trained on four fifths of the documents."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(1, of=5)
    model = train_maxent(docs.filter(~held_out))
    return score_maxent(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.vocabulary.n_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def token_file_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write seekable token files, read them back, and return each document's offset, length and checksum."""
    encoder = Encoder(tokenizer_file("word_bpe_49k.json", tokenizer_dir), end_id=1)
    output_dir = new_scratch_path(spark, "tokens")
    write_token_files(read_table(spark, data_dir, "documents"), encoder, output_dir)
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring ASCII case, and choose the largest id in each group to keep."""
    return exact_duplicates(
        read_table(spark, data_dir, "documents"), keep="largest"
    ).drop("row_key")


def _in_fold(fold: int, of: int) -> Column:
    """Check whether `doc_id` hashes to `fold`, where `of` is the number of folds. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
