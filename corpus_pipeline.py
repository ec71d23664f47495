"""Preprocessing pipeline that turns raw documents into packed training sequences.

The pipeline filters toxic documents, removes exact and near duplicates, and strips benchmark passages,
then tokenises and packs the remaining text. Every stage except the last preserves the `documents`
schema, and its output is written to the shared directory before the next stage reads it.

When run as a script, `corpus_pipeline.py --data DATA --output RUN` persists each stage's output in RUN instead,
resumes an interrupted run, and records which stage dropped each document in `RUN/fates`.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dailybars.llm.decontamination import remove_contamination
from dailybars.llm.documents import publish_corpus, read_table, stage
from dailybars.llm.exact_dedup import drop_exact_duplicates
from dailybars.llm.jaccard_join import drop_near_duplicates
from dailybars.llm.packing import pack_documents
from dailybars.llm.stages import StagedRun
from dailybars.llm.tokens import Encoder, tokenizer_file
from dailybars.llm.toxicity import drop_toxic, train_toxicity
from dailybars.runtime import folders
from dailybars.runtime.scratch import release
from dailybars.runtime.session import build_session


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a classifier trained on the labelled documents in `sf_dir`."""
    return drop_toxic(
        docs,
        train_toxicity(
            read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
        ),
    )


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring ASCII case and keeping the smallest id."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (Jaccard threshold of 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages that match benchmark items, and drop documents that are mostly contaminated."""
    return remove_contamination(docs, read_table(spark, sf_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise documents and pack them into 1,024-token sequences, adding a checksum for each chunk."""
    encoder = Encoder(tokenizer_file("byte_bpe_50k.json"), end_id=0)
    return pack_documents(docs, encoder, capacity=1024).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("toxicity", toxicity),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the packed chunks."""
    docs = read_table(spark, sf_dir, "documents")
    for _, transform in STAGES:
        previous_docs = docs
        docs = stage(transform(spark, docs, sf_dir))
        release(previous_docs)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run or resume the pipeline in a persistent directory, and show how many documents each stage dropped."""
    parser = argparse.ArgumentParser(
        description="From raw documents to packed training windows."
    )
    parser.add_argument(
        "--data",
        required=True,
        metavar="PATH",
        help="holds documents, labels and benchmark",
    )
    parser.add_argument(
        "--output",
        required=True,
        metavar="PATH",
        help="a new folder, or that of a stopped run",
    )
    args = parser.parse_args(argv)
    spark = build_session("dailybars corpus pipeline")
    audit_path = folders.join(args.output, "fates")
    staged_run = StagedRun(spark, STAGES, args.data, args.output)
    staged_run.finish()
    publish_corpus(staged_run.fates(), audit_path)
    spark.read.parquet(audit_path).groupBy("dropped_by").count().orderBy(
        "dropped_by"
    ).show()


if __name__ == "__main__":
    main()
