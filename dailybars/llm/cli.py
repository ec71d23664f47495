"""Command-line interface for corpora. Each command applies one operator to `--input` and writes the full result.

Existing Parquet output is replaced only after the new output is fully written. Token files and archives
require a new directory. The exit status is 1 on invalid input.
"""

import argparse
import logging
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from dailybars.errors import InputError
from dailybars.llm.decontamination import Limits, remove_contamination
from dailybars.llm.documents import publish_corpus
from dailybars.llm.exact_dedup import drop_exact_duplicates
from dailybars.llm.jaccard_join import drop_near_duplicates
from dailybars.llm.language_id import identify_languages, train_languages
from dailybars.llm.licenses import scan_licenses
from dailybars.llm.maxent import score_maxent, train_maxent
from dailybars.llm.packing import assemble_sequences, pack_documents
from dailybars.llm.token_files import write_token_files
from dailybars.llm.tokens import Encoder
from dailybars.llm.toxicity import drop_toxic, train_toxicity
from dailybars.llm.warc import normalise_archives
from dailybars.runtime import folders
from dailybars.runtime.session import build_session
from dailybars.sources.datasets import validate_output_path, report_rejected

log = logging.getLogger("dailybars")

Options = argparse.Namespace
# A command returns the DataFrame to write, or None if it writes its own output files.
Command = Callable[[SparkSession, Options], DataFrame | None]


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    spark = build_session(f"dailybars {options.command}")
    try:
        validate_output_path(
            spark, options.output, *(getattr(options, name) for name in options.inputs)
        )
        if (result_df := options.run(spark, options)) is not None:
            publish_corpus(result_df, options.output)
    except (InputError, AnalysisException) as error:
        log.error("%s", error)
        return 1
    return 0


def _drop_toxic(spark: SparkSession, options: Options) -> DataFrame:
    """Filter out toxic documents using a classifier trained on --training and --labels."""
    model = train_toxicity(
        spark.read.parquet(options.training), spark.read.parquet(options.labels)
    )
    return drop_toxic(spark.read.parquet(options.input), model)


def _drop_copies(spark: SparkSession, options: Options) -> DataFrame:
    """Deduplicate documents by exact text match, ignoring ASCII case."""
    return drop_exact_duplicates(spark.read.parquet(options.input), options.keep)


def _drop_near_copies(spark: SparkSession, options: Options) -> DataFrame:
    """Remove near-duplicates by word shingle similarity, keeping the smallest id in each cluster."""
    return drop_near_duplicates(
        spark.read.parquet(options.input), options.shingle_words, options.threshold
    )


def _decontaminate(spark: SparkSession, options: Options) -> DataFrame:
    """Remove passages that match --benchmark items, and drop documents that are mostly contaminated."""
    docs = spark.read.parquet(options.input)
    benchmark = spark.read.parquet(options.benchmark)
    return remove_contamination(
        docs, benchmark, Limits(options.words, options.coverage), options.max_share
    )


def _languages(spark: SparkSession, options: Options) -> DataFrame:
    """Detect each document's language using a model trained on the text and lang columns of --training."""
    return identify_languages(
        spark.read.parquet(options.input),
        train_languages(spark.read.parquet(options.training)),
    )


def _licenses(spark: SparkSession, options: Options) -> DataFrame:
    """Detect the licences declared in each document."""
    return scan_licenses(spark.read.parquet(options.input), threshold=options.threshold)


def _perplexity(spark: SparkSession, options: Options) -> DataFrame:
    """Score each document's perplexity using a language model trained on --training."""
    return score_maxent(
        spark.read.parquet(options.input),
        train_maxent(spark.read.parquet(options.training)),
    )


def _pack(spark: SparkSession, options: Options) -> DataFrame:
    """Tokenise the documents and pack them into fixed-length training sequences."""
    chunks_df = pack_documents(
        spark.read.parquet(options.input), _build_encoder(options), options.capacity
    )
    return assemble_sequences(chunks_df, options.capacity, options.pad_id)


def _write_tokens(spark: SparkSession, options: Options) -> None:
    """Tokenise the documents and write seekable token files."""
    write_token_files(
        spark.read.parquet(options.input), _build_encoder(options), options.output
    )


def _index_archives(spark: SparkSession, options: Options) -> None:
    """Make a directory of WARC archives seekable. Corrupt archives are skipped and listed in <output>/_refused."""
    rejected_df = normalise_archives(spark, options.input, options.output).filter(
        "error IS NOT NULL"
    )
    report_rejected(
        rejected_df.select("source", "error"),
        folders.join(options.output, "_refused"),
        "archives",
    )


def _build_encoder(options: Options) -> Encoder:
    return Encoder(options.tokenizer, options.end_id, special_tokens_as_text=True)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "dailybars.llm", description="Prepare text corpora on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(
        handler: Command, *inputs: str, **defaults: float
    ) -> argparse.ArgumentParser:
        name = handler.__name__.strip("_").replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler, inputs=("input", *inputs))
        for path in ("input", *inputs, "output"):
            subparser.add_argument(f"--{path}", required=True, metavar="PATH")
        for option, value in defaults.items():
            flag = f"--{option.replace('_', '-')}"
            subparser.add_argument(
                flag, type=type(value), default=value, help="default: %(default)s"
            )
        return subparser

    add_command(_drop_toxic, "training", "labels")
    add_command(_drop_copies).add_argument(
        "--keep", choices=("smallest", "largest"), default="smallest"
    )
    add_command(_drop_near_copies, shingle_words=5, threshold=0.8)
    add_command(
        _decontaminate,
        "benchmark",
        words=Limits.words,
        coverage=Limits.coverage,
        max_share=0.5,
    )
    add_command(_languages, "training")
    add_command(_licenses, threshold=0.85)
    add_command(_perplexity, "training")
    for command in (
        add_command(_pack, "tokenizer", capacity=1024, pad_id=0),
        add_command(_write_tokens, "tokenizer"),
    ):
        command.add_argument(
            "--end-id",
            type=int,
            required=True,
            help="the id that follows every document",
        )
    add_command(_index_archives)
    return parser
