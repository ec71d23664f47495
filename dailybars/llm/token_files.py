"""Store token ids in seekable Zstandard files that support random access to individual documents.

A dataset is a folder of `.zst` files and a Parquet `manifest` that lists them in order. Each file holds
its documents' concatenated token ids as little-endian integers, 16-bit if the vocabulary allows and
32-bit otherwise. Its JSON metadata records that dtype and each document's id and length. The manifest
is written last, so its presence marks the dataset as complete.
"""

import json
from collections.abc import Collection, Iterable, Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from dailybars.llm.arrays import (
    sizes_to_offsets,
    segment_ids,
    to_record_batches,
    split_batches,
)
from dailybars.llm.documents import broadcast, prepare_workers, stage
from dailybars.llm.repeats import collapse_duplicates, expand_duplicates
from dailybars.llm.seekable import SeekableReader, SeekableWriter
from dailybars.llm.tokens import ID_TYPE, Encoder
from dailybars.runtime import folders
from dailybars.runtime.files import prepare_output_folder, open_file, publish_file
from dailybars.runtime.scratch import release
from dailybars.runtime.session import shuffle_partitions

_MANIFEST = "manifest"
_MIN_ID = np.iinfo(np.int64).min
_MANIFEST_SCHEMA = pa.schema(
    {
        "name": pa.string(),
        **dict.fromkeys(("first_id", "last_id", "n_docs", "n_tokens"), pa.int64()),
    }
)
_DOCUMENT_SCHEMA = pa.schema(
    {**dict.fromkeys(("doc_id", "start", "n_tokens"), pa.int64()), "ids": pa.binary()}
)


def write_token_files(
    docs: DataFrame,
    encoder: Encoder,
    folder: str,
    frame_bytes: int = 64 << 10,
    tokens_per_file: int = 1 << 27,
) -> DataFrame:
    """Tokenize the documents, write them to a new folder in ascending `doc_id` order, and return the manifest.

    A file is closed after the document that brings it to `tokens_per_file`. Null ids sort first, and rows with
    the same id are all written, ordered by a hash of their text. Heavily duplicated rows are spread across tasks.
    A null or empty text is encoded as just the end-of-document token.
    """
    if frame_bytes < 1:
        raise ValueError("frame_bytes must be positive")
    spark = docs.sparkSession
    folder, encoder_bc = prepare_output_folder(spark, folder), broadcast(spark, encoder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents = _encode_batches(batches, encoder_bc.value)
        for file_index, first_doc in enumerate(documents):
            name = f"tokens-{TaskContext.get().partitionId():08d}-{file_index:08d}.zst"
            file_stats = _write_file(
                folders.join(folder, name),
                chain([first_doc], documents),
                frame_bytes,
                tokens_per_file,
            )
            yield from to_record_batches([(name, *file_stats)], _MANIFEST_SCHEMA)

    expanded_df = expand_duplicates(collapse_duplicates(docs))
    sort_cols = ("doc_id", "tie", "copy_no")
    keyed_df = expanded_df.select(
        F.col("doc_id").cast("bigint"),
        F.xxhash64("text").alias("tie"),
        "copy_no",
        "text",
    )
    sorted_df = keyed_df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    manifest_df = stage(
        sorted_df.mapInArrow(write_partition, from_arrow_schema(_MANIFEST_SCHEMA))
    )
    # This unpartitioned window has only one row per file.
    start_offset = F.sum("n_tokens").over(Window.orderBy("name")) - F.col("n_tokens")
    manifest_df.withColumn("start", start_offset).write.parquet(
        folders.join(folder, _MANIFEST)
    )
    release(manifest_df)
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read each file's `name`, `first_id`, `last_id`, `n_docs`, `n_tokens` and `start` (its global token offset)."""
    return spark.read.parquet(folders.join(folder, _MANIFEST))


def read_token_files(
    spark: SparkSession, folder: str, doc_ids: Collection[int] | None = None
) -> DataFrame:
    """Read the `doc_id`, `start`, `n_tokens` and `ids` of all documents, or of those in `doc_ids` that exist.

    `start` is the document's global token offset, and `ids` holds little-endian 32-bit integers. Only frames
    that contain a requested document are read, and a checksum mismatch in any of them fails the job.
    """
    if doc_ids is not None:
        return fetch_documents(
            spark.createDataFrame(pa.table({"doc_id": pa.array(doc_ids, pa.int64())})),
            folder,
        )
    folder, manifest_df = folders.qualify_path(spark, folder), read_manifest(
        spark, folder
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            yield from to_record_batches(
                _read_file(folders.join(folder, entry["name"]), entry["start"]),
                _DOCUMENT_SCHEMA,
            )

    prepare_workers(spark)
    return manifest_df.repartition(shuffle_partitions(spark)).mapInArrow(
        read_partition, from_arrow_schema(_DOCUMENT_SCHEMA)
    )


def fetch_documents(requests: DataFrame, folder: str) -> DataFrame:
    """Like `read_token_files`, for a DataFrame of `doc_id`s of any size. Null, unknown and duplicate ids add no rows.

    Each request is routed to the files whose id range contains it, using a binary search of the manifest.
    Only the manifest is broadcast; it has one row per file, like Spark's own file listing for a table.
    """
    spark = requests.sparkSession
    manifest = (
        read_manifest(spark, folder)
        .where("last_id IS NOT NULL")
        .toArrow()
        .sort_by("start")
    )
    folder, manifest_bc = folders.qualify_path(spark, folder), broadcast(
        spark, manifest
    )

    def route_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_ids, last_ids = (
            manifest_bc.value[column].fill_null(_MIN_ID).to_numpy()
            for column in ("first_id", "last_id")
        )
        for batch in batches:
            doc_ids = batch["doc_id"].to_numpy()
            first_files = last_ids.searchsorted(doc_ids)
            offsets = sizes_to_offsets(
                first_ids.searchsorted(doc_ids, "right") - first_files
            )
            rows = segment_ids(offsets)
            yield pa.record_batch(
                {
                    "file": first_files[rows] + np.arange(len(rows)) - offsets[rows],
                    "doc_id": doc_ids[rows],
                }
            )

    def read_requested_docs(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        (entry,) = manifest_bc.value.slice(key[0].as_py(), 1).to_pylist()
        requested_ids = chain.from_iterable(
            batch["doc_id"].to_pylist() for batch in batches
        )
        yield from to_record_batches(
            _read_file(
                folders.join(folder, entry["name"]), entry["start"], requested_ids
            ),
            _DOCUMENT_SCHEMA,
        )

    doc_ids_df = requests.select(F.col("doc_id").cast("bigint")).dropna().distinct()
    routed_df = doc_ids_df.mapInArrow(route_requests, "file bigint, doc_id bigint")
    return routed_df.groupBy("file").applyInArrow(
        read_requested_docs, from_arrow_schema(_DOCUMENT_SCHEMA)
    )


def _encode_batches(
    batches: Iterator[pa.RecordBatch], encoder: Encoder
) -> Iterator[tuple[int | None, np.ndarray]]:
    for batch in split_batches(batches):
        token_ids, offsets = encoder.encode(batch["text"])
        yield from zip(
            batch["doc_id"].to_pylist(),
            np.split(token_ids.astype(encoder.narrowest_type), offsets[1:-1]),
        )


def _write_file(
    uri: str, documents: Iterable[tuple], frame_bytes: int, tokens_per_file: int
) -> tuple:
    """Write documents until the file is full; return its first and last `doc_id`, document count and token count."""
    doc_ids, lengths, n_tokens = [], [], 0
    with publish_file(uri) as stream:
        writer = SeekableWriter(stream, frame_bytes)
        for doc_id, token_ids in documents:
            writer.write(token_ids.tobytes())
            doc_ids.append(doc_id)
            lengths.append(len(token_ids))
            n_tokens += len(token_ids)
            if n_tokens >= tokens_per_file:
                break
        writer.finish(
            json.dumps(
                {"type": token_ids.dtype.str, "doc_ids": doc_ids, "lengths": lengths}
            ).encode()
        )
    return doc_ids[0], doc_ids[-1], len(doc_ids), n_tokens


def _read_file(
    uri: str, file_start: int, requested_ids: Iterable[int] | None = None
) -> Iterator[tuple]:
    with open_file(uri) as file:
        reader = SeekableReader(file)
        metadata = json.loads(reader.note())
        stored_dtype = np.dtype(metadata["type"])
        matched_ids = (
            None
            if requested_ids is None
            else set(metadata["doc_ids"]).intersection(requested_ids)
        )
        for doc_id, (start, stop) in zip(
            metadata["doc_ids"],
            pairwise(sizes_to_offsets(metadata["lengths"]).tolist()),
        ):
            if matched_ids is None or doc_id in matched_ids:
                token_ids = np.frombuffer(
                    reader.read(
                        start * stored_dtype.itemsize, stop * stored_dtype.itemsize
                    ),
                    stored_dtype,
                )
                yield doc_id, file_start + start, len(token_ids), token_ids.astype(
                    ID_TYPE
                ).tobytes()
