"""Make web archives seekable by recompressing them with one gzip member per record.

A file compressed as a single gzip stream can only be read sequentially. `normalise_archives` decompresses
it once, writes each record as a separate member and stores the offsets in a sidecar index. Spark can
then query that index as a table and fetch arbitrary records in parallel.
"""

import gzip
import io
import json
import posixpath
import zlib
from collections.abc import Iterator
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from dailybars.errors import InputError
from dailybars.llm.arrays import to_record_batches
from dailybars.llm.documents import prepare_workers, stage
from dailybars.llm.warc_records import (
    BLANK_LINE,
    extract_payload,
    read_block,
    read_header,
)
from dailybars.runtime import folders
from dailybars.runtime.files import prepare_output_folder, open_file, publish_file

ARCHIVE_SUFFIX, INDEX_SUFFIX = ".warc.gz", ".idx"

_GZIP_FRAMING = 16 + zlib.MAX_WBITS
_REPORT_SCHEMA = pa.schema(
    {
        "source": pa.string(),
        "archive": pa.string(),
        "n_records": pa.int64(),
        "error": pa.string(),
    }
)
_INDEX_SCHEMA = "archive string, offset bigint, length bigint, record_type string, record_id string, url string"
_RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "fields": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
    }
)


def normalise_archives(
    spark: SparkSession, source_folder: str, folder: str, level: int = 6
) -> DataFrame:
    """Rewrite every `.warc.gz` under `source_folder` into a new folder.

    Return a report with `source`, `archive`, `n_records` and `error`. Headers and blocks are copied byte for
    byte, regardless of the source's gzip member layout. A truncated or non-WARC source is reported in `error`
    and produces no output; the other sources are still rewritten.
    """
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter=f"*{ARCHIVE_SUFFIX}", recursiveFileLookup=True
    )
    # Spark partitions the files by size and does not open them when only the path is selected.
    sources, folder = reader.load(source_folder).select("path"), prepare_output_folder(
        spark, folder
    )

    def normalise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for source in chain.from_iterable(
            batch["path"].to_pylist() for batch in batches
        ):
            stem = posixpath.basename(source).removesuffix(ARCHIVE_SUFFIX)
            archive = (
                f"{stem}-{xxhash.xxh64_hexdigest(source.encode())}{ARCHIVE_SUFFIX}"
            )
            try:
                report = (
                    source,
                    archive,
                    _rewrite_archive(source, folder, archive, level),
                    None,
                )
            except (InputError, EOFError, gzip.BadGzipFile, zlib.error) as error:
                report = (source, None, 0, str(error))
            yield from to_record_batches([report], _REPORT_SCHEMA)

    return stage(sources.mapInArrow(normalise, from_arrow_schema(_REPORT_SCHEMA)))


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read each record's `archive`, gzip member `offset` and `length`, `record_type`, `record_id` and `url`."""
    return spark.read.schema(_INDEX_SCHEMA).json(
        folder, mode="FAILFAST", pathGlobFilter=f"*{INDEX_SUFFIX}"
    )


def fetch_records(index: DataFrame, folder: str) -> DataFrame:
    """Fetch `archive`, `offset`, header `fields` and `payload` for each index row, decompressing only those records.

    Field names are lowercased. The payload is the body for HTTP messages, with chunked transfer encoding
    decoded, and the whole block for other records.
    """
    folder = folders.qualify_path(index.sparkSession, folder)

    def read_records(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        entries = chain.from_iterable(batch.to_pylist() for batch in batches)
        for archive, archive_entries in groupby(entries, itemgetter("archive")):
            with open_file(folders.join(folder, archive)) as file:
                for entry in archive_entries:
                    member = io.BytesIO(
                        zlib.decompress(
                            file.read_at(entry["length"], entry["offset"]),
                            _GZIP_FRAMING,
                        )
                    )
                    _, fields = read_header(member)
                    yield archive, entry["offset"], fields, extract_payload(
                        fields, b"".join(read_block(member, fields))
                    )

    prepare_workers(index.sparkSession)
    members = index.select("archive", "offset", "length").sortWithinPartitions(
        "archive", "offset"
    )
    return members.mapInArrow(
        lambda batches: to_record_batches(read_records(batches), _RECORD_SCHEMA),
        from_arrow_schema(_RECORD_SCHEMA),
    )


def _rewrite_archive(source: str, folder: str, archive: str, level: int) -> int:
    """Stream each record into its own gzip member and return the count. The index is published after the archive."""
    n_records = 0
    with (
        open_file(source) as compressed,
        gzip.GzipFile(fileobj=compressed, mode="rb") as stream,
        publish_file(folders.join(folder, archive + INDEX_SUFFIX)) as index,
        publish_file(folders.join(folder, archive)) as output,
    ):
        for header, fields in iter(lambda: read_header(stream), None):
            offset, compressor = output.tell(), zlib.compressobj(
                level, wbits=_GZIP_FRAMING
            )
            for chunk in chain([header], read_block(stream, fields), [BLANK_LINE]):
                output.write(compressor.compress(chunk))
            output.write(compressor.flush())
            entry = {
                "archive": archive,
                "offset": offset,
                "length": output.tell() - offset,
                "record_type": fields.get("warc-type"),
                "record_id": fields.get("warc-record-id"),
                "url": fields.get("warc-target-uri"),
            }
            index.write(json.dumps(entry).encode() + b"\n")
            n_records += 1
    return n_records
