"""Convert web pages to and from WARC records, deduplicating identical payloads."""

import gzip
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from dailybars.llm.arrays import slice_by_bytes, to_record_batches
from dailybars.llm.documents import stage
from dailybars.llm.warc import ARCHIVE_SUFFIX
from dailybars.llm.warc_records import BLANK_LINE, format_record
from dailybars.operators.skew import skew_join
from dailybars.runtime import folders
from dailybars.runtime.files import prepare_output_folder, publish_file
from dailybars.runtime.scratch import release

# The WARC profile for identical-payload revisits, and the punctuation allowed unescaped in a URI.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URI_PUNCTUATION = "%:/?#[]@!$&'()*+,;="
_MANIFEST_SCHEMA = pa.schema({"archive": pa.string(), "n_records": pa.int64()})


def write_pages(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 100,
    file_bytes: int = 256 << 20,
    level: int = 1,
) -> DataFrame:
    """Write one record per (`page_id`, `url`, `html`) row to a new folder; return each `archive` and its `n_records`.

    Each file is a single gzip stream of about `file_bytes` before compression. When pages share a payload of at
    least `min_revisit_bytes`, rows with the smallest ID become response records and the rest become revisits.
    Null IDs rank last, null HTML is treated as empty, and a missing URL becomes `about:blank`. Duplicate rows
    are all written. Records are timestamped with `captured_at`, which defaults to the current time.
    """
    folder = prepare_output_folder(pages.sparkSession, folder)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    rows = pages.select(
        "page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload")
    )
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    groups = rows.where(F.length("payload") >= min_revisit_bytes).groupBy("digest")
    duplicates = stage(
        groups.agg(F.min("page_id").alias("first_id"), F.count("*").alias("n"))
        .where("n > 1")
        .drop("n")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[row_slice]
            for batch in batches
            for row_slice in slice_by_bytes(batch["payload"])
        )
        records = (
            _page_record(date=date, **page)
            for chunk in chunks
            for page in chunk.to_pylist()
        )
        for file_index, first_record in enumerate(records):
            archive = f"pages-{TaskContext.get().partitionId():08d}-{file_index:04d}{ARCHIVE_SUFFIX}"
            with publish_file(folders.join(folder, archive)) as file, gzip.GzipFile(
                "", "wb", level, file, 0
            ) as stream:
                n_records = n_bytes = 0
                for record in chain([first_record], records):
                    n_records, n_bytes = n_records + 1, n_bytes + stream.write(record)
                    if n_bytes >= file_bytes:
                        break
            yield from to_record_batches([(archive, n_records)], _MANIFEST_SCHEMA)

    # Sort within partitions so that a retried task writes identical files.
    sorted_rows = skew_join(rows, duplicates, ["digest"], "left").sortWithinPartitions(
        "page_id", "digest", "url"
    )
    manifest = stage(
        sorted_rows.mapInArrow(write_partition, from_arrow_schema(_MANIFEST_SCHEMA))
    )
    release(duplicates)
    return manifest


def describe_pages(records: DataFrame) -> DataFrame:
    """Return each fetched record's `page_id`, `payload_bytes`, `payload_digest`, `record_type` and `refers_to`.

    Size and SHA-256 are computed from the fetched payload. A revisit takes them from the response it references,
    whose page ID is `refers_to`. These columns are null if that response is not in `records`.
    """
    fields = F.col("fields")
    summaries = stage(
        records.select(
            fields["page-id"].try_cast("bigint").alias("page_id"),
            F.length("payload").cast("bigint").alias("payload_bytes"),
            F.sha2("payload", 256).alias("payload_digest"),
            fields["warc-type"].alias("record_type"),
            F.coalesce(fields["warc-refers-to"], fields["warc-record-id"]).alias(
                "response_id"
            ),
        )
    )
    responses, revisits = (
        summaries.where(F.col("record_type") == kind)
        for kind in ("response", "revisit")
    )
    targets = (
        responses.drop("record_type")
        .withColumnRenamed("page_id", "refers_to")
        .dropDuplicates(["response_id"])
    )
    resolved = skew_join(
        revisits.drop("payload_bytes", "payload_digest"),
        targets,
        ["response_id"],
        "left",
    )
    return responses.unionByName(resolved, allowMissingColumns=True).drop("response_id")


def _page_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    digest: str,
    first_id: int | None,
    date: str,
) -> bytes:
    is_revisit = first_id not in (None, page_id)
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", safe=_URI_PUNCTUATION),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": _record_id(first_id, digest) if is_revisit else None,
        "Page-Id": page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}"
    return format_record(
        fields, http_header.encode() + BLANK_LINE + (b"" if is_revisit else payload)
    )


def _record_id(page_id: int | None, digest: str) -> str:
    """Build a deterministic record ID, so that a revisit can reference its response without a lookup."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}/{digest}').urn}>"
