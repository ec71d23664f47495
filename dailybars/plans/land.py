"""Append vendor response files saved by a fetcher to the landing tables read by extracts and streams.

Jobs are idempotent: each ingests an entire folder and skips ids that have already landed.
Data is only appended, and only as the final step, so a failed job leaves the landing table unchanged.
"""

from collections.abc import Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from dailybars.functions.dates import utc_time
from dailybars.functions.tickers import validate_tickers
from dailybars.market import MACRO_FIELD, REQUIRED_PRICE_FIELDS
from dailybars.runtime import folders
from dailybars.runtime.scratch import materialize, release
from dailybars.runtime.shipping import ship_library
from dailybars.schemas import BIGINT, CANDLE_PAYLOADS, INT, QUOTE_FRAMES, STRING, schema
from dailybars.sources import wide
from dailybars.sources.datasets import validate_output_path, publish

# Fields required by each table's extract.
REQUIRED_FIELDS = {"etf_frames": REQUIRED_PRICE_FIELDS, "macro_frames": (MACRO_FIELD,)}

CALL_LOG_SCHEMA = StructType([*CANDLE_PAYLOADS[:-1], *schema(body_bytes=BIGINT)])
LANDED_FRAMES_SCHEMA = StructType([*QUOTE_FRAMES, *schema(table_name=STRING)])

_DOWNLOAD_KEY = ["table_name", "download_id"]
_PARSED_SCHEMA = StructType(
    [*LANDED_FRAMES_SCHEMA, *schema(n_columns=INT, fields=ArrayType(STRING))]
)


def land_responses(
    spark: SparkSession, source_dir: str, landing_path: str
) -> DataFrame:
    """Ingest saved exchange API calls, including failed ones, and return the landing table.

    `.json` or `.jsonl` files anywhere under `source_dir` log one call per line, with `response_id`, `fetched_at` in
    UTC, `product_id`, `granularity`, `http_status` (null on timeout) and `body_bytes` (null if there is no body).
    Each body is read from `<response_id>.body` and stored unmodified. The job fails if a body is missing or its
    size differs from the log, since the fetcher may still be writing it.
    """
    validate_output_path(spark, landing_path, source_dir)
    reader = spark.read.schema(CALL_LOG_SCHEMA).option("recursiveFileLookup", True)
    calls = reader.json(
        str(source_dir), mode="FAILFAST", pathGlobFilter="*.{json,jsonl}"
    ).dropDuplicates(["response_id"])
    new_calls = calls.join(
        _read_landed(spark, landing_path, CANDLE_PAYLOADS), "response_id", "left_anti"
    )
    bodies = _read_binary_files(spark, source_dir, "*.body").select(
        _file_id().alias("response_id"), "content"
    )

    # Spark skips empty files, so use the logged size to distinguish an empty body from a missing one.
    body = F.coalesce("content", F.when(F.col("body_bytes") == 0, F.lit(b"")))
    size_error = F.raise_error(
        F.format_string("The body of response %s is not as logged", "response_id")
    )
    payload = F.when(
        F.length(body).eqNullSafe(F.col("body_bytes")), body.cast("string")
    ).otherwise(size_error)
    responses = new_calls.join(bodies, "response_id", "left").withColumn(
        "payload", payload
    )
    responses.select(*CANDLE_PAYLOADS.names).write.mode("append").parquet(
        str(landing_path)
    )
    return _read_landed(spark, landing_path, CANDLE_PAYLOADS)


def land_downloads(
    spark: SparkSession,
    source_dir: str,
    landing_path: str,
    tickers: Sequence[str] | None = None,
    required_fields: Mapping[str, Sequence[str]] = REQUIRED_FIELDS,
) -> DataFrame:
    """Ingest wide-format downloads saved as `<table name>/<download id>.parquet`, and return all landed frames.

    Each file is read with its own schema and optionally filtered to `tickers`. Extracts then read the frames from
    `<landing_path>/table_name=<table name>`. An empty download is stored as one frame with no timestamp or cells.
    Files with no value columns or missing one of their `required_fields` are reported at `header_report_path`.

    Only new downloads are parsed; report entries for previously landed downloads are preserved. If a download
    appears in several subdirectories, the most recently modified file is used.
    """
    validate_tickers(tickers)
    validate_output_path(spark, landing_path, source_dir)
    ship_library(spark)
    files = _read_binary_files(spark, source_dir, "*.parquet").select(
        F.split_part("path", F.lit("/"), F.lit(-2)).alias("table_name"),
        _file_id().alias("download_id"),
        F.struct("modificationTime", "path", "content").alias("file"),
    )
    landed_keys = materialize(
        _read_landed(spark, landing_path, LANDED_FRAMES_SCHEMA)
        .select(*_DOWNLOAD_KEY)
        .distinct()
    )
    pending = (
        files.join(landed_keys, _DOWNLOAD_KEY, "left_anti")
        .groupBy(*_DOWNLOAD_KEY)
        .agg(F.max("file").alias("file"))
    )
    fetched_at = utc_time(F.unix_seconds("file.modificationTime")).alias("fetched_at")
    downloads = pending.select(*_DOWNLOAD_KEY, fetched_at, "file.content")
    frames = materialize(
        downloads.mapInArrow(partial(_parse_downloads, tickers), _PARSED_SCHEMA)
    )

    problems = _header_problems(frames.where(F.col("row_no") == 0), required_fields)
    report_path = header_report_path(landing_path)
    if folders.exists(spark, report_path):
        problems = problems.unionByName(
            spark.read.schema(problems.schema)
            .parquet(report_path)
            .join(landed_keys, _DOWNLOAD_KEY)
        )
    publish(problems, report_path)

    new_frames = frames.select(*LANDED_FRAMES_SCHEMA.names)
    # Keep each download in a single file so it lands atomically, while small downloads share a file.
    new_frames.repartition(*_DOWNLOAD_KEY).write.mode("append").partitionBy(
        "table_name"
    ).parquet(str(landing_path))
    release(frames, landed_keys)
    return _read_landed(spark, landing_path, LANDED_FRAMES_SCHEMA)


def header_report_path(landing_path: str) -> str:
    """Return the path where `land_downloads` reports invalid headers, a sibling of `landing_path`."""
    return f"{str(landing_path).rstrip('/')}_headers"


def _read_binary_files(spark: SparkSession, source_dir: str, pattern: str) -> DataFrame:
    return (
        spark.read.format("binaryFile")
        .options(pathGlobFilter=pattern, recursiveFileLookup=True)
        .load(str(source_dir))
    )


def _file_id() -> Column:
    file_id = F.regexp_extract("path", r"/(-?\d+)\.\w+$", 1).try_cast("bigint")
    return F.coalesce(
        file_id, F.raise_error(F.format_string("%s is not named by an id", "path"))
    )


def _read_landed(
    spark: SparkSession, landing_path: str, table_schema: StructType
) -> DataFrame:
    folders.mkdirs(spark, landing_path)
    return spark.read.schema(table_schema).parquet(str(landing_path))


def _parse_downloads(
    tickers: Sequence[str] | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Parse each downloaded Parquet file with PyArrow.

    Spark's reader would merge the file schemas and cannot distinguish `Close__X` from `close__X`.
    """
    for batch in batches:
        for row_index, content in enumerate(batch["content"]):
            frames = _parse_frames(
                pq.ParquetFile(pa.BufferReader(content.as_buffer())).read(), tickers
            )
            metadata = batch.drop_columns("content").take(
                np.full(len(frames["row_no"]), row_index)
            )
            columns = dict(zip(metadata.column_names, metadata.columns)) | frames
            yield pa.record_batch(columns).select(
                [*LANDED_FRAMES_SCHEMA.names, "n_columns", "fields"]
            )


def _parse_frames(
    download: pa.Table, tickers: Sequence[str] | None
) -> dict[str, pa.Array]:
    """Convert a download to Arrow arrays holding its rows, their cells and a header summary."""
    value_columns = list(_value_columns(download))
    columns = [
        column for column in value_columns if tickers is None or column[1] in tickers
    ]
    fields, symbols = (
        pa.array([column[index] for column in columns], pa.string()) for index in (0, 1)
    )
    values = np.array(
        [column.cast(pa.float64(), safe=False).to_numpy() for _, _, column in columns],
        float,
    ).T.ravel()
    column_indices = np.tile(np.arange(len(columns)), download.num_rows)
    cells = [
        fields.take(column_indices),
        symbols.take(column_indices),
        pa.array(values, from_pandas=True),
    ]

    times = (
        download[wide.find_time_column(download.column_names)].combine_chunks()
        if download.num_rows
        else pa.nulls(1)
    )
    local_times = (
        pc.local_timestamp(times) if pa.types.is_timestamp(times.type) else times
    )
    offsets = np.minimum(np.arange(len(times) + 1) * len(columns), len(values))
    return {
        "row_no": pa.array(range(len(times)), pa.int32()),
        "quote_time": local_times.cast(pa.timestamp("us"), safe=False),
        "cells": pa.ListArray.from_arrays(
            offsets, pa.StructArray.from_arrays(cells, ["field", "ticker", "value"])
        ),
        "n_columns": pa.repeat(pa.scalar(len(value_columns), pa.int32()), len(times)),
        "fields": pa.repeat(
            pa.scalar(
                sorted({column[0] for column in value_columns}), pa.list_(pa.string())
            ),
            len(times),
        ),
    }


def _value_columns(download: pa.Table) -> Iterator[tuple[str, str, pa.ChunkedArray]]:
    """Yield (field, ticker, values) for each flat or nested column whose name includes a ticker."""
    for name, column in zip(download.column_names, download.columns):
        if pa.types.is_struct(column.type):
            candidates = [
                (name, subfield.name, values)
                for subfield, values in zip(column.type, column.flatten())
            ]
        else:
            candidates = [(*name.partition(wide.SEPARATOR)[::2], column)]
        yield from (
            candidate for candidate in candidates if wide.parse_ticker(candidate[1])
        )


def _header_problems(
    downloads: DataFrame, required_fields: Mapping[str, Sequence[str]]
) -> DataFrame:
    required_exprs = (
        F.when(F.col("table_name") == table, F.lit(list(fields)))
        for table, fields in required_fields.items()
    )
    missing_fields = F.array_except(
        F.coalesce(*required_exprs, F.array().cast("array<string>")), "fields"
    )
    problem = F.when(F.col("n_columns") == 0, "no_value_columns").when(
        F.size(missing_fields) > 0, "lacks_fields"
    )
    return downloads.select(
        *_DOWNLOAD_KEY,
        problem.alias("problem"),
        F.array_join(missing_fields, ",").alias("lacking"),
    ).dropna()
