"""Builders for small test inputs. All prices and responses in the tests are synthetic."""

import json
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dailybars import schemas
from dailybars.market import QUOTE_FIELDS

NAN = float("nan")
INF = float("inf")
FETCHED_AT = datetime(2025, 2, 1, 12)
NEW_YEAR_EPOCH = 1704067200


def day(day_number: int) -> date:
    """Return the date for a 1-based day number. Day 1 is Monday, 2024-01-01."""
    return date(2023, 12, 31) + timedelta(int(day_number))


def to_arrow_table(rows: Iterable[Mapping], schema: StructType) -> pa.Table:
    """Convert rows to an Arrow table, filling missing columns with null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def to_dataframe(
    spark: SparkSession, rows: Iterable[Mapping], schema: StructType
) -> DataFrame:
    return spark.createDataFrame(to_arrow_table(rows, schema), schema)


def save(path: Path, rows: Iterable[Mapping], schema: StructType) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(to_arrow_table(rows, schema), path)
    return str(path)


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (default: all) of a small DataFrame as sorted tuples."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def get_file_mtimes(folder: str | Path) -> dict[Path, int]:
    """Return the modification time of each Parquet file under `folder`."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*.parquet")
        if path.is_file()
    }


def make_price_fact(
    spark: SparkSession, closes_by_symbol: Mapping[str, Sequence[float | None]]
) -> DataFrame:
    """Build a price fact table with each symbol's closes on consecutive days, starting at day 1."""
    rows = (
        {"symbol": symbol, "date": day(day_number), "close": close}
        for symbol, closes in closes_by_symbol.items()
        for day_number, close in enumerate(closes, start=1)
    )
    return to_dataframe(spark, rows, schemas.FACT_PRICES)


def make_macro_fact(
    spark: SparkSession, values_by_metric: Mapping[str, Sequence[float | None]]
) -> DataFrame:
    """Build a macro fact table with each metric's values on consecutive days, starting at day 1."""
    return make_price_fact(spark, values_by_metric).selectExpr(
        "date", "symbol AS metric", "close AS value", "source"
    )


def make_raw_row(
    batch_id: int,
    row_no: int,
    row_date: int | str | None,
    symbol: str | None,
    close: float | None,
    **overrides,
) -> dict:
    """Build a row for any raw table. `row_date` is either a day number or a raw date string."""
    key = {
        "date": day(row_date).isoformat() if isinstance(row_date, int) else row_date,
        "symbol": symbol,
        "metric": symbol,
    }
    values = {"close": close, "value": close, "source": "test"}
    return {
        "batch_id": batch_id,
        "row_no": row_no,
        "fetched_at": FETCHED_AT,
        **key,
        **values,
        **overrides,
    }


def response(response_id: int, payload: str | list | None, **overrides) -> dict:
    """Build a successful daily Bitcoin candle response, applying any field `overrides`."""
    metadata = {
        "response_id": response_id,
        "fetched_at": FETCHED_AT,
        "product_id": "BTC-USD",
        "granularity": 86400,
    }
    return {
        **metadata,
        "http_status": 200,
        "payload": json.dumps(payload) if isinstance(payload, list) else payload,
        **overrides,
    }


def make_quote_frame(
    download_id: int,
    row_no: int,
    quote_time: datetime | None,
    cells: Iterable[tuple] | None,
) -> dict:
    """Build a quote frame from (field, ticker, value) tuples."""
    cell_dicts = (
        None
        if cells is None
        else [dict(zip(("field", "ticker", "value"), cell)) for cell in cells]
    )
    return {
        "download_id": download_id,
        "row_no": row_no,
        "fetched_at": FETCHED_AT,
        "quote_time": quote_time,
        "cells": cell_dicts,
    }


def make_bar_cells(
    ticker: str, value: float, without: str | None = None
) -> list[tuple]:
    """Build a bar's cells with the same value in every field, omitting the field named by `without`."""
    return [(field, ticker, value) for field in QUOTE_FIELDS if field != without]


def save_download(
    folder: Path,
    download_id: int,
    columns: Mapping[str, list],
    timestamps: list | None = None,
) -> None:
    """Write a wide download in the fetcher's output format. Defaults to a single row on day 1."""
    folder.mkdir(parents=True, exist_ok=True)
    dates = pa.array(
        [datetime(2024, 1, 1)] if timestamps is None else timestamps, pa.timestamp("ns")
    )
    pq.write_table(
        pa.table({"Date": dates, **columns}), folder / f"{download_id}.parquet"
    )


def save_responses(folder: Path, responses: Iterable[Mapping]) -> None:
    """Write responses in the fetcher's output format: one body file per payload and one log line per call."""
    folder.mkdir(parents=True, exist_ok=True)
    with (folder / "calls.jsonl").open("a") as log_file:
        for call in map(dict, responses):
            if (payload := call.pop("payload")) is not None:
                call["body_bytes"] = (
                    folder / f"{call['response_id']}.body"
                ).write_bytes(payload.encode())
            print(json.dumps(call, default=datetime.isoformat), file=log_file)
