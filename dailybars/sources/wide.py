"""Helpers for wide-format quote tables, where each value column is identified by a field and a ticker.

The header is either nested (one struct of tickers per field) or flat (columns named
`field__ticker`). It is parsed from the schema alone, so these helpers work for any set of tickers.
"""

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dailybars.errors import EmptyResultError, HeaderError
from dailybars.functions import quoted
from dailybars.functions.dates import Bound, time_within
from dailybars.functions.numbers import nan_to_null
from dailybars.functions.tickers import validate_tickers

log = logging.getLogger(__name__)

SEPARATOR = "__"
# Row ID and timestamp columns of a landing table.
ROW_ID_COLUMNS = ("download_id", "row_no")
LANDED_TIME_COLUMN = "quote_time"


class HeaderCell(NamedTuple):
    """A leaf column of the header. `ticker` is None for row-level columns such as the date."""

    field: str
    ticker: str | None
    path: tuple[str, ...]

    @property
    def flat_name(self) -> str:
        return (
            self.field
            if self.ticker is None
            else f"{self.field}{SEPARATOR}{self.ticker}"
        )

    @property
    def value(self) -> Column:
        """The column expression for this cell. NaN is converted to null in ticker columns."""
        return (
            quoted(*self.path)
            if self.ticker is None
            else nan_to_null(quoted(*self.path))
        )


def parse_header(wide_df: DataFrame) -> list[HeaderCell]:
    """Return the header's leaf columns in schema order. Flat names are split on the first separator."""
    cells = []
    for column in wide_df.schema:
        if isinstance(column.dataType, StructType):
            cells += [
                HeaderCell(column.name, parse_ticker(name), (column.name, name))
                for name in column.dataType.names
            ]
        else:
            field, _, suffix = column.name.partition(SEPARATOR)
            cells.append(
                HeaderCell(
                    field if parse_ticker(suffix) else column.name,
                    parse_ticker(suffix),
                    (column.name,),
                )
            )
    return cells


def get_value_cells(wide_df: DataFrame) -> list[HeaderCell]:
    """Return the header cells that have a ticker. Raise `HeaderError` if there are none."""
    cells = [cell for cell in parse_header(wide_df) if cell.ticker is not None]
    if not cells:
        raise HeaderError(
            f"No column names a field and a ticker among {wide_df.columns}"
        )
    return cells


def get_row_columns(wide_df: DataFrame) -> list[Column]:
    """Return the row-level columns: the timestamp and any row IDs."""
    return [
        cell.value.alias(cell.field)
        for cell in parse_header(wide_df)
        if cell.ticker is None
    ]


def find_time_column(columns: Sequence[str]) -> str:
    """Return the name of the timestamp column, preferring `Date`, then `date`, then the first column."""
    return next((name for name in ("Date", "date") if name in columns), columns[0])


def drop_copies(wide_df: DataFrame) -> DataFrame:
    """Deduplicate by row ID. Without ID columns, identical rows may be distinct records, so all are kept."""
    return (
        wide_df.dropDuplicates(list(ROW_ID_COLUMNS))
        if set(ROW_ID_COLUMNS) <= set(wide_df.columns)
        else wide_df
    )


def flatten(wide_df: DataFrame, tickers: Sequence[str] | None = None) -> DataFrame:
    """Flatten to `field__ticker` columns for the given tickers (default: all). Flat input keeps its column names."""
    validate_tickers(tickers)
    cells = [
        cell
        for cell in parse_header(wide_df)
        if cell.ticker is None or tickers is None or cell.ticker in tickers
    ]
    return wide_df.select(*(cell.value.alias(cell.flat_name) for cell in cells))


def normalize_date_column(wide_df: DataFrame) -> DataFrame:
    """Rename the timestamp column (`quote_time` in a landing table) to `date` and cast it to `timestamp_ntz`."""
    is_landed = {*ROW_ID_COLUMNS, LANDED_TIME_COLUMN} <= set(
        wide_df.columns
    ) and find_time_column(wide_df.columns) in ROW_ID_COLUMNS
    renamed_df = wide_df.withColumnRenamed(
        LANDED_TIME_COLUMN if is_landed else find_time_column(wide_df.columns), "date"
    )
    return renamed_df.withColumn("date", F.col("date").cast("timestamp_ntz"))


def scan_quotes(
    wide_df: DataFrame, tickers: Sequence[str], start: Bound, end: Bound = None
) -> DataFrame:
    """Return flattened quotes for `tickers` in the range [start, end). Raise `EmptyResultError` if there are none.

    Column pruning skips the Parquet columns of all other tickers, regardless of the table's width.
    """
    flat_df = (
        normalize_date_column(flatten(wide_df, tickers))
        .drop("fetched_at")
        .filter(time_within("date", start, end))
    )
    missing_tickers = set(tickers) - {cell.ticker for cell in parse_header(flat_df)}
    if missing_tickers == set(tickers) or flat_df.isEmpty():
        raise EmptyResultError(
            f"No quotes of {', '.join(tickers)} in the range from {start} to {end or 'the end'}"
        )
    if missing_tickers:
        log.warning(
            "The quote table has no columns for %s", ", ".join(sorted(missing_tickers))
        )
    return drop_copies(flat_df)


def parse_ticker(label: str) -> str | None:
    """Return the ticker in a header label, or None for the vendor's placeholders (blank or 'nan')."""
    return label if label.strip() and label != "nan" else None
