"""Pack each series' full history into one row, and convert batches of those rows to NumPy arrays.

A history has at most one entry per date, so the calendar bounds a row's size. Packing lets a task
process thousands of series in one vectorised step, whereas `applyInPandas` makes one call per series.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Maximum number of elements in a series-by-date matrix that a task builds at once: 64 MB of doubles.
MATRIX_CELLS = 8_000_000

Batch = pa.RecordBatch | pa.Table


def pack(
    df: DataFrame, series_col: str, value_col: str, min_length: int = 1
) -> DataFrame:
    """Pack each series with at least `min_length` points into a row: `name`, and date-ordered epoch `days` and `values`."""
    points = F.sort_array(
        F.collect_list(
            F.struct(F.unix_date("date").alias("day"), F.col(value_col).alias("value"))
        )
    )
    packed = (
        df.groupBy(series_col)
        .agg(points.alias("points"))
        .where(F.size("points") >= min_length)
    )
    return packed.select(series_col, "points.day", "points.value").toDF(
        "name", "days", "values"
    )


def collect_calendar(packed: DataFrame) -> np.ndarray:
    """Collect the sorted, distinct days across all histories."""
    days = packed.select(F.explode("days").alias("day")).distinct().collect()
    return np.sort(np.array([row.day for row in days], dtype=np.int32))


class RaggedArray(NamedTuple):
    """A flattened array column, with each row's start offset and length."""

    flat: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray


def to_ragged_array(batch: Batch, column: str) -> RaggedArray:
    """Return an array column of a batch as a `RaggedArray`."""
    lengths = pc.list_value_length(batch[column]).to_numpy().astype(np.int64)
    return RaggedArray(
        pc.list_flatten(batch[column]).to_numpy(), np.cumsum(lengths) - lengths, lengths
    )


def to_dense_matrix(
    batch: Batch, calendar: np.ndarray, absent: float = 0.0
) -> np.ndarray:
    """Convert a batch to a series-by-date matrix, filling gaps with `absent` and dropping days outside the calendar."""
    days = to_ragged_array(batch, "days")
    values = to_ragged_array(batch, "values")
    rows = np.repeat(np.arange(batch.num_rows), days.lengths)
    in_calendar = np.isin(days.flat, calendar)
    matrix = np.full((batch.num_rows, len(calendar)), absent)
    matrix[rows[in_calendar], np.searchsorted(calendar, days.flat[in_calendar])] = (
        values.flat[in_calendar]
    )
    return matrix


def split_batches(
    batches: Iterable[pa.RecordBatch], n_columns: int
) -> Iterator[pa.RecordBatch]:
    """Slice batches so that each slice's matrix of `n_columns` columns fits within `MATRIX_CELLS`."""
    max_rows = max(1, MATRIX_CELLS // max(n_columns, 1))
    for batch in batches:
        for start in range(0, batch.num_rows, max_rows):
            yield batch.slice(start, max_rows)
