"""Represent symbols as unit vectors of centred daily returns, and compute distributed sums over them."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dailybars.functions.numbers import is_valid_price
from dailybars.models.histories import (
    split_batches,
    collect_calendar,
    to_dense_matrix,
    pack,
)
from dailybars.operators.series import compute_returns
from dailybars.runtime.scratch import materialize


@dataclass(frozen=True)
class Vectors:
    """Packed unit vectors, their count, and the calendar days that form their dimensions."""

    rows: DataFrame
    count: int
    calendar: np.ndarray

    def total(
        self, measure: Callable[[np.ndarray], np.ndarray], shape: tuple[int, int]
    ) -> np.ndarray:
        """Sum `measure` over all blocks of vectors on the executors, collecting only a result of size `shape`."""
        sum_partition = partial(_partial_sums, measure, shape, self.calendar)
        partial_sums = self.rows.mapInArrow(sum_partition, "cell long, value double")
        totals = (
            partial_sums.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
        )
        result = np.zeros(shape)
        result.flat[totals["cell"].to_numpy()] = totals["value"].to_numpy()
        return result


def return_vectors(prices: DataFrame, min_returns: int = 60) -> Vectors:
    """Build a mean-centred, L2-normalised return vector per symbol. Short and constant histories are dropped.

    The dot product of two vectors is the correlation of the two symbols, shrunk by their non-overlapping dates.
    """
    window = Window.partitionBy("symbol")
    daily_return = F.col("daily_return")
    has_variance = F.min(daily_return).over(window) < F.max(daily_return).over(window)
    centred = compute_returns(prices).withColumn(
        "centred", F.when(has_variance, daily_return - F.avg(daily_return).over(window))
    )
    with_norm = centred.withColumn(
        "length", F.sqrt(F.sum(F.col("centred") ** 2).over(window))
    ).filter(is_valid_price("length"))
    normalised = with_norm.withColumn("weight", F.col("centred") / F.col("length"))
    packed = materialize(pack(normalised, "symbol", "weight", min_returns))
    return Vectors(packed, packed.count(), collect_calendar(packed))


def _partial_sums(
    measure: Callable[[np.ndarray], np.ndarray],
    shape: tuple[int, int],
    calendar: np.ndarray,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    total = np.zeros(shape)
    for block in split_batches(batches, max(*shape, len(calendar))):
        total += measure(to_dense_matrix(block, calendar))
    nonzero_indices = np.flatnonzero(total)
    yield pa.record_batch(
        {"cell": nonzero_indices, "value": total.ravel()[nonzero_indices]}
    )
