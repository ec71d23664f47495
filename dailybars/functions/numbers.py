"""Validation and safe arithmetic for vendor values, which can be null, NaN, infinite, zero or negative."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from dailybars.functions import ColumnOrName, column


def nan_to_null(value: ColumnOrName) -> Column:
    """Replace NaN with null, preserving the data type. Vendors use NaN for missing values."""
    return F.when(~F.isnan(value), column(value))


def is_present(value: ColumnOrName) -> Column:
    """Check that the value is neither null nor NaN."""
    return F.isnotnull(value) & ~F.isnan(value)


def is_finite(value: ColumnOrName) -> Column:
    """Check that the value is neither NaN nor infinite. One comparison suffices: Spark orders NaN above infinity."""
    return F.abs(value) < math.inf


def is_valid_price(value: ColumnOrName) -> Column:
    """Check that the value is finite and positive, so that ratios and logarithms are well defined."""
    value = column(value)
    return (value > 0) & (value < math.inf)


def finite_or_null(value: ColumnOrName) -> Column:
    """Return the value if it is finite, otherwise null."""
    return F.when(is_finite(value), column(value))


def price_or_null(value: ColumnOrName) -> Column:
    """Return the value if it is finite and positive, otherwise null."""
    return F.when(is_valid_price(value), column(value))


def growth(end_price: ColumnOrName, start_price: ColumnOrName) -> Column:
    """Compute the simple return from `start_price` to `end_price`."""
    return F.try_divide(end_price, start_price) - 1
