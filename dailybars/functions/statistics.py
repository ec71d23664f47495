"""Correlation and beta that return null for a constant series, where Spark's `corr` raises or is unstable."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from dailybars.functions import ColumnOrName


def is_non_constant(value: ColumnOrName) -> Column:
    """Check whether the values in a group differ. Unlike a variance check, this has no rounding error."""
    return F.min(value) < F.max(value)


def correlation(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Compute the Pearson correlation over a group of complete pairs, or null if either side is constant."""
    std_product = F.stddev_pop(left) * F.stddev_pop(right)
    return F.when(
        is_non_constant(left) & is_non_constant(right),
        F.try_divide(F.covar_pop(left, right), std_product),
    )


def beta(response: ColumnOrName, factor: ColumnOrName) -> Column:
    """Compute the slope of `response` on `factor` over a group of complete pairs, or null if `factor` is constant."""
    return F.when(
        is_non_constant(factor),
        F.try_divide(F.covar_pop(response, factor), F.var_pop(factor)),
    )
