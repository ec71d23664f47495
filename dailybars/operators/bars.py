"""Resample OHLCV bars to a longer period."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def bar_aggregates(time_col: str, count_alias: str) -> list[Column]:
    """Return aggregates for first open, max high, min low, last close, total volume and bar count, skipping nulls."""
    return [
        F.min_by("open", F.when(F.isnotnull("open"), F.col(time_col))).alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", F.when(F.isnotnull("close"), F.col(time_col))).alias("close"),
        F.sum("volume").alias("volume"),
        F.count("*").alias(count_alias),
    ]
