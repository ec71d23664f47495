"""Audit landed vendor responses before extraction."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dailybars.functions.numbers import is_present
from dailybars.functions.tickers import is_ticker
from dailybars.sources import candles


def candle_response_audit(responses: DataFrame) -> DataFrame:
    """Report each exchange response's outcome and, if valid, its time range, duplicate timestamps and gaps."""
    decoded = candles.decode(responses).withColumn(
        "times", F.sort_array(F.array_distinct("candles.epoch_seconds"))
    )
    times = F.col("times")
    n_candles = F.array_size("candles").cast("bigint")
    times_after_gap = F.filter(
        times,
        lambda time, index: time
        > F.try_add(F.get(times, index - 1), F.col("granularity")),
    )
    audited = decoded.select(
        "response_id",
        "product_id",
        "granularity",
        "outcome",
        n_candles.alias("n_candles"),
        F.array_min(times).alias("first_time"),
        F.array_max(times).alias("last_time"),
        (n_candles - F.array_size(times)).alias("n_repeated"),
        F.array_size(times_after_gap).cast("bigint").alias("n_gaps"),
    )
    return audited.distinct()


def download_audit(frames: DataFrame, required_fields: Sequence[str]) -> DataFrame:
    """Report each quote download's size, missing cell count and missing required fields.

    Each frame is reduced to a few counts and its tickers before any shuffle.
    """
    has_quote_time = F.isnotnull("quote_time")
    ticker_cells = F.col("named")
    cells_df = frames.withColumn(
        "named",
        F.when(has_quote_time, F.filter("cells", lambda cell: is_ticker(cell.ticker))),
    )
    cells_df = cells_df.withColumn(
        "filled", F.filter(ticker_cells, lambda cell: is_present(cell.value))
    )
    frame_stats = cells_df.select(
        "download_id",
        "row_no",
        has_quote_time.alias("is_dated"),
        F.array_size(ticker_cells).alias("n_cells"),
        F.array_size("filled").alias("n_filled"),
        F.array_distinct(ticker_cells.ticker).alias("tickers"),
        *(
            F.array_contains("filled.field", field).alias(field)
            for field in required_fields
        ),
    ).distinct()

    # Frames in a download usually share a header, so pre-aggregate by header before exploding its tickers.
    header_stats = frame_stats.groupBy("download_id", "tickers").agg(
        F.count_if("is_dated").alias("n_frames"),
        F.sum("n_cells").alias("n_cells"),
        F.sum(F.col("n_cells") - F.col("n_filled")).alias("n_missing"),
        *(F.bool_or(field).alias(field) for field in required_fields),
    )
    is_first_position = F.zeroifnull("place") == 0
    count_columns = ("n_frames", "n_cells", "n_missing")
    download_stats = (
        header_stats.select("*", F.posexplode_outer("tickers").alias("place", "ticker"))
        .groupBy("download_id")
        .agg(
            *(
                F.zeroifnull(F.sum(F.when(is_first_position, F.col(name)))).alias(name)
                for name in count_columns
            ),
            F.count_distinct("ticker").alias("n_tickers"),
            F.concat_ws(
                ",",
                *(F.when(F.count_if(field) == 0, field) for field in required_fields),
            ).alias("lacking"),
        )
    )
    outcome = (
        F.when(F.col("n_frames") == 0, "empty")
        .when(F.col("n_cells") == 0, "no_value_columns")
        .when(F.col("lacking") != "", "missing_fields")
        .otherwise("ok")
    )
    return download_stats.withColumn("outcome", outcome)
