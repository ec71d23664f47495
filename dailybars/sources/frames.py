"""Read landed quote downloads, stored as one frame per row with its cells in an array column."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dailybars.functions.dates import Bound, time_within
from dailybars.functions.numbers import is_present
from dailybars.functions.tickers import is_listed, is_ticker
from dailybars.schemas import QUOTE_FRAMES

# Ordering columns that determine the latest bar or cell.
BAR_ORDER = ("download_id", "quote_time")
CELL_ORDER = (*BAR_ORDER, "row_no", "cell_no")


def read_frames(
    spark: SparkSession, path: str, tickers: Sequence[str] | None = None
) -> DataFrame:
    """Read landed frames with the declared schema, optionally keeping only those that contain any of `tickers`."""
    df = spark.read.schema(QUOTE_FRAMES).parquet(str(path))
    return (
        df
        if tickers is None
        else df.filter(F.exists("cells", lambda cell: is_listed(cell.ticker, tickers)))
    )


def explode_frame_cells(frames_df: DataFrame) -> DataFrame:
    """Explode to one row per cell: `download_id`, `row_no`, `quote_time`, `cell_no`, `field`, `symbol` and `value`."""
    frame_cols = ("download_id", "row_no", "quote_time")
    cells_df = frames_df.select(
        *frame_cols, F.posexplode("cells").alias("cell_no", "cell")
    )
    return cells_df.select(
        *frame_cols,
        "cell_no",
        "cell.field",
        F.col("cell.ticker").alias("symbol"),
        "cell.value"
    )


def get_valid_cells(
    frames_df: DataFrame,
    tickers: Sequence[str] | None = None,
    start: Bound = None,
    end: Bound = None,
) -> DataFrame:
    """Return the cells in the time range that have a value and a valid, requested ticker."""
    cells_df = explode_frame_cells(
        frames_df.filter(time_within("quote_time", start, end))
    )
    return cells_df.filter(
        is_present("value") & is_listed("symbol", tickers) & is_ticker("symbol")
    )
