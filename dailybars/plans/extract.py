"""Extract landed vendor responses into normalized raw datasets.

Each extract reads `source` with its declared schema, reports rejected input, and overwrites the
dataset at `output`, sorted by series and date. If no rows remain, it raises `EmptyResultError`
and leaves `output` unchanged. `start` is inclusive and `end` is exclusive.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dailybars.functions.dates import DAY, Bound, time_within
from dailybars.functions.tickers import is_listed
from dailybars.market import HISTORY_START, REQUIRED_PRICE_FIELDS
from dailybars.operators import reshape
from dailybars.operators.merge import union_by_name
from dailybars.operators.staging import drop_rejected_batches
from dailybars.runtime.scratch import persisted
from dailybars.schemas import CANDLE_PAYLOADS
from dailybars.sources import candles
from dailybars.sources.datasets import validate_output_path, report_rejected, write_raw
from dailybars.sources.frames import BAR_ORDER, CELL_ORDER, read_frames, get_valid_cells


def rejection_report_path(output: str) -> str:
    """Return the path of an extract's rejection report, a sibling of `output`."""
    return f"{str(output).rstrip('/')}_refused"


def extract_prices(
    spark: SparkSession,
    source: str,
    output: str,
    tickers: Sequence[str] | None = None,
    start: Bound = HISTORY_START,
    end: Bound = None,
) -> DataFrame:
    """Write one bar per download, timestamp and ticker. Downloads missing a required field are rejected entirely."""
    validate_output_path(spark, output, source)
    frames = read_frames(spark, source, tickers)
    with persisted(
        reshape.pivot_download_bars(get_valid_cells(frames, tickers, start, end))
    ) as bars:
        rejected = report_rejected(
            _incomplete_downloads(frames, bars),
            rejection_report_path(output),
            "quote downloads",
        )
        accepted = drop_rejected_batches(bars, rejected, "download_id")
        return write_raw(
            reshape.conform_prices(accepted, "quote_time", BAR_ORDER),
            output,
            "symbol",
            BAR_ORDER,
        )


def extract_candles(
    spark: SparkSession,
    source: str,
    output: str,
    products: Sequence[str] | None = None,
    granularity: int = DAY,
    start: Bound = HISTORY_START,
    end: Bound = None,
) -> DataFrame:
    """Write one row per candle.

    Failed, empty or malformed responses are rejected entirely. Candles without a valid date are rejected individually.
    """
    validate_output_path(spark, output, source)
    landed = spark.read.schema(CANDLE_PAYLOADS).parquet(str(source))
    selected = landed.filter(
        (F.col("granularity") == granularity) & is_listed("product_id", products)
    )
    with persisted(
        candles.deduplicate_responses(candles.decode(selected, start, end))
    ) as decoded:
        exploded = candles.explode_candles(decoded)
        undated = (
            exploded.filter(~candles.has_valid_date())
            .drop(*candles.PAYLOAD_VALUES)
            .withColumn("reason", F.lit("undated"))
        )
        rejected = union_by_name([candles.rejected_responses(decoded), undated])
        report_rejected(
            rejected, rejection_report_path(output), "exchange responses or candles"
        )
        return write_raw(
            candles.normalize_candles(exploded), output, "symbol", candles.CANDLE_ORDER
        )


def extract_macro(
    spark: SparkSession,
    source: str,
    output: str,
    tickers: Sequence[str] | None = None,
    start: Bound = HISTORY_START,
    end: Bound = None,
) -> DataFrame:
    """Write one row per closing value, labelled with its metric. Downloads with no closing values are reported."""
    validate_output_path(spark, output, source)
    frames = read_frames(spark, source, tickers)
    with persisted(
        reshape.macro_rows(get_valid_cells(frames, tickers, start, end)).distinct()
    ) as macro:
        report_rejected(
            _empty_downloads(frames, macro, start, end),
            rejection_report_path(output),
            "macro downloads",
        )
        return write_raw(macro, output, "metric", CELL_ORDER)


def _incomplete_downloads(frames: DataFrame, bars: DataFrame) -> DataFrame:
    non_null_counts = bars.groupBy("download_id").agg(
        *(F.count(field).alias(field) for field in REQUIRED_PRICE_FIELDS)
    )
    missing_fields = F.concat_ws(
        ",",
        *(F.when(F.zeroifnull(field) == 0, field) for field in REQUIRED_PRICE_FIELDS),
    )
    downloads = (
        frames.select("download_id")
        .distinct()
        .join(non_null_counts, "download_id", "left")
    )
    return downloads.select("download_id", missing_fields.alias("lacking")).filter(
        F.col("lacking") != ""
    )


def _empty_downloads(
    frames: DataFrame, macro: DataFrame, start: Bound, end: Bound
) -> DataFrame:
    reason = F.when(
        F.bool_or(time_within("quote_time", start, end)), "no_close"
    ).otherwise("empty")
    downloads = frames.groupBy("download_id").agg(reason.alias("reason"))
    return downloads.join(
        macro.select("download_id").distinct(), "download_id", "left_anti"
    )
