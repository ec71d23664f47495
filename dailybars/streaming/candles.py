"""Streaming jobs that decode exchange responses into candles."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dailybars.functions.dates import (
    DAY,
    HOUR,
    LAST_SECOND,
    MINUTE,
    time_bucket,
    utc_time,
)
from dailybars.operators.bars import bar_aggregates
from dailybars.runtime.parallel import run_concurrently
from dailybars.runtime.scratch import persisted
from dailybars.schemas import BIGINT, CANDLE_FIELDS, INT, STRING, TIME, schema
from dailybars.sources import candles
from dailybars.sources.candles import CANDLE_KEY, CANDLE_ORDER
from dailybars.sources.keyed_table import TableSpec
from dailybars.streaming.job import StreamJob

# Days per partition for hourly or coarser candles, which produce few rows per day.
COARSE_PARTITION_DAYS = 32


def _partition_start_day() -> Column:
    """Return the first day of a candle's partition, in days since the Unix epoch."""
    partition_days = F.when(F.col("granularity") < HOUR, 1).otherwise(
        COARSE_PARTITION_DAYS
    )
    return F.floor(F.col("epoch_seconds") / DAY / partition_days) * partition_days


CANDLES = TableSpec(
    "candles",
    schema(
        product_id=STRING,
        granularity=INT,
        epoch_seconds=BIGINT,
        **CANDLE_FIELDS,
        response_id=BIGINT
    ),
    CANDLE_KEY,
    "day",
    _partition_start_day,
)
HOURLY_BARS = TableSpec(
    "hourly_bars",
    schema(product_id=STRING, hour_start=TIME, **CANDLE_FIELDS, n_candles=BIGINT),
    ("product_id", "hour_start"),
    "day",
    lambda: time_bucket("hour_start", DAY),
)


class CandleIngest(StreamJob):
    """Upsert the latest version of each candle and quarantine rejected responses."""

    feeds = ("candle_payloads",)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.output = self.table(CANDLES)

    def prepare(self, responses_df: DataFrame) -> DataFrame:
        return candles.decode(responses_df)

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        with persisted(batch_df), persisted(
            candles.latest_candles(batch_df)
        ) as latest_df:
            run_concurrently(
                self.spark,
                lambda: self.output.upsert(latest_df, CANDLE_ORDER),
                lambda: self.quarantine(candles.rejected_responses(batch_df), batch_id),
            )


class HourlyBars(StreamJob):
    """Aggregate one-minute candles into hourly bars.

    A refetched candle can lower a high, and a running aggregate cannot retract the old value. The job
    therefore stores the minute candles and recomputes the bars for the days affected by each micro-batch.
    Candles whose hour is outside the supported timestamp range are quarantined individually.
    """

    feeds = ("candle_payloads",)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.minutes = self.table(CANDLES)
        self.output = self.table(HOURLY_BARS)

    def prepare(self, responses_df: DataFrame) -> DataFrame:
        return candles.decode(responses_df.filter(F.col("granularity") == MINUTE)).drop(
            "payload", "outcome"
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        epoch_hour = F.floor(F.col("epoch_seconds") / HOUR)
        is_valid_hour = F.abs(epoch_hour) <= LAST_SECOND // HOUR
        with persisted(candles.latest_candles(batch_df)) as latest_df:
            affected_days = self.minutes.upsert(
                latest_df.filter(is_valid_hour), CANDLE_ORDER
            )
            self.quarantine(latest_df.filter(~is_valid_hour), batch_id)
        hour_start = utc_time(epoch_hour * HOUR).alias("hour_start")
        hourly_groups = self.minutes.read(affected_days).groupBy(
            "product_id", hour_start
        )
        self.output.replace_partitions(
            hourly_groups.agg(*bar_aggregates("epoch_seconds", "n_candles"))
        )
