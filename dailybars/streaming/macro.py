"""Streaming jobs for macro metrics."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from dailybars.functions.dates import Bound
from dailybars.market import BITCOIN, HISTORY_START
from dailybars.operators import reshape, staging
from dailybars.operators.merge import newest, union_by_name
from dailybars.operators.series import join_on_date, filter_symbol
from dailybars.operators.staging import BATCH_ORDER
from dailybars.runtime.scratch import persisted
from dailybars.schemas import BIGINT, BOOLEAN, DATE, DOUBLE, INT, STRING, TIME, schema
from dailybars.sources.frames import CELL_ORDER, get_valid_cells
from dailybars.sources.keyed_table import TableSpec
from dailybars.sources.warehouse import by_month, by_name
from dailybars.streaming.job import StreamJob

_OBSERVATION_SCHEMA = schema(
    date=DATE,
    value=DOUBLE,
    download_id=BIGINT,
    quote_time=TIME,
    row_no=INT,
    cell_no=INT,
)

MACRO_SNAPSHOT = TableSpec(
    "macro_board",
    schema(
        metric=STRING,
        date=DATE,
        value=DOUBLE,
        previous_date=DATE,
        previous_value=DOUBLE,
        readings=ArrayType(_OBSERVATION_SCHEMA),
    ),
    ("metric",),
    "bucket",
    partial(by_name, "metric"),
)
JOIN_STATE = TableSpec(
    "latest_values",
    schema(is_benchmark=BOOLEAN, series=STRING, date=DATE, value=DOUBLE),
    ("is_benchmark", "series", "date"),
    "month",
    by_month,
)
BENCHMARK_MACRO_PAIRS = TableSpec(
    "btc_macro",
    schema(date=DATE, metric=STRING, btc_close=DOUBLE, value=DOUBLE),
    ("metric", "date"),
    "month",
    by_month,
)


class LatestMacro(StreamJob):
    """Maintain a snapshot of each metric's latest and previous values directly from incoming downloads.

    A date that drops out of a metric's latest two can never re-enter, so those two `readings` are the only state.
    """

    feeds = ("macro_frames",)

    def __init__(self, spark: SparkSession, folder: str, start: Bound = HISTORY_START):
        super().__init__(spark, folder)
        self.first_time = start
        self.output = self.table(MACRO_SNAPSHOT)

    def read(self) -> DataFrame:
        return self.output.read().drop("readings")

    def prepare(self, frames_df: DataFrame) -> DataFrame:
        return reshape.macro_rows(
            get_valid_cells(frames_df, start=self.first_time)
        ).select("metric", *_OBSERVATION_SCHEMA.names)

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        self.output.begin_write()
        state_df = self.output.read().select("metric", F.inline("readings"))
        with persisted(
            _build_snapshot(union_by_name([state_df, batch_df]))
        ) as snapshot_df:
            self.output.upsert(snapshot_df)


class BenchmarkMacroJoin(StreamJob):
    """Incrementally join benchmark closes to macro values on date as both feeds arrive.

    A stream-stream join is append-only, but a correction on either side must update rows that were
    already written. The job therefore stores both sides' latest values and rejoins the affected months.
    """

    feeds = ("raw_candles", "raw_macro")

    def __init__(self, spark: SparkSession, folder: str, benchmark: str = BITCOIN):
        super().__init__(spark, folder)
        self.benchmark = benchmark
        self.sides = self.table(JOIN_STATE)
        self.output = self.table(BENCHMARK_MACRO_PAIRS)

    def prepare(self, raw_candles_df: DataFrame, raw_macro_df: DataFrame) -> DataFrame:
        closes_df = staging.stage_prices(filter_symbol(raw_candles_df, self.benchmark))
        join_inputs = (
            closes_df.select(F.lit(True), "symbol", "date", "close", *BATCH_ORDER),
            staging.stage_macro(raw_macro_df).select(
                F.lit(False), "metric", "date", "value", *BATCH_ORDER
            ),
        )
        return union_by_name(
            df.toDF(*JOIN_STATE.schema.names, *BATCH_ORDER) for df in join_inputs
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        with persisted(newest(batch_df, JOIN_STATE.keys, BATCH_ORDER)) as latest_df:
            state_df = self.sides.read(self.sides.upsert(latest_df, BATCH_ORDER))
        closes_df = state_df.filter("is_benchmark").select(
            "date", F.col("value").alias("btc_close")
        )
        macro_df = state_df.filter(~F.col("is_benchmark")).withColumnRenamed(
            "series", "metric"
        )
        self.output.replace_partitions(join_on_date(macro_df, closes_df))


def _build_snapshot(observations_df: DataFrame) -> DataFrame:
    """Build one row per metric from its two latest dates.

    Deduplicating first limits the window's input to one row per date, regardless of how often a metric was fetched.
    """
    daily_df = newest(observations_df, ["metric", "date"], CELL_ORDER)
    recency_rank = F.row_number().over(
        Window.partitionBy("metric").orderBy(F.desc("date"))
    )
    recent_df = daily_df.withColumn("age", recency_rank).filter(F.col("age") <= 2)
    sorted_observations = F.sort_array(
        F.collect_list(F.struct(*_OBSERVATION_SCHEMA.names)), asc=False
    )
    snapshot_df = recent_df.groupBy("metric").agg(sorted_observations.alias("readings"))
    latest = F.get("readings", 0)
    previous = F.get("readings", 1)
    return snapshot_df.withColumns(
        {
            "date": latest.date,
            "value": latest.value,
            "previous_date": previous.date,
            "previous_value": previous.value,
        }
    )
