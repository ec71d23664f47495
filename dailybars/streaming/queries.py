"""Queries that replay a data directory's landing tables through each streaming job in a new scratch directory."""

from pyspark.sql import DataFrame, SparkSession

from dailybars.runtime.scratch import new_scratch_path
from dailybars.sources.tables import table_path
from dailybars.sources.warehouse import ASSETS, PRICES, create_scratch_warehouse
from dailybars.streaming.candles import CandleIngest, HourlyBars
from dailybars.streaming.health import FeedHealth, OutageSessions
from dailybars.streaming.job import StreamJob
from dailybars.streaming.macro import BenchmarkMacroJoin, LatestMacro
from dailybars.streaming.prices import PriceUpsert, RevisionAlerts
from dailybars.streaming.replay import replay


def stream_price_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the raw quote stream into a copy of the price fact table and return the result."""
    warehouse = create_scratch_warehouse(spark, data_dir, ASSETS, PRICES)
    return _replay(
        PriceUpsert(spark, new_scratch_path(spark, "price-upsert"), warehouse.root),
        data_dir,
    )


def stream_revision_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for incoming quotes that would revise a stored close by more than 0.5%."""
    return _replay(
        RevisionAlerts(spark, new_scratch_path(spark, "revision-alerts"), data_dir),
        data_dir,
    )


def stream_candle_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each ingested candle."""
    return _replay(
        CandleIngest(spark, new_scratch_path(spark, "candle-ingest")), data_dir
    )


def stream_hourly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly bars aggregated from the ingested one-minute candles."""
    return _replay(HourlyBars(spark, new_scratch_path(spark, "hourly-bars")), data_dir)


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exchange feed's failure and rate-limit counts over six-hour sliding windows."""
    return _replay(FeedHealth(spark, new_scratch_path(spark, "feed-health")), data_dir)


def stream_outage_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each product's failed exchange calls into outages."""
    return _replay(OutageSessions(spark, new_scratch_path(spark, "outages")), data_dir)


def stream_latest_macro(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest and previous values of each macro metric."""
    return _replay(LatestMacro(spark, new_scratch_path(spark, "macro-board")), data_dir)


def stream_btc_macro_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join Bitcoin closes to macro values on date, using the latest version of each."""
    return _replay(
        BenchmarkMacroJoin(spark, new_scratch_path(spark, "btc-macro")), data_dir
    )


def _replay(job: StreamJob, data_dir: str) -> DataFrame:
    return replay(job, [table_path(data_dir, feed) for feed in job.feeds])
