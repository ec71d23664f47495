"""Data quality queries over a data directory. Queries that read only stored tables also accept a warehouse root."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dailybars.market import MACRO_FIELD, REQUIRED_PRICE_FIELDS, SPOT_CHECK_ETFS
from dailybars.operators.merge import union_by_name
from dailybars.quality import (
    coverage,
    gaps,
    joins,
    keys,
    landing,
    report,
    revisions,
    traffic,
    values,
    versions,
)
from dailybars.sources.tables import (
    read_assets,
    read_feed,
    read_feeds,
    read_macro,
    read_prices,
)
from dailybars.sources.warehouse import PRICES, Warehouse

RAW_TABLES = ("raw_prices", "raw_candles", "raw_macro")
REQUIRED_FIELDS = {"etf_frames": REQUIRED_PRICE_FIELDS, "macro_frames": (MACRO_FIELD,)}


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all routine warehouse checks and return one report, continuing if a check fails."""
    return report.quality_report(spark, data_dir)


def warehouse_smoke_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smoke test the warehouse: return the ten latest prices of known assets with the fact table's row count."""
    fact_row_count = read_prices(spark, data_dir).select(F.count("*")).scalar()
    return latest_asset_prices(spark, data_dir).withColumn("fact_rows", fact_row_count)


def latest_asset_prices(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Return the latest closes and volumes for symbols in the asset dimension."""
    return joins.latest_asset_prices(
        read_prices(spark, data_dir), read_assets(spark, data_dir), count
    )


def latest_n(spark: SparkSession, data_dir: str, count: int = 20) -> DataFrame:
    """Return the latest rows of the macro fact table."""
    return joins.latest_rows(read_macro(spark, data_dir), count, "metric")


def btc_macro_join(spark: SparkSession, data_dir: str, count: int = 20) -> DataFrame:
    """Join Bitcoin's close to every macro metric on date, latest rows first."""
    joined_df = joins.join_benchmark_to_macro(
        read_prices(spark, data_dir), read_macro(spark, data_dir)
    )
    return joins.latest_rows(joined_df, count, "metric")


def etf_btc_join(spark: SparkSession, data_dir: str, count: int = 20) -> DataFrame:
    """Join the IBIT and FBTC closes to Bitcoin's close on date, latest rows first."""
    joined_df = joins.join_symbols_to_benchmark(
        read_prices(spark, data_dir), SPOT_CHECK_ETFS
    )
    return joins.latest_rows(joined_df, count, "symbol")


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each warehouse table."""
    return coverage.table_row_counts(
        {
            name: table.read()
            for name, table in Warehouse(spark, data_dir).tables.items()
        }
    )


def price_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date range and row count of each symbol, ordered by symbol."""
    return coverage.coverage(read_prices(spark, data_dir), "symbol").orderBy("symbol")


def macro_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date range and row count of each macro metric, ordered by metric."""
    return coverage.coverage(read_macro(spark, data_dir), "metric").orderBy("metric")


def missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null closes per symbol and null values per metric."""
    return coverage.missing_values(
        read_prices(spark, data_dir), read_macro(spark, data_dir)
    )


def missing_values_macro(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null values per metric without reading the price fact table."""
    return coverage.missing_counts(read_macro(spark, data_dir), "metric", "value").toDF(
        "metric", "missing_value"
    )


def stale_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find assets and metrics that stopped updating or never received a value."""
    return coverage.stale_series(
        read_assets(spark, data_dir),
        read_prices(spark, data_dir),
        read_macro(spark, data_dir),
    )


def macro_join_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the matched and usable dates when each symbol is joined to each macro proxy on date."""
    return coverage.macro_join_coverage(
        read_prices(spark, data_dir), read_macro(spark, data_dir)
    )


def orphan_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw and stored price rows whose symbol is missing from the asset dimension."""
    raw_tables = read_feeds(spark, data_dir, "raw_prices", "raw_candles")
    return keys.orphan_prices(
        raw_tables,
        {PRICES.name: read_prices(spark, data_dir)},
        read_assets(spark, data_dir),
    )


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find primary key violations in each raw batch."""
    return keys.key_violations(read_feeds(spark, data_dir, *RAW_TABLES))


def candle_response_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each exchange response's outcome, with gap and duplicate counts for valid responses."""
    return landing.candle_response_audit(read_feed(spark, data_dir, "candle_payloads"))


def quote_download_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the extract validations to every quote and macro download to detect empty responses and header drift."""
    return union_by_name(
        landing.download_audit(read_feed(spark, data_dir, name), required).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name, required in REQUIRED_FIELDS.items()
    )


def approx_landing_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct series and keys per raw feed and day, to show how much of the data is refetched."""
    return traffic.landing_cardinality(read_feeds(spark, data_dir, *RAW_TABLES))


def approx_hot_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent series in each raw feed using approximate counts."""
    return traffic.hot_series(read_feeds(spark, data_dir, *RAW_TABLES))


def price_load_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the quote load and report what it would insert, update and overwrite with null."""
    return revisions.load_preview(
        read_feed(spark, data_dir, "raw_prices"), read_prices(spark, data_dir)
    )


def price_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each raw daily bar with its validity interval."""
    return versions.revision_history(read_feed(spark, data_dir, "raw_prices"))


def prices_as_known_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's latest close as of the end of each fetch day."""
    return revisions.prices_as_known_at(read_feed(spark, data_dir, "raw_prices"))


def cross_source_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile quote vendor and exchange closes for symbols present in both sources."""
    return revisions.reconcile_sources(
        read_feed(spark, data_dir, "raw_prices"),
        read_feed(spark, data_dir, "raw_candles"),
    )


def bar_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invalid stored bars with each validation rule they violate."""
    return values.rule_violations(read_prices(spark, data_dir))


def frozen_price_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs in which a stale feed repeated the same close."""
    return values.constant_close_runs(read_prices(spark, data_dir))


def price_spike_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find daily returns that are outliers for their symbol."""
    return values.spike_outliers(read_prices(spark, data_dir))


def adjustment_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dates on which the ratio of adjusted close to close changes."""
    return values.adjustment_events(read_prices(spark, data_dir))


def price_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an exact profile of every numeric price column per source."""
    return values.column_profile(read_prices(spark, data_dir))


def price_gap_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of missing trading days within each symbol's history."""
    return gaps.gap_ranges(read_prices(spark, data_dir), read_assets(spark, data_dir))


def refetch_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the vendor requests needed to backfill every gap and invalid close."""
    return gaps.refetch_requests(
        read_prices(spark, data_dir), read_assets(spark, data_dir)
    )


def trading_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each asset type's trading days from the stored prices."""
    return gaps.trading_calendar(
        read_prices(spark, data_dir), read_assets(spark, data_dir)
    )
