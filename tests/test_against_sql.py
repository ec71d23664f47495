"""Check that every query expressible in SQL matches its reference SQL, on both realistic and edge-case tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from dailybars.analytics import queries as analytics
from dailybars.analytics import sql as analytics_sql
from dailybars.models import queries as models
from dailybars.models import sql as models_sql
from dailybars.operators import queries as operators
from dailybars.operators import sql as operators_sql
from dailybars.plans import queries as plans
from dailybars.plans import sql as plans_sql
from dailybars.quality import queries as quality
from dailybars.quality import sql as quality_sql
from dailybars.sources import queries as sources
from dailybars.sources import sql as sources_sql
from dailybars.streaming import queries as streaming
from dailybars.streaming import sql as streaming_sql
from tests.builders import get_file_mtimes
from tests.comparison import assert_matches, run_sql

REFERENCE_SQL = {
    sources.candle_payload_scan: sources_sql.CANDLES,
    sources.candle_range_scan: sources_sql.CANDLES_IN_RANGE,
    sources.candles_normalize: sources_sql.DAILY_CANDLES,
    sources.wide_quote_scan: sources_sql.FUND_QUOTES,
    sources.quotes_flatten: sources_sql.FLAT_QUOTES,
    sources.staging_parquet_scan: sources_sql.STAGED_CANDLE_FILE,
    sources.series_sort: sources_sql.SORTED_RAW_MACRO,
    sources.raw_parquet_write: sources_sql.SORTED_RAW_PRICES,
    operators.wide_quotes_unpivot: operators_sql.MELTED_QUOTES,
    operators.wide_quotes_pivot: operators_sql.COLLAPSED_QUOTES,
    operators.prices_unpivot: operators_sql.DATED_CELLS,
    operators.prices_pivot: operators_sql.PIVOTED_CELLS,
    operators.prices_conform: operators_sql.TIDY_QUOTES,
    operators.macro_close_unpivot: operators_sql.MACRO_CLOSES,
    operators.macro_metric_label: operators_sql.METRIC_LABELS,
    operators.macro_conform: operators_sql.TIDY_MACRO,
    operators.prices_stage: operators_sql.STAGED_PRICES,
    operators.distinct_assets: operators_sql.QUOTED_ASSETS,
    operators.upsert_prices: operators_sql.PRICES_AFTER_QUOTES,
    operators.upsert_macro: operators_sql.MACRO_AFTER_BATCHES,
    plans.extract_etf_prices: plans_sql.EXTRACTED_PRICES,
    plans.extract_crypto_candles: plans_sql.EXTRACTED_CANDLES,
    plans.extract_macro_proxies: plans_sql.EXTRACTED_MACRO,
    plans.load_etf_prices: plans_sql.LOADED_QUOTES,
    plans.load_crypto_prices: plans_sql.LOADED_CANDLES,
    plans.load_macro_market: plans_sql.LOADED_MACRO,
    plans.upsert_dim_asset: plans_sql.MERGED_ASSETS,
    plans.etf_feed_to_warehouse: plans_sql.PRICES_AFTER_QUOTE_FEED,
    plans.crypto_feed_to_warehouse: plans_sql.PRICES_AFTER_EXCHANGE_FEED,
    plans.macro_feed_to_warehouse: plans_sql.MACRO_AFTER_FEED,
    plans.warehouse_full_build: plans_sql.BUILT_SERIES,
    plans.load_resume_after_stop: plans_sql.PRICES_AFTER_BACKLOG,
    plans.warehouse_init: plans_sql.INITIALISED_COLUMNS,
    plans.publish_clean_prices: plans_sql.CLASSIFIED_BARS,
    plans.raw_feed_retention: plans_sql.RETENTION_COUNTS,
    quality.quality_report: quality_sql.QUALITY_REPORT,
    quality.warehouse_smoke_check: quality_sql.SMOKE_CHECK,
    quality.latest_asset_prices: quality_sql.LATEST_ASSET_PRICES,
    quality.latest_n: quality_sql.LATEST_MACRO_ROWS,
    quality.btc_macro_join: quality_sql.LATEST_MACRO_PAIRS,
    quality.etf_btc_join: quality_sql.LATEST_FUND_PAIRS,
    quality.table_row_counts: quality_sql.ROW_COUNTS,
    quality.price_coverage: quality_sql.PRICE_COVERAGE,
    quality.macro_coverage: quality_sql.MACRO_COVERAGE,
    quality.missing_values: quality_sql.MISSING_VALUES,
    quality.missing_values_macro: quality_sql.MISSING_MACRO_VALUES,
    quality.stale_series: quality_sql.STALE_SERIES,
    quality.macro_join_coverage: quality_sql.MACRO_JOIN_COVERAGE,
    quality.orphan_prices: quality_sql.ORPHAN_PRICES,
    quality.key_violations: quality_sql.KEY_VIOLATIONS,
    quality.candle_response_audit: quality_sql.RESPONSE_AUDIT,
    quality.quote_download_audit: quality_sql.DOWNLOAD_AUDIT,
    quality.price_load_preview: quality_sql.LOAD_PREVIEW,
    quality.price_revision_history: quality_sql.REVISION_HISTORY,
    quality.prices_as_known_at: quality_sql.PRICES_AS_OF,
    quality.cross_source_reconciliation: quality_sql.SOURCE_DISCREPANCIES,
    quality.bar_rule_violations: quality_sql.RULE_VIOLATIONS,
    quality.frozen_price_runs: quality_sql.FROZEN_RUNS,
    quality.price_spike_outliers: quality_sql.SPIKES,
    quality.adjustment_events: quality_sql.ADJUSTMENT_EVENTS,
    quality.price_column_profile: quality_sql.COLUMN_PROFILE,
    quality.price_gap_ranges: quality_sql.GAP_RANGES,
    quality.refetch_requests: quality_sql.REFETCH_REQUESTS,
    quality.trading_calendar: quality_sql.TRADING_CALENDAR,
    analytics.market_daily_panel: analytics_sql.DAILY_PANEL,
    analytics.calendar_aligned_prices: analytics_sql.CALENDAR_ALIGNED,
    analytics.prices_with_macro_asof: analytics_sql.PRICES_WITH_MACRO,
    analytics.period_bars: analytics_sql.PERIOD_BARS,
    analytics.intraday_to_daily_bars: analytics_sql.INTRADAY_AS_DAILY,
    analytics.daily_returns: analytics_sql.DAILY_RETURNS,
    analytics.adjusted_bars: analytics_sql.ADJUSTED_BARS,
    analytics.rolling_price_stats: analytics_sql.ROLLING_STATS,
    analytics.latest_asset_snapshot: analytics_sql.LATEST_SNAPSHOT,
    analytics.max_drawdowns: analytics_sql.MAX_DRAWDOWNS,
    analytics.turnover_rollup: analytics_sql.TURNOVER_ROLLUP,
    analytics.daily_top_movers: analytics_sql.TOP_MOVERS,
    analytics.market_breadth_index: analytics_sql.BREADTH_INDEX,
    analytics.etf_btc_tracking: analytics_sql.FUND_TRACKING,
    analytics.etf_reopening_gaps: analytics_sql.REOPENING_GAPS,
    analytics.rolling_btc_correlation: analytics_sql.ROLLING_CORRELATION,
    analytics.btc_macro_correlation: analytics_sql.MACRO_LEAD_LAG,
    analytics.risk_regime_days: analytics_sql.REGIME_DAYS,
    analytics.risk_regime_returns: analytics_sql.REGIME_RETURNS,
    analytics.symbol_alias_groups: analytics_sql.ALIAS_GROUPS,
    analytics.usd_cross_rates: analytics_sql.CROSS_RATES,
    analytics.momentum_backtest: analytics_sql.MOMENTUM_PORTFOLIOS,
    analytics.value_at_risk_backtest: analytics_sql.RISK_LIMITS,
    models.ewma_trend_volatility: models_sql.EWMA_TRENDS,
    models.best_macro_proxies: models_sql.BEST_MACRO_PROXIES,
    streaming.stream_price_upsert: streaming_sql.STREAMED_PRICES,
    streaming.stream_revision_alerts: streaming_sql.REVISION_ALERTS,
    streaming.stream_candle_ingest: streaming_sql.CANDLE_STORE,
    streaming.stream_hourly_bars: streaming_sql.HOURLY_BARS,
    streaming.stream_feed_health: streaming_sql.HEALTH_WINDOWS,
    streaming.stream_outage_sessions: streaming_sql.OUTAGES,
    streaming.stream_latest_macro: streaming_sql.MACRO_SNAPSHOT,
    streaming.stream_btc_macro_join: streaming_sql.BITCOIN_MACRO_PAIRS,
}


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Return a completed future per selected query. Queries run concurrently, as none saturates the machine alone."""
    selected_queries = {
        item.callspec.params["query"]
        for item in request.session.items
        if item.module is request.module
    }
    mtimes_before = get_file_mtimes(data_dir)
    with ThreadPoolExecutor(5) as pool:
        futures = {
            query: pool.submit(
                lambda query_fn: query_fn(spark, data_dir).toArrow(), query
            )
            for query in selected_queries
        }
    assert get_file_mtimes(data_dir) == mtimes_before, "a query changed its data folder"
    return futures


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(results, data_dir, query):
    expected = run_sql(data_dir, REFERENCE_SQL[query])
    assert expected.num_rows > 0, "the tables give this query nothing to find"
    assert_matches(results[query].result(), expected)
