"""Tests for physical plan properties that determine whether a query scales."""

import pytest

from dailybars.analytics import alignment, performance, periods
from dailybars.analytics import queries as analytics
from dailybars.catalog import named_queries
from dailybars.operators import merge
from dailybars.quality import queries as quality
from dailybars.runtime.scratch import materialize
from dailybars.sources import queries as sources
from dailybars.sources.datasets import write_bucketed_by_series
from dailybars.sources.tables import read_feed, read_macro, read_prices
from dailybars.sources.warehouse import MACRO, PRICES, create_scratch_warehouse
from tests.comparison import assert_matches

# Exclude write jobs and streams, whose final plan is just a scan of their output.
READING_QUERIES = [
    query
    for query in named_queries().values()
    if query.__module__.split(".")[1] not in ("plans", "streaming")
]


@pytest.fixture(scope="module")
def large(spark):
    """Return a session with automatic broadcast joins disabled to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "10000")
    return session


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("query", READING_QUERIES, ids=lambda query: query.__name__)
def test_plan_has_no_cross_join_or_row_at_a_time_python_udf(
    large, odd_dir, plan_of, query
):
    plan = plan_of(query(large, odd_dir))
    assert not [
        node
        for node in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")
        if node in plan
    ]


@pytest.mark.parametrize(
    "query",
    [
        analytics.daily_returns,
        analytics.rolling_price_stats,
        analytics.max_drawdowns,
        analytics.period_bars,
        analytics.rolling_btc_correlation,
        analytics.btc_macro_correlation,
        quality.frozen_price_runs,
        quality.price_spike_outliers,
        quality.adjustment_events,
    ],
)
def test_per_series_queries_shuffle_once(large, odd_dir, plan_of, query):
    assert plan_of(query(large, odd_dir)).count("Exchange hashpartitioning") == 1


@pytest.mark.parametrize("query", [quality.btc_macro_join, quality.etf_btc_join])
def test_spot_checks_push_down_filter_and_avoid_shuffle_and_full_sort(
    large, odd_dir, plan_of, query
):
    plan = plan_of(query(large, odd_dir))
    assert (
        "EqualTo(symbol,BTC-USD)" in plan
        and "TakeOrderedAndProject" in plan
        and "partitioning" not in plan
    )


def test_as_of_join_does_not_shuffle_prices(large, odd_dir, plan_of):
    plan = plan_of(
        alignment.with_macro_as_of(
            read_prices(large, odd_dir), read_macro(large, odd_dir)
        )
    )
    assert (
        "BroadcastHashJoin" in plan
        and "SortMergeJoin" not in plan
        and "hashpartitioning(symbol" not in plan
    )


def test_bucketing_fact_table_by_series_avoids_shuffle(
    large, odd_dir, plan_of, tmp_path
):
    prices_df = read_prices(large, odd_dir)
    bucketed_df = write_bucketed_by_series(
        prices_df, "symbol", "prices_by_symbol", str(tmp_path / "bucketed"), buckets=3
    )
    assert "Exchange" not in plan_of(performance.max_drawdowns(bucketed_df))
    assert_matches(
        performance.max_drawdowns(bucketed_df),
        performance.max_drawdowns(prices_df).toArrow(),
    )


def test_merging_small_batch_does_not_shuffle_target_table(spark, sample_dir, plan_of):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "20k")
    session.conf.set("spark.sql.maxMetadataStringLength", "10000")
    target_df = read_prices(session, sample_dir)
    batch_df = materialize(target_df.limit(5))
    assert "partitioning" not in plan_of(merge.upsert(target_df, batch_df, PRICES.keys))
    # A semi join filters the target to the batch's keys before rows are compared.
    semi_join_plan = plan_of(merge.changes(target_df, batch_df, PRICES.keys)).split(
        "BroadcastHashJoin"
    )[-1]
    assert (
        "LeftSemi" in semi_join_plan
        and "fact_prices_daily" in semi_join_plan
        and "partitioning" not in semi_join_plan
    )
    for merge_fn in (merge.upsert, merge.changes):
        assert "Broadcast" not in plan_of(merge_fn(target_df, target_df, PRICES.keys))


def test_top_movers_limit_before_shuffle_and_do_not_force_dimension_broadcast(
    large, odd_dir, plan_of
):
    plan = plan_of(analytics.daily_top_movers(large, odd_dir))
    assert "row_number(), 5, Partial" in plan and "Broadcast" not in plan


def test_wide_scan_prunes_ticker_columns_and_pushes_down_date_filter(
    large, odd_dir, plan_of
):
    scan = plan_of(sources.wide_quote_scan(large, odd_dir, ["IBIT"])).split(
        "PushedFilters"
    )[1]
    assert (
        "GreaterThanOrEqual(quote_time" in scan
        and "IBIT" in scan
        and "FBTC" not in scan
    )


def daily_bars_of_candles(spark, data_dir):
    return periods.intraday_to_daily(read_feed(spark, data_dir, "candle_payloads"))


@pytest.mark.parametrize(
    "query",
    [sources.candle_payload_scan, quality.candle_response_audit, daily_bars_of_candles],
)
def test_payload_is_parsed_once(large, odd_dir, plan_of, query):
    assert plan_of(query(large, odd_dir), "formatted").count("from_json(") == 1


@pytest.mark.parametrize(
    "query", [sources.candle_payload_scan, quality.candle_response_audit]
)
def test_payload_column_is_not_shuffled(large, odd_dir, plan_of, query):
    exchanges = [
        node
        for node in plan_of(query(large, odd_dir), "formatted").split("\n\n")
        if ") Exchange" in node
    ]
    assert exchanges and not any("payload" in node for node in exchanges)


def test_read_prunes_unrequested_partitions(large, odd_dir, plan_of):
    plan = plan_of(
        create_scratch_warehouse(large, odd_dir, MACRO).macro.read([202409, 202410])
    )
    assert (
        "IN (202409,202410)"
        in plan.split("PartitionFilters")[1].split("PushedFilters")[0]
    )


def test_date_range_view_prunes_partitions_and_respects_bounds(large, odd_dir, plan_of):
    create_scratch_warehouse(large, odd_dir).register_views(
        "dated_", start="2024-09-20", end="2024-11-01"
    )
    view_df = large.table(f"dated_{MACRO.name}")
    partition_filters = (
        plan_of(view_df).split("PartitionFilters")[1].split("PushedFilters")[0]
    )
    assert ">= 202409" in partition_filters and "<= 202411" in partition_filters
    assert (
        view_df.count()
        == read_macro(large, odd_dir)
        .filter("date BETWEEN '2024-09-20' AND '2024-10-31'")
        .count()
        > 0
    )
