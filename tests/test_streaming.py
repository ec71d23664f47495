"""Tests for streaming jobs with late data, duplicates, corrections and crashes. Each delivery restarts the job."""

from datetime import datetime, timedelta
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from dailybars import schemas
from dailybars.sources.keyed_table import KeyedTable
from dailybars.sources.warehouse import Warehouse
from dailybars.streaming.candles import CandleIngest, HourlyBars
from dailybars.streaming.health import FeedHealth, OutageSessions
from dailybars.streaming.macro import BenchmarkMacroJoin, LatestMacro
from dailybars.streaming.prices import PriceUpsert, RevisionAlerts
from tests.builders import (
    NAN,
    NEW_YEAR_EPOCH,
    day,
    get_file_mtimes,
    make_quote_frame,
    make_raw_row,
    response,
    save,
    collect_sorted,
)

# Midnight on a Thursday is both a day boundary and a weekly partition boundary.
MIDNIGHT = datetime(2024, 1, 4)


class StreamHarness:
    """Test harness that writes input files to landing directories and runs a streaming job on them."""

    def __init__(self, spark, folder, kind, *job_args):
        self.new_job = lambda: kind(spark, str(folder / "job"), *job_args)
        self.landings = {feed: folder / "landing" / feed for feed in kind.feeds}
        self.file_numbers = count()
        for landing_dir in self.landings.values():
            landing_dir.mkdir(parents=True)

    def land(self, *rows_per_feed):
        for (feed, landing_dir), rows in zip(self.landings.items(), rows_per_feed):
            save(
                landing_dir / f"{next(self.file_numbers)}.parquet",
                rows,
                schemas.FEED_TABLES[feed],
            )

    def deliver(self, *rows_per_feed):
        self.land(*rows_per_feed)
        return self.new_job().catch_up(*self.landings.values())

    def deliver_with_crash(self, *rows_per_feed):
        """Crash the job after all writes but before the checkpoint commit, then restart to replay the micro-batch."""
        job = self.new_job()
        process_batch = job.absorb

        def process_batch_then_crash(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            raise SystemError("made-up crash")

        job.absorb = process_batch_then_crash
        self.land(*rows_per_feed)
        with pytest.raises(StreamingQueryException, match="made-up crash"):
            job.catch_up(*self.landings.values())
        return self.deliver()


def make_failed_response(response_id, offset_seconds, product_id="BTC-USD", status=500):
    return response(
        response_id,
        None,
        http_status=status,
        product_id=product_id,
        fetched_at=MIDNIGHT + timedelta(seconds=offset_seconds),
    )


def test_price_upsert(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    harness = StreamHarness(spark, tmp_path, PriceUpsert, warehouse.root)
    fact_df = harness.deliver_with_crash(
        [
            make_raw_row(5, 0, 1, "A", 5.0, source="newer"),
            make_raw_row(5, 1, "2024", "B", 1.0),
        ]
    )
    assert collect_sorted(fact_df, "date", "close") == [(day(1), 5.0)]

    fact_df = harness.deliver(
        [make_raw_row(4, 0, 1, "A", 4.0), make_raw_row(4, 1, 2, "A", NAN)]
    )
    assert collect_sorted(fact_df, "date", "close") == [(day(1), 5.0), (day(2), None)]
    assert collect_sorted(warehouse.assets.read()) == [("A", "ETF", "newer")]
    assert collect_sorted(
        spark.read.parquet(harness.new_job().quarantine_path), "date", "symbol"
    ) == [("2024", "B")]


def test_micro_batch_assets_and_bars_are_cached_before_upsert(
    spark, tmp_path, monkeypatch
):
    upsert_calls = []
    monkeypatch.setattr(
        KeyedTable,
        "upsert",
        lambda table, df, _: upsert_calls.append((table.spec.name, df.is_cached)),
    )
    StreamHarness(spark, tmp_path, PriceUpsert, str(tmp_path / "warehouse")).deliver(
        [make_raw_row(1, 0, 1, "A", 1.0)]
    )
    assert upsert_calls == [("dim_asset", True), ("fact_prices_daily", True)]


def test_revision_alerts(spark, tmp_path):
    save(
        tmp_path / "fact_prices_daily.parquet",
        [{"date": day(1), "symbol": "A", "close": 200.0}],
        schemas.FACT_PRICES,
    )
    harness = StreamHarness(spark, tmp_path, RevisionAlerts, str(tmp_path))
    revised_row = make_raw_row(1, 0, 1, "A", 202.0)
    assert harness.deliver([make_raw_row(0, 0, "never", "A", 1.0)]).isEmpty()
    alerts_df = harness.deliver_with_crash(
        [revised_row, revised_row, make_raw_row(1, 1, 1, "A", 201.0)]
    )
    assert collect_sorted(alerts_df, "batch_id", "row_no") == [(1, 0)]
    assert collect_sorted(
        harness.deliver([revised_row, make_raw_row(2, 0, 1, "A", 202.0)]),
        "batch_id",
        "row_no",
    ) == [(1, 0), (2, 0)]


def test_candle_ingest(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, CandleIngest)
    # Synthetic response with a deliberately truncated JSON payload.
    assert harness.deliver_with_crash([response(1, "[[1704067200,1")]).isEmpty()
    harness.land(
        [
            response(
                3, [[NEW_YEAR_EPOCH, 1, 1, 1, 1, 1], [NEW_YEAR_EPOCH, 3, 3, 3, None, 3]]
            )
        ]
    )
    harness.land([response(2, [[NEW_YEAR_EPOCH, 2, 2, 2, 2, 2]])])
    candles_df = harness.new_job().catch_up(*harness.landings.values(), max_files=1)
    assert collect_sorted(candles_df, "response_id", "open", "close") == [
        (3, 3.0, None)
    ]
    quarantine_df = spark.read.parquet(harness.new_job().quarantine_path)
    assert collect_sorted(quarantine_df, "payload", "reason") == [
        ("[[1704067200,1", "malformed")
    ]


def test_refetched_minute_candle_updates_hourly_bar(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, HourlyBars)
    assert harness.deliver([response(0, [[NEW_YEAR_EPOCH, 1, 1, 1, 1, 1]])]).isEmpty()
    harness.deliver(
        [
            response(
                1,
                [
                    [NEW_YEAR_EPOCH + 60, 1, 99, 3, 4, 10],
                    [NEW_YEAR_EPOCH, 2, 5, 2, 3, 10],
                ],
                granularity=60,
            )
        ]
    )
    bars_df = harness.deliver_with_crash(
        [response(2, [[NEW_YEAR_EPOCH + 60, 3, 6, 3, None, 7]], granularity=60)]
    )
    assert collect_sorted(bars_df) == [
        ("BTC-USD", datetime(2024, 1, 1), 2.0, 6.0, 2.0, 3.0, 17.0, 2)
    ]


def test_feed_health_windows_span_midnight_and_ignore_duplicates(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, FeedHealth)
    rate_limited_response = make_failed_response(1, 0, status=429)
    assert harness.deliver([]).isEmpty()
    assert harness.deliver([rate_limited_response]).count() == 6
    harness.deliver_with_crash([make_failed_response(2, -1, "ETH-USD", status=200)])
    windows = collect_sorted(harness.deliver([rate_limited_response]))
    assert [window[0] for window in windows] == [
        MIDNIGHT - timedelta(hours=offset) for offset in range(6, -1, -1)
    ]
    assert [window[1:] for window in windows] == [
        (1, 0, 0, 1),
        *[(2, 1, 1, 2)] * 5,
        (1, 1, 1, 1),
    ]


def test_late_failure_merges_two_outage_sessions(spark, tmp_path):
    def collect_outage_offsets(outages_df):
        return [
            (
                (start - MIDNIGHT).total_seconds(),
                (end - MIDNIGHT).total_seconds(),
                n_failures,
            )
            for _, start, end, n_failures in collect_sorted(outages_df)
        ]

    harness = StreamHarness(spark, tmp_path, OutageSessions)
    outages_df = harness.deliver(
        [
            make_failed_response(1, -700),
            make_failed_response(2, 500),
            make_failed_response(3, 1100),
            make_failed_response(4, 1701),
            make_failed_response(5, 1400, status=200),
        ]
    )
    assert collect_outage_offsets(outages_df) == [
        (-700, -700, 1),
        (500, 1100, 2),
        (1701, 1701, 1),
    ]
    assert collect_outage_offsets(
        harness.deliver_with_crash([make_failed_response(6, -100)])
    ) == [(-700, 1100, 4), (1701, 1701, 1)]
    assert collect_outage_offsets(
        harness.deliver([make_failed_response(2, 500), make_failed_response(7, 1101)])
    ) == [(-700, 1701, 6)]


def test_late_failure_extends_multi_week_outage_without_affecting_other_products(
    spark, tmp_path
):
    week_seconds = 7 * 86400
    harness = StreamHarness(spark, tmp_path, OutageSessions, 2 * 86400)
    harness.deliver(
        [
            *(make_failed_response(step, step * 2 * 86400) for step in range(9)),
            make_failed_response(20, -5 * week_seconds, "OTHER"),
        ]
    )
    other_partition_path = f"{harness.new_job().output.path}/week={(NEW_YEAR_EPOCH + 3 * 86400) // week_seconds - 5}"
    mtimes_before = get_file_mtimes(other_partition_path)
    outages_df = harness.deliver(
        [
            make_failed_response(21, 18 * 86400),
            make_failed_response(22, -9 * week_seconds),
        ]
    )
    assert collect_sorted(outages_df, "product_id", "n_failures") == [
        ("BTC-USD", 1),
        ("BTC-USD", 10),
        ("OTHER", 1),
    ]
    assert mtimes_before and get_file_mtimes(other_partition_path) == mtimes_before


def test_candle_with_out_of_range_timestamp_is_stored_but_excluded_from_hourly_bars(
    spark, tmp_path
):
    responses = [
        response(
            1,
            [
                [time, 1, 2, 1, 2, 5]
                for time in (NEW_YEAR_EPOCH, NEW_YEAR_EPOCH * 10**6)
            ],
            granularity=60,
        )
    ]
    assert (
        StreamHarness(spark, tmp_path / "store", CandleIngest)
        .deliver(responses)
        .count()
        == 2
    )
    hourly_harness = StreamHarness(spark, tmp_path / "hourly", HourlyBars)
    assert collect_sorted(hourly_harness.deliver(responses), "hour_start") == [
        (datetime(2024, 1, 1),)
    ]
    assert collect_sorted(
        spark.read.parquet(hourly_harness.new_job().quarantine_path), "candle_no"
    ) == [(1,)]


def test_latest_macro_handles_late_revisions_of_latest_and_previous_dates(
    spark, tmp_path
):
    def make_gold_quote(download_id, day_number, value):
        return make_quote_frame(
            download_id,
            day_number,
            datetime(2024, 1, day_number),
            [("Close", "GC=F", value)],
        )

    harness = StreamHarness(spark, tmp_path, LatestMacro)
    assert collect_sorted(harness.deliver([make_gold_quote(5, 3, 30.0)])) == [
        ("GOLD", day(3), 30.0, None, None)
    ]
    latest_df = harness.deliver_with_crash(
        [
            make_gold_quote(4, 3, 1.0),
            make_gold_quote(4, 1, 10.0),
            make_gold_quote(4, 2, 20.0),
        ]
    )
    assert collect_sorted(latest_df) == [("GOLD", day(3), 30.0, day(2), 20.0)]
    latest_df = harness.deliver(
        [
            make_gold_quote(6, 2, 21.0),
            make_gold_quote(6, 1, 11.0),
            make_gold_quote(6, 4, NAN),
        ]
    )
    assert collect_sorted(latest_df) == [("GOLD", day(3), 30.0, day(2), 21.0)]


def test_stream_join_handles_either_arrival_order_and_corrections(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, BenchmarkMacroJoin)
    assert harness.deliver(
        [make_raw_row(1, 0, 1, "BTC-USD", 100.0)], [make_raw_row(2, 0, 40, "GOLD", 7.0)]
    ).isEmpty()
    joined_df = harness.deliver_with_crash(
        [make_raw_row(2, 0, 40, "BTC-USD", 200.0)], [make_raw_row(3, 0, 1, "GOLD", 6.0)]
    )
    assert collect_sorted(joined_df) == [
        (day(1), "GOLD", 100.0, 6.0),
        (day(40), "GOLD", 200.0, 7.0),
    ]
    joined_df = harness.deliver(
        [make_raw_row(3, 0, 1, "BTC-USD", NAN)], [make_raw_row(1, 0, 40, "GOLD", 1.0)]
    )
    assert collect_sorted(joined_df) == [
        (day(1), "GOLD", None, 6.0),
        (day(40), "GOLD", 200.0, 7.0),
    ]


def test_running_job_processes_files_as_they_arrive(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, OutageSessions)
    job, (landing_dir,) = harness.new_job(), harness.landings.values()
    query = job.start(landing_dir, every="100 milliseconds")
    try:
        for file_number in (1, 2):
            save(
                tmp_path / "arriving",
                [make_failed_response(file_number, file_number)],
                schemas.CANDLE_PAYLOADS,
            )
            (tmp_path / "arriving").rename(landing_dir / f"{file_number}.parquet")
            query.processAllAvailable()
            assert collect_sorted(job.read(), "n_failures") == [(file_number,)]
    finally:
        query.stop()
