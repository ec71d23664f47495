"""Tests for the price, candle and macro extracts."""

from datetime import datetime

import pyarrow.parquet as pq
import pytest

from dailybars.analytics.queries import intraday_to_daily_bars
from dailybars.errors import EmptyResultError, InputError
from dailybars.plans.extract import (
    extract_candles,
    extract_macro,
    extract_prices,
    rejection_report_path,
)
from dailybars.schemas import CANDLE_PAYLOADS, QUOTE_FRAMES
from dailybars.sources.queries import candle_range_scan, candles_normalize
from dailybars.sources.tables import table_path
from tests.builders import (
    NAN,
    NEW_YEAR_EPOCH,
    day,
    get_file_mtimes,
    make_bar_cells,
    make_quote_frame,
    response,
    save,
    collect_sorted,
)
from tests.odd_tables import BAD_PAYLOADS

MONDAY = datetime(2024, 1, 1)
TUESDAY = datetime(2024, 1, 2)
CANDLE = [NEW_YEAR_EPOCH, 1, 4, 2, 3, 0.5]


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "raw" / "dataset")


def read_rejected(spark, output, *columns):
    return collect_sorted(spark.read.parquet(rejection_report_path(output)), *columns)


def test_candle_fields_are_parsed_in_low_high_open_order(spark, tmp_path, output):
    source = save(
        tmp_path / "landed",
        [response(1, [CANDLE], product_id="ETH-USD")] * 2,
        CANDLE_PAYLOADS,
    )
    assert collect_sorted(extract_candles(spark, source, output)) == [
        (1, 0, day(1), "ETH-USD", 2.0, 4.0, 1.0, 3.0, 0.5, "coinbase_exchange")
    ]


def test_rejected_responses_are_reported_with_reasons(spark, tmp_path, output):
    landed = [
        response(0, [CANDLE]),
        response(1, [CANDLE], http_status=500),
        response(2, [CANDLE], http_status=None),
    ]
    landed += [
        response(3, []),
        *(response(4 + i, payload) for i, payload in enumerate(BAD_PAYLOADS)),
    ]
    source = save(tmp_path / "landed", landed * 2, CANDLE_PAYLOADS)
    assert collect_sorted(extract_candles(spark, source, output), "response_id") == [
        (0,)
    ]
    reasons = [
        reason for _, reason in read_rejected(spark, output, "response_id", "reason")
    ]
    assert reasons == ["failed", "failed", "empty"] + ["malformed"] * len(BAD_PAYLOADS)


def test_large_payload_is_not_truncated(spark, tmp_path, output):
    candles = [
        [NEW_YEAR_EPOCH + 60 * minute, 1, 4, None, 3e-7, 0.5]
        for minute in range(30_000)
    ]
    source = save(
        tmp_path / "landed", [response(1, candles, granularity=60)], CANDLE_PAYLOADS
    )
    assert extract_candles(spark, source, output, granularity=60).count() == len(
        candles
    )


def test_candles_are_filtered_by_product_granularity_and_time_range(
    spark, tmp_path, output
):
    hourly_candles = [[NEW_YEAR_EPOCH + 3600 * hour, *CANDLE[1:]] for hour in range(4)]
    landed = [
        response(1, hourly_candles, granularity=3600),
        response(2, hourly_candles),
        response(3, hourly_candles, granularity=3600, product_id="X"),
    ]
    source = save(tmp_path / "landed", landed, CANDLE_PAYLOADS)
    result_df = extract_candles(
        spark,
        source,
        output,
        ["BTC-USD"],
        3600,
        "2024-01-01T01:00",
        "2024-01-01T05:00+02:00",
    )
    assert collect_sorted(result_df, "response_id", "candle_no") == [(1, 1), (1, 2)]


def test_unbounded_range_scan_returns_candles_and_reports_rejected_responses(
    spark, tmp_path, output
):
    save(
        tmp_path / "candle_payloads.parquet",
        [response(1, [CANDLE]), response(2, [])],
        CANDLE_PAYLOADS,
    )
    assert collect_sorted(
        candle_range_scan(spark, str(tmp_path), None, None, output), "epoch_seconds"
    ) == [(NEW_YEAR_EPOCH,)]
    assert collect_sorted(spark.read.parquet(output), "response_id", "reason") == [
        (2, "empty")
    ]


def test_missing_required_field_rejects_entire_download(spark, tmp_path, output):
    landed = [
        make_quote_frame(
            1,
            0,
            MONDAY,
            make_bar_cells("A", 1.0, without="Adj Close")
            + make_bar_cells("UNLISTED", NAN),
        ),
        make_quote_frame(1, 1, TUESDAY, make_bar_cells("A", 2.0, without="Close")),
        make_quote_frame(
            2,
            0,
            MONDAY,
            make_bar_cells("B", 1.0, without="Volume")
            + [("Volume", "B", NAN), ("Volume", " ", 1.0)],
        ),
        make_quote_frame(3, 0, None, None),
    ]
    result_df = extract_prices(
        spark, save(tmp_path / "landed", landed, QUOTE_FRAMES), output
    )
    assert collect_sorted(result_df, "date", "symbol", "close", "adj_close") == [
        (day(1), "A", 1.0, None),
        (day(2), "A", None, 2.0),
    ]
    assert read_rejected(spark, output) == [
        (2, "Volume"),
        (3, "Close,High,Low,Open,Volume"),
    ]


def test_duplicate_cells_are_resolved_by_column_then_row_order(spark, tmp_path, output):
    landed = [
        make_quote_frame(1, 0, MONDAY, make_bar_cells("A", 1.0)),
        make_quote_frame(1, 1, MONDAY, [("Close", "A", 2.0)]),
    ]
    landed.append(make_quote_frame(1, 2, MONDAY, [("Close", "A", 3.0)]))
    source = save(tmp_path / "landed", landed, QUOTE_FRAMES)
    assert collect_sorted(extract_prices(spark, source, output), "open", "close") == [
        (1.0, 2.0)
    ]


@pytest.mark.parametrize("extract", [extract_prices, extract_macro])
def test_quotes_are_filtered_by_ticker_and_date_range(spark, tmp_path, output, extract):
    landed = [
        make_quote_frame(
            1,
            n,
            datetime(2024, 1, n),
            make_bar_cells("A.B", n) + make_bar_cells("C", n),
        )
        for n in (1, 2, 3)
    ]
    landed.append(make_quote_frame(2, 0, TUESDAY, make_bar_cells("UNWANTED", 1.0)))
    result_df = extract(
        spark,
        save(tmp_path / "landed", landed, QUOTE_FRAMES),
        output,
        ["A.B"],
        "2024-01-02",
        "2024-01-03",
    )
    assert collect_sorted(result_df, "date", "symbol") == [(day(2), "A.B")]
    assert read_rejected(spark, output) == []


def test_macro_extract_maps_metric_names_and_reports_downloads_without_closes(
    spark, tmp_path, output
):
    cells = [
        ("Close", "CL=F", -5.0),
        ("Close", "^VIX", 0.0),
        ("Close", "GC=F", NAN),
        ("Adj Close", "GC=F", 1.0),
    ]
    landed = [
        make_quote_frame(1, 0, MONDAY, cells),
        make_quote_frame(2, 0, MONDAY, [("close", "GC=F", 1.0)]),
        make_quote_frame(3, 0, None, []),
    ]
    result_df = extract_macro(
        spark, save(tmp_path / "landed", landed * 2, QUOTE_FRAMES), output
    )
    assert collect_sorted(result_df, "metric", "value") == [
        ("OIL_WTI", -5.0),
        ("^VIX", 0.0),
    ]
    assert read_rejected(spark, output) == [(2, "no_close"), (3, "empty")]


@pytest.mark.parametrize(
    ("extract", "landed", "series"),
    [
        (extract_prices, "etf_frames", "symbol"),
        (extract_candles, "candle_payloads", "symbol"),
        (extract_macro, "macro_frames", "metric"),
    ],
)
def test_output_is_sorted_overwritten_on_rerun_and_preserved_on_failure(
    spark, odd_dir, output, extract, landed, series
):
    source = table_path(odd_dir, landed)
    n_rows = extract(spark, source, output).count()
    keys = [
        (row[series], row["date"])
        for path in sorted(get_file_mtimes(output))
        for row in pq.read_table(path).to_pylist()
    ]
    assert len(keys) == n_rows and keys == sorted(keys)

    assert (
        0
        < extract(spark, source, output, start="2024-02-01").count()
        == spark.read.parquet(output).count()
        < n_rows
    )

    mtimes_before = get_file_mtimes(output)
    with pytest.raises(EmptyResultError):
        extract(spark, source, output, start="2030-01-01")
    with pytest.raises(ValueError):
        extract(spark, source, output, [])
    assert get_file_mtimes(output) == mtimes_before


@pytest.mark.parametrize("extract", [extract_prices, extract_candles, extract_macro])
@pytest.mark.parametrize("target", ["landed", ".", "landed/raw", "other/../landed/"])
def test_extract_rejects_overlapping_input_and_output_paths(
    spark, tmp_path, extract, target
):
    save(
        tmp_path / "landed" / "a.parquet",
        [make_quote_frame(1, 0, MONDAY, make_bar_cells("A", 1.0))],
        QUOTE_FRAMES,
    )
    mtimes_before = get_file_mtimes(tmp_path)
    with pytest.raises(InputError, match="overlaps"):
        extract(spark, f"file://{tmp_path}/landed", f"{tmp_path}/{target}")
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_out_of_range_timestamp_rejects_only_the_affected_candle(
    spark, tmp_path, output
):
    timestamps = [NEW_YEAR_EPOCH, NEW_YEAR_EPOCH * 10**6, 2**63 - 1]
    landed = [response(1, [[ts, *CANDLE[1:]] for ts in timestamps])]
    source = save(tmp_path / "candle_payloads.parquet", landed, CANDLE_PAYLOADS)
    assert collect_sorted(
        candle_range_scan(spark, str(tmp_path), None, None), "epoch_seconds"
    ) == [(ts,) for ts in timestamps]
    assert collect_sorted(extract_candles(spark, source, output), "date") == [(day(1),)]
    assert read_rejected(spark, output, "candle_no", "reason") == [
        (1, "undated"),
        (2, "undated"),
    ]


@pytest.mark.parametrize(
    ("query", "granularity"), [(candles_normalize, 86400), (intraday_to_daily_bars, 60)]
)
def test_date_based_queries_report_out_of_range_timestamps(
    spark, tmp_path, output, query, granularity
):
    landed = [
        response(
            1, [CANDLE, [NEW_YEAR_EPOCH * 10**6, *CANDLE[1:]]], granularity=granularity
        )
    ]
    save(tmp_path / "candle_payloads.parquet", landed, CANDLE_PAYLOADS)
    assert collect_sorted(query(spark, str(tmp_path), output), "date", "volume") == [
        (day(1), 0.5)
    ]
    assert spark.read.parquet(output).count() == 1
