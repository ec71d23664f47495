"""Tests for ingesting fetched files into the landing zone."""

import os
from datetime import datetime

import pytest

from dailybars.plans.land import header_report_path, land_downloads, land_responses
from dailybars.streaming.health import FeedHealth
from tests.builders import (
    NAN,
    get_file_mtimes,
    response,
    save_responses,
    save_download,
    collect_sorted,
)

MONDAY = datetime(2024, 1, 1)
RESPONSES = [
    response(
        -1,
        "[]",
        product_id='É/"x"=%20 ',
        fetched_at=datetime(2024, 3, 10, 2, 30, 0, 123456),
    ),
    response(2, "<html>\r\nslow down, café\n", http_status=429),
    response(3, None, http_status=None),
    response(4, ""),
]


@pytest.fixture
def paths(tmp_path):
    return str(tmp_path / "saved"), str(tmp_path / "landed")


def test_responses_land_once_unmodified_and_feed_health_counts_rate_limits(
    spark, tmp_path, paths
):
    for responses in (RESPONSES[:2], RESPONSES, []):
        save_responses(tmp_path / "saved", responses)
        landed_df = land_responses(spark, *paths)
    assert [
        row.asDict() for row in landed_df.orderBy("response_id").collect()
    ] == RESPONSES
    health_df = FeedHealth(spark, str(tmp_path / "job")).catch_up(paths[1])
    assert max(
        collect_sorted(health_df, "n_responses", "n_failed", "n_rate_limited")
    ) == (3, 2, 1)


def test_truncated_response_body_fails_run_and_preserves_landed_data(
    spark, tmp_path, paths
):
    save_responses(tmp_path / "saved", RESPONSES[:1])
    land_responses(spark, *paths)
    mtimes_before = get_file_mtimes(paths[1])
    save_responses(tmp_path / "saved", RESPONSES[1:])
    (tmp_path / "saved" / "2.body").write_text("<ht")
    with pytest.raises(Exception, match="response 2 is not as logged"):
        land_responses(spark, *paths)
    assert get_file_mtimes(paths[1]) == mtimes_before


def test_each_download_lands_once_using_its_own_schema(spark, tmp_path, paths):
    etf_dir = tmp_path / "saved" / "etf_frames"
    macro_dir = tmp_path / "saved" / "macro_frames"
    save_download(
        etf_dir,
        1,
        {"Close__A__B": [1.0, NAN], "close__A__B": [2, None]},
        [MONDAY, None],
    )
    save_download(etf_dir, 2, {"Note": ["no values"], "Close__nan": [1.0]})
    save_download(macro_dir, 1, {"Close": [{"DX-Y.NYB": 3.0}]})
    save_download(macro_dir, 3, {"Close__X": []}, [])
    for _ in range(2):
        landed_df = land_downloads(spark, *paths)
    assert collect_sorted(
        landed_df.selectExpr(
            "table_name", "download_id", "row_no", "quote_time", "inline(cells)"
        )
    ) == [
        ("etf_frames", 1, 0, MONDAY, "Close", "A__B", 1.0),
        ("etf_frames", 1, 0, MONDAY, "close", "A__B", 2.0),
        ("etf_frames", 1, 1, None, "Close", "A__B", None),
        ("etf_frames", 1, 1, None, "close", "A__B", None),
        ("macro_frames", 1, 0, MONDAY, "Close", "DX-Y.NYB", 3.0),
    ]
    assert landed_df.count() == 5
    assert collect_sorted(spark.read.parquet(header_report_path(paths[1]))) == [
        ("etf_frames", 1, "lacks_fields", "High,Low,Open,Volume"),
        ("etf_frames", 2, "no_value_columns", "Close,High,Low,Open,Volume"),
    ]


def test_downloads_are_deduplicated_by_latest_file_mtime(spark, tmp_path, paths):
    for attempt, close in (("early", 1.0), ("again", 2.0)):
        save_download(
            tmp_path / "saved" / attempt / "macro_frames", 1, {"Close__A": [close]}
        )
    os.utime(tmp_path / "saved" / "early" / "macro_frames" / "1.parquet", (1, 1))
    assert collect_sorted(
        land_downloads(spark, *paths).selectExpr("inline(cells)")
    ) == [("Close", "A", 2.0)]


def test_rerun_parses_only_new_downloads_and_preserves_existing_report_rows(
    spark, tmp_path, paths
):
    macro_dir = tmp_path / "saved" / "macro_frames"
    save_download(macro_dir, 1, {"Open__A": [1.0]})
    land_downloads(spark, *paths)
    # Deliberately corrupt the file so that the test fails if it is parsed again.
    (macro_dir / "1.parquet").write_bytes(b"not parquet")
    save_download(macro_dir, 2, {"Note": ["no values"]})
    assert collect_sorted(land_downloads(spark, *paths), "download_id") == [(1,), (2,)]
    report_df = spark.read.parquet(header_report_path(paths[1]))
    assert collect_sorted(report_df, "download_id", "problem") == [
        (1, "lacks_fields"),
        (2, "no_value_columns"),
    ]


def test_downloads_are_filtered_by_ticker(spark, tmp_path, paths):
    save_download(
        tmp_path / "saved" / "macro_frames", 1, {"Close__A": [1.0], "Close__B": [2.0]}
    )
    assert collect_sorted(
        land_downloads(spark, *paths, ["B"]).selectExpr("inline(cells)")
    ) == [("Close", "B", 2.0)]
