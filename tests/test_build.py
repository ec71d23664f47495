"""End-to-end tests for the feeds and the full warehouse build."""

from datetime import datetime

import pytest

from dailybars import schemas
from dailybars.errors import InputError
from dailybars.plans.build import WarehouseBuild
from dailybars.plans.feeds import CRYPTO_FEED
from dailybars.sources.warehouse import Warehouse
from tests.builders import (
    NEW_YEAR_EPOCH,
    get_file_mtimes,
    make_bar_cells,
    make_quote_frame,
    response,
    save,
    collect_sorted,
)


@pytest.fixture
def landed(tmp_path):
    quotes = [
        make_quote_frame(
            1,
            0,
            datetime(2024, 1, 1),
            make_bar_cells("IBIT", 1.0) + make_bar_cells("BTC-USD", 2.0),
        )
    ]
    return (
        save(tmp_path / "quotes", quotes, schemas.QUOTE_FRAMES),
        save(
            tmp_path / "candles",
            [response(1, [[NEW_YEAR_EPOCH, 1, 4, 2, 3, 5]])],
            schemas.CANDLE_PAYLOADS,
        ),
        save(
            tmp_path / "macro",
            [make_quote_frame(1, 0, datetime(2024, 1, 1), make_bar_cells("GC=F", 7.0))],
            schemas.QUOTE_FRAMES,
        ),
    )


def test_failed_build_resumes_without_rerunning_completed_stages(
    spark, tmp_path, landed, monkeypatch
):
    def crash():
        raise SystemError("made-up crash")

    failed_build = WarehouseBuild(
        spark, str(tmp_path / "warehouse"), str(tmp_path / "work")
    )
    monkeypatch.setattr(failed_build, "_load_prices", crash)
    with pytest.raises(SystemError):
        failed_build.run(*landed)
    completed_mtimes = {
        **get_file_mtimes(tmp_path / "work"),
        **get_file_mtimes(failed_build.warehouse.macro.path),
    }

    series = WarehouseBuild(
        spark, str(tmp_path / "warehouse"), str(tmp_path / "work")
    ).run(*landed)
    assert collect_sorted(series, "series", "asset_type", "end_value") == [
        ("BTC-USD", "CRYPTO", 3.0),
        ("GOLD", None, 7.0),
        ("IBIT", "ETF", 1.0),
    ]
    assert completed_mtimes.items() <= get_file_mtimes(tmp_path).items()
    report = spark.read.parquet(failed_build.warehouse.report_path("quality"))
    assert {("btc_macro_join", 1), ("etf_btc_join", 1)} <= set(
        collect_sorted(report, "check_name", "n")
    )


def test_completed_work_dir_can_be_reused_for_another_warehouse(
    spark, tmp_path, landed
):
    first, second = (
        WarehouseBuild(spark, str(tmp_path / name), str(tmp_path / "work")).run(*landed)
        for name in "ab"
    )
    assert collect_sorted(first) == collect_sorted(second) and second.count() == 3


def test_feed_rejects_raw_path_overlapping_warehouse(spark, tmp_path, landed):
    warehouse_dir = Warehouse(spark, str(tmp_path / "warehouse")).create().root
    mtimes_before = get_file_mtimes(warehouse_dir)
    with pytest.raises(InputError, match="overlaps"):
        CRYPTO_FEED.run(spark, landed[1], warehouse_dir, warehouse_dir)
    assert get_file_mtimes(warehouse_dir) == mtimes_before


def test_empty_extract_does_not_load_stale_raw_dataset(spark, tmp_path, landed):
    raw_dir = str(tmp_path / "raw")
    warehouse_dir = str(tmp_path / "warehouse")
    CRYPTO_FEED.extract(spark, landed[1], raw_dir)
    assert not CRYPTO_FEED.run(
        spark, landed[1], raw_dir, warehouse_dir, start="2030-01-01"
    )
    assert not Warehouse(spark, warehouse_dir).prices.exists()
    assert collect_sorted(
        CRYPTO_FEED.load(spark, raw_dir, warehouse_dir), "symbol", "close"
    ) == [("BTC-USD", 3.0)]
