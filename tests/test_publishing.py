"""Tests for clean price publishing and raw feed retention."""

import pytest

from dailybars import schemas
from dailybars.errors import InputError, KeyViolationError
from dailybars.plans import clean
from dailybars.plans.load import load_prices
from dailybars.plans.retention import apply_feed_retention
from dailybars.sources.tables import table_path
from tests.builders import (
    INF,
    NAN,
    day,
    get_file_mtimes,
    make_raw_row,
    save,
    collect_sorted,
)
from tests.comparison import assert_matches

VALID_BAR = {
    "symbol": "A",
    "open": 2.0,
    "high": 4.0,
    "low": 1.0,
    "close": 3.0,
    "volume": 5.0,
}
OUTCOMES = [
    ({"volume": 0.0}, "sound"),
    ({"volume": 0.0, "adj_close": NAN}, "stuck"),
    ({"volume": -1.0}, "repaired"),
    ({"high": 1.0, "low": 4.0}, "repaired"),
    ({"close": INF}, "no_close"),
    ({"volume": 0.0}, "sound"),
    ({"open": 0.5, "high": None}, "outside_range"),
    ({"volume": 0.0}, "stuck"),
    ({"open": None, "close": 4.0}, "sound"),
]


def test_publish_repairs_or_quarantines_bars_and_preserves_outputs_on_failed_validation(
    spark, tmp_path, monkeypatch
):
    bars = [
        {**VALID_BAR, "date": day(day_number), **overrides}
        for day_number, (overrides, _) in enumerate(OUTCOMES)
    ]
    save(tmp_path / "stored" / "fact_prices_daily.parquet", bars, schemas.FACT_PRICES)
    paths = str(tmp_path / "stored"), str(tmp_path / "published")
    published_rows = collect_sorted(
        clean.publish_clean_prices(spark, *paths), "date", "outcome", "high", "volume"
    )
    assert [row[1] for row in published_rows] == [outcome for _, outcome in OUTCOMES]
    assert [row[2:] for row in published_rows[2:4]] == [(4.0, None), (4.0, 5.0)]
    assert set(collect_sorted(spark.read.parquet(f"{paths[1]}/clean"), "outcome")) == {
        ("sound",),
        ("repaired",),
    }

    mtimes_before = get_file_mtimes(tmp_path)
    original_judge_bars = clean.judge_bars
    monkeypatch.setattr(
        clean,
        "judge_bars",
        lambda prices_df: original_judge_bars(prices_df).filter("outcome = 'sound'"),
    )
    with pytest.raises(KeyViolationError):
        clean.publish_clean_prices(spark, *paths)
    with pytest.raises(InputError):
        clean.publish_clean_prices(spark, paths[0], paths[0])
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_retention_counts_each_row_as_retained_superseded_rejected_or_duplicate(
    spark, tmp_path
):
    rows = [
        make_raw_row(1, 0, 1, "A", 1.0),
        make_raw_row(1, 1, 2, "A", 1.0),
        *[make_raw_row(2, 0, 1, "A", NAN)] * 3,
    ]
    rows += [
        make_raw_row(3, 0, 1, "A", 3.0),
        make_raw_row(3, 1, "2024-02-30", "A", 3.0),
    ]
    save(tmp_path / "raw" / "raw_prices.parquet", rows, schemas.RAW_PRICES)
    counts_df = apply_feed_retention(
        spark, str(tmp_path / "raw"), str(tmp_path / "shrunk"), ["raw_prices"]
    )
    assert collect_sorted(counts_df.drop("table_name")) == [
        (1, 2, 1, 1, 0, 0),
        (2, 3, 1, 0, 0, 2),
        (3, 2, 0, 0, 2, 0),
    ]


def test_retained_feed_loads_same_rows_as_full_feed(spark, odd_dir, tmp_path):
    apply_feed_retention(spark, odd_dir, str(tmp_path / "shrunk"), ["raw_prices"])
    full_df, retained_df = (
        load_prices(
            spark, table_path(feed_dir, "raw_prices"), str(tmp_path / name), "ETF"
        )
        for name, feed_dir in (
            ("whole", odd_dir),
            ("retained", str(tmp_path / "shrunk" / "retained")),
        )
    )
    assert_matches(retained_df, full_df.toArrow())
