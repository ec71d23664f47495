"""End-to-end CLI tests, from saved vendor responses to a validated warehouse."""

import shlex
from pathlib import Path

import pytest

from dailybars.catalog import named_queries, get_query_summary
from dailybars.cli import main
from dailybars.market import QUOTE_FIELDS
from tests.builders import (
    NEW_YEAR_EPOCH,
    day,
    response,
    save_responses,
    save_download,
    collect_sorted,
)


@pytest.fixture
def run(spark, tmp_path, odd_dir):
    """Return a CLI runner that expands ~ to the test's temp directory and ODD to the edge-case data directory."""
    return lambda line: main(
        [
            arg.replace("~", str(tmp_path)).replace("ODD", odd_dir)
            for arg in shlex.split(line)
        ]
    )


def test_pipeline_from_saved_responses_to_join_query(spark, tmp_path, run, capsys):
    for table, ticker, value in (
        ("etf_frames", "IBIT", 25.0),
        ("macro_frames", "DX-Y.NYB", 101.0),
    ):
        save_download(
            tmp_path / "downloads" / table,
            1,
            {f"{field}__{ticker}": [value] for field in QUOTE_FIELDS},
        )
    save_responses(
        tmp_path / "calls", [response(17, [[NEW_YEAR_EPOCH, 1, 4, 2, 3, 5]])]
    )

    for line in (
        "land-quotes --input ~/downloads --output ~/frames",
        "land-candles --input ~/calls --output ~/candles",
        "feed etf --input ~/frames/table_name=etf_frames --raw ~/raw/etf --warehouse ~/warehouse --tickers IBIT",
        "extract crypto --input ~/candles --output ~/raw/crypto --products BTC-USD --granularity 86400",
        "load-prices --raw ~/raw/crypto --warehouse ~/warehouse --asset-type CRYPTO",
        "extract macro --input ~/frames/table_name=macro_frames --output ~/raw/macro --end 2024-02-01",
        "load-macro --raw ~/raw/macro --warehouse ~/warehouse",
        "check --warehouse ~/warehouse --output ~/report",
        "publish-clean --warehouse ~/warehouse --output ~/published",
        "retain --data ODD --output ~/shrunk",
        "query btc_macro_join --data ~/warehouse --output ~/joined",
        "sql --warehouse ~/warehouse 'SELECT asset_type, close FROM fact_prices_daily JOIN dim_asset USING (symbol)'",
    ):
        assert run(line) == 0, line
    assert collect_sorted(spark.read.parquet(str(tmp_path / "joined"))) == [
        (day(1), 3.0, "US_DOLLAR_INDEX", 101.0)
    ]
    assert "|ETF       |25.0 |" in capsys.readouterr().out


def test_import_backlog_and_stream(spark, tmp_path, run):
    assert run("init --warehouse ~/warehouse --import-from ODD") == 0
    assert (
        run(
            "backlog --warehouse ~/warehouse --waves 1 --raw candles ODD/raw_candles.parquet CRYPTO"
        )
        == 0
    )
    assets = spark.read.parquet(str(tmp_path / "warehouse/dim_asset.parquet"))
    assert ("NEW", "CRYPTO") in collect_sorted(assets, "symbol", "asset_type")
    assert (
        run("stream feed-health --folder ~/health --landing ODD/candle_payloads*") == 0
    )
    assert not spark.read.parquet(
        str(tmp_path / "health/feed_health.parquet")
    ).isEmpty()


@pytest.mark.parametrize(
    "line",
    [
        "extract etf --input ODD/etf_frames.parquet --output ~/raw --start 2030-01-01",
        "feed macro --input ODD/macro_frames.parquet --raw ~/raw --warehouse ~/warehouse --tickers UNLISTED",
        "check --warehouse ~/nowhere",
        "query daily_returns --data ~/nowhere",
        "query daily_returns --data ODD --output ODD",
        "sql --warehouse ODD 'SELEKT 1'",
        "stream btc-macro --folder ~/job --landing ~/only-one",
    ],
)
def test_invalid_input_returns_exit_code_one(run, line):
    assert run(line) == 1


@pytest.mark.parametrize(
    "line",
    [
        "query unheard_of --data ~",
        "extract etf --input a --output b --start 01/02/2024",
        "extract etf --input a --output b --granularity 60",
        "stream price-upsert --folder a --landing b",
    ],
)
def test_invalid_arguments_exit_with_usage_error(run, line):
    with pytest.raises(SystemExit, match="2"):
        run(line)


def test_every_query_is_documented_with_its_summary():
    query_docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    assert not [
        name
        for name, query in named_queries().items()
        if f"| `{name}` | {get_query_summary(query)} |" not in query_docs
    ]
