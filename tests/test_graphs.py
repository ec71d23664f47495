"""Tests for connected components, alias groups and cross rates."""

import random
import string

import pytest
from pyspark.sql import functions as F

from dailybars.analytics import aliases, queries, sql
from dailybars.analytics.aliases import alias_groups
from dailybars.analytics.cross_rates import cross_rates
from dailybars.market import CANDLE_VALUES
from dailybars.operators.components import connected_components
from dailybars.schemas import FACT_PRICES
from tests.builders import make_price_fact, day, save, to_dataframe, collect_sorted
from tests.comparison import assert_matches, run_sql


def make_placeholder_bars(symbol, day_numbers):
    """Build an identical synthetic placeholder bar for each of the given days."""
    return [
        {"symbol": symbol, "date": day(day_number), **dict.fromkeys(CANDLE_VALUES, 1.0)}
        for day_number in day_numbers
    ]


def test_connected_components_handles_long_chains_and_cycles(spark):
    chain = random.Random(3).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        (501, 502),
        (502, 503),
        (503, 501),
        (502, 501),
        (600, 600),
    ]
    expected = [(node, 0) for node in range(1, 300)] + [(502, 501), (503, 501)]
    assert (
        collect_sorted(
            connected_components(spark.createDataFrame(edges, "a int, b int"))
        )
        == expected
    )


@pytest.mark.parametrize("max_compared", [0, aliases.MAX_COMPARED])
def test_aliases_are_grouped_even_when_no_hub_matches_them(
    spark, monkeypatch, max_compared
):
    monkeypatch.setattr(aliases, "MAX_COMPARED", max_compared)
    # Each decoy shares four of the five bars common to X and Y. It has more shared bars overall, so it is the hub for all its bars.
    rows = make_placeholder_bars("X", range(1, 6)) + make_placeholder_bars(
        "Y", range(1, 6)
    )
    for missing_day in range(1, 6):
        extra_days = range(100 * missing_day, 100 * missing_day + 9)
        rows += make_placeholder_bars(
            f"DECOY{missing_day}", [*(set(range(1, 6)) - {missing_day}), *extra_days]
        )
        rows += make_placeholder_bars(f"TWIN{missing_day}", extra_days)
    groups = {
        symbol: (group, size)
        for symbol, group, size in collect_sorted(
            alias_groups(to_dataframe(spark, rows, FACT_PRICES))
        )
    }
    assert groups["X"] == groups["Y"] == ("X", 2)
    assert groups["TWIN3"] == ("DECOY3", 2)


@pytest.mark.parametrize("seed", [1, 2])
def test_alias_groups_match_all_pairs_comparison_on_sparse_placeholders(
    spark, tmp_path, monkeypatch, seed
):
    monkeypatch.setattr(aliases, "MAX_COMPARED", 2 * seed)
    rng = random.Random(seed)
    rows = [
        row
        for n in range(60)
        for row in make_placeholder_bars(
            f"S{n}", rng.sample(range(1, 36), rng.randrange(3, 10))
        )
    ]
    save(tmp_path / "fact_prices_daily.parquet", rows, FACT_PRICES)
    assert_matches(
        queries.symbol_alias_groups(spark, str(tmp_path)),
        run_sql(tmp_path, sql.ALIAS_GROUPS),
    )


def test_many_symbols_with_sparse_placeholders_do_not_cause_row_explosion(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(4)
    original_split = aliases._split
    row_counts = []
    rows = [
        row
        for n in range(4000)
        for row in make_placeholder_bars(
            f"S{n}", rng.sample(range(1, 301), rng.randrange(5, 16))
        )
    ]
    save(tmp_path / "fact_prices_daily.parquet", rows, FACT_PRICES)

    def split_and_count(*args):
        members = original_split(*args)
        row_counts.append(members.count())
        return members

    monkeypatch.setattr(aliases, "_split", split_and_count)
    assert_matches(
        queries.symbol_alias_groups(spark, str(tmp_path)),
        run_sql(tmp_path, sql.ALIAS_GROUPS),
    )
    assert sum(row_counts) < len(rows)


def test_many_symbols_with_identical_history_form_one_group(spark):
    prices = spark.range(6 * 20_000).selectExpr(
        "string(id div 6) AS symbol", "date_from_unix_date(int(id % 6)) AS date"
    )
    groups = alias_groups(prices.withColumns(dict.fromkeys(CANDLE_VALUES, F.lit(1.0))))
    assert collect_sorted(groups.groupBy("group_symbol", "group_size").count()) == [
        ("0", 20_000, 20_000)
    ]


def test_cross_rates_use_shortest_path_and_break_ties_by_pair(spark):
    pairs = {
        "BTC-USD": 100.0,
        "USD-EUR": 0.5,
        "BTC-EUR": 1.0,
        "ETH-EUR": 7.0,
        "ETH-BTC": 0.25,
        "AAA-BBB": 1.0,
        "btc-usd": 1.0,
    }
    rates = cross_rates(
        make_price_fact(spark, {symbol: [close] for symbol, close in pairs.items()})
    )
    assert collect_sorted(rates.drop("date")) == [
        ("AAA", None, None, None),
        ("BBB", None, None, None),
        ("BTC", 1, "BTC-USD", 100.0),
        ("ETH", 2, "ETH-BTC", 25.0),
        ("EUR", 1, "USD-EUR", 2.0),
    ]


def test_cross_rates_resolve_long_paths_unless_a_close_is_missing(spark):
    currencies = ["USD", *(letter * 3 for letter in string.ascii_uppercase[:12])]
    closes_by_pair = {
        f"{base}-{quote}": [2.0, None if base == "CCC" else 2.0]
        for quote, base in zip(currencies, currencies[1:])
    }
    result_df = cross_rates(make_price_fact(spark, closes_by_pair)).filter(
        F.col("coin") == currencies[-1]
    )
    assert collect_sorted(result_df, "date", "hops", "usd_rate") == [
        (day(1), 12, 4096.0),
        (day(2), None, None),
    ]
