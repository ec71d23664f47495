"""Derive USD cross rates for coins quoted only in other coins. Note that the loader labels every price as USD."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dailybars.market import USD
from dailybars.operators.merge import union_by_name
from dailybars.operators.series import filter_valid_closes
from dailybars.operators.skew import skew_join
from dailybars.runtime.scratch import materialize

_PAIR_PATTERN = r"\A[A-Z]{3,}-[A-Z]{3,}\z"
_COIN_KEY = ["date", "coin"]


def cross_rates(prices: DataFrame) -> DataFrame:
    """Compute each coin's USD rate per date, using the shortest path through that date's BASE-QUOTE pairs.

    Runs a breadth-first search over all dates at once, with one iteration per hop. Ties between paths of
    equal length are broken alphabetically by pair symbol. Unreachable coins have null `hops`.
    """
    quotes = materialize(_bidirectional_quotes(prices).filter(F.col("coin") != USD))
    usd_quotes = quotes.filter(F.col("unit") == USD)
    cross_quotes = quotes.filter(F.col("unit") != USD)
    levels = [
        materialize(
            _select_best_rates(usd_quotes.withColumn("unit_rate", F.lit(1.0)), hops=1)
        )
    ]
    while not levels[-1].isEmpty():
        frontier = levels[-1].select(
            "date", F.col("coin").alias("unit"), F.col("usd_rate").alias("unit_rate")
        )
        reached = _select_best_rates(
            skew_join(cross_quotes, frontier, ["date", "unit"]), hops=len(levels) + 1
        )
        # Edges are bidirectional, so any coin already visited must be in one of the last two levels.
        levels.append(
            materialize(
                reached.join(union_by_name(levels[-2:]), _COIN_KEY, "left_anti")
            )
        )

    rates = union_by_name(levels)
    return union_by_name(
        [
            rates,
            cross_quotes.select(*_COIN_KEY)
            .distinct()
            .join(rates, _COIN_KEY, "left_anti"),
        ]
    )


def _bidirectional_quotes(prices: DataFrame) -> DataFrame:
    """Return each pair's quote and its inverse, where `worth` is the price of one `coin` denominated in `unit`."""
    base = F.substring_index("symbol", "-", 1)
    quote = F.substring_index("symbol", "-", -1)
    close = F.col("close")
    directions = F.stack(F.lit(2), base, quote, close, quote, base, 1 / close).alias(
        "coin", "unit", "worth"
    )
    return (
        filter_valid_closes(prices)
        .filter(F.col("symbol").rlike(_PAIR_PATTERN))
        .select("date", "symbol", directions)
    )


def _select_best_rates(candidates: DataFrame, hops: int) -> DataFrame:
    return candidates.groupBy(*_COIN_KEY).agg(
        F.lit(hops).alias("hops"),
        F.min("symbol").alias("via_symbol"),
        F.min_by(F.col("worth") * F.col("unit_rate"), "symbol").alias("usd_rate"),
    )
