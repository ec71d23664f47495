"""Estimate each asset's betas to Bitcoin and the four macro proxies."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dailybars.functions.numbers import growth, is_valid_price
from dailybars.market import BITCOIN, DOLLAR_INDEX, GOLD, OIL, TREASURY_YIELD
from dailybars.models.regression import fit_per_group
from dailybars.operators.series import (
    column_name,
    join_on_date,
    align_market_series,
    previous_value,
    filter_valid_closes,
)

MACRO_BETAS = {
    "beta_yield": TREASURY_YIELD,
    "beta_dollar": DOLLAR_INDEX,
    "beta_gold": GOLD,
    "beta_oil": OIL,
}


def factor_betas(
    prices: DataFrame, macro: DataFrame, min_observations: int = 30
) -> DataFrame:
    """Regress each symbol's return on Bitcoin's return and the proxies' changes, using dates common to all six series."""
    factors = align_market_series(prices, macro).filter(is_valid_price("btc_close"))
    joined = join_on_date(
        filter_valid_closes(prices).filter(F.col("symbol") != BITCOIN), factors
    )
    level_cols = {beta: column_name(metric) for beta, metric in MACRO_BETAS.items()}
    changes = joined.select(
        "symbol",
        growth("close", previous_value("close")).alias("own"),
        growth("btc_close", previous_value("btc_close")).alias("beta_btc"),
        *(
            (F.col(level_col) - previous_value(level_col)).alias(beta)
            for beta, level_col in level_cols.items()
        ),
    )
    return fit_per_group(
        changes.filter(F.isnotnull("own")),
        "symbol",
        "own",
        ["beta_btc", *MACRO_BETAS],
        min_observations,
    )
