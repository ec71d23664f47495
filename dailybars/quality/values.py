"""Value checks on stored prices: invalid bars, stale feeds, return outliers and adjustment factor changes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dailybars.functions.numbers import (
    finite_or_null,
    is_finite,
    is_valid_price,
    nan_to_null,
)
from dailybars.market import BAR_VALUES, UNKNOWN
from dailybars.operators.ordering import with_range_slices, sliced_median
from dailybars.operators.series import (
    previous_value,
    filter_valid_closes,
    compute_returns,
    so_far,
)


def rule_violations(prices_df: DataFrame) -> DataFrame:
    """Return one row per bar and violated rule. A non-finite value violates only the `not_finite` rule."""
    open_, high, low, close, adj_close, volume = map(finite_or_null, BAR_VALUES)
    rules = {
        "not_finite": ~F.least(*map(is_finite, BAR_VALUES)),
        "non_positive_price": F.least(open_, high, low, close, adj_close) <= 0,
        "negative_volume": volume < 0,
        "high_below_low": high < low,
        "open_outside_range": (open_ < low) | (open_ > high),
        "close_outside_range": (close < low) | (close > high),
    }
    violated_rule = F.explode(
        F.array(*(F.when(is_violated, rule) for rule, is_violated in rules.items()))
    )
    invalid_df = prices_df.filter(F.greatest(*rules.values()))
    return invalid_df.select("date", "symbol", violated_rule.alias("rule")).filter(
        F.isnotnull("rule")
    )


def constant_close_runs(prices_df: DataFrame, min_rows: int = 5) -> DataFrame:
    """Find runs of consecutive rows with the same close. A missing close ends a run; a missing date does not."""
    closes_df = prices_df.select("symbol", "date", nan_to_null("close").alias("close"))
    flagged_df = closes_df.withColumn(
        "moved", F.coalesce(F.col("close") != previous_value("close"), F.lit(True))
    )
    numbered_df = flagged_df.withColumn("run_no", F.count_if("moved").over(so_far()))
    runs_df = numbered_df.groupBy("symbol", "run_no").agg(
        F.min("date").alias("start_date"),
        F.max("date").alias("end_date"),
        F.count("close").alias("n_rows"),
        F.max("close").alias("close"),
    )
    return runs_df.filter(F.col("n_rows") >= min_rows).drop("run_no")


def spike_outliers(
    prices_df: DataFrame, threshold: float = 10, min_returns: int = 20
) -> DataFrame:
    """Find daily returns more than `threshold` median absolute deviations from their symbol's median return."""
    symbol_window = Window.partitionBy("symbol")
    centred_df = compute_returns(prices_df).withColumns(
        {
            "excess": F.col("daily_return")
            - F.median("daily_return").over(symbol_window),
            "n": F.count("*").over(symbol_window),
        }
    )
    score = F.try_divide("excess", F.median(F.abs("excess")).over(symbol_window))
    scored_df = centred_df.filter(F.col("n") >= min_returns).select(
        "symbol", "date", "daily_return", score.alias("score")
    )
    return scored_df.filter(nan_to_null(F.abs("score")) > threshold)


def adjustment_events(prices_df: DataFrame, tolerance: float = 0.002) -> DataFrame:
    """Find dates on which `adj_close / close` changes, indicating a dividend, split or partially restated history."""
    factor = (F.col("adj_close") / F.col("close")).alias("factor")
    factors_df = (
        filter_valid_closes(prices_df)
        .filter(is_valid_price("adj_close"))
        .select("symbol", "date", factor)
    )
    factor_ratio = F.try_divide("factor", previous_value("factor"))
    ratios_df = factors_df.select(
        "symbol",
        "date",
        previous_value("date").alias("previous_date"),
        "factor",
        factor_ratio.alias("step"),
    )
    return ratios_df.filter(~nan_to_null("step").between(1 - tolerance, 1 + tolerance))


def column_profile(prices_df: DataFrame) -> DataFrame:
    """Compute exact counts, min, max, mean and median of every numeric column per source.

    The table can be skewed toward one vendor, and Spark's exact median holds all of a group's values
    in one task. To avoid that, count each distinct value first and compute the median over range slices.
    """
    group_cols = ["source", "column_name"]
    cleaned_df = prices_df.select(
        F.coalesce("source", F.lit(UNKNOWN)).alias("source"),
        *(finite_or_null(name).alias(name) for name in BAR_VALUES)
    )
    unpivoted_df = cleaned_df.unpivot(
        "source", list(BAR_VALUES), "column_name", "value"
    )
    value_counts_df = with_range_slices(
        unpivoted_df.groupBy(*group_cols, "value").agg(F.count("*").alias("n")),
        group_cols,
        "value",
    )

    value, n = F.col("value"), F.col("n")
    summary_df = value_counts_df.groupBy(*group_cols).agg(
        F.sum(n).alias("n_rows"),
        F.sum(F.when(value.isNull(), n).otherwise(0)).alias("n_missing"),
        F.sum(F.when(value <= 0, n).otherwise(0)).alias("n_non_positive"),
        F.count(value).alias("n_distinct"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
        (F.sum(value * n) / F.sum(F.when(value.isNotNull(), n))).alias("mean_value"),
    )
    medians_df = sliced_median(
        value_counts_df.filter(value.isNotNull()), group_cols
    ).withColumnRenamed("median", "median_value")
    return summary_df.join(medians_df, group_cols, "left")
