"""Compare refetched bars with stored bars, across batches and across vendors, to show changes that upserts overwrite.

Raw tables have no primary key and can be heavily skewed toward one symbol or even one bar. Every query here
therefore starts with an aggregate that supports partial aggregation before the shuffle.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dailybars.functions.numbers import growth, nan_to_null
from dailybars.market import BAR_VALUES
from dailybars.operators import staging
from dailybars.operators.merge import newest
from dailybars.operators.series import join_on_date, filter_valid_closes
from dailybars.operators.staging import PRICE_KEY


def load_preview(raw_df: DataFrame, prices_df: DataFrame) -> DataFrame:
    """Preview the upsert of `raw_df` per key: insert, update or unchanged, and the number of values set to null."""
    latest_df = staging.latest_prices(staging.accepted_rows(raw_df))
    stored_values = F.struct(
        *(nan_to_null(name).alias(name) for name in BAR_VALUES), "currency", "source"
    )
    joined_df = latest_df.join(
        prices_df.select(*PRICE_KEY, stored_values.alias("old")),
        list(PRICE_KEY),
        "left",
    )

    compared_cols = (*BAR_VALUES, "currency", "source")
    changed_cols = F.concat_ws(
        ",",
        *(F.when(~F.equal_null(name, f"old.{name}"), name) for name in compared_cols),
    )
    nulled_count = sum(
        (F.isnull(name) & F.isnotnull(f"old.{name}")).cast("int")
        for name in compared_cols
    )
    is_new = F.isnull("old")
    return joined_df.select(
        "date",
        "symbol",
        "batch_id",
        F.when(is_new, "insert")
        .when(changed_cols != "", "update")
        .otherwise("unchanged")
        .alias("outcome"),
        F.when(is_new, "").otherwise(changed_cols).alias("changed_columns"),
        nulled_count.alias("n_erased"),
    )


def prices_as_known_at(raw_df: DataFrame) -> DataFrame:
    """Return each symbol's latest close as of the end of every fetch day, ignoring later corrections."""
    staged_df = staging.stage_prices(raw_df, ("batch_id", "row_no", "fetched_at"))
    daily_latest_df = staged_df.groupBy(
        "symbol", F.col("fetched_at").cast("date").alias("known_on")
    ).agg(F.max(F.struct("date", "batch_id", "row_no", "close")).alias("best"))
    fetch_days_df = daily_latest_df.agg(
        F.sort_array(F.collect_set("known_on")).alias("days")
    )
    fetch_days_df = fetch_days_df.select(
        F.posexplode("days").alias("day_no", "known_on"), F.size("days").alias("n_days")
    )

    symbol_window = Window.partitionBy("symbol").orderBy("day_no")
    spans_df = join_on_date(daily_latest_df, fetch_days_df, on="known_on").select(
        "symbol",
        F.max("best").over(symbol_window).alias("best"),
        F.sequence(
            "day_no", F.coalesce(F.lead("day_no").over(symbol_window), "n_days") - 1
        ).alias("span"),
    )
    forward_filled_df = join_on_date(
        spans_df.withColumn("day_no", F.explode("span")), fetch_days_df, on="day_no"
    )
    return forward_filled_df.select(
        "known_on", "symbol", "best.date", "best.batch_id", "best.close"
    )


def reconcile_sources(
    quotes_df: DataFrame, candles_df: DataFrame, tolerance: float = 0.005
) -> DataFrame:
    """Summarize the relative difference between vendor and exchange closes for symbols present in both sources."""

    def get_latest_closes(raw_df: DataFrame, alias: str) -> DataFrame:
        staged_df = staging.stage_prices(raw_df).select(
            *PRICE_KEY, *staging.BATCH_ORDER, "close"
        )
        return filter_valid_closes(
            newest(staged_df, PRICE_KEY, staging.BATCH_ORDER)
        ).select(*PRICE_KEY, F.col("close").alias(alias))

    joined_df = get_latest_closes(quotes_df, "quoted").join(
        get_latest_closes(candles_df, "traded"), list(PRICE_KEY)
    )
    relative_diff = F.abs(growth("quoted", "traded"))
    return joined_df.groupBy("symbol").agg(
        F.count("*").alias("n_dates"),
        F.count_if(relative_diff > tolerance).alias("n_mismatched"),
        F.avg(relative_diff).alias("mean_gap"),
        F.max(relative_diff).alias("max_gap"),
        F.min_by("date", F.struct(-relative_diff, "date")).alias("worst_date"),
    )
