"""Rebuild the revision history that upserts overwrite, using the raw batches."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dailybars.market import BAR_VALUES
from dailybars.operators.merge import newest
from dailybars.operators.ordering import number_runs
from dailybars.operators.skew import MAX_GROUP_ROWS, find_hot_keys, skew_join
from dailybars.operators.staging import BATCH_ORDER, PRICE_KEY, stage_prices


def revision_history(
    raw_df: DataFrame, max_window_rows: int = MAX_GROUP_ROWS
) -> DataFrame:
    """Return the SCD Type 2 history of each bar. Reverting to earlier values creates a new version.

    Hot keys (bars fetched more than `max_window_rows` times) use a more expensive path that splits them across tasks.
    """
    fetch_cols = (*BATCH_ORDER, "fetched_at")
    staged_df = stage_prices(raw_df, fetch_cols).select(
        *PRICE_KEY, *fetch_cols, F.struct(*BAR_VALUES).alias("bar")
    )
    hot_keys_df = find_hot_keys(staged_df, PRICE_KEY, max_window_rows)
    if hot_keys_df.isEmpty():
        versions_df = _versions_by_window(staged_df)
    else:
        non_skewed_df, skewed_df = (
            skew_join(staged_df, hot_keys_df, PRICE_KEY, how)
            for how in ("left_anti", "left_semi")
        )
        versions_df = _versions_by_window(non_skewed_df).unionByName(
            _versions_by_slices(skewed_df)
        )
    return versions_df.select(
        "date", "symbol", "version_no", "bar.*", "valid_from", "valid_to", "n_batches"
    )


def _versions_by_window(df: DataFrame) -> DataFrame:
    key_window = Window.partitionBy(*PRICE_KEY).orderBy(*BATCH_ORDER)
    unbounded_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    deduped_df = df.withColumn(
        "is_last", ~F.equal_null("batch_id", F.lead("batch_id").over(key_window))
    ).filter("is_last")
    flagged_df = deduped_df.withColumns(
        {
            "begins": ~F.equal_null("bar", F.lag("bar").over(key_window)),
            "place": F.row_number().over(key_window),
            "end": F.count("*").over(unbounded_window) + 1,
        }
    )
    return flagged_df.filter("begins").select(
        *PRICE_KEY,
        F.row_number().over(key_window).alias("version_no"),
        "bar",
        F.col("fetched_at").alias("valid_from"),
        F.lead("fetched_at").over(key_window).alias("valid_to"),
        (F.coalesce(F.lead("place").over(key_window), "end") - F.col("place")).alias(
            "n_batches"
        ),
    )


def _versions_by_slices(df: DataFrame) -> DataFrame:
    deduped_df = newest(df, (*PRICE_KEY, "batch_id"), ["row_no"])
    # Copy each row into the previous version's group, since a version's valid_to is the next version's valid_from.
    exploded_df = number_runs(deduped_df, PRICE_KEY, "batch_id", "bar").withColumn(
        "back", F.explode(F.lit([0, 1]))
    )
    is_same_version = F.col("back") == 0
    batch_id = F.col("batch_id")
    version_batch_id = F.when(is_same_version, batch_id)
    next_version_batch_id = F.when(~is_same_version, batch_id)
    versioned_df = exploded_df.withColumn(
        "version_no", (F.col("run_no") - F.col("back")).cast("int")
    )
    version_groups = versioned_df.filter(F.col("version_no") > 0).groupBy(
        *PRICE_KEY, "version_no"
    )
    return version_groups.agg(
        F.min_by("bar", version_batch_id).alias("bar"),
        F.min_by("fetched_at", version_batch_id).alias("valid_from"),
        F.min_by("fetched_at", next_version_batch_id).alias("valid_to"),
        F.count(version_batch_id).alias("n_batches"),
    )
