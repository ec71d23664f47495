"""Publish stored prices for downstream use, repairing invalid bars where safe and quarantining them otherwise."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dailybars.errors import KeyViolationError
from dailybars.functions.numbers import finite_or_null, price_or_null
from dailybars.market import BAR_VALUES
from dailybars.operators.merge import union_by_name
from dailybars.operators.series import previous_value
from dailybars.operators.staging import PRICE_KEY
from dailybars.runtime import folders
from dailybars.runtime.swap import replacing
from dailybars.sources.datasets import write_split
from dailybars.sources.tables import protect_tables, read_prices

CLEAN, QUARANTINE = "clean", "quarantine"
_CLEAN_OUTCOMES = ("sound", "repaired")


def judge_bars(prices: DataFrame) -> DataFrame:
    """Repair each bar and add its validation result as `outcome`.

    Invalid values are set to null and an inverted high and low are swapped; nothing is imputed. The outcome is the
    first match of `no_close`, `outside_range` (open or close outside the low-high range), `stuck` (previous close
    repeated with zero volume) and `repaired` (a value changed), or `sound` otherwise.
    """
    sanitized_cols = {name: price_or_null(name) for name in BAR_VALUES}
    sanitized_cols["volume"] = F.when(F.col("volume") >= 0, finite_or_null("volume"))
    high, low = F.col("high"), F.col("low")
    corrected_range = {
        "high": F.when(high < low, low).otherwise(high),
        "low": F.when(high < low, high).otherwise(low),
    }
    bars = (
        prices.withColumn("stored", F.struct(*BAR_VALUES))
        .withColumns(sanitized_cols)
        .withColumns(corrected_range)
    )
    outcome = (
        F.when(F.isnull("close"), "no_close")
        .when(
            (F.least("open", "close") < low) | (F.greatest("open", "close") > high),
            "outside_range",
        )
        .when(
            (F.col("volume") == 0) & (F.col("close") == previous_value("close")),
            "stuck",
        )
        .when(F.col("stored") != F.struct(*BAR_VALUES), "repaired")
        .otherwise("sound")
    )
    return bars.select(*prices.columns, outcome.alias("outcome"))


def publish_clean_prices(
    spark: SparkSession, warehouse_root: str, output: str
) -> DataFrame:
    """Replace the `clean` and `quarantine` datasets under `output` together, and return all written rows.

    The existing datasets are replaced only after verifying that every stored bar is in exactly one of the new ones.
    """
    protect_tables(spark, warehouse_root, output)
    prices = read_prices(spark, warehouse_root)
    bars = judge_bars(prices)

    def read_datasets(folder: str) -> DataFrame:
        return spark.read.schema(bars.schema).parquet(
            folders.join(folder, CLEAN), folders.join(folder, QUARANTINE)
        )

    with replacing(spark, output) as staging_dir:
        is_clean = F.col("outcome").isin(*_CLEAN_OUTCOMES)
        write_split(
            bars,
            is_clean,
            folders.join(staging_dir, CLEAN),
            folders.join(staging_dir, QUARANTINE),
        )
        _verify_written_keys(prices, read_datasets(staging_dir))
    return read_datasets(output)


def _verify_written_keys(stored: DataFrame, written: DataFrame) -> None:
    tagged_keys = union_by_name(
        df.select(*PRICE_KEY, F.lit(df is stored).alias("is_stored"))
        for df in (stored, written)
    )
    counts = tagged_keys.groupBy(*PRICE_KEY).agg(
        F.count_if("is_stored").alias("n_stored"),
        F.count_if(~F.col("is_stored")).alias("n_written"),
    )
    if violation := counts.filter("n_stored != 1 OR n_written != 1").first():
        raise KeyViolationError(
            f"A bar is not in exactly one dataset: {violation.asDict()}"
        )
