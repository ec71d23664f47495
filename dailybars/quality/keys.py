"""Primary and foreign key checks for the warehouse, since Parquet enforces neither constraint."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dailybars.errors import KeyViolationError
from dailybars.functions.dates import iso_date
from dailybars.functions.numbers import nan_to_null
from dailybars.operators.merge import union_by_name
from dailybars.operators.skew import skew_join
from dailybars.operators.staging import BATCH_ORDER, has_valid_key, series_column
from dailybars.runtime.parallel import run_concurrently
from dailybars.runtime.scratch import materialize
from dailybars.sources.warehouse import Warehouse


def key_violations(raw_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Find the keys in each raw batch that have nulls, invalid dates, conflicting values or duplicate rows.

    Nearly all keys are valid, so a first pass over the key hashes selects candidate violations, and only
    those are compared in full. A hash collision adds a candidate but cannot change the result.
    """
    key_columns = ("table_name", "batch_id", "date_text", "series")
    hashed = union_by_name(
        _keyed_values(name, raw) for name, raw in raw_tables.items()
    ).withColumn("digest", F.xxhash64(*key_columns))
    digests = hashed.groupBy("digest").agg(
        ((F.count("*") == 1) & F.bool_and("is_valid")).alias("is_sound")
    )
    candidates = skew_join(
        hashed, materialize(digests.filter(~F.col("is_sound"))), ["digest"], "left_semi"
    )

    versions = candidates.groupBy(*key_columns, "source", "numbers").count()
    key_counts = versions.groupBy(*key_columns).agg(
        F.sum("count").alias("n_rows"), F.count("*").alias("n_versions")
    )
    violation_type = (
        F.when(F.isnull("date_text") | F.isnull("series"), "null_key")
        .when(iso_date("date_text").isNull(), "bad_date")
        .when(F.col("n_versions") > 1, "conflict")
        .when(F.col("n_rows") > 1, "duplicate")
    )
    return key_counts.withColumn("problem", violation_type).filter(
        F.isnotnull("problem")
    )


def orphan_prices(
    raw_tables: Mapping[str, DataFrame],
    fact_tables: Mapping[str, DataFrame],
    assets: DataFrame,
) -> DataFrame:
    """Return the raw and loaded price rows whose symbol is missing from the asset dimension.

    Unknown symbols are identified first, using only the symbol column. There are usually few, in which
    case Spark broadcasts them and the join does not shuffle the price rows.
    """
    date_text = F.col("date").cast("string").alias("date_text")
    raw_keys = (
        raw.select(F.lit(name).alias("table_name"), *BATCH_ORDER, date_text, "symbol")
        for name, raw in raw_tables.items()
    )
    fact_keys = (
        fact.select(F.lit(name).alias("table_name"), date_text, "symbol")
        for name, fact in fact_tables.items()
    )
    price_keys = union_by_name([*raw_keys, *fact_keys])
    return skew_join(
        price_keys,
        materialize(unknown_symbols(price_keys, assets)),
        ["symbol"],
        "left_semi",
    ).distinct()


def unknown_symbols(prices: DataFrame, assets: DataFrame) -> DataFrame:
    """Return the distinct symbols that have prices but no row in the asset dimension."""
    return (
        prices.select("symbol").dropna().distinct().join(assets, "symbol", "left_anti")
    )


def find_key_violations(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that contain a null or are duplicated, with their row count in `n_rows`."""
    has_null = F.array_contains(F.array(*map(F.isnull, keys)), True)
    return (
        df.groupBy(*keys)
        .agg(F.count("*").alias("n_rows"))
        .filter((F.col("n_rows") > 1) | has_null)
    )


def verify_keys(warehouse: Warehouse) -> None:
    """Raise unless every table's keys are unique and non-null and every price symbol is in the asset dimension."""
    checks = {
        f"{name} has a broken key": find_key_violations(table.read(), table.spec.keys)
        for name, table in warehouse.tables.items()
    }
    checks["a price has no asset"] = unknown_symbols(
        warehouse.prices.read(), warehouse.assets.read()
    )
    examples = run_concurrently(
        warehouse.spark, *(violations.first for violations in checks.values())
    )
    if errors := [
        f"{message}: {row.asDict()}" for message, row in zip(checks, examples) if row
    ]:
        raise KeyViolationError("; ".join(errors))


def _keyed_values(table_name: str, raw: DataFrame) -> DataFrame:
    return raw.select(
        F.lit(table_name).alias("table_name"),
        "batch_id",
        F.col("date").cast("string").alias("date_text"),
        F.col(series_column(raw)).alias("series"),
        has_valid_key(raw).alias("is_valid"),
        "source",
        F.array(
            *(nan_to_null(name) for name, dtype in raw.dtypes if dtype == "double")
        ).alias("numbers"),
    )
