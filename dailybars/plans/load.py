"""Upsert raw datasets into the warehouse.

A load validates keys before writing to any table, writes the dimension before the fact, and never
deletes. A batch with an invalid key is rejected entirely and listed in the warehouse's `reports` folder.
Loads are idempotent, so a failed load can be rerun.

Only changed partitions are rewritten. A load always takes precedence over stored rows, but it records
each row's batch id and row number so that a stream or backlog cannot overwrite it with an older row.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dailybars.errors import KeyViolationError
from dailybars.market import MACRO_MARKET, USD
from dailybars.operators import staging
from dailybars.runtime.scratch import persisted
from dailybars.sources.datasets import read_raw, report_rejected
from dailybars.sources.keyed_table import KeyedTable
from dailybars.sources.warehouse import Warehouse

# Candidate columns for identifying a fetch in a raw dataset, and for ordering rows within a fetch.
FETCH_ID_COLUMNS = ("batch_id", "download_id", "response_id")
POSITION_COLUMNS = ("quote_time", "row_no", "candle_no", "cell_no")


def load_prices(
    spark: SparkSession,
    raw_path: str,
    warehouse_root: str,
    asset_type: str,
    currency: str = USD,
) -> DataFrame:
    """Load either price feed, with or without `adj_close`, and return the stored price fact table.

    The latest fetched row for each key overwrites every column of the stored row, including with nulls.
    """
    warehouse = Warehouse(spark, warehouse_root)
    valid_df, order_columns = _validate_batches(
        warehouse, read_raw(spark, raw_path, staging.RAW_PRICE_COLUMNS), asset_type
    )
    warehouse.create()
    with persisted(staging.latest_prices(valid_df, order_columns, currency)) as bars:
        _upsert_unranked(
            warehouse.assets,
            staging.distinct_assets(bars, F.lit(asset_type), order_columns),
        )
        _upsert_unranked(warehouse.prices, bars)
    return warehouse.prices.read()


def load_assets(
    spark: SparkSession, raw_path: str, warehouse_root: str, asset_type: str
) -> DataFrame:
    """Upsert a price feed's symbols without loading its prices, and return the stored asset dimension."""
    warehouse = Warehouse(spark, warehouse_root)
    valid_df, order_columns = _validate_batches(
        warehouse, read_raw(spark, raw_path, (*staging.PRICE_KEY, "source")), asset_type
    )
    warehouse.assets.create()
    with persisted(
        staging.distinct_assets(valid_df, F.lit(asset_type), order_columns)
    ) as assets:
        _upsert_unranked(warehouse.assets, assets)
    return warehouse.assets.read()


def load_macro(spark: SparkSession, raw_path: str, warehouse_root: str) -> DataFrame:
    """Load raw macro values and return the stored macro fact table. The asset dimension is not used."""
    warehouse = Warehouse(spark, warehouse_root)
    valid_df, order_columns = _validate_batches(
        warehouse, read_raw(spark, raw_path, staging.RAW_MACRO_COLUMNS), MACRO_MARKET
    )
    warehouse.macro.create()
    with persisted(staging.latest_macro(valid_df, order_columns)) as values:
        _upsert_unranked(warehouse.macro, values)
    return warehouse.macro.read()


def load_rejection_path(warehouse: Warehouse, asset_type: str) -> str:
    """Return the path of the rejected batch report from the latest load of an asset type."""
    return warehouse.report_path(f"refused_{asset_type.lower()}_batches")


def _upsert_unranked(table: KeyedTable, df: DataFrame) -> None:
    """Upsert rows regardless of stored precedence, recording their batch order if available.

    Download and response ids are not comparable with batch ids, so they are not recorded as precedence.
    """
    if set(staging.BATCH_ORDER) <= set(df.columns):
        table.upsert(
            df.withColumn("feed_no", F.lit(0)), staging.PRECEDENCE, overrule=True
        )
    else:
        table.upsert(df)


def _validate_batches(
    warehouse: Warehouse, raw: DataFrame, asset_type: str
) -> tuple[DataFrame, Sequence[str]]:
    """Report rejected batches, and return the valid rows and the columns that define their fetch order."""
    batch_column = next(
        (name for name in FETCH_ID_COLUMNS if name in raw.columns), None
    )
    if batch_column is None:
        return _validate_single_batch(raw).withColumn(
            "day", F.unix_date(staging.key_date(raw))
        ), ["day"]
    rejected = report_rejected(
        staging.find_rejected_batches(raw, batch_column),
        load_rejection_path(warehouse, asset_type),
        "batches",
    )
    return staging.drop_rejected_batches(raw, rejected, batch_column), [
        batch_column,
        *(name for name in POSITION_COLUMNS if name in raw.columns),
    ]


def _validate_single_batch(raw: DataFrame) -> DataFrame:
    """Validate a dataset without fetch ids as one batch, raising on invalid keys or conflicting rows.

    Conflicts cannot be resolved without a fetch order.
    """
    series_column = staging.series_column(raw)
    if (
        invalid := raw.filter(~staging.has_valid_key(raw))
        .select("date", series_column)
        .first()
    ):
        raise KeyViolationError(
            f"The raw dataset has an invalid key: {invalid.asDict()}"
        )
    version_counts = (
        raw.distinct()
        .groupBy(staging.key_date(raw).alias("date"), series_column)
        .count()
    )
    if conflict := version_counts.filter(F.col("count") > 1).first():
        raise KeyViolationError(
            f"The raw dataset has conflicting rows: {conflict.asDict()}"
        )
    return raw
