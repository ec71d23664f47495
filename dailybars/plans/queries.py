"""Sandboxed runs of the write jobs against a data folder.

Each function runs the real job in a new folder under the cluster's shared folder, copying stored
tables as needed, and returns the output. The data folder itself is never modified.
"""

from contextlib import closing

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dailybars.market import CRYPTO, ETF
from dailybars.operators.merge import union_by_name
from dailybars.operators.series import with_asset_type
from dailybars.plans import clean, extract, load, retention
from dailybars.plans.backlog import Backlog, RawFeed, CommittedWrite
from dailybars.plans.build import WarehouseBuild
from dailybars.plans.feeds import CRYPTO_FEED, ETF_FEED, MACRO_FEED, Feed
from dailybars.quality.coverage import describe_columns
from dailybars.runtime import folders
from dailybars.runtime.parallel import run_concurrently
from dailybars.runtime.scratch import new_scratch_path
from dailybars.sources.keyed_table import TableSpec
from dailybars.sources.tables import resolve_output_folder, read_assets, table_path
from dailybars.sources.warehouse import (
    ASSETS,
    MACRO,
    PRICES,
    Warehouse,
    create_scratch_warehouse,
)

PRICE_FEEDS = {"raw_prices": ETF, "raw_candles": CRYPTO}


def extract_etf_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the raw price dataset from the landed quote downloads."""
    return extract.extract_prices(
        spark, table_path(data_dir, "etf_frames"), new_scratch_path(spark, "raw-prices")
    )


def extract_crypto_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the raw daily candle dataset from the landed exchange responses."""
    return extract.extract_candles(
        spark,
        table_path(data_dir, "candle_payloads"),
        new_scratch_path(spark, "raw-candles"),
    )


def extract_macro_proxies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the raw macro dataset from the landed downloads, omitting `quote_time`, which only the load needs."""
    extracted = extract.extract_macro(
        spark,
        table_path(data_dir, "macro_frames"),
        new_scratch_path(spark, "raw-macro"),
    )
    return extracted.drop("quote_time")


def load_etf_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw quote batches as ETFs and return the price fact table."""
    warehouse = create_scratch_warehouse(spark, data_dir, ASSETS, PRICES)
    return load.load_prices(
        spark, table_path(data_dir, "raw_prices"), warehouse.root, ETF
    )


def load_crypto_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw candle batches as crypto assets and return the price fact table."""
    warehouse = create_scratch_warehouse(spark, data_dir, ASSETS, PRICES)
    return load.load_prices(
        spark, table_path(data_dir, "raw_candles"), warehouse.root, CRYPTO
    )


def load_macro_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw macro batches and return the macro fact table."""
    return load.load_macro(
        spark,
        table_path(data_dir, "raw_macro"),
        create_scratch_warehouse(spark, data_dir, MACRO).root,
    )


def upsert_dim_asset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the symbols of both raw price feeds and return the asset dimension with each symbol's outcome."""
    warehouse = create_scratch_warehouse(spark, data_dir, ASSETS)
    for name, asset_type in PRICE_FEEDS.items():
        load.load_assets(spark, table_path(data_dir, name), warehouse.root, asset_type)
    attributes = F.struct("asset_type", "source")
    before = read_assets(spark, data_dir).select("symbol", attributes.alias("before"))
    outcome = (
        F.when(F.isnull("before"), "inserted")
        .when(F.col("before") != attributes, "updated")
        .otherwise("unchanged")
    )
    return (
        warehouse.assets.read()
        .join(before, "symbol", "left")
        .withColumn("outcome", outcome)
        .drop("before")
    )


def etf_feed_to_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the quote feed on its landed downloads and return the price fact table with asset types."""
    return _read_prices_with_asset_type(
        _run_feed(spark, data_dir, ETF_FEED, "etf_frames", ASSETS, PRICES)
    )


def crypto_feed_to_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the exchange feed on its landed responses and return the price fact table with asset types."""
    return _read_prices_with_asset_type(
        _run_feed(spark, data_dir, CRYPTO_FEED, "candle_payloads", ASSETS, PRICES)
    )


def macro_feed_to_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the macro feed on its landed downloads and return the macro fact table."""
    return _run_feed(spark, data_dir, MACRO_FEED, "macro_frames", MACRO).macro.read()


def warehouse_full_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a new warehouse from all three landed feeds and return a summary of its series."""
    folder = new_scratch_path(spark, "build")
    sources = (
        table_path(data_dir, name)
        for name in ("etf_frames", "candle_payloads", "macro_frames")
    )
    return WarehouseBuild(
        spark, folders.join(folder, "warehouse"), folders.join(folder, "work")
    ).run(*sources)


def load_resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate recovery from an interrupted backlog load and return the price fact table with asset types.

    The first run stops in its second wave, between the dimension write and the fact write. The second
    run resumes from the ledger, and the third must be a no-op.
    """
    warehouse = create_scratch_warehouse(spark, data_dir, ASSETS, PRICES)
    feeds = [
        RawFeed(name, table_path(data_dir, name), asset_type)
        for name, asset_type in PRICE_FEEDS.items()
    ]
    with closing(Backlog(spark, warehouse.root, feeds).steps(waves=3)) as steps:
        for step in steps:
            if step == CommittedWrite(2, ASSETS.name):
                break
    Backlog(spark, warehouse.root, feeds).run(waves=2)
    if reloaded := Backlog(spark, warehouse.root, feeds).run():
        raise RuntimeError(f"A finished backlog was loaded again: {reloaded}")
    return _read_prices_with_asset_type(warehouse)


def warehouse_init(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialise a new and an existing warehouse twice each, and return their SQL views' columns and row counts."""

    def initialise(label: str, warehouse: Warehouse) -> DataFrame:
        warehouse.create().create().register_views(f"{label}_")
        views = {name: spark.table(f"{label}_{name}") for name in warehouse.tables}
        return describe_columns(views).select(F.lit(label).alias("warehouse"), "*")

    return union_by_name(
        run_concurrently(
            spark,
            lambda: initialise(
                "new", Warehouse(spark, new_scratch_path(spark, "warehouse"))
            ),
            lambda: initialise("existing", create_scratch_warehouse(spark, data_dir)),
        )
    )


def publish_clean_prices(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Repair and publish the stored bars, returning each with the outcome that marks it clean or quarantined."""
    return clean.publish_clean_prices(
        spark, data_dir, resolve_output_folder(spark, data_dir, output, "clean-prices")
    )


def raw_feed_retention(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply retention and return each raw batch's counts of retained, archived and dropped duplicate rows."""
    return retention.apply_feed_retention(
        spark, data_dir, resolve_output_folder(spark, data_dir, output, "retention")
    )


def _run_feed(
    spark: SparkSession,
    data_dir: str,
    feed: Feed,
    landing_table: str,
    *specs: TableSpec,
) -> Warehouse:
    warehouse = create_scratch_warehouse(spark, data_dir, *specs)
    feed.run(
        spark,
        table_path(data_dir, landing_table),
        new_scratch_path(spark, f"raw-{feed.name}"),
        warehouse.root,
    )
    return warehouse


def _read_prices_with_asset_type(warehouse: Warehouse) -> DataFrame:
    return with_asset_type(
        warehouse.prices.read(), warehouse.assets.read(), absent=None
    )
