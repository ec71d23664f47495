"""Access tables by name. Each is stored at `<data_dir>/<name>.parquet`, as a file or a directory."""

from pyspark.sql import DataFrame, SparkSession

from dailybars.runtime import folders
from dailybars.runtime.scratch import new_scratch_path
from dailybars.schemas import FEED_TABLES
from dailybars.sources.datasets import validate_output_path
from dailybars.sources.warehouse import Warehouse

WIDE_QUOTES = "quotes_nested"


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in the data directory."""
    return folders.join(data_dir, f"{name}.parquet")


def protect_tables(spark: SparkSession, data_dir: str, output: str) -> None:
    """Raise `InputError` if `output` would overwrite the data directory or overlaps any of its tables."""
    table_names = (*FEED_TABLES, WIDE_QUOTES, *Warehouse(spark, data_dir).tables)
    validate_output_path(
        spark, output, *(table_path(data_dir, name) for name in table_names)
    )


def resolve_output_folder(
    spark: SparkSession, data_dir: str, output: str | None, label: str
) -> str:
    """Validate and return a query's `output` path, defaulting to a new scratch path."""
    if output is None:
        return new_scratch_path(spark, label)
    protect_tables(spark, data_dir, output)
    return output


def read_feed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a landing or raw table with its declared schema."""
    return spark.read.schema(FEED_TABLES[name]).parquet(table_path(data_dir, name))


def read_feeds(spark: SparkSession, data_dir: str, *names: str) -> dict[str, DataFrame]:
    """Read multiple landing or raw tables into a dict keyed by table name."""
    return {name: read_feed(spark, data_dir, name) for name in names}


def read_wide_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the nested quote table. Its schema encodes the field/ticker header, so it is inferred from the files."""
    return spark.read.parquet(table_path(data_dir, WIDE_QUOTES))


def read_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the asset dimension table."""
    return Warehouse(spark, data_dir).assets.read()


def read_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the daily price fact table."""
    return Warehouse(spark, data_dir).prices.read()


def read_macro(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the daily macro fact table."""
    return Warehouse(spark, data_dir).macro.read()
