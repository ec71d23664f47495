"""Warehouse tables: one asset dimension and two daily fact tables under a common root directory."""

from dataclasses import replace
from functools import cached_property, partial

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from dailybars import schemas
from dailybars.errors import InputError
from dailybars.functions import ColumnOrName
from dailybars.functions.dates import Bound, month_number
from dailybars.runtime import folders
from dailybars.runtime.parallel import run_concurrently
from dailybars.runtime.scratch import new_scratch_path
from dailybars.sources.keyed_table import KeyedTable, TableSpec

NAME_BUCKETS = 8


def by_month(date: ColumnOrName = "date") -> Column:
    """Return the monthly partition value for daily facts, so a daily load rewrites only the current month."""
    return month_number(date)


def by_day(date: ColumnOrName = "date") -> Column:
    """Return the daily partition value for fact tables too large to rewrite a whole month on each load."""
    return month_number(date).cast("bigint") * 100 + F.day(date)


def by_name(name: str) -> Column:
    """Return the hash bucket used to partition tables with one row per series."""
    return F.pmod(F.xxhash64(name), NAME_BUCKETS)


ASSETS = TableSpec(
    "dim_asset", schemas.DIM_ASSET, ("symbol",), "bucket", partial(by_name, "symbol")
)
PRICES = TableSpec(
    "fact_prices_daily", schemas.FACT_PRICES, ("symbol", "date"), "month", by_month
)
MACRO = TableSpec(
    "fact_macro_market_daily", schemas.FACT_MACRO, ("metric", "date"), "month", by_month
)


class Warehouse:
    """Provides access to the three tables under `root`, which may also be a directory of plain Parquet exports.

    New fact tables are partitioned by month, or by day if `daily_partitions` is set. Existing tables keep their layout.
    """

    def __init__(self, spark: SparkSession, root: str, daily_partitions: bool = False):
        self.spark = spark
        self.root = str(root)
        self.daily_partitions = daily_partitions
        self.assets = KeyedTable(spark, root, ASSETS)

    @cached_property
    def prices(self) -> KeyedTable:
        """The daily price fact table."""
        return self._fact(PRICES)

    @cached_property
    def macro(self) -> KeyedTable:
        """The daily macro fact table."""
        return self._fact(MACRO)

    @property
    def tables(self) -> dict[str, KeyedTable]:
        """All three tables, keyed by name."""
        return {
            table.spec.name: table for table in (self.assets, self.prices, self.macro)
        }

    def create(self) -> "Warehouse":
        """Create any missing tables as empty tables, leaving existing ones unchanged."""
        run_concurrently(self.spark, *(table.create for table in self.tables.values()))
        return self

    def import_from(self, source_root: str, *specs: TableSpec) -> "Warehouse":
        """Copy the given tables (default: all) from another warehouse or an export. Fail if any already exists."""
        source = Warehouse(self.spark, source_root)
        names = [spec.name for spec in specs] or list(self.tables)
        if existing := [name for name in names if self.tables[name].exists()]:
            raise InputError(f"{self.root} already holds {', '.join(existing)}")
        run_concurrently(
            self.spark,
            *(
                partial(self.tables[name].create, source.tables[name].read())
                for name in names
            ),
        )
        return self

    def register_views(
        self, prefix: str = "", start: Bound = None, end: Bound = None
    ) -> None:
        """Register the tables as temp views, optionally filtering the facts by date. Call again after a load."""
        for name, table in self.tables.items():
            table.read_as_stored(start, end).createOrReplaceTempView(prefix + name)

    def report_path(self, name: str) -> str:
        """Return the output path for the named report in this warehouse."""
        return folders.join(self.root, "reports", name)

    def _fact(self, spec: TableSpec) -> KeyedTable:
        daily_table = KeyedTable(
            self.spark,
            self.root,
            replace(spec, partition_column="day", partition_value=by_day),
        )
        is_daily = daily_table.fits_layout() and (
            self.daily_partitions or daily_table.exists()
        )
        return daily_table if is_daily else KeyedTable(self.spark, self.root, spec)


def create_scratch_warehouse(
    spark: SparkSession, root: str, *specs: TableSpec
) -> Warehouse:
    """Copy the given tables (default: all) from `root` to a new warehouse in the cluster's shared scratch directory."""
    return Warehouse(spark, new_scratch_path(spark, "warehouse")).import_from(
        root, *specs
    )
