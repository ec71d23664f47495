"""Streaming jobs for raw quote rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dailybars.functions.numbers import is_finite
from dailybars.market import ETF
from dailybars.operators import staging
from dailybars.operators.skew import skew_join
from dailybars.operators.staging import BATCH_ORDER, PRECEDENCE, PRICE_KEY
from dailybars.runtime.parallel import run_concurrently
from dailybars.runtime.scratch import persisted
from dailybars.schemas import BIGINT, DATE, DOUBLE, INT, STRING, schema
from dailybars.sources.keyed_table import TableSpec
from dailybars.sources.warehouse import Warehouse, by_month
from dailybars.streaming.job import StreamJob

MONITORED_COLUMNS = ("close", "adj_close")

ALERTS = TableSpec(
    "revision_alerts",
    schema(
        batch_id=BIGINT,
        row_no=INT,
        column_name=STRING,
        date=DATE,
        symbol=STRING,
        stored_value=DOUBLE,
        new_value=DOUBLE,
    ),
    (*BATCH_ORDER, "column_name"),
    "month",
    by_month,
)


class PriceUpsert(StreamJob):
    """Upsert incoming quotes into a warehouse's asset dimension and price fact table.

    Rows are versioned by source batch ID and row number, so a late-arriving older row never overwrites a newer one.
    Rows with invalid keys are quarantined individually, because a stream never sees a source batch as a whole.
    """

    feeds = ("raw_prices",)

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        warehouse_root: str,
        asset_type: str = ETF,
    ):
        super().__init__(spark, folder)
        self.asset_type = asset_type
        warehouse = Warehouse(spark, warehouse_root)
        self.assets = self.writes(warehouse.assets)
        self.output = self.writes(warehouse.prices)

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        def upsert_tables() -> None:
            with persisted(
                staging.latest_prices(batch_df).withColumn("feed_no", F.lit(0))
            ) as prices_df:
                with persisted(
                    staging.distinct_assets(
                        prices_df, F.lit(self.asset_type), PRECEDENCE
                    )
                ) as assets_df:
                    self.assets.upsert(assets_df, PRECEDENCE)
                self.output.upsert(prices_df, PRECEDENCE)

        run_concurrently(
            self.spark,
            upsert_tables,
            lambda: self.quarantine(
                batch_df.filter(~staging.has_valid_key(batch_df)), batch_id
            ),
        )


class RevisionAlerts(StreamJob):
    """Append an alert when an incoming row would revise a stored close by more than the relative `tolerance`."""

    feeds = ("raw_prices",)

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        warehouse_root: str,
        tolerance: float = 0.005,
    ):
        super().__init__(spark, folder)
        self.tolerance = tolerance
        self.prices = Warehouse(spark, warehouse_root).prices
        self.output = self.table(ALERTS)

    def prepare(self, raw_df: DataFrame) -> DataFrame:
        return staging.stage_prices(raw_df).select(
            *BATCH_ORDER, *PRICE_KEY, *MONITORED_COLUMNS
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        prices_df = self.prices.read(self.prices.partitions_of(batch_df))
        stored_df = prices_df.select(
            *PRICE_KEY, F.struct(*MONITORED_COLUMNS).alias("stored")
        )
        comparison_df = skew_join(batch_df, stored_df, PRICE_KEY).select(
            "*", F.inline(F.array(*map(_comparison_struct, MONITORED_COLUMNS)))
        )
        old = F.col("stored_value")
        new = F.col("new_value")
        exceeds_tolerance = (
            is_finite(old)
            & is_finite(new)
            & (F.abs(new - old) > self.tolerance * F.abs(old))
        )
        with persisted(
            comparison_df.filter(exceeds_tolerance)
            .select(*ALERTS.schema.names)
            .distinct()
        ) as alerts_df:
            self.output.insert_new(alerts_df)


def _comparison_struct(name: str) -> Column:
    old = F.col("stored")[name].alias("stored_value")
    new = F.col(name).alias("new_value")
    return F.struct(F.lit(name).alias("column_name"), old, new)
