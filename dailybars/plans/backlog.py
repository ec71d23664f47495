"""Load pending price batches in waves (ranges of batch ids), so an interruption loses at most one wave of work."""

import logging
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dailybars.operators import staging
from dailybars.operators.merge import newest, union_by_name
from dailybars.operators.skew import skew_join
from dailybars.operators.staging import PRECEDENCE
from dailybars.runtime.scratch import materialize, persisted
from dailybars.schemas import BIGINT, STRING, schema
from dailybars.sources.datasets import read_raw
from dailybars.sources.keyed_table import KeyedTable, TableSpec
from dailybars.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

LOADED = "loaded"
REJECTED = "refused"

BATCH_KEY = ["feed", "batch_id"]
# Broadcasting this many batch keys takes only a few megabytes.
MAX_BROADCAST_BATCHES = 100_000

# The ledger has one row per batch, so a single partition is enough.
LEDGER = TableSpec(
    "load_ledger",
    schema(feed=STRING, batch_id=BIGINT, status=STRING, n_rows=BIGINT),
    tuple(BATCH_KEY),
    "part",
    lambda: F.lit(0),
)


class RawFeed(NamedTuple):
    """The ledger name, path and asset type of a raw price dataset with `batch_id` and `row_no` columns."""

    name: str
    path: str
    asset_type: str


class CommittedWrite(NamedTuple):
    """A committed write, identified by its wave in the current run and its target table."""

    wave: int
    table: str


class Backlog:
    """Loader for raw feed batches that are not yet recorded in the warehouse ledger.

    Row precedence is determined by batch id, then position in `feeds`, then row number. It is stored
    with each row, so a late-arriving batch never overwrites a newer one. A batch that has gained rows
    since it was recorded is revalidated and reloaded.
    """

    def __init__(
        self, spark: SparkSession, warehouse_root: str, feeds: Sequence[RawFeed]
    ):
        self.spark = spark
        self.feeds = feeds
        self.warehouse = Warehouse(spark, warehouse_root)
        self.ledger = KeyedTable(spark, warehouse_root, LEDGER)

    def run(self, waves: int = 3) -> list[CommittedWrite]:
        """Load all pending batches and return the committed writes."""
        return list(self.steps(waves))

    def steps(self, waves: int = 3) -> Iterator[CommittedWrite]:
        """Load pending batches in up to `waves` waves, yielding after each write. Safe to interrupt at any point.

        Each wave writes the dimension, then the fact table, then the ledger. This order ensures that every
        price has a matching asset and that an interrupted wave is reprocessed on the next run.
        """
        if waves < 1:
            raise ValueError("A backlog needs at least one wave")
        self.warehouse.create()
        self.ledger.create()
        raw_dfs = [
            read_raw(
                self.spark, feed.path, staging.BATCH_ORDER + staging.RAW_PRICE_COLUMNS
            )
            for feed in self.feeds
        ]
        recorded = self.ledger.read().select(
            *BATCH_KEY, "n_rows", F.lit(True).alias("is_listed")
        )
        batches = materialize(
            self._batches(raw_dfs).join(recorded, [*BATCH_KEY, "n_rows"], "left")
        )
        is_pending = F.isnull("is_listed")
        self._record_refused(batches.filter(is_pending & (F.col("status") == REJECTED)))

        should_load = is_pending & (F.col("status") == LOADED)
        batches_to_load = batches.filter(should_load)
        asset_type = F.lit([feed.asset_type for feed in self.feeds])[F.col("feed_no")]
        for wave, (first_id, last_id) in enumerate(
            _wave_ranges(batches_to_load, waves), start=1
        ):
            in_wave = F.col("batch_id").between(first_id, last_id)
            staged = _filter_by_batches(
                self._rows(raw_dfs).filter(in_wave),
                batches.filter(in_wave),
                should_load,
            )
            with persisted(
                newest(staged.drop("feed"), staging.PRICE_KEY, PRECEDENCE)
            ) as bars:
                # Deduplication keeps each symbol's highest-precedence row, so deriving assets needs no second scan.
                with persisted(
                    staging.distinct_assets(bars, asset_type, PRECEDENCE)
                ) as assets:
                    self.warehouse.assets.upsert(assets, PRECEDENCE)
                yield CommittedWrite(wave, self.warehouse.assets.spec.name)
                self.warehouse.prices.upsert(bars, PRECEDENCE)
            yield CommittedWrite(wave, self.warehouse.prices.spec.name)
            self.ledger.upsert(batches_to_load.filter(in_wave))
            yield CommittedWrite(wave, LEDGER.name)

    def _batches(self, raw_dfs: Sequence[DataFrame]) -> DataFrame:
        """Return each batch with its row count and the status to record in the ledger."""
        return union_by_name(
            raw_df.groupBy(F.lit(feed.name).alias("feed"), "batch_id").agg(
                F.when(F.bool_and(staging.has_valid_key(raw_df)), LOADED)
                .otherwise(REJECTED)
                .alias("status"),
                F.count("*").alias("n_rows"),
            )
            for feed, raw_df in zip(self.feeds, raw_dfs)
        )

    def _rows(self, raw_dfs: Sequence[DataFrame]) -> DataFrame:
        return union_by_name(
            staging.stage_prices(raw_df).withColumns(
                {"feed": F.lit(feed.name), "feed_no": F.lit(feed_no)}
            )
            for feed_no, (feed, raw_df) in enumerate(zip(self.feeds, raw_dfs))
        )

    def _record_refused(self, rejected_batches: DataFrame) -> None:
        if count := rejected_batches.count():
            self.ledger.upsert(rejected_batches)
            log.warning("Refused %d batches; see %s", count, self.ledger.path)


def _filter_by_batches(
    df: DataFrame, batches: DataFrame, is_included: Column
) -> DataFrame:
    """Keep rows whose batch satisfies `is_included`. `batches` must list every batch in `df`.

    A wave typically includes either nearly all of its batches or just a few late arrivals. Semi-join on the included
    batches or anti-join on the excluded ones, whichever set is smaller, so a shuffle is needed only if both are large.
    """
    n_included, n_excluded = batches.agg(
        F.count_if(is_included), F.count_if(~is_included)
    ).first()
    predicate, how = (
        (is_included, "left_semi")
        if n_included <= n_excluded
        else (~is_included, "left_anti")
    )
    batch_keys = batches.filter(predicate).select(*BATCH_KEY)
    if min(n_included, n_excluded) <= MAX_BROADCAST_BATCHES:
        batch_keys = F.broadcast(batch_keys)
    return skew_join(df, batch_keys, BATCH_KEY, how)


def _wave_ranges(batches: DataFrame, waves: int) -> list[tuple[int, int]]:
    """Split batch ids into contiguous, inclusive ranges with roughly equal numbers of batches."""
    quantiles = [wave / waves for wave in range(1, waves + 1)]
    ids = batches.select(F.col("batch_id").alias("id")).distinct()
    min_id, max_id, bounds = ids.agg(
        F.min("id"), F.max("id"), F.percentile_approx("id", quantiles)
    ).first()
    if min_id is None:
        return []
    end_ids = sorted(
        {*(bound for bound in bounds[:-1] if min_id <= bound < max_id), max_id}
    )
    return list(zip([min_id, *(end_id + 1 for end_id in end_ids)], end_ids))
