"""Build and validate a warehouse from all three landed feeds."""

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from dailybars.plans.feeds import CRYPTO_FEED, ETF_FEED, MACRO_FEED, Feed
from dailybars.quality.coverage import summarize_series
from dailybars.quality.keys import verify_keys
from dailybars.quality.report import quality_report, raise_on_errors
from dailybars.runtime import folders
from dailybars.runtime.parallel import run_concurrently
from dailybars.sources.datasets import publish
from dailybars.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


class WarehouseBuild:
    """A resumable build. Its work directory holds raw datasets, rejection reports and stage completion markers.

    Rerunning with the same work directory resumes after the last completed stage. Use a new work
    directory to ingest newly landed vendor responses.
    """

    def __init__(self, spark: SparkSession, warehouse_root: str, work_dir: str):
        self.spark = spark
        self.warehouse = Warehouse(spark, warehouse_root)
        self.work_dir = work_dir

    def run(
        self, etf_frames: str, candle_payloads: str, macro_frames: str
    ) -> DataFrame:
        """Extract, load and validate all feeds, and return one summary row per series in the warehouse."""
        sources = {
            ETF_FEED: etf_frames,
            CRYPTO_FEED: candle_payloads,
            MACRO_FEED: macro_frames,
        }
        extracts = (
            partial(self._extract, feed, source) for feed, source in sources.items()
        )
        run_concurrently(self.spark, self.warehouse.create, *extracts)
        run_concurrently(self.spark, self._load_prices, partial(self._load, MACRO_FEED))
        run_concurrently(self.spark, partial(verify_keys, self.warehouse), self._check)
        return summarize_series(
            self.warehouse.assets.read(),
            self.warehouse.prices.read(),
            self.warehouse.macro.read(),
        )

    def raw_path(self, feed: Feed) -> str:
        """Return the path of a feed's raw dataset for this build."""
        return folders.join(self.work_dir, "raw", feed.name)

    def _extract(self, feed: Feed, source: str) -> None:
        extract = partial(feed.try_extract, self.spark, source, self.raw_path(feed))
        self._once(f"extract_{feed.name}", extract, self.work_dir)

    def _load_prices(self) -> None:
        # Load the exchange feed last so its candles take precedence for coins that both vendors provide.
        self._load(ETF_FEED)
        self._load(CRYPTO_FEED)

    def _load(self, feed: Feed) -> None:
        if folders.exists(self.spark, self.raw_path(feed)):
            load = partial(
                feed.load, self.spark, self.raw_path(feed), self.warehouse.root
            )
            self._once(f"load_{feed.name}", load, self.warehouse.root, self.work_dir)

    def _check(self) -> None:
        report = publish(
            quality_report(self.spark, self.warehouse.root),
            self.warehouse.report_path("quality"),
        )
        raise_on_errors(report)

    def _once(
        self, stage: str, action: Callable[[], object], *marker_dirs: str
    ) -> None:
        """Run a stage unless every directory in `marker_dirs` already has its completion marker."""
        markers = [
            folders.join(marker_dir, "_finished", stage) for marker_dir in marker_dirs
        ]
        if all(folders.exists(self.spark, marker) for marker in markers):
            log.info("Skipping %s, which an earlier run finished", stage)
            return
        action()
        for marker in markers:
            folders.touch(self.spark, marker)
