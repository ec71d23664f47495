"""Run a feed end to end: extract landed responses to a raw dataset, then load it into the warehouse.

The load reads the extract's written output, so it can be rerun independently. Extra keyword arguments
are forwarded to the extract.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from dailybars.errors import EmptyResultError
from dailybars.market import CRYPTO, ETF
from dailybars.plans.extract import extract_candles, extract_macro, extract_prices
from dailybars.plans.load import load_macro, load_prices
from dailybars.sources.datasets import validate_output_path
from dailybars.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Feed:
    """An extract step paired with the load step that consumes its output."""

    name: str
    extract: Callable[..., DataFrame]
    load: Callable[..., DataFrame]

    def run(
        self,
        spark: SparkSession,
        source: str,
        raw_path: str,
        warehouse_root: str,
        **extract_kwargs
    ) -> bool:
        """Extract and load the feed. Return whether there was any data to load."""
        validate_output_path(
            spark,
            raw_path,
            *(table.path for table in Warehouse(spark, warehouse_root).tables.values())
        )
        has_rows = self.try_extract(spark, source, raw_path, **extract_kwargs)
        if has_rows:
            self.load(spark, raw_path, warehouse_root)
        return has_rows

    def try_extract(
        self, spark: SparkSession, source: str, raw_path: str, **extract_kwargs
    ) -> bool:
        """Run the extract and return whether it wrote rows. If not, any existing data at `raw_path` is stale."""
        try:
            self.extract(spark, source, raw_path, **extract_kwargs)
        except EmptyResultError as error:
            log.warning("The %s feed has nothing to load: %s", self.name, error)
            return False
        return True


ETF_FEED = Feed("etf", extract_prices, partial(load_prices, asset_type=ETF))
CRYPTO_FEED = Feed("crypto", extract_candles, partial(load_prices, asset_type=CRYPTO))
MACRO_FEED = Feed("macro", extract_macro, load_macro)
