"""The command line. Each command is one job, and the exit status is 1 if its input was unusable."""

import argparse
import logging
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dailybars.catalog import named_queries, get_query_summary
from dailybars.errors import InputError
from dailybars.functions.dates import parse_bound
from dailybars.market import HISTORY_START, USD
from dailybars.plans import clean, land, load, retention
from dailybars.plans.backlog import Backlog, RawFeed
from dailybars.plans.build import WarehouseBuild
from dailybars.plans.feeds import CRYPTO_FEED, ETF_FEED, MACRO_FEED
from dailybars.quality.keys import verify_keys
from dailybars.quality.report import quality_report, raise_on_errors
from dailybars.runtime.session import build_session
from dailybars.sources.datasets import publish
from dailybars.sources.tables import protect_tables
from dailybars.sources.warehouse import Warehouse
from dailybars.streaming.candles import CandleIngest, HourlyBars
from dailybars.streaming.health import FeedHealth, OutageSessions
from dailybars.streaming.macro import BenchmarkMacroJoin, LatestMacro
from dailybars.streaming.prices import PriceUpsert, RevisionAlerts

log = logging.getLogger("dailybars")

FEEDS = {feed.name: feed for feed in (ETF_FEED, CRYPTO_FEED, MACRO_FEED)}
WAREHOUSE_STREAMS = {"price-upsert": PriceUpsert, "revision-alerts": RevisionAlerts}
STREAMS = {
    "candle-ingest": CandleIngest,
    "hourly-bars": HourlyBars,
    "feed-health": FeedHealth,
    "outages": OutageSessions,
    "latest-macro": LatestMacro,
    "btc-macro": BenchmarkMacroJoin,
}

Options = argparse.Namespace


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    parser = _parser()
    options = parser.parse_args(arguments)
    if getattr(options, "granularity", None) and options.feed != CRYPTO_FEED.name:
        parser.error("--granularity applies only to the crypto feed")
    if getattr(options, "job", None) in WAREHOUSE_STREAMS and not options.warehouse:
        parser.error(f"{options.job} needs --warehouse")

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    try:
        options.run(build_session(f"dailybars {options.command}"), options)
    except (InputError, AnalysisException) as error:
        log.error("%s", error)
        return 1
    return 0


def _land_quotes(spark: SparkSession, options: Options) -> None:
    """Append a folder of saved wide downloads to the tables of landed frames."""
    land.land_downloads(spark, options.input, options.output, options.tickers)


def _land_candles(spark: SparkSession, options: Options) -> None:
    """Append a folder of saved exchange calls, failed ones included, to a table of landed responses."""
    land.land_responses(spark, options.input, options.output)


def _extract(spark: SparkSession, options: Options) -> None:
    """Turn one feed's landed answers into its raw dataset."""
    rows = FEEDS[options.feed].extract(
        spark, options.input, options.output, **_get_filter_options(options)
    )
    log.info("Wrote %d rows to %s", rows.count(), options.output)


def _init(spark: SparkSession, options: Options) -> None:
    """Create a warehouse's absent tables, empty or from exported ones."""
    warehouse = Warehouse(spark, options.warehouse, options.daily_partitions)
    if options.import_from:
        warehouse.import_from(options.import_from)
    warehouse.create()


def _load_prices(spark: SparkSession, options: Options) -> None:
    """Upsert a raw price dataset into the dimension and the price fact."""
    load.load_prices(
        spark, options.raw, options.warehouse, options.asset_type, options.currency
    )


def _load_macro(spark: SparkSession, options: Options) -> None:
    """Upsert a raw macro dataset into the macro fact."""
    load.load_macro(spark, options.raw, options.warehouse)


def _feed(spark: SparkSession, options: Options) -> None:
    """Extract one feed and load it."""
    paths = (options.input, options.raw, options.warehouse)
    if not FEEDS[options.feed].run(spark, *paths, **_get_filter_options(options)):
        raise InputError("Nothing was loaded")


def _backlog(spark: SparkSession, options: Options) -> None:
    """Load the price batches that the warehouse's ledger does not list yet."""
    for step in Backlog(
        spark, options.warehouse, [RawFeed(*feed) for feed in options.raw]
    ).steps(options.waves):
        log.info("Wave %d wrote %s", *step)


def _build(spark: SparkSession, options: Options) -> None:
    """Extract and load all three feeds and check the result; continues a stopped build."""
    series = WarehouseBuild(spark, options.warehouse, options.work).run(
        options.etf, options.crypto, options.macro
    )
    totals = series.groupBy("table_name").agg(
        F.count("*").alias("n_series"), F.sum("n_rows").alias("n_rows")
    )
    totals.show(truncate=False)


def _publish_clean(spark: SparkSession, options: Options) -> None:
    """Publish the repaired prices, and a quarantine of the bars that are beyond repair."""
    clean.publish_clean_prices(spark, options.warehouse, options.output).groupBy(
        "outcome"
    ).count().show()


def _retain(spark: SparkSession, options: Options) -> None:
    """Write the raw rows that a reload needs, and an archive of the rest."""
    batches = retention.apply_feed_retention(spark, options.data, options.output)
    batches.drop("batch_id").groupBy("table_name").sum().show()


def _check(spark: SparkSession, options: Options) -> None:
    """Run the quality report and verify the warehouse's keys."""
    report = quality_report(spark, options.warehouse)
    _output_result(report, options.warehouse, options)
    raise_on_errors(report)
    verify_keys(Warehouse(spark, options.warehouse))


def _query(spark: SparkSession, options: Options) -> None:
    """Run a named query on a data or warehouse folder."""
    _output_result(
        named_queries()[options.name](spark, options.data), options.data, options
    )


def _sql(spark: SparkSession, options: Options) -> None:
    """Run a Spark SQL statement on the warehouse's tables."""
    Warehouse(spark, options.warehouse).register_views(
        start=options.start, end=options.end
    )
    _output_result(spark.sql(options.statement), options.warehouse, options)


def _stream(spark: SparkSession, options: Options) -> None:
    """Run a streaming job until it has caught up, or continuously."""
    if options.job in WAREHOUSE_STREAMS:
        job = WAREHOUSE_STREAMS[options.job](spark, options.folder, options.warehouse)
    else:
        job = STREAMS[options.job](spark, options.folder)
    if len(options.landing) != len(job.feeds):
        raise InputError(
            f"{options.job} needs one landing folder for each of: {', '.join(job.feeds)}"
        )
    job.start(
        *options.landing, every=options.every, max_files=options.max_files
    ).awaitTermination()


def _get_filter_options(options: Options) -> dict:
    names = "products" if options.feed == CRYPTO_FEED.name else "tickers"
    given = {
        names: options.tickers,
        "granularity": options.granularity,
        "start": options.start,
        "end": options.end,
    }
    return {name: value for name, value in given.items() if value is not None}


def _output_result(result: DataFrame, data_dir: str, options: Options) -> None:
    if options.output:
        protect_tables(result.sparkSession, data_dir, options.output)
        publish(result, options.output)
    else:
        result.show(options.rows, truncate=False)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "dailybars", description="Daily market data on Spark."
    )
    commands = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def command(
        run: Callable[[SparkSession, Options], None], *paths: str, **settings
    ) -> argparse.ArgumentParser:
        name = run.__name__.strip("_").replace("_", "-")
        added = commands.add_parser(
            name, help=run.__doc__, description=run.__doc__, **settings
        )
        added.set_defaults(run=run)
        for path in paths:
            added.add_argument(f"--{path}", required=True, metavar="PATH")
        return added

    selection = argparse.ArgumentParser(add_help=False)
    selection.add_argument("feed", choices=FEEDS)
    selection.add_argument("--tickers", "--products", nargs="+", help="default: all")
    selection.add_argument(
        "--granularity", type=int, help="seconds per candle; default: one day"
    )
    selection.add_argument(
        "--start",
        type=parse_bound,
        default=HISTORY_START,
        help="included; default: %(default)s",
    )
    selection.add_argument(
        "--end", type=parse_bound, help="excluded; like --start an ISO date or time"
    )
    result = argparse.ArgumentParser(add_help=False)
    result.add_argument(
        "--output",
        metavar="PATH",
        help="write the whole result here instead of showing it",
    )
    result.add_argument(
        "--rows", type=int, default=20, help="rows to show; default: %(default)s"
    )

    command(_land_quotes, "input", "output").add_argument(
        "--tickers", nargs="+", help="default: all"
    )
    command(_land_candles, "input", "output")
    command(_extract, "input", "output", parents=[selection])
    init = command(_init, "warehouse")
    init.add_argument("--import-from", metavar="PATH")
    init.add_argument(
        "--daily-partitions",
        action="store_true",
        help="partition new facts by day, not by month",
    )
    prices = command(_load_prices, "raw", "warehouse")
    prices.add_argument("--asset-type", required=True)
    prices.add_argument("--currency", default=USD)
    command(_load_macro, "raw", "warehouse")
    command(_feed, "input", "raw", "warehouse", parents=[selection])
    backlog = command(_backlog, "warehouse")
    backlog.add_argument(
        "--raw",
        nargs=3,
        action="append",
        required=True,
        metavar=("NAME", "PATH", "ASSET_TYPE"),
    )
    backlog.add_argument("--waves", type=int, default=3)
    command(_build, "etf", "crypto", "macro", "warehouse", "work")
    command(_publish_clean, "warehouse", "output")
    command(_retain, "data", "output")
    command(_check, "warehouse", parents=[result])
    sql = command(_sql, "warehouse", parents=[result])
    sql.add_argument("statement")
    sql.add_argument(
        "--start",
        type=parse_bound,
        help="first date of the facts; earlier partitions are not opened",
    )
    sql.add_argument(
        "--end", type=parse_bound, help="excluded; later partitions are not opened"
    )

    queries = named_queries()
    listing = "\n".join(
        [
            "queries:",
            *(
                f"  {name:<29}{get_query_summary(query)}"
                for name, query in queries.items()
            ),
        ]
    )
    query = command(
        _query,
        "data",
        parents=[result],
        epilog=listing,
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    query.add_argument("name", choices=queries, metavar="NAME")

    stream = command(_stream, "folder")
    stream.add_argument("job", choices=[*WAREHOUSE_STREAMS, *STREAMS])
    stream.add_argument("--landing", nargs="+", required=True, metavar="PATH")
    stream.add_argument("--warehouse", metavar="PATH")
    stream.add_argument(
        "--every", help="keep running with this trigger interval, such as '1 minute'"
    )
    stream.add_argument("--max-files", type=int, help="files per increment")
    return parser
