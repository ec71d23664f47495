"""Run the routine warehouse checks and combine the results into one report."""

import logging
from collections.abc import Callable
from functools import cache, partial
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dailybars.errors import InputError
from dailybars.market import BITCOIN, SPOT_CHECK_ETFS
from dailybars.operators.merge import union_by_name
from dailybars.quality.coverage import coverage, missing_counts
from dailybars.quality.joins import join_benchmark_to_macro, join_symbols_to_benchmark
from dailybars.runtime.parallel import run_concurrently
from dailybars.runtime.scratch import materialize
from dailybars.schemas import BIGINT, DATE, STRING, schema
from dailybars.sources.warehouse import ASSETS, MACRO, PRICES, Warehouse

log = logging.getLogger(__name__)

REPORT_SCHEMA = schema(
    check_name=STRING,
    subject=STRING,
    n=BIGINT,
    start_date=DATE,
    end_date=DATE,
    error=STRING,
)


class Check(NamedTuple):
    """A quality check. `measure` takes `tables` and returns a count `n`, with an optional `subject` override."""

    name: str
    subject: str
    tables: tuple[str, ...]
    measure: Callable[..., DataFrame]


def _count_rows(rows: DataFrame) -> DataFrame:
    return rows.select(F.count("*").alias("n"))


def _count_rows_per_series(series: str, fact: DataFrame) -> DataFrame:
    return coverage(fact, series).withColumnsRenamed({series: "subject", "n_rows": "n"})


def _count_nulls_per_series(series: str, value: str, fact: DataFrame) -> DataFrame:
    return missing_counts(fact, series, value).toDF("subject", "n")


def _count_macro_pairs(prices: DataFrame, macro: DataFrame) -> DataFrame:
    return _count_rows(join_benchmark_to_macro(prices, macro))


def _count_etf_pairs(prices: DataFrame) -> DataFrame:
    return _count_rows(join_symbols_to_benchmark(prices, SPOT_CHECK_ETFS))


class FactChecks(NamedTuple):
    """Fact table checks that can share one aggregation: total rows, rows per series and nulls per series."""

    table: str
    series: str
    value: str
    rows_check: str
    missing_check: str

    def together(self, fact: DataFrame) -> DataFrame:
        summary_df = materialize(
            coverage(
                fact, self.series, F.count_if(F.isnull(self.value)).alias("n_missing")
            )
        )
        subject = F.col(self.series).alias("subject")
        results = (
            summary_df.select(F.zeroifnull(F.sum("n_rows")).alias("n")),
            summary_df.select(
                subject, F.col("n_rows").alias("n"), "start_date", "end_date"
            ),
            summary_df.select(subject, F.col("n_missing").alias("n")),
        )
        return union_by_name(map(_to_report_rows, self.singly(), results))

    def singly(self) -> tuple[Check, ...]:
        return (
            Check("row_count", self.table, (self.table,), _count_rows),
            Check(
                self.rows_check,
                self.table,
                (self.table,),
                partial(_count_rows_per_series, self.series),
            ),
            Check(
                self.missing_check,
                self.table,
                (self.table,),
                partial(_count_nulls_per_series, self.series, self.value),
            ),
        )


FACT_CHECKS = (
    FactChecks(PRICES.name, "symbol", "close", "price_rows", "missing_close"),
    FactChecks(MACRO.name, "metric", "value", "macro_rows", "missing_value"),
)
OTHER_CHECKS = (
    Check("row_count", ASSETS.name, (ASSETS.name,), _count_rows),
    Check("btc_macro_join", BITCOIN, (PRICES.name, MACRO.name), _count_macro_pairs),
    Check("etf_btc_join", BITCOIN, (PRICES.name,), _count_etf_pairs),
)


def quality_report(spark: SparkSession, warehouse_root: str) -> DataFrame:
    """Report row counts, coverage, missing values and join sizes without modifying the warehouse.

    Each fact table is aggregated once. If that fails (missing table, dropped column or corrupt file), its checks
    run individually. A check that fails produces a row with its `error`, and the others are still reported.
    """
    tables = Warehouse(spark, warehouse_root).tables
    read = cache(lambda name: tables[name].read_as_stored())
    fact_actions = (
        partial(_run_fact_checks, spark, checks, read) for checks in FACT_CHECKS
    )
    return union_by_name(
        run_concurrently(
            spark,
            *fact_actions,
            *(partial(_run_check, spark, check, read) for check in OTHER_CHECKS),
        )
    )


def raise_on_errors(report_df: DataFrame) -> None:
    """Raise `InputError` if any check in the report could not run."""
    if failure := report_df.filter(F.isnotnull("error")).first():
        raise InputError(
            f"The check {failure.check_name} could not run: {failure.error}"
        )


def _run_fact_checks(
    spark: SparkSession, checks: FactChecks, read: Callable[[str], DataFrame]
) -> DataFrame:
    try:
        return checks.together(read(checks.table))
    except (PySparkException, Py4JJavaError):
        return union_by_name(
            _run_check(spark, check, read) for check in checks.singly()
        )


def _run_check(
    spark: SparkSession, check: Check, read: Callable[[str], DataFrame]
) -> DataFrame:
    try:
        return materialize(
            _to_report_rows(check, check.measure(*map(read, check.tables)))
        )
    except (PySparkException, Py4JJavaError) as error:
        cause = (
            error.java_exception.getMessage()
            if isinstance(error, Py4JJavaError)
            else str(error)
        )
        message = (cause or type(error).__name__).splitlines()[0]
        log.warning(
            "The check %s of %s could not run: %s", check.name, check.subject, message
        )
        return _to_report_rows(
            check, spark.range(1).select(F.lit(message).alias("error"))
        )


def _to_report_rows(check: Check, rows: DataFrame) -> DataFrame:
    defaults = {"check_name": check.name, "subject": check.subject}
    missing_cols = {
        f.name: F.lit(defaults.get(f.name)).cast(f.dataType)
        for f in REPORT_SCHEMA
        if f.name not in rows.columns
    }
    return rows.withColumns(missing_cols).select(*REPORT_SCHEMA.names)
