"""Read and write Parquet datasets that jobs overwrite in full: raw extracts, published results and reports."""

import logging
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from dailybars.errors import EmptyResultError, HeaderError, InputError
from dailybars.runtime import folders
from dailybars.runtime.swap import replacing

log = logging.getLogger(__name__)


def validate_output_path(spark: SparkSession, output: str, *inputs: str) -> None:
    """Raise `InputError` if the output path overlaps an input, which an overwrite would delete or corrupt."""
    for path in inputs:
        if folders.contains(spark, output, path) or folders.contains(
            spark, path, output
        ):
            raise InputError(f"The output {output} overlaps the input {path}")


def publish(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the dataset at `path` and read it back. A failed write leaves the previous version intact."""
    with replacing(df.sparkSession, path) as staging_path:
        df.write.parquet(staging_path)
    return df.sparkSession.read.schema(df.schema).parquet(str(path))


def write_split(
    df: DataFrame, condition: Column, matched_path: str, unmatched_path: str
) -> None:
    """Write the rows matching `condition` and the remaining rows to two new datasets in a single pass."""
    spark = df.sparkSession
    tmp_dir = f"{matched_path}-{uuid.uuid4().hex}"
    df.withColumn("matches", condition.eqNullSafe(True)).write.partitionBy(
        "matches"
    ).parquet(tmp_dir)
    for src, dst in (
        (folders.join(tmp_dir, "matches=true"), matched_path),
        (folders.join(tmp_dir, "matches=false"), unmatched_path),
    ):
        if folders.exists(spark, src):
            folders.rename(spark, src, dst)
        else:
            df.limit(0).write.parquet(dst)
    folders.remove(spark, tmp_dir)


def write_bucketed_by_series(
    fact_df: DataFrame, series_col: str, table: str, path: str, buckets: int
) -> DataFrame:
    """Overwrite a catalog table with a copy of a fact table bucketed by series, and return it.

    Each per-series analysis normally shuffles the fact table once; reading the bucketed copy avoids that shuffle.
    A failed write keeps the previous copy. Managed tables are rejected, since replacing one would delete its files.
    """
    spark = fact_df.sparkSession
    staging_table = f"draft_{uuid.uuid4().hex}"
    if (
        spark.catalog.tableExists(table)
        and spark.catalog.getTable(table).tableType != "EXTERNAL"
    ):
        raise InputError(f"{table} is not an external table; choose another name")
    with replacing(spark, path) as staging_path:
        # Spark only supports bucketing for catalog tables. Dropping an external table keeps its files.
        writer = (
            fact_df.repartition(buckets, series_col)
            .write.bucketBy(buckets, series_col)
            .sortBy(series_col, "date")
        )
        writer.saveAsTable(staging_table, format="parquet", path=staging_path)
        spark.sql(f"DROP TABLE {staging_table}")

    bucket_spec = f"CLUSTERED BY (`{series_col}`) SORTED BY (`{series_col}`, date) INTO {buckets:d} BUCKETS"
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    ddl = f"CREATE TABLE {table} ({fact_df.schema.toNullable().toDDL()}) USING parquet {bucket_spec} LOCATION {{path}}"
    spark.sql(ddl, path=folders.qualify_path(spark, path))
    return spark.table(table)


def sort_by_series(
    df: DataFrame, series_col: str, tie_breakers: Sequence[str] = ()
) -> DataFrame:
    """Sort by series and date. Tie breakers reduce skew by spreading a frequently refetched bar across tasks."""
    return df.orderBy(series_col, "date", *tie_breakers)


def write_raw(
    df: DataFrame, path: str, series_col: str, tie_breakers: Sequence[str] = ()
) -> DataFrame:
    """Overwrite a raw dataset, sorted by series and date. If `df` is empty, raise and keep the existing data."""
    if df.isEmpty():
        raise EmptyResultError(
            f"No row remains for {path}; check the tickers, the range and the refusal report"
        )
    return publish(sort_by_series(df, series_col, tie_breakers), path)


def read_raw(spark: SparkSession, path: str, required_cols: Sequence[str]) -> DataFrame:
    """Read a raw dataset and check its required columns. The schema is inferred, as optional columns vary by feed."""
    df = spark.read.parquet(str(path))
    if missing_cols := [name for name in required_cols if name not in df.columns]:
        raise HeaderError(f"{path} lacks the columns {', '.join(missing_cols)}")
    return df


def report_rejected(rejected_df: DataFrame, path: str, record_type: str) -> DataFrame:
    """Write rejected records to `path`, log a warning with the count if there are any, and return the report."""
    report_df = publish(rejected_df, path)
    if count := report_df.count():
        log.warning("Refused %d %s; see %s", count, record_type, path)
    return report_df
