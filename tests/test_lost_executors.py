"""Tests that jobs produce correct results when shuffle output and cached blocks are lost between steps."""

import pytest
from pyspark.sql import DataFrameWriter

from dailybars.analytics import queries as analytics
from dailybars.analytics import sql as analytics_sql
from dailybars.plans import queries as plans
from dailybars.plans import sql as plans_sql
from dailybars.runtime.scratch import materialize, persisted
from dailybars.streaming import queries as streaming
from dailybars.streaming import sql as streaming_sql
from tests.comparison import assert_matches, run_sql


def simulate_executor_loss(spark) -> None:
    """Unregister all shuffle output and drop all cached blocks, as Spark does when an executor is lost."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in list(spark.sparkContext._jsc.getPersistentRDDs()):
        spark_env.blockManager().removeRdd(rdd_id)


def test_executor_loss_recomputes_cached_but_not_materialized_data(spark):
    compute_count = spark.sparkContext.accumulator(0)

    def count_computations(batches):
        compute_count.add(1)
        yield from batches

    df = spark.range(0, 10, 1, 1).mapInArrow(count_computations, "id bigint").distinct()
    with persisted(df):
        materialized_df = materialize(df)
        assert df.count() == 10 and compute_count.value == 1
        simulate_executor_loss(spark)
        assert materialized_df.count() == 10 and compute_count.value == 1
        assert df.count() == 10 and compute_count.value == 2


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (plans.etf_feed_to_warehouse, plans_sql.PRICES_AFTER_QUOTE_FEED),
        (analytics.symbol_alias_groups, analytics_sql.ALIAS_GROUPS),
        (streaming.stream_candle_ingest, streaming_sql.CANDLE_STORE),
    ],
    ids=["feed", "iteration", "stream"],
)
def test_executor_loss_before_each_write_does_not_change_results(
    spark, odd_dir, monkeypatch, query, statement
):
    original_write = DataFrameWriter.parquet

    def write_after_executor_loss(writer, path):
        simulate_executor_loss(spark)
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_after_executor_loss)
    assert_matches(query(spark, odd_dir), run_sql(odd_dir, statement))
