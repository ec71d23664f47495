"""Tests that a hot key holding a third of all rows is split across tasks."""

import pytest
from pyspark.sql import functions as F

from dailybars.operators.skew import find_hot_keys, skew_join
from tests.builders import collect_sorted


@pytest.fixture(scope="module")
def rows(spark):
    """Return a skewed DataFrame in a session with AQE size thresholds scaled down to match."""
    session = spark.newSession()
    for name, value in {
        "autoBroadcastJoinThreshold": "-1",
        "shuffle.partitions": "32",
        "adaptive.forceOptimizeSkewedJoin": "false",
        "adaptive.advisoryPartitionSizeInBytes": "64k",
        "adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
    }.items():
        session.conf.set(f"spark.sql.{name}", value)
    return session.range(0, 90_000, 1, 8).selectExpr(
        "if(id % 3 = 0, -1, id % 500) AS key", "sha2(string(id), 256) AS text"
    )


@pytest.mark.parametrize(
    ("how", "n_rows"),
    [("inner", 30_000), ("left", 90_000), ("left_semi", 30_000), ("left_anti", 60_000)],
)
def test_skew_join_splits_skewed_partition_when_plain_join_does_not(
    rows, capsys, how, n_rows
):
    def uses_skew_optimization(joined_df) -> bool:
        count_df = joined_df.distinct().groupBy().count()
        assert count_df.collect()[0][0] == n_rows
        count_df.explain()
        return "skew=true" in capsys.readouterr().out

    lookup_df = rows.groupBy("key").count().filter(F.col("count") > 1000)
    assert uses_skew_optimization(skew_join(rows, lookup_df, ["key"], how))
    assert not uses_skew_optimization(rows.join(lookup_df, "key", how))


def test_skew_join_preserves_left_column_order(rows):
    assert skew_join(
        rows.select("text", "key"), rows.groupBy("key").count(), ["key"]
    ).columns == ["text", "key", "count"]


def test_find_hot_keys_returns_only_keys_above_threshold(rows):
    assert collect_sorted(find_hot_keys(rows, ["key"], 29_999)) == [(-1,)]
    assert find_hot_keys(rows, ["key"], 30_000).isEmpty()
