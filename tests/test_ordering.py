"""Tests that order-dependent results do not depend on how a group is range-partitioned into slices."""

import random
import statistics
from collections import Counter
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from dailybars.operators.ordering import number_runs, with_range_slices, sliced_median
from dailybars.quality import queries, sql
from dailybars.quality.versions import revision_history
from dailybars.sources.tables import read_feed
from tests.builders import collect_sorted
from tests.comparison import assert_matches, run_sql


@pytest.fixture(params=[3, 17])
def sliced(spark, request):
    """Return a session with AQE partition coalescing disabled, so even tiny inputs span multiple slices."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", request.param)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


def test_hot_key_is_split_into_ordered_slices(sliced):
    df = with_range_slices(
        sliced.range(3000).withColumn("key", F.lit("hot")), ["key"], "id"
    )
    slice_ids = [slice_id for _, slice_id in collect_sorted(df, "id", "slice")]
    assert slice_ids == sorted(slice_ids) and max(Counter(slice_ids).values()) < 1500


def test_medians_are_exact(sliced):
    rng = random.Random(1)
    groups = {
        size: [float(rng.randrange(-20, 20)) for _ in range(size)]
        for size in (1, 2, 3, 4, 50, 51, 400)
    }
    groups[0] = [1.0] * 30 + [5.0] * 30
    value_counts = [
        (key, *entry)
        for key, values in groups.items()
        for entry in Counter(values).items()
    ]
    counts_df = with_range_slices(
        sliced.createDataFrame(value_counts, "key int, value double, n bigint"),
        ["key"],
        "value",
    )
    assert dict(collect_sorted(sliced_median(counts_df, ["key"]))) == {
        key: statistics.median(values) for key, values in groups.items()
    }


def test_runs_are_numbered_across_slices(sliced):
    rng = random.Random(2)
    groups = {f"cold {n}": rng.choices([1, 2], k=n) for n in range(1, 8)}
    groups.update(
        calm=[1] * 150, flickering=[1, 2] * 75, hot=rng.choices([1, 2], [5, 1], k=200)
    )
    expected = []
    for key, values in groups.items():
        run_numbers = [
            run_no
            for run_no, (_, run) in enumerate(groupby(values), start=1)
            for _ in run
        ]
        expected += [
            (key, step, *entry) for step, entry in enumerate(zip(values, run_numbers))
        ]
    df = sliced.createDataFrame(
        [row[:3] for row in expected], "key string, step int, value int"
    )
    assert collect_sorted(number_runs(df, ["key"], "step", "value")) == sorted(expected)


def test_column_profile_is_independent_of_partition_count(sliced, odd_dir):
    assert_matches(
        queries.price_column_profile(sliced, odd_dir),
        run_sql(odd_dir, sql.COLUMN_PROFILE),
    )


@pytest.mark.parametrize("max_window_rows", [0, 20])
def test_revision_history_is_unchanged_when_hot_keys_are_sliced(
    sliced, odd_dir, max_window_rows
):
    history_df = revision_history(
        read_feed(sliced, odd_dir, "raw_prices"), max_window_rows
    )
    assert_matches(history_df, run_sql(odd_dir, sql.REVISION_HISTORY))
