"""Tests for upserts and crash recovery on partitioned Parquet tables."""

import re
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from dailybars.errors import InputError
from dailybars.runtime import folders
from dailybars.runtime.session import setting
from dailybars.sources.keyed_table import KeyedTable
from dailybars.sources.warehouse import MACRO
from tests.builders import day, get_file_mtimes, save, to_dataframe, collect_sorted

JANUARY, FEBRUARY = 1, 32


def make_batch(spark, values):
    rows = (
        {"date": day(day_number), "metric": metric, "value": value}
        for (day_number, metric), value in values.items()
    )
    return to_dataframe(spark, rows, MACRO.schema)


def read_contents(table):
    rows = table.read().collect()
    values_by_key = {((row.date - day(0)).days, row.metric): row.value for row in rows}
    assert len(values_by_key) == len(rows)
    return values_by_key


INITIAL_VALUES = {(JANUARY, "A"): 1.0, (FEBRUARY, "A"): 2.0, (FEBRUARY, "B"): 3.0}


@pytest.fixture
def table(spark, tmp_path):
    keyed_table = KeyedTable(spark, str(tmp_path), MACRO)
    keyed_table.create(make_batch(spark, INITIAL_VALUES))
    return keyed_table


keys = st.tuples(
    st.sampled_from([-400, 1, 31, 32]), st.sampled_from(["A", "a", "A ", ""])
)
batches = st.lists(
    st.dictionaries(keys, st.none() | st.floats(allow_nan=False), max_size=8),
    min_size=2,
    max_size=3,
)


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(batches)
def test_upsert_matches_dict_update_semantics(spark, tmp_path_factory, updates):
    table = KeyedTable(spark, str(tmp_path_factory.mktemp("table")), MACRO)
    expected = {}
    table.create()
    for update in [*updates, updates[-1]]:
        table.upsert(make_batch(spark, update))
        expected.update(update)
    assert read_contents(table) == expected


def test_upsert_rewrites_only_affected_partitions(spark, table):
    january_mtimes = get_file_mtimes(f"{table.path}/month=202401")
    assert table.upsert(make_batch(spark, {(FEBRUARY, "A"): None})) == [202402]
    assert read_contents(table) == {**INITIAL_VALUES, (FEBRUARY, "A"): None}
    assert (
        january_mtimes
        and get_file_mtimes(f"{table.path}/month=202401") == january_mtimes
    )


def test_completed_upsert_leaves_plain_parquet_and_no_temporary_files(
    spark, table, tmp_path
):
    table.upsert(make_batch(spark, {(FEBRUARY, "A"): 9.0}))
    assert collect_sorted(spark.read.parquet(table.path), "value") == [
        (1.0,),
        (3.0,),
        (9.0,),
    ]
    assert get_file_mtimes(tmp_path) == get_file_mtimes(table.path)


def test_partition_from_earlier_run_is_backed_up_when_replaced(
    spark, table, tmp_path, monkeypatch
):
    monkeypatch.setattr("dailybars.runtime.swap._own_folders", {})
    table.upsert(make_batch(spark, {(FEBRUARY, "A"): 9.0}))
    assert collect_sorted(
        spark.read.parquet(*map(str, get_file_mtimes(tmp_path / "_replaced"))), "value"
    ) == [(2.0,), (3.0,)]


def test_ranked_upsert_replaces_unranked_and_lower_ranked_rows_but_not_higher(
    spark, table
):
    for rank, value, expected in [
        (-5, 10.0, 10.0),
        (7, 20.0, 20.0),
        (6, 30.0, 20.0),
        (7, 20.0, 20.0),
    ]:
        table.upsert(
            make_batch(spark, {(JANUARY, "A"): value}).withColumn(
                "batch_id", F.lit(rank)
            ),
            ["batch_id"],
        )
        assert read_contents(table) == {**INITIAL_VALUES, (JANUARY, "A"): expected}


def test_unranked_upsert_preserves_ranks_of_other_rows(spark, table):
    table.upsert(
        make_batch(spark, {(FEBRUARY, "A"): 20.0}).withColumn("batch_id", F.lit(7)),
        ["batch_id"],
    )
    table.upsert(make_batch(spark, {(FEBRUARY, "B"): 8.0}))
    table.upsert(
        make_batch(spark, {(FEBRUARY, "A"): 30.0}).withColumn("batch_id", F.lit(6)),
        ["batch_id"],
    )
    assert read_contents(table) == {
        **INITIAL_VALUES,
        (FEBRUARY, "A"): 20.0,
        (FEBRUARY, "B"): 8.0,
    }


@pytest.fixture
def large_batches(monkeypatch):
    """Treat every batch as large and probe about one row per partition for changes first."""
    monkeypatch.setattr("dailybars.sources.keyed_table.SMALL_BATCH_ROWS", 0)
    monkeypatch.setattr("dailybars.sources.keyed_table.MERGE_TASK_ROWS", 50)
    monkeypatch.setattr("dailybars.sources.keyed_table._PROBES_PER_PARTITION", 1)


def test_large_batch_merge_scans_and_shuffles_stored_rows_once(
    spark, table, monkeypatch
):
    plans, original_replace = [], table._replace

    def capture_plan(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        original_replace(df)

    monkeypatch.setattr(table, "_replace", capture_plan)
    metrics_df = spark.range(120_000).select(F.hex("id").alias("metric"))
    table.upsert(
        metrics_df.withColumns(
            {"date": F.lit(day(FEBRUARY)), "value": F.lit(9.0), "source": F.lit("feed")}
        )
    )
    assert collect_sorted(table.read().groupBy("value").count()) == [
        (1.0, 1),
        (9.0, 120_000),
    ]
    (plan,) = plans
    assert [
        len(re.findall(rf"\b{operator}\b", plan))
        for operator in ("FileScan", "Exchange", "Sort")
    ] == [1, 1, 1]


def test_stored_rows_are_filtered_to_probe_keys_before_shuffle(
    spark, table, monkeypatch
):
    plans = []
    original_partitions_of = table.partitions_of

    def capture_plan(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_partitions_of(df)

    monkeypatch.setattr("dailybars.sources.keyed_table.SMALL_BATCH_ROWS", 0)
    monkeypatch.setattr(table, "partitions_of", capture_plan)
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        table.upsert(make_batch(spark, {(FEBRUARY, "A"): 9.0}))
    assert read_contents(table) == {**INITIAL_VALUES, (FEBRUARY, "A"): 9.0}
    (plan,) = plans
    plan_above_scan, _ = plan.split("FileScan")
    assert re.search(
        "BroadcastHashJoin.*LeftSemi",
        plan_above_scan.split("Exchange hashpartitioning")[-1],
    )


def with_batch_id(df, batch_id):
    return df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))


def test_large_batch_skips_change_detection_in_lower_ranked_partitions(
    spark, table, large_batches, monkeypatch
):
    table.upsert(
        with_batch_id(make_batch(spark, {(FEBRUARY, "A"): 7.0}), 7), ["batch_id"]
    )
    scans, original_stored = [], table._stored
    monkeypatch.setattr(
        table,
        "_stored",
        lambda partitions: scans.append(sorted(partitions))
        or original_stored(partitions),
    )
    batch_df = make_batch(spark, {(JANUARY, "A"): 9.0, (FEBRUARY, "A"): 9.0})
    all_partitions = [202401, 202402]

    table.upsert(with_batch_id(batch_df, 6), ["batch_id"])
    count_scan, *comparison_scans, merge_scan = scans
    assert (count_scan, merge_scan) == (all_partitions, [202401]) and {
        *map(tuple, comparison_scans)
    } == {(202402,)}

    scans.clear()
    table.upsert(with_batch_id(batch_df, 8), ["batch_id"])
    assert scans == [all_partitions, all_partitions]


@pytest.mark.parametrize("rank", [7, 0, None])
def test_replayed_or_lower_ranked_large_batch_rewrites_no_files(
    spark, table, large_batches, rank
):
    batch_df = make_batch(spark, {(JANUARY, "A"): 9.0, (FEBRUARY, "A"): None})
    table.upsert(with_batch_id(batch_df, 7), ["batch_id"])
    mtimes_before = get_file_mtimes(table.path)
    table.upsert(with_batch_id(batch_df, rank), ["batch_id"])
    assert table.upsert(with_batch_id(batch_df.limit(0), 8), ["batch_id"]) == []
    assert get_file_mtimes(table.path) == mtimes_before


def test_higher_ranked_large_batch_preserves_null_keys_and_unmatched_duplicates(
    spark, tmp_path, large_batches
):
    table = KeyedTable(spark, str(tmp_path), MACRO)
    existing_df = make_batch(spark, {**INITIAL_VALUES, (FEBRUARY, None): 4.0})
    table.create(existing_df.union(existing_df))
    table.upsert(
        with_batch_id(
            make_batch(
                spark, {(FEBRUARY, "A"): None, (FEBRUARY, None): 5.0, (70, ""): 6.0}
            ),
            0,
        ),
        ["batch_id"],
    )
    actual = collect_sorted(table.read().groupBy("metric", "value").count())
    assert actual == [
        (None, 4.0, 2),
        (None, 5.0, 1),
        ("", 6.0, 1),
        ("A", None, 1),
        ("A", 1.0, 2),
        ("B", 3.0, 2),
    ]


def test_large_batch_upsert_respects_rank_precedence(spark, table, large_batches):
    steps = [
        (-5, False, 10.0, 10.0),
        (7, False, 20.0, 20.0),
        (6, False, 30.0, 20.0),
        (7, False, None, None),
    ]
    for step_index, (rank, force, value, expected) in enumerate(
        [*steps, (1, True, 4.0, 4.0), (None, False, 5.0, 5.0)]
    ):
        batch_df = make_batch(
            spark, {(JANUARY, "A"): value, (JANUARY, str(step_index)): 0.0}
        ).withColumn("batch_id", F.lit(rank))
        table.upsert(batch_df, [] if rank is None else ["batch_id"], force)
        inserted = {(JANUARY, str(i)): 0.0 for i in range(step_index + 1)}
        assert read_contents(table) == {
            **INITIAL_VALUES,
            **inserted,
            (JANUARY, "A"): expected,
        }


def test_large_batch_detects_single_change_and_skips_unchanged_partitions(
    spark, table, large_batches
):
    values = {
        **INITIAL_VALUES,
        **{
            (day_number, str(metric)): 0.0
            for day_number in (JANUARY, FEBRUARY, 70)
            for metric in range(100)
        },
    }
    table.upsert(make_batch(spark, values))
    january_mtimes = get_file_mtimes(f"{table.path}/month=202401")
    values[FEBRUARY, "57"] = None
    assert table.upsert(make_batch(spark, values)) == [202401, 202402, 202403]
    assert read_contents(table) == values
    assert (
        len(january_mtimes) == 3
        and get_file_mtimes(f"{table.path}/month=202401") == january_mtimes
    )


def test_insert_new_preserves_existing_rows_and_files(spark, table):
    mtimes_before = get_file_mtimes(table.path)
    for _ in range(2):
        table.insert_new(
            make_batch(spark, {(FEBRUARY, "A"): 9.0, (FEBRUARY, "C"): 4.0})
        )
    assert read_contents(table) == {**INITIAL_VALUES, (FEBRUARY, "C"): 4.0}
    assert mtimes_before.items() <= get_file_mtimes(table.path).items()


def test_partition_with_too_many_small_files_is_compacted(spark, table, monkeypatch):
    monkeypatch.setattr("dailybars.sources.keyed_table.MAX_SURPLUS_FILES", 3)
    inserted = {(JANUARY, metric): 0.0 for metric in "XYZ"}
    for key, value in inserted.items():
        table.insert_new(make_batch(spark, {key: value}))
    assert read_contents(table) == {**INITIAL_VALUES, **inserted}
    assert len(get_file_mtimes(f"{table.path}/month=202401")) == 1


def test_failed_merge_leaves_table_unchanged(spark, table):
    failing_df = make_batch(spark, {(FEBRUARY, "A"): 9.0}).withColumn(
        "source", F.raise_error("made-up failure").cast("string")
    )
    with pytest.raises(Exception, match="made-up failure"):
        table.upsert(failing_df)
    assert read_contents(table) == INITIAL_VALUES
    table.upsert(make_batch(spark, {(FEBRUARY, "B"): 8.0}))
    assert read_contents(table) == {**INITIAL_VALUES, (FEBRUARY, "B"): 8.0}


def test_crash_during_partition_swap_causes_no_data_loss(
    spark, table, tmp_path, monkeypatch
):
    original_rename = folders.rename

    def rename_then_crash(*args):
        original_rename(*args)
        raise SystemExit("made-up crash")

    with monkeypatch.context() as patch, pytest.raises(SystemExit):
        patch.setattr(folders, "rename", rename_then_crash)
        table.upsert(make_batch(spark, {(FEBRUARY, "A"): 9.0}))
    assert not Path(table.path, "month=202402").exists()

    reopened = KeyedTable(spark, str(tmp_path), MACRO)
    assert read_contents(reopened) == {**INITIAL_VALUES, (FEBRUARY, "A"): 9.0}
    assert reopened.read_as_stored().count() == len(INITIAL_VALUES)

    reopened.upsert(make_batch(spark, {(JANUARY, "A"): 5.0}))
    reopened.upsert(make_batch(spark, {(FEBRUARY, "A"): 6.0}))
    for df in (spark.read.parquet(table.path), reopened.read()):
        assert collect_sorted(df, "value") == [(3.0,), (5.0,), (6.0,)]


def test_exported_table_is_read_only(spark, tmp_path):
    save(
        tmp_path / f"{MACRO.name}.parquet",
        [{"date": day(1), "metric": "A", "value": 1.0}],
        MACRO.schema,
    )
    export = KeyedTable(spark, str(tmp_path), MACRO)
    mtimes_before = get_file_mtimes(tmp_path)
    export.create()
    assert read_contents(export) == {(1, "A"): 1.0}
    with pytest.raises(InputError, match="import"):
        export.upsert(make_batch(spark, {(1, "A"): 2.0}))
    assert get_file_mtimes(tmp_path) == mtimes_before
