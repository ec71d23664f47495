"""Sort-based exact deduplication using only built-in Spark SQL functions.

Sampled splitters range-partition the normalised content into slices, one per task. Spark's external sort
makes identical texts adjacent, and each row is compared in full with the previous one. Equality is never
decided by a hash.

Each splitter is a fixed-width key: a text prefix, the text's digest, and a salt hashed from the ID. The
digest distributes texts with a common prefix, and the salt lets a very large duplicate group span multiple
partitions. Such groups are merged afterwards by comparing one row from each partition.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dailybars.llm.documents import (
    filter_by_row_keys,
    lower_ascii,
    row_key,
    stage,
    text_or_empty,
)
from dailybars.llm.repeats import collapse_duplicates, expand_duplicates
from dailybars.runtime.session import shuffle_partitions

Normaliser = Callable[[Column], Column]

_HEAD_BYTES = 16
_DIGEST_BYTES = 32
_SPREAD_BYTES = 4
_KEY_BYTES = _HEAD_BYTES + _DIGEST_BYTES
_SPLITTER_BYTES = _KEY_BYTES + _SPREAD_BYTES
_SAMPLES_PER_SLICE, _MAX_SAMPLES = 64, 1_000_000
_ID_ORDERS = {"smallest": F.asc_nulls_last, "largest": F.desc_nulls_last}


def exact_duplicates(
    docs: DataFrame, keep: str = "smallest", normalise: Normaliser = lower_ascii
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept`, `text_sha256` and `row_key` for each row.

    Rows are grouped by normalised text, and the row with the `smallest` or `largest` ID is marked as kept.
    Exactly one row per group is kept, even if its ID is duplicated, and null IDs rank last. All duplicate
    rows count towards `group_size`. Null and empty texts form one group.
    """
    if keep not in _ID_ORDERS:
        raise ValueError(f"keep must be one of {sorted(_ID_ORDERS)}")
    docs = collapse_duplicates(docs)
    id_order = _ID_ORDERS[keep]("doc_id")
    runs_df = stage(
        _number_duplicate_runs(
            _range_partition(
                _with_sort_key(docs, normalise), _sample_splitters(docs, normalise)
            ),
            id_order,
        )
    )

    # At most two runs per partition can cross a boundary, which bounds the size of this window and the broadcast.
    group_window = Window.partitionBy("edge_content").orderBy(id_order, "slice")
    boundary_runs_df = runs_df.filter(F.col("edge_content").isNotNull()).select(
        "slice",
        "run",
        F.first("doc_id").over(group_window).alias("group_id"),
        F.sum("run_size").over(Window.partitionBy("edge_content")).alias("group_size"),
        (F.row_number().over(group_window) == 1).alias("leads"),
    )
    return (
        expand_duplicates(runs_df.drop("edge_content"))
        .join(F.broadcast(boundary_runs_df), ["slice", "run"], "left")
        .select(
            "doc_id",
            F.coalesce("group_id", "run_id").alias("keep_id"),
            F.coalesce("group_size", "run_size").alias("group_size"),
            (
                F.col("opens")
                & (F.col("copy_no") == 0)
                & F.coalesce("leads", F.lit(True))
            ).alias("kept"),
            F.lower(F.hex("digest")).alias("text_sha256"),
            "row_key",
        )
    )


def drop_exact_duplicates(
    docs: DataFrame, keep: str = "smallest", normalise: Normaliser = lower_ascii
) -> DataFrame:
    """Return the rows that `exact_duplicates` marks as kept, preserving all columns."""
    return filter_by_row_keys(
        docs, exact_duplicates(docs, keep, normalise).filter("kept")
    )


def _with_sort_key(docs: DataFrame, normalise: Normaliser) -> DataFrame:
    """Compute each row's normalised `content` and its range-partitioning key, `position`."""
    content_df = docs.select(
        "doc_id",
        "n_rows",
        row_key(),
        normalise(text_or_empty()).cast("binary").alias("content"),
    )
    content_df = content_df.withColumn("digest", F.unhex(F.sha2("content", 256)))
    prefix = F.rpad(F.col("content"), _HEAD_BYTES, F.lit(b"\0"))
    salt = F.substring("row_key", 1, _SPREAD_BYTES)
    return content_df.withColumn("position", F.concat(prefix, "digest", salt))


def _sample_splitters(docs: DataFrame, normalise: Normaliser) -> list[bytes]:
    """Choose partition boundaries from the quantiles of a bounded sample. They affect load balance, not the result."""
    n_partitions = shuffle_partitions(docs.sparkSession)
    fraction = min(n_partitions * _SAMPLES_PER_SLICE, _MAX_SAMPLES) / max(
        docs.count(), 1
    )
    sample_df = _with_sort_key(
        docs.sample(min(fraction, 1.0), seed=0), normalise
    ).select("position")
    sort_keys = sorted(bytes(row.position) for row in sample_df.collect())
    return sorted(
        {sort_keys[len(sort_keys) * i // n_partitions] for i in range(1, n_partitions)}
        if sort_keys
        else ()
    )


def _range_partition(rows: DataFrame, splitters: list[bytes]) -> DataFrame:
    """Repartition by `slice`, found by binary search, and set `on_edge` for rows whose text matches a splitter."""
    packed_splitters = F.lit(b"".join(splitters))

    def get_splitter(index: Column, width: int) -> Column:
        in_bounds = index.between(1, len(splitters))
        return F.when(
            in_bounds,
            F.substring(
                packed_splitters, (index - 1) * _SPLITTER_BYTES + 1, F.lit(width)
            ),
        )

    def advance_search(index: Column, step: Column) -> Column:
        return F.when(
            get_splitter(index + step, _SPLITTER_BYTES) <= F.col("position"),
            index + step,
        ).otherwise(index)

    steps = [1 << power for power in range(len(splitters).bit_length(), -1, -1)]
    assigned_df = rows.withColumn(
        "slice", F.aggregate(F.lit(steps), F.lit(0), advance_search)
    )
    content_key = F.substring("position", 1, _KEY_BYTES)
    on_lower_bound, on_upper_bound = (
        content_key.eqNullSafe(get_splitter(F.col("slice") + offset, _KEY_BYTES))
        for offset in (0, 1)
    )
    return (
        assigned_df.withColumn("on_edge", on_lower_bound | on_upper_bound)
        .drop("position")
        .repartitionById(len(splitters) + 1, "slice")
    )


def _number_duplicate_runs(partitioned_df: DataFrame, id_order: Column) -> DataFrame:
    """Sort each partition and number its runs of identical content. Only the first row of a boundary run retains its text."""
    content_window = Window.partitionBy("slice").orderBy("content", id_order, "row_key")
    flagged_df = partitioned_df.withColumn(
        "opens", ~F.col("content").eqNullSafe(F.lag("content").over(content_window))
    )
    numbered_df = flagged_df.select(
        *("doc_id", "n_rows", "row_key", "digest", "slice", "opens"),
        F.count_if("opens")
        .over(content_window.rowsBetween(Window.unboundedPreceding, 0))
        .alias("run"),
        F.when(F.col("opens") & F.col("on_edge"), F.col("content")).alias(
            "edge_content"
        ),
    )
    run_window = Window.partitionBy("slice", "run")
    first_doc_id = F.max(F.when(F.col("opens"), F.col("doc_id")))
    return numbered_df.withColumns(
        {
            "run_id": first_doc_id.over(run_window),
            "run_size": F.sum("n_rows").over(run_window),
        }
    )
