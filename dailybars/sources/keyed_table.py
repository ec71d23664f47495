"""Upserts into a partitioned Parquet table with one row per key.

The partition value is derived from the key, so an update never moves a row between partitions and a write
only touches the partitions of its input rows. The files are plain Parquet that any tool can read.

Merged partitions are written once to a staging directory, then renamed into place one at a time. If a
crash leaves some in a fully written staging directory, readers load them from there and the next
writer completes the renames. Concurrent writers are not supported.
"""

import operator
import uuid
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from dailybars.errors import InputError
from dailybars.functions.dates import Bound, parse_bound
from dailybars.operators import merge
from dailybars.runtime import folders, swap
from dailybars.runtime.scratch import persisted
from dailybars.schemas import BIGINT, schema

RANK_COLUMN = "_rank"

# Compact a partition when its file count exceeds the count expected for its size by more than this.
MAX_SURPLUS_FILES = 64
MIN_FILE_BYTES = 8 * 2**20

# Up to this batch size the keys take only a few megabytes, within Spark's default broadcast threshold.
SMALL_BATCH_ROWS = 100_000
# Target number of rows (existing plus incoming) that each task sorts when merging a larger batch.
MERGE_TASK_ROWS = 500_000
_PROBES_PER_PARTITION = 128

_IS_NEW, _TASK = "_is_new", "_task"
_SUCCESS_MARKER = "_SUCCESS"
_SCHEMA_PARTITION = -1


@dataclass(frozen=True)
class TableSpec:
    """Table definition: name, schema, key columns (also the sort order within files) and partitioning."""

    name: str
    schema: StructType
    keys: tuple[str, ...]
    partition_column: str
    partition_value: Callable[..., Column]


class _Size(NamedTuple):
    """Partition statistics: the row count and the maximum leading rank value, such as a batch ID."""

    n_rows: int = 0
    latest: int | None = None

    def is_ahead_of(self, existing: "_Size") -> bool:
        """Return whether the statistics guarantee that some row is new or outranks the existing row for its key."""
        has_higher_rank = self.latest is not None and (
            existing.latest is None or self.latest > existing.latest
        )
        return has_higher_rank or not existing.n_rows


class KeyedTable:
    """A keyed Parquet table at `<folder>/<name>.parquet`.

    Writes evaluate their input more than once, so persist DataFrames that are expensive to compute.
    """

    def __init__(self, spark: SparkSession, folder: str, spec: TableSpec):
        self.spark = spark
        self.spec = spec
        self.path = folders.join(folder, f"{spec.name}.parquet")
        self._pending_root = folders.join(folder, swap.PENDING, spec.name)
        self._replaced_root = folders.join(folder, swap.REPLACED, spec.name)
        self._file_order = (spec.partition_column, *spec.keys)

    def exists(self) -> bool:
        """Return whether the table exists, even if it contains only the schema."""
        return bool(self._entries())

    def fits_layout(self) -> bool:
        """Return whether all stored data follows the table's partition layout. A plain export does not."""
        return all(
            entry.startswith(f"{self.spec.partition_column}=")
            for entry in self._entries()
        )

    def create(self, rows: DataFrame | None = None) -> None:
        """Create the table if it does not exist, populating it with `rows` if given."""
        if rows is not None and not self.exists():
            self.replace_partitions(rows)
        if not self.exists():
            # Write an empty file so readers can infer the schema.
            columns = (
                F.lit(None).cast(field.dataType).alias(field.name)
                for field in self.spec.schema
            )
            empty_df = self.spark.range(0).select(*columns)
            empty_df.write.parquet(
                folders.join(self.path, self._folder_of(_SCHEMA_PARTITION))
            )

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read the table, or only the given partitions. Call again after a write, since the files change."""
        return self._stored(partitions).select(*self.spec.schema.names)

    def read_as_stored(self, start: Bound = None, end: Bound = None) -> DataFrame:
        """Like `read`, but infer the schema from the files to expose schema drift.

        For daily fact tables, filter to dates in [`start`, `end`) and prune partitions outside that range.
        """
        df = (
            self._stored(None)
            if self._unpublished()
            else self.spark.read.parquet(self.path)
        )
        partition_col = self.spec.partition_column
        for bound, date_op, partition_op in (
            (start, operator.ge, operator.ge),
            (end, operator.lt, operator.le),
        ):
            if bound is not None and "date" in self.spec.keys:
                bound_date = F.lit(parse_bound(bound).date())
                df = df.filter(date_op(F.col("date"), bound_date))
                if partition_col in df.columns:
                    df = df.filter(
                        partition_op(
                            F.col(partition_col), self.spec.partition_value(bound_date)
                        )
                    )
        return df.drop(RANK_COLUMN, partition_col)

    def partitions_of(self, rows: DataFrame) -> list[int]:
        """Return the sorted, distinct partition values of `rows`."""
        return sorted(
            row[0]
            for row in rows.select(self.spec.partition_value()).distinct().collect()
        )

    def upsert(
        self, rows: DataFrame, precedence: Sequence[str] = (), overrule: bool = False
    ) -> list[int]:
        """Upsert `rows`, which must be unique by key, and return the partition values of all input rows.

        The integer `precedence` columns are stored as a hidden rank. Unless `overrule` is set, a ranked row
        never replaces a higher-ranked one, so arrival order does not matter. An unranked incoming row always
        takes precedence. Only changed partitions are rewritten.
        """
        self.begin_write()
        batch_df = self._conform(rows, precedence)
        keys = self.spec.keys
        batch_stats = self._sizes(batch_df)
        partitions = sorted(batch_stats)
        if set(self._entries()).intersection(map(self._folder_of, partitions)):
            rank_col = None if overrule else RANK_COLUMN
            if sum(stats.n_rows for stats in batch_stats.values()) <= SMALL_BATCH_ROWS:
                with persisted(
                    merge.changes(self._stored(partitions), batch_df, keys, rank_col)
                ) as changes_df:
                    if changed_partitions := self.partitions_of(changes_df):
                        self._replace(
                            merge.upsert(
                                self._stored(changed_partitions),
                                self._spread(changes_df),
                                keys,
                            )
                        )
            else:
                changed_partitions = self._upsert_large(batch_df, batch_stats, rank_col)
            self._compact(changed_partitions)
        elif partitions:
            self._replace(self._spread(batch_df))
        return partitions

    def insert_new(self, rows: DataFrame) -> list[int]:
        """Append rows whose key is not yet in the table, and return the partition values of all input rows.

        Existing files are rewritten only to compact partitions with too many small files.
        """
        self.begin_write()
        partitions = self.partitions_of(rows)
        if partitions:
            new_df = rows.join(self.read(partitions), list(self.spec.keys), "left_anti")
            self._writer(self._spread(self._conform(new_df))).mode("append").parquet(
                self.path
            )
        self._compact(partitions)
        return partitions

    def replace_partitions(self, rows: DataFrame) -> None:
        """Overwrite the partitions present in `rows`, leaving all others unchanged."""
        self.begin_write()
        self._replace(self._spread(self._conform(rows)))

    def begin_write(self) -> None:
        """Validate the partition layout and complete any interrupted write. Every write calls this first.

        Recovery can replace files, so call it explicitly before reading data that will feed a write.
        """
        if not self.fits_layout():
            raise InputError(
                f"{self.path} is not partitioned like a warehouse table; import it into one first"
            )
        for staging_path in self._unpublished():
            self._publish(staging_path)

    def _sizes(self, rows: DataFrame) -> dict[int, _Size]:
        stats_df = rows.groupBy(self.spec.partition_column).agg(
            F.count("*"), F.max(F.get(RANK_COLUMN, 0))
        )
        return {
            partition: _Size(n_rows, max_rank)
            for partition, n_rows, max_rank in stats_df.collect()
        }

    def _upsert_large(
        self, batch_df: DataFrame, batch_stats: dict[int, _Size], rank_col: str | None
    ) -> list[int]:
        """Rewrite the partitions changed by a large batch and return their partition values.

        The aggregation that counts existing rows also identifies partitions that are certain to change.
        Only the remaining partitions need a row-level comparison.
        """
        table_stats = dict.fromkeys(batch_stats, _Size()) | self._sizes(
            self._stored(batch_stats)
        )
        to_compare = {
            p: stats.n_rows
            for p, stats in batch_stats.items()
            if not stats.is_ahead_of(table_stats[p])
        }
        changed_partitions = sorted(batch_stats.keys() - to_compare.keys())
        if to_compare:
            changed_partitions += self._changing_partitions(
                batch_df, to_compare, rank_col
            )
        if row_counts := {
            p: batch_stats[p].n_rows + table_stats[p].n_rows for p in changed_partitions
        }:
            self._replace(self._merged(batch_df, row_counts, rank_col))
        return changed_partitions

    def _per_partition(
        self, rows: DataFrame, partitions: Collection[int], **columns: np.ndarray
    ) -> DataFrame:
        """Filter `rows` to `partitions` and add `columns`, one value per partition, using a broadcast join."""
        lookup_df = self.spark.createDataFrame(
            pa.table({self.spec.partition_column: list(partitions), **columns})
        )
        return rows.join(F.broadcast(lookup_df), self.spec.partition_column)

    def _changing_partitions(
        self, batch_df: DataFrame, row_counts: dict[int, int], rank_col: str | None
    ) -> list[int]:
        """Return exactly those partitions in `row_counts` that a large batch changes.

        One changed row is enough, so first check a small sample from each partition, which avoids shuffling
        existing rows. Partitions with no changes in the sample fall back to a full comparison.
        """
        keys = list(self.spec.keys)
        strides = np.array(list(row_counts.values())) // _PROBES_PER_PARTITION + 1
        is_sampled = F.xxhash64(*keys) % F.col("_stride") == 0
        with persisted(
            self._per_partition(batch_df, row_counts, _stride=strides)
            .filter(is_sampled)
            .drop("_stride")
        ) as sample_df:
            # Broadcast explicitly: the sample grows only with the partition count, which Spark's size estimate misses.
            existing_df = self._stored(row_counts).join(
                F.broadcast(sample_df.select(*keys)), keys, "left_semi"
            )
            changed_partitions = self.partitions_of(
                merge.changes(existing_df, sample_df, keys, rank_col)
            )
        if remaining := sorted(row_counts.keys() - changed_partitions):
            remaining_df = batch_df.filter(
                F.col(self.spec.partition_column).isin(remaining)
            )
            changed_partitions += self.partitions_of(
                merge.changes(self._stored(remaining), remaining_df, keys, rank_col)
            )
        return changed_partitions

    def _merged(
        self, batch_df: DataFrame, row_counts: dict[int, int], rank_col: str | None
    ) -> DataFrame:
        """Return the partitions in `row_counts` with a large batch merged in.

        A single shuffle both co-locates matching keys and determines the file layout. Each partition gets tasks
        in proportion to its row count (existing plus incoming). A series' dates stay together for better compression.
        """
        existing_df = self._stored(row_counts)
        keys = self.spec.keys
        n_tasks = np.array(list(row_counts.values())) // MERGE_TASK_ROWS + 1
        df = existing_df.withColumn(_IS_NEW, F.lit(False)).unionByName(
            batch_df.withColumn(_IS_NEW, F.lit(True))
        )
        series_hash = F.xxhash64(*([key for key in keys if key != "date"] or keys))
        task_id = (
            (F.col("_first_task") + F.pmod(series_hash, "_n_tasks"))
            .cast("int")
            .alias(_TASK)
        )
        with_tasks_df = self._per_partition(
            df, row_counts, _first_task=np.cumsum(n_tasks) - n_tasks, _n_tasks=n_tasks
        )
        repartitioned_df = with_tasks_df.select(*df.columns, task_id).repartitionById(
            int(n_tasks.sum()), _TASK
        )
        return merge.resolve_upsert(
            repartitioned_df, [*self._file_order, _TASK], _IS_NEW, rank_col
        ).drop(_TASK)

    def _replace(self, rows: DataFrame) -> None:
        staging_path = folders.join(self._pending_root, uuid.uuid4().hex)
        self._writer(rows).option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        ).parquet(staging_path)
        for path in self._publish(staging_path):
            swap.mark_owned_by_run(self.spark, path)
        folders.remove(self.spark, staging_path)

    def _compact(self, partitions: list[int]) -> None:
        if fragmented := list(filter(self._is_fragmented, partitions)):
            self._replace(self._spread(self._stored(fragmented)))

    def _publish(self, staging_path: str) -> list[str]:
        paths = {
            name: folders.join(self.path, name) for name in self._visible(staging_path)
        }
        for name, path in paths.items():
            swap.swap_in(
                self.spark, folders.join(staging_path, name), path, self._replaced_root
            )
        return list(paths.values())

    def _unpublished(self) -> list[str]:
        paths = (
            folders.join(self._pending_root, name)
            for name in folders.list_children(self.spark, self._pending_root)
        )
        completed_paths = (
            path
            for path in paths
            if folders.exists(self.spark, folders.join(path, _SUCCESS_MARKER))
        )
        return list(filter(self._visible, completed_paths))

    def _conform(self, rows: DataFrame, precedence: Sequence[str] = ()) -> DataFrame:
        rank = F.array(*precedence) if precedence else F.lit(None)
        partition_expr = (
            self.spec.partition_value().cast("bigint").alias(self.spec.partition_column)
        )
        return rows.select(
            *self.spec.schema.names,
            rank.cast("array<bigint>").alias(RANK_COLUMN),
            partition_expr,
        )

    def _spread(self, rows: DataFrame) -> DataFrame:
        """Rebalance so that large partitions are split across tasks and small ones produce a single file."""
        return rows.hint("rebalance", self.spec.partition_column)

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        return rows.sortWithinPartitions(*self._file_order).write.partitionBy(
            self.spec.partition_column
        )

    def _stored(self, partitions: Collection[int] | None) -> DataFrame:
        partition_col = self.spec.partition_column
        df = self._read_files(self.path)
        for staged_df in map(self._read_files, self._unpublished()):
            df = df.filter(
                ~F.col(partition_col).isin(self.partitions_of(staged_df))
            ).unionByName(staged_df)
        if partitions is None:
            return df
        partition_expr = (
            F.col(partition_col) if self.fits_layout() else self.spec.partition_value()
        )
        return df.filter(partition_expr.isin(list(partitions)))

    def _read_files(self, path: str) -> DataFrame:
        internal_schema = schema(
            **{RANK_COLUMN: ArrayType(BIGINT), self.spec.partition_column: BIGINT}
        )
        return self.spark.read.schema(
            StructType(self.spec.schema.fields + internal_schema.fields)
        ).parquet(path)

    def _entries(self) -> list[str]:
        return [
            name
            for folder in (self.path, *self._unpublished())
            for name in self._visible(folder)
        ]

    def _visible(self, folder: str) -> list[str]:
        return [
            name
            for name in folders.list_children(self.spark, folder)
            if not name.startswith(("_", "."))
        ]

    def _is_fragmented(self, partition: int) -> bool:
        n_files, n_bytes = folders.disk_usage(
            self.spark, folders.join(self.path, self._folder_of(partition))
        )
        return n_files > n_bytes // MIN_FILE_BYTES + MAX_SURPLUS_FILES

    def _folder_of(self, partition: int) -> str:
        return f"{self.spec.partition_column}={partition}"
