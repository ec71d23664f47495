"""Pack tokenised documents into training windows by minimum bin slack (Gupta and Ho, 1999).

Each document is split into full-window chunks and one remainder. Packing the remainders depends only on
their lengths, so the layout is planned from a length histogram, which has at most `capacity` entries
regardless of corpus size. Each chunk's position is then derived from its rank among chunks of the same
length. Full-window chunks are never shuffled.
"""

from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dailybars.llm.arrays import sizes_to_offsets, segment_ids, split_batches, to_binary
from dailybars.llm.documents import broadcast, stage
from dailybars.llm.tokens import ID_TYPE, Encoder


class Slots(NamedTuple):
    """Positions in the concatenated windows for `n_pieces` equal-length chunks, starting at `first_rank`.

    Chunks are placed in contiguous groups of `abreast`, starting at token `position` and every `stride` tokens after.
    """

    length: int
    first_rank: int
    n_pieces: int
    position: int
    abreast: int
    stride: int


def pack_documents(
    docs: DataFrame, encoder: Encoder, capacity: int = 1024, max_slack: int = 8
) -> DataFrame:
    """Return one row per chunk: `doc_id`, `start`, `length`, `doc_tokens`, `sequence_id`, `offset` and `ids`.

    `start` and `offset` are the chunk's token offsets in its document and window. `ids` holds little-endian
    32-bit integers. Windows are numbered from 0, and all but the last have at most `max_slack` unused tokens:
    remainders that cannot be packed that tightly are concatenated and split again. With `max_slack=capacity`,
    remainders are never split. A null or empty text yields only the end token. Duplicate rows are packed separately.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    spark = docs.sparkSession
    chunks = stage(_chunk_documents(docs, encoder, capacity))
    counts = chunks.groupBy("length", "task").count()
    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("task")
    ) - F.col("count")
    counts = stage(counts.withColumn("earlier", rank_offset))
    histogram = dict(counts.groupBy("length").agg(F.sum("count")).collect())
    schema = ", ".join(f"{name} bigint" for name in Slots._fields)
    slots = spark.createDataFrame(plan_windows(histogram, capacity, max_slack), schema)

    # Both broadcasts are bounded: the counts by one row per task, and the slots by the capacity.
    is_full = F.col("length") == capacity
    join_keys = ["length", "task"]
    ranked = chunks.filter(is_full).join(F.broadcast(counts.filter(is_full)), join_keys)
    ranked = ranked.unionByName(chunks.filter(~is_full).join(counts, join_keys))
    slot_index = F.col("earlier") + F.col("place") - F.col("first_rank")
    assigned = ranked.join(F.broadcast(slots), "length").withColumn(
        "number", slot_index
    )
    assigned = assigned.filter("number >= 0 AND number < n_pieces").withColumn(
        "position",
        F.expr("position + number DIV abreast * stride + number % abreast * length"),
    )
    return _split_at_window_ends(assigned, capacity)


def assemble_sequences(
    chunks: DataFrame, capacity: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Return one row per window: `sequence_id`, its chunk `lengths` in order, and its token `ids`.

    Windows are padded to `capacity` unless their length is a power of two, which can be batched without padding.
    """
    sorted_chunks = F.array_sort(F.collect_list(F.struct("offset", "length", "ids")))
    windows = chunks.groupBy("sequence_id").agg(sorted_chunks.alias("parts"))
    concatenated = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded = F.rpad(
        concatenated,
        capacity * ID_TYPE.itemsize,
        F.lit(np.array(pad_id, ID_TYPE).tobytes()),
    )
    ids = F.when(F.bit_count(F.length(concatenated)) == 1, concatenated).otherwise(
        padded
    )
    return windows.select(
        "sequence_id", F.col("parts.length").alias("lengths"), ids.alias("ids")
    )


def solve_subset_sum(available: Mapping[int, int], target: int) -> Counter[int]:
    """Return the chunk counts by length whose total length is closest to `target` without exceeding it.

    `sums` is a bitset where bit `s` is set if the lengths seen so far can sum to `s`. Backtracking uses as few
    short chunks as possible, since they are the most useful for filling later windows.
    """
    sums, steps = 1, []
    for length in sorted(
        (length for length in available if length <= target), reverse=True
    ):
        steps.append((length, sums))
        for _ in range(min(available[length], target // length)):
            sums |= sums << length & (2 << target) - 1
        if sums >> target:
            break
    selected, total = Counter(), sums.bit_length() - 1
    for length, previous_sums in reversed(steps):
        while not previous_sums >> total & 1:
            selected[length] += 1
            total -= length
    return selected


def plan_windows(
    histogram: Mapping[int, int], capacity: int, max_slack: int
) -> list[Slots]:
    """Plan slots greedily: pack a window with the longest remaining chunk, then reuse that pattern while possible."""
    pending, assigned, slots, position = Counter(histogram), Counter(), [], 0
    while pending:
        longest = max(pending)
        pattern = solve_subset_sum(
            {**pending, longest: pending[longest] - 1}, capacity - longest
        ) + Counter([longest])
        if capacity - sum(pattern.elements()) > max_slack:
            del pending[longest]
            continue
        repeats = min(pending[length] // count for length, count in pattern.items())
        offset = 0
        for length, count in sorted(pattern.items(), reverse=True):
            slots.append(
                Slots(
                    length,
                    assigned[length],
                    repeats * count,
                    position + offset,
                    count,
                    capacity,
                )
            )
            assigned[length] += repeats * count
            pending -= {length: repeats * count}
            offset += count * length
        position += repeats * capacity

    for length, count in sorted((Counter(histogram) - assigned).items(), reverse=True):
        slots.append(Slots(length, assigned[length], count, position, 1, length))
        position += count * length
    return slots


def _chunk_documents(docs: DataFrame, encoder: Encoder, capacity: int) -> DataFrame:
    """Tokenise documents into full-window chunks and remainders. `place` is a chunk's index per `task` and length."""
    encoder_bc = broadcast(docs.sparkSession, encoder)

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        length_counts = Counter()
        for batch in split_batches(batches):
            ids, bounds = encoder_bc.value.encode(batch["text"])
            sizes = np.diff(bounds)
            chunk_bounds = sizes_to_offsets(-(-sizes // capacity))
            doc_indices = segment_ids(chunk_bounds)
            starts = (
                np.arange(len(doc_indices)) - chunk_bounds[doc_indices]
            ) * capacity
            lengths = np.minimum(sizes[doc_indices] - starts, capacity)
            local_ranks = []
            for length in lengths.tolist():
                local_ranks.append(length_counts[length])
                length_counts[length] += 1
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "start": starts,
                    "length": lengths,
                    "doc_tokens": sizes[doc_indices],
                    "task": np.full(len(doc_indices), TaskContext.get().partitionId()),
                    "place": local_ranks,
                    "ids": to_binary(ids, sizes_to_offsets(lengths)),
                }
            )

    schema = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, task bigint, place bigint, ids binary"
    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        chunk_batches, schema
    )


def _split_at_window_ends(chunks: DataFrame, capacity: int) -> DataFrame:
    """Convert global positions to window ids and offsets, splitting chunks that cross a window boundary."""
    length = F.col("length")
    id_bytes = ID_TYPE.itemsize
    head_length = F.least(length, capacity - F.col("position") % capacity)
    head = F.struct(F.lit(0).cast("bigint").alias("skip"), head_length.alias("size"))
    tail = F.struct(head_length.alias("skip"), (length - head_length).alias("size"))
    parts = chunks.select("*", F.inline(F.array(head, tail))).filter("size > 0")
    skip, size = F.col("skip"), F.col("size")
    return parts.select(
        "doc_id",
        (F.col("start") + skip).alias("start"),
        size.alias("length"),
        "doc_tokens",
        F.expr(f"(position + skip) DIV {capacity}").alias("sequence_id"),
        ((F.col("position") + skip) % capacity).alias("offset"),
        F.substring(
            "ids", (skip * id_bytes + 1).cast("int"), (size * id_bytes).cast("int")
        ).alias("ids"),
    )
