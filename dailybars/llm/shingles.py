"""Compute each document's word shingle set and the document frequency of each shingle.

Exploding to one row per shingle would produce many times the size of the corpus. Instead, documents are
partitioned into chunks and the hash range into buckets, both of bounded size. Each chunk sends one packed
list of partial counts to each bucket and receives the global counts. With this pre-aggregation, even a hot
shingle that occurs in a third of all documents is sent to its bucket only once per chunk.
"""

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from dailybars.llm.arrays import (
    slice_by_bytes,
    segment_ids,
    sorted_distinct,
    to_binary,
    to_bytes,
)
from dailybars.llm.documents import prepare_workers, row_key, total_bytes
from dailybars.llm.repeats import collapse_duplicates
from dailybars.llm.words import WHITESPACE_TABLE, HASH_MULTIPLIER, split_words
from dailybars.runtime.session import shuffle_partitions

CHUNK_BYTES = 8 << 20

_PROFILE_SCHEMA = "doc_id bigint, n_rows bigint, row_key binary, size bigint, set_key binary, tokens binary, octaves binary"


def shingle_sets(texts: pa.Array, n_words: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes.

    A text with at least one word but fewer than `n_words` produces a single shingle.
    """
    sets = []
    for row_slice in slice_by_bytes(texts):
        words = split_words(texts[row_slice], WHITESPACE_TABLE)
        hashes = words.hashes()
        words_remaining = words.bounds[1:][segment_ids(words.bounds)] - np.arange(
            len(hashes)
        )
        shingles = hashes
        for shift in range(1, n_words):
            shingles = shingles * HASH_MULTIPLIER + np.roll(hashes, -shift) * (
                words_remaining > shift
            )
        for doc_shingles in np.split(shingles, words.bounds[1:-1]):
            sets.append(
                sorted_distinct(doc_shingles[: max(len(doc_shingles) - n_words + 1, 1)])
            )
    return sets


def shingle_profiles(docs: DataFrame, n_words: int, threshold: Fraction) -> DataFrame:
    """Return each deduplicated row's `doc_id`, `n_rows`, `row_key`, set `size` and similarity join columns.

    A set that shares less than `threshold` of its shingles with the rest of the corpus cannot match,
    so its join columns are null. Other sets get a `set_key`, which is equal for identical sets. The first
    row per `set_key` in a chunk also gets its shared shingles as `tokens`, rarest first, and their
    `octaves`: the base-2 logarithm of each shingle's document frequency, rounded up.

    Counts are keyed by a truncated hash, which collides for about one shingle in three thousand. Collisions
    only overestimate frequencies, so they cannot cause false negatives.
    """
    docs = collapse_duplicates(docs)
    n_chunks = max(
        math.ceil(total_bytes(docs) / CHUNK_BYTES),
        4 * docs.sparkSession.sparkContext.defaultParallelism,
    )
    dropped_bits = np.uint64(32 - (n_chunks - 1).bit_length())

    def count_chunk_shingles(chunk: pa.Table) -> pa.Table:
        shingles = np.concatenate(shingle_sets(chunk["text"].combine_chunks(), n_words))
        keys, counts = np.unique(shingles >> dropped_bits, return_counts=True)
        buckets, bucket_starts = np.unique(keys >> np.uint64(32), return_index=True)
        offsets = np.append(bucket_starts, len(keys))
        return pa.table(
            {
                "bucket": buckets.astype(np.int32),
                "sender": pa.repeat(chunk["chunk"][0], len(buckets)),
                "keys": to_binary(keys.astype(np.uint32), offsets),
                "counts": to_binary(counts.astype(np.uint32), offsets),
            }
        )

    def profile_chunk(chunk: pa.Table, responses: pa.Table) -> pa.Table:
        sets = shingle_sets(chunk["text"].combine_chunks(), n_words)
        keys = sorted_distinct(np.concatenate(sets) >> dropped_bits)
        log_freqs, _ = to_bytes(responses.sort_by("bucket")["octaves"].combine_chunks())
        profiles, seen_set_keys = [], set()
        for shingles in sets:
            shingle_log_freqs = log_freqs[
                np.searchsorted(keys, shingles >> dropped_bits)
            ]
            n_shared = np.count_nonzero(shingle_log_freqs)
            if n_shared == 0 or n_shared < threshold * len(shingles):
                profiles.append((None, None, None))
            elif (set_key := xxhash.xxh3_128_digest(shingles)) in seen_set_keys:
                profiles.append((set_key, None, None))
            else:
                seen_set_keys.add(set_key)
                freq_order = np.argsort(shingle_log_freqs, kind="stable")[-n_shared:]
                profiles.append(
                    (
                        set_key,
                        shingles[freq_order].tobytes(),
                        shingle_log_freqs[freq_order].tobytes(),
                    )
                )
        columns = [
            chunk["doc_id"],
            chunk["n_rows"],
            chunk["row_key"],
            pa.array(map(len, sets)),
        ]
        columns += [pa.array(values, pa.binary()) for values in zip(*profiles)]
        return pa.table(
            columns,
            ["doc_id", "n_rows", "row_key", "size", "set_key", "tokens", "octaves"],
        )

    prepare_workers(docs.sparkSession)
    # Both passes read the same columns, so that Spark shuffles the texts only once.
    keyed_df = docs.select(F.col("doc_id").cast("bigint"), "n_rows", row_key(), "text")
    chunks = _group_round_robin(
        keyed_df.withColumn(
            "chunk", F.pmod(F.xxhash64("row_key"), n_chunks).cast("int")
        ),
        "chunk",
        n_chunks,
    )
    requests = chunks.applyInArrow(
        count_chunk_shingles, "bucket int, sender int, keys binary, counts binary"
    )
    buckets = _group_round_robin(requests, "bucket", n_chunks)
    responses = buckets.applyInArrow(
        _aggregate_bucket_counts, "bucket int, sender int, octaves binary"
    )
    return chunks.cogroup(
        _group_round_robin(responses, "sender", n_chunks)
    ).applyInArrow(profile_chunk, _PROFILE_SCHEMA)


def _group_round_robin(
    df: DataFrame, group_col: str, max_partitions: int
) -> GroupedData:
    """Group by an integer column, assigning the groups to partitions round-robin.

    With so few large groups, hash partitioning would cause skew by putting several in one partition.
    """
    return df.repartitionById(
        min(max_partitions, shuffle_partitions(df.sparkSession)), group_col
    ).groupBy(group_col)


def _aggregate_bucket_counts(requests: pa.Table) -> pa.Table:
    """Sum the partial counts and return ceil(log2(count)) for every key that each chunk sent, in the same order."""
    keys, offsets = to_bytes(requests["keys"].combine_chunks())
    counts, _ = to_bytes(requests["counts"].combine_chunks())
    _, key_indices = np.unique(keys.view(np.uint32), return_inverse=True)
    log_freqs = np.ceil(
        np.log2(np.bincount(key_indices, counts.view(np.uint32)))
    ).astype(np.uint8)
    return requests.select(["bucket", "sender"]).append_column(
        "octaves", to_binary(log_freqs[key_indices], offsets // 4)
    )
