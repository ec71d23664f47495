"""Exact Jaccard self-join on word shingles, using prefix filtering with token combinations.

1. `shingles` sorts each document's shingles by corpus frequency. Identical sets are deduplicated into one node.
2. `signatures` indexes each node's extended prefix. Similar nodes share a signature.
3. Nodes that share a signature are bucketed by the most typical node among them, the pivot. Near-duplicates
   share most signatures, so they fall into a few candidate buckets instead of hundreds of posting lists.
4. Buckets are split into tiles of bounded size, and the overlaps in each tile are verified exactly.

Finding connected components does not require an all-pairs comparison of a large bucket. A first pass compares
each block with the next block and the pivot. Only nodes left outside the bucket's largest component are then
compared with the whole bucket.
"""

from collections.abc import Iterator
from fractions import Fraction
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from dailybars.llm.arrays import slice_by_bytes, segment_ids, to_bytes
from dailybars.llm.documents import filter_by_row_keys, stage
from dailybars.llm.repeats import expand_duplicates
from dailybars.llm.shingles import shingle_profiles
from dailybars.llm.signatures import signatures
from dailybars.operators.components import connected_components
from dailybars.operators.skew import skew_join
from dailybars.runtime.scratch import release

# Approximate block size in nodes or tokens, whichever limit is reached first. A tile is a pair of blocks.
BLOCK_NODES, BLOCK_TOKENS = 256, 500_000
_MATRIX_COLUMNS = 4096


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id`, `kept` and `row_key` for each row.

    Text is lowercased (A-Z only) and split on ASCII whitespace. Two documents are connected if the Jaccard
    similarity of their shingle sets is at least `threshold`. `component_id` is the smallest ID in the connected
    component, and that document is marked `kept`; if several texts share the ID, only one is. A text shorter
    than `shingle_words` forms a single shingle, and a text with no words matches nothing. Null IDs rank last.
    """
    exact_threshold = _exact_threshold(shingle_words, threshold)
    profiles_df, nodes, buckets_df = _generate_candidates(
        docs, shingle_words, exact_threshold
    )
    roots_df = _find_component_roots(buckets_df, nodes, exact_threshold)
    components_df = nodes.join(roots_df, "node", "left").select(
        "set_key", F.coalesce("root", "node").alias("group")
    )

    doc_sets_df = profiles_df.select(
        "doc_id", "n_rows", F.col("size").alias("n_shingles"), "row_key", "set_key"
    )
    sort_key = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "row_key")
    members_df = skew_join(
        doc_sets_df.filter("set_key IS NOT NULL"), components_df, ["set_key"]
    )
    clustered_df = skew_join(
        members_df,
        members_df.groupBy("group").agg(F.min(sort_key).alias("first")),
        ["group"],
    ).drop("group")
    result_df = clustered_df.unionByName(
        doc_sets_df.filter("set_key IS NULL").withColumn("first", sort_key)
    ).select(
        "doc_id",
        "n_shingles",
        F.col("first.doc_id").alias("component_id"),
        (F.col("first.row_key") == F.col("row_key")).alias("kept"),
        "row_key",
        "n_rows",
    )
    result_df = stage(result_df)
    release(profiles_df, nodes, buckets_df, roots_df)
    return expand_duplicates(result_df).drop("copy_no")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return one row per group found by `near_duplicate_groups`, preserving all columns."""
    return filter_by_row_keys(
        docs, near_duplicate_groups(docs, shingle_words, threshold).filter("kept")
    )


def similar_pairs(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and a mapping from documents to sets.

    The pairs have `left_set`, `right_set`, `overlap` and `jaccard`. The mapping has `doc_id` and `set_id`, which is
    null for documents that cannot match any other. The number of pairs is quadratic in a group's distinct
    texts, so prefer `near_duplicate_groups` unless the pairs are needed.
    """
    exact_threshold = _exact_threshold(shingle_words, threshold)
    profiles_df, nodes, buckets_df = _generate_candidates(
        docs, shingle_words, exact_threshold
    )

    def find_tile_pairs(tile: pa.Table) -> pa.Table:
        node_ids, overlaps, unions, adjacency = _verify(tile, exact_threshold)
        left, right = np.nonzero(np.triu(adjacency, 1))
        overlap = overlaps[left, right]
        columns = [
            node_ids[left],
            node_ids[right],
            overlap,
            overlap / unions[left, right],
        ]
        return pa.table(columns, ["left_set", "right_set", "overlap", "jaccard"])

    tiles = _with_tokens(
        _unresolved_tiles(buckets_df.withColumn("settled", F.lit(False))), nodes
    )
    pairs_df = tiles.applyInArrow(
        find_tile_pairs,
        "left_set bigint, right_set bigint, overlap bigint, jaccard double",
    )
    doc_sets_df = profiles_df.select("doc_id", "n_rows", "set_key")
    members_df = skew_join(
        doc_sets_df.filter("set_key IS NOT NULL"),
        nodes.selectExpr("set_key", "node AS set_id"),
        ["set_key"],
    )
    members_df = members_df.unionByName(
        doc_sets_df.filter("set_key IS NULL"), allowMissingColumns=True
    )
    return pairs_df.distinct(), expand_duplicates(members_df).drop("set_key", "copy_no")


def _exact_threshold(shingle_words: int, threshold: float) -> Fraction:
    """Validate the arguments and convert the threshold to a fraction, so pairs exactly at the threshold match."""
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingle_words must be positive, and threshold above 0 and at most 1"
        )
    return Fraction(threshold).limit_denominator(1_000_000)


def _generate_candidates(
    docs: DataFrame, shingle_words: int, threshold: Fraction
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the document profiles, their distinct shingle sets as numbered nodes, and the candidate buckets."""
    profiles_df = stage(shingle_profiles(docs, shingle_words, threshold))
    sets_df = (
        profiles_df.filter("tokens IS NOT NULL")
        .drop("doc_id", "row_key")
        .dropDuplicates(["set_key"])
    )
    nodes = stage(sets_df.withColumn("node", F.monotonically_increasing_id()))
    index_df = stage(_build_signature_index(nodes, threshold))

    signature_stats_df = index_df.groupBy("signature").agg(
        F.max_by("node", "typicality").alias("pivot"),
        F.min("size").alias("smallest"),
        F.max("max_partner").alias("largest_wanted"),
        F.count("*").alias("n_nodes"),
    )
    postings_df = skew_join(
        index_df, signature_stats_df.filter("n_nodes > 1"), ["signature"]
    )
    candidates_df = postings_df.filter(
        "smallest <= max_partner AND size <= largest_wanted OR node = pivot"
    )
    buckets_df = stage(candidates_df.select("pivot", "node", "size").distinct())
    release(index_df)
    return profiles_df, nodes, buckets_df


def _build_signature_index(nodes: DataFrame, threshold: Fraction) -> DataFrame:
    """Return one row per (node, signature). `typicality` increases with the node's average token frequency."""

    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in (
            batch[chunk]
            for batch in batches
            for chunk in slice_by_bytes(batch["tokens"])
        ):
            node_signatures, typicality = [], []
            for node in batch.to_pylist():
                tokens = np.frombuffer(node["tokens"], np.int64)
                octaves = np.frombuffer(node["octaves"], np.uint8)
                pairs = chain.from_iterable(
                    signatures(tokens, octaves, node["size"], threshold)
                )
                node_signatures.append(np.fromiter(pairs, np.int64).reshape(-1, 2))
                # The low bits break ties so that pivot selection is consistent across signatures.
                mean_octave = (int(octaves.sum()) << 16) // node["size"]
                typicality.append(
                    mean_octave << 32 | int.from_bytes(node["set_key"][:4])
                )
            row_indices = np.repeat(
                np.arange(len(batch)), list(map(len, node_signatures))
            )
            postings = (
                batch.select(["node", "size"])
                .append_column("typicality", pa.array(typicality))
                .take(row_indices)
            )
            signature, max_partner = np.concatenate(node_signatures).T
            yield postings.append_column("signature", signature).append_column(
                "max_partner", max_partner
            )

    return nodes.mapInArrow(
        compute_signatures,
        "node bigint, size bigint, typicality bigint, signature bigint, max_partner bigint",
    )


def _find_component_roots(
    buckets_df: DataFrame, nodes: DataFrame, threshold: Fraction
) -> DataFrame:
    """Map each `node` to its `root`, the smallest node in its connected component. Roots themselves are omitted."""

    def find_spanning_edges(tile: pa.Table) -> pa.Table:
        node_ids, _, _, adjacency = _verify(tile, threshold)
        labels = np.arange(len(node_ids))
        while not np.array_equal(
            labels,
            next_labels := np.where(adjacency, labels, len(node_ids)).min(axis=1),
        ):
            labels = next_labels[next_labels]
        return pa.table({"node": node_ids, "root": node_ids[labels]}).filter(
            node_ids != node_ids[labels]
        )

    def find_edges(tiles: DataFrame) -> DataFrame:
        return _with_tokens(tiles, nodes).applyInArrow(
            find_spanning_edges, "node bigint, root bigint"
        )

    sizes_df = buckets_df.groupBy("pivot").agg(
        _n_blocks(F.lit(True)).alias("n_blocks"), F.count("*").alias("n_nodes")
    )
    sized_buckets_df = skew_join(buckets_df, sizes_df.filter("n_nodes > 1"), ["pivot"])
    roots_df = connected_components(find_edges(_ring_tiles(sized_buckets_df)))

    # The ring pass already covers every pair in buckets of up to three blocks.
    large_buckets_df = sized_buckets_df.filter("n_blocks > 3").join(
        roots_df, "node", "left"
    )
    large_buckets_df = stage(
        large_buckets_df.select(
            "pivot", "node", "size", F.coalesce("root", "node").alias("group")
        )
    )
    if not large_buckets_df.isEmpty():
        counts_df = large_buckets_df.groupBy("pivot", "group").count()
        largest_components_df = counts_df.groupBy("pivot").agg(
            F.max(F.struct("count", "group"))["group"].alias("main")
        )
        flagged_df = skew_join(
            large_buckets_df, largest_components_df, ["pivot"]
        ).withColumn("settled", F.col("group") == F.col("main"))
        initial_roots_df = roots_df
        roots_df = connected_components(
            roots_df.unionByName(find_edges(_unresolved_tiles(flagged_df)))
        )
        release(initial_roots_df)
    release(large_buckets_df)
    return roots_df


def _n_blocks(condition: Column) -> Column:
    weight = F.greatest(F.lit(BLOCK_TOKENS // BLOCK_NODES), "size")
    return F.ceil(F.sum(F.when(condition, weight).otherwise(0)) / BLOCK_TOKENS)


def _block_id(n_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("pivot", "node"), n_blocks)


def _ring_tiles(buckets_df: DataFrame) -> DataFrame:
    """Assign nodes to tiles that each contain one block of a bucket, the next block and the pivot."""
    n_blocks = F.col("n_blocks")
    node_tiles = F.array_distinct(
        F.array(_block_id(n_blocks), (_block_id(n_blocks) + 1) % n_blocks)
    )
    all_tiles = F.sequence(F.lit(0), n_blocks - 1)
    return buckets_df.select(
        "pivot",
        "node",
        F.when(F.expr("node = pivot"), all_tiles).otherwise(node_tiles).alias("tiles"),
    )


def _unresolved_tiles(buckets_df: DataFrame) -> DataFrame:
    """Assign tiles so that each node not marked `settled` is compared with every node in its bucket."""
    is_resolved = F.col("settled")
    n_unresolved = F.col("n_open")
    n_resolved = F.col("n_settled")
    sizes_df = buckets_df.groupBy("pivot").agg(
        _n_blocks(~is_resolved).alias("n_open"),
        _n_blocks(is_resolved).alias("n_settled"),
    )
    block_id = F.when(is_resolved, n_unresolved + _block_id(n_resolved)).otherwise(
        _block_id(n_unresolved)
    )
    paired_blocks = F.sequence(
        F.lit(0),
        F.when(is_resolved, n_unresolved).otherwise(n_unresolved + n_resolved) - 1,
    )
    tiles = F.transform(
        paired_blocks,
        lambda other: F.greatest("block", other) * n_unresolved
        + F.least("block", other),
    )
    blocks_df = skew_join(
        buckets_df, sizes_df.filter(n_unresolved > 0), ["pivot"]
    ).withColumn("block", block_id)
    return blocks_df.select("pivot", "node", tiles.alias("tiles"))


def _with_tokens(tiles: DataFrame, nodes: DataFrame) -> GroupedData:
    """Join tile assignments with node tokens and group by tile."""
    members_df = tiles.join(nodes, "node").select(
        "pivot", F.explode("tiles").alias("tile"), "node", "size", "tokens"
    )
    return members_df.groupBy("pivot", "tile")


def _verify(
    tile: pa.Table, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return a tile's sorted node IDs and their intersection-size, union-size and adjacency matrices."""
    tile = tile.sort_by("node")
    sizes = tile["size"].to_numpy()
    tokens, offsets = to_bytes(tile["tokens"].combine_chunks())
    _, codes, counts = np.unique(
        tokens.view(np.int64), return_inverse=True, return_counts=True
    )
    is_shared = counts[codes] > 1
    rows = segment_ids(offsets // 8)[is_shared]
    columns = (np.cumsum(counts > 1) - 1)[codes[is_shared]]

    overlaps = np.zeros((len(sizes), len(sizes)), np.int64)
    n_columns = np.count_nonzero(counts > 1)
    for start in range(0, n_columns, _MATRIX_COLUMNS):
        in_chunk = (columns >= start) & (columns < start + _MATRIX_COLUMNS)
        incidence = np.zeros(
            (len(sizes), min(n_columns - start, _MATRIX_COLUMNS)), np.float32
        )
        incidence[rows[in_chunk], columns[in_chunk] - start] = 1
        overlaps += (incidence @ incidence.T).astype(np.int64)
    np.fill_diagonal(overlaps, sizes)
    unions = sizes[:, None] + sizes - overlaps
    return (
        tile["node"].to_numpy(),
        overlaps,
        unions,
        overlaps * threshold.denominator >= unions * threshold.numerator,
    )
