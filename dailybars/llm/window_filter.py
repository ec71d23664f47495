"""A blocked Bloom filter (Putze et al., 2007) over word windows (n-grams), used to find candidate matches in a text.

It has no false negatives, and its size is bounded regardless of the number of windows. As it fills,
only the false positive rate rises, so candidates must be verified with an exact search.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dailybars.llm.arrays import segment_ids, split_batches
from dailybars.llm.documents import prepare_workers, stage, total_bytes
from dailybars.llm.words import (
    PUNCTUATION_TABLE,
    HASH_MULTIPLIER,
    Words,
    marked_runs,
    split_words,
)
from dailybars.runtime.scratch import release

_CELL_BYTES, _BITS_PER_WINDOW = 8, 6
# Gives a false positive rate of about 1 in 50,000 windows.
_FILTER_BYTES_PER_TEXT_BYTE = 4


@dataclass(frozen=True)
class WindowBloomFilter:
    """Each window sets a few bits in one of the 64-bit `cells`. `sizes` lists the window lengths in words."""

    cells: np.ndarray
    sizes: list[int]

    def suspect_runs(self, words: Words) -> Iterator[tuple[int, int, int]]:
        """Return (text index, start, end) for each run of words covered by windows that may be in the filter."""
        covered = np.zeros(len(words.codes), bool)
        for size, starts, hashes in _hash_windows(words, self.sizes):
            cell, mask = _probe(hashes, len(self.cells))
            covered[starts[self.cells[cell] & mask == mask, None] + np.arange(size)] = (
                True
            )
        return marked_runs(covered, words.bounds)


def build_filter(
    items: DataFrame, window_size: Callable[[int], int], max_bytes: int
) -> WindowBloomFilter:
    """Build a filter of at most `max_bytes` from all windows of `window_size(n)` words in each `n`-word `text`."""
    n_cells = max(
        min(total_bytes(items) * _FILTER_BYTES_PER_TEXT_BYTE, max_bytes) // _CELL_BYTES,
        1,
    )

    def compute_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words = split_words(batch["text"], PUNCTUATION_TABLE)
            target_sizes = np.array(
                [window_size(n) for n in np.diff(words.bounds).tolist()]
            )[segment_ids(words.bounds)]
            for size, starts, hashes in _hash_windows(
                words, np.unique(target_sizes).tolist()
            ):
                cell, mask = _probe(hashes[target_sizes[starts] == size], n_cells)
                yield pa.record_batch(
                    {"size": np.full(len(cell), size), "cell": cell, "mask": mask}
                )

    prepare_workers(items.sparkSession)
    probes = stage(
        items.select("text").mapInArrow(
            compute_probes, "size bigint, cell bigint, mask bigint"
        )
    )
    cell_masks = probes.groupBy("cell").agg(F.bit_or("mask").alias("mask")).toArrow()
    sizes = probes.select("size").distinct().toArrow()["size"].to_pylist()
    release(probes)
    cells = np.zeros(n_cells, np.int64)
    cells[cell_masks["cell"].to_numpy()] = cell_masks["mask"].to_numpy()
    return WindowBloomFilter(cells, sizes)


def _hash_windows(
    words: Words, sizes: Iterable[int]
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (size, start indices, hashes) for each window size, skipping windows that cross a text boundary."""
    word_hashes, sizes = words.hashes(), set(sizes)
    words_left = words.bounds[1:][segment_ids(words.bounds)] - np.arange(
        len(word_hashes)
    )
    hashes = np.zeros_like(word_hashes)
    for size in range(1, max(sizes, default=0) + 1):
        hashes = hashes * HASH_MULTIPLIER + np.roll(word_hashes, 1 - size)
        if size in sizes:
            starts = np.flatnonzero(words_left >= size)
            yield size, starts, hashes[starts]


def _probe(hashes: np.ndarray, n_cells: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the cell index and bitmask for each hash."""
    mask = np.zeros_like(hashes)
    for i in range(1, _BITS_PER_WINDOW + 1):
        mask |= np.uint64(1) << (hashes >> 64 - 6 * i & 63)
    return (hashes % n_cells).view(np.int64), mask.view(np.int64)
