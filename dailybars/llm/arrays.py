"""Moving between Arrow columns and NumPy arrays inside tasks, a bounded number of bytes at a time."""

import math
import sys
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The working arrays of a task are some twenty times the size of the text they describe.
SLICE_BYTES = 2 << 20
_CACHE_LINE_BYTES = 64


def slice_by_bytes(values: pa.Array) -> list[slice]:
    """Consecutive ranges of strings that hold at most `SLICE_BYTES`, not counting their last string."""
    sizes = pc.binary_length(values).fill_null(0).to_numpy()
    firsts = np.flatnonzero(
        np.diff(sizes_to_offsets(sizes)[:-1] // SLICE_BYTES, prepend=-1)
    )
    return [
        slice(start, stop) for start, stop in pairwise([*firsts.tolist(), len(values)])
    ]


def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows, cut by the size of their `text`."""
    for batch in batches:
        for rows in slice_by_bytes(batch["text"]):
            yield batch[rows]


def to_record_batches(
    rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Gather rows into batches of about `SLICE_BYTES`."""
    pending, size = [], 0
    for row in rows:
        pending.append(row)
        size += sum(map(sys.getsizeof, row))
        if size >= SLICE_BYTES:
            yield pa.record_batch(list(zip(*pending)), schema)
            pending, size = [], 0
    if pending:
        yield pa.record_batch(list(zip(*pending)), schema)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where consecutive parts of these sizes start, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def segment_ids(bounds: np.ndarray) -> np.ndarray:
    """For every element between the bounds, the number of its part."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def to_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all strings end to end, and each string's bounds in them. A null is empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_binary(elements: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The raw bytes of the elements between each two bounds, as a binary column that shares their memory."""
    offsets = pa.array(bounds * elements.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, offsets, pa.py_buffer(elements)]
    )


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Like `np.unique`, but by sorting, which is several times faster for integers."""
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def lookup_indices(
    values: np.ndarray | pa.Array, known: np.ndarray | pa.Array
) -> np.ndarray:
    """Where each value stands among the known ones, or -1."""
    return (
        pc.index_in(pa.array(values), value_set=pa.array(known))
        .fill_null(-1)
        .to_numpy()
    )


def aligned_zeros(shape: tuple[int, ...], dtype: np.dtype) -> np.ndarray:
    """Zeros that start on a cache line, so that a row of 64 bytes costs one fetch from memory and not two."""
    size = math.prod(shape) * np.dtype(dtype).itemsize
    room = np.zeros(size + _CACHE_LINE_BYTES, np.uint8)
    start = -room.ctypes.data % _CACHE_LINE_BYTES
    return room[start : start + size].view(dtype).reshape(shape)


def scatter_add_rows(table: np.ndarray, slots: np.ndarray, rows: np.ndarray) -> None:
    """Add `rows[i]` to `table[slot]` for every slot in `slots[:, i]`. Both are float32, of an even width."""
    # NumPy scatters one number at a time, so two travel together as a complex one.
    pairs = table.view(np.complex64).ravel()
    columns = rows.view(np.complex64).T.copy()
    for starts in slots * len(columns):
        # The first column fetches the table's rows from memory, and the others find them in the cache.
        for offset, column in enumerate(columns):
            np.add.at(pairs[offset:], starts, column)
