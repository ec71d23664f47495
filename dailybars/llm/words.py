"""Vectorised word tokenisation for batches of texts."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from dailybars.llm.arrays import sizes_to_offsets, to_binary, to_bytes

# An odd constant with well-mixed bits (2**64 over the golden ratio), for combining hashes in order.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _make_translation_table(separators: bytes) -> bytes:
    return bytes.maketrans(separators, b" " * len(separators)).lower()


# Translation tables that lowercase A-Z and map separators to spaces. Non-ASCII characters are never separators.
WHITESPACE_TABLE = _make_translation_table(b" \t\n\v\f\r")
PUNCTUATION_TABLE = _make_translation_table(
    bytes(code for code in range(128) if not chr(code).isalnum())
)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words for a batch of texts. Text `i` is `vocabulary[codes[bounds[i]:bounds[i + 1]]]`."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across batches."""
        vocab_hashes = map(
            xxhash.xxh3_64_intdigest, self.vocabulary.to_numpy(zero_copy_only=False)
        )
        return np.fromiter(vocab_hashes, np.uint64, len(self.vocabulary))[self.codes]


def word_offsets(
    normalised: bytes, text_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end byte offsets of the space-separated words in normalised texts."""
    in_word = np.frombuffer(b" " + normalised + b" ", np.uint8) != ord(" ")
    prev_in_word = in_word[:-1]
    next_in_word = in_word[1:]
    is_boundary = prev_in_word != next_in_word
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary & next_in_word), np.flatnonzero(
        is_boundary & prev_in_word
    )


def marked_runs(
    mask: np.ndarray, bounds: np.ndarray, min_length: int = 1
) -> Iterator[tuple[int, int, int]]:
    """Return (text index, start, end) for each run of at least `min_length` words set in `mask` within one text."""
    starts, ends = word_offsets(
        np.where(mask, ord("w"), ord(" ")).astype(np.uint8).tobytes(), bounds
    )
    starts, ends = (offsets[ends - starts >= min_length] for offsets in (starts, ends))
    return zip(
        (np.searchsorted(bounds, starts, "right") - 1).tolist(),
        starts.tolist(),
        ends.tolist(),
    )


def split_words(texts: pa.Array, translation_table: bytes) -> Words:
    """Lowercase A-Z and split into words using `WHITESPACE_TABLE` or `PUNCTUATION_TABLE`. Null texts have no words."""
    data, text_offsets = to_bytes(texts)
    normalised = data.tobytes().translate(translation_table)
    starts, ends = word_offsets(normalised, text_offsets)
    word_bytes = np.frombuffer(normalised.translate(None, b" "), np.uint8)
    encoded = to_binary(word_bytes, sizes_to_offsets(ends - starts)).dictionary_encode()
    return Words(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        np.searchsorted(starts, text_offsets),
    )
