"""Encode texts with a public tokenizer, caching the token ids of words on each worker."""

import os
from collections.abc import Sequence
from functools import cached_property
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from dailybars.llm.arrays import sizes_to_offsets, to_binary, to_bytes

ID_TYPE = np.dtype("<u4")

# These limits keep the cache to about 100 MB per worker.
_MAX_REMEMBERED = 600_000
_MAX_REMEMBERED_BYTES = 40
_SEGMENTS_PER_CALL = 500
_MARKER = " ~"
_PROBE_TEXT = "It's 12.5,  said Zoë.\n\n\tDon't re-run e.g. «this», 中文 ! end. \n"


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to the `TOKENIZER_DIR` environment variable."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"]) / name)


class Encoder:
    """Produces exactly the ids of `Tokenizer.encode(text, add_special_tokens=False)`, followed by `end_id`.

    The tokenizer definition is serialized with the encoder, so executors do not need the file. Most tokenizers
    never merge across word boundaries, so texts are split there and each distinct segment is encoded once.
    If splitting changes the ids of a probe text, the encoder falls back to encoding whole texts.

    With `special_tokens_as_text`, special tokens in the input are encoded as ordinary text, so the input
    cannot inject an end-of-document token.
    """

    def __init__(
        self, tokenizer_path: str, end_id: int, special_tokens_as_text: bool = False
    ):
        self._definition = Path(tokenizer_path).read_text(encoding="utf-8")
        self._remembered: dict[bytes, bytes] = {}
        self.end_id = end_id
        self.special_tokens_as_text = special_tokens_as_text

    def __getstate__(self) -> dict:
        """Pickle only the settings; each worker builds its own tokenizer and cache."""
        settings = {
            name: getattr(self, name)
            for name in ("_definition", "end_id", "special_tokens_as_text")
        }
        return {**settings, "_remembered": {}}

    @cached_property
    def narrowest_type(self) -> np.dtype:
        """The smallest unsigned dtype, 16-bit or 32-bit, that holds every token id."""
        return (
            np.dtype("<u2")
            if max(*self._tokenizer.get_vocab().values(), self.end_id) < 1 << 16
            else ID_TYPE
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offsets. A null text is treated as empty."""
        ids, offsets = self._encode(texts, self._cuts_at_words)
        return np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = self.special_tokens_as_text
        return tokenizer

    @cached_property
    def _cuts_at_words(self) -> bool:
        ids_match = np.array_equal(
            *(
                self._encode(pa.array([_PROBE_TEXT]), split_words)[0]
                for split_words in (True, False)
            )
        )
        self._remembered.clear()
        return ids_match

    def _encode(
        self, texts: pa.Array, split_words: bool
    ) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = to_bytes(texts)
        is_boundary = _word_ends(data) if split_words else np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = True
        segment_offsets = np.flatnonzero(is_boundary)
        segments = to_binary(data, segment_offsets).dictionary_encode()
        encoded_segments = self._segment_ids(
            segments.dictionary.to_numpy(zero_copy_only=False).tolist(), split_words
        )
        ids, offsets = to_bytes(
            pa.array(encoded_segments, pa.large_binary()).take(segments.indices)
        )
        return (
            ids.view(ID_TYPE),
            offsets[np.searchsorted(segment_offsets, text_offsets)] // ID_TYPE.itemsize,
        )

    def _segment_ids(self, segments: list[bytes], split_words: bool) -> list[bytes]:
        cache = self._remembered
        results = list(map(cache.get, segments))
        word_misses = {}
        other_misses = {}
        for index in [index for index, ids in enumerate(results) if ids is None]:
            text = segments[index].decode(errors="replace")
            (
                word_misses
                if split_words and text[0] == " " and text[1:].isalnum()
                else other_misses
            )[index] = text
        for misses, encode in (
            (word_misses, self._encode_words),
            (other_misses, self._encode_each),
        ):
            batches = (
                to_binary(*encode(texts))
                for texts in batched(misses.values(), _SEGMENTS_PER_CALL)
            )
            for index, ids in zip(
                misses,
                chain.from_iterable(
                    batch.to_numpy(zero_copy_only=False) for batch in batches
                ),
            ):
                results[index] = ids
                if len(segments[index]) <= _MAX_REMEMBERED_BYTES:
                    cache[segments[index]] = ids
        if len(cache) > _MAX_REMEMBERED:
            # Evict the newest entries, since frequent words tend to be cached first.
            for _ in range(len(cache) - _MAX_REMEMBERED * 3 // 4):
                cache.popitem()
        return results

    def _encode_each(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        id_lists = [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                list(texts), add_special_tokens=False
            )
        ]
        return np.fromiter(chain.from_iterable(id_lists), ID_TYPE), sizes_to_offsets(
            list(map(len, id_lists))
        )

    def _encode_words(self, words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode the words as one marker-delimited text, since per-text overhead costs as much as encoding a word."""
        ids, _ = self._encode_each([_MARKER.join(words) + _MARKER])
        marker_positions = np.flatnonzero(ids == ids[-1:])
        if len(marker_positions) != len(words):
            return self._encode_each(words)
        return np.delete(ids, marker_positions), np.append(
            0, marker_positions - np.arange(len(marker_positions))
        )


def _word_ends(data: np.ndarray) -> np.ndarray:
    """Return a mask of offsets where a space or newline follows a visible character, or `.` or `,` follows a letter."""
    is_word_end = np.zeros(len(data) + 1, bool)
    second_last_byte = data[:-2]
    last_byte = data[1:-1]
    next_byte = data[2:]
    # In UTF-8, every non-ASCII whitespace character has one of these as its second-last byte.
    maybe_whitespace = (
        (second_last_byte == 0xC2)
        | (second_last_byte == 0x9A)
        | (second_last_byte >> 1 == 0x40)
    )
    is_visible = (last_byte > ord(" ")) & ((last_byte < 0x7F) | ~maybe_whitespace)
    is_letter = (last_byte | 0x20) - np.uint8(ord("a")) < 26
    is_word_end[2:-1] = is_visible & (
        (next_byte == ord(" ")) | (next_byte == ord("\n"))
    )
    is_word_end[2:-1] |= is_letter & ((next_byte == ord(".")) | (next_byte == ord(",")))
    return is_word_end
