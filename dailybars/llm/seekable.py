"""The Zstandard seekable format: independent frames followed by a seek table of their sizes and checksums.

The seek table and metadata are stored in skippable frames, so a standard decompressor can read the full content.
"""

import struct

import numpy as np
import pyarrow as pa
import xxhash
import zstandard

from dailybars.errors import InputError
from dailybars.llm.arrays import sizes_to_offsets

# Magic numbers and struct layouts from the format specification.
_NOTE_MAGIC = 0x184D2A50
_TABLE_MAGIC = 0x184D2A5E
_FOOTER_MAGIC = 0x8F92EAB1
_HAS_CHECKSUMS = 0x80
_SKIPPABLE = struct.Struct("<II")
_ENTRY = struct.Struct("<III")
_FOOTER = struct.Struct("<IBI")


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF


def _skippable_frame(magic: int, content: bytes) -> bytes:
    return _SKIPPABLE.pack(magic, len(content)) + content


class SeekableWriter:
    """Compresses a byte stream into frames of `frame_bytes` uncompressed bytes."""

    def __init__(self, stream: pa.NativeFile, frame_bytes: int):
        self._stream = stream
        self._frame_bytes = frame_bytes
        self._compressor = zstandard.ZstdCompressor(write_checksum=True)
        self._pending, self._entries = bytearray(), []

    def write(self, content: bytes) -> None:
        self._pending += content
        while len(self._pending) >= self._frame_bytes:
            self._flush()

    def finish(self, metadata: bytes) -> None:
        """Flush buffered content, then append the metadata frame and the seek table."""
        if self._pending:
            self._flush()
        self._append(
            _skippable_frame(_NOTE_MAGIC, self._compressor.compress(metadata)), b""
        )
        footer = _FOOTER.pack(len(self._entries), _HAS_CHECKSUMS, _FOOTER_MAGIC)
        self._stream.write(
            _skippable_frame(_TABLE_MAGIC, b"".join(self._entries) + footer)
        )

    def _flush(self) -> None:
        content = self._pending[: self._frame_bytes]
        del self._pending[: self._frame_bytes]
        self._append(self._compressor.compress(content), content)

    def _append(self, frame: bytes, content: bytes) -> None:
        self._stream.write(frame)
        self._entries.append(_ENTRY.pack(len(frame), len(content), _checksum(content)))


class SeekableReader:
    """Reads byte ranges, decompressing only the frames they overlap. Raises `InputError` on corrupt data."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        table_end = file.size() - _FOOTER.size
        n_frames, flags, magic = (
            _FOOTER.unpack(file.read_at(_FOOTER.size, table_end))
            if table_end > 0
            else (0, 0, 0)
        )
        table_start = table_end - n_frames * _ENTRY.size
        if (flags, magic) != (_HAS_CHECKSUMS, _FOOTER_MAGIC) or table_start < 0:
            raise InputError("The file does not end in a seek table")
        compressed_sizes, content_sizes, self._checksums = (
            np.frombuffer(file.read_at(table_end - table_start, table_start), "<u4")
            .reshape(n_frames, 3)
            .T
        )
        self._file_bounds = sizes_to_offsets(compressed_sizes).tolist()
        self._bounds = sizes_to_offsets(content_sizes)
        self._last_read = (-1, b"")

    def note(self) -> bytes:
        return self._decompress(
            self._stored(len(self._checksums) - 1)[_SKIPPABLE.size :]
        )

    def read(self, start: int, stop: int) -> bytes:
        parts = []
        for frame_index in range(
            self._bounds.searchsorted(start, "right") - 1,
            self._bounds.searchsorted(stop),
        ):
            offset = self._bounds[frame_index]
            parts.append(
                self._frame(frame_index)[max(start - offset, 0) : stop - offset]
            )
        return b"".join(parts)

    def _frame(self, frame_index: int) -> bytes:
        if self._last_read[0] != frame_index:
            content = self._decompress(self._stored(frame_index))
            if _checksum(content) != self._checksums[frame_index]:
                raise InputError(f"Frame {frame_index} does not match its checksum")
            self._last_read = (frame_index, content)
        return self._last_read[1]

    def _stored(self, frame_index: int) -> bytes:
        start, stop = self._file_bounds[frame_index : frame_index + 2]
        return self._file.read_at(stop - start, start)

    def _decompress(self, frame: bytes) -> bytes:
        try:
            return self._decompressor.decompress(frame)
        except zstandard.ZstdError as error:
            raise InputError(f"A frame is damaged: {error}") from error
