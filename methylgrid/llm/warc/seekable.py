"""The Zstandard seekable format: independent frames followed by a seek table in a skippable frame.

Any Zstandard decoder can read such a file sequentially. The seek table also allows random access,
so a reader can fetch and decompress a single frame.
"""

from __future__ import annotations

import struct
from itertools import accumulate
from typing import BinaryIO

import pyarrow as pa
import xxhash
import zstandard

# Magic numbers, checksum flag and struct layouts defined by the format specification.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_CHECKSUM_FLAG = 0x80
_HEADER_FORMAT = "<II"
_ENTRY_FORMAT = "<III"
_FOOTER_FORMAT = "<IBI"


class FrameWriter:
    """Writes compressed frames to a stream, followed by the seek table on :meth:`finish`."""

    def __init__(self, stream: BinaryIO, level: int) -> None:
        self._stream = stream
        self._compressor = zstandard.ZstdCompressor(level=level)
        self._entries: list[bytes] = []

    def write(self, content: bytes) -> int:
        """Compress ``content``, append it as a frame and return the frame index."""
        frame = self._compressor.compress(content)
        self._stream.write(frame)
        self._entries.append(
            struct.pack(_ENTRY_FORMAT, len(frame), len(content), _checksum(content))
        )
        return len(self._entries) - 1

    def finish(self) -> None:
        """Write the seek table."""
        footer = struct.pack(
            _FOOTER_FORMAT, len(self._entries), _CHECKSUM_FLAG, _SEEKABLE_MAGIC
        )
        seek_table = b"".join([*self._entries, footer])
        self._stream.write(
            struct.pack(_HEADER_FORMAT, _SKIPPABLE_MAGIC, len(seek_table)) + seek_table
        )


class FrameReader:
    """Reads individual frames from an open file. Raises ``ValueError`` on corrupt data."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._file = file
        footer_offset = file.size() - struct.calcsize(_FOOTER_FORMAT)
        if footer_offset < 0:
            raise ValueError("The file is too short to hold a seek table.")
        footer = file.read_at(file.size() - footer_offset, footer_offset)
        n_frames, flags, magic = struct.unpack(_FOOTER_FORMAT, footer)
        table_size = n_frames * struct.calcsize(_ENTRY_FORMAT)
        if (flags, magic) != (
            _CHECKSUM_FLAG,
            _SEEKABLE_MAGIC,
        ) or table_size > footer_offset:
            raise ValueError("The file does not end in a seek table with checksums.")
        seek_table = file.read_at(table_size, footer_offset - table_size)
        self._entries = list(struct.iter_unpack(_ENTRY_FORMAT, seek_table))
        self._starts = list(
            accumulate((entry[0] for entry in self._entries), initial=0)
        )

    def read(self, frame_index: int) -> bytes:
        """Decompress one frame, verify its checksum and return its content."""
        compressed_size, decompressed_size, checksum = self._entries[frame_index]
        frame = self._file.read_at(compressed_size, self._starts[frame_index])
        try:
            content = zstandard.decompress(frame, decompressed_size)
        except zstandard.ZstdError as error:
            raise ValueError(f"Frame {frame_index} is damaged: {error}") from error
        if _checksum(content) != checksum:
            raise ValueError(f"Frame {frame_index} is damaged: its checksum differs.")
        return content


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF
