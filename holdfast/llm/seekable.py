"""Reader and writer for the Zstandard seekable format: independent frames followed by a seek table of their sizes.

The seek table is stored in a skippable frame, so any Zstandard tool can still decompress the file sequentially.
"""

from __future__ import annotations

import struct
from itertools import accumulate

import pyarrow as pa
import zstandard

# Magic numbers and little-endian layouts defined by the format specification.
SKIPPABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
_HEADER_FORMAT = "<II"
_ENTRY_FORMAT = "<II"
_ENTRY_WITH_CHECKSUM_FORMAT = "<II4x"
_FOOTER_FORMAT = "<IBI"
_CHECKSUM_FLAG = 0x80


class FrameWriter:
    """Appends compressed frames to a stream, each with its own checksum."""

    def __init__(self, stream: pa.NativeFile, level: int):
        self._stream = stream
        self._compressor = zstandard.ZstdCompressor(level=level, write_checksum=True)
        self._entries: list[bytes] = []

    def add(self, content: bytes) -> int:
        """Compress and write one frame, and return its index."""
        frame = self._compressor.compress(content)
        self._stream.write(frame)
        self._entries.append(struct.pack(_ENTRY_FORMAT, len(frame), len(content)))
        return len(self._entries) - 1

    def finish(self) -> None:
        """Append the seek table."""
        seek_table = b"".join(self._entries) + struct.pack(
            _FOOTER_FORMAT, len(self._entries), 0, SEEKABLE_MAGIC
        )
        self._stream.write(
            struct.pack(_HEADER_FORMAT, SKIPPABLE_MAGIC, len(seek_table)) + seek_table
        )


class FrameReader:
    """Provides random access to a file's frames using its trailing seek table."""

    def __init__(self, file: pa.NativeFile):
        footer_size = struct.calcsize(_FOOTER_FORMAT)
        footer_offset = max(file.size() - footer_size, 0)
        num_frames, flags, magic = struct.unpack(
            _FOOTER_FORMAT, file.read_at(footer_size, footer_offset).ljust(footer_size)
        )
        if magic != SEEKABLE_MAGIC:
            raise ValueError(
                "The file does not end with a seek table; it may be cut off."
            )
        entry_format = (
            _ENTRY_WITH_CHECKSUM_FORMAT if flags & _CHECKSUM_FLAG else _ENTRY_FORMAT
        )
        table_size = num_frames * struct.calcsize(entry_format)
        entries = struct.iter_unpack(
            entry_format, file.read_at(table_size, footer_offset - table_size)
        )
        self._offsets = list(
            accumulate((compressed_size for compressed_size, _ in entries), initial=0)
        )
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()

    def content(self, frame_index: int) -> bytes:
        """Read and decompress only the requested frame."""
        start = self._offsets[frame_index]
        end = self._offsets[frame_index + 1]
        return self._decompressor.decompress(self._file.read_at(end - start, start))
