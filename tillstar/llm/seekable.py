"""Read and write the Zstandard seekable format: independent frames followed by a seek table.

The seek table stores the frame sizes in a skippable frame, so any Zstandard decoder can read the
file as a regular stream.
"""

import os
import struct
from itertools import accumulate
from typing import BinaryIO

import zstandard

# Magic numbers, and struct layouts for the seek table's frame header, entries (compressed and
# uncompressed size) and footer (frame count, flags, magic number).
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_HEADER, _ENTRY, _FOOTER = "<II", "<II", "<IBI"
_ENTRIES_HAVE_CHECKSUMS = 0x80


class SeekableWriter:
    """Buffers records into frames of up to ``frame_bytes``; a larger record gets its own frame."""

    def __init__(self, file: BinaryIO, frame_bytes: int, level: int = 3):
        self.file, self.frame_bytes = file, frame_bytes
        self.compressor = zstandard.ZstdCompressor(level, write_checksum=True)
        self.pending, self.entries = bytearray(), []

    def add(self, record: bytes) -> tuple[int, int]:
        """Append a record and return its frame index and uncompressed offset within that frame."""
        if len(self.pending) + len(record) > self.frame_bytes:
            self._end_frame()
        self.pending += record
        return len(self.entries), len(self.pending) - len(record)

    def finish(self) -> None:
        """Write the last frame and the seek table."""
        self._end_frame()
        seek_table = b"".join(self.entries) + struct.pack(
            _FOOTER, len(self.entries), 0, _SEEKABLE_MAGIC
        )
        self.file.write(
            struct.pack(_HEADER, _SKIPPABLE_MAGIC, len(seek_table)) + seek_table
        )

    def _end_frame(self) -> None:
        if self.pending:
            frame = self.compressor.compress(self.pending)
            self.file.write(frame)
            self.entries.append(struct.pack(_ENTRY, len(frame), len(self.pending)))
            self.pending.clear()


class SeekableReader:
    """Provides random access to frames using the seek table at the end of the file."""

    def __init__(self, file: BinaryIO):
        self.file = file
        self.decompressor = zstandard.ZstdDecompressor()
        footer_size = struct.calcsize(_FOOTER)
        file.seek(-footer_size, os.SEEK_END)
        num_frames, flags, magic = struct.unpack(_FOOTER, file.read(footer_size))
        if magic != _SEEKABLE_MAGIC:
            raise ValueError("the file does not end with a seek table")
        entry = struct.Struct(
            f"{_ENTRY}4x" if flags & _ENTRIES_HAVE_CHECKSUMS else _ENTRY
        )
        file.seek(-footer_size - num_frames * entry.size, os.SEEK_END)
        compressed_sizes = (
            size for size, _ in entry.iter_unpack(file.read(num_frames * entry.size))
        )
        self.starts = list(accumulate(compressed_sizes, initial=0))

    def frame(self, index: int) -> bytes:
        """Read and decompress one frame. A corrupt frame fails its checksum and raises an error."""
        self.file.seek(self.starts[index])
        size = self.starts[index + 1] - self.starts[index]
        return self.decompressor.decompress(self.file.read(size))
