"""The Zstandard seekable format: independent frames followed by a seek table of their sizes.

The seek table is a skippable frame, so any Zstandard tool can decompress the file as one stream.
"""

import os
import struct
from collections.abc import Iterable
from itertools import accumulate
from typing import BinaryIO

import xxhash
import zstandard

# Struct layouts and magic numbers from the format specification.
_HEADER, _ENTRY, _FOOTER = "<II", "<III", "<IBI"
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_HAS_CHECKSUMS = 0x80


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF


def pack_frames(contents: Iterable[bytes], level: int = 3) -> bytes:
    """Compress each item of ``contents`` into its own frame and append the seek table."""
    compressor = zstandard.ZstdCompressor(level=level)
    frames, entries = [], []
    for content in contents:
        frames.append(compressor.compress(content))
        entries.append(
            struct.pack(_ENTRY, len(frames[-1]), len(content), _checksum(content))
        )
    seek_table = b"".join(entries) + struct.pack(
        _FOOTER, len(entries), _HAS_CHECKSUMS, _SEEKABLE_MAGIC
    )
    return b"".join(
        [*frames, struct.pack(_HEADER, _SKIPPABLE_MAGIC, len(seek_table)), seek_table]
    )


class FrameReader:
    """Random-access reader for ``pack_frames`` output. Frames are read and verified on demand."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        footer_size = struct.calcsize(_FOOTER)
        entry_size = struct.calcsize(_ENTRY)
        stream.seek(-footer_size, os.SEEK_END)
        num_frames, descriptor, magic = struct.unpack(_FOOTER, stream.read(footer_size))
        if (descriptor, magic) != (_HAS_CHECKSUMS, _SEEKABLE_MAGIC):
            raise ValueError("The file does not end in a seek table with checksums.")
        stream.seek(-footer_size - num_frames * entry_size, os.SEEK_END)
        self._entries = list(
            struct.iter_unpack(_ENTRY, stream.read(num_frames * entry_size))
        )
        self._starts = [
            0,
            *accumulate(compressed_size for compressed_size, _, _ in self._entries),
        ]

    def __len__(self) -> int:
        return len(self._entries)

    def __getitem__(self, index: int) -> bytes:
        compressed_size, decompressed_size, checksum = self._entries[index]
        self._stream.seek(self._starts[index])
        content = zstandard.decompress(
            self._stream.read(compressed_size), decompressed_size
        )
        if _checksum(content) != checksum:
            raise ValueError(f"Frame {index} is damaged.")
        return content
