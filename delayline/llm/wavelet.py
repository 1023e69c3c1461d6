"""Wavelet matrix for querying a sequence of ids without decoding it.

Based on "The wavelet matrix" (Information Systems 47, 2015). There is one plane per bit, and
between planes the ids are stably partitioned by that bit, zeros first. Ids are remapped to codes
by descending frequency, which makes the first planes sparse and highly compressible.
"""

from collections.abc import Iterator

import numpy as np

_BLOCK_BITS = 512
_WORD_STARTS = np.arange(0, _BLOCK_BITS, 64)
_LOW_BIT_MASKS = np.array([(1 << n_bits) - 1 for n_bits in range(65)], np.uint64)
_CHUNK_SIZE = 1 << 16


class BitPlane:
    """Packed bit vector with a cumulative popcount per 512-bit block for rank and select."""

    def __init__(self, packed: bytes, length: int):
        n_blocks = length // _BLOCK_BITS + 1
        self.packed = packed.ljust(n_blocks * _BLOCK_BITS // 8, b"\0")
        self.length = length
        self._words = np.frombuffer(self.packed, "<u8").reshape(n_blocks, -1)
        popcounts = np.bitwise_count(self._words).sum(axis=1, dtype=np.int64)
        self._ones_before = np.cumsum(popcounts) - popcounts
        self.zeros = length - int(popcounts.sum())

    def get(self, positions: np.ndarray) -> np.ndarray:
        """Return the bit at each position."""
        return (
            np.frombuffer(self.packed, np.uint8)[positions >> 3] >> (positions & 7)
        ) & 1

    def rank(self, bit: np.ndarray | int, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of ``bit`` before each position."""
        block, bit_offsets = np.divmod(positions, _BLOCK_BITS)
        masked_words = self._words[block] & _LOW_BIT_MASKS.take(
            bit_offsets[:, None] - _WORD_STARTS, mode="clip"
        )
        ones = self._ones_before[block] + np.bitwise_count(masked_words).sum(
            axis=1, dtype=np.int64
        )
        return np.where(bit, ones, positions - ones)

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the occurrence of ``bit`` at each zero-based rank in ``ranks``."""
        block_starts = np.arange(len(self._words)) * _BLOCK_BITS
        block_ranks = self._ones_before if bit else block_starts - self._ones_before
        positions = block_starts[np.searchsorted(block_ranks, ranks, "right") - 1]
        step = _BLOCK_BITS
        while step := step // 2:
            positions += step * (self.rank(bit, positions + step) <= ranks)
        return positions

    def follow(self, bit: np.ndarray | int, positions: np.ndarray) -> np.ndarray:
        """Map positions with the given ``bit`` to their positions in the next plane."""
        return self.rank(bit, positions) + bit * self.zeros

    def moves(self) -> Iterator[tuple[np.ndarray, slice]]:
        """Yield the full ``follow`` mapping in chunks of (positions, slice of the next plane)."""
        packed = np.frombuffer(self.packed, np.uint8)
        bits = np.unpackbits(packed, count=self.length, bitorder="little").view(bool)
        write_offsets = [0, self.zeros]
        for start in range(0, self.length, _CHUNK_SIZE):
            is_set = bits[start : start + _CHUNK_SIZE]
            for bit, mask in enumerate([~is_set, is_set]):
                positions = np.flatnonzero(mask)
                positions += start
                yield positions, slice(
                    write_offsets[bit], write_offsets[bit] + len(positions)
                )
                write_offsets[bit] += len(positions)


class WaveletMatrix:
    """A non-empty id sequence stored as an ``alphabet`` and ``planes``, most significant bit first."""

    def __init__(self, alphabet: np.ndarray, planes: list[BitPlane]):
        self.alphabet, self.planes = alphabet, planes
        self.length = planes[0].length

    @classmethod
    def build(cls, ids: np.ndarray) -> "WaveletMatrix":
        """Build a wavelet matrix from a sequence of non-negative ids."""
        n_bins = int(ids.max()) + 1
        chunks = np.array_split(ids, len(ids) // (16 * _CHUNK_SIZE) + 1)
        counts = sum(np.bincount(chunk, minlength=n_bins) for chunk in chunks)
        alphabet = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
        id_to_code = np.zeros(len(counts), np.min_scalar_type(len(alphabet)))
        id_to_code[alphabet] = np.arange(len(alphabet))
        codes, planes = id_to_code[ids], []
        buffer = np.empty_like(codes)
        for level in reversed(range(max(len(alphabet) - 1, 1).bit_length())):
            packed = np.packbits(codes & (1 << level) != 0, bitorder="little")
            planes.append(BitPlane(packed.tobytes(), len(ids)))
            for positions, next_slice in planes[-1].moves():
                buffer[next_slice] = codes.take(positions)
            codes, buffer = buffer, codes
        return cls(alphabet.astype("<i4"), planes)

    def decode(self) -> np.ndarray:
        """Decode the full sequence of ids."""
        codes = np.zeros(self.length, np.min_scalar_type(len(self.alphabet)))
        buffer = np.empty_like(codes)
        for level, plane in enumerate(reversed(self.planes)):
            codes[plane.zeros :] |= 1 << level
            for positions, next_slice in plane.moves():
                buffer[positions] = codes[next_slice]
            codes, buffer = buffer, codes
        return self.alphabet[codes]

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the id at each position."""
        codes = np.zeros_like(positions)
        for plane in self.planes:
            bits = plane.get(positions)
            codes = 2 * codes + bits
            positions = plane.follow(bits, positions)
        return self.alphabet[codes]

    def count(self, token: int, start: int = 0, stop: int | None = None) -> int:
        """Count the occurrences of ``token`` in the position range ``[start, stop)``."""
        return len(self._final_run(token, start, self.length if stop is None else stop))

    def locate(self, token: int) -> Iterator[np.ndarray]:
        """Yield the positions of ``token`` in ascending order, in chunks of bounded size."""
        final_range = self._final_run(token, 0, self.length)
        for start in final_range[::_CHUNK_SIZE]:
            positions = np.arange(start, min(start + _CHUNK_SIZE, final_range.stop))
            for plane, bit in reversed(self._path(token)):
                positions = plane.select(bit, positions - bit * plane.zeros)
            yield positions

    def _path(self, token: int) -> list[tuple[BitPlane, int]]:
        code = int(np.argmax(self.alphabet == token))
        levels = reversed(range(len(self.planes)))
        return [(plane, code >> level & 1) for plane, level in zip(self.planes, levels)]

    def _final_run(self, token: int, start: int, stop: int) -> range:
        """Map a token's occurrences in ``[start, stop)`` to their range after the last plane."""
        if token not in self.alphabet:
            return range(0)
        bounds = np.array([start, stop])
        for plane, bit in self._path(token):
            bounds = plane.follow(bit, bounds)
        return range(*bounds)
