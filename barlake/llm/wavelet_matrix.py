"""Wavelet matrix: a self-indexing representation of an integer sequence."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from barlake.llm.texts import lengths_to_offsets

_BLOCK_BITS = 512

# Process full bit planes in chunks that fit in the CPU cache.
_CHUNK_SIZE = 1 << 16


class BitPlane:
    """A bit vector with constant-time rank queries, using one extra counter per 512 bits."""

    def __init__(self, packed: bytes, length: int):
        self.packed, self.length = packed, length
        padded = packed.ljust((length // _BLOCK_BITS + 1) * _BLOCK_BITS // 8, b"\0")
        self._bytes = np.frombuffer(padded, np.uint8)
        self._blocks = self._bytes.view("<u8").reshape(-1, _BLOCK_BITS // 64)
        self._ones_before = lengths_to_offsets(
            np.bitwise_count(self._blocks).sum(axis=1)
        )
        self.zeros = length - int(self._ones_before[-1])

    def bits(self) -> np.ndarray:
        """Unpack all bits into a boolean array."""
        return np.unpackbits(self._bytes, count=self.length, bitorder="little").view(
            bool
        )

    def at(self, positions: np.ndarray) -> np.ndarray:
        """Return the bits at the given positions."""
        return (self._bytes[positions >> 3] >> (positions & 7)) & 1

    def rank(self, bit: np.ndarray | int, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of ``bit`` before each position."""
        block, offset = np.divmod(positions, _BLOCK_BITS)
        prefix_bits = np.clip(
            offset[:, None] - np.arange(0, _BLOCK_BITS, 64), 0, 64
        ).astype(np.uint64)
        popcounts = np.bitwise_count(self._blocks[block] << (64 - prefix_bits))
        ones = self._ones_before[block] + popcounts.sum(axis=1, dtype=np.int64)
        return np.where(bit, ones, positions - ones)

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the occurrence of ``bit`` at each zero-based rank."""
        block_starts = np.arange(len(self._blocks)) * _BLOCK_BITS
        block_ranks = (
            self._ones_before[:-1] if bit else block_starts - self._ones_before[:-1]
        )
        positions = block_starts[np.searchsorted(block_ranks, ranks, side="right") - 1]
        step = _BLOCK_BITS
        while step := step // 2:
            positions += step * (self.rank(bit, positions + step) <= ranks)
        return positions

    def descend(self, bit: np.ndarray | int, positions: np.ndarray) -> np.ndarray:
        """Map positions holding ``bit`` to the next plane, where this plane's zeros come first."""
        return self.rank(bit, positions) + self.zeros * bit


@dataclass(frozen=True, eq=False)
class WaveletMatrix:
    """A symbol sequence stored as bit planes, most significant bit first.

    Each plane is stably partitioned by the bits of the previous one. A symbol's code is its index
    in ``alphabet``, which is sorted by descending frequency. This minimizes the number of planes
    and keeps the upper ones sparse and compressible.
    """

    alphabet: np.ndarray
    planes: Sequence[BitPlane]

    @classmethod
    def of(cls, symbols: np.ndarray) -> "WaveletMatrix":
        """Build a matrix from a sequence of small non-negative integers, such as token IDs."""
        counts = np.bincount(symbols)
        alphabet = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
        symbol_to_code = np.zeros(len(counts), np.min_scalar_type(len(alphabet)))
        symbol_to_code[alphabet] = np.arange(len(alphabet))
        codes, planes = symbol_to_code[symbols], []
        for level in reversed(range(max(len(alphabet) - 1, 1).bit_length())):
            bits = (codes & (1 << level)) != 0
            planes.append(
                BitPlane(np.packbits(bits, bitorder="little").tobytes(), len(bits))
            )
            partitioned = np.empty_like(codes)
            for chunk, positions, target in _stable_partition_moves(bits):
                partitioned[target] = codes[chunk].take(positions)
            codes = partitioned
        return cls(alphabet.astype(symbols.dtype), planes)

    def __len__(self) -> int:
        return self.planes[0].length

    def symbols(self) -> np.ndarray:
        """Decode the full sequence, working from the last plane to the first."""
        codes = np.zeros(len(self), np.min_scalar_type(len(self.alphabet)))
        for level, plane in enumerate(reversed(self.planes)):
            codes[plane.zeros :] |= 1 << level
            restored = np.empty_like(codes)
            for chunk, positions, source in _stable_partition_moves(plane.bits()):
                restored[chunk][positions] = codes[source]
            codes = restored
        return self.alphabet[codes]

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the symbols at the given positions."""
        codes = np.zeros(len(positions), np.int64)
        for plane in self.planes:
            bits = plane.at(positions)
            codes = 2 * codes + bits
            positions = plane.descend(bits, positions)
        return self.alphabet[codes]

    def count(self, symbol: int, start: int = 0, stop: int | None = None) -> int:
        """Count a symbol's occurrences in ``[start, stop)``, by default the full sequence."""
        return len(self._run_of(symbol, start, len(self) if stop is None else stop))

    def occurrences(self, symbol: int) -> np.ndarray:
        """Return the positions of a symbol in ascending order."""
        run = self._run_of(symbol, 0, len(self))
        positions = np.arange(run.start, run.stop)
        for plane, bit in reversed(self._path_of(symbol) if run else []):
            positions = plane.select(bit, positions - plane.zeros * bit)
        return positions

    def _run_of(self, symbol: int, start: int, stop: int) -> range:
        """Map a symbol's occurrences in ``[start, stop)`` to their range after the last plane."""
        if symbol not in self._codes:
            return range(0)
        bounds = np.array([start, stop])
        for plane, bit in self._path_of(symbol):
            bounds = plane.descend(bit, bounds)
        return range(*bounds)

    def _path_of(self, symbol: int) -> list[tuple[BitPlane, int]]:
        bits = format(self._codes[symbol], f"0{len(self.planes)}b")
        return list(zip(self.planes, map(int, bits)))

    @cached_property
    def _codes(self) -> dict[int, int]:
        return {symbol: code for code, symbol in enumerate(self.alphabet.tolist())}


def _stable_partition_moves(
    bits: np.ndarray,
) -> Iterator[tuple[slice, np.ndarray, slice]]:
    """Yield (chunk, positions in chunk, target slice) moves for a stable partition, zeros first."""
    offset = 0
    for mask in (~bits, bits):
        for start in range(0, len(bits), _CHUNK_SIZE):
            chunk = slice(start, start + _CHUNK_SIZE)
            positions = np.flatnonzero(mask[chunk])
            yield chunk, positions, slice(offset, offset + len(positions))
            offset += len(positions)
