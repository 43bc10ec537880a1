"""The wavelet matrix of Claude, Navarro and Ordóñez (2015), for one shard of token ids.

Plane 0 holds the most significant bit of every id. Each subsequent plane holds the next bit, after
a stable sort of the ids by the previous bit. The planes use as many bits as the ids themselves, and
their rank and select operations support access, counting and lookup in one step per plane.
"""

from __future__ import annotations

import numpy as np

from profilecast.llm.arrays import lengths_to_offsets


class BitPlane:
    """A bit vector packed into 64-bit words, with a rank directory of cumulative popcounts."""

    def __init__(self, words: np.ndarray, size: int):
        self.words = words
        self._ones = lengths_to_offsets(np.bitwise_count(words))
        self.zeros = size - int(self._ones[-1])

    def bits(self, positions: np.ndarray) -> np.ndarray:
        return (
            self.words[positions >> 6] >> (positions & 63).astype(np.uint64) & 1
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        return self._ones[positions >> 6] + _popcount_below(
            self.words[positions >> 6], positions & 63
        )

    def select(self, bit: bool, ranks: np.ndarray) -> np.ndarray:
        """Return the positions of the occurrences of ``bit`` at the given zero-based ``ranks``."""
        prefix_counts = (
            self._ones if bit else 64 * np.arange(len(self._ones)) - self._ones
        )
        word_indices = np.searchsorted(prefix_counts, ranks, side="right") - 1
        words = self.words[word_indices] if bit else ~self.words[word_indices]
        ranks = ranks - prefix_counts[word_indices]
        offsets = np.zeros(len(ranks), np.int64)
        for step in (32, 16, 8, 4, 2, 1):
            offsets += step * (_popcount_below(words, offsets + step) <= ranks)
        return 64 * word_indices + offsets

    def descend(self, positions: np.ndarray, bits: np.ndarray | bool) -> np.ndarray:
        """Map positions to the next plane, following the 0 or 1 branch given by ``bits``."""
        ones = self.rank(positions)
        return np.where(bits, self.zeros + ones, positions - ones)


class WaveletMatrix:
    """A sequence of ``size`` token ids, backed by the bytes returned by ``encode``."""

    def __init__(self, planes: bytes, size: int):
        self.size = size
        words = np.frombuffer(planes, "<u8").reshape(-1, size // 64 + 1)
        self._planes = [BitPlane(plane, size) for plane in words]

    @staticmethod
    def encode(ids: np.ndarray) -> bytes:
        """Encode non-negative ids as bit planes, each padded to whole little-endian words."""
        max_id = int(ids.max(initial=1))
        ids = ids.astype(np.min_scalar_type(max_id))
        planes = np.zeros((max_id.bit_length(), 8 * (len(ids) // 64 + 1)), np.uint8)
        for plane, level in zip(planes, reversed(range(len(planes)))):
            bits = ids & (1 << level) != 0
            plane[: (len(ids) + 7) // 8] = np.packbits(bits, bitorder="little")
            ids = np.concatenate([ids.compress(~bits), ids.compress(bits)])
        return planes.tobytes()

    def decode(self) -> np.ndarray:
        """Decode all ids by inverting the stable sorts from the last plane to the first."""
        ids = np.zeros(self.size, np.min_scalar_type((1 << len(self._planes)) - 1))
        for level, plane in enumerate(reversed(self._planes)):
            bits = np.unpackbits(
                plane.words.view(np.uint8), count=self.size, bitorder="little"
            )
            bits = bits.view(bool)
            sorted_ids = ids
            ids = np.empty_like(ids)
            ids[np.flatnonzero(~bits)] = sorted_ids[: plane.zeros]
            ids[np.flatnonzero(bits)] = sorted_ids[plane.zeros :] | 1 << level
        return ids

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the ids at the given positions."""
        ids = np.zeros(len(positions), np.int64)
        for plane in self._planes:
            bits = plane.bits(positions)
            ids = ids << 1 | bits
            positions = plane.descend(positions, bits)
        return ids

    def rank(self, token: int, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of ``token`` before each position."""
        leaf_positions = self._descend(token, np.append(0, positions))
        return leaf_positions[1:] - leaf_positions[0]

    def occurrences(self, token: int) -> np.ndarray:
        """Return the positions of ``token`` in ascending order."""
        positions = np.arange(*self._descend(token, np.array([0, self.size])))
        for level, plane in enumerate(reversed(self._planes)):
            bit = bool(token >> level & 1)
            positions = plane.select(bit, positions - bit * plane.zeros)
        return positions

    def _descend(self, token: int, positions: np.ndarray) -> np.ndarray:
        if token >> len(self._planes):
            return np.zeros_like(positions)
        for plane, level in zip(self._planes, reversed(range(len(self._planes)))):
            positions = plane.descend(positions, bool(token >> level & 1))
        return positions


def _popcount_below(words: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.bitwise_count(words & (np.uint64(1) << offsets.astype(np.uint64)) - 1)
