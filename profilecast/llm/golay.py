"""Fuzzy hashing with the binary Golay code.

This is a perfect code: every 23-bit word is within Hamming distance 3 of exactly one of the 4,096
codewords. Two words that differ in at most 2 bits are both within distance 1 of an intermediate
word, and therefore within distance 4 of that word's codeword. Each word is hashed to all codewords
within distance 4 (either one or six), so two such words always share a hash.
"""

from itertools import combinations

import numpy as np

WORD_BITS = 23
INDEX_BITS = 12
TOLERATED_ERRORS = 2

_CHECK_BITS = WORD_BITS - INDEX_BITS
# The generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR_POLYNOMIAL = 0b110001110101


class GolayDecoder:
    """Syndrome decoder for the Golay code. The index of a codeword is its upper 12 bits."""

    def __init__(self):
        bit_masks = [1 << i for i in range(WORD_BITS)]
        errors = np.array(
            [sum(masks) for n in range(5) for masks in combinations(bit_masks, n)]
        )
        errors_by_syndrome = [[] for _ in range(1 << _CHECK_BITS)]
        for error, syndrome in zip(
            errors.tolist(), _compute_syndromes(errors).tolist()
        ):
            errors_by_syndrome[syndrome].append(error)
        self._errors = np.array(
            [row + [-1] * (6 - len(row)) for row in errors_by_syndrome]
        )

    def nearby_indices(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of word and codeword indices for all pairs within distance 4."""
        errors = self._errors[_compute_syndromes(words)]
        word_idx, error_idx = np.nonzero(errors >= 0)
        return word_idx, (words[word_idx] ^ errors[word_idx, error_idx]) >> _CHECK_BITS


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    """Return each word's remainder modulo the generator polynomial over GF(2)."""
    for shift in reversed(range(INDEX_BITS)):
        words = words ^ (words >> (shift + _CHECK_BITS) & 1) * (
            _GENERATOR_POLYNOMIAL << shift
        )
    return words
