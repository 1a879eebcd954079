"""Fuzzy hash keys for 64-bit fingerprints, based on the perfect (23, 12) Golay code.

Every 23-bit word is within Hamming distance 3 of exactly one codeword. A word that differs by one bit decodes to one
of the at most six codewords within distance 4. Codeword indices can therefore serve as keys that tolerate one error.

A fingerprint is split into three segments. By the pigeonhole principle, four bit errors either leave one segment
unchanged or leave two segments with one error each. The first case is keyed by the segment itself and the second
by the codeword indices of both segments, so every key has at least 21 bits and buckets stay small.
"""

from itertools import combinations

import numpy as np

MAX_DISTANCE = 4

# The generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR = 0b110001110101
_LENGTH, _CHECK_BITS = 23, 11
# (bit offset, width) of each segment. Segments are zero-padded to the code length.
_SEGMENTS = [(0, 22), (22, 21), (43, 21)]
_NONE = -1


class GolayKeys:
    """Generates index and probe keys from Golay syndrome decoding tables."""

    def __init__(self):
        self.check_bits = np.arange(1 << _LENGTH - _CHECK_BITS) << _CHECK_BITS
        for bit in reversed(range(_CHECK_BITS, _LENGTH)):
            self.check_bits ^= (self.check_bits >> bit & 1) * (
                _GENERATOR << bit - _CHECK_BITS
            )
        errors = np.array(
            [
                sum(1 << bit for bit in bits)
                for n in range(5)
                for bits in combinations(range(_LENGTH), n)
            ]
        )
        # Error patterns of up to four bits for each syndrome, in ascending order of Hamming weight.
        self.errors = np.full((1 << _CHECK_BITS, 6), _NONE)
        pattern_counts = [0] * len(self.errors)
        for error, syndrome in zip(errors.tolist(), self._syndromes(errors).tolist()):
            self.errors[syndrome, pattern_counts[syndrome]] = error
            pattern_counts[syndrome] += 1

    def nearby_codewords(self, words: np.ndarray) -> np.ndarray:
        """Return the indices of codewords within distance 4 of each word, nearest first, padded to six with -1."""
        errors = self.errors[self._syndromes(words)]
        return np.where(
            errors == _NONE, _NONE, (words[:, None] ^ errors) >> _CHECK_BITS
        )

    def keys(self, fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the six index keys and the probe keys (padded with -1) for each fingerprint.

        If two fingerprints are within `MAX_DISTANCE` bits, at least one probes an index key of the other.
        """
        segments = [
            fingerprints >> offset & (1 << width) - 1 for offset, width in _SEGMENTS
        ]
        tables = [segment[:, None] for segment in segments]
        for left, right in combinations(
            [self.nearby_codewords(segment) for segment in segments], 2
        ):
            pair_keys = (left[:, :, None] << 12 | right[:, None, :]).reshape(-1, 36)
            # Close fingerprints generate each other's index key, so only the one with the lower key needs to probe.
            tables.append(np.where(pair_keys >= pair_keys[:, :1], pair_keys, _NONE))
        tables = [keys | table_id << 24 for table_id, keys in enumerate(tables)]
        return np.hstack([keys[:, :1] for keys in tables]), np.hstack(tables)

    def _syndromes(self, words: np.ndarray) -> np.ndarray:
        return self.check_bits[words >> _CHECK_BITS] ^ words & (1 << _CHECK_BITS) - 1
