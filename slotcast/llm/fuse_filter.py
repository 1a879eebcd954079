"""Binary fuse filters (Graf and Lemire 2022): static membership filters for 64-bit keys, at about 18 bits per key."""

import itertools
import math
from typing import NamedTuple, Self

import numpy as np


class FuseFilter(NamedTuple):
    """A filter that matches a key if its three slots, in consecutive table segments, XOR to its 16-bit fingerprint.

    There are no false negatives, and the false positive rate is 1 in 65,536.
    """

    seed: int
    segment_length: int
    table: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray) -> Self:
        keys = np.unique(keys)
        num_keys = max(len(keys), 2)
        # Use the paper's sizing for 3-wise filters, for which peeling almost always succeeds.
        segment_length = 1 << min(int(math.log(num_keys, 3.33) + 2.25), 18)
        capacity = num_keys * max(1.125, 0.875 + 0.25 * math.log(1e6, num_keys))
        size = max(math.ceil(capacity / segment_length), 3) * segment_length
        for seed in itertools.count():
            fuse_filter = cls(seed, segment_length, np.zeros(size, "<u2"))
            slots, fingerprints = fuse_filter._locate(keys)
            layers = _peel(slots, size)
            if sum(len(peeled) for peeled, _ in layers) == len(keys):
                for peeled, assigned_slots in reversed(layers):
                    slot_xor = np.bitwise_xor.reduce(
                        fuse_filter.table[slots[:, peeled]]
                    )
                    fuse_filter.table[assigned_slots] = fingerprints[peeled] ^ slot_xor
                return fuse_filter

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        slots, fingerprints = self._locate(keys)
        return np.bitwise_xor.reduce(self.table[slots]) == fingerprints

    def _locate(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        key_hash = _splitmix64(_splitmix64(keys.astype(np.uint64)) + self.seed)
        offset_hash = _splitmix64(key_hash)
        segment = (key_hash >> 16) % (len(self.table) // self.segment_length - 2)
        slots = [
            (segment + k) * self.segment_length
            + (offset_hash >> 18 * k) % self.segment_length
            for k in range(3)
        ]
        return np.array(slots, np.int64), key_hash.astype(np.uint16)


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer."""
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31


def _peel(slots: np.ndarray, size: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Iteratively peel keys that occupy a singleton slot. Return the key indices and those slots for each layer."""
    key_counts = np.bincount(slots.ravel(), minlength=size)
    # When only one key remains in a slot, the sum of key indices equals that key's index.
    index_sums = np.zeros(size, np.int64)
    np.add.at(index_sums, slots.ravel(), np.tile(np.arange(slots.shape[1]), 3))
    layers = []
    singletons = np.flatnonzero(key_counts == 1)
    while len(singletons):
        peeled, first_indices = np.unique(index_sums[singletons], return_index=True)
        layers.append((peeled, singletons[first_indices]))
        affected_slots = slots[:, peeled].ravel()
        np.subtract.at(key_counts, affected_slots, 1)
        np.subtract.at(index_sums, affected_slots, np.tile(peeled, 3))
        singletons = affected_slots[key_counts[affected_slots] == 1]
    return layers
