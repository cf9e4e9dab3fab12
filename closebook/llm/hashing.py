"""Vectorized 64-bit hashing of byte slices and symbol sequences."""

from collections.abc import Callable

import numpy as np

from closebook.llm.arrays import lengths_to_bounds, ranges

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15
MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)

LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection where each output bit depends on all input bits."""
    values = (values ^ values >> 30) * np.uint64(MIX_MULTIPLIERS[0])
    values = (values ^ values >> 27) * np.uint64(MIX_MULTIPLIERS[1])
    return values ^ values >> 31


def deterministic_randoms(count: int) -> np.ndarray:
    """Return pseudorandom numbers that are identical in every process."""
    return mix64(np.arange(1, count + 1, dtype=np.uint64) * np.uint64(GOLDEN_GAMMA))


def hash_slices(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each slice of a byte array, reading it in 8-byte blocks."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    blocks = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    lengths = (ends - starts).astype(np.int64, copy=False)
    hashes = mix64(blocks[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    hashes += lengths.view(np.uint64) * np.uint64(GOLDEN_GAMMA)

    long_slices = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_slices] - 1) >> 3
    slice_index = np.repeat(long_slices, tail_counts)
    offset = ranges(1, tail_counts) << 3
    tail_blocks = (
        blocks[starts[slice_index] + offset]
        & LOW_BYTE_MASKS[np.minimum(lengths[slice_index] - offset, 8)]
    )
    tail_hashes = mix64(mix64(tail_blocks) + offset.view(np.uint64))
    hashes[long_slices] += np.add.reduceat(
        tail_hashes, lengths_to_bounds(tail_counts)[:-1]
    )
    return mix64(hashes)


class RollingHash:
    """Polynomial rolling hash over pre-hashed symbols. Hashes any range in constant time."""

    def __init__(self, symbols: np.ndarray) -> None:
        self._sums = np.zeros(len(symbols) + 1, np.uint64)
        np.cumsum(
            symbols * self._powers(GOLDEN_GAMMA, len(symbols)), out=self._sums[1:]
        )
        self._unshift = self._powers(pow(GOLDEN_GAMMA, -1, 1 << 64), len(symbols) + 1)

    @staticmethod
    def _powers(base: int, count: int) -> np.ndarray:
        return np.cumprod(np.full(count, base, np.uint64))

    def runs(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the hash of each half-open range ``[start, end)``."""
        return (self._sums[ends] - self._sums[starts]) * self._unshift[starts]

    def grams(self, length: int) -> np.ndarray:
        """Return the hash of every n-gram of ``length`` symbols."""
        return (self._sums[length:] - self._sums[:-length]) * self._unshift[:-length]


class HashCache:
    """Fixed-size hash table from 64-bit keys to computed integers, cleared when half full."""

    def __init__(self, bits: int = 22) -> None:
        self._shift = 64 - bits
        self._keys = np.zeros(1 << bits, np.uint64)
        self._values = np.full(1 << bits, -1)
        self._held = 0

    def get(
        self, keys: np.ndarray, compute: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        """Return the value for each key. ``compute`` receives one index into ``keys`` per distinct
        uncached key and must return non-negative integers."""
        values = self._values.take(self._slots(keys))
        misses = np.flatnonzero(values < 0)
        if len(misses):
            new_keys, first_indices, inverse = np.unique(
                keys[misses], return_index=True, return_inverse=True
            )
            computed = compute(misses[first_indices])
            values[misses] = computed[inverse]
            self._store(new_keys, computed)
        return values

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        slots = (keys * np.uint64(GOLDEN_GAMMA) >> self._shift).view(np.int64)
        probing = np.flatnonzero(self._keys.take(slots) != keys)
        while len(probing):
            probe_slots = slots[probing]
            probing = probing[
                (self._keys[probe_slots] != keys[probing])
                & (self._values[probe_slots] >= 0)
            ]
            slots[probing] = (slots[probing] + 1) % len(self._keys)
        return slots

    def _store(self, keys: np.ndarray, values: np.ndarray) -> None:
        capacity = len(self._keys) // 2
        keys, values = keys[:capacity], values[:capacity]
        if self._held + len(keys) > capacity:
            self._values[:], self._held = -1, 0
        self._held += len(keys)
        while len(keys):
            slots = self._slots(keys)
            self._keys[slots] = keys
            inserted = self._keys[slots] == keys
            self._values[slots[inserted]] = values[inserted]
            keys, values = keys[~inserted], values[~inserted]
