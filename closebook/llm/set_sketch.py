"""Word shingling and SetSketch similarity estimation (Ertl, 2021).

Each register stores the minimum of an exponentially distributed hash over a set, encoded as a
truncated 16-bit logarithm. The sketch of a union is the element-wise maximum of the registers. The
probability that two sets match on a register is approximately their Jaccard similarity. Which set
has the larger register carries extra information, so similarity is estimated from the joint
likelihood of all three outcomes (greater, less and equal).
"""

from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from closebook.llm.arrays import lengths_to_bounds, element_row_indices, ranges
from closebook.llm.hashing import RollingHash, deterministic_randoms, mix64
from closebook.llm.words import split_words

# The paper's parameters for two-byte registers, which support sets of up to 10^18 elements.
BASE = 1.001
RATE = 20.0
MAX_REGISTER_VALUE = 0xFFFF

ELEMENTS_PER_BATCH = 2048


def build_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes, and the bounds of each set.

    ASCII letters are lowercased. A text with fewer than ``shingle_words`` words produces a single
    shingle, or none if it has no words.
    """
    words = split_words(pc.ascii_lower(texts))
    word_counts = np.diff(words.bounds)
    shingle_counts = np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    starts = ranges(words.bounds[:-1], shingle_counts)
    bounds = lengths_to_bounds(shingle_counts)
    ends = starts + np.repeat(np.minimum(word_counts, shingle_words), shingle_counts)
    shingles = mix64(RollingHash(words.hashes()).runs(starts, ends))
    for start, end in pairwise(bounds.tolist()):
        shingles[start:end].sort()
    is_first = np.ones(len(shingles) + 1, bool)
    is_first[1:-1] = shingles[1:] != shingles[:-1]
    is_first[bounds] = True
    return shingles[is_first[:-1]], lengths_to_bounds(is_first[:-1])[bounds]


def intersection_sizes(
    elements: np.ndarray, bounds: np.ndarray, num_left: int
) -> np.ndarray:
    """Return the matrix of intersection sizes between the first ``num_left`` sets and the rest."""
    split_offset = bounds[num_left]
    set_idx = element_row_indices(np.diff(bounds))
    codes, uniques = pd.factorize(elements)
    side_counts = [
        np.bincount(side, minlength=len(uniques))
        for side in np.split(codes, [split_offset])
    ]
    on_both_sides = np.all(side_counts, axis=0)
    col_idx = np.where(on_both_sides, np.cumsum(on_both_sides) - 1, -1)[codes]
    overlap = np.zeros((num_left, len(bounds) - 1 - num_left), np.int64)
    for start in range(0, on_both_sides.sum(), ELEMENTS_PER_BATCH):
        in_batch = (col_idx >= start) & (col_idx < start + ELEMENTS_PER_BATCH)
        membership = np.zeros((len(bounds) - 1, ELEMENTS_PER_BATCH), np.float32)
        membership[set_idx[in_batch], col_idx[in_batch] - start] = 1
        overlap += (membership[:num_left] @ membership[num_left:].T).astype(np.int64)
    return overlap


def sketch_sets(
    elements: np.ndarray, bounds: np.ndarray, num_registers: int
) -> np.ndarray:
    """Compute one row of registers per set of hashes. Empty sets get all-zero registers."""
    non_empty = np.flatnonzero(np.diff(bounds))
    odd_hashes = (elements >> 32).astype(np.uint32) | 1
    starts = bounds[non_empty]
    factors = deterministic_randoms(num_registers).astype(np.uint32) | 1
    min_hashes = np.array(
        [np.minimum.reduceat(odd_hashes * factor, starts) for factor in factors]
    ).T
    exponential_minima = -np.log1p(min_hashes / -(2.0**32)) / RATE
    sketches = np.zeros((len(bounds) - 1, num_registers), np.uint16)
    sketches[non_empty] = np.clip(
        1 - np.log(exponential_minima) / np.log(BASE), 0, MAX_REGISTER_VALUE
    )
    return sketches


def merge(sketch: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Return the sketch of the union of two sets."""
    return np.maximum(sketch, other)


class JointEstimate:
    """Maximum likelihood Jaccard estimator for pairs of sketches with known set sizes."""

    def __init__(
        self,
        left: np.ndarray,
        right: np.ndarray,
        left_sizes: np.ndarray,
        right_sizes: np.ndarray,
    ) -> None:
        num_greater = (left > right).sum(axis=1)
        num_less = (left < right).sum(axis=1)
        self._outcomes = np.array(
            [num_greater, num_less, left.shape[1] - num_greater - num_less]
        )
        self._shares = np.array([left_sizes, right_sizes]) / (left_sizes + right_sizes)

    def log_likelihood(self, similarity: np.ndarray | float) -> np.ndarray:
        """Return the log-likelihood of the observed register comparisons given ``similarity``."""
        exclusive_fractions = self._shares - self._shares[::-1] * similarity
        prob_greater = -np.log1p(exclusive_fractions * (1 - BASE) / BASE) / np.log(BASE)
        probabilities = np.vstack([prob_greater, 1 - prob_greater.sum(axis=0)])
        return (self._outcomes * np.log(np.maximum(probabilities, 1e-300))).sum(axis=0)

    def most_likely(self) -> np.ndarray:
        """Return the maximum likelihood estimate, the root of a quadratic as ``BASE`` is near 1."""
        (num_greater, num_less, num_equal), (left, right) = self._outcomes, self._shares
        half_coeff = (
            left / right * (num_equal + num_less)
            + right / left * (num_equal + num_greater)
        ) / 2
        num_registers = num_greater + num_less + num_equal
        return (
            half_coeff
            - np.sqrt(np.maximum(half_coeff**2 - num_registers * num_equal, 0))
        ) / num_registers
