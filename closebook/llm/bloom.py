"""A blocked Bloom filter over 64-bit hashes, used to drop non-matching keys before a shuffle.

Its size is capped regardless of the number of keys. An undersized filter only produces more false
positives; it never produces false negatives.
"""

from collections.abc import Callable, Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebook.llm.batches import Batches, Columns, map_batches

MAX_FILTER_BYTES = 32 << 20

# Takes an array of keys and returns the indices of those that may be in the filter.
MembershipTest = Callable[[np.ndarray], np.ndarray]


def _block_indices(keys: np.ndarray, num_blocks: int) -> np.ndarray:
    return ((keys.view(np.uint64) >> 32) * np.uint64(num_blocks) >> 32).view(np.int64)


def _bit_masks(keys: np.ndarray) -> np.ndarray:
    bit_positions = (keys.view(np.uint64) >> shift & 63 for shift in (8, 14, 20, 26))
    return np.bitwise_or.reduce(
        [np.uint64(1) << position for position in bit_positions]
    )


def build_bloom_filter(df: DataFrame, column: str, size_bytes: int) -> MembershipTest:
    """Build a column's Bloom filter on the executors, broadcast it and return a membership test."""
    num_blocks = max(min(size_bytes, MAX_FILTER_BYTES) // 8, 1)

    def compute_block_masks(batches: Batches) -> Iterator[Columns]:
        for keys in (batch[column].to_numpy() for batch in batches):
            yield dict(cell=_block_indices(keys, num_blocks), bits=_bit_masks(keys))

    masks_df = map_batches(
        df.select(column), compute_block_masks, "cell int, bits long"
    )
    block_indices, bits = (
        masks_df.groupBy("cell").agg(F.bit_or("bits")).toArrow().columns
    )
    blocks = np.zeros(num_blocks, np.uint64)
    blocks[block_indices.to_numpy()] = bits.to_numpy().view(np.uint64)
    broadcast_blocks = df.sparkSession.sparkContext.broadcast(blocks)

    def find_possible_matches(keys: np.ndarray) -> np.ndarray:
        key_blocks = broadcast_blocks.value.take(_block_indices(keys, num_blocks))
        candidates = np.flatnonzero(key_blocks)
        return candidates[_bit_masks(keys[candidates]) & ~key_blocks[candidates] == 0]

    return find_possible_matches
