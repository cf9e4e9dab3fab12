"""Split batches of texts into words, and find the frequency cutoff for a corpus's top words."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebook.llm.arrays import lengths_to_bounds, flatten_bytes, ranges
from closebook.llm.hashing import hash_slices

IS_DELIMITER = np.array(
    [code < 0x80 and not chr(code).isalnum() for code in range(256)]
)


class Words(NamedTuple):
    """Byte offsets of the words in the UTF-8 ``data``, grouped into texts by ``bounds``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return the hash of each word."""
        return hash_slices(self.data, self.starts, self.ends)

    def spaced(self, selection: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the bytes and bounds of the selected words, each followed by one space."""
        lengths = self.ends[selection] - self.starts[selection] + 1
        bounds = lengths_to_bounds(lengths)
        data = self.data.take(ranges(self.starts[selection], lengths), mode="clip")
        data[bounds[1:] - 1] = ord(" ")
        return data, bounds


def split_on_delimiters(
    data: np.ndarray, bounds: np.ndarray, is_delimiter: np.ndarray
) -> Words:
    """Split the data into runs of non-delimiter bytes. Words never cross text boundaries."""
    can_start = np.concatenate([[True], is_delimiter])
    can_end = np.concatenate([is_delimiter, [True]])
    can_start[bounds] = can_end[bounds] = True
    starts = np.flatnonzero(can_start[:-1] & ~is_delimiter)
    ends = np.flatnonzero(can_end[1:] & ~is_delimiter) + 1
    return Words(data, starts, ends, np.searchsorted(starts, bounds))


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace: space and the control characters from tab to carriage return."""
    data, bounds = flatten_bytes(texts)
    return split_on_delimiters(
        data, bounds, (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    )


def split_normalized_words(texts: pa.Array) -> Words:
    """Split texts into lowercase words, dropping ASCII, Latin-1 and U+2000 to U+203F punctuation."""
    data, bounds = flatten_bytes(pc.utf8_lower(texts))
    is_delimiter = IS_DELIMITER.take(data)
    latin_punct = np.flatnonzero(data == 0xC2)
    general_punct = np.flatnonzero((data[:-1] == 0xE2) & (data[1:] == 0x80))
    is_delimiter[
        np.concatenate(
            [
                latin_punct,
                latin_punct + 1,
                general_punct,
                general_punct + 1,
                general_punct + 2,
            ]
        )
    ] = True
    return split_on_delimiters(data, bounds, is_delimiter)


def find_frequency_cutoff(counts: DataFrame, max_words: int) -> int:
    """Return the lowest ``count`` that at most ``max_words`` rows exceed, without sorting the rows."""
    histogram = counts.groupBy("count").agg(F.count("*").alias("words"))
    cumulative_words = 0
    for count, num_words in (
        histogram.orderBy(F.desc("count")).limit(max_words + 1).collect()
    ):
        cumulative_words += num_words
        if cumulative_words > max_words:
            return count
    return 0
