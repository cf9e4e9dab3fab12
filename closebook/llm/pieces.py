"""Tokenize documents and split them into chunks that fit in a training sequence."""

import json
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from closebook.llm.arrays import (
    to_binary_array,
    lengths_to_bounds,
    flatten_bytes,
    element_row_indices,
    ranges,
)
from closebook.llm.batches import Columns, map_text_batches, cache_per_worker
from closebook.llm.corpus import text_or_empty
from closebook.llm.hashing import HashCache, hash_slices

MOST_REMEMBERED_IDS = 16 << 20
WORDS_PER_LINE = 64


class WordEncoder:
    """A byte-level BPE tokenizer that encodes each distinct word once and caches its token ids."""

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        # A byte-level vocabulary uses one character per byte; added tokens are plain text.
        sizes = {
            token_id: len(token)
            for token, token_id in self._tokenizer.get_vocab().items()
        }
        for token_id, token in self._tokenizer.get_added_tokens_decoder().items():
            sizes[token_id] = len(token.content.encode())
        self._token_bytes = np.array(
            [sizes.get(token_id, 0) for token_id in range(max(sizes) + 1)]
        )
        self._forget()

    def _forget(self) -> None:
        self._spans, self._ids, self._used = HashCache(), np.empty(1 << 20, "<u4"), 0

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the bounds of each text."""
        if self._used > MOST_REMEMBERED_IDS:
            self._forget()
        data, bounds = flatten_bytes(texts)
        word_bounds = find_word_bounds(data, bounds)
        words = to_binary_array(data, word_bounds)
        spans = self._spans.get(
            hash_slices(data, word_bounds[:-1], word_bounds[1:]),
            lambda misses: self._learn(words.take(misses)),
        )
        starts, lengths = spans >> 32, spans & 0xFFFFFFFF
        return (
            self._ids[ranges(starts, lengths)],
            lengths_to_bounds(lengths)[np.searchsorted(word_bounds, bounds)],
        )

    def _learn(self, words: pa.Array) -> np.ndarray:
        """Encode and cache new words, returning each word's span as ``offset << 32 | token_count``.

        The tokenizers library is twice as fast on lines as on single words, so words are
        concatenated wherever the tokenizer would split them again.
        """
        data, word_bounds = flatten_bytes(words)
        is_line_break = ~np.isin(word_bounds, find_word_bounds(data, word_bounds[:0]))
        is_line_break[::WORDS_PER_LINE] = True
        lines = (
            to_binary_array(data, word_bounds[is_line_break])
            .cast(pa.string())
            .to_pylist()
        )
        encoded = (
            self._tokenizer.encode_batch_fast([line], add_special_tokens=False)[0].ids
            for line in lines
        )
        ids = np.fromiter(chain.from_iterable(encoded), "<u4")
        bounds = self._used + np.searchsorted(
            lengths_to_bounds(self._token_bytes[ids]), word_bounds
        )
        self._used += len(ids)
        if self._used > len(self._ids):
            self._ids = np.resize(self._ids, self._used * 3 // 2)
        self._ids[bounds[0] : bounds[-1]] = ids
        return bounds[:-1] << 32 | np.diff(bounds)


def find_word_bounds(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return byte offsets that no token spans: where a space or newline follows visible text.

    Only ASCII and two-byte characters from U+00C0 onwards are recognised as visible. Missing a
    boundary after any other character is harmless and only produces a longer word.
    """
    is_visible = (data > 0x20) & (data < 0x7F)
    is_visible[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_visible[:-1] & (
        (data[1:] == ord(" ")) | (data[1:] == ord("\n"))
    )
    is_boundary[bounds] = True
    return np.flatnonzero(is_boundary)


def validate_splits_at_spaces(tokenizer_json: str) -> None:
    """Raise ``ValueError`` if tokens could span the boundaries from ``find_word_bounds``."""
    config = json.loads(tokenizer_json)
    pre_tokenizer = config["pre_tokenizer"] or {}
    if (
        config["normalizer"]
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(
            t["rstrip"] or t["content"].split() != [t["content"]]
            for t in config["added_tokens"]
        )
    ):
        raise ValueError("only plain byte-level tokenizers can be applied word by word")


def chunk_documents(
    docs: DataFrame, tokenizer: str, capacity: int, eos_token_id: int
) -> DataFrame:
    """Return ``doc_id``, ``piece`` (zero-based index), ``start``, ``length`` and ``ids`` per chunk.

    Each document is encoded with the byte-level ``tokenizer`` (a JSON definition) and terminated
    with ``eos_token_id``. Only documents longer than ``capacity`` are split; the first chunk may be
    shorter and the rest are full. ``ids`` holds little-endian unsigned 32-bit integers, the format
    that training data loaders memory-map.

    Null or empty text produces one chunk containing only the EOS token, and invalid UTF-8 is
    replaced with U+FFFD. Null ids pass through, duplicate rows produce duplicate chunks, empty
    input returns no rows, and other columns are ignored.
    """
    validate_splits_at_spaces(tokenizer)
    get_encoder = cache_per_worker(docs.sparkSession, WordEncoder, tokenizer)

    def chunk_batch(batch: pa.RecordBatch) -> Columns:
        ids, bounds = get_encoder().encode(batch["text"])
        ids = np.insert(ids, bounds[1:], eos_token_id)
        doc_lengths = np.diff(bounds) + 1
        chunk_counts = -(-doc_lengths // capacity)
        row_idx = element_row_indices(chunk_counts)
        chunk_idx = ranges(0, chunk_counts)
        ends = doc_lengths[row_idx] - (chunk_counts[row_idx] - 1 - chunk_idx) * capacity
        starts = np.maximum(ends - capacity, 0)
        return dict(
            doc_id=batch["doc_id"].take(row_idx),
            piece=chunk_idx,
            start=starts,
            length=ends - starts,
            ids=to_binary_array(ids, lengths_to_bounds(ends - starts)),
        )

    texts = docs.select(
        F.col("doc_id").cast("long"), F.make_valid_utf8(text_or_empty()).alias("text")
    )
    return map_text_batches(
        texts,
        chunk_batch,
        "doc_id long, piece int, start long, length long, ids binary",
    )
