"""Encode the same texts with a byte-level tokenizer and a SentencePiece model.

Neither tokenizer produces tokens that span a visible character and the following space. Texts are
therefore split into words at those boundaries, and each distinct word is encoded once and cached.
"""

import os
import re
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from closebook.llm.arrays import (
    to_binary_array,
    lengths_to_bounds,
    flatten_bytes,
    ranges,
    row_sums,
)
from closebook.llm.hashing import HashCache, hash_slices
from closebook.llm.pieces import validate_splits_at_spaces, find_word_bounds

MOST_REMEMBERED_IDS = 16 << 20
SPACE_MARKER = "▁"


def _byte_level_token_bytes(tokenizer: Tokenizer) -> list[bytes]:
    """Return the raw bytes of each token, indexed by token id.

    Visible Latin-1 bytes map to themselves; the rest map, in order, to code points from U+0100.
    """
    visible_bytes = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    remapped_bytes = (byte for byte in range(256) if byte not in visible_bytes)
    byte_decoder = dict(enumerate(remapped_bytes, start=256))
    token_bytes = [b""] * (max(tokenizer.get_vocab().values()) + 1)
    for token, token_id in tokenizer.get_vocab(with_added_tokens=False).items():
        token_bytes[token_id] = token.translate(byte_decoder).encode(
            "latin-1", "replace"
        )
    for token_id, token in tokenizer.get_added_tokens_decoder().items():
        token_bytes[token_id] = token.content.encode()
    return token_bytes


def _sentencepiece_token_bytes(model: SentencePieceProcessor) -> list[bytes]:
    pieces = enumerate(model.id_to_piece(list(range(len(model)))))
    return [
        (
            bytes.fromhex(piece[3:5])
            if model.is_byte(i)
            else piece.replace(SPACE_MARKER, " ").encode()
        )
        for i, piece in pieces
    ]


def validate_wordwise_tokenization(
    byte_tokenizer_json: str, sentencepiece_proto: bytes
) -> None:
    """Raise if encoding word by word could give different tokens than encoding the whole text."""
    validate_splits_at_spaces(byte_tokenizer_json)
    token_bytes = _sentencepiece_token_bytes(
        SentencePieceProcessor(model_proto=sentencepiece_proto)
    )
    if any(re.search(rb"[^ ] ", piece) for piece in token_bytes):
        raise ValueError(
            "a model with pieces of several words cannot be applied word by word"
        )


class Tokens(NamedTuple):
    """One tokenizer's output: token ``ids``, end byte offsets (``ends``) and word bounds (``words``)."""

    ids: np.ndarray
    ends: np.ndarray
    words: np.ndarray


class TokenizerPair:
    """A byte-level tokenizer and a SentencePiece model with a shared per-word cache.

    Each cache record holds the word's two token counts, followed by the ids from both tokenizers.
    """

    def __init__(self, byte_tokenizer_json: str, sentencepiece_proto: bytes) -> None:
        # Disable multithreading, since Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._a = Tokenizer.from_str(byte_tokenizer_json)
        self._a.no_truncation()
        self._a.no_padding()
        self._a.encode_special_tokens = True
        self._b = SentencePieceProcessor(model_proto=sentencepiece_proto)
        vocabs = _byte_level_token_bytes(self._a), _sentencepiece_token_bytes(self._b)
        self._spellings = [pa.array(vocab, pa.binary()) for vocab in vocabs]
        self._sizes = [pc.binary_length(vocab).to_numpy() for vocab in self._spellings]
        self.id_count = max(map(len, vocabs))
        self._forget()

    def _forget(self) -> None:
        self._places, self._records, self._used = (
            HashCache(),
            np.empty(1 << 20, np.int32),
            0,
        )

    def encode(self, texts: pa.Array) -> tuple[Tokens, Tokens, np.ndarray]:
        """Return the tokens from both tokenizers and the bounds of each text's words.

        Each text must be empty, or start with a space followed by at least one more character. A
        text that does not round-trip byte for byte through both tokenizers yields no words.
        """
        if self._used > MOST_REMEMBERED_IDS:
            self._forget()
        data, bounds = flatten_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[find_word_bounds(data, bounds)] = True
        is_boundary[:-1] &= data == ord(" ")
        # SentencePiece emits no token for a lone space, so keep a trailing space on the last word.
        is_boundary[bounds - 1] = False
        is_boundary[bounds] = True
        word_bounds = np.flatnonzero(is_boundary)
        words = to_binary_array(data, word_bounds)
        text_bounds = np.searchsorted(word_bounds, bounds)
        keys = hash_slices(data, word_bounds[:-1], word_bounds[1:])
        offsets = self._places.get(keys, lambda misses: self._learn(words.take(misses)))

        is_lossless = (
            row_sums((self._records[offsets] == 0).astype(int), text_bounds) == 0
        )
        offsets = offsets[np.repeat(is_lossless, np.diff(text_bounds))]
        encodings, starts = [], offsets + 2
        for tokenizer_index, sizes in enumerate(self._sizes):
            counts = self._records[offsets + tokenizer_index]
            ids = self._records[ranges(starts, counts)]
            encodings.append(
                Tokens(
                    ids,
                    np.cumsum(sizes[ids], dtype=np.int64),
                    lengths_to_bounds(counts),
                )
            )
            starts = starts + counts
        return *encodings, lengths_to_bounds(np.diff(text_bounds) * is_lossless)

    def _learn(self, words: pa.Array) -> np.ndarray:
        """Encode and cache new words, returning the offsets of their records.

        A word that does not round-trip is stored with token counts of zero.
        """
        strings = words.cast(pa.string()).to_pylist()
        byte_ids = [
            word.ids
            for word in self._a.encode_batch_fast(strings, add_special_tokens=False)
        ]
        piece_ids = self._b.encode([word[1:] for word in strings], num_threads=1)
        counts = np.array(
            [list(map(len, encoded)) for encoded in (byte_ids, piece_ids)]
        )
        bounds = self._used + lengths_to_bounds(2 + counts.sum(axis=0))
        offsets, self._used = bounds[:-1], bounds[-1]
        if self._used > len(self._records):
            self._records = np.resize(self._records, self._used * 5 // 4)

        starts, is_lossless = offsets + 2, True
        for encoded, count, vocab in zip(
            (byte_ids, piece_ids), counts, self._spellings
        ):
            ids = np.fromiter(chain.from_iterable(encoded), np.int32)
            self._records[ranges(starts, count)] = ids
            data, token_bounds = flatten_bytes(vocab.take(ids))
            decoded = to_binary_array(data, token_bounds[lengths_to_bounds(count)])
            is_lossless &= pc.equal(decoded, words).to_numpy(zero_copy_only=False)
            starts = starts + count
        self._records[[offsets, offsets + 1]] = counts * is_lossless
        return offsets
