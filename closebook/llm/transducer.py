"""A word-level BPE tokenizer compiled into a deterministic transducer that counts tokens.

A state holds the character class of the current piece (pre-token) and the suffix whose tokenization
is still ambiguous. A transition consumes one character and emits the number of tokens it finalizes.
A real vocabulary has far too many states to enumerate, so transitions are compiled lazily on first
use.
"""

import json
import re
import unicodedata
from enum import IntEnum
from functools import cache, lru_cache
from itertools import pairwise
from os.path import commonprefix

import numpy as np
from tokenizers import Tokenizer, normalizers

from closebook.llm.hashing import HashCache

# Only tokenizers with these normalizers and this split pattern can be compiled.
NORMALIZERS = ["NFC", "Replace", "Lowercase"]
CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
SPLIT_PATTERN = "|".join(CONTRACTIONS) + r"|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

START_STATE = 0
CODE_POINT_BITS = 21
MOST_STATES = 500_000


class CharClass(IntEnum):
    """The class of a character, or of the characters that make up a piece."""

    SPACE = 0
    LETTER = 1
    DIGIT = 2
    SYMBOL = 3
    CONTRACTION = 4


def validate_compilable(tokenizer_json: str) -> None:
    """Raise ``ValueError`` if the transducer cannot reproduce the tokenizer's token counts."""
    config = json.loads(tokenizer_json)
    model = config["model"]
    pre_tokenizers = (config["pre_tokenizer"] or {}).get("pretokenizers", [{}])
    normalizer_types = [
        step["type"] for step in (config["normalizer"] or {}).get("normalizers", [])
    ]
    if not (
        model["type"] == "BPE"
        and model["end_of_word_suffix"]
        and normalizer_types == NORMALIZERS
        and pre_tokenizers[0].get("pattern") == {"Regex": SPLIT_PATTERN}
    ):
        raise ValueError(
            "only lower-casing BPE tokenizers with word ends can be compiled"
        )


class Transducer:
    """A lazily compiled transition table that processes a batch of texts in lockstep."""

    def __init__(self, tokenizer_json: str) -> None:
        config = json.loads(tokenizer_json)
        tokenizer = Tokenizer.from_str(tokenizer_json)
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        self._word_end = config["model"]["end_of_word_suffix"]
        self._ranks = {
            tuple(pair.split() if isinstance(pair, str) else pair): rank
            for rank, pair in enumerate(config["model"]["merges"])
        }
        vocab_tokens = (
            token.removesuffix(self._word_end) for token in config["model"]["vocab"]
        )
        self._openings = {
            token[: end + 1] for token in vocab_tokens for end in range(len(token))
        }
        special_tokens = sorted(
            (token["content"] for token in config["added_tokens"]), reverse=True
        )
        self._specials = re.compile("|".join(map(re.escape, special_tokens)) or "(?!)")
        self._read = cache(self._read)
        self._tokens = lru_cache(1 << 16)(self._tokens)
        self._forget()

    def _forget(self) -> None:
        self._states = [(CharClass.SPACE, "")]
        self._numbers = {self._states[START_STATE]: START_STATE}
        self._transitions = HashCache()

    def trim(self) -> None:
        """Reset the table if it is too large, to bound memory. A reset invalidates all state ids."""
        if len(self._states) > MOST_STATES:
            self._forget()

    def prepare(self, text: str) -> str:
        """Replace each special token with a digit (always one token) and normalize to NFC."""
        text = self._specials.sub(" 0 ", text)
        if unicodedata.is_normalized("NFC", text):
            return text
        return normalizers.NFC().normalize_str(text)

    def run(
        self, states: np.ndarray, chunks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Consume each row of code points from its state; return final states and token counts."""
        count_mask = np.uint64((1 << CODE_POINT_BITS) - 1)
        shifted_states = states.astype(np.uint64) << CODE_POINT_BITS
        counts = np.zeros(len(states), np.uint64)
        for code_points in np.ascontiguousarray(chunks.T):
            transitions = self._follow(shifted_states | code_points)
            counts += transitions & count_mask
            shifted_states = transitions & ~count_mask
        return (shifted_states >> CODE_POINT_BITS).view(np.int64), counts.view(np.int64)

    def _follow(self, edges: np.ndarray) -> np.ndarray:
        def compile_missing(indices: np.ndarray) -> np.ndarray:
            return np.array([self._compile(edge) for edge in edges[indices].tolist()])

        return self._transitions.get(edges, compile_missing).view(np.uint64)

    def _compile(self, edge: int) -> int:
        """Map a bit-packed (state, code point) to a bit-packed (next state, token count)."""
        state_id, code_point = divmod(edge, 1 << CODE_POINT_BITS)
        (piece, pending), emitted = self._states[state_id], 0
        for kind, symbols in self._read(code_point):
            piece, pending, count = self._advance(piece, pending, kind, symbols)
            emitted += count
        state = (piece, pending)
        if state not in self._numbers:
            self._numbers[state] = len(self._states)
            self._states.append(state)
        return self._numbers[state] << CODE_POINT_BITS | emitted

    def _read(self, code_point: int) -> list[tuple[CharClass, str]]:
        """Normalize a code point and return each resulting character's class and byte-level symbols.

        Uses the tokenizer library's own Unicode tables.
        """
        split = self._splitter.pre_tokenize_str
        classified = []
        for character in self._normalizer.normalize_str(chr(code_point)):
            if not split(character):
                classified.append((CharClass.SPACE, ""))
                continue
            joins_letter, joins_symbol = (
                len(split(prefix + character)) == 1 for prefix in "a!"
            )
            kind = (
                CharClass.LETTER
                if joins_letter
                else CharClass.SYMBOL if joins_symbol else CharClass.DIGIT
            )
            classified.append((kind, split(character)[0][0]))
        return classified

    def _advance(
        self, piece: CharClass, pending: str, kind: CharClass, symbols: str
    ) -> tuple[CharClass, str, int]:
        emitted, extended = 0, pending + symbols
        if piece == CharClass.CONTRACTION:
            if extended in CONTRACTIONS:
                return CharClass.SPACE, "", self._closing_count(extended)
            if symbols and any(
                contraction.startswith(extended) for contraction in CONTRACTIONS
            ):
                return piece, extended, 0
            if pending == "'":
                piece = CharClass.SYMBOL
            else:
                piece = CharClass.LETTER
                pending = pending[1:]
                emitted = self._closing_count("'")
        if kind != piece:
            pending, emitted = "", emitted + self._closing_count(pending)
            if symbols == "'":
                return CharClass.CONTRACTION, symbols, emitted
        if kind in (CharClass.SPACE, CharClass.DIGIT):
            return CharClass.SPACE, "", emitted + self._closing_count(symbols)
        pending += symbols
        finalized = self._certain_tokens(pending)
        return kind, pending[sum(map(len, finalized)) :], emitted + len(finalized)

    def _certain_tokens(self, pending: str) -> tuple[str, ...]:
        """Return the leading tokens of a piece that no further input can change.

        The token covering the last byte must start where the remaining suffix is a prefix of some
        vocabulary token, and the text before a token boundary is merged independently of the rest.
        """
        starts = [i for i in range(len(pending)) if pending[i:] in self._openings]
        return (
            commonprefix([self._tokens(pending[:i]) for i in starts])
            if starts[0]
            else ()
        )

    def _closing_count(self, pending: str) -> int:
        return len(self._tokens(pending, self._word_end)) if pending else 0

    def _tokens(self, symbols: str, suffix: str = "") -> tuple[str, ...]:
        tokens = [*symbols[:-1], symbols[-1] + suffix]
        no_merge_rank = len(self._ranks)
        while len(tokens) > 1:
            ranks = [self._ranks.get(pair, no_merge_rank) for pair in pairwise(tokens)]
            merge_index = ranks.index(min(ranks))
            if ranks[merge_index] == no_merge_rank:
                break
            tokens[merge_index] += tokens.pop(merge_index + 1)
        return tuple(tokens)
