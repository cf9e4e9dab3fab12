"""Test sequence packing, and check token counts and ids against the tokenizers library."""

import random
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from closebook.llm import pieces, transducer
from closebook.llm.bin_search import best_fit_decreasing, pack_bins
from closebook.llm.packing import pack_documents, pack_pieces, build_training_sequences
from closebook.llm.token_counts import count_tokens_per_text, count_tokens
from closebook.llm.tokenizer_files import (
    BYTE_TOKENIZER_FILE,
    WORD_TOKENIZER_FILE,
    read_tokenizer,
)
from closebook.sources.scratch import materialize
from tests.llm.support import EDGE_CASE_TEXTS, documents, assign_ids, make_random_text
from tests.support import count_rows, make_df

FRAGMENTS = [
    *"'stremvld \n\t!.,09aÁ \u0085 \x1cİΣßé漢한🙂½²",
    *(
        "'re",
        "'LL",
        "the",
        "ing",
        "  ",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|",
        "</w>",
    ),
]
EDGE_CASE_TEXT = st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join)
TEXT_BATCHES = st.lists(EDGE_CASE_TEXT | st.text(max_size=30), min_size=1, max_size=5)

ROWS = [
    *assign_ids(
        [
            *EDGE_CASE_TEXTS,
            make_random_text(1, 30_000),
            "a" * 5001,
            "?!" * 700,
            "it's<|endoftext|>'ve",
        ]
    ),
    *[(None, "no id"), (1000, "twice"), (1000, "twice")],
]


@pytest.fixture(scope="module")
def word_level(spark):
    definition = read_tokenizer(spark, WORD_TOKENIZER_FILE)
    return definition, Tokenizer.from_str(definition), transducer.Transducer(definition)


@pytest.fixture(scope="module")
def byte_level(spark):
    definition = read_tokenizer(spark, BYTE_TOKENIZER_FILE)
    return definition, Tokenizer.from_str(definition), pieces.WordEncoder(definition)


def encode_text(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(deadline=None, max_examples=400)
@given(texts=TEXT_BATCHES, chunk_length=st.integers(1, 9))
def test_token_counts_are_independent_of_chunk_boundaries(
    word_level, texts, chunk_length
):
    _, tokenizer, fst = word_level
    expected = [len(encode_text(tokenizer, text)) for text in texts]
    assert count_tokens_per_text(fst, texts, chunk_length).tolist() == expected


@settings(deadline=None, max_examples=400)
@given(texts=TEXT_BATCHES)
def test_per_word_encoding_matches_full_text_encoding(byte_level, texts):
    _, tokenizer, encoder = byte_level
    ids, bounds = encoder.encode(pa.array(texts))
    actual = [part.tolist() for part in np.split(ids, bounds[1:-1])]
    assert actual == [encode_text(tokenizer, text) for text in texts]


def test_cache_eviction_does_not_change_results(word_level, byte_level, monkeypatch):
    monkeypatch.setattr(transducer, "MOST_STATES", 10)
    monkeypatch.setattr(pieces, "MOST_REMEMBERED_IDS", 10)
    for text in (
        make_random_text(1, 50),
        make_random_text(2, 50),
        make_random_text(1, 50),
    ):
        assert count_tokens_per_text(word_level[2], [text], 16)[0] == len(
            encode_text(word_level[1], text)
        )
        assert byte_level[2].encode(pa.array([text]))[0].tolist() == encode_text(
            byte_level[1], text
        )


@pytest.mark.parametrize("rows", [ROWS, []], ids=["odd", "empty"])
def test_counts_tokens_for_every_row(spark, word_level, rows):
    definition, tokenizer, _ = word_level
    assert count_rows(count_tokens(documents(spark, rows), definition)) == Counter(
        (doc_id, len((text or "").encode()), len(encode_text(tokenizer, text)))
        for doc_id, text in rows
    )


def test_rejects_unsupported_tokenizers(spark, word_level, byte_level):
    with pytest.raises(ValueError, match="can be compiled"):
        count_tokens(documents(spark, []), byte_level[0])
    with pytest.raises(ValueError, match="word by word"):
        pack_documents(documents(spark, []), word_level[0])


def assert_contiguous_packing(packed_rows, capacity):
    sequences = defaultdict(list)
    for row in packed_rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for spans in map(sorted, sequences.values()):
        *starts, end = accumulate((length for _, length in spans), initial=0)
        assert starts == [offset for offset, _ in spans] and end <= capacity


@pytest.mark.parametrize("rows", [ROWS, []], ids=["odd", "empty"])
def test_packed_pieces_reconstruct_documents(spark, byte_level, rows):
    definition, tokenizer, _ = byte_level
    expected = Counter()
    for doc_id, text in rows:
        ids = np.array([*encode_text(tokenizer, text), 2], "<u4")
        bounds = [0, *range((len(ids) - 1) % 64 + 1, len(ids) + 1, 64)]
        for piece, (start, end) in enumerate(zip(bounds, bounds[1:])):
            expected[doc_id, piece, start, end - start, ids[start:end].tobytes()] += 1
    packed_df = materialize(
        pack_documents(documents(spark, rows), definition, capacity=64)
    )
    packed_rows = packed_df.collect()
    assert Counter(row[:5] for row in packed_rows) == expected
    assert_contiguous_packing(packed_rows, 64)
    sequences = {
        row.sequence_id: row for row in build_training_sequences(packed_df).collect()
    }
    for row in packed_rows:
        _, ids, doc_ids, offsets = sequences[row.sequence_id]
        assert ids[4 * row.offset :].startswith(row.ids)
        assert doc_ids[offsets.index(row.offset)] == row.doc_id


def test_grouped_packing_beats_global_best_fit_and_distributes_duplicate_rows(spark):
    rng = random.Random(1)
    rows = [(n, 0, rng.randint(20, 50) if n % 3 else 30, "old") for n in range(3000)]
    pieces_df = make_df(
        spark, "doc_id long, piece int, length long, offset string", rows
    )
    packed_rows = pack_pieces(pieces_df, groups=3, capacity=100).collect()
    assert_contiguous_packing(packed_rows, 100)
    assert len({row.sequence_id for row in packed_rows}) < len(
        best_fit_decreasing([row[2] for row in rows], 100)
    )
    assert Counter(map(tuple, packed_rows)) == count_rows(
        pack_pieces(pieces_df, 3, 100)
    )

    duplicates_df = spark.range(0, 60, 1, 30).selectExpr(
        "1 doc_id", "0 piece", "1 length"
    )
    assert len(count_rows(pack_pieces(duplicates_df, 3, 100), "sequence_id")) == 3


def test_local_search_uses_fewer_bins_than_best_fit():
    sizes = [4, 4, 3, 3, 3, 3]
    assert (
        len(best_fit_decreasing(sizes, 10)),
        len(pack_bins(sizes, 10, sweeps=5)),
    ) == (3, 2)


@given(st.lists(st.integers(1, 20), max_size=60))
def test_local_search_preserves_items_and_never_lowers_squared_load(sizes):
    def sum_squared_loads(bins):
        return sum(sum(sizes[item] for item in bin_items) ** 2 for bin_items in bins)

    bins = pack_bins(sizes, 20, sweeps=50)
    baseline_bins = best_fit_decreasing(sizes, 20)
    assert sorted(item for bin_items in bins for item in bin_items) == list(
        range(len(sizes))
    )
    assert all(0 < sum(sizes[item] for item in bin_items) <= 20 for bin_items in bins)
    assert len(bins) <= len(baseline_bins) and sum_squared_loads(
        bins
    ) >= sum_squared_loads(baseline_bins)


def test_packing_is_near_optimal_on_small_inputs():
    def brute_force_min_bins(sizes, free_space=()):
        if not sizes:
            return len(free_space)
        feasible_bins = (i for i, free in enumerate(free_space) if free >= sizes[0])
        choices = {
            (*free_space[:i], free_space[i] - sizes[0], *free_space[i + 1 :])
            for i in feasible_bins
        }
        return min(
            brute_force_min_bins(sizes[1:], choice)
            for choice in {*choices, (*free_space, 30 - sizes[0])}
        )

    rng = random.Random(2)
    inputs = [[rng.randint(6, 16) for _ in range(8)] for _ in range(300)]
    excess_bins = Counter(
        len(pack_bins(sizes, 30, sweeps=12)) - brute_force_min_bins(sizes)
        for sizes in inputs
    )
    assert excess_bins.keys() <= {0, 1} and excess_bins[1] <= len(inputs) / 100


def test_rejects_item_larger_than_bin_capacity():
    with pytest.raises(ValueError, match="from 1 to 10"):
        pack_bins([3, 11], 10, sweeps=1)
