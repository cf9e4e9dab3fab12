"""Test the hidden Markov model against exhaustive path enumeration and plain Python counts."""

import math
import random
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from closebook.llm.hidden_markov import (
    HiddenMarkovModel,
    expected_counts,
    log10_likelihoods,
    score_documents,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    assign_ids,
    make_random_text,
    words_of,
)


def test_forward_backward_matches_path_enumeration():
    rng = np.random.default_rng(1)
    model = HiddenMarkovModel(
        rng.dirichlet([1] * 3), rng.dirichlet([1] * 3, 3), rng.dirichlet([1] * 4, 3)
    )
    symbols = rng.integers(0, 4, 15)
    bounds = np.array([0, 3, 4, 10, 13, 15])
    likelihoods, counts = [], np.zeros((3, 1 + 3 + 4))
    for observations in np.split(symbols, bounds[1:-1]):
        path_probs = {
            path: model.start[path[0]]
            * math.prod(model.transitions[step] for step in pairwise(path))
            * math.prod(model.emissions[path, observations])
            for path in product(range(3), repeat=len(observations))
        }
        likelihoods.append(sum(path_probs.values()))
        for path, prob in path_probs.items():
            events = [
                (path[0], 0),
                *zip(path, 1 + np.array(path[1:], int)),
                *zip(path, 4 + observations),
            ]
            for event in events:
                counts[event] += prob / likelihoods[-1]
    assert log10_likelihoods(model, symbols, bounds) == pytest.approx(
        np.log10(likelihoods)
    )
    for chunk_length in (1, 2, 128):
        assert expected_counts(model, symbols, bounds, chunk_length) == pytest.approx(
            counts
        )


def test_chunking_long_texts_preserves_expected_counts():
    rng = np.random.default_rng(2)
    transitions = np.eye(4) * (1 - 4e-9) + 1e-9
    model = HiddenMarkovModel(
        rng.dirichlet([1] * 4), transitions, rng.dirichlet([50] * 3000, 4)
    )
    symbols = rng.integers(0, 3000, 1700)
    bounds = np.array([0, 1000, 1001, 1257, 1700])
    unchunked_counts = expected_counts(model, symbols, bounds, run=1000)
    for chunk_length in (128, 3):
        assert expected_counts(model, symbols, bounds, chunk_length) == pytest.approx(
            unchunked_counts
        )
    assert unchunked_counts[:, :5].sum() == pytest.approx(1700)


def test_counts_and_base_scores_cover_frequent_and_rare_words(spark):
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *(make_random_text(n, 80).title() for n in range(20)),
        make_random_text(30, 30_000),
    ]
    rows = [*assign_ids(texts), (None, "no id"), *[(1000, "Twice twice")] * 2]
    tokens = [(doc_id, [*words_of(ascii_lower(text)), None]) for doc_id, text in rows]
    train_counts = Counter(
        t
        for doc_id, doc_tokens in tokens
        for t in doc_tokens
        if doc_id and doc_id % 2 == 0
    )
    denominator = train_counts.total() + len(train_counts) + 1
    is_training = F.col("doc_id") % 2 == 0
    actual = score_documents(
        documents(spark, rows), is_training, 1, 1, frequent_words=50
    ).collect()
    assert Counter(row.doc_id for row in actual) == Counter(
        doc_id for doc_id, _ in rows
    )
    for row in actual:
        doc_tokens = dict(tokens)[row.doc_id]
        assert row.held_out == (row.doc_id is None or row.doc_id % 2 == 1)
        assert row[2:5] == (
            len(doc_tokens),
            sum(token in train_counts for token in doc_tokens),
            train_counts.total(),
        )
        assert row.base_score == pytest.approx(
            sum(math.log10((train_counts[t] + 1) / denominator) for t in doc_tokens)
        )
        # A single-state HMM is a unigram model with 1024 unknown-word classes instead of one.
        rescaled_score = row.base_score + len(doc_tokens) * math.log10(
            denominator / (denominator + 1023)
        )
        assert row.score == pytest.approx(rescaled_score)


def test_hidden_states_improve_on_unigram_baseline(spark):
    rng = random.Random(1)
    # Two languages with disjoint vocabularies: knowing the language doubles each word's probability.
    texts = [
        " ".join(rng.choices(words, k=250))
        for words in ["abcdefghij", "klmnopqrst"] * 45
    ]
    scores_df = score_documents(
        documents(spark, list(enumerate(texts))), F.col("doc_id") >= 10
    )
    for row in scores_df.filter("held_out").collect():
        smoothing_penalty = row.n_tokens * math.log10(1 + 1023 / row.train_tokens)
        gain = row.score + smoothing_penalty - row.base_score
        assert gain == pytest.approx(250 * math.log10(2), rel=0.03)


def test_handles_empty_training_set_and_empty_input(spark):
    (row,) = score_documents(
        documents(spark, [(1, "a b")]), F.lit(False), iterations=1
    ).collect()
    assert row[:6] == (1, True, 3, 0, 0, 0.0)
    assert row.score == pytest.approx(3 * math.log10(1 / 1025))
    assert score_documents(documents(spark, []), iterations=1).collect() == []
