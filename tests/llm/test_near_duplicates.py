"""Test SetSketch estimates, and check near-duplicate groups against an all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from closebook.llm import near_duplicates
from closebook.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from closebook.llm.set_sketch import JointEstimate, merge, sketch_sets
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    assign_ids,
    make_random_text,
    replace_random_words,
    words_of,
)
from tests.support import count_rows


def compute_sketches(sets):
    return sketch_sets(sets.ravel(), np.arange(len(sets) + 1) * sets.shape[1], 200)


def make_random_sets(count, size):
    return np.random.default_rng(1).integers(0, 1 << 64, (count, size), np.uint64)


def test_merged_sketches_equal_sketch_of_union():
    sets = make_random_sets(5, 90)
    assert (
        merge(compute_sketches(sets[:, :60]), compute_sketches(sets[:, 40:]))
        == compute_sketches(sets)
    ).all()


@pytest.mark.parametrize(
    "left, right, shared", [(90, 90, 80), (100, 50, 40), (60, 60, 0)]
)
def test_jaccard_estimate_is_unbiased_and_maximizes_likelihood(left, right, shared):
    sets = make_random_sets(2000, left + right - shared)
    similarity = shared / (left + right - shared)
    sizes = np.full(2000, left), np.full(2000, right)
    estimator = JointEstimate(
        compute_sketches(sets[:, :left]), compute_sketches(sets[:, -right:]), *sizes
    )
    estimates = estimator.most_likely()
    assert estimates.mean() == pytest.approx(similarity, abs=0.003)
    assert (
        estimates.std() <= 1.05 * np.sqrt(similarity * (1 - similarity) / 200) + 0.002
    )
    for candidate in np.linspace(0.05, right / left, 9):
        assert (
            estimator.log_likelihood(estimates)
            >= estimator.log_likelihood(candidate) - 0.01
        ).all()


def brute_force_groups(rows, shingle_size):
    shingles = {}
    for doc_id, text in rows:
        words = words_of(ascii_lower(text))
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        shingles[doc_id] = {
            tuple(words[start : start + shingle_size]) for start in starts
        }
    groups = {doc_id: {doc_id} for doc_id in shingles}
    for left, right in combinations(shingles, 2):
        if shingles[left] and 5 * len(shingles[left] & shingles[right]) >= 4 * len(
            shingles[left] | shingles[right]
        ):
            merged = groups[left] | groups[right]
            groups.update(dict.fromkeys(merged, merged))
    return Counter(
        (
            doc_id,
            len(shingles[doc_id]),
            min(groups[doc_id]),
            doc_id == min(groups[doc_id]),
        )
        for doc_id in shingles
    )


@pytest.mark.parametrize("size, tile, neighbours", [(5, 500_000, 8), (4, 4000, 0)])
def test_groups_match_brute_force(spark, monkeypatch, size, tile, neighbours):
    # With zero neighbours the first pass finds no edges, so the second pass must find them all.
    monkeypatch.setattr(near_duplicates, "NEIGHBOURS", neighbours)
    rng = random.Random(size)
    variants = [make_random_text(1, 150)]
    for seed in range(250):
        variants.append(
            replace_random_words(rng.choice(variants), seed, rng.randint(1, 5))
        )
    numbered_words = [f"w{n}" for n in range(size + 9)]
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *variants,
        *(
            f"{make_random_text(2, 80)} {make_random_text(100 + n, 5 + n)}"
            for n in range(40)
        ),
        *(" ".join(numbered_words[:end]) for end in (size + 9, size + 7, size + 4)),
        *[
            make_random_text(3, 40),
            make_random_text(3, 40).replace("a", "A").replace(" ", "\n"),
        ]
        * 30,
        make_random_text(4, 20_000),
        make_random_text(5, 500) + " " + make_random_text(4, 20_000),
    ]
    rng.shuffle(texts)
    groups_df = find_near_duplicate_groups(
        documents(spark, assign_ids(texts)), size, tile=tile
    )
    expected = brute_force_groups(assign_ids(texts), size)
    assert (
        count_rows(groups_df, "doc_id", "n_shingles", "component_id", "kept")
        == expected
    )


def test_deduplication_keeps_one_unchanged_row_per_group(spark):
    text_a = make_random_text(1, 90)
    text_b = make_random_text(2, 90)
    text_c = make_random_text(3, 90)
    expected = [(4, text_a), (4, text_b), (None, text_c), (7, None), (8, None)]
    duplicates = [
        (4, text_a),
        (9, replace_random_words(text_a, 1, 1)),
        (None, text_b),
        (None, text_c),
        (7, None),
    ]
    assert count_rows(
        drop_near_duplicates(documents(spark, expected + duplicates))
    ) == count_rows(documents(spark, expected))


def test_min_and_max_long_ids_are_not_treated_as_null(spark):
    rows = [(None, "a b"), (2**63 - 1, "a b"), (-(2**63), "c"), (None, "d")]
    groups_df = find_near_duplicate_groups(documents(spark, rows))
    expected = [
        (None, 2**63 - 1),
        (2**63 - 1, 2**63 - 1),
        (-(2**63), -(2**63)),
        (None, None),
    ]
    assert count_rows(groups_df, "doc_id", "component_id") == Counter(expected)


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []


@pytest.mark.parametrize("with_bare_template", [False, True])
def test_shared_template_does_not_trigger_all_pairs_comparison(
    spark, monkeypatch, with_bare_template
):
    pair_count = spark.sparkContext.accumulator(0)
    original_row_pairs = near_duplicates._row_pairs

    def spy_row_pairs(first, partner_counts):
        pair_count.add(int(partner_counts.sum()))
        return original_row_pairs(first, partner_counts)

    monkeypatch.setattr(near_duplicates, "NEIGHBOURS", 0)
    monkeypatch.setattr(near_duplicates, "_row_pairs", spy_row_pairs)
    template = make_random_text(1, 120)
    texts = [f"{template} {make_random_text(10 + n, 16)}" for n in range(400)]
    texts += [f"{text} again" for text in texts[:3]] + [template] * with_bare_template
    groups_df = find_near_duplicate_groups(documents(spark, assign_ids(texts)))
    expected = brute_force_groups(assign_ids(texts), 5)
    assert (
        count_rows(groups_df, "doc_id", "n_shingles", "component_id", "kept")
        == expected
    )
    assert 0 < pair_count.value <= 2 * near_duplicates.NUM_BANDS * len(texts)
