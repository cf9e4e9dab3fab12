"""Test that the prefix filter keeps both sets of each similar pair and prunes template-only overlap."""

import random
from itertools import combinations

import pytest

from closebook.llm.prefix_filter import filter_candidate_sets
from closebook.llm.workspace import workspace
from tests.support import make_df


def compute_reach_by_node(spark, sets, roots, threshold):
    rows = [
        (node, root, sorted(shingles))
        for node, (root, shingles) in enumerate(zip(roots, sets))
    ]
    sets_df = make_df(
        spark, "node long, root long, shingles array<long>", rows
    ).repartition(3)
    with workspace(spark) as ws:
        return {
            row.node: row.reach
            for row in filter_candidate_sets(ws, sets_df, threshold).collect()
        }


@pytest.mark.parametrize("percent", [60, 80, 100])
def test_keeps_all_similar_pairs_across_components(spark, percent):
    rng = random.Random(percent)
    sets = [set(rng.sample(range(4000), rng.randint(1, 40))) for _ in range(60)]
    for _ in range(200):
        edited = rng.choice(sets) | set(rng.sample(range(4000), rng.randint(0, 3)))
        sets.append(
            edited - set(rng.sample(sorted(edited), rng.randint(0, len(edited) // 5)))
        )
    roots = [rng.randrange(20) for _ in sets]
    reach_by_node = compute_reach_by_node(spark, sets, roots, percent / 100)

    similar_pairs = [
        (left, right, len(sets[left] & sets[right]))
        for left, right in combinations(range(len(sets)), 2)
        if roots[left] != roots[right]
        and 100 * len(sets[left] & sets[right])
        >= percent * len(sets[left] | sets[right])
    ]
    assert similar_pairs and len(reach_by_node) < len(sets)
    assert all(
        min(reach_by_node[left], reach_by_node[right]) >= overlap
        for left, right, overlap in similar_pairs
    )


def test_prunes_sets_that_only_share_a_template(spark):
    # Sets sharing the template plus two shingles have Jaccard similarity 102/130, just below 0.8.
    extra_shingles = [
        {-1 - n % 5, -9 - n % 7, *range(100 * n, 100 * n + 14)} for n in range(1, 80)
    ]
    sets = [shingles.union(range(100)) for shingles in extra_shingles]
    sets.append(sets[0] | {-99})
    assert compute_reach_by_node(spark, sets, range(len(sets)), 0.8) == {
        0: 116,
        79: 116,
    }


def test_keeps_pair_at_threshold_unless_in_same_component(spark):
    sets = [set(range(4)), set(range(5)), set(range(10, 14)), set(range(10, 15)), set()]
    assert compute_reach_by_node(spark, sets, [0, 1, 2, 2, 4], 0.8) == {0: 4, 1: 4}
    assert compute_reach_by_node(spark, [], [], 0.8) == {}
