"""Test the hierarchy operators against a pure-Python traversal of each node's ancestors."""

import random
from collections import Counter, defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from closebook.operators import hierarchy
from tests.support import count_rows, make_df


def make_chain(prefix, length, first_parent):
    """Return a node-to-parent mapping for a chain whose first node has parent ``first_parent``."""
    return {
        f"{prefix}{n}": f"{prefix}{n - 1}" if n else first_parent for n in range(length)
    }


def make_random_hierarchy(seed):
    choice = random.Random(seed).choice
    names = [f"n{n}" for n in range(120)]
    return {name: choice([*names, None, "unknown"]) for name in names}


HIERARCHIES = {
    "deep and faulty": {
        **make_chain("deep", 140, None),
        **make_chain("lost", 9, "nobody"),
        **make_chain("ring", 12, "ring11"),
        **make_chain("tail", 20, "ring3"),
        **make_chain("twig", 2, "ring9"),
        **make_chain("even", 8, "even7"),
        **make_chain("self", 3, "self0"),
        "alone": "alone",
    },
    "cycles longer than any sound chain": {
        "top": None,
        **make_chain("ring", 37, "ring20"),
    },
    "random": make_random_hierarchy(1),
}


def trace_ancestors(parents, node):
    """Return the ancestor path, starting with ``node``, and the parent at which traversal stops."""
    path = [node]
    while parents[path[-1]] in parents and parents[path[-1]] not in path:
        path.append(parents[path[-1]])
    return path, parents[path[-1]]


@pytest.fixture(params=HIERARCHIES)
def parents(request):
    return HIERARCHIES[request.param]


@pytest.fixture
def links(spark, parents):
    return make_df(spark, "node string, parent string", list(parents.items()))


def test_resolve_roots(parents, links):
    expected = {}
    for node in parents:
        path, last_parent = trace_ancestors(parents, node)
        if last_parent is None:
            expected[node] = (path[-1], len(path) - 1, "ROOT", path[::-1])
        elif last_parent not in parents:
            expected[node] = (last_parent, len(path), "ORPHAN", path[::-1])
    resolved = hierarchy.resolve_roots(links, with_path=True).collect()
    assert len(resolved) == len(expected)
    assert {
        row.node: (row.top, row.distance, row.outcome, row.path) for row in resolved
    } == expected


def test_find_ancestors(parents, links):
    assert count_rows(hierarchy.find_ancestors(links)) == Counter(
        (node, ancestor, distance)
        for node in parents
        for distance, ancestor in enumerate(trace_ancestors(parents, node)[0])
        if distance
    )


def test_find_hierarchy_faults(parents, links):
    expected = Counter()
    for node in parents:
        path, last_parent = trace_ancestors(parents, node)
        if last_parent in path:
            fault = "IN_CYCLE" if last_parent == node else "BELOW_CYCLE"
            expected[node, fault, min(path[path.index(last_parent) :])] += 1
        elif last_parent is not None:
            expected[node, "ORPHAN", last_parent] += 1
    assert count_rows(hierarchy.find_hierarchy_faults(links)) == expected


def test_compute_subtree_totals(spark, parents):
    choice = random.Random(3).choice
    values = {
        node: choice([None, Decimal("0.5"), Decimal(7), Decimal(-2)])
        for node in parents
    }
    descendants_by_node = defaultdict(dict)
    for node in parents:
        for distance, ancestor in enumerate(
            trace_ancestors(parents, node)[0][1:], start=1
        ):
            descendants_by_node[ancestor][node] = distance
    expected = Counter()
    for node, descendants in descendants_by_node.items():
        non_null_values = [
            values[member] for member in descendants if values[member] is not None
        ]
        distances = list(descendants.values())
        total = sum(non_null_values) if non_null_values else None
        expected[node, distances.count(1), len(descendants), total, max(distances)] += 1

    rows = [(node, parent, values[node]) for node, parent in parents.items()]
    totals_df = hierarchy.compute_subtree_totals(
        make_df(spark, "node string, parent string, value decimal(26,6)", rows)
    )
    assert (
        count_rows(totals_df, "node", "children", "members", "total", "depth")
        == expected
    )


def test_find_subtrees_returns_full_subtree_for_each_nested_root(spark):
    parents = {
        **make_chain("a", 4, None),
        **make_chain("ring", 2, "ring1"),
        "below": "ring0",
    }
    links_df = make_df(spark, "node string, parent string", list(parents.items()))
    subtrees_df = hierarchy.find_subtrees(
        links_df, F.col("node").isin("a1", "a3", "below", "unknown")
    )
    assert count_rows(subtrees_df, "top", "node", "distance") == Counter(
        [
            ("a1", "a1", 0),
            ("a1", "a2", 1),
            ("a1", "a3", 2),
            ("a3", "a3", 0),
            ("below", "below", 0),
        ]
    )


@pytest.mark.parametrize("length", [1, 3])
def test_find_subtrees_raises_when_root_is_in_cycle(spark, length):
    cycle = make_chain("ring", length, f"ring{length - 1}")
    links_df = make_df(spark, "node string, parent string", list(cycle.items()))
    with pytest.raises(hierarchy.CycleError, match="ring0"):
        hierarchy.find_subtrees(links_df, F.col("node") == "ring0")
