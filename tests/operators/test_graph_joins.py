"""Test that graph traversal avoids broadcasts, which would send graph data through the driver."""

from closebook.operators.graph import find_reachable_nodes
from tests.support import count_rows, make_df, plan


def test_traversal_uses_no_broadcast_joins(spark, written_plans):
    edges_df = make_df(
        spark, "source int, target int", [(1, 2), (2, 3), (3, 4), (1, 4), (4, 5)]
    )
    reachable_df = find_reachable_nodes(make_df(spark, "node int", [(1,)]), edges_df)
    assert dict(count_rows(reachable_df, "node", "distance").keys()) == {
        1: 0,
        2: 1,
        3: 2,
        4: 1,
        5: 2,
    }
    assert "BroadcastExchange" not in "".join([*written_plans, plan(reachable_df)])
