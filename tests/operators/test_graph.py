import random
from collections import Counter

from pyspark.sql import functions as F

from closebook.operators import graph
from closebook.operators.graph import assign_dependency_waves, find_reachable_nodes
from closebook.operators.hierarchy import find_subtrees
from tests.support import count_rows, make_df


def test_finds_shortest_distances_with_cycles_and_duplicates(spark):
    randrange = random.Random(5).randrange
    edges = [(randrange(30), randrange(30)) for _ in range(70)]
    expected = Counter()
    for seed in (0, 1, 99):
        visited, frontier, distance = set(), {seed}, 0
        while frontier:
            expected.update((seed, node, distance) for node in frontier)
            visited |= frontier
            frontier = {
                target for source, target in edges if source in frontier
            } - visited
            distance += 1
    seeds_df = make_df(spark, "node int", [(0,), (1,), (1,), (99,)])
    assert (
        count_rows(
            find_reachable_nodes(
                seeds_df, make_df(spark, "source int, target int", edges * 2)
            )
        )
        == expected
    )


def test_item_is_scheduled_once_each_dependency_has_a_provider(spark):
    items = [
        ("base", "table", None),
        ("on old", "first", "old"),
        ("quick overload", "routine", "table"),
        ("slow overload", "routine", "report"),
        ("report", "report", "routine"),
        ("report", "report", "table"),
        ("dangling", "dangling", "dropped"),
        ("hen", "hen", "egg"),
        ("egg", "egg", "hen"),
    ]
    waves_df = assign_dependency_waves(
        make_df(spark, "item string, provides string, needs string", items),
        make_df(spark, "provides string", [("old",), ("old",)]),
    )
    assert count_rows(waves_df) == Counter(
        [
            ("base", 1),
            ("on old", 1),
            ("quick overload", 2),
            ("report", 3),
            ("slow overload", 4),
        ]
    )


def test_long_chains_converge_in_few_iterations(spark, written_plans):
    links_df = spark.range(1000).selectExpr(
        "id AS node", "nullif(id - 1, -1) AS parent"
    )
    items_df = links_df.selectExpr(
        "node AS item", "node AS provides", "parent AS needs"
    )
    traversal_dfs = [
        find_subtrees(links_df, F.col("node") == 0).select("node", "distance"),
        find_reachable_nodes(
            links_df.filter("node = 0"), links_df.toDF("target", "source").dropna()
        ).drop("origin"),
        assign_dependency_waves(
            items_df, items_df.select("provides").limit(0)
        ).selectExpr("item", "wave - 1"),
    ]
    assert len(written_plans) < 60
    for traversal_df in traversal_dfs:
        assert count_rows(traversal_df) == Counter((node, node) for node in range(1000))


def test_rows_read_scale_linearly_with_layered_graph_depth(spark, monkeypatch):
    def read_and_count(
        table, partitions=None, original_read=graph._NodePartitionedTable.read
    ):
        df = original_read(table, partitions)
        rows_read[-1] += df.count()
        return df

    monkeypatch.setattr(graph._NodePartitionedTable, "read", read_and_count)
    rows_read = []
    seed_df = make_df(spark, "node int", [(0,)])
    for depth in (5, 15):
        edges = [
            (node, node // 2 * 2 + offset)
            for node in range(2 * depth)
            for offset in (2, 3)
        ]
        rows_read.append(0)
        reachable_df = find_reachable_nodes(
            seed_df, make_df(spark, "source int, target int", edges)
        )
        assert count_rows(reachable_df) == Counter(
            (0, n, n // 2) for n in range(2 * depth + 2) if n != 1
        )
    assert rows_read[1] < 4.5 * rows_read[0]
