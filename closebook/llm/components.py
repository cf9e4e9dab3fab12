"""Connected components of a graph given as an edge table."""

import math
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebook.llm.batches import Batches, Columns, map_batches
from closebook.llm.workspace import Workspace

EDGES_PER_TASK = 1_000_000


def spanning_forest_edges(endpoints: np.ndarray) -> Columns:
    """Link each non-root node to the smallest node in its component, given a 2 x N edge array."""
    nodes, endpoints = np.unique(endpoints, return_inverse=True)
    root = np.arange(len(nodes))
    while (endpoints := root[endpoints[:, endpoints[0] != endpoints[1]]]).size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent
    has_parent = root < np.arange(len(nodes))
    return dict(node=nodes[has_parent], parent=nodes[root[has_parent]])


def _contract_partition(batches: Batches) -> Iterator[Columns]:
    if edge_arrays := [[batch["node"], batch["parent"]] for batch in batches]:
        yield spanning_forest_edges(np.hstack(edge_arrays))


def components(
    ws: Workspace, links: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. Roots are omitted.

    Each iteration contracts the edges within every partition. Each node then links its parents to
    the smallest of them and jumps to its grandparent (pointer jumping), so the iteration count is
    logarithmic in the component size. A high-degree node's edges are never collected in one task.
    """
    edges = ws.write(links.toDF("node", "parent"))
    while True:
        num_partitions = math.ceil((edges.count + 1) / links_per_task)
        partitioned = edges.rows.repartition(num_partitions)
        forest = ws.table(
            map_batches(partitioned, _contract_partition, "node long, parent long")
        )
        roots = ws.table(forest.groupBy("node").agg(F.min("parent").alias("root")))
        joined = forest.join(roots, "node").join(
            roots.toDF("parent", "above"), "parent", "left"
        )
        is_extra_parent = F.col("parent") != F.col("root")
        updated_edges = joined.select(
            F.when(is_extra_parent, F.col("parent"))
            .otherwise(F.col("node"))
            .alias("node"),
            F.when(is_extra_parent, F.col("root"))
            .otherwise(F.coalesce("above", "parent"))
            .alias("parent"),
            (is_extra_parent | F.col("above").isNotNull()).alias("moved"),
        )
        edges = ws.write(updated_edges, moved=F.count_if("moved"))
        if not edges.metrics["moved"]:
            return roots
