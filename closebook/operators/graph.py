"""Traversal of directed graphs in which a node may have multiple parents.

A node with a single incoming edge is reached one step after its parent, so chains and trees of such
nodes are first contracted by pointer jumping. Traversal then takes one iteration per junction (a
node left after contraction) on a path, regardless of chain length. Depth is unlimited, and losing
an executor costs one iteration.

The contracted edges and the visited set are both hash-partitioned by node. Each iteration reads
only the partitions containing its frontier, and appends to the visited set without rewriting it.

All joins are sort-merge joins. Node data compresses so well that Spark would underestimate the size
of a large subgraph and collect it on the driver for a broadcast in every iteration.
"""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebook.functions.logic import literal_columns
from closebook.operators.hierarchy import resolve_roots
from closebook.operators.keyed import lookup
from closebook.operators.reshape import create_empty_df
from closebook.sources.scratch import (
    PARTITION_NAME_COLUMN,
    materialize,
    new_scratch_path,
    write_new_folder,
)

PAIR_COLUMNS = ["origin", "node"]
MIN_PARTITIONS = 32
HOPS_PER_PARTITION = 1_000_000


class _NodePartitionedTable:
    """An append-only table, hash-partitioned by the node column ``key``."""

    def __init__(self, rows: DataFrame, key: str, num_partitions: int) -> None:
        self._spark = rows.sparkSession
        self._schema = rows.schema
        self._folder = new_scratch_path(self._spark)
        self._partition = F.pmod(F.xxhash64(key), num_partitions)
        self._filled: dict[str, set[int]] = {}
        self.add(rows)

    def add(self, rows: DataFrame) -> None:
        """Append a batch, storing its rows in ``newest`` and its partition IDs in ``touched``."""
        rebalanced_df = rows.withColumn("_partition", self._partition).hint(
            "rebalance", "_partition"
        )
        folder = f"{self._folder}/addition={len(self._filled)}"
        written = write_new_folder(
            rebalanced_df.select(*self._schema.names), folder, self._partition
        )
        self.newest, self.touched = written.rows, set(map(int, written.slices()))
        self._filled[folder] = self.touched

    def read(self, partitions: set[int] | None = None) -> DataFrame:
        """Read the given partitions, or all partitions by default."""
        selected_ids = (
            set().union(*self._filled.values()) if partitions is None else partitions
        )
        folders = [
            folder
            for folder, written_ids in self._filled.items()
            if written_ids & selected_ids
        ]
        if not folders:
            return create_empty_df(self._spark, self._schema)
        reader = self._spark.read.schema(self._schema).option("basePath", self._folder)
        return (
            reader.parquet(*folders)
            .filter(F.col(PARTITION_NAME_COLUMN).isin(selected_ids))
            .select(*self._schema.names)
        )


def _expand_frontier(frontier: DataFrame, hops: DataFrame) -> DataFrame:
    neighbors = frontier.withColumnRenamed("node", "source").join(
        hops.hint("merge"), "source"
    )
    return neighbors.withColumn("distance", F.col("distance") + F.col("length"))


def _aggregate_distances(visits: DataFrame, **conditions: Column) -> DataFrame:
    """Compute one distance per origin-node pair and named condition, using the matching visits.

    ``gates`` is the number of inputs a node requires. Its distance is the maximum of the shortest
    distances through each ``gate``, or null until all of them have been reached.
    """
    distance = F.col("distance")
    min_per_gate = (
        F.min(F.when(condition, distance)).alias(name)
        for name, condition in conditions.items()
    )
    max_across_gates = (
        F.when(F.count(name) == F.max("gates"), F.max(name)).alias(name)
        for name in conditions
    )
    return (
        visits.groupBy(*PAIR_COLUMNS, "gate", "gates")
        .agg(*min_per_gate)
        .groupBy(*PAIR_COLUMNS)
        .agg(*max_across_gates)
    )


def _contract_chains(
    edges: DataFrame, seeds: DataFrame, needs_all: Column
) -> tuple[DataFrame, DataFrame]:
    """Return the hops to each chain node from its upstream junction, and the hops into junctions."""
    in_degrees = edges.groupBy("node").agg(
        F.count("*").alias("edges"), F.min("source").alias("parent")
    )
    links = (
        in_degrees.filter("edges = 1")
        .join(seeds.hint("merge"), "node", "left_anti")
        .drop("edges")
    )
    chains = resolve_roots(links).selectExpr(
        "top AS source", "node", "distance AS length"
    )
    edges_with_degree = lookup(edges, in_degrees.hint("merge"), ["node"])
    junction_edges = edges_with_degree.join(chains.hint("merge"), "node", "left_anti")
    chain_heads = chains.toDF("head", "source", "depth").hint("merge")
    return chains, junction_edges.join(chain_heads, "source", "left").select(
        F.coalesce("head", "source").alias("source"),
        "node",
        (F.zeroifnull("depth") + 1).alias("length"),
        F.when(needs_all, F.col("source")).alias("gate"),
        F.when(needs_all, F.col("edges")).otherwise(1).alias("gates"),
    )


def _traverse(seeds: DataFrame, edges: DataFrame, needs_all: Column) -> DataFrame:
    """Traverse the graph from ``seeds``.

    Nodes matching ``needs_all`` require all their incoming edges; other nodes require any one.
    """
    edges = materialize(
        edges.select("source", F.col("target").alias("node")).dropna().distinct()
    )
    seeds = materialize(seeds.distinct())
    chains, hops = _contract_chains(edges, seeds, needs_all)
    hops = write_new_folder(hops)
    num_partitions = MIN_PARTITIONS + hops.count // HOPS_PER_PARTITION
    hops_by_source = _NodePartitionedTable(hops.rows, "source", num_partitions)

    column_types = dict(
        hops.rows.dtypes, distance=dict(hops.rows.dtypes)["length"], step="int"
    )
    initial_columns = literal_columns(gate=None, gates=1, distance=0, step=0)
    initial_columns = {
        name: value.cast(column_types[name]) for name, value in initial_columns.items()
    }
    visited = _NodePartitionedTable(
        seeds.withColumns(initial_columns), "node", num_partitions
    )
    for step in count():
        if not visited.touched:
            shortest = _aggregate_distances(
                visited.read(), distance=F.lit(True)
            ).dropna(subset=["distance"])
            return shortest.union(
                _expand_frontier(shortest, chains).select(*shortest.columns)
            )
        visits = visited.read(visited.touched).join(
            visited.newest.hint("merge"), PAIR_COLUMNS, "left_semi"
        )
        distances = _aggregate_distances(
            visits, distance=F.lit(True), before=F.col("step") < step
        )
        frontier = distances.filter(~F.col("distance").eqNullSafe(F.col("before")))
        candidates = _expand_frontier(
            frontier, hops_by_source.read(visited.touched)
        ).groupBy(*PAIR_COLUMNS, "gate", "gates")
        visited.add(
            candidates.agg(
                F.min("distance").alias("distance"), F.lit(step + 1).alias("step")
            )
        )


def find_reachable_nodes(seeds: DataFrame, edges: DataFrame) -> DataFrame:
    """Find the nodes reachable from each seed (``node``) along ``source`` to ``target`` edges.

    All seeds are searched at once. Returns ``origin``, ``node`` and their shortest ``distance``;
    each seed reaches itself at distance 0.
    """
    return _traverse(
        seeds.select(F.col("node").alias("origin"), "node"), edges, F.lit(False)
    )


def assign_dependency_waves(items: DataFrame, available_names: DataFrame) -> DataFrame:
    """Assign each ``item`` the earliest ``wave`` in which all its dependencies are satisfied.

    ``items`` has one row per item and name it ``needs`` (null for none), along with the name it
    ``provides``. ``available_names`` lists the names available from the start. Any one provider of
    a name satisfies that dependency from the next wave on. Items whose dependencies are never
    satisfied are omitted.
    """

    def build_node(item_column: str | None, name_column: str | None) -> Column:
        field_sources = {"item": item_column, "provides": name_column}
        typed_fields = (
            (F.col(column) if column else F.lit(None))
            .cast(items.schema[field].dataType)
            .alias(field)
            for field, column in field_sources.items()
        )
        return F.struct(*typed_fields)

    items = materialize(items)
    unmet_dependencies = items.dropna(subset=["needs"]).join(
        available_names.toDF("needs"), "needs", "left_anti"
    )
    dependency_edges = unmet_dependencies.select(
        build_node(None, "needs"), build_node("item", None)
    )
    provider_edges = items.select(
        build_node("item", None), build_node(None, "provides")
    )
    edges = dependency_edges.union(provider_edges).toDF("source", "target")
    ready_items = items.join(unmet_dependencies.select("item"), "item", "left_anti")
    seeds = ready_items.select(
        F.lit(0).alias("origin"), build_node("item", None).alias("node")
    )
    # A name requires any one of its providers, whereas an item requires all its dependencies.
    reached = _traverse(seeds, edges, needs_all=F.col("node.item").isNotNull())
    # Each wave spans two edges: item -> name -> item.
    return reached.selectExpr("node.item", "int(distance / 2) + 1 wave").dropna(
        subset=["item"]
    )
