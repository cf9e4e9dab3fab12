"""Operators for parent-child hierarchies of any depth, including cycles and missing parents.

All operators take ``links``: one row per ``node``, with its ``parent`` or null. They use pointer
jumping: each iteration replaces a node's pointer with its target's pointer, doubling the distance
covered. A chain of a million links takes twenty iterations, versus a million for a recursive query.

Every iteration is materialized to the shared folder. This keeps query plans short, tolerates
executor loss, and lets adaptive execution split skewed join keys, such as a manager with a very
large team.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebook.functions.amounts import TOTAL, total
from closebook.operators.keyed import lookup
from closebook.operators.ordered import add_preceding_aggregates
from closebook.operators.reshape import union_all
from closebook.sources.scratch import materialize, write_new_folder

ROOT = "ROOT"
ORPHAN = "ORPHAN"
IN_CYCLE = "IN_CYCLE"
BELOW_CYCLE = "BELOW_CYCLE"


class CycleError(ValueError):
    """Raised when a selected root is on a cycle, so traversal would never terminate."""


def _as_jump_targets(state: DataFrame, *columns: str) -> DataFrame:
    """Prepare ``state`` for a self-join on ``top``, nesting its pointer and ``columns`` in ``above``."""
    return state.select(
        F.col("node").alias("top"), F.struct("top", *columns).alias("above")
    )


def resolve_roots(links: DataFrame, with_path: bool = False) -> DataFrame:
    """Resolve each node's topmost ancestor, omitting nodes whose ancestry contains a cycle.

    ``outcome`` is ``ROOT`` if ``top`` is a node without a parent, and ``ORPHAN`` if ``top`` refers
    to a missing node. ``distance`` is the number of links to ``top``, and ``path`` lists the nodes
    from the top down.
    """
    is_root = F.col("parent").isNull()
    is_unresolved = F.col("outcome").isNull()
    initial_columns = {
        "top": F.coalesce("parent", "node"),
        "distance": F.when(is_root, 0).otherwise(1),
        "outcome": F.when(is_root, ROOT),
    }
    jump_columns = {
        "top": F.coalesce("above.top", "top"),
        "distance": F.col("distance") + F.zeroifnull("above.distance"),
        "outcome": F.when(F.col("above").isNull(), ORPHAN).otherwise(
            F.col("above.outcome")
        ),
    }
    if with_path:
        initial_columns["path"] = F.array("node")
        jump_columns["path"] = F.coalesce(F.concat("above.path", "path"), "path")
    propagated_columns = [name for name in initial_columns if name != "top"]

    state = write_new_folder(
        links.withColumns(initial_columns), climbing=F.count_if(is_unresolved)
    )
    resolved_dfs = [state.rows.filter(~is_unresolved)]
    while state.metrics["climbing"]:
        # Avoid a broadcast, which would send all nodes through the driver in every iteration.
        targets = _as_jump_targets(
            union_all([*resolved_dfs[:-1], state.rows]), *propagated_columns
        ).hint("merge")
        updated_df = (
            state.rows.filter(is_unresolved)
            .join(targets, "top", "left")
            .withColumns(jump_columns)
        )
        state = write_new_folder(
            updated_df.drop("above"), climbing=F.count_if(is_unresolved)
        )
        if state.metrics["climbing"] == state.count:
            # Depths are contiguous, so if no node was resolved, the rest are on or below cycles.
            break
        resolved_dfs.append(state.rows.filter(~is_unresolved))
    return union_all(resolved_dfs)


def find_subtrees(links: DataFrame, is_root: Column) -> DataFrame:
    """Return each selected root and its descendants, with that root as ``top``.

    A descendant of two selected roots appears under both. A root on a cycle raises ``CycleError``.
    """
    links = materialize(links)
    roots = links.filter(is_root).selectExpr("node", "node AS top", "0 AS distance")
    subtree_nodes = materialize(roots)
    pointers = links.selectExpr("node", "parent AS top")
    span = 1
    while True:
        # Invariant: ``pointers`` maps each node to its ancestor ``span`` links up, and
        # ``subtree_nodes`` contains all nodes fewer than ``span`` links below a root.
        descendants = pointers.join(
            _as_jump_targets(subtree_nodes, "distance"), "top"
        ).select(
            "node", "above.top", (F.col("above.distance") + span).alias("distance")
        )
        batch = write_new_folder(
            descendants, looping=F.count_if(F.col("node") == F.col("top"))
        )
        if batch.metrics["looping"]:
            raise CycleError(
                f"root {batch.rows.filter('node = top').first().top} lies on a cycle"
            )
        if not batch.count:
            return links.join(subtree_nodes, "node")
        subtree_nodes = subtree_nodes.union(batch.rows)
        span = span * 2
        pointers = materialize(
            pointers.join(_as_jump_targets(pointers), "top").select("node", "above.top")
        )


def find_ancestors(links: DataFrame) -> DataFrame:
    """Pair each ``node`` with every ancestor (``top``) other than itself, and their ``distance``."""
    parent_pairs = (
        links.filter(F.col("node") != F.col("parent"))
        .select("node", F.col("parent").alias("top"), F.lit(1).alias("distance"))
        .transform(
            lookup, links.select(F.col("node").alias("top")), ["top"], "left_semi"
        )
    )
    span = 1
    batch = write_new_folder(parent_pairs, unfinished=F.count("*"))
    ancestor_pairs = batch.rows
    while batch.metrics["unfinished"]:
        new_pairs = (
            batch.rows.filter(F.col("distance") == span)
            .join(_as_jump_targets(ancestor_pairs, "distance"), "top")
            .select(
                "node", "above.top", (F.col("above.distance") + span).alias("distance")
            )
            .filter(F.col("node") != F.col("top"))
            .join(ancestor_pairs, ["node", "top"], "left_anti")
        )
        span *= 2
        batch = write_new_folder(
            new_pairs, unfinished=F.count_if(F.col("distance") == span)
        )
        ancestor_pairs = ancestor_pairs.unionByName(batch.rows)
    return ancestor_pairs


def find_cycle_members(links: DataFrame) -> DataFrame:
    """Return the nodes on cycles, with their cycle's smallest node (``cycle``) and ``steps`` to it.

    A node remains a candidate only while it has an incoming pointer and points to another
    candidate. Acyclic chains are pruned from both ends, so the candidate set shrinks quickly.
    """
    initial_min = F.struct(
        F.col("node").alias("cycle"), F.lit(0).cast("long").alias("steps")
    )
    state = links.select(
        "node", F.col("parent").alias("top"), initial_min.alias("lowest")
    )
    span, candidate_count = 1, None
    while True:
        ancestor_min = F.col("above.lowest").withField(
            "steps", F.col("above.lowest.steps") + span
        )
        referenced_nodes = state.select(F.col("top").alias("node")).distinct()
        next_state = write_new_folder(
            state.join(referenced_nodes, "node", "left_semi")
            .join(_as_jump_targets(state, "lowest"), "top")
            .select(
                "node",
                "above.top",
                F.least("lowest", ancestor_min).alias("lowest"),
                (ancestor_min < F.col("lowest")).alias("lowered"),
            ),
            lowered=F.count_if("lowered"),
        )
        if (
            next_state.count in (0, candidate_count)
            and not next_state.metrics["lowered"]
        ):
            return next_state.rows.select("node", "lowest.*")
        state = next_state.rows
        span = span * 2
        candidate_count = next_state.count


def _detach_from_parents(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """Turn the given nodes into roots by setting their parent to null."""
    flagged_df = links.join(
        nodes.select("node", F.lit(True).alias("_cut")), "node", "left"
    )
    return flagged_df.withColumn(
        "parent", F.when(F.col("_cut").isNull(), F.col("parent"))
    ).drop("_cut")


def find_hierarchy_faults(links: DataFrame) -> DataFrame:
    """Return the nodes that have no path to a root, with the ``fault`` and its ``cause``."""
    links = materialize(links)
    cycle_members = find_cycle_members(links)
    resolved_df = resolve_roots(_detach_from_parents(links, cycle_members)).join(
        cycle_members.select(F.col("node").alias("top"), "cycle"), "top", "left"
    )
    is_orphan = F.col("outcome") == ORPHAN
    fault = (
        F.when(is_orphan, ORPHAN)
        .when(F.col("distance") == 0, IN_CYCLE)
        .otherwise(BELOW_CYCLE)
    )
    return resolved_df.filter(is_orphan | F.col("cycle").isNotNull()).select(
        "node", fault.alias("fault"), F.coalesce("cycle", "top").alias("cause")
    )


def _forest_totals(links: DataFrame) -> DataFrame:
    """Aggregate the descendants of each parent in an acyclic hierarchy.

    At the start of an iteration, a node's totals cover the ``span`` levels below it. They are added
    to the ancestor exactly ``span`` links up, whose totals then cover twice as many levels.
    """
    child_totals = links.groupBy(F.col("parent").alias("node")).agg(
        F.count("*").alias("children"),
        F.count("*").alias("members"),
        F.count("value").alias("valued"),
        total("value").alias("total"),
        F.lit(1).alias("depth"),
    )
    pointers = links.select("node", F.col("parent").alias("top"))
    state = write_new_folder(
        child_totals.join(pointers, "node"), pointing=F.count("top")
    )
    sum_columns = ("members", "valued", "total")
    span = 1
    while state.metrics["pointing"]:
        descendant_totals = state.rows.groupBy(F.col("top").alias("node")).agg(
            *[F.sum(name).alias(f"_{name}") for name in sum_columns],
            F.max("depth").alias("_depth"),
        )
        updated_sums = {
            name: F.coalesce(F.col(name) + F.col(f"_{name}"), name, f"_{name}")
            for name in sum_columns
        }
        updated_df = (
            state.rows.join(_as_jump_targets(state.rows), "top", "left")
            .join(descendant_totals, "node", "left")
            .withColumns({**updated_sums, "top": F.col("above.top")})
            .withColumn("depth", F.greatest("depth", F.col("_depth") + span))
        )
        state = write_new_folder(
            updated_df.select(*state.rows.columns), pointing=F.count("top")
        )
        span *= 2
    return state.rows.drop("top")


def _cycle_totals(cycle_members: DataFrame) -> DataFrame:
    """Compute totals for nodes on cycles from the totals of their attached subtrees.

    Every other node on the cycle or in its subtrees is a descendant of such a node. The maximum
    depth is found by measuring all depths from the cycle's smallest node, adding the cycle length
    (``lap``) where the path wraps around it.
    """
    depth_from_min = F.col("steps") + F.zeroifnull("depth")
    own_value = F.zeroifnull("value")
    own_value_count = F.col("value").isNotNull().cast("int")
    cycles = cycle_members.groupBy("cycle").agg(
        F.count("*").alias("lap"),
        F.sum(F.zeroifnull("members") + 1).alias("all_members"),
        F.sum(F.zeroifnull("valued") + own_value_count).alias("all_valued"),
        total(F.zeroifnull("total") + own_value).alias("all_total"),
        F.max(depth_from_min).alias("any_reach"),
    )
    running_max_df = add_preceding_aggregates(
        cycle_members, ["cycle"], ["steps"], {"passing_reach": ("max", depth_from_min)}
    )
    max_depth = F.greatest("any_reach", F.col("passing_reach") + F.col("lap")) - F.col(
        "steps"
    )
    descendant_total = F.when(
        F.col("all_valued") > own_value_count, F.col("all_total") - own_value
    )
    return lookup(running_max_df, cycles, ["cycle"]).select(
        "node",
        (F.zeroifnull("children") + (F.col("lap") > 1).cast("int")).alias("children"),
        (F.col("all_members") - 1).alias("members"),
        descendant_total.cast(TOTAL).alias("total"),
        max_depth.cast("int").alias("depth"),
    )


def compute_subtree_totals(links: DataFrame) -> DataFrame:
    """Roll up ``value`` through the hierarchy without building the transitive closure.

    Returns one row per node with descendants: its number of ``children``, its number of descendants
    (``members``), the ``total`` of their values and their maximum ``depth``. Nodes on a cycle are
    counted once.
    """
    links = materialize(links)
    cycle_members = find_cycle_members(links)
    tree_totals = _forest_totals(_detach_from_parents(links, cycle_members))
    member_totals = cycle_members.join(links.drop("parent"), "node").join(
        tree_totals, "node", "left"
    )
    return (
        tree_totals.join(cycle_members, "node", "left_anti")
        .drop("valued")
        .unionByName(_cycle_totals(member_totals))
        .filter(F.col("members") > 0)
    )
