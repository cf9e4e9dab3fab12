"""The reporting hierarchy of all employees with a version valid on the close date."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.context import CURRENT_CLOSE, ReportingContext
from closebook.operators import hierarchy
from closebook.plans.staff.history import get_staff_as_of
from closebook.sources.warehouse import read_table

NUM_LEVEL_COLUMNS = 4


def _read_manager_edges(
    spark: SparkSession, data_dir: str, context: ReportingContext, *columns: str
) -> DataFrame:
    history = read_table(spark, data_dir, "employee_history")
    staff = get_staff_as_of(history, context.month_end, "manager_code", *columns)
    return staff.withColumnsRenamed({"employee_code": "node", "manager_code": "parent"})


def _filter_connected_to_root(edges: DataFrame, with_path: bool = False) -> DataFrame:
    return hierarchy.resolve_roots(edges, with_path).filter(
        F.col("outcome") == hierarchy.ROOT
    )


def hierarchy_descendants(
    spark: SparkSession,
    data_dir: str,
    *,
    context: ReportingContext = CURRENT_CLOSE,
    roots: Sequence[str] | None = None,
) -> DataFrame:
    """Return each top-level manager, or each of ``roots``, with all descendants and their levels.

    Raises ``CycleError`` if one of the given roots is part of a cycle.
    """
    edges = _read_manager_edges(spark, data_dir, context)
    if roots is None:
        nodes = _filter_connected_to_root(edges)
    else:
        nodes = hierarchy.find_subtrees(edges, F.col("node").isin(list(roots)))
    return nodes.select("node", "parent", "top", "distance").toDF(
        "employee_code", "manager_code", "root_code", "lvl"
    )


def hierarchy_closure(
    spark: SparkSession, data_dir: str, *, context: ReportingContext = CURRENT_CLOSE
) -> DataFrame:
    """Return the employee-to-manager transitive closure, for access rules and subtree filters."""
    ancestors = hierarchy.find_ancestors(_read_manager_edges(spark, data_dir, context))
    return ancestors.withColumnsRenamed(
        {"node": "employee_code", "top": "ancestor_code"}
    )


def hierarchy_level_columns(
    spark: SparkSession, data_dir: str, *, context: ReportingContext = CURRENT_CLOSE
) -> DataFrame:
    """Flatten the hierarchy into level columns and a path, as needed for totals by level."""
    nodes = _filter_connected_to_root(
        _read_manager_edges(spark, data_dir, context), with_path=True
    )
    managers = nodes.select(
        F.col("parent").alias("node"), F.lit(True).alias("manages")
    ).distinct()
    return nodes.join(managers, "node", "left").select(
        F.col("node").alias("employee_code"),
        *[
            F.get("path", level).alias(f"lvl{level + 1:02d}")
            for level in range(NUM_LEVEL_COLUMNS)
        ],
        F.array_join("path", "/").alias("code_path"),
        F.col("manages").isNull().alias("is_leaf"),
    )


def hierarchy_payroll_rollup(
    spark: SparkSession, data_dir: str, *, context: ReportingContext = CURRENT_CLOSE
) -> DataFrame:
    """Return the size, depth and payroll of each manager's team, including indirect reports."""
    edges = _read_manager_edges(spark, data_dir, context, "annual_salary")
    team_totals = hierarchy.compute_subtree_totals(
        edges.withColumnRenamed("annual_salary", "value")
    )
    return team_totals.select("node", "children", "members", "depth", "total").toDF(
        "employee_code", "direct_reports", "team_size", "team_depth", "team_payroll"
    )


def hierarchy_faults(
    spark: SparkSession, data_dir: str, *, context: ReportingContext = CURRENT_CLOSE
) -> DataFrame:
    """Return employees not connected to a root, with the missing manager or cycle as the cause."""
    faults = hierarchy.find_hierarchy_faults(
        _read_manager_edges(spark, data_dir, context)
    )
    return faults.withColumnsRenamed({"node": "employee_code", "cause": "cause_code"})
