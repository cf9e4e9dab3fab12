"""Synchronise the pay review grid, which users also edit manually, with employee history.

If history has conflicting values for a process and employee, the grid row is left unchanged and the
key is reported in ``eligibility_conflicts``, so one bad record never blocks a whole review.
"""

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from closebook.operators.keyed import latest_per_key
from closebook.operators.merge import (
    MERGE_ACTION_COLUMN,
    INSERT,
    KEEP,
    UPDATE,
    merge_action_counts,
    assign_where,
    merge,
    drop_deleted_rows,
)
from closebook.operators.reshape import union_all
from closebook.plans.staff.snapshot import (
    CONFLICTS_COLUMN,
    GRID_KEY,
    select_conflicts,
    deduplicate_with_conflicts,
    filter_open_processes,
    population,
    get_employed_versions,
)
from closebook.sources.scratch import WriteResult, materialize
from closebook.sources.warehouse import Warehouse

INACTIVE_STATUS = 0
AMBIGUOUS = "AMBIGUOUS"


def _has_conflicts() -> Column:
    return F.col(CONFLICTS_COLUMN).isNotNull()


def merge_population(
    grid: DataFrame, eligible: DataFrame, processes: DataFrame
) -> DataFrame:
    """Merge the eligible population into the given processes' rows; leave other rows unchanged.

    A row's ``scope_id`` is set on insert and never updated.
    """
    selected_processes = processes.select("process_id", F.lit(True).alias("_chosen"))
    return merge(
        grid.join(selected_processes, "process_id", "left"),
        eligible,
        GRID_KEY,
        scope=F.col("_chosen"),
        hold=_has_conflicts(),
        update_columns=eligible.drop(*GRID_KEY, "scope_id", CONFLICTS_COLUMN).columns,
    ).drop("_chosen")


def hide_inactive(grid: DataFrame, is_refreshed: Column) -> DataFrame:
    """Set ``hidden_flag`` on inactive refreshed rows and clear it on active ones, unless frozen."""
    should_update = is_refreshed & ~F.col("hidden_flag_frozen").eqNullSafe(1)
    hidden_flag = F.when(F.col("status_code") == INACTIVE_STATUS, 1)
    return assign_where(grid, should_update, {"hidden_flag": hidden_flag})


def _write_conflicts(warehouse: Warehouse, source: DataFrame) -> WriteResult:
    return warehouse.table("eligibility_conflicts").replace(select_conflicts(source))


def _get_counts_per_merge(action_counts: dict[str, int]) -> dict[str, int]:
    """Return population and flag merge counts. Every upserted row counts as a flag update."""
    flag_counts = {
        "inserted": 0,
        "updated": action_counts["inserted"] + action_counts["updated"],
        "deleted": 0,
    }
    return {
        f"{name}_{action}": row_count
        for name, counts in {"population": action_counts, "flags": flag_counts}.items()
        for action, row_count in counts.items()
    }


def eligibility_sync(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    scope: str | None = None,
    process_id: int | None = None,
    user: str | None = None,
) -> DataFrame:
    """Synchronise the open processes, optionally filtered by scope or id; return the whole grid.

    The population and the hidden flags are merged in a single write, so the grid never shows one
    without the other. Counts are logged separately for each.
    """
    warehouse = Warehouse(spark, data_dir, output_dir, user)
    with warehouse.log.step("eligibility_sync") as step:
        grid_table = warehouse.table("eligibility")
        processes = filter_open_processes(
            warehouse.read("merit_processes"), scope, process_id
        )
        eligible = materialize(
            population(processes, warehouse.read("employee_history"))
        )
        conflicts = _write_conflicts(warehouse, eligible)

        observation = Observation()
        merged = merge_population(grid_table.read(), eligible, processes)
        retained = drop_deleted_rows(
            merged.observe(observation, *merge_action_counts())
        )
        result = grid_table.replace(
            hide_inactive(
                retained, F.col(MERGE_ACTION_COLUMN).isin(INSERT, UPDATE)
            ).drop(MERGE_ACTION_COLUMN)
        )
        step.rows_written = result.count
        step.counts = {
            **_get_counts_per_merge(observation.get),
            "ambiguous_keys": conflicts.count,
        }
    return grid_table.read()


def eligibility_scope_sync(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    scope: str | None = "SC01",
    process_id: int | None = None,
    user: str | None = None,
) -> DataFrame:
    """Synchronise one scope's processes. Rows in other scopes are never updated or deleted."""
    return eligibility_sync(
        spark,
        data_dir,
        output_dir=output_dir,
        scope=scope,
        process_id=process_id,
        user=user,
    )


def eligibility_merge_counts(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Dry-run a sync and return merge action counts per open process, leaving the grid unchanged.

    The action and key of every affected row are written to ``eligibility_actions``.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    processes = filter_open_processes(warehouse.read("merit_processes"))
    history = warehouse.read("employee_history")
    eligible = materialize(
        population(processes, history).select(*GRID_KEY, CONFLICTS_COLUMN)
    )
    merged = merge_population(
        warehouse.read("eligibility").select(GRID_KEY), eligible, processes
    )
    skipped = select_conflicts(eligible).select(
        *GRID_KEY, F.lit(AMBIGUOUS).alias(MERGE_ACTION_COLUMN)
    )
    affected = merged.filter(F.col(MERGE_ACTION_COLUMN) != KEEP).unionByName(skipped)
    actions = warehouse.table("eligibility_actions").replace(affected).rows
    return (
        union_all([actions, processes.select("process_id")])
        .groupBy("process_id")
        .agg(
            *merge_action_counts(),
            F.count_if(F.col(MERGE_ACTION_COLUMN) == AMBIGUOUS).alias("ambiguous_keys"),
        )
    )


def eligibility_status_merge(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Update only the status and hidden flag in the stored grid, without inserts or deletes."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    grid_table = warehouse.table("eligibility")
    processes = filter_open_processes(warehouse.read("merit_processes"))
    versions = get_employed_versions(processes, warehouse.read("employee_history"))
    statuses = materialize(
        deduplicate_with_conflicts(versions.select(*GRID_KEY, "status_code"))
    )
    _write_conflicts(warehouse, statuses)

    merged = merge(
        grid_table.read(),
        statuses,
        GRID_KEY,
        hold=_has_conflicts(),
        insert=False,
        delete=False,
    )
    is_updated = F.col(MERGE_ACTION_COLUMN) == UPDATE
    result = grid_table.replace(
        hide_inactive(merged, is_updated), audit_columns=[MERGE_ACTION_COLUMN]
    )
    return result.rows.select(
        *GRID_KEY,
        "status_code",
        "hidden_flag",
        "hidden_flag_frozen",
        is_updated.alias("updated"),
    )


def update_from_latest(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Update the job and salary of every stored grid row from the employee's latest version."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    grid_table = warehouse.table("eligibility")
    order_columns = ["start_date", "version_id"]
    value_columns = ["job_code", "annual_salary"]
    versions = warehouse.read("employee_history").select(
        "employee_code", *order_columns, *value_columns
    )
    latest_versions = latest_per_key(versions, ["employee_code"], order_columns).drop(
        *order_columns
    )
    merged = merge(
        grid_table.read(),
        latest_versions,
        ["employee_code"],
        insert=False,
        delete=False,
    )
    result = grid_table.replace(merged, audit_columns=[MERGE_ACTION_COLUMN])
    return result.rows.select(
        *GRID_KEY,
        *value_columns,
        (F.col(MERGE_ACTION_COLUMN) == UPDATE).alias("was_matched"),
    )
