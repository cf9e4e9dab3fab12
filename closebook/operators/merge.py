"""SQL MERGE and UPDATE as DataFrame transformations that return a table's new state."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebook.functions.logic import all_of, is_true
from closebook.operators.keyed import lookup
from closebook.operators.reshape import union_all

MERGE_ACTION_COLUMN = "merge_action"
KEEP = "KEEP"
UPDATE = "UPDATE"
INSERT = "INSERT"
DELETE = "DELETE"


def assign_where(
    rows: DataFrame, condition: Column, values: Mapping[str, Column]
) -> DataFrame:
    """Update columns where ``condition`` is true, evaluating all values against the original row."""
    return rows.withColumns(
        {
            name: F.when(condition, value).otherwise(F.col(name))
            for name, value in values.items()
        }
    )


def _prepare_merge_source(
    source: DataFrame, keys: Sequence[str], values: Sequence[str], hold: Column
) -> DataFrame:
    """Return one row per source key, with ``_new_<name>`` value columns and an ``_applies`` flag."""
    error_message = F.concat(
        F.lit("several source rows for "), F.to_json(F.struct(*keys))
    )
    should_apply = F.when(F.count("*") > 1, F.raise_error(error_message)).otherwise(
        ~F.some(hold)
    )
    new_values = [F.first(name).alias(f"_new_{name}") for name in values]
    return source.groupBy(*keys).agg(should_apply.alias("_applies"), *new_values)


def merge(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    *,
    scope: Column | None = None,
    hold: Column | None = None,
    update_columns: Sequence[str] | None = None,
    insert_columns: Sequence[str] | None = None,
    insert: bool = True,
    delete: bool = True,
) -> DataFrame:
    """Merge ``source`` into the target rows that match ``scope``.

    Returns every target row and every inserted row, with its new values and its ``merge_action``.
    Pass the result to ``drop_deleted_rows`` to get the table's new state.

    - Matched rows have their ``update_columns`` overwritten, including with nulls.
    - Source rows with no in-scope match are inserted with their ``insert_columns``, even if the key
      exists out of scope. Both column lists default to all columns shared by the two tables.
    - In-scope target rows missing from the source are deleted.
    - Source rows matching ``hold`` are not applied, but prevent deletion of rows with their key.
    - Keys containing a null never match, and rows where ``scope`` is null are out of scope.
    - Duplicate source keys fail the job.

    Uses a left join plus an anti join, because Spark cannot split skewed keys in a full outer join.
    Out-of-scope rows are not shuffled. Materialize the source if it is expensive to compute.
    """
    in_scope = F.lit(True) if scope is None else is_true(scope)
    is_held = F.lit(False) if hold is None else is_true(hold)
    has_key = all_of(F.col(key).isNotNull() for key in keys)
    shared_columns = [
        name for name in source.columns if name in target.columns and name not in keys
    ]
    prepared_source = _prepare_merge_source(
        source.filter(has_key), keys, shared_columns, is_held
    )

    scoped_target = target.filter(in_scope)
    should_apply = F.col("_applies")
    action = (
        F.when(should_apply, UPDATE)
        .when(should_apply.isNull() & delete, DELETE)
        .otherwise(KEEP)
    )
    columns_to_update = shared_columns if update_columns is None else update_columns
    new_values = {name: F.col(f"_new_{name}") for name in columns_to_update}
    updated_df = assign_where(
        lookup(scoped_target, prepared_source, keys), should_apply, new_values
    )
    result_dfs = [
        target.filter(~in_scope).withColumn(MERGE_ACTION_COLUMN, F.lit(KEEP)),
        updated_df.select(*target.columns, action.alias(MERGE_ACTION_COLUMN)),
    ]
    if insert:
        unmatched_df = (
            prepared_source.filter(should_apply)
            .join(scoped_target.select(*keys).distinct(), list(keys), "left_anti")
            .withColumnsRenamed({f"_new_{name}": name for name in shared_columns})
        )
        columns_to_insert = [
            *keys,
            *(shared_columns if insert_columns is None else insert_columns),
        ]
        for rows in (unmatched_df, source.filter(~has_key & ~is_held)):
            result_dfs.append(
                rows.select(
                    *columns_to_insert, F.lit(INSERT).alias(MERGE_ACTION_COLUMN)
                )
            )
    return union_all(result_dfs)


def drop_deleted_rows(changes: DataFrame) -> DataFrame:
    """Filter out the rows marked for deletion in a merge result."""
    return changes.filter(F.col(MERGE_ACTION_COLUMN) != DELETE)


def merge_action_counts() -> list[Column]:
    """Return aggregates that count the ``inserted``, ``updated`` and ``deleted`` rows of a merge."""
    aliases = {INSERT: "inserted", UPDATE: "updated", DELETE: "deleted"}
    return [
        F.count_if(F.col(MERGE_ACTION_COLUMN) == action).alias(name)
        for action, name in aliases.items()
    ]
