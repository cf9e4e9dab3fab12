"""Data-quality rules. Parquet enforces no constraints, so they are checked before a write."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebook.functions.logic import any_of, is_true
from closebook.operators.keyed import lookup

# Maps (rule name, column name) to the condition under which a row violates the rule.
Violations = dict[tuple[str, str], Column]


@dataclass(frozen=True)
class Constraints:
    """Table constraints. ``parents`` maps a foreign key to a one-column table of allowed values."""

    unique: Sequence[str]
    required: Sequence[str] = ()
    widths: Mapping[str, int] = field(default_factory=dict)
    parents: Mapping[str, DataFrame] = field(default_factory=dict)


def _column_violation_conditions(
    required: Sequence[str], max_lengths: Mapping[str, int]
) -> Violations:
    null_checks = {("REQUIRED", name): F.col(name).isNull() for name in required}
    return null_checks | {
        ("TOO_LONG", name): F.length(name) > limit
        for name, limit in max_lengths.items()
    }


def _listed(violations: Violations) -> Column:
    entries = [
        F.when(
            condition,
            F.struct(
                F.lit(rule).alias("rule_name"), F.lit(name).alias("failed_column")
            ),
        )
        for (rule, name), condition in violations.items()
    ]
    return F.array_compact(F.array(*entries))


def find_column_violations(
    rows: DataFrame, required: Sequence[str], max_lengths: Mapping[str, int]
) -> DataFrame:
    """Return one row per missing or overlong value, prepending ``rule_name`` and ``failed_column``."""
    violations = _column_violation_conditions(required, max_lengths)
    return rows.filter(any_of(violations.values())).select(
        F.inline(_listed(violations)), *rows.columns
    )


def duplicate_keys(
    rows: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return keys that occur more than once, with their ``row_count`` and any extra aggregates."""
    extra_aggs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    key_counts = rows.groupBy(*keys).agg(F.count("*").alias("row_count"), *extra_aggs)
    return key_counts.filter(F.col("row_count") > 1)


def has_multiple_values(column: str) -> Column:
    """Return an aggregate that is true if a group has more than one distinct value.

    Null counts as a value. The expression avoids a distinct aggregation.
    """
    non_null_count = F.count(column)
    return (non_null_count > 0) & (
        (F.min(column) != F.max(column)) | (non_null_count < F.count("*"))
    )


def find_missing_parent_keys(
    children: DataFrame, column: str, parents: DataFrame
) -> DataFrame:
    """Return non-null keys missing from the one-column ``parents`` table, with their ``row_count``."""
    key_counts = (
        children.dropna(subset=[column])
        .groupBy(column)
        .agg(F.count("*").alias("row_count"))
    )
    return key_counts.join(parents.toDF(column).distinct(), column, "left_anti")


def find_out_of_domain_rows(
    rows: DataFrame,
    column: str,
    allowed: DataFrame | None = None,
    extra_values: Sequence[str] = (),
) -> DataFrame:
    """Return rows whose value is null, or in neither ``allowed`` (one column) nor ``extra_values``."""
    unmatched_df = rows.filter(
        F.col(column).isNull() | ~F.col(column).isin(list(extra_values))
    )
    if allowed is None:
        return unmatched_df
    return lookup(unmatched_df, allowed.toDF(column).distinct(), [column], "left_anti")


def with_rejection_reasons(
    rows: DataFrame, constraints: Constraints, existing: DataFrame, priority: str
) -> DataFrame:
    """Add a ``reasons`` array listing the constraints each row violates, empty for valid rows.

    Uniqueness is checked only among rows that pass the other rules. Keys already in ``existing``
    take precedence; otherwise the row with the lowest ``priority`` is accepted. ``priority`` must
    be unique across rows.
    """
    violations = _column_violation_conditions(constraints.required, constraints.widths)
    flagged_df = rows
    for name, parents in constraints.parents.items():
        parent_keys = (
            parents.toDF(name).distinct().withColumn(f"_known_{name}", F.lit(True))
        )
        flagged_df = lookup(flagged_df, parent_keys, [name])
        violations["NO_PARENT", name] = (
            F.col(name).isNotNull() & F.col(f"_known_{name}").isNull()
        )

    key_columns = list(constraints.unique)
    is_valid = ~is_true(any_of(violations.values()))
    accepted_priorities = (
        flagged_df.filter(is_valid)
        .select(*key_columns, priority)
        .unionByName(existing.select(*key_columns), allowMissingColumns=True)
        .groupBy(*key_columns)
        .agg(
            F.when(F.count(priority) == F.count("*"), F.min(priority)).alias("_winner")
        )
    )
    violations["DUPLICATE", ", ".join(key_columns)] = is_valid & ~F.col(
        priority
    ).eqNullSafe(F.col("_winner"))
    reasons = F.when(any_of(violations.values()), _listed(violations)).otherwise(
        F.array()
    )
    joined_df = lookup(flagged_df, accepted_priorities, key_columns, nulls_match=True)
    return joined_df.select(*rows.columns, reasons.alias("reasons"))
