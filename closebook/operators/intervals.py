"""Operators for history tables with versions valid from ``start_date`` to ``end_date``, inclusive."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closebook.functions.logic import all_of, is_true
from closebook.operators.keyed import lookup
from closebook.operators.ordered import add_preceding_aggregates


def is_valid_on(day: Column | date) -> Column:
    """Return whether a version is valid on ``day``. A null date never matches."""
    return F.lit(day).between(F.col("start_date"), F.col("end_date"))


def _is_valid_interval() -> Column:
    return F.col("start_date") <= F.col("end_date")


def point_in_time_join(
    df: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    date_column: str,
    how: str = "inner",
) -> DataFrame:
    """Join each row to the versions of its key that are valid on the date in ``date_column``.

    Overlapping versions produce multiple rows. The equi-join keys allow a hash or sort-merge join,
    with the date range applied as a filter on the matches.
    """
    aliases = {key: f"_version_{key}" for key in keys}
    keys_match = all_of(F.col(key) == F.col(alias) for key, alias in aliases.items())
    versions = history.withColumnsRenamed(aliases)
    return df.join(versions, keys_match & is_valid_on(F.col(date_column)), how).drop(
        *aliases.values()
    )


def get_versions_as_of_days(
    history: DataFrame, keys: Sequence[str], version_column: str, days: Sequence[date]
) -> DataFrame:
    """Return the highest valid version of each key as of each ``day``.

    A single aggregation finds a key's versions for all days, and rows are exploded per day only
    after the shuffles.
    """
    in_range_df = history.filter(
        (F.col("start_date") <= max(days)) & (F.col("end_date") >= min(days))
    )
    max_version_exprs = [
        F.max(F.when(is_valid_on(day), F.col(version_column))) for day in days
    ]
    latest_versions = in_range_df.groupBy(*keys).agg(
        F.array(*max_version_exprs).alias("_winners")
    )
    return (
        lookup(in_range_df, latest_versions, keys)
        .select(*history.columns, F.posexplode("_winners").alias("_index", "_winner"))
        .filter(F.col("_winner") == F.col(version_column))
        .select(
            *history.columns, F.get(F.lit(list(days)), F.col("_index")).alias("day")
        )
    )


def find_interval_violations(
    history: DataFrame, keys: Sequence[str], version_column: str
) -> DataFrame:
    """Return the versions that are ``INVALID``, ``OVERLAP`` earlier ones or follow a ``GAP``.

    Each version is compared with the latest end date of all preceding versions, not just the
    previous one. ``day_count`` is the length of the overlap or gap.
    """
    versions = history.select(version_column, *keys, "start_date", "end_date")
    coverage_df = add_preceding_aggregates(
        versions.filter(_is_valid_interval()),
        keys,
        ["start_date", version_column],
        {"covered_to": ("max", F.col("end_date"))},
    )
    gap_days = F.datediff("start_date", "covered_to") - 1
    overlap_days = F.datediff(F.least("covered_to", "end_date"), "start_date") + 1
    gaps_and_overlaps = coverage_df.filter(gap_days != 0).select(
        version_column,
        *keys,
        F.when(gap_days > 0, "GAP").otherwise("OVERLAP").alias("fault"),
        F.when(gap_days > 0, gap_days).otherwise(overlap_days).alias("day_count"),
    )
    invalid_df = versions.filter(~is_true(_is_valid_interval())).select(
        version_column, *keys, F.lit("INVALID").alias("fault")
    )
    return gaps_and_overlaps.unionByName(invalid_df, allowMissingColumns=True)


def compact_intervals(history: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge each key's overlapping and adjacent versions into contiguous intervals.

    Versions are first aggregated to one row per start date, so the number of distinct dates bounds
    the size of each window partition.
    """
    intervals = (
        history.filter(_is_valid_interval())
        .groupBy(*keys, "start_date")
        .agg(F.max("end_date").alias("end_date"), F.count("*").alias("version_count"))
    )
    window = Window.partitionBy(*keys).orderBy("start_date")
    preceding_max_end = F.max("end_date").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_contiguous = is_true(F.datediff("start_date", preceding_max_end) <= 1)
    return (
        intervals.withColumn("_opens", F.when(~is_contiguous, F.col("start_date")))
        .withColumn("start_date", F.max("_opens").over(window))
        .groupBy(*keys, "start_date")
        .agg(
            F.max("end_date").alias("end_date"),
            F.sum("version_count").alias("version_count"),
        )
    )
