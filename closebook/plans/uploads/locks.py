"""Reports on site workbooks that are locked by users and therefore cannot be loaded."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.functions.logic import is_true
from closebook.operators.intervals import compact_intervals, point_in_time_join
from closebook.operators.keyed import latest_per_key
from closebook.operators.ordered import add_preceding_aggregates
from closebook.sources.scratch import materialize
from closebook.sources.stage import is_upload, is_workbook
from closebook.sources.warehouse import read_table

# UTC timestamp at which the site workbooks for the current close are loaded.
DEFAULT_LOAD_TIMESTAMP = "2024-06-10 00:00:00"


def get_locked_paths(locks_df: DataFrame, moment: Column) -> DataFrame:
    """Return the paths locked at ``moment``, with their ``open_locks`` count and ``locked_since``.

    ``locked_since`` is the start of the current continuous lock: overlapping or adjacent sessions
    are merged, including released ones. Sessions released before they were acquired are ignored.
    A path may have any number of sessions, as they do not need to fit in a single task.
    """
    sessions_df = (
        locks_df.filter(F.col("locked_at") < moment)
        .select(
            "relative_path", "locked_at", F.least("released_at", moment).alias("until")
        )
        .filter(F.col("until") >= F.col("locked_at"))
    )
    aggregates = {"covered_to": ("max", F.col("until"))}
    with_coverage_df = add_preceding_aggregates(
        sessions_df, ["relative_path"], ["locked_at"], aggregates
    )
    starts_after_gap = ~is_true(F.col("covered_to") >= F.col("locked_at"))
    return (
        with_coverage_df.groupBy("relative_path")
        .agg(
            F.count_if(F.col("until") == moment).alias("open_locks"),
            F.max(F.when(starts_after_gap, F.col("locked_at"))).alias("locked_since"),
        )
        .filter(F.col("open_locks") > 0)
    )


def site_lock_report(
    spark: SparkSession, data_dir: str, *, moment: str = DEFAULT_LOAD_TIMESTAMP
) -> DataFrame:
    """Report the site workbooks locked at ``moment`` (UTC) and how long each has been locked.

    Uses the stage listing as of that time, regardless of file content.
    """
    as_of = F.lit(moment).cast("timestamp_ntz")
    is_site = is_workbook("sites/")
    feed_df = read_table(spark, data_dir, "stage_files").filter(
        is_site & (F.col("changed_at") < as_of)
    )
    changes_df = feed_df.select("relative_path", "change_id", "change_action", "site")
    current_df = latest_per_key(changes_df, ["relative_path"], ["change_id"]).filter(
        is_upload()
    )
    locked_df = get_locked_paths(
        read_table(spark, data_dir, "file_locks").filter(is_site), as_of
    )
    seconds = (as_of - F.col("locked_since")).cast("interval second").cast("long")
    return current_df.join(locked_df, "relative_path").select(
        "relative_path",
        "site",
        "open_locks",
        "locked_since",
        seconds.alias("held_seconds"),
    )


def get_locked_date_ranges(locks_df: DataFrame) -> DataFrame:
    """Return each path's ranges of consecutive dates on which it was locked at start of day."""
    ranges_df = locks_df.select(
        "relative_path",
        F.date_add(F.col("locked_at").cast("date"), 1).alias("start_date"),
        F.coalesce(F.col("released_at").cast("date"), F.lit(date.max)).alias(
            "end_date"
        ),
    )
    return compact_intervals(ranges_df, ["relative_path"])


def site_load_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when the nightly load picks up each uploaded site workbook, given its locks.

    The load runs at midnight UTC, skips locked files and retries them every night. ``missed_loads``
    counts the runs that found an upload locked. ``outcome`` is ``LOADED`` (on ``loaded_on``),
    ``SUPERSEDED`` if the file was overwritten or deleted first, or ``STILL_LOCKED`` (null count).
    """
    is_site = is_workbook("sites/")
    feed_df = read_table(spark, data_dir, "stage_files").filter(is_site)
    change_date = F.col("changed_at").cast("date")
    next_change_date = F.col("last_night")
    changes_df = add_preceding_aggregates(
        feed_df.select(
            "change_id", "relative_path", "site", "change_action", "changed_at"
        ),
        ["relative_path"],
        [F.desc("change_id")],
        {"last_night": ("min", change_date)},
    )
    uploads_df = changes_df.filter(is_upload()).withColumn(
        "first_attempt", F.date_add(change_date, 1)
    )
    # A path has at most one range per calendar day, which bounds the join fan-out per upload.
    locked_ranges_df = materialize(
        get_locked_date_ranges(
            read_table(spark, data_dir, "file_locks").filter(is_site)
        )
    )
    attempts_df = point_in_time_join(
        uploads_df, locked_ranges_df, ["relative_path"], "first_attempt", "left"
    )

    blocked_until = F.coalesce("end_date", change_date)
    outcome = (
        F.when(next_change_date <= blocked_until, "SUPERSEDED")
        .when(blocked_until == date.max, "STILL_LOCKED")
        .otherwise("LOADED")
    )
    missed_loads = F.greatest(
        F.datediff(F.least(blocked_until, next_change_date), change_date), F.lit(0)
    )
    return attempts_df.select(
        "change_id",
        "relative_path",
        "site",
        "first_attempt",
        outcome.alias("outcome"),
        F.when(outcome == "LOADED", F.date_add(blocked_until, 1)).alias("loaded_on"),
        F.when(outcome != "STILL_LOCKED", missed_loads).alias("missed_loads"),
    )
