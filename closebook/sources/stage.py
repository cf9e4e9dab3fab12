"""Read the stage, a folder of user-uploaded files, through its change feed.

Each change has a ``change_id``, which orders the changes to a ``relative_path``, and a
``change_action`` of ``INSERT`` or ``DELETE``. An overwrite produces one of each.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.functions.clock import instant_to_local_time
from closebook.operators.keyed import latest_per_key
from closebook.sources.folders import list_files, repartition_for_parallelism

FILE_METADATA_COLUMNS = ["size_bytes", "changed_at"]


def is_upload() -> Column:
    """Return a predicate for changes that add a file to the stage."""
    return F.col("change_action") == "INSERT"


def is_workbook(folder: str = "") -> Column:
    """Return a predicate for Excel workbook paths, optionally restricted to ``folder``."""
    path = F.col("relative_path")
    return path.startswith(folder) & (path.endswith(".xlsx") | path.endswith(".xlsm"))


def get_current_listing(feed_df: DataFrame) -> DataFrame:
    """Return the path, size and modification time of each file currently in the stage."""
    changes_df = feed_df.select(
        "relative_path", "change_id", "change_action", *FILE_METADATA_COLUMNS
    )
    return (
        latest_per_key(
            changes_df.dropna(subset=["relative_path"]),
            ["relative_path"],
            ["change_id"],
        )
        .filter(is_upload())
        .select("relative_path", *FILE_METADATA_COLUMNS)
    )


def get_latest_changes(feed_df: DataFrame) -> DataFrame:
    """Return the latest change for each path with its content, repartitioned evenly for parsing.

    The latest IDs are computed first to avoid skew: otherwise every version of a frequently
    changed file would be shuffled to one task.
    """
    join_keys = ["relative_path", "change_id"]
    latest_ids_df = feed_df.groupBy("relative_path").agg(
        F.max("change_id").alias("change_id")
    )
    return repartition_for_parallelism(
        feed_df.join(latest_ids_df, join_keys, "left_semi"), *join_keys
    )


def get_current_files(feed_df: DataFrame) -> DataFrame:
    """Return the path and content of each file currently in the stage."""
    return (
        get_latest_changes(feed_df)
        .filter(is_upload())
        .select("relative_path", "file_bytes")
    )


def read_folder_listing(spark: SparkSession, folder: str) -> DataFrame:
    """List the path, size and modification time of all files, including hidden and empty ones."""
    changed_at = instant_to_local_time(F.timestamp_micros("modified"), "UTC").alias(
        "changed_at"
    )
    return list_files(spark, folder).select("relative_path", "size_bytes", changed_at)
