"""Stage file listings and change tracking. These jobs read file metadata only, never content."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.functions.clock import (
    format_backup_prefix,
    elapsed_hms,
    utc_to_local_time,
    whole_seconds,
)
from closebook.functions.text import base_name, extension, stem, top_folder
from closebook.operators.ordered import add_preceding_aggregates
from closebook.operators.reshape import explode_variants
from closebook.sources.stage import (
    FILE_METADATA_COLUMNS,
    get_current_listing,
    is_upload,
    is_workbook,
)
from closebook.sources.warehouse import Warehouse, read_table

# UTC timestamp of the baseline snapshot, used until a listing has been stored.
DEFAULT_BASELINE_TIMESTAMP = "2024-04-15 00:00:00"


def stage_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the files currently in the stage, with each path split into its components."""
    path = F.col("relative_path")
    return get_current_listing(read_table(spark, data_dir, "stage_files")).withColumns(
        {
            "top_folder": top_folder(path),
            "base_name": base_name(path),
            "stem": stem(path),
            "extension": extension(path),
            "is_workbook": is_workbook(),
        }
    )


def compare_listings(previous_df: DataFrame, current_df: DataFrame) -> DataFrame:
    """Diff two listings into ``DELETE`` and ``INSERT`` rows. An overwrite produces one of each."""

    def pack_metadata(listing_df: DataFrame, action: str) -> DataFrame:
        return listing_df.select(
            "relative_path", F.struct(*FILE_METADATA_COLUMNS).alias(action)
        )

    old_metadata = F.col("DELETE")
    new_metadata = F.col("INSERT")
    changed_df = (
        pack_metadata(previous_df, "DELETE")
        .join(pack_metadata(current_df, "INSERT"), "relative_path", "full")
        .filter(~old_metadata.eqNullSafe(new_metadata))
    )
    changes = [
        F.col(name).withField("change_action", F.lit(name))
        for name in ("DELETE", "INSERT")
    ]
    overwritten = (old_metadata.isNotNull() & new_metadata.isNotNull()).alias(
        "overwritten"
    )
    return explode_variants(changed_df, changes).select(
        "relative_path", "change_action", *FILE_METADATA_COLUMNS, overwritten
    )


def stage_changes(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    since: str = DEFAULT_BASELINE_TIMESTAMP
) -> DataFrame:
    """Return the files added, removed or overwritten since the last run.

    The first run compares against the stage as of ``since``. The new listing is published only
    after the changes are written, so a failed run loses no changes.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    feed_df = warehouse.read("stage_files")
    listing_table = warehouse.table("last_stage_listing")
    if listing_table.exists():
        previous_df = listing_table.read()
    else:
        is_before_baseline = F.col("changed_at") < F.lit(since).cast("timestamp_ntz")
        previous_df = get_current_listing(feed_df.filter(is_before_baseline))
    staged_listing = listing_table.stage(get_current_listing(feed_df))
    changes = warehouse.table("last_stage_changes").replace(
        compare_listings(previous_df, staged_listing.rows)
    )
    listing_table.publish(staged_listing.rows.schema, [staged_listing])
    return changes.rows


def file_version_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how long each uploaded file version stayed in the stage, and its backup name."""
    feed_df = read_table(spark, data_dir, "stage_files").dropna(
        subset=["relative_path"]
    )
    with_successor_df = add_preceding_aggregates(
        feed_df.select("change_id", "relative_path", "change_action", "changed_at"),
        ["relative_path"],
        [F.desc("change_id")],
        {"successor": ("min", F.struct("change_id", "changed_at"))},
    )
    started_at = F.col("changed_at")
    ended_at = F.col("successor.changed_at")
    seconds = whole_seconds(ended_at) - whole_seconds(started_at)
    backup_name = F.concat(
        format_backup_prefix(utc_to_local_time(started_at)),
        base_name(F.col("relative_path")),
    )
    return with_successor_df.filter(is_upload()).select(
        "change_id",
        "relative_path",
        ended_at.alias("ended_at"),
        F.when(seconds >= 0, seconds).alias("elapsed_seconds"),
        elapsed_hms(seconds).alias("elapsed_hms"),
        backup_name.alias("backup_name"),
    )
