"""Change data capture for a stage backed by a plain folder."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from closebook.functions.clock import instant_to_local_time
from closebook.operators.keyed import latest_per_key
from closebook.operators.ordered import add_global_row_number
from closebook.operators.reshape import create_empty_df, union_all
from closebook.plans.uploads.listing import compare_listings
from closebook.sources.folders import with_contents
from closebook.sources.scratch import write_new_folder
from closebook.sources.stage import (
    FILE_METADATA_COLUMNS,
    get_current_listing,
    read_folder_listing,
    is_upload,
)
from closebook.sources.warehouse import Warehouse

CHANGE_KEY = ["relative_path", "change_action"]


def _read_expected_files(spark: SparkSession, manifest: str | None) -> DataFrame:
    schema = "relative_path string, site string"
    manifest_df = (
        spark.read.csv(manifest, schema, header=True)
        if manifest
        else create_empty_df(spark, schema)
    )
    return (
        manifest_df.dropna().groupBy("relative_path").agg(F.min("site").alias("site"))
    )


def _build_retry_uploads(feed: DataFrame, listing: DataFrame) -> DataFrame:
    """Return a ``retry`` upload for each unchanged file that was locked when last captured."""
    needs_retry = (is_upload() & F.col("file_bytes").isNull()).alias("retry")
    changes = feed.select(*CHANGE_KEY, "change_id", *FILE_METADATA_COLUMNS, needs_retry)
    retry_candidates = latest_per_key(changes, ["relative_path"], ["change_id"]).filter(
        "retry"
    )
    return retry_candidates.join(
        listing, ["relative_path", *FILE_METADATA_COLUMNS], "left_semi"
    ).drop("change_id")


def _detect_new_changes(
    feed: DataFrame, listing: DataFrame, expected_files: DataFrame
) -> DataFrame:
    """Return the new change feed rows. An expected file that never existed gets a single DELETE."""
    known_paths = (
        feed.select("relative_path").union(listing.select("relative_path")).distinct()
    )
    missing_files = expected_files.join(
        known_paths, "relative_path", "left_anti"
    ).select("relative_path", F.lit("DELETE").alias("change_action"))
    # An overwrite is timestamped with the new version's upload time, a removal with detection time.
    upload_time = F.max(F.when(is_upload(), F.col("changed_at")))
    changed_at = F.coalesce(
        upload_time.over(Window.partitionBy("relative_path")),
        instant_to_local_time(F.current_timestamp(), "UTC"),
    )
    listing_diff = compare_listings(get_current_listing(feed), listing)
    changes = (
        union_all([listing_diff, missing_files, _build_retry_uploads(feed, listing)])
        .select(*CHANGE_KEY, "size_bytes", changed_at.alias("changed_at"), "retry")
        .join(expected_files, "relative_path", "left")
    )
    max_change_id = feed.agg(F.max("change_id")).first()[0] or 0
    return add_global_row_number(
        changes, CHANGE_KEY, "change_id", start=max_change_id + 1
    )


def stage_folder_capture(
    spark: SparkSession, data_dir: str, *, stage: str, manifest: str | None = None
) -> DataFrame:
    """Append changes in the ``stage`` folder to the ``stage_files`` change feed and return them.

    All other upload jobs and streams read that feed, so they also see overwritten and removed
    files. ``manifest`` is a CSV file with a header, listing each site workbook's path and site.
    A locked file is recorded once without its contents and retried on every later run.
    """
    feed_table = Warehouse(spark, data_dir, data_dir).table("stage_files")
    expected_files = _read_expected_files(spark, manifest)
    changes = _detect_new_changes(
        feed_table.read(), read_folder_listing(spark, stage), expected_files
    )
    uploads = with_contents(changes.filter(is_upload()), stage)
    uploads = uploads.filter(F.col("retry").isNull() | F.col("file_bytes").isNotNull())
    captured = write_new_folder(
        union_all([uploads, changes.filter(~is_upload())]).drop("retry")
    )
    if captured.count:
        feed_table.append(captured.rows)
    return captured.rows.drop("file_bytes").orderBy("change_id")
