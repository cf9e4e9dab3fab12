"""Streaming jobs that consume the file stage's change feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.functions.clock import utc_to_local_time, instant_to_local_time
from closebook.functions.text import top_folder
from closebook.operators.keyed import latest_per_key
from closebook.operators.reshape import create_empty_df
from closebook.plans.uploads.sites import SITE_LAYOUT, SITE_SHEET, extract_site_sheets
from closebook.sources.stage import is_upload, is_workbook
from closebook.sources.warehouse import Warehouse
from closebook.sources.workbooks import is_data_row, typed_cells
from closebook.streaming.keyed import KeyedTable
from closebook.streaming.upsert import (
    CATCH_UP_POLLING,
    Polling,
    upsert_streaming_aggregate,
)

POLLING_INTERVAL = "5 minutes"


def _read_change_stream(warehouse: Warehouse, polling: Polling) -> DataFrame:
    return polling.read(warehouse, "stage_files").dropna(subset=["relative_path"])


def record_arrivals(
    change_feed: DataFrame, warehouse: Warehouse, polling: Polling = CATCH_UP_POLLING
) -> DataFrame:
    """Append each upload in the change feed to ``file_arrivals.parquet`` and return that table.

    Spark's file sink commits each batch's files with its batch ID, so uploads are recorded once.
    """
    arrivals = change_feed.filter(is_upload()).select(
        "change_id",
        "relative_path",
        utc_to_local_time(F.col("changed_at")).alias("arrived_local"),
        instant_to_local_time(F.current_timestamp()).alias("loaded_local"),
    )
    path = f"{warehouse.output_dir}/file_arrivals.parquet"
    writer = arrivals.writeStream.format("parquet").option("path", path)
    polling.run(writer, warehouse, "file_arrivals")
    return warehouse.spark.read.schema(arrivals.schema).parquet(path)


def file_arrival_consume(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    polling: Polling = CATCH_UP_POLLING,
) -> DataFrame:
    """Record every file arrival exactly once, in local office time, across restarts.

    The output cannot be rebuilt from scratch, so the job fails unless the feed is append-only.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    polling = polling.following(warehouse, "stage_files", start_over=False)
    return record_arrivals(
        _read_change_stream(warehouse, polling), warehouse, polling
    ).drop("loaded_local")


def stream_stage_listing(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    polling: Polling = CATCH_UP_POLLING,
) -> DataFrame:
    """Maintain a listing of the files currently in the stage.

    A deleted file remains in the stored table as a tombstone row and is filtered out on read.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    polling = polling.following(warehouse, "stage_files")
    changes = _read_change_stream(warehouse, polling).select(
        "relative_path", "change_id", "change_action", "changed_at", "size_bytes"
    )
    upload_count = F.count_if(is_upload())
    latest_changes = latest_per_key(
        changes, ["relative_path"], ["change_id"], uploads=upload_count
    )
    listing_df = upsert_streaming_aggregate(
        latest_changes,
        ["relative_path"],
        "relative_path",
        warehouse,
        "stage_paths",
        polling,
    )
    return listing_df.filter(is_upload()).drop("change_action")


def stream_arrival_windows(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    polling: Polling = CATCH_UP_POLLING,
) -> DataFrame:
    """Maintain upload and deletion counts per five-minute tumbling window and top-level folder."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    polling = polling.following(warehouse, "stage_files")
    counts = (
        _read_change_stream(warehouse, polling)
        .withColumn("window_start", F.window("changed_at", POLLING_INTERVAL)["start"])
        .groupBy("window_start", top_folder(F.col("relative_path")).alias("top_folder"))
        .agg(
            F.count_if(is_upload()).alias("uploads"),
            F.count_if(F.col("change_action") == "DELETE").alias("deletions"),
            F.zeroifnull(F.sum(F.when(is_upload(), F.col("size_bytes")))).alias(
                "uploaded_bytes"
            ),
        )
    )
    keys = ["window_start", "top_folder"]
    window_date = F.to_date("window_start")
    return upsert_streaming_aggregate(
        counts, keys, window_date, warehouse, "stage_activity", polling
    )


def _build_site_file_versions(changes: DataFrame) -> DataFrame:
    """Return the invoice rows from each file's latest change.

    Every file also produces marker rows with a null ``row_no``. They supersede its older versions
    even if the file was deleted or no longer has invoices, and even if an older version arrives late.
    """
    is_invoice = is_data_row(SITE_SHEET)
    layout = {name: SITE_LAYOUT[name] for name in ("document_no", "amount")}
    return (
        extract_site_sheets(changes)
        .filter(is_invoice | (F.zeroifnull("row_no") == 0))
        .withColumn("row_no", F.when(is_invoice, F.col("row_no")))
        .select("relative_path", "row_no", "change_id", "site", *typed_cells(layout))
    )


def stream_site_workbooks(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    polling: Polling = CATCH_UP_POLLING,
) -> DataFrame:
    """Load site workbooks as they arrive, replacing rows on overwrite and removing them on delete."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    polling = polling.following(warehouse, "stage_files")
    changes = _read_change_stream(warehouse, polling).filter(is_workbook("sites/"))
    schema = _build_site_file_versions(create_empty_df(spark, changes.schema)).schema
    partitioning = ["relative_path"], "relative_path", polling.rows_per_partition
    table = KeyedTable(warehouse, "site_file_rows", schema, *partitioning)
    writer = changes.writeStream.foreachBatch(
        lambda batch_df, _: table.upsert(
            _build_site_file_versions(batch_df), "change_id"
        )
    )
    polling.run(writer, warehouse, "site_file_rows", table)
    return table.read().dropna(subset=["row_no"])
