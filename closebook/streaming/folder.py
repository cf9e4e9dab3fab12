"""Poll an upload folder directly when it has no change feed.

The arrivals table also tracks which files have been processed: each poll selects the files that
differ from the latest row for their path and appends them atomically. A poll that is replayed after
a restart is therefore idempotent, and a file that could not be read is retried by the next poll.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from closebook.functions.clock import instant_to_local_time
from closebook.operators.keyed import latest_per_key
from closebook.sources.claims import Lease
from closebook.sources.folder_stream import (
    LISTING_SCHEMA,
    read_listing_stream,
    with_digests,
)
from closebook.sources.scratch import write_new_folder
from closebook.sources.warehouse import Warehouse
from closebook.streaming.upsert import CATCH_UP_POLLING, Polling

ARRIVAL_SCHEMA = (
    f"upload_no int, {LISTING_SCHEMA}, content_md5 string, loaded_local timestamp_ntz"
)
FILE_VERSION_KEY = ["relative_path", "size_bytes", "modified_ns"]


def filter_unprocessed_files(
    listing_df: DataFrame, arrivals_df: DataFrame
) -> DataFrame:
    """Return files that are new, or whose size or mtime differs from their path's latest arrival."""
    processed_df = latest_per_key(
        arrivals_df.select(*FILE_VERSION_KEY, "polled_ns"),
        FILE_VERSION_KEY[:1],
        ["polled_ns"],
    )
    return listing_df.join(processed_df, FILE_VERSION_KEY, "left_anti")


def watch_folder(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str,
    table: str = "folder_arrivals",
    settle_seconds: float = 0.0,
    polling: Polling = CATCH_UP_POLLING,
) -> DataFrame:
    """Record every file added or overwritten in ``folder`` exactly once, across restarts.

    Appends the arrivals to ``table`` in ``data_dir`` and returns that table. Use a separate table
    for each folder; a second watcher on the same table raises ``LeaseHeldError``. ``upload_no`` is
    the number of the poll that found a file, and ``loaded_local`` is that poll's local office time.
    A poll with no arrivals writes nothing to the table, and deleting a file removes no rows.

    A file counts as overwritten if its size or modification time differs. If files are written
    slowly in place, set ``settle_seconds`` to defer each until it has been unmodified for that long.
    """
    warehouse = Warehouse(spark, data_dir, data_dir)
    arrivals_table = warehouse.table(table)
    is_settled = F.abs(F.col("polled_ns") - F.col("modified_ns")) >= int(
        settle_seconds * 1e9
    )

    def process_batch(listing_df: DataFrame, batch_id: int) -> None:
        new_files = write_new_folder(
            filter_unprocessed_files(
                listing_df.filter(is_settled), arrivals_table.read()
            )
        )
        if (
            new_files.count
            and (
                hashed_files := write_new_folder(with_digests(new_files.rows, folder))
            ).count
        ):
            audit_cols = dict(
                upload_no=F.lit(batch_id + 1),
                loaded_local=instant_to_local_time(F.current_timestamp()),
            )
            lease.confirm()
            arrivals_table.append(hashed_files.rows.withColumns(audit_cols))

    with Lease(
        spark, f"{arrivals_table.places[0].folder}/watchers", warehouse.log.user
    ) as lease:
        arrivals_table.create_if_absent(StructType.fromDDL(ARRIVAL_SCHEMA))
        polling.run(
            read_listing_stream(spark, folder).writeStream.foreachBatch(process_batch),
            warehouse,
            table,
        )
    return arrivals_table.read()
