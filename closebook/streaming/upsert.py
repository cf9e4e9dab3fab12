"""Run streaming queries that upsert into keyed tables.

These streams have no watermark, so late rows are never dropped. State is one row per key.

A stream can process appended rows but cannot retract rows that a load has overwritten. After such
a rewrite of its input table, it therefore reprocesses the table's current rows from scratch.
"""

from collections.abc import Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from closebook.functions.text import extract_int
from closebook.operators.reshape import union_all
from closebook.sources import files
from closebook.sources.contents import Contents
from closebook.sources.schemas import SCHEMAS
from closebook.sources.stored import StoredTable
from closebook.sources.warehouse import Warehouse
from closebook.streaming.keyed import ROWS_PER_PARTITION, KeyedTable

# How often a running stream checks whether a load has rewritten its input table.
CHECK_INTERVAL_SECONDS = 10


class InputRewrittenError(RuntimeError):
    """Raised when a load changes a stream's input table in a way the stream cannot process."""


def _get_rewrite_fingerprint(contents: Contents) -> str:
    """Return a fingerprint that changes when a table is rewritten, but not on appends or deliveries."""
    return contents.version if contents.folders or contents.rewritten else ""


@dataclass(frozen=True)
class Polling:
    """Trigger and batch size settings for a stream.

    Without an ``interval``, such as "5 minutes", the stream processes all available data and stops.
    ``rows_per_partition`` limits how much of the sink table a batch rewrites per changed key.
    """

    interval: str | None = None
    files_per_batch: int | None = None
    rows_per_partition: int = ROWS_PER_PARTITION
    source: StoredTable | None = field(default=None, repr=False)
    edition: str = field(default="", repr=False)

    def following(
        self, warehouse: Warehouse, name: str, start_over: bool = True
    ) -> "Polling":
        """Return a copy bound to an input table. Without ``start_over``, a rewrite fails the stream."""
        table = warehouse.table(name)
        return replace(
            self,
            source=table,
            edition=_get_rewrite_fingerprint(table.contents()) if start_over else "",
        )

    def read(
        self, warehouse: Warehouse, name: str, schema: str | None = None
    ) -> DataFrame:
        """Stream a table's existing rows and any that are later delivered or appended."""
        table = warehouse.table(name)
        contents = self._unchanged(table)
        reader = files.arrivals(warehouse.spark).schema(schema or SCHEMAS[name])
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        append_id = extract_int(
            F.col("_metadata.file_path"), r"/appended/\w+=(\d+)/[^/]+$"
        )
        streams = [
            reader.parquet(files.literal(folder.path)) for folder in contents.folders
        ]
        for location, last_merged_id in zip(table.places, contents.absorbed):
            incoming_df = reader.parquet(
                location.append("*") if contents.rewritten else location.arrivals
            )
            streams.append(
                incoming_df.filter(append_id > last_merged_id)
                if contents.rewritten
                else incoming_df
            )
        return union_all(streams)

    def run(
        self,
        writer: DataStreamWriter,
        warehouse: Warehouse,
        name: str,
        *sink_tables: KeyedTable,
    ) -> None:
        """Run a streaming query until it terminates, resuming from the checkpoint for ``name``.

        If there is no checkpoint, ``sink_tables`` are truncated first.
        """
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        checkpoint_path = (
            f"{warehouse.output_dir}/stream_positions/{name}{self.edition}"
        )
        if not files.exists(warehouse.spark, checkpoint_path):
            for table in sink_tables:
                table.clear()
        query = (
            writer.option("checkpointLocation", checkpoint_path)
            .trigger(**trigger)
            .start()
        )
        try:
            while not query.awaitTermination(CHECK_INTERVAL_SECONDS):
                if self.source:
                    self._unchanged(self.source)
        finally:
            query.stop()

    def _unchanged(self, table: StoredTable) -> Contents:
        if _get_rewrite_fingerprint(contents := table.contents()) != self.edition:
            raise InputRewrittenError(
                f"a load has changed {table.name}; this stream would miss it"
            )
        return contents


CATCH_UP_POLLING = Polling()


def upsert_streaming_aggregate(
    aggregated_df: DataFrame,
    keys: Sequence[str],
    group_col: Column | str,
    warehouse: Warehouse,
    name: str,
    polling: Polling,
) -> DataFrame:
    """Upsert the updated rows of a streaming aggregate into a table and return that table."""
    table = KeyedTable(
        warehouse,
        name,
        aggregated_df.schema,
        keys,
        group_col,
        polling.rows_per_partition,
    )
    writer = aggregated_df.writeStream.outputMode("update")
    writer = writer.foreachBatch(lambda batch_df, _: table.upsert(batch_df))
    polling.run(writer, warehouse, name, table)
    return table.read()
