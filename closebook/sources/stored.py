"""Publish Parquet tables by staging the data and then committing it atomically.

Parquet files are immutable, and Spark cannot overwrite a table that the same job reads. A change
therefore writes new directories, then replaces the small pointer file that lists the table's data.
"""

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from closebook.functions.logic import all_of, is_true
from closebook.operators.reshape import conform_to_schema, union_all
from closebook.sources import files
from closebook.sources.claims import Lease
from closebook.sources.contents import (
    Contents,
    DataFolder,
    find_contents,
    published,
    read_pointer,
)
from closebook.sources.layout import (
    OTHER_SLICES,
    PARTITION_COLUMN_BY_TABLE,
    TableLocation,
    declared_schema,
    to_partition_names,
)
from closebook.sources.scratch import WriteResult, run_concurrently, write_new_folder
from closebook.sources.views import create_table_view

# A commit or append holds the table's lease for only a few file operations. If the job is killed,
# the lease expires after this long.
COMMIT_LEASE_SECONDS = 60.0


class ConcurrentModificationError(RuntimeError):
    """Raised when another job modified a table after this job read it."""


@dataclass(frozen=True)
class StagedWrite(WriteResult):
    """Rows written to a table's data ``folders``, which may not be committed yet."""

    folders: list[DataFolder]


class StoredTable:
    """A table in ``output_dir``, initially read from ``data_dir``. Files are never deleted."""

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        data_dir: str,
        output_dir: str,
        sliced_by: str = "",
    ) -> None:
        self.spark = spark
        self.name = name
        self.sliced_by = sliced_by or PARTITION_COLUMN_BY_TABLE.get(name)
        roots = dict.fromkeys(
            files.absolute(spark, root) for root in (output_dir, data_dir)
        )
        self.places = [TableLocation(root, name) for root in roots]
        self._last_read: Contents | None = None

    def exists(self) -> bool:
        """Return whether the table exists, even if it is empty."""
        return find_contents(self.spark, self.places) is not None

    def contents(self) -> Contents:
        """Return the table's current snapshot."""
        return find_contents(self.spark, self.places) or Contents(
            declared_schema(self.name)
        )

    def base(self) -> Contents:
        """Return the base snapshot for a change: the last one read, or else the current one.

        The rows being written may have been derived from that snapshot.
        """
        self._last_read = self._last_read or self.contents()
        return self._last_read

    def read(self, partition_values: Sequence[str | int] | None = None) -> DataFrame:
        """Read the current snapshot, or some of its partitions, isolated from later changes."""
        snapshot = self._last_read = self.contents()
        if snapshot.schema is None:
            raise FileNotFoundError(
                f"no table {self.name} in {[p.root for p in self.places]}"
            )
        rows = snapshot._replace(folders=snapshot.holding(partition_values)).read(
            self.spark
        )
        return (
            rows
            if partition_values is None
            else rows.filter(F.col(self.sliced_by).isin(list(partition_values)))
        )

    def folders(self) -> list[str]:
        """Return the current snapshot's data paths, which retention jobs must not delete."""
        return self.contents().paths()

    def view(self, prepare: bool = True) -> str:
        """Create a catalog view that always shows the table's latest state, and return its name.

        The view reads the pointer file, so it reflects commits from any session or application.
        A missing pointer is created, unless ``prepare`` is False and the table has a single
        location, which is then treated as read-only. Such a view prunes less effectively until a
        job that shares its catalog modifies the table.
        """
        if (prepare or len(self.places) > 1) and not published(
            self.spark, self.places[:1]
        ):
            commit_changes({self: self.base()})
        return create_table_view(
            self.spark, self.places, self.contents(), self.sliced_by
        )

    def new_folder(self) -> str:
        """Return a unique staging path within the table's directory."""
        return f"{self.places[0].folder}/drafts/{uuid4().hex}"

    def adopt(self, staging_path: str | None) -> list[DataFolder]:
        """Move a staging directory, if given, into the table's data without committing it."""
        if staging_path is None:
            return []
        files.move(self.spark, staging_path, path := self.places[0].new_part())
        return [DataFolder(path)]

    def stage(self, rows: DataFrame, **metrics: Column) -> StagedWrite:
        """Write rows, one directory per partition, without making them visible to readers."""
        location = self.places[0]
        if self.sliced_by not in rows.columns:
            result = write_new_folder(rows, location.new_part(), **metrics)
            folders = [DataFolder(result.folder)] if result.count else []
            return StagedWrite(**vars(result), folders=folders)
        temp_write = write_new_folder(
            rows,
            self.new_folder(),
            to_partition_names(F.col(self.sliced_by)),
            **metrics,
        )
        folders = []
        for partition, path in temp_write.slices().items():
            is_fallback = partition == OTHER_SLICES
            target_path = (
                location.new_part()
                if is_fallback
                else location.new_slice(self.sliced_by, partition)
            )
            files.move(self.spark, path, target_path)
            folders.append(DataFolder(target_path, partition))
        staged_df = Contents(temp_write.rows.schema, folders).read(self.spark)
        return StagedWrite(
            location.folder, staged_df, temp_write.count, temp_write.metrics, folders
        )

    def create_if_absent(self, schema: StructType) -> None:
        """Create an empty table if it does not already exist."""
        if not self.exists():
            self.publish(schema, [])

    def publish(
        self,
        schema: StructType,
        staged_writes: Sequence[StagedWrite],
        release: str = "",
    ) -> None:
        """Overwrite the table with staged writes, recording the ``release`` that defined it, if any."""
        snapshot = self.base().rewritten_as(
            [f for staged in staged_writes for f in staged.folders], schema
        )
        commit_changes({self: snapshot._replace(release=release or snapshot.release)})

    def replace(
        self, rows: DataFrame, audit_columns: Sequence[str] = ()
    ) -> WriteResult:
        """Overwrite the table with ``rows``. ``audit_columns`` are written but not published."""
        base, staged = self.base(), self.stage(rows)
        commit_changes(
            {
                self: base.rewritten_as(
                    staged.folders, staged.rows.drop(*audit_columns).schema
                )
            }
        )
        return staged

    def append(self, rows: DataFrame) -> WriteResult:
        """Append rows by column name, cast to the table's schema. Streams also see these rows."""
        schema = self.read().schema
        temp_write = write_new_folder(
            conform_to_schema(rows, schema), self.new_folder()
        )
        with _create_commit_lease(self):
            path = self.places[0].append(self.contents().appends[0] + 1)
            files.move(self.spark, temp_write.folder, path)
        self._changed(schema)
        return WriteResult(
            path,
            Contents(schema, arrived=[path]).read(self.spark),
            temp_write.count,
            {},
        )

    def append_once(self, rows: DataFrame, load_id: str) -> WriteResult:
        """Append rows idempotently, replacing any written earlier with the same ``load_id``."""
        base = self.base()
        staged = self.stage(conform_to_schema(rows, base.schema))
        retained_folders = [folder for folder in base.folders if folder.load != load_id]
        commit_changes(
            {
                self: base._replace(
                    folders=retained_folders
                    + [f._replace(load=load_id) for f in staged.folders]
                )
            }
        )
        return staged

    def replace_slice(
        self, rows: DataFrame, filters: Mapping[str, Sequence[str | int]]
    ) -> WriteResult:
        """Overwrite the rows that match ``filters`` with ``rows``, which may be empty.

        A row matches if each filter column has one of its listed values. Other partitions are left
        untouched. Files that may mix matching and non-matching rows are rewritten.
        """
        base = self.base()
        predicate = is_true(
            all_of(F.col(name).isin(list(values)) for name, values in filters.items())
        )
        affected_folders = base.holding(filters.get(self.sliced_by))
        is_partition_filter = set(filters) == {self.sliced_by}
        mixed_folders = [
            folder
            for folder in affected_folders
            if not is_partition_filter or folder.slice in (None, OTHER_SLICES)
        ]
        writes = [
            partial(
                self.stage,
                conform_to_schema(rows, base.schema),
                strays=F.count_if(~predicate),
            )
        ]
        if (to_rewrite := base._replace(folders=mixed_folders)).paths():
            writes.append(
                partial(self.stage, to_rewrite.read(self.spark).filter(~predicate))
            )
        staged_writes = run_concurrently(self.spark, writes)
        if unmatched_count := staged_writes[0].metrics["strays"]:
            raise ValueError(
                f"{unmatched_count} new rows lie outside the slice {filters}"
            )
        retained_folders = sorted(set(base.folders) - set(affected_folders))
        commit_changes(
            {
                self: base.rewritten_as(
                    retained_folders
                    + [f for staged in staged_writes for f in staged.folders]
                )
            }
        )
        return staged_writes[0]

    def update(self, transform: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Rewrite each load separately with ``transform``; return all rows with any added columns."""
        base, staged_by_load = self.base(), {}
        for load_id in dict.fromkeys([None, *(folder.load for folder in base.folders)]):
            load_folders = [folder for folder in base.folders if folder.load == load_id]
            load_contents = base._replace(
                folders=load_folders, arrived=() if load_id else base.arrived
            )
            staged_by_load[load_id] = self.stage(
                transform(load_contents.read(self.spark))
            )
        folders = [
            f._replace(load=load_id)
            for load_id, staged in staged_by_load.items()
            for f in staged.folders
        ]
        commit_changes({self: base.rewritten_as(folders)})
        return union_all(staged.rows for staged in staged_by_load.values())

    def ignore_delivery(self) -> None:
        """Keep a rewritten table as it is, even though its source data has since changed."""
        self._last_read = find_contents(self.spark, self.places, any_delivery=True)
        commit_changes({self: self._last_read})

    def _changed(self, schema: StructType) -> None:
        """Clear the base snapshot and recreate the view if it is stale.

        A view is stale if it had no pointer, references the source data or has a different schema.
        """
        previous, self._last_read = self._last_read, None
        is_stale = (
            not previous.rewritten
            or previous.schema.simpleString() != schema.simpleString()
        )
        if is_stale and self.spark.catalog.tableExists(self.places[0].view):
            self.view()


def _create_commit_lease(table: StoredTable) -> Lease:
    return Lease(
        table.spark,
        table.places[0].claims,
        term=COMMIT_LEASE_SECONDS,
        wait=2 * COMMIT_LEASE_SECONDS,
    )


def commit_changes(changes: Mapping[StoredTable, Contents]) -> None:
    """Atomically commit new snapshots for tables that share a pointer file.

    Uses optimistic concurrency control: of the commits based on one version, exactly one succeeds.
    """
    first_table = next(iter(changes))
    spark = first_table.spark
    location = first_table.places[0]
    if unrelated_tables := [
        table.name for table in changes if table.places[0].pointer != location.pointer
    ]:
        raise ValueError(
            f"{unrelated_tables} and {location.name} are not declared to change together"
        )
    with _create_commit_lease(first_table) as lease:
        pointer_entries = read_pointer(spark, location)
        for table, snapshot in changes.items():
            current = published(spark, table.places)
            if (current and current.version) != snapshot.version:
                raise ConcurrentModificationError(
                    f"{table.name} has changed since it was read"
                )
            pointer_entries[table.name] = snapshot.entry(location)
        lease.confirm()
        files.write_text(spark, location.pointer, json.dumps(pointer_entries))
    for table, snapshot in changes.items():
        table._changed(snapshot.schema)
