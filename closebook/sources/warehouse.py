"""Read and publish the tables that jobs use.

Delivered tables are immutable Parquet files or folders named ``<data_dir>/<table>.parquet``.
Published tables live in ``<output_dir>/<table>/``. A published table shadows a delivered table of
the same name, so when both directories are the same, each job sees what earlier jobs published.
"""

from collections.abc import Callable, Mapping
from dataclasses import replace
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.context import ReportingContext
from closebook.functions.text import map_values
from closebook.sources import files
from closebook.sources.contents import Contents, find_contents
from closebook.sources.runlog import RunLog
from closebook.sources.scratch import (
    WriteResult,
    new_scratch_path,
    run_concurrently,
    write_new_folder,
)
from closebook.sources.stored import StoredTable, commit_changes


def _read_existing_table(table: StoredTable) -> DataFrame:
    if (contents := find_contents(table.spark, table.places)) is None:
        raise FileNotFoundError(
            f"no table {table.name} in {[loc.root for loc in table.places]}"
        )
    return contents.read(table.spark)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a published table from ``data_dir``, falling back to the delivered one."""
    return _read_existing_table(StoredTable(spark, name, data_dir, data_dir))


class Warehouse:
    """The inputs, published tables and audit log of one job run."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        output_dir: str | None = None,
        user: str | None = None,
        run_id: str | None = None,
    ) -> None:
        self.spark = spark
        self.data_dir = data_dir
        self.output_dir = output_dir or new_scratch_path(spark)
        self.log = RunLog(spark, f"{self.output_dir}/run_log", user, run_id)

    def has(self, name: str) -> bool:
        """Return whether a table has been published or delivered."""
        return self.table(name).exists()

    def read(self, name: str) -> DataFrame:
        """Read the current state of a published or delivered table, which must exist."""
        return _read_existing_table(self.table(name))

    def table(self, name: str, sliced_by: str = "") -> StoredTable:
        """Return a writable table, based on the one in ``data_dir`` without copying its data."""
        return StoredTable(self.spark, name, self.data_dir, self.output_dir, sliced_by)

    def replace_together(
        self, *read_tables: StoredTable, **dfs: DataFrame
    ) -> dict[str, WriteResult]:
        """Atomically overwrite tables of one table set.

        Pass any of them that the new rows were read from as ``read_tables``.
        """
        tables = {name: self.table(name) for name in dfs} | {
            t.name: t for t in read_tables
        }
        write_tasks = [partial(tables[name].stage, df) for name, df in dfs.items()]
        staged = dict(zip(dfs, run_concurrently(self.spark, write_tasks)))
        changes = {
            tables[name]: tables[name]
            .base()
            .rewritten_as(result.folders, result.rows.schema)
            for name, result in staged.items()
        }
        commit_changes(changes)
        return staged

    def replace_split(
        self, df: DataFrame, column: str, table_names: Mapping[str, str]
    ) -> WriteResult:
        """Atomically overwrite tables of one table set, routing each row by its ``column`` value.

        This is a single write. Its metrics hold the row count of each table.
        """
        tables = list(map(self.table, table_names.values()))
        target = map_values(F.col(column), table_names)
        row_counts = {name: F.count_if(target == name) for name in table_names.values()}
        result = write_new_folder(df, tables[0].new_folder(), target, **row_counts)
        staged = result.slices()
        schema = result.rows.schema
        changes = {
            t: t.base().rewritten_as(t.adopt(staged.get(t.name)), schema)
            for t in tables
        }
        commit_changes(changes)
        combined = Contents(
            schema,
            [folder for contents in changes.values() for folder in contents.folders],
        )
        return replace(result, rows=combined.read(self.spark))

    def export_path(self, name: str) -> str:
        """Return the stable path from which external tools read an export."""
        return f"{files.absolute(self.spark, self.output_dir)}/{name}"

    def export(self, name: str, write_fn: Callable[[str], object]) -> str:
        """Call ``write_fn`` with a staging folder, then move that folder to ``export_path``.

        The previous export is archived under ``earlier_exports`` and restored if the move fails.
        """
        path = self.export_path(name)
        version = f"{name}/{uuid4().hex}"
        write_fn(staging_path := f"{self.output_dir}/export_drafts/{version}")
        files.replace_folder(
            self.spark,
            staging_path,
            path,
            f"{self.output_dir}/earlier_exports/{version}",
        )
        return path

    def run(self, name: str, load: "Load", context: ReportingContext) -> WriteResult:
        """Run a load as a logged step."""
        with self.log.step(name) as step:
            result = load(self, context)
            step.rows_written = result.count
        return result


Load = Callable[[Warehouse, ReportingContext], WriteResult]
