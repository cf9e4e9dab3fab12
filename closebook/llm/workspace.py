"""Intermediate tables for one operator call, stored in the shared folder and deleted on exit."""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession

from closebook.sources import files
from closebook.sources.scratch import WriteResult, new_scratch_path, write_new_folder

SPARK_SETTINGS = {
    # Shuffle files are not reread once a table is written, so keep only one step's files on disk.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    # Arrow batches are held off-heap, with one copy in the JVM and one in Python.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


class Workspace:
    """Materializes tables to truncate lineage, so losing an executor costs only its running tasks."""

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark
        self._folder = new_scratch_path(spark)
        self._steps = 0

    def write(self, rows: DataFrame, **metrics: Column) -> WriteResult:
        """Write a table, collecting its row count and ``metrics`` during the write."""
        return write_new_folder(rows, f"{self._folder}/{uuid4().hex}", **metrics)

    def table(self, rows: DataFrame) -> DataFrame:
        """Materialize the rows as a table. Spark splits skewed keys in any join of two such tables."""
        return self.write(rows).rows

    def advance(self, rows: DataFrame) -> DataFrame:
        """Checkpoint the next step of an iteration and delete the previous checkpoint."""
        self._steps += 1
        result = write_new_folder(rows, f"{self._folder}/step{self._steps}")
        self._remove(f"/step{self._steps - 1}")
        return result.rows

    def _remove(self, subpath: str = "") -> None:
        file_system, hadoop_path = files.resolve_hadoop_path(
            self.spark, self._folder + subpath
        )
        file_system.delete(hadoop_path, True)


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Workspace]:
    """Yield a temporary workspace. Use ``materialize`` for results that must outlive the block.

    ``SPARK_SETTINGS`` apply to the whole session while the block runs, so Spark deletes shuffle
    files as soon as their query ends. Run concurrent jobs in a ``spark.newSession()``.
    """
    original_conf = {key: spark.conf.get(key) for key in SPARK_SETTINGS}
    ws = Workspace(spark)
    for key, value in SPARK_SETTINGS.items():
        spark.conf.set(key, value)
    try:
        yield ws
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)
        ws._remove()
