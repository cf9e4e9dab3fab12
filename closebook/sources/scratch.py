"""Materialize intermediate results to shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import TypeVar
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from closebook.session import is_local
from closebook.sources import files

PARTITION_NAME_COLUMN = "slice_name"

Result = TypeVar("Result")


@dataclass(frozen=True)
class WriteResult:
    """A completed write: its output path, the rows read back, the row count and observed metrics."""

    folder: str
    rows: DataFrame
    count: int
    metrics: dict[str, int | str]

    def slices(self) -> dict[str, str]:
        """Return the directory of each non-empty partition, keyed by partition name."""
        paths = files.glob_paths(
            self.rows.sparkSession, f"{self.folder}/{PARTITION_NAME_COLUMN}=*"
        )
        return {path.rpartition("=")[2]: path for path in paths}


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without one."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if configured_dir is None and not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="closebook-"))
    return configured_dir or sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in the shared folder, namespaced by Spark application ID."""
    app_id = spark.sparkContext.applicationId
    return f"{get_shared_folder(spark).rstrip('/')}/closebook/{app_id}/{uuid4().hex}"


def write_new_folder(
    rows: DataFrame,
    folder: str | None = None,
    partition_expr: Column | None = None,
    **metrics: Column,
) -> WriteResult:
    """Write Parquet to a new folder (a scratch path by default), observing ``metrics``.

    ``partition_expr`` gives each row's partition name. Partitioned files still contain all columns.
    """
    spark = rows.sparkSession
    folder = folder or new_scratch_path(spark)
    observation = Observation()
    metric_cols = [metric.alias(name) for name, metric in metrics.items()]
    observed_df = rows.observe(observation, F.count("*").alias("_rows"), *metric_cols)
    if partition_expr is None:
        observed_df.write.parquet(folder)
    else:
        observed_df.withColumn(PARTITION_NAME_COLUMN, partition_expr).write.parquet(
            folder, partitionBy=PARTITION_NAME_COLUMN
        )
    metric_values = dict(observation.get)
    row_count = metric_values.pop("_rows")
    written_df = spark.read.schema(rows.schema).parquet(
        folder, recursiveFileLookup=True
    )
    return WriteResult(folder, written_df, row_count, metric_values)


def run_concurrently(
    spark: SparkSession, writes: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run writes concurrently and wait for all of them to finish, even if one fails."""
    with ThreadPoolExecutor() as pool:
        # Wrap each write separately so it gets its own copy of the caller's job group and tags.
        futures = [
            pool.submit(inheritable_thread_target(spark)(write)) for write in writes
        ]
    return [future.result() for future in futures]


def materialize(rows: DataFrame) -> DataFrame:
    """Write rows to scratch storage for reuse, which also gives Spark accurate size statistics."""
    return write_new_folder(rows).rows


def checkpoint_partitions(rows: DataFrame) -> DataFrame:
    """Take a reliable checkpoint to keep the partitioning and row order stable."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()
