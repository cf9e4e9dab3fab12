"""List and read the files in an upload folder.

Spark's built-in readers skip empty files and names that start with ``_`` or ``.``, but these are
valid uploads, so tasks access the folder through PyArrow file systems instead.
The module is pickled by value for the executors.
"""

import sys
from collections.abc import Callable, Iterable, Iterator
from contextlib import suppress
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from closebook.operators.reshape import union_all
from closebook.sources import files
from closebook.sources.scratch import write_new_folder

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BYTES_PER_BATCH = 8 << 20


def expand_rows(
    df: DataFrame, expand_fn: Callable[..., Iterable[tuple]], added_ddl: str
) -> DataFrame:
    """Explode each row into one row per tuple from ``expand_fn``, dropping ``file_bytes``."""
    schema = StructType([*df.drop("file_bytes").schema, *StructType.fromDDL(added_ddl)])
    added_types = to_arrow_schema(StructType.fromDDL(added_ddl)).types

    def expand_in_chunks(batch: pa.RecordBatch) -> Iterator[list[tuple]]:
        buffer, buffer_bytes = [], 0
        for index in range(batch.num_rows):
            for values in expand_fn(**batch[index : index + 1].to_pylist()[0]):
                buffer.append((index, *values))
                buffer_bytes += sum(map(sys.getsizeof, values))
                if buffer_bytes > BYTES_PER_BATCH:
                    yield buffer
                    buffer, buffer_bytes = [], 0
        yield buffer

    def expand_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            passthrough = batch.select(
                [name for name in batch.schema.names if name != "file_bytes"]
            )
            for chunk in filter(None, expand_in_chunks(batch)):
                row_indices, *columns = zip(*chunk)
                arrays = [
                    *passthrough.take(list(row_indices)).columns,
                    *map(pa.array, columns, added_types),
                ]
                yield pa.record_batch(arrays, names=schema.names)

    return df.mapInArrow(expand_batches, schema)


def repartition_for_parallelism(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition small but expensive rows that Spark would otherwise process in a single task."""
    num_partitions = max(
        df.sparkSession.sparkContext.defaultParallelism, len(df.inputFiles())
    )
    return df.repartition(num_partitions, *keys)


def folder_uri(spark: SparkSession, folder: str) -> str:
    """Return the folder's percent-encoded URI for PyArrow."""
    return quote(files.absolute(spark, folder), safe="/:@")


def open_folder(spark: SparkSession, folder: str) -> tuple[FileSystem, str]:
    """Return a PyArrow file system that executors can use, and the folder's path within it."""
    return FileSystem.from_uri(folder_uri(spark, folder))


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list files as ``relative_path``, ``size_bytes`` and ``modified`` (microseconds)."""
    fs, root = open_folder(spark, folder)

    def list_entries(parent: str) -> Iterator[tuple]:
        for entry in fs.get_file_info(FileSelector(f"{root}/{parent}")):
            is_folder = entry.type == FileType.Directory
            modified = (entry.mtime_ns or 0) // 1000
            yield parent + entry.base_name, entry.size, modified, is_folder

    entry_ddl = (
        "relative_path string, size_bytes bigint, modified bigint, is_folder boolean"
    )
    file_dfs = []
    parents_df = spark.range(1, numPartitions=1).select(F.lit("").alias("parent"))
    while True:
        level = write_new_folder(
            expand_rows(parents_df, list_entries, entry_ddl),
            folders=F.count_if("is_folder"),
        )
        file_dfs.append(level.rows.where("not is_folder").drop("parent", "is_folder"))
        if not level.metrics["folders"]:
            return union_all(file_dfs)
        parent_col = F.concat("relative_path", F.lit("/")).alias("parent")
        parents_df = repartition_for_parallelism(
            level.rows.where("is_folder").select(parent_col), "parent"
        )


def with_contents(listing_df: DataFrame, folder: str) -> DataFrame:
    """Add a ``file_bytes`` column, which is null for files that are locked or no longer exist."""
    fs, root = open_folder(listing_df.sparkSession, folder)

    def read_file(relative_path: str, **_: object) -> list[tuple]:
        with suppress(PermissionError, FileNotFoundError):
            with fs.open_input_file(f"{root}/{relative_path}") as file:
                return [(file.read(),)]
        return [(None,)]

    return expand_rows(
        repartition_for_parallelism(listing_df, "relative_path"),
        read_file,
        "file_bytes binary",
    )
