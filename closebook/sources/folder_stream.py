"""A streaming data source that lists the files in a directory.

Spark's file source never reprocesses a path, and skips empty files and names that start with ``_``
or ``.``. This source emits the full directory listing on every poll instead, so a stream also
detects files that were overwritten or moved in with an old modification time. Tasks list the
subdirectories in parallel. The module is pickled by value for the executors.
"""

import hashlib
import sys
import time
from collections import deque
from collections.abc import Iterator
from contextlib import suppress

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.types import StructType

from closebook.sources.folders import (
    BYTES_PER_BATCH,
    expand_rows,
    folder_uri,
    open_folder,
    repartition_for_parallelism,
)

cloudpickle.register_pickle_by_value(sys.modules[__name__])

LISTING_SCHEMA = (
    "relative_path string, size_bytes bigint, modified_ns bigint, polled_ns bigint"
)
SUBTREES_PER_TASK = 4


class _FolderStreamReader(DataSourceStreamReader):
    """Stream reader whose offsets are poll times. A replayed batch lists the current files."""

    def __init__(self, uri: str, tasks: int) -> None:
        self._system, self._root = FileSystem.from_uri(uri)
        self._tasks = tasks

    def initialOffset(self) -> dict:
        return {"polled_ns": 0}

    def latestOffset(self) -> dict:
        return {"polled_ns": time.time_ns()}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        """Expand directories breadth-first until there are enough subtrees to distribute."""
        expanded = []
        subtrees = deque([""])
        target_count = SUBTREES_PER_TASK * self._tasks
        while subtrees and len(expanded) + len(subtrees) < target_count:
            expanded.append(subtrees.popleft())
            subtrees.extend(self._entries(expanded[-1])[0])
        scans = [(folder, False) for folder in expanded] + [
            (folder, True) for folder in subtrees
        ]
        splits = filter(
            None, (scans[task :: self._tasks] for task in range(self._tasks))
        )
        return [InputPartition((end["polled_ns"], split)) for split in splits]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        polled_ns, split = partition.value
        pending = list(split)
        while pending:
            folder, recursive = pending.pop()
            subfolders, file_infos = self._entries(folder)
            pending += [(subfolder, True) for subfolder in subfolders if recursive]
            if file_infos:
                yield pa.record_batch(
                    {
                        "relative_path": [
                            folder + file.base_name for file in file_infos
                        ],
                        "size_bytes": [file.size for file in file_infos],
                        "modified_ns": [file.mtime_ns for file in file_infos],
                        "polled_ns": [polled_ns] * len(file_infos),
                    }
                )

    def _entries(self, folder: str) -> tuple[list[str], list[FileInfo]]:
        """List a folder's subfolders and files, treating a deleted subfolder as empty."""
        selector = FileSelector(f"{self._root}/{folder}", allow_not_found=bool(folder))
        entries = self._system.get_file_info(selector)
        subfolders = [
            f"{folder}{e.base_name}/" for e in entries if e.type == FileType.Directory
        ]
        return subfolders, [entry for entry in entries if entry.is_file]


class UploadFolderDataSource(DataSource):
    """Data source for the ``upload_folder`` format. Requires the options ``uri`` and ``tasks``."""

    @classmethod
    def name(cls) -> str:
        return "upload_folder"

    def schema(self) -> str:
        return LISTING_SCHEMA

    def streamReader(self, schema: StructType) -> DataSourceStreamReader:
        return _FolderStreamReader(self.options["uri"], int(self.options["tasks"]))


def read_listing_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream a full listing of ``folder`` in each micro-batch, including hidden and empty files."""
    spark.dataSource.register(UploadFolderDataSource)
    options = dict(
        uri=folder_uri(spark, folder), tasks=spark.sparkContext.defaultParallelism
    )
    return (
        spark.readStream.format(UploadFolderDataSource.name()).options(**options).load()
    )


def with_digests(listed: DataFrame, folder: str) -> DataFrame:
    """Add a ``content_md5`` column, hashing each file in chunks.

    Files that are locked, or were deleted or modified after being listed, are dropped so that a
    digest never describes a partial file or a different version.
    """
    fs, root = open_folder(listed.sparkSession, folder)

    def hash_file(
        relative_path: str, size_bytes: int, modified_ns: int, **_: object
    ) -> list[tuple]:
        path = f"{root}/{relative_path}"
        md5 = hashlib.md5(usedforsecurity=False)
        with suppress(PermissionError, FileNotFoundError), fs.open_input_file(
            path
        ) as file:
            while chunk := file.read(min(size_bytes + 1, BYTES_PER_BATCH)):
                md5.update(chunk)
            current_info = fs.get_file_info(path)
            if (current_info.size, current_info.mtime_ns) == (size_bytes, modified_ns):
                return [(md5.hexdigest(),)]
        return []

    return expand_rows(
        repartition_for_parallelism(listed, "relative_path"),
        hash_file,
        "content_md5 string",
    )
