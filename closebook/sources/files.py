"""Utilities for small control files and file streams on any file system configured in Spark.

Local and mounted paths use Python file I/O directly. With Hadoop, each operation on them takes
several JVM calls, and each new file or directory spawns a process to set its permissions.
"""

import os
import re
from collections.abc import Callable
from contextlib import suppress
from functools import lru_cache
from glob import glob
from pathlib import Path
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _to_local_path(path: str) -> Path | None:
    """Convert a ``file:`` URI to a ``Path``, or return None for any other path.

    Non-ASCII paths also return None, because the JVM might encode them differently.
    """
    match = re.fullmatch(r"file:(?://)?(/(?!/).*)", path)
    return Path(match[1]) if match and path.isascii() else None


def _write_local_atomic(
    path: Path, content: bytes, commit: Callable[[Path, Path], None]
) -> None:
    """Write a temp file next to a local path, then publish it atomically with ``commit``."""
    path.parent.mkdir(parents=True, exist_ok=True)
    temp_path = path.with_name(f"_{uuid4().hex}.draft")
    try:
        temp_path.write_bytes(content)
        commit(temp_path, path)
    finally:
        temp_path.unlink(missing_ok=True)


@lru_cache(maxsize=256)
def absolute(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, which does not depend on the working directory."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    if local_path := _to_local_path(path):
        return os.path.exists(local_path)
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the files and directories that match a glob pattern."""
    if (local_pattern := _to_local_path(pattern)) and not re.search(
        r"[?\[\]{}\\]|/\*", pattern
    ):
        return [f"file:{path}" for path in sorted(glob(str(local_pattern)))]
    fs, hadoop_path = resolve_hadoop_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def literal(path: str) -> str:
    """Escape glob metacharacters so that the pattern matches only this path."""
    return re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", path)


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file as bytes."""
    if local_path := _to_local_path(path):
        return local_path.read_bytes()
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file as text."""
    return read_bytes(spark, path).decode()


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files in a directory."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if fs.getUri().getScheme() == "file":
        # Use LocalFileSystem to exclude checksum files regardless of the session configuration.
        local_fs = getattr(spark._jvm, "org.apache.hadoop.fs.LocalFileSystem")()
        local_fs.initialize(fs.getUri(), fs.getConf())
        fs = local_fs
    return fs.getContentSummary(hadoop_path).getLength()


def _write_temp_file(
    spark: SparkSession, path: str, content: bytes
) -> tuple[JavaObject, ...]:
    """Write a temp file next to ``path`` and return the file system, temp path and target path."""
    fs, target_path = resolve_hadoop_path(spark, path)
    if fs.getUri().getScheme() == "file":
        # Avoid a checksum sidecar file, which could not be renamed atomically with the data file.
        fs = getattr(spark._jvm, "org.apache.hadoop.fs.RawLocalFileSystem")()
        fs.initialize(fs.getUri(), spark._jsc.hadoopConfiguration())
    _, temp_path = resolve_hadoop_path(
        spark, f"{path.rpartition('/')[0]}/_{uuid4().hex}.draft"
    )
    stream = fs.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    return fs, temp_path, target_path


def create_text_exclusive(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a file, failing if it exists. Exactly one concurrent writer succeeds."""
    if local_path := _to_local_path(path):
        return _write_local_atomic(local_path, text.encode(), os.link)
    fs, temp_path, target_path = _write_temp_file(spark, path, text.encode())
    try:
        if fs.getUri().getScheme() == "file":
            # A local rename overwrites an existing file. A hard link fails, like a rename on HDFS.
            os.link(*(fs.pathToFile(p).getPath() for p in (temp_path, target_path)))
        elif fs.exists(target_path) or not fs.rename(temp_path, target_path):
            raise FileExistsError(path)
    finally:
        fs.delete(temp_path, False)


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create or overwrite a small file, atomically if the file system has atomic renames."""
    if local_path := _to_local_path(path):
        return _write_local_atomic(local_path, content, os.replace)
    fs, temp_path, target_path = _write_temp_file(spark, path, content)
    if not fs.rename(temp_path, target_path):
        hadoop = spark._jvm.org.apache.hadoop.fs
        rename_options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
        rename_options[0] = hadoop.Options.Rename.OVERWRITE
        file_context = hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf())
        file_context.rename(temp_path, target_path, rename_options)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a UTF-8 file with the same guarantees as ``write_bytes``."""
    write_bytes(spark, path, text.encode())


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a directory to a target path, which must not exist yet."""
    if (local_source := _to_local_path(source)) and (
        local_target := _to_local_path(target)
    ):
        local_target.parent.mkdir(parents=True, exist_ok=True)
        with suppress(OSError):
            if not local_target.exists():
                return os.rename(local_source, local_target)
    fs, target_path = resolve_hadoop_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(
        resolve_hadoop_path(spark, source)[1], target_path
    ):
        raise OSError(f"could not move {source} to {target}")


def replace_folder(
    spark: SparkSession, source: str, path: str, archive_path: str
) -> None:
    """Move ``source`` to ``path``, archiving any existing directory and restoring it on failure."""
    if not exists(spark, path):
        return move(spark, source, path)
    move(spark, path, archive_path)
    try:
        move(spark, source, path)
    except Exception:
        move(spark, archive_path, path)
        raise


def arrivals(spark: SparkSession) -> DataStreamReader:
    """Return a file stream reader that also reads files past Spark's one-week ``maxFileAge``."""
    return spark.readStream.option("maxFileAge", "36500d")
