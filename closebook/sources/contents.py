"""Resolve the data files that make up a table.

A table consists of the folders listed in its pointer file, any later appends and, until the first
rewrite, its source delivery. Read as plain Parquet, these contain exactly the table's rows. The
pointer never references input files and stores the table's own folders as relative paths, so both
the inputs and the warehouse can be copied or mounted elsewhere.
"""

import json
from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from closebook.functions.text import backticked
from closebook.operators.reshape import create_empty_df, union_all
from closebook.sources import files
from closebook.sources.layout import (
    PART,
    SLICES,
    TableLocation,
    declared_schema,
    partition_of,
)


class DeliveryChangedError(RuntimeError):
    """Raised when a table's source delivery has changed since the table was rewritten from it."""


class DataFolder(NamedTuple):
    """A table data folder, with its partition (``slice``) and the load that wrote it."""

    path: str
    slice: str | None = None
    load: str | None = None


class Contents(NamedTuple):
    """A point-in-time snapshot of a table's schema and data files.

    ``arrived`` lists the delivery and append paths not yet compacted into ``folders``. ``appends``
    counts the appends per location, and ``absorbed`` counts those already compacted. ``rewritten``
    is true once the delivery has been compacted too. ``release`` identifies the release that last
    set the table's schema.
    """

    schema: StructType | None
    folders: Sequence[DataFolder] = ()
    arrived: Sequence[str] = ()
    appends: Sequence[int] = (0, 0)
    absorbed: Sequence[int] = (0, 0)
    delivered_bytes: int = 0
    rewritten: bool = False
    release: str | None = None
    version: str | None = None

    def paths(self) -> list[str]:
        """Return the paths of all data folders and of uncompacted deliveries and appends."""
        return [*(folder.path for folder in self.folders), *self.arrived]

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the snapshot. Slices are read as Spark partitions, so filters can prune them."""
        paths_by_base = defaultdict(list)
        for path in self.paths():
            base_path = path.rsplit("/", 2)[0]
            is_partitioned = (
                base_path.endswith(f"/{SLICES}") and path not in self.arrived
            )
            paths_by_base[base_path if is_partitioned else None].append(
                files.literal(path)
            )
        scans = []
        for base_path, paths in paths_by_base.items():
            reader = spark.read.schema(self.schema)
            scan_df = (
                reader.option("basePath", base_path) if base_path else reader
            ).parquet(*paths)
            scans.append(
                scan_df.selectExpr(*map(backticked, self.schema.names))
                if base_path
                else scan_df
            )
        return union_all(scans or [create_empty_df(spark, self.schema)])

    def holding(self, slices: Sequence[str | int] | None) -> list[DataFolder]:
        """Return the folders that may contain the given partitions, or all folders if None."""
        partition_names = {None, *map(partition_of, slices or ())}
        return [
            folder
            for folder in self.folders
            if slices is None or folder.slice in partition_names
        ]

    def rewritten_as(
        self, folders: list[DataFolder], schema: StructType | None = None
    ) -> "Contents":
        """Return a snapshot in which ``folders`` replace all of the current data."""
        return self._replace(
            schema=schema or self.schema,
            folders=folders,
            absorbed=self.appends,
            rewritten=True,
        )

    def entry(self, location: TableLocation) -> dict:
        """Serialize this snapshot as a pointer file entry for ``location``, with a new version."""
        relative_folders = [
            f._replace(path=f.path.removeprefix(f"{location.root}/"))
            for f in self.folders
        ]
        copied_fields = ("absorbed", "delivered_bytes", "rewritten", "release")
        metadata = dict(
            schema=self.schema.jsonValue(),
            folders=relative_folders,
            version=uuid4().hex,
        )
        return metadata | {name: getattr(self, name) for name in copied_fields}


def read_pointer(spark: SparkSession, location: TableLocation) -> dict[str, dict]:
    """Return the pointer file's entries by table name, or an empty dict if there is no file."""
    exists = files.exists(spark, location.pointer)
    return json.loads(files.read_text(spark, location.pointer)) if exists else {}


def list_append_folders(spark: SparkSession, location: TableLocation) -> dict[int, str]:
    """Return a location's append folders, keyed by sequence number."""
    return {
        int(path.rpartition("=")[2]): path
        for path in files.glob_paths(spark, location.append("*"))
    }


def _resolve_folder_path(
    spark: SparkSession,
    path: str,
    location: TableLocation,
    source_location: TableLocation,
) -> str:
    """Resolve a folder path from a pointer file, allowing for a relocated source warehouse."""
    if ":/" not in path:
        return f"{location.root}/{path}"
    relocated_path = (
        source_location.folder + path[path.rindex("/", 0, path.rindex(f"/{PART}=")) :]
    )
    return (
        relocated_path
        if relocated_path == path or files.exists(spark, relocated_path)
        else path
    )


def published(
    spark: SparkSession, locations: Sequence[TableLocation]
) -> Contents | None:
    """Load the published snapshot from the first location that has a pointer entry, if any."""
    for index, location in enumerate(locations):
        if entry := read_pointer(spark, location).get(location.name):
            snapshot = Contents(**entry)
            folders = [
                DataFolder(
                    _resolve_folder_path(spark, path, location, locations[-1]),
                    *metadata,
                )
                for path, *metadata in snapshot.folders
            ]
            schema = StructType.fromJson(snapshot.schema)
            absorbed = [0] * index + snapshot.absorbed
            return snapshot._replace(
                schema=schema, folders=folders, absorbed=absorbed[:2]
            )
    return None


def find_contents(
    spark: SparkSession, locations: Sequence[TableLocation], any_delivery: bool = False
) -> Contents | None:
    """Resolve a table's snapshot from its own and source locations, or None if both are empty."""
    name = locations[0].name
    published_snapshot = published(spark, locations)
    snapshot = published_snapshot or Contents(declared_schema(name))
    deliveries = [
        location.delivery
        for location in locations
        if files.exists(spark, location.delivery)
    ]
    delivered_bytes = (
        sum(files.size(spark, path) for path in deliveries) or snapshot.delivered_bytes
    )
    if (
        snapshot.rewritten
        and delivered_bytes != snapshot.delivered_bytes
        and not any_delivery
    ):
        raise DeliveryChangedError(
            f"{name} was rewritten from another delivery than {deliveries}: call ignore_delivery() "
            "on the table, and append whatever rows are new"
        )
    uncompacted_paths = [] if snapshot.rewritten else deliveries
    append_counts = list(snapshot.absorbed)
    for index, location in enumerate(locations):
        new_appends = {
            n: path
            for n, path in list_append_folders(spark, location).items()
            if n > append_counts[index]
        }
        uncompacted_paths, append_counts[index] = [
            *uncompacted_paths,
            *new_appends.values(),
        ], max(new_appends, default=append_counts[index])
    if not (published_snapshot or uncompacted_paths):
        return None
    schema = (
        snapshot.schema
        or spark.read.parquet(*map(files.literal, uncompacted_paths)).schema
    )
    return snapshot._replace(
        schema=schema,
        arrived=uncompacted_paths,
        appends=append_counts,
        delivered_bytes=delivered_bytes,
    )
