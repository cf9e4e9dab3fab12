"""Catalog views over stored tables that stay current without being redefined.

A table's parts are stored as partitions of a few fixed directories. The view scans those
directories and filters to the partitions listed in the pointer file. Spark relists a view's paths
and rereads the pointer for every query, and prunes superseded parts before opening their files.
"""

import re
from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from closebook.functions.text import backticked, to_sql_literal
from closebook.sources import files
from closebook.sources.contents import Contents, published
from closebook.sources.layout import (
    APPEND,
    OTHER_SLICES,
    PART,
    POINTER_FILE,
    SLICES,
    WHOLE,
    TableLocation,
)

PARTITION_PATH_PATTERN = rf"/{PART}=(p[0-9a-f]+)"
POINTER_ENTRY_SCHEMA = (
    "struct<folders: array<array<string>>, absorbed: array<bigint>, rewritten: boolean>"
)
# Column aliases for the pointer entry and a row's file path, used in filter conditions.
# Without an alias, Spark would plan the subquery again for each reference.
STATE, FILE = "_table_state", "_table_file"


def _pointer_entry_subquery(location: TableLocation, path_glob: str) -> str:
    """Build a scalar subquery for the table's pointer entry, which is null if no pointer exists."""
    return f"""(
        SELECT struct(
            transform(entry.folders, f -> regexp_extract(f[0], {to_sql_literal(PARTITION_PATH_PATTERN)})) AS parts,
            entry.absorbed, entry.rewritten
        )
        FROM (
            SELECT from_json(value, 'map<string, {POINTER_ENTRY_SCHEMA}>')[{to_sql_literal(location.name)}] AS entry
            FROM text.{backticked(path_glob)} WHERE _metadata.file_name = '{POINTER_FILE}'
        )
    )"""


def _write_schema_file(spark: SparkSession, folder: str, schema: StructType) -> None:
    """Write an empty Parquet file. Its name sorts first, so Spark infers the schema from it."""
    buffer = pa.BufferOutputStream()
    pq.write_table(to_arrow_schema(schema).empty_table(), buffer)
    files.write_bytes(
        spark, f"{folder}/columns.parquet", buffer.getvalue().to_pybytes()
    )


def _iter_source_paths(
    spark: SparkSession,
    locations: Sequence[TableLocation],
    contents: Contents,
    partition_col: str | None,
) -> Iterator[tuple[str, str]]:
    """Yield each path that holds or may receive table rows, with the filter for its current rows."""
    primary = locations[0]
    subdirs = {WHOLE: ""} | (
        {SLICES: f"/{partition_col}={OTHER_SLICES}"} if partition_col else {}
    )
    for subdir, partition in subdirs.items():
        _write_schema_file(
            spark, f"{primary.folder}/{subdir}/{PART}=none{partition}", contents.schema
        )
        yield f"{primary.folder}/{subdir}", f"array_contains({STATE}.parts, {PART})"
    _write_schema_file(spark, primary.append(0), contents.schema)
    for index, location in enumerate(locations):
        if files.glob_paths(spark, location.append("*")):
            yield location.appended, f"{APPEND} > {STATE}.absorbed[{index}]"
        if location.delivery in contents.arrived:
            yield location.delivery, f"NOT {STATE}.rewritten"
    for path, *_ in contents.folders:
        if not path.startswith(f"{primary.folder}/"):
            yield path, f"array_contains({STATE}.parts, '{re.search(PARTITION_PATH_PATTERN, path)[1]}')"


def _glob_with_delivered_fallback(location: TableLocation, *patterns: str) -> str:
    """Build a glob that also matches delivered and appended data, as Spark rejects an empty match."""
    return location.any_of(location.delivery, location.append("*"), *patterns)


def _pending_table_source(location: TableLocation) -> tuple[str, str]:
    """Return the glob and filter for a table that has no pointer or folders yet but may get them.

    The glob does not expose parts as partitions, so superseded ones are filtered instead of pruned.
    """
    part_id = f"regexp_extract({FILE}, {to_sql_literal(PARTITION_PATH_PATTERN)})"
    append_id = f"try_cast(regexp_extract({FILE}, '/{APPEND}=([0-9]+)/') AS bigint)"
    part_globs = f"{location.folder}/{WHOLE}/*", f"{location.folder}/{SLICES}/*/*"
    condition = f"""
        CASE WHEN {STATE} IS NULL THEN true
             WHEN {part_id} != '' THEN array_contains({STATE}.parts, {part_id})
             ELSE coalesce({append_id} > {STATE}.absorbed[0], NOT {STATE}.rewritten) END
    """
    return _glob_with_delivered_fallback(location, *part_globs), condition


def create_table_view(
    spark: SparkSession,
    locations: Sequence[TableLocation],
    contents: Contents,
    partition_col: str | None,
) -> str:
    """Create or replace the view and return its name. Writes no files if there is no pointer."""
    if published(spark, locations[:1]):
        state_subquery = _pointer_entry_subquery(
            locations[0], files.literal(locations[0].pointer)
        )
        source_paths = _iter_source_paths(spark, locations, contents, partition_col)
        sources = [(files.literal(path), condition) for path, condition in source_paths]
    elif contents.arrived:
        state_subquery = _pointer_entry_subquery(
            locations[0],
            _glob_with_delivered_fallback(locations[0], locations[0].pointer),
        )
        sources = [_pending_table_source(locations[0])]
    else:
        raise FileNotFoundError(
            f"no table {locations[0].name} in {[loc.root for loc in locations]}"
        )
    columns = ", ".join(
        (
            f"try_cast({name} AS {field.dataType.simpleString()}) AS {name}"
            if field.name == partition_col
            else name
        )
        for field, name in zip(contents.schema, map(backticked, contents.schema.names))
    )
    inner_select = (
        f"SELECT *, {state_subquery} AS {STATE}, _metadata.file_path AS {FILE}"
    )
    scans = (
        f"SELECT {columns} FROM ({inner_select} FROM parquet.{backticked(path_glob)}) WHERE {condition}"
        for path_glob, condition in sources
    )
    spark.sql(
        f"CREATE OR REPLACE VIEW {locations[0].view} AS {' UNION ALL '.join(scans)}"
    )
    return locations[0].view
