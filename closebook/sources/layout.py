"""Directory layout of the tables in a warehouse."""

import re
from functools import cache
from hashlib import md5
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from closebook.functions.text import full_match
from closebook.sources.schemas import SCHEMAS

# The partition column of each partitioned table.
PARTITION_COLUMN_BY_TABLE = {"kpi_results": "sources", "report_cells": "prompt_date"}

# Tables that are replaced together share a pointer file, so readers never see mixed versions.
TABLE_SETS = {
    "invoice_sheets": (
        "transferred_invoices",
        "sales_invoices",
        "manual_invoices",
        "wage_invoices",
        "contract_values",
    ),
    "invoice_violations": ("invoice_violations", "unreadable_invoices"),
    "master_invoices": ("master_invoices", "superseded_invoices"),
    "site_invoices": ("site_invoices", "combined_site_invoices"),
    "forecast_staging": ("forecast_staging", "forecast_staging_rejects"),
}

# File systems limit a name to 255 bytes.
MAX_NAME_LENGTH = 200
UNSAFE_CHAR_PATTERN = r"[^A-Za-z0-9_]"

POINTER_FILE = "current.json"
# Subdirectories for a table's partitioned and unpartitioned data.
SLICES, WHOLE = "slices", "whole"
# Partition columns that identify each part in those subdirectories, and each append.
PART, APPEND = "table_part", "table_append"

# Spark reads an empty partition value back as null, and file systems reject long ones. Unsafe
# values therefore share one fallback partition and are read from the column stored in its files.
SAFE_VALUE_PATTERN = rf"[A-Za-z0-9][A-Za-z0-9_.-]{{0,{MAX_NAME_LENGTH}}}"
NULL_SLICE = "__HIVE_DEFAULT_PARTITION__"
OTHER_SLICES = "__OTHER__"


class TableLocation(NamedTuple):
    """The paths of a table under one warehouse root."""

    root: str
    name: str

    @property
    def folder(self) -> str:
        """The base directory for all data published to the table."""
        return f"{self.root}/{_escape_table_name(self.name)}"

    @property
    def delivery(self) -> str:
        """The Parquet file or directory of the delivered source data."""
        return f"{self.folder}.parquet"

    @property
    def appended(self) -> str:
        """The directory that contains one subdirectory per append."""
        return f"{self.folder}/appended"

    def append(self, sequence_number: int | str) -> str:
        """Return the directory of one append. Sequence numbers start at 1."""
        return f"{self.appended}/{APPEND}={sequence_number}"

    @property
    def arrivals(self) -> str:
        """A glob pattern that matches the source data and all appends."""
        return self.any_of(self.delivery, self.append("*"))

    def any_of(self, *patterns: str) -> str:
        """Combine glob patterns under this warehouse root into a single pattern."""
        relative_patterns = (
            pattern.removeprefix(f"{self.root}/") for pattern in patterns
        )
        return f"{self.root}/{{{','.join(relative_patterns)}}}"

    def new_part(self) -> str:
        """Return a unique path for rows that may span any partitions."""
        return f"{self.folder}/{WHOLE}/{PART}=p{uuid4().hex}"

    def new_slice(self, column: str, partition: str) -> str:
        """Return a unique Hive-style path for the rows of one partition."""
        return f"{self.folder}/{SLICES}/{PART}=p{uuid4().hex}/{column}={partition}"

    @property
    def pointer(self) -> str:
        """The pointer file that lists the table's current data directories."""
        set_names = (
            name for name, members in TABLE_SETS.items() if self.name in members
        )
        return f"{self.root}/{_escape_table_name(next(set_names, self.name))}/{POINTER_FILE}"

    @property
    def claims(self) -> str:
        """The directory for leases on the pointer file."""
        return f"{self.pointer.rpartition('/')[0]}/claims"

    @property
    def view(self) -> str:
        """The SQL view name, unique to the table's directory."""
        return f"default.closebook_{md5(self.folder.encode()).hexdigest()}"


def _escape_table_name(name: str) -> str:
    """Encode a table name as a unique relative path that is safe from path traversal."""
    escaped = (
        re.sub(UNSAFE_CHAR_PATTERN, lambda match: f"-{match[0].encode().hex()}-", name)
        or "-"
    )
    return "+/".join(
        escaped[i : i + MAX_NAME_LENGTH]
        for i in range(0, len(escaped), MAX_NAME_LENGTH)
    )


@cache
def declared_schema(name: str) -> StructType | None:
    """Return the declared schema of a source table, or None if it has none."""
    return StructType.fromDDL(SCHEMAS[name]) if name in SCHEMAS else None


def partition_of(value: str | int) -> str:
    """Return the name of the partition that stores rows with this value."""
    return str(value) if re.fullmatch(SAFE_VALUE_PATTERN, str(value)) else OTHER_SLICES


def to_partition_names(col: Column) -> Column:
    """Map a column to partition names like ``partition_of``, with a separate one for nulls."""
    string_col = col.cast("string")
    partition_name = F.when(string_col.isNull(), NULL_SLICE).when(
        full_match(string_col, SAFE_VALUE_PATTERN), string_col
    )
    return partition_name.otherwise(OTHER_SLICES)


def to_folder_names(col: Column) -> Column:
    """Map strings to safe directory names made of a sanitized prefix and an MD5 hash."""
    prefix = F.left(
        F.regexp_replace(col, UNSAFE_CHAR_PATTERN, "_"), F.lit(MAX_NAME_LENGTH)
    )
    return F.concat(prefix, F.lit("-"), F.md5(col))
