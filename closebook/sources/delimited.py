"""Reader for UTF-8 CSV with one header line and no multiline fields. Parsing runs in the JVM.

Files are split into line-aligned blocks that are distributed across tasks, and then into numbered
lines, so that a malformed line can be reported with its original text and line number.
"""

import math
from collections.abc import Iterator
from io import BufferedReader

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructType

from closebook.functions.logic import all_of
from closebook.functions.text import full_match
from closebook.sources.folders import (
    expand_rows,
    list_files,
    open_folder,
    repartition_for_parallelism,
)
from closebook.sources.scratch import materialize

BLOCK_BYTES = 1 << 20
BLOCKS_PER_TASK = 128
LINE_COLUMNS = ["line_no", "line", "reject_reason"]

# A field is either quoted, with embedded quotes doubled, or unquoted up to the next comma.
_FIELD_PATTERN = '(?:"(?:[^"]++|"")*+"|(?!")[^,]*+)'
_PLAIN_NUMBER_PATTERN = r"-?[0-9]+(?:\.[0-9]+)?"


def _extract_data_lines(blocks_df: DataFrame) -> DataFrame:
    """Explode blocks into lines numbered from ``lines_before``, skipping each file's header."""
    content = F.col("block").cast("string")
    exploded_lines = F.posexplode(F.split(content, "\r?\n")).alias("index", "line")
    has_replacement_char = F.col("line").contains("\N{REPLACEMENT CHARACTER}")
    return (
        blocks_df.withColumn("is_utf8", F.is_valid_utf8(content))
        .select("relative_path", "lines_before", "is_utf8", exploded_lines)
        .select(
            "relative_path",
            (F.col("lines_before") + F.col("index") + 1).cast("int").alias("line_no"),
            "line",
            (F.col("is_utf8") | ~has_replacement_char).alias("is_utf8"),
        )
        .filter(F.col("line_no") > 1)
    )


def split_files_into_lines(
    files_df: DataFrame, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Split the ``file_bytes`` content of each file into numbered data lines."""

    def split_into_blocks(
        relative_path: str, file_bytes: bytes | None
    ) -> Iterator[tuple]:
        start = lines_before = 0
        while start < len(file_bytes or b""):
            end = file_bytes.find(b"\n", start + block_bytes) + 1 or len(file_bytes)
            yield lines_before, file_bytes[start:end]
            start, lines_before = end, lines_before + file_bytes.count(
                b"\n", start, end
            )

    contents_df = files_df.select("relative_path", "file_bytes")
    blocks_df = expand_rows(
        contents_df, split_into_blocks, "lines_before bigint, block binary"
    )
    return _extract_data_lines(
        repartition_for_parallelism(blocks_df, "relative_path", "lines_before")
    )


def read_folder_lines(
    spark: SparkSession, folder: str, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Read the data lines of all CSV files under a folder. Each task reads only its own blocks."""
    filesystem, root = open_folder(spark, folder)

    def read_block(relative_path: str, start: int) -> Iterator[tuple]:
        """Read the lines that begin after ``start`` (or at 0), up to and including the next offset."""
        with BufferedReader(
            filesystem.open_input_file(f"{root}/{relative_path}")
        ) as file:
            file.seek(start)
            skipped_bytes = len(file.readline(block_bytes + 1)) if start else 0
            if skipped_bytes <= block_bytes:
                block = file.read(block_bytes - skipped_bytes) + file.readline()
                yield block.count(b"\n"), block

    csv_files_df = list_files(spark, folder).filter(
        F.col("relative_path").endswith(".csv")
    )
    start = F.explode(F.sequence(F.lit(0), "size_bytes", F.lit(block_bytes))).alias(
        "start"
    )
    offsets_df = csv_files_df.select("relative_path", start)
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        math.ceil(offsets_df.count() / BLOCKS_PER_TASK),
    )
    offsets_df = offsets_df.repartition(num_partitions)
    blocks_df = materialize(
        expand_rows(offsets_df, read_block, "lines bigint, block binary")
    )
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("relative_path").orderBy("start")
    )
    line_offsets_df = blocks_df.select(
        *offsets_df.columns, (cumulative_lines - F.col("lines")).alias("lines_before")
    )
    return _extract_data_lines(blocks_df.join(line_offsets_df, offsets_df.columns))


def parse_lines(lines: DataFrame, schema: str) -> DataFrame:
    """Parse each non-empty line using ``schema``. Empty fields become null; nothing is trimmed.

    ``reject_reason`` is null for a valid line, ``BAD_ENCODING`` if it is not UTF-8, ``FIELD_COUNT``
    if it does not split into the declared fields, and ``BAD_VALUE`` if a field has an invalid value
    for its type.
    """
    fields = StructType.fromDDL(schema)
    typed_columns, type_checks = [], []
    for field in fields:
        raw_value = F.nullif(F.col("_fields")[field.name], F.lit(""))
        value = raw_value.try_cast(field.dataType)
        if isinstance(field.dataType, NumericType):
            value = F.when(full_match(raw_value, _PLAIN_NUMBER_PATTERN), value)
        typed_columns.append(value.alias(field.name))
        if field.dataType.typeName() != "string":
            type_checks.append(raw_value.isNull() | value.isNotNull())
    reason = (
        F.when(~F.col("is_utf8"), "BAD_ENCODING")
        .when(
            ~full_match(F.col("line"), ",".join([_FIELD_PATTERN] * len(fields))),
            "FIELD_COUNT",
        )
        .when(~all_of(type_checks), "BAD_VALUE")
    )
    string_schema = ", ".join(f"{field.name} string" for field in fields)
    return (
        lines.filter(F.col("line") != "")
        .withColumn(
            "_fields",
            F.from_csv("line", string_schema, {"escape": '"', "lineSep": "\n"}),
        )
        .select(
            "relative_path",
            "line_no",
            "line",
            reason.alias("reject_reason"),
            *typed_columns,
        )
    )
