"""Helpers for building small tables and comparing results."""

import math
import os
import re
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from closebook.sources.schemas import SCHEMAS

# Force shuffle joins and skew splitting on a few thousand rows, as would happen on large tables.
SKEW_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
}
# Matches keyless joins, Python UDFs, and single-partition shuffles (except of partial aggregates).
UNSCALABLE_PLAN_PATTERN = re.compile(
    r"CartesianProduct|NestedLoopJoin|EvalPython"
    r"|Exchange SinglePartition.*\n(?!.*Aggregate\(keys?=\[\], functions=\[partial_)"
)


def get_sample_dir(name: str) -> str:
    """Return the path of a sample dataset, skipping the test if the "odd" dataset is absent."""
    folder = Path(os.environ["TEST_DATA_DIR"]) / name
    if name == "odd" and not folder.exists():
        pytest.skip("TEST_DATA_DIR has no folder of odd tables")
    return str(folder)


def make_arrow_table(ddl: str, rows: list) -> pa.Table:
    """Build an Arrow table from a DDL schema and tuples or dicts. Missing keys become null."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    assert all(set(row) <= set(schema.names) for row in records)
    return pa.Table.from_pylist(records, schema)


def make_df(spark: SparkSession, schema: str, rows: list) -> DataFrame:
    """Build a DataFrame. ``schema`` is a DDL string or the name of an input table."""
    schema = SCHEMAS.get(schema, schema)
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def write_input_tables(folder: Path, **tables: list) -> str:
    """Write input tables to a folder as Parquet and return its path for use as ``data_dir``."""
    folder.mkdir(exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(SCHEMAS[name], rows), folder / f"{name}.parquet"
        )
    return str(folder)


def count_rows(df: DataFrame, *columns: str) -> Counter:
    """Count occurrences of each row as a tuple, optionally selecting only ``columns``."""
    return Counter(map(tuple, df.select(*(columns or ["*"])).collect()))


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a statement in DuckDB, with each table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(file_pattern)).create_view(path.stem)
        return pa.table(connection.sql(statement))


def assert_same_rows(actual_df: DataFrame, expected: pa.Table) -> None:
    """Assert equal column names, types and rows, ignoring row order. Doubles use a tolerance."""
    actual = actual_df.toArrow()
    assert list(zip(actual.column_names, actual.schema.types)) == list(
        zip(expected.column_names, expected.schema.types)
    )
    double_cols = [field.name for field in actual.schema if field.type == pa.float64()]
    exact_cols = [name for name in actual.column_names if name not in double_cols]

    def to_counter(table: pa.Table) -> Counter:
        return Counter(zip(*(table[name].to_pylist() for name in exact_cols)))

    sort_keys = [(name, "ascending") for name in exact_cols + double_cols]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    if not all(actual[name].equals(expected[name]) for name in exact_cols):
        extra = to_counter(actual) - to_counter(expected)
        missing = to_counter(expected) - to_counter(actual)
        raise AssertionError(
            f"{extra.total()} extra rows such as {list(extra)[:3]}, "
            f"{missing.total()} missing such as {list(missing)[:3]}"
        )
    for name in double_cols:
        for actual_value, expected_value in zip(
            actual[name].to_pylist(), expected[name].to_pylist()
        ):
            assert (actual_value is None) == (expected_value is None)
            assert actual_value is None or math.isclose(
                actual_value, expected_value, rel_tol=1e-9, abs_tol=1e-12
            )


@contextmanager
def configured(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


def plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def get_final_plan(df: DataFrame) -> str:
    """Execute the query and return the final physical plan after adaptive query execution."""
    df.collect()
    return plan(df).split("== Initial Plan ==")[0]
