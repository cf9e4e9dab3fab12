"""Schema migrations for production tables that preserve existing rows."""

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, StructField, StructType

from closebook.functions.text import backticked
from closebook.operators.reshape import union_all
from closebook.plans.release.backup import (
    Outcome,
    Redefinition,
    redefine_tables,
    restore_tables,
)
from closebook.sources.warehouse import Warehouse


def migrate_tables(
    warehouse: Warehouse, schemas: Mapping[str, StructType], release: str | None = None
) -> list[Outcome]:
    """Migrate each table to its new schema: back it up, recreate it and reload it from the backup.

    A table that does not exist yet is created empty. Rerunning a completed release is a no-op, and
    rerunning an interrupted one migrates the remaining tables.
    """
    redefinitions = [
        Redefinition(name, schema, True, release) for name, schema in schemas.items()
    ]
    with warehouse.log.step("tables_migrate") as step:
        outcomes = redefine_tables(warehouse, redefinitions)
        step.counts = {outcome.table_name: outcome.rows_copied for outcome in outcomes}
        step.rows_written = sum(step.counts.values())
    return outcomes


def profile_columns(warehouse: Warehouse, table_names: Iterable[str]) -> DataFrame:
    """Return row, non-null and distinct counts for each column of the tables, to audit a release.

    All counts are exact and take one scan per table. Arrays and other complex types are not
    compared, so their ``distinct_count`` is null.
    """

    def build_column_stats(
        table_name: str, position: int, field: StructField
    ) -> Column:
        value = F.col(backticked(field.name))
        is_atomic = isinstance(field.dataType, AtomicType)
        distinct_count = (
            F.count_distinct(value) if is_atomic else F.lit(None).cast("long")
        )
        return F.struct(
            F.lit(table_name).alias("table_name"),
            F.lit(field.name).alias("column_name"),
            F.lit(position).alias("column_no"),
            F.count("*").alias("row_count"),
            F.count(value).alias("filled_count"),
            distinct_count.alias("distinct_count"),
        )

    def profile_table(name: str) -> DataFrame:
        df = warehouse.read(name)
        stats = [
            build_column_stats(name, *column)
            for column in enumerate(df.schema, start=1)
        ]
        return df.agg(F.array(*stats).alias("columns")).select(F.inline("columns"))

    return union_all(map(profile_table, table_names))


def _outcomes_to_df(spark: SparkSession, outcomes: Sequence[Outcome]) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist([outcome._asdict() for outcome in outcomes])
    )


def tables_migrate(
    spark: SparkSession,
    data_dir: str,
    *,
    tables: Sequence[str],
    release: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Migrate tables to new schemas, each given as ``NAME=a int, b string``.

    Returns the outcome for each table. Its previous data and schema stay in ``_TRANS_COPY_<NAME>``
    until its next release. ``release`` is only needed to apply the same definition twice.
    """
    parsed = (definition.partition("=") for definition in tables)
    schemas = {name: StructType.fromDDL(ddl) for name, _, ddl in parsed}
    return _outcomes_to_df(
        spark, migrate_tables(Warehouse(spark, data_dir, output_dir), schemas, release)
    )


def tables_restore(
    spark: SparkSession,
    data_dir: str,
    *,
    tables: Sequence[str],
    output_dir: str,
    schema: str | None = None,
) -> DataFrame:
    """Roll back the last release of the given tables by restoring data and schema from backup.

    Rows loaded since the release are overwritten too. The release can then be run again.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    with warehouse.log.step("tables_restore") as step:
        outcomes = restore_tables(
            warehouse, [Redefinition(name, schema=schema) for name in tables]
        )
        step.rows_written = sum(outcome.rows_copied for outcome in outcomes)
    return _outcomes_to_df(spark, outcomes)
