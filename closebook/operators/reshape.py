"""Operators for reshaping DataFrames: unpivot, pivot, explode, union and schema alignment."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from closebook.functions.text import backticked


def conform_to_schema(df: DataFrame, schema: StructType | str) -> DataFrame:
    """Reorder and cast columns to match ``schema``.

    Missing columns are filled with nulls; unknown columns raise ``ValueError``.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    input_columns = set(df.columns)
    if unknown_columns := input_columns - set(schema.names):
        raise ValueError(f"the table has no columns {sorted(unknown_columns)}")
    return df.select(
        *[
            (
                F.col(backticked(field.name))
                if field.name in input_columns
                else F.lit(None)
            )
            .cast(field.dataType)
            .alias(field.name)
            for field in schema
        ]
    )


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that Spark's optimizer recognizes as empty."""
    return conform_to_schema(spark.range(0).limit(0).drop("id"), schema)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def explode_variants(df: DataFrame, variants: Sequence[Column]) -> DataFrame:
    """Explode each row into one row per variant, a struct whose fields replace or add columns.

    A variant is skipped for rows where it is null, for example from an unmatched ``F.when``.
    """
    exploded_df = df.withColumn("_variant", F.explode(F.array(*variants)))
    field_names = exploded_df.schema["_variant"].dataType.names
    return (
        exploded_df.filter(F.col("_variant").isNotNull())
        .withColumns({name: F.col("_variant")[name] for name in field_names})
        .drop("_variant")
    )


def unpivot_cells(
    df: DataFrame,
    id_columns: Sequence[str],
    unpivot_columns: Sequence[str],
    variable_column: str,
    value_column: str = "amount",
) -> DataFrame:
    """Unpivot to one row per non-null value, with its source column name in ``variable_column``."""
    return df.unpivot(
        list(id_columns), list(unpivot_columns), variable_column, value_column
    ).filter(F.col(value_column).isNotNull())


def pivot_max(
    df: DataFrame,
    keys: Sequence[str],
    conditions: Mapping[str, Column],
    value_column: str = "amount",
) -> DataFrame:
    """Pivot to one row per key, with a column per named condition for its maximum matching value.

    Unlike ``DataFrame.pivot``, this accepts arbitrary conditions and shuffles only once.
    """
    max_exprs = [
        F.max(F.when(condition, F.col(value_column))).alias(name)
        for name, condition in conditions.items()
    ]
    return df.groupBy(*keys).agg(*max_exprs)
