"""Dependency analysis of database objects, based on the fully qualified names in their DDL."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.functions.text import WORD_CHARACTER, whole_word_pattern
from closebook.operators.graph import assign_dependency_waves, find_reachable_nodes
from closebook.plans.release.inventory import (
    DEVELOPMENT,
    LISTED,
    PRODUCTION,
    number_release,
    release_list,
)
from closebook.sources.scratch import materialize
from closebook.sources.warehouse import read_table


def _qualified_name(schema: Column, name: Column) -> Column:
    return F.struct(schema.alias("object_schema"), name.alias("object_name"))


def _own_qualified_name() -> Column:
    return _qualified_name(F.col("object_schema"), F.col("object_name"))


def extract_referenced_names(ddl: Column, database: str) -> Column:
    """Extract distinct ``database.schema.name`` references from DDL, excluding self-references."""
    # The lookahead is zero-width, so overlapping references are matched too.
    pattern = (
        rf"{whole_word_pattern(database)}\.(?=({WORD_CHARACTER}+\.{WORD_CHARACTER}+))"
    )
    references = F.transform(
        F.array_distinct(F.regexp_extract_all(ddl, F.lit(pattern))),
        lambda ref: _qualified_name(
            F.substring_index(ref, ".", 1), F.substring_index(ref, ".", -1)
        ),
    )
    return F.array_remove(references, _own_qualified_name())


def release_waves(
    spark: SparkSession,
    data_dir: str,
    *,
    source: str = DEVELOPMENT,
    target: str = PRODUCTION,
) -> DataFrame:
    """Assign each object flagged for release to a deployment wave after all its dependencies.

    The wave is null if the object cannot be created: it has no definition, or depends on a dropped
    object or on a cycle of new objects.
    """
    objects_df = read_table(spark, data_dir, "schema_objects")
    # Flagged objects are numbered first, so filtering out the rest does not affect their numbers.
    flagged_df = materialize(
        release_list(objects_df, source, target)
        .filter(F.col("to_release") == 1)
        .withColumn("uses", extract_referenced_names(F.col("source_ddl"), source))
        .drop("source_ddl", "target_ddl")
        .transform(number_release)
        .withColumn("item", F.struct("object_schema", "release_no"))
    )
    dependencies_df = flagged_df.dropna(subset=["uses"]).select(
        "item",
        _own_qualified_name().alias("provides"),
        F.explode_outer("uses").alias("needs"),
    )
    deployed_df = objects_df.filter(F.col("database_name") == target).select(
        _own_qualified_name().alias("provides")
    )
    return flagged_df.join(
        assign_dependency_waves(dependencies_df, deployed_df), "item", "left"
    ).select(*LISTED, "wave")


def table_change_impact(
    spark: SparkSession, data_dir: str, *, source: str = DEVELOPMENT
) -> DataFrame:
    """Return each table's direct and transitive dependents, with their distance in the graph."""
    objects_df = read_table(spark, data_dir, "schema_objects").filter(
        F.col("database_name") == source
    )
    edges_df = objects_df.select(
        F.explode(extract_referenced_names(F.col("ddl_text"), source)).alias("source"),
        _own_qualified_name().alias("target"),
    )
    tables_df = objects_df.filter(F.col("object_type") == "BASE TABLE").select(
        _own_qualified_name().alias("node")
    )
    return (
        find_reachable_nodes(tables_df, edges_df)
        .filter(F.col("distance") > 0)
        .select("origin.*", "node.*", "distance")
        .toDF("table_schema", "table_name", "object_schema", "object_name", "distance")
    )
