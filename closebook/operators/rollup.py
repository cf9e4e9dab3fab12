"""Rollup aggregation across multiple level-based hierarchies."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebook.functions.logic import any_of
from closebook.operators.reshape import explode_variants

TOTAL_LEVEL = "TOTAL"


@dataclass(frozen=True)
class Hierarchy:
    """A dimension with named levels.

    A level's first column provides its label. Any additional columns, such as the team within a
    market, group it at a finer grain; they are kept in the result and are null at other levels.
    """

    name: str
    total_label: str
    levels: Mapping[str, Sequence[str]]

    @property
    def level_column(self) -> str:
        """The name of the output column that identifies a row's level."""
        return f"{self.name}_level"


def _explode_levels(df: DataFrame, hierarchy: Hierarchy) -> DataFrame:
    all_detail_columns = dict.fromkeys(
        name
        for _, *detail_columns in hierarchy.levels.values()
        for name in detail_columns
    )

    def build_level_struct(
        level: str, label: Column, detail_columns: Sequence[str]
    ) -> Column:
        return F.struct(
            F.lit(level).alias(hierarchy.level_column),
            label.alias(hierarchy.name),
            *[
                F.col(name) if name in detail_columns else F.lit(None).alias(name)
                for name in all_detail_columns
            ],
        )

    level_structs = [
        build_level_struct(TOTAL_LEVEL, F.lit(hierarchy.total_label), []),
        *[
            build_level_struct(level, F.col(label), detail_columns)
            for level, (label, *detail_columns) in hierarchy.levels.items()
        ],
    ]
    return explode_variants(df, level_structs).drop(
        *[label for label, *_ in hierarchy.levels.values()]
    )


def hierarchy_totals(
    df: DataFrame,
    keys: Sequence[str],
    hierarchies: Sequence[Hierarchy],
    measures: Sequence[str],
) -> DataFrame:
    """Sum ``measures`` per key for every combination of levels except the grand total.

    Each hierarchy adds a label column and a level column, so a null in the data is never mistaken
    for a total. Rows are pre-aggregated to the leaf level before being exploded per level. This is
    equivalent to SQL grouping sets, but Spark's built-in operator generates code too large to
    compile at twenty sets.
    """

    def sum_measures(input_df: DataFrame) -> DataFrame:
        sum_exprs = [F.sum(measure).alias(measure) for measure in measures]
        return input_df.groupBy(*input_df.drop(*measures).columns).agg(*sum_exprs)

    level_columns = [
        columns for hierarchy in hierarchies for columns in hierarchy.levels.values()
    ]
    totals = sum_measures(
        df.select(*keys, *dict.fromkeys(chain(*level_columns)), *measures)
    )
    for hierarchy in hierarchies:
        totals = _explode_levels(totals, hierarchy)
    is_not_grand_total = any_of(
        F.col(hierarchy.level_column) != TOTAL_LEVEL for hierarchy in hierarchies
    )
    return sum_measures(totals.filter(is_not_grand_total))
