"""Row numbering and running aggregates over groups of any size.

A window function processes an entire group in one task. These operators instead range-partition the
rows into similarly sized partitions regardless of grouping, compute within each partition, and
carry one summary row across each partition boundary.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate
from typing import Literal

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closebook.operators.keyed import lookup
from closebook.sources.scratch import checkpoint_partitions

SortOrder = Sequence[Column | str]
AggregateName = Literal["sum", "min", "max"]

# Aggregate name -> (function to aggregate rows, function to combine two nullable partial results).
_AGGREGATE_FUNCTIONS = {
    "sum": (F.sum, lambda left, right: F.coalesce(left + right, left, right)),
    "min": (F.min, F.least),
    "max": (F.max, F.greatest),
}

# monotonically_increasing_id() stores the row's position within its partition in this many low bits.
_POSITION_BITS = 33


def nulls_last(columns: Sequence[str]) -> list[Column]:
    """Return ascending sort expressions for ``columns``, with nulls last."""
    return [F.asc_nulls_last(name) for name in columns]


def _repartition_by_range(df: DataFrame, order_by: SortOrder) -> DataFrame:
    # Rows with equal sort keys would all land in one partition. The source partition ID breaks ties
    # and, unlike a random salt, stays the same when a task is retried.
    return (
        df.withColumn("_origin", F.spark_partition_id())
        .repartitionByRange(*order_by, "_origin")
        .drop("_origin")
    )


def add_global_row_number(
    df: DataFrame, order_by: SortOrder, output_column: str, start: int = 1
) -> DataFrame:
    """Add consecutive row numbers. The result is sorted in that order within and across partitions."""
    position = F.monotonically_increasing_id() % (1 << _POSITION_BITS)
    partitioned_df = checkpoint_partitions(
        _repartition_by_range(df, order_by)
        .sortWithinPartitions(*order_by)
        .withColumns({"_range": F.spark_partition_id(), "_position": position})
    )
    # Safe to collect: there is one count per shuffle partition, regardless of input size.
    partition_sizes = sorted(partitioned_df.groupBy("_range").count().collect())
    first_row_numbers = list(
        accumulate((size for _, size in partition_sizes), initial=start)
    )[:-1]
    offsets = pa.table(
        {
            "_range": pa.array(
                [partition_id for partition_id, _ in partition_sizes], pa.int32()
            ),
            "_first": pa.array(first_row_numbers, pa.int64()),
        }
    )
    return partitioned_df.join(
        F.broadcast(df.sparkSession.createDataFrame(offsets)), "_range"
    ).select((F.col("_first") + F.col("_position")).alias(output_column), *df.columns)


def add_preceding_aggregates(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: SortOrder,
    aggregates: Mapping[str, tuple[AggregateName, Column]],
) -> DataFrame:
    """Add running aggregates over the preceding rows in each group; null for a group's first row.

    To emulate ``lag``, take the ``max`` of a struct that starts with the sort columns.
    """
    partitioned_df = checkpoint_partitions(
        _repartition_by_range(df, [*group_by, *order_by]).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    preceding_frame = (Window.unboundedPreceding, -1)
    preceding_partitions = (
        Window.partitionBy(*group_by).orderBy("_range").rowsBetween(*preceding_frame)
    )
    preceding_rows = (
        Window.partitionBy(*group_by, "_range")
        .orderBy(*order_by)
        .rowsBetween(*preceding_frame)
    )

    partial_exprs = []
    carryover_exprs = []
    result_exprs = []
    for name, (aggregate_name, value) in aggregates.items():
        aggregate, combine = _AGGREGATE_FUNCTIONS[aggregate_name]
        partial_exprs.append(aggregate(value).alias(name))
        carryover_exprs.append(
            aggregate(name).over(preceding_partitions).alias(f"_carried_{name}")
        )
        within_partition = aggregate(value).over(preceding_rows)
        result_exprs.append(
            combine(F.col(f"_carried_{name}"), within_partition).alias(name)
        )

    # Each boundary splits at most one group, so there are fewer carryover rows than shuffle partitions.
    carryover_df = (
        partitioned_df.groupBy(*group_by, "_range")
        .agg(*partial_exprs)
        .select(
            *group_by,
            "_range",
            *carryover_exprs,
            F.count("*").over(preceding_partitions).alias("_before"),
        )
        .filter(F.col("_before") > 0)
    )
    return lookup(
        partitioned_df,
        F.broadcast(carryover_df),
        [*group_by, "_range"],
        nulls_match=True,
    ).select(*df.columns, *result_exprs)


def add_group_row_number(
    df: DataFrame, group_by: Sequence[str], order_by: SortOrder, output_column: str
) -> DataFrame:
    """Add a row number within each group, starting at 1."""
    running_counts = add_preceding_aggregates(
        df, group_by, order_by, {output_column: ("sum", F.lit(1))}
    )
    return running_counts.withColumn(output_column, F.zeroifnull(output_column) + 1)


def add_group_rank(
    df: DataFrame, group_by: Sequence[str], score_column: str, output_column: str
) -> DataFrame:
    """Rank the rows of each group, highest score first and nulls last. Ties leave gaps."""
    score_counts = df.groupBy(*group_by, score_column).agg(F.count("*").alias("_ties"))
    higher_score_counts = add_preceding_aggregates(
        score_counts,
        group_by,
        [F.desc_nulls_last(score_column)],
        {output_column: ("sum", F.col("_ties"))},
    )
    ranks = higher_score_counts.select(
        *group_by, score_column, (F.zeroifnull(output_column) + 1).alias(output_column)
    )
    return lookup(df, ranks, [*group_by, score_column], nulls_match=True)
