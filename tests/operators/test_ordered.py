import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from closebook.operators.keyed import latest_per_key
from closebook.operators.ordered import (
    nulls_last,
    add_global_row_number,
    add_group_row_number,
    add_preceding_aggregates,
    add_group_rank,
)
from tests.support import count_rows, configured, make_df


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame with two large groups (one with a null key) and a few small ones."""
    choice = random.Random(7).choice
    groups = ["hot"] * 9 + [None] * 5 + ["", "a", "b"]
    values = [
        (choice(groups), step, choice([None, *range(-5, 6)])) for step in range(300)
    ]
    return make_df(spark, "name string, step int, value int", values).repartition(5)


@pytest.mark.parametrize("partitions", ["1", "13"])
def test_preceding_aggregates_match_window_functions(spark, rows, partitions):
    window = (
        Window.partitionBy("name")
        .orderBy("step")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    aggregates = {name: (name, F.col("value")) for name in ("sum", "min", "max")}
    expected = rows.withColumns(
        {name: getattr(F, name)("value").over(window) for name in aggregates}
    )
    with configured(spark, {"spark.sql.shuffle.partitions": partitions}):
        assert count_rows(
            add_preceding_aggregates(rows, ["name"], ["step"], aggregates)
        ) == count_rows(expected)


def test_row_numbers_and_ranks_match_window_functions(rows):
    window = Window.partitionBy("name")
    expected_numbers = rows.withColumn(
        "n", F.row_number().over(window.orderBy(F.desc("step")))
    )
    assert count_rows(
        add_group_row_number(rows, ["name"], [F.desc("step")], "n")
    ) == count_rows(expected_numbers)
    expected_ranks = rows.withColumn(
        "n", F.rank().over(window.orderBy(F.desc_nulls_last("value")))
    )
    assert count_rows(add_group_rank(rows, ["name"], "value", "n")) == count_rows(
        expected_ranks
    )


def test_global_row_numbers_are_consecutive_and_ordered(rows):
    order = nulls_last(["name", "value"])
    duplicates_df = rows.drop("step")
    expected = [
        (id, *row)
        for id, row in enumerate(duplicates_df.orderBy(*order).collect(), start=11)
    ]
    assert (
        list(
            map(
                tuple,
                add_global_row_number(duplicates_df, order, "id", start=11).collect(),
            )
        )
        == expected
    )


def test_identical_rows_are_distributed_across_partitions(spark):
    duplicates_df = spark.range(0, 8000, 1, 16).select((F.col("id") < 0).alias("value"))
    numbered_df = add_global_row_number(duplicates_df, ["value"], "id")
    partition_counts = numbered_df.groupBy(F.spark_partition_id()).count().collect()
    assert max(row["count"] for row in partition_counts) <= 3000
    assert sorted(row.id for row in numbered_df.collect()) == list(range(1, 8001))


def test_latest_per_key_returns_entire_row_and_sorts_nulls_first(spark):
    versions = [
        ("a", None, 9, "undated"),
        ("a", 1, 1, "old"),
        ("a", 1, 2, None),
        ("b", None, 3, "x"),
    ]
    df = make_df(spark, "key string, day int, id int, value string", versions)
    latest_df = latest_per_key(df, ["key"], ["day", "id"], seen=F.count("*"))
    assert count_rows(latest_df) == {("a", 1, 2, None, 3): 1, ("b", None, 3, "x", 1): 1}
