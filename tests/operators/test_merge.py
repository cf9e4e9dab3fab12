from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from closebook.operators.merge import (
    MERGE_ACTION_COLUMN,
    assign_where,
    merge,
    drop_deleted_rows,
)
from tests.support import (
    SKEW_JOIN_CONF,
    count_rows,
    configured,
    get_final_plan,
    make_df,
)

TARGET_SCHEMA = "key string, value int, note string, open boolean"
SOURCE_SCHEMA = "key string, value int"


def test_updates_inserts_and_deletes_only_within_scope(spark):
    target_rows = [
        ("a", 1, "x", True),
        ("b", 2, "y", True),
        ("c", 8, "z", None),
        ("z", 9, "z", False),
    ]
    source = make_df(spark, SOURCE_SCHEMA, [("b", None), ("c", 3)])
    assert count_rows(
        merge(
            make_df(spark, TARGET_SCHEMA, target_rows),
            source,
            ["key"],
            scope=F.col("open"),
        )
    ) == {
        ("a", 1, "x", True, "DELETE"): 1,
        ("b", None, "y", True, "UPDATE"): 1,
        ("c", 3, None, None, "INSERT"): 1,
        ("c", 8, "z", None, "KEEP"): 1,
        ("z", 9, "z", False, "KEEP"): 1,
    }


def test_raises_on_duplicate_source_keys(spark):
    target = make_df(spark, SOURCE_SCHEMA, [("a", 1)])
    source = make_df(spark, SOURCE_SCHEMA, [("a", 2), ("a", 3)])
    with pytest.raises(Exception, match='several source rows for {"key":"a"}'):
        merge(target, source, ["key"]).collect()


def test_supports_separate_update_and_insert_columns(spark):
    target = make_df(spark, TARGET_SCHEMA, [("a", 1, "old", True)])
    source = make_df(
        spark, TARGET_SCHEMA, [("a", 2, "new", False), ("b", 3, "new", False)]
    )
    changes_df = merge(
        target, source, ["key"], update_columns=["note"], insert_columns=["value"]
    )
    assert count_rows(changes_df) == {
        ("a", 1, "new", True, "UPDATE"): 1,
        ("b", 3, None, None, "INSERT"): 1,
    }


def merge_row_by_row(target, source):
    source_by_key = {
        key: (value, hold) for key, value, hold in source if key is not None
    }
    for key, value, note, is_open in target:
        if is_open and key in source_by_key and not source_by_key[key][1]:
            yield key, source_by_key[key][0], note, is_open, "UPDATE"
        else:
            yield key, value, note, is_open, (
                "DELETE" if is_open and key not in source_by_key else "KEEP"
            )
    in_scope_keys = {key for key, _, _, is_open in target if is_open} - {None}
    for key, value, hold in source:
        if key not in in_scope_keys and not hold:
            yield key, value, None, None, "INSERT"


keys = st.sampled_from(["", "a", "A", "b"])
values = st.sampled_from([None, 1, 2])
flags = st.sampled_from([True, False, None])


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(
    target=st.lists(st.tuples(keys | st.none(), values, st.just("note"), flags)),
    keyed=st.lists(st.tuples(keys, values, flags), unique_by=lambda row: row[0]),
    keyless=st.lists(st.tuples(st.none(), values, flags)),
)
def test_matches_row_by_row_merge(spark, target, keyed, keyless):
    changes_df = merge(
        make_df(spark, TARGET_SCHEMA, target),
        make_df(spark, f"{SOURCE_SCHEMA}, disputed boolean", keyed + keyless),
        ["key"],
        scope=F.col("open"),
        hold=F.col("disputed"),
    )
    assert count_rows(changes_df) == Counter(merge_row_by_row(target, keyed + keyless))


def test_merge_is_idempotent(spark):
    source = make_df(spark, SOURCE_SCHEMA, [("a", 5), ("c", None)])
    target = make_df(spark, SOURCE_SCHEMA, [("a", 1), ("a", 1), ("b", 2)])
    merged = drop_deleted_rows(merge(target, source, ["key"])).drop(MERGE_ACTION_COLUMN)
    assert count_rows(
        drop_deleted_rows(merge(merged, source, ["key"])).drop(MERGE_ACTION_COLUMN)
    ) == count_rows(merged)


def test_skewed_key_is_split_across_tasks(spark):
    key = F.when(F.col("id") % 3 > 0, 0).otherwise(F.col("id"))
    target = spark.range(0, 60_000, 1, 8).select(
        key.alias("key"), F.xxhash64("id").alias("value")
    )
    source = spark.range(30_000).select(
        F.col("id").alias("key"), F.col("id").alias("value")
    )
    with configured(spark, SKEW_JOIN_CONF):
        assert "skew=true" in get_final_plan(merge(target, source, ["key"]))


def test_assign_where_reads_pre_update_values(spark):
    df = make_df(spark, "a int, b int", [(1, 2), (None, 4)])
    swapped_df = assign_where(df, F.col("a") == 1, {"a": F.col("b"), "b": F.col("a")})
    assert count_rows(swapped_df) == {(2, 1): 1, (None, 4): 1}
