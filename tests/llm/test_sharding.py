"""Test shard assignment by weighted hash tree: row distribution and rebalancing on layout changes."""

import math
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F

from closebook.llm.sharding import (
    Shard,
    assign_shards,
    build_uniform_layout,
    assign_slots,
    shard_for_key,
    write_shards,
)
from tests.llm.support import EDGE_CASE_TEXTS, documents, assign_ids, make_random_text
from tests.support import count_rows

NUM_KEYS = 60_000


def moves(spark, old_layout, new_layout):
    shard_cols = [
        shard_for_key(F.col("id"), layout) for layout in (old_layout, new_layout)
    ]
    counts = spark.range(NUM_KEYS).groupBy(*shard_cols).count().collect()
    return {(old, new): count for old, new, count in counts if old != new}


def test_row_counts_are_proportional_to_shard_weights(spark):
    weights = [1, 2, 0, 4, 0.5, 1, 1.5]
    layout = [
        shard._replace(weight=weight)
        for shard, weight in zip(build_uniform_layout(7), weights)
    ]
    counts = dict(
        spark.range(NUM_KEYS)
        .groupBy(shard_for_key(F.col("id"), layout))
        .count()
        .collect()
    )
    fractions = [counts.get(shard_id, 0) / NUM_KEYS for shard_id in range(7)]
    assert fractions == pytest.approx(
        [weight / sum(weights) for weight in weights], rel=0.06
    )


def test_assignment_matches_reference_tree_traversal(spark):
    layout = [
        shard._replace(weight=1 + shard.number % 3)
        for shard in build_uniform_layout(11)
    ]

    def compute_rendezvous_score(key, path):
        seed = xxhash.xxh64_intdigest("/".join(map(str, path)), seed=42)
        bits = (
            xxhash.xxh64_intdigest(key.to_bytes(8, "little", signed=True), seed=seed)
            >> 11
        )
        weight = sum(shard.weight for shard in layout if shard[: len(path)] == path)
        return math.log((bits + 1) / 2**53) / weight

    def find_shard(key, path=()):
        children = {
            shard[: len(path) + 1] for shard in layout if shard[: len(path)] == path
        }
        best_child = max(
            children, key=lambda child: compute_rendezvous_score(key, child)
        )
        return best_child[-1] if len(best_child) == 3 else find_shard(key, best_child)

    assigned_df = spark.range(-500, 500).select(
        "id", shard_for_key(F.col("id"), layout)
    )
    assert dict(assigned_df.collect()) == {
        key: find_shard(key) for key in range(-500, 500)
    }


def test_adding_shard_in_new_region_moves_rows_only_to_that_shard(spark):
    move_counts = moves(spark, build_uniform_layout(8), build_uniform_layout(9))
    assert move_counts.keys() == {(old, 8) for old in range(8)}
    assert sum(move_counts.values()) == pytest.approx(NUM_KEYS / 9, rel=0.05)


def test_rows_move_only_into_subtrees_that_gained_weight(spark):
    layout = build_uniform_layout(12)
    move_counts = moves(spark, layout, [layout[0]._replace(weight=3), *layout[1:]])
    assert move_counts
    for old, new in move_counts:
        allowed_shards = range(4) if old >= 4 else range(2) if old >= 2 else range(1)
        assert new in allowed_shards


def test_assignment_is_independent_of_layout_order(spark):
    assert moves(spark, build_uniform_layout(7), build_uniform_layout(7)[::-1]) == {}


def test_slots_are_contiguous_and_edge_case_rows_are_assigned(spark):
    texts = [*EDGE_CASE_TEXTS, make_random_text(1, 20_000), *["copy"] * 200]
    docs_df = documents(
        spark, [*assign_ids(texts), *[(None, "no id"), (7000, "twice")] * 2]
    )
    assigned_df = assign_slots(
        assign_shards(
            docs_df.withColumn("shard", F.lit("old")), build_uniform_layout(8)
        )
    )
    assert count_rows(assigned_df, *docs_df.columns) == count_rows(docs_df)
    shard_sizes = Counter(row.shard for row in assigned_df.collect())
    expected_slots = Counter(
        (shard, slot) for shard in range(8) for slot in range(shard_sizes[shard])
    )
    assert count_rows(assigned_df, "shard", "slot") == expected_slots
    assert len(count_rows(assigned_df, "doc_id", "shard")) == len(
        count_rows(assigned_df, "doc_id")
    )
    assert len(count_rows(assigned_df.filter("text = 'copy'"), "shard")) == 8
    assert (
        assign_slots(
            assign_shards(documents(spark, []), build_uniform_layout(8))
        ).collect()
        == []
    )


def test_write_shards_round_trip_preserves_assignment(spark, output_dir):
    docs_df = documents(spark, assign_ids(EDGE_CASE_TEXTS * 5))
    write_shards(docs_df, build_uniform_layout(3), output_dir)
    assert count_rows(spark.read.parquet(output_dir)) == count_rows(
        assign_shards(docs_df, build_uniform_layout(3))
    )


@pytest.mark.parametrize(
    "layout", [[], [Shard("a", "b", 0, -1)], [Shard("a", "b", 0), Shard("c", "d", 0)]]
)
def test_rejects_invalid_layouts(spark, layout):
    with pytest.raises(ValueError):
        shard_for_key(F.col("id"), layout)
