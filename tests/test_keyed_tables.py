"""Check that KeyedTable upserts match a dict model and their cost does not grow with table size."""

import random
from collections import Counter

import pytest
from pyspark.sql.types import StructType

from closebook import Warehouse
from closebook.streaming.keyed import KEY_RANGE_COLUMN, KeyedTable
from tests.support import count_rows, make_df

SCHEMA = "unit long, key long, version int"


def keyed(spark, base_dir, name, group_column, capacity):
    warehouse = Warehouse(spark, base_dir, base_dir)
    schema = StructType.fromDDL(SCHEMA)
    return KeyedTable(warehouse, name, schema, ["unit", "key"], group_column, capacity)


@pytest.mark.parametrize(
    "group, size, capacity", [("unit", 6_000, 600), ("key", 1_000, 20)]
)
def test_upsert_write_volume_does_not_scale_with_table_size(
    spark, output_dir, group, size, capacity
):
    rows_written = []
    for row_count in (size, 10 * size):
        df = spark.range(row_count).selectExpr(
            "id div 10 AS unit", "id AS key", "0 AS version"
        )
        table = keyed(spark, output_dir, f"of_{row_count}", group, capacity)
        table.upsert(df)
        rows_written.append(
            table.upsert(df.filter("key < 100").selectExpr("unit", "key", "1 version"))
        )
        assert count_rows(table.read(), "version") == {(0,): row_count - 100, (1,): 100}
    assert rows_written[1] < 2 * rows_written[0] and rows_written[1] <= size


def test_bulk_load_caps_partitions_and_upsert_splits_only_affected_ones(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("closebook.streaming.keyed.MOST_CUTS", 8)
    table = keyed(spark, str(tmp_path), "bulk", "key", 200)
    df = spark.range(4_000).selectExpr("id AS unit", "id AS key", "0 AS version")
    for batch_df, expected_partitions in [(df, 8), (df.filter("key = 0"), 12)]:
        table.upsert(batch_df)
        assert (len(table.stored.folders()), table.read().count()) == (
            expected_partitions,
            4_000,
        )


def test_oversized_partitions_split_even_within_one_group(spark, output_dir):
    table, rng, expected = (
        keyed(spark, output_dir, "growing", "unit", 200),
        random.Random(1),
        {},
    )
    for _ in range(4):
        units = [rng.choice([7, 7, None, rng.randrange(50)]) for _ in range(700)]
        batch = {(unit, rng.randrange(900)): rng.randrange(9) for unit in units}
        table.upsert(
            make_df(spark, SCHEMA, [(*key, v) for key, v in batch.items()]), "version"
        )
        expected |= {
            key: max(version, expected.get(key, 0)) for key, version in batch.items()
        }
    assert count_rows(table.read()) == Counter(
        (*key, version) for key, version in expected.items()
    )
    assert max(count_rows(table.stored.read(), KEY_RANGE_COLUMN).values()) <= 200

    pruned_df = table.read_groups(make_df(spark, SCHEMA, [(7, 0, 0)]))
    assert count_rows(pruned_df.filter("unit = 7")) == count_rows(
        table.read().filter("unit = 7")
    )
    assert pruned_df.count() < 0.7 * len(expected)
