"""Check that the number of files written per batch is bounded regardless of row count."""

from closebook.streaming.keyed import KEY_RANGE_COLUMN
from tests.test_keyed_tables import keyed


def test_large_batch_splits_into_at_most_1000_partitions(spark, output_dir):
    table = keyed(spark, output_dir, "large", "key", 2)
    df = spark.range(5_000).selectExpr(
        "id AS unit", "id AS key", "0 AS version", f"0L {KEY_RANGE_COLUMN}"
    )
    assert 500 <= len(table._cuts(df)) < 1_000
