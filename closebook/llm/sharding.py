"""Weighted hierarchical hash sharding across regions, racks and shards.

At each level of the hierarchy, every child gets a straw2 draw from a hash of the key and its own
path, and the highest draw is selected. A draw is ``ln(u) / weight``, so a child is selected in
proportion to its weight and its draw is independent of its siblings. When weights change, keys
therefore move only into or out of the subtrees whose weight changed (Weil et al., "CRUSH", 2006).
Shard assignment is a single column expression and requires no shuffle.
"""

from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebook.llm.corpus import unnest_row
from closebook.operators.ordered import add_group_row_number


class Shard(NamedTuple):
    """A leaf of the hierarchy. A rack's or region's weight is the sum of its shard weights."""

    region: str
    rack: str
    number: int
    weight: float = 1.0


def build_uniform_layout(
    num_shards: int, shards_per_rack: int = 2, racks_per_region: int = 2
) -> list[Shard]:
    """Build a layout of equally weighted shards, filling racks and regions sequentially."""
    shards_per_region = shards_per_rack * racks_per_region
    return [
        Shard(f"region{n // shards_per_region}", f"rack{n // shards_per_rack}", n)
        for n in range(num_shards)
    ]


def _straw2_draw(key: Column, path: tuple, weight: float) -> Column:
    hash_bits = F.shiftrightunsigned(
        F.xxhash64(F.lit("/".join(map(str, path))), key), 11
    )
    return F.log((hash_bits + 1) / float(1 << 53)) / weight


def _select_shard(key: Column, shards: Sequence[Shard], depth: int) -> Column:
    if len(shards) == 1:
        return F.lit(shards[0].number)
    children = defaultdict(list)
    for shard in shards:
        children[shard[: depth + 1]].append(shard)
    draws = F.array(
        *(
            _straw2_draw(key, path, sum(s.weight for s in subtree))
            for path, subtree in children.items()
        )
    )
    max_position = F.array_position(draws, F.array_max(draws))
    return F.coalesce(
        *(
            F.when(max_position == position, _select_shard(key, subtree, depth + 1))
            for position, subtree in enumerate(children.values(), 1)
        )
    )


def shard_for_key(key: Column, layout: Sequence[Shard]) -> Column:
    """Return the shard number for a key. Shards with weight 0 are drained and receive no keys.

    Adding a shard in a new region moves keys only to that shard. Adding one to an existing rack
    increases the weight of that rack and its region, so some keys also move to other shards there.
    """
    if len({shard.number for shard in layout}) < len(layout):
        raise ValueError("shard numbers must differ")
    if any(shard.weight < 0 for shard in layout) or not any(
        shard.weight for shard in layout
    ):
        raise ValueError("weights must not be negative, and one must be positive")
    return _select_shard(key, sorted(shard for shard in layout if shard.weight), 0)


def assign_shards(
    docs: DataFrame, layout: Sequence[Shard], output_col: str = "shard"
) -> DataFrame:
    """Add a shard column that depends only on ``doc_id`` and the layout.

    Text is not part of the shard key, so duplicate texts are distributed like any other rows. Rows
    with the same id share a shard, as do rows with a null id. An existing ``output_col`` is
    overwritten and all other columns pass through. Empty input produces empty output.
    """
    return docs.withColumn(
        output_col, shard_for_key(F.col("doc_id").cast("long"), layout)
    )


def assign_slots(sharded_df: DataFrame) -> DataFrame:
    """Add a contiguous, zero-based ``slot`` within each ``shard``, without using one task per shard.

    Slots are ordered by ``doc_id``, nulls first. Rows with the same id get consecutive slots in
    arbitrary order. An existing ``slot`` column is overwritten and other columns pass through.
    """
    nested_df = sharded_df.select("shard", "doc_id", F.struct("*").alias("row"))
    numbered_df = add_group_row_number(nested_df, ["shard"], ["doc_id"], "number")
    return unnest_row(numbered_df, slot=F.col("number") - 1)


def write_shards(docs: DataFrame, layout: Sequence[Shard], output_dir: str) -> None:
    """Write all rows as Parquet under ``<output_dir>/shard=<number>``, without a shuffle.

    See ``assign_shards`` for edge cases. Empty input creates a directory with no shard partitions.
    """
    assign_shards(docs, layout).write.parquet(output_dir, partitionBy="shard")
