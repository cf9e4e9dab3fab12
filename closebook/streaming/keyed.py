"""A keyed streaming sink table with bounded-size partitions that split as they grow.

Each row has a hash position, with its group's hash in the high bits and its key's hash in the low
bits. A partition is a range of positions, identified by its lower bound. A batch rewrites only the
partitions it has rows for, so its cost scales with the batch rather than the table. Rows of the
same group are co-located, and a group too large for one partition is split like any other range.
"""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from closebook.operators.ordered import add_group_row_number
from closebook.operators.reshape import union_all
from closebook.sources.scratch import write_new_folder
from closebook.sources.stored import StoredTable
from closebook.sources.warehouse import Warehouse

KEY_RANGE_COLUMN = "key_range"
GROUP_BITS, KEY_BITS = 31, 32

# Suited to small, scattered batches. Larger files are better when batches change much of a table.
ROWS_PER_PARTITION = 2_000

# Approximate cap on the partitions a bulk load creates. Later batches split the ones they touch.
MOST_CUTS = 1_000


def _find_range_index(position: Column, range_starts: Sequence[int]) -> Column:
    """Binary search the sorted ``range_starts`` for the index of the last one <= ``position``."""
    strides = F.lit(
        [1 << power for power in reversed(range(len(range_starts).bit_length()))]
    )

    def advance_index(index: Column, stride: Column) -> Column:
        return F.when(
            F.get(_array_literal(range_starts), index + stride) <= position,
            index + stride,
        ).otherwise(index)

    return F.aggregate(strides, F.lit(0), advance_index)


def _array_literal(values: Sequence[int]) -> Column:
    """Build a constant array that is a single node in the query plan, regardless of its length."""
    return F.from_json(F.lit(json.dumps(values)), "array<long>")


class KeyedTable:
    """A streaming sink table. It is tied to the checkpoint, so it is never seeded from ``data_dir``.

    ``group_col`` must be determined by the keys, and ideally is shared by the rows of a batch. A
    partition that grows beyond ``rows_per_partition`` is split into partitions of half that size.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        schema: StructType,
        keys: Sequence[str],
        group_col: Column | str,
        rows_per_partition: int = ROWS_PER_PARTITION,
    ) -> None:
        output_dir = warehouse.output_dir
        self.stored = StoredTable(
            warehouse.spark, name, output_dir, output_dir, sliced_by=KEY_RANGE_COLUMN
        )
        self.stored.create_if_absent(
            StructType(list(schema)).add(KEY_RANGE_COLUMN, "long")
        )
        self._keys = keys
        self._capacity = rows_per_partition
        self._group = F.shiftleft(
            F.pmod(F.xxhash64(group_col), 1 << GROUP_BITS), KEY_BITS
        )
        self._position = self._group + F.pmod(F.xxhash64(*keys), 1 << KEY_BITS)

    def read(self) -> DataFrame:
        """Read the current rows."""
        return self.stored.read().drop(KEY_RANGE_COLUMN)

    def read_groups(self, df: DataFrame) -> DataFrame:
        """Read every partition that may hold rows of the groups present in ``df``."""
        range_starts = self._starts()
        first, last = (
            _find_range_index(self._group + offset, range_starts)
            for offset in (0, (1 << KEY_BITS) - 1)
        )
        index_spans = df.select(first, last).distinct().collect()
        partitions = {
            start
            for first, last in index_spans
            for start in range_starts[first : last + 1]
        }
        return self.stored.read(sorted(partitions)).drop(KEY_RANGE_COLUMN)

    def clear(self) -> None:
        """Remove all rows."""
        if (contents := self.stored.contents()).folders:
            self.stored.publish(contents.schema, [])

    def upsert(self, df: DataFrame, *version_cols: str) -> int:
        """Upsert rows by key, keeping the stored rows if they have a higher version.

        Replaying a batch is idempotent. Returns the number of rows written.
        """
        ranges = F.array_join(
            F.collect_set(F.col(KEY_RANGE_COLUMN).cast("string")), " "
        )
        staged = write_new_folder(self._placed(df, self._starts()), ranges=ranges)
        affected_ranges = sorted(map(int, staged.metrics["ranges"].split()))
        if not affected_ranges:
            return 0
        combined_df = union_all(
            [
                self.stored.read(affected_ranges),
                staged.rows.withColumn("_new", F.lit(True)),
            ]
        )
        precedence = F.struct(*version_cols, "_new")
        ranked_df = combined_df.withColumn(
            "_wins",
            precedence == F.max(precedence).over(Window.partitionBy(*self._keys)),
        )
        range_starts = sorted({*affected_ranges, *self._cuts(combined_df)})
        merged_df = self._placed(
            ranked_df.filter("_wins").drop("_new", "_wins"), range_starts
        )
        return self.stored.replace_slice(
            merged_df.hint("rebalance", KEY_RANGE_COLUMN),
            {KEY_RANGE_COLUMN: range_starts},
        ).count

    def _starts(self) -> list[int]:
        return sorted(
            {0, *(int(folder.slice) for folder in self.stored.contents().folders)}
        )

    def _placed(self, df: DataFrame, range_starts: Sequence[int]) -> DataFrame:
        return df.withColumn(
            KEY_RANGE_COLUMN,
            F.get(
                _array_literal(range_starts),
                _find_range_index(self._position, range_starts),
            ),
        )

    def _cuts(self, df: DataFrame) -> list[int]:
        """Compute split points for oversized partitions, without needing any to fit in one task."""
        sizes = dict(df.groupBy(KEY_RANGE_COLUMN).count().collect())
        target_size = max(self._capacity // 2, sum(sizes.values()) // MOST_CUTS, 1)
        if not (
            oversized := sorted(
                start for start, size in sizes.items() if size > 2 * target_size
            )
        ):
            return []
        positions_df = df.filter(F.col(KEY_RANGE_COLUMN).isin(oversized)).select(
            KEY_RANGE_COLUMN, self._position.alias("at")
        )
        numbered_df = add_group_row_number(
            positions_df, [KEY_RANGE_COLUMN], ["at"], "number"
        )
        row_number = F.col("number")
        size = F.get(
            _array_literal(list(map(sizes.get, oversized))),
            _find_range_index(F.col(KEY_RANGE_COLUMN), oversized),
        )
        split_points = numbered_df.filter(
            (row_number % target_size == 0) & (row_number + target_size <= size)
        ).select("at")
        return [position for (position,) in split_points.collect()]
