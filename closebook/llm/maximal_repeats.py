"""Extend the repeats that suffix structures find within text segments across segment boundaries.

The start position of a repeat represents the entire suffix of its document. Suffixes with the same
first window form an LCP interval, which branches at each depth where its members diverge. These
depths are located by hashing: each iteration splits every unresolved depth range into a few
subranges and keeps those in which an interval branches. Intervals are only ever aggregated, so they
can have any number of members, and the iteration count is logarithmic in the longest repeat.
"""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebook.llm.arrays import element_row_indices, ranges, slice_by_size
from closebook.llm.batches import Batches, Columns, split_batches_by_size, map_batches
from closebook.llm.corpus import (
    DOCUMENT_KEY_COLUMNS,
    DOCUMENT_KEY_SCHEMA,
    doc_id_from_key,
    get_document_keys,
    select_keyed_texts,
)
from closebook.llm.hashing import RollingHash
from closebook.llm.stretches import Symbols
from closebook.llm.workspace import Workspace
from closebook.operators.reshape import union_all
from closebook.sources.scratch import materialize

NUM_SUBRANGES = 8
SUBRANGES_PER_BATCH = 1 << 18
INTERVAL = ["length", "prefix"]
# Sentinels: the limit of an unbounded range, and the hash of anything beyond either end of a text.
UNBOUNDED = NOTHING = 0


def _split_ranges(
    length: np.ndarray, limit: np.ndarray, suffix_length: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Split depth ranges, returning each subrange's parent index and its low and high depths.

    Unbounded ranges are split by doubling. Split points depend only on the range, so all members of
    an interval are split identically.
    """
    is_unbounded = limit == UNBOUNDED
    counts = np.where(
        is_unbounded,
        np.frexp(suffix_length // length)[1],
        np.minimum(limit - length, NUM_SUBRANGES),
    )
    parent = element_row_indices(counts)
    subrange_index = ranges(0, counts)
    length, width = length[parent], (limit - length)[parent]
    low, high = (
        np.where(
            is_unbounded[parent], length << n, length + width * n // counts[parent]
        )
        for n in (subrange_index, subrange_index + 1)
    )
    in_bounds = low <= suffix_length[parent]
    return parent[in_bounds], low[in_bounds], high[in_bounds]


def _probe_subranges(
    texts: DataFrame, pending_ranges: DataFrame, symbol_type: type[Symbols]
) -> DataFrame:
    """For each subrange, hash its suffix up to both depths and the preceding symbol (``before``)."""

    def probe(batches: Batches) -> Iterator[Columns]:
        for batch in split_batches_by_size(batches):
            symbols, batch_ranges = (
                symbol_type(batch["text"]),
                batch["ranges"].flatten(),
            )
            symbol_hashes = symbols.hashes()
            rolling_hash = RollingHash(symbol_hashes)
            rows = batch["ranges"].value_parent_indices().to_numpy()
            for chunk in slice_by_size(
                np.full(len(rows), NUM_SUBRANGES), SUBRANGES_PER_BATCH
            ):
                start, *depths = (
                    field.to_numpy() for field in batch_ranges[chunk].flatten()
                )
                parent, low, high = _split_ranges(
                    *depths, np.diff(symbols.bounds)[rows[chunk]] - start
                )
                row, start = rows[chunk][parent], start[parent]
                position = symbols.bounds[row] + start
                end = symbols.bounds[row + 1]
                extended_hash = rolling_hash.runs(
                    position, np.minimum(position + high, end)
                )
                yield get_document_keys(batch, row) | dict(
                    start=start,
                    length=low,
                    limit=high,
                    prefix=rolling_hash.runs(position, position + low),
                    longer=np.where(position + high <= end, extended_hash, NOTHING),
                    before=np.where(start > 0, symbol_hashes[position - 1], NOTHING),
                )

    range_struct = F.struct(
        *(F.col(n).cast("long").alias(n) for n in ("start", "length", "limit"))
    )
    ranges_by_document = pending_ranges.groupBy(*DOCUMENT_KEY_COLUMNS).agg(
        F.collect_list(range_struct).alias("ranges")
    )
    schema = (
        "start long, length long, limit long, prefix long, longer long, before long"
    )
    return map_batches(
        texts.join(ranges_by_document, DOCUMENT_KEY_COLUMNS),
        probe,
        f"{DOCUMENT_KEY_SCHEMA}, {schema}",
    )


def _is_branching(name: str) -> Column:
    return (F.min(name) < F.max(name)) | F.some(F.col(name) == NOTHING)


def find_maximal_repeats(
    ws: Workspace,
    docs: DataFrame,
    candidate_starts: DataFrame,
    symbol_type: type[Symbols],
    window: int,
) -> DataFrame:
    """Find all occurrences of repeats that cannot be extended either way without losing one.

    ``candidate_starts`` must contain the ``start`` of every occurrence of any window that could
    begin such a repeat. Extra positions do not affect the result.
    """
    positions = candidate_starts.withColumn(
        "turn", F.explode(F.sequence(F.lit(0), F.col("times") - 1))
    )
    depths = F.lit(window).alias("length"), F.lit(UNBOUNDED).alias("limit")
    start = (F.col("start") + F.col("turn") * F.col("stride")).alias("start")
    pending_ranges = ws.table(positions.select(*DOCUMENT_KEY_COLUMNS, start, *depths))
    texts = (
        select_keyed_texts(docs)
        .join(pending_ranges, DOCUMENT_KEY_COLUMNS, "left_semi")
        .dropDuplicates(DOCUMENT_KEY_COLUMNS)
    )
    texts = ws.table(texts)
    resolved_dfs = []
    is_resolved = F.col("limit") == F.col("length") + 1
    while True:
        subranges = ws.advance(_probe_subranges(texts, pending_ranges, symbol_type))
        is_branching = (
            (F.count("*") > 1) & _is_branching("before") & _is_branching("longer")
        )
        branching_intervals = (
            subranges.groupBy(*INTERVAL)
            .agg(is_branching.alias("branches"))
            .filter("branches")
        )
        members = subranges.join(ws.table(branching_intervals), INTERVAL, "left_semi")
        write_result = ws.write(
            members.drop("before", "longer"), unsettled=F.count_if(~is_resolved)
        )
        resolved_dfs.append(write_result.rows.filter(is_resolved))
        if not write_result.metrics["unsettled"]:
            repeat_id = F.xxhash64(*INTERVAL).alias("repeat_id")
            return materialize(
                union_all(resolved_dfs).select(
                    repeat_id, "length", doc_id_from_key(), "start"
                )
            )
        pending_ranges = write_result.rows.filter(~is_resolved)
