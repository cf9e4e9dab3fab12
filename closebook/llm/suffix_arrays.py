"""Find byte-level maximal repeats with enhanced suffix arrays and remove all their occurrences.

Suffixes that start with the same window share an anchor, so the corpus's suffix array can be
partitioned by anchor and each partition built independently. Each partition gets a longest common
prefix (LCP) array, and a single stack-based pass traverses its LCP interval tree. An interval whose
suffixes are not all preceded by the same byte is a maximal repeat, and its suffixes are all of the
repeat's occurrences (Abouelhoda, Kurtz and Ohlebusch, 2004).
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebook.llm.arrays import (
    to_binary_array,
    lengths_to_bounds,
    flatten_bytes,
    element_row_indices,
    ranges,
    find_run_bounds,
    slice_by_size,
)
from closebook.llm.batches import Batches, Columns, map_batches, rebatch_by_group
from closebook.llm.corpus import DOCUMENT_KEY_COLUMNS
from closebook.llm.maximal_repeats import find_maximal_repeats
from closebook.llm.spans import REMOVAL_SCHEMA, remove_spans, mark_spans, pack_span
from closebook.llm.stretches import (
    LOOP_COLUMNS,
    SPAN_SCHEMA,
    VARIANT_KEY_COLUMNS,
    ByteSymbols,
    Segments,
    find_shared_segments,
    documents_as_parts,
)
from closebook.llm.workspace import Workspace, workspace
from closebook.operators.reshape import union_all
from closebook.sources.scratch import materialize

MIN_REPEAT_BYTES = 200
VARIANTS_PER_ARRAY = 1024
SUFFIXES_PER_BATCH = 4096


def build_enhanced_suffix_array(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort order of the given suffixes and the LCP length of each adjacent pair."""
    lengths = ends - starts
    width = (int(lengths.max()) // 8 + 2) * 8
    sort_keys = sliding_window_view(np.append(data, np.zeros(width, np.uint8)), width)[
        starts
    ]
    sort_keys &= sliding_window_view(np.repeat(np.uint8([255, 0]), width), width)[
        width - lengths
    ]
    # Break ties by length, so that a suffix sorts before one that extends it with zero bytes.
    sort_keys.view(">u8")[:, -1] = lengths
    order = np.argsort(sort_keys.view(f"V{width}").ravel(), kind="stable")
    blocks = sort_keys[order].view("<u8")
    mismatches = blocks[1:] != blocks[:-1]
    mismatches[:, -1] = True
    pair_idx = np.arange(len(mismatches))
    block_idx = mismatches.argmax(axis=1)
    diff_bits = blocks[pair_idx, block_idx] ^ blocks[pair_idx + 1, block_idx]
    lcp = 8 * block_idx + np.bitwise_count(~diff_bits & diff_bits - 1) // 8
    return order, np.minimum(lcp, np.minimum(lengths[order[1:]], lengths[order[:-1]]))


def find_maximal_intervals(
    lcp: np.ndarray, prev_bytes: np.ndarray, min_length: int
) -> Iterator[tuple[int, int, int]]:
    """Yield the length and half-open suffix array range of each maximal repeat.

    ``prev_bytes`` holds the byte preceding each sorted suffix, or a negative value if there is none.
    """
    left_diverse = (prev_bytes[1:] != prev_bytes[:-1]) | (prev_bytes[1:] < 0)
    # Only left-diverse blocks of suffixes with a long enough common prefix need the stack pass.
    is_candidate = lcp >= min_length
    block_ids = np.cumsum(~is_candidate)
    is_candidate &= np.bincount(block_ids, left_diverse & is_candidate)[block_ids] > 0
    depths = np.append(lcp * is_candidate, 0)
    change_points = np.flatnonzero(np.diff(depths, prepend=0))
    left_diverse_cumsum = lengths_to_bounds(left_diverse)

    stack = [(0, 0)]
    for last, depth in zip(change_points.tolist(), depths[change_points].tolist()):
        first = last
        while depth < stack[-1][0]:
            length, first = stack.pop()
            if left_diverse_cumsum[last] > left_diverse_cumsum[first]:
                yield length, first, last + 1
        if depth > stack[-1][0]:
            stack.append((depth, first))


class _IntervalTree:
    """The maximal LCP intervals in the suffix array of a batch of variants."""

    def __init__(
        self, variants: pa.RecordBatch, suffix_counts: np.ndarray, min_length: int
    ) -> None:
        data, bounds = flatten_bytes(variants["text"])
        # Add the first suffix of a duplicated variant twice, so the whole variant counts as a repeat.
        duplicated_rows = np.flatnonzero(variants["copies"].to_numpy() > 1)
        rows = np.append(element_row_indices(suffix_counts), duplicated_rows)
        offsets = np.append(ranges(0, suffix_counts), np.zeros_like(duplicated_rows))
        starts = bounds[rows] + offsets
        order, lcp = build_enhanced_suffix_array(data, starts, bounds[rows + 1])
        prev_bytes = np.where(offsets > 0, data[starts - 1].astype(np.int16), -1)[order]
        repeat_lengths = np.zeros(len(order), np.int64)
        # Intervals are yielded innermost first, so iterate in reverse to write the deepest one last.
        for length, first, stop in reversed(
            list(find_maximal_intervals(lcp, prev_bytes, min_length))
        ):
            repeat_lengths[first:stop] = length
        repeat_idx = np.flatnonzero(repeat_lengths)
        repeat_idx = repeat_idx[np.argsort(starts[order[repeat_idx]])]
        self._variants = variants
        self._reach = repeat_lengths[repeat_idx]
        self._row = rows[order[repeat_idx]]
        self._offset = offsets[order[repeat_idx]]

    def _merged(self, *keys: np.ndarray) -> Columns:
        group_starts = find_run_bounds(*keys)[:-1]
        start = self._offset[group_starts]
        end = np.maximum.reduceat(self._offset + self._reach, group_starts)
        variant_keys = {
            name: self._variants[name].take(self._row[group_starts])
            for name in VARIANT_KEY_COLUMNS
        }
        return variant_keys | dict(offset=start, length=end - start)

    def beginnings(self) -> Columns:
        """Return each offset where a repeat starts, with the length of the longest one there."""
        return self._merged(self._row, self._offset)

    def coverage(self) -> Columns:
        """Merge each variant's repeats into one span, valid as a segment is under two windows long."""
        return self._merged(self._row)


SpanExtractor = Callable[[_IntervalTree], Columns]


def _scan_variants(
    variants: DataFrame, min_length: int, extract_spans: SpanExtractor
) -> DataFrame:
    def scan_batches(batches: Batches) -> Iterator[Columns]:
        for batch, group_bounds in rebatch_by_group(batches, "anchor"):
            # If an anchor has a single variant, only its first suffix can be left-maximal.
            is_singleton = np.repeat(np.diff(group_bounds) == 1, np.diff(group_bounds))
            suffix_counts = np.where(
                is_singleton, 1, batch["length"].to_numpy() - min_length + 1
            )
            for chunk in slice_by_size(
                np.diff(lengths_to_bounds(suffix_counts)[group_bounds]),
                SUFFIXES_PER_BATCH,
            ):
                rows = slice(group_bounds[chunk.start], group_bounds[chunk.stop])
                yield extract_spans(
                    _IntervalTree(batch[rows], suffix_counts[rows], min_length)
                )

    partitioned_df = variants.select(
        *VARIANT_KEY_COLUMNS, "copies", "length", "text"
    ).repartition("anchor")
    return map_batches(
        partitioned_df.sortWithinPartitions("anchor"), scan_batches, SPAN_SCHEMA
    )


def _build_segment_levels(
    ws: Workspace, docs: DataFrame, min_length: int, max_variants: int
) -> list[Segments]:
    """Segment documents, re-splitting anchors over ``max_variants`` with full windows as anchors."""
    doc_parts = documents_as_parts(docs)
    coarse_segments = find_shared_segments(
        ws, doc_parts, ByteSymbols, min_length, (min_length + 1) // 2
    )
    variant_counts = coarse_segments.variants.groupBy("anchor").count()
    skewed_anchors = ws.table(
        variant_counts.filter(F.col("count") > max_variants).select("anchor")
    )
    levels = [
        coarse_segments._replace(
            variants=coarse_segments.variants.join(
                skewed_anchors, "anchor", "left_anti"
            )
        )
    ]
    if not skewed_anchors.isEmpty():
        occurrences, variants = (
            df.join(skewed_anchors, "anchor", "left_semi") for df in coarse_segments
        )
        with_text_df = occurrences.join(
            variants.select(*VARIANT_KEY_COLUMNS, "text"), VARIANT_KEY_COLUMNS
        )
        parts = ws.table(
            with_text_df.selectExpr(
                *DOCUMENT_KEY_COLUMNS, "start AS base", *LOOP_COLUMNS, "text"
            )
        )
        levels.append(
            find_shared_segments(ws, parts, ByteSymbols, min_length, min_length)
        )
    return levels


def _find_document_spans(
    ws: Workspace,
    docs: DataFrame,
    min_length: int,
    max_variants: int,
    extract_spans: SpanExtractor,
) -> DataFrame:
    return union_all(
        level.occurrences(
            ws.table(_scan_variants(level.variants, min_length, extract_spans))
        )
        for level in _build_segment_levels(ws, docs, min_length, max_variants)
    )


def find_repeat_groups(
    docs: DataFrame,
    min_length: int = MIN_REPEAT_BYTES,
    max_variants: int = VARIANTS_PER_ARRAY,
) -> DataFrame:
    """Find all occurrences of each maximal repeat of at least ``min_length`` UTF-8 bytes.

    Returns ``repeat_id``, ``length``, ``doc_id`` and ``start``. A substring of a repeat that also
    occurs elsewhere forms its own group. ``max_variants`` caps an anchor's variants per suffix array
    and does not affect the result. See ``remove_repeated_bytes`` for edge cases.
    """
    with workspace(docs.sparkSession) as ws:
        repeat_starts = _find_document_spans(
            ws, docs, min_length, max_variants, _IntervalTree.beginnings
        )
        return find_maximal_repeats(ws, docs, repeat_starts, ByteSymbols, min_length)


def _remove_byte_spans(texts: pa.Array, spans: pa.Array) -> Columns:
    data, bounds = flatten_bytes(texts)
    removal_mask, removal_columns = mark_spans(spans, bounds)
    remaining_bytes = to_binary_array(
        data[~removal_mask], bounds - lengths_to_bounds(removal_columns["n_removed"])
    )
    return removal_columns | dict(n_bytes=np.diff(bounds), kept=remaining_bytes)


def remove_repeated_bytes(
    docs: DataFrame,
    min_length: int = MIN_REPEAT_BYTES,
    max_variants: int = VARIANTS_PER_ARRAY,
) -> DataFrame:
    """Remove every substring of ``min_length`` bytes that occurs more than once in the corpus.

    Adds ``n_bytes``, ``n_removed``, the merged ``removed`` spans, and the ``kept`` bytes, which are
    binary because a span may split a multi-byte character. Existing columns with these names are
    overwritten and all others pass through. Repeats never cross documents, but may occur within one
    and may overlap. All occurrences are removed, so no tie-breaking is needed.

    Null text is treated as empty and long texts are not truncated. Null ids get no special handling.
    Duplicate rows count as repeats, so their text is removed. Empty input produces empty output.
    """
    with workspace(docs.sparkSession) as ws:
        occurrences = _find_document_spans(
            ws, docs, min_length, max_variants, _IntervalTree.coverage
        )
        spans_agg = F.collect_set(pack_span(0, F.col("times") - 1)).alias("spans")
        spans = materialize(occurrences.groupBy(*DOCUMENT_KEY_COLUMNS).agg(spans_agg))
    return remove_spans(
        docs, spans, _remove_byte_spans, f"n_bytes long, {REMOVAL_SCHEMA}, kept binary"
    )
