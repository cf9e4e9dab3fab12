"""Find word-level maximal repeats with prefix-partitioned suffix trees and keep the first occurrence.

Suffixes that can start a repeat are partitioned by their first word. Partitions too large for
memory are split by longer prefixes until they all fit (Mansour et al., "ERA", 2011). Each partition
is a subtree of the corpus's suffix tree, built top-down by a single task. An internal node at least
one window deep whose leaves are not all preceded by the same word is a maximal repeat.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import chain, count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebook.llm.arrays import (
    to_binary_array,
    lengths_to_bounds,
    span_coverage_mask,
    flatten_bytes,
    to_list_array,
    element_row_indices,
    ranges,
    row_sums,
)
from closebook.llm.batches import Batches, Columns, map_batches, rebatch_by_group
from closebook.llm.corpus import DOCUMENT_KEY_COLUMNS
from closebook.llm.hashing import RollingHash
from closebook.llm.maximal_repeats import find_maximal_repeats
from closebook.llm.spans import (
    REMOVAL_SCHEMA,
    remove_spans,
    mark_spans,
    packed,
    pack_span,
)
from closebook.llm.stretches import (
    VARIANT_KEY_COLUMNS,
    Segments,
    WordSymbols,
    find_shared_segments,
    documents_as_parts,
)
from closebook.llm.words import split_words
from closebook.llm.workspace import Workspace, workspace
from closebook.operators.reshape import union_all
from closebook.sources.scratch import materialize

MIN_REPEAT_WORDS = 20
SUFFIXES_PER_TREE = 100_000


def _common_word_prefix(left: bytes, right: bytes) -> bytes:
    """Return the longest common prefix of whole words, including the trailing space."""
    size = min(len(left), len(right))
    diff_bits = int.from_bytes(left[:size]) ^ int.from_bytes(right[:size])
    return left[: left.rfind(b" ", 0, size - (diff_bits.bit_length() + 7) // 8) + 1]


def iter_internal_nodes(
    suffixes: Sequence[bytes], leaves: Sequence[int]
) -> Iterator[tuple[bytes, Sequence[int]]]:
    """Yield the path label and leaves of each internal node in the tree of the selected suffixes.

    A node's label is the longest common prefix of its leaves, which then branch on the next word.
    """
    stack = [leaves] if len(leaves) > 1 else []
    while stack:
        leaves = stack.pop()
        texts = [suffixes[leaf] for leaf in leaves]
        label = _common_word_prefix(min(texts), max(texts))
        yield label, leaves
        if len(leaves) > 2:
            depth, children = len(label), defaultdict(list)
            for leaf, text in zip(leaves, texts):
                children[text[depth : text.find(b" ", depth) + 1]].append(leaf)
            stack += [
                child_leaves
                for word, child_leaves in children.items()
                if word and len(child_leaves) > 1
            ]


def _words(text: Column, n: Column) -> Column:
    """Return the text before the n-th space or, if ``n`` is negative, after the n-th from the end."""
    return F.call_function("substring_index", text, F.lit(" "), n)


def _find_repeated_windows(variants: DataFrame, min_words: int) -> DataFrame:
    """Add the ``offsets`` of each variant's repeated windows not always preceded by the same word.

    Identical windows have identical anchors, so all occurrences of a window are in the same batch.
    """

    def find_offsets(batches: Batches) -> Iterator[Columns]:
        for batch, _ in rebatch_by_group(batches, "anchor"):
            words = WordSymbols(batch["text"])
            window_counts = batch["length"].to_numpy() - min_words + 1
            rows = element_row_indices(window_counts)
            offsets = ranges(0, window_counts)
            hashes = words.hashes()
            starts = words.bounds[rows] + offsets
            window_hashes = RollingHash(hashes).runs(starts, starts + min_words)
            _, first_idx, window_ids = np.unique(
                window_hashes, return_index=True, return_inverse=True
            )
            prev_hashes = hashes[starts - 1]
            left_diverse = (offsets == 0) | (
                prev_hashes != prev_hashes[first_idx[window_ids]]
            )
            is_duplicated = (offsets == 0) & (batch["copies"].to_numpy()[rows] > 1)
            is_repeat_start = (np.bincount(window_ids, 1 + is_duplicated) > 1) & (
                np.bincount(window_ids, left_diverse) > 0
            )
            keep_mask = is_repeat_start[window_ids]
            repeat_offsets = to_list_array(
                offsets[keep_mask],
                lengths_to_bounds(keep_mask)[lengths_to_bounds(window_counts)],
            )
            yield dict(zip(batch.column_names, batch.columns), offsets=repeat_offsets)

    partitioned_df = variants.repartition("anchor").sortWithinPartitions("anchor")
    return map_batches(
        partitioned_df, find_offsets, f"{variants.schema.toDDL()}, offsets array<int>"
    )


def _find_repeat_starts(
    variants: DataFrame, min_words: int, max_suffixes: int
) -> DataFrame:
    """Return the variants in which a maximal repeat can start, with the candidate ``offsets``.

    Anchors that may exceed ``max_suffixes`` are too large for one task and keep all their offsets.
    """
    is_skewed = F.col("uses") > max_suffixes // min_words
    filtered_df = _find_repeated_windows(variants.filter(~is_skewed), min_words).filter(
        F.size("offsets") > 0
    )
    all_offsets = F.sequence(F.lit(0), F.col("length") - min_words)
    return union_all(
        [filtered_df, variants.filter(is_skewed).withColumn("offsets", all_offsets)]
    )


def _extract_suffixes(variants: DataFrame) -> DataFrame:
    """Explode ``offsets`` into suffixes, with their ``first`` occurrence and preceding-word hash."""
    text = F.col("text").cast("string")
    offset = F.col("offset")
    return variants.withColumn("offset", F.explode("offsets")).select(
        *VARIANT_KEY_COLUMNS,
        "offset",
        F.struct(*DOCUMENT_KEY_COLUMNS, (F.col("start") + offset).alias("start")).alias(
            "first"
        ),
        ((offset == 0) & (F.col("copies") > 1)).alias("copied"),
        F.xxhash64(F.substring_index(_words(text, offset), " ", -1)).alias("before"),
        _words(text, offset - F.col("length") - 1).alias("suffix"),
    )


def _partition(
    ws: Workspace, suffixes: DataFrame, min_words: int, max_suffixes: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Assign each suffix the shortest ``prefix`` shared by at most ``max_suffixes`` suffixes.

    The prefix length doubles up to the window size and then grows one word at a time. An oversized
    prefix at least one window long is itself a repeat, located above the subtrees. These upper nodes
    are returned as the second value.
    """
    doubling_lengths = [1 << power for power in range((min_words - 1).bit_length())]
    assigned_dfs, upper_nodes = [], []
    for length in chain(doubling_lengths, count(min_words)):
        label = F.concat(F.substring_index("suffix", " ", length), F.lit(" "))
        suffixes = suffixes.withColumn("prefix", F.xxhash64(label))
        prefix_counts = suffixes.groupBy("prefix").count()
        oversized = ws.write(
            prefix_counts.filter(F.col("count") > max_suffixes).select("prefix")
        )
        if not oversized.count:
            break
        assigned_dfs.append(suffixes.join(oversized.rows, "prefix", "left_anti"))
        suffixes = ws.table(suffixes.join(oversized.rows, "prefix", "left_semi"))
        if length >= min_words:
            first_occurrences = ws.table(
                suffixes.groupBy("prefix").agg(F.min("first").alias("origin"))
            )
            is_earliest = F.col("first") == F.col("origin")
            node_columns = dict(length=F.lit(length), earliest=is_earliest)
            leaves = suffixes.join(first_occurrences, "prefix").withColumns(
                node_columns
            )
            upper_nodes.append(
                leaves.select(*VARIANT_KEY_COLUMNS, "offset", *node_columns)
            )
            suffixes = suffixes.filter(F.col("suffix") != label)
    return union_all([*assigned_dfs, suffixes]), upper_nodes


def _partition_by_prefix(
    prefixed_suffixes: DataFrame, singleton_suffixes: DataFrame
) -> DataFrame:
    """Co-locate suffixes with the same ``prefix``, sorted by first occurrence.

    An anchor's only variant shares no window with any other variant, so each row of
    ``singleton_suffixes`` is already a complete subtree and needs no shuffle.
    """
    partitioned_df = prefixed_suffixes.repartition("prefix").sortWithinPartitions(
        "prefix", "first"
    )
    return union_all(
        [partitioned_df, singleton_suffixes.withColumn("prefix", F.col("content"))]
    ).drop("first")


def _find_subtree_repeats(subtrees: DataFrame, min_words: int) -> DataFrame:
    def find_repeat_nodes(batches: Batches) -> Iterator[Columns]:
        for batch, bounds in rebatch_by_group(batches, "prefix"):
            # Add a second leaf for a duplicated variant, so the whole variant counts as a repeat.
            leaf_counts = 1 + batch["copied"].to_numpy(zero_copy_only=False)
            leaves = element_row_indices(leaf_counts).tolist()
            suffixes = batch["suffix"].to_numpy(zero_copy_only=False).tolist()
            prev_hashes, offsets = (
                batch[name].to_numpy().tolist() for name in ("before", "offset")
            )
            depths, node_rows = [], []
            for start, stop in pairwise(
                lengths_to_bounds(leaf_counts)[bounds].tolist()
            ):
                for label, rows in iter_internal_nodes(suffixes, leaves[start:stop]):
                    depth, first_prev_hash = label.count(b" "), prev_hashes[rows[0]]
                    left_diverse = (
                        prev_hashes[row] != first_prev_hash or not offsets[row]
                        for row in rows
                    )
                    if depth >= min_words and any(left_diverse):
                        depths.append(depth)
                        node_rows.append(sorted(set(rows)))
            rows = np.fromiter(chain.from_iterable(node_rows), np.int64)
            leaf_structs = (
                batch.select([*VARIANT_KEY_COLUMNS, "offset"])
                .take(rows)
                .to_struct_array()
            )
            node_bounds = lengths_to_bounds(np.fromiter(map(len, node_rows), np.int64))
            yield dict(length=depths, leaves=to_list_array(leaf_structs, node_bounds))

    subtrees = subtrees.withColumn("suffix", F.col("suffix").cast("binary"))
    leaves_schema = "leaves array<struct<anchor: long, content: long, offset: int>>"
    nodes = map_batches(subtrees, find_repeat_nodes, f"length int, {leaves_schema}")
    exploded_df = nodes.select("length", F.posexplode("leaves"))
    return exploded_df.select("length", "col.*", (F.col("pos") == 0).alias("earliest"))


def _find_repeats(
    ws: Workspace, docs: DataFrame, min_words: int, max_suffixes: int
) -> tuple[Segments, DataFrame]:
    """Return the segments and each repeat's leaves, flagging its first occurrence as ``earliest``."""
    anchor_words = -(-min_words * 2 // 5)
    segments = find_shared_segments(
        ws, documents_as_parts(docs), WordSymbols, min_words, anchor_words
    )
    # If an anchor has a single variant, only its first suffix can be left-maximal, so skip the rest.
    is_singleton = F.col("copies") == F.col("uses")
    singletons = segments.variants.filter(is_singleton).withColumn(
        "offsets", F.lit([0])
    )
    with workspace(ws.spark) as tree_ws:
        candidates = tree_ws.table(
            _find_repeat_starts(
                segments.variants.filter(~is_singleton), min_words, max_suffixes
            )
        )
        prefixed_suffixes, upper_nodes = _partition(
            tree_ws, _extract_suffixes(candidates), min_words, max_suffixes
        )
        subtrees = _partition_by_prefix(
            prefixed_suffixes, _extract_suffixes(singletons)
        )
        repeats = ws.table(
            union_all([_find_subtree_repeats(subtrees, min_words), *upper_nodes])
        )
    return segments, repeats


def _find_duplicate_spans(
    ws: Workspace, segments: Segments, repeats: DataFrame
) -> DataFrame:
    """Return each document's ``spans`` that duplicate earlier text.

    A segment is under two windows long, so its repeats are merged into one span before the join with
    its occurrences. At a variant's first occurrence, only repeats that appeared earlier are included.
    """

    def merge_spans(condition: Column) -> Column:
        offset = F.when(condition, F.col("offset"))
        start = F.min(offset)
        end = F.max(offset + F.col("length"))
        return F.struct(start.alias("offset"), (end - start).alias("length"))

    coverage = repeats.groupBy(*VARIANT_KEY_COLUMNS).agg(
        merge_spans(F.lit(True)).alias("repeated"),
        merge_spans(~F.col("earliest")).alias("known"),
    )
    first_occurrences = segments.variants.select(
        *VARIANT_KEY_COLUMNS, F.struct(*DOCUMENT_KEY_COLUMNS, "start").alias("first")
    )
    spans = coverage.join(first_occurrences, VARIANT_KEY_COLUMNS).select(
        *VARIANT_KEY_COLUMNS, "repeated.*", "known", "first"
    )
    segment_start = (F.col("start") - F.col("offset")).alias("start")
    seen_span = packed(segment_start + F.col("known.offset"), F.col("known.length"))
    first_repetition = F.when(
        F.struct(*DOCUMENT_KEY_COLUMNS, segment_start) == F.col("first"), seen_span
    ).otherwise(pack_span(0, 0))
    later_repetitions = F.when(F.col("times") > 1, pack_span(1, F.col("times") - 1))
    spans_agg = F.concat(
        F.collect_set(first_repetition), F.collect_set(later_repetitions)
    ).alias("spans")
    return (
        segments.occurrences(ws.table(spans))
        .groupBy(*DOCUMENT_KEY_COLUMNS)
        .agg(spans_agg)
    )


def find_repeated_passages(
    docs: DataFrame,
    min_words: int = MIN_REPEAT_WORDS,
    max_suffixes: int = SUFFIXES_PER_TREE,
) -> DataFrame:
    """Find all occurrences of each maximal repeat of at least ``min_words`` words.

    Returns ``repeat_id``, ``length``, ``doc_id`` and ``start``, with lengths and offsets in words. A
    substring of a repeat that also occurs elsewhere forms its own group, and duplicate rows count as
    repeats. ``max_suffixes`` caps the size of a subtree and does not affect the result. See
    ``remove_repeated_passages`` for other edge cases.
    """
    with workspace(docs.sparkSession) as ws:
        segments, repeats = _find_repeats(ws, docs, min_words, max_suffixes)
        repeat_starts = segments.occurrences(
            repeats.select(*VARIANT_KEY_COLUMNS, "offset").distinct()
        )
        return find_maximal_repeats(ws, docs, repeat_starts, WordSymbols, min_words)


def _remove_word_spans(texts: pa.Array, spans: pa.Array) -> Columns:
    """Remove the words in ``spans`` and their trailing whitespace, preserving other formatting."""
    words = split_words(texts)
    text_bounds = flatten_bytes(texts)[1]
    word_mask, removal_columns = mark_spans(spans, words.bounds)
    text_ends = np.repeat(text_bounds[1:], np.diff(words.bounds))
    whitespace_ends = np.minimum(
        np.append(words.starts, len(words.data))[1:], text_ends
    )
    byte_mask = span_coverage_mask(
        len(words.data), words.starts[word_mask], whitespace_ends[word_mask]
    )
    removed_byte_counts = row_sums(
        (whitespace_ends - words.starts) * word_mask, words.bounds
    )
    remaining_bytes = to_binary_array(
        words.data[~byte_mask], text_bounds - lengths_to_bounds(removed_byte_counts)
    )
    return removal_columns | dict(
        n_words=np.diff(words.bounds), kept=remaining_bytes.view(pa.string())
    )


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = MIN_REPEAT_WORDS,
    max_suffixes: int = SUFFIXES_PER_TREE,
) -> DataFrame:
    """Remove every sequence of ``min_words`` words that also occurs earlier in the corpus.

    Adds ``n_words``, ``n_removed``, the merged ``removed`` word spans, and the ``kept`` text.
    Existing columns with these names are overwritten and all others pass through. Words are split on
    ASCII whitespace and compared exactly. Sequences never cross documents.

    Occurrences are ordered by ``doc_id``, nulls last, then by start position within the document.
    Different texts with the same id are ordered by hash. Rows with the same id and text are treated
    as one document and all get its result. Null text is treated as empty, long texts are not
    truncated, and empty input produces empty output.
    """
    with workspace(docs.sparkSession) as ws:
        spans = materialize(
            _find_duplicate_spans(ws, *_find_repeats(ws, docs, min_words, max_suffixes))
        )
    return remove_spans(
        docs, spans, _remove_word_spans, f"n_words long, {REMOVAL_SCHEMA}, kept string"
    )
