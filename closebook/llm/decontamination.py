"""Benchmark decontamination by approximate matching of benchmark items against documents.

An item of ``m`` words may differ from a passage by ``k`` word insertions, deletions or
substitutions. If it is split into ``k + 1`` pieces, at least one must appear in the passage
unchanged. A single scan checks word n-grams against a size-bounded Bloom filter of the piece
hashes. The hits are joined to the table of pieces, and only the text around them is verified with
the bit-parallel edit distance of Myers (1999). No match within the edit budget is missed,
regardless of benchmark size.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from fractions import Fraction
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebook.llm.arrays import (
    to_binary_array,
    lengths_to_bounds,
    element_row_indices,
    ranges,
    slice_by_size,
)
from closebook.llm.batches import (
    Batches,
    Columns,
    split_batches_by_size,
    map_batches,
    map_text_batches,
)
from closebook.llm.bloom import MAX_FILTER_BYTES, build_bloom_filter
from closebook.llm.corpus import (
    DOCUMENT_KEY_COLUMNS,
    DOCUMENT_KEY_SCHEMA,
    doc_id_from_key,
    get_document_keys,
    document_key_columns,
    text_or_empty,
    without,
)
from closebook.llm.hashing import RollingHash
from closebook.llm.words import split_normalized_words
from closebook.llm.workspace import workspace
from closebook.sources.scratch import WriteResult, materialize

ERROR_RATE = 0.2
FILTER_BYTES_PER_PIECE = 64

# A piece is keyed on at most this many leading words, which bounds the n-gram lengths to hash.
KEY_WORDS = 8
WORDS_PER_BATCH = 1 << 18


def find_closest_passage(item: Sequence[int], text: Sequence[int]) -> tuple[int, int]:
    """Return the edit distance and end offset of the first best match of ``item`` in ``text``."""
    match_masks: dict[int, int] = defaultdict(int)
    for position, symbol in enumerate(item):
        match_masks[symbol] |= 1 << position
    full_mask = (1 << len(item)) - 1
    high_bit = 1 << len(item) - 1
    vert_pos = full_mask
    vert_neg = 0
    distance = len(item)
    best = (distance, 0)
    for end, symbol in enumerate(text, 1):
        match_mask = match_masks.get(symbol, 0)
        diag_zero = (
            ((match_mask & vert_pos) + vert_pos ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += bool(horiz_pos & high_bit) - bool(horiz_neg & high_bit)
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & full_mask
        vert_neg = horiz_pos << 1 & diag_zero & full_mask
        best = min(best, (distance, end))
    return best


def _tokenize_items(items: DataFrame) -> DataFrame:
    def tokenize(batch: pa.RecordBatch) -> Columns:
        words = split_normalized_words(batch["text"])
        return dict(
            item=batch["item"], words=to_binary_array(words.hashes(), words.bounds)
        )

    return map_text_batches(items, tokenize, "item long, words binary").filter(
        F.length("words") > 0
    )


def _split_item_pieces(items: DataFrame, error_rate: Fraction) -> DataFrame:
    """Return each piece's ``key`` and how far a match can extend before and after a hit."""

    def split_batch(batch: pa.RecordBatch) -> Columns:
        words = split_normalized_words(batch["text"])
        sizes = np.diff(words.bounds)
        piece_counts = np.array(
            [int(size * error_rate) + (size > 0) for size in sizes.tolist()]
        )
        row = element_row_indices(piece_counts)
        piece_index = ranges(0, piece_counts)
        size, budget = sizes[row], piece_counts[row] - 1
        offset, stop = (
            n * size // piece_counts[row] for n in (piece_index, piece_index + 1)
        )
        start = words.bounds[row] + offset
        length = np.minimum(stop - offset, KEY_WORDS)
        key = RollingHash(words.hashes()).runs(start, start + length)
        item = batch["item"].take(row)
        match_window = dict(back=offset + budget, onward=size - offset + budget)
        return dict(item=item, key=key, length=length, budget=budget) | match_window

    schema = "item long, key long, length int, budget long, back long, onward long"
    return map_text_batches(items, split_batch, schema)


def _find_candidate_hits(
    texts: DataFrame, pieces: WriteResult, filter_bytes: int
) -> DataFrame:
    """Return the ``key`` and position of every n-gram that passes the Bloom filter of pieces."""
    filter_size = min(pieces.count * FILTER_BYTES_PER_PIECE, filter_bytes)
    probe_filter = build_bloom_filter(pieces.rows, "key", filter_size)
    lengths = [n for n in range(1, KEY_WORDS + 1) if pieces.metrics["lengths"] >> n & 1]

    def search(batches: Batches) -> Iterator[Columns]:
        for batch in split_batches_by_size(batches):
            words = split_normalized_words(batch["text"])
            for keys in map(RollingHash(words.hashes()).grams, lengths):
                positions = probe_filter(keys)
                rows = np.searchsorted(words.bounds, positions, "right") - 1
                yield get_document_keys(batch, rows) | dict(
                    key=keys[positions], at=positions - words.bounds[rows]
                )

    return map_batches(texts, search, f"{DOCUMENT_KEY_SCHEMA}, key long, at long")


def _merge_overlapping_spans(batch: pa.RecordBatch) -> Iterator[tuple[int, ...]]:
    """Merge overlapping spans per row and item. The spans must be sorted in ascending order."""
    rows = batch["spans"].value_parent_indices()
    spans = batch["spans"].flatten().flatten()
    for group_key, group in groupby(
        zip(*(c.to_pylist() for c in (rows, *spans))), lambda s: s[:3]
    ):
        start, stop = next(group)[3:]
        for *_, next_start, next_stop in group:
            if next_start > stop:
                yield *group_key, start, stop
                start = next_start
            stop = next_stop
        yield *group_key, start, stop


def _extract_candidate_passages(candidate_docs: DataFrame) -> DataFrame:
    def extract(batches: Batches) -> Iterator[Columns]:
        for batch in split_batches_by_size(batches):
            words = split_normalized_words(batch["text"])
            word_hashes = words.hashes()
            spans = np.array(list(_merge_overlapping_spans(batch)))
            for chunk in slice_by_size(spans[:, -1] - spans[:, -2], WORDS_PER_BATCH):
                row, item, budget, *endpoints = spans[chunk].T
                start, stop = np.clip(endpoints, 0, np.diff(words.bounds)[row])
                passages = word_hashes[ranges(words.bounds[row] + start, stop - start)]
                yield {
                    name: batch[name].take(row)
                    for name in (*DOCUMENT_KEY_COLUMNS, "copy")
                } | dict(
                    item=item,
                    budget=budget,
                    start=start,
                    passage=to_binary_array(passages, lengths_to_bounds(stop - start)),
                )

    schema = "copy long, item long, budget long, start long, passage binary"
    return map_batches(candidate_docs, extract, f"{DOCUMENT_KEY_SCHEMA}, {schema}")


def _match_passages(items: pa.Array, passages: pa.Array) -> pa.Array:
    def unpack_hashes(words: pa.Scalar) -> list[int]:
        return np.frombuffer(words.as_py(), np.uint64).tolist()

    matches = [
        find_closest_passage(*map(unpack_hashes, pair)) for pair in zip(items, passages)
    ]
    return pa.array(matches, pa.struct({"distance": pa.int32(), "end": pa.int64()}))


def find_benchmark_items(
    docs: DataFrame,
    items: DataFrame,
    error_rate: float = ERROR_RATE,
    filter_bytes: int = MAX_FILTER_BYTES,
) -> DataFrame:
    """Return each ``doc_id`` and ``item_id`` pair where the document contains the item's ``text``.

    Up to ``error_rate`` of the item's words, rounded down, may be edited; case and punctuation are
    ignored. ``distance`` is the edit distance to the closest passage, and ``end_word`` is the word
    offset at which the first such passage ends. The documents are scanned twice. Only a Bloom
    filter of at most ``filter_bytes`` is broadcast, and its size does not affect the results.

    Documents and items with null text or no words never match, and empty input gives empty output.
    Long texts are searched in full. Null ids are preserved, duplicate documents produce duplicate
    matches, duplicate items are deduplicated, and other columns are ignored.
    """
    if not 0 <= error_rate < 1:
        raise ValueError("the error rate must be at least 0 and below 1")
    text = F.make_valid_utf8(text_or_empty()).alias("text")
    row_id = F.monotonically_increasing_id()
    texts = docs.select(*document_key_columns(), text)
    position = F.col("at")
    with workspace(docs.sparkSession) as ws:
        items = ws.table(
            items.select("item_id", text).distinct().withColumn("item", row_id)
        )
        length_bitmask = F.zeroifnull(F.bit_or(F.expr("1 << length")))
        pieces = ws.write(
            _split_item_pieces(items, Fraction(str(error_rate))), lengths=length_bitmask
        )
        hits = ws.table(_find_candidate_hits(texts, pieces, filter_bytes)).join(
            pieces.rows, "key"
        )

        span = F.struct(
            "item", "budget", position - F.col("back"), position + F.col("onward")
        )
        spans = hits.groupBy(*DOCUMENT_KEY_COLUMNS).agg(
            F.sort_array(F.collect_set(span)).alias("spans")
        )
        candidate_docs = texts.join(ws.table(spans), DOCUMENT_KEY_COLUMNS).withColumn(
            "copy", row_id
        )
        passages = ws.table(_extract_candidate_passages(candidate_docs))
        pairs = passages.join(ws.table(_tokenize_items(items)), "item")
        # Mark the UDF nondeterministic so Spark does not evaluate it again for the distance filter.
        match_udf = F.arrow_udf(
            _match_passages, "distance int, end long"
        ).asNondeterministic()
        pairs = pairs.withColumn("found", match_udf("words", "passage"))

        end_word = (F.col("start") + F.col("found.end")).alias("end_word")
        return materialize(
            pairs.filter("found.distance <= budget")
            .groupBy(*DOCUMENT_KEY_COLUMNS, "copy", "item")
            .agg(F.min(F.struct("found.distance", end_word)).alias("closest"))
            .join(items, "item")
            .select(doc_id_from_key(), "item_id", "closest.*", *DOCUMENT_KEY_COLUMNS)
        )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, error_rate: float = ERROR_RATE
) -> DataFrame:
    """Return the rows of ``docs``, unchanged, for which ``find_benchmark_items`` finds no match."""
    return without(docs, find_benchmark_items(docs, items, error_rate))
