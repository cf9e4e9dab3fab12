"""Filter a corpus down to the text segments that can contain a repeated window.

Each window's anchor is its minimizer, the shorter n-gram within it that has the lowest hash.
Consecutive windows with the same anchor form a segment (Schleimer et al., "Winnowing", 2003).
Identical windows have identical anchors, so a segment with a unique anchor contains no repeat and
can be dropped safely. Segments with the same content are deduplicated into one variant, whose text
is fetched once regardless of its copy count, and periodic text is run-length encoded as one row
with a repetition count. Suffix arrays and suffix trees are then built on the variants.
"""

from collections.abc import Iterator
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebook.functions.logic import literal_columns
from closebook.llm.arrays import (
    to_binary_array,
    lengths_to_bounds,
    flatten_bytes,
    ranges,
    find_run_bounds,
    slice_by_size,
)
from closebook.llm.batches import Batches, Columns, split_batches_by_size, map_batches
from closebook.llm.corpus import (
    DOCUMENT_KEY_COLUMNS,
    DOCUMENT_KEY_SCHEMA,
    select_keyed_texts,
)
from closebook.llm.hashing import RollingHash, deterministic_randoms
from closebook.llm.words import split_words
from closebook.llm.workspace import Workspace, workspace

# A part is a slice of a document's text that starts at symbol offset ``base``.
PART_KEY_COLUMNS = [*DOCUMENT_KEY_COLUMNS, "base"]
VARIANT_KEY_COLUMNS = ["anchor", "content"]
# Run-length encoding: a row represents ``times`` occurrences spaced ``stride`` symbols apart.
LOOP_COLUMNS = ["times", "stride"]
SPAN_SCHEMA = "anchor long, content long, offset int, length int"

BYTE_HASHES = deterministic_randoms(256)
POSITION_MASK = np.uint64(0xFFFFFFFF)
SYMBOLS_PER_BATCH = 1 << 18


class Symbols(Protocol):
    """A batch of texts split into symbols, the unit in which window length is measured."""

    bounds: np.ndarray

    def __init__(self, texts: pa.Array) -> None: ...

    def hashes(self) -> np.ndarray:
        """Return the hash of each symbol."""

    def spell(self, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """Return the text of the given symbol ranges as a binary array."""


class ByteSymbols:
    """Texts split into UTF-8 bytes."""

    def __init__(self, texts: pa.Array) -> None:
        self._data, self.bounds = flatten_bytes(texts)

    def hashes(self) -> np.ndarray:
        return BYTE_HASHES.take(self._data)

    def spell(self, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
        return to_binary_array(
            self._data[ranges(starts, lengths)], lengths_to_bounds(lengths)
        )


class WordSymbols:
    """Texts split into words, each serialized with a single trailing space."""

    def __init__(self, texts: pa.Array) -> None:
        self._words = split_words(texts)
        self.bounds = self._words.bounds

    def hashes(self) -> np.ndarray:
        return self._words.hashes()

    def spell(self, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
        data, bounds = self._words.spaced(ranges(starts, lengths))
        return to_binary_array(data, bounds[lengths_to_bounds(lengths)])


class Segments(NamedTuple):
    """``places`` lists each variant's occurrences: the part, ``start`` within it and ``length``.
    ``variants`` holds each variant's ``text``, ``length``, ``copies`` count and first occurrence.
    Both include ``uses``, the total number of copies across all variants of the anchor.
    """

    places: DataFrame
    variants: DataFrame

    def occurrences(self, spans: DataFrame) -> DataFrame:
        """Map spans at a variant-relative ``offset`` to their ``start`` in each document."""
        joined_df = self.places.drop("length").join(spans, VARIANT_KEY_COLUMNS)
        return joined_df.withColumn(
            "start", F.col("base") + F.col("start") + F.col("offset")
        )


def _minimizer_positions(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the minimum in each window of ``width`` hashes, leftmost on ties."""
    minima = hashes & ~POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    span = 1
    while span < width:
        step = min(span, width - span)
        minima = np.minimum(minima[:-step], minima[step:])
        span = span + step
    return (minima & POSITION_MASK).view(np.int64)


def _find_segments(
    symbol_hashes: np.ndarray, bounds: np.ndarray, window_size: int, anchor_length: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the anchor hashes, content hashes, starts and lengths of the texts' segments.

    The input is processed in chunks that overlap enough that no segment is split.
    """
    for chunk_start in range(0, len(symbol_hashes), SYMBOLS_PER_BATCH):
        overlap = min(chunk_start, 1)
        chunk = symbol_hashes[
            chunk_start - overlap : chunk_start + SYMBOLS_PER_BATCH + 2 * window_size
        ]
        hasher = RollingHash(chunk)
        local_bounds = np.clip(bounds - chunk_start + overlap, 0, len(chunk))
        ngram_hashes = hasher.grams(anchor_length)
        window_starts = ranges(
            local_bounds[:-1], np.maximum(np.diff(local_bounds) - window_size + 1, 0)
        )
        anchor_positions = _minimizer_positions(
            ngram_hashes, window_size - anchor_length + 1
        )[window_starts]
        run_bounds = find_run_bounds(anchor_positions)
        first_run, stop_run = np.searchsorted(
            window_starts[run_bounds[:-1]], [overlap, overlap + SYMBOLS_PER_BATCH]
        )
        run_bounds = run_bounds[first_run : stop_run + 1]
        starts = window_starts[run_bounds[:-1]]
        ends = window_starts[run_bounds[1:] - 1] + window_size
        content_hashes = hasher.runs(starts, ends)
        yield ngram_hashes[
            anchor_positions[run_bounds[:-1]]
        ], content_hashes, starts + chunk_start - overlap, ends - starts


def _cut(
    parts: DataFrame, symbols_cls: type[Symbols], window_size: int, anchor_length: int
) -> DataFrame:
    def segment_batches(batches: Batches) -> Iterator[Columns]:
        for batch in split_batches_by_size(batches, limit=SYMBOLS_PER_BATCH):
            symbols = symbols_cls(batch["text"])
            segments = _find_segments(
                symbols.hashes(), symbols.bounds, window_size, anchor_length
            )
            for anchors, content_hashes, starts, lengths in segments:
                rows = np.searchsorted(symbols.bounds, starts, "right") - 1
                run_bounds = find_run_bounds(rows, content_hashes)
                run_starts = run_bounds[:-1]
                repetitions = np.diff(run_bounds)
                part = batch.drop_columns(["text"]).take(rows[run_starts])
                yield {name: part[name] for name in PART_KEY_COLUMNS} | {
                    "anchor": anchors[run_starts],
                    "content": content_hashes[run_starts],
                    "start": (starts - symbols.bounds[rows])[run_starts],
                    "length": lengths[run_starts],
                    # A part that already repeats is a single segment, so repetitions never nest.
                    "times": repetitions * part["times"].to_numpy(),
                    "stride": np.where(
                        repetitions > 1,
                        lengths[run_starts] - window_size + 1,
                        part["stride"],
                    ),
                }

    location_schema = "base int, start int, length int, times int, stride int"
    schema = f"anchor long, content long, {DOCUMENT_KEY_SCHEMA}, {location_schema}"
    return map_batches(parts, segment_batches, schema)


def _fetch_variant_texts(
    parts: DataFrame, variants: DataFrame, symbols_cls: type[Symbols]
) -> DataFrame:
    def extract_texts(batches: Batches) -> Iterator[Columns]:
        for batch in split_batches_by_size(batches):
            symbols, requests = symbols_cls(batch["text"]), batch["wanted"].flatten()
            rows = batch["wanted"].value_parent_indices().to_numpy()
            starts = symbols.bounds[rows] + requests.field("start").to_numpy()
            lengths = requests.field("length").to_numpy()
            for chunk in slice_by_size(lengths, SYMBOLS_PER_BATCH):
                fields = {
                    field.name: requests.field(field.name)[chunk]
                    for field in requests.type
                }
                part_keys = {
                    name: batch[name].take(rows[chunk]) for name in PART_KEY_COLUMNS
                }
                yield fields | part_keys | dict(
                    text=symbols.spell(starts[chunk], lengths[chunk])
                )

    requests_agg = F.collect_list(
        F.struct(*VARIANT_KEY_COLUMNS, "uses", "copies", "start", "length")
    ).alias("wanted")
    requests_by_part = variants.groupBy(*PART_KEY_COLUMNS).agg(requests_agg)
    joined_df = parts.join(requests_by_part, PART_KEY_COLUMNS).dropDuplicates(
        PART_KEY_COLUMNS
    )
    location_schema = f"{DOCUMENT_KEY_SCHEMA}, base int, start int"
    schema = f"anchor long, content long, uses long, copies long, length int, text binary, {location_schema}"
    return map_batches(joined_df, extract_texts, schema)


def documents_as_parts(docs: DataFrame) -> DataFrame:
    """Represent each document as a single part."""
    return select_keyed_texts(docs).withColumns(
        literal_columns(base=0, times=1, stride=0)
    )


def find_shared_segments(
    ws: Workspace,
    parts: DataFrame,
    symbols_cls: type[Symbols],
    window_size: int,
    anchor_length: int,
) -> Segments:
    """Find the segments of the given document parts whose anchor occurs more than once."""
    with workspace(ws.spark) as first_pass_ws:
        all_segments = first_pass_ws.table(
            _cut(parts, symbols_cls, window_size, anchor_length)
        )
        shared_anchors = (
            all_segments.groupBy("anchor")
            .agg(F.sum("times").alias("uses"))
            .filter("uses > 1")
        )
        occurrences = ws.table(
            all_segments.join(first_pass_ws.table(shared_anchors), "anchor")
        )
    first_occurrence = F.min(F.struct(*PART_KEY_COLUMNS, "start", "length")).alias(
        "first"
    )
    variant_counts = occurrences.groupBy(*VARIANT_KEY_COLUMNS, "uses").agg(
        F.sum("times").alias("copies"), first_occurrence
    )
    variants = _fetch_variant_texts(
        parts,
        variant_counts.select(*VARIANT_KEY_COLUMNS, "uses", "copies", "first.*"),
        symbols_cls,
    )
    return Segments(occurrences, ws.table(variants))
