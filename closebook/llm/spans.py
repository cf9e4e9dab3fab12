"""Utilities for removing spans from documents."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebook.llm.arrays import span_coverage_mask, to_list_array, row_sums
from closebook.llm.batches import (
    Columns,
    arrow_schema,
    to_record_batch,
    slice_texts_by_size,
)
from closebook.llm.corpus import join_to_documents, unnest_row, text_or_empty
from closebook.llm.words import split_on_delimiters

REMOVAL_SCHEMA = "n_removed long, removed array<struct<start: long, end: long>>"


def packed(start: Column, length: Column) -> Column:
    """Encode a span as a long, with the start in the high 32 bits and the length in the low 32."""
    return F.shiftleft(start.cast("long"), 32) + length


def pack_span(first_repetition: int, last_repetition: Column | int) -> Column:
    """Encode the span that a periodic occurrence covers over an inclusive range of repetitions."""
    start = F.col("start") + first_repetition * F.col("stride")
    return packed(
        start, F.col("length") + (last_repetition - first_repetition) * F.col("stride")
    )


def mark_spans(spans: pa.Array, bounds: np.ndarray) -> tuple[np.ndarray, Columns]:
    """Return a mask of the symbols in packed spans, plus their count and merged spans per text."""
    packed_spans = spans.flatten().to_numpy()
    starts = bounds[spans.value_parent_indices().to_numpy()] + (packed_spans >> 32)
    removal_mask = span_coverage_mask(
        bounds[-1], starts, starts + (packed_spans & 0xFFFFFFFF)
    )
    runs = split_on_delimiters(removal_mask, bounds, ~removal_mask)
    text_starts = np.repeat(bounds[:-1], np.diff(runs.bounds))
    removed = pa.StructArray.from_arrays(
        [runs.starts - text_starts, runs.ends - text_starts], ["start", "end"]
    )
    counts = row_sums(runs.ends - runs.starts, runs.bounds)
    return removal_mask, dict(
        n_removed=counts, removed=to_list_array(removed, runs.bounds)
    )


def remove_spans(
    docs: DataFrame,
    spans: DataFrame,
    remove_fn: Callable[[pa.Array, pa.Array], Columns],
    output_schema: str,
) -> DataFrame:
    """Apply ``remove_fn`` to each row's text and ``spans``, adding the ``output_schema`` columns."""
    schema = arrow_schema(output_schema)

    @F.arrow_udf(output_schema)
    def remove_spans_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        batches = [
            to_record_batch(remove_fn(texts[rows], spans[rows]), schema)
            for rows in slice_texts_by_size(texts)
        ]
        return pa.concat_batches(batches).to_struct_array()

    spans_or_empty = F.coalesce("spans", F.array().cast("array<long>"))
    # Mark the UDF nondeterministic, or Spark reruns it in a second worker for any filter on its result.
    result = remove_spans_udf.asNondeterministic()(
        text_or_empty("row.text"), spans_or_empty
    )
    result_df = join_to_documents(docs, spans).select("row", result.alias("cut"))
    return unnest_row(result_df, **{name: F.col("cut")[name] for name in schema.names})
