"""Helpers for running NumPy code over the Arrow batches of a DataFrame."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from closebook.llm.arrays import find_run_bounds, slice_by_size

Batches = Iterable[pa.RecordBatch]
Columns = Mapping[str, Any]

# Intermediate arrays are several times larger than the text, and are fastest when they fit in cache.
TEXT_BYTES_PER_BATCH = 1 << 20
MIN_BYTES_PER_ROW = 128


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch, casting columns to ``schema``. uint64 hashes are bit-cast to longs."""

    def to_arrow_array(values: Any, data_type: pa.DataType) -> pa.Array:
        if isinstance(values, np.ndarray) and values.dtype == np.uint64:
            values = values.view(np.int64)
        return (
            values.cast(data_type)
            if isinstance(values, pa.Array)
            else pa.array(values, data_type)
        )

    return pa.record_batch(
        [to_arrow_array(columns[field.name], field.type) for field in schema], schema
    )


def _release_memory() -> None:
    """Return unused memory to the OS. A reused worker would otherwise stay at its peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[Columns]], output_ddl: str
) -> DataFrame:
    """Apply ``func`` to the non-empty Arrow batches of each partition."""
    schema = arrow_schema(output_ddl)

    def process_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        _release_memory()
        yield from (
            to_record_batch(result, schema) for result in func(filter(len, batches))
        )
        _release_memory()

    return df.mapInArrow(process_partition, output_ddl)


def slice_texts_by_size(
    texts: pa.Array, limit: int = TEXT_BYTES_PER_BATCH
) -> Iterator[slice]:
    """Yield row slices of about ``limit`` bytes and at most ``limit / MIN_BYTES_PER_ROW`` rows."""
    return slice_by_size(pc.binary_length(texts).to_numpy() + MIN_BYTES_PER_ROW, limit)


def split_batches_by_size(
    batches: Batches, column: str = "text", limit: int = TEXT_BYTES_PER_BATCH
) -> Iterator[pa.RecordBatch]:
    """Split batches by one column's byte size, so that memory use does not depend on row counts."""
    for batch in batches:
        for row_slice in slice_texts_by_size(batch[column], limit):
            yield batch[row_slice]


def map_text_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    output_ddl: str,
    limit: int = TEXT_BYTES_PER_BATCH,
) -> DataFrame:
    """Apply ``func`` to batches that contain about ``limit`` bytes of ``text``."""
    return map_batches(
        df,
        lambda batches: map(func, split_batches_by_size(batches, limit=limit)),
        output_ddl,
    )


def rebatch_by_group(
    batches: Batches, *keys: str
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch rows sorted by ``keys`` so that no group is split; yield (batch, group bounds).

    Unlike ``applyInArrow``, this delivers thousands of small groups in a single batch.
    """
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        bounds = find_run_bounds(*(batch[key].to_numpy() for key in keys))[:-1]
        if bounds[-1]:
            yield batch[: bounds[-1]], bounds
        pending = [batch[bounds[-1] :]]
    for batch in pending:
        yield batch, np.array([0, batch.num_rows])


def cache_per_worker(
    spark: SparkSession, factory: Callable[..., Any], *args: Any
) -> Callable[[], Any]:
    """Return a getter that calls ``factory(*args)`` once per Python worker and caches the result.

    The arguments are broadcast, so their size must be bounded.
    """
    broadcast = spark.sparkContext.broadcast({"arguments": args})

    def get_or_create() -> Any:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = factory(*cache["arguments"])
        return cache["built"]

    return get_or_create
