"""Pack documents into fixed-length training sequences with little padding.

Document chunks are hash-partitioned into bounded-size groups, each with a representative mix of
lengths, and each group is packed in its own task. No source, text, id or length can cause skew.
"""

import math
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from closebook.llm.arrays import lengths_to_bounds, element_row_indices
from closebook.llm.batches import MIN_BYTES_PER_ROW, Batches
from closebook.llm.bin_search import pack_bins
from closebook.llm.corpus import text_or_empty
from closebook.llm.pieces import chunk_documents

SEQUENCE_LENGTH = 1024
EOS_TOKEN_ID = 2
GROUP_BYTES = 32 << 20
MAX_SWEEPS = 12


def estimate_group_count(docs: DataFrame, group_bytes: int = GROUP_BYTES) -> int:
    """Return the number of groups needed for each to cover about ``group_bytes`` of text."""
    total_bytes = docs.agg(
        F.sum(F.octet_length(text_or_empty()) + MIN_BYTES_PER_ROW)
    ).first()[0]
    return math.ceil((total_bytes or 1) / group_bytes)


def pack_pieces(
    chunks: DataFrame,
    groups: int,
    capacity: int = SEQUENCE_LENGTH,
    max_sweeps: int = MAX_SWEEPS,
) -> DataFrame:
    """Assign a ``sequence_id`` and ``offset`` to each (``doc_id``, ``piece``, ``length``) row.

    Chunks in a sequence are contiguous from offset 0, and their lengths sum to at most
    ``capacity``. Existing ``sequence_id`` and ``offset`` columns are overwritten; all others pass
    through. Ties in length are broken by hash, so the result is deterministic for the same input
    files. Duplicate rows are each packed, null ids are treated like any other id, and a length
    outside 1 to ``capacity`` raises an error.
    """
    chunks = chunks.drop("sequence_id", "offset")
    # Salting with the partition id spreads identical rows and, unlike a random salt, is retry-safe.
    row_hash = F.xxhash64("doc_id", "piece", "length", F.spark_partition_id())
    salted = chunks.select(F.struct("*").alias("row"), row_hash.alias("draw"))
    salted = salted.select(
        "*", F.col("row.length"), F.pmod("draw", groups).alias("group")
    )

    def pack_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        if not (batches := list(batches)):
            return
        group = pa.Table.from_batches(batches)
        order = np.argsort(group["draw"].to_numpy())
        lengths = group["length"].to_numpy()[order]
        bins = pack_bins(lengths.tolist(), capacity, max_sweeps)
        items = np.fromiter(chain.from_iterable(bins), int)
        counts = list(map(len, bins))
        bin_idx = element_row_indices(counts)
        starts = lengths_to_bounds(lengths[items])[:-1]
        inverse_order = np.argsort(order[items])
        output_cols = {
            "row": group["row"],
            "sequence_id": (group["group"][0].as_py() << 32 | bin_idx)[inverse_order],
            "offset": (starts - starts[lengths_to_bounds(counts)[bin_idx]])[
                inverse_order
            ],
        }
        yield from pa.table(output_cols).to_batches()

    schema = (
        StructType([salted.schema["row"]])
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    packed = salted.repartitionById(groups, F.col("group").cast("int")).mapInArrow(
        pack_partition, schema
    )
    return packed.select("row.*", "sequence_id", "offset")


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    capacity: int = SEQUENCE_LENGTH,
    eos_token_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Tokenize and chunk documents, returning each chunk's token ids and position in a sequence.

    See ``chunk_documents`` and ``pack_pieces`` for the handling of null, empty, long and duplicate
    texts, null ids, empty input and other columns.
    """
    return pack_pieces(
        chunk_documents(docs, tokenizer, capacity, eos_token_id),
        estimate_group_count(docs),
        capacity,
    )


def build_training_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate ``ids`` per ``sequence_id`` and collect the chunks' ``doc_ids`` and ``offsets``.

    A sequence has no more chunks than tokens, so the aggregation groups stay small. Null ids are
    preserved in ``doc_ids``, empty input returns no rows, and other columns are ignored.
    """
    chunks = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    sequences = packed.groupBy("sequence_id").agg(chunks)
    result = sequences.select("sequence_id", ids, "pieces.doc_id", "pieces.offset")
    return result.toDF("sequence_id", "ids", "doc_ids", "offsets")
