"""Document keys that stay valid when ids are null or duplicated.

A document is identified by its id and text. Rows that match on both are the same document and get
the same result. Rows that share only an id are different documents. Documents are ordered by id,
nulls last, and then by a hash of their text. Null text is treated as an empty string.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DOCUMENT_KEY_COLUMNS = ["doc_rank", "doc_key"]
DOCUMENT_KEY_SCHEMA = "doc_rank long, doc_key long"
MAX_RANK = (1 << 63) - 1


def text_or_empty(name: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return F.coalesce(F.col(name), F.lit("")).alias("text")


def document_key_columns() -> list[Column]:
    """Return the two non-null key columns used to join and sort documents.

    The sign of ``doc_key`` distinguishes a null id from the maximum id, which has the same rank.
    """
    doc_id = F.col("doc_id").cast("long")
    hash_bits = F.shiftrightunsigned(F.xxhash64(doc_id, text_or_empty()), 1)
    return [
        F.coalesce(doc_id, F.lit(MAX_RANK)).alias("doc_rank"),
        hash_bits.bitwiseXOR(-doc_id.isNotNull().cast("long")).alias("doc_key"),
    ]


def doc_id_from_key(key: Column | None = None) -> Column:
    """Recover ``doc_id`` from a row's document key columns, or from a struct of them."""
    key = F.struct(*DOCUMENT_KEY_COLUMNS) if key is None else key
    return F.when(key["doc_key"] < 0, key["doc_rank"]).alias("doc_id")


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select only the document key and text, to avoid name collisions with intermediate columns."""
    return docs.select(*document_key_columns(), text_or_empty())


def get_document_keys(
    batch: pa.RecordBatch, rows: np.ndarray | slice = slice(None)
) -> dict:
    """Return the document key columns of a batch, optionally restricted to ``rows``."""
    return {name: batch[name].to_numpy()[rows] for name in DOCUMENT_KEY_COLUMNS}


def join_to_documents(
    docs: DataFrame, results: DataFrame, how: str = "left"
) -> DataFrame:
    """Join per-document results to ``docs``, nesting the original columns in a ``row`` struct."""
    return docs.select(*document_key_columns(), F.struct("*").alias("row")).join(
        results, DOCUMENT_KEY_COLUMNS, how
    )


def unnest_row(rows: DataFrame, **columns: Column) -> DataFrame:
    """Flatten the ``row`` struct and add ``columns``, overwriting fields with the same name."""
    row = F.col("row")
    for name, column in columns.items():
        row = row.withField(name, column)
    return rows.select(row.alias("row")).select("row.*")


def without(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the rows of ``docs``, unchanged, whose document key is not in ``excluded``."""
    return unnest_row(
        join_to_documents(docs, excluded.select(*DOCUMENT_KEY_COLUMNS), "left_anti")
    )
