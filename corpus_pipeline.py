"""From raw documents to packed training sequences.

Each stage takes the session, the previous stage's output, and the directory containing the
``labels`` and ``benchmark`` tables. All stages but the last preserve their input columns. See each
stage's operator for how it handles nulls, duplicate rows, empty tables and extra columns.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook import build_session
from closebook.llm.corpus import unnest_row
from closebook.llm.decontamination import drop_contaminated
from closebook.llm.near_duplicates import drop_near_duplicates
from closebook.llm.packing import pack_documents
from closebook.llm.quality import drop_low_quality, toxic_ids, trusted_ids
from closebook.llm.suffix_trees import remove_repeated_passages
from closebook.llm.tokenizer_files import BYTE_TOKENIZER_FILE, read_tokenizer
from closebook.llm.workspace import workspace
from closebook.sources.scratch import write_new_folder
from closebook.sources.warehouse import read_table

PASSAGE_WORDS = 50


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are dissimilar to the trusted ones, contain toxic words, or are empty."""
    labels = read_table(spark, sf_dir, "labels")
    return drop_low_quality(docs, trusted_ids(labels), toxic_ids(labels))


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, the one with the smallest ID, from each cluster of exact or near duplicates."""
    return drop_near_duplicates(docs)


def deduplicate_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep only the first occurrence of each 50-word passage.

    A document with words removed gets an updated ``text`` and ``n_chars``, and is dropped if no
    words remain. Other documents, including those with null text, are unchanged.
    """
    nested_df = docs.select("doc_id", "text", F.struct("*").alias("row"))
    deduped_df = remove_repeated_passages(nested_df, PASSAGE_WORDS)
    is_modified = F.col("n_removed") > 0
    new_values = {"text": F.col("kept"), "n_chars": F.char_length("kept")}
    updated_cols = {
        name: F.when(is_modified, value).otherwise(F.col("row")[name])
        for name, value in new_values.items()
        if name in docs.columns
    }
    return unnest_row(
        deduped_df.filter(~is_modified | (F.col("n_removed") < F.col("n_words"))),
        **updated_cols
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an exact or near match of a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and pack its token IDs, in chunks, into 1024-token sequences."""
    return pack_documents(docs, read_tokenizer(spark, BYTE_TOKENIZER_FILE))


STAGES = [
    ("quality_classifier", filter_quality),
    ("near_dedup", deduplicate_documents),
    ("substring_dedup", deduplicate_passages),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, *, output: str | None = None) -> DataFrame:
    """Apply all stages to the ``documents`` in ``sf_dir``, writing each result as Parquet.

    The final result goes to the new folder ``output``, by default under the shared scratch folder.
    """
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    with workspace(spark) as scratch:
        for _, stage in filter_stages:
            docs = scratch.advance(stage(spark, docs, sf_dir))
        return write_new_folder(final_stage(spark, docs, sf_dir), output).rows


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder of documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir, output=arguments.output)
