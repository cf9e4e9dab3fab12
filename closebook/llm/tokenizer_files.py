"""Load tokenizer definitions on the driver so they can be shipped to executors with the job."""

import os

from pyspark.sql import SparkSession

from closebook.sources import files

BYTE_TOKENIZER_FILE = "byte_bpe_50k.json"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"
SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"


def read_model(
    spark: SparkSession, filename: str, directory: str | None = None
) -> bytes:
    """Read a tokenizer file from ``directory``, which defaults to ``$TOKENIZER_DIR``.

    A directory without a URI scheme is a local path on the machine that submits the job.
    """
    path = f"{directory or os.environ['TOKENIZER_DIR']}/{filename}"
    return files.read_bytes(
        spark, path if "://" in path else f"file://{os.path.abspath(path)}"
    )


def read_tokenizer(
    spark: SparkSession, filename: str, directory: str | None = None
) -> str:
    """Read a ``tokenizers`` JSON file as a string, resolving the path as in ``read_model``."""
    return read_model(spark, filename, directory).decode()
