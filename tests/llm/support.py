"""Helpers for building small synthetic test corpora."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

SYLLABLES = [
    "ka",
    "lo",
    "mi",
    "nu",
    "pe",
    "ra",
    "so",
    "té",
    "vu",
    "wi",
    "zo",
    "an",
    "el",
    "or",
]

# Names that the operators use for their own intermediate and output columns.
COLLIDING_COLUMN_NAMES = [
    "row",
    "doc_rank",
    "doc_key",
    "count",
    "spans",
    "node",
    "start",
    "cut",
    "tree",
]


def make_random_text(seed: int, num_words: int) -> str:
    """Generate sentences of random words, a few of them common and most of them rare."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    separators = rng.choices([" ", ". ", ".\n"], [20, 2, 1], k=num_words)
    return "".join(
        word + separator for word, separator in zip(words, separators)
    ).strip()


def replace_random_words(text: str, seed: int, num_replacements: int) -> str:
    """Return the text with ``num_replacements`` randomly chosen words replaced."""
    rng, words = random.Random(seed), words_of(text)
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = f"new{seed}x{index}"
    return " ".join(words)


def make_toxic_text(
    seed: int, toxic_word: str = "grumblefish", num_words: int = 200
) -> str:
    """Generate random text with a made-up toxic word inserted near the end."""
    words = words_of(make_random_text(seed, num_words))
    return " ".join([*words[:-9], toxic_word, *words[-9:]])


def words_of(text: str | None) -> list[str]:
    """Split the text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    """Lowercase only the ASCII letters in the text."""
    return (text or "").encode().lower().decode()


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a three-partition DataFrame of IDs and texts, plus columns with colliding names."""
    docs = make_df(spark, "doc_id long, text string", rows).repartition(3)
    return docs.withColumns({name: F.lit("extra") for name in COLLIDING_COLUMN_NAMES})


def assign_ids(texts: list[str | None]) -> list[tuple]:
    """Pair the texts with non-contiguous IDs that start below zero."""
    return [(3 * index - 5, text) for index, text in enumerate(texts)]


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "\x00 \x00\x00",
    "a b c 漢字 🙂 É",
    " x  y ",
]
