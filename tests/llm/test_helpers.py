"""Test hashing, word splitting, workspaces and connected components."""

import random
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from closebook.llm.components import components
from closebook.llm.hashing import HashCache
from closebook.llm.words import find_frequency_cutoff, split_words
from closebook.llm.workspace import SPARK_SETTINGS, workspace
from tests.llm.support import words_of
from tests.support import make_df


@given(st.lists(st.text("ab\x00é \n\x0b ", max_size=40), max_size=6))
def test_word_splitting_and_hashing_depend_only_on_bytes(texts):
    words = split_words(pa.array(["skipped", *texts])[1:])
    decoded = [
        words.data[start:end].tobytes().decode()
        for start, end in zip(words.starts, words.ends)
    ]
    assert [decoded[start:end] for start, end in pairwise(words.bounds)] == list(
        map(words_of, texts)
    )
    hashes = words.hashes().tolist()
    assert len(set(decoded)) == len(set(hashes)) == len(set(zip(decoded, hashes)))


def test_hash_cache_returns_correct_values_after_overflow():
    cache = HashCache(bits=6)
    rng = np.random.default_rng(1)
    for size in [5, 20, 200, 3, 31, 1] * 5:
        keys = rng.integers(0, 150, size).astype(np.uint64)
        squares = keys.astype(np.int64) ** 2
        assert cache.get(keys, squares.take).tolist() == squares.tolist()


def test_frequency_cutoff_excludes_ties_at_limit(spark):
    counts_df = make_df(spark, "count long", [(9,), (5,), (5,), (1,)])
    assert [find_frequency_cutoff(counts_df, limit) for limit in (1, 2, 3, 4)] == [
        5,
        5,
        1,
        0,
    ]


def test_workspace_cleans_up_after_exception(spark):
    original_conf = {key: spark.conf.get(key) for key in SPARK_SETTINGS}
    with pytest.raises(ZeroDivisionError), workspace(spark) as ws:
        table_dir = Path(ws.write(spark.range(3)).folder)
        assert table_dir.exists()
        raise ZeroDivisionError
    assert not table_dir.exists()
    assert {key: spark.conf.get(key) for key in SPARK_SETTINGS} == original_conf


def test_advance_deletes_previous_table(spark):
    with workspace(spark) as ws:
        first_df = ws.advance(spark.range(3))
        second_df = ws.advance(first_df.filter("id > 0"))
        assert second_df.count() == 2
        assert not any(
            Path(path.removeprefix("file://")).exists()
            for path in first_df.inputFiles()
        )


def test_components_are_merged_across_tasks(spark):
    chain = random.Random(1).sample(range(100, 160), 60)
    edges = [
        *pairwise(chain),
        *((50, leaf) for leaf in range(10, 40)),
        (7, 7),
        (8, 9),
        (9, 8),
    ]
    with workspace(spark) as ws:
        roots_df = components(
            ws, make_df(spark, "a long, b long", edges), links_per_task=40
        )
        actual = dict(roots_df.collect())
    star_roots = dict.fromkeys([*range(11, 40), 50], 10)
    assert actual == dict.fromkeys(range(101, 160), 100) | star_roots | {9: 8}
