"""Test benchmark matching against a dynamic programming edit distance reference."""

import random
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from closebook.llm.decontamination import (
    find_closest_passage,
    drop_contaminated,
    find_benchmark_items,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    assign_ids,
    make_random_text,
    replace_random_words,
)
from tests.support import count_rows, make_df

ITEM_SCHEMA = "item_id long, text string"


def find_closest_match_by_dp(item, text):
    prev_row = [0] * (len(text) + 1)
    for i, item_symbol in enumerate(item, 1):
        row = [i]
        for j, text_symbol in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (text_symbol != item_symbol),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
        prev_row = row
    return min(zip(prev_row, range(len(prev_row))))


@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=80), st.lists(st.integers(0, 3))
)
def test_bit_parallel_edit_distance_matches_dp(item, text):
    assert find_closest_passage(item, text) == find_closest_match_by_dp(item, text)


@pytest.mark.parametrize(
    "filter_bytes", [1 << 20, 8], ids=["roomy filter", "full filter"]
)
def test_finds_all_matches_within_max_edit_distance(spark, filter_bytes):
    rng = random.Random(1)
    items = [rng.choices("abc", k=rng.randint(1, 18)) for _ in range(25)]
    texts = [rng.choices("abc", k=rng.randint(0, 60)) for _ in range(60)]
    expected = Counter(
        (doc_id, item_id, *closest)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if (closest := find_closest_match_by_dp(item, text))[0] <= len(item) // 5
    )
    assert {distance for _, _, distance, _ in expected} == {0, 1, 2, 3}
    docs_df = documents(spark, list(enumerate(map(" ".join, texts))))
    benchmark_df = make_df(spark, ITEM_SCHEMA, list(enumerate(map(" ".join, items))))
    matches_df = find_benchmark_items(docs_df, benchmark_df, filter_bytes=filter_bytes)
    assert (
        count_rows(matches_df, "doc_id", "item_id", "distance", "end_word") == expected
    )


def test_drops_only_contaminated_rows(spark):
    item = make_random_text(1, 30)
    items = [(1, item), (1, item), (None, make_random_text(2, 9)), (3, None), (4, "?!")]
    benchmark_df = make_df(spark, ITEM_SCHEMA, items)
    clean_rows = [
        *assign_ids([*EDGE_CASE_TEXTS, replace_random_words(item, 1, 7)]),
        (None, "x"),
        (90, "x"),
        (90, "x"),
    ]
    contaminated_rows = [
        (90, f"{make_random_text(3, 30_000)} {replace_random_words(item, 1, 6)}"),
        (None, "“" + item.upper().replace(" ", ", ") + "”"),
        *[(92, make_random_text(2, 9))] * 2,
    ]
    docs_df = documents(spark, clean_rows + contaminated_rows)
    assert count_rows(drop_contaminated(docs_df, benchmark_df)) == count_rows(
        documents(spark, clean_rows)
    )
    assert count_rows(drop_contaminated(docs_df, benchmark_df.limit(0))) == count_rows(
        docs_df
    )
    assert drop_contaminated(documents(spark, []), benchmark_df).collect() == []
