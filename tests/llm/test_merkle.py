"""Test Merkle fingerprints against a recursive reference and diffs against hand-written cases."""

import re
from collections import Counter
from hashlib import sha256

from closebook.llm.merkle import LEVELS, compare_versions, fingerprint_documents
from tests.llm.support import EDGE_CASE_TEXTS, documents, assign_ids, make_random_text
from tests.support import count_rows, get_final_plan, make_df


def root(text, levels=LEVELS):
    if levels:
        name, separator = levels[0]
        text = name + "".join(
            root(part, levels[1:]) for part in re.split(separator, text)
        )
    return sha256(text.encode()).hexdigest()


def test_root_hashes_match_only_for_identical_texts(spark):
    layouts = [
        "a. b",
        "a.\nb",
        "a.\n\nb",
        "a.\n\n\nb",
        "a.  b",
        "a. b\n",
        "b\n\na.",
        "a. ",
        "\n",
    ]
    rows = [
        *assign_ids([*EDGE_CASE_TEXTS, *layouts, make_random_text(1, 50_000)]),
        *[(None, "a. b")] * 2,
    ]
    result_df = fingerprint_documents(documents(spark, rows)).drop("tree")
    assert count_rows(result_df) == Counter(
        (doc_id, root(text or "")) for doc_id, text in rows
    )
    assert len(count_rows(result_df, "fingerprint")) == len(
        {text or "" for _, text in rows}
    )
    assert not re.search("Python|Arrow|Pandas", get_final_plan(result_df))
    assert fingerprint_documents(documents(spark, [])).collect() == []


def test_compare_versions_locates_edits(spark):
    text = "One. Two.\nThree.\n\nFour.\nFive. Six."
    expected = {
        text: (1.0, []),
        "One. Two.\nThree.\n\nFour.\nFive. Seven.": (5 / 7, [(1, 1)]),
        "New.\nOne. Two.\nThree.\n\nFour.\nFive. Six.\n\nEnd.": (
            6 / 8,
            [(0, 0), (2, 0)],
        ),
        "Four.\nFive. Six.\n\nOne. Two.\nThree.": (1.0, []),
        "Other.\nOther.": (0.0, [(0, 0)]),
        None: (0.0, [(0, 0)]),
    }
    schema = "text string, draft string, tree string, row string"
    versions_df = make_df(
        spark, schema, [(text, draft, "own", "own") for draft in expected]
    )
    actual = compare_versions(versions_df, "draft").collect()
    assert {row.draft: (row.near_draft, row.draft_edits) for row in actual} == expected
    assert [
        row.draft for row in actual if row.draft_fingerprint == row.fingerprint
    ] == [text]
    assert {(row.tree, row.row) for row in actual} == {("own", "own")}
