from closebook.operators.checks import (
    Constraints,
    find_column_violations,
    find_missing_parent_keys,
    find_out_of_domain_rows,
    with_rejection_reasons,
)
from tests.support import count_rows, make_df


def codes(spark, *values):
    return make_df(spark, "code string", [(value,) for value in values])


def test_length_check_counts_code_points_and_trailing_spaces(spark):
    df = codes(spark, "", "😀😀", "ab ", "ab ", None)
    assert count_rows(find_column_violations(df, ["code"], {"code": 2})) == {
        ("TOO_LONG", "code", "ab "): 2,
        ("REQUIRED", "code", None): 1,
    }


def test_null_passes_foreign_key_check_but_fails_domain_check(spark):
    df = codes(spark, "a", "A", "A", "", "extra", None)
    allowed_df = codes(spark, "a", "a", None)
    assert count_rows(find_missing_parent_keys(df, "code", allowed_df)) == {
        ("A", 2): 1,
        ("", 1): 1,
        ("extra", 1): 1,
    }
    assert count_rows(find_out_of_domain_rows(df, "code", allowed_df, ["extra"])) == {
        ("A",): 2,
        ("",): 1,
        (None,): 1,
    }


def test_unique_key_check_considers_only_valid_rows(spark):
    rows = [
        (1, "k", "unknown"),
        (2, "k", "a"),
        (3, "k", None),
        (4, "taken", "a"),
        (5, None, "a"),
    ]
    validated_df = with_rejection_reasons(
        make_df(spark, "id int, key string, code string", rows),
        Constraints(["key"], ["key"], {"code": 3}, {"code": codes(spark, "a", "a")}),
        existing=make_df(spark, "key string", [("taken",)]),
        priority="id",
    )
    assert sorted((row.id, row.reasons) for row in validated_df.collect()) == [
        (1, [("TOO_LONG", "code"), ("NO_PARENT", "code")]),
        (2, []),
        (3, [("DUPLICATE", "key")]),
        (4, [("DUPLICATE", "key")]),
        (5, [("REQUIRED", "key")]),
    ]
