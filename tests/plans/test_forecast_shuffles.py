"""Test that forecast aggregation and diffing each use one pre-aggregated shuffle for any input."""

import re
from collections import Counter

from closebook.context import ReportingContext
from closebook.operators.fiscal import sum_by_dimensions
from closebook.plans.forecast.analysis import REVISION_KEY, diff_forecasts
from closebook.plans.forecast.normalize import (
    GROUPING_ORDER,
    map_to_kpi_lines,
    normalize_forecast,
)
from tests.support import count_rows, make_df, plan

FIGURES_SCHEMA = (
    "code string, oru string, mru string, fiscal_year int, period_no int, type_period string, "
    "currency string, amount decimal(26,6)"
)


def get_shuffle_keys(df):
    """Return the partition keys of the plan's only shuffle, asserting it follows a partial sum."""
    ((keys, child_node),) = re.findall(
        r"Exchange hashpartitioning\((.*), \d+\).*\n(.*)", plan(df)
    )
    assert "partial_sum" in child_node
    return re.sub(r"#\d+", "", keys).split(", ")


def test_diff_forecasts_shuffles_in_grouping_order_and_preserves_column_order(spark):
    all_null_key = (None,) * 7
    unchanged_key, null_amount_key, filled_key, added_key, dropped_key = (
        ("Sales", "L30001", "X", 2024, month, "ITM", "EUR") for month in range(1, 6)
    )
    partial_key = (None, None, None, None, None, "FY", None)
    old = [
        (*unchanged_key, 4),
        (*null_amount_key, None),
        (*filled_key, None),
        (*dropped_key, None),
        (*partial_key, 1),
    ]
    new = [
        (*unchanged_key, 2),
        (*unchanged_key, 2),
        (*null_amount_key, None),
        (*filled_key, 0),
        (*added_key, 5),
        (*partial_key, 3),
    ]
    result = diff_forecasts(
        make_df(spark, FIGURES_SCHEMA, old),
        make_df(spark, FIGURES_SCHEMA, [*new, (*all_null_key, 9)]),
    )
    assert get_shuffle_keys(result) == GROUPING_ORDER
    assert result.columns == [
        *REVISION_KEY,
        "change_kind",
        "old_amount",
        "new_amount",
        "difference",
    ]
    assert count_rows(result) == Counter(
        [
            (*filled_key, "CHANGED", None, 0, None),
            (*added_key, "ADDED", None, 5, None),
            (*dropped_key, "DROPPED", None, None, None),
            (*partial_key, "CHANGED", 1, 3, 2),
        ]
    )


def test_constant_labels_are_excluded_from_shuffle_and_added_to_every_row(spark):
    sales_row = ("P30001", "X", "sales", "EUR", "2024.07", 2)
    sparse_row = (None, None, "sales", "USD", None, None)
    unmapped_row = ("P30001", "X", None, "EUR_AOP_YR2", "2022.Q1", 3)
    lines_df = make_df(
        spark,
        "forecast_extract",
        [sales_row, sales_row, sparse_row, sparse_row, unmapped_row, ()],
    )
    codes_df = make_df(spark, "master_codes", [("forecast_kpi", "sales", "Sales")] * 2)
    august = ReportingContext.for_month(2024, 8)
    scenario = "BPC_RoFo(009.2024)"
    result = normalize_forecast(lines_df, codes_df, august)
    assert get_shuffle_keys(result) == GROUPING_ORDER
    assert (
        result.schema
        == sum_by_dimensions(map_to_kpi_lines(lines_df, codes_df, august)).schema
    )
    assert count_rows(result) == Counter(
        [
            ("Sales", "L30001", "X", scenario, 2024, 7, "ITM", "EUR", "VAL", 8),
            ("Sales", None, None, scenario, None, None, None, "USD", "VAL", None),
            (None, "L30001", "X", scenario, 2024, 1, "ITQ", "EUR", "VAL", 3),
        ]
    )
    assert normalize_forecast(lines_df.limit(0), codes_df, august).collect() == []
