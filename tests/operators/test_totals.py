from collections import Counter

import pytest
from pyspark.sql import functions as F

from closebook.operators.fiscal import (
    roll_up_quarters,
    build_synthetic_units,
    to_date_totals,
)
from closebook.operators.reshape import conform_to_schema, pivot_max, unpivot_cells
from closebook.operators.rollup import Hierarchy, hierarchy_totals
from tests.support import count_rows, make_df

PERIODS_SCHEMA = "type_period string, period_no int, amount int"


def test_to_date_totals_stop_at_the_reporting_period(spark):
    facts = [("ITM", month, 10 * month) for month in (1, 2, 3, 4)]
    facts += [("ITM", None, 5), ("YTD", 0, 999), ("ITQ", 1, None), ("ITQ", 2, 7)]
    totals_df = to_date_totals(
        make_df(spark, PERIODS_SCHEMA, facts), month=3, quarter=1
    )
    assert count_rows(totals_df) == {("YTD", 0, 60): 1, ("YTQ", 0, None): 1}


def test_quarters_roll_up_to_year_to_quarter_and_full_year(spark):
    quarters = [("ITQ", 1, 11), ("ITQ", 2, 22), ("ITQ", 3, 30), ("ITQ", 4, 40)]
    rollup_df = roll_up_quarters(make_df(spark, PERIODS_SCHEMA, quarters), quarter=2)
    assert count_rows(rollup_df) == Counter(
        [*quarters, ("YTQ", 0, 33), ("FY", 12, 103)]
    )


def test_synthetic_units_add_and_subtract_members(spark):
    facts_df = make_df(
        spark, "oru string, amount int", [("region", 100), ("a", 10), ("b", 5)]
    )
    members = [
        ("a", "X", 1),
        ("b", "X", 1),
        ("region", "Y", 1),
        ("a", "Y", -1),
        ("b", "Y", -1),
    ]
    units_df = build_synthetic_units(
        facts_df, make_df(spark, "oru string, unit string, factor int", members)
    )
    assert count_rows(units_df) == {("X", 15): 1, ("Y", 85): 1}


def test_rollup_distinguishes_null_dimension_values_from_totals(spark):
    rows = [("north", "lamp", 1), (None, "lamp", 2), ("north", None, 4)]
    totals_df = hierarchy_totals(
        make_df(spark, "region string, item string, amount int", rows),
        [],
        [
            Hierarchy("market", "all", {"REGION": ["region"]}),
            Hierarchy("product", "any", {"ITEM": ["item"]}),
        ],
        ["amount"],
    )
    assert count_rows(
        totals_df, "market_level", "market", "product_level", "product", "amount"
    ) == Counter(
        [
            *[
                ("REGION", region, "ITEM", item, amount)
                for region, item, amount in rows
            ],
            ("REGION", "north", "TOTAL", "any", 5),
            ("REGION", None, "TOTAL", "any", 2),
            ("TOTAL", "all", "ITEM", "lamp", 3),
            ("TOTAL", "all", "ITEM", None, 4),
        ]
    )


def test_unpivot_drops_only_null_cells_and_round_trips_through_pivot(spark):
    wide_df = make_df(
        spark,
        "key string, a int, b int, c int",
        [("x", 1, None, 0), (None, None, 2, None)],
    )
    long_df = unpivot_cells(wide_df, ["key"], ["a", "b", "c"], "name")
    assert count_rows(long_df) == Counter(
        [("x", "a", 1), ("x", "c", 0), (None, "b", 2)]
    )
    pivoted_df = pivot_max(
        long_df, ["key"], {name: F.col("name") == name for name in "abc"}
    )
    assert count_rows(pivoted_df) == count_rows(wide_df)


def test_conform_to_schema_rejects_unknown_columns(spark):
    with pytest.raises(ValueError, match="amuont"):
        conform_to_schema(make_df(spark, "amuont int", [(1,)]), "amount int")
