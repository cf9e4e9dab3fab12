"""Test the business rules against small, hand-calculated examples."""

from collections import Counter
from datetime import date
from decimal import Decimal

from pyspark.sql import functions as F

from closebook.context import CURRENT_CLOSE
from closebook.plans.forecast.load import working_forecast
from closebook.plans.forecast.normalize import normalize_forecast
from closebook.plans.forecast.working_capital import get_period_lengths
from closebook.plans.kpis.accuracy import build_accuracy_rows
from closebook.plans.ledger.costs import compute_cost_measures
from closebook.plans.ledger.totals import compute_team_totals
from closebook.plans.reports.traffic_lights import build_traffic_light_cells
from closebook.plans.staff.grid import hide_inactive
from tests.support import count_rows, make_df


def make_forecast_codes_df(spark, **kpis):
    return make_df(
        spark,
        "master_codes",
        [("forecast_kpi", item, kpi) for kpi, item in kpis.items()],
    )


def test_planning_units_map_to_warehouse_codes(spark):
    mapped_cases = [
        ("P20004", "sales", "L30023"),
        ("P3P", "sales", "L3L"),
        ("P40P", "sales", "40"),
        ("P30011", "sales", "L30011"),
        ("P40005", "192410_BA", "L30011"),
        (None, "sales", None),
    ]
    dropped_cases = [
        ("P30011", "192410_BA"),
        (None, "192410_BA"),
        ("P20001", "unmapped"),
    ]
    lines = [
        (oru, "DLS004", item, "EUR", "2024.07", 1)
        for oru, item, *_ in mapped_cases + dropped_cases
    ]
    codes_df = make_forecast_codes_df(spark, Sales="sales", Assets="192410_BA")
    normalized_df = normalize_forecast(
        make_df(spark, "forecast_extract", lines), codes_df, CURRENT_CLOSE
    )
    assert count_rows(normalized_df, "oru", "mru", "amount") == Counter(
        (oru, "BS9003", 1) for *_, oru in mapped_cases
    )


def test_closed_quarters_use_actuals_without_fallback(spark):
    lines = [
        (oru, "X", "margin", "EUR", f"2024.Q{quarter}", 10 * quarter)
        for oru in ("P30001", "P30002")
        for quarter in (1, 2, 3, 4)
    ]
    actuals = [
        (
            "EFR",
            "VIPP Adjusted IGM",
            "L30001",
            "X",
            "ACTUAL",
            2024,
            n,
            "ITQ",
            "EUR",
            "",
            "",
            11 * n,
        )
        for n in (1, 2, 3)
    ]
    forecast_df = working_forecast(
        make_df(spark, "forecast_extract", lines),
        make_forecast_codes_df(spark, VIPP_ADJ_IGM_Total="margin"),
        make_df(spark, "kpi_results", actuals),
        CURRENT_CLOSE,
    )
    assert count_rows(
        forecast_df.filter("oru = 'L30001'"), "type_period", "amount"
    ) == Counter(
        [("ITQ", 11), ("ITQ", 22), ("ITQ", 30), ("ITQ", 40), ("YTQ", 33), ("FY", 103)]
    )
    assert count_rows(
        forecast_df.filter("oru = 'L30002'"), "type_period", "amount"
    ) == Counter([("ITQ", 30), ("ITQ", 40), ("FY", 70)])


def test_period_length_uses_mode_and_breaks_ties_by_longest(spark):
    days_by_period = {1: [28, 28, 31, None, None, None], 2: [28, 29]}
    base_row = {"code": "NUM_DAYS", "type_period": "ITM", "fiscal_year": 2024}
    rows = [
        base_row | {"period_no": n, "amount": days}
        for n in days_by_period
        for days in days_by_period[n]
    ]
    lengths_df = get_period_lengths(make_df(spark, "kpi_results", rows))
    assert count_rows(lengths_df, "period_no", "days") == {(1, 28): 1, (2, 29): 1}


def test_accuracy_sums_absolute_errors_and_tied_scores_share_rank(spark):
    # One (actual, forecast) pair per product in each unit.
    sales_by_unit = {
        "L30023": [(90, 100), (220, 200), (50, None)],
        "equal": [(9, 10)],
        "half a millionth": [(1, 2_000_000)],
        "wild": [(30, 10)],
        "no forecast": [(5, 0)],
    }
    base_row = {
        "source_system": "EFR",
        "bmc_select": "BMC",
        "csg_bu": "CSG",
        "period_view": "ITQ",
    }
    wide_rows = [
        base_row
        | {"oru": oru, "mru": f"BS{index}", "type_data": label, "comp_03": sales}
        for oru, products in sales_by_unit.items()
        for index, pair in enumerate(products)
        for label, sales in zip(("Actual2024", "FC2024001"), pair)
    ]
    accuracy_df = build_accuracy_rows(
        make_df(spark, "growth_wide", wide_rows), 2024
    ).select("oru", "amount")
    assert dict(accuracy_df.filter("type_of_calc = 'PER'").collect()) == {
        "L30023": Decimal("0.9"),
        "equal": Decimal("0.9"),
        "half a millionth": Decimal("0.000001"),
        "wild": -1,
        "no forecast": None,
    }
    expected_ranks = {
        "L20004": 1,
        "equal": 1,
        "half a millionth": 3,
        "wild": 4,
        "no forecast": 5,
    }
    assert dict(accuracy_df.filter("type_of_calc = 'RANK'").collect()) == expected_ranks


def test_traffic_light_sorts_between_compared_columns(spark):
    base_cell = {"kpi_key": "k", "prompt_date": date(2024, 5, 31), "amount": 1}
    cells = [
        base_cell | {"team": "both", "column_label": "Act", "column_key": "2000310"},
        base_cell | {"team": "both", "column_label": "FC", "column_key": "2000320"},
        base_cell | {"team": "one side", "column_label": "FC", "column_key": "2000320"},
    ]
    comparison = {
        "list_name": "comparison",
        "code": "vs",
        "measured": "Act",
        "baseline": "FC",
    }
    codes_df = make_df(spark, "master_codes", [comparison, ("polarity", "k", "vs", 1)])
    traffic_lights_df = build_traffic_light_cells(
        make_df(spark, "report_cells", cells), codes_df
    )
    assert count_rows(traffic_lights_df, "team", "column_key", "amount") == Counter(
        [("both", "2000315", 1), ("one side", "2000315", None)]
    )


def test_fully_populated_ledger_line_rolls_up_to_twenty_totals(spark):
    def compute_totals(**overrides):
        line = {
            "is_co": "YYY",
            "fiscal_year": 2024,
            "data_type": "AOP",
            "ri_01": "item",
        }
        line |= dict.fromkeys(
            ["r_mg", "r_market", "r_country", "r_subgroup", "p_bu"], "X"
        )
        line |= {"p_bg": "BS9001", "team": "north", "subteam": "coast", **overrides}
        codes_df = make_df(spark, "master_codes", [("team_kpi", "item", "KPI")])
        return compute_team_totals(
            make_df(spark, "ledger_lines", [line]), codes_df, CURRENT_CLOSE
        )

    assert count_rows(compute_totals(), "comm_team") == {
        (None,): 14,
        ("north",): 3,
        ("north_coast",): 3,
    }
    assert count_rows(
        compute_totals(team="", r_country="400613", r_mg=None), "comm_team"
    ) == {(None,): 8}


def test_cost_measure_is_omitted_only_if_all_its_lines_are_null(spark):
    line = {"fiscal_year": 2024, "in_scope": 1, "in_oru_scope": 1}
    line |= {"ri_group": "1. Sales", "cost_indicator": "Actuals"}
    measures_df = compute_cost_measures(make_df(spark, "ledger_lines", [line]), 2024)
    assert count_rows(measures_df, "amount") == {(0,): 7}
    assert measures_df.filter("kpi_key = 'SALES_TPW'").isEmpty()


def test_hide_inactive_skips_only_manually_frozen_flags(spark):
    rows = [{"status_code": 0, "hidden_flag_frozen": frozen} for frozen in (1, 0, None)]
    result_df = hide_inactive(make_df(spark, "eligibility", rows), F.lit(True))
    assert count_rows(result_df, "hidden_flag_frozen", "hidden_flag") == {
        (1, None): 1,
        (0, 1): 1,
        (None, 1): 1,
    }
