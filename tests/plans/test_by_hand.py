"""One small test case per analysis job, with hand-calculated expected results."""

from collections import Counter
from datetime import date
from decimal import Decimal

import pytest

from closebook.jobs import discover_default_arg_jobs
from tests.support import count_rows, write_input_tables

JOBS = discover_default_arg_jobs()
SALES_KPI_CODES = [{"list_name": "forecast_kpi", "code": "item", "mapped_to": "Sales"}]
LINE = "oru business plan_item currency time_label amount"


@pytest.fixture
def run(spark, tmp_path):
    return lambda job, **tables: JOBS[job](
        spark, write_input_tables(tmp_path, **tables)
    )


def table(columns, rows, **constants):
    return [constants | dict(zip(columns.split(), row, strict=True)) for row in rows]


def assert_rows_equal(result, columns, rows):
    assert count_rows(result, *columns.split()) == Counter(rows)


def test_forecast_revision(run):
    new = [
        ("2024.01", 2),
        ("2024.01", 3),
        ("2024.02", 4),
        ("2024.03", 1),
        ("2024.05", None),
    ]
    old = [("ITM", 1, 5), ("ITM", 2, 1), ("ITM", 4, 9), ("ITM", 5, None), ("YTD", 0, 7)]
    dims = dict(oru="o", currency="EUR")
    published_dims = dict(
        sources="BPC_MGMK", code="Sales", mru="b", fiscal_year=2024, **dims
    )
    result = run(
        "forecast_revision",
        forecast_extract=table(
            "time_label amount", new, business="b", plan_item="item", **dims
        ),
        kpi_results=table("type_period period_no amount", old, **published_dims),
        master_codes=SALES_KPI_CODES,
    )
    expected = [
        (2, "CHANGED", 1, 4, 3),
        (3, "ADDED", None, 1, None),
        (4, "DROPPED", 9, None, None),
    ]
    assert_rows_equal(
        result, "period_no change_kind old_amount new_amount difference", expected
    )


def test_comparable_sales_growth(run):
    sales = [
        ("a", "2024.01", 30),
        ("a", "2023.01", 10),
        ("b", "2024.01", 30),
        ("b", "2023.01", 30),
    ]
    sales += [("new", "2024.01", 99), ("a", "2024.02", 5), ("a", "2023.02", 0)]
    lines = table("business time_label amount", sales, oru="o", currency="EUR_AOP_YR2")
    result = run("comparable_sales_growth", forecast_extract=lines, master_codes=[])
    expected = [(1, 2, 60, 40, 0.5), (2, 1, 5, 0, None)]
    assert_rows_equal(
        result,
        "period_no product_count current_sales prior_sales growth_rate",
        expected,
    )


def test_forecast_line_audit(run):
    lines = [
        *[("o", "b", "item", "EUR", "2024.Q4", 1)] * 2,
        ("o", "b", "unknown", "EUR_AOP_YR2", "2024.TOTAL", 3),
        ("o", "b", "unknown", None, "2024.01", 4),
        ("o", "b", "item", "LC", "2024.13", 5),
        (None, "b", "unknown", "EUR_AOP_YR2", "2024.01", 6),
        ("o", "b", "item", "EUR", "2024.13", None),
    ]
    codes = SALES_KPI_CODES * 2
    result = run(
        "forecast_line_audit", forecast_extract=table(LINE, lines), master_codes=codes
    )
    expected = [
        ("CLEAN", 2, 2),
        ("CLEAN", 1, 3),
        ("UNMAPPED_ITEM", 1, 4),
        ("OTHER_CURRENCY", 1, 5),
    ]
    expected += [("EXCLUDED_UNIT", 1, 6), ("BAD_PERIOD", 1, None)]
    assert_rows_equal(result, "outcome line_count amount", expected)


def test_forecast_bias_fit(run):
    rows = [("Actual2023", 4, 3), ("FC2023001", 1, 99), ("FC2023004", 99, 2)]
    rows += [("Actual2024", 9, None), ("FC2024001", 5, None)]
    dims = dict(
        source_system="EFR",
        bmc_select="BMC",
        csg_bu="CSG",
        period_view="ITQ",
        mru="BS1",
    )
    wide_rows = table("type_data comp_03 comp_06", rows, **dims)
    result = run("forecast_bias_fit", growth_wide=wide_rows)
    # The least-squares factor is (4 * 1 + 3 * 2) / (1 * 1 + 2 * 2).
    assert result.collect() == [(None, 2, 1, 2.0, 4, 10.0, 9)]


def test_trailing_sales(run):
    months = [(2023, 11, 1), (2023, 12, 2), (2023, 12, -5), (2024, 2, 4), (2024, 3, 0)]
    months += [(2024, 4, 8), (2024, 5, 16), (2024, 6, 32), (2024, 7, 64), (2024, 13, 1)]
    dims = dict(
        code="MIX_ADJ_Sales_3rds", data_type="ACTUAL", currency="EUR", oru="o", mru="m"
    )
    rows = table("fiscal_year period_no amount", months, type_period="ITM", **dims)
    result = run("trailing_sales", kpi_results=rows).filter(
        "period_no IN (11, 2, 7, 13)"
    )
    expected = [(1, None, None, 1, 1), (4, 2, None, 7, 7), (64, 32, 2, 112, 126)]
    assert_rows_equal(
        result, "amount previous_amount amount_6_back sum_3 sum_7", expected
    )


def test_actual_plan_variance(run):
    values = [("MIX_ADJ_Sales_3rds", "ACTUAL", 1, amount) for amount in (-9, -6)]
    values += [
        ("A_Sales_3rds", "AOP", 1, -8),
        ("A_Sales_3rds", "BPC_RoFo(004.2024)", 1, 7),
    ]
    values += [("Cost", "ACTUAL", 5, 3), ("Cost", "AOP", 5, 0), ("Cost", "AOP", 6, 1)]
    dims = dict(type_period="ITM", type_of_calc="VAL", fiscal_year=2024)
    rows = table("code data_type period_no amount", values, **dims)
    expected = [("A_Sales_3rds", -6, -8, 7, 2, 0.25), ("Cost", 3, 0, None, 3, None)]
    columns = "code actual_amount plan_amount forecast_amount plan_gap plan_gap_rate"
    assert_rows_equal(run("actual_plan_variance", kpi_results=rows), columns, expected)


def test_period_reconciliation(run):
    values = [
        ("ITQ", 1, 10),
        ("ITM", 1, 3),
        ("ITM", 1, 3),
        ("ITM", 3, 1),
        ("ITM", 2, None),
    ]
    values += [("ITQ", 2, Decimal("5.01")), ("ITM", 4, 5), ("ITQ", 3, 8)]
    rows = [
        row
        for code in ("Sales", "REP_WC")
        for row in table(
            "type_period period_no amount", values, code=code, type_of_calc="VAL"
        )
    ]
    columns = "code quarter_no quarter_amount months_amount difference months_found"
    assert_rows_equal(
        run("period_reconciliation", kpi_results=rows),
        columns,
        [("Sales", 1, 10, 7, 3, 2)],
    )


def test_unit_code_profile(run):
    units = [
        ("L00100", "PD0100"),
        ("L2000X", "B,1234"),
        ("L30001", "LI_"),
        ("L30002", "LI_"),
    ]
    units += [
        ("L1", "LIX"),
        ("007", None),
        ("l00100", "BS123"),
        ("", "BS123"),
        (None, "BU1234"),
    ]
    assert count_rows(
        run("unit_code_profile", kpi_results=table("oru mru", units))
    ) == Counter(
        [
            ("TOTAL", "TOTAL", 1, 1, 1),
            ("GROUP", "BUSINESS", 1, 1, 1),
            ("MARKET", "LINE", 2, 2, 1),
            ("INTERNAL", "OTHER", 1, 1, 1),
            ("LEAF", "MISSING", 1, 1, 0),
            ("OTHER", "OTHER", 2, 2, 1),
            ("MISSING", "BUSINESS", 1, 0, 1),
        ]
    )


def test_check_unique_keys(run):
    rows = [("same", 1), ("same", 1), ("Same", 2), (None, 1), (None, 3)]
    rows += [("half", 4), ("half", None), ("blank", None), ("blank", None)]
    result = run("check_unique_keys", kpi_results=table("code amount", rows))
    expected = [("same", 2, 1, 1, False), (None, 2, 1, 3, True)]
    expected += [("half", 2, 4, 4, True), ("blank", 2, None, None, False)]
    assert_rows_equal(
        result, "code row_count min_amount max_amount conflicting", expected
    )


def test_update_where(run):
    rows = [
        ("c", " Actual ", "n"),
        ("c", "AOP", "n"),
        ("c", "rofo ", None),
        (None, None, None),
    ]
    result = run(
        "update_where", kpi_results=table("code data_type calc_name", rows * 2)
    )
    expected = [("ACTUAL", "n", True), ("AOP", "n", False), ("rofo ", "c", True)]
    assert_rows_equal(
        result, "data_type calc_name changed", [*expected, (None, None, False)] * 2
    )


def test_traffic_light_history(run):
    actuals = {"Jan": 50, "Feb": 96, "Mar": 50, "Apr": None, "May": 94}
    cells = [
        (date(2024, month, 28), label, amount)
        for month, (month_name, actual) in enumerate(actuals.items(), start=1)
        for label, amount in [
            (f"{month_name} Act", actual),
            (f"Q{(month + 2) // 3} FC", 100),
        ]
    ]
    codes = [
        {
            "list_name": "comparison",
            "code": "vs",
            "measured": "{M} Act",
            "baseline": "{Q} FC",
        },
        {"list_name": "polarity", "code": "k", "mapped_to": "vs", "factor": 1},
    ]
    report = table("prompt_date column_label amount", cells, kpi_key="k")
    result = run("traffic_light_history", report_cells=report, master_codes=codes)
    expected = [(4, 3, date(2024, 5, 28), -1, 2)]
    assert_rows_equal(
        result, "closes red_closes last_date last_score red_streak", expected
    )


def test_headcount_history(run):
    november = date(2024, 11, 30)
    december = date(2024, 12, 31)
    versions = [
        (1, "moves", november, 1, None, "A", 10),
        (2, "moves", december, 0, None, "B", 20),
        (3, "leaves", november, 1, november, "A", None),
        (4, "no status", november, None, None, "A", 40),
    ]
    columns = (
        "version_id employee_code start_date status_code termination_date company_code"
    )
    history = table(f"{columns} annual_salary", versions, end_date=date.max)
    result = run("headcount_history", employee_history=history)
    assert sorted(result.collect()) == [
        (november, "A", 2, 0, 10),
        (december, "B", 1, 1, 20),
    ]


def test_salary_changes(run):
    salaries = [(1, 0), (2, 99), (2, 10), (3, None), (4, 10), (5, 5)]
    versions = [
        (i, date(2024, month, 1), salary) for i, (month, salary) in enumerate(salaries)
    ]
    history = table("version_id start_date annual_salary", versions, employee_code="e")
    assert sorted(run("salary_changes", employee_history=history).collect()) == [
        ("e", date(2024, 2, 1), 0, 10, None),
        ("e", date(2024, 5, 1), 10, 5, -0.5),
    ]


COST_CODES = [
    {"list_name": "scenario_kpi", "code": "k", "mapped_to": "Cost"},
    {"list_name": "oru_level", "code": "a", "lvl03": "Europe", "lvl04": "Poland"},
    {"list_name": "oru_level", "code": "b", "lvl03": "Europe"},
    {"list_name": "mru_level", "code": "m", "lvl03": "Lamps", "lvl04": "B,0001"},
]
COST_LINES = table(
    "kpi_code oru mru fiscal_year_period cy_actual tgt",
    [
        ("k", "a", "m", "005.2024", 1, 0),
        ("k", "b", "m", "005.2024", 2, None),
        ("k", "unknown", "unknown", "005.2024", 4, None),
        ("k", "a", "unknown", "005.2024", 8, None),
        ("k", "a", "m", "5.2024", 16, None),
        ("unknown", "a", "m", "005.2024", 32, None),
    ],
)


def test_scenario_rollup_load(run):
    result = run(
        "scenario_rollup_load", scenario_wide=COST_LINES, master_codes=COST_CODES
    )
    products = ["PD0100", "Lamps", "B,0001"]
    totals_in_millions = [
        (oru, mru, n) for oru, n in [("Europe", 3), ("Poland", 1)] for mru in products
    ]
    totals_in_millions += [("L00100", "Lamps", 3), ("L00100", "B,0001", 3)]
    # Unit b has no country, so it rolls up under the total code, except at business unit level.
    totals_in_millions += [("L00100", "PD0100", 2), ("L00100", "Lamps", 2)]
    expected = [
        ("Cost", "Actual", 2024, 5, oru, mru, n * 10**6)
        for oru, mru, n in totals_in_millions
    ]
    assert_rows_equal(
        result, "code data_type fiscal_year period_no oru mru amount", expected
    )


def test_scenario_line_audit(run):
    result = run(
        "scenario_line_audit", scenario_wide=COST_LINES, master_codes=COST_CODES * 2
    )
    expected = [("CLEAN", 2, 3), ("UNMAPPED_ORU", 1, 4), ("UNMAPPED_MRU", 1, 8)]
    expected += [("BAD_PERIOD", 1, 16), ("UNMAPPED_KPI_CODE", 1, 32)]
    assert_rows_equal(result, "outcome line_count cy_actual", expected)


def test_growth_load_remaps_agriculture_units(run):
    units = [
        ("L00100", "Agriculture"),
        (None, "Agriculture"),
        ("L00100", "Agri_Excl_Fluence"),
    ]
    constants = dict(
        source_system="EFR", select_led="TOTAL", bmc_select="BMC", type_data="A2024"
    )
    constants |= dict(period_view="ITM", growth_01=1)
    wide_rows = table("oru mru", [*units, ("o", "agriculture")], **constants)
    expected = [("L00100", "AGRI_incl_Flu"), (None, "AGRI"), ("L00100", "AGRI")]
    assert_rows_equal(
        run("growth_kpi_load", growth_wide=wide_rows),
        "oru mru",
        [*expected, ("o", "agriculture")],
    )
