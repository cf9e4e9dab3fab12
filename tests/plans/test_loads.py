"""Test the tables written by the finance loads, including after reruns and failures."""

import time
from collections import Counter
from dataclasses import replace
from datetime import date
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from closebook import ReportingContext, Warehouse
from closebook.context import CURRENT_CLOSE
from closebook.plans.forecast.load import forecast_load
from closebook.plans.forecast.working_capital import working_capital_days_load
from closebook.plans.kpis.accuracy import forecast_accuracy_load
from closebook.plans.kpis.growth import growth_kpi_load
from closebook.plans.kpis.scenarios import scenario_rollup_load
from closebook.plans.refresh import monthly
from closebook.plans.refresh.gated import run_gated_refresh
from closebook.plans.reports.delivery import latest_report_export, measure_pivot_view
from closebook.plans.reports.traffic_lights import traffic_light_load
from closebook.sources import claims
from closebook.sql_files import load_sql
from tests.support import (
    assert_same_rows,
    count_rows,
    write_input_tables,
    make_df,
    run_sql,
    get_sample_dir,
)

SALES_KPI_CODES = [{"list_name": "forecast_kpi", "code": "item", "mapped_to": "Sales"}]


def line(time_label, amount, currency="EUR"):
    return ("P30001", "DLS001", "item", currency, time_label, Decimal(amount))


def test_forecast_load_replaces_rows_atomically(spark, tmp_path, output_dir):
    existing_rows = [{"sources": "BPC_MGMK", "code": "old"}, {"code": "other"}]
    data_dir = write_input_tables(
        tmp_path,
        forecast_extract=[line("2024.07", 5)],
        master_codes=SALES_KPI_CODES,
        kpi_results=existing_rows,
    )
    expected = {("BPC_MGMK", "Sales", 5): 1, (None, "other", None): 1}
    for _ in range(2):
        result = forecast_load(spark, data_dir, output_dir=output_dir)
        assert count_rows(result, "sources", "code", "amount") == expected

    write_input_tables(tmp_path, forecast_extract=[line("2024.07", "9" * 20)] * 2)
    with pytest.raises(Exception, match="NUMERIC_VALUE_OUT_OF_RANGE"):
        forecast_load(spark, data_dir, output_dir=output_dir)
    warehouse = Warehouse(spark, data_dir, output_dir)
    assert (
        count_rows(warehouse.read("kpi_results"), "sources", "code", "amount")
        == expected
    )
    assert count_rows(warehouse.log.read(), "run_status", "rows_written") == {
        ("STARTED", None): 3,
        ("COMPLETED", 1): 2,
        ("FAILED", None): 1,
    }


def test_december_close_loads_the_next_year(spark, tmp_path):
    lines = [
        line("2023.01", 1),
        line("2023.02", 2),
        line("2022.TOTAL", 4, "EUR_AOP_YR3"),
    ]
    data_dir = write_input_tables(
        tmp_path, forecast_extract=lines, master_codes=SALES_KPI_CODES
    )
    result = forecast_load(
        spark, data_dir, context=ReportingContext.for_month(2022, 12)
    )
    totals_df = result.filter("type_period != 'ITM'")
    assert count_rows(totals_df, "code", "fiscal_year", "type_period", "amount") == {
        ("Sales", 2023, "YTD", 1): 1,
        ("SALES_CSG_COMP_LY", 2023, "FY", 4): 1,
    }


def test_growth_load_uses_active_forecast_and_copies_quarter_end_once(spark, tmp_path):
    dims = {
        "source_system": "EFR",
        "select_led": "TOTAL",
        "bmc_select": "BMC",
        "period_view": "YTD",
    }
    wide_rows = [
        dims | {"type_data": label, "growth_06": Decimal(2)}
        for label in ("Actual2024", "FC2024004", "FC2024002")
    ]
    june = replace(CURRENT_CLOSE, month=6, active_forecast="RoFo(002.2024)")
    result = growth_kpi_load(
        spark, write_input_tables(tmp_path, growth_wide=wide_rows), context=june
    )
    assert count_rows(result, "data_type", "type_period") == Counter(
        (scenario, period_type)
        for scenario in ("Actual", "RoFo(002.2024)")
        for period_type in ("YTD", "YTQ")
    )


def test_working_capital_days_load_is_idempotent(spark, output_dir):
    data_dir = get_sample_dir("sf0.001")
    warehouse = Warehouse(spark, data_dir, output_dir)
    initial_count = warehouse.read("kpi_results").count()
    for _ in range(2):
        added_count = working_capital_days_load(
            spark, data_dir, output_dir=output_dir
        ).count()
        assert (
            added_count > 0
            and warehouse.read("kpi_results").count() == initial_count + added_count
        )


def test_cost_lines_with_malformed_period_are_quarantined(spark, tmp_path, output_dir):
    wide_rows = [
        {"fiscal_year_period": label}
        for label in ("005.2024", "5.2024", "Result", None)
    ]
    data_dir = write_input_tables(tmp_path, scenario_wide=wide_rows, master_codes=[])
    scenario_rollup_load(spark, data_dir, output_dir=output_dir)
    rejects_df = Warehouse(spark, data_dir, output_dir).read("scenario_period_rejects")
    assert count_rows(rejects_df, "fiscal_year_period") == {
        ("5.2024",): 1,
        ("Result",): 1,
        (None,): 1,
    }


def test_traffic_light_load_overwrites_only_current_close(spark, tmp_path, output_dir):
    may, april = date(2024, 5, 31), date(2024, 4, 30)
    unchanged_rows = [
        (may, None, "May Act", 96),
        (may, "FC", "Q2 FC", 100),
        (april, "TL", "vs", -1),
    ]
    columns = ["prompt_date", "data_type", "column_label", "amount"]
    cells = [
        {"kpi_key": "k", **dict(zip(columns, row))}
        for row in [*unchanged_rows, (may, "TL", "vs", 1)]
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
    data_dir = write_input_tables(tmp_path, report_cells=cells, master_codes=codes * 2)
    for _ in range(2):
        traffic_light_load(spark, data_dir, output_dir=output_dir)
    report_df = Warehouse(spark, data_dir, output_dir).read("report_cells")
    assert count_rows(report_df, *columns) == Counter(
        [*unchanged_rows, (may, "TL", "vs", 0)]
    )


def test_interrupted_refresh_resumes_from_failed_step(spark, output_dir, monkeypatch):
    data_dir = get_sample_dir("sf0.001")

    def publish_then_fail(warehouse, context):
        monthly.publish_accuracy(warehouse, context)
        raise ConnectionError("stopped before the step was logged")

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setitem(monthly.STEPS, "forecast_accuracy_load", publish_then_fail)
        monthly.full_refresh(spark, data_dir, output_dir=output_dir)
    audit_df = monthly.full_refresh(spark, data_dir, output_dir=output_dir)

    warehouse = Warehouse(spark, data_dir, output_dir)
    assert_same_rows(audit_df, run_sql(load_sql("full_refresh"), data_dir))
    expected_query = " UNION ALL ".join(
        f"({load_sql(name)})" for name in list(monthly.STEPS)[:4]
    )
    assert_same_rows(warehouse.read("kpi_results"), run_sql(expected_query, data_dir))

    def count_step_starts():
        return Counter(
            row.step_name
            for row in warehouse.log.read().filter("run_status = 'STARTED'").collect()
        )

    assert count_step_starts() == Counter(
        [*monthly.STEPS, "forecast_accuracy_load", "TOTAL", "TOTAL"]
    )
    monthly.full_refresh(spark, data_dir, output_dir=output_dir)
    assert count_step_starts()["forecast_load"] == 2
    assert_same_rows(warehouse.read("kpi_results"), run_sql(expected_query, data_dir))


def test_refreshing_multiple_closes_does_not_drop_or_duplicate_rows(spark, output_dir):
    data_dir = get_sample_dir("sf0.001")
    august = ReportingContext.for_month(2024, 8)
    for context in (CURRENT_CLOSE, august, CURRENT_CLOSE):
        monthly.full_refresh(spark, data_dir, output_dir=output_dir, context=context)
    expected = count_rows(Warehouse(spark, data_dir).read("kpi_results"))
    for load in (growth_kpi_load, forecast_accuracy_load, scenario_rollup_load):
        expected += count_rows(load(spark, data_dir)) + count_rows(
            load(spark, data_dir, context=august)
        )
    stored_df = Warehouse(spark, data_dir, output_dir).read("kpi_results")
    assert count_rows(stored_df.filter("NOT sources <=> 'BPC_MGMK'")) == {
        row: count for row, count in expected.items() if row[0] != "BPC_MGMK"
    }


def test_gated_refresh_runs_once_and_only_when_preconditions_are_met(
    spark, output_dir, monkeypatch
):
    schema = "warehouse_id int, at int, sequence int, finished_process string, log_text string"
    rows = [(warehouse_id, 1, 1, "feed", "end") for warehouse_id in (1, 2, 3)] + [
        (4, 1, 1, "other", "end")
    ]
    signals_df = make_df(spark, schema, rows).selectExpr(
        "*", "warehouse_id < 3 AS flag_active"
    )
    warehouse = Warehouse(spark, get_sample_dir("sf0.001"), output_dir)
    concurrent_results = []

    def publish_with_concurrent_trigger(warehouse, context):
        concurrent_results.append(
            run_gated_refresh(signals_df.limit(1), "feed", warehouse).first()
        )
        return monthly.publish_growth(warehouse, context)

    monkeypatch.setattr(
        monthly, "STEPS", {"growth_kpi_load": publish_with_concurrent_trigger}
    )
    skipped = [(3, "FLAG_OFF", 0, 0), (4, "UPSTREAM_NOT_LAST", 0, 0)]
    assert count_rows(
        run_gated_refresh(signals_df.offset(2), "feed", warehouse)
    ) == Counter(skipped)
    assert warehouse.log.read().isEmpty()

    rows_written = growth_kpi_load(spark, warehouse.data_dir).count()
    refreshed = [
        (warehouse_id, "REFRESHED", 1, rows_written) for warehouse_id in (1, 2)
    ]
    for _ in range(2):
        assert count_rows(run_gated_refresh(signals_df, "feed", warehouse)) == Counter(
            refreshed + skipped
        )
    assert concurrent_results == [(1, "LOAD_NOT_IDLE", 0, 0)] * 2


def test_killed_refresh_blocks_new_runs_until_lease_expires(
    spark, output_dir, monkeypatch
):
    schema = "warehouse_id int, at int, sequence int, finished_process string, log_text string"
    signals_df = make_df(spark, schema, [(1, 1, 1, "feed", "end")]).selectExpr(
        "*", "true flag_active"
    )
    warehouse = Warehouse(spark, get_sample_dir("sf0.001"), output_dir)
    monkeypatch.setattr(monthly, "STEPS", {"growth_kpi_load": monthly.publish_growth})
    monkeypatch.setattr(claims.Lease, "_renew", lambda lease: None)
    monthly.create_refresh_lease(warehouse).__enter__()

    assert (
        run_gated_refresh(signals_df, "feed", warehouse).first().outcome
        == "LOAD_NOT_IDLE"
    )
    with pytest.raises(claims.LeaseHeldError):
        monthly.full_refresh(spark, warehouse.data_dir, output_dir=output_dir)
    clock_override = {"time": lambda: time.time() + monthly.REFRESH_LEASE_SECONDS}
    monkeypatch.setattr(claims, "time", SimpleNamespace(**vars(time) | clock_override))
    assert (
        run_gated_refresh(signals_df, "feed", warehouse).first().outcome == "REFRESHED"
    )


def test_chart_view_reflects_catalog_table_updates(spark, tmp_path):
    def write_cell(amount, mode):
        cell = {"kpi_key": "50070020", "data_type": "Actual", "amount": amount}
        make_df(spark, "report_cells", [cell]).write.saveAsTable("charted", mode=mode)

    write_cell(1, "overwrite")
    assert measure_pivot_view(spark, str(tmp_path), table="charted").first()[-1] == 1
    write_cell(2, "append")
    assert spark.table("chart_measures").first().customer_nps_chart_mat_nps == 2


def test_chart_view_reflects_warehouse_table_updates(spark, tmp_path):
    def make_cells(amount):
        return [{"kpi_key": "50070020", "data_type": "Actual", "amount": amount}]

    data_dir = write_input_tables(tmp_path, report_cells=make_cells(1))
    cells_table = Warehouse(spark, data_dir, data_dir).table("report_cells")
    assert measure_pivot_view(spark, data_dir).first()[-1] == 1
    for write, amount in [(cells_table.append, 2), (cells_table.replace, 0)]:
        write(make_df(spark, "report_cells", make_cells(amount)))
        assert (
            spark.table("chart_measures").first().customer_nps_chart_mat_nps == amount
        )


def test_export_files_sorted_by_name_preserve_line_order(spark, output_dir):
    latest_report_export(spark, get_sample_dir("sf0.001"), output_dir=output_dir)
    line_count = latest_report_export(
        spark, get_sample_dir("sf0.01"), output_dir=output_dir
    ).count()
    files = sorted(Path(output_dir, "report_export").rglob("*.parquet"))
    line_numbers = [
        line_no
        for file in files
        for line_no in pq.read_table(file)["line_no"].to_pylist()
    ]
    assert len(files) > 1 and line_numbers == list(range(1, line_count + 1))
