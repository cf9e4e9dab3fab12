"""Build the working forecast and publish it to the KPI table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.context import CURRENT_CLOSE, ReportingContext
from closebook.functions.logic import literal_columns, is_true
from closebook.functions.text import full_match, map_values
from closebook.operators.fiscal import (
    with_to_date_rows,
    roll_up_quarters,
    sum_by_dimensions,
    build_synthetic_units,
    to_date_totals,
)
from closebook.operators.merge import MERGE_ACTION_COLUMN, merge, drop_deleted_rows
from closebook.plans.forecast.normalize import (
    FORECAST_SOURCE,
    map_to_kpi_lines,
    scenario_name,
)
from closebook.sources.codes import (
    ALL_PRODUCTS,
    BUSINESS_UNIT_PATTERN,
    FORECAST_CODE_ALIASES,
    MARKET_GROUP_PATTERN,
    get_code_list,
)
from closebook.sources.scratch import WriteResult, materialize, write_new_folder
from closebook.sources.warehouse import Warehouse, read_table

# KPIs whose closed quarters come from actuals: SPLICED_KPIS for every product, and
# SPLICED_TOTAL_KPIS for the all-products total only.
SPLICED_KPIS = (
    "ADJ_ISM_Market",
    "VIPP_ADJ_IGM_Total",
    "ADJ_Sellex_Market",
    "ADJ_Sellex_A&P",
    "ADJ_Sellex_OFSE_Local",
    "ADJ_Sellex_TPW",
)
SPLICED_TOTAL_KPIS = ("Adjustments_Restructuring", "REP_WC")


def get_published_forecast(results: DataFrame) -> DataFrame:
    """Return the forecast currently in the KPI table, with the normalized forecast schema."""
    return results.filter(F.col("sources") == FORECAST_SOURCE).drop(
        "sources", "calc_name"
    )


def _get_unit_members(codes: DataFrame) -> DataFrame:
    return get_code_list(
        codes, "unit_member", oru="code", unit="mapped_to", factor="factor"
    )


def _is_spliced(kpis: list[str]) -> Column:
    is_spliced_total = F.col("code").isin(*SPLICED_TOTAL_KPIS) & (
        F.col("mru") == ALL_PRODUCTS
    )
    return F.col("code").isin(kpis) | is_spliced_total


def _is_above_product_lines() -> Column:
    return ~F.col("mru").startswith("LI_")


def _is_rebuilt(kpis: list[str]) -> Column:
    is_quarter_based = F.col("type_period").isin("ITQ", "YTQ", "FY")
    return is_quarter_based & F.col("code").isin(kpis) & _is_above_product_lines()


def splice_forecast(
    forecast: DataFrame, results: DataFrame, scenario: str, context: ReportingContext
) -> DataFrame:
    """Rebuild quarter, year-to-quarter and full-year rows from actuals and the open forecast.

    Closed quarters use actuals only; a missing actual does not fall back to the forecast.
    """
    calendar = context.calendar
    is_quarter = F.col("type_period") == "ITQ"
    in_work_year = F.col("fiscal_year") == calendar.work_year
    is_closed = in_work_year & (F.col("period_no") < calendar.work_quarter)
    open_quarters = forecast.filter(
        is_quarter
        & ~is_closed
        & _is_spliced(list(SPLICED_KPIS))
        & _is_above_product_lines()
    )
    actual_codes = {
        forecast_code: actual_code
        for actual_code, forecast_code in FORECAST_CODE_ALIASES.items()
    }
    closed_quarters = (
        results.filter(is_quarter & is_closed & (F.col("data_type") == "ACTUAL"))
        .filter(_is_spliced([actual_codes.get(kpi, kpi) for kpi in SPLICED_KPIS]))
        .withColumn(
            "code", map_values(F.col("code"), FORECAST_CODE_ALIASES, F.col("code"))
        )
        .withColumns(literal_columns(data_type=scenario, type_of_calc="VAL"))
        .select(*forecast.columns)
    )
    return roll_up_quarters(open_quarters.unionByName(closed_quarters), context.quarter)


def merge_quarters(forecast: DataFrame, spliced: DataFrame) -> DataFrame:
    """Merge the spliced rows into the forecast's quarter and year rows for the same KPIs."""
    # The collected set of codes is bounded by the two lists of spliced KPIs.
    source = write_new_folder(spliced, codes=F.array_join(F.collect_set("code"), "\n"))
    scope = _is_rebuilt(source.metrics["codes"].splitlines())
    return drop_deleted_rows(
        merge(forecast, source.rows, forecast.drop("amount").columns, scope=scope)
    )


def working_forecast(
    lines: DataFrame, codes: DataFrame, results: DataFrame, context: ReportingContext
) -> DataFrame:
    """Build all rows of the new forecast. Each step also processes rows added by earlier steps.

    The lines are read and mapped once. Only rows that the splice may rebuild go through the
    merge.
    """
    kpi_lines = map_to_kpi_lines(lines, codes, context)
    lines_with_to_date = with_to_date_rows(
        kpi_lines, context.calendar.load_month, context.quarter
    )
    real_units = materialize(sum_by_dimensions(lines_with_to_date))
    all_units = real_units.unionByName(
        build_synthetic_units(real_units, _get_unit_members(codes))
    )
    is_rebuilt = _is_rebuilt([*SPLICED_KPIS, *SPLICED_TOTAL_KPIS])
    quarters = materialize(all_units.filter(is_rebuilt))
    spliced = splice_forecast(
        quarters, results, scenario_name(context.working_forecast), context
    )
    # Market groups are not reported by business unit. A null unit could be either, so it is
    # filtered out like a match.
    is_unreported = full_match(F.col("oru"), MARKET_GROUP_PATTERN) & full_match(
        F.col("mru"), BUSINESS_UNIT_PATTERN
    )
    return (
        all_units.filter(~is_true(is_rebuilt))
        .unionByName(merge_quarters(quarters, spliced).drop(MERGE_ACTION_COLUMN))
        .filter(~is_unreported)
        .withColumns({"sources": F.lit(FORECAST_SOURCE), "calc_name": F.col("code")})
    )


def publish_forecast(
    warehouse: Warehouse, context: ReportingContext, lines: str = "forecast_extract"
) -> WriteResult:
    """Overwrite the KPI table's forecast rows with those built from the table named ``lines``."""
    results_table = warehouse.table("kpi_results")
    codes = warehouse.read("master_codes")
    forecast = working_forecast(
        warehouse.read(lines), codes, results_table.read(), context
    )
    return results_table.replace_slice(forecast, {"sources": [FORECAST_SOURCE]})


def forecast_load(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    context: ReportingContext = CURRENT_CLOSE,
) -> DataFrame:
    """Publish the working forecast and return the full KPI table.

    On failure, the error is logged and re-raised, and the table is left unchanged.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    warehouse.run("forecast_load", publish_forecast, context)
    return warehouse.read("kpi_results")


def _read_additive_results(spark: SparkSession, data_dir: str) -> DataFrame:
    results = read_table(spark, data_dir, "kpi_results")
    return results.filter(F.col("type_of_calc") == "VAL").drop("calc_name")


def period_to_date(
    spark: SparkSession, data_dir: str, *, context: ReportingContext = CURRENT_CLOSE
) -> DataFrame:
    """Recompute year-to-month and year-to-quarter rows for every published additive series."""
    return to_date_totals(
        _read_additive_results(spark, data_dir), context.month, context.quarter
    )


def signed_unit_remap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up published amounts to synthetic market units, such as a region minus a carve-out."""
    members = _get_unit_members(read_table(spark, data_dir, "master_codes"))
    return build_synthetic_units(_read_additive_results(spark, data_dir), members)


def splice_actuals(
    spark: SparkSession, data_dir: str, *, context: ReportingContext = CURRENT_CLOSE
) -> DataFrame:
    """Return the published forecast's quarter and year rows, using actuals for closed quarters."""
    results = read_table(spark, data_dir, "kpi_results")
    scenario = scenario_name(context.active_forecast)
    return splice_forecast(get_published_forecast(results), results, scenario, context)


def forecast_quarter_merge(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    context: ReportingContext = CURRENT_CLOSE,
) -> DataFrame:
    """Write the published forecast with actuals merged in, reporting each row's merge action."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    results = warehouse.read("kpi_results")
    forecast = get_published_forecast(results)
    spliced = splice_forecast(
        forecast, results, scenario_name(context.active_forecast), context
    )
    merged = merge_quarters(forecast, spliced)
    return (
        warehouse.table("merged_forecast")
        .replace(merged, audit_columns=[MERGE_ACTION_COLUMN])
        .rows
    )
