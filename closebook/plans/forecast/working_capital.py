"""Compute days sales outstanding (DSO) and days payables outstanding (DPO) for a forecast."""

from collections.abc import Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.context import CURRENT_CLOSE, ReportingContext
from closebook.functions.amounts import MILLION
from closebook.operators.countback import with_countback_days
from closebook.operators.keyed import lookup
from closebook.operators.merge import assign_where
from closebook.operators.reshape import explode_variants, pivot_max
from closebook.plans.forecast.load import get_published_forecast
from closebook.plans.forecast.normalize import (
    FORECAST_SOURCE,
    PERIOD_DAYS,
    normalize_forecast,
)
from closebook.sources.codes import ACTUAL_SALES, FORECAST_SALES, get_code_list
from closebook.sources.scratch import materialize
from closebook.sources.warehouse import Warehouse, read_table

# KPI codes that the countback reads and writes. The spelling matches the warehouse.
DISCOUNT = "DSO_Discount"
RECEIVABLES = "DSO_Recivables"
COST, PAYABLES = "DPO_Adj_Cos", "DPO_Recivables"
DAYS_SALES = "Division DSO-DSO-"
DAYS_PAYABLES = "REP_DPO"
INPUT_KPIS = {
    DAYS_SALES: (FORECAST_SALES, DISCOUNT, RECEIVABLES),
    DAYS_PAYABLES: (COST, PAYABLES),
}

SERIES_KEY = ["oru", "mru", "type_period"]
TIME_COLUMNS = ["fiscal_year", "period_no"]
PERIOD_KEY = ["type_period", *TIME_COLUMNS]


def _filter_months_and_quarters(facts: DataFrame) -> DataFrame:
    return facts.filter(F.col("type_period").isin("ITM", "ITQ")).dropna(
        subset=TIME_COLUMNS
    )


def get_period_lengths(forecast: DataFrame) -> DataFrame:
    """Return the ``days`` in each period. Every unit reports a value, so the mode is used."""
    period_days = _filter_months_and_quarters(forecast).filter(
        F.col("code") == PERIOD_DAYS
    )
    value_counts = (
        period_days.dropna(subset=["amount"]).groupBy(*PERIOD_KEY, "amount").count()
    )
    return value_counts.groupBy(*PERIOD_KEY).agg(
        F.max(F.struct("count", "amount"))["amount"].alias("days")
    )


def _is_prior_year_sales(context: ReportingContext) -> Column:
    return (
        (F.col("code") == ACTUAL_SALES)
        & (F.col("data_type") == "ACTUAL")
        & (F.col("fiscal_year") == context.calendar.load_year - 1)
    )


def union_prior_year_sales(
    forecast: DataFrame, results: DataFrame, context: ReportingContext
) -> DataFrame:
    """Append the prior-year actual sales needed to count back from the forecast's first periods."""
    prior_year_sales = results.filter(_is_prior_year_sales(context)).select(
        *forecast.columns
    )
    return forecast.unionByName(
        prior_year_sales.withColumn("code", F.lit(FORECAST_SALES))
    )


def _get_published_with_prior_year_sales(
    results: DataFrame, context: ReportingContext
) -> DataFrame:
    """Read the published forecast and prior-year sales in one scan; rows in both appear twice."""
    is_published = F.col("sources") == FORECAST_SOURCE
    is_prior_year = _is_prior_year_sales(context)
    sales_variant = F.when(is_prior_year, F.struct(F.lit(FORECAST_SALES).alias("code")))
    is_input_kpi = F.col("code").isin(
        PERIOD_DAYS, ACTUAL_SALES, *INPUT_KPIS[DAYS_SALES]
    )
    variants = [F.when(is_published, F.struct("code")), sales_variant]
    return explode_variants(
        results.filter(is_input_kpi & (is_published | is_prior_year)), variants
    )


def _filter_lines_by_kpis(
    kpis: Sequence[str], lines: DataFrame, codes: DataFrame
) -> DataFrame:
    """Return the lines whose plan item maps to any of the given KPIs."""
    items = get_code_list(
        codes.filter(F.col("mapped_to").isin(kpis)), "forecast_kpi", plan_item="code"
    )
    return lines.join(items, "plan_item", "left_semi")


def build_countback_inputs(facts: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Return ``balance``, ``flow`` and ``days`` for each ``measure``, EUR series and period.

    DSO compares receivables with gross sales; DPO compares the absolute values of payables and
    cost. Periods with no flow or no period length are dropped.
    """
    kpis = [kpi for measure in measures for kpi in INPUT_KPIS[measure]]
    code, amount = F.col("code"), F.col("amount")
    eur_facts = (
        _filter_months_and_quarters(facts)
        .filter(code.isin(kpis) & (F.col("currency") == "EUR"))
        .transform(assign_where, code.isin(COST, PAYABLES), {"amount": F.abs(amount)})
    )
    pivoted = pivot_max(
        eur_facts, [*SERIES_KEY, *TIME_COLUMNS], {kpi: code == kpi for kpi in kpis}
    )

    def build_measure_struct(measure: str, balance_col: str, flow: Column) -> Column:
        return F.struct(
            F.lit(measure).alias("measure"),
            F.col(balance_col).alias("balance"),
            flow.alias("flow"),
        )

    measure_inputs = {
        DAYS_SALES: (RECEIVABLES, F.col(FORECAST_SALES) - F.zeroifnull(DISCOUNT)),
        DAYS_PAYABLES: (PAYABLES, F.col(COST)),
    }
    exploded = explode_variants(
        pivoted,
        [
            build_measure_struct(measure, *measure_inputs[measure])
            for measure in measures
        ],
    )
    rows_with_flow = exploded.drop(*kpis).dropna(subset=["flow"])
    return lookup(rows_with_flow, get_period_lengths(facts), PERIOD_KEY, "inner")


def compute_days_outstanding(
    facts: DataFrame, measures: Sequence[str], context: ReportingContext
) -> DataFrame:
    """Compute the countback for the load year. Earlier years are used as input but not returned."""
    countback = with_countback_days(
        build_countback_inputs(facts, measures), ["measure", *SERIES_KEY], TIME_COLUMNS
    )
    return countback.filter(F.col("fiscal_year") == context.calendar.load_year)


def _to_kpi_rows(countback: DataFrame, context: ReportingContext) -> DataFrame:
    is_dso = F.col("measure") == DAYS_SALES
    days = F.when(is_dso, F.col("prorated_days")).otherwise(F.col("whole_days"))
    return countback.select(
        F.col("measure").alias("code"),
        "oru",
        "mru",
        *TIME_COLUMNS,
        "type_period",
        F.lit(FORECAST_SOURCE).alias("sources"),
        F.lit(context.working_forecast).alias("data_type"),
        F.lit("EUR").alias("currency"),
        F.lit("VAL").alias("type_of_calc"),
        F.when(is_dso, "MANUAL").otherwise(DAYS_PAYABLES).alias("calc_name"),
        (days * MILLION).alias("amount"),
    )


def dso_countback(
    spark: SparkSession, data_dir: str, *, context: ReportingContext = CURRENT_CLOSE
) -> DataFrame:
    """Compute DSO: the number of days of recent gross sales covered by published receivables."""
    facts = _get_published_with_prior_year_sales(
        read_table(spark, data_dir, "kpi_results"), context
    )
    countback = compute_days_outstanding(facts, [DAYS_SALES], context)
    return countback.select(
        *SERIES_KEY, *TIME_COLUMNS, F.col("prorated_days").alias("dso")
    )


def dpo_countback(
    spark: SparkSession, data_dir: str, *, context: ReportingContext = CURRENT_CLOSE
) -> DataFrame:
    """Compute DPO: the number of days of cost covered by payables, counting whole periods only."""
    facts = get_published_forecast(read_table(spark, data_dir, "kpi_results"))
    countback = compute_days_outstanding(facts, [DAYS_PAYABLES], context)
    return countback.select(
        *SERIES_KEY, *TIME_COLUMNS, F.col("whole_days").alias("dpo")
    )


def working_capital_days_load(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    context: ReportingContext = CURRENT_CLOSE,
) -> DataFrame:
    """Publish DSO and DPO for the working forecast, overwriting those from any previous run.

    Days are multiplied by one million because reports show every amount in millions. The rows are
    written under the forecast source, so run this after ``forecast_load``, which overwrites it.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    with warehouse.log.step("working_capital_days_load") as step:
        results_table = warehouse.table("kpi_results")
        lines = warehouse.read("forecast_extract")
        codes = warehouse.read("master_codes")
        kpis = [PERIOD_DAYS, *chain(*INPUT_KPIS.values())]
        forecast = normalize_forecast(
            _filter_lines_by_kpis(kpis, lines, codes), codes, context
        )
        forecast = materialize(forecast.filter(F.col("code").isin(kpis)))
        facts = union_prior_year_sales(forecast, results_table.read(), context)
        countback = compute_days_outstanding(
            facts, [DAYS_SALES, DAYS_PAYABLES], context
        )
        slice_filter = {
            "sources": [FORECAST_SOURCE],
            "code": [DAYS_SALES, DAYS_PAYABLES],
        }
        # The table rounds amounts to six decimals, so materialize the unrounded rows to return.
        kpi_rows = materialize(_to_kpi_rows(countback, context))
        step.rows_written = results_table.replace_slice(kpi_rows, slice_filter).count
    return kpi_rows
