"""Standard views of the published KPI table."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from closebook.context import CURRENT_CLOSE, ReportingContext
from closebook.functions.amounts import TOTAL, safe_divide
from closebook.functions.periods import (
    month_end,
    month_label,
    quarter_label,
    month_to_quarter,
    derive_working_calendar,
)
from closebook.functions.text import map_values
from closebook.operators.reshape import pivot_max
from closebook.plans.forecast.normalize import scenario_name
from closebook.sources.codes import ACTUAL_SALES, FORECAST_CODE_ALIASES
from closebook.sources.warehouse import read_table


def _filter_months(results: DataFrame, last: int = 12) -> DataFrame:
    return results.filter(
        (F.col("type_period") == "ITM") & F.col("period_no").between(1, last)
    )


def monthly_sales(results: DataFrame) -> DataFrame:
    """Return actual EUR sales per unit pair and month, deduplicated by taking the maximum."""
    key_cols = ["oru", "mru", "fiscal_year", "period_no"]
    is_sales = (F.col("code") == ACTUAL_SALES) & (F.col("data_type") == "ACTUAL")
    return (
        _filter_months(results)
        .filter(is_sales & (F.col("currency") == "EUR"))
        .dropna(subset=[*key_cols, "amount"])
        .groupBy(*key_cols)
        .agg(F.max("amount").alias("amount"))
    )


def trailing_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly actual sales with lagged values and rolling sums, skipping missing months."""
    # There is one row per month, so the number of months bounds each window partition.
    series_window = Window.partitionBy("oru", "mru").orderBy("fiscal_year", "period_no")
    return monthly_sales(read_table(spark, data_dir, "kpi_results")).withColumns(
        {
            "previous_amount": F.lag("amount").over(series_window),
            "amount_6_back": F.lag("amount", 6).over(series_window),
            "sum_3": F.sum("amount").over(series_window.rowsBetween(-2, 0)).cast(TOTAL),
            "sum_7": F.sum("amount").over(series_window.rowsBetween(-6, 0)).cast(TOTAL),
        }
    )


def actual_plan_variance(
    spark: SparkSession, data_dir: str, *, context: ReportingContext = CURRENT_CLOSE
) -> DataFrame:
    """Pivot actual, plan and forecast for the year's closed months and add the variance to plan."""
    scenarios = {
        "actual_amount": "ACTUAL",
        "plan_amount": "AOP",
        "forecast_amount": scenario_name(context.active_forecast),
    }
    monthly_results = (
        _filter_months(read_table(spark, data_dir, "kpi_results"), last=context.month)
        .filter(
            (F.col("type_of_calc") == "VAL") & (F.col("fiscal_year") == context.year)
        )
        .filter(F.col("data_type").isin(*scenarios.values()))
        .withColumn(
            "code", map_values(F.col("code"), FORECAST_CODE_ALIASES, F.col("code"))
        )
    )
    pivot_conditions = {
        name: F.col("data_type") == scenario for name, scenario in scenarios.items()
    }
    variance = F.col("actual_amount") - F.col("plan_amount")
    return pivot_max(
        monthly_results,
        ["code", "oru", "mru", "currency", "period_no"],
        pivot_conditions,
    ).withColumns(
        {
            "plan_gap": variance.cast(TOTAL),
            "plan_gap_rate": safe_divide(variance, F.abs("plan_amount")),
        }
    )


def reporting_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the working period, plan currency and labels for each month in the KPI table."""
    year = F.col("fiscal_year")
    month = F.col("period_no")
    working_calendar = derive_working_calendar(year, month, month_to_quarter(month))
    return (
        _filter_months(read_table(spark, data_dir, "kpi_results"))
        .filter(year.between(1900, 2999))
        .select(year, month)
        .distinct()
        .select(
            year.alias("rep_year"),
            month.alias("rep_month"),
            month_to_quarter(month).alias("rep_quarter"),
            *[value.alias(name) for name, value in working_calendar._asdict().items()],
            month_end(year, month).alias("month_end"),
            month_label(month).alias("month_label"),
            quarter_label(month).alias("quarter_label"),
        )
    )
