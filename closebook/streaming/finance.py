"""Streaming jobs that update forecast totals and traffic light scores as data arrives."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.functions.amounts import total
from closebook.functions.logic import any_of
from closebook.functions.periods import MONTH_LABEL_PATTERN, parse_period
from closebook.functions.scoring import traffic_light_score
from closebook.functions.text import full_match
from closebook.operators.reshape import pivot_max
from closebook.plans.forecast.normalize import REPORTING_CURRENCIES
from closebook.plans.reports.traffic_lights import COMPARISON_KEY, get_polarities
from closebook.sources.codes import get_code_list
from closebook.sources.warehouse import Warehouse
from closebook.streaming.upsert import (
    CATCH_UP_POLLING,
    Polling,
    upsert_streaming_aggregate,
)

# The monthly actual vs. forecast comparison code, and the suffixes of its two column labels.
MONTHLY_COMPARISON = "TL_ITM_ACTvsFC"
MONTHLY_COMPARISON_LABELS = {"actual_amount": " Act CY", "forecast_amount": " FC CY"}


def stream_forecast_totals(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    polling: Polling = CATCH_UP_POLLING,
) -> DataFrame:
    """Update monthly KPI totals per market unit as forecast lines arrive."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    polling = polling.following(warehouse, "forecast_extract")
    codes = warehouse.read("master_codes")
    kpi_mapping = get_code_list(
        codes, "forecast_kpi", plan_item="code", code="mapped_to"
    )
    time_label = F.col("time_label")
    keys = ["code", "oru", "currency", "fiscal_year", "period_no"]
    totals = (
        polling.read(warehouse, "forecast_extract")
        .filter(
            F.col("currency").isin(*REPORTING_CURRENCIES)
            & full_match(time_label, MONTH_LABEL_PATTERN)
        )
        .join(kpi_mapping, "plan_item")
        .withColumns(parse_period(time_label)._asdict())
        .groupBy(*keys)
        .agg(
            F.count("*").alias("line_count"),
            total("amount").alias("amount"),
            F.max("exported_at").alias("last_exported_at"),
        )
    )
    return upsert_streaming_aggregate(
        totals, keys, "oru", warehouse, "forecast_totals", polling
    )


def stream_traffic_lights(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    polling: Polling = CATCH_UP_POLLING,
) -> DataFrame:
    """Update the monthly actual vs. forecast traffic light score whenever either amount arrives."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    polling = polling.following(warehouse, "report_cells")
    codes = warehouse.read("master_codes")
    polarities = get_polarities(codes).filter(F.col("comparison") == MONTHLY_COMPARISON)
    pivot_conditions = {
        amount_col: F.col("column_label")
        == F.concat(F.monthname("prompt_date"), F.lit(suffix))
        for amount_col, suffix in MONTHLY_COMPARISON_LABELS.items()
    }
    cells = polling.read(warehouse, "report_cells").filter(
        any_of(pivot_conditions.values())
    )
    keys = [*COMPARISON_KEY, "polarity"]
    score = traffic_light_score(
        F.col("actual_amount"), F.col("forecast_amount"), F.col("polarity")
    )
    scored_df = pivot_max(
        cells.join(polarities, "kpi_key"), keys, pivot_conditions
    ).withColumn("score", score)
    return upsert_streaming_aggregate(
        scored_df, keys, "prompt_date", warehouse, "monthly_lights", polling
    )
