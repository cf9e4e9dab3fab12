"""Revision and sales growth analysis of the staged forecast before it is published."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.context import CURRENT_CLOSE, ReportingContext
from closebook.functions.amounts import TOTAL, safe_divide, total
from closebook.plans.forecast.load import get_published_forecast
from closebook.plans.forecast.normalize import (
    COMPARABLE_SALES,
    COMPARABLE_SALES_LAST_YEAR,
    GROUPING_ORDER,
    map_to_kpi_lines,
)
from closebook.sources.warehouse import read_table

REVISION_KEY = [
    "code",
    "oru",
    "mru",
    "fiscal_year",
    "period_no",
    "type_period",
    "currency",
]


def diff_forecasts(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the month, quarter and year amounts added, dropped or changed between two forecasts.

    Both sides are unioned and aggregated once, which avoids an outer join and matches null keys.
    """
    is_new, amount = F.col("is_new"), F.col("amount")
    comparison_df = (
        old_df.withColumn("is_new", F.lit(False))
        .unionByName(new_df.withColumn("is_new", F.lit(True)))
        .filter(F.col("type_period").isin("ITM", "ITQ", "FY"))
        .groupBy(*GROUPING_ORDER)
        .agg(
            F.when(F.every(is_new), "ADDED")
            .when(~F.some(is_new), "DROPPED")
            .otherwise("CHANGED")
            .alias("change_kind"),
            total(F.when(~is_new, amount)).alias("old_amount"),
            total(F.when(is_new, amount)).alias("new_amount"),
        )
        .select(*REVISION_KEY, "change_kind", "old_amount", "new_amount")
    )
    old_amount = F.col("old_amount")
    new_amount = F.col("new_amount")
    is_different = (F.col("change_kind") != "CHANGED") | ~old_amount.eqNullSafe(
        new_amount
    )
    return comparison_df.filter(is_different).withColumn(
        "difference", (new_amount - old_amount).cast(TOTAL)
    )


def compute_sales_growth(forecast: DataFrame) -> DataFrame:
    """Compute sales growth at plan rates per market unit and period, for products sold in both years."""
    codes_by_year = {"current": COMPARABLE_SALES, "prior": COMPARABLE_SALES_LAST_YEAR}
    group_keys = ["oru", "type_period", "period_no"]
    sales = forecast.filter(F.col("code").isin(*codes_by_year.values())).dropna(
        subset=["type_period"]
    )
    sum_exprs = [
        F.sum(F.when(F.col("code") == code, F.col("amount"))).alias(year)
        for year, code in codes_by_year.items()
    ]
    current_sales = total("current")
    prior_sales = total("prior")
    return (
        sales.groupBy(*group_keys, "mru")
        .agg(*sum_exprs)
        .dropna(subset=list(codes_by_year))
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("product_count"),
            current_sales.alias("current_sales"),
            prior_sales.alias("prior_sales"),
            safe_divide(current_sales - prior_sales, prior_sales).alias("growth_rate"),
        )
    )


def _read_staged_kpi_lines(
    spark: SparkSession, data_dir: str, context: ReportingContext
) -> DataFrame:
    extract_df = read_table(spark, data_dir, "forecast_extract")
    return map_to_kpi_lines(
        extract_df, read_table(spark, data_dir, "master_codes"), context
    )


def forecast_revision(
    spark: SparkSession, data_dir: str, *, context: ReportingContext = CURRENT_CLOSE
) -> DataFrame:
    """Return the differences between the staged and published forecasts."""
    published_df = get_published_forecast(read_table(spark, data_dir, "kpi_results"))
    return diff_forecasts(
        published_df, _read_staged_kpi_lines(spark, data_dir, context)
    )


def comparable_sales_growth(
    spark: SparkSession, data_dir: str, *, context: ReportingContext = CURRENT_CLOSE
) -> DataFrame:
    """Return the staged forecast's sales growth, excluding currency effects."""
    return compute_sales_growth(_read_staged_kpi_lines(spark, data_dir, context))
