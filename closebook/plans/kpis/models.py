"""Baseline sales forecast: one log-linear regression per series, fitted in Spark SQL."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.context import CURRENT_CLOSE, ReportingContext
from closebook.functions.amounts import deterministic_sum
from closebook.plans.kpis.analysis import monthly_sales
from closebook.sources.warehouse import read_table

TRAINING_YEARS = 3
MIN_TRAINING_MONTHS = 12


def _compute_monthly_moments(sales_df: DataFrame, year: int) -> DataFrame:
    """Compute the moments of log sales (y) and year offset (x) per series and calendar month."""
    year_offset = F.col("fiscal_year") - year
    amount = F.col("amount")
    is_training = year_offset < 0
    x = F.when(is_training & (amount > 0), year_offset)
    y = F.when(is_training & (amount > 0), F.log(amount))
    n_samples = F.count(x)
    mean_x = F.try_divide(F.sum(x), n_samples)
    mean_y = F.try_divide(deterministic_sum(y), n_samples)
    return (
        sales_df.filter(F.col("fiscal_year").between(year - TRAINING_YEARS, year))
        # Repartition by series so that this aggregation and the next share one shuffle.
        .repartition("oru", "mru")
        .groupBy("oru", "mru", "period_no")
        .agg(
            F.count_if(is_training).alias("trained"),
            F.sum(F.when(is_training, amount)).alias("trained_sum"),
            mean_x.alias("mean_x"),
            mean_y.alias("mean_y"),
            (F.sum(x * x) - n_samples * mean_x * mean_x).alias("xx"),
            (deterministic_sum(x * y) - n_samples * mean_x * mean_y).alias("xy"),
            F.max(F.when(~is_training, amount)).alias("actual"),
        )
    )


def predict_sales_baseline(sales_df: DataFrame, context: ReportingContext) -> DataFrame:
    """Predict sales for the reporting year's closed months from the previous three years.

    Log sales are fitted per series by least squares, with one intercept per calendar month and a
    shared yearly trend. Months without positive sales are credit notes or gaps, so they are
    excluded from the fit.
    """
    month_entry = F.struct("period_no", F.struct("mean_x", "mean_y", "actual"))
    models_df = (
        _compute_monthly_moments(sales_df, context.year)
        .groupBy("oru", "mru")
        .agg(
            F.sum("trained").alias("trained"),
            F.try_divide(F.sum("trained_sum"), F.sum("trained"))
            .cast("double")
            .alias("plain_mean"),
            F.try_divide(
                deterministic_sum(F.col("xy")), deterministic_sum(F.col("xx"))
            ).alias("growth"),
            F.median("mean_x").alias("usual_x"),
            F.median("mean_y").alias("usual_y"),
            F.map_from_entries(F.collect_list(month_entry)).alias("months"),
        )
        .filter(F.col("trained") >= MIN_TRAINING_MONTHS)
    )
    month_stats = F.try_element_at("months", F.col("period_no"))
    log_level = F.coalesce(month_stats["mean_y"], "usual_y")
    horizon_years = -F.coalesce(month_stats["mean_x"], "usual_x")
    predicted = F.coalesce(
        F.exp(log_level + F.zeroifnull("growth") * horizon_years), "plain_mean"
    )
    closed_months = F.explode(F.sequence(F.lit(1), F.lit(context.month)))
    return models_df.withColumn("period_no", closed_months).select(
        "oru",
        "mru",
        "period_no",
        month_stats["actual"].alias("actual_amount"),
        predicted.alias("predicted"),
    )


def sales_baseline_model(
    spark: SparkSession, data_dir: str, *, context: ReportingContext = CURRENT_CLOSE
) -> DataFrame:
    """Return baseline sales predictions and this year's actuals per market and product unit."""
    return predict_sales_baseline(
        monthly_sales(read_table(spark, data_dir, "kpi_results")), context
    )
