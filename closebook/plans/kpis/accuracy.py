"""Quarterly forecast accuracy and bias for each market unit."""

from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.context import CURRENT_CLOSE, ReportingContext
from closebook.functions.amounts import AMOUNT_TYPE, total
from closebook.functions.logic import literal_columns
from closebook.functions.text import map_values
from closebook.operators.ordered import add_group_rank
from closebook.operators.reshape import explode_variants
from closebook.plans.kpis.growth import GROWTH_SOURCE
from closebook.sources.codes import ALL_PRODUCTS
from closebook.sources.scratch import WriteResult, materialize
from closebook.sources.warehouse import Warehouse, read_table

# Market units that appear under a different code in the ranking.
RANKING_UNIT_OVERRIDES = {"L30023": "L20004"}


def pair_quarterly_sales(wide_df: DataFrame, year: int) -> DataFrame:
    """Return ``actual`` and ``forecast`` sales for each unit, product and quarter.

    The forecast is the one from the quarter's first month. Covers the reporting year, the prior
    year and the quarter before that. Rows missing either value are dropped.
    """
    quarters = [(year - 2, 4), *product((year - 1, year), (1, 2, 3, 4))]
    scenario = F.col("type_data")
    quarter_variants = [
        F.when(
            scenario.isin(
                f"Actual{fiscal_year}", f"FC{fiscal_year}{3 * quarter - 2:03d}"
            ),
            F.struct(
                F.lit(fiscal_year).alias("fiscal_year"),
                F.lit(quarter).alias("period_no"),
                F.col(f"comp_{3 * quarter:02d}").alias("sales"),
            ),
        )
        for fiscal_year, quarter in quarters
    ]
    product_groups = wide_df.filter(
        (F.col("source_system") == "EFR")
        & (F.col("bmc_select") == "BMC")
        & (F.col("csg_bu") == "CSG")
        & (F.col("period_view") == "ITQ")
        & F.col("mru").startswith("BS")
    )
    is_actual = scenario.startswith("Actual")
    return (
        explode_variants(product_groups, quarter_variants)
        .groupBy("oru", "mru", "fiscal_year", "period_no")
        .agg(
            F.sum(F.when(is_actual, F.col("sales"))).alias("actual"),
            F.sum(F.when(~is_actual, F.col("sales"))).alias("forecast"),
        )
        .dropna(subset=["actual", "forecast"])
    )


def build_accuracy_rows(wide_df: DataFrame, year: int) -> DataFrame:
    """Build two KPI rows per unit and quarter: its forecast accuracy and its rank among units.

    Accuracy is ``1 - sum(abs(error)) / sum(forecast)``, so errors cannot cancel out across
    products. It is computed with a single division so that it is rounded only once.
    """
    total_forecast = total("forecast")
    total_abs_error = total(F.abs(F.col("actual") - F.col("forecast")))
    quarter_cols = ["fiscal_year", "period_no"]
    scores = materialize(
        pair_quarterly_sales(wide_df, year)
        .groupBy("oru", *quarter_cols)
        .agg(
            F.try_divide(total_forecast - total_abs_error, total_forecast)
            .cast(AMOUNT_TYPE)
            .alias("accuracy")
        )
    )
    kpi_specs = [
        ("FC_ACCU_HISTORICAL", "PER", F.col("oru"), "accuracy"),
        (
            "FC_ACCU_HISTORICAL_RANK",
            "RANK",
            map_values(F.col("oru"), RANKING_UNIT_OVERRIDES, F.col("oru")),
            "rank",
        ),
    ]
    variants = [
        F.struct(
            F.lit(code).alias("code"),
            F.lit(type_of_calc).alias("type_of_calc"),
            unit.alias("oru"),
            F.col(value_col).cast(AMOUNT_TYPE).alias("amount"),
        )
        for code, type_of_calc, unit, value_col in kpi_specs
    ]
    return (
        explode_variants(
            add_group_rank(scores, quarter_cols, "accuracy", "rank"), variants
        )
        .drop("accuracy", "rank")
        .withColumns(
            literal_columns(
                sources=GROWTH_SOURCE,
                mru=ALL_PRODUCTS,
                type_period="ITQ",
                data_type="NONE",
                currency="NONE",
                calc_name="MANUAL",
            )
        )
    )


def publish_accuracy(warehouse: Warehouse, context: ReportingContext) -> WriteResult:
    """Append accuracy and rank rows to the KPI table, replacing any from the same close."""
    accuracy_rows = build_accuracy_rows(warehouse.read("growth_wide"), context.year)
    return warehouse.table("kpi_results").append_once(
        accuracy_rows, f"accuracy {context}"
    )


def forecast_accuracy_load(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    context: ReportingContext = CURRENT_CLOSE,
) -> DataFrame:
    """Publish each unit's quarterly forecast accuracy and rank, and return those rows."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    return warehouse.run("forecast_accuracy_load", publish_accuracy, context).rows


def forecast_bias_fit(
    spark: SparkSession, data_dir: str, *, context: ReportingContext = CURRENT_CLOSE
) -> DataFrame:
    """Fit each unit's systematic forecast bias and evaluate it on the latest closed quarter.

    ``bias_factor`` is the least-squares slope of actual on forecast, with no intercept, fitted on
    all earlier quarters.
    """
    quarter_index = F.col("fiscal_year") * 4 + F.col("period_no")
    last_closed_index = context.year * 4 + context.month // 3
    is_training = quarter_index < last_closed_index
    is_test = quarter_index == last_closed_index
    actual = F.col("actual")
    forecast = F.col("forecast")
    weight = F.when(is_training, forecast.cast("double"))
    bias_factor = F.coalesce(
        F.try_divide(F.sum(weight * actual), F.sum(weight * forecast)), F.lit(1.0)
    )
    return (
        pair_quarterly_sales(read_table(spark, data_dir, "growth_wide"), context.year)
        .groupBy("oru")
        .agg(
            F.count_if(is_training).alias("training_pairs"),
            F.count_if(is_test).alias("test_pairs"),
            bias_factor.alias("bias_factor"),
            total(F.when(is_test, F.abs(actual - forecast))).alias("raw_error"),
            (bias_factor * F.sum(F.when(is_test, forecast))).alias(
                "corrected_forecast"
            ),
            total(F.when(is_test, actual)).alias("actual_total"),
        )
        .filter(F.col("training_pairs") > 0)
    )
