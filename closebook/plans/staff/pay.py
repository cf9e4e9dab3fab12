"""Salary benchmarks for the pay review."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.context import CURRENT_CLOSE, ReportingContext
from closebook.operators.effects import cross_fit_effects
from closebook.plans.staff.history import is_employed_on, get_staff_as_of
from closebook.sources.warehouse import read_table

# The relative rank error of each quartile is at most 1 / QUARTILE_ACCURACY.
QUARTILE_ACCURACY = 1000
POSITION_KEY = ["grade_code", "country_code", "job_code"]


def approx_salary_bands(
    spark: SparkSession, data_dir: str, *, context: ReportingContext = CURRENT_CLOSE
) -> DataFrame:
    """Estimate salary quartiles per grade and country at the close, using bounded-size sketches."""
    band_key = ["grade_code", "country_code"]
    as_of_date = context.month_end
    history = read_table(spark, data_dir, "employee_history")
    quartiles = F.percentile_approx(
        "annual_salary", [0.25, 0.5, 0.75], QUARTILE_ACCURACY
    )
    return (
        get_staff_as_of(
            history, as_of_date, *band_key, "annual_salary", "termination_date"
        )
        .filter(F.col("annual_salary").isNotNull() & is_employed_on(as_of_date))
        .groupBy(*band_key)
        .agg(
            F.count("*").alias("employees"),
            *[
                quartiles[index].alias(name)
                for index, name in enumerate(["p25", "p50", "p75"])
            ],
        )
    )


def predict_salaries(staff: DataFrame) -> DataFrame:
    """Return each employee's actual salary and that predicted by grade, country, job and hire year.

    Each feature has a multiplicative effect on salary. The effects are cross-fitted, so an
    employee's own salary is excluded from their prediction and an outlier cannot bias its own
    benchmark.
    """
    paid_staff = staff.filter(F.col("annual_salary") > 0).withColumn(
        "hire_year", F.year("hire_date")
    )
    fitted = cross_fit_effects(
        paid_staff,
        "employee_code",
        F.log("annual_salary"),
        [*POSITION_KEY, "hire_year"],
    )
    return fitted.select(
        "employee_code", "annual_salary", F.exp("fitted").alias("expected_salary")
    )


def salary_benchmark_model(
    spark: SparkSession, data_dir: str, *, context: ReportingContext = CURRENT_CLOSE
) -> DataFrame:
    """Predict the salary of every paid employee at the close, so a pay review can spot outliers."""
    history = read_table(spark, data_dir, "employee_history")
    staff = get_staff_as_of(
        history, context.month_end, *POSITION_KEY, "hire_date", "annual_salary"
    )
    return predict_salaries(staff)
