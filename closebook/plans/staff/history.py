"""Point-in-time queries and data quality checks on employee history."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from closebook.context import CURRENT_CLOSE, ReportingContext
from closebook.functions.amounts import safe_divide, total
from closebook.operators.intervals import (
    compact_intervals,
    find_interval_violations,
    is_valid_on,
    get_versions_as_of_days,
)
from closebook.operators.keyed import latest_per_key
from closebook.sources.warehouse import read_table


def is_employed_on(as_of_date: Column | date) -> Column:
    """Return whether the termination date is null, or on or after ``as_of_date``."""
    return F.col("termination_date").isNull() | (
        F.col("termination_date") >= as_of_date
    )


def get_staff_as_of(history: DataFrame, as_of_date: date, *columns: str) -> DataFrame:
    """Return each employee's columns as of a date, using the highest ``version_id`` on overlap."""
    versions = history.filter(is_valid_on(as_of_date)).select(
        "employee_code", "version_id", *columns
    )
    return latest_per_key(versions, ["employee_code"], ["version_id"]).drop(
        "version_id"
    )


def headcount_history(
    spark: SparkSession, data_dir: str, *, context: ReportingContext = CURRENT_CLOSE
) -> DataFrame:
    """Return headcount and payroll per company at every month end of last year and this year."""
    month_ends = [
        ReportingContext.for_month(year, month).month_end
        for year in (context.year - 1, context.year)
        for month in range(1, 13)
    ]
    history = read_table(spark, data_dir, "employee_history")
    return (
        get_versions_as_of_days(history, ["employee_code"], "version_id", month_ends)
        .filter(is_employed_on(F.col("day")) & F.col("status_code").isNotNull())
        .groupBy(F.col("day").alias("month_end"), "company_code")
        .agg(
            F.count("*").alias("headcount"),
            F.count_if(F.col("status_code") == 0).alias("inactive"),
            total("annual_salary").alias("payroll"),
        )
    )


def salary_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every salary change, using the highest ``version_id`` per employee and start date."""
    versions = (
        read_table(spark, data_dir, "employee_history")
        .select("employee_code", "start_date", "version_id", "annual_salary")
        .dropna()
    )
    # Each window partition has one row per start date, so its size is bounded by the date range.
    employee_window = Window.partitionBy("employee_code").orderBy("start_date")
    old_salary = F.col("old_salary")
    new_salary = F.col("new_salary")
    return (
        latest_per_key(versions, ["employee_code", "start_date"], ["version_id"])
        .select(
            "employee_code",
            "start_date",
            F.lag("annual_salary").over(employee_window).alias("old_salary"),
            F.col("annual_salary").alias("new_salary"),
        )
        .filter(new_salary != old_salary)
        .withColumn("change_rate", safe_divide(new_salary, old_salary) - 1)
    )


def history_interval_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invalid, overlapping and non-contiguous versions, which break a point-in-time merge."""
    history = read_table(spark, data_dir, "employee_history")
    return find_interval_violations(history, ["employee_code"], "version_id")


def history_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge an employee's contiguous versions that have the same company, job, grade and salary."""
    group_keys = [
        "employee_code",
        "company_code",
        "job_code",
        "grade_code",
        "annual_salary",
    ]
    return compact_intervals(
        read_table(spark, data_dir, "employee_history"), group_keys
    )
