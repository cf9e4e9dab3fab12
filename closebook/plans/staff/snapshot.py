"""Derive the eligible employees of each open pay review process from employee history."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.operators.checks import has_multiple_values
from closebook.operators.intervals import point_in_time_join
from closebook.plans.staff.history import is_employed_on
from closebook.sources.warehouse import read_table

# The status of a permanently closed process.
ARCHIVED_STATUS = 3
GRID_KEY = ["process_id", "employee_code"]
CONFLICTS_COLUMN = "disputed_columns"
# Grid defaults used when history has no country or number of pay months.
PAY_DEFAULTS = {"country_code": "", "nb_of_months": 12}


def filter_open_processes(
    processes: DataFrame, scope: str | None = None, process_id: int | None = None
) -> DataFrame:
    """Return the non-archived processes, optionally filtered by scope code and process id."""
    filtered = processes.filter(F.col("status_id") != ARCHIVED_STATUS)
    for column, value in {"scope_code": scope, "process_id": process_id}.items():
        if value is not None:
            filtered = filtered.filter(F.col(column) == value)
    return filtered


def _join_versions_at_cutoff(
    processes: DataFrame, history: DataFrame, cutoff_column: str
) -> DataFrame:
    """Join each process to the employee versions valid in its companies on its cutoff date."""
    process_companies = processes.withColumn(
        "company_code", F.explode(F.array_distinct("company_codes"))
    )
    return point_in_time_join(
        process_companies, history, ["company_code"], cutoff_column
    )


def get_employed_versions(processes: DataFrame, history: DataFrame) -> DataFrame:
    """Return the versions of staff employed with a non-null status at the eligibility cutoff.

    Each version includes its ratings for the process year.
    """
    process_year_ratings = F.filter(
        "ratings", lambda rating: rating["rating_year"] == F.col("process_year")
    )
    return (
        _join_versions_at_cutoff(processes, history, "eligibility_cutoff")
        .filter(
            F.col("status_code").isNotNull()
            & is_employed_on(F.col("eligibility_cutoff"))
        )
        .withColumn("rating", F.explode_outer(process_year_ratings))
        .select(
            *GRID_KEY,
            "scope_id",
            "payee_id",
            "status_code",
            "job_code",
            "rating.performance",
            "rating.talent",
        )
    )


def _get_pay_at_cutoff(processes: DataFrame, history: DataFrame) -> DataFrame:
    return (
        _join_versions_at_cutoff(processes, history, "data_cutoff")
        .select(*GRID_KEY, "country_code", "annual_salary", "nb_of_months")
        .fillna(PAY_DEFAULTS)
    )


def build_eligibility_snapshot(processes: DataFrame, history: DataFrame) -> DataFrame:
    """Return the eligible employees with their pay as of the data cutoff.

    A process and employee have multiple rows only if overlapping versions or ratings conflict.
    Both sides are deduplicated before the join, so duplicate versions do not cause fan-out.
    """
    eligible = get_employed_versions(processes, history).distinct()
    pay = _get_pay_at_cutoff(processes, history).distinct()
    return eligible.join(pay, GRID_KEY, "left").fillna(PAY_DEFAULTS)


def deduplicate_with_conflicts(
    versions: DataFrame, conflicts_column: str = CONFLICTS_COLUMN
) -> DataFrame:
    """Return one row per key, listing conflicting columns in ``conflicts_column`` (null if none)."""
    value_columns = versions.drop(*GRID_KEY).columns
    conflicts = _concat_names(
        *[F.when(has_multiple_values(name), name) for name in value_columns]
    ).alias(conflicts_column)
    return versions.groupBy(*GRID_KEY).agg(
        *[F.min(name).alias(name) for name in value_columns], conflicts
    )


def _concat_names(*names: Column | str) -> Column:
    return F.nullif(F.concat_ws(",", *names), F.lit(""))


def population(processes: DataFrame, history: DataFrame) -> DataFrame:
    """Return the snapshot with one row per key and any conflicts listed in ``disputed_columns``.

    Deduplicating before the join means that an employee with many conflicting versions produces
    one row instead of every combination of them.
    """
    eligible = deduplicate_with_conflicts(get_employed_versions(processes, history))
    pay = deduplicate_with_conflicts(
        _get_pay_at_cutoff(processes, history), "disputed_pay"
    )
    return (
        eligible.join(pay, GRID_KEY, "left")
        .fillna(PAY_DEFAULTS)
        .withColumn(CONFLICTS_COLUMN, _concat_names(CONFLICTS_COLUMN, "disputed_pay"))
        .drop("disputed_pay")
    )


def select_conflicts(deduplicated: DataFrame) -> DataFrame:
    """Return the keys that have conflicts, with their ``disputed_columns``."""
    return deduplicated.select(*GRID_KEY, CONFLICTS_COLUMN).dropna(
        subset=[CONFLICTS_COLUMN]
    )


def eligibility_snapshot(
    spark: SparkSession,
    data_dir: str,
    *,
    scope: str | None = None,
    process_id: int | None = None
) -> DataFrame:
    """Return the employees eligible in each open pay review, with their pay data."""
    processes = filter_open_processes(
        read_table(spark, data_dir, "merit_processes"), scope, process_id
    )
    return build_eligibility_snapshot(
        processes, read_table(spark, data_dir, "employee_history")
    )


def eligibility_ambiguities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys that a sync must skip, with their conflicting columns."""
    processes = filter_open_processes(read_table(spark, data_dir, "merit_processes"))
    return select_conflicts(
        population(processes, read_table(spark, data_dir, "employee_history"))
    )
