"""Maintain one current row per employee from the employee history stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.context import CURRENT_CLOSE, ReportingContext
from closebook.operators.keyed import latest_per_key
from closebook.sources.warehouse import Warehouse
from closebook.streaming.upsert import (
    CATCH_UP_POLLING,
    Polling,
    upsert_streaming_aggregate,
)

RETAINED_COLUMNS = [
    "version_id",
    "start_date",
    "company_code",
    "manager_code",
    "status_code",
    "annual_salary",
]


def stream_employee_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    context: ReportingContext = CURRENT_CLOSE,
    polling: Polling = CATCH_UP_POLLING,
) -> DataFrame:
    """Upsert each employee's latest version as of the month-end close.

    A late-arriving older version never replaces a newer one. Each close has its own table and
    checkpoint, since a stream never rereads the rows it has filtered out.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    polling = polling.following(warehouse, "employee_history")
    effective_df = (
        polling.read(warehouse, "employee_history")
        .filter(F.col("start_date") <= context.month_end)
        .select("employee_code", *RETAINED_COLUMNS)
    )
    latest_df = latest_per_key(
        effective_df,
        ["employee_code"],
        ["start_date", "version_id"],
        versions_seen=F.count("*"),
    )
    table_name = f"employees_{context.month_end:%Y_%m}"
    return upsert_streaming_aggregate(
        latest_df, ["employee_code"], "employee_code", warehouse, table_name, polling
    )
