"""Trigger the monthly loads automatically when the readiness checks pass."""

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.context import CURRENT_CLOSE, ReportingContext
from closebook.plans.refresh.gate import refresh_ready_warehouses
from closebook.plans.refresh.monthly import FULL_REFRESH_STEP, full_refresh
from closebook.sources.claims import LeaseHeldError
from closebook.sources.warehouse import Warehouse


def run_gated_refresh(
    signals_df: DataFrame,
    upstream: str,
    warehouse: Warehouse,
    context: ReportingContext = CURRENT_CLOSE,
) -> DataFrame:
    """Run ``full_refresh`` once if any warehouse is ready, and return the outcome per warehouse.

    While another refresh of the same tables is running, ready warehouses report ``LOAD_NOT_IDLE``.
    If that refresh was killed, the first call after its lease expires resumes it.
    """
    rows_by_step = {}

    def refresh(_: DataFrame) -> None:
        with suppress(LeaseHeldError):
            options = dict(output_dir=warehouse.output_dir, user=warehouse.log.user)
            audit_df = full_refresh(
                warehouse.spark, warehouse.data_dir, context=context, **options
            )
            rows_by_step.update(audit_df.select("step_name", "rows_written").collect())

    gate_states_df = refresh_ready_warehouses(signals_df, upstream, refresh)
    is_refreshed = F.col("start_refresh") & bool(rows_by_step)
    outcome = (
        F.when(is_refreshed, "REFRESHED")
        .when(~F.col("upstream_last"), "UPSTREAM_NOT_LAST")
        .when(~F.col("flag_active"), "FLAG_OFF")
        .otherwise("LOAD_NOT_IDLE")
    )
    total_rows = rows_by_step.pop(FULL_REFRESH_STEP, 0)
    return gate_states_df.select(
        "warehouse_id",
        outcome.alias("outcome"),
        F.when(is_refreshed, len(rows_by_step)).otherwise(0).alias("steps_completed"),
        F.when(is_refreshed, total_rows)
        .otherwise(0)
        .cast("long")
        .alias("rows_written"),
    )


def refresh_when_due(
    spark: SparkSession,
    data_dir: str,
    *,
    upstream: str,
    signals: str = "refresh_signals",
    output_dir: str | None = None,
    context: ReportingContext = CURRENT_CLOSE,
) -> DataFrame:
    """Run the monthly loads if ``upstream`` finished last, the flag is on and no load is running."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    return run_gated_refresh(warehouse.read(signals), upstream, warehouse, context)
