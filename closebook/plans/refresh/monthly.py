"""Entry point that runs all loads of a monthly close in order."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.context import CURRENT_CLOSE, ReportingContext
from closebook.plans.forecast.load import publish_forecast
from closebook.plans.kpis.accuracy import publish_accuracy
from closebook.plans.kpis.growth import publish_growth
from closebook.plans.kpis.scenarios import publish_scenarios
from closebook.plans.reports.traffic_lights import publish_lights
from closebook.sources.claims import Lease
from closebook.sources.runlog import COMPLETED, RunLog
from closebook.sources.warehouse import Load, Warehouse

FULL_REFRESH_STEP = "TOTAL"
REFRESH_LEASE_SECONDS = 300.0
STEPS: dict[str, Load] = {
    "forecast_load": publish_forecast,
    "growth_kpi_load": publish_growth,
    "forecast_accuracy_load": publish_accuracy,
    "scenario_rollup_load": publish_scenarios,
    "traffic_light_load": publish_lights,
}


def create_refresh_lease(warehouse: Warehouse) -> Lease:
    """Create the lease that a refresh holds on a warehouse's reporting tables."""
    lease_dir = f"{warehouse.output_dir}/refresh_claims"
    return Lease(warehouse.spark, lease_dir, warehouse.log.user, REFRESH_LEASE_SECONDS)


def _get_completed_steps(log: RunLog) -> dict[str, int]:
    """Return the row count of each step completed by an interrupted refresh of the same close."""
    latest_runs = (
        log.completed()
        .groupBy("step_name")
        .agg(F.max(F.unix_micros("ended_at")), F.max_by("rows_written", "ended_at"))
        .collect()
    )
    last_refresh_at = max(
        (ended_at for name, ended_at, _ in latest_runs if name == FULL_REFRESH_STEP),
        default=0,
    )
    return {
        name: row_count
        for name, ended_at, row_count in latest_runs
        if ended_at > last_refresh_at
    }


def full_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    context: ReportingContext = CURRENT_CLOSE,
    user: str | None = None,
) -> DataFrame:
    """Run the monthly loads and return an audit of the row counts per step and in total.

    If a step fails, the failure is logged, the error is raised and later steps do not run. A rerun
    resumes after the last completed step. Each step is atomic and replaces the rows from its
    earlier runs, so an interruption never creates duplicates.

    A refresh holds a lease on its ``output_dir``, and a concurrent one raises ``LeaseHeldError``
    before doing any work. The lease of a killed refresh expires after five minutes.
    """
    warehouse = Warehouse(
        spark, data_dir, output_dir, user, run_id=f"refresh {context}"
    )
    with create_refresh_lease(warehouse) as lease, warehouse.log.step(
        FULL_REFRESH_STEP
    ) as refresh_step:
        rows_by_step = _get_completed_steps(warehouse.log)
        for name, load in STEPS.items():
            if name not in rows_by_step:
                lease.confirm()
                rows_by_step[name] = warehouse.run(name, load, context).count
        rows_by_step[FULL_REFRESH_STEP] = refresh_step.rows_written = sum(
            rows_by_step.values()
        )
    audit_records = [
        {
            "step_no": step_no,
            "step_name": name,
            "run_status": COMPLETED,
            "rows_written": rows_by_step[name],
        }
        for step_no, name in enumerate([FULL_REFRESH_STEP, *STEPS])
    ]
    schema = "step_no int, step_name string, run_status string, rows_written bigint"
    return spark.createDataFrame(pa.Table.from_pylist(audit_records), schema)
