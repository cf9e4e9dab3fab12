"""Publish the report cells of a new close together with their traffic lights."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.context import CURRENT_CLOSE, ReportingContext
from closebook.functions.amounts import total
from closebook.operators.reshape import conform_to_schema, unpivot_cells
from closebook.plans.reports.delivery import CHART_MEASURES
from closebook.plans.reports.traffic_lights import (
    TRAFFIC_LIGHT_LABEL,
    build_traffic_light_cells,
)
from closebook.sources.schemas import SCHEMAS
from closebook.sources.scratch import WriteResult
from closebook.sources.warehouse import Warehouse


def publish_close(
    warehouse: Warehouse,
    cells: DataFrame,
    context: ReportingContext,
    table: str = "report_cells",
) -> WriteResult:
    """Overwrite the close date's partition of a report table with the cells and traffic lights.

    Both are committed atomically, so readers never see new cells with stale traffic lights. Any
    traffic lights in the input are recomputed. A cell with a different date raises an error and
    leaves the table unchanged. Only the first publish rewrites the delivered files; later ones do
    not touch other dates' partitions.
    """
    report_table = warehouse.table(table, sliced_by="prompt_date")
    with warehouse.log.step("close_publish") as step:
        schema = (
            report_table.base().schema
            or conform_to_schema(cells, SCHEMAS["report_cells"]).schema
        )
        value_cells = conform_to_schema(cells, schema).filter(
            ~F.col("data_type").eqNullSafe(TRAFFIC_LIGHT_LABEL)
        )
        traffic_lights = conform_to_schema(
            build_traffic_light_cells(value_cells, warehouse.read("master_codes")),
            schema,
        )
        report_table.create_if_absent(schema)
        slice_filter = {"prompt_date": [context.month_end.isoformat()]}
        result = report_table.replace_slice(
            value_cells.union(traffic_lights), slice_filter
        )
        step.rows_written = result.count
    return result


def compute_report_totals(cells: DataFrame, charts: DataFrame) -> DataFrame:
    """Return the count and sum of values per close for each chart measure and traffic light."""
    measures = unpivot_cells(charts, ["prompt_date"], list(CHART_MEASURES), "item")
    traffic_lights = cells.filter(F.col("data_type") == TRAFFIC_LIGHT_LABEL).dropna(
        subset=["amount"]
    )
    return (
        measures.select(F.lit("CHART").alias("origin"), "item", "prompt_date", "amount")
        .union(
            traffic_lights.select(
                F.lit(TRAFFIC_LIGHT_LABEL), "column_label", "prompt_date", "amount"
            )
        )
        .groupBy("origin", "item", "prompt_date")
        .agg(F.count("*").alias("value_count"), total("amount").alias("total"))
    )


def close_publish(
    spark: SparkSession,
    data_dir: str,
    *,
    cells: str,
    output_dir: str | None = None,
    context: ReportingContext = CURRENT_CLOSE,
    table: str = "report_cells",
) -> DataFrame:
    """Publish table ``cells`` with traffic lights for the reporting month; return the new rows."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    return publish_close(warehouse, warehouse.read(cells), context, table).rows
