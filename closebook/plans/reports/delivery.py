"""Views and exports that deliver report cells to the reporting tool."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.operators.ordered import nulls_last, add_global_row_number
from closebook.plans.reports.traffic_lights import COMPARISON_KEY
from closebook.sources.catalog import quoted
from closebook.sources.warehouse import Warehouse

CHART_VIEW = "chart_measures"
# Maps each chart measure to the KPI key and scenario of its source cells.
CHART_MEASURES = {
    "sales_proj_chart_orderbook": ("50030010", "Actual"),
    "sales_proj_chart_actual": ("50030020", "Actual"),
    "sales_proj_chart_target": ("50030020", "Target"),
    "sales_proj_chart_weighted_funnel": ("50030030", "Actual"),
    "funnel_chart_weighted": ("50020010", "Actual"),
    "funnel_chart_unweighted": ("50020020", "Actual"),
    "funnel_chart_mat_win_rate": ("50020030", "Actual"),
    "average_visit_chart_adoption": ("50010010", "Actual"),
    "average_visit_chart_avg_visit_max": ("50010020", "Actual"),
    "average_visit_chart_avg_visit_min": ("50010030", "Actual"),
    "average_visit_chart_avg_visit": ("50010040", "Actual"),
    "proj_commit_date_accuracy_chart_input_problem": ("50060010", "Actual"),
    "proj_commit_date_accuracy_chart_delayed": ("50060020", "Actual"),
    "proj_commit_date_accuracy_chart_pulled_in": ("50060030", "Actual"),
    "proj_commit_date_accuracy_chart_output_correct": ("50060040", "Actual"),
    "customer_nps_chart_itq_nps": ("50070010", "Actual"),
    "customer_nps_chart_mat_nps": ("50070020", "Actual"),
}
# The sort order that the reporting tool expects; the remaining columns only break ties.
EXPORT_ORDER = ["oru", "kpi_key", "column_key"]


def create_chart_view(spark: SparkSession, view_name: str, cells_table: str) -> None:
    """Create a view that pivots a table or view of cells into one column per chart measure.

    The view is defined in SQL because Spark re-resolves SQL views on every query, so it reflects
    later changes to the table. A view created from a DataFrame would keep reading the old files.
    It is a catalog view shared by all sessions, unless the source is a temporary view.
    """
    group_columns = ", ".join(
        name
        for name in [*COMPARISON_KEY, "column_key", "column_label"]
        if name != "kpi_key"
    )
    measure_exprs = ", ".join(
        f"max(amount) FILTER (WHERE kpi_key = '{kpi}' AND data_type = '{scenario}') AS {name}"
        for name, (kpi, scenario) in CHART_MEASURES.items()
    )
    kpi_keys = ", ".join(sorted({f"'{kpi}'" for kpi, _ in CHART_MEASURES.values()}))
    is_temporary = spark.catalog.getTable(quoted(cells_table)).isTemporary
    spark.sql(f"""
        CREATE OR REPLACE {"TEMPORARY" if is_temporary else ""} VIEW {quoted(view_name)} AS
        SELECT {group_columns}, {measure_exprs}
        FROM {quoted(cells_table)}
        WHERE kpi_key IN ({kpi_keys})
        GROUP BY {group_columns}
    """)


def measure_pivot_view(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    table: str | None = None,
) -> DataFrame:
    """Create the view ``chart_measures`` and return its rows.

    The view reads the catalog table ``table`` if given. Otherwise it reads the warehouse's report
    cells and reflects later appends and publishes from any session. Without ``output_dir``, nothing
    is written to a warehouse in which the cells have never been published.
    """
    cells_table = Warehouse(spark, data_dir, output_dir or data_dir).table(
        "report_cells"
    )
    create_chart_view(
        spark, CHART_VIEW, table or cells_table.view(prepare=output_dir is not None)
    )
    return spark.table(CHART_VIEW)


def latest_report_export(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the ``report_export`` folder with the latest close's cells and read them back.

    Reading the exported files in name order yields the rows sorted by ``line_no``.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    cells = warehouse.read("report_cells")
    latest_close_date = cells.agg(F.max("prompt_date")).first()[0]
    sort_columns = [*EXPORT_ORDER, *cells.drop(*EXPORT_ORDER).columns]
    latest_cells = cells.filter(F.col("prompt_date") == F.lit(latest_close_date))
    export_df = add_global_row_number(latest_cells, nulls_last(sort_columns), "line_no")
    path = warehouse.export("report_export", export_df.write.parquet)
    return spark.read.schema(export_df.schema).parquet(path)
