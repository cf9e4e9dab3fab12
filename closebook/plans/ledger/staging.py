"""Load the staging table from every source registered as a SQL table function.

To add a source, define a function whose name starts with ``F_STG_SRC`` and that returns the staged
fact columns. The load discovers it by that prefix.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from closebook.context import CURRENT_CLOSE, ReportingContext
from closebook.operators.reshape import conform_to_schema
from closebook.plans.ledger.costs import compute_cost_measures
from closebook.sources.catalog import (
    call_table_function,
    create_table_function,
    functions_starting_with,
)
from closebook.sources.schemas import STAGED_FACT_SCHEMA
from closebook.sources.warehouse import Warehouse, read_table

SOURCE_PREFIX = "F_STG_SRC"


def _register_results_source(results_df: DataFrame) -> None:
    column_mapping = {
        "sources": "source_name",
        "code": "kpi_key",
        "period_no": "month_no",
    }
    facts_df = results_df.withColumnsRenamed(column_mapping).drop(
        "type_of_calc", "calc_name"
    )
    create_table_function("F_STG_SRC_RESULTS", facts_df, STAGED_FACT_SCHEMA)


def _register_cells_source(cells_df: DataFrame) -> None:
    facts_df = (
        cells_df.withColumn("source_name", F.lit("CELLS"))
        .withColumnRenamed("team", "comm_team")
        .drop("object_key", "prompt_date", "column_key", "column_label")
    )
    create_table_function("F_STG_SRC_CELLS", facts_df, STAGED_FACT_SCHEMA)


def _register_standard_sources(warehouse: Warehouse, context: ReportingContext) -> None:
    _register_results_source(warehouse.read("kpi_results"))
    _register_cells_source(warehouse.read("report_cells"))
    costs_df = compute_cost_measures(warehouse.read("ledger_lines"), context.year)
    create_table_function("F_STG_SRC_COSTS", costs_df, STAGED_FACT_SCHEMA)


def load_sources(warehouse: Warehouse, prefix: str = SOURCE_PREFIX) -> DataFrame:
    """Rebuild ``staged_facts`` from all table functions with the prefix, logging one step for each.

    The table is published only after every source is written. IDs are unique but not consecutive,
    which avoids a shuffle: Spark's row IDs are multiplied by the number of sources and offset by
    the source's index.
    """
    table = warehouse.table("staged_facts")
    with warehouse.log.step("load_all_sources") as parent_step:
        sources = functions_starting_with(warehouse.spark, prefix)
        write_results = {}
        for source_index, source in enumerate(sources, start=1):
            with warehouse.log.step(source) as step:
                facts_df = conform_to_schema(
                    call_table_function(warehouse.spark, source), STAGED_FACT_SCHEMA
                )
                row_id = F.monotonically_increasing_id() * len(sources) + source_index
                write_results[source] = table.stage(facts_df.withColumn("id", row_id))
                step.rows_written = write_results[source].count
        schema = StructType.fromDDL(f"{STAGED_FACT_SCHEMA}, id bigint")
        table.publish(schema, list(write_results.values()))
        parent_step.record(write_results)
    return table.read()


def load_all_sources(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    context: ReportingContext = CURRENT_CLOSE,
) -> DataFrame:
    """Register KPI results, report cells and cost measures as sources, then load all sources."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    _register_standard_sources(warehouse, context)
    return load_sources(warehouse)


def source_load_audit(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    context: ReportingContext = CURRENT_CLOSE,
) -> DataFrame:
    """Load all sources and return the logged row counts for each source and for the whole load."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    _register_standard_sources(warehouse, context)
    load_sources(warehouse)
    return warehouse.log.completed().select("step_name", "run_status", "rows_written")


def source_table_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly control totals of the KPI results by querying their SQL table function."""
    _register_results_source(read_table(spark, data_dir, "kpi_results"))
    return spark.sql("""
        SELECT source_name, kpi_key, data_type, fiscal_year, month_no, currency,
               count(*) AS row_count,
               count(amount) AS value_count,
               CAST(sum(amount) AS DECIMAL(38, 6)) AS amount
        FROM F_STG_SRC_RESULTS()
        WHERE type_period = 'ITM'
        GROUP BY source_name, kpi_key, data_type, fiscal_year, month_no, currency
    """)
