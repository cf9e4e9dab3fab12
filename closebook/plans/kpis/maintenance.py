"""KPI table maintenance: append ledger totals, repair labels and assign surrogate keys."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.functions.amounts import sum_amount
from closebook.functions.logic import literal_columns
from closebook.operators.merge import assign_where
from closebook.operators.ordered import nulls_last, add_global_row_number
from closebook.sources.warehouse import Warehouse, read_table


def repair_labels(results: DataFrame) -> DataFrame:
    """Normalize actual and plan labels, fill null calculation names and add a ``changed`` flag."""
    tracked_columns = F.struct("data_type", "calc_name")
    label = F.upper(F.trim("data_type"))
    return (
        results.withColumn("_before", tracked_columns)
        .transform(assign_where, label.isin("ACTUAL", "AOP"), {"data_type": label})
        .transform(
            assign_where, F.col("calc_name").isNull(), {"calc_name": F.col("code")}
        )
        .withColumn("changed", tracked_columns != F.col("_before"))
        .drop("_before")
    )


def update_where(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Repair the labels in the stored KPI table and return it with changed rows flagged."""
    return (
        Warehouse(spark, data_dir, output_dir)
        .table("kpi_results")
        .update(repair_labels)
    )


def append_by_column_list(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Append monthly ledger totals to the KPI table and return the full table.

    The ledger has no calculation type or name, so these columns stay null.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    totals_df = (
        warehouse.read("ledger_lines")
        .withColumnsRenamed({"ri_01": "code", "r_market": "oru", "p_bg": "mru"})
        .groupBy("code", "oru", "mru", "data_type", "fiscal_year", "period_no")
        .agg(sum_amount("actual_eur"))
        .withColumns(
            literal_columns(sources="LEDGER", type_period="ITM", currency="EUR")
        )
    )
    results_table = warehouse.table("kpi_results")
    results_table.append(totals_df)
    return results_table.read()


def surrogate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the KPI rows with a consecutive, deterministic ``id`` ordered by all columns."""
    results_df = read_table(spark, data_dir, "kpi_results")
    return add_global_row_number(results_df, nulls_last(results_df.columns), "id")
