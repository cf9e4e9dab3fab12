"""Ingest the planning system's forecast extract and run data quality checks on it."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.context import CURRENT_CLOSE, ReportingContext
from closebook.functions.amounts import total
from closebook.functions.logic import is_true
from closebook.functions.periods import PERIOD_LABEL_PATTERN
from closebook.functions.text import full_match
from closebook.operators.checks import find_out_of_domain_rows
from closebook.operators.keyed import lookup
from closebook.operators.reshape import union_all
from closebook.plans.forecast.load import publish_forecast
from closebook.plans.forecast.normalize import (
    is_at_plan_rate,
    is_loaded_currency,
    may_be_rebooked,
)
from closebook.sources.codes import get_code_list
from closebook.sources.delimited import (
    LINE_COLUMNS,
    read_folder_lines,
    split_files_into_lines,
    parse_lines,
)
from closebook.sources.scratch import materialize
from closebook.sources.stage import get_current_files
from closebook.sources.warehouse import Warehouse, read_table

STAGE, STAGING = "stage_files", "forecast_staging"
CSV_SCHEMA = """
    currency string, time_label string, business string, oru string, plan_item string,
    amount decimal(26,6)
"""
# Allowed values in an extract: these currencies, and these memo items besides the mapped items.
CURRENCIES = ("EUR", "USD", "LC", "EUR_AOP_YR1", "EUR_AOP_YR2", "EUR_AOP_YR3")
MEMO_ITEMS = ("990010_ME", "990020_ME")

# A sketch of 2^14 hashes is exact up to that many values and has a standard error of 0.8% beyond.
SKETCH_BITS = 14
SKETCHES_PER_MERGE = 1000


def _read_csv_lines(warehouse: Warehouse, stage: str, folder: str | None) -> DataFrame:
    if folder is not None:
        return parse_lines(read_folder_lines(warehouse.spark, folder), CSV_SCHEMA)
    stage_df = warehouse.read(stage)
    path = F.col("relative_path")
    csv_files = get_current_files(
        stage_df.filter(path.startswith("forecast/") & path.endswith(".csv"))
    )
    return parse_lines(split_files_into_lines(csv_files), CSV_SCHEMA)


def _select_rejected_lines(lines: DataFrame) -> DataFrame:
    return lines.filter(F.col("reject_reason").isNotNull()).select(
        "relative_path", *LINE_COLUMNS
    )


def forecast_csv_rejects(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Return the CSV lines that a load would reject, so they can be fixed upstream first."""
    return _select_rejected_lines(
        _read_csv_lines(Warehouse(spark, data_dir), STAGE, folder)
    )


def stage_forecast(warehouse: Warehouse, stage: str, folder: str | None) -> DataFrame:
    """Atomically replace the staging and rejects tables, and return the staged rows."""
    with warehouse.log.step("forecast_csv_load") as step:
        lines = materialize(_read_csv_lines(warehouse, stage, folder))
        write_results = warehouse.replace_together(
            forecast_staging=lines.filter(F.col("reject_reason").isNull()).drop(
                *LINE_COLUMNS
            ),
            forecast_staging_rejects=_select_rejected_lines(lines),
        )
        step.record(write_results)
    return write_results[STAGING].rows


def forecast_csv_load(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Reload the forecast staging table from the uploaded CSV files.

    Malformed lines go to ``forecast_staging_rejects`` with their file, line number and reason.
    Extracts too large for the stage can be read directly from a ``folder`` instead.
    """
    return stage_forecast(Warehouse(spark, data_dir, output_dir), STAGE, folder)


def forecast_files_publish(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    stage: str = STAGE,
    folder: str | None = None,
    context: ReportingContext = CURRENT_CLOSE,
) -> DataFrame:
    """Load the forecast CSV files into the staging table, then publish them to the KPI table.

    Files are read from the feed named ``stage``, or from a ``folder``. Returns the full KPI table,
    which is left unchanged on failure.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    stage_forecast(warehouse, stage, folder)
    warehouse.run("forecast_load", partial(publish_forecast, lines=STAGING), context)
    return warehouse.read("kpi_results")


def add_line_outcomes(
    lines: DataFrame, codes: DataFrame, context: ReportingContext
) -> DataFrame:
    """Add an ``outcome`` column: ``CLEAN``, or the first reason the line cannot load as is."""
    item_mapping = get_code_list(
        codes, "forecast_kpi", plan_item="code", mapped_item="code"
    ).distinct()
    mapped_item = F.col("mapped_item")
    outcome = (
        F.when(mapped_item.isNull() & ~is_at_plan_rate(context), "UNMAPPED_ITEM")
        .when(~is_true(is_loaded_currency(context)), "OTHER_CURRENCY")
        .when(may_be_rebooked(mapped_item), "EXCLUDED_UNIT")
        .when(full_match(F.col("time_label"), PERIOD_LABEL_PATTERN), "CLEAN")
        .otherwise("BAD_PERIOD")
    )
    return lookup(lines, item_mapping, ["plan_item"]).select(
        *lines.columns, outcome.alias("outcome")
    )


def forecast_line_audit(
    spark: SparkSession, data_dir: str, *, context: ReportingContext = CURRENT_CLOSE
) -> DataFrame:
    """Return the count and total amount of all staged lines by unit, currency and outcome."""
    lines = read_table(spark, data_dir, "forecast_extract")
    return (
        add_line_outcomes(lines, read_table(spark, data_dir, "master_codes"), context)
        .groupBy("oru", "currency", "outcome")
        .agg(F.count("*").alias("line_count"), total("amount").alias("amount"))
    )


def check_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the extract's unknown currencies and items, with line and unit counts for each."""
    lines = read_table(spark, data_dir, "forecast_extract")
    mapped_items = get_code_list(
        read_table(spark, data_dir, "master_codes"), "forecast_kpi", code="code"
    )
    domains = {"currency": (None, CURRENCIES), "plan_item": (mapped_items, MEMO_ITEMS)}
    violations = union_all(
        find_out_of_domain_rows(lines, col_name, allowed_df, extra_values).select(
            F.lit(col_name).alias("failed_column"),
            F.col(col_name).alias("bad_value"),
            "oru",
        )
        for col_name, (allowed_df, extra_values) in domains.items()
    )
    return violations.groupBy("failed_column", "bad_value").agg(
        F.count("*").alias("row_count"), F.count_distinct("oru").alias("unit_count")
    )


def approx_unit_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct market/product unit pairs per item, currency and period.

    A theta sketch keeps the smallest hashes, so duplicates and row order do not affect it.
    Sketches are merged in two stages so that no task receives one from every input split.
    """
    group_cols = ["plan_item", "currency", "time_label"]
    sketch = F.theta_sketch_agg(F.xxhash64("oru", "business"), SKETCH_BITS)
    estimate = F.theta_sketch_estimate(F.theta_union_agg("sketch", SKETCH_BITS))
    return (
        read_table(spark, data_dir, "forecast_extract")
        .dropna(subset=["oru", "business"])
        .withColumn("splits", F.floor(F.spark_partition_id() / SKETCHES_PER_MERGE))
        .groupBy(*group_cols, "splits")
        .agg(F.count("*").alias("lines"), sketch.alias("sketch"))
        .groupBy(*group_cols)
        .agg(F.sum("lines").alias("line_count"), estimate.alias("unit_pairs"))
    )


def approx_heavy_units(
    spark: SparkSession, data_dir: str, *, share: float = 0.01
) -> DataFrame:
    """Return the market units that account for at least ``share`` of the lines.

    An estimate would suffice, but exact counts scale better: they are partially aggregated before
    the shuffle and merged in parallel, whereas the frequent-items sketches of all input splits
    would be merged in a single task.
    """
    counts = (
        read_table(spark, data_dir, "forecast_extract")
        .dropna(subset=["oru"])
        .groupBy("oru")
        .agg(F.count("*").alias("line_count"))
    )
    total_lines = counts.agg(F.sum("line_count")).scalar().alias("total_lines")
    units = counts.select("oru", total_lines, "line_count")
    return units.filter(F.col("line_count") / F.col("total_lines") >= share)
