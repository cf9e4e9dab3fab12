"""Normalize the planning system's lines into long-format KPI rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.context import CURRENT_CLOSE, ReportingContext
from closebook.functions.logic import literal_columns, is_true
from closebook.functions.periods import parse_period
from closebook.functions.text import map_values
from closebook.operators.fiscal import sum_by_dimensions
from closebook.sources.codes import get_code_list
from closebook.sources.warehouse import read_table

FORECAST_SOURCE = "BPC_MGMK"
REPORTING_CURRENCIES = ("EUR", "USD")
LOCAL_CURRENCY = "LC"
# Plan item and KPI code for the number of days in a period.
PERIOD_DAYS = "NUM_DAYS"
# Current-year and prior-year sales at constant plan rates.
COMPARABLE_SALES = "SALES_CSG_COMP_CY"
COMPARABLE_SALES_LAST_YEAR = "SALES_CSG_COMP_LY"

# Maps planning system product codes to warehouse codes, where they differ.
PRODUCT_NAMES = {"DLS001": "BS9001", "DLS004": "BS9003", "DLS005": "BS9002"}
# Market unit P30011 plans this item under P40005, so its own lines for the item are excluded.
REBOOKED_ITEM = "192410_BA"

# The forecast's grouping key. With numeric columns first and low-cardinality strings last,
# shuffled rows share longer identical runs and compress better.
GROUPING_ORDER = [
    "period_no",
    "fiscal_year",
    "oru",
    "mru",
    "code",
    "currency",
    "type_period",
]


def scenario_name(forecast: str) -> str:
    """Return the ``data_type`` that a forecast is published under."""
    return f"BPC_{forecast}"


def is_at_plan_rate(context: ReportingContext) -> Column:
    """Return whether a line is valued at the reporting year's plan exchange rates."""
    return F.col("currency").eqNullSafe(context.calendar.plan_currency)


def is_loaded_currency(context: ReportingContext) -> Column:
    """Return whether a line's currency is loaded. Local currency is loaded for day counts only."""
    is_day_count = (F.col("currency") == LOCAL_CURRENCY) & (
        F.col("plan_item") == PERIOD_DAYS
    )
    return (
        F.col("currency").isin(*REPORTING_CURRENCIES)
        | is_at_plan_rate(context)
        | is_day_count
    )


def may_be_rebooked(mapped_item: Column) -> Column:
    """Return whether a line matches the rebooked unit and item, treating null as a match."""
    return ~is_true((F.col("oru") != "P30011") | (mapped_item != REBOOKED_ITEM))


def _map_market_unit(mapped_item: Column) -> Column:
    oru = F.col("oru")
    return (
        F.when(oru == "P20004", "L30023")
        .when((oru == "P40005") & (mapped_item == REBOOKED_ITEM), "L30011")
        .when(
            oru.startswith("P2") | oru.startswith("P3"),
            F.replace(oru, F.lit("P"), F.lit("L")),
        )
        .otherwise(F.replace(oru, F.lit("P")))
    )


def _constant_columns(context: ReportingContext) -> dict[str, Column]:
    """Return the literal columns shared by all rows of a forecast."""
    return literal_columns(
        data_type=scenario_name(context.working_forecast), type_of_calc="VAL"
    )


def map_to_kpi_lines(
    lines: DataFrame, codes: DataFrame, context: ReportingContext
) -> DataFrame:
    """Filter to the loadable lines and map them to warehouse codes, without aggregating.

    Plan-rate lines hold current-year and prior-year comparable sales. They are relabeled as EUR,
    assigned to the load year, and given a KPI code that identifies their original year.
    """
    item_mapping = get_code_list(
        codes, "forecast_kpi", mapped_item="code", kpi="mapped_to"
    )
    mapped_item = F.col("mapped_item")
    is_plan_rate = is_at_plan_rate(context)
    constants = _constant_columns(context)
    period = parse_period(F.col("time_label"))
    load_year = context.calendar.load_year
    code = (
        F.when(is_plan_rate & (period.fiscal_year == load_year), COMPARABLE_SALES)
        .when(
            is_plan_rate & (period.fiscal_year == load_year - 1),
            COMPARABLE_SALES_LAST_YEAR,
        )
        .otherwise(F.col("kpi"))
    )
    return (
        lines.filter(is_loaded_currency(context))
        .join(item_mapping, F.col("plan_item") == mapped_item, "left")
        .filter(
            (is_plan_rate | mapped_item.isNotNull()) & ~may_be_rebooked(mapped_item)
        )
        .select(
            code.alias("code"),
            _map_market_unit(mapped_item).alias("oru"),
            map_values(F.col("business"), PRODUCT_NAMES, F.col("business")).alias(
                "mru"
            ),
            constants["data_type"].alias("data_type"),
            F.when(is_plan_rate, load_year)
            .otherwise(period.fiscal_year)
            .alias("fiscal_year"),
            period.period_no.alias("period_no"),
            period.type_period.alias("type_period"),
            F.when(is_plan_rate, "EUR").otherwise(F.col("currency")).alias("currency"),
            constants["type_of_calc"].alias("type_of_calc"),
            "amount",
        )
    )


def normalize_forecast(
    lines: DataFrame, codes: DataFrame, context: ReportingContext
) -> DataFrame:
    """Map the loadable lines and sum them to one row per grouping key.

    Constant columns are added back after the aggregation, because Spark would otherwise buffer
    and shuffle them with every group.
    """
    kpi_lines = map_to_kpi_lines(lines, codes, context)
    aggregated = sum_by_dimensions(kpi_lines.select(*GROUPING_ORDER, "amount"))
    return aggregated.withColumns(_constant_columns(context)).select(*kpi_lines.columns)


def forecast_normalize(
    spark: SparkSession, data_dir: str, *, context: ReportingContext = CURRENT_CLOSE
) -> DataFrame:
    """Return the staged forecast as long-format KPI rows, before derived rows are added."""
    lines = read_table(spark, data_dir, "forecast_extract")
    return normalize_forecast(
        lines, read_table(spark, data_dir, "master_codes"), context
    )
