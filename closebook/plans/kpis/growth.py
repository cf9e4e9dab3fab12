"""Load comparable sales growth (CSG) from a wide table of percentages with one column per month."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.context import CURRENT_CLOSE, ReportingContext
from closebook.functions.logic import literal_columns
from closebook.functions.periods import (
    FULL_YEAR_PERIOD,
    TO_DATE_PERIOD,
    period,
    month_to_quarter,
)
from closebook.functions.text import map_values
from closebook.operators.reshape import explode_variants, unpivot_cells
from closebook.sources.codes import ALL_MARKETS
from closebook.sources.scratch import WriteResult
from closebook.sources.warehouse import Warehouse

GROWTH_SOURCE = "4Years"
# Business units whose growth is also reported per technology.
TECHNOLOGY_UNITS = ("BU4032", "BU4035", "BU0118", "BU9174", "BU9540")
# Report label overrides for product units, for individual markets and for the all-markets total.
PRODUCT_LABELS = {"Agriculture": "AGRI", "Agri_Excl_Fluence": "AGRI"}
TOTAL_PRODUCT_LABELS = PRODUCT_LABELS | {"Agriculture": "AGRI_incl_Flu"}
YEAR_COLUMN = "growth_fy"
MONTH_COLUMNS = [f"growth_{month:02d}" for month in range(1, 13)]


def _select_reported_series(wide_df: DataFrame) -> DataFrame:
    """Filter to standard and per-technology growth rows and add their KPI ``code``."""
    source_system = F.col("source_system")
    is_standard = (
        (source_system == "EFR")
        & (F.col("select_led") == "TOTAL")
        & F.col("bmc_select").isin("BMC", "TOTAL")
    )
    is_technology = (source_system == "VIPP_BU") & F.col("mru").isin(*TECHNOLOGY_UNITS)
    code = F.when(is_standard, "CSG").otherwise(
        F.concat(F.lit("CSG-"), "bu_technology")
    )
    return wide_df.filter(is_standard | is_technology).withColumn("code", code)


def _product_label() -> Column:
    mru = F.col("mru")
    total_label = F.when(
        F.col("oru") == ALL_MARKETS, map_values(mru, TOTAL_PRODUCT_LABELS, mru)
    )
    return total_label.otherwise(map_values(mru, PRODUCT_LABELS, mru))


def _get_published_scenarios(context: ReportingContext) -> dict[str, tuple[str, int]]:
    """Map each source scenario label to be published to its data type and fiscal year."""
    year, (issue_year, issue_month) = context.year, context.active_forecast_issue
    return {
        f"A{year}": ("AOP", year),
        f"Actual{year - 1}": ("Actual", year - 1),
        f"Actual{year}": ("Actual", year),
        f"FC{issue_year}{issue_month:03d}": (context.active_forecast, issue_year),
    }


def build_growth_rows(wide_df: DataFrame, context: ReportingContext) -> DataFrame:
    """Unpivot the growth values that cover a complete period into KPI rows.

    Percentages are not additive, so a quarter takes the value of its last month. Year-to-quarter
    values are copied from year-to-date at quarter end and, for actuals, at the reporting month.
    """
    scenarios = _get_published_scenarios(context)
    label = F.col("type_data")
    series_df = _select_reported_series(
        wide_df.filter(label.isin(*scenarios))
    ).withColumns(
        {
            "mru": _product_label(),
            "data_type": map_values(
                label, {key: name for key, (name, _) in scenarios.items()}
            ),
            "fiscal_year": map_values(
                label, {key: year for key, (_, year) in scenarios.items()}
            ),
        }
    )
    id_columns = ["code", "oru", "mru", "data_type", "fiscal_year", "period_view"]
    long_df = unpivot_cells(
        series_df, id_columns, [*MONTH_COLUMNS, YEAR_COLUMN], "cell"
    )

    view = F.col("period_view")
    month = F.right("cell", F.lit(2)).try_cast("int")
    base_period = (
        F.when(view.isin("ITM", "YTD") & month.isNotNull(), period(view, month))
        .when(
            (view == "ITQ") & (month % 3 == 0), period("ITQ", month_to_quarter(month))
        )
        .when(
            (view == "YTD") & (F.col("cell") == YEAR_COLUMN),
            period("FY", FULL_YEAR_PERIOD),
        )
    )
    is_latest_actual = (F.col("data_type") == "Actual") & (month == context.month)
    is_ytq = (view == "YTD") & ((month == 3 * context.quarter) | is_latest_actual)
    return (
        explode_variants(
            long_df, [base_period, F.when(is_ytq, period("YTQ", TO_DATE_PERIOD))]
        )
        .drop("period_view", "cell")
        .withColumns(
            literal_columns(sources=GROWTH_SOURCE, type_of_calc="PER", currency="EUR")
        )
    )


def publish_growth(warehouse: Warehouse, context: ReportingContext) -> WriteResult:
    """Append growth rows to the KPI table, replacing those of any earlier run for this close."""
    growth_df = build_growth_rows(warehouse.read("growth_wide"), context)
    return warehouse.table("kpi_results").append_once(growth_df, f"growth {context}")


def growth_kpi_load(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    context: ReportingContext = CURRENT_CLOSE,
) -> DataFrame:
    """Publish and return growth rows for the plan, two years of actuals and the active forecast."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    return warehouse.run("growth_kpi_load", publish_growth, context).rows
