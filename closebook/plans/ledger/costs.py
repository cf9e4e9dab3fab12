"""Sales and logistics cost KPIs for the company and its main sales markets."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.context import CURRENT_CLOSE, ReportingContext
from closebook.functions.logic import literal_columns
from closebook.operators.reshape import (
    conform_to_schema,
    explode_variants,
    unpivot_cells,
)
from closebook.sources.codes import ALL_MARKETS, ALL_PRODUCTS
from closebook.sources.schemas import STAGED_FACT_SCHEMA
from closebook.sources.warehouse import read_table

ALL_SALES_MARKETS = "S00100"
MAIN_SALES_MARKETS = ("SLS_MKT_1", "SLS_MKT_2", "SLS_MKT_3")
SALES, COSTS = "1. Sales", "2. IWD Costs"
# Maps each KPI key to its account group, scenario and functional areas (empty means all).
# Keys match the spelling that the reports expect. A ledger line can count towards several KPIs.
MEASURES = {
    "SALES_TARGET_TPW": (SALES, "Target", ()),
    "SALES_TPW": (SALES, "Actuals", ()),
    "IWD_TARGET_TPW": (COSTS, "Target", ()),
    "SELLEX_TARGET_TPW": (COSTS, "Target", ("Commercial",)),
    "COGS_TARTET_TPW": (COSTS, "Target", ("Manufacturing",)),
    "SELLEX_TPW": (COSTS, "Actuals", ()),
    "COGS_TPW": (COSTS, "Actuals", ("Manufacturing",)),
    "IWD_TOTAL_TPW": (COSTS, "Actuals", ("Manufacturing", "Commercial")),
}


def _sum_measure(
    account_group: str, scenario: str, functional_areas: tuple[str, ...]
) -> Column:
    condition = (F.col("ri_group") == account_group) & (
        F.col("cost_indicator") == scenario
    )
    if functional_areas:
        condition &= F.col("functional_area").isin(*functional_areas)
    return F.sum(F.when(condition, F.col("actual_eur")).otherwise(0))


def compute_cost_measures(ledger_df: DataFrame, year: int) -> DataFrame:
    """Return the year's monthly measures as staged facts. Markets need not sum to the total."""
    in_scope_df = ledger_df.filter(
        (F.col("fiscal_year") == year)
        & (F.col("in_scope") == 1)
        & (F.col("in_oru_scope") == 1)
        & F.col("ri_group").isin(SALES, COSTS)
        & F.col("cost_indicator").isin("Target", "Actuals")
    )
    # Pre-aggregate so that each line is summed once, rather than once per measure and level.
    account_totals_df = in_scope_df.groupBy(
        F.col("period_no").alias("month_no"),
        "business",
        F.col("business_name").isin(*MAIN_SALES_MARKETS).alias("is_main"),
        "ri_group",
        "cost_indicator",
        "functional_area",
    ).agg(F.sum("actual_eur").alias("actual_eur"))

    def build_level(name: str, market_key: Column) -> Column:
        return F.struct(F.lit(name).alias("level"), market_key.alias("sls_mkt_key"))

    levels = [
        build_level("COMPANY", F.lit(ALL_SALES_MARKETS)),
        F.when(
            F.col("is_main"), build_level("MARKET", F.concat(F.lit("S"), "business"))
        ),
    ]
    wide_df = (
        explode_variants(account_totals_df, levels)
        .groupBy("level", "sls_mkt_key", "month_no")
        .agg(*[_sum_measure(*rule).alias(kpi) for kpi, rule in MEASURES.items()])
    )
    labels = literal_columns(
        source_name="IWD",
        mru=ALL_PRODUCTS,
        oru=ALL_MARKETS,
        comm_team="ALL",
        data_type="Actual",
        type_period="ITM",
        fiscal_year=year,
        currency="EUR",
    )
    long_df = unpivot_cells(
        wide_df, ["sls_mkt_key", "month_no"], list(MEASURES), "kpi_key"
    )
    return conform_to_schema(long_df.withColumns(labels), STAGED_FACT_SCHEMA)


def cost_kpis(
    spark: SparkSession, data_dir: str, *, context: ReportingContext = CURRENT_CLOSE
) -> DataFrame:
    """Return the eight monthly sales and logistics cost measures for the reporting year."""
    return compute_cost_measures(
        read_table(spark, data_dir, "ledger_lines"), context.year
    )
