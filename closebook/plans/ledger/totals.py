"""Ledger rollups over the market, product and team hierarchies."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.context import CURRENT_CLOSE, ReportingContext
from closebook.functions.amounts import TOTAL
from closebook.functions.text import full_match, map_values
from closebook.operators.rollup import Hierarchy, hierarchy_totals
from closebook.sources.codes import ALL_MARKETS, ALL_PRODUCTS, get_code_list
from closebook.sources.warehouse import read_table

PRODUCT_HIERARCHY = Hierarchy(
    "mru", ALL_PRODUCTS, {"GROUP": ["p_bg"], "UNIT": ["p_bu"]}
)
MARKET_HIERARCHY = Hierarchy(
    "oru", ALL_MARKETS, {"GROUP": ["r_mg"], "MARKET": ["r_market"]}
)
MARKET_TEAM_HIERARCHY = Hierarchy(
    "oru",
    ALL_MARKETS,
    {
        **MARKET_HIERARCHY.levels,
        "COUNTRY": ["r_country"],
        "SUBGROUP": ["r_subgroup"],
        "TEAM": ["r_market", "team"],
        "SUBTEAM": ["r_market", "team", "subteam"],
    },
)
# Product groups sold by commercial teams.
COMMERCIAL_GROUPS = ("BS9001", "BS9002", "BS9003")
# Market codes of individual entities and internal units, which the team report excludes.
UNREPORTED_MARKET_PATTERN = "(?:[0-9]|L1).*"


def _reporting_item() -> Column:
    """Derive a line's reporting item, with restructuring and amortisation as separate items."""
    is_restructuring = F.col("fsi_06") == "TS100MONTHLYRESTRUCTURING"
    is_amortisation = (F.col("fsi_key") == "262134") & (F.col("fa_key") == "2000")
    return (
        F.when(is_restructuring, "Adjustments_Restructuring")
        .when(is_amortisation, "Amortization_Intangible_FA")
        .otherwise(F.col("ri_01"))
    )


def _filter_reported_lines(
    ledger_df: DataFrame, context: ReportingContext
) -> DataFrame:
    scenarios = {
        "Actual": "Actual",
        "AOP": "TGT",
        context.working_forecast: "WorkFC",
        context.active_forecast: "FC",
    }
    scenario = F.col("data_type")
    year = F.col("fiscal_year")
    is_after_close = (year == context.year) & (F.col("period_no") > context.month)
    is_unclosed_actual = (scenario == "Actual") & is_after_close
    return (
        ledger_df.filter(
            (F.col("is_co") == "YYY") & F.col("p_bg").isin(*COMMERCIAL_GROUPS)
        )
        .filter(
            (year >= context.year - 1) & scenario.isin(*scenarios) & ~is_unclosed_actual
        )
        .withColumns(
            {"data_type": map_values(scenario, scenarios), "account": _reporting_item()}
        )
    )


def compute_team_totals(
    ledger_df: DataFrame, codes_df: DataFrame, context: ReportingContext
) -> DataFrame:
    """Roll up consolidated EUR and USD amounts over twenty product/market level combinations."""
    kpi_mapping_df = get_code_list(
        codes_df, "team_kpi", account="code", kpi_key="mapped_to", value_scale="factor"
    )
    keys = ["kpi_key", "value_scale", "data_type", "fiscal_year", "period_no"]
    measures = ["value_k_eur", "value_k_usd"]
    lines_df = _filter_reported_lines(ledger_df, context).join(
        kpi_mapping_df, "account"
    )
    totals_df = hierarchy_totals(
        lines_df, keys, [PRODUCT_HIERARCHY, MARKET_TEAM_HIERARCHY], measures
    )

    level = F.col(MARKET_TEAM_HIERARCHY.level_column)
    team = F.nullif("team", F.lit(""))
    subteam = F.nullif("subteam", F.lit(""))
    team_labels = {"TEAM": team, "SUBTEAM": F.concat(team, F.lit("_"), subteam)}
    comm_team = map_values(level, team_labels)
    return (
        totals_df.filter(~full_match(F.col("oru"), UNREPORTED_MARKET_PATTERN))
        .filter(comm_team.isNotNull() | ~level.isin(*team_labels))
        .select(
            *keys,
            F.coalesce("mru", F.lit(ALL_PRODUCTS)).alias("mru"),
            "oru",
            comm_team.alias("comm_team"),
            *[F.col(measure).cast(TOTAL) for measure in measures],
        )
    )


def team_rollup(
    spark: SparkSession, data_dir: str, *, context: ReportingContext = CURRENT_CLOSE
) -> DataFrame:
    """Total actuals, plan and both forecasts since last year by product, market, team and subteam."""
    ledger_df = read_table(spark, data_dir, "ledger_lines")
    return compute_team_totals(
        ledger_df, read_table(spark, data_dir, "master_codes"), context
    )


def hierarchy_totals_flagged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the full ledger over both hierarchies, keeping every row and labeling its levels."""
    keys = ["ri_01", "data_type", "fiscal_year"]
    lines_df = read_table(spark, data_dir, "ledger_lines").withColumn(
        "line_count", F.lit(1)
    )
    totals_df = hierarchy_totals(
        lines_df,
        keys,
        [MARKET_HIERARCHY, PRODUCT_HIERARCHY],
        ["line_count", "value_k_eur"],
    )
    level_columns = ["oru_level", "oru", "mru_level", "mru"]
    return totals_df.select(
        *keys, *level_columns, "line_count", F.col("value_k_eur").cast(TOTAL)
    )
