"""Load cost lines from a wide table of amounts in millions with one column per scenario."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.context import CURRENT_CLOSE, ReportingContext
from closebook.functions.amounts import MILLION, total
from closebook.functions.logic import literal_columns
from closebook.functions.text import extract_int, full_match, map_values
from closebook.operators.keyed import lookup
from closebook.operators.reshape import unpivot_cells
from closebook.operators.rollup import TOTAL_LEVEL, Hierarchy, hierarchy_totals
from closebook.sources.codes import (
    ALL_MARKETS,
    ALL_PRODUCTS,
    BUSINESS_UNIT_PATTERN,
    get_code_list,
)
from closebook.sources.scratch import WriteResult
from closebook.sources.warehouse import Warehouse, read_table

COST_SOURCE, MANUAL_SOURCE = "NMC", "MANUAL"
MARKET_HIERARCHY = Hierarchy(
    "oru", ALL_MARKETS, {"UPPER": ["oru_upper"], "LOWER": ["oru_lower"]}
)
PRODUCT_HIERARCHY = Hierarchy(
    "mru", ALL_PRODUCTS, {"UPPER": ["mru_upper"], "LOWER": ["mru_lower"]}
)
TOTALS_KEY = ["code", "data_type", "fiscal_year", "period_no"]


def _add_period_columns(wide_df: DataFrame) -> DataFrame:
    label = F.col("fiscal_year_period")
    return wide_df.withColumns(
        {
            "period_no": extract_int(label, r"\A([0-9]{3})"),
            "fiscal_year": extract_int(label, r"([0-9]{4})\z"),
        }
    )


def _is_missing_period() -> Column:
    return F.col("period_no").isNull() | F.col("fiscal_year").isNull()


def _to_kpi_rows(millions_df: DataFrame) -> DataFrame:
    labels = literal_columns(
        sources=COST_SOURCE, type_period="ITM", currency="EUR", type_of_calc="VAL"
    )
    amount_eur = (F.col("amount") * MILLION).alias("amount")
    return millions_df.select(*TOTALS_KEY, "oru", "mru", amount_eur).withColumns(labels)


def _get_unit_levels(codes_df: DataFrame, unit: str, group_pattern: str) -> DataFrame:
    """Return a hierarchy's level mapping, keeping group codes only if they map to a group."""
    return (
        get_code_list(
            codes_df, f"{unit}_level", code="code", upper="lvl03", lower="lvl04"
        )
        .filter(~F.col("code").like(group_pattern) | F.col("lower").like(group_pattern))
        .toDF(unit, f"{unit}_upper", f"{unit}_lower")
    )


def _get_code_mappings(codes_df: DataFrame) -> dict[str, DataFrame]:
    """Return the lookup table for each code column of a cost line, keyed by join column."""
    return {
        "kpi_code": get_code_list(
            codes_df, "scenario_kpi", kpi_code="code", code="mapped_to"
        ),
        "oru": _get_unit_levels(codes_df, "oru", ALL_MARKETS),
        "mru": _get_unit_levels(codes_df, "mru", "BS____"),
    }


def compute_scenario_totals(
    wide_df: DataFrame, codes_df: DataFrame, context: ReportingContext
) -> DataFrame:
    """Roll up costs into KPI rows per market level, product level, scenario and month.

    Lines with an unparseable period or an unmapped code are excluded. Units with a null level are
    aggregated into a separate row that uses the total's label.
    """
    scenarios = {
        "ly_actual": "Actual",
        "cy_actual": "Actual",
        "fc": context.active_forecast,
        "tgt": "AOP",
    }
    id_columns = ["kpi_code", "oru", "mru", "fiscal_year", "period_no"]
    long_df = (
        unpivot_cells(
            _add_period_columns(wide_df).dropna(subset=id_columns),
            id_columns,
            list(scenarios),
            "scenario",
        )
        .filter(F.col("amount") != 0)
        .withColumn("data_type", map_values(F.col("scenario"), scenarios))
    )
    for join_key, mapping_df in _get_code_mappings(codes_df).items():
        long_df = long_df.join(mapping_df, join_key)
    totals_df = hierarchy_totals(
        long_df, TOTALS_KEY, [MARKET_HIERARCHY, PRODUCT_HIERARCHY], ["amount"]
    ).fillna({"oru": ALL_MARKETS, "mru": ALL_PRODUCTS})
    # For a business group or unit, only the market grand total may use the all-markets label.
    is_mislabeled_total = (
        (F.col(MARKET_HIERARCHY.level_column) != TOTAL_LEVEL)
        & (F.col("oru") == ALL_MARKETS)
        & full_match(F.col("mru"), BUSINESS_UNIT_PATTERN)
    )
    return _to_kpi_rows(totals_df.filter(~is_mislabeled_total))


def publish_scenarios(warehouse: Warehouse, context: ReportingContext) -> WriteResult:
    """Write totals to the KPI table, replacing any for this close; quarantine invalid periods."""
    wide_df = warehouse.read("scenario_wide")
    rejected_df = _add_period_columns(wide_df).filter(_is_missing_period())
    warehouse.table("scenario_period_rejects").replace(
        rejected_df.select(*wide_df.columns)
    )
    totals_df = compute_scenario_totals(
        wide_df, warehouse.read("master_codes"), context
    )
    return warehouse.table("kpi_results").append_once(totals_df, f"scenarios {context}")


def scenario_rollup_load(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    context: ReportingContext = CURRENT_CLOSE,
) -> DataFrame:
    """Publish and return cost totals rolled up over the market and product hierarchies."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    return warehouse.run("scenario_rollup_load", publish_scenarios, context).rows


def scenario_line_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cost lines and sum current-year actuals per KPI code and validation outcome.

    A line's outcome is ``CLEAN`` or the first reason why ``scenario_rollup_load`` excludes it.
    """
    lines_df = _add_period_columns(read_table(spark, data_dir, "scenario_wide"))
    outcome = F.when(_is_missing_period(), "BAD_PERIOD")
    for join_key, mapping_df in _get_code_mappings(
        read_table(spark, data_dir, "master_codes")
    ).items():
        known_codes_df = mapping_df.select(
            join_key, F.lit(True).alias(f"{join_key}_known")
        ).distinct()
        lines_df = lookup(lines_df, known_codes_df, [join_key])
        outcome = outcome.when(
            F.col(f"{join_key}_known").isNull(), f"UNMAPPED_{join_key.upper()}"
        )
    return lines_df.groupBy(
        "kpi_code", outcome.otherwise("CLEAN").alias("outcome")
    ).agg(F.count("*").alias("line_count"), total("cy_actual").alias("cy_actual"))


def replace_source_slice(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the cost source's rows with current-year actuals and delete all manual entries.

    The manual source is overwritten with no rows. Both changes are committed atomically, so a
    failure applies neither. Returns the full KPI table after the write.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    actuals_df = (
        _add_period_columns(warehouse.read("scenario_wide"))
        .filter(full_match(F.col("fiscal_year_period"), r"[0-9]{3}\.[0-9]{4}"))
        .filter(F.col("cy_actual") != 0)
        .withColumnsRenamed({"kpi_code": "code", "cy_actual": "amount"})
        .withColumn("data_type", F.lit("Actual"))
    )
    results_table = warehouse.table("kpi_results")
    results_table.replace_slice(
        _to_kpi_rows(actuals_df), {"sources": [COST_SOURCE, MANUAL_SOURCE]}
    )
    return results_table.read()
