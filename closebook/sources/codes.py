"""Manually maintained lookup lists and the codes shared by all loads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rollup codes for all market units (oru) and all product units (mru).
ALL_MARKETS = "L00100"
ALL_PRODUCTS = "PD0100"

# Full-match regex patterns for market group codes and for business group or unit codes.
MARKET_GROUP_PATTERN = "L2000."
BUSINESS_UNIT_PATTERN = "B[SU,]...."

# KPI codes that differ between actuals and forecasts, mapped to their forecast codes.
ACTUAL_SALES = "MIX_ADJ_Sales_3rds"
FORECAST_SALES = "A_Sales_3rds"
FORECAST_CODE_ALIASES = {
    ACTUAL_SALES: FORECAST_SALES,
    "VIPP Adjusted IGM": "VIPP_ADJ_IGM_Total",
}


def get_code_list(codes_df: DataFrame, list_name: str, **columns: str) -> DataFrame:
    """Return the entries of one lookup list, selecting columns given as ``new_name="column"``.

    A code may have several entries. No broadcast hint is applied: Spark broadcasts lists below its
    size threshold and shuffles larger ones.
    """
    aliased_columns = [F.col(column).alias(name) for name, column in columns.items()]
    return codes_df.filter(F.col("list_name") == list_name).select(*aliased_columns)
