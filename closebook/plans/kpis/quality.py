"""Data quality checks for the published KPI table."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.functions.amounts import TOTAL, total
from closebook.functions.periods import month_to_quarter
from closebook.functions.text import classify_by_pattern
from closebook.operators.checks import (
    find_column_violations,
    duplicate_keys,
    has_multiple_values,
)
from closebook.operators.shares import in_shares
from closebook.sources.codes import (
    ALL_MARKETS,
    ALL_PRODUCTS,
    BUSINESS_UNIT_PATTERN,
    MARKET_GROUP_PATTERN,
)
from closebook.sources.warehouse import read_table

KPI_KEY = [
    "sources",
    "code",
    "oru",
    "mru",
    "data_type",
    "fiscal_year",
    "period_no",
    "type_period",
    "currency",
    "type_of_calc",
]
REQUIRED = [name for name in [*KPI_KEY, "amount"] if name != "type_of_calc"]
# Declared maximum length of each column, in characters.
MAX_COLUMN_WIDTHS = {
    "code": 100,
    "calc_name": 100,
    "oru": 40,
    "mru": 40,
    "data_type": 20,
    "currency": 20,
    "type_period": 3,
    "type_of_calc": 3,
}
# Period-end balance KPIs, whose monthly values do not sum to the quarterly value.
BALANCE_KPIS = ("DSO_Recivables", "DPO_Recivables", "REP_WC")
# Unit code classes that the loads distinguish, each defined by a full-match regex.
MARKET_CLASSES = {
    "TOTAL": ALL_MARKETS,
    "GROUP": MARKET_GROUP_PATTERN,
    "MARKET": "L3[0-9]{4}",
    "INTERNAL": "L1.*",
    "LEAF": "[0-9]+",
}
PRODUCT_CLASSES = {
    "TOTAL": ALL_PRODUCTS,
    "BUSINESS": BUSINESS_UNIT_PATTERN,
    "LINE": "LI_.*",
}


def check_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per not-null or maximum-length violation in the KPI table."""
    return find_column_violations(
        read_table(spark, data_dir, "kpi_results"), REQUIRED, MAX_COLUMN_WIDTHS
    )


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate KPI keys and whether their amounts conflict, counting null as a value."""
    find_duplicates = partial(
        duplicate_keys,
        keys=KPI_KEY,
        min_amount=F.min("amount"),
        max_amount=F.max("amount"),
        conflicting=has_multiple_values("amount"),
    )
    return in_shares(
        find_duplicates, KPI_KEY, read_table(spark, data_dir, "kpi_results")
    )


def period_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return published quarters that differ from the sum of their months by more than a cent."""
    period_no = F.col("period_no")
    amount = F.col("amount")
    is_month = (F.col("type_period") == "ITM") & period_no.between(1, 12)
    is_quarter = (F.col("type_period") == "ITQ") & period_no.between(1, 4)
    quarter_no = F.when(is_month, month_to_quarter(period_no)).otherwise(period_no)
    is_additive = (F.col("type_of_calc") == "VAL") & ~F.col("code").isin(*BALANCE_KPIS)
    series_keys = [
        "sources",
        "code",
        "oru",
        "mru",
        "data_type",
        "fiscal_year",
        "currency",
    ]
    quarter_sum = total(F.when(is_quarter, amount))
    months_sum = total(F.when(is_month, amount))
    # Count distinct months with a bitmask to avoid the extra shuffle of a distinct count.
    month_bitmask = F.bit_or(
        F.when(is_month, F.call_function("shiftleft", F.lit(1), period_no))
    )
    return (
        read_table(spark, data_dir, "kpi_results")
        .filter(is_additive & amount.isNotNull() & (is_month | is_quarter))
        .groupBy(*series_keys, quarter_no.alias("quarter_no"))
        .agg(
            quarter_sum.alias("quarter_amount"),
            months_sum.alias("months_amount"),
            (quarter_sum - months_sum).cast(TOTAL).alias("difference"),
            F.bit_count(month_bitmask).alias("months_found"),
        )
        .filter("abs(difference) > 0.01")
    )


def unit_code_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and distinct codes per market and product class; ``OTHER`` matches no pattern."""

    def classify_unit(unit_column: str, patterns: dict[str, str]) -> Column:
        code = F.col(unit_column)
        code_class = (
            classify_by_pattern(code, patterns)
            .when(code.isNull(), "MISSING")
            .otherwise("OTHER")
        )
        return code_class.alias(f"{unit_column}_class")

    return (
        read_table(spark, data_dir, "kpi_results")
        .groupBy("oru", "mru")
        .count()
        .groupBy(
            classify_unit("oru", MARKET_CLASSES), classify_unit("mru", PRODUCT_CLASSES)
        )
        .agg(
            F.sum("count").alias("row_count"),
            F.count_distinct("oru").alias("oru_count"),
            F.count_distinct("mru").alias("mru_count"),
        )
    )
