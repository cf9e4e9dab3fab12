"""Derive to-date totals, synthetic units and full-year rollups from a long-format KPI table.

The input has ``type_period``, ``period_no``, ``oru`` and ``amount``. All other columns are
dimensions that identify a series and are preserved.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebook.functions.amounts import sum_amount
from closebook.functions.periods import FULL_YEAR_PERIOD, TO_DATE_PERIOD, period
from closebook.operators.reshape import explode_variants


def sum_by_dimensions(df: DataFrame) -> DataFrame:
    """Sum ``amount``, grouping by all other columns."""
    return df.groupBy(*df.drop("amount").columns).agg(sum_amount())


def _is_to_date(month: Column | int, quarter: Column | int) -> Column:
    period_type = F.col("type_period")
    period_no = F.col("period_no")
    return ((period_type == "ITM") & (period_no <= month)) | (
        (period_type == "ITQ") & (period_no <= quarter)
    )


def _to_date_period() -> Column:
    return period(
        F.when(F.col("type_period") == "ITM", "YTD").otherwise("YTQ"), TO_DATE_PERIOD
    )


def to_date_totals(
    facts: DataFrame, month: Column | int, quarter: Column | int
) -> DataFrame:
    """Return each year's ``YTD`` totals through ``month`` and ``YTQ`` totals through ``quarter``."""
    return sum_by_dimensions(
        explode_variants(facts.filter(_is_to_date(month, quarter)), [_to_date_period()])
    )


def with_to_date_rows(
    facts: DataFrame, month: Column | int, quarter: Column | int
) -> DataFrame:
    """Add a to-date copy of each eligible row, so one aggregation gives period and to-date totals."""
    original_period = period(F.col("type_period"), F.col("period_no"))
    return explode_variants(
        facts, [original_period, F.when(_is_to_date(month, quarter), _to_date_period())]
    )


def build_synthetic_units(facts: DataFrame, members: DataFrame) -> DataFrame:
    """Build rows for each ``unit`` in ``members`` by summing its ``oru`` amounts times ``factor``."""
    unit_columns = {"oru": F.col("unit"), "amount": F.col("factor") * F.col("amount")}
    return sum_by_dimensions(
        facts.join(members, "oru").withColumns(unit_columns).select(*facts.columns)
    )


def roll_up_quarters(quarters: DataFrame, quarter: Column | int) -> DataFrame:
    """Sum quarter rows into ``ITQ``, ``YTQ`` (through ``quarter``) and ``FY`` rows in one shuffle."""
    period_no = F.col("period_no")
    periods = [
        period("ITQ", period_no),
        F.when(period_no <= quarter, period("YTQ", TO_DATE_PERIOD)),
        period("FY", FULL_YEAR_PERIOD),
    ]
    return sum_by_dimensions(explode_variants(quarters, periods))
