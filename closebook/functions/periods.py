"""Fiscal periods.

A period is a year, a number and a type: ``ITM`` (month 1-12), ``ITQ`` (quarter 1-4), ``FY`` (the
year, number 12), or ``YTD`` and ``YTQ`` (the year up to the reporting month or quarter, number 0).
"""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from closebook.functions.text import extract_int

# Valid period labels in the planning system: 2024.07, 2024.Q2 and 2024.TOTAL.
MONTH_LABEL_PATTERN = r"[0-9]{4}\.(?:0[1-9]|1[0-2])"
PERIOD_LABEL_PATTERN = rf"{MONTH_LABEL_PATTERN}|[0-9]{{4}}\.(?:Q[1-4]|TOTAL)"

TO_DATE_PERIOD = 0
FULL_YEAR_PERIOD = 12


class Period(NamedTuple):
    """The components of a parsed period label."""

    fiscal_year: Column
    type_period: Column
    period_no: Column


class WorkingCalendar(NamedTuple):
    """The plan currency, working period and load period derived from a reporting period."""

    plan_currency: Column
    work_month: Column
    work_quarter: Column
    work_year: Column
    load_year: Column
    load_month: Column


def parse_period(label: Column) -> Period:
    """Parse a period label by its prefix and suffix; unparseable components are null."""
    suffix = F.right(label, F.lit(2))
    is_year = label.endswith("TOTAL")
    is_quarter = suffix.isin("Q1", "Q2", "Q3", "Q4")
    is_month = suffix.isin([f"{number:02d}" for number in range(20)])
    return Period(
        fiscal_year=extract_int(label, r"\A([0-9]{4})"),
        type_period=F.when(is_month, "ITM").when(is_quarter, "ITQ").when(is_year, "FY"),
        period_no=F.when(is_month, suffix.try_cast("int"))
        .when(is_quarter, F.right(label, F.lit(1)).try_cast("int"))
        .when(is_year, FULL_YEAR_PERIOD),
    )


def period(type_period: Column | str, period_no: Column | int) -> Column:
    """Build a struct of ``type_period`` and ``period_no`` for a period within a year."""
    return F.struct(
        F.lit(type_period).alias("type_period"), F.lit(period_no).alias("period_no")
    )


def month_to_quarter(month: Column) -> Column:
    """Convert a month number to its quarter number."""
    return ((month + 2) / 3).cast("int")


def month_end(year: Column, month: Column) -> Column:
    """Return the last day of a month."""
    return F.last_day(F.make_date(year, month, F.lit(1)))


def month_label(month: Column) -> Column:
    """Return the abbreviated English name for a month number, such as ``May``."""
    return F.monthname(F.make_date(F.lit(2000), month, F.lit(1)))


def quarter_label(month: Column) -> Column:
    """Return the quarter label for a month number, such as ``Q2``."""
    return F.concat(F.lit("Q"), month_to_quarter(month).cast("string"))


def derive_working_calendar(
    year: Column, month: Column, quarter: Column
) -> WorkingCalendar:
    """Derive the working forecast's period from the reporting period.

    Plan exchange rates rotate through three slots, by year. The December close already loads
    January of the next year, which affects only ``load_year`` and ``load_month``.
    """
    return WorkingCalendar(
        plan_currency=F.concat(
            F.lit("EUR_AOP_YR"), ((year - 1) % 3 + 1).cast("string")
        ),
        work_month=month % 12 + 1,
        work_quarter=quarter % 4 + 1,
        work_year=year + (quarter == 4).cast("int"),
        load_year=year + (month == 12).cast("int"),
        load_month=F.when(month == 12, 1).otherwise(month),
    )
