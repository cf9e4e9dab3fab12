"""Decimal types and arithmetic. Monetary amounts stay exact; only ratios become doubles."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

AMOUNT_TYPE = DecimalType(26, 6)
TOTAL = DecimalType(38, 6)
MILLION = 1_000_000


def sum_amount(column: Column | str = "amount") -> Column:
    """Sum a column as ``AMOUNT_TYPE``, aliased ``amount``; null if all values are null."""
    return F.sum(column).cast(AMOUNT_TYPE).alias("amount")


def total(column: Column | str) -> Column:
    """Sum a column as a maximum-precision decimal; null if all values are null."""
    return F.sum(column).cast(TOTAL)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles; null for a zero divisor. Decimal division would keep only six places."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def deterministic_sum(column: Column) -> Column:
    """Sum doubles at nine decimal places, so that the result does not depend on row order."""
    return F.sum(column.cast(DecimalType(28, 9))).cast("double")
