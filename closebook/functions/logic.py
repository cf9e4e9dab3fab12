"""Helpers for combining conditions and building literal columns."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND; true if there are none."""
    return reduce(operator.and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR; false if there are none."""
    return reduce(operator.or_, conditions, F.lit(False))


def case_when(cases: Iterable[tuple[Column, object]]) -> Column:
    """Build a CASE WHEN from (condition, value) pairs; chain ``otherwise`` for a default."""
    first, *rest = cases
    return reduce(lambda acc, case: acc.when(*case), rest, F.when(*first))


def is_true(condition: Column) -> Column:
    """Treat a null condition as false, so that its negation keeps all other rows."""
    return F.coalesce(condition, F.lit(False))


def literal_columns(**values: object) -> dict[str, Column]:
    """Build literal columns for ``withColumns``."""
    return {name: F.lit(value) for name, value in values.items()}
