"""Traffic-light (red, amber, green) scoring."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

GREEN, AMBER, RED = 1, 0, -1
TOLERANCE = Decimal("0.05")


def traffic_light_score(
    actual: Column, baseline: Column, polarity: Column, tolerance: Decimal = TOLERANCE
) -> Column:
    """Score a value against its baseline; null if either is null.

    ``polarity`` is 1 where higher is better and -1 where lower is better. A shortfall within
    ``tolerance``, as a fraction of the baseline, is amber. Zero against a zero baseline is red
    where higher is better (sales) and green where lower is better (costs).
    """
    # Dividing decimals or comparing wide ones loses precision, which would misclassify values at
    # the threshold. Multiply instead, and use a type that leaves room for the tolerance's scale.
    shortfall = (polarity * (baseline - actual)).cast("decimal(32,6)")
    return (
        F.when((actual == 0) & (baseline == 0), -polarity)
        .when(shortfall <= 0, GREEN)
        .when(shortfall <= F.abs(baseline) * F.lit(tolerance), AMBER)
        .when(shortfall.isNotNull(), RED)
    )
