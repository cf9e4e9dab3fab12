"""The countback method: express a balance as a number of days of recent flows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closebook.functions.amounts import AMOUNT_TYPE, safe_divide
from closebook.functions.logic import case_when

LOOKBACK_PERIODS = 6


def with_countback_days(
    periods: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[str],
    lookback: int = LOOKBACK_PERIODS,
) -> DataFrame:
    """Add ``whole_days`` and ``prorated_days``, computed from ``balance``, ``flow`` and ``days``.

    Flows are accumulated backwards from the current row, over at most ``lookback`` earlier rows,
    until they exceed the balance. ``whole_days`` sums the days of the periods fully covered before
    that point, and ``prorated_days`` adds the prorated share of the final period. Both are null if
    the flows never exceed the balance.

    ``periods`` has one row per series and period, so the calendar bounds each window's size.
    """
    window = Window.partitionBy(*partition_by).orderBy(*order_by)
    lagged_df = periods.withColumns(
        {
            f"_{name}_{offset}": F.lag(name, offset).over(window)
            for name in ("flow", "days")
            for offset in range(lookback + 1)
        }
    )
    remaining_balance = F.col("balance")
    elapsed_days = F.lit(0)
    branches = []
    for offset in range(lookback + 1):
        flow = F.col(f"_flow_{offset}")
        days = F.col(f"_days_{offset}")
        partial_days = days * safe_divide(remaining_balance, flow)
        day_counts = F.struct(
            elapsed_days.cast(AMOUNT_TYPE).alias("whole"), partial_days.alias("share")
        )
        branches.append((flow > remaining_balance, day_counts))
        remaining_balance = remaining_balance - flow
        elapsed_days = elapsed_days + days
    return lagged_df.withColumn("_days", case_when(branches)).select(
        *periods.columns,
        F.col("_days.whole").alias("whole_days"),
        (F.col("_days.whole") + F.col("_days.share")).alias("prorated_days"),
    )
