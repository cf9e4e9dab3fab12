"""Readiness checks that determine when a warehouse may start its full refresh.

The checks read a table of signals. Each signal has a ``warehouse_id``, an event timestamp ``at``,
a ``sequence`` tie-breaker of any orderable type, and one of the following:

- ``finished_process``: the name of a process that has just finished;
- ``flag_active``: a new value of the flag that enables automatic refreshes;
- ``log_text``: a line of the load log, which contains "end" when a load has finished.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebook.functions.logic import all_of, is_true
from closebook.sources.scratch import write_new_folder


def newest(signal_column: str) -> Column:
    """Aggregate to the ``at``, ``sequence`` and ``value`` of a column's latest non-null signal."""
    signal = F.struct("at", "sequence", F.col(signal_column).alias("value"))
    return F.max(F.when(F.col(signal_column).isNotNull(), signal))


def is_load_finished(log_text: Column) -> Column:
    """Check whether a log line indicates that the load has finished."""
    return is_true(log_text.contains("end"))


def compute_gate_states(signals_df: DataFrame, upstream: str) -> DataFrame:
    """Check per warehouse that ``upstream`` finished last, the flag is on and no load is running.

    A condition with no signals defaults to false.
    """
    conditions = {
        "upstream_last": is_true(newest("finished_process")["value"] == upstream),
        "flag_active": is_true(newest("flag_active")["value"]),
        "load_idle": is_load_finished(newest("log_text")["value"]),
    }
    return (
        signals_df.dropna(subset=["warehouse_id", "at"])
        .groupBy("warehouse_id")
        .agg(*[condition.alias(name) for name, condition in conditions.items()])
        .withColumn("start_refresh", all_of(map(F.col, conditions)))
    )


def refresh_ready_warehouses(
    signals_df: DataFrame, upstream: str, refresh: Callable[[DataFrame], object]
) -> DataFrame:
    """Call ``refresh`` with the IDs of the warehouses that are ready, if there are any.

    Returns the snapshot of the gate states used for that decision.
    """
    snapshot = write_new_folder(
        compute_gate_states(signals_df, upstream), open=F.count_if("start_refresh")
    )
    if snapshot.metrics["open"]:
        refresh(snapshot.rows.filter("start_refresh").select("warehouse_id"))
    return snapshot.rows
