"""Derive refresh triggers from a stream of the signals defined in ``closebook.plans.refresh.gate``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebook.functions.logic import is_true
from closebook.operators.keyed import lookup
from closebook.operators.ordered import add_preceding_aggregates
from closebook.plans.refresh.gate import is_load_finished, newest
from closebook.sources.scratch import materialize
from closebook.sources.warehouse import Warehouse
from closebook.streaming.keyed import KeyedTable
from closebook.streaming.upsert import CATCH_UP_POLLING, Polling


def evaluate_finish_events(
    history: DataFrame, new_signals: DataFrame, upstream_process: str
) -> DataFrame:
    """Re-evaluate every finish event of ``upstream_process`` that the new signals can affect.

    ``idle_since`` is set if, strictly before the event, the flag was active and the last load had
    finished. A warehouse's history before its earliest new signal is aggregated into a single row.
    """
    affected_warehouses = new_signals.groupBy("warehouse_id").agg(
        F.min("at").alias("since")
    )
    event_time = F.when(F.col("at") >= F.col("since"), F.col("at"))
    events = (
        lookup(history, affected_warehouses, ["warehouse_id"], "inner")
        .groupBy("warehouse_id", event_time.alias("fired_at"))
        .agg(
            F.some(F.col("finished_process") == upstream_process).alias("finished"),
            newest("flag_active").alias("flag"),
            newest("log_text").alias("log"),
        )
    )
    events_with_prior_state = add_preceding_aggregates(
        events,
        ["warehouse_id"],
        [F.asc_nulls_first("fired_at")],
        {"flag_before": ("max", F.col("flag")), "log_before": ("max", F.col("log"))},
    )
    should_trigger = is_true(F.col("flag_before.value")) & is_load_finished(
        F.col("log_before.value")
    )
    return events_with_prior_state.filter(
        F.col("finished") & F.col("fired_at").isNotNull()
    ).select(
        "warehouse_id",
        "fired_at",
        F.when(should_trigger, F.col("log_before.at")).alias("idle_since"),
    )


def track_triggers(
    signals: DataFrame,
    upstream_process: str,
    warehouse: Warehouse,
    polling: Polling = CATCH_UP_POLLING,
) -> DataFrame:
    """Maintain ``refresh_triggers`` and return the finish events that trigger a refresh.

    A late signal can add or retract a trigger arbitrarily far back, so all signals are retained.
    They are stored in a table rather than in streaming state, where one warehouse's history would
    have to fit in a single task. A batch reads only the history partitions of its own warehouses.
    """
    signals = signals.dropna(subset=["warehouse_id", "at"])
    partitioning = "warehouse_id", polling.rows_per_partition
    history = KeyedTable(
        warehouse, "signal_history", signals.schema, signals.columns, *partitioning
    )
    trigger_schema = signals.selectExpr(
        "warehouse_id", "at fired_at", "at idle_since"
    ).schema
    trigger_keys = ["warehouse_id", "fired_at"]
    triggers = KeyedTable(
        warehouse, "refresh_triggers", trigger_schema, trigger_keys, *partitioning
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        new_signals = materialize(batch_df.distinct())
        history.upsert(new_signals)
        triggers.upsert(
            evaluate_finish_events(
                history.read_groups(new_signals), new_signals, upstream_process
            )
        )

    writer = signals.writeStream.foreachBatch(process_batch)
    polling.run(writer, warehouse, "refresh_triggers", history, triggers)
    return triggers.read().dropna(subset=["idle_since"])
