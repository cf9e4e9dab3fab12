"""Deduplication and lookup joins that tolerate heavily skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebook.functions.logic import all_of


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return each key's last row by ``order_by`` (nulls first), plus aggregates over all its rows.

    Uses an aggregation instead of a ranking window, so hot keys are reduced before the shuffle.
    Also works on streams. Select the required columns first: Spark cannot prune them afterwards.
    """
    value_columns = [name for name in rows.columns if name not in keys]
    latest = F.max_by(F.struct(*value_columns), F.struct(*order_by)).alias("_latest")
    extra_aggregates = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return (
        rows.groupBy(*keys)
        .agg(latest, *extra_aggregates)
        .select(*keys, "_latest.*", *aggregates)
    )


def lookup(
    rows: DataFrame,
    per_key: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    nulls_match: bool = False,
) -> DataFrame:
    """Join ``rows`` to a DataFrame aggregated on ``keys``, allowing skew join optimization.

    A plain join would reuse the aggregation's partitioning, but adaptive execution splits a skewed
    partition only if both sides are shuffled for the join itself. Null-safe equality forces that
    shuffle.
    """
    lookup_df = per_key if nulls_match else per_key.dropna(subset=list(keys))
    aliases = {key: f"_lookup_{key}" for key in keys}
    keys_match = all_of(
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    )
    return rows.join(lookup_df.withColumnsRenamed(aliases), keys_match, how).drop(
        *aliases.values()
    )
