"""An additive model of categorical factors, fitted using only aggregations."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebook.functions.amounts import deterministic_sum
from closebook.operators.keyed import lookup
from closebook.sources.scratch import materialize

STEPS_PER_CHECKPOINT = 3


def _backfit_step(
    cells: DataFrame, factors: Sequence[str], shrinkage: float
) -> DataFrame:
    """Add each level's mean training residual to its fit, shrinking the update for rare levels."""
    keys = ["_model", *factors]
    residual = deterministic_sum(F.col("_sum") - F.col("_rows") * F.col("fitted"))
    effect = F.try_divide(residual, F.sum("_rows") + shrinkage)
    effects = cells.groupBy(*keys).agg(effect.alias("_effect"))
    joined_df = lookup(cells, effects, keys, nulls_match=True)
    return joined_df.withColumn(
        "fitted", F.col("fitted") + F.zeroifnull("_effect")
    ).drop("_effect")


def cross_fit_effects(
    df: DataFrame,
    key: str,
    target: Column,
    factors: Sequence[str],
    *,
    folds: int = 5,
    sweeps: int = 2,
    shrinkage: float = 1.0,
) -> DataFrame:
    """Add ``fitted``, an out-of-fold prediction of the target as a sum of one effect per factor.

    Rows are assigned to folds by a hash of ``key``, and each fold is predicted by a model trained
    on the others. All models are fitted together by backfitting, on data pre-aggregated to one row
    per combination of levels. Factors may have any cardinality; null counts as a level, and unseen
    levels have no effect.
    """
    folds_df = df.withColumn("_fold", F.pmod(F.xxhash64(key), F.lit(folds)))
    is_train = (F.col("_fold") != F.col("_model")).cast("int")
    cells = materialize(
        folds_df.withColumn("_model", F.explode(F.sequence(F.lit(0), F.lit(folds - 1))))
        .groupBy("_model", *factors)
        .agg(
            F.sum(is_train).alias("_rows"),
            deterministic_sum(is_train * target).alias("_sum"),
        )
        .withColumn("fitted", F.lit(0.0))
    )
    cells = _backfit_step(cells, [], shrinkage=0.0)
    for step, factor in enumerate(list(factors) * sweeps, start=1):
        cells = _backfit_step(cells, [factor], shrinkage)
        # Each step reads the cells twice, doubling the query plan, so truncate lineage periodically.
        if step % STEPS_PER_CHECKPOINT == 0:
            cells = materialize(cells)
    predictions = cells.select(F.col("_model").alias("_fold"), *factors, "fitted")
    return lookup(folds_df, predictions, ["_fold", *factors], nulls_match=True).drop(
        "_fold"
    )
