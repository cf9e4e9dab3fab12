"""Exact prefix filter for Jaccard similarity (Xiao, Wang, Lin and Yu, 2008), without pair joins.

Shingles are ordered globally from rarest to most frequent. The overlap of two sets is bounded by
the number of shingles remaining in either set from their first common shingle onwards, so in a
matching pair that shingle must fall in the prefix of both. Boilerplate shingles sort last, so texts
with little else in common are pruned in bulk.

Per-shingle statistics are computed with aggregates, so the rows for a frequent shingle are never
collected in one place. The only window function runs over the shingles of a single set.
"""

from fractions import Fraction
from typing import TypeVar

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closebook.llm.workspace import Workspace

Sizes = TypeVar("Sizes", Column, np.ndarray)


def meets_similarity_threshold(
    overlap: Sizes, total_size: Sizes, threshold: float
) -> Sizes:
    """Check whether two sets meet the Jaccard threshold, using exact integer arithmetic."""
    numerator, denominator = Fraction(str(threshold)).as_integer_ratio()
    return overlap * (denominator + numerator) >= total_size * numerator


def max_partner_size(overlap: Sizes, size: Sizes, threshold: float) -> Sizes:
    """Return the largest partner size at which ``overlap`` meets the threshold for this ``size``."""
    numerator, denominator = Fraction(str(threshold)).as_integer_ratio()
    return overlap * (denominator + numerator) / numerator - size


def _has_multiple_components() -> Column:
    return (F.min("root") < F.max("root")).alias("several")


def _prefix_shingles(
    space: Workspace, shingle_sets: DataFrame, threshold: float
) -> DataFrame:
    """Return each set's prefix: the shingles that could be a match's first common shingle.

    ``left`` is the number of shingles remaining from that position onwards. Only shingles that also
    occur in another component are counted, since no others can contribute to the overlap.
    """
    exploded = shingle_sets.withColumn("size", F.size("shingles").cast("long")).select(
        "node", "root", "size", F.explode("shingles").alias("shingle")
    )
    frequencies = exploded.groupBy("shingle").agg(
        _has_multiple_components(), F.count("*").alias("holders")
    )
    shared_shingles = space.table(frequencies.filter("several").drop("several"))
    frequency_window = Window.partitionBy("node").orderBy(
        F.desc("holders"), F.desc("shingle")
    )
    remaining = F.row_number().over(frequency_window).cast("long").alias("left")
    ranked = exploded.join(shared_shingles, "shingle").select(
        *exploded.columns, remaining
    )
    in_prefix = meets_similarity_threshold(
        F.col("left"), F.col("left") + F.col("size"), threshold
    )
    return space.table(ranked.filter(in_prefix))


def filter_candidate_sets(
    space: Workspace, shingle_sets: DataFrame, threshold: float
) -> DataFrame:
    """Return the sets that could meet the similarity threshold with a set in another component.

    ``shingle_sets`` has one row per ``node``, with its component ``root`` and its distinct
    ``shingles``. The result has ``node``, ``root``, ``size`` and ``reach``, an upper bound on the
    overlap with such a partner. Both endpoints of every cross-component match are included.
    """
    prefixes = _prefix_shingles(space, shingle_sets, threshold)
    size = F.col("size")
    max_size = max_partner_size(F.col("left"), size, threshold)
    size_bounds = prefixes.groupBy("shingle").agg(
        _has_multiple_components(),
        F.min(size).alias("smallest"),
        F.max(max_size).alias("most_allowed"),
    )
    shared_prefixes = prefixes.join(
        space.table(size_bounds.filter("several")), "shingle"
    )
    candidates = shared_prefixes.filter(
        (F.col("smallest") <= max_size) & (size <= F.col("most_allowed"))
    )
    return space.table(
        candidates.groupBy("node", "root", "size").agg(F.max("left").alias("reach"))
    )
