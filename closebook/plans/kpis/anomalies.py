"""Anomaly detection for published KPI values.

Each series is first aggregated to one row per period, so the number of periods bounds every window
partition. All baselines are medians, so an outlier neither masks itself nor causes its neighbors
to be flagged.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from closebook.operators.keyed import lookup
from closebook.operators.shares import in_shares
from closebook.sources.scratch import materialize
from closebook.sources.warehouse import read_table

KPI = ["code", "type_of_calc"]
SERIES_KEY = ["sources", "oru", "mru", "data_type", "currency", "type_period", *KPI]
TIME_COLUMNS = ["fiscal_year", "period_no"]

NEIGHBOURS = 3
ANOMALY_THRESHOLD = 5.0
# Converts the median absolute deviation (MAD) of Gaussian noise to its standard deviation.
MAD_TO_SIGMA = 1.4826
# In a non-constant series, deviations below this fraction of its median magnitude count as noise.
NOISE_FLOOR = 0.02
MIN_AMOUNT = 1e-6
# Weight of the KPI's pooled spread, expressed as a number of the series' own periods.
PRIOR_WEIGHT_PERIODS = 4


def _median_bounds(sorted_values: Column) -> tuple[Column, Column]:
    """Return the lower and upper median of a sorted array."""
    midpoint = (F.size(sorted_values) - 1) / 2
    return F.get(sorted_values, F.floor(midpoint).cast("int")), F.get(
        sorted_values, F.ceil(midpoint).cast("int")
    )


def _neighbor_values(window: WindowSpec) -> Column:
    """Return the values of neighboring rows in ascending order, excluding the current row."""
    offsets = [offset for offset in range(-NEIGHBOURS, NEIGHBOURS + 1) if offset]
    values = F.array(
        *[
            F.lag("value", offset).over(window.orderBy(*TIME_COLUMNS))
            for offset in offsets
        ]
    )
    return F.sort_array(F.array_compact(values))


def _compute_period_stats(figures: DataFrame) -> DataFrame:
    """Compute each period's neighbor values, along with its series' level and MAD-based spread."""
    series_window = Window.partitionBy(*SERIES_KEY)
    value = F.col("value")
    seasonal_window = Window.partitionBy(*SERIES_KEY, F.col("period_no") % 3)
    smallest_by_magnitude = F.min_by(
        "amount", F.struct(F.abs("amount"), "amount")
    ).cast("double")
    abs_deviation = F.abs(value - sum(_median_bounds(F.col("adjacent"))) / 2)
    return (
        figures.dropna(subset=["amount"])
        .groupBy(*SERIES_KEY, *TIME_COLUMNS)
        .agg(smallest_by_magnitude.alias("value"), F.count("*").alias("figures"))
        .withColumn("adjacent", _neighbor_values(series_window))
        .withColumn("in_other_quarters", _neighbor_values(seasonal_window))
        .withColumn(
            "in_other_years",
            _neighbor_values(Window.partitionBy(*SERIES_KEY, "period_no")),
        )
        .withColumn("periods", F.count("*").over(series_window))
        .withColumn("level", F.percentile_approx(F.abs(value), 0.5).over(series_window))
        .withColumn("usual", F.median(abs_deviation).over(series_window) * MAD_TO_SIGMA)
    )


def _add_period_key(df: DataFrame) -> DataFrame:
    """Pack the series and time columns into a struct to use as a null-safe join key."""
    return df.withColumn("period", F.struct(*SERIES_KEY, *TIME_COLUMNS)).drop(
        *SERIES_KEY, *TIME_COLUMNS
    )


def _join_period_stats(figures: DataFrame, periods: DataFrame) -> DataFrame:
    """Deduplicate the KPI values and left join them to their period statistics."""
    joined = figures.distinct().join(periods.hint("merge"), "period", "left")
    return joined.select("period.*", *joined.drop("period").columns)


def _expected_value() -> Column:
    """Return the baseline closest to the amount.

    If a series has a single period with conflicting values, use the one smallest in magnitude.
    """
    amount = F.col("amount").cast("double")

    def fit_baseline(neighbors_col: str) -> Column:
        lower, upper = _median_bounds(F.col(neighbors_col))
        clamped = F.least(F.greatest(amount, lower), upper)
        fit = F.struct(
            F.abs(amount - clamped).alias("distance"), clamped.alias("expected")
        )
        return F.when(lower.isNotNull(), fit)

    best_fit = F.least(
        *map(fit_baseline, ["adjacent", "in_other_quarters", "in_other_years"])
    )
    return F.coalesce(
        best_fit["expected"], F.when(F.col("figures") > 1, F.col("value"))
    )


def compute_anomaly_scores(
    results: DataFrame, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Score each distinct KPI value by its deviation from the baseline of its series.

    ``expected`` is the closest of three medians: of the adjacent periods, of every third period,
    and of the same period in other years. ``score`` is the deviation from ``expected`` divided by
    the series' spread. The shorter the series, the more its spread is shrunk toward the KPI's
    pooled spread. In an otherwise constant series, any deviation is flagged.

    ``score_status`` is ``SCORED``, ``NO_AMOUNT`` or ``NOTHING_TO_COMPARE``. For the last two,
    ``is_anomaly`` is null.
    """
    figures = results.select(*SERIES_KEY, *TIME_COLUMNS, "amount")
    period_stats = materialize(
        in_shares(lambda df: _compute_period_stats(df.distinct()), SERIES_KEY, figures)
    )
    relative_spread = F.percentile_approx(F.try_divide("usual", "level"), 0.5).alias(
        "pooled"
    )
    pooled_stats = (
        period_stats.filter(F.col("periods") > PRIOR_WEIGHT_PERIODS)
        .groupBy(*KPI)
        .agg(relative_spread)
    )

    series_weight = F.greatest(F.lit(0), 1 - PRIOR_WEIGHT_PERIODS / F.col("periods"))
    blended_spread = series_weight * F.zeroifnull("usual") + (
        1 - series_weight
    ) * F.zeroifnull("pooled") * F.col("level")
    is_constant = (F.col("usual") == 0) & (
        F.array_min("adjacent") == F.array_max("adjacent")
    )
    spread = F.when(is_constant, 0).otherwise(
        F.greatest(blended_spread, F.col("level") * NOISE_FLOOR)
    )
    deviation = F.col("amount").cast("double") - F.col("expected")
    status = (
        F.when(F.col("amount").isNull(), "NO_AMOUNT")
        .when(F.col("expected").isNull(), "NOTHING_TO_COMPARE")
        .otherwise("SCORED")
    )
    return (
        in_shares(
            _join_period_stats,
            ["period"],
            _add_period_key(figures),
            _add_period_key(period_stats),
        )
        .transform(lookup, materialize(pooled_stats), KPI, nulls_match=True)
        .withColumn("expected", _expected_value())
        .withColumn(
            "score", deviation / F.greatest(spread, F.lit(MIN_AMOUNT / 2 / threshold))
        )
        .withColumns({"is_anomaly": F.abs("score") > threshold, "score_status": status})
        .select(*figures.columns, "expected", "score", "is_anomaly", "score_status")
    )


def kpi_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every distinct KPI value with its anomaly score and flag."""
    return compute_anomaly_scores(read_table(spark, data_dir, "kpi_results"))
