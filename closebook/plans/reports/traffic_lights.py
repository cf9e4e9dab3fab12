"""Green, amber and red scores of report values against their forecast or target.

The code lists configure which columns are compared and for which KPIs higher is better. All
comparisons are scored in a single pass over the cells.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from closebook.context import CURRENT_CLOSE, ReportingContext
from closebook.functions.periods import month_label, quarter_label
from closebook.functions.scoring import RED, traffic_light_score
from closebook.operators.keyed import lookup
from closebook.operators.reshape import unpivot_cells
from closebook.sources.codes import get_code_list
from closebook.sources.scratch import WriteResult, materialize
from closebook.sources.warehouse import Warehouse, read_table

TRAFFIC_LIGHT_LABEL = "TL"
# The key columns that identify a cell's report and its position in that report.
COMPARISON_KEY = [
    "oru",
    "mru",
    "team",
    "object_key",
    "kpi_key",
    "type_period",
    "fiscal_year",
    "month_no",
    "currency",
    "prompt_date",
]


def _get_comparison_labels(codes: DataFrame) -> DataFrame:
    """Return each comparison's measured and baseline column labels for all twelve close months."""
    sides = ["measured", "baseline"]
    comparisons = get_code_list(
        codes, "comparison", comparison="code", measured="measured", baseline="baseline"
    )
    month = F.col("close_month")
    label_with_month = F.replace("template", F.lit("{M}"), month_label(month))
    return (
        unpivot_cells(comparisons, ["comparison"], sides, "side", "template")
        .withColumn("close_month", F.explode(F.sequence(F.lit(1), F.lit(12))))
        .withColumn(
            "column_label",
            F.replace(label_with_month, F.lit("{Q}"), quarter_label(month)),
        )
        .drop("template")
    )


def get_polarities(codes: DataFrame) -> DataFrame:
    """Return the ``polarity`` of each ``kpi_key`` for each ``comparison`` that scores it."""
    polarities = get_code_list(
        codes, "polarity", kpi_key="code", comparison="mapped_to", polarity="factor"
    )
    return polarities.dropna()


def score_comparisons(cells: DataFrame, codes: DataFrame) -> DataFrame:
    """Compute a ``score`` per key, comparison and polarity; null if only one side has an amount."""

    def get_amount(side: str) -> Column:
        return F.max(F.when(F.col("side") == side, F.col("amount")))

    return (
        cells.withColumn("close_month", F.month("prompt_date"))
        .join(_get_comparison_labels(codes), ["close_month", "column_label"])
        .join(get_polarities(codes), ["kpi_key", "comparison"])
        .groupBy(*COMPARISON_KEY, "comparison", "polarity")
        .agg(
            traffic_light_score(
                get_amount("measured"), get_amount("baseline"), F.col("polarity")
            ).alias("score"),
            F.min("column_key").alias("first_key"),
        )
    )


def build_traffic_light_cells(cells: DataFrame, codes: DataFrame) -> DataFrame:
    """Return the traffic light scores as report cells.

    A traffic light's sort key ends in 5, which places it between the two compared columns. All rows
    of a KPI and unit pair share the sort key, so their traffic lights line up in one column.
    """
    scores = materialize(score_comparisons(cells, codes))
    group_keys = ["oru", "mru", "kpi_key", "comparison", "prompt_date"]
    sort_key_expr = F.concat(F.left(F.min("first_key"), F.lit(6)), F.lit("5"))
    sort_keys = scores.groupBy(*group_keys).agg(sort_key_expr.alias("column_key"))
    return lookup(scores, sort_keys, group_keys, nulls_match=True).select(
        *COMPARISON_KEY,
        F.lit(TRAFFIC_LIGHT_LABEL).alias("data_type"),
        "column_key",
        F.col("comparison").alias("column_label"),
        F.col("score").alias("amount"),
    )


def publish_lights(
    warehouse: Warehouse, context: ReportingContext, table: str = "report_cells"
) -> WriteResult:
    """Score the close's cells in a report table and overwrite that close's traffic lights."""
    report_table = warehouse.table(table)
    cells = report_table.read().filter(F.col("prompt_date") == context.month_end)
    traffic_lights = build_traffic_light_cells(cells, warehouse.read("master_codes"))
    slice_filter = {
        "prompt_date": [context.month_end.isoformat()],
        "data_type": [TRAFFIC_LIGHT_LABEL],
    }
    return report_table.replace_slice(traffic_lights, slice_filter)


def traffic_light_load(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    context: ReportingContext = CURRENT_CLOSE,
    table: str = "report_cells",
) -> DataFrame:
    """Add the traffic lights of the reporting month to a report table, and return them."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    return warehouse.run(
        "traffic_light_load", partial(publish_lights, table=table), context
    ).rows


def traffic_light_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore every close and return each report line's red count and current red streak.

    A line with several scores at one close takes the worst of them.
    """
    line_key = ["oru", "mru", "team", "object_key", "kpi_key", "currency", "comparison"]
    cells = read_table(spark, data_dir, "report_cells")
    scores_per_close = (
        score_comparisons(cells, read_table(spark, data_dir, "master_codes"))
        .dropna(subset=["score"])
        .groupBy(*line_key, "prompt_date")
        .agg(F.min("score").alias("score"))
    )
    close_date = F.col("prompt_date")
    is_red = F.col("score") == RED
    # Each window partition has one row per close, so its size is bounded by the number of closes.
    last_non_red_date = F.max(F.when(~is_red, close_date)).over(
        Window.partitionBy(*line_key)
    )
    return (
        scores_per_close.withColumn(
            "in_streak", F.coalesce(close_date > last_non_red_date, F.lit(True))
        )
        .groupBy(*line_key)
        .agg(
            F.count("*").cast("int").alias("closes"),
            F.count_if(is_red).cast("int").alias("red_closes"),
            F.max(close_date).alias("last_date"),
            F.max_by("score", close_date).alias("last_score"),
            F.count_if("in_streak").cast("int").alias("red_streak"),
        )
    )
