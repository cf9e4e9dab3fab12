"""Test approximate aggregations against exact results, and models on held-out data."""

import math
import random
from bisect import bisect_left, bisect_right
from collections import defaultdict
from decimal import Decimal
from statistics import mean, median

import pytest
from pyspark.sql import functions as F

from closebook.context import CURRENT_CLOSE
from closebook.plans.forecast.extract import approx_heavy_units, approx_unit_coverage
from closebook.plans.kpis.analysis import monthly_sales
from closebook.plans.kpis.anomalies import compute_anomaly_scores
from closebook.plans.kpis.models import predict_sales_baseline, sales_baseline_model
from closebook.plans.staff.history import get_staff_as_of
from closebook.plans.staff.pay import (
    POSITION_KEY,
    approx_salary_bands,
    predict_salaries,
    salary_benchmark_model,
)
from closebook.sources.warehouse import read_table
from closebook.sql_files import load_sql
from tests.support import count_rows, make_df, run_sql, get_sample_dir

parametrize_datasets = pytest.mark.parametrize("tables", ["sf0.1", "odd"])


def fetch_sql_rows(query, data_dir):
    return [tuple(row.values()) for row in run_sql(query, data_dir).to_pylist()]


@parametrize_datasets
def test_unit_coverage_is_within_five_percent(spark, tables):
    query = """
        SELECT plan_item, currency, time_label, count(*), count(DISTINCT (oru, business))
        FROM forecast_extract WHERE oru IS NOT NULL AND business IS NOT NULL GROUP BY ALL
    """
    exact_counts = {
        row[:3]: row[3:] for row in fetch_sql_rows(query, get_sample_dir(tables))
    }
    estimates = approx_unit_coverage(spark, get_sample_dir(tables)).collect()
    assert len(estimates) == len(exact_counts)
    for row in estimates:
        line_count, pair_count = exact_counts[row[:3]]
        assert (
            row.line_count == line_count
            and abs(row.unit_pairs - pair_count) <= 0.05 * pair_count
        )


def test_sketches_are_accurate_at_high_cardinality_and_distinct_count_ignores_duplicates(
    spark, tmp_path
):
    skewed_unit = F.when(F.col("id") % 100 == 0, "heavy").when(
        F.col("id") % 250 == 1, "light"
    )
    lines_df = spark.range(200_000).select(
        F.coalesce(skewed_unit, F.col("id").cast("string")).alias("oru"),
        F.col("id").cast("string").alias("business"),
    )
    estimates = set()
    for df in (lines_df, lines_df.repartition(3)):
        df.write.mode("append").parquet(str(tmp_path / "forecast_extract.parquet"))
        estimates.add(approx_unit_coverage(spark, str(tmp_path)).first().unit_pairs)
    assert list(estimates) == [pytest.approx(200_000, rel=0.05)]
    (heavy_hitter,) = approx_heavy_units(spark, str(tmp_path)).collect()
    assert (
        heavy_hitter[:2] == ("heavy", 400_000)
        and abs(heavy_hitter.line_count - 4000) <= 0.005 * 400_000
    )


@parametrize_datasets
def test_approx_heavy_units_finds_all_heavy_hitters(spark, tables):
    query = (
        "SELECT oru, count(*) FROM forecast_extract WHERE oru IS NOT NULL GROUP BY oru"
    )
    exact_counts = dict(fetch_sql_rows(query, get_sample_dir(tables)))
    total_lines = sum(exact_counts.values())
    estimates = approx_heavy_units(spark, get_sample_dir(tables)).collect()
    heavy_hitters = {
        unit for unit, count in exact_counts.items() if count >= 0.01 * total_lines
    }
    assert heavy_hitters <= {row.oru for row in estimates}
    for row in estimates:
        assert (
            row.total_lines == total_lines
            and exact_counts[row.oru] >= 0.005 * total_lines
        )
        assert abs(row.line_count - exact_counts[row.oru]) <= 0.005 * total_lines


@parametrize_datasets
def test_salary_quartiles_are_within_rank_error_bounds(spark, tables):
    query = f"""
        SELECT grade_code, country_code, list(annual_salary ORDER BY annual_salary)
        FROM ({load_sql("staff_at_close")})
        WHERE annual_salary IS NOT NULL AND coalesce(termination_date >= DATE '2024-05-31', true)
        GROUP BY ALL
    """
    salaries_by_group = {
        row[:2]: row[2] for row in fetch_sql_rows(query, get_sample_dir(tables))
    }
    bands = approx_salary_bands(spark, get_sample_dir(tables)).collect()
    assert {row[:2]: row.employees for row in bands} == {
        key: len(group_salaries) for key, group_salaries in salaries_by_group.items()
    }
    for row in bands:
        for quantile, salary in zip((0.25, 0.5, 0.75), row[3:]):
            salaries = salaries_by_group[row[:2]]
            assert salary in salaries
            assert bisect_right(salaries, salary) >= math.floor(
                (quantile - 0.01) * row.employees
            )
            assert bisect_left(salaries, salary) + 1 <= math.ceil(
                (quantile + 0.01) * row.employees
            )


@parametrize_datasets
def test_salary_benchmark_halves_mae_of_median_baseline(spark, tables):
    staff_query = load_sql("staff_at_close")
    salary_query = f"SELECT employee_code, annual_salary FROM ({staff_query}) WHERE annual_salary > 0"
    rows = salary_benchmark_model(spark, get_sample_dir(tables)).collect()
    assert sorted(row[:2] for row in rows) == sorted(
        fetch_sql_rows(salary_query, get_sample_dir(tables))
    )
    assert all(0 < row.expected_salary < math.inf for row in rows)
    median_salary = median(row.annual_salary for row in rows)
    mae = mean(abs(float(row.annual_salary) - row.expected_salary) for row in rows)
    assert mae <= mean(abs(row.annual_salary - median_salary) for row in rows) / 2


def test_salary_does_not_leak_into_its_own_prediction(spark):
    history_df = read_table(spark, get_sample_dir("sf0.001"), "employee_history")
    staff_df = get_staff_as_of(
        history_df, CURRENT_CLOSE.month_end, *POSITION_KEY, "hire_date", "annual_salary"
    )
    before = dict(predict_salaries(staff_df).drop("annual_salary").collect())
    target_employee = min(before)
    perturbed_salary = F.col("annual_salary") * F.when(
        F.col("employee_code") == target_employee, 50
    ).otherwise(1)
    perturbed_df = staff_df.withColumn("annual_salary", perturbed_salary).repartition(7)
    after = dict(predict_salaries(perturbed_df).drop("annual_salary").collect())
    assert after[target_employee] == before[target_employee] and after != before


@parametrize_datasets
def test_sales_baseline_beats_the_mean_in_most_series(spark, tables):
    training, actuals = defaultdict(list), {}
    for oru, mru, year, month, amount in fetch_sql_rows(
        load_sql("monthly_sales"), get_sample_dir(tables)
    ):
        if 2021 <= year <= 2023:
            training[oru, mru].append(float(amount))
        elif year == 2024:
            actuals[oru, mru, month] = amount
    expected_keys = [
        (*key, month)
        for key in training
        if len(training[key]) >= 12
        for month in range(1, 6)
    ]
    rows = sales_baseline_model(spark, get_sample_dir(tables)).collect()
    assert sorted(row[:4] for row in rows) == sorted(
        (*key, actuals.get(key)) for key in expected_keys
    )
    assert all(math.isfinite(row.predicted) for row in rows)

    error_reduction = defaultdict(float)
    for row in rows:
        if row.actual_amount is not None:
            actual = float(row.actual_amount)
            error_reduction[row[:2]] += abs(mean(training[row[:2]]) - actual) - abs(
                row.predicted - actual
            )
    assert mean(value > 0 for value in error_reduction.values()) >= 0.6


def test_sales_baseline_excludes_prediction_year_from_training(spark):
    sales_df = monthly_sales(read_table(spark, get_sample_dir("sf0.01"), "kpi_results"))
    with_holdout, without_holdout = (
        count_rows(predict_sales_baseline(df, CURRENT_CLOSE).drop("actual_amount"))
        for df in (sales_df, sales_df.filter("fiscal_year < 2024").repartition(7))
    )
    assert with_holdout == without_holdout


def test_sales_baseline_fits_seasonality_and_trend_and_handles_negative_series(spark):
    months = [(year, month) for year in (2021, 2022, 2023) for month in range(1, 13)]
    rows = [
        ("growing", "x", year, month, Decimal(month * 2 ** (year - 2021)))
        for year, month in months
    ]
    rows += [("losing", "x", year, month, Decimal(-4)) for year, month in months]
    sales_df = make_df(
        spark,
        "oru string, mru string, fiscal_year int, period_no int, amount decimal(26,6)",
        rows,
    )
    predictions = (
        predict_sales_baseline(sales_df, CURRENT_CLOSE)
        .orderBy("oru", "period_no")
        .collect()
    )
    assert [row.predicted for row in predictions] == pytest.approx(
        [8, 16, 24, 32, 40, *[-4] * 5]
    )


def test_injected_anomalies_are_flagged_with_few_false_positives(spark):
    # The anomalies are synthetic: misplaced decimal points, zeroed amounts and flipped signs.
    rng, rows, injected = random.Random(4), [], set()
    for series_id in map(str, range(60)):
        level = rng.uniform(1e2, 1e6)
        anomaly_month = rng.randrange(36)
        for month in range(36):
            value = (
                level
                * (1 + month / 100 + 0.15 * math.sin(month / 2))
                * rng.gauss(1, 0.04)
            )
            key = {
                "oru": series_id,
                "fiscal_year": 2021 + month // 12,
                "period_no": month % 12 + 1,
            }
            if month == anomaly_month:
                value *= rng.choice([10, 0, -1])
                injected.add(tuple(key.values()))
            rows.append(key | {"type_period": "ITM", "amount": Decimal(round(value))})
    rows.append(
        {
            "oru": "new",
            "fiscal_year": 2024,
            "period_no": 1,
            "type_period": "ITM",
            "amount": 1,
        }
    )

    scores_df = compute_anomaly_scores(make_df(spark, "kpi_results", rows))
    flagged = set(
        count_rows(scores_df.filter("is_anomaly"), "oru", "fiscal_year", "period_no")
    )
    assert len(flagged & injected) >= 0.95 * len(injected)
    assert len(flagged - injected) <= 0.005 * len(rows)
    assert count_rows(scores_df.filter("oru = 'new'"), "score", "is_anomaly") == {
        (None, None): 1
    }


def test_long_quarter_end_months_are_not_anomalies(spark):
    rows = [
        {"fiscal_year": 2024, "period_no": month, "type_period": "ITM", "amount": days}
        for month, days in enumerate([28, 28, 35] * 4, start=1)
    ]
    assert count_rows(
        compute_anomaly_scores(make_df(spark, "kpi_results", rows)), "score"
    ) == {(0,): 12}


def test_every_row_is_scored_or_marked_unscored(spark):
    outlier = 1_000_000_000
    series = {
        "short": [100] * 6 + [outlier],
        "very short": [100, 103, outlier],
        "zeros": [0] * 5 + [outlier] + [0] * 6,
        "constant": [100] * 5 + [101] + [100] * 6,
        "noisy": [100, 104, 97, 102, 99, 95, 103, 100],
        "lone": [7],
    }
    values = [
        (name, "ITM", *point)
        for name, amounts in series.items()
        for point in enumerate(amounts, 1)
    ]
    values += [("noisy", "ITM", 3, -outlier), ("noisy", "ITM", 9, None)]
    values += [
        ("quarters", "ITQ", *point) for point in enumerate([10, 11, outlier, 10], 1)
    ]
    rows = [
        dict(zip(["oru", "type_period", "period_no", "amount"], row)) for row in values
    ]
    scores = compute_anomaly_scores(make_df(spark, "kpi_results", rows * 2)).collect()
    assert len(scores) == len(rows)
    assert {(row.oru, row.amount) for row in scores if row.is_anomaly} == {
        *((name, outlier) for name in ("short", "very short", "zeros", "quarters")),
        ("constant", 101),
        ("noisy", -outlier),
    }
    unscored = {(row.oru, row.score_status) for row in scores if row.is_anomaly is None}
    assert unscored == {("lone", "NOTHING_TO_COMPARE"), ("noisy", "NO_AMOUNT")}
