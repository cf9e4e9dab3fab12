"""Check that every job handles empty tables and has no unscalable operators in its query plans."""

import re

import pytest

from closebook.jobs import discover_default_arg_jobs
from closebook.sources.schemas import SCHEMAS
from closebook.sql_files import find_sql_files
from tests.support import (
    UNSCALABLE_PLAN_PATTERN,
    configured,
    write_input_tables,
    plan,
    get_sample_dir,
)

JOBS = discover_default_arg_jobs()
AUDITED_STEP_COUNTS = {"full_refresh": 6, "source_load_audit": 4, "workbook_refresh": 3}


@pytest.fixture(scope="module")
def empty_tables(spark, tmp_path_factory):
    return write_input_tables(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(SCHEMAS, [])
    )


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_on_empty_tables(spark, empty_tables, written_plans, name):
    result = JOBS[name](spark, empty_tables)
    assert (
        UNSCALABLE_PLAN_PATTERN.findall("\n".join([*written_plans, plan(result)])) == []
    )
    if name in AUDITED_STEP_COUNTS:
        assert [row.rows_written for row in result.collect()] == [
            0
        ] * AUDITED_STEP_COUNTS[name]
    else:
        assert result.collect() == []


@pytest.mark.parametrize("name", sorted(JOBS.keys() - find_sql_files().keys()))
def test_job_without_sql_file_has_scalable_plans_on_sample_data(
    spark, written_plans, name
):
    result = JOBS[name](spark, get_sample_dir("sf0.01"))
    assert (
        UNSCALABLE_PLAN_PATTERN.findall("\n".join([*written_plans, plan(result)])) == []
    )
    assert result.head() is not None


def test_plan_check_detects_unpartitioned_window(spark):
    numbered_df = spark.range(0, 9, 1, 3).selectExpr("row_number() OVER (ORDER BY id)")
    assert UNSCALABLE_PLAN_PATTERN.search(plan(numbered_df))


@pytest.mark.parametrize(
    "name, pushed, unread",
    [
        ("dso_countback", "EqualTo(sources,BPC_MGMK)", "calc_name"),
        ("forecast_normalize", "In(currency, [EUR,USD])", "exported_at"),
        ("team_rollup", "EqualTo(is_co,YYY)", "actual_eur"),
        ("source_table_function", "EqualTo(type_period,ITM)", "oru"),
        ("site_ingest_status", "StringStartsWith(relative_path,sites/)", "size_bytes"),
        ("stage_listing", "PushedFilters", "file_bytes"),
    ],
)
def test_predicate_pushdown_and_column_pruning(spark, name, pushed, unread):
    with configured(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
        scans = "\n".join(
            re.findall("FileScan.*", plan(JOBS[name](spark, get_sample_dir("sf0.001"))))
        )
    assert pushed in scans and f"{unread}:" not in scans
