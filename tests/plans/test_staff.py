"""Test the tables written by the staff jobs."""

from datetime import date

import pytest

from closebook import Warehouse
from closebook.plans.staff import grid
from closebook.plans.staff.integrity import constrained_table_load
from closebook.plans.staff.org_chart import hierarchy_descendants
from closebook.sql_files import load_sql
from tests.support import (
    assert_same_rows,
    count_rows,
    write_input_tables,
    run_sql,
    get_sample_dir,
)


def version(version_id, employee_code, **overrides):
    dates = {"start_date": date(2024, 1, 1), "end_date": date.max}
    ids = {"version_id": version_id, "employee_code": employee_code, "payee_id": 1}
    return ids | dates | overrides


def test_eligibility_sync_is_idempotent_and_logs_merge_counts(spark, output_dir):
    data_dir = get_sample_dir("sf0.01")
    for user in ("first", "second"):
        synced_df = grid.eligibility_sync(
            spark, data_dir, output_dir=output_dir, user=user
        )
        assert_same_rows(synced_df, run_sql(load_sql("eligibility_sync"), data_dir))

    warehouse = Warehouse(spark, data_dir, output_dir)
    counts_by_user = dict(
        warehouse.log.read().select("user_name", "counts").dropna().collect()
    )
    _, inserted, updated, deleted, ambiguous = (
        sum(column.to_pylist())
        for column in run_sql(load_sql("eligibility_merge_counts"), data_dir)
    )
    assert counts_by_user["first"] == {
        "population_inserted": inserted,
        "population_updated": updated,
        "population_deleted": deleted,
        "flags_inserted": 0,
        "flags_updated": inserted + updated,
        "flags_deleted": 0,
        "ambiguous_keys": ambiguous,
    }
    assert (
        counts_by_user["second"]["population_inserted"]
        == counts_by_user["second"]["population_deleted"]
        == 0
    )
    assert warehouse.read("eligibility_conflicts").count() == ambiguous > 0


def test_sync_leaves_unselected_processes_unchanged(spark):
    data_dir = get_sample_dir("sf0.01")
    process_id = run_sql(load_sql("eligibility_snapshot"), data_dir)["process_id"][
        0
    ].as_py()
    expected_query = f"WITH chosen AS (SELECT {process_id}) SELECT * FROM ({load_sql('synced_grid')})"
    assert_same_rows(
        grid.eligibility_sync(spark, data_dir, process_id=process_id),
        run_sql(expected_query, data_dir),
    )
    unchanged_df = grid.eligibility_scope_sync(spark, data_dir, scope="no such scope")
    assert_same_rows(unchanged_df, run_sql("FROM eligibility", data_dir))


@pytest.mark.parametrize(
    "job, changed",
    [
        (grid.eligibility_status_merge, ["status_code", "hidden_flag"]),
        (grid.update_from_latest, ["job_code", "annual_salary"]),
    ],
)
def test_update_preserves_other_columns(spark, output_dir, job, changed):
    warehouse = Warehouse(spark, get_sample_dir("sf0.01"), output_dir)
    before_df = warehouse.read("eligibility")
    result = job(spark, warehouse.data_dir, output_dir=output_dir)
    after_df = warehouse.read("eligibility")
    assert after_df.dtypes == before_df.dtypes
    assert count_rows(after_df.drop(*changed)) == count_rows(before_df.drop(*changed))
    assert (
        count_rows(after_df, *changed)
        == count_rows(result, *changed)
        != count_rows(before_df, *changed)
    )


def test_second_constrained_load_appends_rows_and_continues_id_sequence(
    spark, tmp_path, output_dir
):
    batches = [
        [version(5, "a"), version(3, "b")],
        [
            version(1, "a"),
            version(7, "c"),
            version(8, "d", payee_id=None, job_code="?"),
        ],
    ]
    for history in batches:
        data_dir = write_input_tables(
            tmp_path, employee_history=history, master_codes=[]
        )
        constrained_table_load(spark, data_dir, output_dir=output_dir)
    warehouse = Warehouse(spark, data_dir, output_dir)
    assert count_rows(warehouse.read("employee_versions"), "id", "version_id") == {
        (1, 3): 1,
        (2, 5): 1,
        (3, 7): 1,
    }
    rejects_df = warehouse.read("employee_version_rejects")
    assert dict(rejects_df.select("version_id", "reasons").collect()) == {
        1: [("DUPLICATE", "employee_code, start_date")],
        8: [("REQUIRED", "payee_id"), ("NO_PARENT", "job_code")],
    }


def test_many_conflicting_versions_are_reported_instead_of_merged(
    spark, tmp_path, output_dir
):
    process = (1, 1, "SC01", 1, 2024, date(2024, 5, 1), date(2024, 6, 1), ["C"])
    history = [
        version(
            i, "tangled", company_code="C", status_code=1, payee_id=i, annual_salary=i
        )
        for i in range(50_000)
    ]
    existing_rows = [
        {"process_id": 1, "employee_code": "tangled", "job_code": "as entered"}
    ]
    data_dir = write_input_tables(
        tmp_path,
        merit_processes=[process],
        employee_history=history,
        eligibility=existing_rows,
    )
    synced_df = grid.eligibility_sync(spark, data_dir, output_dir=output_dir)
    assert count_rows(synced_df, "job_code") == {("as entered",): 1}
    conflicts_df = Warehouse(spark, data_dir, output_dir).read("eligibility_conflicts")
    assert conflicts_df.collect() == [(1, "tangled", "payee_id,annual_salary")]


def test_hierarchy_descendants_returns_subtree_of_given_root(spark, tmp_path):
    history = [
        version(1, "a"),
        version(2, "b", manager_code="a"),
        version(3, "c", manager_code="b"),
    ]
    descendants_df = hierarchy_descendants(
        spark, write_input_tables(tmp_path, employee_history=history), roots=["b"]
    )
    assert count_rows(descendants_df) == {("b", "a", "b", 0): 1, ("c", "b", "b", 1): 1}
