"""Test that schema migrations preserve rows and that retries never lose a backup."""

from collections import Counter
from pathlib import Path

import pytest

from closebook import Warehouse
from closebook.plans.release.migration import (
    profile_columns,
    tables_migrate,
    tables_restore,
)
from closebook.sources.stored import StoredTable
from tests.support import count_rows, make_df

SCHEMA = "id int, `net.value` string, tags array<string>"
ROWS = [(1, "10", ["a"]), (1, "10", ["a"]), (2, "ten", None), (None, None, [])]
RELEASE_SCHEMAS = ["costs=site string, id bigint", "notes=note string"]


@pytest.fixture
def production(spark, output_dir):
    warehouse = Warehouse(spark, output_dir, output_dir)
    for name in ("costs", "other"):
        warehouse.table(name).replace(make_df(spark, SCHEMA, ROWS))
    return warehouse


def release(warehouse, tables=RELEASE_SCHEMAS, job=tables_migrate, **options):
    warehouse_dir = warehouse.output_dir
    return count_rows(
        job(
            warehouse.spark,
            warehouse_dir,
            tables=tables,
            output_dir=warehouse_dir,
            **options
        )
    )


def get_data_file_mtimes(warehouse):
    paths = Path(warehouse.output_dir).rglob("*.parquet")
    return {path: path.stat().st_mtime_ns for path in paths}


def test_release_is_idempotent_even_after_later_loads(spark, production):
    other_dirs = production.table("other").folders()
    assert release(production) == {
        ("costs", "RECREATED", 4): 1,
        ("notes", "CREATED", 0): 1,
    }
    assert production.read("costs").dtypes == [("site", "string"), ("id", "bigint")]
    assert count_rows(production.read("costs")) == Counter(
        (None, row[0]) for row in ROWS
    )

    production.table("costs").replace(production.read("costs").limit(1))
    mtimes_before = get_data_file_mtimes(production)
    assert {action for _, action, _ in release(production)} == {"ALREADY_RELEASED"}
    assert (
        get_data_file_mtimes(production) == mtimes_before
        and production.table("other").folders() == other_dirs
    )
    assert sorted(
        profile_columns(production, ["_TRANS_COPY_costs", "notes"]).collect()
    ) == [
        ("_TRANS_COPY_costs", "id", 1, 4, 3, 2),
        ("_TRANS_COPY_costs", "net.value", 2, 4, 3, 2),
        ("_TRANS_COPY_costs", "tags", 3, 4, 3, None),
        ("notes", "note", 1, 0, 0, 0),
    ]
    assert not production.has("_TRANS_COPY_notes") and not production.has(
        "_TRANS_COPY_other"
    )


def test_next_release_overwrites_backup(production):
    release(production)
    assert release(production, ["costs=id bigint"]) == {("costs", "RECREATED", 4): 1}
    assert production.read("_TRANS_COPY_costs").columns == ["site", "id"]
    named_release_result = release(production, ["costs=id bigint"], release="again")
    assert named_release_result == {("costs", "RECREATED", 4): 1}


def test_release_can_be_rolled_back_once_and_reapplied(production):
    release(production)
    rollback_result = release(production, ["costs", "notes"], tables_restore)
    assert rollback_result == {("costs", "RESTORED", 4): 1, ("notes", "NO_COPY", 0): 1}
    assert production.read("other").exceptAll(production.read("costs")).isEmpty()
    assert release(production, ["costs"], tables_restore) == {
        ("costs", "ALREADY_RESTORED", 0): 1
    }
    assert release(production)["costs", "RECREATED", 4] == 1


@pytest.mark.parametrize("stopped_after", ["_TRANS_COPY_costs", "costs"])
def test_failure_after_either_publish_loses_no_data(
    production, monkeypatch, stopped_after
):
    def publish_then_fail(table, *args, original_publish=StoredTable.publish):
        original_publish(table, *args)
        if table.name == stopped_after:
            raise ConnectionError("stopped")

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(StoredTable, "publish", publish_then_fail)
        release(production)
    release(production)
    assert (
        production.read("_TRANS_COPY_costs")
        .exceptAll(production.read("other"))
        .isEmpty()
    )
    assert production.read("_TRANS_COPY_costs").count() == len(ROWS)
    assert count_rows(production.read("costs")) == Counter(
        (None, row[0]) for row in ROWS
    )


def test_failed_cast_leaves_table_unchanged(production):
    with pytest.raises(Exception, match="CAST_INVALID_INPUT"):
        release(production, ["costs=`net.value` int"])
    assert count_rows(production.read("costs"), "id", "`net.value`") == Counter(
        row[:2] for row in ROWS
    )
