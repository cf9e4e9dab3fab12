import re
import shutil
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from closebook import Warehouse
from closebook.plans.kpis.scenarios import replace_source_slice
from closebook.sources import files
from closebook.sources.contents import DeliveryChangedError
from closebook.sources.layout import TABLE_SETS
from closebook.sources.scratch import new_scratch_path, get_shared_folder
from closebook.sources.stored import ConcurrentModificationError, StoredTable
from closebook.sources.warehouse import read_table
from tests.support import (
    make_arrow_table,
    count_rows,
    configured,
    write_input_tables,
    make_df,
    plan,
    get_sample_dir,
)

SCHEMA = "source string, value bigint"
ROWS = [("A", 1), ("A", 1), ("a", 2), ("", 3), (None, 4)]


@pytest.fixture(params=[None, "source"], ids=["whole", "sliced"])
def table(request, spark, output_dir):
    table = StoredTable(
        spark, "values", output_dir, output_dir, sliced_by=request.param
    )
    table.replace(make_df(spark, SCHEMA, ROWS))
    return table


def reopen_table(table):
    return Warehouse(table.spark, *[table.places[0].root] * 2).table(table.name)


def make_failing_df(spark):
    """Return a DataFrame whose last task fails, to simulate a partial write."""
    value = F.when(F.col("id") < 3, F.col("id")).otherwise(F.raise_error("out of luck"))
    return spark.range(0, 4, 1, 4).select(
        F.lit("A").alias("source"), value.alias("value")
    )


def test_table_can_be_overwritten_by_query_on_itself(table):
    snapshot_df = table.read()
    assert table.replace(snapshot_df.filter("value > 2")).count == 2
    assert count_rows(table.read()) == Counter(ROWS[3:])
    assert count_rows(snapshot_df) == Counter(ROWS)


def test_replace_slice_overwrites_exact_matches_and_accepts_empty_input(spark, table):
    for value in (7, 8):
        table.replace_slice(make_df(spark, SCHEMA, [("A", value)]), {"source": ["A"]})
    assert count_rows(table.read()) == Counter([("A", 8), *ROWS[2:]])
    assert count_rows(spark.read.parquet(*table.folders())) == count_rows(table.read())
    table.replace_slice(make_df(spark, SCHEMA, []), {"source": ["A", ""]})
    assert count_rows(table.read()) == Counter([("a", 2), (None, 4)])


def test_rows_appended_to_replaced_slice_persist_until_next_replace(spark, table):
    table.replace_slice(make_df(spark, SCHEMA, []), {"source": ["A"]})
    table.append(make_df(spark, SCHEMA, [("A", 9)]))
    assert count_rows(table.read()) == Counter([("A", 9), *ROWS[2:]])
    table.replace_slice(make_df(spark, SCHEMA, []), {"source": ["A"]})
    assert count_rows(spark.read.parquet(*table.folders())) == Counter(ROWS[2:])


def test_replace_slice_rejects_rows_outside_slice(spark, table):
    with pytest.raises(ValueError, match="outside the slice"):
        table.replace_slice(make_df(spark, SCHEMA, [(None, 1)]), {"source": ["A"]})
    assert count_rows(table.read()) == Counter(ROWS)


def test_append_resolves_columns_by_name_and_append_once_is_idempotent(spark, table):
    for _ in range(2):
        table.append(make_df(spark, "value int", [(9,)]))
        table.append_once(make_df(spark, "value int", [(9,)]), "monthly")
    assert table.read().dtypes == [("source", "string"), ("value", "bigint")]
    assert count_rows(table.read()) == Counter(ROWS + [(None, 9)] * 3)


def test_append_once_replaces_previous_load_after_update(spark, table):
    table.append_once(make_df(spark, SCHEMA, [("load", 5)]), "monthly")
    updates = {"value": F.col("value") * 2, "before": F.col("value")}
    assert (
        table.update(lambda df: df.withColumns(updates)).filter("before = 5").count()
        == 1
    )
    table.append_once(make_df(spark, SCHEMA, [("load", 7)]), "monthly")
    assert count_rows(table.read()) == Counter(
        [("load", 7), *[(key, 2 * value) for key, value in ROWS]]
    )


def test_failed_write_leaves_table_unchanged(spark, table):
    write_ops = [
        table.replace,
        table.append,
        lambda df: table.replace_slice(df, {"source": ["A"]}),
    ]
    for write_op in write_ops:
        with pytest.raises(Exception, match="out of luck"):
            write_op(make_failing_df(spark))
        assert count_rows(table.read()) == Counter(ROWS)


def test_write_does_not_overwrite_concurrent_commit(spark, table, monkeypatch):
    def stage_with_concurrent_write(df, **metrics):
        reopen_table(table).append_once(make_df(spark, SCHEMA, [("other", 5)]), "other")
        return StoredTable.stage(table, df, **metrics)

    monkeypatch.setattr(table, "stage", stage_with_concurrent_write)
    with pytest.raises(ConcurrentModificationError):
        table.append_once(make_df(spark, SCHEMA, [("slow", 6)]), "slow")
    assert count_rows(table.read()) == Counter([*ROWS, ("other", 5)])


def test_overwrite_fails_if_table_changed_since_read(spark, table):
    stale_df = table.read()
    reopen_table(table).append_once(make_df(spark, SCHEMA, [("other", 5)]), "other")
    with pytest.raises(ConcurrentModificationError):
        table.replace(stale_df)
    with pytest.raises(ConcurrentModificationError):
        table.publish(stale_df.schema, [table.stage(stale_df)])
    assert table.replace(table.read()).count == len(ROWS) + 1


def test_overwrite_preserves_concurrently_appended_rows(spark, table):
    stale_df = table.read()
    reopen_table(table).append(make_df(spark, SCHEMA, [("other", 5)]))
    table.replace(stale_df)
    assert count_rows(table.read()) == Counter([*ROWS, ("other", 5)])


def test_slices_are_stored_as_folders_and_late_input_file_raises(spark, tmp_path):
    def write_input_file(name, *sources):
        arrow_table = make_arrow_table(
            "sources string", [(source,) for source in sources]
        )
        pq.write_table(arrow_table, tmp_path / "kpi_results.parquet" / name)

    (tmp_path / "kpi_results.parquet").mkdir()
    table = Warehouse(spark, str(tmp_path), str(tmp_path)).table("kpi_results")
    write_input_file("first file.parquet", "A", "B", "B", None)
    table.replace_slice(make_df(spark, "sources string", [("A",)]), {"sources": ["A"]})
    folders_before = set(table.folders())
    table.replace_slice(make_df(spark, "sources string", []), {"sources": ["A"]})
    assert len(folders_before) == 3 and set(table.folders()) < folders_before
    write_input_file("second [1].parquet", "C")
    with pytest.raises(DeliveryChangedError):
        table.read()
    table.ignore_delivery()
    table.append(make_df(spark, "sources string", [("C",)]))
    assert count_rows(table.read(), "sources") == {("B",): 2, (None,): 1, ("C",): 1}


@pytest.mark.parametrize(
    "name, column, values",
    [
        (
            "kpi_results",
            "sources",
            ["EFR", "efr", "EFR ", "007", "", None, "ż/=%", "x" * 300],
        ),
        ("report_cells", "prompt_date", [date(2024, 5, 31), date(2024, 4, 30), None]),
    ],
)
def test_slices_support_partition_pruning_and_values_round_trip(
    spark, output_dir, name, column, values
):
    warehouse = Warehouse(spark, output_dir, output_dir)
    df = make_df(spark, name, [{column: value} for value in values])
    warehouse.table(name).replace(df)
    assert (warehouse.read(name).dtypes, count_rows(warehouse.read(name))) == (
        df.dtypes,
        count_rows(df),
    )

    filtered_df = warehouse.read(name).filter(F.col(column) == values[0])
    with configured(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
        assert re.search(
            rf"PartitionFilters: \[[^]]*\({column}#\d+ = {values[0]}\)",
            plan(filtered_df),
        )
    (pruned_file,) = Path(output_dir).rglob(f"{column}={values[1]}/*.parquet")
    # Corrupt this file so the scan fails unless its partition is pruned.
    pruned_file.write_bytes(bytes(pruned_file.stat().st_size))
    assert count_rows(filtered_df, column) == {(values[0],): 1}


def test_replaced_table_is_unchanged_after_moving_input_and_warehouse(spark, tmp_path):
    input_dir = get_sample_dir("sf0.001")
    original_dir = tmp_path / "first"
    expected = count_rows(
        replace_source_slice(spark, input_dir, output_dir=str(original_dir))
    )
    copied_dir = shutil.copytree(input_dir, tmp_path / "copy")
    moved_dir = original_dir.rename(tmp_path / "moved")
    assert (
        count_rows(
            Warehouse(spark, str(copied_dir), str(moved_dir)).read("kpi_results")
        )
        == expected
    )
    assert (
        count_rows(
            replace_source_slice(spark, str(copied_dir), output_dir=str(moved_dir))
        )
        == expected
    )
    assert count_rows(read_table(spark, str(moved_dir), "kpi_results")) == expected

    derived_table = Warehouse(spark, str(moved_dir), str(original_dir)).table(
        "kpi_results"
    )
    derived_table.replace_slice(derived_table.read(["NMC"]), {"sources": ["NMC"]})
    remounted_dir = moved_dir.rename(tmp_path / "remounted")
    assert (
        count_rows(
            Warehouse(spark, str(remounted_dir), str(original_dir)).read("kpi_results")
        )
        == expected
    )


def test_one_concurrent_publish_succeeds_and_all_concurrent_appends_succeed(
    spark, table
):
    writers = [reopen_table(table) for _ in range(4)]
    row_df = make_df(spark, SCHEMA, [("A", 9)])
    with ThreadPoolExecutor() as pool:
        for _ in range(10):
            schemas = [writer.read().schema for writer in writers]
            futures = [
                pool.submit(writer.publish, schemas[0], []) for writer in writers
            ]
            outcomes = Counter(type(future.exception()) for future in futures)
            assert outcomes == {type(None): 1, ConcurrentModificationError: 3}
        list(pool.map(lambda writer: writer.append(row_df), writers))
    assert count_rows(table.read()) == {("A", 9): 4}


@pytest.mark.parametrize(
    "trial, prepare",
    [(False, True), (False, False), (True, True)],
    ids=["in place", "without writing", "from another warehouse"],
)
def test_view_reflects_writes_from_independent_session(
    spark, tmp_path, output_dir, monkeypatch, trial, prepare
):
    def make_kpi_df(*sources):
        return make_df(
            spark, "kpi_results", [{"sources": name, "amount": 1} for name in sources]
        )

    data_dir = write_input_tables(
        tmp_path, kpi_results=[{"sources": name} for name in ("A", "", None, "07")]
    )
    if trial:
        Warehouse(spark, data_dir, data_dir).table("kpi_results").append_once(
            make_kpi_df("B"), "load"
        )
        Warehouse(spark, data_dir, data_dir).table("kpi_results").append(
            make_kpi_df("C")
        )
    folders = data_dir, output_dir if trial else data_dir
    view = Warehouse(spark, *folders).table("kpi_results").view(prepare)
    table = Warehouse(spark.newSession(), *folders).table("kpi_results")
    # Simulate a separate application with its own catalog.
    monkeypatch.setattr(table.spark.catalog, "tableExists", lambda name: False)
    for write_op in [
        lambda: None,
        lambda: table.append(make_kpi_df("A", "D")),
        lambda: table.append_once(make_kpi_df("1", None), "load"),
        lambda: table.replace_slice(make_kpi_df("A"), {"sources": ["A"]}),
        lambda: table.stage(make_kpi_df("never published")),
        lambda: table.append(make_kpi_df("")),
        lambda: table.replace(make_kpi_df()),
    ]:
        write_op()
        assert count_rows(spark.table(view)) == count_rows(table.read())


def test_create_if_absent_leaves_existing_table_unchanged(table):
    table.create_if_absent(StructType.fromDDL("other int"))
    assert count_rows(table.read()) == Counter(ROWS)


def test_replace_together_leaves_all_tables_unchanged_on_failure(spark, output_dir):
    warehouse = Warehouse(spark, output_dir, output_dir)
    names = TABLE_SETS["site_invoices"]
    warehouse.replace_together(**dict.fromkeys(names, make_df(spark, SCHEMA, ROWS)))
    with pytest.raises(Exception, match="out of luck"):
        warehouse.replace_together(
            **dict(zip(names, [make_df(spark, SCHEMA, []), make_failing_df(spark)]))
        )
    with pytest.raises(ValueError, match="not declared to change together"):
        warehouse.replace_together(
            **dict.fromkeys([*names, "other"], make_df(spark, SCHEMA, []))
        )
    assert [count_rows(warehouse.read(name)) for name in names] == [Counter(ROWS)] * 2


def test_previous_export_is_kept_if_rename_fails(spark, output_dir):
    warehouse = Warehouse(spark, output_dir, output_dir)
    path = warehouse.export("out", make_df(spark, SCHEMA, ROWS).write.parquet)
    with pytest.raises(Exception, match="export_drafts"):
        warehouse.export("out", lambda staging_path: None)
    assert files.exists(spark, path) and count_rows(
        spark.read.parquet(path)
    ) == Counter(ROWS)


def test_published_table_supersedes_input_table_without_modifying_it(spark, tmp_path):
    data_dir = write_input_tables(tmp_path, kpi_results=[{"code": "delivered"}])
    Warehouse(spark, data_dir, data_dir).table("kpi_results").append(
        make_df(spark, "code string", [("new",)])
    )
    assert count_rows(read_table(spark, data_dir, "kpi_results"), "code") == {
        ("delivered",): 1,
        ("new",): 1,
    }
    assert spark.read.parquet(f"{data_dir}/kpi_results.parquet").count() == 1


def test_dry_run_reads_published_state_without_modifying_it(spark, tmp_path):
    data_dir = write_input_tables(tmp_path, kpi_results=[{}])
    row_df = make_df(spark, "code string", [("new",)])
    Warehouse(spark, data_dir, data_dir).table("kpi_results").append(row_df)
    dry_run_warehouse = Warehouse(spark, data_dir)
    dry_run_warehouse.table("kpi_results").append(row_df)
    assert dry_run_warehouse.read("kpi_results").count() == 3
    assert read_table(spark, data_dir, "kpi_results").count() == 2


def test_run_with_missing_data_dir_does_not_shadow_input_table(
    spark, tmp_path, output_dir
):
    misconfigured_warehouse = Warehouse(spark, str(tmp_path / "nowhere"), output_dir)
    assert misconfigured_warehouse.table("kpi_results").read().count() == 0
    with pytest.raises(FileNotFoundError):
        misconfigured_warehouse.read("kpi_results")
    data_dir = write_input_tables(tmp_path, kpi_results=[{}])
    assert Warehouse(spark, data_dir, output_dir).read("kpi_results").count() == 1


def test_arbitrary_table_names_map_to_distinct_paths_inside_warehouse(
    spark, tmp_path, output_dir
):
    warehouse = Warehouse(spark, output_dir, output_dir)
    names = ["../elsewhere", "", "a b", "a_b", "{a,*}", "ż" * 300, "ż" * 301]
    for name in names:
        warehouse.table(name).replace(make_df(spark, "name string", [(name,)]))
    assert [warehouse.read(name).first().name for name in names] == names
    assert list(tmp_path.iterdir()) == [Path(output_dir)]


def test_run_log_records_start_end_row_count_and_errors(spark, output_dir):
    log = Warehouse(spark, output_dir, output_dir, user="controller").log
    assert log.read().count() == 0
    with log.step("good") as step:
        step.rows_written = 3
    with pytest.raises(KeyError), log.step("bad"):
        raise KeyError("lost")
    assert count_rows(
        log.read(), "step_name", "run_status", "user_name", "rows_written", "error"
    ) == {
        ("good", "STARTED", "controller", None, None): 1,
        ("good", "COMPLETED", "controller", 3, None): 1,
        ("bad", "STARTED", "controller", None, None): 1,
        ("bad", "FAILED", "controller", None, "KeyError: 'lost'"): 1,
    }
    finished_df = log.read().filter(
        "ended_at >= started_at AND elapsed_hms LIKE '0:00:__'"
    )
    assert finished_df.count() == 2


def test_scratch_path_is_under_checkpoint_dir(spark):
    assert new_scratch_path(spark).startswith(spark.conf.get("spark.checkpoint.dir"))


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
