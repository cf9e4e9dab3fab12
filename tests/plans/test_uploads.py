"""Tests for upload job outputs. All invoices and tax IDs are synthetic test data."""

from collections import Counter
from datetime import datetime

import pytest

from closebook import Warehouse
from closebook.plans.forecast.extract import forecast_csv_load, forecast_files_publish
from closebook.plans.uploads import capture
from closebook.plans.uploads.capture import stage_folder_capture
from closebook.plans.uploads.listing import stage_changes
from closebook.plans.uploads.master import invoice_master_merge, reconcile_invoices
from closebook.plans.uploads.sites import (
    SiteFileError,
    site_ingest_status,
    site_workbook_combine,
)
from closebook.sources import files
from closebook.sources.stage import get_current_files
from tests.support import count_rows, configured, write_input_tables, make_df
from tests.workbook_builder import uploads, build_workbook

HEADERS = [
    "VaV_Dokument",
    "VaV_KntNipE",
    "Razem_Netto",
    "VaV_Rejestr_Master",
    "VaV_Wariant",
]
REGISTERS = [
    {"list_name": "register", "code": name} for name in ("NORTH", "SOUTH", "EAST")
]


def build_site_workbook(*rows):
    return build_workbook({"Faktury": [HEADERS[:3], *rows]})


def test_locked_site_keeps_rows_and_strict_mode_fails_on_corrupt_file(
    spark, tmp_path, output_dir, caplog
):
    def load(north, south, **options):
        feed = uploads({"sites/n.xlsx": north}, site="NORTH")
        feed += uploads({"sites/s.xlsx": south}, first_id=2, site="ŁĄKA UL. 1")
        return site_workbook_combine(
            spark,
            write_input_tables(tmp_path, stage_files=feed),
            output_dir=output_dir,
            **options,
        )

    warehouse = Warehouse(spark, str(tmp_path), output_dir)
    load(build_site_workbook(["old", "t", 1]), build_site_workbook(["old", "t", 2]))
    assert count_rows(
        load(None, build_site_workbook(["new", "t", 3]), strict=True), "amount"
    ) == {(3,): 1}
    assert "1 locked" in caplog.text
    with pytest.raises(SiteFileError):
        load(build_site_workbook(["new", "t", 4]), b"made up for the test", strict=True)
    assert count_rows(warehouse.read("site_invoices"), "amount") == {(1,): 1, (3,): 1}
    assert count_rows(
        warehouse.read("site_file_status"), "table_name", "file_status"
    ) == {
        ("T_Master_Excel_Przypisanie_NORTH", "LOADED"): 1,
        ("T_Master_Excel_Przypisanie_LAKA_UL_1", "UNREADABLE"): 1,
    }


def test_reconcile_invoices_assigns_match_status(spark):
    schema = "document_no string, tax_id string, amount decimal(26,6)"
    site_amounts = [("equal", 1), ("equal", 2), ("more", 5), ("blank", None), (None, 7)]
    site_amounts += [("elsewhere", 8), ("nowhere", 9)]
    register_amounts = [
        ("equal", 3),
        ("more", 4),
        ("blank", None),
        (None, 7),
        ("overlooked", 6),
    ]
    site_rows = [
        *((name, "t", n, "N") for name, n in site_amounts),
        ("no site", "t", 1, None),
    ]
    master_rows = [(name, "t", n, "N") for name, n in register_amounts]
    master_rows += [
        ("elsewhere", "t", 8, None),
        ("nowhere", "T", 9, "no site has this register"),
    ]
    result_df = reconcile_invoices(
        make_df(spark, f"{schema}, site string", site_rows),
        make_df(spark, f"{schema}, register_name string", master_rows),
    )
    assert count_rows(result_df.drop("site", "tax_id")) == {
        ("equal", 3, 3, "MATCHED"): 1,
        ("more", 5, 4, "AMOUNT_DIFFERS"): 1,
        ("blank", None, None, "AMOUNT_DIFFERS"): 1,
        (None, 7, 7, "UNIDENTIFIED"): 1,
        ("overlooked", None, 6, "NOT_AT_SITE"): 1,
        ("elsewhere", 8, None, "OTHER_REGISTER"): 1,
        ("nowhere", 9, None, "NOT_BOOKED"): 1,
    }


def test_small_workbooks_are_spread_across_partitions(spark):
    feed_df = make_df(
        spark, "stage_files", uploads({f"{n}.xlsx": b"" for n in range(40)})
    )
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "true"}):
        partition_counts = count_rows(
            get_current_files(feed_df).selectExpr("spark_partition_id()")
        )
    assert len(partition_counts) > spark.sparkContext.defaultParallelism // 2


@pytest.mark.parametrize("route", ["stage", "folder"])
def test_csv_files_are_published_to_kpi_table_from_stage_or_folder(
    spark, tmp_path, output_dir, route
):
    contents = {
        "forecast/a/x.csv": b'"Currency","Time"\nEUR,2024.07,b,o,item,1\n\nshort\n',
        "forecast/b/x.csv": b"header\r\nEUR,2024.07,b,o,item,2\r\nEUR,2024.07,b,o,item,2",
        "forecast/_y.csv": b"header\nEUR,2024.07,b,o,item,10\nEUR,2024.07,b,o,item,ten\n",
        "forecast/empty.csv": b"",
    }
    for path, content in contents.items():
        (tmp_path / "box" / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "box" / path).write_bytes(content)
    data_dir = write_input_tables(
        tmp_path,
        stage_files=uploads(contents) if route == "stage" else [],
        master_codes=[
            {"list_name": "forecast_kpi", "code": "item", "mapped_to": "Sales"}
        ],
        kpi_results=[{"sources": "BPC_MGMK", "code": "old"}, {"code": "other"}],
    )
    folder = str(tmp_path / "box") if route == "folder" else None
    result_df = forecast_files_publish(
        spark, data_dir, output_dir=output_dir, folder=folder
    )
    assert count_rows(result_df, "code", "amount") == {
        ("Sales", 15): 1,
        ("other", None): 1,
    }
    assert count_rows(
        Warehouse(spark, data_dir, output_dir).read("forecast_staging_rejects")
    ) == {
        ("forecast/a/x.csv", 4, "short", "FIELD_COUNT"): 1,
        ("forecast/_y.csv", 3, "EUR,2024.07,b,o,item,ten", "BAD_VALUE"): 1,
    }


def test_rejected_csv_lines_are_stored_with_source_path(spark, tmp_path, output_dir):
    contents = {
        "forecast/_a.csv": b"header\nEUR,2024.01,b,o,i,1\nshort\n",
        "forecast/locked.csv": None,
    }
    data_dir = write_input_tables(tmp_path, stage_files=uploads(contents))
    assert forecast_csv_load(spark, data_dir, output_dir=output_dir).count() == 1
    rejects_df = Warehouse(spark, data_dir, output_dir).read("forecast_staging_rejects")
    assert rejects_df.collect() == [("forecast/_a.csv", 3, "short", "FIELD_COUNT")]


def test_large_csv_file_in_folder_is_split_across_tasks(spark, tmp_path):
    lines = [f"EUR,2024.01,b,o,i,{amount}" for amount in range(150_000)]
    (tmp_path / "big.csv").write_text("\n".join(["header", *lines]))
    loaded_df = forecast_csv_load(spark, str(tmp_path), folder=str(tmp_path))
    assert len(loaded_df.inputFiles()) > 1
    assert sorted(row.amount for row in loaded_df.collect()) == list(range(150_000))


def test_stage_changes_diffs_against_previous_listing(spark, tmp_path, output_dir):
    def get_changes(feed):
        changes_df = stage_changes(
            spark, write_input_tables(tmp_path, stage_files=feed), output_dir=output_dir
        )
        return count_rows(changes_df, "relative_path", "change_action", "overwritten")

    initial = uploads({"a": b"", "b": b""}, changed_at=datetime(2024, 5, 1))
    assert get_changes(initial) == Counter(
        [("a", "INSERT", False), ("b", "INSERT", False)]
    )
    assert get_changes(initial) == {}
    reupload = uploads({"a": b""}, first_id=3, changed_at=datetime(2024, 5, 2))
    assert get_changes(initial + reupload) == Counter(
        [("a", "DELETE", True), ("a", "INSERT", True)]
    )


def test_folder_capture_produces_change_feed_for_upload_jobs(spark, tmp_path):
    data_dir = str(tmp_path / "data")
    sites_dir = tmp_path / "stage/sites"
    manifest = tmp_path / "m.csv"
    sites_dir.mkdir(parents=True)
    manifest.write_text("path,site\nsites/n.xlsx,NORTH\nsites/s.xlsx,SOUTH\n")

    def capture_changes():
        options = {"stage": str(sites_dir.parent), "manifest": str(manifest)}
        return [
            row[:3]
            for row in stage_folder_capture(spark, data_dir, **options).collect()
        ]

    for name in ("n", "s"):
        (sites_dir / f"{name}.xlsx").write_bytes(build_site_workbook(["d", "t", 1]))
    assert capture_changes() == [
        (1, "sites/n.xlsx", "INSERT"),
        (2, "sites/s.xlsx", "INSERT"),
    ]
    assert capture_changes() == []
    (sites_dir / "n.xlsx").write_bytes(
        build_site_workbook(["d", "t", 1], ["e", "t", 2])
    )
    (sites_dir / "s.xlsx").unlink()
    assert capture_changes() == [
        (3, "sites/n.xlsx", "DELETE"),
        (4, "sites/n.xlsx", "INSERT"),
        (5, "sites/s.xlsx", "DELETE"),
    ]
    manifest.write_text(manifest.read_text() + "sites/e.xlsx,EAST\n")
    assert capture_changes() == [(6, "sites/e.xlsx", "DELETE")]
    assert capture_changes() == []
    assert count_rows(
        site_ingest_status(spark, data_dir), "site", "file_status", "row_count"
    ) == {
        ("NORTH", "LOADED", 2): 1,
        ("SOUTH", "MISSING", None): 1,
        ("EAST", "MISSING", None): 1,
    }


def test_locked_file_is_loaded_after_unlock_even_if_unchanged(
    spark, tmp_path, monkeypatch
):
    def run():
        changes_df = stage_folder_capture(spark, data_dir, stage=str(sites_dir.parent))
        return (
            changes_df.count(),
            site_ingest_status(spark, data_dir).first().file_status,
        )

    def with_null_contents(listing_df, folder):
        return listing_df.selectExpr("*", "binary(null) AS file_bytes")

    data_dir = str(tmp_path / "data")
    sites_dir = tmp_path / "stage/sites"
    sites_dir.mkdir(parents=True)
    (sites_dir / "n.xlsx").write_bytes(build_site_workbook(["d", "t", 1]))
    with monkeypatch.context() as patch:
        patch.setattr(capture, "with_contents", with_null_contents)
        assert [run(), run()] == [(1, "LOCKED"), (0, "LOCKED")]
    assert [run(), run()] == [(1, "LOADED"), (0, "LOADED")]
