"""Check that streaming results are independent of input order, batching and restarts."""

import os
import random
import time
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.types import StructType

from closebook import Warehouse
from closebook.jobs import discover_jobs
from closebook.plans.refresh.gate import refresh_ready_warehouses
from closebook.plans.uploads.capture import stage_folder_capture
from closebook.sql_files import load_sql
from closebook.streaming.keyed import KEY_RANGE_COLUMN, KeyedTable
from closebook.streaming.stage import (
    file_arrival_consume,
    stream_site_workbooks,
    stream_stage_listing,
)
from closebook.streaming.triggers import track_triggers
from closebook.streaming.upsert import InputRewrittenError, Polling
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    count_rows,
    write_input_tables,
    make_df,
    run_sql,
    get_sample_dir,
)

SINGLE_FILE_POLLING = Polling(files_per_batch=1)
STREAMED_TABLES = {
    "file_arrival_consume": "stage_files",
    "stream_stage_listing": "stage_files",
    "stream_arrival_windows": "stage_files",
    "stream_forecast_totals": "forecast_extract",
    "stream_traffic_lights": "report_cells",
    "stream_employee_upsert": "employee_history",
}
SIGNALS_SCHEMA = """
    warehouse_id int, at timestamp_ntz, sequence int,
    finished_process string, flag_active boolean, log_text string
"""


def write_in_batches(data_dir, name, table, pieces=(2, 1, 0)):
    """Write the rows in random order, yielding after each batch of ``pieces[i]`` Parquet files."""
    shuffled_indices = random.Random(9).sample(range(table.num_rows), table.num_rows)
    chunks = [shuffled_indices[start :: sum(pieces)] for start in range(sum(pieces))]
    (data_dir / f"{name}.parquet").mkdir()
    for file_count in pieces:
        for _ in range(file_count):
            pq.write_table(table.take(chunks.pop()), data_dir / "incoming")
            (data_dir / "incoming").rename(
                data_dir / f"{name}.parquet/{len(chunks)}.parquet"
            )
        yield


def sample(name):
    return pq.read_table(f"{get_sample_dir('sf0.01')}/{name}.parquet")


@pytest.mark.parametrize("job, name", STREAMED_TABLES.items())
def test_stream_matches_sql_with_out_of_order_batches_and_restarts(
    spark, tmp_path, output_dir, job, name
):
    pq.write_table(sample("master_codes"), tmp_path / "master_codes.parquet")
    for _ in write_in_batches(tmp_path, name, sample(name)):
        result = discover_jobs()[job](
            spark, str(tmp_path), output_dir=output_dir, polling=SINGLE_FILE_POLLING
        )
    assert_same_rows(result, run_sql(load_sql(job), get_sample_dir("sf0.01")))


def test_late_arriving_older_workbook_versions_are_ignored(spark, tmp_path, output_dir):
    for _ in write_in_batches(
        tmp_path, "stage_files", sample("stage_files"), pieces=(3, 2)
    ):
        result = stream_site_workbooks(
            spark, str(tmp_path), output_dir=output_dir, polling=SINGLE_FILE_POLLING
        )
    assert count_rows(result) == count_rows(
        stream_site_workbooks(spark, get_sample_dir("sf0.01"))
    )


def test_replaying_uncommitted_batch_is_idempotent(
    spark, tmp_path, output_dir, monkeypatch
):
    original_upsert = KeyedTable.upsert
    batch_counter = count()

    def upsert_then_fail(table, df):
        original_upsert(table, df)
        if next(batch_counter) == 1:
            raise ConnectionError("stopped before the position was saved")

    def run_stream():
        return stream_stage_listing(
            spark, str(tmp_path), output_dir=output_dir, polling=SINGLE_FILE_POLLING
        )

    next(write_in_batches(tmp_path, "stage_files", sample("stage_files"), pieces=(4,)))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(KeyedTable, "upsert", upsert_then_fail)
        run_stream()
    assert_same_rows(
        run_stream(),
        run_sql(load_sql("stream_stage_listing"), get_sample_dir("sf0.01")),
    )


def test_new_file_with_old_modification_time_is_processed(spark, tmp_path, output_dir):
    batches = write_in_batches(
        tmp_path, "stage_files", sample("stage_files"), pieces=(1, 1)
    )
    next(batches)
    stream_stage_listing(spark, str(tmp_path), output_dir=output_dir)
    next(batches)
    one_year_ago = time.time() - 365 * 24 * 3600
    os.utime(tmp_path / "stage_files.parquet/0.parquet", (one_year_ago, one_year_ago))
    result = stream_stage_listing(spark, str(tmp_path), output_dir=output_dir)
    assert_same_rows(
        result, run_sql(load_sql("stream_stage_listing"), get_sample_dir("sf0.01"))
    )


def test_dry_run_is_isolated_from_published_stream_batches(spark, tmp_path):
    data_dir = str(tmp_path)
    batches = write_in_batches(
        tmp_path, "stage_files", sample("stage_files"), pieces=(2, 1)
    )
    next(batches)
    stream_stage_listing(
        spark, data_dir, output_dir=data_dir, polling=SINGLE_FILE_POLLING
    )
    next(batches)
    expected = run_sql(load_sql("stream_stage_listing"), get_sample_dir("sf0.01"))
    assert_same_rows(stream_stage_listing(spark, data_dir), expected)


def test_upsert_reads_and_rewrites_only_affected_partitions(spark, output_dir):
    schema = "key string, batch int"
    warehouse = Warehouse(spark, output_dir, output_dir)
    table = KeyedTable(
        warehouse, "keyed", StructType.fromDDL(schema), ["key"], "key", 4
    )
    unchanged_rows = [(key, 0) for key in "acdefghijklm"]
    table.upsert(make_df(spark, schema, [*unchanged_rows, (None, 0), ("b", 0)]))
    affected_ranges = count_rows(
        table.stored.read().filter("key IS NULL OR key = 'b'"), KEY_RANGE_COLUMN
    )
    unaffected_paths = [
        f.path
        for f in table.stored.contents().folders
        if (int(f.slice),) not in affected_ranges
    ]
    (unaffected_file,) = Path(unaffected_paths[0].removeprefix("file:")).glob(
        "*.parquet"
    )
    original_bytes = unaffected_file.read_bytes()
    # Temporarily corrupt the file so that any batch reading this partition fails.
    unaffected_file.write_bytes(bytes(len(original_bytes)))
    for batch_id, key in enumerate([None, None, "b"], start=1):
        table.upsert(make_df(spark, schema, [(key, batch_id)]))
    unaffected_file.write_bytes(original_bytes)
    on_disk_df = spark.read.parquet(*table.stored.folders()).drop(KEY_RANGE_COLUMN)
    assert (
        count_rows(table.read())
        == count_rows(on_disk_df)
        == Counter([*unchanged_rows, (None, 2), ("b", 3)])
    )


def test_stream_detects_source_table_appends_and_overwrites(
    spark, tmp_path, output_dir
):
    def make_upload_rows(*change_ids):
        return [
            dict(change_id=n, relative_path=str(n), change_action="INSERT")
            for n in change_ids
        ]

    def make_upload_df(*change_ids):
        return make_df(spark, "stage_files", make_upload_rows(*change_ids))

    data_dir = write_input_tables(tmp_path, stage_files=make_upload_rows(1))
    source_table = Warehouse(spark, data_dir, output_dir).table("stage_files")
    for apply_change in [
        lambda: source_table.append(make_upload_df(2)),
        lambda: source_table.append_once(make_upload_df(3), "load"),
        lambda: source_table.replace(make_upload_df(4)),
        lambda: source_table.append(make_upload_df(5)),
    ]:
        apply_change()
        listing_df = stream_stage_listing(spark, data_dir, output_dir=output_dir)
        assert count_rows(listing_df, "change_id", "uploads") == count_rows(
            source_table.read().selectExpr("change_id", "1")
        )
    with pytest.raises(InputRewrittenError):
        file_arrival_consume(spark, data_dir, output_dir=output_dir)


@pytest.mark.parametrize("same_folder", [True, False])
def test_stream_ingests_appended_rows(spark, tmp_path, output_dir, same_folder):
    def make_upload_rows(change_id):
        return [
            {
                "change_id": change_id,
                "relative_path": "a.csv",
                "change_action": "INSERT",
            }
        ]

    data_dir = write_input_tables(tmp_path, stage_files=make_upload_rows(1))
    target_dir = data_dir if same_folder else output_dir
    for change_id in (2, 3):
        source_table = Warehouse(spark, data_dir, target_dir).table("stage_files")
        source_table.append(make_df(spark, "stage_files", make_upload_rows(change_id)))
        arrivals_df = file_arrival_consume(spark, data_dir, output_dir=target_dir)
        assert count_rows(arrivals_df, "change_id") == count_rows(
            source_table.read(), "change_id"
        )
        assert arrivals_df.count() == change_id


def test_stage_folder_arrivals_are_recorded_exactly_once(spark, tmp_path, output_dir):
    def ingest_arrivals():
        stage_folder_capture(spark, str(tmp_path), stage=str(tmp_path / "stage"))
        arrivals_df = file_arrival_consume(spark, str(tmp_path), output_dir=output_dir)
        return sorted(row.relative_path for row in arrivals_df.collect())

    (tmp_path / "stage/_in box").mkdir(parents=True)
    assert ingest_arrivals() == []
    (tmp_path / "stage" / "a.csv").write_text("a")
    assert ingest_arrivals() == ["a.csv"]
    output_files = set(Path(output_dir).rglob("*.parquet"))
    assert (
        ingest_arrivals() == ["a.csv"]
        and set(Path(output_dir).rglob("*.parquet")) == output_files
    )
    for name, text in {"_in box/_x.csv": "x", ".hidden": "h", "empty.csv": ""}.items():
        (tmp_path / "stage" / name).write_text(text)
        os.utime(tmp_path / "stage" / name, (1e9, 1e9))
    assert ingest_arrivals() == [".hidden", "_in box/_x.csv", "a.csv", "empty.csv"]


def test_polling_stream_ingests_new_files_until_stopped(spark, tmp_path, output_dir):
    batches = write_in_batches(
        tmp_path, "stage_files", sample("stage_files"), pieces=(1, 1)
    )
    next(batches)
    options = {"output_dir": output_dir, "polling": Polling("1 second")}
    with ThreadPoolExecutor() as pool:
        future = pool.submit(stream_stage_listing, spark, str(tmp_path), **options)
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            next(batches)
            query.processAllAvailable()
            # The previous call can return after a poll that started before the new file existed.
            query.processAllAvailable()
        finally:
            query.stop()
    expected = run_sql(load_sql("stream_stage_listing"), get_sample_dir("sf0.01"))
    assert_same_rows(future.result(), expected)


def make_random_signals():
    rng = random.Random(6)
    payloads = [
        *[{"finished_process": name} for name in ("upstream", "upstream", "other")],
        *[{"flag_active": is_active} for is_active in (True, True, False)],
        *[{"log_text": text} for text in ("load end", "load end", "load start")],
    ]
    timestamps = [
        None,
        *[datetime(2024, 1, 1) + timedelta(minutes=n) for n in range(60)],
    ]
    return [
        {
            "warehouse_id": rng.choice([1, 1, 1, 2, 3, None]),
            "at": rng.choice(timestamps),
            "sequence": n,
        }
        | rng.choice(payloads)
        for n in range(400)
    ]


def test_late_signals_add_and_retract_triggers(spark, tmp_path, output_dir):
    signals = make_random_signals()
    valid_signals = sorted(
        (signal for signal in signals if signal["warehouse_id"] and signal["at"]),
        key=lambda signal: (signal["at"], signal["sequence"]),
    )
    expected = set()
    for completion in (
        signal
        for signal in valid_signals
        if signal.get("finished_process") == "upstream"
    ):
        prior_signals = [
            s
            for s in valid_signals
            if s["warehouse_id"] == completion["warehouse_id"]
            and s["at"] < completion["at"]
        ]
        flags, logs = (
            [s for s in prior_signals if field in s]
            for field in ("flag_active", "log_text")
        )
        if (
            flags
            and logs
            and flags[-1]["flag_active"]
            and "end" in logs[-1]["log_text"]
        ):
            expected.add((completion["warehouse_id"], completion["at"], logs[-1]["at"]))

    warehouse = Warehouse(spark, str(tmp_path), output_dir)
    for _ in write_in_batches(
        tmp_path,
        "signals",
        make_arrow_table(SIGNALS_SCHEMA, signals + signals[:50]),
        pieces=(3, 2),
    ):
        stream = SINGLE_FILE_POLLING.read(warehouse, "signals", SIGNALS_SCHEMA)
        triggers_df = track_triggers(stream, "upstream", warehouse, SINGLE_FILE_POLLING)
    assert expected and count_rows(triggers_df) == Counter(expected)


def test_refresh_runs_only_for_ready_warehouses(spark):
    now = datetime(2024, 1, 1)
    ready_signals = [
        (1, "upstream", None, None),
        (2, None, True, None),
        (3, None, None, "load end"),
    ]
    blocking_signals = [
        (4, "other", None, None),
        (4, None, False, None),
        (4, None, None, "load start"),
    ]
    histories = [
        ready_signals,
        ready_signals[:2],
        *[[*ready_signals, signal] for signal in blocking_signals],
    ]
    signals_df = make_df(
        spark,
        SIGNALS_SCHEMA,
        [
            (warehouse_id, now, *row)
            for warehouse_id, rows in enumerate(histories)
            for row in rows
        ],
    )

    calls = []
    readiness_df = refresh_ready_warehouses(
        signals_df, "upstream", lambda ids_df: calls.append(ids_df.collect())
    )
    refresh_ready_warehouses(
        signals_df.filter("warehouse_id > 0"), "upstream", calls.append
    )
    assert calls == [[(0,)]]
    assert sorted(readiness_df.collect()) == [
        (0, True, True, True, True),
        (1, True, True, False, False),
        (2, False, True, True, False),
        (3, True, False, True, False),
        (4, True, True, False, False),
    ]
