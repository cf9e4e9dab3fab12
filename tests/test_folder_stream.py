"""Tests that the folder watcher records each file version exactly once, even across restarts."""

import os
import time
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from hashlib import md5
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from closebook import Warehouse
from closebook.sources.claims import LeaseHeldError
from closebook.sources.stored import StoredTable
from closebook.streaming import folder as watching
from closebook.streaming.upsert import Polling
from tests.support import count_rows


class WatchedFolder:
    def __init__(self, spark, tmp_path):
        self.spark = spark
        self.path = tmp_path / "in box"
        self.warehouse = str(tmp_path / "tables")
        self.path.mkdir()

    def drop(self, upload_no, contents):
        """Write files to the watched folder and return the expected arrival records."""
        for name, content in contents.items():
            (self.path / name).parent.mkdir(parents=True, exist_ok=True)
            (self.path / name).write_bytes(content)
        return Counter(
            (upload_no, n, len(c), md5(c).hexdigest()) for n, c in contents.items()
        )

    def watch(self, **options):
        arrivals_df = watching.watch_folder(
            self.spark, self.warehouse, folder=str(self.path), **options
        )
        return count_rows(
            arrivals_df, "upload_no", "relative_path", "size_bytes", "content_md5"
        )


@pytest.fixture
def box(spark, tmp_path):
    return WatchedFolder(spark, tmp_path)


def test_new_and_overwritten_files_are_recorded_once_across_restarts(box):
    names = [
        "a.csv",
        "_x",
        ".hidden",
        "_in/Zał 1%20[2].gz",
        "a=b/" + "deep/" * 12 + "c:d",
    ]
    names += [f"site {n}/{n % 3}/book.xlsx" for n in range(70)]
    expected = box.drop(1, {name: name.encode() for name in names} | {"empty": b""})
    assert box.watch() == expected

    expected += box.drop(
        2, {"a.csv": b"A.CSV", "moved in": b"old", "large": bytes(9 << 20)}
    )
    os.utime(box.path / "moved in", (1e9, 1e9))
    (box.path / "_x").unlink()
    assert box.watch() == expected

    data_files = set(Path(box.warehouse).rglob("*.parquet"))
    assert (
        box.watch() == expected
        and set(Path(box.warehouse).rglob("*.parquet")) == data_files
    )


def test_replay_of_uncommitted_batch_does_not_duplicate_rows(box, monkeypatch):
    def append_then_fail(table, df, original_append=StoredTable.append):
        original_append(table, df)
        raise ConnectionError("stopped before the position was saved")

    box.drop(1, {"first": b"1"})
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(StoredTable, "append", append_then_fail)
        box.watch()
    box.drop(2, {"second": b"2"})
    assert sorted(row[1] for row in box.watch().elements()) == ["first", "second"]


def test_partially_written_file_is_deferred_to_later_poll(box, monkeypatch):
    def modify_then_read(
        listing_df, folder, original_with_digests=watching.with_digests
    ):
        box.drop(0, {"slow": b"half and whole"})
        return original_with_digests(listing_df, folder)

    box.drop(0, {"slow": b"half"})
    assert box.watch(settle_seconds=3600) == {}
    with monkeypatch.context() as patch:
        patch.setattr(watching, "with_digests", modify_then_read)
        assert box.watch() == {}
    assert box.watch() == {(3, "slow", 14, md5(b"half and whole").hexdigest()): 1}


def test_running_watcher_ingests_new_files_and_rejects_second_watcher(spark, box):
    warehouse = Warehouse(spark, box.warehouse, box.warehouse)
    deadline = time.monotonic() + 120
    with ThreadPoolExecutor() as pool:
        future = pool.submit(box.watch, polling=Polling("1 second"), settle_seconds=0.5)
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            with pytest.raises(LeaseHeldError):
                box.watch()
            box.drop(0, {"late": b"1"})
            while (
                warehouse.read("folder_arrivals").isEmpty()
                and time.monotonic() < deadline
            ):
                time.sleep(0.2)
        finally:
            query.stop()
    assert [row[1] for row in future.result().elements()] == ["late"]
