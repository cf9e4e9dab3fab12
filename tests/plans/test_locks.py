"""Test the file lock reports against hand-calculated examples."""

from datetime import datetime, timedelta

from closebook.plans.uploads.locks import site_load_delays, site_lock_report
from tests.support import configured, write_input_tables

FIXED_TIMESTAMP = datetime(2024, 4, 1)


def before(hours):
    return None if hours is None else FIXED_TIMESTAMP - timedelta(hours=hours)


def test_lock_report_merges_overlapping_and_adjacent_sessions(spark, tmp_path):
    sessions = {
        "touching": [(90, 60), (50, 20), (40, 30), (20, 5), (5, None), (5, None)],
        "released at the moment": [(1.0001, 0)],
        "reversed": [(9, 10), (3, 9), (3, -1), (0, None)],
        "free": [(9, 1), (-1, None)],
        "deleted": [(9, None)],
        "uploaded later": [(9, None)],
    }
    intervals = [
        (name, *interval)
        for name, file_sessions in sessions.items()
        for interval in file_sessions
    ]
    locks = [
        (i, f"sites/{name}.xlsx", *map(before, interval))
        for i, (name, *interval) in enumerate(intervals)
    ]
    changes = [
        (name, "INSERT", 0 if name == "uploaded later" else 99, "OLD")
        for name in sessions
    ]
    changes += [("touching", "INSERT", 8, "NEW"), ("touching", "DELETE", 0, None)]
    changes += [("deleted", "DELETE", 1, None)]
    change_feed = [
        (i, f"sites/{name}.xlsx", action, before(hours), None, site)
        for i, (name, action, hours, site) in enumerate(changes)
    ]
    data_dir = write_input_tables(tmp_path, stage_files=change_feed, file_locks=locks)
    # In this time zone, daylight saving time starts during the longest session.
    with configured(spark, {"spark.sql.session.timeZone": "Europe/Warsaw"}):
        assert sorted(
            site_lock_report(spark, data_dir, moment=str(FIXED_TIMESTAMP)).collect()
        ) == [
            ("sites/released at the moment.xlsx", "OLD", 1, before(1.0001), 3600),
            ("sites/reversed.xlsx", "OLD", 1, before(3), 3 * 3600),
            ("sites/touching.xlsx", "NEW", 2, before(50), 50 * 3600),
        ]


def test_locked_upload_is_loaded_by_first_nightly_run_without_a_lock(spark, tmp_path):
    sessions = {
        "locked by day": [(90, 80), (72, 60)],
        "two nights": [(80, 72), (50, 40)],
        "for good": [(80, None)],
        "deleted": [(80, None)],
    }
    intervals = [
        (name, *interval)
        for name, file_sessions in sessions.items()
        for interval in file_sessions
    ]
    locks = [
        (i, f"sites/{name}.xlsx", *map(before, interval))
        for i, (name, *interval) in enumerate(intervals)
    ]
    change_feed = [
        (i, f"sites/{name}.xlsx", "INSERT", before(96))
        for i, name in enumerate(sessions)
    ]
    change_feed += [(9, "sites/deleted.xlsx", "DELETE", before(24))]
    result = site_load_delays(
        spark, write_input_tables(tmp_path, stage_files=change_feed, file_locks=locks)
    )
    assert [row[4:] for row in sorted(result.collect())] == [
        ("LOADED", before(72).date(), 0),
        ("LOADED", before(24).date(), 2),
        ("STILL_LOCKED", None, None),
        ("SUPERSEDED", None, 3),
    ]
