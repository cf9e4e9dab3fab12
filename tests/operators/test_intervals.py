from collections import Counter
from datetime import date

from closebook.operators.intervals import (
    compact_intervals,
    find_interval_violations,
    point_in_time_join,
)
from tests.support import count_rows, make_df

SCHEMA = "id int, key string, start_date date, end_date date"


def january(day):
    return date(2024, 1, day)


def test_point_in_time_join_includes_start_and_end_dates(spark):
    versions = [
        (1, "a", january(1), january(10)),
        (2, "a", january(11), january(20)),
        (3, "a", january(20), january(20)),
        (4, "a", january(1), None),
    ]
    facts_df = make_df(
        spark, "key string, day date", [("a", january(day)) for day in (10, 11, 20, 21)]
    )
    joined_df = point_in_time_join(
        facts_df, make_df(spark, SCHEMA, versions), ["key"], "day", "left"
    )
    assert count_rows(joined_df, "day", "id") == Counter(
        (january(day), id)
        for day, id in [(10, 1), (11, 2), (20, 2), (20, 3), (21, None)]
    )


HISTORY = [
    (1, "a", january(1), january(20)),
    (2, "a", january(2), january(3)),
    (3, "a", january(19), january(22)),
    (4, "a", january(23), january(24)),
    (5, "a", january(27), date.max),
    (6, "a", january(27), date.max),
    (7, "a", january(26), january(25)),
    (8, "a", None, january(25)),
]


def test_gaps_and_overlaps_are_measured_from_max_preceding_end_date(spark):
    violations_df = find_interval_violations(
        make_df(spark, SCHEMA, HISTORY), ["key"], "id"
    )
    assert {row.id: (row.fault, row.day_count) for row in violations_df.collect()} == {
        2: ("OVERLAP", 2),
        3: ("OVERLAP", 2),
        5: ("GAP", 2),
        6: ("OVERLAP", (date.max - january(27)).days + 1),
        7: ("INVALID", None),
        8: ("INVALID", None),
    }


def test_compaction_merges_contained_overlapping_and_adjacent_intervals(spark):
    assert count_rows(compact_intervals(make_df(spark, SCHEMA, HISTORY), ["key"])) == {
        ("a", january(1), january(24), 4): 1,
        ("a", january(27), date.max, 2): 1,
    }
