from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from closebook import ReportingContext
from closebook.functions import clock, text
from closebook.functions.periods import parse_period
from closebook.functions.scoring import traffic_light_score
from tests.support import configured, make_df


def apply(spark, function, data_type, values):
    df = make_df(spark, f"value {data_type}", [(value,) for value in values])
    return dict(df.select("value", function(F.col("value"))).collect())


def test_parse_period(spark):
    expected = {
        "2023.TOTAL": (2023, "FY", 12),
        "2023.Q2": (2023, "ITQ", 2),
        "2023.07": (2023, "ITM", 7),
        "2023.19": (2023, "ITM", 19),
        "2023.20": (2023, None, None),
        "2023.Q5": (2023, None, None),
        "2023.07\n": (2023, None, None),
        "FY24.03": (None, "ITM", 3),
        "+202.03": (None, "ITM", 3),
        "": (None, None, None),
        None: (None, None, None),
    }
    parsed = apply(
        spark, lambda label: F.struct(*parse_period(label)), "string", expected
    )
    assert parsed == expected


def test_december_close_loads_january_and_stays_in_q4(spark):
    december = ReportingContext.for_month(2022, 12)
    assert december == ReportingContext(2022, 12, 4, "RoFo(010.2022)", "RoFo(001.2023)")
    assert december.month_end == date(2022, 12, 31)
    assert spark.range(1).select(*december.calendar).first() == (
        "EUR_AOP_YR3",
        1,
        1,
        2023,
        2023,
        1,
    )


@pytest.mark.parametrize("month, forecast", [(13, "RoFo(004.2024)"), (5, "April")])
def test_reporting_context_rejects_invalid_month_or_forecast(month, forecast):
    with pytest.raises(ValueError):
        ReportingContext(2024, month, 2, forecast, "RoFo(006.2024)")


def test_traffic_light_score_thresholds(spark):
    cases = [
        ("100", "100", 1, 1),
        ("95", "100", 1, 0),
        ("94.99999", "100", 1, -1),
        ("105", "100", -1, 0),
        ("106", "100", -1, -1),
        ("-90", "-100", 1, 1),
        ("-105", "-100", 1, 0),
        ("-106", "-100", 1, -1),
        ("5", "0", 1, 1),
        ("-5", "0", 1, -1),
        ("0", "0", 1, -1),
        ("0", "0", -1, 1),
        # The tolerance is 0.00000095; rounding it to six decimal places would widen it.
        ("0.000018", "0.000019", 1, -1),
        (None, "100", 1, None),
        ("0", None, 1, None),
    ]
    df = make_df(
        spark,
        "measured decimal(26,6), baseline decimal(26,6), polarity int, expected int",
        [
            (measured and Decimal(measured), baseline and Decimal(baseline), *rest)
            for measured, baseline, *rest in cases
        ],
    )
    score = traffic_light_score(df.measured, df.baseline, df.polarity)
    assert df.filter(~score.eqNullSafe(df.expected)).collect() == []


@pytest.mark.parametrize(
    "function, expected",
    [
        (text.top_folder, {"a/b/c.x": "a", "/c": "", "c.x": None}),
        (text.stem, {"a.b/plan.v2.xlsx": "plan", "a/.hidden": "", "notes": "notes"}),
        (text.extension, {"a.b/plan.v2.xlsx": "xlsx", "a.b/notes": "notes"}),
        (text.column_identifier, {"net  value": "NET__VALUE", "część": "CZĘŚĆ"}),
        (text.table_identifier, {"P&L (old)": "P_L__old_", "ś😀1": "__1"}),
        (
            text.site_identifier,
            {"ŁÓDŹ UL. 3-GO": "LODZ_UL_3GO", "a . b": "a__b", "ą": "ą"},
        ),
    ],
)
def test_path_parsing_and_identifier_normalization(spark, function, expected):
    assert apply(spark, function, "string", expected) == expected


def test_full_match_requires_entire_string_to_match(spark):
    expected = {
        "L20001": True,
        "L2000\n": True,
        "L20001\n": False,
        "xL20001": False,
        None: None,
    }
    matched = apply(
        spark, lambda code: text.full_match(code, "L2000."), "string", expected
    )
    assert matched == expected


def test_elapsed_hms_formats_durations(spark):
    expected = {
        0: "0:00:00",
        3725: "1:02:05",
        360_059: "100:00:59",
        -1: None,
        None: None,
    }
    assert apply(spark, clock.elapsed_hms, "bigint", expected) == expected


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles"])
def test_local_time_handles_dst_in_any_session_time_zone(spark, zone):
    expected_prefixes = {
        datetime(2024, 3, 10, 1, 30): "240310_0230_",
        datetime(2024, 3, 31, 0, 59): "240331_0159_",
        datetime(2024, 3, 31, 1, 0): "240331_0300_",
    }
    expected_seconds = {datetime(2024, 3, 10, 2, 30, 0, 999_999): 1_710_037_800}
    with configured(spark, {"spark.sql.session.timeZone": zone}):
        prefixes = apply(
            spark,
            lambda utc: clock.format_backup_prefix(clock.utc_to_local_time(utc)),
            "timestamp_ntz",
            expected_prefixes,
        )
        assert prefixes == expected_prefixes
        # This instant is 01:30 in Los Angeles, which occurs twice on the day DST ends.
        instant = F.lit("2024-11-03T09:30:00.000001Z").cast("timestamp")
        local_time = (
            spark.range(1).select(clock.instant_to_local_time(instant)).first()[0]
        )
        assert local_time == datetime(2024, 11, 3, 10, 30, 0, 1)
        assert (
            apply(spark, clock.whole_seconds, "timestamp_ntz", expected_seconds)
            == expected_seconds
        )
