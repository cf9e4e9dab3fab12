from decimal import Decimal

from closebook.operators.countback import with_countback_days
from tests.support import get_final_plan, make_df

SCHEMA = "series string, period int, balance decimal(26,6), flow decimal(26,6), days decimal(26,6)"
# Each case is (balance, flows, period lengths, expected whole days, expected prorated days).
# Flows and period lengths are listed latest period first.
CASES = {
    "within the period": (50, [100], [30], 0, 15),
    "over several periods": (250, [100, 100, 200], [30] * 3, 60, 67.5),
    "periods of unequal length": (250, [100, 100, 200], [31, 28, 31], 59, 66.75),
    "equal, with history": (100, [100, 80], [30] * 2, 30, 30),
    "equal, without history": (100, [100], [30], None, None),
    "negative flow": (120, [100, -50, 100], [30] * 3, 60, 81),
    "last period in reach": (65, [10] * 8, [30] * 8, 180, 195),
    "out of reach": (70, [10] * 8, [30] * 8, None, None),
    "zero flow": (-5, [0], [30], 0, None),
    "no balance": (None, [100], [30], None, None),
}


def periods(spark):
    rows = [
        (name, -lag, balance and Decimal(balance), Decimal(flow), Decimal(days))
        for name, (balance, flows, lengths, _, _) in CASES.items()
        for lag, (flow, days) in enumerate(zip(flows, lengths))
    ]
    return make_df(spark, SCHEMA, rows)


def test_countback_days_match_worked_examples(spark):
    latest_rows = (
        with_countback_days(periods(spark), ["series"], ["period"])
        .filter("period = 0")
        .collect()
    )
    assert {row.series: (row.whole_days, row.prorated_days) for row in latest_rows} == {
        name: case[3:] for name, case in CASES.items()
    }


def test_all_lags_share_one_shuffle_and_one_window(spark):
    plan = get_final_plan(with_countback_days(periods(spark), ["series"], ["period"]))
    assert (plan.count("Exchange"), plan.count("Window [")) == (1, 1)
