"""Tests for log and plan tie-breaking and for wait times, using hand-computed cases."""

from __future__ import annotations

from datetime import UTC, datetime

import pytest

from mailclock.operators.emails import HourRange, filter_daytime_opens
from mailclock.operators.logs import match_email_clocks, pivot_logs_to_history
from mailclock.operators.schedules import get_current_plans
from mailclock.operators.waits import build_open_profiles, sweep_send_minutes
from mailclock.runtime import create_local_df
from mailclock.schema import TABLE_SCHEMAS
from tests.helpers import to_sorted_rows


def day(day_of_month: int) -> datetime:
    return datetime(2024, 1, day_of_month, tzinfo=UTC)


def log(spark, table_name: str, entries):
    """Build a log for customer 1 from ``(slot, clock, day logged)`` entries in arrival order."""
    rows = [
        (1, slot, clock, day(n), day(i))
        for i, (slot, clock, n) in enumerate(entries, 1)
    ]
    return spark.createDataFrame(rows, TABLE_SCHEMAS[table_name])


def test_log_deduplication_keeps_earliest_entry_then_smallest_clock_nulls_last(spark):
    sends = [
        (1, "07:00", 2),
        (1, "09:00", 1),
        (2, "10:00", 1),
        (2, " 9:30", 1),
        (3, "08:00", 1),
    ]
    opens = [
        (1, None, 1),
        (1, "é", 1),
        (1, "z", 1),
        (2, "11:00", 2),
        (2, None, 1),
        (None, "1", 1),
    ]
    matched = match_email_clocks(
        log(spark, "mail_sends", sends), log(spark, "mail_opens", opens)
    )
    assert to_sorted_rows(matched) == [(1, 1, "09:00", "z"), (1, 2, " 9:30", None)]


def test_current_plan_is_latest_revision_with_ties_broken_by_highest_id(spark):
    revisions = [
        (9, 1, "late row", 100.0, day(1)),
        (2, 1, "late row", 200.0, day(2)),
        (4, 1, "tied", 300.0, day(1)),
        (3, 1, "tied", 400.0, day(1)),
        (5, 1, "Tied", 500.0, day(1)),
        (6, 1, "withdrawn", 600.0, day(1)),
        (7, 1, "withdrawn", None, day(1)),
    ]
    plans = get_current_plans(
        spark.createDataFrame(revisions, TABLE_SCHEMAS["send_plans"])
    )
    expected = {"late row": 200, "tied": 300, "Tied": 500}
    assert dict(plans.select("policy", "prediction").collect()) == expected


def test_history_keeps_last_fifteen_emails(spark):
    sends = log(
        spark, "mail_sends", [(10 * n, f"{n:02}:00", 1) for n in (*range(1, 17), 16)]
    )
    opens = log(
        spark, "mail_opens", [(10, "01:30", 1), (160, "16:30", 1), (170, "17:30", 1)]
    )
    [row] = pivot_logs_to_history(
        sends, opens, spark.createDataFrame([], TABLE_SCHEMAS["recipients"])
    ).collect()
    assert (row.n_logged, row.m, row.x1) == (16, 15, None)
    assert [row[f"ts{slot}"] for slot in range(1, 16)] == [
        f"{n:02}:00" for n in range(2, 17)
    ]
    assert [row[f"to{slot}"] for slot in range(1, 16)] == [None] * 14 + ["16:30"]


@pytest.mark.parametrize(
    ("opens", "waits"),
    [
        ([-30], {0: 1410, 1410: 0, 1439: -29}),
        ([1445], {0: 1445, 1439: 6}),
        ([600, 1445, -30], {0: 600, 600: 0, 601: 809, 1411: -1}),
    ],
)
def test_sweep_wraps_to_next_day_at_most_once(spark, opens, waits):
    profiles = build_open_profiles(
        create_local_df(spark, customer_id=[1] * len(opens), open_minute=opens)
    )
    actual = dict(sweep_send_minutes(profiles).select("send_minute", "mae").collect())
    assert len(actual) == 1440 and waits.items() <= actual.items()


def test_custom_hour_range_includes_start_and_excludes_end(spark):
    opens = create_local_df(spark, open_minute=[-1, 0, 359, 360, 1319, 1320])
    assert sorted(to_sorted_rows(filter_daytime_opens(opens, HourRange(6, 22)))) == [
        (360,),
        (1319,),
    ]
    assert to_sorted_rows(filter_daytime_opens(opens, HourRange(0, 1))) == [(0,)]
