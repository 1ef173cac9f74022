"""Day pace against a plain count that uses Python's own time zones."""

from datetime import date, datetime, timedelta, timezone
from zoneinfo import ZoneInfo

import pytest

from tidewater.plans.pace import day_pace

LOGS = "uid long, event_id string, action_time long"


def plain(logs, zone):
    tz, days = ZoneInfo(zone), {}

    def midnight(d):
        return int(datetime(d.year, d.month, d.day, tzinfo=tz).timestamp() * 1000)

    for uid, event, t in logs:
        d = datetime.fromtimestamp(t / 1000, timezone.utc).astimezone(tz).date()
        days.setdefault(d, []).append(((t - midnight(d)) // 60_000 + 1, uid, event))

    def totals(d, k):
        own = [e for e in days.get(d, []) if e[0] <= k]
        return len({uid for _, uid, _ in own if uid is not None}), sum(event == "page_load" for _, _, event in own)

    out = []
    for d, events in days.items():
        for k in range(min(e[0] for e in events), (midnight(d + timedelta(1)) - midnight(d)) // 60_000 + 1):
            out.append((d, k, *totals(d, k), *totals(d - timedelta(1), k)))
    return sorted(out)


@pytest.mark.parametrize("zone,change", [("America/New_York", datetime(2026, 11, 1)), ("America/New_York", datetime(2026, 3, 8)),
                                         ("Australia/Lord_Howe", datetime(2026, 4, 5)), ("UTC", datetime(2026, 1, 1))])
def test_days_around_a_clock_change(spark, zone, change):
    """Made-up visits every 47 minutes for four days, some of them of nobody."""
    start = int((change - timedelta(days=1)).replace(tzinfo=timezone.utc).timestamp() * 1000)
    logs = [(i % 7 or None, ("page_load", "click")[i % 3 == 0], start + i * 2_820_017) for i in range(120)]
    table = spark.createDataFrame(logs, LOGS)
    expected = plain(logs, zone)
    assert sorted(map(tuple, day_pace(table, zone).collect())) == expected
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        assert sorted(map(tuple, day_pace(table, zone).collect())) == expected
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_times_outside_the_calendar(spark):
    logs = [(1, "page_load", t) for t in (-(1 << 63), (1 << 63) - 1, 253_402_300_800_000, 253_402_300_799_999)]
    pace = day_pace(spark.createDataFrame(logs, LOGS), "UTC").collect()
    assert [(r.date, r.minute, r.uv, r.pv, r.uv_before) for r in pace] == [(date(9999, 12, 31), 1440, 1, 1, 0)]
    assert day_pace(spark.createDataFrame([], LOGS), "UTC").count() == 0
