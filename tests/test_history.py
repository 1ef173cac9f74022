"""The status history does not depend on how its checks are loaded."""

import os
from itertools import groupby

import pytest

from tidewater.plans import history, reports


def plain(checks):
    """Periods of (uid, ts, status, arrival) rows by a plain scan."""
    latest = {}
    for uid, ts, status, arrival in sorted(checks, key=lambda c: c[3]):
        latest[uid, ts] = status
    begins = [(uid, next(run)[0][1], status) for (uid, status), run in groupby(sorted(latest.items()), key=lambda c: (c[0][0], c[1]))]
    return sorted((u, t, s, begins[i + 1][1] if i + 1 < len(begins) and begins[i + 1][0] == u else None) for i, (u, t, s) in enumerate(begins))


@pytest.mark.parametrize("size,loads", [("sf0.01", 2), ("odd", 1), ("odd", 3)])
def test_history_matches_a_plain_scan(spark, data_dir, size, loads):
    folder = os.path.join(data_dir, size)
    expected = plain([(r.uid, r.ts, r.face_status, tuple(r.arrival)) for r in history.usable_checks(spark, folder).collect()])
    assert expected and sorted(map(tuple, history.face_status_history(spark, folder, loads).collect())) == expected


def test_late_checks_split_periods_and_repeats_change_nothing(spark, tmp_path):
    """Made-up checks, among them the least and the greatest time there can be."""
    schema = "uid long, ts long, face_status int, arrival long"
    first = [(1, 10, 1, 1), (1, 30, 1, 2), (2, -(1 << 63), 1, 3), (2, (1 << 63) - 1, 0, 4)]
    later = [(1, 20, 0, 5), (1, 30, 1, 2), (3, 5, 7, 6), (3, 5, 8, 7)]
    table, known = str(tmp_path / "history"), []
    for load in (first, later, first, later[::-1]):
        history.extend_history(spark.createDataFrame(load, schema), table)
        known += load
        assert sorted(map(tuple, history.read_history(spark, table).collect())) == plain(known)


def test_periods_give_the_status_at_each_event(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    history.face_status_history(spark, folder).createOrReplaceTempView("periods")
    reports.user_logs_face_status(spark, folder).createOrReplaceTempView("events")
    wrong = spark.sql("""select * from events e left join periods p on e.uid = p.uid and p.valid_from <= action_time and action_time < coalesce(valid_to, action_time + 1)
                         where not (p.face_status <=> e.face_status)""")
    assert wrong.count() == 0
