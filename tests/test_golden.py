"""Small hand-checked cases for the order, sensor, temperature and join jobs.

The order lines, sensor readings and user records below are made up for the tests.
"""

import datetime
import json


from tidewater.plans import sensors, temperature, user_logs

UTC = datetime.timezone.utc
BASE = datetime.datetime(2024, 1, 15, 10, 0, 0, tzinfo=UTC)
LINE_SCHEMA = "seq long, arrival_ts timestamp, line string"
RECORD_SCHEMA = "kafka_partition int, kafka_offset long, kafka_ts timestamp, value string"

# Made up for the tests: (id, customer, product, quantity, price, time of 15 January 2024).
ORDERS = [
    ("k1", "ida", "lamp", 3, 4.10, "10:00:01"),
    ("k2", "olof", "rug", 1, 80.05, "10:00:09"),
    ("k3", "ida", "lamp", 2, 4.10, "10:00:03"),
    ("k4", "ines", "vase", 5, 7.77, "10:00:31"),
    ("k5", "olof", "rug", 1, 80.05, "10:00:08"),
]


def _order_lines():
    rows = []
    for i, (oid, cid, pid, q, p, t) in enumerate(ORDERS):
        line = json.dumps({"order_id": oid, "customer_id": cid, "product_id": pid, "quantity": q,
                           "price": p, "order_time": f"2024-01-15T{t}"}, separators=(",", ":"))
        rows.append((i + 1, BASE + datetime.timedelta(seconds=i), line))
    return rows


def test_sensor_lines_and_windows(table_folder, spark):
    # Made up for the test: five readings of two wells and lines that are no readings.
    raw = ["levels of today", "well-n,500,41", "well-s,620,7", "", "well-n,480,2", "well-n,910,30", "well-s,600,1",
           "id,ts,vc", "w,1, 2", "w,1,99999999999", "w,1,2,extra"]
    lines = [(i + 1, BASE + datetime.timedelta(milliseconds=i), l) for i, l in enumerate(raw)]
    folder = table_folder("sensor_lines", lines, LINE_SCHEMA)
    decoded = sensors.decode_sensor_csv(spark, folder)
    assert decoded.count() == 6
    reduce = {r.id: (r.ts, r.vc) for r in sensors.sensor_window_reduce(spark, folder).collect()}
    assert reduce["well-n"] == (910, 73) and reduce["well-s"] == (600, 8)
    collect = {r.id: r for r in sensors.sensor_window_collect(spark, folder).collect()}
    assert collect["well-n"]["count"] == 3 and [x.vc for x in collect["well-n"].readings] == [41, 2, 30]
    assert collect["well-n"].window_start == "2024-01-15 10:00:00.000"


def test_session_windows_merge_at_exactly_one_gap(table_folder, spark):
    t0 = BASE
    lines = [(1, t0, "k,1,1"), (2, t0 + datetime.timedelta(seconds=5), "k,1,1"),
             (3, t0 + datetime.timedelta(seconds=11), "k,1,1")]
    folder = table_folder("sensor_lines", lines, LINE_SCHEMA)
    got = sorted((r.session_start, r.readings) for r in sensors.sensor_session_windows(spark, folder).collect())
    assert [n for _, n in got] == [2, 1]


def test_temperature_count_max_keeps_first_reading_fields(table_folder, spark):
    vals = [(20, 1), (25, 2), (22, 3), (19, 4), (21, 5), (30, 6)]
    lines = [(i + 1, BASE, f"Oslo,{t},{ts}") for i, (t, ts) in enumerate(vals)]
    folder = table_folder("temperature_lines", lines, LINE_SCHEMA)
    got = [(r.temperature, r.timestamp) for r in temperature.temperature_count_max(spark, folder).collect()]
    assert got == [(25.0, 1)]


def _record(p, o, seconds, payload):
    return (p, o, BASE + datetime.timedelta(seconds=seconds), json.dumps(payload) if payload is not None else None)


def test_join_changelog_retracts_padded_row(table_folder, spark):
    logs = [_record(0, 1, 0, {"uid": 7, "event_id": "click", "action_time": 1})]
    checks = [_record(0, 1, 1, {"uid": 7, "face_status": 1, "ts": 2}), _record(0, 2, 2, {"uid": 7, "face_status": 2, "ts": 3})]
    table_folder("user_logs", logs, RECORD_SCHEMA)
    folder = table_folder("face_checks", checks, RECORD_SCHEMA)
    rows = user_logs.face_join_changelog(spark, folder).collect()
    got = sorted((r.cause_offset if r.cause == "check" else 0, r.op, r.check_offset) for r in rows)
    assert got == [(0, "+I", None), (1, "+I", 1), (1, "-D", None), (2, "+I", 2)]
    left = user_logs.face_left_join(spark, folder).count()
    assert left == 2


def test_window_join_pairs_in_same_window(table_folder, spark):
    # Seconds since the epoch; windows are 100 s wide.  User 5: 2 events x 1 check, then 1 x 2; user 6: none together.
    events, seen = [(5, 20), (5, 99), (5, 130), (6, 250)], [(5, 0), (5, 100), (5, 199), (6, 310), (8, 20)]
    logs = [_record(0, i, i, {"uid": u, "event_id": "e", "action_time": t * 1000}) for i, (u, t) in enumerate(events)]
    checks = [_record(0, i, i, {"uid": u, "face_status": 1, "ts": t * 1000}) for i, (u, t) in enumerate(seen)]
    table_folder("user_logs", logs, RECORD_SCHEMA)
    folder = table_folder("face_checks", checks, RECORD_SCHEMA)
    assert user_logs.face_window_join(spark, folder).count() == 4


def test_cumulative_windows_fill_idle_steps(table_folder, spark):
    day = int(datetime.datetime(2024, 1, 15, tzinfo=UTC).timestamp() * 1000)
    logs = [_record(0, i, i, {"uid": u, "event_id": "page_load", "action_time": day + m * 60_000 + 5})
            for i, (u, m) in enumerate([(1, 0), (2, 1), (1, 3)])]
    folder = table_folder("user_logs", logs, RECORD_SCHEMA)
    out = user_logs.day_cumulative_uv_pv(spark, folder).orderBy("window_end").collect()
    assert len(out) == 1440
    assert [(r.uv, r.pv) for r in out[:5]] == [(1, 1), (2, 2), (2, 2), (2, 3), (2, 3)]
    assert (out[-1].uv, out[-1].pv) == (2, 3)
