"""Jobs without an SQL statement of their result, checked against plain Python over the same rows."""

import json
import math
import os
import re
from collections import Counter

import pytest

from tidewater.plans import sensors, user_logs, words


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(data_dir, request):
    return os.path.join(data_dir, request.param)


def _lines(spark, folder):
    return sorted((r.doc_path, r.line_no, r.line) for r in spark.read.parquet(f"{folder}/word_lines.parquet").collect())


def _lower_words(line):
    return [t for t in re.split(r"[^A-Za-z0-9_]+", line.lower()) if t]


def test_word_counts_lower(spark, folder):
    counts = Counter(w for _, _, line in _lines(spark, folder) for w in _lower_words(line))
    got = {r.word: r["count"] for r in words.word_count_lower_final(spark, folder).collect()}
    assert got == dict(counts)


def test_word_count_running(spark, folder):
    seen, expected = Counter(), {}
    for doc, line_no, line in _lines(spark, folder):
        for pos, w in enumerate(_lower_words(line)):
            seen[w] += 1
            expected[(doc, line_no, pos)] = (w, seen[w])
    got = {(r.doc_path, r.line_no, r.pos): (r.word, r["count"]) for r in words.word_count_running(spark, folder).collect()}
    assert got == expected


def test_upper_lines(spark, folder):
    expected = {(d, n): line.upper() for d, n, line in _lines(spark, folder)}
    got = {(r.doc_path, r.line_no): r.upper for r in words.map_upper_lines(spark, folder).collect()}
    assert got == expected


def _traffic_values(spark, folder):
    out = []
    for r in spark.read.parquet(f"{folder}/traffic_records.parquet").collect():
        try:
            obj = json.loads(r.value) if r.value else None
        except ValueError:
            obj = None
        if not isinstance(obj, dict):
            continue
        ints = {}
        ok = True
        for k in ("user_id", "event_time"):
            v = obj.get(k)
            if v is None:
                ints[k] = None
            elif isinstance(v, bool) or not re.fullmatch(r"[+-]?[0-9]+", str(v)):
                ok = False
            else:
                ints[k] = int(v)
        if ok:
            out.append((r.kafka_partition, r.kafka_offset, ints["user_id"], obj.get("session_id"), obj.get("event_id"), ints["event_time"]))
    return out


def test_approx_cumulative_within_bounds(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    exact = {r.window_end: r for r in user_logs.day_cumulative_uv_pv(spark, folder).collect()}
    approx = {r.window_end: r for r in user_logs.approx_cumulative_uv(spark, folder).collect()}
    assert set(exact) == set(approx)
    for w, e in exact.items():
        assert approx[w].pv == e.pv
        assert abs(approx[w].uv_approx - e.uv) <= math.ceil(0.05 * e.uv)


def test_sensor_window_collect(spark, folder):
    decoded = sensors.decode_sensor_csv(spark, folder).collect()
    groups = {}
    for r in decoded:
        start = (int(r.arrival_ts.timestamp() * 1_000_000) // 10_000_000) * 10
        groups.setdefault((r.id, start), []).append((r.seq, r.ts, r.vc))
    got = {}
    for r in sensors.sensor_window_collect(spark, folder).collect():
        assert r["count"] == len(r.readings)
        got[r.id, r.window_start] = [tuple(x) for x in r.readings]
    import datetime
    expected = {(k, datetime.datetime.fromtimestamp(s, datetime.timezone.utc).strftime("%Y-%m-%d %H:%M:%S.000")): sorted(v)
                for (k, s), v in groups.items()}
    assert got == expected
