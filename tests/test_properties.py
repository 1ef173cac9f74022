"""Properties over generated inputs: replayed watermarks, late routing, changelogs, cumulative windows."""

import datetime

from hypothesis import HealthCheck, given, settings, strategies as st
from pyspark.sql import functions as F

from tidewater.operators.lateness import tag_late
from tidewater.operators.ordered import changelog_of_running
from tidewater.operators.windows import cumulative_steps, step_of

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
events = st.lists(st.tuples(st.integers(0, 120_000), st.sampled_from(["a", "b", "c", None])), min_size=1, max_size=40)


@SETTINGS
@given(rows=events, delay=st.sampled_from([0, 5_000]), buckets=st.integers(1, 6))
def test_late_routing_matches_sequential_replay(spark, rows, delay, buckets):
    data = [(i, t, k) for i, (t, k) in enumerate(rows)]
    df = spark.createDataFrame(data, "seq long, t long, k string")
    tagged = {r.seq: (r.watermark, r.is_late) for r in tag_late(df, "t", ["seq"], 10_000, delay, buckets=buckets).collect()}
    best, expected = None, {}
    for seq, t, _ in data:
        wm = None if best is None else best - delay
        end = t - t % 10_000 + 10_000
        expected[seq] = (wm, wm is not None and end <= wm)
        best = t if best is None else max(best, t)
    assert tagged == expected


@SETTINGS
@given(rows=events, buckets=st.integers(1, 5))
def test_applied_changelog_equals_group_sum(spark, rows, buckets):
    data = [(i, k or "null", t % 7 - 3) for i, (t, k) in enumerate(rows)]
    df = spark.createDataFrame(data, "seq long, id string, vc long")
    changes = changelog_of_running(df, ["id"], ["seq"], "vc", "vc_sum", buckets=buckets).collect()
    table = {}
    for r in sorted(changes, key=lambda r: (r.seq, r.op != "-U")):
        if r.op == "-U":
            assert table.pop(r.id) == r.vc_sum
        else:
            assert r.op == "+I" and r.id not in table or r.op == "+U"
            table[r.id] = r.vc_sum
    sums = {}
    for _, i, v in data:
        sums[i] = sums.get(i, 0) + v
    assert table == sums


@SETTINGS
@given(times=st.lists(st.tuples(st.integers(0, 3 * 86_400_000), st.integers(1, 4)), min_size=1, max_size=30))
def test_last_cumulative_step_equals_the_day(spark, times):
    df = spark.createDataFrame([(t, u) for t, u in times], "t long, u long")
    period, step = step_of("t", 86_400_000, 60_000)
    steps = cumulative_steps(df, period, step, 1440, F.lit(1), F.col("u"))
    last = {r.period: (r.counted, r.distinct) for r in steps.where(F.col("k") == 1440).collect()}
    days = {}
    for t, u in times:
        d = t // 86_400_000
        count, users = days.get(d, (0, set()))
        days[d] = (count + 1, users | {u})
    assert last == {d: (c, len(us)) for d, (c, us) in days.items()}


@SETTINGS
@given(times=st.lists(st.tuples(st.sampled_from(["k1", "k2"]), st.integers(0, 40)), min_size=1, max_size=40),
       gap=st.sampled_from([3, 5, 10]))
def test_gap_sessions_match_sorted_scan(spark, times, gap):
    from tidewater.operators.windows import gap_sessions

    df = spark.createDataFrame(times, "k string, t long")
    got = sorted((r.k, r.session_first, r.session_last, r.n)
                 for r in gap_sessions(df, ["k"], F.col("t"), gap, {"n": (F.lit(1), "sum")}).collect())
    expected = []
    for key in {k for k, _ in times}:
        ts = sorted(t for k, t in times if k == key)
        start, last, n = ts[0], ts[0], 1
        for t in ts[1:]:
            if t - last <= gap:
                last, n = t, n + 1
            else:
                expected.append((key, start, last, n))
                start, last, n = t, t, 1
        expected.append((key, start, last, n))
    assert got == sorted(expected)


@SETTINGS
@given(rows=st.lists(st.tuples(st.sampled_from(["/a", "/b", None]), st.integers(0, 20), st.integers(0, 600_000)),
                     min_size=1, max_size=40))
def test_hopping_windows_match_expansion(spark, rows):
    from tidewater.operators.windows import hopping_from_steps

    df = spark.createDataFrame(rows, "url string, uid long, t long")
    out = hopping_from_steps(df, "t", 60_000, 300_000, ["url"], {"n": F.lit(1).cast("bigint")}, {"uv": F.col("uid")})
    got = sorted((r.url or "", r.window_start, r.n, r.uv) for r in out.collect())
    windows = {}
    for url, uid, t in rows:
        for s in range(t // 60_000 - 4, t // 60_000 + 1):
            n, users = windows.get((url, s), (0, set()))
            windows[(url, s)] = (n + 1, users | {uid})
    expected = sorted((url or "", datetime.datetime(1970, 1, 1) + datetime.timedelta(milliseconds=s * 60_000), n, len(u))
                      for (url, s), (n, u) in windows.items())
    assert got == expected
