"""Bucketed prefix aggregates equal a plain sequential computation, whatever the bucket count."""

import random

import pytest
from pyspark.sql import functions as F

from tidewater.operators.ordered import Running, changelog_of_running, count_window, prefix_aggregate, sliding_count_sum


def _rows(n=400, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        # One hot key holds about half of the rows; a NULL key is a key of its own.
        key = "hot" if rnd.random() < 0.5 else rnd.choice(["a", "b", "c", None])
        rows.append((i * 10 + rnd.randint(0, 5), key, rnd.randint(-50, 50)))
    return rows


def _sequential(rows):
    running, count, out = {}, {}, {}
    for seq, key, v in sorted(rows):
        running[key] = running.get(key, 0) + v
        count[key] = count.get(key, 0) + 1
        out[seq] = (running[key], count[key])
    return out


@pytest.mark.parametrize("buckets", [1, 3, 16, 64])
def test_running_sum_and_count(spark, buckets):
    rows = _rows()
    df = spark.createDataFrame(rows, "seq long, key string, v long")
    out = prefix_aggregate(df, ["key"], ["seq"], [Running("s", F.col("v"), "sum"), Running("n", F.lit(1), "count")],
                           buckets=buckets)
    got = {r.seq: (r.s, r.n) for r in out.collect()}
    assert got == _sequential(rows)


@pytest.mark.parametrize("buckets", [2, 16])
def test_global_exclusive_max(spark, buckets):
    rows = _rows()
    df = spark.createDataFrame(rows, "seq long, key string, v long")
    out = prefix_aggregate(df, [], ["seq"], [Running("m", F.col("v"), "max", inclusive=False)], buckets=buckets)
    got = {r.seq: r.m for r in out.collect()}
    best, expected = None, {}
    for seq, _, v in sorted(rows):
        expected[seq] = best
        best = v if best is None else max(best, v)
    assert got == expected


def test_string_order_uses_range_buckets(spark):
    rows = [(f"doc{d:02d}", line, "w") for d in range(5) for line in range(1, 30)]
    df = spark.createDataFrame(rows, "doc string, line int, word string")
    out = prefix_aggregate(df, ["word"], ["doc", "line"], [Running("n", F.lit(1), "count")], buckets=4)
    got = sorted((r.doc, r.line, r.n) for r in out.collect())
    assert [n for _, _, n in got] == list(range(1, len(rows) + 1))


def test_count_window_parity_example(spark):
    # Values 1..10 keyed by parity, windows of two: odd 4, 12; even 6, 14; 9 and 10 never emitted.
    df = spark.createDataFrame([(i, i % 2, i) for i in range(1, 11)], "seq long, parity int, v long")
    out = count_window(df, ["parity"], ["seq"], 2, [F.sum("v").alias("s")], buckets=3)
    got = sorted((r.parity, r.window_no, r.s) for r in out.collect())
    assert got == [(0, 1, 6), (0, 2, 14), (1, 1, 4), (1, 2, 12)]


def test_sliding_count_window(spark):
    # One key, values 1..12, size 10, slide 3: 6, 21, 45, 75.
    df = spark.createDataFrame([(i, "k", i) for i in range(1, 13)], "seq long, key string, v long")
    out = sliding_count_sum(df, ["key"], ["seq"], "v", 10, 3, buckets=5)
    assert [r["sum"] for r in out.orderBy("row_no").collect()] == [6, 21, 45, 75]


def test_changelog_of_grouped_sum(spark):
    rows = [(1, "b", 8), (2, "a", 5), (3, "b", 0), (4, "b", -3), (5, "a", 6)]
    df = spark.createDataFrame(rows, "seq long, id string, vc long")
    out = changelog_of_running(df, ["id"], ["seq"], "vc", "vc_sum", buckets=2)
    got = sorted((r.seq, r.op, r.id, r.vc_sum) for r in out.collect())
    assert got == [(1, "+I", "b", 8), (2, "+I", "a", 5), (4, "+U", "b", 5), (4, "-U", "b", 8),
                   (5, "+U", "a", 11), (5, "-U", "a", 5)]


def test_sliding_sums_of_a_null_key(spark):
    df = spark.createDataFrame([(i, None, 1) for i in range(1, 6)], "seq long, k string, v long")
    out = sliding_count_sum(df, ["k"], ["seq"], "v", size=2, slide=1, buckets=2)
    assert [r["sum"] for r in out.orderBy("seq").collect()] == [1, 2, 2, 2, 2]
