"""Periodic runs, whitening and the Jaccard join against brute-force versions."""

import random
from collections import Counter

import numpy as np
import pytest

from tidewater.llm import jaccard_join, periodic_runs, whitening

#: Made-up texts: nulls, blank ones, repeats, one without an id, runs of one and of several words.
TEXTS = [(1, None), (2, ""), (3, " \n"), (4, "tide " * 5), (5, "tide " * 6), (6, "x a b c a b c a b c a b c a d"), (6, "x a b c a b c a b c a b c a d"),
         (7, "a a a a a a b a a a a a a b a a a a a a b a a a a a a b a"), (None, "lo hi " * 40), (8, " ".join(f"w{i}" for i in range(5000)) + " end" * 9)]


def plain_runs(words):
    """Every stretch that no neighbour extends, for each period that is its smallest."""
    found = []
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            length = end - start
            smaller = any(all(words[i] == words[i + p] for i in range(start, end - p)) for p in range(1, period)) if length >= max(6, 4 * period) else True
            if not smaller:
                found.append((start, length, period))
            start = max(start + 1, end - period)
    return sorted(found, key=lambda r: (r[0], r[2]))


def collapsed(words, runs):
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def test_runs_match_a_plain_search(spark):
    random.seed(4)
    drawn = [(100 + i, " ".join(random.choices("abc"[:random.randint(1, 3)], k=random.randint(0, 50)))) for i in range(300)]
    docs = spark.createDataFrame(TEXTS + drawn, "doc_id long, text string").selectExpr("*", "'own' n_words", "'own' runs").repartition(3)
    rows = periodic_runs.find_periodic_runs(docs).collect()
    assert len(rows) == len(TEXTS) + 300 and {(r.n_words, r.runs) for r in rows} == {("own", "own")}
    for r in rows:
        words = (r.text or "").split()
        expected = plain_runs(words)
        assert [tuple(run) for run in r.periodic.runs] == expected and r.periodic.n_words == len(words)
        assert r.periodic.collapsed == collapsed(words, expected)
    report = {r.doc_id: r for r in periodic_runs.periodic_run_report(docs).collect()}
    assert (report[4].n_runs, report[4].start) == (0, None) and (report[5].length, report[5].period, report[5].exponent_milli) == (6, 1, 6000)
    assert periodic_runs.periodic_run_report(docs.where("doc_id = -1")).count() == 0


def test_whitening_matches_an_eigenvalue_search(spark):
    random = np.random.default_rng(3)
    # A large common offset, dimensions of very different spread, repeated rows, and vectors that can't be used.
    values = (random.standard_normal((300, 6)) * [9, 3, 1, 0.5, 0.1, 0] + 4000).tolist()
    rows = [(i, v) for i, v in enumerate(values + values[:50])]
    bad = [(-1, None), (-2, [None] * 6), (-3, [float("nan")] * 6), (-4, [float("inf")] * 6), (-5, [1e300] * 6), (-6, [1.0]), (-7, [])]
    vectors = spark.createDataFrame(rows + bad, "vec_id long, embedding array<double>").selectExpr("*", "1 deviation").repartition(4)
    fitted = whitening.fit_whitening(vectors)
    grid = np.floor(np.array(values) * 256)
    distinct = np.unique(grid, axis=0)
    centred = distinct - distinct.mean(0)
    variances, directions = np.linalg.eigh(centred.T @ centred / len(distinct))
    assert fitted.count == len(distinct) and fitted.identity_error < 1e-9
    assert fitted.variances == pytest.approx(variances[::-1][:4], rel=1e-9) and fitted.total_variance == pytest.approx(variances.sum())
    expected = (grid - distinct.mean(0)) @ directions[:, ::-1][:, :4] / np.sqrt(variances[::-1][:4])
    found = {r.vec_id: r for r in whitening.whiten(vectors, fitted).collect()}
    assert all(found[i].whitened is None and found[i].deviation is None for i, _ in bad)
    ours = np.array([found[i].whitened for i in range(300)])
    assert np.abs(np.abs(ours) - np.abs(expected)).max() < 1e-6
    exact = [sum((len(distinct) * int(x) - int(s)) ** 2 for x, s in zip(row, distinct.sum(0))) for row in grid]
    assert [int(found[i].deviation) for i in range(300)] == exact and found[300].whitened == found[0].whitened


def test_whitening_of_constant_and_missing_vectors(spark):
    vectors = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0]), (3, None)], "vec_id long, embedding array<float>")
    assert whitening.fit_whitening(vectors).variances.size == 0
    assert whitening.fit_whitening(vectors.where("vec_id = 3")) is None


def near_copies():
    """Made-up texts of 9 to 400 words with copies in which a few words differ, around the limit of likeness."""
    draw, rows = random.Random(9), []
    for family in range(60):
        words = [f"f{family}w{i}" for i in range(draw.choice([9, 11, 12, 20, 21, 30, 60, 62, 150, 400]))]
        for _ in range(draw.randint(1, 7)):
            copy = list(words)
            for place in draw.sample(range(len(copy)), draw.randint(0, max(1, len(copy) // 50))):
                copy[place] = f"new{draw.random()}"
            rows.append(" ".join(copy[draw.randint(0, 1):]))
    return rows


def test_join_matches_all_pairs(spark):
    texts = [None, "", " ", "one", "ONE", "one two", "Tide Low", "tide low", *near_copies()]
    rows = [(i if i != 20 else None, t) for i, t in enumerate(texts)] + [(5, "one two")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'own' node", "'own' key").repartition(3)
    sets = [set(zip(w, w[1:], w[2:])) if len(w) > 2 else {tuple(w)} if w else set() for w in ((t or "").lower().split() for _, t in rows)]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 90 * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    first = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None) for g in group}
    expected = Counter((r[0], len(s), first[g]) for r, s, g in zip(rows, sets, group))
    assert Counter(map(tuple, jaccard_join.similar_documents(docs).collect())) == expected
    assert len(set(group)) > 60 and jaccard_join.similar_documents(docs.where("doc_id = -1")).count() == 0


def test_linked_sets_share_a_key():
    draw, linked = np.random.default_rng(5), 0
    for _ in range(4000):
        own = np.unique(draw.integers(0, 1 << 63, draw.integers(9, 300), dtype=np.uint64))
        gone, new = draw.integers(0, len(own) // 9 + 1, 2)
        other = np.unique(np.append(own[gone:], draw.integers(0, 1 << 63, new, dtype=np.uint64)))
        shared = len(np.intersect1d(own, other))
        if gone + new and 100 * shared >= 90 * (len(own) + len(other) - shared):
            linked += 1
            assert len(np.intersect1d(jaccard_join.join_keys(own), jaccard_join.join_keys(other)))
    assert linked > 500
