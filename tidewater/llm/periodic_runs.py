"""Periodic word runs: stretches of a text that say the same words over and over.

A run is a stretch of consecutive words whose words ``period`` apart are equal,
at least ``MIN_REPEATS`` periods and ``MIN_WORDS`` words long, that neither
neighbouring word extends.  ``period`` is the smallest one of the stretch.

Runs are found over the suffixes of a text, as a spanning forest grows over
edges by falling weight.  Suffixes that share their first words form classes.
Going through the common prefix lengths from long to short, classes are united
and their ordered sets of positions merged.  Two positions that become
neighbours in a set at a distance well within the common prefix are the first
and second round of a repetition: they seed a run.

Only positions whose next few words come again in the same text can seed a run,
so all others are left out before anything is sorted.  Each text is treated by
itself; nothing is shuffled.
"""

from __future__ import annotations

from bisect import bisect_left
from itertools import chain, count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

MIN_REPEATS = 4
MIN_WORDS = 6
#: The shortest common prefix of the first two rounds of a run.
MIN_PREFIX = min(max(MIN_WORDS - q, (MIN_REPEATS - 1) * q) for q in range(1, MIN_WORDS))
#: Texts are treated together up to this many bytes.
CHUNK_BYTES = 1 << 20
_ODD = np.uint64(0x9E3779B97F4A7C15)
_RUN = StructType([StructField(name, LongType()) for name in ("start", "length", "period")])
_RESULT = StructType([StructField("n_words", LongType()), StructField("runs", ArrayType(_RUN)), StructField("collapsed", StringType())])


def _recurring(codes: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Positions whose next ``MIN_PREFIX`` words probably come again in the same text, ascending; none is missed."""
    size = len(codes) - MIN_PREFIX + 1
    if size < 2:
        return np.zeros(0, np.int64)
    mixed = owner[:size].astype(np.uint64)
    for j in range(MIN_PREFIX):
        mixed = (mixed ^ codes[j:j + size].astype(np.uint64)) * _ODD
        mixed ^= mixed >> np.uint64(31)
    order = np.argsort(mixed)
    same = mixed[order[1:]] == mixed[order[:-1]]
    return np.unique(np.concatenate([order[1:][same], order[:-1][same]]))


def _common_prefixes(codes: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Recurring positions in suffix order, and the number of words each shares with the one before it.

    Suffixes are sorted by prefix doubling.  Numbers below ``MIN_PREFIX`` are
    given as 0.  ``codes`` holds every text followed by a code found nowhere else.
    """
    found = _recurring(codes, owner)
    if not len(found):
        return found, found
    places = np.union1d(found, found + MIN_PREFIX)
    padded = np.concatenate([codes, np.full(MIN_PREFIX, -1)])
    columns = [padded[places + j] for j in range(MIN_PREFIX)] + [owner[np.minimum(places, len(owner) - 1)]]
    order = np.lexsort([*columns[-2::-1], columns[-1]])
    fresh = np.ones(len(places), bool)
    fresh[1:] = np.any([column[order][1:] != column[order][:-1] for column in columns], axis=0)
    slots = np.arange(len(places))
    rank = np.empty(len(places), np.int64)
    rank[order] = np.maximum.accumulate(np.where(fresh, slots, 0))
    at = np.full(len(padded) + 1, -1)
    at[places] = slots
    width, levels = MIN_PREFIX, [rank]
    while True:
        # A class is named by the first of the places in suffix order that its members take.
        sizes = np.bincount(rank, minlength=len(places))
        tied = np.flatnonzero(sizes[rank] > 1)
        if not len(tied):
            break
        after = rank[at[places[tied] + width]]
        tied, after = (a[np.lexsort([after, rank[tied]])] for a in (tied, after))
        own = rank[tied]
        head = np.concatenate([[True], own[1:] != own[:-1]])
        steps = np.arange(len(tied))
        slot = own + steps - np.maximum.accumulate(np.where(head, steps, 0))
        head[1:] |= after[1:] != after[:-1]
        rank = rank.copy()
        rank[tied] = np.maximum.accumulate(np.where(head, slot, 0))
        width *= 2
        levels.append(rank)
    order = np.empty(len(places), np.int64)
    order[rank] = places
    left, right = order[:-1], order[1:]
    shared = np.zeros(len(left), np.int64)
    for level in range(len(levels) - 1, -1, -1):
        a, b = at[left + shared], at[right + shared]
        same = (a >= 0) & (b >= 0) & (levels[level][a] == levels[level][b])
        shared[same] += MIN_PREFIX << level
    alike = shared > 0
    for _ in range(MIN_PREFIX - 1):
        alike &= padded[left + shared] == padded[right + shared]
        shared[alike] += 1
    return order, np.concatenate([[0], shared])


def find_runs(codes: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Runs of all texts as rows (start, length, period), sorted by start, then period.

    ``codes`` numbers the words of the texts, each text followed by a code found
    nowhere else; ``owner`` names the text of each place.
    """
    order, shared = _common_prefixes(codes, owner)
    joins = np.flatnonzero(shared)
    joins = joins[np.argsort(-shared[joins], kind="stable")]
    # A class is a stretch of the suffix order; its set of positions is found from both ends.
    sets: dict[int, list[int]] = {}
    first_of, last_of = {}, {}
    positions, seeds = order.tolist(), []
    for right, prefix in zip(joins.tolist(), shared[joins].tolist()):
        left = right - 1
        begin, end = first_of.pop(left, left), last_of.pop(right, right)
        small, large = sets.pop(begin, None) or [positions[left]], sets.pop(right, None) or [positions[right]]
        if len(small) > len(large):
            small, large = large, small
        reach = prefix // (MIN_REPEATS - 1)
        for place in small:
            i = bisect_left(large, place)
            if i and place - large[i - 1] <= reach:
                seeds.append((large[i - 1], place, prefix))
            if i < len(large) and large[i] - place <= reach:
                seeds.append((place, large[i], prefix))
            large.insert(i, place)
        sets[begin] = large
        first_of[end], last_of[begin] = begin, end
    if not seeds:
        return np.zeros((0, 3), np.int64)
    start, again, prefix = np.array(seeds).T
    period = again - start
    end = again + prefix
    # Seeds inside a run, and those met again at a shorter prefix, can still be extended.
    whole = ((start == 0) | (codes[start - 1] != codes[again - 1])) & (codes[end] != codes[end - period]) & (end - start >= MIN_WORDS)
    found = np.unique(np.stack([start, end, period])[:, whole], axis=1)
    # Of one stretch's periods the smallest counts.
    least = np.ones(found.shape[1], bool)
    least[1:] = (found[0, 1:] != found[0, :-1]) | (found[1, 1:] != found[1, :-1])
    start, end, period = found[:, least]
    return np.stack([start, end - start, period], axis=1)[np.lexsort([period, start])]


def _runs_of_texts(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[bytes]]:
    """Of some texts: word counts, runs with starts inside their text, the number of runs of each, and collapsed texts."""
    documents = [text.split() for text in texts]
    sizes = np.array([len(d) for d in documents], np.int64)
    known: dict[bytes, int] = {}
    first = np.cumsum(sizes + 1) - sizes - 1
    owner = np.repeat(np.arange(len(texts)), sizes + 1)
    codes = -2 - np.arange(len(owner))
    inside = np.ones(len(owner), bool)
    inside[first + sizes] = False
    codes[inside] = np.fromiter(map(known.setdefault, chain.from_iterable(documents), count()), np.int64, int(sizes.sum()))
    runs = find_runs(codes, owner)
    in_text = owner[runs[:, 0]]
    gone = np.zeros(len(codes) + 1, np.int64)
    np.add.at(gone, runs[:, 0] + runs[:, 2], 1)
    np.add.at(gone, runs[:, 0] + runs[:, 1], -1)
    kept = np.cumsum(gone)[:-1] == 0
    collapsed = [b" ".join(d) for d in documents]
    for i in np.unique(in_text).tolist():
        collapsed[i] = b" ".join([documents[i][w] for w in np.flatnonzero(kept[first[i]:first[i] + sizes[i]]).tolist()])
    runs[:, 0] -= first[in_text]
    return sizes, runs, np.bincount(in_text, minlength=len(texts)), collapsed


@F.arrow_udf(_RESULT)
def _periodic(texts: pa.Array) -> pa.Array:
    parts, held, size = [_runs_of_texts([])], [], 0
    for i, text in enumerate(texts, 1):
        held.append((text.as_py() or "").encode())
        size += len(held[-1])
        if size >= CHUNK_BYTES or i == len(texts):
            parts.append(_runs_of_texts(held))
            held, size = [], 0
    n_words, runs, counts, collapsed = zip(*parts)
    rows, offsets = np.concatenate(runs), np.append(0, np.cumsum(np.concatenate(counts))).astype(np.int32)
    fields = pa.StructArray.from_arrays([pa.array(column) for column in rows.T], ["start", "length", "period"])
    return pa.StructArray.from_arrays(
        [pa.array(np.concatenate(n_words).astype(np.int64)), pa.ListArray.from_arrays(pa.array(offsets), fields),
         pa.array([text.decode() for part in collapsed for text in part], pa.string())], ["n_words", "runs", "collapsed"])


def find_periodic_runs(docs: DataFrame, text: str = "text", name: str = "periodic") -> DataFrame:
    """Add the struct ``name`` to every row: ``n_words``, ``runs`` and ``collapsed``.

    ``runs`` holds (``start``, ``length``, ``period``) in words, by start, then
    period.  ``collapsed`` is the text's words joined by one space, without
    those that a run only repeats: all of the run after its first period.
    NULL, empty and short texts have no runs.  Repeated rows get equal results.
    A column called ``name`` is replaced; all others stay.
    """
    return docs.withColumn(name, _periodic(text))


def strongest_run(runs: str) -> Column:
    """The run with the greatest length per period; of equal ones the first.  NULL without runs."""
    return F.expr(f"aggregate({runs}, {runs}[0], (best, run) -> if(run.length * best.period > best.length * run.period, run, best))")


def periodic_run_report(docs: DataFrame) -> DataFrame:
    """Per document: the number of runs, the strongest one, and digests of all runs and of the collapsed text."""
    listed = "array_join(transform(periodic.runs, run -> concat_ws(',', run.start, run.length, run.period)), '\n', '')"
    return (find_periodic_runs(docs.select("doc_id", "text"))
            .withColumn("best", F.when(F.size("periodic.runs") > 0, strongest_run("periodic.runs")))
            .select("doc_id", F.size("periodic.runs").cast("bigint").alias("n_runs"), "best.start", "best.length", "best.period",
                    F.expr("1000 * best.length div best.period").alias("exponent_milli"),
                    F.expr(f"sha2(cast(concat({listed}, if(size(periodic.runs) > 0, '\n', '')) as binary), 256)").alias("runs_sha256"),
                    F.expr("sha2(cast(periodic.collapsed as binary), 256)").alias("collapsed_sha256")))
