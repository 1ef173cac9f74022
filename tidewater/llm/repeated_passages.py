"""Removal of repeated passages by exact counting of word windows (super-k-mer partitioning).

A window is ``WINDOW`` consecutive words of one document.  Its minimiser is
the smallest hash among its runs of ``MINIMISER`` words, so equal windows have
equal minimisers.  Consecutive windows that share a minimiser travel together
as one packed string to the minimiser's bucket.  There all windows are sorted;
of equal ones the first (smallest ``doc_id``, then smallest start) stays and
the others are removed from their documents.

Word runs found in many documents, such as licence lines, would send the text
around them to one bucket.  They are therefore ranked behind all others as
minimisers (a bounded list, found on a sample; it steers only where windows
are compared, never the result).  Of equal packed strings of one batch only
the first travels to its bucket; the others are known repeats and are spread
over all buckets, as runs of windows.  A bucket again compares one of each
different string, so a passage that millions of documents hold stays cheap.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from tidewater.llm.common import beside_others, read_documents, release_memory

WINDOW = 20
MINIMISER = 3
#: Documents looked at to find very common word runs, and how many of these are ranked last.
SAMPLE_DOCUMENTS = 8192
MAX_COMMON = 20_000
CHUNK_BYTES = 8 << 20
#: Text whose windows one bucket takes, about, so that a bucket stays small however large the input's splits are.
BUCKET_BYTES = 16 << 20
#: Most windows in one packed string.
MAX_RUN = 32
NO_ID = (1 << 63) - 1
_ODD = np.uint64(0x9E3779B97F4A7C15)
_RUN = np.dtype([("id", np.int64), ("tie", np.int64), ("start", np.int32), ("windows", np.int32)])
_FIELDS = (("key", np.uint32), ("id", np.int64), ("tie", np.int64), ("start", np.int32), ("windows", np.int32),
           ("bytes", np.int32), ("folded", np.uint8))


def _word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def _run_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of every ``size`` consecutive words, built from runs of doubling length."""
    out, done, block, width, factor = None, 0, hashes, 1, np.array([_ODD])
    while True:
        if size & width:
            if out is None:
                out = block
            else:
                out = out[:len(block) - done] * factor + block[done:] if len(block) > done else out[:0]
            done += width
        if done == size:
            mixed = out ^ (out >> np.uint64(29))
            return mixed * _ODD
        block = block[:-width] * factor + block[width:] if len(block) > width else block[:0]
        width, factor = 2 * width, factor * factor


def _least(values: np.ndarray, size: int) -> np.ndarray:
    """The smallest of every ``size`` neighbouring values."""
    width = 1
    while 2 * width <= size:
        values = np.minimum(values[:-width], values[width:])
        width *= 2
    return np.minimum(values[:len(values) - (size - width)], values[size - width:]) if size > width else values


def _packed(ids: list[int], ties: list[int], texts: list[bytes], common: np.ndarray, buckets: int) -> Iterator[tuple[int, bytes | None, bytes | None]]:
    """One compressed block per bucket with the different packed strings of some documents (in ``id`` order).

    A last row has the runs of windows that repeat one of these strings, for any bucket to pass on.
    """
    documents = [t.split() for t in texts]
    sizes = np.array([len(d) for d in documents])
    words = [w for d in documents for w in d]
    if len(words) < WINDOW:
        return
    hashes = _run_hashes(_word_hashes(words), MINIMISER)
    rank = hashes >> np.uint64(1)
    if len(common):
        rank |= (common[np.minimum(np.searchsorted(common, hashes), len(common) - 1)] == hashes).astype(np.uint64) << np.uint64(63)
    key = _least(rank, WINDOW - MINIMISER + 1)
    first = np.cumsum(sizes) - sizes
    windows = np.maximum(0, sizes - WINDOW + 1)
    owner = np.repeat(np.arange(len(sizes)), windows)
    if not len(owner):
        return
    at = first[owner] + np.arange(len(owner)) - np.repeat(np.cumsum(windows) - windows, windows)
    key = key[at]
    begin = np.flatnonzero(np.concatenate([[True], (key[1:] != key[:-1]) | (owner[1:] != owner[:-1])]))
    length = np.diff(np.append(begin, len(key)))
    parts = -(-length // MAX_RUN)
    step = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    begin = np.repeat(begin, parts) + step * MAX_RUN
    length = np.minimum(MAX_RUN, np.repeat(length, parts) - step * MAX_RUN)
    # A string in which a word run comes back may hold equal windows itself.
    again = np.zeros(len(hashes) + 1, np.int32)
    for gap in range(1, min(MAX_RUN, len(hashes))):
        again[1:len(hashes) - gap + 1] |= hashes[gap:] == hashes[:-gap]
    again = np.cumsum(again)
    start = at[begin]
    folded = again[np.minimum(start + length, len(hashes))] > again[start]
    offset = np.append(0, np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1))
    joined, seen = b" ".join(words), {}
    from_byte, to_byte = offset[start], offset[start + length + WINDOW - 1] - 1
    strings = [joined[a:b] for a, b in zip(from_byte.tolist(), to_byte.tolist())]
    earliest = np.fromiter((seen.setdefault(s, i) for i, s in enumerate(strings)), np.int64, len(strings))
    own = earliest == np.arange(len(strings))
    id_, tie, begins = np.array(ids, np.int64)[owner[begin]], np.array(ties, np.int64)[owner[begin]], start - first[owner[begin]]
    entries = {"key": (key[begin] * _ODD >> np.uint64(32)).astype(np.uint32), "id": id_, "tie": tie, "start": begins,
               "windows": length, "bytes": to_byte - from_byte, "folded": folded}
    bucket = (key[begin] * _ODD >> np.uint64(16)) % np.uint64(buckets)
    order = np.flatnonzero(own)
    order = order[np.argsort(bucket[order], kind="stable")]
    bounds = np.flatnonzero(np.diff(bucket[order])) + 1
    for chosen in np.split(order, bounds):
        columns = b"".join(entries[name][chosen].astype(kind).tobytes() for name, kind in _FIELDS)
        text = b"".join([strings[i] for i in chosen.tolist()])
        yield int(bucket[chosen[0]]), len(chosen).to_bytes(4, "little") + zstandard.compress(columns + text, 3), None
    if not own.all():
        runs = _joined_runs(id_[~own], tie[~own], begins[~own], length[~own])
        yield (ids[0] ^ ties[0]) % buckets, None, zstandard.compress(runs.tobytes(), 3)


def _joined_runs(ids: np.ndarray, ties: np.ndarray, starts: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Runs of windows, with those that directly follow each other in a document made one."""
    order = np.lexsort((starts, ties, ids))
    ids, ties, starts, windows = ids[order], ties[order], starts[order], windows[order]
    fresh = np.ones(len(ids), bool)
    fresh[1:] = (ids[1:] != ids[:-1]) | (ties[1:] != ties[:-1]) | (starts[1:] != starts[:-1] + windows[:-1])
    runs = np.empty(fresh.sum(), _RUN)
    runs["id"], runs["tie"], runs["start"] = ids[fresh], ties[fresh], starts[fresh]
    if len(runs):
        runs["windows"] = np.add.reduceat(windows, np.flatnonzero(fresh))
    return runs


def _unpacked(blocks: list[bytes]) -> tuple[dict[str, np.ndarray], list[bytes]]:
    columns, texts = {name: [np.zeros(0, kind)] for name, kind in _FIELDS}, []
    for block in blocks:
        count, data, at = int.from_bytes(block[:4], "little"), zstandard.decompress(block[4:]), 0
        for name, kind in _FIELDS:
            columns[name].append(np.frombuffer(data, kind, count, at))
            at += count * np.dtype(kind).itemsize
        for size in columns["bytes"][-1].tolist():
            texts.append(data[at:at + size])
            at += size
    return {name: np.concatenate(parts) for name, parts in columns.items()}, texts


def _repeats(entries: dict[str, np.ndarray], texts: list[bytes]) -> np.ndarray:
    """Runs of a bucket's windows that also occur earlier."""
    _, which, uses = np.unique(entries["key"], return_inverse=True, return_counts=True)
    chosen = np.flatnonzero((uses[which] > 1) | (entries["folded"] > 0))
    chosen = chosen[np.lexsort([entries[name][chosen] for name in ("start", "tie", "id", "key")])]
    # Equal strings have equal keys, so the first one met is the earliest.
    seen: dict[bytes, int] = {}
    earliest = np.fromiter((seen.setdefault(texts[i], i) for i in chosen.tolist()), np.int64, len(chosen))
    # A repeated row brings the same string of the same document again; that is no earlier copy.
    moved = np.any([entries[name][chosen] != entries[name][earliest] for name in ("id", "tie", "start")], axis=0)
    again = chosen[moved]
    found = [tuple(entries[name][again] for name in ("id", "tie", "start", "windows"))]
    chosen = chosen[chosen == earliest]
    # The different strings are compared in slices of whole keys, so memory does not follow the bucket's size.
    keys = entries["key"][chosen]
    cuts, last = [], 0
    for edge in (np.flatnonzero(np.diff(keys)) + 1).tolist():
        if edge - last >= 20_000:
            cuts.append(edge)
            last = edge
    for part in np.split(chosen, cuts):
        if not len(part):
            continue
        words = [texts[i].split(b" ") for i in part.tolist()]
        flat = [w for own in words for w in own]
        sizes = entries["windows"][part].astype(np.int64)
        lengths = sizes + WINDOW - 1
        begin = np.cumsum(lengths) - lengths
        owner = np.repeat(np.arange(len(part)), sizes)
        inside = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        at = begin[owner] + inside
        hashes = _run_hashes(_word_hashes(flat), WINDOW)[at]
        id_, tie, start = entries["id"][part][owner], entries["tie"][part][owner], entries["start"][part][owner] + inside
        order = np.lexsort((start, tie, id_, hashes))
        same = np.concatenate([[False], hashes[order][1:] == hashes[order][:-1]])
        head = order[np.maximum.accumulate(np.where(same, 0, np.arange(len(order))))]
        later = np.flatnonzero(same)
        # Equal hashes are confirmed on the words themselves.
        true = np.fromiter((flat[a:a + WINDOW] == flat[b:b + WINDOW] for a, b in
                            zip(at[order[later]].tolist(), at[head[later]].tolist())), bool, len(later))
        gone = order[later[true]]
        found.append((id_[gone], tie[gone], start[gone], np.ones(len(gone), np.int32)))
    return _joined_runs(*(np.concatenate(column) for column in zip(*found)))


def _common_runs(docs: DataFrame, rows: int) -> np.ndarray:
    """Hashes of word runs that at least one in 500 sampled documents holds, sorted; ``rows`` counts all documents."""
    if not rows:
        return np.zeros(0, np.uint64)
    sample = docs.select("text").sample(min(1.0, SAMPLE_DOCUMENTS / rows), seed=11)

    def runs(batches):
        for batch in batches:
            for text in batch.column(0):
                words = (text.as_py() or "").encode().split()
                if len(words) >= WINDOW:
                    yield pa.RecordBatch.from_arrays([pa.array(np.unique(_run_hashes(_word_hashes(words), MINIMISER)).view(np.int64))], ["run"])

    least = max(4, min(rows, SAMPLE_DOCUMENTS) // 500)
    found = (sample.mapInArrow(runs, "run bigint").groupBy("run").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least)
             .orderBy(F.desc("n"), "run").limit(MAX_COMMON).collect())
    return np.sort(np.array([r.run for r in found], np.int64).view(np.uint64))


def repeated_windows(docs: DataFrame) -> DataFrame:
    """Runs of removed windows, which may come twice: ``_id``, ``_tie``, ``start`` (word number from 0) and ``windows``.

    ``docs`` has ``_id``, ``_tie`` and ``text``; (``_id``, ``_tie``) orders and names documents,
    and rows equal in both are one document.
    """
    size = docs.agg(F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0)).alias("bytes")).first()
    common, buckets = _common_runs(docs, size["rows"]), max(2 * docs.rdd.getNumPartitions(), -(-size["bytes"] // BUCKET_BYTES), 2)

    def pack(batches):
        for batch in batches:
            order = np.lexsort((batch.column("_tie").to_numpy(), batch.column("_id").to_numpy())).tolist()
            ids, ties, texts, held = [], [], [], 0
            for i in [*order, None]:
                if i is None or held >= CHUNK_BYTES:
                    packed = list(_packed(ids, ties, texts, common, buckets))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([p[0] for p in packed], pa.int32()), pa.array([p[1] for p in packed], pa.binary()),
                         pa.array([p[2] for p in packed], pa.binary())], ["bucket", "block", "repeats"])
                    ids, ties, texts, held = [], [], [], 0
                if i is not None:
                    name = batch.column("_id")[i].as_py(), batch.column("_tie")[i].as_py()
                    if ids and name == (ids[-1], ties[-1]):
                        continue
                    ids.append(name[0])
                    ties.append(name[1])
                    texts.append((batch.column("text")[i].as_py() or "").encode())
                    held += len(texts[-1])
        release_memory()

    def compare(table: pa.Table) -> pa.Table:
        known = [np.frombuffer(zstandard.decompress(runs), _RUN) for runs in table.column("repeats").drop_null().to_pylist()]
        runs = np.concatenate([*known, _repeats(*_unpacked(table.column("block").drop_null().to_pylist()))])
        release_memory()
        return pa.table({"_id": runs["id"], "_tie": runs["tie"], "start": runs["start"].astype(np.int64), "windows": runs["windows"].astype(np.int64)})

    return (docs.mapInArrow(pack, "bucket int, block binary, repeats binary").groupBy("bucket")
            .applyInArrow(compare, "_id bigint, _tie bigint, start bigint, windows bigint"))


@F.arrow_udf(StructType([StructField("n_words", LongType()), StructField("n_removed", LongType()), StructField("kept", StringType()),
                         StructField("spans", ArrayType(LongType()))]))
def _cut(texts: pa.Array, starts: pa.Array, windows: pa.Array) -> pa.Array:
    total, removed, kept, spans = [], [], [], []
    for text, start, count in zip(texts, starts, windows):
        words = (text.as_py() or "").encode().split()
        merged: list[int] = []
        for a, n in sorted(zip(start.as_py() or (), count.as_py() or ())):
            if merged and a <= merged[-1]:
                merged[-1] = max(merged[-1], a + n + WINDOW - 1)
            else:
                merged += [a, a + n + WINDOW - 1]
        edges = [0, *merged, len(words)]
        left = [w for a, b in zip(edges[::2], edges[1::2]) for w in words[a:b]]
        total.append(len(words))
        removed.append(len(words) - len(left))
        kept.append(b" ".join(left).decode())
        spans.append(merged)
    return pa.StructArray.from_arrays([pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string()),
                                       pa.array(spans, pa.list_(pa.int64()))], ["n_words", "n_removed", "kept", "spans"])


@F.arrow_udf(StringType())
def without_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """The texts without the word ranges in ``spans``; all other white space stays as it was."""
    left = []
    for text, edges in zip(texts, spans.to_pylist()):
        if not edges:
            left.append(text.as_py())
            continue
        data, at, parts = text.as_py().encode(), 0, []
        words = [m.span() for m in re.finditer(rb"\S+", data)]
        for a, b in zip(edges[::2], edges[1::2]):
            # At the end of a text the white space before the passage goes, elsewhere that after it.
            last = b == len(words)
            parts.append(data[at:words[a - 1][1] if last and a else words[a][0]])
            at = words[-1][1] if last else words[b][0]
        left.append(b"".join([*parts, data[at:]]).decode())
    return pa.array(left, pa.string())


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Add ``n_words``, ``n_removed``, ``kept`` (the words left, joined by one space) and ``spans`` to every row.

    ``spans`` lists the removed word ranges as start, end, start, end and so
    on.  NULL and short texts have no window and keep all words.  Rows equal
    in ``doc_id`` and text are one document and get one result; rows without a
    ``doc_id`` come last in the order.  Columns of these names are replaced,
    all others stay.
    """
    def cut(own: DataFrame) -> DataFrame:
        keyed = (own.withColumn("_id", F.coalesce(F.col("doc_id").cast("bigint"), F.lit(NO_ID)))
                 .withColumn("_tie", F.xxhash64("doc_id", "text")))
        gone = (repeated_windows(keyed.select("_id", "_tie", "text")).groupBy("_id", "_tie")
                .agg(F.collect_list("start").alias("_starts"), F.collect_list("windows").alias("_windows")))
        return (keyed.join(gone, ["_id", "_tie"], "left").withColumn("_cut", _cut("text", "_starts", "_windows"))
                .select(*own.columns, "_cut.*"))

    return beside_others(docs, ["doc_id", "text"], cut, ["n_words", "n_removed", "kept", "spans"])


def repeated_passage_report(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts and a digest of the remaining text of every landed document."""
    cut = remove_repeated_passages(read_documents(spark, folder, "doc_id", "text"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
