"""Near-copy join of documents by the Jaccard likeness of their word shingles.

Two sets link when they share at least ``SIMILAR_PERCENT`` of all shingles that
either holds.  Sets that similar and of at most ``n`` shingles differ in no more
than ``n // 9`` of them.  The join uses this as a pigeonhole:

* Sizes are cut into bands.  In each band the universe of shingles is dealt by
  hash into one segment more than linked sets of the band can differ in, so
  linked sets agree on some segment as a whole.  A set is entered under its
  segments of its own band and, if it can link to smaller sets there, of the
  band below.
* A smaller set needs only as many segments as it can have differences, plus
  one.  What a segment costs depends on its size: one of very few shingles is
  shared by many unrelated texts, so it is left out and another one taken.
  Where a band has no more segments to offer, the missing ones are made up for
  by one-deletion neighbourhoods: a segment is entered whole and with each
  shingle taken away, which also finds sets that differ in it by one.
* Both rules look only at the segment's content or take segments in a fixed
  order, so two linked sets always meet.

Sets that meet are first compared by short sketches, which never rule out a
link.  What these leave falls into small clusters, in which sets are compared
by all their shingles.  Equal sets are treated as one.  Groups of any size are
compared in blocks, each of which returns only as many links as keep its
members connected.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import ArrayType, LongType

from tidewater.llm.common import read_documents, staged, where_computed
from tidewater.llm.components import connected_components

SHINGLE_WORDS = 3
SIMILAR_PERCENT = 90
#: A link allows one different shingle for so many shared ones: 100 * shared >= 90 * (shared + different).
SHARED_PER_DIFFERENCE = SIMILAR_PERCENT // (100 - SIMILAR_PERCENT)
#: The largest size of each band is this much larger than that of the band below.
BAND_GROWTH = 1.5
#: Segments of fewer shingles cost more (in unrelated texts met) than the neighbourhood that replaces them.
LEAST_SEGMENT = 3
#: Shingles in one block of sets that are compared with each other.
BLOCK_SHINGLES = 1 << 18
_ODD = np.uint64(0x9E3779B97F4A7C15)
_INDEX = "doc_id bigint, row bigint, n_shingles bigint, digest binary, keys array<bigint>, sketch binary"


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted hashes of a text's different shingles.  Only A-Z are lower-cased; a text with fewer words is one shingle."""
    words = (text or "").encode().lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    shingles = map(b" ".join, zip(*(words[i:] for i in range(SHINGLE_WORDS)))) if len(words) >= SHINGLE_WORDS else [b" ".join(words)]
    return np.unique(np.fromiter(map(xxhash.xxh3_64_intdigest, shingles), np.uint64))


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * _ODD
    return values ^ (values >> np.uint64(29))


def _band_tops(size: int) -> list[int]:
    """The largest sizes of all bands up to that of ``size``."""
    tops = [SHARED_PER_DIFFERENCE]
    while tops[-1] < size:
        tops.append(int(tops[-1] * BAND_GROWTH))
    return tops


def join_keys(shingles: np.ndarray) -> np.ndarray:
    """Keys such that any two different sets that link have one in common."""
    size = len(shingles)
    if size < SHARED_PER_DIFFERENCE:
        return np.zeros(0, np.int64)  # links to equal sets only
    tops, found = _band_tops(size), []
    mixed = _mixed(shingles)
    for band in range(max(0, len(tops) - 2), len(tops)):
        top = tops[band]
        if size * SHARED_PER_DIFFERENCE > top * (SHARED_PER_DIFFERENCE + 1):
            continue  # too large to link to any set of this band
        segments = top // SHARED_PER_DIFFERENCE + 1
        needed = min(size, top) // SHARED_PER_DIFFERENCE + 1
        segment = ((mixed >> np.uint64(33)) % np.uint64(segments)).astype(np.int64)
        order = np.argsort(segment, kind="stable")
        sizes = np.bincount(segment, minlength=segments)
        ends = np.cumsum(sizes)
        running = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed[order], dtype=np.uint64)])
        content = running[ends] - running[ends - sizes]
        names = _mixed(np.arange(segments, dtype=np.uint64) + np.uint64(band << 40))
        cheap = np.flatnonzero(sizes >= LEAST_SEGMENT)[:needed]
        found.append(_mixed(content[cheap] ^ names[cheap]))
        for i in range(needed - len(cheap)):
            own = mixed[order[ends[i] - sizes[i]:ends[i]]]
            found.append(_mixed(np.append(content[i], content[i] - own) ^ ~names[i]))
    return np.unique(np.concatenate(found)).view(np.int64)


def _sketch(shingles: np.ndarray) -> bytes:
    """Sums (mod 256) of the shingles dealt into a power of two of cells, about two to a cell.

    Sets whose sketches differ in some number of cells differ in at least as
    many shingles.  Adding up the halves of a sketch gives one of half the size.
    """
    cells = 1 << max(3, int(len(shingles) // 2).bit_length())
    mixed = _mixed(shingles ^ _ODD)
    return np.bincount((mixed & np.uint64(cells - 1)).astype(np.int64), (mixed >> np.uint64(56)).astype(float) + 1, cells).astype(np.int64).astype(np.uint8).tobytes()


def _most_differences(size: np.ndarray | int, other: int) -> np.ndarray | int:
    return (size + other) // (2 * SHARED_PER_DIFFERENCE + 1)


def _forest(nodes: np.ndarray, near: Callable[[int, np.ndarray], np.ndarray]) -> list[int]:
    """Pairs, as a flat list, that connect what ``near`` links: of some places it names those near a given one."""
    pairs, waiting = [], np.arange(len(nodes))
    while len(waiting) > 1:
        queue, waiting = [waiting[0]], waiting[1:]
        while queue and len(waiting):
            at = queue.pop()
            found = near(at, waiting)
            if len(found):
                waiting = np.setdiff1d(waiting, found, assume_unique=True)
                queue += found.tolist()
                for other in found.tolist():
                    pairs += [int(nodes[at]), int(nodes[other])]
    return pairs


def _near_sketches(sketches: list[bytes], sizes: np.ndarray) -> Callable[[int, np.ndarray], np.ndarray]:
    """Tells which places' sketches allow a link to a given one."""
    cells = min(map(len, sketches))
    table = np.stack([np.frombuffer(s, np.uint8).reshape(-1, cells).sum(0, dtype=np.uint8) for s in sketches])
    return lambda at, others: others[np.count_nonzero(table[others] != table[at], axis=1) <= _most_differences(sizes[others], sizes[at])]


@F.arrow_udf(ArrayType(LongType()))
def _near_by_sketch(blocks: pa.Array) -> pa.Array:
    """Links that the sketches of each block's members allow."""
    out = []
    for block in blocks:
        nodes, sizes, sketches = (block.values.field(name) for name in ("node", "size", "sketch"))
        out.append(_forest(nodes.to_numpy(), _near_sketches(sketches.to_pylist(), sizes.to_numpy())))
    return pa.array(out, pa.list_(pa.int64()))


@F.arrow_udf(ArrayType(LongType()))
def _linked(blocks: pa.Array) -> pa.Array:
    """Links between the members of each block, by all their shingles."""
    out = []
    for block in blocks:
        nodes, shingles = (block.values.field(name) for name in ("node", "shingles"))
        sizes = shingles.value_lengths().to_numpy().astype(np.int64)
        hashes, codes = np.unique(shingles.flatten().to_numpy(), return_inverse=True)
        sets = np.split(codes, np.cumsum(sizes)[:-1])
        possible = _near_sketches([_sketch(hashes[own].view(np.uint64)) for own in sets], sizes)
        held = np.zeros(len(hashes), bool)

        def near(at, others):
            others = possible(at, others)
            held[sets[at]] = True
            shared = np.array([np.count_nonzero(held[sets[other]]) for other in others.tolist()], np.int64)
            held[sets[at]] = False
            return others[100 * shared >= SIMILAR_PERCENT * (sizes[others] + sizes[at] - shared)]

        out.append(_forest(nodes.to_numpy(), near))
    return pa.array(out, pa.list_(pa.int64()))


def _blocks(members: DataFrame, *values: str) -> DataFrame:
    """Gather the named values of a group's members, two blocks at a time, so that any two members meet.

    ``members`` has ``key``, ``node`` and ``blocks``, the number of blocks of the group.
    """
    placed = (members.withColumn("own", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
              .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)"))))
    return (placed.groupBy("key", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
            .agg(F.collect_list(F.struct(*values)).alias("members")).where("size(members) > 1"))


def _pairs(flat: DataFrame) -> DataFrame:
    """Flat lists of pairs as rows (``a``, ``b``)."""
    pairs = F.explode(F.expr("transform(sequence(1, size(flat) div 2), i -> struct(flat[2 * i - 2] as a, flat[2 * i - 1] as b))"))
    return where_computed(flat, "size(flat) > 0").select(pairs.alias("link")).select("link.a", "link.b").distinct()


def _row_name() -> Column:
    return F.xxhash64("doc_id", "text")


def _index(docs: DataFrame) -> DataFrame:
    """Set size, digest, keys and sketch of every document."""
    def describe(batches):
        for batch in batches:
            rows = []
            for text in batch.column(2):
                shingles = shingle_set(text.as_py())
                rows.append((len(shingles), xxhash.xxh3_128_digest(shingles.tobytes()), join_keys(shingles), _sketch(shingles)))
            sizes, digests, keys, sketches = zip(*rows) if rows else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                 pa.array(keys, pa.list_(pa.int64())), pa.array(sketches, pa.binary())], ["doc_id", "row", "n_shingles", "digest", "keys", "sketch"])

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), _row_name().alias("row"), "text").mapInArrow(describe, _INDEX)


def _shingles_of(docs: DataFrame, rows: DataFrame) -> DataFrame:
    """(``digest``, ``shingles``) of the documents named in ``rows``, each different set once."""
    def read(batches):
        for batch in batches:
            sets = [shingle_set(text.as_py()) for text in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
                                              pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))], ["digest", "shingles"])

    named = docs.select(_row_name().alias("row"), "text").join(rows, "row", "left_semi")
    return named.select("text").mapInArrow(read, "digest binary, shingles array<bigint>").dropDuplicates(["digest"])


def set_links(docs: DataFrame, sets: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) between the nodes of ``sets`` that keep all linked ones connected.

    ``sets`` has one row for each different set: ``node``, ``row``, ``digest``,
    ``n_shingles``, ``keys`` and ``sketch``.
    """
    def blocks(shingles):
        return F.ceil(shingles / BLOCK_SHINGLES).cast("int").alias("blocks")

    entries = sets.select("node", "n_shingles", F.explode("keys").alias("key"))
    met = (entries.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("node")).alias("mix"), F.min("node").alias("first"),
                                      F.max("node").alias("last"), F.max("n_shingles").alias("largest")).where("n > 1"))
    # Linked sets meet under many keys; keys with the same members are compared once.
    groups = (met.groupBy("n", "mix", "first", "last").agg(F.min("key").alias("key"), F.max("largest").alias("largest"))
              .select("key", blocks(F.col("n") * F.col("largest"))))
    sketched = entries.select("node", "key").join(groups, "key").join(sets.select("node", F.col("n_shingles").alias("size"), "sketch"), "node")
    near = connected_components(_pairs(_blocks(sketched, "node", "size", "sketch").select(_near_by_sketch("members").alias("flat"))))
    # Whole sets travel once for each cluster of near sketches, not once for each key.
    clusters = staged(near.join(sets.select("node", "row", "digest", "n_shingles"), "node"))
    sizes = clusters.groupBy("root").agg(blocks(F.sum("n_shingles")))
    members = clusters.join(sizes, "root").select(F.col("root").alias("key"), "node", "digest", "blocks")
    whole = members.join(_shingles_of(docs, clusters.select("row")), "digest")
    return _pairs(_blocks(whole, "node", "shingles").select(_linked("members").alias("flat")))


def similar_documents(docs: DataFrame) -> DataFrame:
    """(``doc_id``, ``n_shingles``, ``component_id``) of every row.

    ``component_id`` is the smallest ``doc_id`` reachable over links, the row's
    own included.  NULL and empty texts link to nothing.  Rows without a
    ``doc_id`` take part in linking; a group of such rows only has a NULL
    ``component_id``.
    """
    index = staged(_index(docs))
    filled = index.where("n_shingles > 0")
    sets = staged(filled.groupBy("digest").agg(F.min("doc_id").alias("smallest"), *(F.any_value(c).alias(c) for c in ("row", "n_shingles", "keys", "sketch")))
                  .withColumn("node", F.monotonically_increasing_id()))
    roots = connected_components(set_links(docs, sets))
    rooted = (sets.select("node", "digest", "smallest").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node")))
    first = rooted.groupBy("root").agg(F.min("smallest").alias("component_id"))
    named = rooted.join(first, "root").select("digest", "component_id")
    return (filled.select("doc_id", "n_shingles", "digest").join(named, "digest").select("doc_id", "n_shingles", "component_id")
            .unionByName(index.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))))


def similar_document_report(spark: SparkSession, folder: str) -> DataFrame:
    """Set size and group of every landed document."""
    return similar_documents(read_documents(spark, folder, "doc_id", "text"))
