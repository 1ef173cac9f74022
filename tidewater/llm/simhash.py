"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A document's fingerprint has 64 bits, each the majority vote of the hashes of
its word shingles.  Two fingerprints link when at most ``MAX_DISTANCE`` bits
differ.  Then at least one 32-bit half differs in at most one bit, so each
half is entered in a table under its own value and under every value with one
set bit cleared (of two values that differ in one bit, one is the other with a
bit cleared).  Fingerprints that meet under a value are verified by their full
distance.

Equal texts are collapsed to one fingerprint first.  Where many different
fingerprints meet under one value they are compared in blocks, and each block
returns a spanning forest of its links, never all pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import ArrayType, LongType

from tidewater.llm.common import read_documents, staged, where_computed
from tidewater.llm.components import connected_components

SHINGLE_WORDS = 3
HASH_SEED = 42
#: The tables of 32-bit halves and one-bit neighbours find every pair up to this distance.
MAX_DISTANCE = 3
BLOCK = 1024


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The unsigned fingerprint of one text; 0 without words.  Only A-Z are lower-cased."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))) if len(words) >= shingle_words else [b" ".join(words)]
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles), np.uint64)
    votes = np.zeros(64, np.int64)
    for part in np.array_split(hashes, -(-len(hashes) // 4096)):
        votes += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.uint16)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view(np.uint64)[0])


@F.arrow_udf(LongType())
def _fingerprints(texts: pa.Array) -> pa.Array:
    return pa.array(np.fromiter((simhash(t.as_py()) for t in texts), np.uint64, len(texts)).view(np.int64))


@F.arrow_udf(ArrayType(LongType()))
def _forest(blocks: pa.Array) -> pa.Array:
    """A spanning forest of the links inside each list of fingerprints, as a flat list of pairs."""
    out = []
    for block in blocks:
        rest, pairs = np.unique(np.asarray(block.values)), []
        while len(rest) > 1:
            queue, rest = [rest[0]], rest[1:]
            while queue and len(rest):
                at = queue.pop()
                near = np.bitwise_count((rest ^ at).view(np.uint64)) <= MAX_DISTANCE
                if near.any():
                    for other in rest[near].tolist():
                        pairs += [int(at), other]
                        queue.append(np.int64(other))
                    rest = rest[~near]
        out.append(pairs)
    return pa.array(out, pa.list_(pa.int64()))


def fingerprint_links(fingerprints: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) that connect all ``fingerprint`` values within ``MAX_DISTANCE`` bits.

    ``fingerprints`` holds distinct values.  The links are true pairs, but only
    as many as keep each group connected.
    """
    halves = fingerprints.select("fingerprint", F.explode(F.array(
        F.col("fingerprint").bitwiseAND(0xFFFFFFFF),
        F.shiftrightunsigned("fingerprint", 32).bitwiseOR(F.lit(1 << 32)))).alias("place"))
    cleared = halves.select("fingerprint", F.explode(F.expr(
        "transform(filter(sequence(0, 31), b -> getbit(place, b) = 1), b -> place - shiftleft(1L, b))")).alias("place"))
    met = halves.unionByName(cleared.join(halves.select("place"), "place", "left_semi").select("fingerprint", "place"))
    sizes = met.groupBy("place").agg(F.count(F.lit(1)).alias("_size")).where("_size > 1")
    blocks = (met.join(sizes, "place")
              .withColumn("_blocks", F.ceil(F.col("_size") / BLOCK).cast("int"))
              .withColumn("_own", F.pmod(F.xxhash64("fingerprint"), F.col("_blocks")).cast("int"))
              .select("place", "fingerprint", "_own", F.explode(F.expr("sequence(0, _blocks - 1)")).alias("_other"))
              .groupBy("place", F.least("_own", "_other").alias("_low"), F.greatest("_own", "_other").alias("_high"))
              .agg(F.collect_list("fingerprint").alias("members")))
    pairs = F.explode(F.expr("transform(sequence(1, size(_pairs) div 2), i -> struct(_pairs[2 * i - 2] as a, _pairs[2 * i - 1] as b))"))
    return (where_computed(blocks.select(_forest("members").alias("_pairs")), "size(_pairs) > 0")
            .select(pairs.alias("_link")).select("_link.a", "_link.b").distinct())


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """(``doc_id``, ``fingerprint``, ``component_id``, ``group``, ``text_hash``) of every row.

    ``component_id`` is the smallest ``doc_id`` reachable over links, the row's
    own included.  Texts without words share the fingerprint 0.  Rows without a
    ``doc_id`` take part in linking; a group of such rows only has a NULL
    ``component_id``.  Where rows share a ``doc_id``, unrelated groups can have
    equal component ids; ``group`` tells them apart, and ``text_hash`` the rows.
    """
    marked = staged(docs.select("doc_id", F.xxhash64("text").alias("text_hash"), _fingerprints(F.coalesce("text", F.lit(""))).alias("fingerprint")))
    distinct = staged(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("_first")))
    roots = connected_components(fingerprint_links(distinct.select("fingerprint")))
    rooted = (distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
              .withColumn("root", F.coalesce("root", "fingerprint")))
    first = rooted.groupBy("root").agg(F.min("_first").alias("component_id"))
    groups = rooted.join(first, "root").select("fingerprint", "component_id", F.col("root").alias("group"))
    return marked.join(groups, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id", "group", "text_hash")


def near_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and group of every landed document."""
    return near_duplicate_groups(read_documents(spark, folder, "doc_id", "text")).drop("group", "text_hash")
