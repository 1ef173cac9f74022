"""Best-fit packing of documents into training sequences, planned on a histogram of lengths.

The plan looks at how many pieces have each length, never at single
documents: at most ``MAX_TOKENS`` numbers reach the planner, whatever the
corpus size.  Lengths are placed from long to short; all pieces of one length
go at once into the open sequences with the least sufficient room.  Each
placement is a run: the pieces of a length with ranks from ``first_rank`` take
the same offset in consecutive sequences.  Pieces then find their place by
joining their rank within their length to the runs.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from tidewater.llm.common import number_within, read_documents, staged, release_memory
from tidewater.llm.tokens import vocabulary_path, word_encoder

MAX_TOKENS = 2048
END_ID = 0
RUN_SCHEMA = "length bigint, first_rank bigint, count bigint, first_sequence bigint, offset bigint"


def token_pieces(docs: DataFrame, vocabulary: str, max_tokens: int = MAX_TOKENS, end_id: int = END_ID) -> DataFrame:
    """Tokenise whole texts and cut only those longer than ``max_tokens``.

    Returns ``doc_id``, ``piece`` (from 0), ``start`` (ids of the document
    before the piece), ``length`` and ``ids_crc32`` (of the ids as
    little-endian unsigned 32-bit integers).  ``end_id`` closes each document,
    so an empty or NULL text is one piece of one id.
    """
    end = end_id.to_bytes(4, "little")

    def cut(batches):
        encode = word_encoder(vocabulary)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encode(text.as_py()) + end
                for piece, at in enumerate(range(0, len(ids), 4 * max_tokens)):
                    part = ids[at:at + 4 * max_tokens]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[i] for r in rows], pa.int32() if i == 1 else pa.int64()) for i in range(5)],
                ["doc_id", "piece", "start", "length", "ids_crc32"])
        del encode
        release_memory()

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(
        cut, "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint")


def plan_sequences(histogram: dict[int, int], max_tokens: int = MAX_TOKENS) -> list[tuple[int, int, int, int, int]]:
    """Best-fit decreasing over ``{length: count}``.

    Returns runs (length, first_rank, count, first_sequence, offset).  Open
    sequences are kept as ranges with equal room, so the work depends on the
    number of different lengths, not on the counts.
    """
    runs, open_rooms, ranges, sequences = [], [], {}, 0

    def reopen(room: int, first: int, count: int) -> None:
        if room and count:
            if room not in ranges:
                insort(open_rooms, room)
                ranges[room] = []
            ranges[room].append((first, count))

    for length in sorted(histogram, reverse=True):
        left, rank = histogram[length], 0
        while left:
            at = bisect_left(open_rooms, length)
            if at < len(open_rooms):
                room = open_rooms[at]
                first, count = ranges[room].pop()
                if not ranges[room]:
                    del ranges[room], open_rooms[at]
                taken = min(count, left)
                reopen(room, first + taken, count - taken)
            else:
                room, first = max_tokens, sequences
                taken = -(-left // (max_tokens // length))
                sequences += taken
            runs.append((length, rank, taken, first, max_tokens - room))
            reopen(room - length, first, taken)
            left, rank = left - taken, rank + taken
    return runs


def pack(pieces: DataFrame, max_tokens: int = MAX_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with ``doc_id``, ``piece`` and ``length``.

    Pieces fill their sequence from 0 without gaps.  A length may hold most of
    the rows; ranks within it are counted without gathering it in one task.
    """
    spark = pieces.sparkSession
    histogram = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    runs = spark.createDataFrame(plan_sequences(histogram, max_tokens), RUN_SCHEMA)
    ranked = number_within(pieces, ["length"], ["doc_id", "piece", "ids_crc32"], "_rank")
    # One row per length (at most max_tokens rows), its runs in rank order.
    places = runs.groupBy("length").agg(F.sort_array(F.collect_list(F.struct("first_rank", "count", "first_sequence", "offset"))).alias("_runs"))
    mine = F.filter("_runs", lambda r: (r.first_rank <= F.col("_rank")) & (F.col("_rank") < r.first_rank + r["count"]))[0]
    return (ranked.join(F.broadcast(places), "length").withColumn("_run", mine)
            .withColumn("sequence_id", F.col("_run.first_sequence") + F.col("_rank") - F.col("_run.first_rank"))
            .withColumn("offset", F.col("_run.offset")).drop("_run", "_runs", "_rank"))


def pack_documents(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Tokenise, cut and pack whole documents; one row per piece."""
    return pack(staged(token_pieces(docs, vocabulary))).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def packing_report(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every piece of every landed document."""
    return pack_documents(read_documents(spark, folder, "doc_id", "text"), vocabulary_path())
