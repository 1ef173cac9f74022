"""Token ids as Arrow stream files of equal-length sequences with masks.

Each file is an Arrow IPC stream whose record batches hold fixed-size lists:
``tokens`` (unsigned 16-bit ids, 32-bit for larger vocabularies) and ``mask``
(false for padding), and beside them lists of the ``documents`` that end in the
sequence and the places of their ``ends``.  A reader maps the file into memory and reaches sequence *i* of a
batch at a fixed distance, without copying or decoding.

Documents lie in ascending ``doc_id`` order over all files; only the last
sequence of a file is padded.
"""

from __future__ import annotations

import uuid
import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tidewater.llm.common import read_documents
from tidewater.llm.tokens import vocabulary_path, word_encoder
from tidewater.session import checkpoint_root

SEQUENCE_TOKENS = 2048
BATCH_SEQUENCES = 256
END_ID = 2


def store_of(path: str):
    """The file system of a path and the path within it."""
    from pyarrow import fs
    return fs.FileSystem.from_uri(path) if "://" in path or path.startswith("file:") else (fs.LocalFileSystem(), path)


def _sequence_schema(size: int, ids: pa.DataType) -> pa.Schema:
    return pa.schema([("tokens", pa.list_(ids, size)), ("mask", pa.list_(pa.bool_(), size)),
                      ("documents", pa.list_(pa.int64())), ("ends", pa.list_(pa.int32()))])


def _batch(tokens: np.ndarray, ends: list[int], ended: list, schema: pa.Schema, size: int) -> pa.RecordBatch:
    """Sequences of ``size`` tokens, the last one padded; document ``ended[i]`` ends at token ``ends[i]``."""
    rows = -(-len(tokens) // size)
    padded = np.zeros(rows * size, schema.field("tokens").type.value_type.to_pandas_dtype())
    padded[:len(tokens)] = tokens
    places = np.array(ends, np.int64)
    bounds = pa.array(np.searchsorted(places, np.arange(rows + 1) * size).astype(np.int32))
    return pa.RecordBatch.from_arrays(
        [pa.FixedSizeListArray.from_arrays(pa.array(padded), size),
         pa.FixedSizeListArray.from_arrays(pa.array(np.arange(rows * size) < len(tokens)), size),
         pa.ListArray.from_arrays(bounds, pa.array(ended, pa.int64())),
         pa.ListArray.from_arrays(bounds, pa.array((places % size).astype(np.int32)))], schema=schema)


def write_token_files(docs: DataFrame, vocabulary: str, path: str, size: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """Tokenise ``docs`` (``doc_id``, ``text``) into files under ``path``, a folder all executors share.

    Returns one row per file: ``part`` (files in ascending order), ``file`` and
    ``n_tokens``.  ``end_id`` follows each document; NULL and empty texts hold
    it alone; rows without a ``doc_id`` come first.  A task writes under a name
    of its own and renames the finished file, so a repeated task does no harm.
    """
    from tokenizers import Tokenizer

    end = end_id.to_bytes(4, "little")
    ids_type = pa.uint16() if max(end_id, Tokenizer.from_file(vocabulary).get_vocab_size()) < 1 << 16 else pa.uint32()

    def write(batches):
        store, folder = store_of(path)
        store.create_dir(folder)
        part = TaskContext.get().partitionId()
        name, own = f"{folder}/part-{part:06d}.arrows", f"{folder}/.{uuid.uuid4().hex}"
        encode, schema, total = word_encoder(vocabulary), _sequence_schema(size, ids_type), 0
        held, ends, ended, waiting = [], [], [], 0
        with store.open_output_stream(own) as sink, pa.ipc.new_stream(sink, schema) as writer:
            def flush(last: bool) -> None:
                nonlocal held, ends, ended, waiting
                tokens = np.frombuffer(b"".join(held), "<u4")
                full = len(tokens) if last else len(tokens) // size * size
                done = int(np.searchsorted(ends, full))
                if full:
                    writer.write_batch(_batch(tokens[:full], ends[:done], ended[:done], schema, size))
                held, waiting = [tokens[full:].tobytes()], len(tokens) - full
                ends, ended = [e - full for e in ends[done:]], ended[done:]

            for batch in batches:
                for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                    ids = encode(text.as_py()) + end
                    held.append(ids)
                    waiting += len(ids) // 4
                    total += len(ids) // 4
                    ends.append(waiting - 1)
                    ended.append(doc_id)
                    if waiting >= size * BATCH_SEQUENCES:
                        flush(last=False)
            flush(last=True)
        store.move(own, name)
        yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([name]), pa.array([total])], ["part", "file", "n_tokens"])

    ordered = (docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
               .withColumn("_tie", F.xxhash64("text")).repartitionByRange("doc_id", "_tie").sortWithinPartitions("doc_id", "_tie"))
    rows = ordered.drop("_tie").mapInArrow(write, "part int, file string, n_tokens bigint").collect()
    return docs.sparkSession.createDataFrame(rows, "part int, file string, n_tokens bigint")


def read_documents_of_files(files: DataFrame, path: str) -> DataFrame:
    """Read files written by :func:`write_token_files` back: one row per document.

    ``doc_id``; ``start``: ids of all documents before it; ``n_tokens``, end id
    included; ``ids_crc32`` of the ids as little-endian unsigned 32-bit integers.
    """
    def read(batches):
        store, _ = store_of(path)
        for row in (r for batch in batches for r in batch.to_pylist()):
            at, begun, crc = 0, 0, 0
            with store.open_input_file(row["file"]) as source:
                for batch in pa.ipc.open_stream(source):
                    tokens = batch.column("tokens").flatten().to_numpy(zero_copy_only=True)
                    valid, size = batch.column("mask").flatten().true_count, batch.schema.field("mask").type.list_size
                    tokens, docs, last = tokens[:valid].astype("<u4"), [], 0
                    sequence = np.repeat(np.arange(len(batch)), batch.column("ends").value_lengths().to_numpy(zero_copy_only=False))
                    ends = sequence * size + batch.column("ends").flatten().to_numpy()
                    for doc_id, end in zip(batch.column("documents").flatten().to_pylist(), ends.tolist()):
                        docs.append((doc_id, begun, at + end + 1 - begun, zlib.crc32(tokens[last:end + 1], crc)))
                        begun, last, crc = at + end + 1, end + 1, 0
                    crc = zlib.crc32(tokens[last:], crc)
                    at += valid
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([row["part"]] * len(docs), pa.int32())] + [pa.array([d[i] for d in docs], pa.int64()) for i in range(4)],
                        ["part", "doc_id", "place", "n_tokens", "ids_crc32"])

    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.select("part", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("_before"))
    # A stated number of tasks: rows this small would otherwise be gathered in one, whatever the size of their files.
    found = files.repartition(max(files.count(), 1), "part").mapInArrow(read, "part int, doc_id bigint, place bigint, n_tokens bigint, ids_crc32 bigint")
    return found.join(F.broadcast(starts), "part").select("doc_id", (F.col("_before") + F.col("place")).alias("start"), "n_tokens", "ids_crc32")


def token_file_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write all landed documents as token files in the shared folder and describe them from the files."""
    path = f"{checkpoint_root(spark)}/tokens-{uuid.uuid4().hex}"
    docs = read_documents(spark, folder, "doc_id", "text")
    return read_documents_of_files(write_token_files(docs, vocabulary_path(), path), path)
