"""SentencePiece encoding and decoding as joins over a lattice of substrings.

Spaces become visible marks that open the next word, and texts are cut where
no piece of the vocabulary reaches across: between letters and other
characters.  Every different word is encoded once: its substrings up to the
longest piece are exploded and joined to the piece table, the matches are
grouped by word into a lattice, and a fold over it finds the word's pieces.
Scores of a vocabulary trained by pair merging are its merges' ranks (whole
numbers); the fold then merges in that order.  For other vocabularies it keeps
the path with the highest sum of scores (Viterbi).  Characters without a piece
of their own are spelled in bytes.

Documents never travel.  They are cut at spaces, and only different chunks are
cut further into words.  Each block of neighbouring rows in a file names its
different words, the ids of these come back as the block's own dictionary in
the shared folder, and the rows of the block are written out through it.  The
words themselves don't come back, as their pieces spell them.
"""

from __future__ import annotations

import os
import re
import uuid

import numpy as np
import pyarrow as pa
from pyarrow import compute, dataset
from pyspark.sql import DataFrame, SparkSession, functions as F

from tidewater.llm.common import read_documents, release_memory, staged
from tidewater.llm.token_files import store_of
from tidewater.session import checkpoint_root

MARK = "▁"
VOCABULARY = "piece_bpe_32k.model"
#: Score of a byte; any path of real pieces is better.
BYTE_SCORE = -1e7
#: Rows of a file that share one dictionary.  A task holds one at a time and reads each block that it has rows of
#: as a whole, so blocks are smaller than the share of a file that one task reads.
BLOCK_ROWS = 5_000
#: Rows in one batch of results.
OUTPUT_ROWS = 1000
#: Words end between letters and other characters, or, if some piece holds both, only at spaces.
FINE_WORDS = r" *[\p{L}\p{M}]+| *[^ \p{L}\p{M}]+| +"
COARSE_WORDS = r" *[^ ]+| +"


def read_pieces(spark: SparkSession, path: str) -> DataFrame:
    """The piece table of a model file: ``piece``, ``id``, ``score`` and ``byte`` (for byte pieces, else NULL)."""
    import sentencepiece
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    rows = [(model.id_to_piece(i), i, float(model.get_score(i)), int(model.id_to_piece(i)[3:5], 16) if model.is_byte(i) else None)
            for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
    return spark.createDataFrame(rows, "piece string, id int, score double, byte int")


def encode_words(words: DataFrame, pieces: DataFrame) -> DataFrame:
    """Add ``ids`` to rows with a non-empty ``word`` (each once) and ``blocks``, an array carried along.

    Rows are dealt out by word first, and all later steps keep to that.
    """
    whole, first_byte = pieces.where("byte is null"), pieces.where("byte = 0").select("id").first()
    longest, merged = whole.agg(F.max(F.char_length("piece")), F.min(F.col("score") == F.floor("score"))).first()
    dealt = int(words.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Groups are sorted by a number first, which is cheaper to compare than words.
    by_word = ["_hash", "word"]
    spans = (words.repartition(dealt, "word").withColumn("_hash", F.xxhash64("word")).groupBy(*by_word).agg(F.flatten(F.collect_list("blocks")).alias("blocks"))
             .select(*by_word, "blocks", F.explode(F.expr("sequence(0, char_length(word) - 1)")).alias("_start"))
             .select(*by_word, F.expr("if(_start = 0, blocks, null)").alias("blocks"), "_start",
                     F.explode(F.expr(f"sequence(_start + 1, least(_start + {longest}, char_length(word)))")).alias("_end"))
             .withColumn("piece", F.expr("substring(word, _start + 1, _end - _start)")))
    # The piece table is as large as the vocabulary, whatever the corpus.
    edges = spans.join(F.broadcast(whole.select("piece", "id", "score")), "piece", "left").where("id is not null or _end = _start + 1")
    order = "struct(-score as cost, _start as start, _end as end, id)" if merged else "struct(_end as end, _start as start, id, score)"
    lattice = edges.groupBy(*by_word).agg(F.first(F.expr("if(_end = 1, blocks, null)"), ignorenulls=True).alias("blocks"),
                                          F.sort_array(F.collect_list(F.expr(order))).alias("_edges"))
    letter = "encode(substring(word, e.end, 1), 'UTF-8')"
    spelled = f"""transform(sequence(1, octet_length({letter})), i -> cast(conv(hex(substring({letter}, i, 1)), 16, 10) as int) + {first_byte.id if first_byte else 0})"""
    ids = _merged_path(spelled) if merged else _best_path(letter, spelled, longest)
    return lattice.select("word", "blocks", F.expr(ids).alias("ids"))


def _merged_path(spelled: str) -> str:
    """Join neighbouring pieces in the order in which the vocabulary learned to.

    At first every character is a piece.  An edge applies when it covers exactly
    two of the present pieces.  The state marks where pieces end: in the bits of
    a number, or for long words in the bytes of a string.
    """
    inner = "(shiftleft(1L, e.end) - shiftleft(2L, e.start))"
    ends = "getbit({0}, e.start) = 1 and getbit({0}, e.end) = 1 and bit_count({0} & " + inner + ") = {1}"
    short = (f"aggregate(_edges, shiftleft(2L, char_length(word)) - 1, (marks, e) -> if({ends.format('marks', 1)}, marks & ~{inner}, marks))", ends)
    between = "substring({0}, e.start + 2, e.end - e.start - 1)"
    ends = ("substring({0}, e.start + 1, 1) = X'31' and substring({0}, e.end + 1, 1) = X'31' and "
            "octet_length(replace(cast(" + between + " as string), '0', '')) = {1}")
    cleared = "overlay(marks placing cast(repeat('0', e.end - e.start - 1) as binary) from e.start + 2)"
    long = (f"aggregate(_edges, cast(repeat('1', char_length(word) + 1) as binary), (marks, e) -> if(e.end - e.start > 1 and {ends.format('marks', 1)}, {cleared}, marks))", ends)

    def path(fold: str, ends: str) -> str:
        left = f"filter(_edges, e -> {ends.format('marks[0]', 0)})"
        in_place = f"sort_array(transform({left}, e -> struct(e.start as start, e.end as end, e.id as id)))"
        return f"flatten(flatten(transform(array(array({fold})), marks -> transform({in_place}, e -> if(e.id is null, {spelled}, array(e.id))))))"

    return f"if(char_length(word) <= 60, {path(*short)}, {path(*long)})"


def _best_path(letter: str, spelled: str, longest: int) -> str:
    """The path with the highest sum of scores (Viterbi)."""
    # The state holds the best paths to the last places that a piece can start from.
    state = "array<struct<end: int, score: double, ids: array<int>>>"
    last, before = "element_at(paths, -1)", "element_at(paths, e.start - element_at(paths, -1).end - 1)"
    score = f"{before}.score + coalesce(e.score, octet_length({letter}) * {BYTE_SCORE}D)"
    path = f"struct(e.end as end, {score} as score, concat({before}.ids, if(e.id is null, {spelled}, array(e.id))) as ids)"
    return f"""aggregate(_edges, cast(array(struct(0, 0D, array())) as {state}), (paths, e) -> cast(case
        when {last}.end < e.end then concat(slice(paths, greatest(size(paths) - {longest - 1}, 1), {longest}), array({path}))
        when {last}.score <= {score} then concat(slice(paths, 1, size(paths) - 1), array(array_max(array({last}, {path}))))
        else paths end as {state}), paths -> {last}.ids)"""


def _chunks(text: str | None) -> list[str]:
    """The text cut before its spaces, the first of which opens it; mark characters count as spaces."""
    if not text:
        return []
    text = text.replace(MARK, " ")
    if text[0] == " " or "  " in text or "\0" in text:
        return re.findall(COARSE_WORDS, " " + text)
    return (" " + text.replace(" ", "\0 ")).split("\0")


def encode_stored(docs: DataFrame, pieces: DataFrame) -> DataFrame:
    """:func:`encode_documents` for a table read straight from Parquet files, without a copy of it."""
    import regex
    fine, table = regex.compile(FINE_WORDS), pieces.select("id", "piece", "byte").collect()
    pattern = FINE_WORDS if all(fine.fullmatch(r.piece.replace(MARK, " ")) for r in table if r.byte is None) else COARSE_WORDS
    spelling = {r.id: r.piece.encode() if r.byte is None else bytes([r.byte]) for r in table}
    # An id takes two bytes where the vocabulary allows it.
    width = 2 if max(spelling) < 1 << 16 else 4
    # Without pieces for bytes, ids don't spell unknown characters.
    named = [] if any(r.byte is not None for r in table) else ["word"]
    placed = docs.select("doc_id", "text", F.expr(f"xxhash64(_metadata.file_path, _metadata.row_index div {BLOCK_ROWS})").alias("block"))

    def words_of_blocks(batches):
        split, block, chunks = regex.compile(pattern).findall, None, set()

        def named():
            # Most chunks are one word; the others are cut once, however often they come.
            words = set()
            for chunk in chunks:
                if chunk[1:].isalpha():
                    words.add(chunk)
                else:
                    words.update(split(chunk))
            found = list(words)
            for at in range(0, len(found), 10_000):
                part = found[at:at + 10_000]
                marked = compute.replace_substring(pa.array(part, pa.string()), " ", MARK)
                yield pa.RecordBatch.from_arrays([marked, pa.array([[block]] * len(part), pa.list_(pa.int64()))], ["word", "blocks"])

        for batch in batches:
            for text, its_block in zip(batch.column(0), batch.column(1).to_pylist()):
                if its_block != block:
                    yield from named()
                    block, chunks = its_block, set()
                chunks.update(_chunks(text.as_py()))
        yield from named()
        chunks = set()
        release_memory()

    folder = f"{checkpoint_root(docs.sparkSession)}/words-{uuid.uuid4().hex}"
    words = placed.select("text", "block").mapInArrow(words_of_blocks, "word string, blocks array<bigint>")
    packed = f"unhex(array_join(transform(ids, i -> substring(hex(i + {1 << 8 * width}L), 2)), '')) as ids"
    # A block that several tasks read names its words several times.
    (encode_words(words, pieces).selectExpr(*named, packed, "blocks").select(*named, "ids", F.explode(F.array_distinct("blocks")).alias("block"))
     .repartition("block").write.partitionBy("block").parquet(folder, compression="zstd"))

    class Dictionary(dict):
        """Ids of words, and of chunks of several words once they were asked for."""

        def __init__(self):
            self.split = regex.compile(pattern).findall

        def __missing__(self, chunk):
            words = self.split(chunk)
            if words == [chunk]:
                raise KeyError(chunk)
            ids = self[chunk] = b"".join(map(self.__getitem__, words))
            return ids

    def dictionary(path, store, spelled):
        found = Dictionary()
        files = dataset.dataset(path, filesystem=store, format="parquet")
        for part in files.to_batches(columns=[*named, "ids"], batch_size=10_000, use_threads=False):
            ids = part.column("ids").to_pylist()
            if named:
                words = part.column("word")
            else:
                ends = np.cumsum([0, *map(len, ids)]) // width
                parts = spelled.take(pa.array(np.frombuffer(b"".join(ids), f">u{width}").astype(np.int32)))
                words = compute.binary_join(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), parts), b"").cast(pa.string())
            found.update(zip(compute.replace_substring(words, MARK, " ").to_pylist(), ids))
        return found

    def through_dictionary(batches):
        store, root = store_of(folder)
        spelled = pa.array([spelling.get(i) for i in range(max(spelling) + 1)], pa.binary())
        block, ids_of = None, {}
        for batch in batches:
            texts, first = [], 0
            for row, (text, its_block) in enumerate(zip(batch.column(1), batch.column(2).to_pylist()), 1):
                chunks = _chunks(text.as_py())
                if chunks and its_block != block:
                    ids_of = None  # freed before the next one is read
                    ids_of = dictionary(f"{root}/block={its_block}", store, spelled)
                    block = its_block
                texts.append(b"".join(map(ids_of.__getitem__, chunks)))
                if row == len(batch) or len(texts) == OUTPUT_ROWS:
                    offsets = np.cumsum([0, *(len(t) // width for t in texts)]).astype(np.int32)
                    ids = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(texts), f">u{width}").astype(np.int32)))
                    yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(texts)), ids], ["doc_id", "ids"])
                    texts, first = [], row
        ids_of = {}
        release_memory()

    return placed.mapInArrow(through_dictionary, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids array<int>")


def encode_documents(docs: DataFrame, pieces: DataFrame) -> DataFrame:
    """(``doc_id``, ``ids``) of every row; NULL and empty texts have no ids.

    Repeated rows give repeated results.  A mark character in a text counts as
    a space.
    """
    return encode_stored(staged(docs.select("doc_id", "text")), pieces)


def decode(coded: DataFrame, pieces: DataFrame, ids: str = "ids", name: str = "text") -> DataFrame:
    """Add the text of an id array: pieces joined, bytes read as UTF-8, marks turned back into spaces."""
    rows = pieces.collect()
    # Each byte is one Latin-1 character until all are joined; the separator is none of these.
    spelled = {r.id: (r.piece.replace(MARK, " ").encode() if r.byte is None else bytes([r.byte])).decode("latin-1") for r in rows}
    table = F.split(F.lit("\u0100".join(spelled.get(i, "") for i in range(max(spelled) + 1))), "\u0100")
    joined = F.decode(F.encode(F.array_join(F.transform(ids, lambda i: F.get(table, i)), ""), "ISO-8859-1"), "UTF-8")
    if all(r.piece != MARK for r in rows):  # marks may be spelled in bytes
        joined = F.replace(joined, F.lit(MARK), F.lit(" "))
    return coded.withColumn(name, F.substring(joined, 2, 1 << 30))


def piece_report(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Ids of every landed document, their number, and the length of the text decoded from them."""
    pieces = read_pieces(spark, vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    coded = encode_stored(read_documents(spark, folder, "doc_id", "text"), pieces)
    return decode(coded, pieces, name="_text").select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"), "ids", F.sha2(F.col("_text").cast("binary"), 256).alias("decoded_sha256"))
