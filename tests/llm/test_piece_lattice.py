"""The lattice encoder against a plain Viterbi search and the library's own decoder."""

import glob
import os

import regex
import sentencepiece

from tidewater.llm import piece_lattice
from tidewater.session import checkpoint_root

#: Made-up texts with runs of spaces, odd letters, an emoji and nothing at all.
TEXTS = [(1, "Low tide at  the quay"), (2, "größte Übung 東京 🙂\n\ttab"), (3, None), (4, ""), (5, " "), (6, "  a "), (1, "Low tide at  the quay"), (None, "abc" * 40)]


def plain(word, table, longest=16):
    best = [(0.0, [])]
    for end in range(1, len(word) + 1):
        options = []
        for start in range(max(0, end - longest), end):
            part = word[start:end]
            if part in table:
                options.append((best[start][0] + table[part][1], best[start][1] + [table[part][0]]))
            elif end - start == 1:
                codes = [3 + b for b in part.encode()]
                options.append((best[start][0] + len(codes) * piece_lattice.BYTE_SCORE, best[start][1] + codes))
        best.append(max(options))
    return best[-1][1]


def test_best_paths_and_round_trip(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], piece_lattice.VOCABULARY)
    pieces, library = piece_lattice.read_pieces(spark, path), sentencepiece.SentencePieceProcessor(model_file=path)
    table = {r.piece: (r.id, r.score) for r in pieces.collect() if r.byte is None}
    docs = spark.createDataFrame(TEXTS, "doc_id long, text string")
    coded = piece_lattice.encode_documents(docs, pieces)
    rows = piece_lattice.decode(coded, pieces).collect()
    key = lambda row: (row[0] is None, row[0] or 0, row[1])
    assert sorted(((r.doc_id, r.text) for r in rows), key=key) == sorted(((i, t or "") for i, t in TEXTS), key=key)
    assert all(library.decode(r.ids) == r.text for r in rows)
    assert all(library.encode(r.text) == r.ids for r in rows if r.text.strip())
    words = ["▁tide", "▁größte", "▁東京", "▁🙂\n", "▁" + "abc" * 40]
    # Scores that are no whole numbers stand for a vocabulary that isn't trained by merges.
    scored = pieces.withColumn("score", pieces.score - 0.5)
    table = {piece: (i, score - 0.5) for piece, (i, score) in table.items()}
    found = piece_lattice.encode_words(spark.createDataFrame([(w, [1]) for w in words], "word string, blocks array<long>"), scored)
    assert {r.word: r.ids for r in found.collect()} == {w: plain(w, table) for w in words}
    assert piece_lattice.encode_documents(docs.where("doc_id = -1"), pieces).count() == 0


def test_ids_are_the_library_s(spark, data_dir):
    path = os.path.join(os.environ["TOKENIZER_DIR"], piece_lattice.VOCABULARY)
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    docs = piece_lattice.read_documents(spark, os.path.join(data_dir, "sf0.01"), "doc_id", "text")
    long = spark.createDataFrame([(-1, "tide" * 1000 + " " + "ebbandflow" * 7)], "doc_id long, text string")
    texts = docs.unionByName(long)
    coded = piece_lattice.encode_documents(texts, piece_lattice.read_pieces(spark, path))
    found = {r.doc_id: r.ids for r in coded.collect()}
    assert {r.doc_id for r in texts.collect() if library.encode(r.text or "") != found[r.doc_id]} == set()


def test_dictionaries_cover_few_rows(spark, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], piece_lattice.VOCABULARY)
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    spark.range(12_000).selectExpr("id as doc_id", "concat('tide ', id) as text").coalesce(1).write.parquet(str(tmp_path / "docs"))
    folders = f"{checkpoint_root(spark).removeprefix('file:')}/words-*"
    before = set(glob.glob(folders))
    coded = piece_lattice.encode_stored(spark.read.parquet(str(tmp_path / "docs")), piece_lattice.read_pieces(spark, path))
    assert all(r.ids == library.encode(f"tide {r.doc_id}") for r in coded.collect())
    made, = set(glob.glob(folders)) - before
    words = spark.read.parquet(made).groupBy("block").count().collect()
    assert len(words) == 3 and max(r["count"] for r in words) <= 5_001


def test_dictionaries_are_small(spark, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], piece_lattice.VOCABULARY)
    # Made-up words without meaning, each in one row only.
    spark.range(4000).selectExpr("id as doc_id", "translate(sha2(string(id), 512), '0123456789', 'ghijklmnop') as text").coalesce(1).write.parquet(str(tmp_path / "docs"))
    folders = f"{checkpoint_root(spark).removeprefix('file:')}/words-*"
    before = set(glob.glob(folders))
    coded = piece_lattice.encode_stored(spark.read.parquet(str(tmp_path / "docs")), piece_lattice.read_pieces(spark, path))
    n_ids = coded.selectExpr("sum(size(ids))").first()[0]
    made, = set(glob.glob(folders)) - before
    assert sum(os.path.getsize(f) for f in glob.glob(f"{made}/*/*.parquet")) < 2.2 * n_ids


def test_chunks_are_cut_into_the_words_of_the_text():
    find = regex.compile(piece_lattice.FINE_WORDS).findall
    # Made-up texts with odd spacing, a mark character and a zero character.
    texts = ["low tide, at the quay", " a", "a ", "a  b,  c", " ", "a\u2581b", "a\0b c", "\n\tx1 y", "e\u0301te\u0301 \u6771\u4eac."]
    for text in texts:
        spaced = " " + text.replace(piece_lattice.MARK, " ")
        chunks = piece_lattice._chunks(text)
        assert "".join(chunks) == spaced and [w for c in chunks for w in find(c)] == find(spaced)
    assert piece_lattice._chunks("low tide, at") == [" low", " tide,", " at"]
    assert piece_lattice._chunks(None) == piece_lattice._chunks("") == []


def test_large_vocabularies_and_those_without_bytes(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], piece_lattice.VOCABULARY)
    pieces, library = piece_lattice.read_pieces(spark, path), sentencepiece.SentencePieceProcessor(model_file=path)
    docs = spark.createDataFrame(TEXTS[:2], "doc_id long, text string")
    far = piece_lattice.encode_documents(docs, pieces.withColumn("id", pieces.id + 100_000))
    assert {r.doc_id: r.ids for r in far.collect()} == {i: [100_000 + n for n in library.encode(t)] for i, t in TEXTS[:2]}
    found = {r.doc_id: r.ids for r in piece_lattice.encode_documents(docs, pieces.where("byte is null")).collect()}
    assert found.keys() == {1, 2} and found[1] == library.encode(TEXTS[0][1])
