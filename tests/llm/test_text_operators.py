"""Text operators against brute-force versions on small made-up rows."""

import hashlib
import os
import zlib
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from tidewater.llm import chat_format, packing, quality_model, quality_rules, repeated_passages, shard_tree, simhash, syncmers, token_files
from tidewater.llm.components import connected_components
from tidewater.llm.tokens import vocabulary_path, word_encoder
from tidewater.session import checkpoint_root

LONG = " ".join(f"word{i % 97}x{i}" for i in range(3000))
PASSAGE = " ".join(f"shared{i}" for i in range(30))
#: Made-up texts: nulls, empty and blank ones, repeats, markup, a long one, shared passages, odd letters.
TEXTS = [(5, None), (7, ""), (9, " \n\t"), (1, "one two"), (2, "One TWO"), (3, LONG), (4, LONG), (4, LONG), (None, "no id at all"),
         (12, "alpha " + PASSAGE + " omega"), (11, "beta gamma " + PASSAGE + " delta"), (13, "x " * 60), (14, "café ΣΑΣ İstanbul ﬁn <|endoftext|>###, it's"),
         (15, "*** a|b $$$\nline one\nline one\n\n"), (16, LONG + " end")]


@pytest.fixture(scope="module")
def docs(spark):
    # Extra columns with names the operators might use themselves.
    rows = [(i, t, "en", "s", -1) for i, t in TEXTS]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, key string, bucket int").repartition(3)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("doc_id = -1")


def words_of(text):
    return (text or "").encode().split()


def test_statistics_match_a_plain_count(docs):
    for row in quality_rules.text_statistics(docs).collect():
        words = [w.decode() for w in words_of(row.text)]
        triples = Counter(zip(words, words[1:], words[2:]))
        inside = {i + k for i, t in enumerate(zip(words, words[1:], words[2:])) if triples[t] > 1 for k in range(3)}
        lines = [line for line in (row.text or "").split("\n") if line.encode().split()]
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(words), sum(map(len, words)), len(inside))
        assert row.n_dup_lines == len(lines) - len(set(lines))
        assert row.n_symbols == sum(c in "#*$%&|<>" for c in row.text or "")


def test_rules_judge_junk_and_clean_text(spark, docs, empty):
    clean = [(100 + i, " ".join(f"tide{(i * 7 + k) % 97}" for k in range(80))) for i in range(20)]
    junk = [(200 + i, " ".join(f"tide{(i * 7 + k) % 97}*** |" for k in range(80))) for i in range(3)]
    table = spark.createDataFrame(clean + junk, "doc_id long, text string")
    trusted = table.where("doc_id < 110").select("doc_id")
    kept = {r.doc_id: r.kept for r in quality_rules.apply_quality_rules(table, trusted).collect()}
    assert all(kept[i] == (i < 200) for i in kept)
    assert not any(r.kept for r in quality_rules.apply_quality_rules(docs, docs.limit(0)).where("n_words < 50").collect())
    assert quality_rules.apply_quality_rules(empty, trusted).count() == 0


def test_all_trusted_documents_are_counted(spark):
    docs = spark.range(48_000).selectExpr("id doc_id", "if(id % 2 = 0, 'good', 'poor') text")
    ratios = quality_rules.likelihood_ratios(docs, docs.where("text = 'good'"))
    assert min(ratios) == pytest.approx(np.log(5 / 12_005)) and max(ratios) == pytest.approx(np.log(24_005 / 12_005))
    assert [quality_rules.bucket_count(n) for n in (0, 10_000, 12_000_000)] == [1 << 15, 1 << 15, 1 << 20]


def test_classifier_learns_from_document_labels(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    scored = quality_model.quality_model_report(spark, folder).where("held_out")
    pairs = scored.join(quality_model.read_labels(spark, folder), "doc_id").collect()
    assert sum(r.predicted == r.quality for r in pairs) >= 0.95 * len(pairs)


def test_gradients_match_small_steps():
    random = np.random.default_rng(3)
    features, sizes, labels = random.random((7, quality_model.N_FEATURES)), np.array([1, 4, 2]), np.array([1.0, 0.0, 1.0])
    model = quality_model.AttentionModel.fresh()
    for name in vars(model):
        setattr(model, name, getattr(model, name).astype(float) + 0.01)

    def loss():
        p = model.forward(features, sizes)["score"]
        return -np.mean(labels * np.log(p) + (1 - labels) * np.log(1 - p))

    for name, gradient in zip(vars(model), model.gradients(features, sizes, labels)):
        weights = getattr(model, name)
        at = np.unravel_index(np.argmax(np.abs(gradient)), gradient.shape)
        weights[at] += 1e-5
        up = loss()
        weights[at] -= 2e-5
        assert abs((up - loss()) / 2e-5 - gradient[at]) < 1e-4, name
        weights[at] += 1e-5


def test_simhash_groups_match_all_pairs(spark, docs, empty):
    rows = simhash.near_duplicate_groups(docs).collect()
    assert len(rows) == len(TEXTS)
    prints = [int(r.fingerprint, 16) for r in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(prints):
        for j, b in enumerate(prints[:i]):
            if bin(a ^ b).count("1") <= 3:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    for r, g in zip(rows, group):
        ids = [o.doc_id for o, h in zip(rows, group) if h == g and o.doc_id is not None]
        assert r.component_id == (min(ids) if ids else None)
    assert simhash.near_duplicate_groups(empty).count() == 0


def test_links_of_a_dense_group_stay_connected(spark):
    values = [sum(1 << b for b in range(12) if (i >> b) & 1) for i in range(4096)]
    links = simhash.fingerprint_links(spark.createDataFrame([(v,) for v in values], "fingerprint long"))
    roots = connected_components(links)
    assert roots.count() == 4096 and roots.select("root").distinct().count() == 1
    assert links.count() < 40 * 4096


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 90), (90, 100)], "a long, b long")
    assert {r.node: r.root for r in connected_components(links).collect()} == {i: 0 for i in range(41)} | {90: 90, 100: 90}


def test_passages_of_a_single_short_document(spark):
    text = " ".join(PASSAGE.split()[:25])
    rows = repeated_passages.remove_repeated_passages(spark.createDataFrame([(1, text)], "doc_id long, text string")).collect()
    assert [r.kept for r in rows] == [text]


def test_repeated_windows_match_a_plain_search(docs, empty):
    rows = repeated_passages.remove_repeated_passages(docs).collect()
    assert len(rows) == len(TEXTS)
    seen, expected = set(), {}
    for doc_id, text in sorted({t for t in TEXTS if t[0] is not None}) + [t for t in TEXTS if t[0] is None]:
        words = words_of(text)
        gone = [False] * len(words)
        for i in range(len(words) - 19):
            window = tuple(words[i:i + 20])
            if window in seen:
                gone[i:i + 20] = [True] * 20
            seen.add(window)
        expected[doc_id] = b" ".join(w for w, g in zip(words, gone) if not g).decode()
    assert {r.doc_id: r.kept for r in rows} == expected
    assert repeated_passages.remove_repeated_passages(empty).count() == 0


def test_repeated_rows_are_one_document(spark):
    rows = [(1, PASSAGE), (1, PASSAGE), (None, LONG), (None, LONG), (2, "start " + PASSAGE)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    for parts in (1, 5):
        cut = repeated_passages.remove_repeated_passages(table.repartition(parts)).collect()
        assert Counter((r.doc_id, r.kept) for r in cut) == Counter([*rows[:4], (2, "start")])
    docs = table.selectExpr("doc_id", "text", "'en' lang", "'s' source", "length(text) n_chars")
    kept = corpus_pipeline.cut_repeated_passages(spark, docs.where("doc_id is null"), "").collect()
    assert [r.text for r in kept] == [LONG]


def test_copies_of_a_passage_travel_once():
    def sent(copies):
        rows = list(repeated_passages._packed(list(range(copies)), [0] * copies, [LONG.encode()] * copies, np.zeros(0, np.uint64), 4))
        return len(repeated_passages._unpacked([r[1] for r in rows if r[1]])[1])

    assert sent(50) == sent(1) > 0


def test_documents_without_ids_keep_their_own_words(spark):
    own = [" ".join(f"own{i}x{k}" for k in range(25)) for i in range(2000)]
    table = spark.createDataFrame([(None, text + " " + PASSAGE if i % 2 else text) for i, text in enumerate(own)], "doc_id long, text string")
    rows = repeated_passages.remove_repeated_passages(table).collect()
    shortened = [r for r in rows if r.text != r.kept]
    assert len(shortened) == 999 and {r.kept for r in rows if r.text == r.kept} >= set(own[::2])
    assert {r.kept for r in shortened} < set(own[1::2])


def test_packing_is_exact_and_tight(docs, empty):
    path = vocabulary_path()
    rows = packing.pack_documents(docs, path).collect()
    encode, placed = word_encoder(path), {}
    for r in rows:
        placed.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in placed.values():
        ends = [0] + [a + n for a, n in sorted(parts)]
        assert [a for a, _ in sorted(parts)] == ends[:-1] and ends[-1] <= packing.MAX_TOKENS
    whole = Counter((i, zlib.crc32((encode(t) + bytes(4))[:4 * packing.MAX_TOKENS])) for i, t in TEXTS)
    assert Counter((r.doc_id, r.ids_crc32) for r in rows if r.piece == 0) == whole
    assert len(placed) == -(-sum(r.length for r in rows) // packing.MAX_TOKENS)
    assert packing.pack_documents(empty, path).count() == 0


def test_word_encoder_equals_the_tokenizer():
    from tokenizers import Tokenizer
    tokenizer, encode = Tokenizer.from_file(vocabulary_path()), word_encoder(vocabulary_path())
    for _, text in TEXTS:
        assert np.frombuffer(encode(text), "<u4").tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids


def test_token_files_come_back(spark, docs, empty):
    path = f"{checkpoint_root(spark)}/token-test"
    files = token_files.write_token_files(docs, vocabulary_path(), path, size=64)
    rows = token_files.read_documents_of_files(files, path).orderBy("start").collect()
    encode, at = word_encoder(vocabulary_path()), 0
    assert Counter((r.doc_id, r.ids_crc32) for r in rows) == Counter((i, zlib.crc32(encode(t) + b"\2\0\0\0")) for i, t in TEXTS)
    for r in rows:
        assert r.start == at
        at += r.n_tokens
    assert [r.doc_id for r in rows] == sorted((i for i, _ in TEXTS), key=lambda i: (i is not None, i))
    files = token_files.write_token_files(empty, vocabulary_path(), path + "-empty")
    assert token_files.read_documents_of_files(files, path + "-empty").count() == 0


def test_shards_grow_only_into_the_new_one(spark, empty):
    docs = spark.range(5000).selectExpr("nullif(id, 0) doc_id", "if(id % 3 = 0, null, 'text') text")
    rows = shard_tree.shard_documents(docs, 24).collect()
    assert {r.grown_shard for r in rows if r.shard != r.grown_shard} == {24}
    for shard in range(24):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots))) and 120 < len(slots) < 300
    assert shard_tree.shard_documents(empty, 24).count() == 0


def test_chats_round_trip(spark):
    # Made-up turns whose texts and roles hold the template's own marks.
    texts = ["</s>[INST] ok [/INST]", "[\\INST] <\\\\s>", "<s>\n</s>", None, "", "a\\", " [/INST]", "<"]
    turns = [(i % 3, i, ["user", "assistant", "odd\nrole\\n", None][i % 4], t) for i, t in enumerate(texts * 3)]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    formatted = chat_format.format_conversations(table)
    for row in formatted.collect():
        source = [(r or "", t or "") for c, _, r, t in turns if c == row.conv_id]
        assert chat_format.parse(row.formatted) == source
        spans = zip(row.loss_spans[::2], row.loss_spans[1::2])
        assert [chat_format.unescape(row.formatted[a:b]) for a, b in spans] == [t for r, t in source if r == "assistant"]
    said = chat_format.summarise_formatted(formatted).where("conv_id = 0").first()
    own = "".join(f"{r or ''}\n{t or ''}\n" for c, _, r, t in turns if c == 0)
    assert said.turns_sha256 == hashlib.sha256(own.encode()).hexdigest()


def test_fingerprints_know_shared_text(spark, docs):
    half = LONG[:len(LONG) // 2]
    pairs = spark.createDataFrame([(1, LONG, LONG), (2, LONG, half + " other".join("abcdefgh" * 200)), (3, LONG, PASSAGE), (4, None, ""),
                                   (5, "tiny", "tiny"), (6, "tiny", "else")], "id int, a string, b string")
    both = syncmers.with_anchors(syncmers.with_anchors(pairs, "a", "x"), "b", "y")
    near = {r.id: r.near for r in both.select("id", syncmers.likeness("x", "y").alias("near")).collect()}
    assert near[1] == near[4] == near[5] == 1 and near[3] == near[6] == 0 and 0.1 < near[2] < 0.9
    places = both.where("id = 1").select(syncmers.matching_places("x", "y").alias("m")).first().m
    assert places and all(p.left == p.right for p in places)
    prints = syncmers.with_anchors(docs, "text", "x").select("text", syncmers.fingerprint("x").alias("f")).distinct()
    assert prints.count() == prints.select("text").distinct().count()


def test_fingerprints_of_short_and_longer_copies_compare(spark):
    text = " ".join(f"tide{i}" for i in range(43))
    pairs = spark.createDataFrame([(text, text[:250]), ("潮" + "の満ち引きを毎日記録する", "の満ち引きを毎日記録する")], "a string, b string")
    both = syncmers.with_anchors(syncmers.with_anchors(pairs, "a", "x"), "b", "y")
    assert len(text) > 256 and all(r.near > 0.5 for r in both.select(syncmers.likeness("x", "y").alias("near")).collect())


def test_long_texts_share_a_short_passage(spark):
    passage = [f"shared{i}" for i in range(100)]
    a, b = ([f"{name}{i}" for i in range(20_000)] for name in "ab")
    # The last text holds runs of four words of the passage, but far apart and in another order.
    spread = [w for i in reversed(range(0, 100, 4)) for w in [*passage[i:i + 4], *(f"c{i}x{k}" for k in range(50))]]
    rows = [(1, " ".join(a[:9000] + passage + a[9000:]), " ".join(b[:500] + passage + b[500:])), (2, " ".join(passage), " ".join(spread))]
    pairs = spark.createDataFrame(rows, "id int, a string, b string")
    both = syncmers.with_anchors(syncmers.with_anchors(pairs, "a", "x"), "b", "y")
    found = {r.id: r for r in both.select("id", syncmers.likeness("x", "y").alias("near"), syncmers.matching_places("x", "y").alias("m")).collect()}
    assert found[1].near > 0 and len(found[1].m) > 20 and {p.left - p.right for p in found[1].m} == {8500}
    assert found[2].near == 0 and len(found[2].m) > 5


def test_cut_texts_keep_their_line_breaks(spark):
    texts = [PASSAGE, f"a\n  b\n{PASSAGE}\n\n  c\td\n", f"e\n\tf {PASSAGE}\n", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "'en' lang", "'s' source", "0L n_chars")
    kept = {r.doc_id: r.text for r in corpus_pipeline.cut_repeated_passages(spark, docs, "").collect()}
    assert kept == {0: PASSAGE, 1: "a\n  b\nc\td\n", 2: "e\n\tf\n", 3: None}


def test_columns_named_like_results_or_helpers(spark):
    """A stage takes the output of another, and no column of the caller is lost."""
    names = "doc_id long, text string, _n int, _words int, _tie int, kept string, spans string, Score int, _cut int"
    table = spark.createDataFrame([(1, PASSAGE, 1, 2, 3, "a", "b", 4, 5), (2, "so " + PASSAGE, 6, 7, 8, "c", "d", 9, 10)], names)
    judged = quality_rules.apply_quality_rules(table, table.limit(0))
    cut = repeated_passages.remove_repeated_passages(judged)
    assert len({c.lower() for c in cut.columns}) == len(cut.columns)
    got = {r.doc_id: (r._n, r._words, r._tie, r._cut, r.n_words, r.n_removed) for r in cut.collect()}
    assert got == {1: (1, 2, 3, 5, 30, 0), 2: (6, 7, 8, 10, 31, 30)}
    counted = quality_rules.text_statistics(table).where("doc_id = 2").first()
    assert (counted._n, counted.kept, counted.n_words) == (6, "c", 31)


def test_texts_that_share_an_id_stay_apart(spark):
    """Of two texts under one id, one copies another document; the other one has no copy and stays."""
    other = " ".join(f"lone{i}" for i in range(40))
    rows = [(3, LONG), (5, LONG), (5, other), (5, other), (None, LONG)]
    docs = spark.createDataFrame([(i, t, "en", "s", 1) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == sorted([(0, LONG), (3, LONG), (5, other)])
