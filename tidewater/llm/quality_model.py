"""Text quality classifier: attention-based multiple-instance learning.

Only whole documents carry labels, yet a document may be poor in one part and
fine in the rest.  Each text is therefore cut into passages.  A small network
encodes every passage, a gated attention layer, learned from the document
labels alone, weighs them, and the weighted sum of the passage encodings gives
the document's score.

Passage features are shares of neighbouring character classes plus the shares
of repeated words, so they need no language model and work for any language.
Labels are learned from a bounded sample; every document is scored whole.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from tidewater.llm.common import read_documents
from tidewater.session import ensure_session_defaults

PASSAGE_BYTES = 512
#: Labelled documents used for training, at most.
MAX_TRAINING_DOCUMENTS = 4000
#: Documents scoring at least this are predicted to be good.
GOOD_SCORE = 0.3
HIDDEN = 24
#: Texts are described together up to this size; features take about 60 times as much memory.
CHUNK_BYTES = 1 << 19
_CLASSES = 16
N_FEATURES = _CLASSES * _CLASSES + 3


def _character_classes() -> np.ndarray:
    """The class of each UTF-8 byte: space, line end, case, digits, punctuation groups, non-ASCII halves."""
    table = np.full(256, 12, np.uint8)
    table[:33] = 0
    table[10] = 1
    table[97:123], table[65:91], table[48:58] = 2, 3, 4
    for number, group in ((5, b".,;:"), (6, b"!?"), (7, b"|"), (8, b"*"), (9, b"#"), (10, b"$%"), (11, b"&")):
        table[list(group)] = number
    table[192:], table[128:160], table[160:192] = 13, 14, 15
    return table


_CLASS = _character_classes()
_BYTE_CODE = np.random.default_rng(7).integers(1, 1 << 40, 256)
_PLACE_CODE = np.random.default_rng(8).integers(1, 1 << 40, 64) | 1


def passage_features(data: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Features of all passages of some texts, and the number of passages of each text.

    ``data`` holds the texts' UTF-8 bytes end to end, ``lengths`` their sizes.
    An empty text has one passage whose features are all zero.
    """
    passages = np.maximum(1, -(-lengths // PASSAGE_BYTES))
    total = int(passages.sum())
    features = np.zeros((total, N_FEATURES), np.float32)
    if not len(data):
        return features, passages
    first = np.cumsum(passages) - passages
    starts = np.cumsum(lengths) - lengths
    place = np.arange(len(data)) - np.repeat(starts, lengths)
    passage = np.repeat(first, lengths) + place // PASSAGE_BYTES
    kind = _CLASS[data]
    before = np.empty_like(kind)
    before[1:] = kind[:-1]
    before[place == 0] = 1
    pairs = np.bincount(passage * _CLASSES**2 + before * _CLASSES + kind, minlength=total * _CLASSES**2)
    pairs = pairs.reshape(total, -1)
    features[:, :-3] = np.sqrt(pairs / np.maximum(1, pairs.sum(1, keepdims=True)))
    inside = kind > 1
    opens = inside & ((before <= 1) | (place == 0))
    words = np.flatnonzero(opens)
    if len(words):
        letters = np.flatnonzero(inside)
        bounds = np.searchsorted(letters, words)
        sizes = np.diff(np.append(bounds, len(letters)))
        spot = np.arange(len(letters)) - np.repeat(bounds, sizes)
        code = np.add.reduceat(_BYTE_CODE[data[letters]] * _PLACE_CODE[spot & 63], bounds)
        owner = passage[words]
        count = np.maximum(1, np.bincount(owner, minlength=total))
        for column, gap in ((-3, 1), (-2, 2)):
            same = (code[gap:] == code[:-gap]) & (owner[gap:] == owner[:-gap])
            features[:, column] = np.bincount(owner[gap:][same], minlength=total) / count
        features[:, -1] = np.minimum(4, np.bincount(owner, sizes, total) / count / 8)
    return features, passages


@dataclass
class AttentionModel:
    """Weights of the passage encoder, the gated attention and the output layer."""

    encode: np.ndarray
    encode_bias: np.ndarray
    value: np.ndarray
    gate: np.ndarray
    attend: np.ndarray
    out: np.ndarray

    @classmethod
    def fresh(cls, seed: int = 0) -> AttentionModel:
        random = np.random.default_rng(seed)
        scaled = lambda rows, columns: (random.standard_normal((rows, columns)) / np.sqrt(rows)).astype(np.float32)
        return cls(scaled(N_FEATURES, HIDDEN) * 2, np.zeros(HIDDEN, np.float32), scaled(HIDDEN, HIDDEN),
                   scaled(HIDDEN, HIDDEN), scaled(HIDDEN, 1)[:, 0], np.zeros(HIDDEN + 1, np.float32))

    def forward(self, features: np.ndarray, passages: np.ndarray) -> dict[str, np.ndarray]:
        first = np.cumsum(passages) - passages
        hidden = np.tanh(features @ self.encode + self.encode_bias)
        value, gate = np.tanh(hidden @ self.value), 1 / (1 + np.exp(-(hidden @ self.gate)))
        energy = (value * gate) @ self.attend
        energy = np.exp(energy - np.repeat(np.maximum.reduceat(energy, first), passages))
        weight = energy / np.repeat(np.add.reduceat(energy, first), passages)
        bag = np.add.reduceat(weight[:, None] * hidden, first, axis=0)
        score = 1 / (1 + np.exp(-np.clip(bag @ self.out[:-1] + self.out[-1], -30, 30)))
        return {"first": first, "hidden": hidden, "value": value, "gate": gate, "weight": weight, "bag": bag, "score": score}

    def gradients(self, features: np.ndarray, passages: np.ndarray, label: np.ndarray) -> list[np.ndarray]:
        """Gradients of the mean log loss, in the order of the fields."""
        s = self.forward(features, passages)
        error = (s["score"] - label) / len(label)
        out = np.append(s["bag"].T @ error, error.sum())
        by_bag = np.repeat(error[:, None] * self.out[:-1], passages, axis=0)
        gain = (by_bag * s["hidden"]).sum(1)
        centred = gain - np.repeat(np.add.reduceat(s["weight"] * gain, s["first"]), passages)
        energy = (s["weight"] * centred)[:, None]
        attend = ((s["value"] * s["gate"]) * energy).sum(0)
        to_value = energy * self.attend * s["gate"] * (1 - s["value"] ** 2)
        to_gate = energy * self.attend * s["value"] * s["gate"] * (1 - s["gate"])
        to_hidden = s["weight"][:, None] * by_bag + to_value @ self.value.T + to_gate @ self.gate.T
        to_hidden *= 1 - s["hidden"] ** 2
        return [features.T @ to_hidden, to_hidden.sum(0), s["hidden"].T @ to_value, s["hidden"].T @ to_gate, attend, out]


def fit(bags: list[np.ndarray], labels: np.ndarray, updates: int = 2000, batch: int = 64, rate: float = 0.01) -> AttentionModel:
    """Train on documents given as passage-feature matrices (Adam, fixed seed)."""
    model, random = AttentionModel.fresh(), np.random.default_rng(1)
    if not len(bags):
        return model
    fields = list(vars(model))
    mean, square, step = [0.0] * len(fields), [0.0] * len(fields), 0
    epochs = -(-updates // max(1, len(bags) // batch))
    for epoch in range(epochs):
        order = random.permutation(len(bags))
        for chosen in np.array_split(order, max(1, len(order) // batch)):
            sizes = np.array([len(bags[i]) for i in chosen])
            step += 1
            for i, g in enumerate(model.gradients(np.concatenate([bags[i] for i in chosen]).astype(np.float32), sizes, labels[chosen])):
                mean[i], square[i] = 0.9 * mean[i] + 0.1 * g, 0.99 * square[i] + 0.01 * g * g
                change = mean[i] / (1 - 0.9**step) / (np.sqrt(square[i] / (1 - 0.99**step)) + 1e-7)
                setattr(model, fields[i], (getattr(model, fields[i]) - rate * change * (1 - epoch / epochs)).astype(np.float32))
    return model


def _pieces(texts: pa.Array):
    """UTF-8 bytes and sizes of an Arrow text column, in runs of about ``CHUNK_BYTES``; NULL is empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8)
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
    begin = 0
    while begin < len(texts):
        end = max(begin + 1, int(np.searchsorted(offsets, offsets[begin] + CHUNK_BYTES, "right")) - 1)
        end = min(end, len(texts))
        yield data[offsets[begin]:offsets[end]], np.diff(offsets[begin:end + 1])
        begin = end


def train(docs: DataFrame, labels: DataFrame) -> AttentionModel:
    """Learn from the labelled documents: ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 poor).

    ``MAX_TRAINING_DOCUMENTS`` ids are taken by hash order, the same ones on
    every run, each with all its passages.  Rows without an id or a label are
    ignored; of contradicting labels of one document the larger counts.
    """
    sample = (labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.max("quality").alias("_label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_TRAINING_DOCUMENTS))

    def encode(batches):
        for batch in batches:
            label, bags = batch.column("_label").to_pylist(), []
            for data, sizes in _pieces(batch.column("text")):
                features, passages = passage_features(data, sizes)
                bags += [bag.astype(np.float16).tobytes() for bag in np.split(features, np.cumsum(passages)[:-1])]
            yield pa.RecordBatch.from_arrays([pa.array(label, pa.int32()), pa.array(bags, pa.binary())], ["label", "bag"])

    rows = (docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", F.col("_label").cast("int").alias("_label"))
            .mapInArrow(encode, "label int, bag binary").collect())
    rows.sort(key=lambda r: (r.label, bytes(r.bag)))
    bags = [np.frombuffer(r.bag, np.float16).reshape(-1, N_FEATURES) for r in rows]
    return fit(bags, np.array([r.label for r in rows], np.float32))


def score_quality(docs: DataFrame, model: AttentionModel) -> DataFrame:
    """Add ``score`` (0 to 1, higher is better) to every row; only the text decides it.

    NULL and empty texts get the model's score for an empty passage.
    """
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        parts = [model.forward(*passage_features(*piece))["score"] for piece in _pieces(texts)]
        return pa.array(np.concatenate(parts) if parts else [], pa.float64())

    return docs.withColumn("score", score("text"))


def read_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Reviewers' labels of documents."""
    ensure_session_defaults(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet").select("doc_id", "quality")


def held_out():
    """Whether a document belongs to the fifth of all ids that training never sees."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def train_on_folder(spark: SparkSession, folder: str) -> AttentionModel:
    """A model from a folder's documents and labels, without the held-out fifth."""
    return train(read_documents(spark, folder, "doc_id", "text"), read_labels(spark, folder).where(~held_out()))


def quality_model_report(spark: SparkSession, folder: str) -> DataFrame:
    """Score and prediction of every landed document."""
    scored = score_quality(read_documents(spark, folder, "doc_id", "text"), train_on_folder(spark, folder))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))
