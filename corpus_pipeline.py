"""Prepare a text corpus for training: filter, deduplicate, pack.

``STAGES`` run in order.  Each takes the documents that the stage before it
kept and returns the documents to keep; the last one returns where every piece
of text lies in the training sequences.  Results are written as Parquet to the
shared checkpoint folder between stages.

    python -c "import corpus_pipeline as p; p.run(spark, '/data/landing').write.parquet('/data/packed')"
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidewater.llm.common import read_documents, staged, where_computed
from tidewater.llm.packing import pack_documents
from tidewater.llm.quality_model import GOOD_SCORE, score_quality, train_on_folder
from tidewater.llm.quality_rules import apply_quality_rules, trusted_documents
from tidewater.llm.repeated_passages import remove_repeated_passages, without_spans
from tidewater.llm.simhash import near_duplicate_groups
from tidewater.llm.tokens import vocabulary_path

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return where_computed(apply_quality_rules(docs, trusted_documents(spark, sf_dir)), "kept").select(*COLUMNS)


def keep_by_model(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the classifier, trained on the landed documents and labels, finds poor."""
    return where_computed(score_quality(docs, train_on_folder(spark, sf_dir)), f"score >= {GOOD_SCORE}").select(*COLUMNS)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group, and documents without an id.

    Different texts under one id are different documents.
    """
    first = (near_duplicate_groups(docs).where("doc_id = component_id").groupBy("doc_id", "group")
             .agg(F.min("text_hash").alias("text_hash")).select("doc_id", "text_hash"))
    named = docs.withColumn("text_hash", F.xxhash64("text"))
    kept = named.join(first, ["doc_id", "text_hash"], "left_semi").dropDuplicates(["doc_id", "text_hash"])
    return kept.select(*COLUMNS).unionByName(docs.where("doc_id is null").select(*COLUMNS))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages found earlier in the corpus; texts left without words go.

    Of documents without an id that have the same text, one stays.
    """
    docs = docs.where("doc_id is not null").unionByName(docs.where("doc_id is null").dropDuplicates(["text"]))
    cut = where_computed(remove_repeated_passages(docs), "n_removed = 0 or n_removed < n_words")
    return (cut.withColumn("text", without_spans("text", "spans")).withColumn("n_chars", F.char_length("text").cast("bigint"))).select(*COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every piece of the remaining documents in training sequences."""
    return pack_documents(docs.select("doc_id", "text"), vocabulary_path())


STAGES = [
    ("quality rules", keep_by_rules),
    ("quality classifier", keep_by_model),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the landed documents."""
    docs = read_documents(spark, sf_dir, *COLUMNS)
    for _, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir))
    return docs
