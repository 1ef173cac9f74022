"""Rule-based quality filter: text statistics and a hashed n-gram likelihood ratio.

Two multinomials over hashed n-grams are counted: one over a trusted target
(documents labelled good), one over the whole corpus.  A document's score is
the mean over its n-grams of log(target share / corpus share), so long and
short texts compare.  Documents made of n-grams the target hardly holds
(symbol runs, table debris, shouted words) score far below zero.  Every
document is kept or dropped by the same fixed threshold; nothing is sampled.

All work is done by Spark's own expressions.  A table with one number per hash
bucket is shared with all tasks; it grows with the square root of the corpus
(``bucket_count``), about as the number of different n-grams does.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidewater.llm.common import SPACES, beside_others, read_documents
from tidewater.session import ensure_session_defaults

MIN_BUCKETS = 1 << 15
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: Documents whose mean log ratio lies below this are dropped.
MIN_SCORE = -0.5
#: Occurrences added to both sides of a ratio, so that rare n-grams say little.
PRIOR = 5
SYMBOLS = r"[#*$%&|<>]"
#: A token is a run of letters and digits, or a run of other visible characters.
TOKEN = r"[\p{L}\p{N}]+|[^\s\p{L}\p{N}]+"
STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def text_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add word, symbol and repetition counts of ``text`` (NULL counts as empty).

    ``n_words``; ``word_chars``: code points inside words; ``n_symbols``;
    ``n_dup_lines``: lines with a word that equal an earlier line;
    ``n_repeat_words``: words inside three-word windows that occur at least
    twice in the text, the first occurrence included.  Columns of these names
    are replaced, all others stay.
    """
    return beside_others(docs, [text], lambda own: _with_statistics(own, text), STATISTICS)


def _with_statistics(docs: DataFrame, text: str) -> DataFrame:
    body = F.coalesce(F.col(text), F.lit(""))
    words = docs.withColumn("_words", F.array_remove(F.split(body, SPACES), ""))
    lines = F.filter(F.split(body, "\n"), lambda line: line.rlike(r"[^ \x09-\x0D]"))
    hashed = (words
              .withColumn("n_words", F.size("_words").cast("bigint"))
              .withColumn("word_chars", F.char_length(F.array_join("_words", "")).cast("bigint"))
              .withColumn("n_symbols", F.regexp_count(body, F.lit(SYMBOLS)).cast("bigint"))
              .withColumn("_lines", lines)
              .withColumn("n_dup_lines", (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint"))
              .withColumn("_hashes", F.transform("_words", lambda w: F.xxhash64(w)))
              .drop("_lines", "_words"))
    return _with_repeat_words(hashed)


def _with_repeat_words(df: DataFrame) -> DataFrame:
    """Count the words covered by repeated windows by sorting window hashes inside each row.

    The low bits of each 64-bit window hash are replaced by the window's
    position, using only as many bits as the text's length needs.  After
    sorting, equal windows are neighbours.
    """
    return (df
            .withColumn("_n", F.expr("greatest(size(_hashes) - 2, 0)"))
            .withColumn("_bits", F.expr("length(bin(_n))"))
            .withColumn("_sorted", F.expr("""sort_array(transform(slice(_hashes, 1, _n), (a, i) ->
                shiftleft(shiftright(xxhash64(a, get(_hashes, i + 1), get(_hashes, i + 2)), _bits), _bits) | i))"""))
            .withColumn("_starts", F.expr("""sort_array(transform(
                filter(_sorted, (window, i) ->
                    shiftright(window, _bits) <=> shiftright(get(_sorted, i + 1), _bits)
                    or shiftright(window, _bits) <=> shiftright(get(_sorted, i - 1), _bits)),
                window -> window & (shiftleft(1L, _bits) - 1)))"""))
            .withColumn("n_repeat_words", F.expr("""aggregate(
                zip_with(_starts, slice(_starts, 2, _n), (a, b) -> coalesce(least(b - a, 3L), 3L)),
                0L, (total, covered) -> total + covered)"""))
            .drop("_n", "_bits", "_sorted", "_starts", "_hashes"))


def bucket_count(documents: int) -> int:
    """The power of two from 256 times the square root of the number of documents up, at least ``MIN_BUCKETS``."""
    return max(MIN_BUCKETS, 1 << math.ceil(math.log2(256 * math.sqrt(max(documents, 1)))))


def with_ngrams(df: DataFrame, buckets: int) -> DataFrame:
    """Add ``_ngrams``: the hash buckets of the text's tokens and of its pairs of neighbouring tokens."""
    return (df
            .withColumn("_tokens", F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(TOKEN), F.lit(0)))
            .withColumn("_tokens", F.expr("transform(_tokens, token -> xxhash64(token))"))
            .withColumn("_pairs", F.expr("greatest(size(_tokens) - 1, 0)"))
            .withColumn("_ngrams", F.expr(f"""concat(
                transform(_tokens, t -> cast(t & {buckets - 1} as int)),
                zip_with(slice(_tokens, 1, _pairs), slice(_tokens, 2, _pairs),
                         (a, b) -> cast(xxhash64(a, b) & {buckets - 1} as int)))"""))
            .drop("_tokens", "_pairs"))


def likelihood_ratios(docs: DataFrame, trusted: DataFrame) -> list[float]:
    """log(target count / count expected from the corpus share) of each hash bucket.

    ``trusted`` names target documents by ``doc_id``; all of them are counted.
    The corpus multinomial counts every document.  Without trusted documents
    all ratios are 0.
    """
    buckets = bucket_count(docs.count())
    target = trusted.select("doc_id").where("doc_id is not null").distinct().withColumn("_trusted", F.lit(1))
    # The trusted ids grow with the corpus, so they are never sent to all tasks.
    # Rows without an id match nothing; in the join they would all go to one task.
    marked = (docs.where("doc_id is not null").join(target.hint("merge"), "doc_id", "left")
              .unionByName(docs.where("doc_id is null").withColumn("_trusted", F.lit(None).cast("int"))))
    counts = (with_ngrams(marked, buckets)
              .select("_trusted", F.explode_outer("_ngrams").alias("bucket"))
              .where("bucket is not null")
              .groupBy("bucket").agg(F.count(F.lit(1)).alias("corpus"), F.count("_trusted").alias("target")).collect())
    corpus_total, target_total = sum(r.corpus for r in counts), sum(r.target for r in counts)
    ratios = [0.0] * buckets
    if target_total:
        for r in counts:
            expected = r.corpus * target_total / corpus_total
            ratios[r.bucket] = math.log((r.target + PRIOR) / (expected + PRIOR))
    return ratios


def apply_quality_rules(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """Add the text statistics, ``score``, ``base_failed`` and ``kept`` to every document.

    A text fails the base rules with fewer than ``MIN_WORDS`` words or when
    more than half of its words lie in repeated three-word windows.  NULL and
    empty texts have no words and fail.  Repeated rows get equal verdicts.
    Columns of these names are replaced, all others stay.
    """
    ratios = likelihood_ratios(docs.select("doc_id", "text"), trusted)
    table = F.split(F.lit(" ".join(f"{r:.5f}" for r in ratios)), " ").cast("array<double>")
    total = F.aggregate("_ngrams", F.lit(0.0), lambda s, bucket: s + F.get(table, bucket))

    def judged(own: DataFrame) -> DataFrame:
        return (with_ngrams(_with_statistics(own, "text"), len(ratios))
                .withColumn("score", F.when(F.size("_ngrams") > 0, total / F.size("_ngrams")).otherwise(F.lit(0.0)))
                .drop("_ngrams")
                .withColumn("base_failed", (F.col("n_words") < MIN_WORDS)
                            | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))
                .withColumn("kept", ~F.col("base_failed") & (F.col("score") >= MIN_SCORE)))

    return beside_others(docs, ["doc_id", "text"], judged, [*STATISTICS, "score", "base_failed", "kept"])


def trusted_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Ids of the documents that reviewers labelled as good text."""
    ensure_session_defaults(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet").where("quality = 1").select("doc_id")


def quality_rules_report(spark: SparkSession, folder: str) -> DataFrame:
    """The statistics and the verdict of every landed document."""
    docs = read_documents(spark, folder, "doc_id", "text")
    return apply_quality_rules(docs, trusted_documents(spark, folder)).drop("text")
