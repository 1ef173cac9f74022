"""Text jobs over landed text files (``word_lines``: doc_path, line_no, line).

Three tokenisations appear, each with Java's ``String.split`` conventions
where the job splits (see :mod:`tidewater.functions.text`):

* white-space tokens (runs of ASCII white space) keep case and punctuation;
* word tokens split at every run of characters other than ASCII letters,
  digits and underscore (so non-ASCII letters split words);
* single-space tokens split at U+0020 only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tidewater.functions.text import NON_WORD_RUN, SINGLE_SPACE, WHITESPACE_RUN, java_split, split_tokens
from tidewater.operators.ordered import BUCKET, running_sum, with_order_bucket
from tidewater.sources.tables import read_table


def text_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "word_lines")


def read_text_folder(spark: SparkSession, path: str) -> DataFrame:
    """Every text file of a landing folder as (doc_path, line_no, line) rows, with exact line numbers.

    Files are read in splittable blocks, so a large file is spread over many
    tasks.  A line belongs to the block it starts in, and rows of one block
    come out in file order with consecutive ids; the line number is the
    number of lines in the file's earlier blocks plus the position within the
    block.  Only one row per block crosses the shuffle to find those offsets.
    """
    raw = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("doc_path"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("_id"), F.col("value").alias("line"))
    # Ids depend only on the file splits and row order, so the two reads below agree without caching.
    blocks = raw.groupBy("doc_path", "block").agg(F.count(F.lit(1)).alias("_n"), F.min("_id").alias("_first"))
    earlier = Window.partitionBy("doc_path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select("doc_path", "block", "_first",
                            F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    numbered = raw.join(offsets, ["doc_path", "block"])
    return numbered.select("doc_path", (F.col("_before") + F.col("_id") - F.col("_first") + 1).cast("int").alias("line_no"),
                           "line")


def whitespace_tokens(lines: DataFrame) -> DataFrame:
    """(doc_path, line_no, pos, word) for the maximal runs of non-white-space characters."""
    return lines.select("doc_path", "line_no", F.posexplode(split_tokens("line", WHITESPACE_RUN)).alias("pos", "word"))


def word_count_file(spark: SparkSession, folder: str) -> DataFrame:
    """Final count of each white-space-separated token, split as Java's split does."""
    tokens = text_lines(spark, folder).select(F.explode(java_split("line", WHITESPACE_RUN)).alias("word"))
    return tokens.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def lower_words(lines: DataFrame, *keep: str) -> DataFrame:
    """(doc_path, line_no, pos, word): lower-cased word tokens, empty ones dropped; ``keep`` names further columns."""
    return lines.select("doc_path", "line_no", *keep,
                        F.posexplode(split_tokens(F.lower("line"), NON_WORD_RUN)).alias("pos", "word"))


def word_count_lower_final(spark: SparkSession, folder: str) -> DataFrame:
    """Final count of each lower-cased word."""
    return lower_words(text_lines(spark, folder)).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def word_count_running(spark: SparkSession, folder: str) -> DataFrame:
    """For each occurrence of a lower-cased word, the occurrences of that word so far.

    Occurrences are ordered by file, line and position.  The most frequent
    word holds a large share of all occurrences, so the running count is
    computed per (word, order bucket) and never in one task per word.  A line
    finds its bucket before it is split, so its words need not.
    """
    lines = with_order_bucket(text_lines(spark, folder), ["doc_path", "line_no"])
    words = lower_words(lines, BUCKET)
    out = running_sum(words, F.lit(1).cast("bigint"), ["word"], ["doc_path", "line_no", "pos"], "count")
    return out.select("doc_path", "line_no", F.col("pos").cast("int").alias("pos"), "word", "count")


def word_split_lateral(spark: SparkSession, folder: str) -> DataFrame:
    """Each line joined laterally with its single-space words and their lengths.

    A line that yields no word (only spaces) is kept once with NULLs.
    """
    lines = text_lines(spark, folder)
    split = lines.select("doc_path", "line_no", F.posexplode_outer(java_split("line", SINGLE_SPACE)).alias("pos", "word"))
    return split.select("doc_path", "line_no", F.col("pos").cast("int").alias("pos"), "word",
                        F.length("word").alias("length"))


def map_upper_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line upper-cased by the full Unicode mapping ('ß' becomes 'SS')."""
    return text_lines(spark, folder).select("doc_path", "line_no", F.upper("line").alias("upper"))


def filter_prefix_words(spark: SparkSession, folder: str) -> DataFrame:
    """White-space tokens that start with a lower-case 'h' (case-sensitive)."""
    t = whitespace_tokens(text_lines(spark, folder))
    return t.where(F.col("word").startswith("h")).select("doc_path", "line_no", F.col("pos").cast("int").alias("pos"), "word")


def filter_min_length_words(spark: SparkSession, folder: str) -> DataFrame:
    """White-space tokens of at least five characters (code points), punctuation counted."""
    t = whitespace_tokens(text_lines(spark, folder))
    return t.where(F.length("word") >= 5).select("doc_path", "line_no", F.col("pos").cast("int").alias("pos"), "word")


def flat_map_white_black(spark: SparkSession, folder: str) -> DataFrame:
    """Zero, one or two rows per token: 'white' gives 'WHITE', 'black' is emitted twice."""
    t = whitespace_tokens(text_lines(spark, folder))
    copies = (F.when(F.col("word") == "white", F.array(F.struct(F.lit(1).alias("copy"), F.upper("word").alias("w"))))
              .when(F.col("word") == "black", F.array(F.struct(F.lit(1).alias("copy"), F.col("word").alias("w")),
                                                     F.struct(F.lit(2).alias("copy"), F.col("word").alias("w"))))
              .otherwise(F.array().cast("array<struct<copy:int,w:string>>")))
    out = t.select("doc_path", "line_no", "pos", F.explode(copies).alias("c"))
    return out.select("doc_path", "line_no", F.col("pos").cast("int").alias("pos"),
                      F.col("c.copy").alias("copy"), F.col("c.w").alias("word"))


def tokenize_keep_case(spark: SparkSession, folder: str) -> DataFrame:
    """(word, 1) pairs split at non-word characters, case and leading empty token kept; not summed."""
    lines = text_lines(spark, folder)
    out = lines.select("doc_path", "line_no", F.posexplode(java_split("line", NON_WORD_RUN)).alias("pos", "word"))
    return out.select("doc_path", "line_no", F.col("pos").cast("int").alias("pos"), "word", F.lit(1).alias("one"))


# Oracles.  DuckDB's regex dialect differs from Java's (\\s, \\W and case
# mapping), so the classes are spelled out.
WS = "[ \\t\\n\\x0B\\f\\r]"
NONWORD = "[^A-Za-z0-9_]"

WORD_COUNT_FILE_SQL = f"""
WITH toks AS (
  SELECT CASE WHEN line = '' THEN [''] 
              WHEN regexp_replace(line, '{WS}+$', '') = '' THEN []
              ELSE string_split_regex(regexp_replace(line, '{WS}+$', ''), '{WS}+') END AS t
  FROM word_lines
)
SELECT w AS word, CAST(count(*) AS BIGINT) AS count FROM (SELECT unnest(t) AS w FROM toks) GROUP BY w
"""

FILTER_PREFIX_WORDS_SQL = f"""
WITH toks AS (
  SELECT doc_path, line_no, list_filter(string_split_regex(line, '{WS}+'), lambda x: x <> '') AS t FROM word_lines
), flat AS (
  SELECT doc_path, line_no, unnest(range(len(t))) AS pos, unnest(t) AS word FROM toks
)
SELECT doc_path, line_no, CAST(pos AS INTEGER) AS pos, word FROM flat WHERE starts_with(word, 'h')
"""

FILTER_MIN_LENGTH_WORDS_SQL = f"""
WITH toks AS (
  SELECT doc_path, line_no, list_filter(string_split_regex(line, '{WS}+'), lambda x: x <> '') AS t FROM word_lines
), flat AS (
  SELECT doc_path, line_no, unnest(range(len(t))) AS pos, unnest(t) AS word FROM toks
)
SELECT doc_path, line_no, CAST(pos AS INTEGER) AS pos, word FROM flat WHERE length(word) >= 5
"""

TOKENIZE_KEEP_CASE_SQL = f"""
WITH toks AS (
  SELECT doc_path, line_no,
         CASE WHEN line = '' THEN ['']
              WHEN regexp_replace(line, '{NONWORD}+$', '') = '' THEN []
              ELSE string_split_regex(regexp_replace(line, '{NONWORD}+$', ''), '{NONWORD}+') END AS t
  FROM word_lines
)
SELECT doc_path, line_no, CAST(unnest(range(len(t))) AS INTEGER) AS pos, unnest(t) AS word, 1 AS one FROM toks
"""

WORD_SPLIT_LATERAL_SQL = """
WITH toks AS (
  SELECT doc_path, line_no,
         CASE WHEN line = '' THEN ['']
              WHEN regexp_replace(line, ' +$', '') = '' THEN []
              ELSE string_split(regexp_replace(line, ' +$', ''), ' ') END AS t
  FROM word_lines
)
SELECT doc_path, line_no, CAST(unnest(range(len(t))) AS INTEGER) AS pos, unnest(t) AS word,
       CAST(length(unnest(t)) AS INTEGER) AS length
FROM toks WHERE len(t) > 0
UNION ALL
SELECT doc_path, line_no, NULL, NULL, NULL FROM toks WHERE len(t) = 0
"""

FLAT_MAP_WHITE_BLACK_SQL = f"""
WITH toks AS (
  SELECT doc_path, line_no, list_filter(string_split_regex(line, '{WS}+'), lambda x: x <> '') AS t FROM word_lines
), flat AS (
  SELECT doc_path, line_no, unnest(range(len(t))) AS pos, unnest(t) AS word FROM toks
)
SELECT doc_path, line_no, CAST(pos AS INTEGER) AS pos, 1 AS copy, 'WHITE' AS word FROM flat WHERE word = 'white'
UNION ALL SELECT doc_path, line_no, CAST(pos AS INTEGER), 1, 'black' FROM flat WHERE word = 'black'
UNION ALL SELECT doc_path, line_no, CAST(pos AS INTEGER), 2, 'black' FROM flat WHERE word = 'black'
"""
