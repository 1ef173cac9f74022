"""Keyed number jobs over ``key value`` lines (``kv_lines``).

Lines are decoded by :func:`tidewater.operators.decode.decode_key_value_lines`;
refused lines take no part and repeated lines count again.  Keys compare
exactly.  Sums are exact decimals, so totals beyond 64 bits do not wrap.
Order-dependent jobs take rows of a key in ``seq`` (arrival) order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidewater.operators.decode import decode_key_value_lines
from tidewater.operators.ordered import count_window, running_sum, sliding_count_sum
from tidewater.sources.tables import read_table

EXACT = "decimal(38,0)"


def key_values(spark: SparkSession, folder: str) -> DataFrame:
    return decode_key_value_lines(read_table(spark, folder, "kv_lines")).valid


def arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """The raw lines' arrival order (``seq``), for bucket boundaries that need no decoding."""
    return read_table(spark, folder, "kv_lines")


def decode_key_value(spark: SparkSession, folder: str) -> DataFrame:
    """Typed (seq, arrival_ts, key, value) rows of the lines that parse."""
    return key_values(spark, folder)


def keyed_sum_final(spark: SparkSession, folder: str) -> DataFrame:
    """One final total per key (the bounded, batch-mode keyed sum)."""
    return key_values(spark, folder).groupBy("key").agg(F.sum(F.col("value").cast(EXACT)).alias("total"))


def keyed_sum_running(spark: SparkSession, folder: str) -> DataFrame:
    """For every row, the sum so far of its key's values in arrival order."""
    kv = key_values(spark, folder).select("seq", "key", "value")
    return running_sum(kv, F.col("value").cast(EXACT), ["key"], ["seq"], "running", boundaries=arrivals(spark, folder))


def kv_filtered_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Per key, the sum of the values greater than 5 (filter, group, aliased sum)."""
    return (key_values(spark, folder).where(F.col("value") > 5)
            .groupBy("key").agg(F.sum(F.col("value").cast(EXACT)).alias("sumVC")))


def parity_count_window_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Values keyed by parity (sign of the dividend: -1, 0, 1); sums of every two rows of a key.

    Only three keys exist, so a per-key window would run in three tasks; the
    count window numbers rows with bucketed prefix counts instead.
    """
    kv = key_values(spark, folder).select("seq", (F.col("value") % 2).cast("int").alias("parity"), "value")
    return count_window(kv, ["parity"], ["seq"], 2, [
        F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"),
        F.sum(F.col("value").cast(EXACT)).alias("sum")], boundaries=arrivals(spark, folder))


def kv_count_slide_sum(spark: SparkSession, folder: str) -> DataFrame:
    """On every third row of a key, the sum of its last ten rows or fewer."""
    kv = key_values(spark, folder).select("seq", "key", "value")
    out = sliding_count_sum(kv, ["key"], ["seq"], F.col("value").cast(EXACT), 10, 3, boundaries=arrivals(spark, folder))
    return out.select("key", "row_no", "seq", "sum")


def doubled_values(kv: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Double every ``value``: the rows that fit 64 bits, and the rows that do not with their exact product."""
    doubled = F.try_multiply(F.col("value"), F.lit(2).cast("bigint"))
    fitting = kv.where(doubled.isNotNull()).select("seq", "key", doubled.alias("doubled"))
    exact = (F.col("value").cast(EXACT) * 2).cast(EXACT)
    return fitting, kv.where(F.col("value").isNotNull() & doubled.isNull()).select("seq", "key", "value", exact.alias("doubled"))


def map_double_values(spark: SparkSession, folder: str) -> DataFrame:
    """One-to-one map: every decoded row with its value times two (overflowing rows are quarantined)."""
    return doubled_values(key_values(spark, folder))[0]


# Oracles.  DECODED_KV_SQL restates the line rule with DuckDB's regex split.
DECODED_KV_SQL = """
kv_parts AS (
  SELECT seq, arrival_ts, string_split_regex(line, '\\s+') AS p FROM kv_lines
), kv AS (
  SELECT seq, arrival_ts, p[1] AS key, CAST(p[2] AS BIGINT) AS value
  FROM kv_parts
  WHERE len(p) >= 2 AND regexp_full_match(p[2], '[+-]?[0-9]+') AND TRY_CAST(p[2] AS BIGINT) IS NOT NULL
)"""

KEYED_SUM_FINAL_SQL = "WITH" + DECODED_KV_SQL + """
SELECT key, CAST(sum(CAST(value AS DECIMAL(38,0))) AS DECIMAL(38,0)) AS total FROM kv GROUP BY key
"""

KEYED_SUM_RUNNING_SQL = "WITH" + DECODED_KV_SQL + """
SELECT seq, key, value,
       CAST(sum(CAST(value AS DECIMAL(38,0))) OVER (PARTITION BY key ORDER BY seq
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,0)) AS running
FROM kv
"""

KV_FILTERED_SUM_SQL = "WITH" + DECODED_KV_SQL + """
SELECT key, CAST(sum(CAST(value AS DECIMAL(38,0))) AS DECIMAL(38,0)) AS sumVC FROM kv WHERE value > 5 GROUP BY key
"""

PARITY_COUNT_WINDOW_SUM_SQL = "WITH" + DECODED_KV_SQL + """, numbered AS (
  SELECT seq, CAST(value % 2 AS INTEGER) AS parity, value,
         row_number() OVER (PARTITION BY value % 2 ORDER BY seq) AS rn
  FROM kv
)
SELECT parity, CAST((rn - 1) // 2 + 1 AS BIGINT) AS window_no, min(seq) AS first_seq, max(seq) AS last_seq,
       CAST(sum(CAST(value AS DECIMAL(38,0))) AS DECIMAL(38,0)) AS sum
FROM numbered GROUP BY parity, (rn - 1) // 2 HAVING count(*) = 2
"""

KV_COUNT_SLIDE_SUM_SQL = "WITH" + DECODED_KV_SQL + """, numbered AS (
  SELECT seq, key, row_number() OVER (PARTITION BY key ORDER BY seq) AS row_no,
         sum(CAST(value AS DECIMAL(38,0))) OVER (PARTITION BY key ORDER BY seq
             ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS s
  FROM kv
)
SELECT key, CAST(row_no AS BIGINT) AS row_no, seq, CAST(s AS DECIMAL(38,0)) AS sum FROM numbered WHERE row_no % 3 = 0
"""

MAP_DOUBLE_VALUES_SQL = "WITH" + DECODED_KV_SQL + """
SELECT seq, key, CAST(value * 2 AS BIGINT) AS doubled FROM kv
WHERE CAST(value AS HUGEINT) * 2 BETWEEN -9223372036854775808 AND 9223372036854775807
"""

DECODE_KEY_VALUE_SQL = "WITH" + DECODED_KV_SQL + """
SELECT seq, arrival_ts, key, value FROM kv
"""
