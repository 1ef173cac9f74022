"""City temperature jobs over ``city,temperature,timestamp`` lines (``temperature_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidewater.operators.decode import decode_temperature_lines
from tidewater.operators.ordered import count_window
from tidewater.sources.tables import read_table


def temperatures(spark: SparkSession, folder: str) -> DataFrame:
    return decode_temperature_lines(read_table(spark, folder, "temperature_lines")).valid


def decode_temperature_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Typed (seq, arrival_ts, city, temperature, timestamp) rows of the lines that parse."""
    return temperatures(spark, folder)


def temperature_count_max(spark: SparkSession, folder: str) -> DataFrame:
    """Every five readings of a city (arrival order) form a window: its highest temperature.

    The other fields come from the window's *first* reading, not from the
    reading holding the maximum.  NaN counts above every number, as in
    Spark's ordering of floating-point values.
    """
    t = temperatures(spark, folder).select("seq", "city", "temperature", "timestamp")
    out = count_window(t, ["city"], ["seq"], 5, [
        F.min("seq").alias("first_seq"), F.max("temperature").alias("temperature"),
        F.min_by("timestamp", "seq").alias("timestamp")], boundaries=read_table(spark, folder, "temperature_lines"))
    return out.select("city", F.col("window_no").alias("block_no"), "first_seq", "temperature", "timestamp")


# Oracle: the temperature line rule restated in DuckDB (NaN and Infinity as Java spells them).
DECODED_TEMPERATURE_SQL = """
temp_parts AS (
  SELECT seq, arrival_ts, string_split(line, ',') AS p FROM temperature_lines
), temps AS (
  SELECT seq, arrival_ts, p[1] AS city,
         CAST(regexp_replace(trim(p[2]), '[fFdD]$', '') AS FLOAT) AS temperature, CAST(p[3] AS BIGINT) AS timestamp
  FROM temp_parts
  WHERE len(p) >= 3
    AND regexp_full_match(trim(p[2]), '[+-]?(NaN|Infinity|([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)')
    AND regexp_full_match(p[3], '[+-]?[0-9]+') AND TRY_CAST(p[3] AS BIGINT) IS NOT NULL
)"""

DECODE_TEMPERATURE_CSV_SQL = "WITH" + DECODED_TEMPERATURE_SQL + """
SELECT seq, arrival_ts, city, temperature, timestamp FROM temps
"""

TEMPERATURE_COUNT_MAX_SQL = "WITH" + DECODED_TEMPERATURE_SQL + """, numbered AS (
  SELECT *, row_number() OVER (PARTITION BY city ORDER BY seq) AS rn FROM temps
)
SELECT city, CAST((rn - 1) // 5 + 1 AS BIGINT) AS block_no, min(seq) AS first_seq,
       max(temperature) AS temperature, arg_min(timestamp, seq) AS timestamp
FROM numbered GROUP BY city, (rn - 1) // 5 HAVING count(*) = 5
"""
