"""Small literal tables and a deterministic row generator."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F


def from_rows(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """A bounded table from literal rows, with ``seq`` giving their order (1-based)."""
    numbered = [(i + 1, *row) for i, row in enumerate(rows)]
    return spark.createDataFrame(numbered, f"seq bigint, {schema}")


def bounded_random(seed_col, lo: int, hi: int, salt: int):
    """A value in [lo, hi] that depends only on the row's sequence number (so retries repeat it)."""
    mixed = F.pmod(F.xxhash64(seed_col, F.lit(salt)), F.lit(hi - lo + 1))
    return (F.lit(lo) + mixed).cast("bigint")


def generated(spark: SparkSession, rows: int, partitions: int | None = None) -> DataFrame:
    """Generated sensor rows: ``id`` 1..10, ``ts`` the sequence 1..rows, ``vc`` 1..100.

    ``spark.range`` splits the sequence across partitions, so generation is
    parallel and repeatable.
    """
    base = spark.range(1, rows + 1, numPartitions=partitions)
    return base.select(bounded_random(F.col("id"), 1, 10, 1).cast("int").alias("id"),
                       F.col("id").alias("ts"), bounded_random(F.col("id"), 1, 100, 2).cast("int").alias("vc"))


def generated_stream(spark: SparkSession, rows_per_second: int = 1) -> DataFrame:
    """The generator as an unbounded rate-limited stream (``rate`` source)."""
    rate = spark.readStream.format("rate").option("rowsPerSecond", rows_per_second).load()
    seq = F.col("value") + 1
    return rate.select(bounded_random(seq, 1, 10, 1).cast("int").alias("id"), seq.alias("ts"),
                       bounded_random(seq, 1, 100, 2).cast("int").alias("vc"), F.col("timestamp").alias("arrival_ts"))
