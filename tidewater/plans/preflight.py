"""Check of the raw tables before a load that stops at the first bad record.

``Decoded.strict`` (see :mod:`tidewater.operators.decode`) is such a load.  The
check tells beforehand where it would stop in each table and how much would
have come through by then.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidewater.operators import decode
from tidewater.sources.tables import read_table

WITH_TIME = ("kafka_ts",)
#: Each table with its decoder; topics also carry the record time that orders them.
SOURCES = {
    "traffic_records": lambda records: decode.decode_traffic_records(records, WITH_TIME),
    "user_logs": lambda records: decode.decode_user_log_records(records, WITH_TIME),
    "face_checks": lambda records: decode.decode_face_check_records(records, WITH_TIME),
    "behavior_records": lambda records: decode.decode_behavior_records(records, WITH_TIME),
    "order_lines": decode.decode_order_lines,
    "sensor_lines": decode.decode_sensor_lines,
    "temperature_lines": decode.decode_temperature_lines,
    "kv_lines": decode.decode_key_value_lines,
}


def _place(source: str):
    """Where a record stands in its table: line tables by ``seq``, topics by record time, partition and offset."""
    if source.endswith("_lines"):
        return F.struct(F.col("seq").alias("at"), F.lit(0).alias("partition"), F.lit(0).cast("bigint").alias("offset"))
    return F.struct(F.unix_micros(F.col("kafka_ts").cast("timestamp")).alias("at"), F.col("kafka_partition").alias("partition"),
                    F.col("kafka_offset").alias("offset"))


def strict_load_preflight(spark: SparkSession, folder: str) -> DataFrame:
    """Per raw table: records, invalid ones, the first invalid one, and how many valid ones come before it."""
    def summary(source: str) -> DataFrame:
        decoded = SOURCES[source](read_table(spark, folder, source))
        bad = F.struct(_place(source).alias("place"), F.col(decoded.raw_column).alias("content"))
        return decoded.tagged.agg(F.lit(source).alias("source"), F.count(F.lit(1)).alias("records"), F.count("reason").alias("invalid"),
                                  F.min(F.when(F.col("reason").isNotNull(), bad)).alias("first"))

    def finished(row) -> DataFrame:
        # All records before the first invalid one are valid, so they are counted without decoding them again.
        first, lines = row["first"], row["source"].endswith("_lines")
        if first is None:
            delivered = spark.range(1).select(F.lit(row["records"]).cast("bigint").alias("delivered"))
            at = partition = offset = content = None
        else:
            (at, partition, offset), content = first
            limit = F.struct(F.lit(at).cast("bigint").alias("at"), F.lit(partition).cast("int").alias("partition"), F.lit(offset).cast("bigint").alias("offset"))
            delivered = read_table(spark, folder, row["source"]).where(_place(row["source"]) < limit).agg(F.count(F.lit(1)).alias("delivered"))
        return delivered.select(
            F.lit(row["source"]).alias("source"), F.lit(row["records"]).cast("bigint").alias("records"), F.lit(row["invalid"]).cast("bigint").alias("invalid"),
            "delivered", F.lit(at if lines else None).cast("bigint").alias("seq"), F.lit(None if lines else partition).cast("int").alias("kafka_partition"),
            F.lit(None if lines else offset).cast("bigint").alias("kafka_offset"), F.lit(content).cast("string").alias("content"))

    # One row for each of the tables above comes to the driver.
    rows = reduce(DataFrame.unionByName, map(summary, SOURCES)).collect()
    return reduce(DataFrame.unionByName, map(finished, rows))
