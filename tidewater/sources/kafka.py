"""Kafka topics as tables and streams.

A record carries ``kafka_partition``, ``kafka_offset``, ``kafka_ts`` (broker
append time) and ``value``.  Keys are ignored.  The same column names are
produced by :func:`read_kafka_stream` from a live broker (Spark's ``kafka``
source, which must be on the classpath) and by the landed-table readers in
``tidewater.sources.tables``, so every job runs on either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

RECORD_COLUMNS = ["kafka_partition", "kafka_offset", "kafka_ts", "value"]


def topic_values(records: DataFrame, watermark_delay: str | None = "3 seconds") -> DataFrame:
    """Record values as text, tombstones (NULL values) skipped, no parsing or trimming.

    On a stream the result carries an event-time watermark ``watermark_delay``
    behind the largest Kafka record time.
    """
    out = records.where(F.col("value").isNotNull()).select(*RECORD_COLUMNS)
    if records.isStreaming and watermark_delay:
        out = out.withColumn("kafka_ts", F.col("kafka_ts").cast("timestamp")).withWatermark("kafka_ts", watermark_delay)
    return out


def read_kafka_stream(spark: SparkSession, bootstrap_servers: str, topic: str,
                      starting_offsets: str = "earliest", **options: str) -> DataFrame:
    """Subscribe to a topic; values as text, with the library's record column names.

    Offsets are tracked in the query's checkpoint, so a restarted query
    resumes after the last committed offsets.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets))
    for k, v in options.items():
        reader = reader.option(k, v)
    raw = reader.load()
    return raw.select(F.col("partition").alias("kafka_partition"), F.col("offset").alias("kafka_offset"),
                      F.col("timestamp").alias("kafka_ts"), F.col("value").cast("string").alias("value"))


def register_typed_view(spark: SparkSession, records: DataFrame, decode, time_column: str, name: str,
                        watermark_delay: str | None = "0 seconds") -> DataFrame:
    """Declare a typed table over a topic: decode the values, add the watermark, and name it for SQL.

    ``decode`` maps records to a :class:`tidewater.operators.decode.Decoded`
    (for example ``decode_traffic_records``).  On a stream the view carries an
    event-time watermark on ``time_column``; a batch view is the same table
    without one.  Returns the registered DataFrame.
    """
    typed = decode(records).valid
    if records.isStreaming and watermark_delay is not None:
        typed = typed.withWatermark(time_column, watermark_delay)
    typed.createOrReplaceTempView(name)
    return spark.table(name)
