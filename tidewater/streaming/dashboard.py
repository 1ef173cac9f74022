"""The traffic dashboard as a streaming job.

Records are read from the topic (or a landing folder with the same record
columns) from the earliest offsets and decoded into the typed traffic table.
Stage one (``tidewater.streaming.lateness``) replays the zero-delay watermark
per record and tags late records; stage two groups the on-time records by
5-minute window with a zero-delay event-time watermark on ``row_time`` and,
in append mode, writes each window once when the watermark passes its end.
Both stages checkpoint (every 5 seconds by default), and the file sink's log
makes the dashboard table exactly-once across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from tidewater.operators.decode import decode_traffic_records
from tidewater.plans.traffic import ARRIVAL_ORDER, DASHBOARD_WINDOW, DASHBOARD_WINDOW_MS, PAGE_LOAD
from tidewater.streaming.lateness import read_tagged, start_late_tagger

CHECKPOINT_INTERVAL = "5 seconds"
TAG_COLUMNS = [StructField("window_end_ms", LongType()), StructField("watermark", LongType()),
               StructField("is_late", BooleanType()), StructField("batch_id", LongType())]


def valid_traffic_rows(records: DataFrame) -> DataFrame:
    """Decoded records with an event time, keeping the columns late-record monitoring reports."""
    return (decode_traffic_records(records, keep=("kafka_ts", "value")).valid
            .where(F.col("event_time").isNotNull()))


def distinct_window_counts(rows: DataFrame, time_col: str, size: str, distinct: dict[str, str],
                           page_view: str, page_view_name: str, delay: str = "0 seconds") -> DataFrame:
    """Closed windows with exact distinct counts, as two chained streaming aggregates.

    Each row becomes facts (kind, value): one per distinct-counted column plus
    one page-view fact.  The first aggregate keeps one state row per distinct
    (window, kind, value) - spread over tasks by hash, never one large set
    per window - and emits it when the window closes; the second counts them
    per window.  Both run in append mode under the same watermark.
    """
    facts = F.array(*[F.struct(F.lit(name).alias("kind"), F.col(col).cast("string").alias("value"),
                               F.lit(0).alias("pv")) for name, col in distinct.items()],
                    F.struct(F.lit("_pv").alias("kind"), F.lit(None).cast("string").alias("value"),
                             F.when(F.col("event_id") == page_view, 1).otherwise(0).alias("pv")))
    exploded = (rows.withWatermark(time_col, delay)
                .select(F.window(time_col, size).alias("window"), F.explode(facts).alias("f"))
                .select("window", "f.kind", "f.value", "f.pv"))
    distinct_values = exploded.groupBy("window", "kind", "value").agg(F.sum("pv").alias("pv"))
    counted = distinct_values.groupBy("window").agg(
        F.coalesce(F.sum(F.when(F.col("kind") == "_pv", F.col("pv"))), F.lit(0)).cast("bigint").alias(page_view_name),
        *[F.count_if((F.col("kind") == name) & F.col("value").isNotNull()).alias(name) for name in distinct])
    return counted.select(F.col("window.start").cast("timestamp_ntz").alias("window_start"),
                          F.col("window.end").cast("timestamp_ntz").alias("window_end"),
                          page_view_name, *distinct)


def dashboard_windows(on_time: DataFrame, delay: str = "0 seconds") -> DataFrame:
    """Closed 5-minute windows of page views, unique visitors and sessions."""
    return distinct_window_counts(on_time, "row_time", DASHBOARD_WINDOW, {"uv_amt": "user_id", "ses_amt": "session_id"},
                                  PAGE_LOAD, "pv_amt", delay)


def start_traffic_dashboard(records: DataFrame, output_path: str, checkpoint: str,
                            trigger: str | None = CHECKPOINT_INTERVAL,
                            available_now: bool = False) -> tuple[StreamingQuery, StreamingQuery]:
    """Start both stages; returns (tagger, window writer).

    Tagged records (late ones included, for monitoring) are kept under
    ``<checkpoint>/tagged``; the dashboard table is Parquet at ``output_path``.
    """
    root = checkpoint.rstrip("/")
    tagged_path = f"{root}/tagged"
    tagger = start_late_tagger(records, valid_traffic_rows, "event_time", ARRIVAL_ORDER, DASHBOARD_WINDOW_MS, 0,
                               tagged_path, f"{root}/tagger", trigger, available_now)
    if available_now:
        tagger.awaitTermination()
    spark = records.sparkSession
    schema = StructType(valid_traffic_rows(spark.createDataFrame([], records.schema)).schema.fields + TAG_COLUMNS)
    on_time = read_tagged(spark, tagged_path, schema).where(~F.col("is_late"))
    writer = (dashboard_windows(on_time).writeStream.outputMode("append").format("parquet")
              .option("checkpointLocation", f"{root}/windows"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
    return tagger, writer.start(output_path)


def typed_traffic_stream(records: DataFrame) -> DataFrame:
    """The typed traffic table over a record stream, with a zero-delay event-time watermark on ``row_time``."""
    return decode_traffic_records(records).valid.withWatermark("row_time", "0 seconds")


def late_records(spark, checkpoint: str) -> DataFrame:
    """Records the running dashboard dropped as late so far, with the watermark that dropped them.

    Reads the tagger's published batches under ``<checkpoint>/tagged``; the
    columns match the batch ``traffic_late_records`` job.
    """
    tagged = spark.read.option("recursiveFileLookup", "true").parquet(f"{checkpoint.rstrip('/')}/tagged")
    return tagged.where(F.col("is_late")).select("kafka_partition", "kafka_offset", "value", "event_time",
                                                 F.col("window_end_ms").alias("window_end"), "watermark")
