"""Per-minute visitors and page views of the user log as a streaming job.

Same two stages as the traffic dashboard: records are tagged against the
zero-delay watermark replayed per record (late ones are dropped), then the
on-time records are grouped by 1-minute window and each window is appended
once, when the watermark passes its end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tidewater.operators.decode import decode_user_log_records
from tidewater.plans.user_logs import ARRIVAL_ORDER, PAGE_LOAD
from tidewater.streaming.dashboard import TAG_COLUMNS, distinct_window_counts
from tidewater.streaming.lateness import latest_state_before, read_tagged, start_late_tagger

MINUTE_MS = 60_000


def valid_log_rows(records: DataFrame) -> DataFrame:
    return (decode_user_log_records(records, keep=("kafka_ts",)).valid
            .where(F.col("action_time").isNotNull()).drop("properties"))


def minute_windows(on_time: DataFrame) -> DataFrame:
    """Closed 1-minute windows: distinct visitors and page views (two chained aggregates)."""
    out = distinct_window_counts(on_time, "rt", "1 minute", {"uv": "uid"}, PAGE_LOAD, "pv")
    return out.select("window_start", "window_end", "uv", "pv")


def start_uv_pv_minute(records: DataFrame, output_path: str, checkpoint: str, trigger: str | None = "5 seconds",
                       available_now: bool = False) -> tuple[StreamingQuery, StreamingQuery]:
    root = checkpoint.rstrip("/")
    tagged_path = f"{root}/tagged"
    tagger = start_late_tagger(records, valid_log_rows, "action_time", ARRIVAL_ORDER, MINUTE_MS, 0,
                               tagged_path, f"{root}/tagger", trigger, available_now)
    if available_now:
        tagger.awaitTermination()
    spark = records.sparkSession
    schema = StructType(valid_log_rows(spark.createDataFrame([], records.schema)).schema.fields + TAG_COLUMNS)
    on_time = read_tagged(spark, tagged_path, schema).where(~F.col("is_late"))
    writer = (minute_windows(on_time).writeStream.outputMode("append").format("parquet")
              .option("checkpointLocation", f"{root}/windows"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
    return tagger, writer.start(output_path)


DAY_MS = 86_400_000
STEPS_PER_DAY = DAY_MS // MINUTE_MS


def _exists(spark, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def start_day_cumulative(records: DataFrame, output_path: str, checkpoint: str, trigger: str | None = "5 seconds",
                         available_now: bool = False) -> tuple[StreamingQuery, StreamingQuery]:
    """Day-to-date visitors and page views per minute step, each step emitted once it is final.

    Stage one tags records with the watermark in force when they arrived.  A
    record counts in the steps of its day that end after both its time and
    that watermark, so steps the watermark has passed never change.  Stage
    two keeps, per micro-batch, each (day, user)'s first counted step and
    the page views per (day, step) under ``<checkpoint>/cumulative``; when
    the watermark passes step ends, those steps are computed from the kept
    state and written to ``<output_path>/batch=<id>`` (skipped if a replayed
    batch already wrote them).
    """
    from tidewater.operators.windows import cumulative_steps, step_of

    root = checkpoint.rstrip("/")
    tagged_path, state = f"{root}/tagged", f"{root}/cumulative"
    tagger = start_late_tagger(records, valid_log_rows, "action_time", ARRIVAL_ORDER, MINUTE_MS, 0,
                               tagged_path, f"{root}/tagger", trigger, available_now)
    if available_now:
        tagger.awaitTermination()
    spark = records.sparkSession
    schema = StructType(valid_log_rows(spark.createDataFrame([], records.schema)).schema.fields + TAG_COLUMNS)

    def emit(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        day, step = step_of("action_time", DAY_MS, MINUTE_MS)
        # Exact (decimal) and clamped to 0..steps+1 before narrowing: a step past the day counts nowhere.
        after_watermark = F.when(F.col("watermark").isNotNull(), F.greatest(F.least(F.floor((F.col("watermark").cast("decimal(38,0)") - day.cast("decimal(38,0)") * DAY_MS) / MINUTE_MS) + 1,
                                             F.lit(STEPS_PER_DAY + 1)), F.lit(0))).cast("int")
        counted = batch.select(day.alias("period"), F.greatest(step, after_watermark).alias("k"), "uid",
                               F.when(F.col("event_id") == PAGE_LOAD, 1).otherwise(0).alias("pv"),
                               "action_time").where(F.col("k") <= STEPS_PER_DAY)
        counted.groupBy("period", "k").agg(F.sum("pv").alias("pv"), F.max("action_time").alias("seen")).withColumn(
            "batch", F.lit(batch_id)).write.mode("overwrite").parquet(f"{state}/steps/b={batch_id}")
        counted.where(F.col("uid").isNotNull()).groupBy("period", "uid").agg(F.min("k").alias("k")).write.mode(
            "overwrite").parquet(f"{state}/users/b={batch_id}")
        seen_now = batch.agg(F.max("action_time")).first()[0]
        marks = f"{state}/marks"
        latest = latest_state_before(session, marks, batch_id)
        previous = session.read.parquet(latest).first()["seen"] if latest else None
        current = max((v for v in (previous, seen_now) if v is not None), default=None)
        session.createDataFrame([(batch_id, current)], "batch bigint, seen bigint").write.mode("overwrite").parquet(
            f"{marks}/b={batch_id}")
        out = f"{output_path.rstrip('/')}/batch={batch_id}"
        if current is None or _exists(session, out + "/_SUCCESS"):
            return
        # Only days whose steps end in (previous, current] are due; other days' state is not read.
        first_day = (previous // DAY_MS - 1) if previous is not None else None
        due = (F.col("period") <= current // DAY_MS) & ((F.col("period") >= first_day) if first_day is not None else F.lit(True))
        steps = session.read.parquet(f"{state}/steps").where((F.col("b") <= batch_id) & due)
        users = session.read.parquet(f"{state}/users").where((F.col("b") <= batch_id) & due)
        rows = steps.select("period", "k", "pv", F.lit(None).cast("bigint").alias("uid")).unionByName(
            users.select("period", "k", F.lit(0).cast("bigint").alias("pv"), "uid"))
        totals = cumulative_steps(rows, F.col("period"), F.col("k"), STEPS_PER_DAY, F.col("pv"), F.col("uid"))
        end_ms = F.col("period") * DAY_MS + F.col("k") * MINUTE_MS
        final = totals.where((end_ms <= current) & ((end_ms > previous) if previous is not None else F.lit(True)))
        final.select(F.timestamp_millis(F.col("period") * DAY_MS).cast("timestamp_ntz").alias("window_start"),
                     F.timestamp_millis(end_ms).cast("timestamp_ntz").alias("window_end"),
                     F.col("distinct").alias("uv"), F.col("counted").alias("pv")).write.mode("overwrite").parquet(out)

    # Every tagged record counts: a late one only in steps after the watermark it met.
    writer = (read_tagged(spark, tagged_path, schema).writeStream.foreachBatch(emit)
              .option("checkpointLocation", f"{root}/steps"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
    return tagger, writer.start()
