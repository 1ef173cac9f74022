"""Sensor window jobs on the machine's clock (processing time).

Each reading is stamped with the time the stream processes it and grouped
into 10-second windows of that clock, per sensor.  Results depend on when
and how fast the job runs; the reproducible forms in
``tidewater.plans.sensors`` window on the recorded arrival time instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewater.operators.decode import decode_sensor_lines
from tidewater.sources.lines import with_processing_time

WINDOW = "10 seconds"


def sensor_window_reduce_stream(lines: DataFrame) -> DataFrame:
    """Per sensor and processing-time window: last-arrived reading time and level sum.

    Update mode emits a window's current totals after every micro-batch; the
    watermark on the processing clock lets state of past windows be dropped.
    """
    stamped = with_processing_time(decode_sensor_lines(lines).valid, "processed_at")
    windows = (stamped.withWatermark("processed_at", "0 seconds")
               .groupBy("id", F.window("processed_at", WINDOW).alias("w"))
               .agg(F.max_by("ts", "seq").alias("ts"), F.sum(F.col("vc").cast("bigint")).alias("vc")))
    return windows.select("id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "ts", "vc")


def start_sensor_window_reduce(lines: DataFrame, checkpoint: str, query_name: str = "sensor_windows",
                               trigger: str = "1 second") -> StreamingQuery:
    """Keep the latest totals of each window in an in-memory table named ``query_name`` (for dashboards)."""
    return (sensor_window_reduce_stream(lines).writeStream.outputMode("update").format("memory")
            .queryName(query_name).option("checkpointLocation", checkpoint).trigger(processingTime=trigger).start())
