"""The streaming per-minute job equals its replay on the user-log table, in large micro-batches too."""

import os

from tests.oracle import normalised
from tidewater.plans import user_logs
from tidewater.streaming.visitors import start_uv_pv_minute


def test_stream_equals_replay(spark, data_dir, tmp_path):
    folder = os.path.join(data_dir, "sf0.001")
    records = spark.read.parquet(f"{folder}/user_logs.parquet")
    rows = sorted(records.collect(), key=lambda r: (r.kafka_ts, r.kafka_partition, r.kafka_offset))
    # A final record far in the future closes every real window; its own window stays open.
    last = rows[-1]
    flush = (last.kafka_partition, last.kafka_offset + 10 ** 6, last.kafka_ts,
             '{"uid":1,"event_id":"click","action_time":4102444800000}')
    for i in range(0, len(rows), 60):
        spark.createDataFrame(rows[i:i + 60], records.schema).coalesce(1).write.parquet(str(tmp_path / "in" / f"p{i:05d}"))
    spark.createDataFrame([flush], records.schema).coalesce(1).write.parquet(str(tmp_path / "in" / "p99999"))
    stream = (spark.readStream.schema(records.schema).option("maxFilesPerTrigger", 1)
              .option("recursiveFileLookup", "true").parquet(str(tmp_path / "in")))
    _, windows = start_uv_pv_minute(stream, str(tmp_path / "out"), str(tmp_path / "ckpt"), available_now=True)
    windows.awaitTermination(300)
    streamed = spark.read.parquet(str(tmp_path / "out")).toPandas()
    replay = user_logs.uv_pv_minute_stream(spark, folder).toPandas()
    cols = list(replay.columns)
    assert normalised(streamed, cols).equals(normalised(replay, cols))


def test_day_cumulative_stream_equals_replay(spark, data_dir, tmp_path):
    from tidewater.streaming.visitors import start_day_cumulative

    folder = os.path.join(data_dir, "sf0.001")
    records = spark.read.parquet(f"{folder}/user_logs.parquet")
    rows = sorted(records.collect(), key=lambda r: (r.kafka_ts, r.kafka_partition, r.kafka_offset))
    last = rows[-1]
    # A made-up record two days after the data moves the watermark past every real step.
    flush = (last.kafka_partition, last.kafka_offset + 10 ** 6, last.kafka_ts,
             '{"uid":1,"event_id":"click","action_time":1781049600000}')
    for i in range(0, len(rows), 80):
        spark.createDataFrame(rows[i:i + 80], records.schema).coalesce(1).write.parquet(str(tmp_path / "in" / f"p{i:05d}"))
    spark.createDataFrame([flush], records.schema).coalesce(1).write.parquet(str(tmp_path / "in" / "p99999"))
    stream = (spark.readStream.schema(records.schema).option("maxFilesPerTrigger", 1)
              .option("recursiveFileLookup", "true").parquet(str(tmp_path / "in")))
    _, steps = start_day_cumulative(stream, str(tmp_path / "out"), str(tmp_path / "ckpt"), available_now=True)
    steps.awaitTermination(600)
    streamed = spark.read.option("recursiveFileLookup", "true").parquet(str(tmp_path / "out")).toPandas()
    replay = user_logs.day_cumulative_uv_pv_stream(spark, folder).toPandas()
    cols = list(replay.columns)
    assert len(streamed) == len(replay)
    assert normalised(streamed, cols).equals(normalised(replay, cols))
