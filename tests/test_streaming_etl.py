"""Behaviour ingest: the stream fills the bucketed table with exactly the batch job's rows."""

import os
from tidewater.sources.kafka import topic_values

RECORD_SCHEMA = "kafka_partition int, kafka_offset long, kafka_ts timestamp, value string"


def test_topic_values_stream_has_watermark(spark, data_dir, tmp_path):
    import datetime

    folder = os.path.join(data_dir, "sf0.001")
    records = spark.read.parquet(f"{folder}/traffic_records.parquet")
    rows = sorted(records.collect(), key=lambda r: r.kafka_ts)
    half = len(rows) // 2
    spark.createDataFrame(rows[:half], records.schema).coalesce(1).write.parquet(str(tmp_path / "landing" / "a"))
    spark.createDataFrame(rows[half:], records.schema).coalesce(1).write.parquet(str(tmp_path / "landing" / "b"))
    stream = (spark.readStream.schema(records.schema).option("maxFilesPerTrigger", 1)
              .option("recursiveFileLookup", "true").parquet(str(tmp_path / "landing")))
    values = topic_values(stream)
    assert values.isStreaming
    q = (values.writeStream.format("parquet").option("checkpointLocation", str(tmp_path / "ckpt"))
         .trigger(availableNow=True).start(str(tmp_path / "out")))
    q.awaitTermination(120)
    assert spark.read.parquet(str(tmp_path / "out")).count() == records.where("value IS NOT NULL").count()
    # The second batch runs under a watermark 3 seconds behind the first batch's newest record time.
    newest = max(r.kafka_ts for r in rows[:half] if r.value is not None).astimezone(datetime.timezone.utc)
    expected = newest - datetime.timedelta(seconds=3)
    second = [p for p in q.recentProgress if p["batchId"] == 1][0]
    got = datetime.datetime.strptime(second["eventTime"]["watermark"], "%Y-%m-%dT%H:%M:%S.%fZ")
    assert got == expected.replace(tzinfo=None, microsecond=expected.microsecond // 1000 * 1000)
