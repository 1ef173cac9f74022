"""Stateful streams continue across micro-batches and equal the batch jobs."""

import os

from tests.oracle import normalised
from tidewater.plans import kv, sensors, user_logs
from tidewater.streaming.stateful import join_changelog_stream, start_keyed_running_sum, start_sensor_changelog

LINE_SCHEMA = "seq long, arrival_ts timestamp, line string"


def _land(spark, rows, folder, per_file):
    for i in range(0, len(rows), per_file):
        spark.createDataFrame(rows[i:i + per_file], LINE_SCHEMA).coalesce(1).write.parquet(f"{folder}/p{i:05d}")


def _stream(spark, folder, schema=LINE_SCHEMA):
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", 1)
            .option("recursiveFileLookup", "true").parquet(folder))


def test_keyed_running_sum_stream(spark, data_dir, tmp_path):
    folder = os.path.join(data_dir, "sf0.001")
    rows = sorted(tuple(r) for r in spark.read.parquet(f"{folder}/kv_lines.parquet").collect())
    _land(spark, rows, str(tmp_path / "landing"), 25)
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    start_keyed_running_sum(_stream(spark, str(tmp_path / "landing")), out, ckpt, available_now=True).awaitTermination(300)
    streamed = spark.read.parquet(out).toPandas()
    batch = kv.keyed_sum_running(spark, folder).toPandas()
    cols = list(batch.columns)
    assert normalised(streamed, cols).equals(normalised(batch, cols))


def test_sensor_changelog_stream(spark, data_dir, tmp_path):
    folder = os.path.join(data_dir, "sf0.001")
    rows = sorted(tuple(r) for r in spark.read.parquet(f"{folder}/sensor_lines.parquet").collect())
    _land(spark, rows, str(tmp_path / "landing"), 40)
    out, ckpt = str(tmp_path / "changes"), str(tmp_path / "ckpt")
    start_sensor_changelog(_stream(spark, str(tmp_path / "landing")), out, ckpt, available_now=True).awaitTermination(300)
    streamed = spark.read.parquet(out).drop("batch_id").toPandas()
    batch = sensors.sensor_sum_changelog(spark, folder).toPandas()
    cols = list(batch.columns)
    assert normalised(streamed, cols).equals(normalised(batch, cols))


def test_join_changelog_stream(spark, data_dir, tmp_path):
    folder = os.path.join(data_dir, "sf0.001")
    logs, checks = user_logs.join_sides(spark, folder)
    # Feed both sides as one ordered file stream through the stateful processor.
    logs_dir, checks_dir = str(tmp_path / "logs"), str(tmp_path / "checks")
    logs.write.parquet(logs_dir)
    checks.write.parquet(checks_dir)
    ls = spark.readStream.schema(logs.schema).parquet(logs_dir)
    cs = spark.readStream.schema(checks.schema).parquet(checks_dir)
    q = (join_changelog_stream(ls, cs).writeStream.format("parquet").outputMode("append")
         .option("checkpointLocation", str(tmp_path / "ckpt")).trigger(availableNow=True).start(str(tmp_path / "out")))
    q.awaitTermination(300)
    streamed = spark.read.parquet(str(tmp_path / "out")).toPandas()
    batch = user_logs.face_join_changelog(spark, folder).toPandas()
    cols = list(batch.columns)
    assert normalised(streamed, cols).equals(normalised(batch, cols))


def test_group_sum_updates(spark, data_dir, tmp_path):
    from tidewater.operators.decode import decode_sensor_lines
    from tidewater.streaming.stateful import sensor_group_sum_stream

    folder = os.path.join(data_dir, "sf0.001")
    rows = sorted(tuple(r) for r in spark.read.parquet(f"{folder}/sensor_lines.parquet").collect())
    _land(spark, rows, str(tmp_path / "landing"), 50)
    sums = sensor_group_sum_stream(decode_sensor_lines(_stream(spark, str(tmp_path / "landing"))).valid)
    seen = {}

    def keep_latest(batch, batch_id):
        for r in batch.collect():
            seen[r.id] = r.vc_sum

    q = (sums.writeStream.outputMode("update").foreachBatch(keep_latest)
         .option("checkpointLocation", str(tmp_path / "ckpt")).trigger(availableNow=True).start())
    q.awaitTermination(300)
    expected = {r.id: r.vc_sum for r in sensors.sensor_group_sum(spark, folder).collect()}
    assert seen == expected


def test_join_changelog_sink(spark, data_dir, tmp_path):
    from tidewater.streaming.stateful import start_join_changelog

    folder = os.path.join(data_dir, "sf0.001")
    logs, checks = user_logs.join_sides(spark, folder)
    logs.write.parquet(str(tmp_path / "logs"))
    checks.write.parquet(str(tmp_path / "checks"))
    ls = spark.readStream.schema(logs.schema).parquet(str(tmp_path / "logs"))
    cs = spark.readStream.schema(checks.schema).parquet(str(tmp_path / "checks"))
    start_join_changelog(ls, cs, str(tmp_path / "changes"), str(tmp_path / "ckpt"), available_now=True).awaitTermination(300)
    changes = spark.read.parquet(str(tmp_path / "changes"))
    assert changes.where("op = '+I'").count() - changes.where("op = '-D'").count() == user_logs.face_left_join(spark, folder).count()


def test_keyed_running_sum_resumes_after_a_stop(spark, data_dir, tmp_path):
    folder = os.path.join(data_dir, "sf0.001")
    rows = sorted(tuple(r) for r in spark.read.parquet(f"{folder}/kv_lines.parquet").collect())
    landing, out, ckpt = str(tmp_path / "landing"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    half = len(rows) // 2
    _land(spark, rows[:half], landing + "/a", 30)
    start_keyed_running_sum(_stream(spark, landing), out, ckpt, available_now=True).awaitTermination(300)
    _land(spark, rows[half:], landing + "/b", 30)
    start_keyed_running_sum(_stream(spark, landing), out, ckpt, available_now=True).awaitTermination(300)
    streamed = spark.read.parquet(out).toPandas()
    batch = kv.keyed_sum_running(spark, folder).toPandas()
    cols = list(batch.columns)
    assert normalised(streamed, cols).equals(normalised(batch, cols))
