"""Readers and writers: text folders, line streams, insert-select, labelled outputs."""

import os


from tidewater.plans.words import read_text_folder
from tidewater.sinks import insert_select, labelled
from tidewater.sources.lines import read_line_stream


def test_text_folder_line_numbers_across_blocks(spark, tmp_path):
    folder = tmp_path / "texts"
    folder.mkdir()
    expected = {}
    for f in range(3):
        lines = [f"file {f} line {i} " + "x" * (i % 50) for i in range(1, 400)] + ["", "  last"]
        (folder / f"doc{f}.txt").write_text("\n".join(lines) + "\n")
        for i, line in enumerate(lines, start=1):
            expected[(f"doc{f}.txt", i)] = line
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")  # force several blocks per file
    try:
        rows = read_text_folder(spark, str(folder)).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    got = {(os.path.basename(r.doc_path), r.line_no): r.line for r in rows}
    assert got == expected


def test_line_stream(spark, tmp_path):
    folder = tmp_path / "landing"
    folder.mkdir()
    (folder / "a.txt").write_text("ws-1,1,2\nws-2,3,4\n")
    stream = read_line_stream(spark, str(folder))
    q = stream.writeStream.format("memory").queryName("landed_lines").trigger(availableNow=True).start()
    q.awaitTermination(60)
    rows = spark.table("landed_lines").collect()
    assert sorted(r.line for r in rows) == ["ws-1,1,2", "ws-2,3,4"]
    assert all(r.arrival_ts is not None for r in rows)


def test_insert_select_casts_by_position(spark, tmp_path):
    table = f"dashboard_{os.getpid()}"
    spark.createDataFrame([], "window_start timestamp, pv_amt bigint").write.option(
        "path", str(tmp_path / "t")).saveAsTable(table)
    source = spark.createDataFrame([("2024-01-01 00:00:00", 3)], "s string, n int")
    insert_select(source, table)
    row = spark.table(table).first()
    assert row.pv_amt == 3 and row.window_start is not None
    spark.sql(f"DROP TABLE {table}")


def test_labelled_rows_are_json(spark):
    df = spark.createDataFrame([("p", 2)], "product_id string, n int")
    row = labelled(df, "totals").first()
    assert row.label == "totals" and row.value == '{"product_id":"p","n":2}'


def test_command_line_runs_a_job(spark, data_dir, tmp_path):
    from tidewater.__main__ import main

    out = str(tmp_path / "dashboard")
    main(["traffic.traffic_dashboard_batch", os.path.join(data_dir, "sf0.001"), "--out", out])
    assert spark.read.parquet(out).count() > 0


def test_batch_writers_are_idempotent(spark, tmp_path):
    from tidewater.sinks import read_labelled, write_changelog_batch, write_labelled_batch

    rows = spark.createDataFrame([("a", 1), ("b", 2)], "k string, n int")
    root = str(tmp_path / "labelled")
    for _ in range(2):  # a replayed micro-batch calls the writer again
        write_labelled_batch(rows, root, "late", 7)
    assert read_labelled(spark, root, "late").count() == 2
    from pyspark.sql import functions as F

    log = str(tmp_path / "changes")
    write_changelog_batch(rows.withColumn("op", F.lit("+I")), log, 3)
    write_changelog_batch(rows.limit(1).withColumn("op", F.lit("+I")), log, 3)  # the replay overwrites
    assert spark.read.parquet(log).count() == 1
