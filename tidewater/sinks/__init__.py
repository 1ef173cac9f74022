"""Writers: labelled outputs, changelogs, JDBC appends and bucketed warehouse tables.

Every writer that can be called again for the same micro-batch (after a
failure) is idempotent: it either overwrites that batch's own folder or
partition, or skips a folder that is already complete.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession, functions as F


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def labelled(df: DataFrame, label: str) -> DataFrame:
    """A result branch as (label, value) rows, the value being the row as JSON."""
    return df.select(F.lit(label).alias("label"), F.to_json(F.struct(*df.columns)).alias("value"))


def write_labelled_batch(df: DataFrame, root: str, label: str, batch_id: int) -> None:
    """Write one micro-batch of a labelled branch to ``root/label=<label>/batch=<id>``, once."""
    path = f"{root.rstrip('/')}/label={label}/batch={batch_id}"
    if _exists(df.sparkSession, path + "/_SUCCESS"):
        return
    labelled(df, label).drop("label").write.mode("overwrite").parquet(path)


def read_labelled(spark: SparkSession, root: str, label: str) -> DataFrame:
    """Every value written under a label, as (value) rows."""
    return spark.read.option("recursiveFileLookup", "true").parquet(f"{root.rstrip('/')}/label={label}")


def write_changelog_batch(changes: DataFrame, path: str, batch_id: int) -> None:
    """Record one micro-batch of changes (op column included) in its own ``batch_id`` partition.

    A replayed batch overwrites its partition instead of adding its changes again.
    """
    changes.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("overwrite").parquet(
        f"{path.rstrip('/')}/batch_id={batch_id}")


def append_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
                batch_size: int = 1000, retries: int = 5, backoff_seconds: float = 0.2) -> None:
    """Append rows over JDBC in batches of ``batch_size`` rows, retrying the write up to ``retries`` times.

    Plain inserts: a retried partial write can insert rows twice (at-least-once).
    """
    props = dict(properties or {})
    props.setdefault("batchsize", str(batch_size))
    last = None
    for attempt in range(retries + 1):
        try:
            df.write.jdbc(url, table, mode="append", properties=props)
            return
        except Exception as error:  # the driver's error types vary by database
            last = error
            time.sleep(backoff_seconds * (attempt + 1))
    raise last


def insert_select(df: DataFrame, table: str, overwrite: bool = False) -> None:
    """Insert a query's rows into an existing table, matching columns by position and casting to its types."""
    spark = df.sparkSession
    target = spark.table(table).schema
    if len(target.fields) != len(df.columns):
        raise ValueError(f"{table} has {len(target.fields)} columns, the query {len(df.columns)}")
    shaped = df.select(*[F.col(c).cast(f.dataType).alias(f.name) for c, f in zip(df.columns, target.fields)])
    shaped.write.insertInto(table, overwrite=overwrite)


def append_bucketed(df: DataFrame, table: str, bucket_by: str, buckets: int, sort_by: list[str],
                    batch_id: int | None = None, path: str | None = None) -> None:
    """Append to a table that keeps duplicates, hashed into ``buckets`` buckets and sorted in each.

    The table is created on first use (at ``path`` when given, else in the
    warehouse).  With ``batch_id`` the rows go to that batch's partition,
    which a replay overwrites instead of appending twice.  Later joins and
    aggregations on ``bucket_by`` read the buckets without a shuffle.
    """
    spark = df.sparkSession
    rows = df if batch_id is None else df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
    if not spark.catalog.tableExists(table):
        writer = rows.limit(0).write.format("parquet").bucketBy(buckets, bucket_by).sortBy(*sort_by)
        if batch_id is not None:
            writer = writer.partitionBy("batch_id")
        if path:
            writer = writer.option("path", path)
        writer.saveAsTable(table)
    if batch_id is None:
        rows.write.insertInto(table)
    else:
        previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
        try:
            rows.write.insertInto(table, overwrite=True)
        finally:
            spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)
