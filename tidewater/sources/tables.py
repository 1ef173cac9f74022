"""Landed Parquet tables.

A folder holds one ``<name>.parquet`` per table.  Readers only name the
columns they need, so Catalyst prunes the scan to those columns and pushes
filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.session import ensure_session_defaults


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Batch read of one landed table.

    How finely it is split follows from its row groups and from
    ``spark.sql.files.maxPartitionBytes``; nothing is shuffled to decode it.
    """
    ensure_session_defaults(spark)
    return spark.read.parquet(table_path(folder, name))


def read_table_stream(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of one landed table (new files are picked up as they land).

    Spark's file stream source needs a directory, so the folder is read with a
    glob filter that keeps this table's files.
    """
    ensure_session_defaults(spark)
    schema = spark.read.parquet(table_path(folder, name)).schema
    reader = spark.readStream.schema(schema).option("pathGlobFilter", f"{name}.parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)
