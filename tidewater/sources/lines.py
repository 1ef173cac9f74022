"""Text sources: landing folders of text files and line streams.

A socket is a single-machine source with no replay, so line streams are read
from a landing folder instead: producers drop files, the stream picks up new
ones, and the checkpoint records which files were read.  Lines are stamped
with their arrival time when read (processing time).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F


def read_text_lines(spark: SparkSession, path: str, line_sep: str | None = None) -> DataFrame:
    """Every line of the text files under ``path`` as (value) rows (a bounded table)."""
    reader = spark.read
    if line_sep:
        reader = reader.option("lineSep", line_sep)
    return reader.text(path)


def read_line_stream(spark: SparkSession, folder: str, line_sep: str | None = None,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of files landing in ``folder``, with ``arrival_ts`` (processing time) and ``source_file``."""
    reader = spark.readStream
    if line_sep:
        reader = reader.option("lineSep", line_sep)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.text(folder).select(F.current_timestamp().alias("arrival_ts"),
                                      F.input_file_name().alias("source_file"), F.col("value").alias("line"))


def with_processing_time(df: DataFrame, name: str = "arrival_ts") -> DataFrame:
    """Stamp each row with the time it is processed (the wall clock)."""
    return df.withColumn(name, F.current_timestamp())
