"""Helpers shared by the text operators: table access, staged results, numbering, word splitting."""

from __future__ import annotations

import ctypes
import gc
import uuid
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tidewater.session import checkpoint_root, ensure_session_defaults

#: White space that separates words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = r"[ \x09-\x0D]+"
NUMBERING_BUCKETS = 512


def read_documents(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """The landed ``documents`` table, reduced to the named columns."""
    ensure_session_defaults(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet").select(*columns)


def staged(df: DataFrame) -> DataFrame:
    """Write a result to the shared checkpoint folder once and read it back.

    What follows then starts from files that every executor can read, so an
    expensive step is not repeated when it is used twice or when an executor
    is lost.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/staged-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def release_memory() -> None:
    """Give freed memory back to the system at the end of a task; Spark keeps idle Python workers for a minute."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
    if trim:
        trim(0)


def where_computed(df: DataFrame, condition: str) -> DataFrame:
    """Filter on columns that are expensive to compute.

    Spark moves a plain filter below the projection that computes its columns,
    and so computes them twice (or, through several such projections, many
    times).  A row number in the condition keeps the filter above.
    """
    return (df.withColumn("_row", F.monotonically_increasing_id())
            .where(F.expr(condition) & (F.col("_row") >= 0)).drop("_row"))


def beside_others(docs: DataFrame, own: list[str], compute: Callable[[DataFrame], DataFrame], results: list[str]) -> DataFrame:
    """Apply ``compute``, which reads the columns ``own`` and adds ``results``, to a table with any other columns.

    Other columns are renamed while it works, so none can clash with a name it
    uses.  They come back unchanged, but for those named like a result, which
    the result replaces.
    """
    taken, aside = {r.lower() for r in results}, {c: f"_other_{i}" for i, c in enumerate(docs.columns) if c not in own}
    out = compute(docs.withColumnsRenamed(aside))
    return out.select(*[F.col(aside.get(c, c)).alias(c) for c in docs.columns if c.lower() not in taken], *results)


def number_within(df: DataFrame, groups: list[str], order: list[str], name: str) -> DataFrame:
    """Number the rows of each group from 0 without gaps.

    Rows of a group are spread over hash buckets of their ``order`` columns,
    numbered inside each bucket, and shifted by the sizes of the buckets
    before.  A group may hold most of the table: no task sees more than one
    bucket of it.  Rows equal in all ``order`` columns may swap numbers.
    """
    bucketed = df.withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(NUMBERING_BUCKETS)).cast("int"))
    keys = [*groups, "_bucket"]
    before = Window.partitionBy(*groups).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (bucketed.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
              .select(*keys, F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start")))
    inside = Window.partitionBy(*keys).orderBy(*order)
    return (bucketed.withColumn("_nth", F.row_number().over(inside)).join(starts, keys)
            .withColumn(name, (F.col("_start") + F.col("_nth") - 1).cast("bigint"))
            .drop("_bucket", "_nth", "_start"))
