"""Row transforms: arithmetic and case maps, filters, flat maps, key partitioning, table views.

These are thin on purpose: each is one native expression that Catalyst
fuses with its neighbours into a single generated stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def map_arithmetic(df: DataFrame, column: str, factor: int = 2, name: str | None = None) -> DataFrame:
    """One-to-one numeric map ``column * factor``; integer overflow raises (ANSI) instead of wrapping."""
    return df.withColumn(name or column, _c(column) * F.lit(factor))


def map_upper(df: DataFrame, column: str, name: str | None = None) -> DataFrame:
    """Upper-case by the full Unicode mapping, independent of locale."""
    return df.withColumn(name or column, F.upper(column))


def filter_prefix(df: DataFrame, column: str, prefix: str) -> DataFrame:
    """Rows whose text starts with ``prefix`` (case-sensitive)."""
    return df.where(_c(column).startswith(prefix))


def filter_min_length(df: DataFrame, column: str, n: int) -> DataFrame:
    """Rows whose text has at least ``n`` characters (code points)."""
    return df.where(F.length(column) >= n)


def filter_project(df: DataFrame, predicate: Column | str, columns: list[str]) -> DataFrame:
    """A predicate and a projection; both reach the scan when the input is a table."""
    return df.where(predicate).select(*columns)


def partition_by_key(df: DataFrame, *keys: Column | str, partitions: int | None = None) -> DataFrame:
    """Co-locate rows by key (hash partitioning); rows are unchanged.

    Keyed operators shuffle by their key on their own; call this only to
    reuse one partitioning for several keyed steps.
    """
    return df.repartition(partitions, *keys) if partitions else df.repartition(*keys)


def stream_table_view(spark: SparkSession, df: DataFrame, name: str, columns: list[str] | None = None,
                      schema=None) -> DataFrame:
    """Name a (streaming or batch) DataFrame as a temporary view, optionally renaming its columns.

    The view can then be queried with ``spark.sql``; the result of such a query
    is again a DataFrame of the same kind (a stream stays a stream).  With
    ``schema`` (a ``StructType``) the returned rows are matched to it by name
    and cast, as a typed result.
    """
    named = df.toDF(*columns) if columns else df
    named.createOrReplaceTempView(name)
    table = spark.table(name)
    return table.to(schema) if schema is not None else table
