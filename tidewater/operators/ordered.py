"""Operators over arrival order: running aggregates, count windows, changelogs.

Spark DataFrames are unordered, so every operator here takes the order as
explicit columns (``seq``, or Kafka's ``kafka_ts``/partition/offset).

A running aggregate written as one window ``partitionBy(key).orderBy(seq)``
puts every row of a key into one task, and a global order (no key) puts the
whole table into one task.  Both break when one key holds a large share of
the rows.  :func:`prefix_aggregate` splits the order into *order buckets*
of roughly equal size (boundaries from approximate quantiles of the first
order column, so they follow the data and not the clock), then:

1. aggregates each (key, bucket) - a partial, map-side-combined aggregate;
2. takes the exclusive prefix over buckets on that small table - at most
   ``buckets`` rows per key, however hot the key is;
3. joins the prefix back on (key, bucket) and finishes inside each
   (key, bucket) with an ordinary window.

No task ever holds more than one bucket of one key.  The result is exact.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, functions as F
from pyspark.sql.types import DateType, NumericType, TimestampNTZType, TimestampType

BUCKET = "_order_bucket"
#: Sampled rows per bucket when boundaries cannot be taken from quantiles of a number.
SAMPLE_PER_BUCKET = 20


def default_bucket_count(df: DataFrame) -> int:
    """Four order buckets per shuffle partition by default."""
    setting = df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")
    parts = int(setting) if str(setting).isdigit() else df.sparkSession.sparkContext.defaultParallelism
    return max(8, 4 * parts)


def _numeric_order_value(df: DataFrame, name: str) -> Column | None:
    """A double that never decreases along the column's order, or None if the type has none."""
    dtype = df.schema[name].dataType
    if isinstance(dtype, (TimestampType, TimestampNTZType)):
        return F.unix_micros(F.col(name).cast("timestamp")).cast("double")
    if isinstance(dtype, DateType):
        return F.unix_date(F.col(name)).cast("double")
    if isinstance(dtype, NumericType):
        return F.col(name).cast("double")
    return None


def _with_sampled_bucket(df: DataFrame, order_cols: list[str], n: int, boundaries: DataFrame | None) -> DataFrame:
    """Buckets for orders that start with text: ``n - 1`` evenly spaced rows of a bounded sample part them."""
    names = [c for c in order_cols if boundaries is None or c in boundaries.columns]
    rows = (df if boundaries is None else boundaries).select(*names)
    sample = rows.orderBy(F.xxhash64(*names), *names).limit(SAMPLE_PER_BUCKET * n)
    ordered = sample.orderBy(*names).collect()
    cuts = [ordered[i * len(ordered) // n] for i in range(1, n)] if ordered else []
    if not cuts:
        return df.withColumn(BUCKET, F.lit(0))
    typed = [F.struct(*[F.lit(v).cast(rows.schema[c].dataType).alias(c) for c, v in zip(names, cut)]) for cut in cuts]
    key = F.struct(*[F.col(c).alias(c) for c in names])
    return df.withColumn(BUCKET, F.size(F.filter(F.array(*typed), lambda cut: cut <= key)))


def with_order_bucket(df: DataFrame, order_cols: list[str], buckets: int | None = None,
                      boundaries: DataFrame | None = None) -> DataFrame:
    """Add ``_order_bucket``: an int that never decreases along ``order_cols``.

    ``boundaries`` may supply the quantiles instead of ``df``: any DataFrame
    with the first order column, such as the raw table before decoding, which
    Spark then reads without parsing anything.

    For a numeric or time first column the boundaries are approximate
    quantiles (a bounded list of ``buckets`` numbers collected to the driver)
    and the bucket is assigned with a JVM-side binary search, so the
    assignment is a deterministic function of the row and survives task
    retries.  Otherwise the boundaries are picked from a sample of the full
    order, and the bucket is again a function of the row alone.

    A bucket that ``df`` already has is kept: rows made from others, such as
    the words of a line, may take over the bucket of their line.
    """
    if BUCKET in df.columns:
        return df
    n = buckets or default_bucket_count(df)
    value = _numeric_order_value(df, order_cols[0])
    if value is None:
        return _with_sampled_bucket(df, order_cols, n, boundaries)
    from pyspark.ml.feature import Bucketizer

    keyed = df.withColumn("_order_value", value)
    source = keyed if boundaries is None else boundaries.select(_numeric_order_value(boundaries, order_cols[0]).alias("_order_value"))
    probabilities = [i / n for i in range(1, n)]
    cuts = source.approxQuantile("_order_value", probabilities, max(0.001, 0.5 / n)) if n > 1 else []
    splits = [float("-inf")] + sorted(set(cuts)) + [float("inf")]
    if len(splits) < 3:
        return df.withColumn(BUCKET, F.lit(0))
    bucketizer = Bucketizer(splits=splits, inputCol="_order_value", outputCol=BUCKET, handleInvalid="keep")
    return bucketizer.transform(keyed).withColumn(BUCKET, F.col(BUCKET).cast("int")).drop("_order_value")


@dataclass(frozen=True)
class Running:
    """One running aggregate: ``kind`` is ``sum``, ``count``, ``max`` or ``min`` of ``value``."""

    name: str
    value: Column
    kind: str = "sum"
    inclusive: bool = True


_AGG = {"sum": F.sum, "count": F.count, "max": F.max, "min": F.min}


def _combine(kind: str, before: Column, inside: Column) -> Column:
    if kind in ("sum", "count"):
        return F.when(before.isNull() & inside.isNull(), F.lit(None)).otherwise(
            F.coalesce(before, F.lit(0)) + F.coalesce(inside, F.lit(0)))
    if kind == "max":
        return F.greatest(before, inside)
    return F.least(before, inside)


def prefix_aggregate(df: DataFrame, partition_cols: list[str], order_cols: list[str],
                     aggregates: list[Running], buckets: int | None = None,
                     boundaries: DataFrame | None = None) -> DataFrame:
    """Add running aggregates over ``order_cols`` within ``partition_cols``.

    ``inclusive`` aggregates cover rows up to and including the current one;
    exclusive ones cover strictly earlier rows (NULL for the first row, as a
    ``count`` gives 0).  ``order_cols`` must order the rows of a partition
    totally (include a unique column).  ``boundaries`` is passed on to
    :func:`with_order_bucket`.

    The rows are shuffled once, on (key, bucket).  The in-bucket window and
    the bucket totals both read that one exchange (Spark reuses it), so the
    input is computed once without being cached; only the small totals table
    is shuffled again and joined back.
    """
    staged = df
    for a in aggregates:
        staged = staged.withColumn(f"_v_{a.name}", a.value)
    staged = with_order_bucket(staged, order_cols, buckets, boundaries)
    # One non-null key column: a struct compares NULL fields as equal, so a
    # NULL key stays a key of its own through the shuffle and the join.
    pk = F.struct(*[F.col(c).alias(c) for c in partition_cols], F.col(BUCKET).alias(BUCKET))
    shuffled = staged.withColumn("_pk", pk).repartition("_pk")

    totals = shuffled.groupBy("_pk").agg(*[_AGG[a.kind](f"_v_{a.name}").alias(f"_b_{a.name}") for a in aggregates])
    earlier = (Window.partitionBy(*[F.col("_pk")[c] for c in partition_cols]).orderBy(F.col("_pk")[BUCKET])
               .rowsBetween(Window.unboundedPreceding, -1))
    before = totals.select("_pk", *[
        (F.sum if a.kind == "count" else _AGG[a.kind])(f"_b_{a.name}").over(earlier).alias(f"_p_{a.name}")
        for a in aggregates])
    if not partition_cols:
        # One row per bucket: a bounded table, safe to broadcast.
        before = F.broadcast(before)

    inner = Window.partitionBy("_pk").orderBy(*order_cols)
    out = shuffled
    for a in aggregates:
        frame = inner.rowsBetween(Window.unboundedPreceding, 0 if a.inclusive else -1)
        out = out.withColumn(f"_i_{a.name}", _AGG[a.kind](f"_v_{a.name}").over(frame))
    out = out.join(before, "_pk", "inner")
    for a in aggregates:
        value = _combine(a.kind, F.col(f"_p_{a.name}"), F.col(f"_i_{a.name}"))
        if a.kind == "count":
            value = F.coalesce(value, F.lit(0)).cast("bigint")
        out = out.withColumn(a.name, value)
    drop = ["_pk", BUCKET] + [f"_{p}_{a.name}" for a in aggregates for p in ("v", "p", "i")]
    return out.drop(*drop)


def running_sum(df: DataFrame, value: Column | str, partition_cols: list[str], order_cols: list[str],
                name: str = "running", buckets: int | None = None, boundaries: DataFrame | None = None) -> DataFrame:
    """Sum of ``value`` over this row and all earlier rows of its partition."""
    v = F.col(value) if isinstance(value, str) else value
    return prefix_aggregate(df, partition_cols, order_cols, [Running(name, v, "sum")], buckets, boundaries)


def row_number_in(df: DataFrame, partition_cols: list[str], order_cols: list[str],
                  name: str = "row_no", buckets: int | None = None, boundaries: DataFrame | None = None) -> DataFrame:
    """1-based position of each row within its partition, without a single-task window."""
    return prefix_aggregate(df, partition_cols, order_cols, [Running(name, F.lit(1), "count")], buckets, boundaries)


def count_window(df: DataFrame, partition_cols: list[str], order_cols: list[str], size: int,
                 aggregates: list[Column], buckets: int | None = None, boundaries: DataFrame | None = None) -> DataFrame:
    """Tumbling count window: every ``size`` consecutive rows of a key form a window.

    An incomplete last window is never emitted.  The result has the partition
    columns, ``window_no`` (from 1) and the caller's ``aggregates`` over the
    window's rows (bounds such as the first and last ``seq`` included).
    """
    numbered = row_number_in(df, partition_cols, order_cols, "_row_no", buckets, boundaries)
    grouped = numbered.withColumn("window_no", F.floor((F.col("_row_no") - 1) / size).cast("bigint") + 1)
    return (grouped.groupBy(*partition_cols, "window_no")
            .agg(F.count(F.lit(1)).alias("_rows"), *aggregates)
            .where(F.col("_rows") == size).drop("_rows"))


def sliding_count_sum(df: DataFrame, partition_cols: list[str], order_cols: list[str], value: Column | str,
                      size: int, slide: int, buckets: int | None = None, boundaries: DataFrame | None = None) -> DataFrame:
    """Sliding count window: on every ``slide``-th row, the sum of the last ``size`` rows or fewer.

    Uses prefix sums: sum(rows n-size+1..n) = P(n) - P(n-size), with the
    earlier prefix found by an equi-join on (key, row number), which has no
    hot keys because row numbers are unique within a key.
    """
    v = F.col(value) if isinstance(value, str) else value
    numbered = prefix_aggregate(df, partition_cols, order_cols,
                                [Running("row_no", F.lit(1), "count"), Running("_prefix", v, "sum")], buckets, boundaries)
    firing = numbered.where(F.col("row_no") % slide == 0)
    # Only rows exactly `size` before a firing row are needed on the other side.
    earlier = numbered.where((F.col("row_no") + size) % slide == 0).select(
        *partition_cols, (F.col("row_no") + size).alias("row_no"), F.col("_prefix").alias("_prefix_before"))
    # Null-safe, so that rows with a NULL key find their own earlier rows.
    before = earlier.select(*[F.col(c).alias(f"_e_{c}") for c in [*partition_cols, "row_no"]], "_prefix_before")
    same = [firing[c].eqNullSafe(before[f"_e_{c}"]) for c in [*partition_cols, "row_no"]]
    joined = firing.join(before, same, "left").drop(*[f"_e_{c}" for c in [*partition_cols, "row_no"]])
    total = F.col("_prefix") - F.coalesce(F.col("_prefix_before"), F.lit(0))
    return joined.withColumn("sum", total).drop("_prefix", "_prefix_before")


def changelog_of_running(df: DataFrame, partition_cols: list[str], order_cols: list[str],
                         value: Column | str, name: str, seq_col: str = "seq",
                         buckets: int | None = None, boundaries: DataFrame | None = None) -> DataFrame:
    """An updating per-key aggregate as a changelog of ``+I``, ``-U`` and ``+U`` rows.

    The first row of a key emits ``+I`` with the new value; a later row that
    changes the value emits ``-U`` (old) and ``+U`` (new); a row that leaves it
    unchanged emits nothing.  Applying the rows in order gives the final
    aggregate.
    """
    v = F.col(value) if isinstance(value, str) else value
    running = prefix_aggregate(df, partition_cols, order_cols,
                               [Running("_new", v, "sum"), Running("_old", v, "sum", inclusive=False),
                                Running("_nth", F.lit(1), "count")], buckets, boundaries)
    first = F.col("_nth") == 1
    changes = F.when(first, F.array(F.struct(F.lit("+I").alias("op"), F.col("_new").alias(name)))).when(
        F.col("_new") != F.col("_old"),
        F.array(F.struct(F.lit("-U").alias("op"), F.col("_old").alias(name)),
                F.struct(F.lit("+U").alias("op"), F.col("_new").alias(name)))).otherwise(
        F.array().cast(f"array<struct<op:string,{name}:{running.schema['_new'].dataType.simpleString()}>>"))
    exploded = running.select(seq_col, *partition_cols, F.explode(changes).alias("_c"))
    return exploded.select(seq_col, F.col("_c.op").alias("op"), *partition_cols, F.col(f"_c.{name}").alias(name))
