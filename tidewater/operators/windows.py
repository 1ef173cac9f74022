"""Time windows: tumbling, hopping, cumulative and gap sessions.

Tumbling windows are Spark's ``window`` grouping key.  Hopping and cumulative
windows are *not* expanded row by row (a 5-minute window every minute copies
each row five times; a day-to-date window every minute up to 1,440 times):
rows are first aggregated per step, and only the much smaller per-step table
is expanded or accumulated.  Gap sessions are found from fixed cells one gap
wide, so a busy key never needs a sort of all its rows in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F
from pyspark.sql.types import LongType

from tidewater.functions.time import epoch_millis_to_ts

MINUTE_MS = 60_000
DAY_MS = 86_400_000


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


UNIT_MS = {"second": 1000, "minute": MINUTE_MS, "hour": 3_600_000, "day": DAY_MS}


def window_millis(size: str) -> int:
    """Milliseconds of a window size such as ``10 seconds`` or ``1 minute``."""
    amount, unit = size.split()
    return int(amount) * UNIT_MS[unit.removesuffix("s")]


def tumbling(df: DataFrame, time_col: str, size: str, keys: list[str], aggregates: list[Column],
             ntz: bool = True) -> DataFrame:
    """Aggregate per key and epoch-aligned tumbling window [start, start + size).

    ``time_col`` is a timestamp or a bigint of epoch milliseconds.  Rows without
    a time are left out; rows whose time no TIMESTAMP can hold are counted in
    windows of their own, whose bounds are NULL.  Returns ``window_start`` and
    ``window_end`` (TIMESTAMP_NTZ wall-clock UTC when ``ntz``) followed by the
    keys and aggregates.
    """
    kind = "timestamp_ntz" if ntz else "timestamp"
    if df.isStreaming:  # a stream closes windows by its watermark, which needs Spark's own window column
        grouped = df.groupBy(F.window(time_col, size).alias("_w"), *keys).agg(*aggregates)
        return grouped.select(F.col("_w.start").cast(kind).alias("window_start"), F.col("_w.end").cast(kind).alias("window_end"),
                              *[c for c in grouped.columns if c != "_w"])
    width, t = window_millis(size), F.col(time_col)
    millis = t if isinstance(df.schema[time_col].dataType, LongType) else F.floor(F.unix_micros(t) / 1000)
    # Whole numbers throughout: a division in doubles would misplace times beyond 2^53.
    step = F.try_subtract(millis, F.pmod(millis, F.lit(width)))
    grouped = (df.where(t.isNotNull()).groupBy(F.coalesce(step, F.lit(-(1 << 63))).alias("_start"), *keys).agg(*aggregates))
    return grouped.select(epoch_millis_to_ts("_start").cast(kind).alias("window_start"),
                          epoch_millis_to_ts(F.try_add(F.col("_start"), F.lit(width))).cast(kind).alias("window_end"),
                          *[c for c in grouped.columns if c != "_start"])


def hopping_from_steps(df: DataFrame, event_ms: Column | str, step_ms: int, size_ms: int, keys: list[str],
                       additive: dict[str, Column], distinct: dict[str, Column] | None = None,
                       ntz: bool = True) -> DataFrame:
    """Hopping windows [s, s + size) for every start ``s`` on a multiple of ``step``.

    ``additive`` aggregates (counts, sums) are computed once per (key, step)
    and summed over the ``size / step`` steps of each window.  ``distinct``
    maps an output name to a column whose distinct non-NULL values are
    counted.  The input is read once and aggregated per (key, step, value);
    these rows are expanded, not the raw ones.  Only windows holding at least one row are returned.
    """
    if size_ms % step_ms:
        raise ValueError("window size must be a multiple of the step")
    span = size_ms // step_ms
    e = _c(event_ms)
    step = F.floor(e / step_ms).cast("bigint").alias("_step")
    starts = F.explode(F.sequence(F.col("_step") - (span - 1), F.col("_step"))).alias("_start_step")

    distinct = distinct or {}
    per_step = (df.select(*keys, step, *[v.alias(n) for n, v in additive.items()], *[v.alias(f"_v_{n}") for n, v in distinct.items()])
                .groupBy(*keys, "_step", *[f"_v_{n}" for n in distinct]).agg(F.count(F.lit(1)).alias("_rows"), *[F.sum(n).alias(n) for n in additive]))
    windows = (per_step.select("*", starts).groupBy(*keys, "_start_step")
               .agg(F.sum("_rows").alias("_rows"), *[F.sum(n).alias(n) for n in additive], *[F.count_distinct(f"_v_{n}").alias(n) for n in distinct]))
    kind = "timestamp_ntz" if ntz else "timestamp"
    # Bounds a TIMESTAMP cannot hold (absurd event times) become NULL instead of failing the job.
    start = epoch_millis_to_ts(F.try_multiply(F.col("_start_step"), F.lit(step_ms)))
    end = epoch_millis_to_ts(F.try_multiply(F.col("_start_step") + span, F.lit(step_ms)))
    return windows.select(start.cast(kind).alias("window_start"), end.cast(kind).alias("window_end"),
                          *keys, *additive.keys(), *distinct.keys())


def cumulative_steps(df: DataFrame, period: Column, first_step: Column, steps: int, counted: Column,
                     distinct_value: Column | None) -> DataFrame:
    """Cumulative windows: for each period, windows ending after step k = 1..``steps``.

    A row counts in every step of its period from ``first_step`` on (rows
    whose first step is past ``steps`` count nowhere).  Steps run from the
    earliest first step of the period to its last step; idle steps repeat
    the totals.  Returns ``period``, ``k``, ``counted`` (running sum of
    ``counted``) and ``distinct`` (running number of distinct non-NULL
    ``distinct_value``: each value counts from its earliest first step).

    The input is read once; only aggregates per (period, step, value) are
    accumulated, so a row is never copied into the up to ``steps`` windows that hold it.
    """
    base = (df.select(period.alias("period"), first_step.cast("int").alias("k"), counted.alias("_counted"),
                      (distinct_value if distinct_value is not None else F.lit(None)).alias("_v"))
            .where(F.col("k").isNotNull() & (F.col("k") <= steps)))
    per_value = base.groupBy("period", "k", "_v").agg(F.sum("_counted").alias("_counted"))
    # A value has at most `steps` rows per period; the first of them makes it new.
    nth = F.row_number().over(Window.partitionBy("period", "_v").orderBy("k"))
    per_step = (per_value.withColumn("_new", F.when(F.col("_v").isNotNull() & (nth == 1), 1).otherwise(0))
                .groupBy("period", "k").agg(F.sum("_counted").alias("_counted"), F.sum("_new").alias("_new")))
    order = Window.partitionBy("period").orderBy("k")
    running = order.rowsBetween(Window.unboundedPreceding, 0)
    totals = per_step.select(
        "period", F.col("k").alias("_from"), F.coalesce(F.lead("k").over(order) - 1, F.lit(steps)).alias("_to"),
        F.coalesce(F.sum("_counted").over(running), F.lit(0)).cast("bigint").alias("counted"),
        F.sum("_new").over(running).cast("bigint").alias("distinct"))
    # Idle steps repeat the totals of the step before them.
    return totals.select("period", F.explode(F.sequence("_from", "_to")).alias("k"), "counted", "distinct")


def step_of(event_ms: Column | str, period_ms: int, step_ms: int) -> tuple[Column, Column]:
    """(period index, first cumulative step whose window end is after ``event_ms``)."""
    e = _c(event_ms)
    period = F.floor(e / period_ms).cast("bigint")
    return period, (F.floor(F.pmod(e, F.lit(period_ms)) / step_ms) + 1).cast("int")


def gap_sessions(df: DataFrame, key_cols: list[str], time: Column | str, gap: int,
                 aggregates: dict[str, tuple[Column, str]]) -> DataFrame:
    """Sessions per key: rows sorted by time form one session while each next
    time is at most ``gap`` after the previous one.

    ``time`` is an integer time (any unit, such as epoch milliseconds or
    microseconds) and ``gap`` is in the same unit.  Rows are first aggregated
    per (key, cell), where cells are ``gap`` wide: two rows in one cell are
    less than a gap apart, so they are always in the same session.
    Consecutive non-empty cells of a key join when the first time of the later
    cell is at most a gap after the last time of the earlier one.  A key has at
    most (time span / gap) cells, however many rows it has.

    ``aggregates`` maps an output name to (value, ``sum`` | ``count``).
    Returns the keys, ``session_first`` and ``session_last`` (first and last
    time of the session) and the aggregates.
    """
    t = _c(time)
    cells = (df.select(*key_cols, t.alias("_t"), *[v.alias(f"_a_{n}") for n, (v, _) in aggregates.items()])
             .where(F.col("_t").isNotNull())
             .groupBy(*key_cols, F.floor(F.col("_t") / gap).alias("_cell"))
             .agg(F.min("_t").alias("_first"), F.max("_t").alias("_last"),
                  *[(F.sum(f"_a_{n}") if kind == "sum" else F.count(f"_a_{n}")).alias(n)
                    for n, (_, kind) in aggregates.items()]))
    return (join_cells(cells, key_cols, gap).groupBy(*key_cols, "_session")
            .agg(F.min("_first").alias("session_first"), F.max("_last").alias("session_last"),
                 *[F.sum(n).cast("bigint").alias(n) for n in aggregates])
            .drop("_session"))


def join_cells(cells: DataFrame, key_cols: list[str], gap: int) -> DataFrame:
    """Number the sessions of each key (``_session``) from its cells: ``_cell``, and the times ``_first`` and ``_last`` in it."""
    order = Window.partitionBy(*key_cols).orderBy("_cell")
    starts = cells.withColumn(
        "_new", F.when(F.try_subtract(F.col("_first"), F.lag("_last").over(order)) <= gap, 0).otherwise(1))
    return starts.withColumn("_session", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, 0))).drop("_new")
