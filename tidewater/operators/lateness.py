"""Watermarks and late rows, replayed deterministically over arrival order.

A bounded-out-of-orderness watermark trails the largest event time seen so
far by a fixed delay.  Replaying it over a table means a *global* running
maximum in arrival order, computed with :func:`prefix_aggregate` so that no
single task holds the whole order.  A row is late when its event-time
window has already closed: ``window_end <= watermark before the row``.  An old
row whose window is still open is not late.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from tidewater.operators.ordered import Running, prefix_aggregate


def watermark_replay(df: DataFrame, event_ms: Column | str, order_cols: list[str], delay_ms: int = 0,
                     buckets: int | None = None, seen_before: int | None = None,
                     boundaries: DataFrame | None = None) -> DataFrame:
    """Add ``max_seen_before``, ``max_seen`` and ``watermark_before``/``watermark_after`` (epoch ms).

    ``watermark_before`` is the watermark in force when the row arrives: the
    largest event time of strictly earlier rows minus ``delay_ms`` (NULL for
    the first row).  ``watermark_after`` includes the row itself.  Rows with a
    NULL event time do not move the watermark.  ``seen_before`` is the largest
    event time of rows before this input (a stream's earlier micro-batches).
    """
    e = F.col(event_ms) if isinstance(event_ms, str) else event_ms
    out = prefix_aggregate(df, [], order_cols, [
        Running("max_seen_before", e, "max", inclusive=False),
        Running("max_seen", e, "max", inclusive=True),
    ], buckets, boundaries)
    if seen_before is not None:
        earlier = F.lit(seen_before).cast("bigint")
        out = (out.withColumn("max_seen_before", F.greatest("max_seen_before", earlier))
               .withColumn("max_seen", F.greatest("max_seen", earlier)))
    return (out.withColumn("watermark_before", F.try_subtract(F.col("max_seen_before"), F.lit(delay_ms)))
            .withColumn("watermark_after", F.try_subtract(F.col("max_seen"), F.lit(delay_ms))))


def tumbling_end_ms(event_ms: Column | str, size_ms: int) -> Column:
    """End (epoch ms, exclusive) of the epoch-aligned tumbling window holding ``event_ms``."""
    e = F.col(event_ms) if isinstance(event_ms, str) else event_ms
    return F.try_add(e, F.lit(size_ms) - F.pmod(e, F.lit(size_ms)))


def tag_late(df: DataFrame, event_ms: Column | str, order_cols: list[str], window_ms: int,
             delay_ms: int = 0, buckets: int | None = None, seen_before: int | None = None,
             boundaries: DataFrame | None = None) -> DataFrame:
    """Add ``window_end_ms``, ``watermark`` (before the row) and ``is_late``.

    On-time plus late rows always equal the input.
    """
    replay = watermark_replay(df, event_ms, order_cols, delay_ms, buckets, seen_before, boundaries)
    end = tumbling_end_ms(event_ms, window_ms)
    return (replay.withColumn("window_end_ms", end)
            .withColumn("watermark", F.col("watermark_before"))
            .withColumn("is_late", F.coalesce(F.col("window_end_ms") <= F.col("watermark"), F.lit(False)))
            .drop("max_seen_before", "max_seen", "watermark_before", "watermark_after"))
