"""Joins: equi-joins, event-time window joins and the left-join changelog.

Equi-joins are left to Spark's planner: with adaptive execution a side whose
measured size is under the broadcast threshold is broadcast at run time,
and skewed partitions of a hot key are split (``spark.sql.adaptive.skewJoin``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from tidewater.functions.time import epoch_millis_to_ts


def window_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                left_ms: str, right_ms: str, size_ms: int) -> DataFrame:
    """Pairs with equal keys whose event times fall in the same epoch-aligned tumbling window.

    The window number is part of the equi-join key, so one hot key spreads
    over its windows.  Rows without a time or without a partner are dropped.
    Adds ``window_start`` (TIMESTAMP).
    """
    lw = left.withColumn("_lw", F.floor(F.col(left_ms) / size_ms)).where(F.col("_lw").isNotNull())
    rw = right.withColumn("_rw", F.floor(F.col(right_ms) / size_ms)).where(F.col("_rw").isNotNull())
    joined = lw.join(rw, (lw[left_key] == rw[right_key]) & (lw["_lw"] == rw["_rw"]), "inner")
    start = epoch_millis_to_ts(F.try_multiply(F.col("_lw"), F.lit(size_ms)))
    return joined.withColumn("window_start", start).drop("_lw", "_rw")


def _order(ts: str, side: int, partition: str, offset: str) -> Column:
    """Position in the merged stream: record time, logs before checks on ties, then partition and offset."""
    return F.struct(F.col(ts).alias("t"), F.lit(side).alias("side"), F.col(partition).alias("p"), F.col(offset).alias("o"))


def changelog_left_join(logs: DataFrame, checks: DataFrame) -> DataFrame:
    """The changelog of an unbounded streaming left join of logs (left) and checks (right).

    Both inputs are read as one stream in record-time order.  A left row
    emits ``+I`` joined with every right row of its key seen so far, or ``+I``
    padded with NULLs if there is none.  A right row emits ``+I`` with every
    left row of its key seen so far, preceded, for the key's first right row,
    by ``-D`` of each padded row.  NULL keys never match.

    Every (left, right) pair of a key yields exactly one ``+I``, caused by the
    later of the two; so the changelog is the inner join with a cause column,
    plus the padded rows of left rows that arrived before their key's first
    right row.  Applying it gives the left join.

    ``logs`` has log_partition, log_offset, log_ts, uid, ...; ``checks`` has
    check_partition, check_offset, check_ts, check_uid, ....
    """
    lo = logs.withColumn("_lo", _order("log_ts", 0, "log_partition", "log_offset"))
    co = checks.withColumn("_co", _order("check_ts", 1, "check_partition", "check_offset"))
    log_cols = ["log_partition", "log_offset", "uid", "event_id", "action_time"]
    check_cols = ["check_partition", "check_offset", "face_status", "ts"]

    pairs = lo.join(co, lo["uid"] == co["check_uid"], "inner")
    log_later = pairs["_co"] < pairs["_lo"]
    joined_rows = pairs.select(
        F.lit("+I").alias("op"),
        F.when(log_later, "log").otherwise("check").alias("cause"),
        F.when(log_later, F.col("log_partition")).otherwise(F.col("check_partition")).alias("cause_partition"),
        F.when(log_later, F.col("log_offset")).otherwise(F.col("check_offset")).alias("cause_offset"),
        *log_cols, *check_cols)

    first_check = (co.where(F.col("check_uid").isNotNull()).groupBy("check_uid")
                   .agg(F.min("_co").alias("_first")))
    with_first = lo.join(first_check, lo["uid"] == first_check["check_uid"], "left")
    before_first = F.col("_first").isNull() | (F.col("_first") > F.col("_lo"))
    nulls = [F.lit(None).cast("int").alias("check_partition"), F.lit(None).cast("bigint").alias("check_offset"),
             F.lit(None).cast("int").alias("face_status"), F.lit(None).cast("bigint").alias("ts")]
    padded = with_first.where(before_first).select(
        F.lit("+I").alias("op"), F.lit("log").alias("cause"),
        F.col("log_partition").alias("cause_partition"), F.col("log_offset").alias("cause_offset"),
        *log_cols, *nulls)
    retracted = with_first.where(F.col("_first").isNotNull() & (F.col("_first") > F.col("_lo"))).select(
        F.lit("-D").alias("op"), F.lit("check").alias("cause"),
        F.col("_first.p").alias("cause_partition"), F.col("_first.o").alias("cause_offset"),
        *log_cols, *nulls)
    return joined_rows.unionByName(padded).unionByName(retracted)
