"""A day's visitors and page views so far, beside those of the day before at the same point.

Days are those of a time zone.  Where clocks change they last 23 or 25 hours,
and their minutes count the time since midnight, not what clocks show.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tidewater.functions.time import midnight_millis, wall_clock
from tidewater.operators.windows import MINUTE_MS, cumulative_steps
from tidewater.plans.user_logs import page_view

#: Minutes of the longest day there can be: where a zone crossed the date line, one date lasted twice as long.
LONGEST_DAY = 2 * 1440


def day_pace(logs: DataFrame, zone: str) -> DataFrame:
    """For each minute of a date in ``zone``, from the first with a record to the last of the date: totals since midnight.

    ``logs`` has ``uid``, ``event_id`` and ``action_time`` (epoch ms).  ``uv``
    and ``pv`` are visitors and page views up to the end of the minute,
    ``uv_before`` and ``pv_before`` those of the day before (0 without any).
    Only totals per minute are compared, at most ``LONGEST_DAY`` for a date.
    """
    dated = logs.withColumn("_date", wall_clock("action_time", zone).cast("date")).where("_date is not null")
    minute = F.floor((F.col("action_time") - midnight_millis("_date", zone)) / MINUTE_MS) + 1
    steps = cumulative_steps(dated, F.col("_date"), minute, LONGEST_DAY, page_view(), F.col("uid"))

    def minutes_of(date):
        return F.ceil((midnight_millis(F.date_add(date, 1), zone) - midnight_millis(date, zone)) / MINUTE_MS)

    totals = steps.where(F.col("k") <= minutes_of(F.col("period")))
    before = totals.select(F.date_add("period", 1).alias("period"), F.col("k").alias("_k"), F.col("distinct").alias("uv_before"), F.col("counted").alias("pv_before"))
    same_point = F.least(F.col("k"), minutes_of(F.date_sub("period", 1))).cast("int")
    return (totals.withColumn("_k", same_point).join(before, ["period", "_k"], "left")
            .select(F.col("period").alias("date"), F.col("k").alias("minute"), F.col("distinct").alias("uv"), F.col("counted").alias("pv"),
                    F.coalesce("uv_before", F.lit(0)).cast("bigint").alias("uv_before"), F.coalesce("pv_before", F.lit(0)).cast("bigint").alias("pv_before")))
