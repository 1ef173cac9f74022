"""Reports across users and days: retention, conversion, a local-day traffic report, and face status at each event.

Each report has a core that takes decoded rows, and a job that reads them from
the landed tables.  Days are UTC unless a time zone is given.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from tidewater.functions.time import wall_clock
from tidewater.operators.ordered import Running, prefix_aggregate
from tidewater.plans.behavior import FIRST_SECOND, LAST_SECOND, behavior_etl
from tidewater.plans.traffic import PAGE_LOAD, valid_traffic
from tidewater.plans.user_logs import join_sides

DAY_MS = 86_400_000
LOCAL_ZONE = "America/St_Johns"


def utc_day(millis: str) -> Column:
    """The UTC date of epoch milliseconds."""
    return F.date_add(F.lit("1970-01-01").cast("date"), F.expr(f"int(({millis} - pmod({millis}, {DAY_MS})) div {DAY_MS})"))


def in_calendar(millis: str) -> Column:
    """Whether epoch milliseconds lie in the years 1 to 9999 (UTC)."""
    return F.col(millis).between(FIRST_SECOND * 1000, LAST_SECOND * 1000 + 999)


def retention(visits: DataFrame) -> DataFrame:
    """Users per day of first visit and days since then, from ``user_id`` and ``event_time`` (epoch ms).

    Rows without either, or dated outside the years 1 to 9999, take no part.
    """
    days = (visits.where(F.col("user_id").isNotNull() & in_calendar("event_time"))
            .select("user_id", F.when(in_calendar("event_time"), utc_day("event_time")).alias("day")).distinct())
    # One row per user and day, however many visits there were.
    cohort = F.min("day").over(Window.partitionBy("user_id"))
    return (days.select(cohort.alias("cohort"), "day").withColumn("days_later", F.date_diff("day", "cohort"))
            .groupBy("cohort", "days_later").agg(F.count(F.lit(1)).alias("users")))


def visitor_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Of the users first seen on a day, how many came back so many days later."""
    return retention(valid_traffic(spark, folder).select("user_id", "event_time"))


def funnel(actions: DataFrame) -> DataFrame:
    """Users who viewed, then carted, then bought, per category and day of first view.

    ``actions`` has ``userId``, ``categoryId``, ``behavior`` and ``timestamp``
    (epoch seconds).  Each step is the earliest at or after the one before.
    Steps are found by aggregates and joins, not by sorting a user's rows, so
    one user may hold any share of them.  NULL categories are one category.
    """
    rows = actions.select("userId", F.struct("categoryId").alias("_category"), "behavior", "timestamp")
    keys = ["userId", "_category"]

    def first_after(reached: DataFrame, behavior: str, after: str, name: str) -> DataFrame:
        return (rows.where(F.col("behavior") == behavior).join(reached, keys).where(F.col("timestamp") >= F.col(after))
                .groupBy(*keys).agg(F.min("timestamp").alias(name)))

    views = rows.where("behavior = 'pv'").groupBy(*keys).agg(F.min("timestamp").alias("_view"))
    carts = first_after(views, "cart", "_view", "_cart")
    purchases = first_after(carts, "buy", "_cart", "_buy")
    return (views.join(carts, keys, "left").join(purchases, keys, "left")
            .groupBy(F.to_date(F.timestamp_seconds("_view")).alias("view_date"), F.col("_category.categoryId").alias("categoryId"))
            .agg(F.count(F.lit(1)).alias("viewed"), F.count("_cart").alias("carted"), F.count("_buy").alias("bought")))


def category_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Conversion per category and day of first view, over the rows that the ingest appends."""
    return funnel(behavior_etl(spark, folder))


def local_day_report(records: DataFrame, zone: str) -> DataFrame:
    """Traffic per calendar day of ``zone``, from ``event_time`` (epoch ms), ``event_id``, ``user_id`` and ``session_id``.

    Each record states up to three facts (its hour, its user, its session).
    These are aggregated together, so the input is read and shuffled once.
    ``new_visitors`` are users whose earliest record falls on the day;
    ``peak_hour`` has the most page loads, the earlier hour on ties.
    """
    facts = (records.withColumn("_local", wall_clock("event_time", zone)).where("_local is not null")
             .select(F.to_date("_local").alias("date"), "event_time", (F.col("event_id") == PAGE_LOAD).cast("int").alias("_load"),
                     F.explode(F.array(*[F.struct(F.lit(kind).alias("kind"), value.cast("string").alias("of")) for kind, value in (
                         ("hour", F.hour("_local")), ("user", F.col("user_id")), ("session", F.col("session_id")))])).alias("_fact"))
             .where("_fact.of is not null")
             .groupBy("date", "_fact.kind", "_fact.of").agg(F.sum("_load").alias("_loads"), F.min("event_time").alias("_first")))
    # At most one row per day for each hour, user or session.
    nth = F.row_number().over(Window.partitionBy("kind", "of").orderBy("_first"))
    hour = F.when((F.col("kind") == "hour") & (F.col("_loads") > 0), F.struct("_loads", (-F.col("of").try_cast("int")).alias("h")))
    return (facts.withColumn("_nth", nth).groupBy("date").agg(
        F.coalesce(F.sum(F.when(F.col("kind") == "hour", F.col("_loads"))), F.lit(0)).alias("page_loads"),
        F.count_if(F.col("kind") == "user").alias("visitors"),
        F.count_if((F.col("kind") == "user") & (F.col("_nth") == 1)).alias("new_visitors"),
        F.count_if(F.col("kind") == "session").alias("sessions"),
        (-F.max(hour)["h"]).alias("peak_hour")))


def traffic_day_report_local(spark: SparkSession, folder: str, zone: str = LOCAL_ZONE) -> DataFrame:
    """Page loads, visitors, new visitors, sessions and peak hour per calendar day of a time zone."""
    return local_day_report(valid_traffic(spark, folder), zone)


def status_at_event(logs: DataFrame, checks: DataFrame) -> DataFrame:
    """Each log row with the latest face check of its user at or before its ``action_time``.

    Inputs are the sides that :func:`tidewater.plans.user_logs.join_sides`
    returns.  Among checks of equal time the last to arrive counts.  Both are
    read as one ordered sequence per user with a running maximum, so a log
    never meets more than one check.  Without such a check, user or time the
    two columns are NULL.
    """
    checks = checks.where("check_uid is not null and face_status is not null and ts is not null")
    seen = F.struct("ts", "check_ts", "check_partition", "check_offset", "face_status")
    merged = (logs.select("uid", F.col("action_time").alias("_at"), F.lit(1).alias("_side"), "log_partition", "log_offset", "event_id")
              .unionByName(checks.select(F.col("check_uid").alias("uid"), F.col("ts").alias("_at"), F.lit(0).alias("_side"),
                                         F.col("check_partition").alias("log_partition"), F.col("check_offset").alias("log_offset"),
                                         seen.alias("_seen")), allowMissingColumns=True))
    known = prefix_aggregate(merged, ["uid"], ["_at", "_side", "log_partition", "log_offset"], [Running("_known", F.col("_seen"), "max")])
    usable = F.col("uid").isNotNull() & F.col("_at").isNotNull()
    return known.where("_side = 1").select(
        F.col("log_partition").alias("kafka_partition"), F.col("log_offset").alias("kafka_offset"), "uid", "event_id",
        F.col("_at").alias("action_time"), F.when(usable, F.col("_known.face_status")).alias("face_status"),
        F.when(usable, F.col("_known.ts")).alias("check_ts"))


def user_logs_face_status(spark: SparkSession, folder: str) -> DataFrame:
    """Each user-log event with the face status last known for its user at that moment."""
    return status_at_event(*join_sides(spark, folder))
