"""Shopping reports over the rows that the behaviour ingest appends: items in demand and carts left behind."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tidewater.plans.behavior import LAST_SECOND, behavior_etl

STEP_SECONDS = 300
WINDOW_STEPS = 12
BOARD_SIZE = 10
PATIENCE_SECONDS = 86_400


def most_viewed(actions: DataFrame, size: int = BOARD_SIZE) -> DataFrame:
    """The ``size`` items viewed most in each hour that ends at a multiple of five minutes.

    ``actions`` has ``itemId``, ``behavior`` and ``timestamp`` (epoch seconds).
    Views are counted per item and five minutes first; only these counts are
    copied into the twelve windows that hold them.  Ties go to the smaller id.
    """
    views = actions.where("behavior = 'pv' and itemId is not null and timestamp is not null")
    steps = (views.groupBy("itemId", (F.col("timestamp") - F.pmod("timestamp", F.lit(STEP_SECONDS))).alias("_start"))
             .agg(F.count(F.lit(1)).alias("_views")))
    ends = F.explode(F.transform(F.sequence(F.lit(1), F.lit(WINDOW_STEPS)), lambda k: F.col("_start") + k * STEP_SECONDS))
    windows = (steps.select("itemId", "_views", ends.alias("_end")).where(F.col("_end") <= LAST_SECOND)
               .groupBy("_end", "itemId").agg(F.sum("_views").alias("views")))
    # Spark keeps only each task's best rows of a window before it shuffles them for the rank.
    best = Window.partitionBy("_end").orderBy(F.desc("views"), "itemId")
    return (windows.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= size)
            .select(F.timestamp_seconds("_end").cast("timestamp_ntz").alias("window_end"), "rank", "itemId", "views"))


def hot_items(spark: SparkSession, folder: str) -> DataFrame:
    """Every five minutes, the ten items viewed most in the past hour."""
    return most_viewed(behavior_etl(spark, folder))


def left_in_cart(actions: DataFrame, patience: int = PATIENCE_SECONDS) -> DataFrame:
    """Items put in a cart (``userId``, ``itemId``, ``timestamp``) and not bought within ``patience`` seconds.

    Time is cut into spans of that length.  A purchase that settles an adding
    lies in the same span, no earlier, or in the next one, not too late.  So the
    last purchase of the one and the first of the other decide, and no task
    sorts the actions of a busy user.  Additions whose time is not yet up at the
    end of the input are left out.
    """
    span = F.floor(F.col("timestamp") / patience)
    keys = ["userId", "itemId", "_span"]
    known = actions.where("itemId is not null and timestamp is not null").withColumn("_span", span)
    bought = known.where("behavior = 'buy'").groupBy(*keys).agg(F.min("timestamp").alias("_first"), F.max("timestamp").alias("_last"))
    settling = (bought.select("userId", "itemId", "_span", "_last", F.lit(None).cast("bigint").alias("_next"))
                .unionByName(bought.select("userId", "itemId", (F.col("_span") - 1).alias("_span"),
                                           F.lit(None).cast("bigint").alias("_last"), F.col("_first").alias("_next")))
                .groupBy(*keys).agg(F.max("_last").alias("_last"), F.max("_next").alias("_next")))
    end = actions.agg(F.max("timestamp").alias("_end"))
    settled = (F.col("_last") >= F.col("timestamp")) | (F.col("_next") <= F.col("timestamp") + patience)
    return (known.where("behavior = 'cart'").select(*keys, "timestamp").distinct()
            .join(settling, keys, "left").where(~F.coalesce(settled, F.lit(False)))
            .join(F.broadcast(end), F.col("_end") > F.col("timestamp") + patience)
            .select("userId", "itemId", "timestamp"))


def abandoned_carts(spark: SparkSession, folder: str) -> DataFrame:
    """Items that a user put in the cart but did not buy within 24 hours."""
    return left_in_cart(behavior_etl(spark, folder))


# References over a view ``appended`` with the ingest's rows.
HOT_ITEMS_SQL = """
WITH ends AS (
  SELECT itemId, unnest(range(1, 13)) * 300 + timestamp - ((timestamp % 300) + 300) % 300 AS e
  FROM appended WHERE behavior = 'pv' AND itemId IS NOT NULL
), counts AS (
  SELECT e, itemId, count(*) AS views FROM ends WHERE e <= 253402300799 GROUP BY e, itemId
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY e ORDER BY views DESC, itemId) AS rank FROM counts
)
SELECT make_timestamp(e * 1000000) AS window_end, CAST(rank AS INTEGER) AS rank, itemId, views FROM ranked WHERE rank <= 10
"""

ABANDONED_CARTS_SQL = """
SELECT DISTINCT userId, itemId, timestamp FROM appended c
WHERE behavior = 'cart' AND itemId IS NOT NULL AND (SELECT max(timestamp) FROM appended) > timestamp + 86400
  AND NOT EXISTS (SELECT 1 FROM appended b WHERE b.behavior = 'buy' AND b.userId = c.userId AND b.itemId = c.itemId
                  AND b.timestamp BETWEEN c.timestamp AND c.timestamp + 86400)
"""
