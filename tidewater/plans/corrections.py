"""Nightly repair of the live traffic dashboard.

The live dashboard drops records that come after their window closed.  The
repair finds the windows whose figures change once these count, and swaps only
those in the dashboard table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidewater.plans.traffic import traffic_dashboard, traffic_dashboard_batch
from tidewater.session import checkpoint_root

FIGURES = ["pv_amt", "uv_amt", "ses_amt"]
LIVE = ["live_pv", "live_uv", "live_ses"]


def corrections(live: DataFrame, true: DataFrame) -> DataFrame:
    """The windows of ``true`` that ``live`` lacks or shows with other figures, with both figures."""
    old = live.select("window_start", *[F.col(f).alias(name) for f, name in zip(FIGURES, LIVE)])
    same = F.lit(True)
    for figure, name in zip(FIGURES, LIVE):
        same &= F.col(figure).eqNullSafe(F.col(name))
    return true.join(old, "window_start", "left").where(~same).select("window_start", "window_end", *LIVE, *FIGURES)


def traffic_dashboard_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """The windows to repair after a night's late records."""
    return corrections(traffic_dashboard(spark, folder), traffic_dashboard_batch(spark, folder))


def write_dashboard(windows: DataFrame, path: str) -> None:
    """Write a dashboard table that can be repaired: one partition per day of ``window_start``."""
    windows.withColumn("day", F.to_date("window_start")).write.partitionBy("day").parquet(path)


def repair_dashboard(spark: SparkSession, path: str, changed: DataFrame) -> None:
    """Put the true figures of ``changed`` (see :func:`corrections`) into the table at ``path``.

    Only days with a changed window are written anew, from a staged copy, so a
    repair that was broken off can be run again, and a second one changes nothing.
    """
    staged = f"{checkpoint_root(spark)}/repair-{uuid.uuid4().hex}"
    new = changed.select("window_start", "window_end", *FIGURES, F.to_date("window_start").alias("day"))
    kept = spark.read.parquet(path).join(new.select("day").distinct(), "day", "left_semi").join(new.select("window_start"), "window_start", "left_anti")
    kept.select(*new.columns).unionByName(new).write.parquet(staged)
    (spark.read.parquet(staged).repartition("day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day").parquet(path))
