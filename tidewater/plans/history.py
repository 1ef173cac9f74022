"""History of face statuses: for each user, the periods in which a status held.

The history is a table that every further load of checks extends and corrects.
A load's checks are added to those known before, and the periods of the user
groups it touches are worked out anew and replaced.  A late check may therefore
split a known period, and a load that is repeated changes nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidewater.operators.decode import decode_face_check_records
from tidewater.operators.ordered import Running, prefix_aggregate
from tidewater.session import checkpoint_root
from tidewater.sources.tables import read_table

#: User groups of a history table; a load replaces whole groups.
USER_GROUPS = 64
PERIODS_SCHEMA = "uid bigint, valid_from bigint, face_status int, valid_to bigint, user_group int"


def status_periods(checks: DataFrame) -> DataFrame:
    """Periods (``uid``, ``valid_from``, ``face_status``, ``valid_to``) from checks with ``uid``, ``ts``, ``face_status`` and ``arrival``.

    Of checks at the same time the one with the largest ``arrival`` counts.
    A check begins a period if the one before it had another status; a period
    ends where the next begins.  Both neighbours are found by running
    aggregates, so the checks of a busy user are spread over tasks.
    """
    decided = checks.groupBy("uid", "ts").agg(F.max_by("face_status", "arrival").alias("face_status"))
    before = prefix_aggregate(decided, ["uid"], ["ts"], [Running("_before", F.struct("ts", "face_status"), "max", inclusive=False)], boundaries=checks)
    begins = before.where(~F.col("_before.face_status").eqNullSafe(F.col("face_status"))).drop("_before")
    # The complement falls as the time rises, and exists for every number.
    backwards = F.bitwise_not("ts").alias("_back")
    ends = prefix_aggregate(begins.select("*", backwards), ["uid"], ["_back"], [Running("valid_to", F.col("ts"), "min", inclusive=False)],
                            boundaries=checks.select(backwards))
    return ends.select("uid", F.col("ts").alias("valid_from"), "face_status", "valid_to")


def extend_history(checks: DataFrame, table: str) -> None:
    """Take a load of checks (see :func:`status_periods`) into the history kept in the folder ``table``."""
    spark = checks.sparkSession
    group = F.pmod(F.xxhash64("uid"), F.lit(USER_GROUPS)).cast("int")
    load = f"{table}/checks/{uuid.uuid4().hex}"
    checks.withColumn("user_group", group).write.parquet(load)
    known = spark.read.schema(spark.read.parquet(load).schema).option("recursiveFileLookup", "true").parquet(f"{table}/checks")
    touched = [r.user_group for r in spark.read.parquet(load).select("user_group").distinct().collect()]
    if touched:
        periods = status_periods(known.where(F.col("user_group").isin(touched)))
        (periods.withColumn("user_group", group).repartition("user_group").write.partitionBy("user_group").mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").parquet(f"{table}/periods"))


def read_history(spark: SparkSession, table: str) -> DataFrame:
    """The periods of all users as of the last load."""
    return spark.read.schema(PERIODS_SCHEMA).parquet(f"{table}/periods").drop("user_group")


def usable_checks(spark: SparkSession, folder: str) -> DataFrame:
    """The landed checks that name a user, a status and a time."""
    valid = decode_face_check_records(read_table(spark, folder, "face_checks"), keep=("kafka_ts",)).valid
    return (valid.where("uid is not null and face_status is not null and ts is not null")
            .select("uid", "ts", "face_status", F.struct("kafka_ts", "kafka_partition", "kafka_offset").alias("arrival")))


def face_status_history(spark: SparkSession, folder: str, loads: int = 2) -> DataFrame:
    """The history after all landed checks, taken in by several loads whose times overlap."""
    table, checks = f"{checkpoint_root(spark)}/status-history-{uuid.uuid4().hex}", usable_checks(spark, folder)
    checks.limit(0).withColumn("user_group", F.lit(0)).select("uid", F.col("ts").alias("valid_from"), "face_status", F.col("ts").alias("valid_to")).write.parquet(f"{table}/periods")
    for number in range(loads):
        extend_history(checks.where(F.pmod(F.col("arrival.kafka_offset"), F.lit(loads)) == number), table)
    return read_history(spark, table)
