"""Water-level sensor jobs over ``id,ts,vc`` lines (``sensor_lines``).

``ts`` is the device's reading time (epoch ms); ``arrival_ts`` is when the
line arrived (processing time).  Processing-time windows use ``arrival_ts``,
which makes them reproducible; :func:`sensor_windows_wall_clock` stamps the
machine's clock instead.  Ids compare exactly; repeated lines count again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidewater.operators.decode import decode_sensor_lines
from tidewater.operators.ordered import changelog_of_running
from tidewater.operators.windows import gap_sessions, hopping_from_steps, tumbling
from tidewater.sources.tables import read_table

WINDOW = "10 seconds"
SESSION_GAP_US = 5_000_000


def readings(spark: SparkSession, folder: str) -> DataFrame:
    return decode_sensor_lines(read_table(spark, folder, "sensor_lines")).valid


def decode_sensor_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Typed (seq, arrival_ts, id, ts, vc) readings of the lines that parse."""
    return readings(spark, folder)


def sensor_group_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Grouped sum of the water level per sensor (the final state of the updating result)."""
    return readings(spark, folder).groupBy("id").agg(F.sum(F.col("vc").cast("bigint")).alias("vc_sum"))


def sensor_sum_changelog(spark: SparkSession, folder: str) -> DataFrame:
    """The per-sensor level sum as +I / -U / +U changelog rows, one set per reading."""
    r = readings(spark, folder).select("seq", "id", F.col("vc").cast("bigint").alias("vc"))
    arrivals = read_table(spark, folder, "sensor_lines")
    return changelog_of_running(r, ["id"], ["seq"], "vc", "vc_sum", boundaries=arrivals)


def filter_project_sensors(spark: SparkSession, folder: str) -> DataFrame:
    """Readings whose ts is greater than 2, projected to seq, id, ts, vc."""
    return readings(spark, folder).where(F.col("ts") > 2).select("seq", "id", "ts", "vc")


def window_reduce(r: DataFrame, time_col: str = "arrival_ts") -> DataFrame:
    """Per sensor and 10-second window: the last-arrived reading time and the level sum."""
    out = tumbling(r, time_col, WINDOW, ["id"], [
        F.max_by("ts", "seq").alias("ts"), F.sum(F.col("vc").cast("bigint")).alias("vc")], ntz=False)
    return out.select("id", "window_start", "window_end", "ts", "vc")


def sensor_window_reduce(spark: SparkSession, folder: str) -> DataFrame:
    """Processing-time window (on arrival time): last-arrived ts and summed vc per sensor."""
    return window_reduce(readings(spark, folder))


def sensor_window_aggregate(spark: SparkSession, folder: str) -> DataFrame:
    """Processing-time window: the summed level rendered as text."""
    out = tumbling(readings(spark, folder), "arrival_ts", WINDOW, ["id"],
                   [F.sum(F.col("vc").cast("bigint")).cast("string").alias("vc_sum")], ntz=False)
    return out.select("id", "window_start", "window_end", "vc_sum")


def sensor_window_collect(spark: SparkSession, folder: str) -> DataFrame:
    """Processing-time window: formatted bounds, reading count and every reading in arrival order."""
    out = tumbling(readings(spark, folder), "arrival_ts", WINDOW, ["id"], [
        F.count(F.lit(1)).alias("count"),
        F.sort_array(F.collect_list(F.struct("seq", "ts", "vc"))).alias("readings")], ntz=False)
    fmt = "yyyy-MM-dd HH:mm:ss.SSS"
    return out.select("id", F.date_format("window_start", fmt).alias("window_start"),
                      F.date_format("window_end", fmt).alias("window_end"), "count", "readings")


def sensor_sliding_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor, counts and level sums over 10-second event-time windows every 2 seconds."""
    r = readings(spark, folder)
    out = hopping_from_steps(r, "ts", 2_000, 10_000, ["id"],
                             {"readings": F.lit(1).cast("bigint"), "vc_sum": F.col("vc").cast("bigint")}, ntz=False)
    return out.select("id", "window_start", "window_end",
                      F.col("readings").cast("bigint").alias("readings"), F.col("vc_sum").cast("bigint").alias("vc_sum"))


def sensor_session_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor, bursts of readings separated by more than 5 seconds of silence in arrival time."""
    r = readings(spark, folder)
    s = gap_sessions(r, ["id"], F.unix_micros("arrival_ts"), SESSION_GAP_US, {
        "readings": (F.lit(1), "sum"), "vc_sum": (F.col("vc").cast("bigint"), "sum")})
    return s.select("id", F.timestamp_micros("session_first").alias("session_start"),
                    F.timestamp_micros(F.col("session_last") + SESSION_GAP_US).alias("session_end"),
                    "readings", "vc_sum")


def sensor_window_all(spark: SparkSession, folder: str) -> DataFrame:
    """Per 10-second processing-time window over all sensors: readings, distinct sensors and level sum."""
    return tumbling(readings(spark, folder), "arrival_ts", WINDOW, [], [
        F.count(F.lit(1)).alias("readings"), F.count_distinct("id").alias("sensors"),
        F.sum(F.col("vc").cast("bigint")).alias("vc_sum")], ntz=False)


def sensor_windows_wall_clock(spark: SparkSession, folder: str) -> DataFrame:
    """The window-reduce job on the machine's clock: each reading is stamped when processed.

    This is processing time as a live job sees it; results depend on when
    the job runs, so they are not reproducible (use arrival times for that).
    """
    stamped = readings(spark, folder).withColumn("processed_at", F.current_timestamp())
    return window_reduce(stamped, "processed_at")


# Oracles: the sensor line rule restated with DuckDB's split.
DECODED_SENSOR_SQL = """
sensor_parts AS (
  SELECT seq, arrival_ts, string_split(line, ',') AS p FROM sensor_lines
), sensors AS (
  SELECT seq, arrival_ts, p[1] AS id, CAST(p[2] AS BIGINT) AS ts, CAST(p[3] AS INTEGER) AS vc
  FROM sensor_parts
  WHERE len(p) >= 3 AND regexp_full_match(p[2], '[+-]?[0-9]+') AND regexp_full_match(p[3], '[+-]?[0-9]+')
    AND TRY_CAST(p[2] AS BIGINT) IS NOT NULL AND TRY_CAST(p[3] AS INTEGER) IS NOT NULL
)"""

DECODE_SENSOR_CSV_SQL = "WITH" + DECODED_SENSOR_SQL + "\nSELECT seq, arrival_ts, id, ts, vc FROM sensors\n"

SENSOR_GROUP_SUM_SQL = "WITH" + DECODED_SENSOR_SQL + """
SELECT id, CAST(sum(vc) AS BIGINT) AS vc_sum FROM sensors GROUP BY id
"""

SENSOR_SUM_CHANGELOG_SQL = "WITH" + DECODED_SENSOR_SQL + """, running AS (
  SELECT seq, id, vc,
         CAST(sum(vc) OVER (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS new_sum,
         row_number() OVER (PARTITION BY id ORDER BY seq) AS nth
  FROM sensors
)
SELECT seq, '+I' AS op, id, new_sum AS vc_sum FROM running WHERE nth = 1
UNION ALL SELECT seq, '-U', id, new_sum - vc FROM running WHERE nth > 1 AND vc <> 0
UNION ALL SELECT seq, '+U', id, new_sum FROM running WHERE nth > 1 AND vc <> 0
"""

FILTER_PROJECT_SENSORS_SQL = "WITH" + DECODED_SENSOR_SQL + "\nSELECT seq, id, ts, vc FROM sensors WHERE ts > 2\n"

SENSOR_WINDOW_REDUCE_SQL = "WITH" + DECODED_SENSOR_SQL + """
SELECT id, time_bucket(INTERVAL 10 SECOND, arrival_ts) AS window_start,
       time_bucket(INTERVAL 10 SECOND, arrival_ts) + INTERVAL 10 SECOND AS window_end,
       arg_max(ts, seq) AS ts, CAST(sum(vc) AS BIGINT) AS vc
FROM sensors GROUP BY 1, 2, 3
"""

SENSOR_WINDOW_AGGREGATE_SQL = "WITH" + DECODED_SENSOR_SQL + """
SELECT id, time_bucket(INTERVAL 10 SECOND, arrival_ts) AS window_start,
       time_bucket(INTERVAL 10 SECOND, arrival_ts) + INTERVAL 10 SECOND AS window_end,
       CAST(CAST(sum(vc) AS BIGINT) AS VARCHAR) AS vc_sum
FROM sensors GROUP BY 1, 2, 3
"""

SENSOR_WINDOW_ALL_SQL = "WITH" + DECODED_SENSOR_SQL + """
SELECT time_bucket(INTERVAL 10 SECOND, arrival_ts) AS window_start,
       time_bucket(INTERVAL 10 SECOND, arrival_ts) + INTERVAL 10 SECOND AS window_end,
       CAST(count(*) AS BIGINT) AS readings, CAST(count(DISTINCT id) AS BIGINT) AS sensors,
       CAST(sum(vc) AS BIGINT) AS vc_sum
FROM sensors GROUP BY 1, 2
"""

SENSOR_SLIDING_WINDOWS_SQL = "WITH" + DECODED_SENSOR_SQL + """, starts AS (
  SELECT id, vc, unnest(range(ts // 2000 - 4, ts // 2000 + 1)) AS s FROM sensors
)
SELECT id, make_timestamptz(s * 2000 * 1000) AS window_start, make_timestamptz((s * 2000 + 10000) * 1000) AS window_end,
       CAST(count(*) AS BIGINT) AS readings, CAST(sum(vc) AS BIGINT) AS vc_sum
FROM starts GROUP BY id, s
"""

SENSOR_SESSION_WINDOWS_SQL = "WITH" + DECODED_SENSOR_SQL + """, gaps AS (
  SELECT id, arrival_ts, vc,
         CASE WHEN epoch_us(arrival_ts) - epoch_us(lag(arrival_ts) OVER (PARTITION BY id ORDER BY arrival_ts)) <= 5000000
              THEN 0 ELSE 1 END AS new_session
  FROM sensors
), numbered AS (
  SELECT *, sum(new_session) OVER (PARTITION BY id ORDER BY arrival_ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS n
  FROM gaps
)
SELECT id, min(arrival_ts) AS session_start, max(arrival_ts) + INTERVAL 5 SECOND AS session_end,
       CAST(count(*) AS BIGINT) AS readings, CAST(sum(vc) AS BIGINT) AS vc_sum
FROM numbered GROUP BY id, n
"""
