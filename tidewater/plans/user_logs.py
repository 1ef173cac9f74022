"""Visitor metrics and joins over the ``user_logs`` and ``face_checks`` topics.

User-log values are JSON ``{uid, event_id, properties: {url, ref}, action_time}``
(epoch ms); a record is valid for the metrics when it parses and
``action_time`` is present.  Page views count ``event_id`` equal to
``'page_load'`` exactly; unique visitors count distinct non-NULL ``uid``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tidewater.functions.time import epoch_millis_to_ts
from tidewater.operators.decode import decode_face_check_records, decode_user_log_records
from tidewater.operators.joins import changelog_left_join, window_join
from tidewater.operators.lateness import tag_late
from tidewater.operators.windows import MINUTE_MS, DAY_MS, cumulative_steps, hopping_from_steps, step_of, tumbling
from tidewater.sources.tables import read_table

PAGE_LOAD = "page_load"
ARRIVAL_ORDER = ["kafka_ts", "kafka_partition", "kafka_offset"]
STEPS_PER_DAY = DAY_MS // MINUTE_MS
LOG_COLUMNS = ["log_partition", "log_offset", "uid", "event_id", "action_time"]
CHECK_COLUMNS = ["check_partition", "check_offset", "face_status", "ts"]


def user_log_topic(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "user_logs")


def decode_user_log_json(spark: SparkSession, folder: str) -> DataFrame:
    """The typed user-log table: one row per record whose value parses."""
    return decode_user_log_records(user_log_topic(spark, folder)).valid


def decode_face_check_json(spark: SparkSession, folder: str) -> DataFrame:
    """The typed face-check table: one row per record whose value parses."""
    return decode_face_check_records(read_table(spark, folder, "face_checks")).valid


def valid_logs(spark: SparkSession, folder: str, keep: tuple[str, ...] = ()) -> DataFrame:
    return decode_user_log_records(user_log_topic(spark, folder), keep).valid.where(F.col("action_time").isNotNull())


def page_view() -> Column:
    return F.when(F.col("event_id") == PAGE_LOAD, 1).otherwise(0)


def uv_pv_minute(spark: SparkSession, folder: str) -> DataFrame:
    """Unique visitors and page views per one-minute window, every valid record counted."""
    return tumbling(valid_logs(spark, folder), "action_time", "1 minute", [], [
        F.count_distinct("uid").alias("uv"), F.count_if(F.col("event_id") == PAGE_LOAD).alias("pv")])


def uv_pv_minute_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The per-minute job as the stream runs it: zero-delay watermark, late records dropped.

    Deterministic replay: the watermark advances after every record in Kafka
    arrival order; a record whose window has closed is dropped.
    """
    tagged = tag_late(valid_logs(spark, folder, keep=("kafka_ts",)), "action_time", ARRIVAL_ORDER, MINUTE_MS, 0,
                      boundaries=read_table(spark, folder, "user_logs"))
    return tumbling(tagged.where(~F.col("is_late")), "action_time", "1 minute", [], [
        F.count_distinct("uid").alias("uv"), F.count_if(F.col("event_id") == PAGE_LOAD).alias("pv")])


def url_hop_uv_pv(spark: SparkSession, folder: str) -> DataFrame:
    """Visitors and page views per URL over 5-minute windows advancing every minute.

    Rows are aggregated per (url, minute) first; only those aggregates and
    the distinct (url, minute, uid) rows are spread over the five windows.
    """
    logs = valid_logs(spark, folder).withColumn("url", F.col("properties")["url"])
    out = hopping_from_steps(logs, "action_time", MINUTE_MS, 5 * MINUTE_MS, ["url"],
                             {"pv": page_view().cast("bigint")}, {"uv": F.col("uid")})
    return out.select("window_start", "window_end", "url", "uv", F.col("pv").cast("bigint").alias("pv"))


def _cumulative_output(steps: DataFrame, uv_name: str = "uv") -> DataFrame:
    start = epoch_millis_to_ts(F.try_multiply(F.col("period"), F.lit(DAY_MS)))
    end = epoch_millis_to_ts(F.try_add(F.try_multiply(F.col("period"), F.lit(DAY_MS)), F.col("k") * MINUTE_MS))
    return steps.select(start.cast("timestamp_ntz").alias("window_start"), end.cast("timestamp_ntz").alias("window_end"),
                        F.col("distinct").alias(uv_name), F.col("counted").alias("pv"))


def day_cumulative_uv_pv(spark: SparkSession, folder: str) -> DataFrame:
    """Day-to-date visitors and page views per minute step (windows from UTC midnight)."""
    logs = valid_logs(spark, folder)
    day, step = step_of("action_time", DAY_MS, MINUTE_MS)
    steps = cumulative_steps(logs, day, step, STEPS_PER_DAY, page_view(), F.col("uid"))
    return _cumulative_output(steps).select("window_start", "window_end", "uv", "pv")


def day_cumulative_uv_pv_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Day-to-date steps as the stream emits them: a step is final once the watermark passes its end.

    A record counts only in steps of its day that end after both its time
    and the watermark in force when it arrived, so late records count only
    in later steps and emitted steps never change.
    """
    tagged = tag_late(valid_logs(spark, folder, keep=("kafka_ts",)), "action_time", ARRIVAL_ORDER, MINUTE_MS, 0,
                      boundaries=read_table(spark, folder, "user_logs"))
    day, step = step_of("action_time", DAY_MS, MINUTE_MS)
    # Exact (decimal) and clamped to 0..steps+1 before narrowing: a step past the day counts nowhere.
    after_watermark = F.when(F.col("watermark").isNotNull(), F.greatest(F.least(F.floor((F.col("watermark").cast("decimal(38,0)") - day.cast("decimal(38,0)") * DAY_MS) / MINUTE_MS) + 1,
                                         F.lit(STEPS_PER_DAY + 1)), F.lit(0))).cast("int")
    first = F.greatest(step, after_watermark)
    steps = cumulative_steps(tagged, day, first, STEPS_PER_DAY, page_view(), F.col("uid"))
    return _cumulative_output(steps).select("window_start", "window_end", "uv", "pv")


# Sketch precision: 2^14 registers, about 0.8% relative standard error.
HLL_LG_K = 14


def approx_cumulative_uv(spark: SparkSession, folder: str) -> DataFrame:
    """Day-to-date page views (exact) and visitors (HyperLogLog estimate) per minute step.

    One sketch per (day, minute) is built, then sketches are unioned along
    the day with a running window, so no per-day set of users is kept.
    """
    from pyspark.sql import Window

    logs = valid_logs(spark, folder)
    day, step = step_of("action_time", DAY_MS, MINUTE_MS)
    exact = cumulative_steps(logs, day, step, STEPS_PER_DAY, page_view(), None)
    sketches = (logs.where(F.col("uid").isNotNull()).groupBy(day.alias("period"), step.alias("k"))
                .agg(F.hll_sketch_agg("uid", HLL_LG_K).alias("_sketch")))
    running = Window.partitionBy("period").orderBy("k").rowsBetween(Window.unboundedPreceding, 0)
    joined = exact.join(sketches, ["period", "k"], "left")
    estimated = joined.withColumn("_union", F.hll_union_agg("_sketch").over(running)).withColumn(
        "distinct", F.coalesce(F.hll_sketch_estimate("_union"), F.lit(0)).cast("bigint"))
    return _cumulative_output(estimated, "uv_approx").select("window_start", "window_end", "pv", "uv_approx")


def join_sides(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """(user-log rows, face-check rows) as join inputs, keyed by Kafka position."""
    logs = decode_user_log_records(user_log_topic(spark, folder), keep=("kafka_ts",)).valid.select(
        F.col("kafka_partition").alias("log_partition"), F.col("kafka_offset").alias("log_offset"),
        F.col("kafka_ts").alias("log_ts"), "uid", "event_id", "action_time")
    checks = decode_face_check_records(read_table(spark, folder, "face_checks"), keep=("kafka_ts",)).valid.select(
        F.col("kafka_partition").alias("check_partition"), F.col("kafka_offset").alias("check_offset"),
        F.col("kafka_ts").alias("check_ts"), F.col("uid").alias("check_uid"), "face_status", "ts")
    return logs, checks


def face_left_join(spark: SparkSession, folder: str) -> DataFrame:
    """Every user-log event with every face check of the same user; events without a check kept once."""
    logs, checks = join_sides(spark, folder)
    joined = logs.join(checks, logs["uid"] == checks["check_uid"], "left")
    return joined.select(*LOG_COLUMNS, *CHECK_COLUMNS)


def face_inner_join(spark: SparkSession, folder: str) -> DataFrame:
    """Every user-log event paired with every face check of the same user."""
    logs, checks = join_sides(spark, folder)
    joined = logs.join(checks, logs["uid"] == checks["check_uid"], "inner")
    return joined.select(*LOG_COLUMNS, *CHECK_COLUMNS)


def face_window_join(spark: SparkSession, folder: str) -> DataFrame:
    """Event and check pairs of one user in the same 100-second event-time window."""
    logs, checks = join_sides(spark, folder)
    joined = window_join(logs, checks, "uid", "check_uid", "action_time", "ts", 100_000)
    return joined.select(*LOG_COLUMNS, *CHECK_COLUMNS, "window_start")


def face_join_changelog(spark: SparkSession, folder: str) -> DataFrame:
    """The unbounded left join as the changelog a stream of both topics produces."""
    logs, checks = join_sides(spark, folder)
    return changelog_left_join(logs, checks)


# Oracles: the user-log rule restated with DuckDB's JSON functions.
VALID_LOGS_SQL = """
lj AS (
  SELECT kafka_partition, kafka_offset, kafka_ts, value,
         json_extract_string(value, '$.uid') AS u, json_extract_string(value, '$.event_id') AS event_id,
         json_extract(value, '$.properties') AS props, json_extract_string(value, '$.action_time') AS t
  FROM user_logs WHERE value IS NOT NULL AND json_valid(value) AND json_type(value) = 'OBJECT'
), logs AS (
  SELECT kafka_partition, kafka_offset, kafka_ts, CAST(u AS BIGINT) AS uid, event_id,
         CASE WHEN json_type(props) = 'OBJECT' THEN json_extract_string(props, '$.url') END AS url,
         CAST(t AS BIGINT) AS action_time
  FROM lj
  WHERE (u IS NULL OR (regexp_full_match(u, '[+-]?[0-9]+') AND TRY_CAST(u AS BIGINT) IS NOT NULL))
    AND (t IS NULL OR (regexp_full_match(t, '[+-]?[0-9]+') AND TRY_CAST(t AS BIGINT) IS NOT NULL))
    AND (props IS NULL OR json_type(props) IN ('OBJECT', 'NULL'))
)"""

UV_PV_MINUTE_SQL = "WITH" + VALID_LOGS_SQL + """
SELECT make_timestamp((action_time // 60000) * 60000 * 1000) AS window_start,
       make_timestamp((action_time // 60000 + 1) * 60000 * 1000) AS window_end,
       CAST(count(DISTINCT uid) AS BIGINT) AS uv, CAST(count(*) FILTER (WHERE event_id = 'page_load') AS BIGINT) AS pv
FROM logs WHERE action_time IS NOT NULL GROUP BY 1, 2
"""

UV_PV_MINUTE_STREAM_SQL = "WITH" + VALID_LOGS_SQL + """, tagged AS (
  SELECT *, max(action_time) OVER (ORDER BY kafka_ts, kafka_partition, kafka_offset
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wm
  FROM logs WHERE action_time IS NOT NULL
)
SELECT make_timestamp((action_time // 60000) * 60000 * 1000) AS window_start,
       make_timestamp((action_time // 60000 + 1) * 60000 * 1000) AS window_end,
       CAST(count(DISTINCT uid) AS BIGINT) AS uv, CAST(count(*) FILTER (WHERE event_id = 'page_load') AS BIGINT) AS pv
FROM tagged WHERE wm IS NULL OR (action_time // 60000 + 1) * 60000 > wm GROUP BY 1, 2
"""

URL_HOP_UV_PV_SQL = "WITH" + VALID_LOGS_SQL + """, spread AS (
  SELECT url, uid, event_id, unnest(range(action_time // 60000 - 4, action_time // 60000 + 1)) AS s
  FROM logs WHERE action_time IS NOT NULL
)
SELECT make_timestamp(s * 60000 * 1000) AS window_start, make_timestamp((s + 5) * 60000 * 1000) AS window_end, url,
       CAST(count(DISTINCT uid) AS BIGINT) AS uv, CAST(count(*) FILTER (WHERE event_id = 'page_load') AS BIGINT) AS pv
FROM spread GROUP BY s, url
"""

DAY_CUMULATIVE_UV_PV_SQL = "WITH" + VALID_LOGS_SQL + """, v AS (
  SELECT uid, event_id, action_time, action_time // 86400000 AS d FROM logs WHERE action_time IS NOT NULL
), firsts AS (
  SELECT d, min((action_time - d * 86400000) // 60000 + 1) AS k0 FROM v GROUP BY d
), grid AS (
  SELECT d, unnest(range(k0, 1441)) AS k FROM firsts
)
SELECT make_timestamp(g.d * 86400000 * 1000) AS window_start,
       make_timestamp((g.d * 86400000 + g.k * 60000) * 1000) AS window_end,
       CAST(count(DISTINCT v.uid) AS BIGINT) AS uv,
       CAST(count(v.action_time) FILTER (WHERE v.event_id = 'page_load') AS BIGINT) AS pv
FROM grid g LEFT JOIN v ON v.d = g.d AND v.action_time < g.d * 86400000 + g.k * 60000
GROUP BY g.d, g.k
"""

DAY_CUMULATIVE_UV_PV_STREAM_SQL = "WITH" + VALID_LOGS_SQL + """, tagged AS (
  SELECT uid, event_id, action_time, action_time // 86400000 AS d,
         max(action_time) OVER (ORDER BY kafka_ts, kafka_partition, kafka_offset
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wm
  FROM logs WHERE action_time IS NOT NULL
), v AS (
  SELECT *, greatest((action_time - d * 86400000) // 60000 + 1,
                     coalesce((wm - d * 86400000) // 60000 + 1, 0)) AS k_first
  FROM tagged
), firsts AS (
  SELECT d, min(k_first) AS k0 FROM v WHERE k_first <= 1440 GROUP BY d
), grid AS (
  SELECT d, unnest(range(k0, 1441)) AS k FROM firsts
)
SELECT make_timestamp(g.d * 86400000 * 1000) AS window_start,
       make_timestamp((g.d * 86400000 + g.k * 60000) * 1000) AS window_end,
       CAST(count(DISTINCT v.uid) AS BIGINT) AS uv,
       CAST(count(v.action_time) FILTER (WHERE v.event_id = 'page_load') AS BIGINT) AS pv
FROM grid g LEFT JOIN v ON v.d = g.d AND v.k_first <= g.k
GROUP BY g.d, g.k
"""

VALID_CHECKS_SQL = """
cj AS (
  SELECT kafka_partition, kafka_offset, kafka_ts, json_extract_string(value, '$.uid') AS u,
         json_extract_string(value, '$.face_status') AS f, json_extract_string(value, '$.ts') AS t
  FROM face_checks WHERE value IS NOT NULL AND json_valid(value) AND json_type(value) = 'OBJECT'
), checks AS (
  SELECT kafka_partition AS check_partition, kafka_offset AS check_offset, kafka_ts AS check_ts,
         CAST(u AS BIGINT) AS uid, CAST(f AS INTEGER) AS face_status, CAST(t AS BIGINT) AS ts
  FROM cj
  WHERE (u IS NULL OR (regexp_full_match(u, '[+-]?[0-9]+') AND TRY_CAST(u AS BIGINT) IS NOT NULL))
    AND (f IS NULL OR (regexp_full_match(f, '[+-]?[0-9]+') AND TRY_CAST(f AS INTEGER) IS NOT NULL))
    AND (t IS NULL OR (regexp_full_match(t, '[+-]?[0-9]+') AND TRY_CAST(t AS BIGINT) IS NOT NULL))
)"""

FACE_LEFT_JOIN_SQL = "WITH" + VALID_LOGS_SQL + "," + VALID_CHECKS_SQL + """
SELECT l.kafka_partition AS log_partition, l.kafka_offset AS log_offset, l.uid, l.event_id, l.action_time,
       c.check_partition, c.check_offset, c.face_status, c.ts
FROM logs l LEFT JOIN checks c ON l.uid = c.uid
"""

FACE_INNER_JOIN_SQL = "WITH" + VALID_LOGS_SQL + "," + VALID_CHECKS_SQL + """
SELECT l.kafka_partition AS log_partition, l.kafka_offset AS log_offset, l.uid, l.event_id, l.action_time,
       c.check_partition, c.check_offset, c.face_status, c.ts
FROM logs l JOIN checks c ON l.uid = c.uid
"""

FACE_WINDOW_JOIN_SQL = "WITH" + VALID_LOGS_SQL + "," + VALID_CHECKS_SQL + """
SELECT l.kafka_partition AS log_partition, l.kafka_offset AS log_offset, l.uid, l.event_id, l.action_time,
       c.check_partition, c.check_offset, c.face_status, c.ts,
       make_timestamptz((l.action_time // 100000) * 100000 * 1000) AS window_start
FROM logs l JOIN checks c ON l.uid = c.uid AND l.action_time // 100000 = c.ts // 100000
"""

FACE_JOIN_CHANGELOG_SQL = "WITH" + VALID_LOGS_SQL + "," + VALID_CHECKS_SQL + """, ev AS (
  SELECT 0 AS side, kafka_partition AS p, kafka_offset AS o, kafka_ts AS k_ts, uid FROM logs
  UNION ALL SELECT 1, check_partition, check_offset, check_ts, uid FROM checks
), ranked AS (
  SELECT *, row_number() OVER (ORDER BY k_ts, side, p, o) AS r FROM ev
), lr AS (
  SELECT l.*, r.r FROM logs l JOIN ranked r ON r.side = 0 AND r.p = l.kafka_partition AND r.o = l.kafka_offset
), cr AS (
  SELECT c.*, r.r FROM checks c JOIN ranked r ON r.side = 1 AND r.p = c.check_partition AND r.o = c.check_offset
), first_check AS (
  SELECT uid, min(r) AS r0, arg_min(check_partition, r) AS p0, arg_min(check_offset, r) AS o0 FROM cr
  WHERE uid IS NOT NULL GROUP BY uid
)
SELECT '+I' AS op, CASE WHEN c.r < l.r THEN 'log' ELSE 'check' END AS cause,
       CASE WHEN c.r < l.r THEN l.kafka_partition ELSE c.check_partition END AS cause_partition,
       CASE WHEN c.r < l.r THEN l.kafka_offset ELSE c.check_offset END AS cause_offset,
       l.kafka_partition AS log_partition, l.kafka_offset AS log_offset, l.uid, l.event_id, l.action_time,
       c.check_partition, c.check_offset, c.face_status, c.ts
FROM lr l JOIN cr c ON l.uid = c.uid
UNION ALL
SELECT '+I', 'log', l.kafka_partition, l.kafka_offset, l.kafka_partition, l.kafka_offset, l.uid, l.event_id,
       l.action_time, NULL, NULL, NULL, NULL
FROM lr l LEFT JOIN first_check f ON l.uid = f.uid WHERE f.r0 IS NULL OR f.r0 > l.r
UNION ALL
SELECT '-D', 'check', f.p0, f.o0, l.kafka_partition, l.kafka_offset, l.uid, l.event_id,
       l.action_time, NULL, NULL, NULL, NULL
FROM lr l JOIN first_check f ON l.uid = f.uid WHERE f.r0 > l.r
"""
