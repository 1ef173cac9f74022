"""Per-key stateful streaming operators (``applyInPandasWithState``).

Each key's state lives in Spark's state store and is checkpointed with the
query, so a restarted query continues the running values.  Within a
micro-batch a key's rows are taken in ``seq`` order; across micro-batches the
stream must deliver later arrivals in later batches (files in landing order,
Kafka offsets).  The Python functions only fold one key's rows of one batch,
using vectorised pandas operations.
"""

from __future__ import annotations

from decimal import Decimal

import pandas as pd
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from tidewater.operators.decode import decode_key_value_lines, decode_sensor_lines
from tidewater.sinks import write_changelog_batch

RUNNING_SCHEMA = "seq bigint, key string, value bigint, running decimal(38,0)"
CHANGELOG_SCHEMA = "seq bigint, op string, id string, vc_sum bigint"


def _running_sums(key, batches, state):
    """Running sum of ``value`` per key, exact (Python integers), carried in state as text."""
    total = int(state.get[0]) if state.exists else 0
    rows = pd.concat(list(batches)).sort_values("seq")
    sums = rows["value"].astype(object).cumsum() + total
    if len(rows):
        state.update((str(sums.iloc[-1]),))
    yield pd.DataFrame({"seq": rows["seq"].values, "key": key[0], "value": rows["value"].values,
                        "running": [Decimal(int(v)) for v in sums]})


def keyed_running_sum_stream(kv: DataFrame) -> DataFrame:
    """For every decoded (seq, key, value) row, the key's sum so far, as a stream."""
    return kv.select("seq", "key", "value").groupBy("key").applyInPandasWithState(
        _running_sums, RUNNING_SCHEMA, "total string", "append", GroupStateTimeout.NoTimeout)


def start_keyed_running_sum(lines: DataFrame, output_path: str, checkpoint: str,
                            trigger: str | None = "5 seconds", available_now: bool = False) -> StreamingQuery:
    """Decode ``key value`` lines from a stream and append every running sum (Parquet)."""
    kv = decode_key_value_lines(lines).valid
    writer = (keyed_running_sum_stream(kv).writeStream.outputMode("append").format("parquet")
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
    return writer.start(output_path)


def _sum_changes(key, batches, state):
    """+I / -U / +U rows of a per-key sum, one set per reading that changes it."""
    total, seen = (int(state.get[0]), int(state.get[1])) if state.exists else (0, 0)
    rows = pd.concat(list(batches)).sort_values("seq")
    if not len(rows):
        return
    vc = rows["vc"].astype("int64").to_numpy()
    new = vc.cumsum() + total
    old = new - vc
    nth = seen + 1 + pd.RangeIndex(len(rows)).to_numpy()
    seq = rows["seq"].to_numpy()
    first = nth == 1
    changed = (~first) & (vc != 0)
    parts = [
        pd.DataFrame({"seq": seq[first], "op": "+I", "id": key[0], "vc_sum": new[first]}),
        pd.DataFrame({"seq": seq[changed], "op": "-U", "id": key[0], "vc_sum": old[changed]}),
        pd.DataFrame({"seq": seq[changed], "op": "+U", "id": key[0], "vc_sum": new[changed]}),
    ]
    state.update((int(new[-1]), int(nth[-1])))
    yield pd.concat(parts, ignore_index=True)


def sensor_changelog_stream(readings: DataFrame) -> DataFrame:
    """The per-sensor level sum as a stream of changelog rows."""
    return (readings.select("seq", "id", F.col("vc").cast("bigint").alias("vc")).groupBy("id")
            .applyInPandasWithState(_sum_changes, CHANGELOG_SCHEMA, "total bigint, seen bigint", "append",
                                    GroupStateTimeout.NoTimeout))


def start_sensor_changelog(lines: DataFrame, changelog_path: str, checkpoint: str,
                           trigger: str | None = "5 seconds", available_now: bool = False) -> StreamingQuery:
    """Write every change of the per-sensor sum with its op; a replayed batch overwrites its own partition."""
    changes = sensor_changelog_stream(decode_sensor_lines(lines).valid)
    writer = (changes.writeStream.foreachBatch(lambda df, batch_id: write_changelog_batch(df, changelog_path, batch_id))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
    return writer.start()


JOIN_OUTPUT_SCHEMA = ("op string, cause string, cause_partition int, cause_offset bigint, log_partition int, "
                      "log_offset bigint, uid bigint, event_id string, action_time bigint, check_partition int, "
                      "check_offset bigint, face_status int, ts bigint")
_LOG_FIELDS = ["log_partition", "log_offset", "uid", "event_id", "action_time"]
_CHECK_FIELDS = ["check_partition", "check_offset", "face_status", "ts"]
_OUTPUT_COLUMNS = ["op", "cause", "cause_partition", "cause_offset", *_LOG_FIELDS, *_CHECK_FIELDS]
LOG_STATE = "log_partition int, log_offset bigint, event_id string, action_time bigint"
CHECK_STATE = "check_partition int, check_offset bigint, face_status int, ts bigint"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _maybe(v):
    return None if v is None or pd.isna(v) else int(v)


def _typed(rows: list[dict]) -> pd.DataFrame:
    frame = pd.DataFrame(rows, columns=_OUTPUT_COLUMNS)
    for c in ["cause_partition", "log_partition", "check_partition", "face_status"]:
        frame[c] = frame[c].astype("Int32")
    for c in ["cause_offset", "log_offset", "uid", "action_time", "check_offset", "ts"]:
        frame[c] = frame[c].astype("Int64")
    frame["event_id"] = frame["event_id"].astype(object)
    return frame


class LeftJoinChangelog(StatefulProcessor):
    """Unbounded left join of one uid's logs and checks, emitting changes in stream order.

    Both sides are kept in append-only list state: a micro-batch appends its
    new rows and reads the stored logs only when a new check must be paired
    with them.  Checks per user are few, so they are read for every batch.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.logs = handle.getListState("logs", LOG_STATE)
        self.checks = handle.getListState("checks", CHECK_STATE)

    def handleInputRows(self, key, rows, timerValues):
        uid = int(key[0])
        events = pd.concat(list(rows)).sort_values(["record_ts", "side", "partition", "offset"])
        checks = [dict(zip(_CHECK_FIELDS, c)) for c in self.checks.get()] if self.checks.exists() else []
        stored_logs = None
        new_logs, new_checks, out = [], [], []
        null_check = {f: None for f in _CHECK_FIELDS}
        for e in events.itertuples(index=False):
            if e.side == 0:
                log = {"log_partition": int(e.partition), "log_offset": int(e.offset), "uid": uid,
                       "event_id": e.event_id, "action_time": _maybe(e.action_time)}
                cause = {"cause": "log", "cause_partition": log["log_partition"], "cause_offset": log["log_offset"]}
                if checks:
                    out.extend({"op": "+I", **cause, **log, **c} for c in checks)
                else:
                    out.append({"op": "+I", **cause, **log, **null_check})
                new_logs.append(log)
            else:
                check = {"check_partition": int(e.partition), "check_offset": int(e.offset),
                         "face_status": _maybe(e.face_status), "ts": _maybe(e.ts)}
                cause = {"cause": "check", "cause_partition": check["check_partition"], "cause_offset": check["check_offset"]}
                if stored_logs is None:
                    stored_logs = ([{"log_partition": l[0], "log_offset": l[1], "uid": uid, "event_id": l[2],
                                     "action_time": l[3]} for l in self.logs.get()] if self.logs.exists() else [])
                first = not checks
                for log in stored_logs + new_logs:
                    if first:
                        out.append({"op": "-D", **cause, **log, **null_check})
                    out.append({"op": "+I", **cause, **log, **check})
                checks.append(check)
                new_checks.append(check)
        if new_logs:
            self.logs.appendList([(l["log_partition"], l["log_offset"], l["event_id"], l["action_time"]) for l in new_logs])
        if new_checks:
            self.checks.appendList([tuple(c[f] for f in _CHECK_FIELDS) for c in new_checks])
        if out:
            yield _typed(out)

    def close(self) -> None:
        pass


def join_changelog_stream(logs: DataFrame, checks: DataFrame) -> DataFrame:
    """The left join of user logs and face checks as a changelog stream.

    ``logs``: log_partition, log_offset, log_ts, uid, event_id, action_time;
    ``checks``: check_partition, check_offset, check_ts, check_uid, face_status, ts.
    Rows with a uid go through :class:`LeftJoinChangelog` keyed by uid (state in
    RocksDB); a log row without a uid is emitted padded at once and a check
    without one emits nothing, so no state is kept for them.
    """
    spark = logs.sparkSession
    if spark.conf.get("spark.sql.streaming.stateStore.providerClass", "") != ROCKSDB:
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    left = logs.where(F.col("uid").isNotNull()).select(
        F.lit(0).alias("side"), F.col("log_partition").alias("partition"), F.col("log_offset").alias("offset"),
        F.col("log_ts").alias("record_ts"), "uid", "event_id", "action_time",
        F.lit(None).cast("int").alias("face_status"), F.lit(None).cast("bigint").alias("ts"))
    right = checks.where(F.col("check_uid").isNotNull()).select(
        F.lit(1).alias("side"), F.col("check_partition").alias("partition"), F.col("check_offset").alias("offset"),
        F.col("check_ts").alias("record_ts"), F.col("check_uid").alias("uid"), F.lit(None).cast("string").alias("event_id"),
        F.lit(None).cast("bigint").alias("action_time"), "face_status", "ts")
    keyed = left.unionByName(right).groupBy("uid").transformWithStateInPandas(
        statefulProcessor=LeftJoinChangelog(), outputStructType=JOIN_OUTPUT_SCHEMA, outputMode="Append", timeMode="None")
    unkeyed = logs.where(F.col("uid").isNull()).select(
        F.lit("+I").alias("op"), F.lit("log").alias("cause"), F.col("log_partition").alias("cause_partition"),
        F.col("log_offset").alias("cause_offset"), *_LOG_FIELDS,
        F.lit(None).cast("int").alias("check_partition"), F.lit(None).cast("bigint").alias("check_offset"),
        F.lit(None).cast("int").alias("face_status"), F.lit(None).cast("bigint").alias("ts"))
    return keyed.unionByName(unkeyed)


def start_join_changelog(logs: DataFrame, checks: DataFrame, changelog_path: str, checkpoint: str,
                         trigger: str | None = "5 seconds", available_now: bool = False) -> StreamingQuery:
    """Write every change of the streaming left join with its op; a replayed batch overwrites its partition."""
    changes = join_changelog_stream(logs, checks)
    writer = (changes.writeStream.foreachBatch(lambda df, batch_id: write_changelog_batch(df, changelog_path, batch_id))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
    return writer.start()


def sensor_group_sum_stream(readings: DataFrame) -> DataFrame:
    """The grouped level sum per sensor, kept up to date: run in ``update`` output mode,
    each micro-batch emits the new sums of the sensors it touched."""
    return readings.groupBy("id").agg(F.sum(F.col("vc").cast("bigint")).alias("vc_sum"))
