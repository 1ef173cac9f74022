"""Behaviour ingest as a streaming job: topic to warehouse table.

Each micro-batch is decoded and enriched (``tidewater.plans.behavior``);
storable rows are appended to a table that keeps duplicates, in 10 hash
buckets on ``userId`` sorted by (userId, itemId, timestamp); the rest go to a
quarantine output with their reason.  Rows land in the micro-batch's own
partition, so a batch replayed after a failure replaces its rows instead of
adding them again, and the checkpoint makes the query resume after the last
committed batch.  :func:`start_behavior_etl_jdbc` writes to a database
instead, in batches of 1,000 rows with up to 5 retries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tidewater.plans.behavior import behavior_etl_rows
from tidewater.sinks import append_bucketed, append_jdbc, write_labelled_batch

BUCKETS = 10
BUCKET_COLUMN = "userId"
SORT_COLUMNS = ["userId", "itemId", "timestamp"]


def start_behavior_etl(records: DataFrame, table: str, quarantine_root: str, checkpoint: str,
                       table_path: str | None = None, trigger: str | None = "5 seconds",
                       available_now: bool = False) -> StreamingQuery:
    def process(batch: DataFrame, batch_id: int) -> None:
        rows, rejected = behavior_etl_rows(batch)
        append_bucketed(rows, table, BUCKET_COLUMN, BUCKETS, SORT_COLUMNS, batch_id=batch_id, path=table_path)
        write_labelled_batch(rejected, quarantine_root, "quarantine", batch_id)

    writer = records.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
    return writer.start()


def start_behavior_etl_jdbc(records: DataFrame, url: str, table: str, quarantine_root: str, checkpoint: str,
                            properties: dict[str, str] | None = None, trigger: str = "200 milliseconds") -> StreamingQuery:
    """The same ingest into a JDBC table: plain inserts, at-least-once across retries.

    A 200 ms trigger stands in for the flush interval; each micro-batch is
    written in 1,000-row JDBC batches.
    """
    def process(batch: DataFrame, batch_id: int) -> None:
        rows, rejected = behavior_etl_rows(batch)
        append_jdbc(rows, url, table, properties, batch_size=1000, retries=5)
        write_labelled_batch(rejected, quarantine_root, "quarantine", batch_id)

    return (records.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
            .trigger(processingTime=trigger).start())
