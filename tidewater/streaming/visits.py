"""Landing pages of visits, from a stream whose late records may join or change visits.

Each micro-batch is summed up per user and half-hour cell, and written as it
is.  Every figure of a cell is a least or a greatest value, so cells of several
micro-batches combine in any order, and a record that is sent again changes
nothing.  The stream keeps no state.  Visits are put together from the cells
when the report is read, and so always take late records into account.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewater.operators.decode import TRAFFIC_FIELDS, decode_json_records
from tidewater.operators.windows import join_cells
from tidewater.plans.traffic import ARRIVAL_ORDER, PAGE_LOAD, SESSION_GAP_MS
from tidewater.sinks import write_changelog_batch
from tidewater.sources.tables import read_table
from tidewater.streaming.replay import replay

ADD_TO_CART = "add_to_cart"
#: ``landing`` is the earliest page load; the least and the greatest hash of a page load are equal if there was only one.
CELLS = {"_first": F.min, "_last": F.max, "landing": F.min, "least_load": F.min, "greatest_load": F.max, "carted": F.max}


def visit_cells(records: DataFrame) -> DataFrame:
    """What each user did in each half hour, from records of the traffic topic."""
    valid = decode_json_records(records, [*TRAFFIC_FIELDS, ("page", "string")], "event_time", "row_time", ("kafka_ts", "value")).valid
    load = F.col("event_id") == PAGE_LOAD
    facts = valid.where("user_id is not null and event_time is not null").select(
        "user_id", F.floor(F.col("event_time") / SESSION_GAP_MS).alias("_cell"), F.col("event_time").alias("_first"), F.col("event_time").alias("_last"),
        F.when(load, F.struct("event_time", *ARRIVAL_ORDER, "page")).alias("landing"), F.when(load, F.xxhash64("value")).alias("least_load"),
        F.when(load, F.xxhash64("value")).alias("greatest_load"), F.coalesce(F.col("event_id") == ADD_TO_CART, F.lit(False)).alias("carted"))
    return combined(facts, "_cell")


def combined(parts: DataFrame, *by: str) -> DataFrame:
    return parts.groupBy("user_id", *by).agg(*[how(name).alias(name) for name, how in CELLS.items()])


def start_visit_cells(records: DataFrame, table: str, checkpoint: str, trigger: str = "5 seconds") -> StreamingQuery:
    """Write the cells of every micro-batch to ``table``; a repeated micro-batch replaces its own."""
    return (records.writeStream.option("checkpointLocation", checkpoint).trigger(processingTime=trigger)
            .foreachBatch(lambda batch, batch_id: write_changelog_batch(visit_cells(batch), table, batch_id)).start())


def landing_pages(cells: DataFrame) -> DataFrame:
    """Visits, visits of one page load, and visits that reached the cart, per page on which visits begin."""
    visits = combined(join_cells(combined(cells, "_cell"), ["user_id"], SESSION_GAP_MS), "_session").where("landing is not null")
    return visits.groupBy(F.col("landing.page").alias("page")).agg(
        F.count(F.lit(1)).alias("visits"), F.count_if(F.col("least_load") == F.col("greatest_load")).alias("bounces"), F.count_if("carted").alias("carted"))


def landing_page_report(spark: SparkSession, folder: str, deliveries: int | None = None, stop_after: int | None = None) -> DataFrame:
    """The landing-page report after the landed traffic records were fed to its stream, with a stop and a restart."""
    records = read_table(spark, folder, "traffic_records")
    root = replay(records, ARRIVAL_ORDER, lambda stream, root: [start_visit_cells(stream, f"{root}/cells", f"{root}/checkpoint", "0 seconds")],
                  deliveries, stop_after)
    cells = spark.read.schema(visit_cells(records).schema).option("recursiveFileLookup", "true").parquet(f"{root}/cells")
    return landing_pages(cells)
