"""The product-sales job as a streaming job with labelled outputs.

Order lines arrive in a landing folder (or any stream with ``seq``,
``arrival_ts`` and ``line``).  Outputs, each under its label in
``<output_root>/label=<label>``:

* ``orders`` - every parsed order, echoed as JSON;
* ``quarantine`` - undecodable lines with their reason;
* ``late`` - valid orders whose 10-second window had closed when they arrived
  (the side output), unchanged, with the watermark that judged them;
* ``totals`` - per-product window totals as JSON, written once per window.

Lateness is decided per order against the bounded watermark (largest order
time so far minus 5 seconds), so results do not depend on micro-batch sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from tidewater.operators.decode import decode_order_lines
from tidewater.plans.orders import DELAY_MS, WINDOW_MS, sales_json, window_totals
from tidewater.sinks import labelled, write_labelled_batch
from tidewater.streaming.lateness import read_tagged, start_late_tagger

TAG_COLUMNS = [StructField("window_end_ms", LongType()), StructField("watermark", LongType()),
               StructField("is_late", BooleanType()), StructField("batch_id", LongType())]


def valid_orders(lines: DataFrame) -> DataFrame:
    return decode_order_lines(lines).valid.withColumn("order_ms", F.unix_millis("order_time"))


def start_product_sales(lines: DataFrame, output_root: str, checkpoint: str, trigger: str | None = "5 seconds",
                        available_now: bool = False) -> tuple[StreamingQuery, StreamingQuery]:
    """Start the tagging stage and the window-totals stage; returns both queries."""
    root = checkpoint.rstrip("/")
    tagged_path = f"{root}/tagged"

    def side_outputs(batch: DataFrame, tagged: DataFrame, batch_id: int) -> None:
        decoded = decode_order_lines(batch)
        write_labelled_batch(decoded.valid, output_root, "orders", batch_id)
        write_labelled_batch(decoded.rejected, output_root, "quarantine", batch_id)
        late = tagged.where(F.col("is_late")).select(
            "seq", "order_id", "customer_id", "product_id", "quantity", "price",
            F.col("order_ms").alias("order_time"), "watermark")
        write_labelled_batch(late, output_root, "late", batch_id)

    tagger = start_late_tagger(lines, valid_orders, "order_ms", ["seq"], WINDOW_MS, DELAY_MS, tagged_path,
                               f"{root}/tagger", trigger, available_now, side_outputs)
    if available_now:
        tagger.awaitTermination()
    spark = lines.sparkSession
    schema = StructType(valid_orders(spark.createDataFrame([], lines.schema)).schema.fields + TAG_COLUMNS)
    on_time = read_tagged(spark, tagged_path, schema).where(~F.col("is_late"))
    totals = sales_json(window_totals(on_time.withWatermark("order_time", f"{DELAY_MS // 1000} seconds")))
    writer = (labelled(totals.select("json"), "totals").select("label", F.get_json_object("value", "$.json").alias("value"))
              .writeStream.outputMode("append").format("parquet").partitionBy("label")
              .option("checkpointLocation", f"{root}/totals"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
    return tagger, writer.start(output_root)


def product_sales_live_stream(lines: DataFrame) -> DataFrame:
    """Spark's native form of the live job: the watermark (largest order time minus 5 s) advances
    between micro-batches, windows are appended once it passes their end.

    Orders of a window that closed within the current micro-batch may still be
    counted, and windows still open when input stops are not emitted; the
    deterministic per-order form is :func:`start_product_sales`.
    """
    orders = valid_orders(lines).withWatermark("order_time", f"{DELAY_MS // 1000} seconds")
    return sales_json(window_totals(orders))


def start_product_sales_live(lines: DataFrame, output_path: str, checkpoint: str,
                             trigger: str = "200 milliseconds") -> StreamingQuery:
    return (product_sales_live_stream(lines).writeStream.outputMode("append").format("parquet")
            .option("checkpointLocation", checkpoint).trigger(processingTime=trigger).start(output_path))
