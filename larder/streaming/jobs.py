"""Structured Streaming jobs: order lines to silver, the out-of-stock fact, store-day totals.

Each job takes a streaming DataFrame (any source: files landing in a folder, a
message bus), a target folder and a checkpoint folder.  Progress lives in the
checkpoint and each micro-batch is written idempotently by batch id
(``larder.streaming.incremental``), so a job stopped at any point and started
again with the same checkpoint ends with exactly the rows of an uninterrupted run.
Late rows (old order days, feed calls made days late) need no watermark: they are
compared with the stored rows of their own day, whenever they arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from larder.functions.dates import day_key
from larder.plans import common
from larder.schemas import SOURCE_SCHEMAS
from larder.streaming.incremental import append_new, read_appended, write_batch

ORDER_SCHEMA = SOURCE_SCHEMAS["order_lines"]
FACT_SCHEMA = T.StructType(
    [T.StructField("product_id", T.LongType()), T.StructField("time_id", T.LongType())]
)
STORE_DAY_SCHEMA = T.StructType(
    [
        T.StructField("store_id", T.LongType()),
        T.StructField("order_date", T.DateType()),
        T.StructField("lines", T.LongType()),
        T.StructField("quantity", T.LongType()),
    ]
)


def start_batches(stream: DataFrame, handler, checkpoint: str, once: bool) -> StreamingQuery:
    """Hand every micro-batch of ``stream`` to ``handler``: what is there now, or on and on."""
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")
    return writer.start()


# ---------------------------------------------------------------- order lines to silver

def start_orders_to_silver(
    stream: DataFrame, silver: str, checkpoint: str, once: bool = True
) -> StreamingQuery:
    """Append each order line seen for the first time to silver, partitioned by day."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        append_new(batch, batch_id, silver, ORDER_SCHEMA, "order_date").unpersist()

    return start_batches(stream, handle, checkpoint, once)


def read_orders_silver(spark: SparkSession, silver: str) -> DataFrame:
    return read_appended(spark, silver, ORDER_SCHEMA).select(*ORDER_SCHEMA.fieldNames())


# ---------------------------------------------------------------- out-of-stock fact

def start_out_of_stock_fact(
    stream: DataFrame, fact: str, quarantine: str, checkpoint: str, once: bool = True
) -> StreamingQuery:
    """Maintain the out-of-stock fact from feed calls; rejected calls go to quarantine."""

    def handle(calls: DataFrame, batch_id: int) -> None:
        checked = common.checked_calls(calls)
        rejected = checked.filter(F.col("reason").isNotNull()).select(
            "fetch_id", "feed_date", "page", "http_status", "reason", "body"
        )
        write_batch(rejected, batch_id, quarantine, [])
        pairs = common.feed_pairs_of(calls).select(
            "product_id", day_key("stock_date").alias("time_id")
        )
        append_new(pairs, batch_id, fact, FACT_SCHEMA, "time_id").unpersist()

    return start_batches(stream, handle, checkpoint, once)


def read_out_of_stock_fact(spark: SparkSession, fact: str) -> DataFrame:
    return read_appended(spark, fact, FACT_SCHEMA).select("product_id", "time_id")


# ---------------------------------------------------------------- store-day totals

def start_daily_store_quantity(
    stream: DataFrame, lines: str, deltas: str, checkpoint: str, once: bool = True
) -> StreamingQuery:
    """Keep per-store daily lines and units current as sales lines stream in.

    New distinct sales lines are stored (for dedup) and their per-store, per-day
    totals are written as this batch's delta; totals are the sum of all deltas.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        sales = batch.filter((F.col("quantity") > 0) & F.col("order_date").isNotNull())
        fresh = append_new(sales, batch_id, lines, ORDER_SCHEMA, "order_date")
        delta = fresh.groupBy("store_id", "order_date").agg(
            F.count(F.lit(1)).alias("lines"), F.sum("quantity").cast("bigint").alias("quantity")
        )
        write_batch(delta, batch_id, deltas, [])
        fresh.unpersist()

    return start_batches(stream, handle, checkpoint, once)


def read_daily_store_quantity(spark: SparkSession, deltas: str) -> DataFrame:
    return (
        read_appended(spark, deltas, STORE_DAY_SCHEMA)
        .groupBy("store_id", "order_date")
        .agg(
            F.sum("lines").cast("bigint").alias("lines"),
            F.sum("quantity").cast("bigint").alias("quantity"),
        )
    )
