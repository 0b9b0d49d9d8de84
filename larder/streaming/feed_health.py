"""Health of the out-of-stock service per requested day, kept current from its logged calls.

Two streaming queries read the calls.  One passes on each call once, the other each item of
a day once; what they have passed on is streaming state, keyed by call and by item, so a
batch costs what it holds and not what is stored.  Both add what is new to daily counts,
written by batch: a batch that is run again after a stop writes the same counts in the same
place.  Days have no end, since calls may come late, so the state keeps every key; sessions
with many calls should hold it in RocksDB (``spark.sql.streaming.stateStore.providerClass``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from larder.functions.dates import utc_day
from larder.functions.feed import REASON_BODY
from larder.plans import common
from larder.streaming.incremental import read_appended, write_batch
from larder.streaming.jobs import start_batches

CALL_COUNTS = ["calls", "failed", "malformed", "late", "items"]


def _schema(counts: list[str]) -> T.StructType:
    fields = [T.StructField(c, T.LongType()) for c in counts]
    return T.StructType([T.StructField("feed_date", T.DateType()), *fields])


def call_counts(calls: DataFrame) -> DataFrame:
    """Per feed_date: calls, failed, malformed and late ones, and items of the accepted ones."""
    checked = common.checked_calls(calls)
    status_ok = F.coalesce(F.col("http_status") == 200, F.lit(False))
    usable = F.filter("items", lambda x: x["product_id"].isNotNull() & common.stock_day(x["date"]).isNotNull())
    return checked.groupBy("feed_date").agg(
        F.count("*").alias("calls"),
        F.count_if(~status_ok).alias("failed"),
        F.count_if(status_ok & (F.col("reason") == REASON_BODY)).alias("malformed"),
        F.count_if(F.datediff(utc_day("fetched_at"), F.col("feed_date")) > 1).alias("late"),
        F.sum(F.when(F.col("reason").isNull(), F.size(usable)).otherwise(0)).cast("long").alias("items"),
    )


def start_feed_fetch_health(
    stream: DataFrame, health: str, checkpoint: str, once: bool = True
) -> list[StreamingQuery]:
    """Count calls and distinct items per day below the folder ``health`` as calls come in."""

    def add_calls(calls: DataFrame, batch_id: int) -> None:
        write_batch(call_counts(calls), batch_id, f"{health}/calls", [])

    def add_pairs(pairs: DataFrame, batch_id: int) -> None:
        write_batch(pairs.groupBy("feed_date").agg(F.count("*").alias("pairs")), batch_id, f"{health}/pairs", [])

    calls = stream.dropDuplicates(["fetch_id"])
    pairs = common.feed_items(stream).select("feed_date", "product_id", "stock_date").dropDuplicates()
    return [
        start_batches(calls, add_calls, f"{checkpoint}/calls", once),
        start_batches(pairs, add_pairs, f"{checkpoint}/pairs", once),
    ]


def read_feed_fetch_health(spark: SparkSession, health: str) -> DataFrame:
    """One row per feed_date: calls, failed, malformed, late, items and distinct pairs so far."""
    parts = [
        read_appended(spark, f"{health}/{name}", _schema(counts))
        .groupBy("feed_date")
        .agg(*[F.sum(c).cast("long").alias(c) for c in counts])
        for name, counts in (("calls", CALL_COUNTS), ("pairs", ["pairs"]))
    ]
    return parts[0].join(parts[1], "feed_date", "left").fillna(0, ["pairs"])
