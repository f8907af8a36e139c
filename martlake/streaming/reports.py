"""Streaming brand revenue: per-batch partial sums, committed once per batch.

Every micro-batch of wide rows is aggregated per (5-second window end, brand)
and written into its own ``batch_id`` folder with overwrite.  The batch id is
the position the checkpoint's offset log records for that batch's input, so
the folder and the input position are committed together: a replayed batch
rewrites its own folder and is never counted twice.  Range queries add up the
partial sums of all batches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DecimalType, LongType, StringType, StructField, StructType, TimestampType

from ..functions.jsonfields import typed_field, with_parsed
from ..operators.reports import SUM, brand_amount_stat
from ..sinks.files import overwrite_batch, read_batches
from .common import start, state_on_disk

BRAND_STAT_SCHEMA = StructType([StructField("stat_time", TimestampType()), StructField("trademark_id", LongType()),
                                StructField("trademark_name", StringType()),
                                StructField("amount", DecimalType(38, 2))])

FIVE_SECONDS = {"processingTime": "5 seconds"}


def brand_revenue_stream(wide_stream: DataFrame, stats_dir: str, checkpoint: str,
                         trigger: dict | None = FIVE_SECONDS, window_seconds: int = 5) -> StreamingQuery:
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        overwrite_batch(brand_amount_stat(batch, window_seconds), stats_dir, batch_id)

    return start(wide_stream.writeStream.foreachBatch(write_batch), checkpoint, trigger, "brand_revenue")


def appended_brand_stats(spark: SparkSession, stats_dir: str) -> DataFrame:
    """Every appended partial sum, with the batch that wrote it."""
    return read_batches(spark, stats_dir, BRAND_STAT_SCHEMA)


def summed_brand_stats(spark: SparkSession, stats_dir: str) -> DataFrame:
    """Partial sums added up per (stat_time, brand)."""
    parts = appended_brand_stats(spark, stats_dir)
    return (parts.groupBy("stat_time", "trademark_id", "trademark_name")
            .agg(F.sum("amount").cast(SUM).alias("amount")))


# -- revenue that follows cancellations ----------------------------------------------

CORRECTION_SCHEMA = "dt date, tm_id long, tm_name string, order_amount decimal(38,2), cancelled_amount decimal(38,2)"


def order_events(wide_stream: DataFrame, change_stream: DataFrame) -> DataFrame:
    """Wide rows and status changes as events of their orders: ``(order_id, status, line)``.

    ``status`` starts with the change's message offset, -1 for the status that
    the order was inserted with; ``line`` is null for a change.
    """
    line = F.struct("order_detail_id", "dt", "tm_id", "tm_name", F.col("final_detail_amount").alias("amount"))
    rows = wide_stream.select("order_id", F.struct(F.lit(-1).cast("long").alias("seq"), F.col("order_status").alias("status"))
                              .alias("status"), line.alias("line"))
    updates = change_stream.where((F.col("table") == "order_info") & (F.col("type") == "update"))
    read = with_parsed(updates, "data", ["msg_offset"]).select(
        typed_field(F.col("_v"), "id", "long").alias("order_id"),
        F.struct(F.col("msg_offset").cast("long").alias("seq"), typed_field(F.col("_v"), "order_status", "string").alias("status"))
        .alias("status")).where("order_id is not null and status.status is not null")
    return rows.unionByName(read, allowMissingColumns=True)


def corrected_brand_revenue_stream(wide_stream: DataFrame, change_stream: DataFrame, sums_dir: str, checkpoint: str,
                                   cancelled: str = "1003", trigger: dict | None = None) -> StreamingQuery:
    """Keep brand revenue by day right while orders are cancelled and restored.

    Spark's keyed state holds the lines and status changes of each order, with
    the time of the batch that brought them first.  So a batch knows what its
    orders counted for before and what they count for now, and adds only the
    difference to the stored sums.  Rows and changes may come in any order and
    more than once.  A replayed batch has the same time and state, and writes the
    same difference to the same folder.
    """
    now = F.current_timestamp()
    events = order_events(wide_stream, change_stream).withColumn("at", now)
    orders = events.groupBy("order_id").agg(
        F.collect_set(F.when(F.col("line").isNotNull(), F.struct("line", "at"))).alias("lines"),
        F.collect_set(F.struct("status", "at")).alias("changes")).withColumn("now", now)

    def counted(known: Callable[[Column], Column], sign: int) -> Column:
        """The order's lines as far as ``known``, each with its amount and whether the order is cancelled."""
        last = F.array_max(F.transform(F.filter("changes", known), lambda x: x["status"]))["status"]
        lines = F.array_distinct(F.transform(F.filter("lines", known), lambda x: x["line"]))
        return F.transform(lines, lambda x: F.struct(x.alias("line"), (last == cancelled).alias("cancelled"), F.lit(sign).alias("sign")))

    both = F.concat(counted(lambda x: x["at"] < F.col("now"), -1), counted(lambda x: F.lit(True), 1))
    changed = orders.select(F.inline(both)).select("line.*", "cancelled", (F.col("sign") * F.col("line.amount")).alias("part"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        total = lambda which: F.coalesce(F.sum(F.when(which, F.col("part"))), F.lit(0)).cast(SUM)
        sums = batch.groupBy("dt", "tm_id", "tm_name").agg(total(~F.col("cancelled")).alias("order_amount"),
                                                           total(F.col("cancelled")).alias("cancelled_amount"))
        overwrite_batch(sums, sums_dir, batch_id)

    with state_on_disk(wide_stream.sparkSession):
        return start(changed.writeStream.outputMode("update").foreachBatch(write_batch), checkpoint, trigger, "corrected_revenue")


def corrected_brand_revenue(spark: SparkSession, sums_dir: str) -> DataFrame:
    """Revenue that stands and revenue that was cancelled, by day and brand."""
    parts = read_batches(spark, sums_dir, CORRECTION_SCHEMA)
    return parts.groupBy("dt", "tm_id", "tm_name").agg(*[
        F.sum(c).cast(SUM).alias(c) for c in ("order_amount", "cancelled_amount")])
