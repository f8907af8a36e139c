"""The SKUs that sell best in a sliding hour, while order lines stream in.

Spark's keyed state holds the units of each SKU in each open window, and drops
those of windows that the watermark has passed.  A batch hands on only the SKUs
that it sold, already cut to the best of each window; together with the lists
stored before they give the new lists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ..sinks.keyed import KeyedTable
from .common import start, state_on_disk

LIST_FIELDS = ("_seq long, _part long, window_start timestamp, window_end timestamp, "
               "best array<struct<rank: int, sku_id: long, units: long>>")


def _lists(spark: SparkSession, lists_dir: str) -> KeyedTable:
    return KeyedTable(spark, lists_dir, StructType.fromDDL(LIST_FIELDS), "window_start", buckets=8)


def _best(units: DataFrame, n: int) -> DataFrame:
    """The first ``n`` SKUs of each window, with ``rank``; Spark cuts the lists before it shuffles them."""
    order = Window.partitionBy("window_start", "window_end").orderBy(F.desc("units"), "sku_id")
    return units.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)


def best_sellers_stream(line_stream: DataFrame, lists_dir: str, checkpoint: str, n: int = 10, size: str = "1 hour",
                        slide: str = "5 minutes", lateness: str = "10 minutes",
                        trigger: dict | None = None) -> StreamingQuery:
    """Renew the list of each window that new lines of ``line_stream(id, sku_id, sku_num, create_time)`` fall into.

    Repeated lines count once, and lines later than ``lateness`` not at all.
    ``sku_num`` is never negative, so a SKU that is in no list and has no new
    lines cannot enter one.  A batch that runs again writes the same lists.
    """
    lines = (line_stream.select("id", "sku_id", "sku_num", "create_time").withWatermark("create_time", lateness)
             .dropDuplicates(["id", "create_time"]))
    units = (lines.groupBy(F.window("create_time", size, slide).alias("w"), "sku_id").agg(F.sum("sku_num").alias("units"))
             .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "sku_id", "units"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        new = _best(batch, n).drop("rank").persist()
        since = new.agg(F.min("window_start")).first()[0]
        if since is not None:
            lists = _lists(batch.sparkSession, lists_dir)
            stored = lists.rows().where(F.col("window_start") >= since).select("window_start", "window_end", F.inline("best"))
            both = new.union(stored.select(new.columns)).groupBy("window_start", "window_end", "sku_id").agg(
                F.max("units").alias("units"))
            best = F.sort_array(F.collect_list(F.struct("rank", "sku_id", "units"))).alias("best")
            lists.upsert(_best(both, n).groupBy("window_start", "window_end").agg(best).select(
                F.lit(batch_id).cast("long").alias("_seq"), F.lit(0).cast("long").alias("_part"), "*"))
        new.unpersist()

    with state_on_disk(line_stream.sparkSession):
        return start(units.writeStream.outputMode("update").foreachBatch(write_batch), checkpoint, trigger, "best_sellers")


def best_sellers(spark: SparkSession, lists_dir: str) -> DataFrame:
    """The lists as they stand, a row for each SKU; windows still open are included."""
    return _lists(spark, lists_dir).rows().select("window_start", "window_end", F.inline("best"))
