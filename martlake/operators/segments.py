"""Customer scores by how recently, how often and for how much they order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.timeparts import utc_date
from ..session import saved

LEVELS = 5


def cuts(rows: DataFrame, column: str, levels: int = LEVELS) -> list:
    """The smallest value of each score above 1; see :func:`score`.

    Values are counted first, so a value that most rows share is one row.  The
    counted values are sorted in ranges, each summed by itself, so that no task
    sees them all.  At most ``levels`` rows come to the driver.
    """
    counted = rows.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    ranged = saved(counted.repartitionByRange("value").withColumn("part", F.spark_partition_id()), "values")
    sums = ranged.groupBy("part").agg(F.sum("n").alias("in_part"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # over one row for each range
    sums = sums.select("part", F.coalesce(F.sum("in_part").over(earlier), F.lit(0)).alias("before"),
                       F.sum("in_part").over(Window.partitionBy()).alias("total"))
    inside = Window.partitionBy("part").orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    worse = F.col("before") + F.coalesce(F.sum("n").over(inside), F.lit(0))
    scored = ranged.join(sums, "part").select("value", worse.alias("worse"), "total")
    scored = scored.select("value", (1 + F.floor(levels * F.col("worse") / F.col("total"))).alias("score"))
    found = {r["score"]: r["least"] for r in scored.groupBy("score").agg(F.min("value").alias("least")).collect()}
    return sorted((least, score) for score, least in found.items() if score > 1)


def score(column: str, levels: list) -> Column:
    """1 plus the whole part of 5 w / c, where w of all c rows have a strictly smaller value."""
    out = F.lit(1)
    for least, level in levels:
        out = F.when(F.col(column) >= F.lit(least), F.lit(level)).otherwise(out)
    return out.cast("int")


def customer_segments(orders: DataFrame) -> DataFrame:
    """Latest day, number and amount of each customer's orders, with a score from 1 to 5 for each."""
    customers = saved(orders.groupBy("user_id").agg(
        utc_date(F.max("create_time")).alias("last_order"), F.count(F.lit(1)).alias("orders"),
        F.sum("final_total_amount").cast("decimal(38,2)").alias("amount")), "customers")
    values = {"recency_score": "last_order", "frequency_score": "orders", "amount_score": "amount"}
    return customers.select("*", *[score(column, cuts(customers, column)).alias(name) for name, column in values.items()])
