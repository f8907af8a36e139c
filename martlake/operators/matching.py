"""Pairing order headers with their lines in time.

Both joins are equi-joins on the order id with a time condition evaluated on
the joined rows, so Spark plans a sort-merge (or broadcast) hash join on the id
and never compares rows of different orders.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.timeparts import MICROS_PER_SECOND, floor_div, seconds_between

PAIR_COLUMNS = ["order_id", "order_detail_id", "order_time", "line_time"]


def within(line_time: Column, order_time: Column, tolerance_seconds: int) -> Column:
    """Line time within +/- tolerance of the order time, bounds included."""
    tol = F.expr(f"INTERVAL {int(tolerance_seconds)} SECONDS")
    return line_time.between(order_time - tol, order_time + tol)


def join_in_time(orders: DataFrame, lines: DataFrame, tolerance_seconds: int | None = 20,
                 order_prefix: str = "o_", line_prefix: str = "l_") -> DataFrame:
    """Inner join of headers and lines on the order id within a time tolerance.

    Columns of each side are prefixed to keep names apart.  ``tolerance_seconds=None``
    pairs every line with its order (a backfill without time bounds).
    """
    o = orders.select(*[F.col(c).alias(order_prefix + c) for c in orders.columns])
    ln = lines.select(*[F.col(c).alias(line_prefix + c) for c in lines.columns])
    cond = o[f"{order_prefix}id"] == ln[f"{line_prefix}order_id"]
    if tolerance_seconds is not None:
        cond = cond & within(ln[f"{line_prefix}create_time"], o[f"{order_prefix}create_time"],
                             tolerance_seconds)
    return o.join(ln, cond, "inner")


def order_line_pairs(orders: DataFrame, lines: DataFrame, tolerance_seconds: int = 20) -> DataFrame:
    pairs = join_in_time(orders.select("id", "create_time"), lines.select("id", "order_id", "create_time"),
                         tolerance_seconds)
    return pairs.select(F.col("o_id").alias("order_id"), F.col("l_id").alias("order_detail_id"),
                        F.col("o_create_time").alias("order_time"), F.col("l_create_time").alias("line_time"))


def shared_windows(t1: Column, t2: Column, size_seconds: int = 20, slide_seconds: int = 5) -> Column:
    """Number of sliding windows [s, s + size), s a multiple of slide, holding both instants.

    Window starts holding both lie in (max - size, min]; their count is a
    difference of floor divisions, computed exactly in microseconds.
    """
    slide = slide_seconds * MICROS_PER_SECOND
    size = size_seconds * MICROS_PER_SECOND
    a, b = F.unix_micros(t1), F.unix_micros(t2)
    lo = F.greatest(a, b) - F.lit(size)
    hi = F.least(a, b)
    n = floor_div(hi, slide) - floor_div(lo, slide)
    return F.when(hi > lo, n).otherwise(F.lit(0)).cast("int")


def pairs_in_windows(orders: DataFrame, lines: DataFrame, size_seconds: int = 20,
                     slide_seconds: int = 5) -> DataFrame:
    """Header/line pairs sharing at least one sliding window, with the number of shared windows."""
    o = orders.select(F.col("id").alias("order_id"), F.col("create_time").alias("order_time"))
    ln = lines.select(F.col("id").alias("order_detail_id"), F.col("order_id").alias("_oid"),
                      F.col("create_time").alias("line_time"))
    gap = F.expr(f"INTERVAL {int(size_seconds)} SECONDS")
    cond = ((o.order_id == ln._oid) & (ln.line_time > o.order_time - gap) & (ln.line_time < o.order_time + gap))
    joined = o.join(ln, cond, "inner")
    counted = joined.select("order_id", "order_detail_id",
                            shared_windows(F.col("order_time"), F.col("line_time"), size_seconds,
                                           slide_seconds).alias("windows"))
    return counted.where(F.col("windows") > 0)


def unmatched_lines(orders: DataFrame, lines: DataFrame, tolerance_seconds: int = 20) -> DataFrame:
    """Lines in no pair: 'no_order' when the order is absent, else 'out_of_bound' with the gap."""
    o = orders.select(F.col("id").alias("_oid"), F.col("create_time").alias("_otime"))
    joined = lines.select("id", "order_id", "create_time").join(o, F.col("order_id") == o._oid, "left")
    in_bound = within(F.col("create_time"), F.col("_otime"), tolerance_seconds)
    out = joined.where(F.col("_oid").isNull() | ~in_bound)
    reason = F.when(F.col("_oid").isNull(), F.lit("no_order")).otherwise(F.lit("out_of_bound"))
    gap = F.when(F.col("_oid").isNotNull(), seconds_between(F.col("_otime"), F.col("create_time")))
    return out.select("id", "order_id", reason.alias("reason"), gap.alias("gap_seconds"))


def sliding_window_counts(lines: DataFrame, size_seconds: int = 20, slide_seconds: int = 5) -> DataFrame:
    """Distinct lines per sliding window.

    Lines are first counted per slide-sized bucket (a partial aggregate), and only
    the bucket counts are expanded into the size/slide windows that hold them.
    """
    slide = slide_seconds * MICROS_PER_SECOND
    per_bucket = (lines.select(floor_div(F.unix_micros("create_time"), slide).alias("bucket"))
                  .groupBy("bucket").agg(F.count(F.lit(1)).alias("n")))
    k = size_seconds // slide_seconds
    expanded = per_bucket.select("bucket", "n", F.explode(F.sequence(F.lit(0), F.lit(k - 1))).alias("back"))
    counted = expanded.groupBy((F.col("bucket") - F.col("back")).alias("w")).agg(F.sum("n").cast("long").alias("lines"))
    start = F.timestamp_micros(F.col("w") * F.lit(slide))
    return counted.select(start.alias("window_start"),
                          (start + F.expr(f"INTERVAL {int(size_seconds)} SECONDS")).alias("window_end"), "lines")
