"""Running totals and places within groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from martlake.session import saved


def running_total(df: DataFrame, group: str, bucket: str, order: list[str], value: str, out: str) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the earlier rows of the same ``group``.

    Rows are ordered by ``bucket`` and then by ``order``.  Only the rows of a
    bucket meet in one task; what lies before a bucket comes from the buckets'
    sums, so a group may hold most of the table.
    """
    sums = df.groupBy(group, bucket).agg(F.sum(value).alias("_sum"))
    earlier = Window.partitionBy(group).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select(group, bucket, F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"))
    inside = Window.partitionBy(group, bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    df = df.withColumn("_inside", F.coalesce(F.sum(value).over(inside), F.lit(0)))
    return df.join(sums, [group, bucket]).withColumn(out, (F.col("_before") + F.col("_inside")).cast("long")).drop(
        "_before", "_inside")


def placed(df: DataFrame, order: list[str], purpose: str) -> DataFrame:
    """Write ``df`` sorted by ``order`` to the work folder, and read it with ``part`` and ``place``.

    ``place`` ascends in the wanted order over the whole table.  ``part`` is the
    range of the sort that holds the row; inside a part, places have no gaps.
    Ranges are chosen by size, so a key with many rows spans several if the
    later columns of ``order`` tell its rows apart.
    """
    df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    return saved(df.select("*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("place")), purpose)
