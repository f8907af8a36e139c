"""Report aggregates over the wide order fact and the daily-active table.

All sums of money are DECIMAL(38,2).  Group-bys run with partial aggregation,
so a hot brand, province or category is combined map-side.  Reports over one
date filter on ``dt`` before aggregating; on a ``dt``-partitioned wide table
that filter prunes partitions.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.timeparts import utc_hour, window_end

SUM = "decimal(38,2)"
REALTIME_LABELS = {"dau": "新增日活", "new_mid": "新增设备", "order_amount": "新增交易额"}


def _date(value) -> _dt.date:
    return value if isinstance(value, _dt.date) else _dt.date.fromisoformat(str(value))


def utc_instant(value) -> _dt.datetime:
    """The instant in UTC; values and ISO text without a zone are read as UTC."""
    instant = value if isinstance(value, _dt.datetime) else _dt.datetime.fromisoformat(str(value))
    return instant.astimezone(_dt.timezone.utc) if instant.tzinfo else instant.replace(tzinfo=_dt.timezone.utc)


def revenue(col: str = "final_detail_amount"):
    return F.sum(col).cast(SUM)


def revenue_total(wide: DataFrame, date) -> DataFrame:
    d = _date(date)
    total = wide.where(F.col("dt") == F.lit(d)).agg(revenue().alias("a"))
    return total.select(F.lit(d).alias("dt"), F.coalesce("a", F.lit(0)).cast(SUM).alias("order_amount"))


def revenue_by_hour(wide: DataFrame, date) -> DataFrame:
    d = _date(date)
    return (wide.where(F.col("dt") == F.lit(d))
            .groupBy(utc_hour(F.col("create_time")).alias("hr"))
            .agg(revenue().alias("order_amount")))


def brand_amounts(wide: DataFrame, window_seconds: int = 5) -> DataFrame:
    """Brand and amount of each wide row, with the end of its epoch-aligned window as ``stat_time``."""
    return wide.select(window_end(F.col("create_time"), window_seconds).alias("stat_time"),
                       F.col("tm_id").alias("trademark_id"), F.col("tm_name").alias("trademark_name"),
                       F.col("final_detail_amount").alias("amount"))


def brand_amount_stat(wide: DataFrame, window_seconds: int = 5) -> DataFrame:
    """Revenue per brand per window.

    Brand id and name form a two-column key, so a name holding an underscore
    stays whole and a NULL brand is its own group.
    """
    return (brand_amounts(wide, window_seconds).groupBy("stat_time", "trademark_id", "trademark_name")
            .agg(revenue("amount").alias("amount")))


def brand_revenue_between(stats: DataFrame, start, end) -> DataFrame:
    """Sum per brand where ``start < stat_time < end``, both bounds excluded.

    Takes stored brand sums or plain :func:`brand_amounts`; the latter save a grouping.
    """
    s, e = utc_instant(start), utc_instant(end)
    inside = stats.where((F.col("stat_time") > F.lit(s)) & (F.col("stat_time") < F.lit(e)))
    return inside.groupBy("trademark_id", "trademark_name").agg(F.sum("amount").cast(SUM).alias("amount"))


def top_brands(between: DataFrame, n: int = 5) -> DataFrame:
    """First ``n`` brands by amount, ties by id (NULL last) then name, ranked 1..n.

    ``limit`` plans a distributed top-k; only the ``n`` kept rows are ranked.
    """
    order = [F.col("amount").desc(), F.col("trademark_id").asc_nulls_last(),
             F.col("trademark_name").asc_nulls_last()]
    top = between.orderBy(*order).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "trademark_id", "trademark_name", "amount")


def chart_series(top: DataFrame) -> DataFrame:
    return top.select(F.col("trademark_name").alias("x"), F.col("amount").alias("y"),
                      F.lit(1).cast("int").alias("s"))


def realtime_total(devices: DataFrame, revenue_row: DataFrame) -> DataFrame:
    """Three headline rows (id, name, value) from a row with ``dau`` and ``new_devices`` and one with the revenue."""
    def row(key, col):
        return F.struct(F.lit(key).alias("id"), F.lit(REALTIME_LABELS[key]).alias("name"),
                        F.coalesce(F.col(col), F.lit(0)).cast(SUM).alias("value"))
    return (devices.select(F.inline(F.array(row("dau", "dau"), row("new_mid", "new_devices"))))
            .unionByName(revenue_row.select(F.inline(F.array(row("order_amount", "order_amount"))))))


def today_and_yesterday(rows: DataFrame, hour, value, date) -> DataFrame:
    """An aggregate by hour for ``date`` ('today') and the day before ('yesterday'), in one grouping."""
    d = _date(date)
    days = rows.where(F.col("dt").isin(d, d - _dt.timedelta(days=1)))
    day = F.when(F.col("dt") == F.lit(d), "today").otherwise("yesterday")
    return days.groupBy(day.alias("day"), hour.alias("hr")).agg(value.alias("value"))


def by_day_and(wide: DataFrame, keys: list, extra_aggs: list | None = None) -> DataFrame:
    return wide.groupBy(*keys).agg(revenue().alias("order_amount"), *(extra_aggs or []))


def per_order(wide: DataFrame, keys: list[str]) -> DataFrame:
    """One row per order with its revenue and ``keys``, all of them columns of the order.

    Wide rows already lie together by order, so this needs no shuffle, and
    orders can then be counted without a distinct count.
    """
    return wide.groupBy("order_id", *keys).agg(revenue().alias("final_detail_amount"))


def daily_kpis(device_days: DataFrame, wide: DataFrame) -> DataFrame:
    """Per day with activity: active devices, new devices, orders and revenue (missing -> 0).

    ``device_days`` holds each (dt, mid) once; a device is new on its earliest day.
    """
    first = F.min("dt").over(Window.partitionBy("mid"))
    active = device_days.withColumn("first", first).groupBy("dt").agg(
        F.count(F.lit(1)).alias("dau"), F.count_if(F.col("dt") == F.col("first")).alias("new_devices"))
    orders = by_day_and(per_order(wide, ["dt"]), ["dt"], [F.count(F.lit(1)).alias("orders")])
    days = active.join(orders, "dt", "full_outer")
    return days.select("dt", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("dau", "new_devices", "orders")],
                       F.coalesce("order_amount", F.lit(0)).cast(SUM).alias("order_amount"))


def allocation_balance(wide: DataFrame, lines: DataFrame) -> DataFrame:
    """Orders whose line shares do not sum to the amount paid, and whether they are complete."""
    per_order = (wide.groupBy("order_id")
                 .agg(F.first("final_total_amount").alias("final_total_amount"),
                      F.first("original_total_amount").alias("original_total_amount"),
                      F.sum("final_detail_amount").cast(SUM).alias("allocated"),
                      F.count(F.lit(1)).alias("paired_lines"),
                      F.sum(F.col("sku_price").cast(SUM) * F.col("sku_num")).cast(SUM).alias("paired_amount")))
    off = per_order.where(F.col("allocated") != F.col("final_total_amount").cast(SUM))
    all_lines = lines.groupBy(F.col("order_id").alias("_oid")).agg(F.count(F.lit(1)).alias("all_lines"))
    joined = off.join(all_lines, off.order_id == all_lines._oid, "left")
    complete = ((F.col("paired_lines") == F.col("all_lines"))
                & (F.col("paired_amount") == F.col("original_total_amount").cast(SUM)))
    return joined.select("order_id", "final_total_amount", "allocated", "paired_lines",
                         F.coalesce(complete, F.lit(False)).alias("complete"))


def revenue_cube(wide: DataFrame) -> DataFrame:
    """Revenue, orders and buyers by day, province, brand and age group, with every subtotal.

    ``all_<dimension>`` tells a total over a dimension from a null in the data.
    """
    brand = F.struct("tm_id", "tm_name").alias("brand")
    rows = wide.select("dt", "province_name", brand, "user_age_group", "order_id", "user_id", "final_detail_amount")
    cube = rows.cube("dt", "province_name", "brand", "user_age_group").agg(
        *[(F.grouping(c) == 1).alias(name) for c, name in (
            ("dt", "all_days"), ("province_name", "all_provinces"), ("brand", "all_brands"), ("user_age_group", "all_age_groups"))],
        F.sum("final_detail_amount").cast(SUM).alias("order_amount"), F.count_distinct("order_id").alias("orders"),
        F.count_distinct("user_id").alias("buyers"))
    return cube.select("dt", "province_name", "brand.tm_id", "brand.tm_name", "user_age_group", "all_days", "all_provinces",
                       "all_brands", "all_age_groups", "order_amount", "orders", "buyers")
