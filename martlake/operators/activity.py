"""Daily active devices and their reports.

The daily-active table keeps, per UTC day and device, the device's first start
log of that day.  It is an aggregation with a map-side partial step, so a
device that sends a large share of all logs is reduced inside each input task
before the shuffle instead of landing whole in one reducer.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.timeparts import millis_hour
from .applog import COMMON_FIELDS, start_logs

DAU_COLUMNS = ["dt", "mid", "uid", "ar", "ch", "vc", "hr", "mi", "ts"]


def daily_first_seen(app_log: DataFrame) -> DataFrame:
    """One row per (dt, mid): the start log with the smallest ts, ties by message position.

    Repeated deliveries are identical rows and cannot change a minimum, so the
    message deduplication shuffle is skipped here.
    """
    starts = start_logs(app_log, dedupe=False, keep=["log_partition", "log_offset", "line"])
    first = (starts.groupBy("dt", "mid")
             .agg(F.min(F.struct("ts", "log_partition", "log_offset", "uid", "ar", "ch", "vc")).alias("f")))
    return first.select(
        "dt", "mid", "f.uid", "f.ar", "f.ch", "f.vc",
        millis_hour(F.col("f.ts")).alias("hr"), F.lit("00").alias("mi"), F.col("f.ts").alias("ts"))


def device_days(app_log: DataFrame) -> DataFrame:
    """Distinct (dt, mid) pairs with a start log; cheaper than the full first-seen rows."""
    return start_logs(app_log, dedupe=False, keep=["line"]).select("dt", "mid").distinct()


def device_starts(app_log: DataFrame) -> DataFrame:
    """(dt, mid) of every valid start log with a device id; not deduplicated."""
    return start_logs(app_log, dedupe=False, keep=["line"]).select("dt", "mid")


def _date(value) -> _dt.date:
    return value if isinstance(value, _dt.date) else _dt.date.fromisoformat(str(value))


def dau_total(dau: DataFrame, date) -> DataFrame:
    """Distinct active devices on ``date``; a day without data gives 0."""
    d = _date(date)
    counted = dau.where(F.col("dt") == F.lit(d)).agg(F.count(F.lit(1)).alias("dau"))
    return counted.select(F.lit(d).alias("dt"), F.col("dau").cast("long").alias("dau"))


def dau_by_hour(dau: DataFrame, date) -> DataFrame:
    """Devices of ``date`` by the hour of their first start that day; empty hours are absent."""
    d = _date(date)
    return (dau.where(F.col("dt") == F.lit(d)).groupBy("hr")
            .agg(F.count(F.lit(1)).alias("dau")))


def first_active_day(days: DataFrame) -> DataFrame:
    """Each device's earliest active day, from any (dt, mid) rows: distinct or not."""
    return days.groupBy("mid").agg(F.min("dt").alias("first_dt"))


def new_devices(days: DataFrame, date) -> DataFrame:
    """Devices whose earliest active day over the whole table is ``date``."""
    d = _date(date)
    counted = (first_active_day(days).where(F.col("first_dt") == F.lit(d))
               .agg(F.count(F.lit(1)).alias("n")))
    return counted.select(F.lit(d).alias("dt"), F.col("n").cast("long").alias("new_devices"))


def devices_of_day(days: DataFrame, date) -> DataFrame:
    """One row with the devices active on ``date`` and those of them that are new, in one pass."""
    d = F.lit(_date(date))
    devices = days.groupBy("mid").agg(F.min("dt").alias("first"), F.bool_or(F.col("dt") == d).alias("active"))
    return devices.agg(F.count_if("active").alias("dau"), F.count_if(F.col("first") == d).alias("new_devices"))


def new_devices_by_hour(dau: DataFrame, date) -> DataFrame:
    """Devices whose earliest active day is ``date``, by the hour of their first start."""
    first = dau.groupBy("mid").agg(F.min(F.struct("dt", "hr")).alias("first"))
    return (first.where(F.col("first.dt") == F.lit(_date(date))).groupBy(F.col("first.hr").alias("hr"))
            .agg(F.count(F.lit(1)).alias("new_devices")))


def retention(days: DataFrame, after: tuple[int, ...] = (1, 7, 28)) -> DataFrame:
    """Devices by first active day, and the share active again exactly so many days later.

    ``days(dt, mid)`` may repeat rows; an empty ``mid`` does not count.  A share
    is null if its day lies after the latest day of all.  A device's days meet
    in one row, one entry for each day.
    """
    seen = days.where("mid <> ''").groupBy("mid").agg(F.collect_set("dt").alias("days"))
    seen = seen.select("days", F.array_min("days").alias("first_day"), F.array_max("days").alias("latest"))
    again = [F.sum(F.array_contains("days", F.date_add("first_day", n)).cast("long")).alias(f"n_{n}") for n in after]
    by_day = seen.groupBy("first_day").agg(F.count(F.lit(1)).alias("devices"), F.max("latest").alias("latest"), *again)
    latest = F.max("latest").over(Window.partitionBy())  # over one row for each day
    return by_day.withColumn("latest", latest).select("first_day", "devices", *[
        F.when(F.date_add("first_day", n) <= F.col("latest"), F.col(f"n_{n}") / F.col("devices")).alias(f"retained_{n}")
        for n in after])


def approx_daily_devices(app_log: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct active devices per day, without a per-device shuffle."""
    starts = start_logs(app_log, dedupe=False, keep=["line"])
    return starts.groupBy("dt").agg(F.approx_count_distinct("mid", rsd).alias("dau_estimate"))


def device_sketches(days: DataFrame, size: int = 14) -> DataFrame:
    """One summary of the devices of each day of ``days(dt, mid)``: ``(dt, devices)``.

    A summary has 2^``size`` bytes at most, however many devices it holds.
    Repeated rows change nothing; an empty ``mid`` does not count.
    """
    return days.where("mid <> ''").groupBy("dt").agg(F.hll_sketch_agg("mid", size).alias("devices"))


def devices_between(sketches: DataFrame, lengths: tuple[int, ...] = (7, 28)) -> DataFrame:
    """Distinct devices over the ``lengths`` days up to each stored day, from the days' summaries alone.

    The standard error is about 0.8 % for summaries of the default size; small
    numbers are exact.
    """
    lasts = sketches.select(F.col("dt").alias("last_day"))
    length = F.explode(F.array(*map(F.lit, lengths))).alias("length")
    parts = sketches.select("dt", "devices", length).select("*", F.explode(F.sequence(
        F.col("dt"), F.date_add("dt", F.col("length") - 1))).alias("last_day"))
    merged = parts.join(lasts, "last_day", "left_semi").groupBy("last_day", "length").agg(
        F.hll_sketch_estimate(F.hll_union_agg("devices")).alias("devices_estimate"))
    return merged.select(F.date_sub("last_day", F.col("length") - 1).alias("first_day"), "last_day", "devices_estimate")


__all__ = ["COMMON_FIELDS", "DAU_COLUMNS", "approx_daily_devices", "daily_first_seen", "dau_by_hour",
           "dau_total", "device_days", "device_sketches", "device_starts", "devices_between", "devices_of_day",
           "first_active_day", "new_devices", "new_devices_by_hour", "retention"]
