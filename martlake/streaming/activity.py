"""Streaming daily active devices.

Each device's first start log to arrive for a UTC day passes, and no later one
does, across micro-batches and restarts.  A day is open until 25 hours after its
end; logs that arrive later are left out.

The devices of open days are Spark's keyed state.  A day's entries go when a log
has arrived after the day closed.  In a feed that is out of order, logs that did
arrive in time can still come after that; they are looked up in the stored days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.timeparts import date_start, millis_hour
from ..operators.activity import DAU_COLUMNS
from ..operators.applog import start_logs
from ..sinks.files import batch_folder, overwrite_batch, read_batches
from .common import start, state_on_disk

OPEN_HOURS = 24 + 25
#: A log dated further ahead of its arrival comes from a device with a wrong clock, and is left out.
HOURS_AHEAD = 24


def timely_starts(log_stream: DataFrame) -> DataFrame:
    """Start logs that arrive while their day is open, with ``day`` (its start) and ``received_at``."""
    logs = start_logs(log_stream, dedupe=False, keep=["received_at", "line"])
    logs = logs.select("dt", "mid", "uid", "ar", "ch", "vc", millis_hour(F.col("ts")).alias("hr"), F.lit("00").alias("mi"),
                       "ts", date_start(F.col("dt")).alias("day"), F.coalesce("received_at", "event_time").alias("received_at"))
    hours = lambda n: F.expr(f"INTERVAL {n} HOURS")
    return logs.where((F.col("received_at") <= F.col("day") + hours(OPEN_HOURS))
                      & (F.col("day") <= F.col("received_at") + hours(HOURS_AHEAD)))


def first_of_open_days(starts: DataFrame) -> DataFrame:
    """One row for each new device of each open day.

    Each log also gives a row with its time of arrival, which only moves the
    watermark: the day itself would let it lag by a day.
    """
    timed = starts.select("*", F.explode(F.array("day", "received_at")).alias("clock"))
    timed = timed.withWatermark("clock", f"{OPEN_HOURS} hours").where("clock = day")
    return timed.dropDuplicates(["clock", "mid"]).drop("clock")


def daily_first_seen_stream(log_stream: DataFrame, out_dir: str, clock_dir: str, checkpoint: str,
                            trigger: dict | None = None) -> StreamingQuery:
    """Add each (dt, mid) once to a table with a folder for each batch and day.

    ``clock_dir`` keeps the latest arrival up to each batch.
    """
    starts = timely_starts(log_stream)
    both = first_of_open_days(starts).withColumn("first", F.lit(True)).unionByName(starts.withColumn("first", F.lit(False)))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.persist()
        new = batch.where("first").select(*DAU_COLUMNS)
        before = read_batches(spark, batch_folder(clock_dir, batch_id - 1), "latest timestamp")
        closed = before.select((F.col("latest") - F.expr(f"INTERVAL {OPEN_HOURS} HOURS")).alias("closed"))  # one row
        late = batch.where("not first").join(F.broadcast(closed), F.col("day") <= F.col("closed"), "left_semi")
        days = [r["dt"] for r in late.select("dt").distinct().collect()]
        if days:
            stored = read_batches(spark, out_dir, "mid string, dt date, batch_id int")
            stored = stored.where(F.col("dt").isin(days) & (F.col("batch_id") < batch_id)).select("dt", "mid")
            missed = late.select(*DAU_COLUMNS).dropDuplicates(["dt", "mid"])
            new = new.union(missed.join(stored.union(new.select("dt", "mid")), ["dt", "mid"], "left_anti").select(*DAU_COLUMNS))
        overwrite_batch(new, out_dir, batch_id, partition_by=["dt"])
        latest = before.union(batch.select(F.greatest("day", "received_at"))).agg(F.max("latest").alias("latest"))
        overwrite_batch(latest, clock_dir, batch_id)
        batch.unpersist()

    with state_on_disk(log_stream.sparkSession):
        return start(both.writeStream.foreachBatch(write_batch), checkpoint, trigger, "daily_first_seen")
