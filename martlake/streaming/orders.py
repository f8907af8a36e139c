"""Streaming order jobs: first-order flags, header/line enrichment, the time-bounded
join and payment allocation across micro-batches."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import LongType, StringType, StructField, StructType

from ..functions.jsonfields import encode_json
from ..functions.money import from_cents, round_half_up_ratio, to_cents
from ..functions.timeparts import utc_date
from ..operators import orders as ord_ops
from ..operators.wide import WIDE_COLUMNS
from ..session import ship_package
from ..sinks.files import overwrite_batch, read_batches, write_topics
from .common import start, state_on_disk

STATUS_SCHEMA = StructType([StructField("user_id", LongType()), StructField("if_consumed", StringType()),
                            StructField("first_order_id", LongType())])


def known_status(spark: SparkSession, status_dir: str) -> DataFrame:
    """Users who have ordered, with their first order, as the jobs below have recorded them."""
    return read_batches(spark, status_dir, STATUS_SCHEMA).drop("batch_id")


def compact_status(spark: SparkSession, status_dir: str, out_dir: str) -> str:
    """Write the status of all batches as one table, one row per user, in a new folder.

    It can be given to a job that starts with a new checkpoint, see :func:`with_first_orders`.
    """
    status = known_status(spark, status_dir)
    status.dropDuplicates(["user_id"]).write.mode("errorifexists").parquet(os.path.join(out_dir, "batch_id=-1"))
    return out_dir


def with_first_orders(order_stream: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """The orders of a stream, and a row with the first order of each user who occurs in the batch.

    A user's first order is the earliest by (create_time, id) of the first batch
    that holds any.  Spark's keyed state remembers it for ever, so a batch looks
    up its own users only, and their orders are combined before the shuffle.
    The batch's own time, which the checkpoint keeps for a replay, tells first
    batches from later ones.

    ``known`` may bring users from an earlier job: a stream of its status table,
    read without a limit on files, so that all of it comes with the first batch.
    """
    now = F.current_timestamp()
    seen = order_stream.select("user_id", F.struct(now.alias("at"), F.col("create_time"), F.col("id")).alias("order"))
    if known is not None:
        seen = seen.union(known.select("user_id", F.struct(
            F.timestamp_seconds(F.lit(0)), F.lit(None).cast("timestamp"), F.col("first_order_id"))))
    firsts = seen.groupBy("user_id").agg(F.min("order").alias("_first"))
    firsts = firsts.select("user_id", F.col("_first.id").alias("_first_id"), (F.col("_first.at") == now).alias("_new"))
    return order_stream.unionByName(firsts, allowMissingColumns=True)


def flagged(batch: DataFrame, status_dir: str, batch_id: int) -> DataFrame:
    """The distinct orders of a batch of :func:`with_first_orders`, with ``if_first_order``.

    Users seen for the first time are recorded before the orders are returned.
    """
    orders = batch.where("_new is null").drop("_first_id", "_new").dropDuplicates(["id"])
    overwrite_batch(batch.where("_new").select("user_id", F.lit("1").alias("if_consumed"),
                                               F.col("_first_id").alias("first_order_id")), status_dir, batch_id)
    marks = batch.where("_new is not null").select(F.col("_first_id").alias("_fid"), F.lit("1").alias("_flag"))
    return orders.join(marks, orders.id == marks._fid, "left").select(
        *orders.columns, F.coalesce("_flag", F.lit("0")).alias("if_first_order"))


def start_with_first_orders(order_stream: DataFrame, known: DataFrame | None, write: Callable[[DataFrame, int], None],
                            checkpoint: str, trigger: dict | None, name: str) -> StreamingQuery:
    """Run ``write`` for each batch of :func:`with_first_orders`; the batch is computed once and kept meanwhile."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        write(batch, batch_id)
        batch.unpersist()

    with state_on_disk(order_stream.sparkSession):
        return start(with_first_orders(order_stream, known).writeStream.outputMode("update").foreachBatch(write_batch),
                     checkpoint, trigger, name)


def first_orders_stream(order_stream: DataFrame, status_dir: str, out_dir: str, checkpoint: str,
                        trigger: dict | None = None, known: DataFrame | None = None) -> StreamingQuery:
    """Flag streamed orders, remembering forever which users have ordered; see :func:`with_first_orders`."""

    def write(batch: DataFrame, batch_id: int) -> None:
        overwrite_batch(flagged(batch, status_dir, batch_id), out_dir, batch_id)

    return start_with_first_orders(order_stream.select("id", "user_id", "create_time"), known, write, checkpoint, trigger,
                                   "first_orders")


def header_facts_stream(order_stream: DataFrame, status_dir: str, out_dir: str, checkpoint: str,
                        dimensions: Callable[[SparkSession], tuple[DataFrame, DataFrame]],
                        trigger: dict | None = None) -> StreamingQuery:
    """Enrich streamed headers with first-order flags and the province and user dimensions.

    ``dimensions(spark)`` returns (province, user) dimensions as they stand when
    the batch runs; they are re-read for every batch.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        enriched = ord_ops.attach_header_dimensions(flagged(batch, status_dir, batch_id), *dimensions(batch.sparkSession))
        overwrite_batch(enriched, out_dir, batch_id)

    return start_with_first_orders(order_stream.select(*ord_ops.ORDER_COLUMNS), None, write, checkpoint, trigger,
                                   "header_facts")


def order_headers_stream(order_stream: DataFrame, status_dir: str, topics_dir: str, index_dir: str, checkpoint: str,
                         dimensions: Callable[[SparkSession], tuple[DataFrame, DataFrame]],
                         trigger: dict | None = None) -> StreamingQuery:
    """Flag and enrich streamed headers, publish them as messages, and index them by day and order id.

    An order that an earlier batch has indexed is left out, so repeated rows
    count once; only the days that occur in the batch are looked up for that.
    ``dimensions`` is called for every batch, as in :func:`header_facts_stream`.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        dated = flagged(batch, status_dir, batch_id).withColumn("dt", utc_date(F.col("create_time")))
        days = [r["dt"] for r in dated.select("dt").distinct().collect()]
        known = read_batches(spark, index_dir, "id long, dt date, batch_id int")
        known = known.where(F.col("dt").isin(days) & (F.col("batch_id") < batch_id)).select("id")
        fresh = dated.join(known, "id", "left_anti").drop("dt")
        enriched = ord_ops.attach_header_dimensions(fresh, *dimensions(spark)).persist()
        overwrite_batch(enriched.withColumn("dt", F.col("create_date")), index_dir, batch_id, partition_by=["dt"])
        write_topics(ord_ops.encode_headers(enriched).withColumn("topic", F.lit("dwd_order_info")), topics_dir, batch_id)
        enriched.unpersist()

    return start_with_first_orders(order_stream.select(*ord_ops.ORDER_COLUMNS), None, write, checkpoint, trigger,
                                   "order_headers")


def line_facts_stream(line_stream: DataFrame, out_dir: str, checkpoint: str,
                      sku_dimension: Callable[[SparkSession], DataFrame],
                      trigger: dict | None = None) -> StreamingQuery:
    """Enrich streamed lines with the SKU dimension as it stands when each batch runs."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        lines = batch.select(*ord_ops.LINE_COLUMNS).dropDuplicates(["id"])
        overwrite_batch(ord_ops.enrich_lines(lines, sku_dimension(batch.sparkSession)), out_dir, batch_id)

    return start(line_stream.writeStream.foreachBatch(write_batch), checkpoint, trigger, "line_facts")


def join_streams(header_stream: DataFrame, line_stream: DataFrame, watermark: str = "10 minutes",
                 tolerance_seconds: int = 20, dedupe: bool = True) -> DataFrame:
    """Stream-stream interval join of headers and lines on the order id.

    Both sides carry a watermark on their creation time; join state older than
    the watermark minus the tolerance is evicted.  Repeated rows are removed per
    side within the watermark.
    """
    h = header_stream.withWatermark("create_time", watermark)
    ln = line_stream.withWatermark("create_time", watermark)
    if dedupe:
        h = h.dropDuplicatesWithinWatermark(["id"])
        ln = ln.dropDuplicatesWithinWatermark(["id"])
    h = h.select(*[F.col(c).alias("o_" + c) for c in h.columns])
    ln = ln.select(*[F.col(c).alias("l_" + c) for c in ln.columns])
    tol = F.expr(f"INTERVAL {int(tolerance_seconds)} SECONDS")
    cond = ((h.o_id == ln.l_order_id)
            & (ln.l_create_time >= h.o_create_time - tol) & (ln.l_create_time <= h.o_create_time + tol))
    return h.join(ln, cond, "inner")


def order_join_stream(order_stream: DataFrame, line_stream: DataFrame, out_dir: str, checkpoint: str,
                      trigger: dict | None = None, watermark: str = "10 minutes",
                      tolerance_seconds: int = 20) -> StreamingQuery:
    pairs = join_streams(order_stream.select("id", "create_time"),
                         line_stream.select("id", "order_id", "create_time"), watermark, tolerance_seconds)
    out = pairs.select(F.col("o_id").alias("order_id"), F.col("l_id").alias("order_detail_id"),
                       F.col("o_create_time").alias("order_time"), F.col("l_create_time").alias("line_time"))
    return start(out.writeStream.format("parquet").outputMode("append"), checkpoint, trigger, "order_join",
                 path=out_dir)


# -- allocation across micro-batches ------------------------------------------------

ALLOCATION_STATE = "orders binary, sums binary"
ORDER_TIMEOUT_MS = 600_000
#: Orders share so many entries of the state store.  A query keeps the number that it first started with.
ORDER_GROUPS = 256


def _running(values: np.ndarray, first: np.ndarray, before: np.ndarray) -> np.ndarray:
    """Sums up to and with each value, restarted at ``before`` where an order's first line stands."""
    sums = np.cumsum(values)
    return sums - (sums - values)[first] + before


def allocate_lines(lines: pd.DataFrame, before: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shares of lines sorted by order, and the running sums of each order after them.

    ``before`` has the sums of amounts and shares, and whether the order is
    closed, for each order in turn.  The first line whose amount equals the
    original total minus the amounts seen so far takes the final total minus the
    shares given so far, and closes the order; other lines take the rounded
    proportional share, ``_part``.
    """
    order = lines["order_id"].to_numpy()
    heads = np.flatnonzero(np.append(True, order[1:] != order[:-1]))
    of = np.repeat(np.arange(len(heads)), np.diff(np.append(heads, len(order))))
    amount, original, final, shares = (lines[c].astype(np.int64).to_numpy().copy() for c in ("_amount", "_original", "_final", "_part"))
    amounts = _running(amount, heads[of], before[of, 0])
    closing = np.flatnonzero((amounts == original) & (before[of, 2] == 0))
    closing = closing[np.unique(of[closing], return_index=True)[1]]
    given = _running(shares, heads[of], before[of, 1]) - shares
    shares[closing] = final[closing] - given[closing]
    ends = np.append(heads[1:], len(order)) - 1
    closed = before[:, 2].copy()
    closed[of[closing]] = 1
    return shares, np.stack([amounts[ends], _running(shares, heads[of], before[of, 1])[ends], closed], axis=1)


def allocate_group(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Allocate newly arrived lines, continuing from the running sums of each order.

    Lines of a batch are taken in line-id order.  The state holds the sums of
    each order of the group apart, with the time of its last line; they expire
    ``ORDER_TIMEOUT_MS`` after it.
    """
    if state.hasTimedOut:
        state.remove()
        return
    frames = [b for b in batches if len(b)]
    if not frames:
        return
    now = state.getCurrentProcessingTimeMs()
    known, sums = np.empty(0, np.int64), np.empty((0, 4), np.int64)
    if state.exists:
        known, sums = (np.frombuffer(x, np.int64) for x in state.get)
        sums = sums.reshape(-1, 4)
        alive = sums[:, 3] + ORDER_TIMEOUT_MS > now
        known, sums = known[alive], sums[alive]
    lines = pd.concat(frames).sort_values(["order_id", "order_detail_id"], kind="stable")
    orders = np.unique(lines["order_id"].to_numpy())
    before = np.zeros((len(orders), 3), np.int64)
    _, here, there = np.intersect1d(orders, known, assume_unique=True, return_indices=True)
    before[here] = sums[there, :3]
    shares, after = allocate_lines(lines, before)
    others = ~np.isin(known, orders)
    known = np.append(known[others], orders)
    sums = np.append(sums[others], np.column_stack([after, np.full(len(orders), now)]), axis=0)
    state.update((known.tobytes(), sums.tobytes()))
    state.setTimeoutDuration(ORDER_TIMEOUT_MS)
    yield lines.assign(_share=shares)


def allocate_stream(pairs: DataFrame, groups: int = ORDER_GROUPS) -> DataFrame:
    """Keyed-state allocation over a stream of wide rows lacking ``final_detail_amount``.

    Orders are dealt into ``groups``, and Python is called once for each group in
    a batch, not once for each order.
    """
    ship_package(pairs.sparkSession)
    original, final = to_cents(F.col("original_total_amount")), to_cents(F.col("final_total_amount"))
    amount = (to_cents(F.col("sku_price")) * F.col("sku_num").cast("decimal(20,0)")).cast("decimal(38,0)")
    cents = {"_amount": amount, "_original": original, "_final": final, "_part": round_half_up_ratio(final * amount, original)}
    lines = pairs.select("*", *(x.cast("long").alias(name) for name, x in cents.items()),
                         F.pmod(F.xxhash64("order_id"), F.lit(groups)).alias("_group"))
    schema = StructType(lines.schema.fields + [StructField("_share", LongType())])
    shared = lines.groupBy("_group").applyInPandasWithState(
        allocate_group, schema, ALLOCATION_STATE, "append", GroupStateTimeout.ProcessingTimeTimeout)
    return shared.select(*pairs.columns, from_cents(F.col("_share")).alias("final_detail_amount"))


def wide_from_streams(header_facts: DataFrame, line_facts: DataFrame, watermark: str = "10 minutes",
                      tolerance_seconds: int = 20) -> DataFrame:
    """Wide rows from header-fact and line-fact streams: join, then allocate with keyed state."""
    joined = join_streams(header_facts, line_facts, watermark, tolerance_seconds)
    pairs = joined.select(
        F.col("l_id").alias("order_detail_id"), F.col("o_id").alias("order_id"),
        F.col("o_order_status").alias("order_status"), F.col("o_create_time").alias("create_time_ts"),
        F.col("o_user_id").alias("user_id"), F.col("l_sku_id").alias("sku_id"),
        F.col("l_order_price").alias("sku_price"), F.col("l_sku_num").alias("sku_num"),
        F.col("l_sku_name").alias("sku_name"), F.col("o_benefit_reduce_amount").alias("benefit_reduce_amount"),
        F.col("o_feight_fee").alias("feight_fee"), F.col("o_original_total_amount").alias("original_total_amount"),
        F.col("o_final_total_amount").alias("final_total_amount"), F.col("o_if_first_order").alias("if_first_order"),
        F.col("o_province_name").alias("province_name"), F.col("o_province_area_code").alias("province_area_code"),
        F.col("o_user_age_group").alias("user_age_group"), F.col("o_user_gender").alias("user_gender"),
        F.col("o_create_date").alias("dt"), F.col("l_spu_id").alias("spu_id"), F.col("l_tm_id").alias("tm_id"),
        F.col("l_category3_id").alias("category3_id"), F.col("l_spu_name").alias("spu_name"),
        F.col("l_tm_name").alias("tm_name"), F.col("l_category3_name").alias("category3_name"))
    # The event-time column is carried as a plain value: keyed state after a join
    # may not hold a watermarked column.
    pairs = pairs.withColumn("create_time", F.unix_micros("create_time_ts")).drop("create_time_ts")
    allocated = allocate_stream(pairs)
    return allocated.withColumn("create_time", F.timestamp_micros("create_time")).select(*WIDE_COLUMNS)


def wide_stream(header_facts: DataFrame, line_facts: DataFrame, wide_dir: str, checkpoint: str,
                trigger: dict | None = None, watermark: str = "10 minutes") -> StreamingQuery:
    """Append wide rows partitioned by dt through the exactly-once file sink."""
    wide = wide_from_streams(header_facts, line_facts, watermark)
    writer = wide.writeStream.format("parquet").partitionBy("dt").outputMode("append")
    return start_without_idle_batches(wide.sparkSession, lambda: start(writer, checkpoint, trigger, "order_wide",
                                                                       path=wide_dir))


def wide_messages_stream(wide_rows: DataFrame, topic_dir: str, checkpoint: str,
                         trigger: dict | None = None) -> StreamingQuery:
    """Send each new row of the wide table, read as a stream, as one JSON message to a topic folder."""
    messages = wide_rows.select("order_id", "order_detail_id", encode_json(WIDE_COLUMNS).alias("value"))
    return start(messages.writeStream.format("parquet").outputMode("append"), checkpoint, trigger, "wide_messages",
                 path=topic_dir)


def start_without_idle_batches(spark: SparkSession, starter: Callable[[], StreamingQuery]) -> StreamingQuery:
    """Start a query whose keyed state uses processing-time timeouts without idle micro-batches.

    Pending timeouts would otherwise keep scheduling batches without data, and a
    catch-up run would never finish.  Timeouts are then handled whenever the next
    batch with data runs.  The setting is read when the query starts, so the
    session's value is restored right after.
    """
    key = "spark.sql.streaming.noDataMicroBatches.enabled"
    previous = spark.conf.get(key, None)
    spark.conf.set(key, "false")
    try:
        return starter()
    finally:
        if previous is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous)


def sliding_window_arrivals_stream(line_stream: DataFrame, out_dir: str, checkpoint: str,
                                   trigger: dict | None = None, size: str = "20 seconds", slide: str = "5 seconds",
                                   watermark: str = "10 minutes") -> StreamingQuery:
    """Distinct lines per sliding window of their creation time, each window written once it closes.

    Repeated lines are removed within the watermark; in append mode a window's
    count is emitted when the watermark passes the window's end.
    """
    lines = (line_stream.select("id", "create_time").withWatermark("create_time", watermark)
             .dropDuplicatesWithinWatermark(["id"]))
    counts = (lines.groupBy(F.window("create_time", size, slide).alias("w"))
              .agg(F.count(F.lit(1)).alias("lines"))
              .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "lines"))
    writer = counts.writeStream.format("parquet").outputMode("append")
    return start(writer, checkpoint, trigger, "sliding_window_arrivals", path=out_dir)
