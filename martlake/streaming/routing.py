"""Streaming routers for the app-log and change-capture feeds.

Repeated deliveries of one message are removed on the message position, however
late the repeat arrives (``drop_repeats``).  Each micro-batch writes into its own ``batch_id`` folder with overwrite, which makes
a replayed batch harmless; the checkpoint records which input a batch covered,
so a restart continues after the last completed batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.timeparts import utc_date
from ..operators import applog, changes
from ..sinks.files import overwrite_batch, write_topics
from .common import drop_repeats, start


def route_maxwell_stream(change_stream: DataFrame, topics_dir: str, rejects_dir: str, checkpoint: str,
                         trigger: dict | None = None) -> StreamingQuery:
    """Route the Maxwell change stream to ``ods_<table>`` folders and quarantine bad payloads."""
    msgs = drop_repeats(change_stream, changes.MAXWELL_KEY)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        write_topics(changes.route_maxwell(batch), topics_dir, batch_id)
        overwrite_batch(changes.quarantine_changes(batch), rejects_dir, batch_id)
        batch.unpersist()

    return start(msgs.writeStream.foreachBatch(write_batch), checkpoint, trigger, "route_maxwell")


def route_canal_stream(canal_stream: DataFrame, topics_dir: str, checkpoint: str,
                       trigger: dict | None = None) -> StreamingQuery:
    """Route the rows of Canal insert batches to ``ods_<table>`` folders."""
    msgs = drop_repeats(canal_stream, ["msg_offset"])

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        write_topics(changes.route_canal(batch), topics_dir, batch_id)

    return start(msgs.writeStream.foreachBatch(write_batch), checkpoint, trigger, "route_canal")


def route_app_log_stream(log_stream: DataFrame, topics_dir: str, rejects_dir: str, checkpoint: str,
                         trigger: dict | None = None) -> StreamingQuery:
    """Split raw app logs into start and event folders; invalid lines go to rejects with a reason."""
    msgs = drop_repeats(log_stream, applog.MESSAGE_KEY)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        parsed = applog.parse_lines(batch, keep=applog.MESSAGE_KEY + ["received_at", "line"])
        parsed.persist()
        topic = F.when(F.col("is_start"), F.lit(applog.START)).otherwise(F.lit(applog.EVENT))
        write_topics(parsed.where("valid").select(*applog.MESSAGE_KEY, topic.alias("topic"), "line"),
                     topics_dir, batch_id)
        overwrite_batch(parsed.where(~F.col("valid")).select(*applog.MESSAGE_KEY, "received_at", "line", "reason"),
                        rejects_dir, batch_id)
        parsed.unpersist()
        batch.unpersist()

    return start(msgs.writeStream.foreachBatch(write_batch), checkpoint, trigger, "route_app_logs")


def archive_logs_stream(log_stream: DataFrame, archive_dir: str, checkpoint: str,
                        trigger: dict | None = None) -> StreamingQuery:
    """Keep every raw message once, before parsing, as JSON-lines text in ``ingest_date`` folders.

    The file sink commits each batch in its metadata log, so a replayed batch
    adds no second copy.
    """
    msgs = (drop_repeats(log_stream, applog.MESSAGE_KEY)
            .select("log_partition", "log_offset", utc_date(F.col("received_at")).alias("ingest_date"), "line"))
    writer = msgs.writeStream.format("json").partitionBy("ingest_date").outputMode("append")
    return start(writer, checkpoint, trigger, "archive_app_logs", path=archive_dir)
