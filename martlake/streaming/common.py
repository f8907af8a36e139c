"""Starting and running streaming queries.

Every query has its own checkpoint folder.  ``trigger`` is a mapping passed to
``DataStreamWriter.trigger``: ``{"processingTime": "5 seconds"}`` for a running
job, ``{"availableNow": True}`` to process what has arrived and stop (catch-up
runs and tests).
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

CATCH_UP = {"availableNow": True}


def start(writer: DataStreamWriter, checkpoint: str, trigger: dict | None = None,
          query_name: str | None = None, path: str | None = None) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint).trigger(**(trigger or CATCH_UP))
    if query_name:
        writer = writer.queryName(query_name)
    return writer.start(path) if path else writer.start()


def run_to_end(query: StreamingQuery) -> StreamingQuery:
    """Wait for an available-now query to finish; raise its error if it failed."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def dropped_by_watermark(query: StreamingQuery) -> list[dict]:
    """Rows each stateful operator dropped as too late, per reported batch."""
    out = []
    for progress in query.recentProgress:
        for i, op in enumerate(progress.get("stateOperators", [])):
            out.append({"batch_id": progress["batchId"], "operator": i,
                        "operator_name": op.get("operatorName"),
                        "dropped": int(op.get("numRowsDroppedByWatermark", 0))})
    return out


@contextmanager
def state_partitions(spark: SparkSession, partitions: int | None = None):
    """Start queries inside this block with ``partitions`` shuffle (and state store) partitions.

    A stateful query keeps the partition count it first started with in its
    checkpoint, so the setting matters only for new queries; it is read when a
    query starts, and the session's value is restored on leaving the block.
    Defaults to the cluster's default parallelism.
    """
    key = "spark.sql.shuffle.partitions"
    previous = spark.conf.get(key)
    spark.conf.set(key, str(partitions or spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        spark.conf.set(key, previous)


@contextmanager
def state_on_disk(spark: SparkSession):
    """Start queries inside this block with the RocksDB state store, which keeps large state out of memory.

    A query keeps the store that it first started with.
    """
    key = "spark.sql.streaming.stateStore.providerClass"
    previous = spark.conf.get(key, None)
    spark.conf.set(key, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous)


def drop_repeats(stream: DataFrame, key: list[str]) -> DataFrame:
    """Drop rows whose key was seen before, however long ago and in whichever run of the query.

    No watermark bounds the state: it holds one entry for each key.  For feeds
    of many keys, run with the RocksDB state store, which keeps them on disk.
    """
    return stream.dropDuplicates(key)
