"""Streaming sources.

Topics are read from Kafka when its connector is on the classpath; the same
jobs read landed files (one Parquet file per delivered chunk) everywhere else.
A file source takes every file of a folder in arrival order, at most
``max_files_per_trigger`` per micro-batch, and records what it has read in the
query's checkpoint, so a restarted query continues after its last batch.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def stream_glob(path: str) -> str:
    """A path pattern the file stream source accepts for either a folder or a single file.

    The file source only takes folders or glob patterns; a single file is
    matched through a one-character class on its last letter.
    """
    if os.path.isfile(path) and path:
        return f"{path[:-1]}[{path[-1]}]"
    return path


def read_files_stream(spark: SparkSession, path: str, schema: StructType,
                      max_files_per_trigger: int | None = None, file_format: str = "parquet") -> DataFrame:
    reader = spark.readStream.schema(schema).format(file_format)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(stream_glob(path))


def read_topic(spark: SparkSession, bootstrap_servers: str, topic: str,
               starting_offsets: str = "latest", group_id: str | None = None) -> DataFrame:
    """Subscribe to one Kafka topic of string values: (topic, key, value, partition, offset, timestamp).

    Needs the Kafka connector on the classpath.  Positions are kept by the
    query's checkpoint; ``starting_offsets`` applies only to a new query.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets))
    if group_id:
        reader = reader.option("kafka.group.id", group_id)
    raw = reader.load()
    return raw.selectExpr("topic", "CAST(key AS STRING) AS key", "CAST(value AS STRING) AS value",
                          "partition", "offset", "timestamp")


def write_topic(df: DataFrame, bootstrap_servers: str, checkpoint: str, topic: str | None = None,
                trigger: dict | None = None):
    """Publish a stream's ``value`` (and optional ``key``) column to Kafka.

    With ``topic`` every row goes there; without it each row names its own in a
    ``topic`` column.  Needs the Kafka connector on the classpath.
    """
    writer = (df.writeStream.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
              .option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})))
    if topic:
        writer = writer.option("topic", topic)
    return writer.start()
