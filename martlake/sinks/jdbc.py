"""Relational sinks and sources over JDBC.

Both need a reachable database and its driver on the classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def append_facts(df: DataFrame, url: str, table: str, properties: dict | None = None,
                 batch_size: int = 100, max_connections: int = 4) -> None:
    """Append rows in batches of ``batch_size`` over at most ``max_connections`` connections.

    Without a transaction across tasks this is at least once: a retried task may
    write its batches again, so the target should be keyed for deduplication.
    """
    (df.coalesce(max_connections).write.mode("append")
     .option("batchsize", str(batch_size)).option("numPartitions", str(max_connections))
     .jdbc(url, table, properties=properties or {}))


def read_range_partitioned(spark: SparkSession, url: str, table: str, column: str, lower: int, upper: int,
                           partitions: int, properties: dict | None = None) -> DataFrame:
    """Parallel scan of a table, split into ``partitions`` ranges of a numeric column."""
    return spark.read.jdbc(url, table, column=column, lowerBound=lower, upperBound=upper,
                           numPartitions=partitions, properties=properties or {})
