"""Replay-safe writers.

A micro-batch may be replayed after a failure.  Writers here make that
harmless: a batch writes into its own ``batch_id=<n>`` folder with overwrite,
so a replay replaces what the first attempt wrote, and keyed tables are
rewritten per day with dynamic partition overwrite.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def batch_folder(base: str, batch_id: int) -> str:
    return os.path.join(base, f"batch_id={int(batch_id)}")


def overwrite_batch(df: DataFrame, base: str, batch_id: int, partition_by: list[str] | None = None,
                    file_format: str = "parquet") -> None:
    """Write one micro-batch's rows into its own folder, replacing an earlier attempt."""
    writer = df.write.mode("overwrite").format(file_format)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(batch_folder(base, batch_id))


def read_batches(spark: SparkSession, base: str, schema=None) -> DataFrame:
    """All batch folders written under ``base`` as one table with a ``batch_id`` column.

    With a ``schema``, a folder that no batch has written yet is an empty table.
    """
    reader = spark.read.option("basePath", base)
    if schema is None:
        return reader.parquet(base)
    try:
        return reader.schema(schema).parquet(base)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def write_topics(df: DataFrame, base: str, batch_id: int) -> None:
    """Publish routed rows as one folder per topic inside the batch's folder."""
    overwrite_batch(df, base, batch_id, partition_by=["topic"])


def write_daily_keyed(df: DataFrame, path: str, key: list[str], dt_col: str = "dt") -> None:
    """Rewrite the days present in ``df`` of a table partitioned by day and unique on (day, key).

    Rows are first made unique on the key; days not present are left alone, so
    rewriting a day replaces its rows instead of adding copies.
    """
    unique = df.dropDuplicates([dt_col, *key])
    # Hashing on the day and the key spreads a large day over many tasks.
    (unique.repartition(dt_col, *key).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(dt_col).parquet(path))


def append_partitioned(df: DataFrame, path: str, partition_by: list[str]) -> None:
    df.write.mode("append").partitionBy(*partition_by).parquet(path)


__all__ = ["append_partitioned", "batch_folder", "overwrite_batch", "read_batches",
           "write_daily_keyed", "write_topics"]
