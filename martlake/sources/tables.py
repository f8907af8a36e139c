"""Readers for the warehouse's Parquet tables.

A folder holds one ``<name>.parquet`` per table.  Readers select only the
columns a job needs so that the Parquet scan's ReadSchema stays narrow, and
leave filters to Catalyst, which pushes them into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

APP_LOG = "app_log"
ORDER_INFO = "order_info"
ORDER_DETAIL = "order_detail"
USER_INFO = "user_info"
SKU_INFO = "sku_info"
SPU_INFO = "spu_info"
BASE_TRADEMARK = "base_trademark"
BASE_CATEGORY3 = "base_category3"
BASE_PROVINCE = "base_province"
DB_CHANGES = "db_changes"
CANAL_CHANGES = "canal_changes"
DOCUMENTS = "documents"


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str,
               columns: list[str] | None = None) -> DataFrame:
    df = spark.read.parquet(table_path(tables_dir, name))
    return df.select(*columns) if columns else df


def read_dimension(spark: SparkSession, path: str, columns: list[str] | None = None,
                   keys: DataFrame | None = None, key: str = "id") -> DataFrame:
    """Current rows of a stored dimension, all of them or those whose key is in ``keys``.

    The key list is applied as a left semi join, so it may be as large as the
    facts it comes from; Spark chooses between broadcasting it and shuffling.
    """
    dim = spark.read.parquet(path)
    if columns:
        dim = dim.select(*columns)
    if keys is not None:
        dim = dim.join(keys.select(F.col(keys.columns[0]).alias(key)).distinct(), key, "left_semi")
    return dim


def spread(df: DataFrame) -> DataFrame:
    """Spread a narrow scan over the cluster before CPU-heavy row work (JSON parsing).

    A large table arrives in many splits and is returned unchanged, as is a
    stream.  Only when a batch scan has fewer partitions than the cluster's
    default parallelism (a small or single-row-group file) are its rows dealt
    round-robin to that many tasks.
    """
    if df.isStreaming:
        return df
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < parallelism:
        return df.repartition(parallelism)
    return df


class Tables:
    """Named access to one folder of warehouse tables."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir
        self._scans: dict[str, DataFrame] = {}

    def read(self, name: str, columns: list[str] | None = None) -> DataFrame:
        """The table, narrowed to ``columns``; its file listing and footer are read once per instance."""
        if name not in self._scans:
            self._scans[name] = read_table(self.spark, self.tables_dir, name)
        df = self._scans[name]
        return df.select(*columns) if columns else df

    def path(self, name: str) -> str:
        return table_path(self.tables_dir, name)
