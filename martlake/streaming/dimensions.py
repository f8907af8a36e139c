"""Streaming dimension upserts.

Each micro-batch decodes the routed changes of one source table and merges them,
with their change sequence, into a keyed table (see ``sinks.keyed``), so a
replay changes nothing and a batch costs the same however many came before.
The current dimension is the newest row per key over the snapshot and that
table; :func:`compact_dimension` writes it as a plain table.
Changes that arrive out of order are still resolved by sequence, not arrival.

:func:`catalogue_stream` keeps all dimensions of the order facts this way in one
query, for jobs that look them up while they run.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType, _parse_datatype_string

from ..operators.changes import table_changes
from ..operators.dimensions import (CATEGORY3_FIELDS, PROVINCE_FIELDS, SKU_FIELDS, SPU_FIELDS, TRADEMARK_FIELDS,
                                    USER_FIELDS, denormalize_sku, latest_per_key)
from ..sinks.keyed import KeyedTable
from .common import start

PLAIN_TABLES = {"base_province": PROVINCE_FIELDS, "user_info": USER_FIELDS, "base_trademark": TRADEMARK_FIELDS,
                "base_category3": CATEGORY3_FIELDS, "spu_info": SPU_FIELDS}
NAMED_SKU_FIELDS = SKU_FIELDS | {"tm_name": "string", "category3_name": "string", "spu_name": "string"}


def change_schema(fields: dict[str, str]) -> StructType:
    return StructType([StructField("_seq", LongType()), StructField("_part", LongType())]
                      + [StructField(n, _parse_datatype_string(t)) for n, t in fields.items()])


def newest_changes(spark: SparkSession, changes_dir: str, fields: dict[str, str]) -> KeyedTable:
    """The newest change of each row of one source table; its first field is the key."""
    return KeyedTable(spark, changes_dir, change_schema(fields), next(iter(fields)))


def dimension_changes_stream(change_stream: DataFrame, table: str, fields: dict[str, str], changes_dir: str,
                             checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Merge each batch's decoded changes of ``table`` into the keyed table of its newest changes."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        newest_changes(batch.sparkSession, changes_dir, fields).upsert(table_changes(batch, table, fields))

    return start(change_stream.writeStream.foreachBatch(write_batch), checkpoint, trigger, f"dim_{table}")


def current_dimension(spark: SparkSession, snapshot: DataFrame, changes_dir: str, fields: dict[str, str],
                      key: str) -> DataFrame:
    """Newest row per key over the snapshot and all changes that have arrived."""
    snap = snapshot.select(*[snapshot[c].cast(t).alias(c) for c, t in fields.items()])
    return latest_per_key(snap, newest_changes(spark, changes_dir, fields).rows(), key, list(fields))


def compact_dimension(dimension: DataFrame, out_dir: str) -> str:
    """Write the current dimension as a new table folder and return its path."""
    dimension.write.mode("errorifexists").parquet(out_dir)
    return out_dir


def current_table(spark: SparkSession, snapshots: Mapping[str, DataFrame], log_dir: str, table: str) -> DataFrame:
    """A table of :data:`PLAIN_TABLES` as :func:`catalogue_stream` has brought it up to date."""
    fields = PLAIN_TABLES[table]
    return current_dimension(spark, snapshots[table], f"{log_dir}/{table}", fields, next(iter(fields)))


def _with_names(skus: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    return denormalize_sku(skus, tables["base_trademark"].withColumnRenamed("tm_id", "id"), tables["base_category3"],
                           tables["spu_info"])


def current_skus(spark: SparkSession, snapshots: Mapping[str, DataFrame], log_dir: str) -> DataFrame:
    """SKUs with their names: those of the snapshots, or those that held when the SKU last changed."""
    named = _with_names(snapshots["sku_info"].select(*SKU_FIELDS), snapshots)
    return current_dimension(spark, named, f"{log_dir}/sku_info", NAMED_SKU_FIELDS, "id")


def catalogue_stream(change_stream: DataFrame, snapshots: Mapping[str, DataFrame], log_dir: str, checkpoint: str,
                     trigger: dict | None = None) -> StreamingQuery:
    """Keep provinces, users, brands, categories, product families and SKUs up to date from the change stream.

    ``snapshots`` holds each source table as it was when the stream began.  A
    changed SKU takes the names that hold once its batch's other changes are in;
    a later rename alone does not reach it.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.persist()
        for table, fields in PLAIN_TABLES.items():
            newest_changes(spark, f"{log_dir}/{table}", fields).upsert(table_changes(batch, table, fields))
        names = {t: current_table(spark, snapshots, log_dir, t) for t in ("base_trademark", "base_category3", "spu_info")}
        skus = _with_names(table_changes(batch, "sku_info", SKU_FIELDS), names)
        newest_changes(spark, f"{log_dir}/sku_info", NAMED_SKU_FIELDS).upsert(skus)
        batch.unpersist()

    return start(change_stream.writeStream.foreachBatch(write_batch), checkpoint, trigger, "catalogue")
