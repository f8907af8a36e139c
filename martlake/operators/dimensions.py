"""Type-1 dimensions: a snapshot plus routed changes, newest change per key wins.

Each dimension is one aggregation over ``snapshot UNION changes`` keyed by id,
taking the row with the highest change sequence (the snapshot ranks below every
change).  A delete carries the row as it was and overwrites like an update; no
key is ever removed.  The result is deterministic, so rebuilding after a replayed
batch gives the same table.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.jsonfields import typed_field, with_parsed
from ..functions.money import MONEY
from ..functions.people import age_group, gender_label, user_age
from .changes import maxwell_routed, table_changes

PROVINCE_FIELDS = {"id": "bigint", "name": "string", "area_code": "string", "iso_code": "string"}
USER_FIELDS = {"id": "bigint", "user_level": "string", "birthday": "date", "gender": "string"}
TRADEMARK_FIELDS = {"tm_id": "bigint", "tm_name": "string"}
CATEGORY3_FIELDS = {"id": "bigint", "name": "string", "category2_id": "bigint"}
SPU_FIELDS = {"id": "bigint", "spu_name": "string"}
SKU_FIELDS = {"id": "bigint", "spu_id": "bigint", "price": MONEY, "sku_name": "string",
              "tm_id": "bigint", "category3_id": "bigint", "create_time": "timestamp"}

SNAPSHOT_SEQUENCE = -1


def latest_per_key(snapshot: DataFrame, changes: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Upsert: current row per key from a snapshot and sequenced changes.

    ``changes`` carries ``_seq`` (message offset) and ``_part`` (message partition).
    The maximum of ``struct(_seq, _part, ...)`` picks the newest change, ties broken
    deterministically, with a map-side partial aggregate.
    """
    others = [c for c in columns if c != key]
    base = snapshot.select(F.lit(SNAPSHOT_SEQUENCE).cast("long").alias("_seq"),
                           F.lit(SNAPSHOT_SEQUENCE).cast("long").alias("_part"),
                           *[F.col(c) for c in columns])
    delta = changes.where(F.col(key).isNotNull()).select("_seq", "_part", *columns)
    merged = base.unionByName(delta)
    newest = merged.groupBy(key).agg(F.max(F.struct("_seq", "_part", *others)).alias("_row"))
    return newest.select(key, *[F.col(f"_row.{c}").alias(c) for c in others])


def _cast_snapshot(snapshot: DataFrame, fields: dict[str, str]) -> DataFrame:
    return snapshot.select(*[F.col(c).cast(t).alias(c) for c, t in fields.items()])


def province_dimension(base_province: DataFrame, db_changes: DataFrame) -> DataFrame:
    snap = _cast_snapshot(base_province, PROVINCE_FIELDS)
    return latest_per_key(snap, table_changes(db_changes, "base_province", PROVINCE_FIELDS),
                          "id", list(PROVINCE_FIELDS))


def user_rows(user_info: DataFrame, db_changes: DataFrame) -> DataFrame:
    snap = _cast_snapshot(user_info, USER_FIELDS)
    return latest_per_key(snap, table_changes(db_changes, "user_info", USER_FIELDS), "id", list(USER_FIELDS))


def with_user_attributes(users: DataFrame, as_of) -> DataFrame:
    """Add age, age band and gender label as of a given date."""
    as_of = as_of if isinstance(as_of, _dt.date) else _dt.date.fromisoformat(str(as_of))
    age = user_age(F.col("birthday"), F.lit(as_of))
    return users.withColumn("age", age).select(
        *users.columns, "age", age_group(F.col("age")).alias("age_group"),
        gender_label(F.col("gender")).alias("gender_name"))


def user_dimension(user_info: DataFrame, db_changes: DataFrame, as_of="2025-06-30") -> DataFrame:
    dim = with_user_attributes(user_rows(user_info, db_changes), as_of)
    return dim.select("id", "user_level", "birthday", "gender", "age_group", "gender_name")


def user_history(user_info: DataFrame, db_changes: DataFrame) -> DataFrame:
    """Every state of each user with the time it was valid; the open one is current.

    States follow each other in message order.  One that changes nothing opens no
    new period, which also disposes of repeated messages.
    """
    routed = maxwell_routed(db_changes.where(F.col("table") == "user_info"))
    changed = with_parsed(routed, "data", ["msg_offset", "msg_partition", "ts"]).select(
        "msg_offset", "msg_partition", "ts", *[typed_field(F.col("_v"), c, t).alias(c) for c, t in USER_FIELDS.items()])
    none = F.lit(None)
    known = _cast_snapshot(user_info, USER_FIELDS).select(
        none.cast("long").alias("msg_offset"), none.cast("int").alias("msg_partition"), none.cast("long").alias("ts"),
        *USER_FIELDS)
    in_order = Window.partitionBy("id").orderBy("msg_offset", "msg_partition")
    state = F.struct("user_level", "birthday", "gender")
    periods = (known.union(changed.where("id is not null"))
               .withColumn("same", F.lag(state).over(in_order).eqNullSafe(state)).where("not same")
               .withColumn("version", F.row_number().over(in_order))
               .withColumn("next_ts", F.lead("ts").over(in_order)))
    return periods.select("id", "version", "user_level", "birthday", "gender",
                          F.timestamp_seconds("ts").alias("valid_from"), F.timestamp_seconds("next_ts").alias("valid_to"),
                          F.col("next_ts").isNull().alias("is_current"))


def trademark_dimension(base_trademark: DataFrame, db_changes: DataFrame) -> DataFrame:
    snap = _cast_snapshot(base_trademark, TRADEMARK_FIELDS)
    dim = latest_per_key(snap, table_changes(db_changes, "base_trademark", TRADEMARK_FIELDS),
                         "tm_id", list(TRADEMARK_FIELDS))
    return dim.select(F.col("tm_id").alias("id"), "tm_name")


def category3_dimension(base_category3: DataFrame, db_changes: DataFrame) -> DataFrame:
    snap = _cast_snapshot(base_category3, CATEGORY3_FIELDS)
    return latest_per_key(snap, table_changes(db_changes, "base_category3", CATEGORY3_FIELDS),
                          "id", list(CATEGORY3_FIELDS))


def spu_dimension(spu_info: DataFrame, db_changes: DataFrame) -> DataFrame:
    snap = _cast_snapshot(spu_info, SPU_FIELDS)
    return latest_per_key(snap, table_changes(db_changes, "spu_info", SPU_FIELDS), "id", list(SPU_FIELDS))


def sku_rows(sku_info: DataFrame, db_changes: DataFrame) -> DataFrame:
    snap = _cast_snapshot(sku_info, SKU_FIELDS)
    return latest_per_key(snap, table_changes(db_changes, "sku_info", SKU_FIELDS), "id", list(SKU_FIELDS))


def denormalize_sku(skus: DataFrame, trademarks: DataFrame, categories: DataFrame,
                    spus: DataFrame) -> DataFrame:
    """Add brand, leaf-category and product-family names to SKU rows by left lookups.

    The lookups are catalogue-sized; Spark broadcasts them when their measured size
    is under the broadcast threshold and shuffles otherwise.
    """
    tm = trademarks.select(F.col("id").alias("_tm_id"), "tm_name")
    c3 = categories.select(F.col("id").alias("_c3_id"), F.col("name").alias("category3_name"))
    spu = spus.select(F.col("id").alias("_spu_id"), "spu_name")
    out = (skus.join(tm, skus.tm_id == tm._tm_id, "left")
           .join(c3, skus.category3_id == c3._c3_id, "left")
           .join(spu, skus.spu_id == spu._spu_id, "left"))
    return out.select(*[skus[c] for c in skus.columns], "tm_name", "category3_name", "spu_name")


def lookup_by_keys(dim: DataFrame, keys: DataFrame, key: str = "id") -> DataFrame:
    """Dimension rows whose key occurs in ``keys`` (first column), each once."""
    k = keys.select(F.col(keys.columns[0]).alias(key))
    return dim.join(k, key, "left_semi")
