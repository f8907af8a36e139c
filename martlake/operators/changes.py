"""Change-data-capture feeds: routing, quarantine and decoding of row payloads.

Two envelope forms arrive from the source database's log.  The Maxwell form
holds one row per message in ``data``; the Canal form holds a batch of rows as
an array.  Routing sends each consumed row to a per-table topic ``ods_<table>``
with its message position as the change sequence, so later upserts can keep
the newest change per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.jsonfields import is_nonempty_object, is_object, typed_field, with_parsed

MAXWELL_KEY = ["msg_partition", "msg_offset"]

# Tables whose order inserts feed the fact jobs, and dimension tables whose every
# change (deletes included) feeds the dimension jobs.
FACT_INSERT_TABLES = ("order_info", "order_detail")
DIMENSION_TABLES = ("base_province", "user_info", "sku_info", "base_trademark",
                    "base_category3", "spu_info")


def distinct_changes(db_changes: DataFrame) -> DataFrame:
    return db_changes.dropDuplicates(MAXWELL_KEY)


def maxwell_routed(db_changes: DataFrame, fact_tables=FACT_INSERT_TABLES,
                   dimension_tables=DIMENSION_TABLES) -> DataFrame:
    """Filter of consumed changes: fact inserts and every dimension change, with a non-empty payload."""
    table, kind = F.col("table"), F.col("type")
    wanted = ((table.isin(*fact_tables) & (kind == F.lit("insert")))
              | table.isin(*dimension_tables))
    return db_changes.where(wanted & F.col("data").isNotNull() & is_nonempty_object(F.col("data")))


def route_maxwell(db_changes: DataFrame) -> DataFrame:
    """One row per routed message: position, ``ods_<table>`` topic and the payload unchanged."""
    routed = maxwell_routed(distinct_changes(db_changes))
    return routed.select("msg_partition", "msg_offset",
                         F.concat(F.lit("ods_"), F.col("table")).alias("topic"),
                         F.col("data").alias("value"))


def quarantine_changes(db_changes: DataFrame) -> DataFrame:
    """Messages whose payload is present but is not a JSON object, kept unchanged for repair."""
    msgs = distinct_changes(db_changes)
    return (msgs.where(F.col("data").isNotNull() & ~is_object(F.col("data")))
            .select("msg_partition", "msg_offset", "table", "type", "data"))


def route_canal(canal_changes: DataFrame) -> DataFrame:
    """Rows of insert batches (type exactly 'INSERT'), one per array element, to ``ods_<table>``."""
    msgs = canal_changes.dropDuplicates(["msg_offset"]).where(F.col("type") == F.lit("INSERT"))
    exploded = msgs.select("msg_offset", "table", F.posexplode("data").alias("pos0", "value"))
    return exploded.select("msg_offset", (F.col("pos0") + 1).cast("int").alias("pos"),
                           F.concat(F.lit("ods_"), F.col("table")).alias("topic"), "value")


def decode_rows(routed: DataFrame, fields: dict[str, str], payload_col: str = "data",
                sequence_col: str = "msg_offset", partition_col: str | None = "msg_partition") -> DataFrame:
    """Typed columns read by exact name from the JSON payload, plus the change sequence.

    ``fields`` maps column name to Spark type.  Text numbers are cast; values that
    do not cast become NULL.
    """
    keyed = routed.select(
        F.col(sequence_col).cast("long").alias("_seq"),
        (F.col(partition_col).cast("long") if partition_col else F.lit(0).cast("long")).alias("_part"),
        F.col(payload_col).alias("_payload"))
    staged = with_parsed(keyed, "_payload", ["_seq", "_part"])
    return staged.select("_seq", "_part", *[typed_field(F.col("_v"), name, t).alias(name)
                                             for name, t in fields.items()])


def table_changes(db_changes: DataFrame, table: str, fields: dict[str, str]) -> DataFrame:
    """Routed changes of one source table decoded into typed columns with ``_seq``/``_part``."""
    routed = maxwell_routed(db_changes.where(F.col("table") == F.lit(table)))
    return decode_rows(routed, fields)


def latest_order_status(orders: DataFrame, db_changes: DataFrame) -> DataFrame:
    """Status of each order: that of its newest ``update`` message, or else the one it was inserted with."""
    updates = db_changes.where((F.col("table") == "order_info") & (F.col("type") == "update"))
    read = with_parsed(updates, "data", ["msg_offset", "ts"]).select(
        typed_field(F.col("_v"), "id", "long").alias("id"), F.col("msg_offset").cast("long").alias("seq"),
        typed_field(F.col("_v"), "order_status", "string").alias("order_status"), "ts")
    known = orders.select("id", F.lit(-1).cast("long"), "order_status", F.lit(None).cast("long"))
    newest = (read.where("id is not null and order_status is not null").union(known)
              .groupBy("id").agg(F.max(F.struct("seq", "order_status", "ts")).alias("last")))
    return newest.select("id", "last.order_status", F.timestamp_seconds("last.ts").alias("changed_at"))


def price_changes(skus: DataFrame, db_changes: DataFrame) -> DataFrame:
    """Each message that changes a SKU's price, with the price before it and when that one came."""
    money = "decimal(16,2)"
    routed = maxwell_routed(distinct_changes(db_changes.where(F.col("table") == "sku_info")))
    prices = with_parsed(routed, "data", ["msg_partition", "msg_offset", "ts"]).select(
        "msg_partition", "msg_offset", typed_field(F.col("_v"), "id", "long").alias("sku_id"), "ts",
        typed_field(F.col("_v"), "price", money).alias("price")).where("sku_id is not null and price is not null")
    known = skus.select(F.lit(None).cast("int"), F.lit(None).cast("long"), "id", F.lit(None).cast("long"),
                        F.col("price").cast(money))
    in_order = Window.partitionBy("sku_id").orderBy(F.col("msg_offset").asc_nulls_first())
    steps = prices.union(known).withColumn("before", F.lag("price").over(in_order)).where(
        "before is null or before <> price")
    return (steps.withColumn("previous_at", F.timestamp_seconds(F.lag("ts").over(in_order)))
            .where("before is not null")
            .select("msg_partition", "msg_offset", "sku_id", F.timestamp_seconds("ts").alias("changed_at"), "price",
                    F.col("before").alias("previous_price"), "previous_at"))
