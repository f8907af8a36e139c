"""Order headers and lines: deduplication, first-order flags and enrichment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.jsonfields import encode_json
from ..functions.money import line_amount
from ..functions.timeparts import utc_date, utc_hour

ORDER_COLUMNS = ["id", "province_id", "order_status", "user_id", "final_total_amount",
                 "benefit_reduce_amount", "original_total_amount", "feight_fee", "expire_time",
                 "create_time", "operate_time"]
LINE_COLUMNS = ["id", "order_id", "sku_id", "order_price", "sku_num", "sku_name", "create_time"]
HEADER_FACT_COLUMNS = ORDER_COLUMNS + ["create_date", "create_hour", "if_first_order", "province_name",
                                       "province_area_code", "province_iso_code", "user_age_group",
                                       "user_gender"]
LINE_FACT_COLUMNS = LINE_COLUMNS + ["spu_id", "tm_id", "category3_id", "spu_name", "tm_name",
                                    "category3_name"]


def distinct_orders(order_info: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per order id; repeated rows are exact copies.  Hash-partitions by id."""
    cols = columns or ORDER_COLUMNS
    return order_info.select(*cols).dropDuplicates(["id"])


def distinct_lines(order_detail: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per line id; repeated rows are exact copies.

    Lines are hash-partitioned by their order, so that joining them to it and
    sharing its payment among them need no further shuffle.
    """
    lines = order_detail.select(*(columns or LINE_COLUMNS))
    return lines.repartition("order_id").dropDuplicates(["order_id", "id"])


def order_time_parts(orders: DataFrame) -> DataFrame:
    return orders.select("id", utc_date(F.col("create_time")).alias("create_date"),
                         utc_hour(F.col("create_time")).alias("create_hour"))


def user_first_orders(orders: DataFrame) -> DataFrame:
    """Per user, the earliest order by (create_time, id), found with a partial aggregate.

    A user placing a large share of all orders is reduced map-side, so no single
    reducer receives all of that user's orders.
    """
    return (orders.groupBy("user_id")
            .agg(F.min(F.struct("create_time", "id")).alias("_first"))
            .select("user_id", F.lit("1").alias("if_consumed"), F.col("_first.id").alias("first_order_id")))


def flag_first_orders(orders: DataFrame) -> DataFrame:
    """Add ``if_first_order``: '1' for each user's first order, else '0'."""
    return flag_with_firsts(orders, orders)


def flag_with_firsts(orders: DataFrame, all_orders: DataFrame) -> DataFrame:
    """Flag ``orders`` using the first orders found over ``all_orders``.

    The flag is attached by joining on the order id (unique, evenly spread)
    rather than on the user id, which would send a frequent buyer's orders to
    one task.
    """
    marks = (user_first_orders(all_orders)
             .select(F.col("first_order_id").alias("_fid"), F.lit("1").alias("_flag")))
    flagged = orders.join(marks, orders.id == marks._fid, "left")
    return flagged.select(*orders.columns, F.coalesce("_flag", F.lit("0")).alias("if_first_order"))


def attach_header_dimensions(flagged: DataFrame, provinces: DataFrame, users: DataFrame) -> DataFrame:
    """Time parts plus province and user attributes by left lookups; missing keys leave NULLs."""
    prov = provinces.select(F.col("id").alias("_pid"), F.col("name").alias("province_name"),
                            F.col("area_code").alias("province_area_code"),
                            F.col("iso_code").alias("province_iso_code"))
    usr = users.select(F.col("id").alias("_uid"), F.col("age_group").alias("user_age_group"),
                       F.col("gender_name").alias("user_gender"))
    out = (flagged.join(prov, flagged.province_id == prov._pid, "left")
           .join(usr, flagged.user_id == usr._uid, "left"))
    return out.select(*ORDER_COLUMNS, utc_date(F.col("create_time")).alias("create_date"),
                      utc_hour(F.col("create_time")).alias("create_hour"), "if_first_order",
                      "province_name", "province_area_code", "province_iso_code", "user_age_group",
                      "user_gender")


def enrich_headers(orders: DataFrame, provinces: DataFrame, users: DataFrame,
                   all_orders: DataFrame | None = None) -> DataFrame:
    """Header facts: time parts, first-order flag, province and user attributes.

    ``all_orders`` (default ``orders``) is the order history first orders are
    taken from, so a date-bounded subset is still flagged against all history.
    """
    flagged = flag_with_firsts(orders, all_orders if all_orders is not None else orders)
    return attach_header_dimensions(flagged, provinces, users)


def bare_headers(orders: DataFrame) -> DataFrame:
    """Header rows shaped like header facts, with the looked-up columns NULL."""
    nulls = {"if_first_order": "string", "province_name": "string", "province_area_code": "string",
             "province_iso_code": "string", "user_age_group": "string", "user_gender": "string"}
    return orders.select(*ORDER_COLUMNS, utc_date(F.col("create_time")).alias("create_date"),
                         utc_hour(F.col("create_time")).alias("create_hour"),
                         *[F.lit(None).cast(t).alias(c) for c, t in nulls.items()])


def bare_lines(lines: DataFrame) -> DataFrame:
    """Line rows shaped like line facts, with the SKU dimension columns NULL."""
    nulls = {"spu_id": "bigint", "tm_id": "bigint", "category3_id": "bigint", "spu_name": "string",
             "tm_name": "string", "category3_name": "string"}
    return lines.select(*LINE_COLUMNS, *[F.lit(None).cast(t).alias(c) for c, t in nulls.items()])


def enrich_lines(lines: DataFrame, dim_sku: DataFrame) -> DataFrame:
    """Line facts: product family, brand and category from the SKU dimension (left lookup)."""
    sku = dim_sku.select(F.col("id").alias("_sku"), F.col("spu_id"), F.col("tm_id"), F.col("category3_id"),
                         "spu_name", "tm_name", "category3_name")
    out = lines.join(sku, lines.sku_id == sku._sku, "left")
    return out.select(*LINE_FACT_COLUMNS)


def encode_headers(headers: DataFrame) -> DataFrame:
    """JSON message per header fact for the next layer: id and value."""
    return headers.select("id", encode_json(HEADER_FACT_COLUMNS).alias("value"))


def orphan_lines(lines: DataFrame, dim_sku: DataFrame) -> DataFrame:
    """Lines whose SKU is unknown ('sku') or whose SKU has no brand name ('brand')."""
    sku = dim_sku.select(F.col("id").alias("_sku"), "tm_name", F.lit(True).alias("_known"))
    joined = lines.join(sku, lines.sku_id == sku._sku, "left")
    reason = (F.when(F.col("_known").isNull(), F.lit("sku"))
              .when(F.col("tm_name").isNull(), F.lit("brand")))
    return (joined.select("id", "order_id", "sku_id", reason.alias("reason"),
                          line_amount(F.col("order_price"), F.col("sku_num")).alias("amount"))
            .where(F.col("reason").isNotNull()))


def order_total_mismatch(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Orders whose original total differs from the sum of their lines."""
    totals = (lines.groupBy("order_id")
              .agg(F.sum(line_amount(F.col("order_price"), F.col("sku_num"))).cast("decimal(38,2)")
                   .alias("lines_total")))
    joined = orders.select("id", "original_total_amount").join(
        totals, orders.id == totals.order_id, "inner")
    diff = (F.col("original_total_amount").cast("decimal(38,2)") - F.col("lines_total")).cast("decimal(38,2)")
    return (joined.select("id", "original_total_amount", "lines_total", diff.alias("difference"))
            .where(F.col("difference") != 0))


def orders_with_unknown_dimensions(orders: DataFrame, provinces: DataFrame, users: DataFrame) -> DataFrame:
    prov = provinces.select(F.col("id").alias("_pid"), F.lit(True).alias("_p"))
    usr = users.select(F.col("id").alias("_uid"), F.lit(True).alias("_u"))
    joined = (orders.select("id", "province_id", "user_id")
              .join(prov, F.col("province_id") == prov._pid, "left")
              .join(usr, F.col("user_id") == usr._uid, "left"))
    out = joined.select("id", "province_id", "user_id", F.col("_p").isNull().alias("province_missing"),
                        F.col("_u").isNull().alias("user_missing"))
    return out.where(F.col("province_missing") | F.col("user_missing"))
