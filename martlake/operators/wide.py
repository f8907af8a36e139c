"""The wide order fact: enriched headers joined to enriched lines, payment allocated.

Plan shape: header facts and line facts are both hash-partitioned by order id
for the time-bounded join, and the allocation window is partitioned by the same
key, so the join's output partitioning is reused and the window adds only a
sort within partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .allocation import allocate
from .matching import join_in_time

WIDE_COLUMNS = ["order_detail_id", "order_id", "order_status", "create_time", "user_id", "sku_id",
                "sku_price", "sku_num", "sku_name", "benefit_reduce_amount", "feight_fee",
                "original_total_amount", "final_total_amount", "final_detail_amount", "if_first_order",
                "province_name", "province_area_code", "user_age_group", "user_gender", "dt", "spu_id",
                "tm_id", "category3_id", "spu_name", "tm_name", "category3_name"]

_HEADER_FIELDS = ["id", "order_status", "create_time", "user_id", "benefit_reduce_amount", "feight_fee",
                  "original_total_amount", "final_total_amount", "if_first_order", "province_name",
                  "province_area_code", "user_age_group", "user_gender", "create_date"]
_LINE_FIELDS = ["id", "order_id", "sku_id", "order_price", "sku_num", "sku_name", "create_time", "spu_id",
                "tm_id", "category3_id", "spu_name", "tm_name", "category3_name"]


def pair_rows(headers: DataFrame, lines: DataFrame, tolerance_seconds: int | None = 20) -> DataFrame:
    """Merge a header fact and a line fact into one wide row (before allocation)."""
    pairs = join_in_time(headers.select(*_HEADER_FIELDS), lines.select(*_LINE_FIELDS), tolerance_seconds)
    return pairs.select(
        F.col("l_id").alias("order_detail_id"), F.col("o_id").alias("order_id"),
        F.col("o_order_status").alias("order_status"), F.col("o_create_time").alias("create_time"),
        F.col("o_user_id").alias("user_id"), F.col("l_sku_id").alias("sku_id"),
        F.col("l_order_price").alias("sku_price"), F.col("l_sku_num").alias("sku_num"),
        F.col("l_sku_name").alias("sku_name"),
        F.col("o_benefit_reduce_amount").alias("benefit_reduce_amount"),
        F.col("o_feight_fee").alias("feight_fee"),
        F.col("o_original_total_amount").alias("original_total_amount"),
        F.col("o_final_total_amount").alias("final_total_amount"),
        F.col("o_if_first_order").alias("if_first_order"), F.col("o_province_name").alias("province_name"),
        F.col("o_province_area_code").alias("province_area_code"),
        F.col("o_user_age_group").alias("user_age_group"), F.col("o_user_gender").alias("user_gender"),
        F.col("o_create_date").alias("dt"), F.col("l_spu_id").alias("spu_id"), F.col("l_tm_id").alias("tm_id"),
        F.col("l_category3_id").alias("category3_id"), F.col("l_spu_name").alias("spu_name"),
        F.col("l_tm_name").alias("tm_name"), F.col("l_category3_name").alias("category3_name"))


def order_wide(headers: DataFrame, lines: DataFrame, tolerance_seconds: int | None = 20) -> DataFrame:
    """Wide rows for every header/line pair, with each line's share of the payment."""
    allocated = allocate(pair_rows(headers, lines, tolerance_seconds))
    return allocated.select(*WIDE_COLUMNS)
