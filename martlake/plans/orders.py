"""Jobs over orders and order lines: flags, enrichment, matching and allocation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import allocation, matching, orders as ord_ops
from ..operators.orders import HEADER_FACT_COLUMNS, LINE_FACT_COLUMNS
from ..operators.reports import allocation_balance
from ..operators.wide import WIDE_COLUMNS
from .changes import CHANGE_MESSAGES_CTE, PROVINCE_DIM_CTE, SKU_DIM_CTE, USER_DIM_CTE
from .warehouse import Warehouse


def first_order_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each order flagged '1' when it is its user's earliest (by creation time, then id), else '0'."""
    orders = Warehouse(spark, tables_dir).orders()
    return ord_ops.flag_first_orders(orders.select("id", "user_id", "create_time")).select(
        "id", "user_id", "if_first_order")


def user_status_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users who have ordered, with their first order."""
    orders = Warehouse(spark, tables_dir).orders()
    return ord_ops.user_first_orders(orders.select("id", "user_id", "create_time"))


def order_time_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """UTC creation date and two-digit hour of every order."""
    return ord_ops.order_time_parts(Warehouse(spark, tables_dir).orders())


def order_header_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order headers with time parts, first-order flag, and province and user attributes."""
    return Warehouse(spark, tables_dir).header_facts().select(*HEADER_FACT_COLUMNS)


def encode_order_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Header facts serialised as JSON messages for the order-header topic."""
    return ord_ops.encode_headers(Warehouse(spark, tables_dir).header_facts())


def order_line_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order lines with product family, brand and category from the SKU dimension."""
    return Warehouse(spark, tables_dir).line_facts().select(*LINE_FACT_COLUMNS)


def orphan_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines whose SKU, or whose SKU's brand, is unknown, with the revenue at stake."""
    w = Warehouse(spark, tables_dir)
    return ord_ops.orphan_lines(w.lines(), w.sku_dim)


def order_total_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders whose stated original total differs from the sum of their lines."""
    w = Warehouse(spark, tables_dir)
    return ord_ops.order_total_mismatch(w.orders(), w.lines())


def orders_with_unknown_dimensions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders whose province or user has no dimension row, so enrichment leaves them blank."""
    w = Warehouse(spark, tables_dir)
    return ord_ops.orders_with_unknown_dimensions(w.orders(), w.province_dim, w.user_dim)


def join_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Header/line pairs whose creation times lie within 20 seconds."""
    w = Warehouse(spark, tables_dir)
    return matching.order_line_pairs(w.orders(), w.lines(), w.tolerance_seconds)


def join_in_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Header/line pairs sharing a 20-second window sliding by 5 seconds."""
    w = Warehouse(spark, tables_dir)
    return matching.pairs_in_windows(w.orders(), w.lines())


def unmatched_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines paired with no header, with the reason and the time gap to their order."""
    w = Warehouse(spark, tables_dir)
    return matching.unmatched_lines(w.orders(), w.lines(), w.tolerance_seconds)


def sliding_window_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct order lines per 20-second window sliding by 5 seconds."""
    return matching.sliding_window_counts(Warehouse(spark, tables_dir).lines())


def allocate_payment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each order's paid total split over all its lines, to the cent."""
    w = Warehouse(spark, tables_dir)
    return allocation.allocate_payment(w.orders(), w.lines())


def order_wide_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Header and line facts paired within 20 seconds, with each line's share of the payment."""
    return Warehouse(spark, tables_dir).wide().select(*WIDE_COLUMNS)


def allocation_balance_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders whose allocated line shares do not add up to the amount paid, and whether they are complete."""
    w = Warehouse(spark, tables_dir)
    wide = w.wide(enrich_headers=False, enrich_lines=False)
    return allocation_balance(wide, w.lines())


# Equivalent SQL (DuckDB dialect) over the raw tables registered under their own names.

ORDERS_CTE = """
orders AS (
  SELECT DISTINCT id, province_id, order_status, user_id, final_total_amount, benefit_reduce_amount,
         original_total_amount, feight_fee, expire_time, create_time, operate_time FROM order_info
),
lines AS (
  SELECT DISTINCT id, order_id, sku_id, order_price, sku_num, sku_name, create_time FROM order_detail
),
flags AS (
  SELECT id, user_id,
         CASE WHEN row_number() OVER (PARTITION BY user_id ORDER BY create_time, id) = 1 THEN '1' ELSE '0' END
           AS if_first_order
  FROM orders
)"""


def allocation_cte(source: str, name: str = "allocated") -> str:
    """CTEs splitting each order's final total over the rows of ``source`` (integer cents)."""
    w = ("(PARTITION BY order_id ORDER BY order_detail_id "
         "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)")
    return f"""
{name}_0 AS (
  SELECT *, CAST(sku_price * 100 AS HUGEINT) * sku_num AS amt_c,
         CAST(original_total_amount * 100 AS HUGEINT) AS orig_c,
         CAST(final_total_amount * 100 AS HUGEINT) AS fin_c
  FROM {source}
),
{name}_1 AS (
  SELECT *, CASE WHEN orig_c = 0 THEN CAST(0 AS HUGEINT)
                 ELSE (sn - (((sn % sd) + sd) % sd)) // sd END AS prop_c
  FROM (SELECT *, (2 * fin_c * amt_c + orig_c) * (CASE WHEN orig_c < 0 THEN -1 ELSE 1 END) AS sn,
               2 * orig_c * (CASE WHEN orig_c < 0 THEN -1 ELSE 1 END) AS sd
        FROM {name}_0)
),
{name}_2 AS (
  SELECT *, coalesce(sum(prop_c) OVER {w}, 0) AS prop_before,
         amt_c = orig_c - coalesce(sum(amt_c) OVER {w}, 0) AS closing
  FROM {name}_1
),
{name}_3 AS (
  SELECT *, coalesce(sum(CASE WHEN closing THEN 1 ELSE 0 END) OVER {w}, 0) AS closings_before
  FROM {name}_2
),
{name} AS (
  SELECT * EXCLUDE (amt_c, orig_c, fin_c, sn, sd, prop_c, prop_before, closing, closings_before),
    CAST(CAST(amt_c AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(38,2)) AS amount,
    CAST(CAST(CASE WHEN closing AND closings_before = 0 THEN fin_c - prop_before ELSE prop_c END
              AS DECIMAL(36,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(16,2)) AS final_detail_amount
  FROM {name}_3
)"""


HEADER_FACTS_CTE = f"""{CHANGE_MESSAGES_CTE}, {PROVINCE_DIM_CTE}, {USER_DIM_CTE}, {ORDERS_CTE},
header_facts AS (
  SELECT o.*, CAST(o.create_time AT TIME ZONE 'UTC' AS DATE) AS create_date,
         strftime(o.create_time AT TIME ZONE 'UTC', '%H') AS create_hour, f.if_first_order,
         p.name AS province_name, p.area_code AS province_area_code, p.iso_code AS province_iso_code,
         u.age_group AS user_age_group, u.gender_name AS user_gender
  FROM orders o JOIN flags f USING (id)
  LEFT JOIN province_dim p ON p.id = o.province_id
  LEFT JOIN user_dim u ON u.id = o.user_id
)"""

WIDE_CTE = f"""{HEADER_FACTS_CTE}, {SKU_DIM_CTE},
line_facts AS (
  SELECT l.*, s.spu_id, s.tm_id, s.category3_id, s.spu_name, s.tm_name, s.category3_name
  FROM lines l LEFT JOIN sku_dim s ON s.id = l.sku_id
),
pairs AS (
  SELECT l.id AS order_detail_id, h.id AS order_id, h.order_status, h.create_time, h.user_id, l.sku_id,
         l.order_price AS sku_price, l.sku_num, l.sku_name, h.benefit_reduce_amount, h.feight_fee,
         h.original_total_amount, h.final_total_amount, h.if_first_order, h.province_name,
         h.province_area_code, h.user_age_group, h.user_gender, h.create_date AS dt, l.spu_id, l.tm_id,
         l.category3_id, l.spu_name, l.tm_name, l.category3_name
  FROM header_facts h JOIN line_facts l
    ON l.order_id = h.id
   AND l.create_time BETWEEN h.create_time - INTERVAL 20 SECOND AND h.create_time + INTERVAL 20 SECOND
),
{allocation_cte("pairs", "wide_alloc")},
wide AS (
  SELECT order_detail_id, order_id, order_status, create_time, user_id, sku_id, sku_price, sku_num, sku_name,
         benefit_reduce_amount, feight_fee, original_total_amount, final_total_amount, final_detail_amount,
         if_first_order, province_name, province_area_code, user_age_group, user_gender, dt, spu_id, tm_id,
         category3_id, spu_name, tm_name, category3_name
  FROM wide_alloc
)"""

FIRST_ORDER_FLAGS_SQL = f"""WITH {ORDERS_CTE}
SELECT id, user_id, if_first_order FROM flags"""

USER_STATUS_TABLE_SQL = f"""WITH {ORDERS_CTE}
SELECT user_id, '1' AS if_consumed, id AS first_order_id FROM flags WHERE if_first_order = '1'"""

ORDER_TIME_PARTS_SQL = f"""WITH {ORDERS_CTE}
SELECT id, CAST(create_time AT TIME ZONE 'UTC' AS DATE) AS create_date,
       strftime(create_time AT TIME ZONE 'UTC', '%H') AS create_hour FROM orders"""

ORDER_HEADER_FACTS_SQL = f"""WITH {HEADER_FACTS_CTE}
SELECT id, province_id, order_status, user_id, final_total_amount, benefit_reduce_amount, original_total_amount,
       feight_fee, expire_time, create_time, operate_time, create_date, create_hour, if_first_order,
       province_name, province_area_code, province_iso_code, user_age_group, user_gender
FROM header_facts"""

ORDER_LINE_FACTS_SQL = f"""WITH {CHANGE_MESSAGES_CTE}, {SKU_DIM_CTE}, {ORDERS_CTE}
SELECT l.id, l.order_id, l.sku_id, l.order_price, l.sku_num, l.sku_name, l.create_time, s.spu_id, s.tm_id,
       s.category3_id, s.spu_name, s.tm_name, s.category3_name
FROM lines l LEFT JOIN sku_dim s ON s.id = l.sku_id"""

ORPHAN_ORDER_LINES_SQL = f"""WITH {CHANGE_MESSAGES_CTE}, {SKU_DIM_CTE}, {ORDERS_CTE}
SELECT l.id, l.order_id, l.sku_id, CASE WHEN s.id IS NULL THEN 'sku' ELSE 'brand' END AS reason,
       CAST(l.order_price * l.sku_num AS DECIMAL(38,2)) AS amount
FROM lines l LEFT JOIN sku_dim s ON s.id = l.sku_id
WHERE s.id IS NULL OR s.tm_name IS NULL"""

ORDER_TOTAL_MISMATCH_SQL = f"""WITH {ORDERS_CTE}
, t AS (SELECT order_id, CAST(sum(order_price * sku_num) AS DECIMAL(38,2)) AS lines_total FROM lines GROUP BY 1)
SELECT o.id, o.original_total_amount, t.lines_total,
       CAST(o.original_total_amount - t.lines_total AS DECIMAL(38,2)) AS difference
FROM orders o JOIN t ON t.order_id = o.id
WHERE o.original_total_amount <> t.lines_total"""

ORDERS_WITH_UNKNOWN_DIMENSIONS_SQL = f"""WITH {HEADER_FACTS_CTE}
SELECT o.id, o.province_id, o.user_id, p.id IS NULL AS province_missing, u.id IS NULL AS user_missing
FROM orders o LEFT JOIN province_dim p ON p.id = o.province_id LEFT JOIN user_dim u ON u.id = o.user_id
WHERE p.id IS NULL OR u.id IS NULL"""

JOIN_ORDER_LINES_SQL = f"""WITH {ORDERS_CTE}
SELECT o.id AS order_id, l.id AS order_detail_id, o.create_time AS order_time, l.create_time AS line_time
FROM orders o JOIN lines l ON l.order_id = o.id
 AND l.create_time BETWEEN o.create_time - INTERVAL 20 SECOND AND o.create_time + INTERVAL 20 SECOND"""

JOIN_IN_WINDOWS_SQL = f"""WITH {ORDERS_CTE}
, p AS (
  SELECT o.id AS order_id, l.id AS order_detail_id,
         least(epoch_us(o.create_time), epoch_us(l.create_time)) AS hi,
         greatest(epoch_us(o.create_time), epoch_us(l.create_time)) - 20000000 AS lo
  FROM orders o JOIN lines l ON l.order_id = o.id
)
SELECT order_id, order_detail_id, CAST(floor(hi / 5000000) - floor(lo / 5000000) AS INTEGER) AS windows
FROM p WHERE hi > lo AND floor(hi / 5000000) - floor(lo / 5000000) > 0"""

UNMATCHED_ORDER_LINES_SQL = f"""WITH {ORDERS_CTE}
SELECT l.id, l.order_id, CASE WHEN o.id IS NULL THEN 'no_order' ELSE 'out_of_bound' END AS reason,
       CASE WHEN o.id IS NOT NULL
            THEN CAST(trunc((epoch_us(l.create_time) - epoch_us(o.create_time)) / 1000000.0) AS BIGINT) END
         AS gap_seconds
FROM lines l LEFT JOIN orders o ON o.id = l.order_id
WHERE o.id IS NULL
   OR NOT (l.create_time BETWEEN o.create_time - INTERVAL 20 SECOND AND o.create_time + INTERVAL 20 SECOND)"""

SLIDING_WINDOW_ARRIVALS_SQL = f"""WITH {ORDERS_CTE}
, w AS (SELECT epoch_us(create_time) // 5000000 - k AS w FROM lines, range(0, 4) r(k))
SELECT make_timestamp(w * 5000000) AT TIME ZONE 'UTC' AS window_start,
       make_timestamp(w * 5000000 + 20000000) AT TIME ZONE 'UTC' AS window_end,
       CAST(count(*) AS BIGINT) AS lines
FROM w GROUP BY w"""

ALLOCATE_PAYMENT_SQL = f"""WITH {ORDERS_CTE}
, joined AS (
  SELECT o.id AS order_id, l.id AS order_detail_id, l.order_price AS sku_price, l.sku_num,
         o.original_total_amount, o.final_total_amount
  FROM orders o JOIN lines l ON l.order_id = o.id
),
{allocation_cte("joined")}
SELECT order_id, order_detail_id, amount, final_detail_amount FROM allocated"""

ORDER_WIDE_FACTS_SQL = f"""WITH {WIDE_CTE}
SELECT * FROM wide"""

ALLOCATION_BALANCE_CHECK_SQL = f"""WITH {WIDE_CTE}
, per_order AS (
  SELECT order_id, any_value(final_total_amount) AS final_total_amount,
         any_value(original_total_amount) AS original_total_amount,
         CAST(sum(final_detail_amount) AS DECIMAL(38,2)) AS allocated, count(*) AS paired_lines,
         sum(sku_price * sku_num) AS paired_amount
  FROM wide GROUP BY order_id
), all_lines AS (SELECT order_id, count(*) AS n FROM lines GROUP BY order_id)
SELECT p.order_id, p.final_total_amount, p.allocated, CAST(p.paired_lines AS BIGINT) AS paired_lines,
       coalesce(p.paired_lines = a.n AND p.paired_amount = p.original_total_amount, false) AS complete
FROM per_order p LEFT JOIN all_lines a USING (order_id)
WHERE p.allocated <> p.final_total_amount"""
