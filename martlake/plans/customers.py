"""Jobs about customers: visits, identities, product interest, baskets and recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import baskets, behaviour, history, segments
from ..operators.orders import distinct_lines, distinct_orders
from ..session import saved
from .changes import CHANGE_MESSAGES_CTE
from .logs import LOG_MESSAGES_CTE
from .warehouse import Warehouse


def app_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits of each device, with length, page views, entry page and exit page."""
    return behaviour.sessions(Warehouse(spark, tables_dir).app_log)


def person_identities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The person behind each device, so that one person on several devices counts once."""
    w = Warehouse(spark, tables_dir)
    return behaviour.person_identities(w.app_log, w.tables.read("dau_history", ["mid", "uid"]))


def sku_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each SKU from being shown to being viewed, put in the cart and ordered."""
    w = Warehouse(spark, tables_dir)
    lines = distinct_lines(w.tables.read("order_detail"), ["id", "order_id", "sku_id", "sku_num"])
    return behaviour.sku_conversion(behaviour.sku_touches(w.app_log), lines)


def bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SKUs bought in the same order, and how much more often than chance."""
    return baskets.bought_together(Warehouse(spark, tables_dir).tables.read("order_detail", ["order_id", "sku_id"]))


def recommend_skus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five SKUs for each customer, from what they bought and viewed and what others bought with it."""
    w = Warehouse(spark, tables_dir)
    lines = w.tables.read("order_detail", ["order_id", "sku_id"])
    buyers = w.tables.read("order_info", [F.col("id").alias("order_id"), "user_id"])
    touches = behaviour.sku_touches(w.app_log).where(F.col("kind") == behaviour.VIEW)
    viewed = touches.select(F.trim("uid").try_cast("long").alias("user_id"), "sku_id").where("user_id is not null")
    bought = saved(buyers.join(lines, "order_id").select("user_id", "sku_id").distinct(), "bought")
    return baskets.recommend(bought, viewed, saved(baskets.bought_together(lines), "pairs"))


def orders_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders with the attributes that their customer and province had when they were placed."""
    t = Warehouse(spark, tables_dir).tables
    orders = distinct_orders(t.read("order_info"), ["id", "user_id", "province_id", "create_time"])
    changes = t.read("db_changes", ["msg_partition", "msg_offset", "table", "type", "ts", "data"])
    return history.orders_as_of(orders, t.read("user_info"), t.read("base_province"), changes)


def order_attribution(spark: SparkSession, tables_dir: str, days: int = 7) -> DataFrame:
    """The app channel and device through which each order's customer last came, within a week before it."""
    w = Warehouse(spark, tables_dir)
    orders = distinct_orders(w.tables.read("order_info"), ["id", "user_id", "create_time", "final_total_amount"])
    return history.order_attribution(orders, w.app_log, days)


def purchase_funnel(spark: SparkSession, tables_dir: str, hours: int = 24) -> DataFrame:
    """How many devices get from the home page to a product, the cart, the checkout and the payment each day."""
    return behaviour.purchase_funnel(Warehouse(spark, tables_dir).app_log, hours=hours)


def customer_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers scored from 1 to 5 by how recently, how often and for how much they order."""
    orders = Warehouse(spark, tables_dir).tables.read("order_info")
    return segments.customer_segments(distinct_orders(orders, ["id", "user_id", "create_time", "final_total_amount"]))


# Equivalent SQL (DuckDB dialect) over the raw tables registered under their own names.

APP_SESSIONS_SQL = f"""WITH {LOG_MESSAGES_CTE}
, l AS (
  SELECT mid, ts, log_partition, log_offset, json_extract_string(line, '$.page.page_id') AS page_id,
         ts - lag(ts) OVER w AS gap
  FROM logs WHERE valid AND mid <> '' WINDOW w AS (PARTITION BY mid ORDER BY ts, log_partition, log_offset)
), s AS (
  SELECT *, count(*) FILTER (WHERE gap IS NULL OR gap > 1800000)
              OVER (PARTITION BY mid ORDER BY ts, log_partition, log_offset) AS visit
  FROM l
)
SELECT mid, epoch_ms(min(ts)) AT TIME ZONE 'UTC' AS session_start, epoch_ms(max(ts)) AT TIME ZONE 'UTC' AS session_end,
       count(*) AS logs, count(page_id) AS page_views,
       first(page_id ORDER BY ts, log_partition, log_offset) FILTER (WHERE page_id IS NOT NULL) AS entry_page,
       last(page_id ORDER BY ts, log_partition, log_offset) FILTER (WHERE page_id IS NOT NULL) AS exit_page
FROM s GROUP BY mid, visit"""

SKU_CONVERSION_SQL = f"""WITH {LOG_MESSAGES_CTE}
, touched AS (
  SELECT 'display' AS kind, unnest(json_extract(line, '$.displays[*]')) AS t FROM logs WHERE valid
  UNION ALL
  SELECT 'view', json_extract(line, '$.page') FROM logs
  WHERE valid AND json_extract_string(line, '$.page.page_id') = 'good_detail'
  UNION ALL
  SELECT 'cart', t FROM (SELECT unnest(json_extract(line, '$.actions[*]')) AS t FROM logs WHERE valid)
  WHERE json_extract_string(t, '$.action_id') = 'cart_add'
), figures AS (
  SELECT TRY_CAST(json_extract_string(t, '$.item') AS BIGINT) AS sku_id, kind, NULL AS order_id, 0 AS sku_num
  FROM touched WHERE json_extract_string(t, '$.item_type') = 'sku_id'
  UNION ALL
  SELECT sku_id, 'sold', order_id, sku_num FROM (SELECT DISTINCT id, sku_id, order_id, sku_num FROM order_detail)
)
SELECT sku_id, count(*) FILTER (WHERE kind = 'display') AS displays,
       count(*) FILTER (WHERE kind = 'view') AS detail_views, count(*) FILTER (WHERE kind = 'cart') AS cart_adds,
       count(DISTINCT order_id) AS orders, CAST(sum(sku_num) AS BIGINT) AS units,
       count(DISTINCT order_id) / nullif(count(*) FILTER (WHERE kind = 'view'), 0) AS order_rate
FROM figures WHERE sku_id IS NOT NULL GROUP BY sku_id"""

BOUGHT_TOGETHER_SQL = """WITH b AS (SELECT DISTINCT order_id, sku_id FROM order_detail),
n AS (SELECT sku_id, count(*) AS held FROM b GROUP BY sku_id),
p AS (SELECT x.sku_id AS sku_a, y.sku_id AS sku_b, count(*) AS orders_both
      FROM b x JOIN b y ON x.order_id = y.order_id AND x.sku_id < y.sku_id GROUP BY 1, 2)
SELECT sku_a, sku_b, orders_both, orders_both / na.held AS confidence_ab, orders_both / nb.held AS confidence_ba,
       orders_both * (SELECT count(DISTINCT order_id) FROM b) / (na.held * nb.held) AS lift
FROM p JOIN n na ON na.sku_id = sku_a JOIN n nb ON nb.sku_id = sku_b"""

ORDERS_AS_OF_SQL = f"""WITH {CHANGE_MESSAGES_CTE},
sent AS (SELECT DISTINCT r.*, c.ts FROM routed r JOIN db_changes c USING (msg_partition, msg_offset)),
o AS (SELECT DISTINCT id, user_id, province_id, create_time FROM order_info),
u AS (
  SELECT TRY_CAST(trim(json_extract_string(data, '$.id')) AS BIGINT) AS id, ts, msg_offset,
         json_extract_string(data, '$.user_level') AS user_level,
         TRY_CAST(trim(json_extract_string(data, '$.birthday')) AS DATE) AS birthday,
         json_extract_string(data, '$.gender') AS gender
  FROM sent WHERE "table" = 'user_info'
  UNION ALL SELECT id, -4611686018427, -1, user_level, birthday, gender FROM user_info
), p AS (
  SELECT TRY_CAST(trim(json_extract_string(data, '$.id')) AS BIGINT) AS id, ts, msg_offset,
         json_extract_string(data, '$.name') AS name
  FROM sent WHERE "table" = 'base_province'
  UNION ALL SELECT id, -4611686018427, -1, name FROM base_province
), ou AS (
  SELECT o.id AS order_id, arg_max({{'id': u.id, 'level': u.user_level, 'birthday': u.birthday, 'gender': u.gender}},
                                   msg_offset) AS s
  FROM o JOIN u ON u.id = o.user_id AND u.ts * 1000000 <= epoch_us(o.create_time) GROUP BY 1
), op AS (
  SELECT o.id AS order_id, arg_max({{'name': p.name}}, msg_offset) AS s
  FROM o JOIN p ON p.id = o.province_id AND p.ts * 1000000 <= epoch_us(o.create_time) GROUP BY 1
), a AS (
  SELECT o.*, ou.s AS u, op.s AS p, floor((CAST(o.create_time AS DATE) - ou.s.birthday) / 365) AS age
  FROM o LEFT JOIN ou ON ou.order_id = o.id LEFT JOIN op ON op.order_id = o.id
)
SELECT id, user_id, province_id, create_time, u.level AS user_level,
       CASE WHEN age < 20 THEN '20岁及以下' WHEN age > 30 THEN '30岁以上' WHEN age IS NOT NULL THEN '21岁到30岁' END
         AS user_age_group,
       CASE WHEN u IS NULL THEN NULL WHEN u.gender = 'M' THEN '男' ELSE '女' END AS user_gender, p.name AS province_name
FROM a"""

ORDER_ATTRIBUTION_SQL = f"""WITH {LOG_MESSAGES_CTE},
o AS (SELECT DISTINCT id, user_id, create_time, final_total_amount FROM order_info),
t AS (
  SELECT o.id, arg_max({{'ch': l.ch, 'mid': l.mid, 'ts': l.ts}}, (l.ts, log_partition, log_offset)) AS last
  FROM o JOIN logs l ON l.valid AND l.uid = CAST(o.user_id AS VARCHAR)
   AND l.ts * 1000 BETWEEN epoch_us(o.create_time) - 7 * 86400000000 AND epoch_us(o.create_time)
  GROUP BY 1
)
SELECT o.*, last.ch AS channel, last.mid AS mid, make_timestamptz(last.ts * 1000) AS touched_at FROM o LEFT JOIN t USING (id)"""

PURCHASE_FUNNEL_SQL = f"""WITH {LOG_MESSAGES_CTE},
v AS (SELECT DISTINCT mid, ts, json_extract_string(line, '$.page.page_id') AS page FROM logs WHERE valid AND mid <> ''),
s1 AS (SELECT mid, ts AS t0, ts AS t FROM v WHERE page = 'home'),
s2 AS (SELECT s.mid, t0, min(v.ts) AS t FROM s1 s JOIN v ON v.mid = s.mid AND page = 'good_detail' AND v.ts > s.t GROUP BY 1, 2),
s3 AS (SELECT s.mid, t0, min(v.ts) AS t FROM s2 s JOIN v ON v.mid = s.mid AND page = 'cart' AND v.ts > s.t GROUP BY 1, 2),
s4 AS (SELECT s.mid, t0, min(v.ts) AS t FROM s3 s JOIN v ON v.mid = s.mid AND page = 'trade' AND v.ts > s.t GROUP BY 1, 2),
s5 AS (SELECT s.mid, t0, min(v.ts) AS t FROM s4 s JOIN v ON v.mid = s.mid AND page = 'payment_done' AND v.ts > s.t GROUP BY 1, 2),
steps AS (SELECT * FROM (VALUES (1, 'home'), (2, 'good_detail'), (3, 'cart'), (4, 'trade'), (5, 'payment_done')) AS x(step, page_id)),
reached AS (
  SELECT 1 AS step, * FROM s1 UNION ALL SELECT 2, * FROM s2 UNION ALL SELECT 3, * FROM s3
  UNION ALL SELECT 4, * FROM s4 UNION ALL SELECT 5, * FROM s5
),
days AS (SELECT DISTINCT CAST(epoch_ms(t0) AS DATE) AS dt FROM s1)
SELECT d.dt, s.step, s.page_id, count(DISTINCT r.mid) AS devices
FROM days d CROSS JOIN steps s
LEFT JOIN reached r ON r.step = s.step AND CAST(epoch_ms(r.t0) AS DATE) = d.dt AND r.t - r.t0 <= 86400000
GROUP BY 1, 2, 3"""

CUSTOMER_SEGMENTS_SQL = """WITH c AS (
  SELECT user_id, CAST(max(create_time) AS DATE) AS last_order, count(*) AS orders,
         CAST(sum(final_total_amount) AS DECIMAL(38,2)) AS amount
  FROM (SELECT DISTINCT id, user_id, create_time, final_total_amount FROM order_info) GROUP BY 1
)
SELECT *, CAST(1 + 5 * (rank() OVER (ORDER BY last_order) - 1) // count(*) OVER () AS INT) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER () AS INT) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY amount) - 1) // count(*) OVER () AS INT) AS amount_score
FROM c"""
