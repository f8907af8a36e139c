"""Report jobs over the wide order fact and daily actives."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.timeparts import utc_date, utc_hour
from ..operators import activity, reports
from .logs import LOG_MESSAGES_CTE
from .orders import WIDE_CTE
from .warehouse import BRAND_RANGE, DEFAULT_DATE, TOP_N, Warehouse


def _date(value) -> _dt.date:
    return value if isinstance(value, _dt.date) else _dt.date.fromisoformat(str(value))


def revenue_total(spark: SparkSession, tables_dir: str, date=DEFAULT_DATE) -> DataFrame:
    """Total revenue of one day (0 when there is none)."""
    d = _date(date)
    wide = Warehouse(spark, tables_dir).wide(d, d, enrich_headers=False, enrich_lines=False)
    return reports.revenue_total(wide, d)


def revenue_by_hour(spark: SparkSession, tables_dir: str, date=DEFAULT_DATE) -> DataFrame:
    """Revenue of one day by UTC hour of order creation."""
    d = _date(date)
    wide = Warehouse(spark, tables_dir).wide(d, d, enrich_headers=False, enrich_lines=False)
    return reports.revenue_by_hour(wide, d)


def realtime_hour_revenue(spark: SparkSession, tables_dir: str, date=DEFAULT_DATE) -> DataFrame:
    """Revenue by hour for a day ('today') and the day before ('yesterday')."""
    d = _date(date)
    y = d - _dt.timedelta(days=1)
    wide = Warehouse(spark, tables_dir).wide(y, d, enrich_headers=False, enrich_lines=False)
    return reports.today_and_yesterday(wide, utc_hour(F.col("create_time")), reports.revenue(), d)


def realtime_total(spark: SparkSession, tables_dir: str, date=DEFAULT_DATE) -> DataFrame:
    """Headline figures of one day: active devices, new devices and revenue."""
    d = _date(date)
    w = Warehouse(spark, tables_dir)
    wide = w.wide(d, d, enrich_headers=False, enrich_lines=False)
    return reports.realtime_total(activity.devices_of_day(w.device_starts, d), reports.revenue_total(wide, d))


def daily_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day: active devices, new devices, orders and revenue."""
    w = Warehouse(spark, tables_dir)
    wide = w.wide(enrich_headers=False, enrich_lines=False)
    return reports.daily_kpis(w.device_days, wide)


def _brand_stats(w: Warehouse) -> DataFrame:
    return reports.brand_amount_stat(w.wide(enrich_headers=False))


def brand_amount_stat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per brand per 5-second window of order creation (window end as stat_time)."""
    return _brand_stats(Warehouse(spark, tables_dir))


def _brand_amounts_near(w: Warehouse, start, end, window_seconds: int = 5) -> DataFrame:
    """Brand amounts only for orders whose window can end inside (start, end).

    A window ending after ``start`` holds times after ``start - window``; one ending
    before ``end`` holds times before ``end``.  The wide table is bounded to those
    days, so the bound reaches the header and line scans.
    """
    s, e = reports.utc_instant(start), reports.utc_instant(end)
    first = (s - _dt.timedelta(seconds=window_seconds)).date()
    wide = w.wide(first, e.date(), enrich_headers=False)
    return reports.brand_amounts(wide, window_seconds)


def brand_revenue_between(spark: SparkSession, tables_dir: str, start=BRAND_RANGE[0],
                          end=BRAND_RANGE[1]) -> DataFrame:
    """Brand revenue between two instants, both excluded, by 5-second window of order creation."""
    amounts = _brand_amounts_near(Warehouse(spark, tables_dir), start, end)
    return reports.brand_revenue_between(amounts, start, end)


def top_brands(spark: SparkSession, tables_dir: str, start=BRAND_RANGE[0], end=BRAND_RANGE[1],
               n: int = TOP_N) -> DataFrame:
    """The n brands with most revenue between two instants, ranked."""
    amounts = _brand_amounts_near(Warehouse(spark, tables_dir), start, end)
    return reports.top_brands(reports.brand_revenue_between(amounts, start, end), n)


def trademark_sum_chart(spark: SparkSession, tables_dir: str, start=BRAND_RANGE[0], end=BRAND_RANGE[1],
                        n: int = TOP_N) -> DataFrame:
    """Chart series for the top brands: name, amount and a constant series id."""
    return reports.chart_series(top_brands(spark, tables_dir, start, end, n))


def brand_revenue_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue and units per brand and day."""
    wide = Warehouse(spark, tables_dir).wide(enrich_headers=False)
    return reports.by_day_and(wide, ["dt", "tm_id", "tm_name"], [F.sum("sku_num").cast("long").alias("units")])


def revenue_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue, orders and buyers by day, province, brand and age group, with every subtotal."""
    return reports.revenue_cube(Warehouse(spark, tables_dir).wide())


def revenue_by_category_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue and units per leaf category and day."""
    wide = Warehouse(spark, tables_dir).wide(enrich_headers=False)
    return reports.by_day_and(wide, ["dt", "category3_id", "category3_name"],
                              [F.sum("sku_num").cast("long").alias("units")])


def revenue_by_province_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue, orders and buyers per province and day."""
    wide = Warehouse(spark, tables_dir).wide(enrich_lines=False)
    orders = reports.per_order(wide, ["dt", "province_name", "user_id"])
    return reports.by_day_and(orders, ["dt", "province_name"], [F.count(F.lit(1)).alias("orders"),
                                                                F.countDistinct("user_id").alias("buyers")])


def revenue_by_age_group_gender(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue and buyers by customer age band and gender label."""
    wide = Warehouse(spark, tables_dir).wide(enrich_lines=False)
    return reports.by_day_and(wide, ["user_age_group", "user_gender"],
                              [F.countDistinct("user_id").alias("buyers")])


def first_order_revenue_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders and revenue from first versus repeat orders, per day."""
    wide = Warehouse(spark, tables_dir).wide(enrich_lines=False)
    orders = reports.per_order(wide, ["dt", "if_first_order"])
    return reports.by_day_and(orders, ["dt", "if_first_order"], [F.count(F.lit(1)).alias("orders")]).select(
        "dt", "if_first_order", "orders", "order_amount")


def approx_buyers_by_province(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct buyers per province and day."""
    wide = Warehouse(spark, tables_dir).wide(enrich_lines=False)
    return (wide.groupBy("dt", "province_name")
            .agg(F.approx_count_distinct("user_id", rsd).cast("long").alias("buyers_estimate")))


def approx_order_value_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of order value per UTC day."""
    orders = Warehouse(spark, tables_dir).orders().select("id", "create_time", "final_total_amount")
    q = F.percentile_approx("final_total_amount", [0.5, 0.9], accuracy)
    per_day = (orders.groupBy(utc_date(F.col("create_time")).alias("dt"))
               .agg(F.count(F.lit(1)).alias("orders"), q.alias("_q")))
    return per_day.select("dt", "orders", F.col("_q")[0].cast("decimal(16,2)").alias("p50"),
                          F.col("_q")[1].cast("decimal(16,2)").alias("p90"))


# Equivalent SQL (DuckDB dialect) over the raw tables registered under their own names.

WIDE_SQL_PREFIX = f"WITH {WIDE_CTE}"

REVENUE_TOTAL_SQL = f"""{WIDE_SQL_PREFIX}
SELECT DATE '2025-06-10' AS dt,
       CAST(coalesce(sum(final_detail_amount) FILTER (WHERE dt = DATE '2025-06-10'), 0) AS DECIMAL(38,2))
         AS order_amount
FROM wide"""

REVENUE_BY_HOUR_SQL = f"""{WIDE_SQL_PREFIX}
SELECT strftime(create_time AT TIME ZONE 'UTC', '%H') AS hr,
       CAST(sum(final_detail_amount) AS DECIMAL(38,2)) AS order_amount
FROM wide WHERE dt = DATE '2025-06-10' GROUP BY 1"""

REALTIME_HOUR_REVENUE_SQL = f"""{WIDE_SQL_PREFIX}
SELECT CASE WHEN dt = DATE '2025-06-10' THEN 'today' ELSE 'yesterday' END AS day,
       strftime(create_time AT TIME ZONE 'UTC', '%H') AS hr,
       CAST(sum(final_detail_amount) AS DECIMAL(38,2)) AS value
FROM wide WHERE dt IN (DATE '2025-06-10', DATE '2025-06-09') GROUP BY 1, 2"""

BRAND_STAT_CTE = """
brand_stat AS (
  SELECT make_timestamp((epoch_us(create_time) // 5000000) * 5000000 + 5000000) AT TIME ZONE 'UTC' AS stat_time,
         tm_id AS trademark_id, tm_name AS trademark_name,
         CAST(sum(final_detail_amount) AS DECIMAL(38,2)) AS amount
  FROM wide GROUP BY 1, 2, 3
),
brand_between AS (
  SELECT trademark_id, trademark_name, CAST(sum(amount) AS DECIMAL(38,2)) AS amount FROM brand_stat
  WHERE stat_time > TIMESTAMPTZ '2025-06-09 00:00:00+00' AND stat_time < TIMESTAMPTZ '2025-06-23 00:00:00+00'
  GROUP BY 1, 2
),
brand_top AS (
  SELECT CAST(row_number() OVER (ORDER BY amount DESC, trademark_id ASC NULLS LAST,
                                 trademark_name ASC NULLS LAST) AS INTEGER) AS rank,
         trademark_id, trademark_name, amount
  FROM brand_between
  ORDER BY amount DESC, trademark_id ASC NULLS LAST, trademark_name ASC NULLS LAST LIMIT 5
)"""

BRAND_AMOUNT_STAT_SQL = f"""{WIDE_SQL_PREFIX}, {BRAND_STAT_CTE}
SELECT * FROM brand_stat"""

BRAND_REVENUE_BETWEEN_SQL = f"""{WIDE_SQL_PREFIX}, {BRAND_STAT_CTE}
SELECT * FROM brand_between"""

TOP_BRANDS_SQL = f"""{WIDE_SQL_PREFIX}, {BRAND_STAT_CTE}
SELECT * FROM brand_top"""

TRADEMARK_SUM_CHART_SQL = f"""{WIDE_SQL_PREFIX}, {BRAND_STAT_CTE}
SELECT trademark_name AS x, amount AS y, CAST(1 AS INTEGER) AS s FROM brand_top"""

BRAND_REVENUE_BY_DAY_SQL = f"""{WIDE_SQL_PREFIX}
SELECT dt, tm_id, tm_name, CAST(sum(final_detail_amount) AS DECIMAL(38,2)) AS order_amount,
       CAST(sum(sku_num) AS BIGINT) AS units
FROM wide GROUP BY 1, 2, 3"""

REVENUE_CUBE_SQL = f"""{WIDE_SQL_PREFIX}
SELECT dt, province_name, b.tm_id AS tm_id, b.tm_name AS tm_name, user_age_group, grouping(dt) = 1 AS all_days,
       grouping(province_name) = 1 AS all_provinces, grouping(b) = 1 AS all_brands,
       grouping(user_age_group) = 1 AS all_age_groups, CAST(sum(final_detail_amount) AS DECIMAL(38,2)) AS order_amount,
       count(DISTINCT order_id) AS orders, count(DISTINCT user_id) AS buyers
FROM (SELECT *, {{'tm_id': tm_id, 'tm_name': tm_name}} AS b FROM wide)
GROUP BY CUBE (dt, province_name, b, user_age_group)"""

REVENUE_BY_CATEGORY_DAY_SQL = f"""{WIDE_SQL_PREFIX}
SELECT dt, category3_id, category3_name, CAST(sum(final_detail_amount) AS DECIMAL(38,2)) AS order_amount,
       CAST(sum(sku_num) AS BIGINT) AS units
FROM wide GROUP BY 1, 2, 3"""

REVENUE_BY_PROVINCE_DAY_SQL = f"""{WIDE_SQL_PREFIX}
SELECT dt, province_name, CAST(sum(final_detail_amount) AS DECIMAL(38,2)) AS order_amount,
       CAST(count(DISTINCT order_id) AS BIGINT) AS orders, CAST(count(DISTINCT user_id) AS BIGINT) AS buyers
FROM wide GROUP BY 1, 2"""

REVENUE_BY_AGE_GROUP_GENDER_SQL = f"""{WIDE_SQL_PREFIX}
SELECT user_age_group, user_gender, CAST(sum(final_detail_amount) AS DECIMAL(38,2)) AS order_amount,
       CAST(count(DISTINCT user_id) AS BIGINT) AS buyers
FROM wide GROUP BY 1, 2"""

FIRST_ORDER_REVENUE_BY_DAY_SQL = f"""{WIDE_SQL_PREFIX}
SELECT dt, if_first_order, CAST(count(DISTINCT order_id) AS BIGINT) AS orders,
       CAST(sum(final_detail_amount) AS DECIMAL(38,2)) AS order_amount
FROM wide GROUP BY 1, 2"""

REALTIME_TOTAL_SQL = f"""{WIDE_SQL_PREFIX}, {LOG_MESSAGES_CTE}
, firsts AS (SELECT mid, min(dt) AS first_dt FROM start_logs GROUP BY mid)
SELECT 'dau' AS id, '新增日活' AS name,
       CAST((SELECT count(*) FROM dau WHERE dt = DATE '2025-06-10') AS DECIMAL(38,2)) AS value
UNION ALL
SELECT 'new_mid', '新增设备',
       CAST((SELECT count(*) FROM firsts WHERE first_dt = DATE '2025-06-10') AS DECIMAL(38,2))
UNION ALL
SELECT 'order_amount', '新增交易额',
       CAST(coalesce((SELECT sum(final_detail_amount) FROM wide WHERE dt = DATE '2025-06-10'), 0) AS DECIMAL(38,2))"""

DAILY_KPIS_SQL = f"""{WIDE_SQL_PREFIX}, {LOG_MESSAGES_CTE}
, firsts AS (SELECT mid, min(dt) AS first_dt FROM start_logs GROUP BY mid)
, a AS (SELECT dt, count(*) AS dau FROM dau GROUP BY dt)
, n AS (SELECT first_dt AS dt, count(*) AS new_devices FROM firsts GROUP BY 1)
, o AS (SELECT dt, count(DISTINCT order_id) AS orders, sum(final_detail_amount) AS order_amount FROM wide GROUP BY dt)
SELECT coalesce(a.dt, o.dt) AS dt, CAST(coalesce(a.dau, 0) AS BIGINT) AS dau,
       CAST(coalesce(n.new_devices, 0) AS BIGINT) AS new_devices, CAST(coalesce(o.orders, 0) AS BIGINT) AS orders,
       CAST(coalesce(o.order_amount, 0) AS DECIMAL(38,2)) AS order_amount
FROM a FULL OUTER JOIN o ON a.dt = o.dt LEFT JOIN n ON n.dt = coalesce(a.dt, o.dt)"""


def realtime_hour(spark: SparkSession, tables_dir: str, metric: str, date=DEFAULT_DATE) -> DataFrame:
    """Hourly series of a metric for a day and the day before: 'dau' or 'order_amount'."""
    from . import logs
    if metric == "dau":
        return logs.realtime_hour_dau(spark, tables_dir, date)
    if metric == "order_amount":
        return realtime_hour_revenue(spark, tables_dir, date)
    raise ValueError(f"unknown metric {metric!r}; expected 'dau' or 'order_amount'")
