"""Jobs over the app-log feed: routing, decoding, daily actives and their reports.

Each job takes the session and the folder holding the tables and returns a
DataFrame; nothing runs until the result is read or written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import activity, applog
from ..operators.reports import today_and_yesterday
from ..session import new_work_dir
from ..sinks.files import write_daily_keyed
from .warehouse import DEFAULT_DATE, Warehouse


def route_app_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message routed to 'start', 'event' or 'reject', line unchanged."""
    return applog.route_logs(Warehouse(spark, tables_dir).app_log)


def decode_app_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed fields of every message; invalid messages keep only a reason."""
    return applog.decode_logs(Warehouse(spark, tables_dir).app_log)


def log_time_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """UTC date, hour and lateness of every valid message."""
    return applog.log_time_parts(Warehouse(spark, tables_dir).app_log)


def duplicate_log_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per arrival day: rows, distinct messages, repeated deliveries and invalid messages."""
    return applog.delivery_quality(Warehouse(spark, tables_dir).app_log)


def late_start_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Start logs arriving too late for a 25-hour streaming deduplication, per event day."""
    return applog.late_start_logs(Warehouse(spark, tables_dir).app_log)


def daily_active_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First start log of each device on each UTC day."""
    return Warehouse(spark, tables_dir).dau.select(*activity.DAU_COLUMNS)


def dau_total(spark: SparkSession, tables_dir: str, date=DEFAULT_DATE) -> DataFrame:
    """Number of distinct devices with a start log on one UTC day (0 for a day without data)."""
    w = Warehouse(spark, tables_dir)
    return activity.dau_total(w.device_days, date)


def dau_by_hour(spark: SparkSession, tables_dir: str, date=DEFAULT_DATE) -> DataFrame:
    """Active devices of one day by the UTC hour of their first start log that day."""
    w = Warehouse(spark, tables_dir)
    return activity.dau_by_hour(w.dau, date).select("hr", F.col("dau").cast("long"))


def new_devices(spark: SparkSession, tables_dir: str, date=DEFAULT_DATE) -> DataFrame:
    """Devices whose earliest active day over the whole log is the given date."""
    w = Warehouse(spark, tables_dir)
    return activity.new_devices(w.device_starts, date)


def new_devices_by_hour(spark: SparkSession, tables_dir: str, date=DEFAULT_DATE) -> DataFrame:
    """New devices of one day by the hour of their first start."""
    return activity.new_devices_by_hour(Warehouse(spark, tables_dir).dau, date)


def active_devices_between(spark: SparkSession, tables_dir: str, lengths: tuple[int, ...] = (7, 28),
                           summaries_dir: str | None = None) -> DataFrame:
    """Distinct devices over the 7 and the 28 days up to each day, from one stored summary for each day.

    The summaries are kept in ``summaries_dir``, where each day has its own
    folder and is renewed by itself; by default in a new work folder.
    """
    w = Warehouse(spark, tables_dir)
    folder = summaries_dir or new_work_dir(spark, "device-summaries")
    days = w.device_starts.select("dt", "mid").union(w.tables.read("dau_history", ["dt", "mid"]))
    write_daily_keyed(activity.device_sketches(days), folder, [])
    return activity.devices_between(spark.read.schema("devices binary, dt date").parquet(folder), lengths)


def device_retention_by_first_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of the devices first active on a day that are active again 1, 7 and 28 days later."""
    w = Warehouse(spark, tables_dir)
    return activity.retention(w.device_starts.select("dt", "mid").union(w.tables.read("dau_history", ["dt", "mid"])))


def approx_daily_active_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog estimate of active devices per UTC day, for cheap dashboards."""
    w = Warehouse(spark, tables_dir)
    return activity.approx_daily_devices(w.app_log).select("dt", F.col("dau_estimate").cast("long"))


def realtime_hour_dau(spark: SparkSession, tables_dir: str, date=DEFAULT_DATE) -> DataFrame:
    """Active devices by hour for a day ('today') and the day before ('yesterday')."""
    return today_and_yesterday(Warehouse(spark, tables_dir).dau, F.col("hr"), F.count(F.lit(1)), date)


# Equivalent SQL (DuckDB dialect) over the raw tables registered as views under
# their own names.  The test suite runs each statement and compares it with the
# job of the same name.

LOG_MESSAGES_CTE = """
log_msgs AS (
  SELECT DISTINCT log_partition, log_offset, received_at, line FROM app_log
),
log_parsed AS (
  SELECT *, CASE WHEN json_valid(line) THEN CASE WHEN json_type(line) = 'OBJECT' THEN line END END AS j
  FROM log_msgs
),
log_typed AS (
  SELECT *,
    CASE WHEN json_type(j, '$.ts') IN ('BIGINT', 'UBIGINT')
           THEN TRY_CAST(json_extract_string(j, '$.ts') AS BIGINT)
         WHEN json_type(j, '$.ts') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.ts'), '[0-9]+')
           THEN TRY_CAST(json_extract_string(j, '$.ts') AS BIGINT) END AS ts
  FROM log_parsed
),
logs AS (
  SELECT log_partition, log_offset, received_at, line, ts, ts IS NOT NULL AS valid,
    CASE WHEN ts IS NOT NULL THEN coalesce(json_type(j, '$.start'), 'NULL') <> 'NULL' END AS is_start,
    CASE WHEN ts IS NOT NULL THEN json_extract_string(j, '$.common.mid') END AS mid,
    CASE WHEN ts IS NOT NULL THEN json_extract_string(j, '$.common.uid') END AS uid,
    CASE WHEN ts IS NOT NULL THEN json_extract_string(j, '$.common.ar') END AS ar,
    CASE WHEN ts IS NOT NULL THEN json_extract_string(j, '$.common.ch') END AS ch,
    CASE WHEN ts IS NOT NULL THEN json_extract_string(j, '$.common.vc') END AS vc
  FROM log_typed
),
start_logs AS (
  SELECT *, CAST(epoch_ms(ts) AS DATE) AS dt FROM logs
  WHERE valid AND is_start AND mid IS NOT NULL AND mid <> ''
),
dau AS (
  SELECT dt, mid, uid, ar, ch, vc, strftime(epoch_ms(ts), '%H') AS hr, '00' AS mi, ts
  FROM (SELECT *, row_number() OVER (PARTITION BY dt, mid ORDER BY ts, log_partition, log_offset) AS rn
        FROM start_logs)
  WHERE rn = 1
)"""

ROUTE_APP_LOGS_SQL = f"""WITH {LOG_MESSAGES_CTE}
SELECT log_partition, log_offset,
       CASE WHEN NOT valid THEN 'reject' WHEN is_start THEN 'start' ELSE 'event' END AS topic, line
FROM logs"""

DECODE_APP_LOGS_SQL = f"""WITH {LOG_MESSAGES_CTE}
SELECT log_partition, log_offset, mid, uid, ar, ch, vc, ts,
       CASE WHEN valid THEN epoch_ms(ts) AT TIME ZONE 'UTC' END AS event_time,
       is_start, CASE WHEN NOT valid THEN 'invalid' END AS reason
FROM logs"""

LOG_TIME_PARTS_SQL = f"""WITH {LOG_MESSAGES_CTE}
SELECT log_partition, log_offset, ts, CAST(epoch_ms(ts) AS DATE) AS dt, strftime(epoch_ms(ts), '%H') AS hr,
       epoch_us(received_at) > ts * 1000 + 60000000 AS late
FROM logs WHERE valid"""

DUPLICATE_LOG_DELIVERIES_SQL = f"""WITH {LOG_MESSAGES_CTE}
, per_row AS (
  SELECT CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS ingest_date, count(*) AS n FROM app_log GROUP BY 1
), per_msg AS (
  SELECT CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS ingest_date, count(*) AS messages,
         count(*) FILTER (WHERE NOT valid) AS invalid
  FROM logs GROUP BY 1
)
SELECT r.ingest_date, CAST(r.n AS BIGINT) AS rows, CAST(m.messages AS BIGINT) AS messages,
       CAST(r.n - m.messages AS BIGINT) AS repeats, CAST(m.invalid AS BIGINT) AS invalid
FROM per_row r JOIN per_msg m USING (ingest_date)"""

LATE_START_LOGS_SQL = f"""WITH {LOG_MESSAGES_CTE}
, s AS (SELECT *, CAST(epoch_ms(ts) AS DATE) AS dt FROM logs WHERE valid AND is_start)
SELECT dt, CAST(count(*) AS BIGINT) AS late_logs, CAST(count(DISTINCT mid) AS BIGINT) AS late_devices
FROM s
WHERE epoch_us(received_at) > (CAST(epoch(CAST(dt AS TIMESTAMP)) AS BIGINT) + 86400 + 25 * 3600) * 1000000
GROUP BY dt"""

DAILY_ACTIVE_DEVICES_SQL = f"""WITH {LOG_MESSAGES_CTE}
SELECT dt, mid, uid, ar, ch, vc, hr, mi, ts FROM dau"""

DAU_TOTAL_SQL = f"""WITH {LOG_MESSAGES_CTE}
SELECT DATE '2025-06-10' AS dt, CAST(count(*) AS BIGINT) AS dau FROM dau WHERE dt = DATE '2025-06-10'"""

DAU_BY_HOUR_SQL = f"""WITH {LOG_MESSAGES_CTE}
SELECT hr, CAST(count(*) AS BIGINT) AS dau FROM dau WHERE dt = DATE '2025-06-10' GROUP BY hr"""

NEW_DEVICES_SQL = f"""WITH {LOG_MESSAGES_CTE}
, firsts AS (SELECT mid, min(dt) AS first_dt FROM start_logs GROUP BY mid)
SELECT DATE '2025-06-10' AS dt, CAST(count(*) FILTER (WHERE first_dt = DATE '2025-06-10') AS BIGINT) AS new_devices
FROM firsts"""

REALTIME_HOUR_DAU_SQL = f"""WITH {LOG_MESSAGES_CTE}
SELECT CASE WHEN dt = DATE '2025-06-10' THEN 'today' ELSE 'yesterday' END AS day, hr,
       CAST(count(*) AS BIGINT) AS value
FROM dau WHERE dt IN (DATE '2025-06-10', DATE '2025-06-09') GROUP BY 1, 2"""

ARCHIVE_APP_LOGS_SQL = """SELECT DISTINCT log_partition, log_offset,
       CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS ingest_date, line
FROM app_log"""

NEW_DEVICES_BY_HOUR_SQL = f"""WITH {LOG_MESSAGES_CTE}
, firsts AS (SELECT mid, min(dt) AS dt FROM dau GROUP BY mid)
SELECT hr, CAST(count(*) AS BIGINT) AS new_devices
FROM dau JOIN firsts USING (dt, mid) WHERE dt = DATE '2025-06-10' GROUP BY hr"""

DEVICE_RETENTION_BY_FIRST_DAY_SQL = f"""WITH {LOG_MESSAGES_CTE}
, days AS (SELECT dt, mid FROM dau UNION SELECT dt, mid FROM dau_history WHERE mid <> '')
, firsts AS (SELECT mid, min(dt) AS first_day, (SELECT max(dt) FROM days) AS latest FROM days GROUP BY mid)
SELECT first_day, CAST(count(*) AS BIGINT) AS devices,
       CASE WHEN first_day + 1 <= any_value(latest) THEN count(a.mid) / count(*) END AS retained_1,
       CASE WHEN first_day + 7 <= any_value(latest) THEN count(b.mid) / count(*) END AS retained_7,
       CASE WHEN first_day + 28 <= any_value(latest) THEN count(c.mid) / count(*) END AS retained_28
FROM firsts f
LEFT JOIN days a ON a.mid = f.mid AND a.dt = first_day + 1
LEFT JOIN days b ON b.mid = f.mid AND b.dt = first_day + 7
LEFT JOIN days c ON c.mid = f.mid AND c.dt = first_day + 28
GROUP BY first_day"""
