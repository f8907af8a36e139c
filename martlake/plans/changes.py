"""Jobs over the change-capture feeds: routing, quarantine and dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import changes, dimensions
from ..sources.tables import CANAL_CHANGES, ORDER_DETAIL
from .warehouse import Warehouse


def route_maxwell_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consumed row changes routed to ``ods_<table>`` with their position."""
    return changes.route_maxwell(Warehouse(spark, tables_dir).db_changes)


def route_canal_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of Canal insert batches, one per element, routed to ``ods_<table>``."""
    w = Warehouse(spark, tables_dir)
    return changes.route_canal(w.tables.read(CANAL_CHANGES, ["msg_offset", "table", "type", "data"]))


def quarantine_bad_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change messages whose payload is not a JSON object."""
    return changes.quarantine_changes(Warehouse(spark, tables_dir).db_changes)


def province_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current province rows: snapshot overwritten by the newest routed change per id."""
    return Warehouse(spark, tables_dir).province_dim.select("id", "name", "area_code", "iso_code")


def user_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current user rows with age band and gender label as of the reporting date."""
    return Warehouse(spark, tables_dir).user_dim


def user_dimension_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every past state of each user with its validity period, for reports as of a past time."""
    tables = Warehouse(spark, tables_dir).tables
    return dimensions.user_history(tables.read("user_info"), tables.read("db_changes"))


def trademark_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current brand rows keyed by brand id: snapshot overwritten by the newest routed change."""
    return Warehouse(spark, tables_dir).trademark_dim


def category3_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current leaf-category rows: snapshot overwritten by the newest routed change per id."""
    return Warehouse(spark, tables_dir).category3_dim.select("id", "name", "category2_id")


def spu_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current product-family rows: snapshot overwritten by the newest routed change per id."""
    return Warehouse(spark, tables_dir).spu_dim


def sku_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current SKU rows with brand, leaf-category and product-family names from their dimensions."""
    return Warehouse(spark, tables_dir).sku_dim


def dimension_lookup_by_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SKU dimension rows for the SKUs that occur in order lines."""
    w = Warehouse(spark, tables_dir)
    keys = w.tables.read(ORDER_DETAIL, ["sku_id"])
    return dimensions.lookup_by_keys(w.sku_dim, keys)


def order_status_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current status of every order, from the inserts and the later changes."""
    tables = Warehouse(spark, tables_dir).tables
    return changes.latest_order_status(tables.read("order_info", ["id", "order_status"]), tables.read("db_changes"))


def sku_price_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price history of the SKUs: each change with the price before it and the times of both."""
    tables = Warehouse(spark, tables_dir).tables
    return changes.price_changes(tables.read("sku_info", ["id", "price"]), tables.read("db_changes"))


def user_age_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Age, age band and gender label of every user of the snapshot."""
    w = Warehouse(spark, tables_dir)
    users = w.tables.read("user_info", ["id", "birthday", "gender"])
    out = dimensions.with_user_attributes(users, w.as_of)
    return out.select("id", "age", "age_group", "gender_name")


# Equivalent SQL (DuckDB dialect) over the raw tables registered under their own names.

CHANGE_MESSAGES_CTE = """
chg AS (
  SELECT DISTINCT msg_partition, msg_offset, "table", type, data FROM db_changes
),
chg_obj AS (
  SELECT *, CASE WHEN data IS NOT NULL AND json_valid(data) THEN json_type(data) = 'OBJECT' ELSE false END AS is_obj
  FROM chg
),
routed AS (
  SELECT * FROM chg_obj
  WHERE is_obj AND CASE WHEN is_obj THEN len(json_keys(data)) > 0 ELSE false END
    AND (("table" IN ('order_info', 'order_detail') AND type = 'insert')
         OR "table" IN ('base_province', 'user_info', 'sku_info', 'base_trademark', 'base_category3', 'spu_info'))
)"""


def _latest_sql(table: str, key: str, fields: dict[str, str], snapshot_select: str, name: str) -> str:
    """CTE ``name`` with the current row per key of one routed table."""
    def typed(field, t):
        raw = f"json_extract_string(data, '$.{field}')"
        if t == "string":
            return raw
        if t == "timestamp":
            return f"(TRY_CAST(trim({raw}) AS TIMESTAMP) AT TIME ZONE 'UTC')"
        return f"TRY_CAST(trim({raw}) AS {t.upper()})"
    cols = ", ".join(fields)
    change_cols = ", ".join(f"{typed(f, t)} AS {f}" for f, t in fields.items())
    return f"""
{name}_u AS (
  SELECT -1 AS seq, -1 AS part, {snapshot_select}
  UNION ALL
  SELECT * FROM (SELECT msg_offset AS seq, msg_partition AS part, {change_cols}
                 FROM routed WHERE "table" = '{table}') WHERE {key} IS NOT NULL
),
{name} AS (
  SELECT {cols} FROM (
    SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY seq DESC, part DESC) AS rn FROM {name}_u)
  WHERE rn = 1
)"""


PROVINCE_DIM_CTE = _latest_sql("base_province", "id",
                               {"id": "bigint", "name": "string", "area_code": "string", "iso_code": "string"},
                               "id, name, area_code, iso_code FROM base_province", "province_dim")
USER_ROWS_CTE = _latest_sql("user_info", "id",
                            {"id": "bigint", "user_level": "string", "birthday": "date", "gender": "string"},
                            "id, user_level, birthday, gender FROM user_info", "user_rows")
USER_DIM_CTE = USER_ROWS_CTE + """,
user_dim AS (
  SELECT id, user_level, birthday, gender,
    CASE WHEN birthday IS NULL THEN NULL
         WHEN floor((DATE '2025-06-30' - birthday) / 365) < 20 THEN '20岁及以下'
         WHEN floor((DATE '2025-06-30' - birthday) / 365) > 30 THEN '30岁以上'
         ELSE '21岁到30岁' END AS age_group,
    CASE WHEN gender = 'M' THEN '男' ELSE '女' END AS gender_name
  FROM user_rows
)"""
TRADEMARK_DIM_CTE = _latest_sql("base_trademark", "tm_id", {"tm_id": "bigint", "tm_name": "string"},
                                "tm_id, tm_name FROM base_trademark", "trademark_dim")
CATEGORY3_DIM_CTE = _latest_sql("base_category3", "id",
                                {"id": "bigint", "name": "string", "category2_id": "bigint"},
                                "id, name, category2_id FROM base_category3", "category3_dim")
SPU_DIM_CTE = _latest_sql("spu_info", "id", {"id": "bigint", "spu_name": "string"},
                          "id, spu_name FROM spu_info", "spu_dim")
SKU_ROWS_CTE = _latest_sql("sku_info", "id",
                           {"id": "bigint", "spu_id": "bigint", "price": "decimal(16,2)", "sku_name": "string",
                            "tm_id": "bigint", "category3_id": "bigint", "create_time": "timestamp"},
                           "id, spu_id, price, sku_name, tm_id, category3_id, create_time FROM sku_info",
                           "sku_rows")
SKU_DIM_CTE = ",".join([TRADEMARK_DIM_CTE, CATEGORY3_DIM_CTE, SPU_DIM_CTE, SKU_ROWS_CTE]) + """,
sku_dim AS (
  SELECT s.id, s.spu_id, s.price, s.sku_name, s.tm_id, s.category3_id, s.create_time,
         t.tm_name, c.name AS category3_name, p.spu_name
  FROM sku_rows s
  LEFT JOIN trademark_dim t ON t.tm_id = s.tm_id
  LEFT JOIN category3_dim c ON c.id = s.category3_id
  LEFT JOIN spu_dim p ON p.id = s.spu_id
)"""

ROUTE_MAXWELL_CHANGES_SQL = f"""WITH {CHANGE_MESSAGES_CTE}
SELECT msg_partition, msg_offset, 'ods_' || "table" AS topic, data AS value FROM routed"""

QUARANTINE_BAD_CHANGES_SQL = f"""WITH {CHANGE_MESSAGES_CTE}
SELECT msg_partition, msg_offset, "table", type, data FROM chg_obj WHERE data IS NOT NULL AND NOT is_obj"""

ROUTE_CANAL_CHANGES_SQL = """WITH m AS (
  SELECT DISTINCT ON (msg_offset) msg_offset, "table", type, data FROM canal_changes
)
SELECT msg_offset, CAST(pos AS INTEGER) AS pos, 'ods_' || "table" AS topic, data[pos] AS value
FROM (SELECT *, generate_subscripts(data, 1) AS pos FROM m WHERE type = 'INSERT')"""

PROVINCE_DIMENSION_SQL = f"""WITH {CHANGE_MESSAGES_CTE}, {PROVINCE_DIM_CTE}
SELECT id, name, area_code, iso_code FROM province_dim"""

USER_DIMENSION_SQL = f"""WITH {CHANGE_MESSAGES_CTE}, {USER_DIM_CTE}
SELECT id, user_level, birthday, gender, age_group, gender_name FROM user_dim"""

TRADEMARK_DIMENSION_SQL = f"""WITH {CHANGE_MESSAGES_CTE}, {TRADEMARK_DIM_CTE}
SELECT tm_id AS id, tm_name FROM trademark_dim"""

CATEGORY3_DIMENSION_SQL = f"""WITH {CHANGE_MESSAGES_CTE}, {CATEGORY3_DIM_CTE}
SELECT id, name, category2_id FROM category3_dim"""

SPU_DIMENSION_SQL = f"""WITH {CHANGE_MESSAGES_CTE}, {SPU_DIM_CTE}
SELECT id, spu_name FROM spu_dim"""

SKU_DIMENSION_SQL = f"""WITH {CHANGE_MESSAGES_CTE}, {SKU_DIM_CTE}
SELECT * FROM sku_dim"""

DIMENSION_LOOKUP_BY_KEYS_SQL = f"""WITH {CHANGE_MESSAGES_CTE}, {SKU_DIM_CTE}
SELECT * FROM sku_dim WHERE id IN (SELECT sku_id FROM order_detail)"""

USER_AGE_GROUPS_SQL = """SELECT id, CAST(floor((DATE '2025-06-30' - birthday) / 365) AS INTEGER) AS age,
  CASE WHEN birthday IS NULL THEN NULL
       WHEN floor((DATE '2025-06-30' - birthday) / 365) < 20 THEN '20岁及以下'
       WHEN floor((DATE '2025-06-30' - birthday) / 365) > 30 THEN '30岁以上'
       ELSE '21岁到30岁' END AS age_group,
  CASE WHEN gender = 'M' THEN '男' ELSE '女' END AS gender_name
FROM user_info"""

ORDER_STATUS_LATEST_SQL = """WITH updates AS (
  SELECT TRY_CAST(trim(json_extract_string(j, '$.id')) AS BIGINT) AS id,
         json_extract_string(j, '$.order_status') AS order_status, msg_offset, ts
  FROM (SELECT *, CASE WHEN json_valid(data) THEN data END AS j FROM db_changes
        WHERE "table" = 'order_info' AND type = 'update')
), states AS (
  SELECT id, order_status, -1 AS msg_offset, NULL AS ts FROM order_info
  UNION ALL SELECT * FROM updates WHERE id IS NOT NULL AND order_status IS NOT NULL
)
SELECT id, arg_max(order_status, msg_offset) AS order_status, to_timestamp(arg_max(ts, msg_offset)) AS changed_at
FROM states GROUP BY id"""

USER_DIMENSION_HISTORY_SQL = f"""WITH {CHANGE_MESSAGES_CTE},
sent AS (SELECT DISTINCT msg_partition, msg_offset, ts FROM db_changes),
states AS (
  SELECT id, -1 AS seq, NULL AS ts, user_level, birthday, gender FROM user_info
  UNION ALL
  SELECT TRY_CAST(trim(json_extract_string(data, '$.id')) AS BIGINT), msg_offset, ts,
         json_extract_string(data, '$.user_level'), TRY_CAST(trim(json_extract_string(data, '$.birthday')) AS DATE),
         json_extract_string(data, '$.gender')
  FROM routed JOIN sent USING (msg_partition, msg_offset) WHERE "table" = 'user_info'
),
steps AS (
  SELECT *, row(user_level, birthday, gender) AS now, lag(row(user_level, birthday, gender)) OVER w AS before,
         row_number() OVER w AS n
  FROM states WHERE id IS NOT NULL WINDOW w AS (PARTITION BY id ORDER BY seq)
)
SELECT id, CAST(row_number() OVER w AS INTEGER) AS version, user_level, birthday, gender,
       to_timestamp(ts) AS valid_from, to_timestamp(lead(ts) OVER w) AS valid_to, lead(seq) OVER w IS NULL AS is_current
FROM steps WHERE n = 1 OR now IS DISTINCT FROM before WINDOW w AS (PARTITION BY id ORDER BY seq)"""
