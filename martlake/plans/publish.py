"""Publishing jobs: write the warehouse's tables where readers find them.

Every writer here is safe to run again: per-day tables are rewritten day by
day with dynamic partition overwrite, so a rerun replaces rows instead of
adding copies, and days not in the run are left alone.
"""

from __future__ import annotations

import datetime as _dt
import os

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from ..operators import activity, applog, changes, orders as ord_ops
from ..operators.wide import WIDE_COLUMNS
from ..sinks.files import write_daily_keyed
from .warehouse import Warehouse


def _days(days):
    return [d if isinstance(d, _dt.date) else _dt.date.fromisoformat(str(d)) for d in days]


def publish_daily_active_devices(spark: SparkSession, tables_dir: str, out_dir: str, days=None) -> None:
    """The daily-active table, partitioned by dt and unique on (dt, mid); ``days`` limits the rewrite."""
    dau = Warehouse(spark, tables_dir).dau.select(*activity.DAU_COLUMNS)
    if days:
        dau = dau.where(F.col("dt").isin(*_days(days)))
    write_daily_keyed(dau, out_dir, ["mid"])


def publish_order_index(spark: SparkSession, tables_dir: str, out_dir: str, days=None) -> None:
    """Enriched order headers as a per-day index keyed by order id (day of creation)."""
    headers = Warehouse(spark, tables_dir).header_facts().select(*ord_ops.HEADER_FACT_COLUMNS)
    if days:
        headers = headers.where(F.col("create_date").isin(*_days(days)))
    write_daily_keyed(headers, out_dir, ["id"], dt_col="create_date")


def publish_user_status(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """Users who have ordered with their first order, rewritten whole (one row per user)."""
    w = Warehouse(spark, tables_dir)
    status = ord_ops.user_first_orders(w.orders().select("id", "user_id", "create_time"))
    status.write.mode("overwrite").parquet(out_dir)


def publish_order_wide(spark: SparkSession, tables_dir: str, out_dir: str, days=None) -> None:
    """The wide order fact partitioned by dt, unique on (dt, order id, line id)."""
    w = Warehouse(spark, tables_dir)
    wide = w.wide(min(_days(days)), max(_days(days))) if days else w.wide()
    write_daily_keyed(wide.select(*WIDE_COLUMNS), out_dir, ["order_id", "order_detail_id"])


def publish_rejects(spark: SparkSession, tables_dir: str, logs_dir: str, changes_dir: str) -> None:
    """Quarantine tables: invalid log lines with a reason, and change messages with bad payloads."""
    w = Warehouse(spark, tables_dir)
    applog.rejected_lines(w.app_log).write.mode("overwrite").parquet(logs_dir)
    changes.quarantine_changes(w.db_changes).write.mode("overwrite").parquet(changes_dir)


def publish_topic(df, out_dir: str, topic: str) -> None:
    """Write ``value`` messages (JSON text) into the topic's folder; rerunning replaces the topic."""
    df.select("value").write.mode("overwrite").text(os.path.join(out_dir, f"topic={topic}"))


def publish_order_records(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """Enriched order headers as JSON messages in the ``dwd_order_info`` topic folder."""
    publish_topic(ord_ops.encode_headers(Warehouse(spark, tables_dir).header_facts()), out_dir, "dwd_order_info")


def publish_wide_records(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """Wide order rows as JSON messages in the ``dws_order_wide`` topic folder."""
    from ..functions.jsonfields import encode_json
    wide = Warehouse(spark, tables_dir).wide().select(encode_json(WIDE_COLUMNS).alias("value"))
    publish_topic(wide, out_dir, "dws_order_wide")
