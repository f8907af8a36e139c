"""Wiring of tables into dimensions, facts and the wide table for batch jobs.

A :class:`Warehouse` builds DataFrames lazily from one folder of tables; nothing
is computed until a job's result is read.  Reports over a few days ask for a
date-bounded wide table: the bound is applied to the header and line scans
before deduplication, where Parquet row-group statistics can skip data, while
first-order flags still look at every order of each user.
"""

from __future__ import annotations

import datetime as _dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import activity, dimensions, orders as ord_ops, wide as wide_ops
from ..operators.orders import LINE_COLUMNS, ORDER_COLUMNS
from ..sources.tables import (APP_LOG, BASE_CATEGORY3, BASE_PROVINCE, BASE_TRADEMARK, DB_CHANGES,
                              ORDER_DETAIL, ORDER_INFO, SKU_INFO, SPU_INFO, USER_INFO, Tables)

DEFAULT_DATE = _dt.date(2025, 6, 10)
DEFAULT_AS_OF = _dt.date(2025, 6, 30)
BRAND_RANGE = (_dt.datetime(2025, 6, 9, tzinfo=_dt.timezone.utc), _dt.datetime(2025, 6, 23, tzinfo=_dt.timezone.utc))
TOP_N = 5
JOIN_TOLERANCE_SECONDS = 20
CHANGE_COLUMNS = ["msg_partition", "msg_offset", "table", "type", "data"]


def _utc(d: _dt.date) -> _dt.datetime:
    return _dt.datetime(d.year, d.month, d.day, tzinfo=_dt.timezone.utc)


class Warehouse:
    def __init__(self, spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF,
                 tolerance_seconds: int = JOIN_TOLERANCE_SECONDS):
        self.spark = spark
        self.tables = Tables(spark, tables_dir)
        self.as_of = as_of
        self.tolerance_seconds = tolerance_seconds

    # raw inputs -----------------------------------------------------------------
    @cached_property
    def app_log(self) -> DataFrame:
        return self.tables.read(APP_LOG, ["log_partition", "log_offset", "received_at", "line"])

    @cached_property
    def db_changes(self) -> DataFrame:
        return self.tables.read(DB_CHANGES, CHANGE_COLUMNS)

    def orders(self, start: _dt.datetime | None = None, end: _dt.datetime | None = None) -> DataFrame:
        raw = self.tables.read(ORDER_INFO, ORDER_COLUMNS)
        if start is not None:
            raw = raw.where((F.col("create_time") >= F.lit(start)) & (F.col("create_time") < F.lit(end)))
        return ord_ops.distinct_orders(raw)

    def lines(self, start: _dt.datetime | None = None, end: _dt.datetime | None = None) -> DataFrame:
        raw = self.tables.read(ORDER_DETAIL, LINE_COLUMNS)
        if start is not None:
            raw = raw.where((F.col("create_time") >= F.lit(start)) & (F.col("create_time") <= F.lit(end)))
        return ord_ops.distinct_lines(raw)

    # dimensions -----------------------------------------------------------------
    @cached_property
    def province_dim(self) -> DataFrame:
        return dimensions.province_dimension(self.tables.read(BASE_PROVINCE), self.db_changes)

    @cached_property
    def user_dim(self) -> DataFrame:
        return dimensions.user_dimension(self.tables.read(USER_INFO), self.db_changes, self.as_of)

    @cached_property
    def trademark_dim(self) -> DataFrame:
        return dimensions.trademark_dimension(self.tables.read(BASE_TRADEMARK), self.db_changes)

    @cached_property
    def category3_dim(self) -> DataFrame:
        return dimensions.category3_dimension(self.tables.read(BASE_CATEGORY3), self.db_changes)

    @cached_property
    def spu_dim(self) -> DataFrame:
        return dimensions.spu_dimension(self.tables.read(SPU_INFO), self.db_changes)

    @cached_property
    def sku_dim(self) -> DataFrame:
        skus = dimensions.sku_rows(self.tables.read(SKU_INFO), self.db_changes)
        return dimensions.denormalize_sku(skus, self.trademark_dim, self.category3_dim, self.spu_dim)

    # facts ----------------------------------------------------------------------
    def header_facts(self, start=None, end=None) -> DataFrame:
        orders = self.orders(start, end)
        every = self.orders() if start is not None else orders
        return ord_ops.enrich_headers(orders, self.province_dim, self.user_dim, all_orders=every)

    def line_facts(self, start=None, end=None) -> DataFrame:
        return ord_ops.enrich_lines(self.lines(start, end), self.sku_dim)

    def wide(self, first_day: _dt.date | None = None, last_day: _dt.date | None = None,
             enrich_headers: bool = True, enrich_lines: bool = True) -> DataFrame:
        """Wide order rows, optionally only for orders created between two UTC days.

        Header and line enrichment can be switched off for reports that read
        neither; switched-off columns are NULL.  Row set and allocated amounts
        do not depend on enrichment.
        """
        o_start = o_end = l_start = l_end = None
        if first_day is not None:
            o_start, o_end = _utc(first_day), _utc(last_day + _dt.timedelta(days=1))
            tol = _dt.timedelta(seconds=self.tolerance_seconds)
            l_start, l_end = o_start - tol, o_end + tol
        if enrich_headers:
            headers = self.header_facts(o_start, o_end)
        else:
            headers = ord_ops.bare_headers(self.orders(o_start, o_end))
        if enrich_lines:
            line_rows = self.line_facts(l_start, l_end)
        else:
            line_rows = ord_ops.bare_lines(self.lines(l_start, l_end))
        return wide_ops.order_wide(headers, line_rows, self.tolerance_seconds)

    # activity -------------------------------------------------------------------
    @cached_property
    def dau(self) -> DataFrame:
        return activity.daily_first_seen(self.app_log)

    @cached_property
    def device_days(self) -> DataFrame:
        return activity.device_days(self.app_log)

    @cached_property
    def device_starts(self) -> DataFrame:
        """(dt, mid) of every valid start log, repeats included: enough for minimums and distinct counts."""
        return activity.device_starts(self.app_log)
