"""Jobs whose results SQL cannot state exactly, checked by round trips and brute force."""

import datetime as dt
import json
import math
import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from martlake.plans import logs, orders, reports


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    import os
    return os.path.join(data_root, request.param)


def test_encoded_headers_round_trip(spark, tables):
    facts = {r["id"]: r.asDict() for r in orders.order_header_facts(spark, tables).collect()}
    encoded = orders.encode_order_records(spark, tables).collect()
    assert len(encoded) == len(facts)
    for row in encoded:
        value = json.loads(row["value"], parse_float=Decimal)
        fact = facts[row["id"]]
        for name, expected in fact.items():
            if expected is None:
                assert name not in value
            elif isinstance(expected, dt.datetime):
                assert value[name] == expected.strftime("%Y-%m-%d %H:%M:%S")
            elif isinstance(expected, dt.date):
                assert value[name] == expected.isoformat()
            elif isinstance(expected, Decimal):
                assert value[name] == expected and str(value[name]) == str(expected)
            else:
                assert value[name] == expected


def test_approx_daily_devices_within_five_percent(spark, tables):
    exact = {r["dt"]: r["dau"] for r in logs.daily_active_devices(spark, tables).groupBy("dt")
             .agg(F.count(F.lit(1)).alias("dau")).collect()}
    approx = {r["dt"]: r["dau_estimate"] for r in logs.approx_daily_active_devices(spark, tables).collect()}
    assert set(approx) == set(exact)
    assert all(abs(approx[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_approx_buyers_within_allowed_error(spark, tables):
    wide = orders.order_wide_facts(spark, tables)
    exact = {(r["dt"], r["province_name"]): r["n"] for r in
             wide.groupBy("dt", "province_name").agg(F.countDistinct("user_id").alias("n")).collect()}
    approx = {(r["dt"], r["province_name"]): r["buyers_estimate"]
              for r in reports.approx_buyers_by_province(spark, tables).collect()}
    assert set(approx) == set(exact)
    for key, n in exact.items():
        allowed = 2 if n < 40 else 0.05 * n
        assert abs(approx[key] - n) <= allowed


def test_approx_quantiles_are_values_of_the_day_near_the_exact_rank(spark, tables):
    from martlake.functions.timeparts import utc_date
    orders_df = spark.read.parquet(f"{tables}/order_info.parquet").dropDuplicates(["id"])
    values = {}
    for r in orders_df.select(utc_date(F.col("create_time")).alias("dt"), "final_total_amount").collect():
        values.setdefault(r["dt"], []).append(r["final_total_amount"])
    out = reports.approx_order_value_quantiles(spark, tables).collect()
    assert {r["dt"] for r in out} == set(values)
    for r in out:
        vals = sorted(values[r["dt"]])
        n = len(vals)
        assert r["orders"] == n
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"])):
            target = math.ceil(q * n)
            slack = max(1, math.ceil(0.01 * n))
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= slack


def brute_force_highlight(text, terms):
    words = {t.lower() for t in terms}

    def mark(m):
        return f"<em>{m.group(0)}</em>" if m.group(0).lower() in words else m.group(0)
    return re.sub(r"[^\W_]+", mark, text)


def test_results_do_not_depend_on_session_time_zone(spark, sf001):
    from martlake.plans import changes as change_plans
    jobs = [logs.daily_active_devices, orders.order_time_parts, reports.brand_amount_stat,
            orders.encode_order_records, change_plans.sku_dimension, logs.duplicate_log_deliveries]

    def snapshot():
        return {j.__name__: sorted(map(str, j(spark, sf001).collect())) for j in jobs}

    key = "spark.sql.session.timeZone"
    before = spark.conf.get(key)
    utc = snapshot()
    spark.conf.set(key, "America/Los_Angeles")
    try:
        assert snapshot() == utc
    finally:
        spark.conf.set(key, before)
