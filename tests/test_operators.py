"""Edge cases of the operators on small rows built here."""

import datetime as dt
import json
from decimal import Decimal as D

from pyspark.sql import functions as F

from martlake.operators import activity, allocation, applog, changes, dimensions, matching, orders, reports

UTC = dt.timezone.utc


def ts(*a):
    return dt.datetime(*a, tzinfo=UTC)


def naive(d):
    """Collected TIMESTAMP values are naive datetimes in the (UTC) session zone."""
    return d.replace(tzinfo=None)


# --- payment allocation ---------------------------------------------------------

ALLOCATION_CASES = [
    # (line amounts as (price, qty), original total, paid total, expected shares)
    ("remainder", [("10", 1), ("10", 1), ("10", 1)], "30", "10", ["3.33", "3.33", "3.34"]),
    ("single line", [("99.90", 1)], "99.90", "89.90", ["89.90"]),
    ("half cent", [("1", 1), ("1", 1)], "2", "0.05", ["0.03", "0.02"]),
    ("line missing", [("10", 1), ("10", 1)], "30", "10", ["3.33", "3.33"]),
    ("all free", [("0", 1), ("0", 1)], "0", "5", ["5.00", "0.00"]),
    ("free line last", [("10", 1), ("10", 1), ("10", 1), ("0", 1)], "30", "10", ["3.33", "3.33", "3.34", "0.00"]),
    ("negative remainder", [("1", 1)] * 4, "4", "0.02", ["0.01", "0.01", "0.01", "-0.01"]),
    ("lines exceed total", [("10", 1)] * 3, "20", "10", ["5.00", "5.00", "5.00"]),
    ("float trap", [("0.10", 1)] * 3, "0.30", "1", ["0.33", "0.33", "0.34"]),
    ("quantities", [("2.50", 4), ("5.00", 1)], "15", "14", ["9.33", "4.67"]),
]


def test_allocation_cases(spark):
    rows = []
    for oid, (_, lines, original, paid, _) in enumerate(ALLOCATION_CASES):
        for i, (price, qty) in enumerate(lines):
            rows.append((oid, oid * 100 + i, D(price), qty, D(original), D(paid)))
    df = spark.createDataFrame(rows, "order_id long, order_detail_id long, sku_price decimal(16,2), sku_num long, "
                                     "original_total_amount decimal(16,2), final_total_amount decimal(16,2)")
    out = {r.order_detail_id: r.final_detail_amount for r in allocation.allocate(df).collect()}
    for oid, (name, lines, _, _, expected) in enumerate(ALLOCATION_CASES):
        got = [str(out[oid * 100 + i]) for i in range(len(lines))]
        assert got == expected, name


def test_allocation_shares_sum_to_paid_total_when_complete(spark):
    rows = [(1, 1, D("19.99"), 3, D("129.96"), D("100.01")), (1, 2, D("23.33"), 3, D("129.96"), D("100.01")),
            (1, 3, D("0.00"), 7, D("129.96"), D("100.01"))]
    df = spark.createDataFrame(rows, "order_id long, order_detail_id long, sku_price decimal(16,2), sku_num long, "
                                     "original_total_amount decimal(16,2), final_total_amount decimal(16,2)")
    total = allocation.allocate(df).agg(F.sum("final_detail_amount")).first()[0]
    assert total == D("100.01")


# --- app logs -------------------------------------------------------------------

def log_frame(spark, lines, received=None):
    received = received or ts(2024, 1, 2)
    rows = [(i, 0, received, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "log_offset long, log_partition int, received_at timestamp, line string")


def test_routing_and_first_seen(spark):
    # Log lines, the broken ones included, are made up for the test.
    lines = ['{"common":{"mid":"a"},"start":{},"ts":1704153599000}',
             '{"common":{"mid":"a"},"start":{},"ts":1704153599500}',
             '{"common":{"mid":"a"},"start":{},"ts":1704153600000}',
             '{"common":{"mid":"b"},"start":null,"ts":1704153600000}',
             '{bad',
             '[1, 2]',
             '{"common":{"mid":"c"},"start":{},"ts":"1704153600001"}',
             '{"common":{"mid":"d"},"start":{},"ts":1.5}',
             '{"common":{"mid":""},"start":{},"ts":1704153600000}',
             '{"common":{"uid":"9"},"page":{},"ts":1704153600000}']
    df = log_frame(spark, lines)
    topics = {r.log_offset: r.topic for r in applog.route_logs(df).collect()}
    assert [topics[i] for i in range(len(lines))] == [
        "start", "start", "start", "event", "reject", "reject", "start", "reject", "start", "event"]
    dau = {(r.dt, r.mid): r for r in activity.daily_first_seen(df).collect()}
    assert set(dau) == {(dt.date(2024, 1, 1), "a"), (dt.date(2024, 1, 2), "a"), (dt.date(2024, 1, 2), "c")}
    assert dau[(dt.date(2024, 1, 1), "a")].hr == "23"
    assert dau[(dt.date(2024, 1, 1), "a")].ts == 1704153599000
    assert dau[(dt.date(2024, 1, 2), "a")].hr == "00"
    assert all(r.mi == "00" for r in dau.values())


def test_duplicate_deliveries_count_once(spark):
    # A repeated delivery and a broken line, made up for the test.
    line = '{"common":{"mid":"a"},"start":{},"ts":1704153599000}'
    rows = [(1, 0, ts(2024, 1, 2), line), (1, 0, ts(2024, 1, 2), line), (2, 0, ts(2024, 1, 2), "{bad")]
    df = spark.createDataFrame(rows, "log_offset long, log_partition int, received_at timestamp, line string")
    q = applog.delivery_quality(df).collect()
    assert [(r.rows, r.messages, r.repeats, r.invalid) for r in q] == [(3, 2, 1, 1)]
    assert applog.route_logs(df).count() == 2


# --- change feeds ---------------------------------------------------------------

def change_frame(spark, rows):
    return spark.createDataFrame(
        [(i, 0, t, kind, data) for i, (t, kind, data) in enumerate(rows)],
        "msg_offset long, msg_partition int, table string, type string, data string")


def test_maxwell_routing_rules(spark):
    # Change messages, including a truncated and a non-object payload, made up for the test.
    rows = [("order_info", "insert", '{"id":1}'), ("order_info", "update", '{"id":1}'),
            ("order_info", "bootstrap-insert", '{"id":1}'), ("order_info", "INSERT", '{"id":1}'),
            ("user_info", "update", '{"id":1}'), ("user_info", "delete", '{"id":1}'),
            ("user_info", "bootstrap-insert", '{"id":1}'), ("user_info", "bootstrap-start", "{}"),
            ("cart_info", "insert", '{"id":1}'), ("order_info", "insert", None),
            ("user_info", "update", '{"id":41, "name":"tr'), ("user_info", "update", "[]")]
    routed = {r.msg_offset: r.topic for r in changes.route_maxwell(change_frame(spark, rows)).collect()}
    assert routed == {0: "ods_order_info", 4: "ods_user_info", 5: "ods_user_info", 6: "ods_user_info"}
    bad = {r.msg_offset for r in changes.quarantine_changes(change_frame(spark, rows)).collect()}
    assert bad == {10, 11}


def test_canal_routing_rules(spark):
    rows = [(1, "anything", "INSERT", ['{"id":"1"}', '{"id":"2"}']), (2, "user_info", "UPDATE", ['{"id":"1"}']),
            (3, "user_info", "insert", ['{"id":"1"}']), (4, "user_info", "INSERT", []),
            (5, "user_info", "INSERT", None), (1, "anything", "INSERT", ['{"id":"1"}', '{"id":"2"}'])]
    df = spark.createDataFrame(rows, "msg_offset long, table string, type string, data array<string>")
    out = sorted((r.msg_offset, r.pos, r.topic, r.value) for r in changes.route_canal(df).collect())
    assert out == [(1, 1, "ods_anything", '{"id":"1"}'), (1, 2, "ods_anything", '{"id":"2"}')]


def test_dimension_upsert_newest_change_wins(spark):
    snapshot = spark.createDataFrame([(1, "Alpha", "110000", "XX-1"), (2, "Beta ", "120000", None)],
                                     "id long, name string, area_code string, iso_code string")
    rows = [("base_province", "update", json.dumps({"id": "1", "name": "Alpha2", "area_code": 110001})),
            ("base_province", "delete", json.dumps({"id": 1, "name": "Alpha3", "area_code": "110002"})),
            ("base_province", "insert", json.dumps({"id": "x3", "name": "bad key"})),
            ("base_province", "insert", json.dumps({"id": 3, "name": "Gamma", "area_code": "130000"}))]
    changes_df = change_frame(spark, rows)
    dim = {r.id: r for r in dimensions.province_dimension(snapshot, changes_df).collect()}
    assert sorted(dim) == [1, 2, 3]
    assert (dim[1].name, dim[1].area_code, dim[1].iso_code) == ("Alpha3", "110002", None)
    assert dim[2].name == "Beta "
    # replaying the same changes gives the same table
    again = dimensions.province_dimension(snapshot, changes_df.unionByName(changes_df))
    assert sorted(tuple(r) for r in again.collect()) == sorted(tuple(r) for r in dim.values())


def test_user_attributes(spark):
    as_of = dt.date(2025, 6, 30)
    births = {1: as_of - dt.timedelta(days=7299), 2: as_of - dt.timedelta(days=7300),
              3: as_of - dt.timedelta(days=11314), 4: as_of - dt.timedelta(days=11315), 5: None,
              6: as_of + dt.timedelta(days=10)}
    genders = {1: "M", 2: "F", 3: "m", 4: None, 5: "M", 6: "M"}
    df = spark.createDataFrame([(k, births[k], genders[k]) for k in births], "id long, birthday date, gender string")
    out = {r.id: r for r in dimensions.with_user_attributes(df, as_of).collect()}
    assert [out[k].age for k in range(1, 7)] == [19, 20, 30, 31, None, -1]
    assert [out[k].age_group for k in range(1, 7)] == [
        "20岁及以下", "21岁到30岁", "21岁到30岁", "30岁以上", None, "20岁及以下"]
    assert [out[k].gender_name for k in range(1, 7)] == ["男", "女", "女", "女", "男", "男"]


# --- orders ---------------------------------------------------------------------

def test_first_orders_ties_and_frequent_user(spark):
    rows = [(2, 7, ts(2024, 1, 1, 10, 0, 5)), (1, 7, ts(2024, 1, 1, 10, 0, 1)),
            (8, 9, ts(2024, 1, 1, 11)), (7, 9, ts(2024, 1, 1, 11))]
    rows += [(100 + i, 1, ts(2024, 1, 2, 0, 0, i)) for i in range(50)]
    df = spark.createDataFrame(rows, "id long, user_id long, create_time timestamp")
    flags = {r.id: r.if_first_order for r in orders.flag_first_orders(df).collect()}
    assert flags[1] == "1" and flags[2] == "0"
    assert flags[7] == "1" and flags[8] == "0"
    assert flags[100] == "1" and sum(flags[100 + i] == "1" for i in range(50)) == 1


# --- matching -------------------------------------------------------------------

def test_interval_and_window_pairs(spark):
    base = ts(2024, 1, 1, 0, 0, 0)
    sec = dt.timedelta(seconds=1)
    cases = [(0, 4, True, 4), (15, 0, True, 1), (0, 19, True, 1), (4, 20, True, 0), (0, 21, False, 0),
             (20, 0, True, 0), (3, 3, True, 4)]
    o = spark.createDataFrame([(i, base + h * sec) for i, (h, _, _, _) in enumerate(cases)],
                              "id long, create_time timestamp")
    ln = spark.createDataFrame([(100 + i, i, base + l_ * sec) for i, (_, l_, _, _) in enumerate(cases)],
                               "id long, order_id long, create_time timestamp")
    pairs = {r.order_id for r in matching.order_line_pairs(o, ln).collect()}
    assert pairs == {i for i, c in enumerate(cases) if c[2]}
    windows = {r.order_id: r.windows for r in matching.pairs_in_windows(o, ln).collect()}
    assert windows == {i: c[3] for i, c in enumerate(cases) if c[3] > 0}
    unmatched = {r.id: (r.reason, r.gap_seconds) for r in matching.unmatched_lines(o, ln).collect()}
    assert unmatched == {104: ("out_of_bound", 21)}


def test_sliding_window_counts_each_line_four_times(spark):
    base = ts(2024, 1, 1)
    rows = [(i, base + dt.timedelta(seconds=s)) for i, s in enumerate([0, 1, 4.999, 5, 19, 60])]
    df = spark.createDataFrame(rows, "id long, create_time timestamp")
    out = {r.window_start: r.lines for r in matching.sliding_window_counts(df).collect()}
    assert sum(out.values()) == 4 * len(rows)
    assert out[naive(base)] == 5 and out[naive(base) - dt.timedelta(seconds=15)] == 3


# --- reports --------------------------------------------------------------------

def test_brand_range_bounds_excluded_and_names_kept(spark):
    rows = [(ts(2024, 1, 8), 1, "A_B", D("1.00")), (ts(2024, 1, 8, 0, 0, 5), 1, "A_B", D("2.00")),
            (ts(2024, 1, 22), 2, "C", D("4.00")), (ts(2024, 1, 21, 23, 59, 55), None, None, D("8.00"))]
    stats = spark.createDataFrame(rows, "stat_time timestamp, trademark_id long, trademark_name string, "
                                        "amount decimal(38,2)")
    between = reports.brand_revenue_between(stats, "2024-01-08 00:00:00", "2024-01-22 00:00:00")
    got = sorted(((r.trademark_id or 0), r.trademark_name, str(r.amount)) for r in between.collect())
    assert got == [(0, None, "8.00"), (1, "A_B", "2.00")]
    top = reports.top_brands(between, 5).collect()
    assert [r.rank for r in top] == [1, 2] and top[0].trademark_id is None


def test_window_end_of_brand_stats(spark):
    wide = spark.createDataFrame([(ts(2024, 1, 1, 0, 0, 4, 999999), 1, "x", D("1.00")),
                                  (ts(2024, 1, 1, 0, 0, 5), 1, "x", D("2.00"))],
                                 "create_time timestamp, tm_id long, tm_name string, final_detail_amount decimal(16,2)")
    got = {r.stat_time: r.amount for r in reports.brand_amount_stat(wide).collect()}
    assert got == {naive(ts(2024, 1, 1, 0, 0, 5)): D("1.00"), naive(ts(2024, 1, 1, 0, 0, 10)): D("2.00")}


# --- search ---------------------------------------------------------------------


def test_previous_day_and_dataset_names(spark):
    from martlake.functions.timeparts import dataset_name, previous_day
    df = spark.createDataFrame([(dt.date(2024, 3, 1),)], "d date")
    row = df.select(previous_day(F.col("d")).alias("p"), dataset_name("dau_", F.col("d")).alias("a"),
                    dataset_name("order_", F.col("d"), "yyyyMMdd").alias("b")).first()
    assert (row.p, row.a, row.b) == (dt.date(2024, 2, 29), "dau_2024-03-01", "order_20240301")


def test_unknown_hourly_metric_is_rejected(spark, sf001):
    import pytest
    from martlake.plans import reports as report_plans
    with pytest.raises(ValueError):
        report_plans.realtime_hour(spark, sf001, "clicks")


def test_lines_are_shuffled_once_for_repeats_join_and_allocation(spark, capsys):
    row = (1, 1, 7, D("1.00"), 1, "a", None)
    lines = orders.distinct_lines(spark.createDataFrame([row, row], "id long, order_id long, sku_id long, order_price "
                                                         "decimal(16,2), sku_num long, sku_name string, create_time timestamp"))
    paid = spark.createDataFrame([(1, D("1.00"), D("0.90"))], "id long, original_total_amount decimal(16,2), "
                                 "final_total_amount decimal(16,2)")
    shared = allocation.allocate_payment(paid.hint("merge"), lines)
    assert [r.final_detail_amount for r in shared.collect()] == [D("0.90")]
    capsys.readouterr()
    shared.explain()
    plan = capsys.readouterr().out.split("== Initial Plan ==")[-1]
    assert plan.count("Exchange hashpartitioning") == 2  # one for the orders, one for the lines
