"""Streaming jobs over small inputs delivered as files, one file per micro-batch."""

import datetime as dt
import json
import os
import random
import time
from decimal import Decimal as D

from pyspark.sql import functions as F

from martlake.operators import changes as change_ops
from martlake.operators.allocation import allocate
from martlake.operators.dimensions import USER_FIELDS, user_rows, with_user_attributes
from martlake.sinks.files import read_batches
from martlake.sources.streams import read_files_stream
from martlake.streaming import activity, dimensions, leaders, orders, reports, routing
from martlake.streaming.common import run_to_end, start

UTC = dt.timezone.utc


def deliver(spark, rows, schema, folder, index):
    """Write one delivery as a single file in its own folder, stamped after earlier ones."""
    path = os.path.join(folder, f"part={index:04d}")
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(path)
    stamp = time.time() - 1000 + index
    for name in os.listdir(path):
        os.utime(os.path.join(path, name), (stamp, stamp))


CHANGE_SCHEMA = ("msg_offset long, msg_partition int, database string, table string, type string, ts long, "
                 "xid long, commit boolean, data string, old string")


def change(offset, table, kind, data, ts=1_700_000_000):
    return (offset, 0, "shop", table, kind, ts + offset, offset, True, data, None)


def test_route_maxwell_resumes_after_stop(spark, tmp_path):
    src, topics, rejects, ck = (str(tmp_path / p) for p in ("src", "topics", "rejects", "ck"))
    deliveries = [
        [change(1, "order_info", "insert", '{"id":1}'), change(2, "user_info", "update", '{"id":5}')],
        [change(2, "user_info", "update", '{"id":5}'), change(3, "cart_info", "insert", '{"id":1}'),
         change(4, "user_info", "update", '{"id":6, "na')],  # truncated payload, made up for the test
        [change(5, "sku_info", "delete", '{"id":9}'), change(6, "order_detail", "update", '{"id":1}')],
    ]
    schema = spark.createDataFrame([], CHANGE_SCHEMA).schema

    def run():
        return routing.route_maxwell_stream(read_files_stream(spark, src, schema, 1), topics, rejects, ck)

    for i, rows in enumerate(deliveries[:2]):
        deliver(spark, rows, CHANGE_SCHEMA, src, i)
    run_to_end(run())
    deliver(spark, deliveries[2], CHANGE_SCHEMA, src, 2)
    run_to_end(run())
    run_to_end(run())  # a restart with nothing new writes nothing new
    routed = sorted((r.msg_offset, r.topic) for r in read_batches(spark, topics).collect())
    assert routed == [(1, "ods_order_info"), (2, "ods_user_info"), (5, "ods_sku_info")]
    everything = spark.createDataFrame([r for d in deliveries for r in d], CHANGE_SCHEMA)
    assert routed == sorted((r.msg_offset, r.topic) for r in change_ops.route_maxwell(everything).collect())
    assert [r.msg_offset for r in read_batches(spark, rejects).collect()] == [4]


ORDER_SCHEMA = "id long, user_id long, create_time timestamp"


def test_first_orders_across_batches(spark, tmp_path):
    src, status, out, ck = (str(tmp_path / p) for p in ("src", "status", "out", "ck"))
    t = lambda *a: dt.datetime(2024, 1, 1, *a, tzinfo=UTC)
    deliveries = [[(2, 7, t(10, 0, 5)), (1, 7, t(10, 0, 1)), (8, 9, t(11)), (7, 9, t(11))],
                  [(3, 7, t(9, 0, 0)), (1, 7, t(10, 0, 1))]]
    schema = spark.createDataFrame([], ORDER_SCHEMA).schema
    for i, rows in enumerate(deliveries):
        deliver(spark, rows, ORDER_SCHEMA, src, i)
        run_to_end(orders.first_orders_stream(read_files_stream(spark, src, schema, 1), status, out, ck))
    flags = {}
    for r in read_batches(spark, out).collect():
        assert flags.setdefault(r.id, r.if_first_order) == r.if_first_order
    assert flags == {1: "1", 2: "0", 3: "0", 7: "1", 8: "0"}
    assert sorted((r.user_id, r.first_order_id) for r in read_batches(spark, status).collect()) == [(7, 1), (9, 7)]


def test_user_dimension_stream_resolves_out_of_order_changes(spark, tmp_path):
    src, log_dir, ck = (str(tmp_path / p) for p in ("src", "log", "ck"))
    snapshot = spark.createDataFrame([(1, "1", dt.date(1990, 1, 1), "F"), (2, "2", None, "M")],
                                     "id long, user_level string, birthday date, gender string")
    deliveries = [[change(10, "user_info", "update", json.dumps({"id": 1, "user_level": "5", "gender": "M"}))],
                  [change(5, "user_info", "update", json.dumps({"id": 1, "user_level": "3"})),
                   change(11, "user_info", "insert", json.dumps({"id": "3", "birthday": "2001-02-03"})),
                   change(10, "user_info", "update", json.dumps({"id": 1, "user_level": "5", "gender": "M"}))]]
    schema = spark.createDataFrame([], CHANGE_SCHEMA).schema
    for i, rows in enumerate(deliveries):
        deliver(spark, rows, CHANGE_SCHEMA, src, i)
        run_to_end(dimensions.dimension_changes_stream(read_files_stream(spark, src, schema, 1), "user_info",
                                                       USER_FIELDS, log_dir, ck))
    current = dimensions.current_dimension(spark, snapshot, log_dir, USER_FIELDS, "id")
    got = sorted(tuple(r) for r in current.collect())
    everything = spark.createDataFrame([r for d in deliveries for r in d], CHANGE_SCHEMA)
    assert got == sorted(tuple(r) for r in user_rows(snapshot, everything).collect())
    assert dict((r[0], r[1]) for r in got) == {1: "5", 2: "2", 3: None}


LINE_SCHEMA = "id long, order_id long, create_time timestamp"


def test_order_join_either_side_first_and_late_rows(spark, tmp_path):
    base = dt.datetime(2024, 1, 1, 12, tzinfo=UTC)
    s = lambda n: base + dt.timedelta(seconds=n)
    osrc, lsrc, out, ck = (str(tmp_path / p) for p in ("o", "l", "out", "ck"))
    o_deliveries = [[(1, 7, s(0)), (2, 7, s(100))], [(3, 7, s(2000)), (1, 7, s(0))], [(4, 7, s(30))]]
    l_deliveries = [[(11, 1, s(19)), (21, 2, s(80))], [(22, 2, s(121)), (31, 3, s(1990))], [(41, 4, s(40))]]
    o_schema = spark.createDataFrame([], ORDER_SCHEMA).schema
    l_schema = spark.createDataFrame([], LINE_SCHEMA).schema
    for i in range(3):
        deliver(spark, o_deliveries[i], ORDER_SCHEMA, osrc, i)
        deliver(spark, l_deliveries[i], LINE_SCHEMA, lsrc, i)
        run_to_end(orders.order_join_stream(read_files_stream(spark, osrc, o_schema, 1),
                                            read_files_stream(spark, lsrc, l_schema, 1), out, ck))
    pairs = sorted((r.order_id, r.order_detail_id) for r in spark.read.parquet(out).collect())
    # (4, 41) arrives more than 10 minutes behind the newest order time seen, so it may be dropped
    assert pairs in ([(1, 11), (2, 21), (3, 31)], [(1, 11), (2, 21), (3, 31), (4, 41)])


WIDE_SCHEMA = ("order_detail_id long, order_id long, create_time timestamp, sku_price decimal(16,2), sku_num long, "
               "original_total_amount decimal(16,2), final_total_amount decimal(16,2), tm_id long, tm_name string, "
               "final_detail_amount decimal(16,2)")


def test_brand_revenue_stream_counts_each_batch_once(spark, tmp_path):
    src, stats, ck = (str(tmp_path / p) for p in ("src", "stats", "ck"))
    t = dt.datetime(2024, 1, 1, tzinfo=UTC)
    row = lambda i, sec, tm, amt: (i, i, t + dt.timedelta(seconds=sec), D("1"), 1, D("1"), D("1"), tm,
                                   None if tm is None else f"B_{tm}", D(amt))
    deliveries = [[row(1, 1, 1, "1.10"), row(2, 6, 1, "2.00")], [row(3, 2, 1, "0.90"), row(4, 3, None, "5.00")]]
    schema = spark.createDataFrame([], WIDE_SCHEMA).schema
    for i, rows in enumerate(deliveries):
        deliver(spark, rows, WIDE_SCHEMA, src, i)
    for _ in range(2):
        run_to_end(reports.brand_revenue_stream(read_files_stream(spark, src, schema, 1), stats, ck,
                                                trigger={"availableNow": True}))
    got = sorted(((r.trademark_id or 0), r.trademark_name, str(r.amount))
                 for r in reports.summed_brand_stats(spark, stats).collect())
    assert got == [(0, None, "5.00"), (1, "B_1", "2.00"), (1, "B_1", "2.00")]
    assert reports.appended_brand_stats(spark, stats).select("batch_id").distinct().count() == 2


PAIR_SCHEMA = ("id long, province_id long, order_status string, user_id long, final_total_amount decimal(16,2), "
               "benefit_reduce_amount decimal(16,2), original_total_amount decimal(16,2), feight_fee decimal(16,2), "
               "expire_time timestamp, create_time timestamp, operate_time timestamp, create_date date, "
               "create_hour string, if_first_order string, province_name string, province_area_code string, "
               "province_iso_code string, user_age_group string, user_gender string")
LINE_FACT_SCHEMA = ("id long, order_id long, sku_id long, order_price decimal(16,2), sku_num long, sku_name string, "
                    "create_time timestamp, spu_id long, tm_id long, category3_id long, spu_name string, "
                    "tm_name string, category3_name string")


def test_allocation_state_carries_across_batches(spark, tmp_path):
    hsrc, lsrc, out, ck = (str(tmp_path / p) for p in ("h", "l", "out", "ck"))
    t = dt.datetime(2024, 1, 1, 8, tzinfo=UTC)
    header = (1, None, "1001", 7, D("10.00"), D("0"), D("30.00"), D("0"), t, t, None, t.date(), "08", "1",
              None, None, None, None, None)
    line = lambda i, sec: (i, 1, 5, D("10.00"), 1, "x", t + dt.timedelta(seconds=sec), None, None, None,
                           None, None, None)
    h_schema = spark.createDataFrame([], PAIR_SCHEMA).schema
    l_schema = spark.createDataFrame([], LINE_FACT_SCHEMA).schema
    deliver(spark, [header], PAIR_SCHEMA, hsrc, 0)
    deliver(spark, [line(11, 1), line(12, 2)], LINE_FACT_SCHEMA, lsrc, 0)
    run_to_end(orders.wide_stream(read_files_stream(spark, hsrc, h_schema, 1),
                                  read_files_stream(spark, lsrc, l_schema, 1), out, ck))
    deliver(spark, [header], PAIR_SCHEMA, hsrc, 1)
    deliver(spark, [line(13, 3)], LINE_FACT_SCHEMA, lsrc, 1)
    run_to_end(orders.wide_stream(read_files_stream(spark, hsrc, h_schema, 1),
                                  read_files_stream(spark, lsrc, l_schema, 1), out, ck))
    shares = {r.order_detail_id: str(r.final_detail_amount) for r in spark.read.parquet(out).collect()}
    assert shares == {11: "3.33", 12: "3.33", 13: "3.34"}


def test_orders_share_the_calls_and_entries_of_the_allocation_state(spark, tmp_path):
    rng = random.Random(3)
    schema = ("order_id long, order_detail_id long, sku_price decimal(16,2), sku_num long, "
              "original_total_amount decimal(16,2), final_total_amount decimal(16,2)")
    rows = []
    for order in range(600):
        lines = [(D(rng.randrange(0, 4)) / 4, rng.randrange(1, 3)) for _ in range(rng.randrange(1, 7))]
        total = sum(price * n for price, n in lines)
        rows += [(order, 600 * i + order, price, n, total, total * D("0.9")) for i, (price, n) in enumerate(lines)]
    rows.sort(key=lambda r: r[1])
    src, out, ck = (str(tmp_path / p) for p in ("src", "out", "ck"))
    for number, part in enumerate((rows[:700], rows[700:1500], rows[1500:])):
        deliver(spark, part, schema, src, number)
        stream = orders.allocate_stream(read_files_stream(spark, src, spark.createDataFrame([], schema).schema), groups=8)
        query = run_to_end(orders.start_without_idle_batches(
            spark, lambda: start(stream.writeStream.format("parquet"), ck, path=out)))
        assert 1 <= query.lastProgress["stateOperators"][0]["numRowsTotal"] <= 8
    shares = lambda df: sorted(map(tuple, df.select("order_detail_id", "final_detail_amount").collect()))
    assert shares(spark.read.parquet(out)) == shares(allocate(spark.createDataFrame(rows, schema)))


APP_LOG_SCHEMA = "log_offset long, log_partition int, received_at timestamp, line string"


def start_log(mid, when):
    return json.dumps({"common": {"mid": mid}, "start": {}, "ts": int(when.timestamp() * 1000)})


def test_daily_first_seen_stream_and_archive(spark, tmp_path):
    src, out, clock, ck, arch, ck2 = (str(tmp_path / p) for p in ("src", "out", "clock", "ck", "arch", "ck2"))
    day = dt.datetime(2024, 1, 2, tzinfo=UTC)
    hours = lambda n: dt.timedelta(hours=n)
    deliveries = [[(1, 0, day, start_log("a", day - dt.timedelta(seconds=1))), (2, 0, day, start_log("a", day)),
                   (3, 0, day, "{bad")],  # broken line, made up for the test
                  [(2, 0, day, start_log("a", day)), (4, 0, day + hours(5), start_log("a", day + hours(5))),
                   (5, 0, day + hours(4), start_log("b", day + hours(3)))]]
    schema = spark.createDataFrame([], APP_LOG_SCHEMA).schema
    for i, rows in enumerate(deliveries):
        deliver(spark, rows, APP_LOG_SCHEMA, src, i)
        run_to_end(activity.daily_first_seen_stream(read_files_stream(spark, src, schema, 1), out, clock, ck))
        run_to_end(routing.archive_logs_stream(read_files_stream(spark, src, schema, 1), arch, ck2))
    keys = sorted((str(r.dt), r.mid, r.hr) for r in read_batches(spark, out).collect())
    assert keys[0] == ("2024-01-01", "a", "23") and keys[2] == ("2024-01-02", "b", "03")
    assert [k[:2] for k in keys] == [("2024-01-01", "a"), ("2024-01-02", "a"), ("2024-01-02", "b")]
    archived = sorted(r.log_offset for r in spark.read.json(arch).collect())
    assert archived == [1, 2, 3, 4, 5]


def test_first_seen_state_of_closed_days_goes(spark, tmp_path):
    src, out, clock, ck = (str(tmp_path / p) for p in ("src", "out", "clock", "ck"))
    day = dt.datetime(2024, 1, 2, tzinfo=UTC)
    at = lambda hours, mid, arrived: (int(arrived * 100) + ord(mid), 0, day + dt.timedelta(hours=arrived),
                                      start_log(mid, day + dt.timedelta(hours=hours)))
    deliveries = [
        [at(1, "a", 1), at(2, "b", 2), at(3, "a", 3)],
        [at(48.9, "c", 48.9), at(4, "a", 48.9)],  # the first day is still open
        [at(49.5, "d", 49.5)],  # now it closes
        # Out of order: b again and e for the first time arrived in time, f did not; g has a wrong clock.
        [at(5, "b", 30), at(5, "e", 30), at(5, "f", 49.4), at(200, "g", 50)],
        [at(6, "e", 31), at(50, "d", 50)]]
    schema, state = spark.createDataFrame([], APP_LOG_SCHEMA).schema, []
    for i, rows in enumerate(deliveries):
        deliver(spark, rows, APP_LOG_SCHEMA, src, i)
        query = run_to_end(activity.daily_first_seen_stream(read_files_stream(spark, src, schema, 1), out, clock, ck))
        state.append(sum(op["numRowsTotal"] for op in query.lastProgress["stateOperators"]))
    keys = sorted(((r.dt - day.date()).days, r.mid) for r in read_batches(spark, out).collect())
    assert keys == [(0, "a"), (0, "b"), (0, "e"), (2, "c"), (2, "d")]
    assert state == [2, 3, 2, 2, 2]


def test_status_compaction_keeps_one_row_per_user(spark, tmp_path):
    src, status, out, ck = (str(tmp_path / p) for p in ("src", "status", "out", "ck"))
    t = dt.datetime(2024, 1, 1, tzinfo=UTC)
    schema = spark.createDataFrame([], ORDER_SCHEMA).schema
    for i, rows in enumerate([[(1, 7, t), (2, 8, t)], [(3, 7, t), (4, 9, t)]]):
        deliver(spark, rows, ORDER_SCHEMA, src, i)
        run_to_end(orders.first_orders_stream(read_files_stream(spark, src, schema, 1), status, out, ck))
    compacted = orders.compact_status(spark, status, str(tmp_path / "compacted"))
    users = orders.known_status(spark, compacted)
    assert sorted((r.user_id, r.first_order_id) for r in users.collect()) == [(7, 1), (8, 2), (9, 4)]
    # A job with a new checkpoint is given the users of the earlier one.
    deliver(spark, [(5, 9, t), (6, 10, t)], ORDER_SCHEMA, src, 2)
    run_to_end(orders.first_orders_stream(read_files_stream(spark, src, schema), status + "2", out + "2", ck + "2",
                                          known=read_files_stream(spark, compacted, users.schema)))
    flags = {r.id: r.if_first_order for r in read_batches(spark, out + "2").collect()}
    assert flags == {1: "1", 2: "1", 3: "0", 4: "1", 5: "0", 6: "1"}
    assert [(r.user_id, r.first_order_id) for r in orders.known_status(spark, status + "2").collect()] == [(10, 6)]


def test_a_batch_looks_up_its_own_users(spark, tmp_path):
    src, status, out, ck = (str(tmp_path / p) for p in ("src", "status", "out", "ck"))
    t = dt.datetime(2024, 1, 1, tzinfo=UTC)
    schema = spark.createDataFrame([], ORDER_SCHEMA).schema
    for i, rows in enumerate([[(n, n, t) for n in range(500)], [(1000, 3, t), (1001, 900, t)]]):
        deliver(spark, rows, ORDER_SCHEMA, src, i)
        query = run_to_end(orders.first_orders_stream(read_files_stream(spark, src, schema), status, out, ck))
    (users,) = query.lastProgress["stateOperators"]
    assert (users["numRowsTotal"], users["numRowsUpdated"]) == (501, 2)


def test_repeats_are_dropped_in_later_runs(spark, tmp_path):
    src, topics, ck = (str(tmp_path / p) for p in ("src", "topics", "ck"))
    columns = "msg_offset long, table string, type string, data array<string>"
    schema = spark.createDataFrame([], columns).schema
    first, second = (1, "t", "INSERT", ['{"id":1}', '{"id":2}']), (2, "t", "INSERT", ['{"id":3}'])
    for i, rows in enumerate([[first], [first, second], [second, first]]):
        deliver(spark, rows, columns, src, i)
        run_to_end(routing.route_canal_stream(read_files_stream(spark, src, schema, 1), topics, ck))
    assert sorted((r.msg_offset, r.pos) for r in read_batches(spark, topics).collect()) == [(1, 1), (1, 2), (2, 1)]


def test_scale_conf_sizes_partitions():
    from martlake.session import scale_conf
    conf = scale_conf(100 * 1024 ** 4)
    assert int(conf["spark.sql.shuffle.partitions"]) == 409_600
    assert int(scale_conf(10)["spark.sql.shuffle.partitions"]) == 8


def test_app_log_and_canal_routers_resume(spark, tmp_path):
    from martlake.operators import applog
    src, topics, rejects, ck = (str(tmp_path / p) for p in ("src", "topics", "rejects", "ck"))
    day = dt.datetime(2024, 1, 2, tzinfo=UTC)
    # Log lines, the broken one included, are made up for the test.
    deliveries = [[(1, 0, day, '{"common":{"mid":"a"},"start":{},"ts":1704153600000}'), (2, 0, day, "{bad")],
                  [(1, 0, day, '{"common":{"mid":"a"},"start":{},"ts":1704153600000}'),
                   (3, 0, day, '{"common":{"mid":"b"},"page":{},"ts":"1704153600001"}')]]
    schema = spark.createDataFrame([], APP_LOG_SCHEMA).schema
    for i, rows in enumerate(deliveries):
        deliver(spark, rows, APP_LOG_SCHEMA, src, i)
        run_to_end(routing.route_app_log_stream(read_files_stream(spark, src, schema, 1), topics, rejects, ck))
    routed = sorted((r.log_offset, r.topic) for r in read_batches(spark, topics).collect())
    assert routed == [(1, "start"), (3, "event")]
    assert [(r.log_offset, r.reason is not None) for r in read_batches(spark, rejects).collect()] == [(2, True)]
    everything = spark.createDataFrame([r for d in deliveries for r in d], APP_LOG_SCHEMA)
    assert sorted((r.log_offset, r.topic) for r in applog.route_logs(everything).collect()) == sorted(
        routed + [(2, "reject")])

    csrc, ctopics, cck = (str(tmp_path / p) for p in ("csrc", "ctopics", "cck"))
    canal_schema = "msg_offset long, table string, type string, data array<string>"
    canal = [[(1, "user_info", "INSERT", ['{"id":"1"}', '{"id":"2"}']), (2, "user_info", "UPDATE", ['{"id":"1"}'])],
             [(3, "cart_info", "INSERT", ['{"id":"9"}']), (4, "user_info", "insert", ['{"id":"3"}'])]]
    cschema = spark.createDataFrame([], canal_schema).schema
    for i, rows in enumerate(canal):
        deliver(spark, rows, canal_schema, csrc, i)
        run_to_end(routing.route_canal_stream(read_files_stream(spark, csrc, cschema, 1), ctopics, cck))
    got = sorted((r.msg_offset, r.pos, r.topic) for r in read_batches(spark, ctopics).collect())
    assert got == [(1, 1, "ods_user_info"), (1, 2, "ods_user_info"), (3, 1, "ods_cart_info")]


def test_sliding_window_stream_counts_closed_windows(spark, tmp_path):
    from martlake.operators import matching
    src, out, ck = (str(tmp_path / p) for p in ("src", "out", "ck"))
    base = dt.datetime(2024, 1, 1, tzinfo=UTC)
    def s(n):
        return base + dt.timedelta(seconds=n)
    deliveries = [[(1, 1, s(0)), (2, 1, s(7)), (1, 1, s(0))], [(3, 2, s(19)), (4, 3, s(3600))]]
    schema = spark.createDataFrame([], LINE_SCHEMA).schema
    for i, rows in enumerate(deliveries):
        deliver(spark, rows, LINE_SCHEMA, src, i)
        run_to_end(orders.sliding_window_arrivals_stream(read_files_stream(spark, src, schema, 1), out, ck))
    got = {(r.window_start, r.lines) for r in spark.read.parquet(out).collect()}
    lines = spark.createDataFrame([r for r in deliveries[0] + deliveries[1] if r[0] != 4], LINE_SCHEMA)
    expected = {(r.window_start, r.lines) for r in matching.sliding_window_counts(lines.dropDuplicates(["id"])).collect()}
    assert got == expected


def test_later_orders_get_the_names_that_hold_when_they_arrive(spark, tmp_path):
    at = lambda name: str(tmp_path / name)
    when = dt.datetime(2024, 1, 2, 3, tzinfo=UTC)
    table = spark.createDataFrame
    snapshots = {
        "base_province": table([(1, "Old province", "11", "P1")], "id long, name string, area_code string, iso_code string"),
        "user_info": table([(5, "1", None, "M")], "id long, user_level string, birthday date, gender string"),
        "base_trademark": table([(7, "Old brand")], "tm_id long, tm_name string"),
        "base_category3": table([(8, "Shoes", 1)], "id long, name string, category2_id long"),
        "spu_info": table([(9, "Boot")], "id long, spu_name string"),
        "sku_info": table([(i, 9, D("1.00"), f"Boot {i}", 7, 8, when) for i in (2, 3)],
                          "id long, spu_id long, price decimal(16,2), sku_name string, tm_id long, category3_id long, "
                          "create_time timestamp")}
    sku = '{"id":2,"spu_id":9,"price":2.5,"sku_name":"Boot 2","tm_id":7,"category3_id":8}'
    deliveries = [[change(1, "cart_info", "insert", '{"id":1}')],
                  [change(2, "base_trademark", "update", '{"tm_id":7,"tm_name":"New brand"}'),
                   change(3, "base_province", "update", '{"id":1,"name":"New province"}'),
                   change(4, "sku_info", "update", sku)]]
    order_schema = ("id long, province_id long, order_status string, user_id long, final_total_amount decimal(16,2), "
                    "benefit_reduce_amount decimal(16,2), original_total_amount decimal(16,2), feight_fee decimal(16,2), "
                    "expire_time timestamp, create_time timestamp, operate_time timestamp")
    order = lambda i: (i, 1, "1001", 5, D(9), D(0), D(9), D(0), when, when, None)
    orders_sent = [[order(1), order(1)], [order(1), order(2)]]
    changes_schema, orders_schema = (table([], s).schema for s in (CHANGE_SCHEMA, order_schema))
    names = []

    def current(session):
        users = dimensions.current_table(session, snapshots, at("log"), "user_info")
        return (dimensions.current_table(session, snapshots, at("log"), "base_province"),
                with_user_attributes(users, "2024-06-30"))

    for i in range(2):
        deliver(spark, deliveries[i], CHANGE_SCHEMA, at("changes"), i)
        deliver(spark, orders_sent[i], order_schema, at("orders"), i)
        run_to_end(dimensions.catalogue_stream(read_files_stream(spark, at("changes"), changes_schema), snapshots,
                                               at("log"), at("ck_log")))
        run_to_end(orders.order_headers_stream(read_files_stream(spark, at("orders"), orders_schema), at("status"),
                                               at("topics"), at("index"), at("ck_orders"), current))
        names.append({r.id: (r.tm_name, str(r.price)) for r in
                      dimensions.current_skus(spark, snapshots, at("log")).collect()})
    assert names == [{2: ("Old brand", "1.00"), 3: ("Old brand", "1.00")},
                     {2: ("New brand", "2.50"), 3: ("Old brand", "1.00")}]
    index = sorted((r.id, r.province_name, r.if_first_order) for r in read_batches(spark, at("index")).collect())
    assert index == [(1, "Old province", "1"), (2, "New province", "0")]
    sent = read_batches(spark, at("topics")).collect()
    assert sorted((r.topic, json.loads(r.value)["id"]) for r in sent) == [("dwd_order_info", 1), ("dwd_order_info", 2)]


def test_cancelled_orders_leave_the_revenue_and_come_back(spark, tmp_path):
    wsrc, csrc, sums, ck = (str(tmp_path / p) for p in ("w", "c", "sums", "ck"))
    day = dt.date(2024, 1, 1)
    wide_schema = ("order_detail_id long, order_id long, order_status string, dt date, tm_id long, tm_name string, "
                   "final_detail_amount decimal(16,2)")
    row = lambda line, order, brand, amount, status="1001": (line, order, status, day, brand, f"B{brand}", D(amount))
    status = lambda offset, order, value: change(offset, "order_info", "update", json.dumps({"id": order, "order_status": value}))
    deliveries = [
        ([row(1, 1, 7, "1.10"), row(2, 2, 7, "2.00")], [status(5, 3, "1003")], (D("3.10"), D(0))),
        ([row(3, 3, 7, "4.00"), row(1, 1, 7, "1.10")], [status(6, 1, "1003")], (D("2.00"), D("5.10"))),
        ([row(4, 1, 7, "0.40")], [status(9, 3, "1004"), status(8, 3, "1003"), status(6, 1, "1003")], (D("6.00"), D("1.50"))),
        ([row(5, 9, None, "7.00", "1003")], [status(10, 1, "1002"), status(11, 77, "1003")], (D("7.50"), D(0)))]
    schemas = [spark.createDataFrame([], s).schema for s in (wide_schema, CHANGE_SCHEMA)]
    for i, (rows, changes, expected) in enumerate(deliveries):
        deliver(spark, rows, wide_schema, wsrc, i)
        deliver(spark, changes, CHANGE_SCHEMA, csrc, i)
        run_to_end(reports.corrected_brand_revenue_stream(*[
            read_files_stream(spark, src, s) for src, s in zip((wsrc, csrc), schemas)], sums, ck))
        found = {r.tm_id: (r.order_amount, r.cancelled_amount) for r in reports.corrected_brand_revenue(spark, sums).collect()}
        assert found.pop(7) == expected
    assert found == {None: (D(0), D("7.00"))}


def test_best_sellers_do_not_depend_on_the_batches(spark, tmp_path):
    """Made-up sales: a SKU leaves the list, comes back, and ties go to the smaller id."""
    base = dt.datetime(2024, 1, 1, tzinfo=UTC)
    line = lambda i, sku, units, minutes: (i, sku, units, base + dt.timedelta(minutes=minutes))
    lines = [line(1, 5, 2, 0), line(2, 6, 1, 1), line(3, 7, 1, 1), line(3, 7, 1, 1), line(4, 8, 3, 4), line(5, 7, 1, 9),
             line(6, 6, 4, 12), line(7, 9, 0, 150), line(7, 9, 0, 150), line(8, 5, 1, 151)]
    schema = "id long, sku_id long, sku_num long, create_time timestamp"
    windows = {}
    for _, sku, units, at in set(lines):
        slot = at - dt.timedelta(minutes=at.minute % 5)
        for i in range(12):
            sold = windows.setdefault(slot - i * dt.timedelta(minutes=5), {})
            sold[sku] = sold.get(sku, 0) + units
    best = {start: sorted((-units, sku) for sku, units in sold.items())[:2] for start, sold in windows.items()}
    expected = sorted((start, rank, sku, -units) for start, top in best.items() for rank, (units, sku) in enumerate(top, 1))
    empty = spark.createDataFrame([], schema).schema
    for name, cuts in (("one", [0, 10]), ("many", [0, 3, 6, 10])):
        src, lists, ck = (str(tmp_path / name / p) for p in ("src", "lists", "ck"))
        for i, (first, end) in enumerate(zip(cuts, cuts[1:])):
            deliver(spark, lines[first:end], schema, src, i)
            run_to_end(leaders.best_sellers_stream(read_files_stream(spark, src, empty), lists, ck, n=2))
        got = leaders.best_sellers(spark, lists).withColumn("window_start", F.unix_seconds("window_start"))
        assert sorted((r.window_start, r["rank"], r.sku_id, r.units) for r in got.collect()) == [
            (int(start.timestamp()), *rest) for start, *rest in expected]
