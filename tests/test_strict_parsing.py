"""Whole-text JSON, the type and range of a log's time, and instants given in other zones."""

import datetime as dt

from martlake.operators import applog, changes
from martlake.operators.reports import utc_instant


def test_log_lines(spark):
    lines = {
        '{"ts":1704153600000,"start":{},"common":{"mid":"m"}}': ("start", dt.date(2024, 1, 2)),
        '{"ts":"1704153600000","page":{}}  ': ("event", dt.date(2024, 1, 2)),
        '{"ts":1704153600000,"start":{},"x":1,"x":2}': ("start", dt.date(2024, 1, 2)),
        '{"ts":"1704153600000\\n"}': ("reject", None), '{"ts":1,"x":1,"x":2': ("reject", None),
        '{"ts":-5}': ("event", dt.date(1969, 12, 31)),
        '{"ts":1704153600000000000,"start":{},"common":{"mid":"m"}}': ("start", None),  # nanoseconds
        '{"ts":1704153600000.0}': ("reject", None), '{"ts":"-5"}': ("reject", None), '{"ts":true}': ("reject", None),
        '{"ts":1} xyz': ("reject", None), '{"ts":1}{"ts":2}': ("reject", None), '{"ts":1},{"ts":2}': ("reject", None),
        '{"ts":1}] [': ("reject", None), '[{"ts":1}]': ("reject", None), "": ("reject", None)}
    rows = [(0, i, dt.datetime(2024, 1, 2), line) for i, line in enumerate(lines)]
    logs = spark.createDataFrame(rows, "log_partition int, log_offset long, received_at timestamp, line string")
    assert {r.line: r.topic for r in applog.route_logs(logs).collect()} == {k: v[0] for k, v in lines.items()}
    parts = {r.log_offset: r.dt for r in applog.log_time_parts(logs).collect()}
    assert parts == {i: day for i, (topic, day) in enumerate(lines.values()) if topic != "reject"}
    assert [r.dt for r in applog.start_logs(logs).collect()] == [dt.date(2024, 1, 2)]
    assert applog.decode_logs(logs).count() == len(lines)


def test_change_payloads(spark):
    data = {'{"id":1}': "routed", '{"id":0,"id":2}': "routed", '{"id":0,"id":2': "broken", '{"id":1} junk': "broken", '{"id":1}{"id":2}': "broken", "{}": "empty", "[1]": "broken"}
    rows = [(0, i, "user_info", "update", text) for i, text in enumerate(data)]
    feed = spark.createDataFrame(rows, "msg_partition int, msg_offset long, table string, type string, data string")
    assert sorted(r.value for r in changes.route_maxwell(feed).collect()) == ['{"id":0,"id":2}', '{"id":1}']
    assert sorted(r.id for r in changes.table_changes(feed, "user_info", {"id": "bigint"}).collect()) == [1, 2]
    assert {r.data for r in changes.quarantine_changes(feed).collect()} == {k for k, v in data.items() if v == "broken"}


def test_late_by_a_microsecond(spark):
    closes = dt.datetime(2024, 1, 4, 1, tzinfo=dt.timezone.utc)
    rows = [(0, i, closes + dt.timedelta(microseconds=i), '{"ts":1704153600000,"start":{}}') for i in range(3)]
    logs = spark.createDataFrame(rows, "log_partition int, log_offset long, received_at timestamp, line string")
    assert applog.late_start_logs(logs).first().late_logs == 2


def test_equal_instants_in_three_zones():
    assert len({str(utc_instant(x)) for x in (
        "2025-06-10 00:30:00", "2025-06-10T08:30:00+08:00", dt.datetime(2025, 6, 9, 16, 30, tzinfo=dt.timezone(
            -dt.timedelta(hours=8))))}) == 1
