"""Device counts over ranges of days, and states of the past on small rows made up for the test."""

import datetime as dt
import json

import pytest

from compare import duck
from martlake.operators import activity, history
from martlake.plans import logs

UTC = dt.timezone.utc


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_devices_between_is_close_to_an_exact_count(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    days = f"""WITH {logs.LOG_MESSAGES_CTE},
      d AS (SELECT DISTINCT dt, mid FROM dau UNION SELECT DISTINCT dt, mid FROM dau_history WHERE mid <> '')
      SELECT CAST(l.dt - n + 1 AS DATE), l.dt, count(DISTINCT d.mid) FROM (SELECT DISTINCT dt FROM d) l
      CROSS JOIN (VALUES (7), (28)) x(n) JOIN d ON d.dt BETWEEN l.dt - n + 1 AND l.dt GROUP BY 1, 2"""
    exact = {(a, b): n for a, b, n in duck(path).execute(days).fetchall()}
    found = {(r.first_day, r.last_day): r.devices_estimate for r in logs.active_devices_between(spark, path).collect()}
    assert found.keys() == exact.keys()
    assert all(abs(found[k] - n) <= max(2, 0.05 * n) for k, n in exact.items())


def test_a_changed_day_renews_its_own_summary(spark, tmp_path):
    from martlake.sinks.files import write_daily_keyed
    first, second = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    table = lambda rows: activity.device_sketches(spark.createDataFrame(rows, "dt date, mid string"))
    write_daily_keyed(table([(first, "a"), (first, "b"), (second, "a"), (second, "")]), str(tmp_path), [])
    kept = {f: f.stat().st_mtime_ns for f in tmp_path.glob(f"dt={first}/*.parquet")}
    write_daily_keyed(table([(second, "a"), (second, "c"), (second, "c")]), str(tmp_path), [])
    assert kept == {f: f.stat().st_mtime_ns for f in tmp_path.glob(f"dt={first}/*.parquet")}
    found = activity.devices_between(spark.read.parquet(str(tmp_path)), (1, 2)).collect()
    assert {(r.first_day, r.last_day): r.devices_estimate for r in found} == {
        (first, first): 2, (second, second): 2, (first, second): 3, (dt.date(2023, 12, 31), first): 2}


def test_later_changes_never_reach_an_order(spark):
    at = lambda seconds: dt.datetime.fromtimestamp(seconds, UTC)
    sent = [(10, 100, {"id": 1, "user_level": "2"}), (12, 200, {"id": 1, "user_level": "4"}),
            (11, 300, {"id": 1, "user_level": "3"}), (13, 200, {"id": 2, "user_level": "5", "gender": "M"})]
    changes = spark.createDataFrame([(0, o, "user_info", "update", ts, json.dumps(d)) for o, ts, d in sent],
                                    "msg_partition int, msg_offset long, table string, type string, ts long, data string")
    users = spark.createDataFrame([(1, "1", None, None)], "id long, user_level string, birthday date, gender string")
    provinces = spark.createDataFrame([], "id long, name string, area_code string, iso_code string")
    placed = [(1, 1, 99), (2, 1, 100), (3, 1, 250), (4, 1, 400), (5, 2, 199), (6, 2, 200), (7, None, 500)]
    orders = spark.createDataFrame([(i, u, None, at(t)) for i, u, t in placed],
                                   "id long, user_id long, province_id long, create_time timestamp")
    levels = {r.id: (r.user_level, r.user_gender) for r in history.orders_as_of(orders, users, provinces, changes).collect()}
    # The message with offset 11 was sent last, but 12 is the newer change.
    assert levels == {1: ("1", "女"), 2: ("2", "女"), 3: ("4", "女"), 4: ("4", "女"), 5: (None, None), 6: ("5", "男"), 7: (None, None)}
