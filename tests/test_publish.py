"""Publishing jobs rewrite rather than duplicate."""

import datetime as dt
import os

from martlake.plans import logs, publish


def test_daily_table_rewrite_replaces_rows(spark, sf001, tmp_path):
    out = str(tmp_path / "dau")
    publish.publish_daily_active_devices(spark, sf001, out)
    first = spark.read.parquet(out).count()
    publish.publish_daily_active_devices(spark, sf001, out, days=["2025-06-10"])
    again = spark.read.parquet(out)
    assert again.count() == first == logs.daily_active_devices(spark, sf001).count()
    assert again.select("dt", "mid").distinct().count() == first
    assert os.path.isdir(os.path.join(out, "dt=2025-06-10"))


def test_wide_and_index_publish_once(spark, sf001, tmp_path):
    wide_dir, index_dir = str(tmp_path / "wide"), str(tmp_path / "index")
    for _ in range(2):
        publish.publish_order_wide(spark, sf001, wide_dir)
        publish.publish_order_index(spark, sf001, index_dir)
    wide = spark.read.parquet(wide_dir)
    total = wide.count()
    assert total == wide.select("order_id", "order_detail_id").distinct().count()
    index = spark.read.parquet(index_dir)
    assert index.count() == index.select("id").distinct().count()
    publish.publish_order_wide(spark, sf001, wide_dir, days=[dt.date(2025, 6, 10)])
    assert spark.read.parquet(wide_dir).count() == total


def test_topics_hold_one_message_per_row(spark, sf001, tmp_path):
    import json
    out = str(tmp_path / "topics")
    for _ in range(2):
        publish.publish_order_records(spark, sf001, out)
        publish.publish_wide_records(spark, sf001, out)
    headers = spark.read.text(os.path.join(out, "topic=dwd_order_info")).collect()
    wide = spark.read.text(os.path.join(out, "topic=dws_order_wide")).collect()
    assert len({json.loads(r.value)["id"] for r in headers}) == len(headers) == 1499
    assert len(wide) == 3361 and all("order_detail_id" in json.loads(r.value) for r in wide[:10])


def test_dimension_read_by_key_list(spark, sf001, tmp_path):
    from martlake.plans import changes as change_plans
    from martlake.sources.tables import read_dimension
    out = str(tmp_path / "dim_sku")
    change_plans.sku_dimension(spark, sf001).write.parquet(out)
    keys = spark.createDataFrame([(1,), (1,), (2,), (-5,)], "sku_id long")
    got = sorted(r.id for r in read_dimension(spark, out, ["id", "tm_name"], keys).collect())
    assert got == [1, 2]
