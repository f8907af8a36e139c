"""Price history from a small made-up change feed."""

from decimal import Decimal

from martlake.operators.changes import price_changes


def test_changes_only_with_the_time_the_last_price_came(spark):
    skus = spark.createDataFrame([(1, Decimal("5.00"))], "id long, price decimal(16,2)")
    texts = ['{"id":1,"price":5}', '{"id":"1","price":"6.005"}', '{"id":1,"price":6.01}', '{"id":1,"price":7}',
             '{"id":2,"price":1}', '{"id":2,"price":2}', '{"id":1}', "broken"]
    rows = [(0, i, "sku_info", "update", 100 + i, text) for i, text in enumerate(texts)]
    feed = spark.createDataFrame([*rows, *rows[:3]], "msg_partition int, msg_offset long, table string, type string, "
                                                     "ts long, data string").repartition(3)
    got = price_changes(skus, feed).selectExpr(
        "msg_offset", "sku_id", "cast(price as string)", "cast(previous_price as string)",
        "unix_seconds(changed_at)", "unix_seconds(previous_at)").orderBy("msg_offset").collect()
    assert [tuple(r) for r in got] == [(1, 1, "6.01", "5.00", 101, None), (3, 1, "7.00", "6.01", 103, 101),
                                       (5, 2, "2.00", "1.00", 105, 104)]
