"""The table behind the streamed dimensions."""

import random

import pytest
from pyspark.sql.types import _parse_datatype_string

from martlake.sinks.keyed import KeyedTable

SCHEMA = "_seq long, _part long, id long, name string"


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(spark, str(tmp_path / "t"), _parse_datatype_string(SCHEMA), "id", buckets=4, merge_after=3)


def test_newest_change_wins_through_merges(spark, table):
    rng, newest, sizes = random.Random(3), {}, []
    for batch in range(8):
        rows = [(rng.randrange(100), 0, rng.randrange(12), f"{batch}.{i}") for i in range(5)] + [(999, 0, None, "no key")]
        table.upsert(spark.createDataFrame(rows, SCHEMA))
        table.upsert(spark.createDataFrame(rows, SCHEMA))  # replayed
        for seq, part, key, name in rows[:-1]:
            newest[key] = max(newest.get(key, (-1,)), (seq, part, name))
        assert {r.id: (r._seq, r._part, r.name) for r in table.rows().collect()} == newest
        sizes.append(len(table.version()[2]))
    assert max(sizes) <= 2 * 4  # changes of fewer than three upserts, four buckets each


def test_readers_keep_their_version(spark, table):
    table.upsert(spark.createDataFrame([(1, 0, 1, "a"), (1, 0, 2, "b")], SCHEMA))
    before = table.rows()
    for seq in range(2, 7):
        table.upsert(spark.createDataFrame([(seq, 0, 1, f"a{seq}")], SCHEMA))
    assert sorted(r.name for r in before.collect()) == ["a", "b"]
    assert sorted(r.name for r in table.rows().collect()) == ["a6", "b"]


def test_only_changed_buckets_are_written_anew(spark, table):
    table.upsert(spark.createDataFrame([(1, 0, i, "x") for i in range(40)], SCHEMA))
    for seq in (2, 3):
        table.upsert(spark.createDataFrame([(seq, 0, i, "x") for i in range(40)], SCHEMA))
    before = set(table.version()[1])
    for seq in (4, 5, 6):
        table.upsert(spark.createDataFrame([(seq, 0, 7, "y")], SCHEMA))
    assert len(before) == 4 and len(before & set(table.version()[1])) == 3


def test_nothing_written_yet_and_empty_changes(spark, table):
    assert table.rows().collect() == []
    table.upsert(spark.createDataFrame([], SCHEMA))
    assert table.rows().collect() == [] and table.version()[0] == 0


def test_changes_of_a_batch_are_few_files(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "t"), _parse_datatype_string(SCHEMA), "id")
    table.upsert(spark.createDataFrame([(1, 0, i, "x") for i in range(500)], SCHEMA).coalesce(1))
    assert len(table.version()[2]) == 1
    assert len(list((tmp_path / "t").glob("part=changes-*/**/*.parquet"))) <= int(spark.conf.get("spark.sql.shuffle.partitions"))
