from collections import Counter

import pytest

from martlake.llm.sharding import bounds, ring, shares, sharded


def walked(keys_by_cell, places, room):
    """Rows taken one by one in the same order of offers, to compare with the shares by count."""
    room, out = list(room), {}
    waiting = [(key, cell, 0) for cell in sorted(keys_by_cell) for key in keys_by_cell[cell]]
    while waiting:
        onward = []
        for key, cell, step in waiting:
            first = next((i for i, (c, _) in enumerate(places) if c >= cell), 0)
            shard = places[(first + step) % len(places)][1]
            if room[shard]:
                room[shard] -= 1
                out[key] = shard
            else:
                onward.append((key, cell, step + 1))
        waiting = onward
    return out


def test_shares_equal_a_walk_of_single_rows():
    places = ring(3, places=4, cells=16)
    keys = {cell: [(cell, i) for i in range(n)] for cell, n in ((0, 5), (3, 40), (4, 1), (9, 7), (15, 12))}
    room = bounds(65, 3)
    parts = shares({cell: len(k) for cell, k in keys.items()}, places, room)
    assert {(cell, i): shard for cell, a, b, shard, _ in parts for i in range(a, b)} == walked(keys, places, room)
    assert Counter(s for *_, s, _ in parts).keys() <= {0, 1, 2}


@pytest.fixture(scope="module")
def keyed(spark):
    return spark.range(3000).selectExpr("id as doc_id", "cast(id % 7 as string) as shard", "'x' as place")


def test_balance_slots_and_other_columns(keyed):
    rows = sharded(keyed).collect()
    counts = Counter(r.shard for r in rows)
    assert sorted(counts) == list(range(8)) and max(counts.values()) - min(counts.values()) <= 1
    for shard, n in counts.items():
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(n))
    assert sorted(r.doc_id for r in rows) == list(range(3000)) and {r.place for r in rows} == {"x"}
    assert sorted(rows) == sorted(sharded(keyed.repartition(5)).collect())


def test_one_more_shard_moves_few_rows(keyed):
    before, after = ({r.doc_id: r.shard for r in sharded(keyed, shards=n, slack=s).collect()} for n, s in ((8, 0.2), (9, 0.2)))
    moved = [k for k in before if before[k] != after[k]]
    assert len(moved) < 0.2 * len(before)  # at least a ninth has to move
    assert max(Counter(after.values()).values()) <= 1.2 * 334


def test_null_repeated_and_no_keys(make):
    rows = sharded(make([(None, "a"), (None, "b"), (None, None), (1, "c"), (1, "c"), (1, "d")], "doc_id long, text string"),
                   shards=3).collect()
    assert Counter(r.shard for r in rows) == {0: 2, 1: 2, 2: 2}
    assert sorted((r.doc_id or 0, r.text or "") for r in rows) == [(0, ""), (0, "a"), (0, "b"), (1, "c"), (1, "c"), (1, "d")]
    assert sharded(make([], "doc_id long")).collect() == []
