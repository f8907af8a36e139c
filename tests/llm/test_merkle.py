import hashlib

import pytest
from pyspark.sql import functions as F

from martlake.llm.merkle import folded, leaf_hash, manifest, proved


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree_root(nodes, fanout):
    while len(nodes) > 1:
        nodes = [h(*nodes[i:i + fanout]) for i in range(0, len(nodes), fanout)]
    return nodes[0]


@pytest.mark.parametrize("fanout, block_levels, sizes", [
    (2, 1, {None: 1, "a": 2, "b": 23}), (3, 1, {"a": 55, "b": 7, "z": 4, "é": 29}), (8, 4, {"x": 70}), (2, 2, {"a": 33})])
def test_roots_and_proofs_against_a_plain_tree(make, fanout, block_levels, sizes):
    rows = [(i, g, h(str(g), str(i))) for g, n in sizes.items() for i in range(n)]
    found = proved(make(rows, "id long, root string, leaf string").withColumnRenamed("root", "part"), "part", "id",
                   fanout=fanout, block_levels=block_levels)
    found = found.withColumn("again", folded(F.col("leaf"), F.col("proof"))).withColumn(
        "other", folded(F.sha2("leaf", 256), F.col("proof"))).collect()
    groups = {g: tree_root([h(str(g), str(i)) for i in range(n)], fanout) for g, n in sizes.items()}
    root = tree_root([groups[g] for g in sorted(groups, key=lambda g: (g is not None, (g or "").encode()))], fanout)
    assert sorted((r.id, r.part or "") for r in found) == sorted((i, g or "") for i, g, _ in rows)
    for r in found:
        assert (r.subroot, r.root, r.again) == (groups[r.part], root, root) and r.other != root


def test_leaf_covers_every_field(make):
    docs = [(1, "web", None, 3, "aé"), (2, None, "de", None, ""), (2, None, "de", None, None), (None, "x", "de", 1, "b")]
    rows = manifest(make(docs, "doc_id long, source string, lang string, n_chars int, text string")).collect()
    assert h("1:1", "3:web", "-", "1:3", "3:aé") in {r.leaf for r in rows}
    assert len({r.leaf for r in rows}) == 4 and len({r.root for r in rows}) == 1
    assert manifest(make([], "doc_id long, source string, lang string, n_chars int, text string")).collect() == []


def test_a_changed_field_changes_the_leaf(spark):
    one = spark.range(1).select(leaf_hash(F.lit("ab"), F.lit("c")).alias("a"), leaf_hash(F.lit("a"), F.lit("bc")).alias("b")).first()
    assert one.a != one.b
