"""Merkle tree over the rows of a dataset, with a proof for each row.

The leaves of each group stand in the order of their ids.  Runs of neighbours
are hashed to parents until one root is left, and the roots of all groups form
a tree of the same kind.

The leaves are cut into aligned blocks, and each block hashes its own subtree.
Then the blocks exchange roots as in a butterfly network: in each round, the
blocks under one future parent send each other the roots that they hold, and
every one of them hashes the parent for itself.  So each block learns the
upper part of its proofs on the way up, and nothing has to be sent down again.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from martlake.llm.running import placed
from martlake.session import saved, ship_package

FANOUT = 8
BLOCK_LEVELS = 4
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
#: One entry for each level from the leaf to the root: the place in the run of siblings, and the others of it.
PATH = "array<struct<place: int, siblings: array<string>>>"


def leaf_hash(*fields: Column) -> Column:
    """SHA-256 of the fields, each as ``<bytes>:<value>``, or ``-`` if it is null."""
    written = lambda x: F.coalesce(F.concat(F.octet_length(x).cast("string"), F.lit(":"), x), F.lit("-"))
    return F.sha2(F.concat(*(written(x.cast("string")) for x in fields)), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf's hash and its proof."""
    def parent(node: Column, level: Column) -> Column:
        before = F.slice(level["siblings"], 1, level["place"])
        after = F.slice(level["siblings"], level["place"] + 1, F.size(level["siblings"]))
        return F.sha2(F.concat(F.array_join(before, ""), node, F.array_join(after, "")), 256)

    return F.aggregate(proof, leaf, parent)


def levels(hashes: list[str], fanout: int, height: int | None) -> list[list[str]]:
    """All levels of the tree over ``hashes``: ``height`` above them, or up to a single root if that is None."""
    out = [hashes]
    while len(out) <= height if height is not None else len(out[-1]) > 1:
        below = out[-1]
        out.append([hashlib.sha256("".join(below[i:i + fanout]).encode()).hexdigest() for i in range(0, len(below), fanout)])
    return out


def exchanged(nodes: DataFrame, fanout: int) -> DataFrame:
    """Let the blocks of each group find their group's root, and the way to it.

    ``nodes(tree, block, blocks, root)`` numbers the blocks of each tree from 0.
    Returns them with the tree's root in ``root``, and ``path``.

    Before a round each block holds the root of an aligned team of ``team``
    blocks.  It sends that to the block at its own place in each sibling team.
    If its team is short, being the last of the tree, its members share out the
    places that have no counterpart.
    """
    most = nodes.agg(F.max("blocks")).first()[0] or 0
    nodes, team = nodes.withColumn("path", F.expr(f"cast(array() as {PATH})")), 1
    while team < most:
        teams, mine = F.ceil(F.col("blocks") / team), F.expr(f"block div {team}")
        members = lambda of: F.least(F.lit(team), F.col("blocks") - of * team)
        first = F.expr(f"block div {team * fanout}") * fanout
        sent = nodes.select("*", mine.alias("mine"), F.explode(F.sequence(
            first, F.least(first + fanout, teams) - 1)).alias("theirs"))
        sent = sent.withColumn("members", members(F.col("mine"))).withColumn("place", F.pmod("block", F.lit(team)))
        sent = sent.where(F.col("place") < members(F.col("theirs"))).select("*", F.explode(F.sequence(
            F.col("place"), members(F.col("theirs")) - 1, F.col("members"))).alias("to"))
        own = F.col("mine") == F.col("theirs")
        sent = sent.select(
            "tree", (F.col("theirs") * team + F.col("to")).alias("block"), "blocks",
            F.struct(F.pmod("mine", F.lit(fanout)).cast("int").alias("place"), "root").alias("node"),
            F.when(own, F.col("path")).alias("path"), F.pmod("theirs", F.lit(fanout)).cast("int").alias("place"))
        met = sent.groupBy("tree", "block", "blocks", "place").agg(
            F.sort_array(F.collect_list("node")).alias("run"), F.any_value("path", F.lit(True)).alias("path"))
        done = F.col("blocks") <= team
        others = F.transform(F.filter("run", lambda x: x["place"] != F.col("place")), lambda x: x["root"])
        parent = F.sha2(F.array_join(F.transform("run", lambda x: x["root"]), ""), 256)
        nodes = met.select(
            "tree", "block", "blocks", F.when(done, F.col("run")[0]["root"]).otherwise(parent).alias("root"),
            F.when(done, F.col("path")).otherwise(F.concat("path", F.array(F.struct(
                "place", others.alias("siblings"))))).alias("path"))
        team *= fanout
    return nodes


def proved(leaves: DataFrame, group: str, order: str, leaf: str = "leaf", fanout: int = FANOUT,
           block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """Add ``subroot`` (of the row's group), ``root`` (of all) and ``proof`` to each row of hashed leaves.

    ``leaf`` names the column with the leaves' hashes.  Leaves ascend by
    ``order``, nulls first and ties by hash; groups ascend by the bytes of their
    name, null first.  ``proof`` leads from the leaf to ``root``, see
    :func:`folded`.  Rows that repeat an id are leaves of their own.  An empty
    table gives an empty one.  Columns already called ``subroot``, ``root`` or
    ``proof`` are replaced.  The rows are written to the work folder, so give
    only columns that are needed.
    """
    spark = leaves.sparkSession
    ship_package(spark)
    leaves = leaves.drop("subroot", "root", "proof")
    names = [f"c{i}" for i in range(len(leaves.columns))]
    of = dict(zip(leaves.columns, names))
    tree = F.coalesce(F.concat(F.lit("="), F.col(of[group]).cast("string")), F.lit(""))
    plain = saved(leaves.toDF(*names).withColumn("tree", tree), "hashed")  # the sort below reads its input twice
    plain = placed(plain, ["tree", of[order], of[leaf]], "leaves")

    size = fanout**block_levels
    starts = plain.groupBy("tree", "part").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"))
    whole = Window.partitionBy("tree")
    earlier = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = starts.select("tree", "part", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"),
                           F.ceil(F.sum("n").over(whole) / size).alias("blocks"))
    ranked = plain.join(saved(starts, "starts"), ["tree", "part"]).withColumn("rank", F.col("place") + F.col("shift"))
    ranked = ranked.withColumn("block", F.expr(f"rank div {size}")).drop("part", "place", "shift")

    height = lambda blocks: block_levels if blocks > 1 else None
    hash_at = names.index(of[leaf])

    def top(key: tuple, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("rank")
        node = levels(rows.column(1).to_pylist(), fanout, height(key[2].as_py()))[-1][0]
        return pa.table({"tree": [key[0].as_py()], "block": [key[1].as_py()], "blocks": [key[2].as_py()], "root": [node]})

    roots = (ranked.select("tree", "block", "blocks", "rank", of[leaf]).groupBy("tree", "block", "blocks")
             .applyInArrow(lambda key, rows: top(key, rows.select(["rank", of[leaf]])),
                           "tree string, block long, blocks long, root string"))
    blocks = saved(exchanged(saved(roots, "roots"), fanout), "blocks")
    trees = blocks.where("block = 0").select("tree", "root")  # one row for each group
    numbered = trees.select(F.lit("").alias("tree"), (F.row_number().over(Window.orderBy("tree")) - 1).cast("long").alias("block"),
                            F.count(F.lit(1)).over(Window.partitionBy()).alias("blocks"), "root", F.col("tree").alias("name"))
    numbered = saved(numbered, "trees")
    upper = exchanged(numbered.drop("name"), fanout).select("block", F.col("root").alias("top"), F.col("path").alias("last"))
    upper = numbered.select("block", "name").join(upper, "block").select(F.col("name").alias("tree"), "top", "last")
    upper = saved(blocks.join(upper, "tree").select("tree", "block", F.col("root").alias("subroot"), F.col("top").alias("root"),
                                                    F.concat("path", "last").alias("path")), "upper")

    schema = pa.list_(pa.struct([("place", pa.int32()), ("siblings", pa.list_(pa.string()))]))

    def prove(rows: pa.Table, above: pa.Table) -> pa.Table:
        rows = rows.sort_by("rank")
        above = above.select(["subroot", "root", "path"]).to_pylist()[0]
        tree = levels(rows.column(hash_at).to_pylist(), fanout, height(rows.column("blocks")[0].as_py()))[:-1]
        proofs = []
        for i in range(rows.num_rows):
            path = []
            for level in tree:
                place = i % fanout
                run = level[i - place:i - place + fanout]
                path.append({"place": place, "siblings": run[:place] + run[place + 1:]})
                i //= fanout
            proofs.append(path + above["path"])
        n = rows.num_rows
        return pa.table([*(rows.column(name) for name in names), pa.array([above["subroot"]] * n, pa.string()),
                         pa.array([above["root"]] * n, pa.string()), pa.array(proofs, schema)],
                        [*names, "subroot", "root", "proof"])

    out = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in plain.select(*names).schema)
    found = ranked.select(*names, "tree", "block", "blocks", "rank").groupBy("tree", "block").cogroup(
        upper.groupBy("tree", "block")).applyInArrow(prove, f"{out}, subroot string, root string, proof {PATH}")
    return found.toDF(*leaves.columns, "subroot", "root", "proof")


def manifest(docs: DataFrame, group: str = "lang", order: str = "doc_id", fields: tuple[str, ...] = FIELDS) -> DataFrame:
    """``(<order>, leaf, subroot, root, proof)`` for each row of ``docs``; see :func:`proved`.

    A leaf covers the columns ``fields``; others may change unnoticed.
    """
    hashed = docs.select(order, F.col(group).alias("_group"), leaf_hash(*map(F.col, fields)).alias("leaf"))
    return proved(hashed, "_group", order).drop("_group")
