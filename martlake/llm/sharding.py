"""Deal rows to shards on a consistent-hash ring whose shards have bounded loads.

Each shard stands at many places of a ring, and so does each row by the hash of
its id.  A row belongs to the next shard clockwise.  A full shard lets its last
rows go on clockwise to the next ones that have room.

The ring is cut into a fixed number of cells.  Rows of a cell see the shards in
the same order, so counts for each cell are enough to decide how many of them
each shard takes; only these counts come to the driver, and their number does
not grow with the table.
"""

from __future__ import annotations

import bisect
import hashlib

from pyspark.sql import DataFrame, Window, functions as F

from martlake.session import saved

PLACES = 128
CELLS = 1 << 13


def ring(shards: int, places: int = PLACES, cells: int = CELLS) -> list[tuple[int, int]]:
    """``(cell, shard)`` of all places of all shards, clockwise; a shard's places do not depend on the others."""
    at = lambda shard, i: int.from_bytes(hashlib.sha256(f"{shard}:{i}".encode()).digest()[:8], "big") % cells
    return sorted((at(shard, i), shard) for shard in range(shards) for i in range(places))


def bounds(rows: int, shards: int, slack: float = 0.0) -> list[int]:
    """Rows each shard may hold: without slack their sum is ``rows``, and they differ by one at most."""
    even = [rows // shards + (s < rows % shards) for s in range(shards)]
    return [int(n * (1 + slack)) for n in even] if slack else even


def shares(counts: dict[int, int], places: list[tuple[int, int]], room: list[int]) -> list[tuple[int, int, int, int, int]]:
    """Who takes the rows of each cell: ``(cell, first, end, shard, slot)``.

    Ranks ``first`` to ``end`` of the cell's rows, counted from 0, go to
    ``shard``, where the first of them gets the number ``slot``.  All cells
    offer their rows to the next shard first; what is left goes on to the one
    after it, and so on.
    """
    starts, room = [cell for cell, _ in places], list(room)
    left = {cell: (0, bisect.bisect_left(starts, cell)) for cell in sorted(counts)}
    taken: list[tuple[int, int, int, int]] = []
    while left:
        onward = {}
        for cell, (done, place) in left.items():
            shard = places[place % len(places)][1]
            n = min(counts[cell] - done, room[shard])
            if n:
                taken.append((cell, done, done + n, shard))
                room[shard] -= n
            if done + n < counts[cell]:
                onward[cell] = done + n, place + 1
        left = onward
    out, slots = [], [0] * len(room)
    for cell, first, end, shard in sorted(taken):
        out.append((cell, first, end, shard, slots[shard]))
        slots[shard] += end - first
    return out


def sharded(rows: DataFrame, key: str = "doc_id", shards: int = 8, slack: float = 0.0, places: int = PLACES,
            cells: int = CELLS) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (the row's number in its shard, without gaps) to each row.

    No shard holds more than ``1 + slack`` times its even part of the rows;
    without slack the counts of any two shards differ by one at most.  The same
    keys are dealt alike in every run.  After a change of the number of shards
    most rows stay where they are: those between a new shard and the place
    before it move, and some at the bounds of full shards.

    Rows with a null key are dealt by their other columns, as are rows that
    repeat a key; equal rows are interchangeable.  An empty table gives an empty
    one.  Columns already called ``shard`` or ``slot`` are replaced.  The rows
    are written once to the work folder, so give only the columns that are
    needed beside the key.
    """
    spark = rows.sparkSession
    rows = rows.drop("shard", "slot")
    names = [f"c{i}" for i in range(len(rows.columns))]
    at = names[rows.columns.index(key)]
    plain = rows.toDF(*names).withColumn("place", F.xxhash64(at))
    plain = plain.withColumn("place", F.when(F.col(at).isNull(), F.xxhash64(*names)).otherwise(F.col("place")))
    plain = saved(plain.withColumn("cell", F.pmod("place", F.lit(cells)).cast("int")), "keys")
    counts = {r["cell"]: r["count"] for r in plain.groupBy("cell").count().collect()}
    dealt = shares(counts, ring(shards, places, cells), bounds(sum(counts.values()), shards, slack))
    table = spark.createDataFrame(dealt, "of int, first long, end long, shard int, before long")
    order = Window.partitionBy("cell").orderBy("place", *names)
    ranked = plain.withColumn("rank", F.row_number().over(order) - F.lit(1))
    inside = (F.col("cell") == F.col("of")) & (F.col("rank") >= F.col("first")) & (F.col("rank") < F.col("end"))
    return ranked.join(F.broadcast(table), inside).select(
        *(F.col(n).alias(c) for n, c in zip(names, rows.columns)), "shard",
        (F.col("before") + F.col("rank") - F.col("first")).alias("slot"))
