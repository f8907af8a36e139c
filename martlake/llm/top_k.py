"""Exact search for the vectors with the largest inner products, sped up by a table of distances to pivots.

For a query q, a candidate c and a pivot p, the distance of q and c is at least
``|d(q, p) - d(c, p)|``.  The largest such bound over many pivots gives a bound
from above on the inner product.  Candidates near the same pivot form runs, which
share one bound for each query.  Runs are evaluated in the order of their bounds,
and only for the queries whose k-th best product so far lies under it: nothing
else can enter the result.
"""

from __future__ import annotations

import operator
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from martlake.session import saved, ship_package

PIVOTS = 32
PIVOT_SAMPLE = 2_000
QUERY_BLOCK = 4_096
CANDIDATE_BLOCK = 32_768
#: Blocks of long vectors have fewer rows, so that none takes more memory than this.
BLOCK_BYTES = 32_000_000
#: Smaller blocks than this are not worth a task of their own.
SMALL_BLOCK = 1_024
RUN = 1_024
NOTHING = np.iinfo(np.int64).min


def choose_pivots(sample: np.ndarray, n: int) -> np.ndarray:
    """Far-apart rows of a sample: each next one is the farthest from those chosen."""
    chosen, nearest = [], np.full(len(sample), np.inf)
    for _ in range(min(n, len(sample))):
        chosen.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, ((sample - sample[chosen[-1]]) ** 2).sum(axis=1))
    return sample[chosen]


def distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.stack([np.sqrt(((vectors - p) ** 2).sum(axis=1)) for p in pivots], axis=1)


def products(rows: np.ndarray, q: np.ndarray, largest: float) -> np.ndarray:
    """Inner products of ``q`` with integer rows; ``largest`` is the product of the lengths, and bounds every sum."""
    if largest < 2.0**62:
        return rows @ q
    exact = [sum(map(operator.mul, row, q.tolist())) for row in rows.tolist()]
    if any(not -(2**63) <= x < 2**63 for x in exact):
        raise OverflowError("an inner product does not fit 64 bits; scale the vectors down")
    return np.array(exact, np.int64)


def all_products(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Inner products of all ``queries`` with all ``rows`` of integers, exact.

    The product of the lengths bounds every sum on the way.  Floats hold integers
    up to a limit exactly, and multiply as matrices, which integers do not.
    """
    largest = np.prod([np.sqrt((x.astype(float) ** 2).sum(axis=1).max(initial=0)) for x in (queries, rows)])
    for kind, limit in ((np.float32, 2.0**23), (np.float64, 2.0**52)):
        if largest < limit:
            return queries.astype(kind) @ rows.astype(kind).T
    rows = rows.astype(np.int64)
    return np.array([products(rows, q, largest) for q in queries.astype(np.int64)])


def surely_reached(queries: tuple, sample: tuple, k: int) -> np.ndarray:
    """The k-th best product of each query with a sample of the candidates; the result has none below it."""
    (names, asked, _), (ids, vectors) = queries, sample
    if len(ids) <= k:
        return np.full(len(names), NOTHING)
    scores = all_products(asked, vectors)
    scores[names[:, None] == ids] = NOTHING
    return np.partition(scores, -k, axis=1)[:, -k].astype(np.int64)


def best_of_block(queries: tuple, block: tuple, least: np.ndarray, k: int, run: int = RUN) -> tuple[np.ndarray, ...]:
    """Query ids, ids and products of the k best candidates of a block for each query, ties to smaller ids.

    Products under ``least``, one number for each query, are left out.
    """
    (names, asked, to_pivots), (ids, vectors, distances) = queries, block
    squares, own = ((x.astype(float) ** 2).sum(axis=1) for x in (vectors, asked))
    starts = np.arange(0, len(ids), run)
    low, high = np.minimum.reduceat(distances, starts), np.maximum.reduceat(distances, starts)
    apart = np.zeros((len(names), len(starts)))
    for near, far, to in zip(low.T, high.T, to_pivots.T):
        np.maximum(apart, np.maximum(near - to[:, None], to[:, None] - far), out=apart)
    size = np.maximum.reduceat(squares, starts) + own[:, None]
    bound = (size - apart**2) / 2 + 1 + 1e-9 * size  # room for rounding
    least, last = least.copy(), np.full(len(names), np.iinfo(np.int64).max)
    at, found, scores = (np.empty(0, np.int64) for _ in range(3))
    for i in np.argsort(-bound.max(axis=0)):
        some = np.flatnonzero(bound[:, i] >= least)
        if not len(some):
            continue
        rows = slice(starts[i], starts[i] + run)
        new = all_products(asked[some], vectors[rows])
        q, c = np.nonzero(new >= least[some].astype(new.dtype)[:, None])
        new, q, c = new[q, c].astype(np.int64), some[q], ids[rows][c]
        better = (names[q] != c) & ((new > least[q]) | (c <= last[q]))
        at, found, scores = (np.append(x, y[better]) for x, y in ((at, q), (found, c), (scores, new)))
        order = np.lexsort((found, ~scores, at))
        rank = np.arange(len(at)) - np.searchsorted(at[order], at[order])
        at, found, scores = (x[order[rank < k]] for x in (at, found, scores))
        full = rank[rank < k] == k - 1
        least[at[full]], last[at[full]] = scores[full], found[full]
    return names[at], found, scores


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5, n_pivots: int = PIVOTS) -> DataFrame:
    """For each row of ``queries`` the ``k`` rows of ``vectors`` with the largest inner products.

    Both have ``vec_id`` and ``vector``, an array of integers.  Returns
    ``(query_id, rank, vec_id, score)`` with ranks from 1 and ties to the
    smaller id; fewer rows if there are fewer candidates.  A row is no candidate
    for its own id.  Rows with a null id, vector or component take no part, and
    a shorter vector counts as filled up with zeros.  Other columns are ignored.
    A product that does not fit 64 bits is an error.

    The pivots come from a sample of 2000 vectors, and so does a product that each
    query surely reaches; they decide the speed alone.
    Vectors are dealt into blocks, and each block of queries meets each block
    of vectors in a task.
    """
    ship_package(vectors.sparkSession)
    valid = F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & ~F.exists("vector", lambda x: x.isNull())
    vectors, queries = (df.where(valid).select(F.col("vec_id").cast("long"), F.col("vector").cast("array<long>"))
                        for df in (vectors, queries))
    vectors = saved(vectors, "vectors")
    width, count = vectors.agg(F.max(F.size("vector")), F.count(F.lit(1))).first()
    width = max(width or 0, queries.agg(F.max(F.size("vector"))).first()[0] or 0)
    if not count or not width:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")

    def filled(column: pd.Series) -> np.ndarray:
        rows = [np.asarray(v, np.int64) for v in column]
        matrix = np.zeros((len(rows), width), np.int64)
        matrix[np.arange(width) < np.array([len(v) for v in rows])[:, None]] = np.concatenate(rows)
        return matrix

    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOT_SAMPLE).toPandas()
    sample = sample["vec_id"].to_numpy(), filled(sample["vector"])
    pivots = choose_pivots(sample[1].astype(float), n_pivots)
    tasks = vectors.sparkSession.sparkContext.defaultParallelism

    def packed(df: DataFrame, rows: int, name: str, least: int = 1) -> tuple[DataFrame, int]:
        """One row per block: ids, vectors and their distances to the pivots, those near the same pivot together."""
        def pack(key: tuple, block: pd.DataFrame) -> pd.DataFrame:
            matrix = filled(block["vector"])
            table = distances(matrix.astype(float), pivots)
            order = np.lexsort((table.min(axis=1), table.argmin(axis=1)))
            small = next(t for t in (np.int16, np.int32, np.int64)
                         if np.iinfo(t).min <= matrix.min() and matrix.max() <= np.iinfo(t).max)
            return pd.DataFrame({name: [key[0]], f"{name}_ids": [block["vec_id"].to_numpy()[order].tobytes()],
                                 f"{name}_vectors": [matrix[order].astype(small).tobytes()],
                                 f"{name}_distances": [table[order].tobytes()]})

        n = df.count()
        blocks = max(n // max(1, min(rows, BLOCK_BYTES // (8 * width))) + 1, min(least, n // SMALL_BLOCK))
        df = df.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)))
        return df.groupBy("block").applyInPandas(
            pack, f"{name} long, {name}_ids binary, {name}_vectors binary, {name}_distances binary"), blocks

    def read(row: dict, name: str) -> tuple[np.ndarray, ...]:
        ids, data = np.frombuffer(row[f"{name}_ids"], np.int64), row[f"{name}_vectors"]
        return (ids, np.frombuffer(data, f"i{len(data) // (len(ids) * width)}").reshape(-1, width),
                np.frombuffer(row[f"{name}_distances"]).reshape(-1, len(pivots)))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                row = batch.slice(at, 1).to_pylist()[0]
                queries = read(row, "q")
                best = best_of_block(queries, read(row, "c"), surely_reached(queries, sample, k), k)
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in best], ["query_id", "vec_id", "score"])

    candidates, blocks = packed(vectors, CANDIDATE_BLOCK, "c", 2 * tasks)
    asked, _ = packed(queries, QUERY_BLOCK, "q")
    units = asked.withColumn("c", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))).join(
        candidates, "c")
    found = units.mapInArrow(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
