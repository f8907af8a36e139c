"""Similarity join of texts on word n-grams: MinHash banding, then exact checks.

Two texts are linked if the Jaccard similarity of their sets of five-word
shingles is at least 0.8.  The join runs in four steps:

1. Texts with equal shingle sets form one class, however many there are; only
   its smallest id goes on.
2. Each text gets MinHash values, cut into bands.  Texts that share a band are
   candidates; :func:`banding` chooses the number of bands for a target recall.
   Bands are shuffled as hashes, and each text of a bucket is tied to the
   bucket's smallest id only, so a bucket of n texts gives n rows.
3. Candidates that hang together meet with their full shingle sets.  A large
   group is cut into blocks by a bound on shingles and texts, and each pair of
   blocks is one unit of work.  Pairs are counted there and never become rows.
4. The links found give every document its class and its number of links.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from martlake.llm.batches import slices
from martlake.llm.shingles import mix, shingle_sets
from martlake.operators.graph import components
from martlake.session import saved, ship_package

WIDTH = 5
SIMILARITY = 0.8
RECALL = 0.999
ROWS = 7
BLOCK_TEXTS = 1024
BLOCK_SHINGLES = 2_000_000


def banding(similarity: float = SIMILARITY, recall: float = RECALL, rows: int = ROWS) -> int:
    """Number of bands of ``rows`` MinHash values so that a pair just at ``similarity`` is found with ``recall``."""
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity**rows)) if similarity < 1 else 1


def band_hashes(hashes: np.ndarray, at: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One hash for each band and each text; every text has a shingle."""
    seeds = np.random.default_rng(5).integers(1, 2**63, (bands, rows, 2), dtype=np.uint64)
    out = np.zeros((bands, len(at) - 1), dtype=np.uint64)
    for band in range(bands):
        for factor, shift in seeds[band]:
            least = np.minimum.reduceat(hashes * (factor | np.uint64(1)) + shift, at[:-1])
            out[band] = mix(out[band] + least)
        out[band] = mix(out[band] + np.uint64(band))
    return out.view(np.int64)


def signatures(docs: DataFrame, width: int, bands: int, rows: int) -> DataFrame:
    """``(doc_id, set_a, set_b, n_shingles, bands)`` of each document; two sums identify a shingle set.

    A document without words has its id in their place, and no bands.
    """

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            hashes, at = shingle_sets(part.column("text"), width)
            counts = np.diff(at)
            full = counts > 0
            set_a = part.column("doc_id").to_numpy().copy()
            set_b, hashed = np.zeros_like(set_a), np.empty(0, np.int64)
            if full.any():
                at = np.append(at[:-1][full], at[-1])
                set_a[full], set_b[full] = (np.add.reduceat(x, at[:-1]).view(np.int64) for x in (hashes, mix(hashes)))
                hashed = band_hashes(hashes, at, bands, rows).T.ravel()
            offsets = np.concatenate([[0], np.cumsum(full)]) * bands
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(set_a), pa.array(set_b), pa.array(counts),
                 pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(hashed))],
                ["doc_id", "set_a", "set_b", "n_shingles", "bands"])

    return docs.select("doc_id", "text").mapInArrow(
        sign, "doc_id long, set_a long, set_b long, n_shingles long, bands array<long>")


def similar_in_block(sets: list[np.ndarray], left: int, similarity: float) -> np.ndarray:
    """Which texts are linked, as a square of booleans.

    ``left`` texts of one block come first; if others follow, only pairs
    between the two blocks are compared.
    """
    n, sizes = len(sets), np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(n), sizes)
    _, column, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = uses[column] > 1
    owner, column = owner[shared], column[shared]
    _, column = np.unique(column, return_inverse=True)
    rows, others = (slice(0, left), slice(left, n)) if left < n else (slice(0, n), slice(0, n))
    common = np.zeros((left, n - left if left < n else n), dtype=np.float32)
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    step = max(256, 8_000_000 // n)  # columns of the incidence matrix held at a time
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, step):
        a, b = np.searchsorted(column, [first, first + step])
        part = np.zeros((n, min(step, int(column[b - 1]) - first + 1)), dtype=np.float32)
        part[owner[a:b], column[a:b] - first] = 1
        common += part[rows] @ part[others].T
    found = common >= similarity * (sizes[rows, None] + sizes[None, others] - common) - 1e-6
    linked = np.zeros((n, n), dtype=bool)
    linked[rows, others] = found
    linked[others, rows] |= found.T
    np.fill_diagonal(linked, False)
    return linked


def _roots(linked: np.ndarray) -> np.ndarray:
    """For each text the first one it hangs together with."""
    root = np.arange(len(linked))
    while True:
        best = np.minimum(root, np.where(linked, root, len(root)).min(axis=1))
        best = best[best]
        if (best == root).all():
            return root
        root = best


def verified(pairs_of_blocks: DataFrame, width: int, similarity: float) -> DataFrame:
    """``(doc_id, root, links)`` of each text in each pair of blocks, from rows sorted by pair and block."""

    def check(one: int, two: int, group: list[tuple]) -> Iterator[pa.RecordBatch]:
        ids, sides, copies, sets = zip(*group) if group else ([], [], [], [])
        left = sides.count(one)
        if len(ids) < 2 or one != two and left in (0, len(ids)):
            return
        linked = similar_in_block(list(sets), left, similarity)
        ids, root = np.array(ids), np.empty(len(ids), dtype=np.int64)
        order = np.argsort(ids, kind="stable")
        root[order] = ids[order][_roots(linked[np.ix_(order, order)])]
        links = linked @ np.array(copies, dtype=np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(root), pa.array(links)], ["doc_id", "root", "links"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, group = (0, 0, 0), []
        for part in slices(batches, "text"):
            hashes, at = shingle_sets(part.column("text"), width)
            columns = [part.column(c).to_pylist() for c in ("component", "one", "two", "doc_id", "block", "copies")]
            for i, (component, one, two, doc, block, copies) in enumerate(zip(*columns)):
                if (component, one, two) != key:
                    yield from check(*key[1:], group)
                    key, group = (component, one, two), []
                if not group or group[-1][0] != doc:
                    group.append((doc, block, copies, hashes[at[i]:at[i + 1]].copy()))
        yield from check(*key[1:], group)

    return pairs_of_blocks.mapInArrow(run, "doc_id long, root long, links long")


def near_duplicates(docs: DataFrame, width: int = WIDTH, similarity: float = SIMILARITY, recall: float = RECALL,
                    block_texts: int = BLOCK_TEXTS, block_shingles: int = BLOCK_SHINGLES) -> DataFrame:
    """Link each text of ``docs(doc_id, text)`` with every text that is nearly the same.

    Returns one row per document: ``doc_id``, ``class_id`` (the smallest id
    among the documents it hangs together with through links; its own if it has
    none) and ``n_links`` (documents linked with it directly, equal ones
    included).  Further columns of ``docs`` are ignored.

    A text that is null or has no word is linked with nothing.  A text of fewer
    than ``width`` words is linked only with texts of the same words.  Rows with
    a null id are left out; rows that repeat an id each give a row and are taken
    for the same document.  Pairs at the limit of
    similarity are found with probability ``recall``, more similar ones with a
    higher one; what is found is checked on full sets.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null")
    signed = saved(signatures(docs, width, banding(similarity, recall), ROWS), "signatures")
    classes = saved(signed.groupBy("set_a", "set_b", "n_shingles")
                    .agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("copies")), "classes")

    bands = (signed.join(classes, ["set_a", "set_b", "n_shingles"]).where("doc_id = first_id")
             .select("doc_id", F.explode("bands").alias("band")))
    buckets = (bands.groupBy("band").agg(F.min("doc_id").alias("hub"), F.max("doc_id").alias("last"))
               .where("hub < last").select("band", "hub"))
    candidates = components(bands.join(buckets, "band").select(F.col("doc_id").alias("a"), F.col("hub").alias("b")))

    members = candidates.select(F.col("node").alias("first_id"), F.col("root").alias("component")).join(
        classes.select("first_id", "n_shingles", "copies"), "first_id")
    blocks = members.groupBy("component").agg(
        F.greatest(F.ceil(F.count(F.lit(1)) / block_texts), F.ceil(F.sum("n_shingles") / block_shingles)).alias("n"))
    mine, other = F.col("block"), F.explode(F.sequence(F.lit(0), F.col("n") - 1))
    members = (members.join(blocks, "component")
               .withColumn("block", F.pmod(F.xxhash64("first_id"), F.col("n")))
               .select("*", other.alias("with"))
               .select("component", "copies", "block", F.least(mine, "with").alias("one"),
                       F.greatest(mine, "with").alias("two"), F.col("first_id").alias("doc_id")))
    units = (docs.join(members, "doc_id").repartition("component", "one", "two")
             .sortWithinPartitions("component", "one", "two", "block", "doc_id"))
    found = saved(verified(units, width, similarity), "links")

    links = found.groupBy("doc_id").agg(F.sum("links").alias("links"))
    roots = components(found.select(F.col("doc_id").alias("a"), F.col("root").alias("b")))
    classes = (classes.join(links.withColumnRenamed("doc_id", "first_id"), "first_id", "left")
               .join(roots.withColumnRenamed("node", "first_id"), "first_id", "left")
               .select("set_a", "set_b", "n_shingles", F.coalesce("root", "first_id").alias("class_id"),
                       (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    return signed.join(classes, ["set_a", "set_b", "n_shingles"]).select("doc_id", "class_id", "n_links")
