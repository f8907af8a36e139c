"""Mix sources to target weights with a low-discrepancy schedule.

The mix is a row of slots, each of which takes one block of words from one
source.  A source has as many slots as its target needs, the last one for what
is left of it.  The slots of all sources, laid end to end, are taken in the
order of van der Corput points, so every stretch of the mix has nearly the
wanted shares.  The r-th slot of a source takes the r-th block of its shuffled
documents, laid end to end and repeated as often as the limit allows.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from martlake.llm.batches import BREAKS, WORD
from martlake.llm.running import running_total
from martlake.session import saved, ship_package

MAX_REPEATS = 3
BLOCK_WORDS = 2048
BLOCKS_PER_SOURCE = 1000
BUCKET_ROWS = 2_000
BUCKET_SLOTS = 1 << 16


def cycled_weights(sources: list[str | None]) -> list[float]:
    """Weights 1, 2, 3, 1, 2, 3, ... for the sources in their order."""
    return [1.0 + i % 3 for i in range(len(sources))]


def targets(sizes: list[int], weights: list[float], max_repeats: int = MAX_REPEATS) -> list[float]:
    """Share the sum of sizes by weight; what a source cannot give within its repeats is shared out again."""
    out, left, open_ = [0.0] * len(sizes), float(sum(sizes)), set(range(len(sizes)))
    while open_:
        total = sum(weights[i] for i in open_)
        if not total:
            break
        full = [i for i in sorted(open_) if left * weights[i] / total > max_repeats * sizes[i]]
        for i in full or open_:
            out[i] = float(max_repeats * sizes[i]) if full else left * weights[i] / total
        if not full:
            break
        left -= sum(out[i] for i in full)
        open_ -= set(full)
    return out


def van_der_corput(n: np.ndarray, bits: int) -> np.ndarray:
    """The last ``bits`` bits of each number in reverse: evenly spread, and each number below 2**bits comes once."""
    n = n.astype(np.uint64)
    for shift, mask in ((1, 0x5555555555555555), (2, 0x3333333333333333), (4, 0x0F0F0F0F0F0F0F0F)):
        shift, mask = np.uint64(shift), np.uint64(mask)
        n = ((n >> shift) & mask) | ((n & mask) << shift)
    return (n.byteswap() >> np.uint64(64 - bits)).astype(np.int64)


def schedule(spark, counts: list[int]) -> DataFrame:
    """``(slot, source_no, rank)``: the source of each slot, and how many slots it had before.

    Each source has its number of ``counts``.  Slots ascend, with gaps.
    """
    ends = np.cumsum(counts, dtype=np.int64)
    slots = int(ends[-1]) if len(ends) else 0
    bits = max(1, slots.bit_length())

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slot = batch.column(0).to_numpy()
            place = van_der_corput(slot, bits)
            slot, place = slot[place < slots], place[place < slots]
            source = np.searchsorted(ends, place, side="right")
            yield pa.RecordBatch.from_arrays([pa.array(slot), pa.array(source)], ["slot", "source_no"])

    dealt = spark.range(2**bits if slots else 0).mapInArrow(assign, "slot long, source_no long")
    dealt = dealt.withColumn("bucket", F.expr(f"slot div {BUCKET_SLOTS}")).withColumn("one", F.lit(1))
    return running_total(dealt, "source_no", "bucket", ["slot"], "one", "rank").select("slot", "source_no", "rank")


def mix(docs: DataFrame, weigh: Callable[[list[str | None]], list[float]] = cycled_weights,
        max_repeats: int = MAX_REPEATS, block_words: int | None = None, seed: int = 1) -> tuple[DataFrame, DataFrame]:
    """Mix ``docs(doc_id, text, source)``; returns the documents and the pieces of the mix.

    ``documents``: one row per row of ``docs`` with ``row`` (its number here),
    ``doc_id``, ``source``, ``size`` (words of the text, 0 for null),
    ``source_size`` and ``target`` (words wanted from its source).

    ``pieces``: ``slot``, ``row``, ``doc_id``, ``text_hash``, ``size``, ``turn`` (0
    when the mix first uses the document), ``first_word`` and ``n_words``.  Read by slot,
    they are the mix.  The same input and seed give the same mix.  Each source
    gives its target, rounded up to a word.

    ``weigh`` gets the sources in order of their code points, null last as a
    source of its own, and returns their weights.  The targets add up to the
    size of the input.  No source is used more than ``max_repeats`` times.  The
    sources' sizes are gathered on the driver: a number for each source, like
    the weights.  Blocks are so small that an average source fills 1000 slots,
    and have 2048 words at most.
    """
    spark = docs.sparkSession
    ship_package(spark)
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sized = saved(docs.select("doc_id", "source", size.alias("size"), F.xxhash64("text").alias("text_hash")).withColumn(
        "row", F.monotonically_increasing_id()), "sizes")
    known = {r["source"]: r for r in sized.groupBy("source").agg(
        F.sum("size").alias("size"), F.count(F.lit(1)).alias("rows")).collect()}
    sources = sorted(known, key=lambda s: (s is None, s or ""))
    sizes = [known[s]["size"] for s in sources]
    wanted = targets(sizes, weigh(sources), max_repeats)
    words = block_words or min(BLOCK_WORDS, max(1, sum(sizes) // (BLOCKS_PER_SOURCE * max(1, len(sizes)))))

    limits = [min(math.ceil(t), max_repeats * size) for t, size in zip(wanted, sizes)]
    buckets = [known[s]["rows"] // BUCKET_ROWS + 1 for s in sources]
    table = spark.createDataFrame([(i, *x) for i, x in enumerate(zip(sources, sizes, wanted, limits, buckets))],
                                  "source_no long, name string, source_size long, target double, limit long, buckets long")
    documents = sized.join(table, sized["source"].eqNullSafe(table["name"])).drop("name")

    order = F.xxhash64(F.lit(seed), F.coalesce("doc_id", "text_hash"))
    shuffled = running_total(
        documents.withColumn("order", order).withColumn("bucket", F.expr("pmod(shiftright(order, 20), buckets)")),
        "source_no", "bucket", ["order", "doc_id", "text_hash", "row"], "size", "before")
    copies = shuffled.where("size > 0").select("*", F.explode(F.sequence(F.lit(0), F.lit(max_repeats - 1))).alias("turn"))
    copies = copies.withColumn("start", F.col("turn") * F.col("source_size") + F.col("before")).where(
        "start < limit").withColumn("end", F.least(F.col("start") + F.col("size"), "limit"))
    blocks = copies.select("*", F.explode(F.expr(
        f"sequence(start div {words}, (end - 1) div {words})")).alias("rank"))
    first, last = F.greatest("start", F.col("rank") * words), F.least(
        "end", (F.col("rank") + 1) * words)
    pieces = blocks.join(schedule(spark, [-(-n // words) for n in limits]), ["source_no", "rank"]).select(
        "slot", "row", "doc_id", "text_hash", "size", "turn", (first - F.col("start")).alias("first_word"), (last - first).alias("n_words"))
    return documents.select("row", "doc_id", "source", "size", "source_size", "target"), pieces


def mixed_texts(docs: DataFrame, pieces: DataFrame) -> DataFrame:
    """The rows of ``docs(doc_id, text, ...)`` as often as the mix uses them.

    Where a source's last block ends inside a document, ``text`` is cut to the
    words that the mix takes, joined by spaces.  Ids may be null or repeated, but
    not with the same text.
    """
    names = [f"c{i}" for i in range(len(docs.columns))]
    of = {c: F.col(n) for c, n in zip(docs.columns, names)}
    uses = pieces.groupBy("doc_id", "text_hash", "turn").agg(F.sum("n_words").alias("taken"), F.max("size").alias("size"))
    words = F.slice(F.array_remove(F.split(of["text"], BREAKS), ""), 1, F.col("taken").cast("int"))
    same = of["doc_id"].eqNullSafe(F.col("doc_id")) & (F.xxhash64(of["text"]) == F.col("text_hash"))
    text = F.when(F.col("taken") < F.col("size"), F.array_join(words, " ")).otherwise(of["text"])
    return docs.toDF(*names).join(uses, same).select(*((text if c == "text" else x).alias(c) for c, x in of.items()))
