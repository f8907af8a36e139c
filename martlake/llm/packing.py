"""Pack documents into training sequences of several permitted lengths.

Documents are dealt by a hash of their ids into groups that fit a task.  In a
group the longest piece goes first, always into the fullest open sequence that
has room for it (best fit).  For a piece that fits nowhere a sequence is opened,
of the length that costs least for each word when the longest pieces still to
come that fit are put in.  Every sequence is then cut down to the shortest
length that holds its contents.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort

import pandas as pd
from pyspark.sql import DataFrame, functions as F

from martlake.llm.batches import WORD
from martlake.session import saved, ship_package

LENGTHS = (512, 1024, 2048, 4096, 8192)
SEQUENCE_COST = 16
GROUP_DOCUMENTS = 20_000


def least_cost(sizes: list[int], piece: int, lengths: list[int], sequence_cost: float) -> int:
    """The length to open for a piece; those before it in ``sizes`` are still to come."""
    def cost(length: int) -> float:
        left, last = length - sizes[piece], piece
        while last := bisect_right(sizes, left, 0, last):
            last -= 1
            left -= sizes[last]
        return (lengths[bisect_left(lengths, length - left)] + sequence_cost) / (length - left)

    return min(lengths[bisect_left(lengths, sizes[piece]):], key=cost)


def best_fit(sizes: list[int], lengths: list[int], sequence_cost: float) -> list[tuple[int, list[int]]]:
    """``(length, pieces)`` of each sequence; ``sizes`` and ``lengths`` ascend."""
    room: list[tuple[int, int]] = []  # words left in each open sequence and its number, ascending
    packed: list[list[int]] = []
    for piece in reversed(range(len(sizes))):
        at = bisect_left(room, (sizes[piece], -1))
        if at < len(room):
            left, number = room.pop(at)
        else:
            left, number = least_cost(sizes, piece, lengths, sequence_cost), len(packed)
            packed.append([])
        packed[number].append(piece)
        if left > sizes[piece]:
            insort(room, (left - sizes[piece], number))
    return [(lengths[bisect_left(lengths, sum(sizes[i] for i in pieces))], pieces) for pieces in packed]


def pack(docs: DataFrame, lengths: tuple[int, ...] = LENGTHS, sequence_cost: float = SEQUENCE_COST,
         group_documents: int = GROUP_DOCUMENTS) -> DataFrame:
    """Pack all words of ``docs(doc_id, text)`` into sequences.

    Returns one row per sequence: ``sequence_id``, ``length`` (one of
    ``lengths``), ``n_words`` (at most that), ``pieces``, an array of
    ``(doc_id, first_word, n_words)``, and ``doc_ids``.  A document longer than
    the longest length gives full sequences and a rest; every other one stays
    whole.  Each word is in exactly one sequence.  Texts that are null or have
    no word, and rows with a null id, are in none.  Pieces of texts that share an
    id cannot be told apart.  Other columns are ignored.

    A sequence costs its length and ``sequence_cost``.  Groups hold about
    ``group_documents`` documents, so a packing does not depend on the size of
    the table.
    """
    ship_package(docs.sparkSession)
    lengths = sorted(lengths)
    longest = lengths[-1]
    sized = saved(docs.select(F.col("doc_id").cast("long"), F.regexp_count("text", F.lit(WORD)).cast("long").alias("size"))
                  .where("size > 0 and doc_id is not null"), "sizes")
    groups = sized.count() // group_documents + 1

    def run(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["size", "doc_id", "first_word"])
        ids, firsts, sizes = (group[c].tolist() for c in ("doc_id", "first_word", "size"))
        packed = best_fit(sizes, lengths, sequence_cost)
        return pd.DataFrame({
            "sequence_id": [f"{group['group'].iat[0]}-{i}" for i in range(len(packed))],
            "length": [length for length, _ in packed],
            "n_words": [sum(sizes[i] for i in pieces) for _, pieces in packed],
            "pieces": [[{"doc_id": ids[i], "first_word": firsts[i], "n_words": sizes[i]} for i in pieces]
                       for _, pieces in packed],
            "doc_ids": [sorted({ids[i] for i in pieces}) for _, pieces in packed]})

    first = F.explode(F.sequence(F.lit(0).cast("long"), F.col("size") - 1, F.lit(longest).cast("long")))
    pieces = sized.select("doc_id", "size", first.alias("first_word")).select(
        "doc_id", "first_word", F.least(F.lit(longest), F.col("size") - F.col("first_word")).alias("size"),
        F.pmod(F.xxhash64("doc_id"), F.lit(groups)).alias("group"))
    return pieces.groupBy("group").applyInPandas(
        run, "sequence_id string, length int, n_words long, "
             "pieces array<struct<doc_id: long, first_word: long, n_words: long>>, doc_ids array<long>")
