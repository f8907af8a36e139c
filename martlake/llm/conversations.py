"""Find structural faults in conversations, and repair their order of roles at the least cost.

A repaired conversation is empty, or has an optional system turn and then user
and assistant in turn, ending with the assistant.  What the rest of a
conversation costs depends on the role before it, so its costs form a short
vector.  Less their minimum, only a few such vectors occur.  A table holds, for
each of them and each block of a few turns, the vector before the block and the
minimum that it adds.  A conversation is priced from its end to its start with
one lookup a block.  Then it is followed from the start: each block is expanded
backward from the vector behind it, which shows all cheapest edits of its
turns, and the one that sorts first is taken.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from martlake.llm.batches import WORD
from martlake.llm.running import placed
from martlake.session import saved, ship_package

SPACES = " \t\n\x0b\f\r"
BLOCK = 3
DELETE, RENAME, INSERT, TRUNCATED = 2, 1, 5, 5

#: What went before: nothing, a system, a user or an assistant turn.
EMPTY, SYSTEM, USER, ASSISTANT = range(4)
STATES = range(4)
#: What a missing end costs: user and assistant, assistant, nothing.
END = (0, 2 * INSERT, INSERT, 0)
CLOSING = ("", "ua", "a", "")
ROLES = "sua"
#: Turns as symbols: role (s, u, a, other), the same four truncated, and one that has to go.
GONE = 8
SYMBOLS = GONE + 1


def following(state: int) -> int:
    """The role that may be inserted after ``state``."""
    return ASSISTANT if state == USER else USER


def edits(state: int, symbol: int) -> list[tuple[str, int, int]]:
    """``(edit, cost, state after it)`` for a turn, in the order in which ties are decided."""
    out = [("D", DELETE, state)]
    if symbol != GONE:
        role, cost = symbol % 4 + 1, TRUNCATED * (symbol >= 4)
        if role == following(state) or role == SYSTEM and state == EMPTY:
            out.append(("K", cost, role))
        out.append(("UA"[following(state) == ASSISTANT], cost + RENAME, following(state)))
    return out


class Tables(NamedTuple):
    """``vectors`` go by number, 0 being that of the end.

    ``before`` and ``added``: by vector and symbol; ``block_before`` and
    ``block_added``: by vector and block; ``steps``: edits and next state by
    vector, symbol and state.
    """

    vectors: list
    before: np.ndarray
    added: np.ndarray
    block_before: np.ndarray
    block_added: np.ndarray
    steps: list


@cache
def tables(block: int = BLOCK) -> Tables:
    vectors, before, added, steps = [END], [], [], []
    for after in vectors:  # grows while new vectors turn up
        rows = []
        for symbol in range(SYMBOLS):
            best = [min(cost + after[then] for _, cost, then in edits(state, symbol)) for state in STATES]
            best = [min(best[s], INSERT + best[following(s)], 2 * INSERT + best[following(following(s))]) for s in STATES]
            low = min(best)
            vector = tuple(x - low for x in best)
            if vector not in vectors:
                vectors.append(vector)
            rows.append((vectors.index(vector), low, [step(symbol, state, best, after) for state in STATES]))
        before.append([r[0] for r in rows])
        added.append([r[1] for r in rows])
        steps.append([r[2] for r in rows])
    one, cost = np.array(before), np.array(added)
    many, total = np.arange(len(vectors))[:, None], np.zeros((len(vectors), 1), np.int64)
    for _ in range(block):  # one more turn in front of the block, as its highest digit
        total = np.concatenate([total + cost[many, symbol] for symbol in range(SYMBOLS)], axis=1)
        many = np.concatenate([one[many, symbol] for symbol in range(SYMBOLS)], axis=1)
    return Tables(vectors, one, cost, many, total, steps)


def step(symbol: int, state: int, best: list[int], after: tuple) -> tuple[str, int]:
    """The cheapest edits at a turn that sort first, inserted turns before it included, and the state after it."""
    done = ""
    while True:
        options = {edit: then for edit, cost, then in edits(state, symbol) if cost + after[then] == best[state]}
        if "D" in options:
            return done + "D", options["D"]
        if INSERT + best[following(state)] == best[state]:
            state = following(state)
            done += ROLES[state - 1]
            continue
        edit = "K" if "K" in options else next(iter(options))
        return done + edit, options[edit]


def repair(symbols: np.ndarray, block: int = BLOCK) -> tuple[int, list[str]]:
    """Least cost, and the edits at each turn of a conversation.

    ``K`` keeps a turn, ``D`` deletes it, ``U`` and ``A`` give it to user or
    assistant; ``u`` and ``a`` insert an empty turn of theirs.
    """
    t = tables(block)
    if not len(symbols):
        return 0, []
    odd = len(symbols) % block
    codes = symbols[odd:].reshape(-1, block) @ SYMBOLS ** np.arange(block - 1, -1, -1)
    vector, cost, behind = 0, 0, []
    for code in codes[::-1].tolist():
        behind.append(vector)
        cost += int(t.block_added[vector, code])
        vector = int(t.block_before[vector, code])
    behind.append(vector)
    for symbol in symbols[:odd][::-1].tolist():
        cost += int(t.added[vector, symbol])
        vector = int(t.before[vector, symbol])

    cost += t.vectors[vector][EMPTY]

    out, state = [], EMPTY
    cuts = [0, *range(odd, len(symbols) + 1, block)]
    for start, end in zip(cuts, cuts[1:]):
        vector, inside = behind.pop(), []
        for symbol in symbols[start:end][::-1].tolist():
            inside.append((vector, symbol))
            vector = int(t.before[vector, symbol])
        for vector, symbol in reversed(inside):
            edit, state = t.steps[vector][symbol][state]
            out.append(edit)
    out[-1] += CLOSING[state]
    return cost, out


def _priced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts, cost and edits of each conversation, from the codes of its turns; see :func:`repaired`."""
    for batch in batches:
        out = []
        for conversation, pieces in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "pieces"))):
            codes = np.frombuffer("".join(p["codes"] for p in pieces).encode(), np.uint8).astype(np.int64) - ord("A")
            fault, role = np.divmod(codes, 4)
            faults = np.bincount(fault, minlength=4).tolist()
            legal = np.isin(role[:-1] * 4 + role[1:], [0 * 4 + 1, 1 * 4 + 2, 2 * 4 + 1])  # su, ua, au
            cost, found = repair(np.where(codes < GONE, codes, GONE))
            ends = np.cumsum([0, *(len(p["codes"]) for p in pieces)]).tolist()
            out.append({"conv_id": conversation, "truncated": faults[1], "blank": faults[2], "duplicate": faults[3],
                        "illegal": int((~legal).sum()), "cost": cost,
                        "audit": "".join(found).translate(str.maketrans("UAua", "RRII")),
                        "edits": [{"first": p["first"], "turns": found[a:b]} for p, a, b in zip(pieces, ends, ends[1:])]})
        yield pa.RecordBatch.from_pylist(out, pa.schema([
            ("conv_id", pa.int64()), *((c, pa.int64()) for c in ("blank", "duplicate", "truncated", "illegal", "cost")),
            ("audit", pa.string()),
            ("edits", pa.list_(pa.struct([("first", pa.int64()), ("turns", pa.list_(pa.string()))])))]))


def repaired(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Repair the conversations of ``turns(conv_id, turn, role, text)``.

    Returns one row per conversation, and the turns of the repaired ones.

    ``conversations``: ``conv_id``; ``gaps``, the numbers missing among its
    turns; ``blank``, ``duplicate`` (role and text seen earlier) and
    ``truncated`` (not ending in ``.``, ``!`` or ``?``), turns by their first
    fault; ``illegal``, neighbours that may not follow each other; ``cost``; and
    ``audit``, the initials of its edits: Keep, Rerole, Delete, Insert.

    ``rows``: ``conv_id``, ``place`` and ``step``, which order them, ``role``
    and ``text``.

    Keeping a turn is free, giving it to another role costs 1, deleting it 2 and
    inserting one without text 5.  Blank and duplicate turns have to go; a
    truncated one that stays costs 5.  Of equally cheap repairs the one whose
    audit sorts first is taken.

    Turns stand in the order of ``turn``, nulls first, and those with the same
    number by role and text.  A null text is blank; a null or unknown role has
    to be changed or deleted.  Roles are told apart by their first letter.  Rows
    without a conversation form one.  Other columns are ignored.

    Turns are sorted in ranges, so a long conversation is dealt to several
    tasks.  Only one letter for each turn and its edit meet in one.
    """
    ship_package(turns.sparkSession)
    turns = placed(turns.select(F.col("conv_id").cast("long"), "turn", "role", "text", F.xxhash64("text").alias("tie")),
                   ["conv_id", "turn", "role", "tie"], "turns")
    same = {"conv_id": "conv_id", "role": "role", "tie": "tie", "length": F.length("text").alias("length")}
    seen = turns.groupBy(*same.values()).agg(F.min("place").alias("earliest"), F.count(F.lit(1)).alias("n")).where("n > 1")
    seen = seen.select("earliest", *(F.col(c).alias(f"_{c}") for c in same))

    first, text = F.substring("role", 1, 1), F.coalesce("text", F.lit(""))
    role = F.when(first == "s", 0).when(first == "u", 1).when(first == "a", 2).otherwise(3)
    ended = F.right(F.rtrim(text, F.lit(SPACES)), F.lit(1)).isin(".", "!", "?")
    coded = turns.select("conv_id", "part", "place", "role", "tie", same["length"], role.alias("code"),
                         text.rlike(WORD).alias("worded"), ended.alias("ended"))
    coded = coded.join(seen, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in same], "left")
    fault = (F.when(~F.col("worded"), 2).when(F.col("place") > F.col("earliest"), 3).when(~F.col("ended"), 1).otherwise(0))
    coded = coded.select("conv_id", "part", "place", F.char(ord("A") + 4 * fault + F.col("code")).alias("code"))
    pieces = coded.groupBy("conv_id", "part").agg(F.min("place").alias("first"), F.array_join(F.transform(
        F.sort_array(F.collect_list(F.struct("place", "code"))), lambda x: x["code"]), "").alias("codes"))
    priced = saved(pieces.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("first", "codes"))).alias("pieces"))
                   .mapInArrow(_priced, "conv_id long, blank long, duplicate long, truncated long, illegal long, cost long, "
                                        "audit string, edits array<struct<first: long, turns: array<string>>>"), "repairs")

    gaps = turns.groupBy(F.col("conv_id").alias("_id")).agg(F.coalesce(
        F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"))
    conversations = priced.join(gaps, F.col("conv_id").eqNullSafe(F.col("_id"))).select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")

    edited = priced.select(F.inline("edits")).select("first", F.posexplode("turns").alias("at", "edit")).select(
        (F.col("first") + F.col("at")).alias("place"), "edit").where("edit <> 'D'")
    rows = turns.join(edited, "place").select("*", F.posexplode(F.split("edit", "")).alias("step", "one"))
    rows = rows.where("one not in ('D', '')").select(
        "conv_id", "place", "step",
        F.when(F.col("one") == "K", F.col("role")).when(F.lower("one") == "u", "user").otherwise("assistant").alias("role"),
        F.when(F.col("one").isin("u", "a"), "").otherwise(F.col("text")).alias("text"))
    return conversations, rows


def digests(rows: DataFrame, key: str, order: list[str], text: str) -> DataFrame:
    """``(<key>, sha256)`` of each key's texts in their order, joined by line feeds.

    The texts of a key pass through one task, a batch at a time.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, None
        for batch in batches:
            names, found = [], []
            for name, line in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if digest is None or name != current:
                    if digest is not None:
                        names.append(current)
                        found.append(digest.hexdigest())
                    current, digest = name, hashlib.sha256(line.encode())
                else:
                    digest.update(b"\n" + line.encode())
            yield pa.RecordBatch.from_arrays([pa.array(names, batch.schema[0].type), pa.array(found, pa.string())], [key, "sha256"])
        if digest is not None:
            yield pa.RecordBatch.from_arrays([pa.array([current], batch.schema[0].type), pa.array([digest.hexdigest()])], [key, "sha256"])

    kind = rows.schema[key].dataType.simpleString()
    return rows.repartition(key).sortWithinPartitions(key, *order).select(key, text).mapInArrow(
        run, f"{key} {kind}, sha256 string")
