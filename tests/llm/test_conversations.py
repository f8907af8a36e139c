"""All conversations here are made up for the tests."""

import hashlib
import itertools
import random
from functools import cache

import numpy as np
import pytest

from martlake.llm.conversations import GONE, digests, repair, repaired

INITIALS = str.maketrans("UAua", "RRII")


def cheapest(symbols):
    """Least cost and first audit over all edits, tried one by one."""
    @cache
    def best(i, last, inserted):
        out = []
        fits = lambda r: r == ("a" if last == "u" else "u") or (last, r) == ("", "s")
        if i == len(symbols):
            out += [(0, "")] * (last in ("", "a"))
        else:
            options = [(2, "D", last)]
            if symbols[i] != GONE:
                role, late = "suao"[symbols[i] % 4], 5 * (symbols[i] >= 4)
                options += [(late, "K", role)] * fits(role) + [(late + 1, "R", r) for r in "ua" if fits(r)]
            for cost, edit, then in options:
                rest = best(i + 1, then, 0)
                out.append((cost + rest[0], edit + rest[1]))
        if inserted < 3:
            rest = best(i, "a" if last == "u" else "u", inserted + 1)
            out.append((5 + rest[0], "I" + rest[1]))
        return min(out, default=(10**9, ""))

    return best(0, "", 0)


def test_every_short_conversation_against_all_edits():
    for n in range(4):
        for symbols in itertools.product(range(9), repeat=n):
            cost, edits = repair(np.array(symbols, np.int64))
            assert (cost, "".join(edits).translate(INITIALS)) == cheapest(symbols)


@pytest.mark.parametrize("block", [1, 2, 4])
def test_long_conversations_with_any_block(block):
    rng = random.Random(block)
    for _ in range(200):
        symbols = tuple(rng.choice([0, 1, 1, 2, 2, 3, 4, 5, 6, 7, 8]) for _ in range(rng.randint(5, 14)))
        cost, edits = repair(np.array(symbols), block)
        assert (cost, "".join(edits).translate(INITIALS)) == cheapest(symbols)


def test_faults_and_repaired_turns(make):
    turns = make([
        (1, 0, "system", "Be brief."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hi."), (1, 2, "assistant", "Hi."),
        (1, 5, "user", "Bye."), (2, 0, "user", "One?"), (2, 1, "user", "Two!"), (3, None, None, None),
        (3, 1, "user", "Is this the end"), (None, 0, "assistant", "A. \n"), (4, 1, "tool", " \t")],
        "conv_id long, turn int, role string, text string")
    found, rows = repaired(turns)
    found = {r.conv_id: tuple(r)[1:] for r in found.collect()}
    assert found == {1: (2, 0, 1, 0, 1, 4, "KKKDD"), 2: (0, 0, 0, 0, 1, 1, "KR"), 3: (0, 1, 0, 1, 1, 4, "DD"),
                     None: (0, 0, 0, 0, 0, 2, "D"), 4: (0, 1, 0, 0, 0, 2, "D")}
    kept = [(r.conv_id, r.role, r.text) for r in rows.orderBy("conv_id", "place", "step").collect()]
    assert kept == [(1, "system", "Be brief."), (1, "user", "Hello?"), (1, "assistant", "Hi."), (2, "user", "One?"),
                    (2, "assistant", "Two!")]
    hashed = {r.conv_id: r.sha256 for r in digests(rows, "conv_id", ["place", "step"], "text").collect()}
    assert hashed == {1: hashlib.sha256(b"Be brief.\nHello?\nHi.").hexdigest(), 2: hashlib.sha256(b"One?\nTwo!").hexdigest()}


def test_inserted_turns_stand_in_their_place(make):
    turns = [(1, i, "user" if i % 2 else "assistant", f"Text {i}.") for i in range(1, 60)]  # ends with a user turn
    found, rows = repaired(make(turns, "conv_id long, turn int, role string, text string"))
    assert (found.first().cost, found.first().audit) == (2, "K" * 58 + "D")
    assert rows.count() == 58
    none, rows = repaired(make([], "conv_id long, turn int, role string, text string"))
    assert none.collect() == rows.collect() == []
