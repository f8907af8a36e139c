"""The similarity join against all pairs of small made-up texts."""

import random
import re

import pytest

from martlake.llm.near_duplicates import near_duplicates


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(rows):
    """Links and the smallest connected id of every document, from all pairs."""
    sets = {i: shingles(t) for i, t in rows}
    near = {i: [j for j in sets if i != j and sets[i] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])]
            for i in sets}
    out = {}
    for i in sets:
        seen, todo = {i}, [i]
        while todo:
            fresh = set(near[todo.pop()]) - seen
            seen |= fresh
            todo += fresh
        out[i] = (min(seen), len(near[i]))
    return out


def edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**9)}"
    return " ".join(words)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    vocabulary = [f"w{i}é" for i in range(400)]
    texts = [None, "", " \n\t", "one", "one ", "one two three four", "one  two\nthree four", "a b c d e", "a b c d e f"]
    for _ in range(12):
        words = rng.choices(vocabulary, k=rng.randrange(60, 300))
        texts += [edited(rng, words, e) for e in (0, 0, 1, 2, 3, 12)]
    words = rng.choices(vocabulary, k=200)
    texts += [edited(rng, words, rng.choice((0, 1, 2, 3, 4))) for _ in range(90)]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("limits", [{}, {"block_texts": 16}, {"block_shingles": 3000}])
def test_every_link_is_found_whatever_the_block_size(make, rows, limits):
    docs = make([(i, t, "x") for i, t in rows], "doc_id long, text string, class_id string")
    got = {r.doc_id: (r.class_id, r.n_links) for r in near_duplicates(docs, recall=0.999999, **limits).collect()}
    assert got == brute_force(rows)


def test_table_without_rows(make):
    assert near_duplicates(make([], "doc_id long, text string")).collect() == []


def test_repeated_and_null_ids(make):
    docs = make([(1, "a b c d e f"), (1, "a b c d e f"), (None, "a b c d e f"), (2, "z")], "doc_id long, text string")
    assert sorted(r.doc_id for r in near_duplicates(docs).collect()) == [1, 1, 2]
