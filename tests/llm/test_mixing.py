"""Targets, schedule and pieces of a mix of small made-up documents."""

import random
from collections import Counter

from martlake.llm.mixing import mix, mixed_texts, targets


def test_targets_are_shared_again_until_no_source_is_above_its_limit():
    assert targets([100, 100], [1, 3]) == [50, 150]
    assert targets([10, 1000, 0], [3, 1, 2]) == [30, 980, 0]
    assert targets([], []) == []
    sizes, weights = [5, 50, 500, 5000], [3, 3, 2, 1]
    got = targets(sizes, weights)
    assert abs(sum(got) - sum(sizes)) < 1e-6 and all(t <= 3 * s + 1e-9 for t, s in zip(got, sizes))


def test_mix_follows_the_targets_everywhere(make):
    rng = random.Random(8)
    rows = [(i, " ".join("w" * rng.randrange(1, 200)), rng.choice(["a", "a", "a", "b", "é", None])) for i in range(900)]
    rows += [(2000, None, "b"), (2001, "", "empty"), (2002, "x " * 30_000, "a")]
    docs = make(rows, "doc_id long, text string, source string").selectExpr("*", "1 as size", "2 as row")
    documents, pieces = mix(docs)
    table = {r.doc_id: r for r in documents.collect()}
    parts = sorted((r.slot, r.first_word, r.doc_id, r.n_words) for r in pieces.collect())
    assert len(table) == len(rows) and {i: r.size for i, r in table.items()} == {
        i: len((t or "").split()) for i, t, _ in rows}
    taken, by_source = Counter(), Counter()
    for _, _, doc, n in parts:
        taken[doc] += n
        by_source[table[doc].source] += n
    total, wanted = sum(r.size for r in table.values()), {r.source: r.target for r in table.values()}
    assert all(n <= 3 * table[doc].size for doc, n in taken.items())
    assert all(abs(by_source[s] - t) <= 0.01 * total / len(wanted) for s, t in wanted.items())
    third = Counter()  # the shares hold in the first third of the mix too
    for slot, _, doc, n in parts:
        third[table[doc].source] += n * (3 * slot < parts[-1][0])
    assert all(abs(third[s] - t / 3) <= 0.01 * total for s, t in wanted.items())
    again = mix(docs.repartition(7))[1]
    assert sorted((r.slot, r.first_word, r.doc_id, r.n_words) for r in again.collect()) == parts

    texts = Counter()
    for r in mixed_texts(docs, pieces).collect():
        texts[r.doc_id] += len(r.text.split())
    assert texts == taken


def test_small_sources_give_their_target(make):
    rows = [(i, "w " * 5000, "ab"[i % 2]) for i in range(100)] + [(200 + i, "w " * (i + 1), f"small {i}") for i in range(30)]
    documents, pieces = mix(make(rows, "doc_id long, text string, source string"), block_words=2048)
    taken = Counter()
    for r in pieces.collect():
        taken[r.doc_id] += r.n_words
    small = [r for r in documents.collect() if r.doc_id >= 200]
    assert len(small) == 30 and all(0 <= taken[r.doc_id] - r.target < 1 for r in small)


def test_table_without_rows(make):
    documents, pieces = mix(make([], "doc_id long, text string, source string"))
    assert documents.collect() == [] and pieces.collect() == []
