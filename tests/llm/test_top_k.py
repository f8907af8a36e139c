"""Exact search against all products of small made-up vectors."""

import random

import numpy as np

from martlake.llm import top_k as module
from martlake.llm.top_k import top_k


def expected(rows, asked, k):
    dot = lambda a, b: sum(x * y for x, y in zip(a, b))
    good = {i: v for i, v in rows if v is not None and None not in v}
    out = {}
    for i in asked & good.keys():
        best = sorted((-dot(good[i], v), j) for j, v in good.items() if j != i)[:k]
        out |= {(i, rank): (j, -score) for rank, (score, j) in enumerate(best, 1)}
    return out


def test_equal_to_all_products(make, monkeypatch):
    rng = random.Random(13)
    centres = [[rng.randrange(-90, 90) for _ in range(12)] for _ in range(6)]
    rows = [(i, [x + rng.randrange(-9, 10) for x in rng.choice(centres)]) for i in range(700)]
    rows += [(1000 + i, list(centres[0])) for i in range(40)]  # ties
    rows += [(2000, None), (2001, []), (2002, [5]), (2003, [1, None]), (2004, [-10**6] * 12), (2005, [0] * 12)]
    vectors = make(rows, "vec_id long, vector array<long>").selectExpr("*", "1 as score")
    queries = vectors.where("vec_id % 7 = 0")
    asked = {i for i, _ in rows if i % 7 == 0}
    for block in (8192, 100):
        monkeypatch.setattr(module, "CANDIDATE_BLOCK", block)
        got = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in top_k(vectors, queries).collect()}
        assert got == expected(rows, asked, 5)


def test_few_and_no_candidates(make):
    few = make([(1, [1, 2]), (2, [3, 4])], "vec_id long, vector array<long>")
    assert [tuple(r) for r in top_k(few, few.where("vec_id = 1")).collect()] == [(1, 1, 2, 11)]
    assert top_k(few.limit(0), few.limit(0)).collect() == []


def test_runs_that_cannot_hold_a_neighbour_are_left_out(monkeypatch):
    rng = np.random.default_rng(5)
    centres = np.eye(40, dtype=np.int64) * 1000
    vectors = np.repeat(centres, 50, axis=0) + rng.integers(-9, 10, (2000, 40))
    ids = np.arange(2000)
    distances = module.distances(vectors.astype(float), centres.astype(float))
    counted, multiply = [], module.all_products
    monkeypatch.setattr(module, "all_products", lambda q, rows: counted.append(len(q) * len(rows)) or multiply(q, rows))
    queries = ids[::20], vectors[::20], distances[::20]
    least = module.surely_reached(queries, (ids[::10], vectors[::10]), 3)
    counted.clear()
    names, found, scores = module.best_of_block(queries, (ids, vectors, distances), least, 3, run=50)
    assert sum(counted) < 100 * 2000 / 10
    got = {}
    for name, i, score in zip(names.tolist(), found.tolist(), scores.tolist()):
        got.setdefault(name, []).append((-score, i))
    every = vectors @ vectors.T
    assert got == {q: sorted((-int(every[q, i]), i) for i in range(2000) if i != q)[:3] for q in range(0, 2000, 20)}
