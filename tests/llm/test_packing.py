"""Packings of small made-up documents: nothing lost, nothing too long, little room left."""

import random

from martlake.llm.packing import best_fit, pack


def test_best_fit_takes_the_fullest_sequence_with_room():
    assert best_fit([2, 3, 5, 6], [8], 0) == [(8, [3, 0]), (8, [2, 1])]


def test_each_opening_takes_the_least_cost():
    lengths = [4, 8, 16]
    assert best_fit([3, 3, 3], lengths, 0) == [(4, [2]), (4, [1]), (4, [0])]
    assert best_fit([3, 3, 3], lengths, 100) == [(16, [2, 1, 0])]
    assert best_fit([1, 7, 15], lengths, 1) == [(16, [2, 0]), (8, [1])]  # different lengths in one packing
    assert best_fit([], lengths, 1) == []


def optimum(sizes, lengths, sequence_cost):
    """Least cost over all ways to put the pieces into sequences."""
    best = [float("inf")]

    def place(i, sums):
        if i == len(sizes):
            best[0] = min(best[0], sum(min(x for x in lengths if x >= s) + sequence_cost for s in sums))
            return
        for k in range(len(sums)):
            if sums[k] + sizes[i] <= lengths[-1]:
                place(i + 1, [*sums[:k], sums[k] + sizes[i], *sums[k + 1:]])
        place(i + 1, [*sums, sizes[i]])

    place(0, [])
    return best[0]


def test_close_to_the_optimum_of_few_pieces():
    rng, spent, least = random.Random(9), 0, 0
    for _ in range(200):
        sizes = sorted(rng.randrange(1, 65) for _ in range(rng.randrange(1, 7)))
        cost, best = sum(length + 2 for length, _ in best_fit(sizes, [16, 32, 64], 2)), optimum(sizes, [16, 32, 64], 2)
        assert best <= cost <= 1.5 * best
        spent, least = spent + cost, least + best
    assert spent < 1.05 * least


def test_every_word_is_in_one_sequence(make):
    rng = random.Random(12)
    rows = [(i, " ".join("w" * rng.choice([0, 1, rng.randrange(200), rng.randrange(200), 1100])), 1) for i in range(400)] + [(999, None, 1)]
    docs = make([*rows, (None, "x", 1)], "doc_id long, text string, length int")
    sequences = pack(docs, lengths=(64, 256, 512), group_documents=150).collect()
    words = sorted((p.doc_id, w) for s in sequences for p in s.pieces for w in range(p.first_word, p.first_word + p.n_words))
    assert words == sorted((i, w) for i, t, _ in rows for w in range(len((t or "").split())))
    for s in sequences:
        assert s.length in (64, 256, 512) and s.n_words == sum(p.n_words for p in s.pieces) <= s.length
        assert not any(s.n_words <= shorter < s.length for shorter in (64, 256, 512))
        assert s.doc_ids == sorted({p.doc_id for p in s.pieces})
    assert len({s.sequence_id for s in sequences}) == len(sequences)
    assert len(words) > 0.95 * sum(s.length for s in sequences)


def test_table_without_rows(make):
    assert pack(make([], "doc_id long, text string")).collect() == []
