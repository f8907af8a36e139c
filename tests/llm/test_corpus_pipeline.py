"""The pipeline over small made-up documents: each stage's decisions show in the result."""

import random

from corpus_pipeline import STAGES, run


def test_stages_take_effect(make, spark, tmp_path):
    rng = random.Random(14)
    words = lambda n: " ".join(f"w{rng.randrange(10**6)}" for _ in range(n))
    good = [words(60) for _ in range(30)]
    rows = [(i, t, "en", "a") for i, t in enumerate(good)]
    rows += [(100 + i, t + " end", "en", "b") for i, t in enumerate(good[:5])]  # near copies
    rows += [(200, "short", "en", "a"), (201, None, None, None), (202, "again " * 50, "en", "a")]
    rows += [(300, f"{words(30)} token = 0123456789abcdef0123 {words(30)}", "en", "b")]
    docs = make([(*r, len(r[1] or "")) for r in rows], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    kept, texts = spark.read.parquet(f"{tmp_path}/documents.parquet"), {}
    for name, stage in STAGES[:-1]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.columns == docs.columns
        texts[name] = {r.doc_id: r.text for r in kept.collect()}
        assert all(r.n_chars == len(r.text) for r in kept.collect())
    assert texts["quality rules"].keys() == {*range(30), *range(100, 105), 300}
    assert texts["near duplicates"].keys() == {*range(30), 300}
    assert "[secret]" in texts["secrets"][300] and "0123456789" not in texts["secrets"][300]
    assert texts["mixing"].keys() <= texts["secrets"].keys()
    packed = run(spark, str(tmp_path)).collect()
    assert {i for r in packed for i in r.doc_ids} == texts["mixing"].keys()


def test_repeated_rows_and_null_ids_pass_all_stages_once(make, spark, tmp_path):
    rng = random.Random(15)
    texts = [" ".join(f"w{rng.randrange(10**6)}" for _ in range(60)) for _ in range(8)]
    rows = [(1, texts[0])] * 3 + [(2, texts[1]), (2, texts[2])] + [(None, texts[3])] * 2 + [(None, texts[4]), (5, texts[0])]
    docs = make([(i, t, "en", "a", len(t)) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    kept, once = docs, sorted([(1, texts[0]), (2, texts[1]), (2, texts[2]), (None, texts[3]), (None, texts[4])], key=str)
    for (name, stage), expected in zip(STAGES, [sorted(rows, key=str), once, once, once]):
        kept = stage(spark, kept, str(tmp_path))
        assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=str) == expected, name
    packed = run(spark, str(tmp_path)).collect()
    pieces = [p for r in packed for p in r.pieces]
    assert len(pieces) == 5 and sum(p.n_words for p in pieces) == 300 and sum(p.doc_id < 0 for p in pieces) == 2


def test_an_article_survives_and_other_columns_stay(make, spark, tmp_path):
    rng = random.Random(16)
    words = lambda n: " ".join(f"w{rng.randrange(10**6)}" for _ in range(n))
    article = "\n".join(words(15) for _ in range(12))
    extra = ["common", "_doc_id", "_row", "_taken", "_size", "row", "c1"]
    rows = [(i, f"{article}\n{words(9)}", "en", "a", 1, *range(i, i + 7)) for i in range(12)]
    docs = make(rows, "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{c} int" for c in extra))
    kept = docs
    for name, stage in STAGES[:-1]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.columns == docs.columns
    left = {(r.doc_id, r.text) for r in kept.collect()}
    assert left == {(0, rows[0][1])}
    assert {tuple(r[c] for c in extra) for r in kept.collect()} == {tuple(range(7))}
