"""The forward pass against all segmentations, and accuracy on made-up held-out texts."""

import itertools
import os
import random

import numpy as np
import pytest

from martlake.llm.language_id import MARK, fit, identify, vocabulary_of, word_scores


def test_forward_pass_sums_all_segmentations():
    pieces = [MARK, MARK + "a", "a", "b", "ab", "ba", MARK + "ab", "aba"]
    vocabulary = vocabulary_of(pieces)
    chances = np.random.default_rng(0).random((len(pieces) + 1, 2)) / 10
    words = ["a", "ab", "abab", "bxa", "aabbaba"]
    for word, score in zip(words, word_scores(words, vocabulary, chances)):
        marked, total = MARK + word, 0
        for cut in itertools.product((0, 1), repeat=len(word)):
            ends = [i + 1 for i, c in enumerate(cut) if c] + [len(marked)]
            parts = [marked[a:b] for a, b in zip([0, *ends], ends)]
            ids = [pieces.index(p) if p in pieces else -1 if len(p) == 1 else None for p in parts]
            if None not in ids:
                total = total + np.prod(chances[ids], axis=0)
        assert np.allclose(score, np.log(total))


SYLLABLES = {"aa": "the ing tion er ou th and of".split(), "bb": "der ung ich sch die keit ß ein".split(),
             "cc": "ción que ado los ñ ar de el".split()}


def text(rng, lang, n):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randrange(1, 4))) for _ in range(n)).capitalize() + "."


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_held_out_accuracy_and_texts_without_letters(make, model_file):
    rng = random.Random(6)
    rows = [(i, text(rng, lang, 30), lang) for i, lang in enumerate(rng.choices(list(SYLLABLES), k=240))]
    model = fit(make([*rows, (900, None, "aa"), (901, "x", None)], "doc_id long, text string, lang string"), model_file)
    assert model.languages == list(SYLLABLES)
    fresh = [(i, text(rng, lang, rng.randrange(3, 60)), lang) for i, lang in enumerate(rng.choices(list(SYLLABLES), k=300))]
    odd = [(1000, None, ""), (1001, "12 _ !? ½", ""), (1002, "", ""), (1003, "ung" * 20000, ""), (1004, "漢字", "")]
    got = {r.doc_id: r for r in identify(make(fresh + odd, "doc_id long, text string, score string"), model).collect()}
    assert sum(got[i].lang_pred == lang for i, _, lang in fresh) >= 0.98 * len(fresh)
    assert all(0 <= r.score <= 1 for r in got.values())
    assert [got[i].lang_pred for i in (1000, 1001, 1002, 1003)] == ["und", "und", "und", "bb"]


def test_no_labels(make, model_file):
    model = fit(make([], "doc_id long, text string, lang string"), model_file)
    assert [tuple(r) for r in identify(make([(1, "abc")], "doc_id long, text string"), model).collect()] == [
        (1, "abc", "und", 0.0)]
