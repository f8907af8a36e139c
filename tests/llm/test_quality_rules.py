"""Quality rules against counts made word by word, on small made-up texts."""

import random
import re

from martlake.llm.quality_rules import classes, measured, quality_rules, without_common_lines

WORD = r"[^\x20\x09-\x0D]+"


def expected(text):
    text = text or ""
    words = re.findall(WORD, text)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    inside = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
    lines = [x for x in text.split("\n") if re.search(WORD, x)]
    failed = len(words) < 10 or 100 * len(inside) > 20 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(inside), failed)


def test_counts_equal_a_count_word_by_word(make):
    rng = random.Random(1)
    texts = [None, "", "\n\n", " \t", "a b c d e a b c d e", "a " * 30, "x\r\ny\x0b\x0cz", "é ü ß <b>&|"]
    texts += ["".join(rng.choice(["a", "b", "ç", "#", "%", " ", "  ", "\n", "\t"]) for _ in range(rng.randrange(200)))
              for _ in range(150)]
    texts += [" ".join(rng.choices([f"w{i}" for i in range(12)], k=3000))]
    docs = make(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "'h' as source", "1 as n_words")
    got = {r[0]: tuple(r[1:7]) for r in quality_rules(docs).collect()}
    assert got == {i: expected(t) for i, t in enumerate(texts)}


def sentence(rng, n=12):
    return " ".join(f"w{rng.randrange(10**6)}" for _ in range(n))


def test_lines_common_on_a_host_are_removed_and_depleted_documents_go(make):
    rng = random.Random(2)
    footer, copied = "All of this  is a footer " + sentence(rng, 20), "\n".join(sentence(rng) for _ in range(4))
    rows = [(i, f"{sentence(rng)}\n{footer.upper() if i % 2 else footer}\n{sentence(rng)}", "a") for i in range(40)]
    rows += [(100 + i, f"{footer}\n{sentence(rng, 3)}", "a") for i in range(3)]  # little besides the footer
    rows += [(200 + i, f"{copied}", "a") for i in range(40)]  # copies do not make their own lines common
    rows += [(300 + i, f"{copied} {sentence(rng, 2)}", None) for i in range(40)]
    rows += [(400, f"{footer}\n{sentence(rng, 3)}", "b")]  # common elsewhere only
    docs = make(rows, "doc_id long, text string, source string")
    judged = quality_rules(docs)
    assert {r.doc_id for r in judged.where("not kept").collect()} == {100, 101, 102}
    left = {r.doc_id: r.text for r in without_common_lines(docs, judged).collect()}
    assert left == {i: "\n".join(x for x in t.split("\n") if s != "a" or x.lower() != footer.lower())
                    for i, t, s in rows if i not in (100, 101, 102)}


def test_a_passage_is_common_however_much_of_the_documents_it_makes_up(make):
    rng = random.Random(3)
    rows = []
    for host, own in (("70", 43), ("80", 25), ("88", 14)):  # own words beside the 100 of the passage
        passage = "\n".join(sentence(rng, 10) for _ in range(10))
        rows += [(len(rows) + i, f"{passage}\n{sentence(rng, own)}", host) for i in range(40)]
    judged = quality_rules(make(rows, "doc_id long, text string, source string"))
    assert {r.n_common_words for r in judged.collect()} == {100}
    assert {r.doc_id for r in judged.where("kept").collect()} == set(range(40))  # 43 of 143 words are enough


def test_a_passage_is_common_on_a_host_of_any_size(make):
    rng = random.Random(5)
    passage = sentence(rng)
    rows = [(i, f"{sentence(rng, 30)}\n{passage}" if i < 11 else sentence(rng), "a") for i in range(4000)]
    judged = quality_rules(make(rows, "doc_id long, text string, source string"))
    assert {r.doc_id for r in judged.where("n_common_words = 12").collect()} == set(range(11))


def test_copies_with_an_edit_each_do_not_make_their_lines_common(make):
    rng = random.Random(4)
    lines, rows = [sentence(rng, 40) for _ in range(50)], []
    for i in range(50):
        words = lines[i].split()
        words[rng.randrange(40)] = "edited"
        rows.append((i, "\n".join([*lines[:i], " ".join(words), *lines[i + 1:]]), "a"))
    judged = quality_rules(make(rows, "doc_id long, text string, source string"))
    assert judged.where("kept and n_common_words = 0").count() == 50


def test_near_copies_do_not_hide_a_footer(make):
    rng = random.Random(6)
    footer, article = sentence(rng, 20), [sentence(rng, 15) for _ in range(20)]
    rows = [(i, f"{sentence(rng, 60)}\n{footer}", "a") for i in range(150)]
    for i in range(400):
        lines = list(article)
        lines[rng.randrange(20)] += " " + sentence(rng, 3)
        rows.append((1000 + i, "\n".join([*lines, footer]), "a"))
    judged = quality_rules(make(rows, "doc_id long, text string, source string"))
    assert {(r.kept, r.n_common_words) for r in judged.collect()} == {(True, 20)}


def test_copies_with_a_last_line_each_are_kept(make):
    rng = random.Random(7)
    article = "\n".join(sentence(rng, 15) for _ in range(10))
    rows = [(i, f"{article}\n{sentence(rng, 9)}", "a") for i in range(12)]
    judged = quality_rules(make(rows, "doc_id long, text string, source string"))
    assert {(r.kept, r.n_common_words) for r in judged.collect()} == {(True, 0)}


def test_short_lines_never_deplete_a_document(make):
    rng = random.Random(8)
    lines = [sentence(rng, 5) for _ in range(400)]
    rows = [(i, "\n".join(rng.sample(lines, 30)), "a") for i in range(400)]  # about 30 documents hold each line
    judged = quality_rules(make(rows, "doc_id long, text string, source string"))
    assert judged.where("kept").count() == 400


def test_any_column_name_comes_out_unchanged(make):
    docs = make([(1, " ".join("abcdefghijkl"), "a", "x", 2, 3)], "doc_id long, text string, source string, common string, "
                                                                  "_doc_id int, row int")
    assert without_common_lines(docs, quality_rules(docs)).collect() == docs.collect()


def test_table_without_rows(make):
    assert quality_rules(make([], "doc_id long, text string, source string")).collect() == []


def test_only_texts_that_share_a_smallest_hash_are_compared(make):
    held = make([(1, "h", [5, 9]), (2, "h", [5, 8]), (3, "h", [7]), (4, "i", [5])], "text long, host string, smallest array<long>")
    sketches = make([(1, [1, 2, 3]), (2, [1, 2, 3])], "text long, sketch array<int>")
    assert classes(held, sketches).collect() == [(2, 1)]


def test_a_sketch_takes_four_bytes_for_each_hash(make):
    docs = measured(make([(1, "h", " ".join(map(str, range(300))))], "doc_id long, source string, text string"), "source")
    row = docs.select("smallest", "sketch").first()
    assert docs.schema["sketch"].dataType.simpleString() == "array<int>" and len(row.sketch) == 128
    assert [x >> 32 for x in row.smallest] == row.sketch[:4]
