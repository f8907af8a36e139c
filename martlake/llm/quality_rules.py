"""Quality rules for documents: counts within a text, and lines repeated across the documents of a host.

Everything here is a DataFrame expression; the text is read once, and what
later steps need of it (counts and one hash per line) is written as a table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from martlake.llm.batches import BREAKS, WORD
from martlake.session import saved

SPACES = " \t\n\x0b\f\r"
SYMBOLS = r"[#*$%&|<>]"
WINDOW = 5

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
MIN_DOCUMENTS = 10
MIN_WORDS_LEFT = 0.3
MIN_LINE_WORDS = 8

SIMILARITY = 0.8
SKETCH = 128
#: Texts are compared if they share one of so many smallest hashes; near copies do with a probability of 0.998.
SHARED = 4
#: This part of a large class of near copies may look different in the sketches.
UNSURE = 0.1


def _total(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0).cast("long"), lambda a, x: a + x)


def repeated_words(docs: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``: words inside windows of five words that the ``words`` of a row hold twice or more.

    Each step is a projection of its own, so that what an inner function looks
    up for every element is computed once a row.
    """
    docs = docs.withColumn("hashes", F.transform("words", lambda x: F.xxhash64(x)))
    n = F.size("hashes")
    docs = docs.withColumn("windows", F.when(n >= WINDOW, F.transform(
        F.slice("hashes", 1, n - WINDOW + 1),
        lambda h, i: F.xxhash64(h, *(F.get("hashes", i + k) for k in range(1, WINDOW))))))
    docs = docs.withColumn("once", F.array_distinct("windows"))
    again = F.size("once") < F.size("windows")
    docs = docs.withColumn("ranked", F.when(again, F.sort_array(
        F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    same = lambda x, k: F.coalesce(F.get("ranked", k)["h"] == x["h"], F.lit(False))
    docs = docs.withColumn("found", F.sort_array(F.transform(
        F.filter("ranked", lambda x, k: same(x, k - 1) | same(x, k + 1)), lambda x: x["i"])))
    covered = F.transform("found", lambda x, k: F.least(
        F.lit(WINDOW), F.coalesce(F.get("found", k + 1) - x, F.lit(WINDOW))).cast("long"))
    return docs.withColumn("n_repeat_words", F.coalesce(_total(covered), F.lit(0).cast("long"))).drop("ranked", "found")


def measured(docs: DataFrame, host: str) -> DataFrame:
    """Counts of each text, whether they fail, and what the line rule needs: hashes of the text and its lines."""
    text = F.coalesce("text", F.lit(""))
    bare = text
    for space in SPACES:
        bare = F.replace(bare, F.lit(space), F.lit(""))
    docs = docs.select("doc_id", F.col(host).alias("host"), F.split(text, "\n").alias("lines"),
                       F.xxhash64(text).alias("text_hash"), F.char_length(bare).cast("long").alias("word_chars"),
                       F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"))
    docs = docs.withColumn("line_words", F.transform("lines", lambda x: F.array_remove(F.split(x, BREAKS), "")))
    worded = F.filter("lines", lambda x: x.rlike(WORD))
    docs = docs.select("*", F.flatten("line_words").alias("words"), worded.alias("worded"))
    docs = repeated_words(docs)
    hashed = F.transform(F.filter("line_words", lambda x: F.size(x) > 0), lambda x: F.struct(
        F.xxhash64(F.lower(F.concat_ws(" ", x))).alias("line"), F.size(x).cast("long").alias("n")))
    docs = docs.select(
        "doc_id", "host", "text_hash", F.size("words").cast("long").alias("n_words"), "word_chars", "n_symbols",
        (F.size("worded") - F.size(F.array_distinct("worded"))).cast("long").alias("n_dup_lines"), "n_repeat_words",
        F.coalesce(F.slice(F.sort_array("once"), 1, SKETCH), F.array("text_hash")).alias("smallest"), hashed.alias("lines"))
    # Half of each hash is enough to compare two texts, and takes half the room; all of it finds the texts to compare.
    halves = F.transform("smallest", lambda x: F.shiftright(x, 32).cast("int"))
    docs = docs.withColumns({"sketch": halves, "smallest": F.slice("smallest", 1, SHARED)})
    return docs.withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))


def classes(held: DataFrame, sketches: DataFrame) -> DataFrame:
    """``(text, class)`` of the texts that are near copies of another one of their host.

    ``held(text, host, smallest)`` has the very smallest hashes of each text's
    five-word windows.  Texts that share one are compared with the first text
    that has it, by the Jaccard similarity of their ``sketches(text, sketch)``.
    Only the sketches of texts to compare are moved.
    """
    keys = held.select("text", F.explode("smallest").alias("x"), "host").select("text", F.xxhash64("host", "x").alias("key"))
    first = keys.groupBy("key").agg(F.min("text").alias("first"), F.max("text").alias("last")).where("first < last")
    pairs = saved(keys.join(first, "key").where("text <> first").select("text", "first").distinct(), "pairs")
    compared = pairs.select(F.explode(F.array("text", "first")).alias("text")).distinct()
    sketches = saved(sketches.join(compared, "text").dropDuplicates(["text"]), "sketches")
    both = pairs.join(sketches.select("text", F.col("sketch").alias("a")), "text").join(
        sketches.select(F.col("text").alias("first"), F.col("sketch").alias("b")), "first")
    both = both.withColumn("union", F.slice(F.sort_array(F.array_union("a", "b")), 1, SKETCH))
    common = F.size(F.array_intersect(F.array_intersect("union", "a"), "b"))
    near = saved(both.where(common >= SIMILARITY * F.size("union")).groupBy("text").agg(F.min("first").alias("class")), "near")
    onward = near.select(F.col("text").alias("class"), F.col("class").alias("further"))  # firsts can be copies themselves
    return near.join(onward, "class", "left").select("text", F.least("class", "further").alias("class"))


def common_lines(texts: DataFrame, min_documents: int, min_line_words: int) -> DataFrame:
    """``(host, line)`` of the lines that too many different documents of a host hold.

    Copies of a text count once, and so does each class of near copies: they do
    not make their own lines common, nor do they hide a line that other
    documents share.  Only the holders of frequent lines are compared.
    """
    lines = texts.select("host", F.xxhash64("host", "text_hash").alias("text"), F.explode("lines").alias("x"))
    lines = lines.where(F.col("x.n") >= min_line_words).select("host", "text", F.xxhash64("host", "x.line").alias("key"), "x.line").distinct()
    often = lines.groupBy("key").agg(F.count(F.lit(1)).alias("texts")).where(F.col("texts") > min_documents)
    held = saved(lines.join(often.select("key"), "key"), "held")
    named = texts.withColumn("text", F.xxhash64("host", "text_hash"))
    holders = named.select("text", "host", "smallest").join(held.select("text").distinct(), "text", "left_semi").dropDuplicates(["text"])
    counted = held.join(classes(saved(holders, "holders"), named.select("text", "sketch")), "text", "left").groupBy("host", "line").agg(
        F.count_distinct(F.coalesce("class", "text")).alias("different"), F.count("class").alias("copies"))
    return counted.where(F.col("different") - UNSURE * F.col("copies") > min_documents).select("host", "line")


def quality_rules(docs: DataFrame, host: str = "source", min_documents: int = MIN_DOCUMENTS,
                  min_words_left: float = MIN_WORDS_LEFT, min_line_words: int = MIN_LINE_WORDS) -> DataFrame:
    """Judge each document of ``docs(doc_id, text, <host>)``.

    Returns one row per row of ``docs``: the counts ``n_words``, ``word_chars``
    (characters in words), ``n_symbols``, ``n_dup_lines`` (lines equal to an
    earlier one) and ``n_repeat_words``; ``base_failed`` (under 10 words, or
    over a fifth of them in repeated windows); ``n_common_words`` (words in
    lines common on the host) and ``common`` (the hashes of these lines); and
    ``kept``: not ``base_failed``, and at least ``min_words_left`` of the words
    outside common lines.  ``host`` and ``text_hash`` tell with ``doc_id`` which
    text was judged.

    A line is common if more than ``min_documents`` documents of its host hold
    it, near copies counted once.  Lines of fewer than ``min_line_words`` words
    never are: code, lists and dialogue repeat such lines by their nature.

    A null text counts as empty and fails.  Documents without a host form one
    host.  Rows that repeat an id are judged one by one.  Other columns are
    ignored.
    """
    texts = saved(measured(docs, host).withColumn("row", F.monotonically_increasing_id()), "quality")
    common = common_lines(texts, min_documents, min_line_words)
    lines = texts.select("row", "host", F.explode("lines").alias("x")).select("row", "host", "x.line", "x.n")
    hits = (lines.join(common, lines["host"].eqNullSafe(common["host"]) & (lines["line"] == common["line"]))
            .groupBy("row").agg(F.sum("n").alias("n_common_words"), F.collect_set(lines["line"]).alias("common")))
    left = F.col("n_words") - F.col("n_common_words")
    return texts.join(hits, "row", "left").withColumn(
        "n_common_words", F.coalesce("n_common_words", F.lit(0).cast("long"))).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & (left >= min_words_left * F.col("n_words"))).alias("kept"), "n_common_words", "common",
        "host", "text_hash")


def without_common_lines(docs: DataFrame, judged: DataFrame, host: str = "source") -> DataFrame:
    """The kept documents with the common lines taken out of their texts; other columns stay as they are.

    Each kept row comes once, also if its id is null or repeated.
    """
    names = [f"c{i}" for i in range(len(docs.columns))]
    of = {c: F.col(n) for c, n in zip(docs.columns, names)}
    keys = {"doc_id": of["doc_id"], "host": of[host], "text_hash": F.xxhash64(F.coalesce(of["text"], F.lit("")))}
    kept = judged.where("kept").dropDuplicates(list(keys)).select("common", *keys)
    clean = lambda x: F.xxhash64(F.lower(F.concat_ws(" ", F.array_remove(F.split(x, BREAKS), ""))))
    lines = F.filter(F.split(of["text"], "\n"), lambda x: ~F.array_contains("common", clean(x)))
    text = F.when(F.col("common").isNull(), of["text"]).otherwise(F.array_join(lines, "\n"))
    found = docs.toDF(*names).join(kept, [x.eqNullSafe(F.col(k)) for k, x in keys.items()])
    return found.select(*((text if c == "text" else x).alias(c) for c, x in of.items()))
