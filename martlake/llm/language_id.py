"""Language identification with unigram models over a fixed subword vocabulary.

Each language has a probability for every piece of a public vocabulary.  The
probability of a word is the sum over all ways to cut it into pieces, computed
by a forward pass; that of a text is the product over its words.  Words are
runs of letters in lower case.  Most words of a text occur again and again, so
each task keeps the scores of the words it has seen.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T

from martlake.llm.batches import slices
from martlake.session import ship_package

LETTERS = re.compile(r"[^\W\d_]+")
MARK = "▁"  # stands before a piece that begins a word
SAMPLE_WORDS = 100_000
SAMPLE_DOCUMENTS = 2_000
ROUNDS = 4
LONGEST_WORD = 40
KEPT_WORDS = 600_000
BASE = 0x9E3779B97F4A7C15
FLOOR = 1e-7


class Vocabulary(NamedTuple):
    """size: the number of pieces; hashes: of all beginnings of pieces, ascending; ids: the piece of each, or -1."""

    size: int
    hashes: np.ndarray
    ids: np.ndarray


def vocabulary_of(pieces: list[str]) -> Vocabulary:
    known: dict[int, int] = {}
    for i, piece in enumerate(pieces):
        h = 0
        for end, letter in enumerate(piece, 1):
            h = (h * BASE + ord(letter) + 1) % 2**64
            known[h] = i if end == len(piece) else known.get(h, -1)
    hashes = np.array(sorted(known), dtype=np.uint64)
    return Vocabulary(len(pieces), hashes, np.array([known[int(h)] for h in hashes], dtype=np.int64))


def read_vocabulary(model_file: str) -> Vocabulary:
    """The pieces of letters of a sentencepiece model, lower case."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    pieces = {model.id_to_piece(i).lower() for i in range(model.get_piece_size())}
    return vocabulary_of(sorted(p for p in pieces if LETTERS.fullmatch(p.removeprefix(MARK))))


def parts(word: str) -> list[str]:
    """The marked word; a very long one in parts, so that no sum over segmentations vanishes."""
    return [(MARK if at == 0 else "") + word[at:at + LONGEST_WORD] for at in range(0, len(word), LONGEST_WORD)]


def lattice(texts: list[str], vocabulary: Vocabulary) -> np.ndarray:
    """``(end, start, row, piece)`` of all pieces inside the texts, by end.

    A character that is no piece itself counts as the unknown one, whose number
    is the size of the vocabulary.
    """
    codes = np.frombuffer("".join(texts).encode("utf-32-le"), dtype="<u4").astype(np.uint64) + np.uint64(1)
    lengths = np.array([len(t) for t in texts], dtype=np.int64)
    row = np.repeat(np.arange(len(texts)), lengths)
    start = np.arange(len(codes)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    active, h, size, found = np.arange(len(codes)), np.zeros(len(codes), dtype=np.uint64), 0, []
    while len(active):
        h = h * np.uint64(BASE) + codes[active + size]
        size += 1
        at = np.minimum(np.searchsorted(vocabulary.hashes, h), len(vocabulary.hashes) - 1)
        begun = vocabulary.hashes[at] == h
        piece = np.where(begun, vocabulary.ids[at], -1)
        if size == 1:
            piece[piece < 0] = vocabulary.size
        hit = active[piece >= 0]
        found.append(np.stack([start[hit] + size, start[hit], row[hit], piece[piece >= 0]]))
        longer = begun & (start[active] + size < lengths[row[active]])
        active, h = active[longer], h[longer]
    out = np.concatenate([*found, np.empty((4, 0), np.int64)], axis=1)
    return out[:, np.argsort(out[0].astype(np.uint8), kind="stable")]


def forward_pass(cuts: np.ndarray, rows: int, chances: np.ndarray) -> np.ndarray:
    """For each position and row, the sum over all segmentations of what lies before; all rows advance together."""
    reached = np.zeros((LONGEST_WORD + 2, rows))
    reached[0] = 1
    steps = np.searchsorted(cuts[0], np.arange(1, LONGEST_WORD + 3))
    for end, (a, b) in enumerate(zip(steps, steps[1:]), 1):
        _, start, row, piece = cuts[:, a:b]
        reached[end] = np.bincount(row, reached[start, row] * chances[piece], rows)
    return reached


def word_scores(words: list[str], vocabulary: Vocabulary, chances: np.ndarray) -> np.ndarray:
    """The log probability of each word in each language, over all segmentations.

    ``chances`` has a row for each piece and a last one for unknown characters,
    and a column for each language.
    """
    pieces = [(i, part) for i, word in enumerate(words) for part in parts(word)]
    out = np.zeros((len(words), chances.shape[1]))
    if pieces:
        owner, texts = zip(*pieces)
        cuts, lengths = lattice(texts, vocabulary), [len(t) for t in texts]
        for i, own in enumerate(np.ascontiguousarray(chances.T)):
            last = forward_pass(cuts, len(texts), own)[lengths, np.arange(len(texts))]
            out[:, i] = np.bincount(owner, np.log(last), len(words))
    return out


def fit_language(words: dict[str, int], vocabulary: Vocabulary, rounds: int = ROUNDS) -> np.ndarray:
    """Piece probabilities that make the counted words likely, by expectation maximisation."""
    chances = np.full(vocabulary.size + 1, 1 / vocabulary.size)
    pieces = [(n, part) for word, n in words.items() for part in parts(word)]
    if not pieces:
        return chances
    counts, texts = np.array([n for n, _ in pieces]), [part for _, part in pieces]
    cuts, rows, lengths = lattice(texts, vocabulary), np.arange(len(texts)), np.array([len(t) for t in texts])
    end, start, row, piece = cuts
    mirrored = np.stack([lengths[row] - start, lengths[row] - end, row, piece])
    mirrored = mirrored[:, np.argsort(mirrored[0], kind="stable")]
    for _ in range(rounds):
        before, after = forward_pass(cuts, len(texts), chances), forward_pass(mirrored, len(texts), chances)
        share = before[start, row] * chances[piece] * after[lengths[row] - end, row] / before[lengths, rows][row]
        expected = np.bincount(piece, share * counts[row], vocabulary.size + 1)
        chances = np.maximum(expected / expected.sum(), FLOOR)
    return chances


class Model(NamedTuple):
    """languages: in order; chances: a row for each piece and one for unknown characters, a column for each language."""

    languages: list[str]
    vocabulary: Vocabulary
    chances: np.ndarray


def fit(labelled: DataFrame, vocabulary_file: str, max_documents: int = SAMPLE_DOCUMENTS,
        max_words: int = SAMPLE_WORDS) -> Model:
    """Learn from ``labelled(doc_id, text, lang)``.

    About ``max_documents`` documents of each language are used, chosen by a
    hash of their ids, and of them the ``max_words`` most frequent different
    words.  Rows with a null label or text are ignored.
    """
    spark = labelled.sparkSession
    ship_package(spark)
    vocabulary = read_vocabulary(vocabulary_file)
    labelled = labelled.where("lang is not null and text is not null").select("doc_id", "text", "lang")
    sizes = labelled.groupBy("lang").count().collect()  # a number for each language, like the model's columns
    size = F.create_map(*(F.lit(x) for row in sizes for x in row))
    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) / 1_000_003
    sample = labelled.where(chance * size[F.col("lang")] < max_documents) if sizes else labelled.limit(0)
    sample = sample.select("lang", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            found: dict[str, Counter] = {}
            for text, lang in zip(part.column("text").to_pylist(), part.column("lang").to_pylist()):
                found.setdefault(lang, Counter()).update(LETTERS.findall(text.lower()))
            rows = [(lang, word, n) for lang, words in found.items() for word, n in words.items()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, t) for x, t in zip(zip(*rows) if rows else ([], [], []),
                                                (pa.string(), pa.string(), pa.int64()))], ["lang", "word", "n"])

    def train(key: tuple, words: pd.DataFrame) -> pd.DataFrame:
        words = words.sort_values(["n", "word"], ascending=[False, True])[:max_words]
        chances = fit_language(dict(zip(words["word"], words["n"])), vocabulary)
        known = np.flatnonzero(chances > FLOOR)
        return pd.DataFrame({"lang": key[0], "piece": known, "chance": chances[known]})

    words = sample.mapInArrow(count, "lang string, word string, n long").groupBy("lang", "word").agg(
        F.sum("n").alias("n"))
    fitted = words.groupBy("lang").applyInPandas(train, "lang string, piece long, chance double").toPandas()
    languages = sorted(fitted["lang"].unique())
    chances = np.full((vocabulary.size + 1, len(languages)), FLOOR)
    chances[fitted["piece"], np.searchsorted(languages, fitted["lang"])] = fitted["chance"]
    return Model(languages, vocabulary, chances)


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to each row of ``docs(text, ...)``.

    ``score`` is the probability of the language given the text, all languages
    being as likely beforehand.  A text that is null or has no letter gets
    ``und`` and 0, and so does every text if the model knows no language.
    Columns already called so are replaced.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)
    docs = docs.drop("lang_pred", "score")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages, vocabulary, chances = shared.value
        at: dict[str, int] = {}
        scores = np.empty((0, len(languages)))
        for part in slices(batches, "text"):
            texts = [text if text and languages and any(map(str.isalpha, text)) else ""
                     for text in part.column("text").to_pylist()]
            words = [LETTERS.findall(text.lower()) for text in texts]
            fresh = list(set().union(*words) - at.keys())
            if len(at) + len(fresh) > KEPT_WORDS:
                at, fresh, scores = {}, list(set().union(*words)), scores[:0]
            at.update(zip(fresh, range(len(at), len(at) + len(fresh))))
            scores = np.concatenate([scores, word_scores(fresh, vocabulary, chances)])
            totals = [scores[list(map(at.__getitem__, some))].sum(axis=0) if some else None for some in words]
            names = [languages[int(x.argmax())] if x is not None else "und" for x in totals]
            certain = [1 / float(np.exp(x - x.max()).sum()) if x is not None else 0.0 for x in totals]
            yield pa.RecordBatch.from_arrays(
                [*part.columns, pa.array(names, pa.string()), pa.array(certain, pa.float64())],
                [*part.schema.names, "lang_pred", "score"])

    return docs.mapInArrow(run, T.StructType([*docs.schema, T.StructField("lang_pred", T.StringType()),
                                              T.StructField("score", T.DoubleType())]))
