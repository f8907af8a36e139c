"""Round trips of token ids through record files."""

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from martlake.llm import record_files
from martlake.llm.record_files import frame, read_records, token_digests, unframe, with_starts, write_records
from martlake.session import saved


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_records_come_back_in_any_order(make, tmp_path, tokenizer_file):
    rng = random.Random(9)
    pieces = ["it's", "THE", "tion", " ", "  ", "\n", "\t", " ", "\x1c", "é", "é", "İ", "ΑΣ", "42", "...", "漢字",
              "<|endoftext|>", "x<|startoftext|>y", "'ll", "\r\n", "́"]
    texts = [None, "", " ", "word " * 60_000]
    texts += ["".join(rng.choices(pieces, k=rng.randrange(40))) for _ in range(400)]
    docs = make(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "'x' as file")
    index = saved(write_records(docs, f"file://{tmp_path}/records", tokenizer_file, 1), "index")
    plain, start = Tokenizer.from_file(tokenizer_file), 0
    expected = {}
    for i, text in enumerate(texts):
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 1], "<u4").tobytes()
        expected[i], start = (start, len(ids) // 4, zlib.crc32(ids)), start + len(ids) // 4
    assert {r.doc_id: tuple(r[1:]) for r in token_digests(index).collect()} == expected
    shuffled = read_records(with_starts(index).orderBy("n_tokens").repartition(5))
    assert {r.doc_id: zlib.crc32(r.ids) for r in shuffled.collect()} == {i: x[2] for i, x in expected.items()}


def test_a_full_store_keeps_the_words_in_use(tokenizer_file, monkeypatch):
    monkeypatch.setattr(record_files, "KNOWN_WORDS", 3)
    plain = Tokenizer.from_file(tokenizer_file)
    encoder = record_files.WordEncoder(plain.to_str())
    encoder.encode(pa.array(["one two three"]), 1)
    kept = encoder.known["two"]
    found = encoder.encode(pa.array([None, "two four\nfour"]), 1)
    assert encoder.known.keys() == {"", "two", "four"} and encoder.known["two"] is kept
    assert [np.frombuffer(ids, encoder.kind).tolist() for ids in found] == [
        [1], [*plain.encode("two four four", add_special_tokens=False).ids, 1]]


def test_damage_is_noticed():
    record = frame(b"payload")
    assert unframe(record) == b"payload"
    for i in range(len(record)):
        with pytest.raises(ValueError):
            unframe(record[:i] + bytes([record[i] ^ 1]) + record[i + 1:])


def test_table_without_rows(make, tmp_path, tokenizer_file):
    docs = make([], "doc_id long, text string")
    index = saved(write_records(docs, f"file://{tmp_path}/none", tokenizer_file, 1), "index")
    assert token_digests(index).collect() == []
