"""Files of length-delimited binary records, for sequences of token ids.

A record is its payload between a header and a trailer, all little-endian::

    uint64 length of the payload
    uint32 masked CRC-32 of these eight bytes
    payload
    uint32 masked CRC-32 of the payload

The payload is the document's id (int64), the bytes of one token id (2 or 4,
uint8) and the token ids.  Masking turns a checksum right by 15 bits and adds a
constant, so that data which hold checksums are still checked well.  A separate
index, a table with file, offset and length of each record, allows reads in any
order.
"""

from __future__ import annotations

import functools
import os
import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window, functions as F

from martlake.llm.batches import slices
from martlake.session import ship_package

HEAD, HEAD_BYTES, TAIL_BYTES, NAME_BYTES = struct.Struct("<QI"), 12, 4, 9
READ_BYTES = 8_000_000
KNOWN_WORDS = 1_000_000
JOINED_WORDS = 200
ENCODED_BYTES = 5_000_000
INDEX = ("file string, part int, offset long, length long, doc_id long, n_tokens long, before long")


def masked(data: bytes) -> int:
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    length = len(payload).to_bytes(8, "little")
    return b"".join((length, masked(length).to_bytes(4, "little"), payload, masked(payload).to_bytes(4, "little")))


def unframe(record: bytes) -> bytes:
    """The payload of one record; ValueError if any of its bytes changed."""
    length, crc = HEAD.unpack_from(record)
    payload, tail = record[HEAD_BYTES:-TAIL_BYTES], record[-TAIL_BYTES:]
    if crc != masked(record[:8]) or length != len(payload) or int.from_bytes(tail, "little") != masked(payload):
        raise ValueError("damaged record")
    return payload


class WordEncoder:
    """Token ids of texts, word by word.

    The tokenizer never joins characters across white space, so a text's ids
    are those of its words; words seen before are looked up.
    """

    def __init__(self, tokenizer: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.kind = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.known: dict[str, bytes] = {}

    def learn(self, words: list[str]) -> None:
        """Encode new words, many in one text; where a token begins tells its word."""
        groups = [words[i:i + JOINED_WORDS] for i in range(0, len(words), JOINED_WORDS)]
        found = self.tokenizer.encode_batch([" ".join(group) for group in groups], add_special_tokens=False)
        for group, encoding in zip(groups, found):
            begins = np.cumsum([0, *(len(word) + 1 for word in group[:-1])])
            of_word = np.searchsorted(begins, [begin for begin, _ in encoding.offsets], side="right") - 1
            ends = (np.cumsum(np.bincount(of_word, minlength=len(group))) * self.kind.itemsize).tolist()
            data = np.array(encoding.ids, self.kind).tobytes()
            self.known.update(zip(group, map(data.__getitem__, map(slice, [0, *ends], ends))))

    def encode(self, texts: pa.Array, end_id: int) -> list[bytes]:
        """The token ids of each text, and ``end_id``; a word that occurs often is looked up once."""
        words = pc.split_pattern(pc.replace_substring(pc.fill_null(texts, ""), "\n", " "), " ")
        found = words.flatten().dictionary_encode()
        different = found.dictionary.to_numpy(zero_copy_only=False).tolist()
        ids = list(map(self.known.get, different))
        fresh = [word for word, data in zip(different, ids) if data is None]
        if fresh:
            if len(self.known) + len(fresh) > KNOWN_WORDS:
                self.known = {word: data for word, data in zip(different, ids) if data is not None}
            self.learn(fresh)
            ids = [self.known[word] if data is None else data for word, data in zip(different, ids)]
        width = self.kind.itemsize
        counts = np.fromiter(map(len, ids), np.int64, len(ids)) // width
        word = found.indices.to_numpy()
        taken = counts[word]
        ends = np.cumsum(taken)
        places = np.repeat((np.cumsum(counts) - counts)[word] - (ends - taken), taken)
        places += np.arange(len(places))
        data = np.frombuffer(b"".join(ids), self.kind)[places].tobytes()
        bounds = (np.append(0, ends)[words.offsets.to_numpy()] * width).tolist()
        end = np.array([end_id], self.kind).tobytes()
        return [data[begin:to] + end for begin, to in zip(bounds, bounds[1:])]


@functools.lru_cache(maxsize=1)
def word_encoder(tokenizer: str) -> WordEncoder:
    """The encoder of this process; the tasks that follow each other in it share the known words."""
    return WordEncoder(tokenizer)


def write_records(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int) -> DataFrame:
    """Write the token ids of each text of ``docs(doc_id, text)`` to record files in ``folder``.

    Returns the index of :data:`INDEX`: ``part`` orders the files, and
    ``before`` counts the token ids before the record in its file.  The files
    hold the documents in ascending order of ``doc_id``.  Each attempt of a task
    writes a file of its own and only the index names the valid ones, so save
    the index and read records through it alone.

    A null text counts as empty; every document ends with ``end_id``.  The
    tokenizer must not join characters across spaces or line feeds.  Rows with
    equal ids follow each other in any order.
    """
    ship_package(docs.sparkSession)
    with open(tokenizer_file, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on every core already
        encoder, part = word_encoder(shared.value), TaskContext.get().partitionId()
        name, offset, before, out = f"part-{part:06d}-{uuid.uuid4().hex}.records", 0, 0, None
        store, path = fs.FileSystem.from_uri(folder)
        for batch in slices(batches, "text", ENCODED_BYTES):
            if out is None:
                store.create_dir(path, recursive=True)
                out = store.open_output_stream(f"{path}/{name}")
            rows = []
            for doc, ids in zip(batch.column("doc_id").to_pylist(), encoder.encode(batch.column("text"), end_id)):
                width = encoder.kind.itemsize
                record = frame(struct.pack("<qB", doc, width) + ids)
                out.write(record)
                rows.append((f"{folder}/{name}", part, offset, len(record), doc, len(ids) // width, before))
                offset, before = offset + len(record), before + len(ids) // width
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, t) for x, t in zip(zip(*rows), (pa.string(), pa.int32(), *[pa.int64()] * 5))],
                ["file", "part", "offset", "length", "doc_id", "n_tokens", "before"])
        if out is not None:
            out.close()

    ordered = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null")
    return ordered.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(run, INDEX)


def with_starts(index: DataFrame) -> DataFrame:
    """Add ``start``: the token ids in all records before, over all files."""
    files = index.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # a row for each file
    files = files.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("earlier"))
    return index.join(files, "part").withColumn("start", F.col("earlier") + F.col("before")).drop("earlier")


def read_records(index: DataFrame) -> DataFrame:
    """Read the records that ``index(file, offset, length, ...)`` names, in its order.

    Adds ``ids``, the token ids as little-endian unsigned 32-bit integers, to
    each row.  Neighbours in a file are read together, and every checksum is
    verified.
    """
    ship_package(index.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened, name = None, None
        for batch in batches:
            rows = list(zip(*(batch.column(c).to_pylist() for c in ("file", "offset", "length"))))
            at = 0
            while at < len(rows):
                file, first, length = rows[at]
                end, to = first + length, at + 1
                while to < len(rows) and rows[to][:2] == (file, end) and end + rows[to][2] - first <= READ_BYTES:
                    end, to = end + rows[to][2], to + 1
                if file != name:
                    store, path = fs.FileSystem.from_uri(file)
                    opened, name = store.open_input_file(path), file
                data, ids = opened.read_at(end - first, first), []
                for _, offset, length in rows[at:to]:
                    payload = unframe(data[offset - first:offset - first + length])
                    ids.append(np.frombuffer(payload, f"<u{payload[NAME_BYTES - 1]}", offset=NAME_BYTES).astype("<u4").tobytes())
                part = batch.slice(at, to - at)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(ids, pa.binary())], [*part.schema.names, "ids"])
                at = to

    index = index.drop("ids")
    return index.mapInArrow(run, f"{', '.join(f'`{n}` {t}' for n, t in index.dtypes)}, ids binary")


def token_digests(index: DataFrame) -> DataFrame:
    """``(doc_id, start, n_tokens, ids_crc32)`` of each record, from the files."""
    read = read_records(with_starts(index))
    return read.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                       F.crc32("ids").alias("ids_crc32"))
