"""Secrets in texts: a keyword automaton finds the places, anchored patterns and checksums decide.

One Aho-Corasick pass over each whole text finds the keywords of every kind.
A kind's pattern is then tried only where its keyword stands.  Formats that
embed a checksum or an encoded header count only if that is valid.  Long
hexadecimal numbers have no keyword and are found by a scan of their own.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
import string
import zlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, types as T

from martlake.llm.batches import slices
from martlake.session import ship_package

BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
HEX = re.compile(r"[0-9a-f]{16,}")


def has_crc(token: str) -> bool:
    """Whether the last six characters are the base-62 CRC-32 of what stands between the prefix and them."""
    body, given = token[token.index("_") + 1:-6], token[-6:]
    value, digits = zlib.crc32(body.encode()), ""
    while value:
        value, digit = divmod(value, 62)
        digits = BASE62[digit] + digits
    return digits.rjust(6, "0") == given


def has_header(token: str) -> bool:
    """Whether the first part of a signed web token is an encoded JSON object that names an algorithm."""
    part = token.split(".")[0]
    try:
        header = json.loads(base64.urlsafe_b64decode(part + "=" * (-len(part) % 4)))
    except (binascii.Error, ValueError, RecursionError):
        return False
    return isinstance(header, dict) and "alg" in header


class Kind(NamedTuple):
    """keywords: in lower case; pattern: anchored at the keyword; valid: decides about a match.

    Where the pattern fails, it fails at every later keyword in the same run of
    ``run`` too, if that is given.
    """

    name: str
    keywords: tuple[str, ...]
    pattern: re.Pattern
    valid: Callable[[re.Match], bool]
    run: re.Pattern | None = None


ASSIGNED = r"""(?:(?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""

#: In this order where two spans begin at the same place.  ``hex`` stands third, see HEX.
KINDS = (
    Kind("assign", ("password", "passwd", "secret", "token", "apikey", "api_key"), re.compile(ASSIGNED, re.ASCII),
         lambda m: len(m[1]) >= 12),
    Kind("access", ("akia",), re.compile(r"AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 18),
    Kind("forge", ("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_"),
         re.compile(r"(?:gh[pousr]|npm)_[A-Za-z0-9]{36}(?![A-Za-z0-9])"), lambda m: has_crc(m[0])),
    Kind("webtoken", ("eyj",), re.compile(r"eyJ[A-Za-z0-9_-]++\.[A-Za-z0-9_-]++\.[A-Za-z0-9_-]+"),
         lambda m: has_header(m[0]), re.compile(r"[A-Za-z0-9_-]+")),
    Kind("private", ("-----begin ",),
         re.compile(r"-----BEGIN ([A-Z ]*)PRIVATE KEY-----[A-Za-z0-9+/=\s]+-----END \1PRIVATE KEY-----"),
         lambda m: True),
)
BASE = ("assign", "access", "hex")
RANK = {name: i for i, name in enumerate((*BASE, *(k.name for k in KINDS[2:])))}


def automaton() -> ahocorasick.Automaton:
    words = ahocorasick.Automaton()
    for i, kind in enumerate(KINDS):
        for word in kind.keywords:
            words.add_word(word, (i, len(word)))
    words.make_automaton()
    return words


def find_secrets(text: str, words: ahocorasick.Automaton) -> list[tuple[int, int, str]]:
    """``(start, end, kind)`` of all secrets, by start and then by kind; matches of one kind do not overlap."""
    lower = text.lower()
    if len(lower) != len(text):  # one capital letter becomes two characters
        lower = text.replace("İ", "i").lower()
    found = [(m.start(), m.end(), "hex") for m in HEX.finditer(text)]
    free = [0] * len(KINDS)
    for last, (i, length) in words.iter(lower):
        start = last + 1 - length
        if start < free[i]:
            continue
        if m := KINDS[i].pattern.match(text, start):
            free[i] = m.end()
            if KINDS[i].valid(m):
                found.append((start, m.end(), KINDS[i].name))
        elif KINDS[i].run and (m := KINDS[i].run.match(text, start)):
            free[i] = m.end()
    return sorted(found, key=lambda x: (x[0], RANK[x[2]], x[1]))


def _spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    words = automaton()
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())]))
    for part in slices(batches, "text"):
        found = [[dict(zip(("start", "end", "kind"), x)) for x in find_secrets(t or "", words)]
                 for t in part.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays([*part.columns, pa.array(found, kind)], [*part.schema.names, "secrets"])


def with_secrets(docs: DataFrame) -> DataFrame:
    """Add ``secrets``, an array of ``(start, end, kind)``, to each row of ``docs(text, ...)``.

    Positions count characters; ``end`` is the first one after the secret.
    Kinds: ``assign`` (a value given to a name like password or token),
    ``access`` (cloud access key ids), ``hex`` (16 or more hexadecimal digits),
    ``forge`` (code-hosting and package tokens with a valid checksum),
    ``webtoken`` (signed web tokens with a readable header) and ``private``
    (private key blocks).  A null text has none.  A column already called
    ``secrets`` is replaced.
    """
    ship_package(docs.sparkSession)
    docs = docs.drop("secrets")
    span = T.StructType().add("start", T.LongType()).add("end", T.LongType()).add("kind", T.StringType())
    return docs.mapInArrow(_spans, T.StructType([*docs.schema, T.StructField("secrets", T.ArrayType(span))]))


def redact(text: str, words: ahocorasick.Automaton, mark: str) -> str:
    parts, at = [], 0
    for start, end, _ in find_secrets(text, words):
        if start >= at:
            parts += [text[at:start], mark]
        at = max(at, end)
    return "".join(parts) + text[at:]


def redacted(docs: DataFrame, mark: str = "[secret]") -> DataFrame:
    """The same rows with each secret in ``text`` replaced by ``mark``; overlapping ones become one mark."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = automaton()
        for part in slices(batches, "text"):
            texts = [t and redact(t, words, mark) for t in part.column("text").to_pylist()]
            at = part.schema.get_field_index("text")
            yield part.set_column(at, "text", pa.array(texts, pa.string()))

    return docs.mapInArrow(run, docs.schema)
