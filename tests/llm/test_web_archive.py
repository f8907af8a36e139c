"""Round trips of small made-up pages through archive files."""

import base64
import gzip
import hashlib
import random

from martlake.llm.web_archive import CHUNK_BYTES, archived_pages, read_archive, write_archive
from martlake.session import saved


def test_pages_come_back_in_chunks(make, tmp_path):
    rng = random.Random(11)
    texts = [None, "", "é\r\n\r\nx", "same", "same", "x" * CHUNK_BYTES, "".join(rng.choices("abcdé<>\n", k=2_600_000))]
    texts += [f"page {rng.randrange(40)}" for _ in range(100)]
    order = rng.sample(range(-5, 1000), len(texts))
    rows = [(i, rng.choice([None, "http://a.example/ü?q=1 2\r\nX: y"]), t) for i, t in zip(order, texts)]
    pages = make([*rows, (None, None, "x")], "page_id long, url string, html string").selectExpr("*", "1 as digest")
    index = saved(write_archive(pages, f"file://{tmp_path}/pages"), "index")
    first = {}
    for i, _, t in sorted(rows):
        first.setdefault(t or "", i)
    digest = lambda t: base64.b32encode(hashlib.sha1(t.encode()).digest()).decode()
    assert {r.page_id: tuple(r[1:]) for r in archived_pages(index).collect()} == {
        i: (len((t or "").encode()), digest(t or ""), *(("response", None) if first[t or ""] == i else
                                                       ("revisit", first[t or ""]))) for i, _, t in rows}
    found = {}
    for r in sorted(read_archive(index).collect(), key=lambda r: r.chunk_no):
        assert len(r.data) <= CHUNK_BYTES
        found[r.record_id] = found.get(r.record_id, b"") + bytes(r.data)
        assert r.bytes_so_far == len(found[r.record_id])
    assert {i: found[f"urn:page:{i}"].decode() for t, i in first.items()} == {i: t for t, i in first.items()}
    for path in (tmp_path / "pages").glob("*.gz"):  # any reader of compressed files can open them
        assert gzip.decompress(path.read_bytes()).startswith(b"WARC/1.1\r\n")


def test_small_payloads_can_be_stored_each_time(make, tmp_path):
    pages = make([(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")], "page_id long, url string, html string")
    index = saved(write_archive(pages, f"file://{tmp_path}/small", min_revisit_bytes=3), "index")
    assert {r.page_id: r.refers_to for r in archived_pages(index).collect()} == {1: None, 2: None, 3: None, 4: 3}


def test_table_without_rows(make, tmp_path):
    index = saved(write_archive(make([], "page_id long, url string, html string"), f"file://{tmp_path}/none"), "index")
    assert archived_pages(index).collect() == []
