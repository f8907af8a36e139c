"""Visible text of small made-up pages."""

import time

import pytest

from martlake.llm.html_text import page_text, with_text

CASES = [
    ("", ""),
    ("a &amp; b", "a & b"),
    ("<p>one<p>two <b>bold</b>\n text<br>next</p>tail", "one\n\ntwo bold text\nnext\n\ntail"),
    ("<title>t</title><head><title>x</title></head><body>x<script>var a='</p>'</script><style>p{}</style>y", "xy"),
    ("<!doctype html><title>My page</title><p>Hello", "Hello"),
    ("<table><tr><td rowspan=2>a<td>b<tr><td>c<tr><td>d<td>e</table>", "a  b\n   c\nd  e"),
    ("<table><tr><td>a<td rowspan=2 colspan=2>b<td>c<tr><td>d<td>e</table>", "a  b    c\nd       e"),
    ("a<noframes>n</noframes><ruby>b<rp>(</rp></ruby> c<!-- never ends <p>d", "ab c"),
    ("<p style=visibility:hidden>a<b style=visibility:visible>b</b>c</p>", "b"),
    ("<style>.x, #y{color:red;display:none} @media print{p{display:none}} p.z{display:block} /* b{display:none} */"
     "</style><p class='a x'>1<p id=y>2<p class='x z'>3<b>4</b>", "34"),
    ("<div>a</div><div>b</div>", "a\nb"),
    ("<ul><li>a<li>b<ol start=3><li>c<li>d</ol><li>e</ul>", "- a\n- b\n  3. c\n  4. d\n- e"),
    ("<table><tr><th>name<th>n<tr><td>long name<td>1<tr><td>x<td>22</table>z",
     "name       n\nlong name  1\nx          22\n\nz"),
    ("<table><td colspan=2>a<td>b<tr><td>c<td>d<td>e</table>", "a     b\nc  d  e"),
    ("<table><tr><td><table><tr><td>in<td>ner</table><td>out</table>", "in  ner  out"),
    ("<pre>a\n  b\n\nc</pre>d", "a\n  b\n\nc\n\nd"),
    ('<p style="color:red; display: none">x</p><p hidden>y</p><i style="visibility:hidden">z</i>w', "w"),
    ("<details><summary>s</summary>inside</details><details open>seen</details>", "s\nseen"),
    ("<dl><dt>term<dd>meaning</dl>", "term\n  meaning"),
    ("</p></td>a<!-- no --></table><td>b</unknown>", "ab"),
    ("a <b", "a <b"),
    ("<div>" * 5000 + "deep" + "<table><tr><td>" * 50 + "x", "deep\n\nx"),
]


@pytest.mark.parametrize("html, text", CASES)
def test_layout(html, text):
    assert page_text(html) == text


def test_other_columns_stay(make):
    pages = make([(1, "u", "<p>x", "old"), (2, None, None, "old")], "page_id long, url string, html string, text string")
    assert sorted(tuple(r) for r in with_text(pages).collect()) == [(1, "u", "x"), (2, None, None)]
    assert with_text(pages.limit(0)).collect() == []


def test_a_head_ends_where_the_body_begins_without_tags():
    assert page_text("<html><head><title>t</title><h1>a</h1><p>b") == "a\n\nb"
    assert page_text("<head>\n<meta charset=utf-8><style>s</style>\n a <b>b</b>") == "a b"
    assert page_text("<head><noscript><p>n</p></noscript><title>t</title></head>a") == "a"


@pytest.mark.parametrize("unit", ["<div>", "<p><button>", "<b>", "<li>", "<table><td>", "</i><i>", "<ul><li>"])
def test_a_long_page_of_open_elements_takes_seconds(unit):
    started = time.process_time()
    assert page_text(unit * (400_000 // len(unit)) + "end").endswith("end")
    assert time.process_time() - started < 20
