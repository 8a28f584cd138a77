"""Web archives and main-text extraction on small made-up pages."""

from __future__ import annotations

import base64
import hashlib
import random
import time

import pandas as pd
from pyspark.sql import functions as F

from tabflow.llm import html_text, warc
from tabflow.llm.labelled_pages import LABELLED_PAGES


def test_archives_round_trip_in_order(spark, tmp_path):
    tricky = "<p>é</p>\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n"
    pages = [(1, "http://b.example/x", "same"), (5, "http://b.example/x", "same"), (2, None, None), (3, "http://a.example/q?x=1\n2", tricky),
             (4, "http://b.example/", ""), (7, "http://a.example/", "z" * 200_000)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    warc.write_archives(df, str(tmp_path / "w"), record_id="page_id", url="url", payload="html", captured_at=F.timestamp_seconds("page_id"))
    got = warc.capture_index(spark, str(tmp_path / "w")).collect()
    digest = lambda t: base64.b32encode(hashlib.sha1((t or "").encode()).digest()).decode()
    refers = {1: 5, 2: 4}
    assert {r.record_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in got} == {
        i: (len((t or "").encode()), digest(t), "revisit" if i in refers else "response", refers.get(i)) for i, _, t in pages}
    keys = [(r.url_key, r.captured_at, r.record_id) for r in got]
    assert keys == sorted(keys)
    warc.write_archives(df.limit(0), str(tmp_path / "none"), record_id="page_id", url="url", payload="html", captured_at=F.timestamp_seconds("page_id"))
    assert warc.capture_index(spark, str(tmp_path / "none")).count() == 0


def test_loser_tree_merges_any_number_of_runs():
    rng = random.Random(4)
    for n in range(9):
        runs = [sorted((rng.randrange(20), k) for _ in range(rng.randrange(8))) for k in range(n)]
        assert list(warc.merge_runs(runs)) == sorted(sum(runs, []))


def test_a_range_is_handed_on_in_parts(monkeypatch):
    monkeypatch.setattr(warc, "ROWS_PER_BATCH", 4)
    captures = [(f"org,site{k % 3})/", pd.Timestamp(2024, 1, 1 + k % 5), k, "u", "response", k if k % 2 else None, 1, "d", "a", k) for k in range(11)]
    runs = [warc._frame(sorted(captures[at::3], key=lambda c: c[:3])) for at in range(3)]
    parts = list(warc._merged_range(iter(runs)))
    assert [len(part) for part in parts] == [4, 4, 3] and list(warc._merged_range(iter(()))) == []
    assert [k for part in parts for k in part["record_id"]] == [c[2] for c in sorted(captures, key=lambda c: c[:3])]


def test_main_text_of_unseen_pages(spark):
    page = """<html><head><title>T</title></head><body><header><h1>My Site</h1></header><nav><ul><li><a href=x>Home</a></li></ul></nav>
    <article><h1>Frogs &amp; toads</h1><p>Frogs live <b>near</b>
    water.<p>Short.</p><script>var t="</p>";</script></article><div class="sidebar"><p>Latest posts and other things to read on this site.</p></div>
    <section class="comments"><h2>Comments</h2><p>I like frogs a lot, thanks for this article about them.</p></section><footer>Copyright</footer>"""
    df = spark.createDataFrame([(page,), (None,), ("",), (page[:-300],)], "html string")
    texts = [r[0] for r in df.select(html_text.extract_text(F.col("html"))).collect()]
    assert texts[:3] == ["Frogs & toads Frogs live near water. Short.", "", ""]
    assert texts[3].startswith("Frogs & toads")


def test_messages_give_the_exact_marginals():
    model = html_text.train(LABELLED_PAGES)
    nodes, pieces = html_text.page_tree('<div class="ad"><p>Buy now</p></div><article><p>Some text</p><ul><li>one</li></ul></article>')
    total, main = 0.0, [0.0] * len(nodes)
    signs = html_text._signs(nodes, pieces)
    for states in range(2 ** len(nodes)):
        y = [states >> k & 1 for k in range(len(nodes))]
        weight = 1.0
        for k, node in enumerate(nodes):
            for sign in signs[k]:
                weight *= model.signs.get(sign, 1.0) if y[k] else 1.0
            weight *= model.chances(nodes, k)[y[node.parent]][y[k]] if node.parent >= 0 else 1.0
        total += weight
        main = [m + weight * s for m, s in zip(main, y)]
    assert all(abs(m / total - b) < 1e-9 for m, b in zip(main, html_text.marginals(model, nodes, pieces)))


PARAGRAPHS = ("<p>Rivers carry sand to the sea, and the sea brings some of it back every winter.</p><p>It never ends.</p>"
              "<p>On some beaches the sand is dredged and pumped back each spring, which costs more than it saves.</p>")
MENU = "<a href='/'>Home</a> <a href='/all'>All texts</a>"
SHAPES = {
    "a plain block beside a menu": f"<body><nav>{MENU}</nav><div>{{}}</div></body>",
    "paragraphs right in the body": "<body>{}</body>",
    "a list of links before paragraphs": f"<body><ul><li>{MENU}</li></ul>{{}}<p><a href='/next'>Next page</a></p></body>",
    "class names that tell of the page": f"<div class='menu'>{MENU}</div><article class='post comments-open ad-free'>{{}}</article><footer>End</footer>",
    "two columns": f"<body class='no-sidebar'><div id='wrap'><div class='topnav'>{MENU}</div><div class='row'><div class='left'>{{}}</div>"
                   "<div class='sidebar'><p>Subscribe to our weekly letter for more stories like this one.</p></div></div></div></body>",
    "no markup around it": "{}",
}


def test_articles_in_pages_of_many_shapes():
    model = html_text.train(LABELLED_PAGES)
    text = html_text.main_text(f"<article>{PARAGRAPHS}</article>", model)
    assert text.startswith("Rivers carry") and text.endswith("than it saves.")
    assert {shape: html_text.main_text(page.format(PARAGRAPHS), model) for shape, page in SHAPES.items()} == dict.fromkeys(SHAPES, text)


def test_training_pages_give_their_own_text():
    model = html_text.train(LABELLED_PAGES)
    right = n = 0
    for page in dict.fromkeys(LABELLED_PAGES):
        nodes, pieces = html_text.page_tree(page)
        labels: list[bool] = []
        for node in nodes:
            labels.append(node.label if node.label is not None else node.parent >= 0 and labels[node.parent])
        belief = html_text.marginals(model, nodes, pieces)
        right += sum((belief[piece.node] > 0.5) == labels[piece.node] for piece in pieces)
        n += len(pieces)
        assert html_text.main_text(page, model)
    assert right >= 0.99 * n


def test_long_broken_pages_take_no_longer():
    model = html_text.PageModel({}, ((0.5, 0.5),) * 2, ((0.5, 0.5),) * 2)
    start = time.monotonic()
    for broken in ('<a href="', '<a b="c" ', '<p title=">', "</script", "<p class='a\">", "<", '="', "<div>"):
        html_text.main_text(broken * (1_000_000 // len(broken)) + "</p>" * 10_000, model)
    assert time.monotonic() - start < 30
