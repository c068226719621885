"""Main text of made-up pages, and the corpus pipeline's stages."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline
from pageflow.llm import quality
from pageflow.llm.exact_dedup import exact_duplicates
from pageflow.llm.main_text import main_texts, page_texts
from pageflow.llm.near_dedup import near_duplicates

PAGE = """<html><head><title>T</title><style>p{}</style><script>var x = "</p>";</script></head><body>
<header>Site</header><nav><ul><li><a href="/">Home</a></li></ul></nav><div class="cookie-notice">We use cookies</div>
<div class="content"><h1>A  title</h1><p>First &amp; <b>bold</b><br>text &lt;here&gt;.<p>Second one.</p>
<div class="ad">Buy now</div><form>Name <input></form></div><aside>Other stories that are long enough to mislead
anybody who only counts the characters of a container</aside><div id="comments"><p>Nice article!</p></div>
<footer>&copy; us</footer></body></html>"""
TEXT = "A title\n\nFirst & bold text <here>.\n\nSecond one."


def test_parts_around_the_article_go(spark):
    rows = [(1, "http://a.org/1", PAGE), (1, "http://a.org/1", PAGE), (2, "http://a.org/2", PAGE[:PAGE.index("<aside")]),
            (3, None, PAGE), (None, "http://b.org/", ""), (5, "http://b.org/", None), (6, "http://c.org/", "<p>only"),
            (7, "http://c.org/", "<div cla"), (8, "http://d.org/", "<article>" + "word " * 50_000)]
    df = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, text string")
    got = main_texts(df).collect()
    assert sorted(((r["page_id"], r["text"]) for r in got), key=str) == sorted(
        [(1, TEXT), (1, TEXT), (2, TEXT), (3, TEXT), (None, ""), (5, ""), (6, "only"), (7, ""),
         (8, ("word " * 50_000).strip())], key=str)
    assert all(r["n_chars"] == len(r["text"]) for r in got)
    assert main_texts(df.limit(0)).count() == 0


def test_host_decides_for_a_misleading_page(spark):
    usual = '<div class="box"><p>A short note.</p></div><div class="story s1"><p>' + "The story goes on. " * 20 + "</p></div>"
    odd = '<div class="box"><p>' + "A very long note for once. " * 30 + '</p></div><div class="story s2"><p>Brief.</p></div>'
    df = spark.createDataFrame([(i, "http://a.org/", usual if i else odd) for i in range(4)],
                               "page_id long, url string, html string")
    assert {r["page_id"]: r["text"] for r in main_texts(df).collect()}[0] == "Brief."


@pytest.mark.parametrize("start, end", [("<article>", "</article>"), ("<main>", "</main>"),
                                        ('<div class="post">', "</div>")])
def test_title_lead_and_nested_parts_stay(spark, start, end):
    long = "The story goes on. " * 20
    page = (f'<body>{start}<h1>Title</h1><p>The lead.</p><section class="first"><p>{long}</p></section>'
            f'<section class="second"><div class="text"><p>{long * 2}</p></div></section>{end}'
            f'<div class="more"><a href="/2">Another story that is linked here</a></div></body>')
    df = spark.createDataFrame([(i, "http://a.org/", page) for i in range(2)], "page_id long, url string, html string")
    whole = "\n\n".join(["Title", "The lead.", long.strip(), (long * 2).strip()])
    assert [r["text"] for r in main_texts(df).collect()] == [whole] * 2


def test_wrappers_named_after_other_parts_stay(spark):
    long = "The story goes on. " * 20
    rest = ('<div class="sidebar"><p>Other things to read today.</p></div>'
            '<div id="comments"><div class="comment"><p>' + "I do not agree. " * 90 + "</p></div></div>")
    pages = [f'<body><div class="layout has-sidebar"><article><h1>Title</h1><p>{long}</p></article>{rest}</div></body>',
             f'<body><div class="page has-sidebar"><div class="post with-comments"><h1>Title</h1><p>{long * 5}</p></div>'
             f'{rest}</div></body>',
             f'<body><article><h1>Title</h1><div class="text widget"><p>{long * 5}</p></div></article>{rest}</body>',
             f'<body><article><p>Brief.</p></article><div class="ad">Buy this and that now</div>{rest}</body>']
    df = spark.createDataFrame([(i, f"http://{i}.org/", page) for i, page in enumerate(pages)],
                               "page_id long, url string, html string")
    got = {r["page_id"]: r["text"] for r in main_texts(df).collect()}
    assert got == {0: f"Title\n\n{long.strip()}", 1: f"Title\n\n{(long * 5).strip()}",
                   2: f"Title\n\n{(long * 5).strip()}", 3: "Brief."}


def test_pages_table(spark, data_root):
    folder = os.path.join(data_root, "odd")
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    rows = page_texts(spark, folder).collect()
    assert len(rows) == pages.count() and sum(bool(r["text"]) for r in rows) > 200


def test_rejected_texts_leave_the_corpus(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    docs, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    scores = quality.with_quality(docs, quality.train(docs, labels), keep=["doc_id"]).collect()
    kept = corpus_pipeline.keep_good_texts(spark, docs, folder).select("doc_id").collect()
    assert sorted(r["doc_id"] for r in kept) == sorted(r["doc_id"] for r in scores if r["score"] >= 0.7)


def test_each_stage_takes_effect(spark, data_root):
    folder = os.path.join(data_root, "odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    work, columns, counts = corpus_pipeline.Workspace(spark, "stages"), docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        docs = work.store(stage(spark, docs, folder))
        counts.append(docs.count())
        if name == "exact dedup":
            assert exact_duplicates(docs).where("not kept").count() == 0
        if name == "near dedup":
            assert near_duplicates(docs).where("not kept").count() == 0
        assert docs.columns == columns or name == "packing"
    assert counts[0] > counts[1] > counts[2] > counts[3] == counts[4] <= counts[5]
    assert docs.where("offset + length > 4096").count() == 0
