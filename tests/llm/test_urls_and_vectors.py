"""The url filter and the vector search against plain versions."""

from __future__ import annotations

import math
import os
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from pageflow.llm import vector_search
from pageflow.llm.url_filter import RULES, judge_urls, judged_pages, path_templates
from pageflow.llm.vector_search import copies_to_visitors, nearest_embeddings, query_parts, top_inner_products


def judged(url):
    if url is None or "://" not in url:
        return "", "", None, None
    rest = url.split("://", 1)[1]
    end = min([i for i, c in enumerate(rest) if c in "/?#"], default=len(rest))
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in rest[:end])
    path = rest[end:].split("?")[0].split("#")[0]
    fits = [r for r in RULES if (host == r[0] or host.endswith("." + r[0])) and path.startswith(r[1])]
    best = max(fits, key=lambda r: len(r[0] + r[1]), default=None)
    return host, path, best and best[0] + best[1], best and best[2]


def test_rules_and_odd_urls(spark):
    urls = ["http://A.Example.COM/en/1?x://y", "http://www.example.com/en/2", "x://com", "http://com/a#b",
            "http://notexample.com/en/", "http://a.net/es/1", "http://a.net/es", "no scheme", "", None, "://",
            "http://É.net/fr/é\n?q", "http://a.net?/es/1", "http://a.net/es/1"]
    df = spark.createDataFrame([(i, u, "x", "y") for i, u in enumerate(urls)],
                               "page_id long, url string, host string, template string")
    got = {r["page_id"]: r for r in judge_urls(df).collect()}
    assert len(got) == len(urls)
    for i, u in enumerate(urls):
        host, path, rule, verdict = judged(u)
        assert (got[i]["host"], got[i]["path"], got[i]["rule"]) == (host, path, rule)
        assert got[i]["verdict"] == (verdict or "allow")
    assert judge_urls(df.limit(0)).count() == 0


def test_learned_templates(spark):
    rules = [("a.org", f"/spam/{i}", "block") for i in range(1, 5)] + [("a.org", "/news", "allow")]
    urls = [f"http://a.org/spam/{i}{k}" for i in range(1, 6) for k in range(9)]
    urls += [f"http://a.org/{part}/{i}" for part in ("news", "about") for i in range(40)]
    df = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    out = {urls[r["page_id"]]: r["verdict"] for r in judge_urls(df, rules=rules).collect()}
    assert out["http://a.org/spam/50"] == "block"  # no rule, but its template is impure
    assert out["http://a.org/about/1"] == out["http://a.org/news/1"] == "allow"


def test_many_segments_do_not_spread_a_verdict(spark):
    parts = ["es", "fr", "en", *(f"{a}{b}" for a in "pqrstuvw" for b in "abcdefgh")]
    urls = [f"http://a.net/{part}/{i}" for part in parts for i in range(6 if part == "en" else 3)]
    urls += [f"http://b.net/{part}/{i}" for part in (*parts[:9], "2024") for i in range(3)]
    # Names under one segment: one is blocked on c.org, and all but a few on d.org.
    names = [a + b for a in "abcdefghij" for b in "klmnopq"]
    urls += [f"http://{host}.org/user/{name}" for host in "cd" for name in names for _ in range(9)]
    rules = [*RULES, ("c.org", "/user/ak", "block"), *(("d.org", f"/user/{a}", "block") for a in "abcdefghi")]
    df = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    out = {urls[r["page_id"]]: r["verdict"] for r in judge_urls(df, rules=rules).collect()}
    blocked = {u for u, verdict in out.items() if verdict == "block"}
    assert blocked == {u for u in urls if "/es/" in u or "/fr/" in u or u.endswith("c.org/user/ak") or "d.org" in u}


def test_variable_segments_share_what_lies_below(spark):
    names = [a + b for a in "abcdefghij" for b in "klmnopq"]
    urls = [f"http://a.org/user/{name}/{page}" for name in ("anna", "bob", *names) for page in ("posts", "about/me")]
    df = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    out = {urls[r["page_id"]]: r["template"] for r in judge_urls(df, rules=[]).collect()}
    assert out["http://a.org/user/anna/posts"] == out["http://a.org/user/bob/posts"] == "/user/*/posts"
    assert set(out.values()) == {"/user/*/posts", "/user/*/about/me"}


def plain_templates(rows, most, similar, levels):
    """The same tree, built place by place from the root."""
    template = {}

    def grow(node, paths, level):
        parts = defaultdict(list)
        for path, general, blocked in paths:
            if len(path) > level:
                parts[path[level]].append((path, general, blocked))
            else:
                template[general] = node
        counts = {s: (len(p), sum(b is not None for *_, b in p), sum(b or 0 for *_, b in p)) for s, p in parts.items()}
        urls, n, k = (sum(c) for c in zip(*counts.values())) if counts else (0, 0, 0)
        labelled = sum(c[1] > 0 for c in counts.values())
        below = defaultdict(list)
        for segment, (u, own_n, own_k) in counts.items():
            usual = (k + 1) / (n + 2)
            alike = own_n > 0 and abs(own_k / own_n - k / n) <= similar * math.sqrt(usual * (1 - usual) / own_n)
            follows = own_n == 0 and (labelled == 0 or labelled * 2 > len(counts))
            rare = len(counts) > most and u * most < urls
            below["?" if alike or rare and follows else segment] += parts[segment]
        for segment, inside in below.items():
            grow(f"{node}/{segment}", inside, level + 1)

    grow("", [(general.split("/", levels), general, blocked) for general, blocked in rows], 1)
    return template


@pytest.mark.parametrize("levels", [2, 8])
def test_templates_equal_a_plain_tree(spark, levels):
    rng = random.Random(levels)
    rows = [("/" + "/".join(rng.choice("abcdefgh#"[:rng.choice((3, 9))]) for _ in range(rng.randrange(5))),
             rng.choice((None, None, 0, 1, 1))) for _ in range(600)]
    rows += [("/a//b/", 1), ("/a//b", None), ("/" * 12, 0)]
    df = spark.createDataFrame([("h", *r) for r in rows], "host string, general string, blocked int")
    got = {r["general"]: r for r in path_templates(df, most_segments=4, levels=levels).collect()}
    want = plain_templates(rows, 4, 2.0, levels)
    assert {g: r["template"] for g, r in got.items()} == {g: t.translate({35: "*", 63: "*"}) for g, t in want.items()}
    for general, row in got.items():
        same = [b for g, b in rows if want[g] == want[general] and b is not None]
        assert (row["labelled"], row["blocked"]) == (len(same), sum(same))


def test_pages_table(spark, data_root):
    folder = os.path.join(data_root, "odd")
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url").collect()
    got = sorted((tuple(r)[:4] for r in judged_pages(spark, folder).collect()), key=str)
    assert got == sorted(((i, *judged(u)[:3]) for i, u in pages), key=str)


def plain_top(rows, is_query, k=10):
    good = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows
            if i is not None and v and all(x is not None and math.isfinite(x) for x in v)]
    width = max((len(v) for _, v in good), default=0)
    m = np.array([v + [0] * (width - len(v)) for _, v in good], dtype=object).reshape(len(good), width)
    out = []
    for a, (i, _) in enumerate(good):
        if is_query(i):
            scores = m @ m[a]
            best = sorted((-scores[b], j) for b, (j, _) in enumerate(good) if b != a)[:k]
            out += [(i, r, j, -s) for r, (s, j) in enumerate(best, 1)]
    return sorted(out)


@pytest.mark.parametrize("block_rows", [7, 8192])
def test_top_products(spark, monkeypatch, block_rows):
    monkeypatch.setattr(vector_search, "BLOCK_ROWS", block_rows)
    monkeypatch.setattr(vector_search, "BLOCK_QUERIES", block_rows)
    monkeypatch.setattr(vector_search, "PIVOTS", 9)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(6, 5)) * 4
    rows = [(i, (centres[i % 6] + rng.normal(size=5) * 0.1).tolist()) for i in range(200)]
    rows += [(300 + i, [1.0, 2.0, 0.5, 0.0, -1.0]) for i in range(40)] + [(5, rows[5][1]), (5, rows[5][1])]
    rows += [(400, None), (401, []), (402, [None, 1.0]), (403, [float("nan")]), (404, [float("inf")]),
             (405, [2.0]), (None, [1.0] * 5), (410, [3e9, -3e9])]
    df = spark.createDataFrame([(i, v, 0, 0) for i, v in rows], "vec_id long, embedding array<double>, row int, id int")
    got = sorted(map(tuple, top_inner_products(df, F.col("id") % 5 == 0).collect()))
    assert got == plain_top(rows, lambda i: i % 5 == 0)
    assert top_inner_products(df.limit(0), F.col("id") % 5 == 0).count() == 0
    assert top_inner_products(df.limit(3), F.col("id") == 0).count() == 2


def test_vectors_are_copied_only_to_queries_that_visit_them(spark):
    data = spark.range(60).selectExpr("id as row", "id % 3 as cell", "id % 2 as block")
    visits = [(0, 0, 0), (0, 0, 0), (0, 1, 0), (1, 0, 0), (1, 0, 7)]  # cell, block and part of the queries
    asked = spark.createDataFrame(visits, "cell long, block long, part long")
    got = sorted((r["row"], r["part"]) for r in copies_to_visitors(data, asked).collect())
    assert got == sorted((i, part) for i in range(60) for cell, block, part in set(visits)
                         if (i % 3, i % 2) == (cell, block))


def test_queries_of_near_cells_share_parts(monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK_QUERIES", 10)
    first, parts = query_parts([5, 25, 4, 0], np.array([[0.0], [9.0], [1.0], [20.0]]))
    assert (first.tolist(), parts.tolist()) == ([0, 0, 0, 3], [1, 4, 1, 1])
    assert [len(x) for x in query_parts([], np.zeros((0, 2)))] == [0, 0]


def test_embeddings_table(spark, data_root):
    folder = os.path.join(data_root, "odd")
    rows = [tuple(r) for r in spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding").collect()]
    assert sorted(map(tuple, nearest_embeddings(spark, folder).collect())) == plain_top(rows, lambda i: i % 100 == 0)
