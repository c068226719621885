"""Near duplicates against comparing every pair."""

from __future__ import annotations

import os
import random
import re
from collections import defaultdict

import numpy as np
import pytest

from pageflow.llm import near_dedup
from pageflow.llm.near_dedup import near_duplicates, similar_documents, similar_groups


def shingles(text, words):
    w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not w:
        return frozenset()
    return frozenset(tuple(w[i:i + words]) for i in range(max(1, len(w) - words + 1)))


def components(sets, percent):
    parent = list(range(len(sets)))

    def find(i):
        while parent[i] != i:
            i = parent[i]
        return i

    where = defaultdict(list)
    for i, s in enumerate(sets):
        seen = set()
        for g in s:
            for j in where[g]:
                if j not in seen:
                    seen.add(j)
                    both = len(s & sets[j])
                    if 100 * both >= percent * (len(s) + len(sets[j]) - both):
                        parent[find(i)] = find(j)
            where[g].append(i)
    return [find(i) for i in range(len(sets))]


def expected(rows, words, percent):
    sets = [shingles(t, words) for _, t in rows]
    root = components(sets, percent)
    least = {}
    for (i, _), r in zip(rows, root):
        if i is not None:
            least[r] = min(i, least.get(r, i))
    return sorted(((i, len(s), least.get(r)) for (i, _), s, r in zip(rows, sets, root)), key=str)


def family(rng, base, copies, change):
    return [" ".join(w if rng.random() > change else f"w{rng.random():.6f}" for w in base) for _ in range(copies)]


def test_prefix_tree_finds_all_groups():
    rng = np.random.default_rng(3)
    for percent in (50, 80, 85):
        base = [rng.choice(400, 40, replace=False) for _ in range(6)]
        sets = []
        for _ in range(150):
            s = base[rng.integers(6)].copy()
            k = rng.integers(0, 9)
            s[:k] = rng.integers(400, 900, k)
            sets.append(np.unique(s[:rng.integers(30, 41)]).astype(np.uint64))
        got, want = similar_groups(sets, percent), components([frozenset(s.tolist()) for s in sets], percent)
        assert len(set(zip(got, want))) == len(set(got)) == len(set(want))


@pytest.mark.parametrize("task_grams", [300, 2_000_000])
def test_families_and_odd_rows(spark, monkeypatch, task_grams):
    monkeypatch.setattr(near_dedup, "TASK_GRAMS", task_grams)
    rng = random.Random(5)
    word = [f"v{i}" for i in range(300)]
    passage = [rng.choice(word) for _ in range(60)]
    texts = []
    for _ in range(12):
        base = [rng.choice(word) for _ in range(rng.choice([12, 60, 200]))] + passage
        texts += family(rng, base, rng.choice([1, 3, 15]), rng.choice([0, 0.01, 0.03]))
    texts += ["a b", "A  b", "a b c", "x", None, "", " \n", None, texts[0], texts[0].upper()]
    rows = [(i * 7 % 1009, t) for i, t in enumerate(texts)] + [(None, texts[1]), (None, "alone"), (3, "a b")]
    df = spark.createDataFrame([(i, t, 0, 0) for i, t in rows], "doc_id long, text string, row int, root int")
    got = near_duplicates(df.repartition(4), words=4, percent=85).collect()
    assert sorted((tuple(r)[:3] for r in got), key=str) == expected(rows, 4, 85)
    assert sum(r["kept"] for r in got) == len(set(components([shingles(t, 4) for _, t in rows], 85)))
    assert near_duplicates(df.limit(0)).count() == 0


def test_documents_table(spark, data_root):
    folder = os.path.join(data_root, "odd")
    rows = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]
    got = sorted(map(tuple, similar_documents(spark, folder).collect()), key=str)
    assert got == expected(rows, 4, 85)
