"""Quality and language by held-out accuracy, and odd rows of both."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from pageflow.llm import language, quality


def crc(doc_id) -> int:
    return zlib.crc32(str(doc_id).encode())


def test_quality_of_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    got = quality.scored_documents(spark, folder)
    assert got.count() == spark.read.parquet(f"{folder}/documents.parquet").count()
    rows = got.join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").collect()
    assert all(r["held_out"] == (crc(r["doc_id"]) % 4 == 2) for r in rows)
    assert all(r["predicted"] == (r["score"] >= 0.7) for r in rows)
    held = [r for r in rows if r["held_out"]]
    assert np.mean([r["predicted"] == r["quality"] for r in held]) >= 0.95


def test_pair_sum_equals_the_pairs():
    rng = np.random.default_rng(1)
    x, v, w = rng.normal(size=(4, 6)), rng.normal(size=(6, 3)), rng.normal(size=6)
    machine = quality.FactorisationMachine(np.zeros(6), np.ones(6), 0.3, w, v)
    sums = [0.3 + r @ w + sum(r[i] * r[j] * (v[i] @ v[j]) for i in range(6) for j in range(i)) for r in x]
    assert np.allclose(machine.scores(x), 1 / (1 + np.exp(-np.array(sums))))


def test_quality_of_odd_rows(spark):
    docs = spark.createDataFrame(
        [(1, "some words here", 15, 7), (1, "some words here", 15, 7), (None, None, None, None), (3, "", -1, 0),
         (4, "x " * 60_000, 5, 0)], "doc_id long, text string, n_chars int, score int")
    labels = spark.createDataFrame([(1, 1), (4, 0), (None, 1), (3, None)], "doc_id long, quality int")
    for known in (labels, labels.limit(0)):
        out = quality.with_quality(docs, quality.train(docs, known)).collect()
        assert len(out) == 5 and all(0 <= r["score"] <= 1 for r in out)
    assert quality.with_quality(docs.limit(0), quality.train(docs.limit(0), labels)).count() == 0


def test_language_of_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    rows = language.document_languages(spark, folder).join(docs, "doc_id").where("held_out").collect()
    assert all(crc(r["doc_id"]) % 5 == 0 for r in rows)
    assert np.mean([r["lang"] == r["lang_pred"] for r in rows]) >= 0.97


@pytest.fixture(scope="module")
def model(spark):
    texts = {"en": "the cat and the dog went with them to the house on the hill where they were",
             "fr": "le chat et la souris sont dans une maison avec des fenêtres pour nous qui sommes",
             "ru": "кошка и собака пошли в дом на холме где они были вместе"}
    return language.train(spark.createDataFrame([(t, k) for k, t in texts.items()] + [(None, "en"), ("x", None)],
                                                "text string, lang string"))


def test_rare_languages_are_learned(spark, tmp_path, monkeypatch):
    docs = spark.range(60_000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 20_000 == 7, "rare").when(
        F.col("id") % 10 == 0, "some").when(F.col("id") % 10 > 1, "usual").alias("lang"))
    got = language.training_ids(docs.union(docs), 1_000)
    assert {r["lang"]: r["count"] for r in got.groupBy("lang").count().collect()} == {
        "rare": 3, "some": 1_000, "usual": 1_000}
    monkeypatch.setattr(language, "TRAINING_ROWS", 20)
    texts = {"en": "the cat and the dog went with them to the house on the hill", "ru": "кошка и собака пошли в дом"}
    rows = [(i, texts[lang], lang) for i in range(3_000) for lang in ["ru" if i % 500 == 9 else "en"]]
    spark.createDataFrame(rows, "doc_id long, text string, lang string").write.parquet(f"{tmp_path}/documents.parquet")
    found = language.document_languages(spark, str(tmp_path)).where("lang_pred = 'ru'").collect()
    assert sorted(r["doc_id"] for r in found) == list(range(9, 3_000, 500))


def test_mixed_and_odd_texts(spark, model):
    mixed = "the dog and the cat went to the house " * 5 + "la souris dans une maison avec des fenêtres " * 9
    rows = [mixed, "собака в дом", "12 %", "", None, "漢字", mixed]
    df = spark.createDataFrame([(i, t, 0) for i, t in enumerate(rows)], "doc_id long, text string, score int")
    out = language.identify(df, model, df.columns).orderBy("doc_id").collect()
    assert [r["lang_pred"] for r in out[:5]] == ["fr", "ru", "und", "und", "und"]
    assert [s["lang"] for s in out[0]["lang_spans"]] == ["en", "fr"]
    assert abs(out[0]["lang_spans"][1]["first_word"] - 45) <= 1
    assert out[5]["lang_pred"] in model.languages and out[6]["lang_spans"] == out[0]["lang_spans"]
    assert language.identify(df.limit(0), model, ["doc_id"]).count() == 0
    unknowing = language.train(df.select("text", F.lit(None).cast("string").alias("lang")))
    assert {r["lang_pred"] for r in language.identify(df, unknowing, ["doc_id"]).collect()} == {"und"}


@pytest.mark.parametrize("block", [1, 2, 100])
def test_best_path_equals_trying_all(block):
    rng = np.random.default_rng(4)
    lengths = np.array([3, 0, 5, 1])
    scores = rng.normal(size=(9, 2)) * 3
    path, start = language.best_paths(scores, lengths, 2.0, block), 0
    for n in lengths:
        part = scores[start:start + n]

        def worth(states, part=part):
            return part[np.arange(len(part)), states].sum() - 2 * np.count_nonzero(np.diff(states))

        if n:
            best = max(worth(np.array([k >> i & 1 for i in range(n)])) for k in range(2**n))
            assert np.isclose(worth(path[start:start + n].astype(int)), best)
        start += n
