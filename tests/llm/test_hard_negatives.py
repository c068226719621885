"""Hard negatives against a search that scores all rows."""

from __future__ import annotations

import math
import os
import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from pageflow.llm.hard_negatives import embedding_negatives, hard_negatives

SCHEMA = "vec_id long, label int, embedding array<double>, row long"


def brute_force(rows: list[tuple], scale: int, every: int) -> list[tuple]:
    """``rows`` are (id, label, vector)."""
    whole = [(i, label, [math.floor(scale * x) for x in v]) for i, label, v in rows
             if i is not None and label is not None and v and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for at, (anchor, own, a) in enumerate(whole):
        if anchor % every:
            continue
        scored = sorted(((-sum(x * y for x, y in zip(a, v)), i, label) for j, (i, label, v) in enumerate(whole) if j != at),
                        key=lambda s: s[:2])
        for minus, positive, _ in [s for s in scored if s[2] == own][:5]:
            close = [s for s in scored if s[2] != own and 80 * -minus <= 100 * -s[0] <= 100 * -minus][:5]
            out += [(anchor, positive, rank, i, -minus, -s) for rank, (s, i, _) in enumerate(close, 1)]
    return sorted(out)


@pytest.mark.parametrize("block_numbers", [64, 1 << 20])
def test_equals_brute_force(spark, block_numbers):
    pick = random.Random(3)
    rows = [(i, pick.choice([0, 0, 1, 2, None]), [pick.choice([0.5, -0.25, 1.0, pick.gauss(0, 1)]) for _ in range(10)])
            for i in range(300)]
    rows += [(300, 0, [1.0, 2.0]), (301, 0, None), (302, 1, []), (303, 1, [None] * 10), (304, 2, [math.nan] * 10),
             (None, 1, [1.0] * 10), (305, 7, [1.0] * 10)]
    df = spark.createDataFrame([(*r, 0) for r in rows], SCHEMA).repartition(3)  # ``row`` clashes with an inner name
    got = hard_negatives(df, F.col("id") % 20 == 0, F.col("label"), scale=256, block_numbers=block_numbers)
    want = brute_force(rows, 256, 20)
    assert sorted(map(tuple, got.collect())) == want and len(want) > 100


def test_repeated_rows_and_no_rows(spark):
    rows = [(0, 0, [1.0]), (0, 0, [1.0]), (5, 1, [0.9])]
    got = hard_negatives(spark.createDataFrame([(*r, 0) for r in rows], SCHEMA), F.col("id") % 20 == 0, F.col("label"))
    assert sorted(map(tuple, got.collect())) == brute_force(rows, 256, 20) == [(0, 0, 1, 5, 65536, 58880)] * 2
    assert hard_negatives(spark.createDataFrame([], SCHEMA), F.col("id") % 20 == 0, F.col("label")).collect() == []


def test_embeddings(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    rows = [(r["vec_id"], None if r["label"] is None else (r["label"] + (r["vec_id"] % 7 == 0)) % 10, r["embedding"])
            for r in pq.read_table(os.path.join(folder, "embeddings.parquet")).to_pylist()]
    assert sorted(map(tuple, embedding_negatives(spark, folder).collect())) == brute_force(rows, 256, 100)
