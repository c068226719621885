"""Exact duplicates against a plain grouping of the normalised texts."""

from __future__ import annotations

import hashlib
import os
import re
from collections import defaultdict

import pytest

from pageflow.llm.exact_dedup import duplicate_documents, exact_duplicates

SCHEMA = "doc_id long, text string, name string, blocks int, row int"


def expected(rows):
    norm = [(i, re.sub(r"[\x20\x09-\x0D]+", " ", t or "")) for i, t in rows]
    groups = defaultdict(list)
    for i, t in norm:
        groups[t].append(i)
    out = []
    for t, ids in groups.items():
        known = sorted(i for i in ids if i is not None)
        keep = known[0] if known else None
        first = True
        for i in sorted(ids, key=lambda i: (i is None, i)):
            out.append((i, keep, len(ids), first, hashlib.sha256(t.encode()).hexdigest()))
            first = False
    return sorted(out, key=str)


@pytest.mark.parametrize("block_bytes", [4, 16_384])
def test_groups_equal_texts(spark, block_bytes):
    long = "été à la plage " * 900
    rows = [(5, "a b"), (3, "a \t\n b"), (9, "a b"), (9, "a b"), (1, None), (2, ""), (4, " "),
            (6, "abcdabcd"), (7, "abcdabce"), (8, "abcdabcd"), (None, "a b"), (None, None),
            (None, "alone"), (10, long), (11, long + "."), (12, long), (13, "a b"), (14, "abcd")]
    rows += [(100 + i, "one very common text") for i in range(60)]
    df = spark.createDataFrame([(i, t, "x", 1, 2) for i, t in rows], SCHEMA).repartition(3)
    got = sorted(map(tuple, exact_duplicates(df, block_bytes=block_bytes).collect()), key=str)
    assert got == expected(rows)


def test_empty_table(spark):
    out = exact_duplicates(spark.createDataFrame([], SCHEMA))
    assert out.columns == ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    assert out.count() == 0


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_documents_table(spark, data_root, tables):
    folder = os.path.join(data_root, tables)
    rows = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    got = sorted(map(tuple, duplicate_documents(spark, folder).collect()), key=str)
    assert got == expected(map(tuple, rows))
