"""The Merkle manifest against a plain one that hashes whole lists."""

from __future__ import annotations

import os
from hashlib import sha256

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from pageflow.llm.manifest import document_manifest, field_digest, merkle_manifest


def h(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def field(value) -> str:
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def plain_tree(leaves: list[str], fanout: int) -> tuple[str, list[list[str]]]:
    """The root, and the siblings of each leaf from its own level up."""
    proofs, at, level = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(level) > 1:
        for i, place in enumerate(at):
            start = place - place % fanout
            proofs[i] += level[start:place] + level[place + 1:start + fanout]
            at[i] = place // fanout
        level = [h("".join(level[s:s + fanout])) for s in range(0, len(level), fanout)]
    return level[0], proofs


def plain_manifest(rows: list[tuple], fanout: int) -> dict:
    """``rows`` hold an id, a group and a text; ids are unique."""
    groups = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0])):
        groups.setdefault(row[1], []).append((row[0], h("".join(map(field, row)))))
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = [plain_tree([leaf for _, leaf in groups[g]], fanout) for g in order]
    root, above = plain_tree([subroot for subroot, _ in trees], fanout)
    return {i: (leaf, subroot, root, "".join(own + rest)) for g, (subroot, proofs), rest in zip(order, trees, above)
            for (i, leaf), own in zip(groups[g], proofs)}


def build(spark, rows, **options):
    df = spark.createDataFrame(rows, "doc_id long, tree string, text string").repartition(5)
    leaf = field_digest(F.col("doc_id"), F.col("tree"), F.col("text"))
    return merkle_manifest(df, leaf, "tree", **options).collect()


@pytest.mark.parametrize("fanout, block_nodes, count", [(2, 4, 45), (3, 9, 100), (2, 4096, 30), (2, 4, 1)])
def test_equals_the_plain_tree(spark, fanout, block_nodes, count):
    # One group holds most rows, one a single row, and one no name. Some texts are null, empty or long.
    group = ["big"] * 6 + [None, "é"]
    rows = [(i if i else None, group[i % 8] if i != 9 else "lone", [None, "", "ä" * 999, f"t{i}"][i % 4])
            for i in range(count)]
    want = plain_manifest(rows, fanout)
    got = {r.doc_id: (r.leaf, r.subroot, r.root, r.proof) for r in build(
        spark, rows, fanout=fanout, block_nodes=block_nodes)}
    assert got == want


def test_only_what_was_altered_fails(spark):
    rows = [(i, "ab"[i % 2], f"text {i}") for i in range(40)]
    claim = F.when(F.col("doc_id") % 5 == 0, field_digest(F.lit("another text")))
    for r in build(spark, rows, claim=claim, block_nodes=4):
        assert (r.folded_root == r.root) == (r.doc_id % 5 != 0)


def test_repeated_rows_are_leaves_and_no_rows_give_none(spark):
    got = build(spark, [(1, "a", "x")] * 3)
    assert len(got) == 3 and all(r.folded_root == r.root for r in got)
    assert build(spark, []) == []


def test_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = pq.read_table(os.path.join(folder, "documents.parquet")).to_pylist()
    leaves = {d["doc_id"]: h("".join(field(d[c]) for c in ("doc_id", "source", "lang", "n_chars", "text")))
              for d in docs}
    got = document_manifest(spark, folder).collect()
    assert {r.doc_id: r.leaf for r in got} == leaves
    assert len({r.root for r in got}) == 1 and 0 < sum(not r.verified for r in got) < len(got) / 3
