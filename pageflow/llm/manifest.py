"""A Merkle manifest of a table: one digest that stands for all of its rows.

Every row is a leaf. Consecutive leaves of a group are hashed together, then their
parents, up to the group's subroot, and the subroots likewise up to the root. The
siblings along the way up are a row's proof: with them, the root can be
recomputed from that row alone.

A parent keeps a copy of its hash state before each of its children. To put another
digest in a child's place, hashing goes on from there, with the new digest and the
siblings to its right only.

The tree is cut into blocks of a bounded number of nodes, each built in one task.
Blocks are merged from the leaves up, and paths are handed from the root down.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from pageflow.llm.tables import Workspace, read_table

#: Nodes of a block, at most.
BLOCK_NODES = 4096
STEPS = "array<struct<left: string, right: string>>"


def field_digest(*fields: Column) -> Column:
    """SHA-256 (hex) of the fields, each as its UTF-8 byte count, ``:`` and value; ``-`` if null."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts)), 256)


class Block:
    """A part of the tree that begins with the given digests and goes up ``levels``, or to a single node."""

    def __init__(self, digests: list[bytes], fanout: int, levels: int | None = None):
        self.fanout = fanout
        self.levels: list[tuple[list[bytes], list]] = []
        while len(digests) > 1 if levels is None else len(self.levels) < levels:
            states, parents = [], []
            for start in range(0, len(digests), fanout):
                state = sha256()
                for digest in digests[start:start + fanout]:
                    states.append(state.copy())
                    state.update(digest)
                parents.append(state.hexdigest().encode())
            self.levels.append((digests, states))
            digests = parents
        self.top = digests[0]

    def siblings(self, place: int) -> list[tuple[bytes, bytes]]:
        """At each level on the way up, the digests to the left and to the right, within the same run."""
        steps = []
        for digests, _ in self.levels:
            start = place - place % self.fanout
            steps.append((b"".join(digests[start:place]), b"".join(digests[place + 1:start + self.fanout])))
            place //= self.fanout
        return steps

    def before(self, place: int) -> list:
        """At each level on the way up, the parent's hash state before this child."""
        states = []
        for _, kept in self.levels:
            states.append(kept[place])
            place //= self.fanout
        return states


def fold(digest: bytes, states: list, steps: list[tuple[bytes, bytes]]) -> bytes:
    """The root that results with ``digest`` in place of the child that the states and steps belong to."""
    for state, (_, right) in zip(states, steps):
        state = state.copy()
        state.update(digest)
        state.update(right)
        digest = state.hexdigest().encode()
    return digest


def _placed(leaves: DataFrame, work: Workspace) -> tuple[DataFrame, DataFrame]:
    """The leaves with ``tree``, ``place`` in it and ``width`` (its leaves), and how many trees there are.

    Rows are sorted over all partitions. A row's place is its position in its partition plus what the
    partitions before hold of its group, so no group has to meet in one task.
    """
    ordered = leaves.repartitionByRange("group", "id", "leaf").sortWithinPartitions("group", "id", "leaf")
    ordered = work.store(ordered.select(
        "*", F.spark_partition_id().alias("part"),
        F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1).alias("at")), "ordered")
    runs = ordered.groupBy("part", "group").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    trees = runs.groupBy("group").agg(F.sum("n").alias("width")).withColumn(
        "tree", F.row_number().over(Window.orderBy(F.asc_nulls_first("group"))).cast("long") - 1)
    before = F.sum("n").over(Window.partitionBy("group").orderBy("part")) - F.col("n")
    runs = runs.withColumn("shift", before - F.col("first")).alias("r").join(
        trees.alias("t"), F.col("r.group").eqNullSafe(F.col("t.group"))).select("part", "r.group", "shift", "tree", "width")
    runs = work.store(runs, "runs")
    same = (F.col("o.part") == F.col("r.part")) & F.col("o.group").eqNullSafe(F.col("r.group"))
    return (ordered.alias("o").join(runs.alias("r"), same)
            .select("id", "leaf", "claim", "tree", (F.col("at") + F.col("shift")).alias("place"), "width"),
            runs.select("tree").distinct())


def merkle_manifest(rows: DataFrame, leaf: Column, group_col: str, id_col: str = "doc_id",
                    claim: Column | None = None, fanout: int = 2, block_nodes: int = BLOCK_NODES) -> DataFrame:
    """The tree over all rows, with each row's proof.

    ``leaf`` is a row's digest as hex text, see ``field_digest``. Rows of a group ascend by id, then by leaf, and
    groups ascend too, nulls first. Every ``fanout`` consecutive nodes, the last ones possibly fewer, become the hash of
    their digests until one is left; a lone leaf is its group's subroot.

    Returns the id, ``leaf``, ``subroot``, ``root``, ``proof`` (the siblings' digests from the leaf to the root, left to
    right, as one text) and ``folded_root``: the root recomputed from the proof and ``claim``, a digest that
    somebody states for this row, or the leaf where it is null. It equals ``root`` exactly when they match.

    Ids and groups may be null, and rows may repeat: each is a leaf. Other columns are ignored; an empty
    table gives an empty result.
    """
    work = Workspace(rows.sparkSession, "manifest")
    levels_up = 1
    while fanout ** (levels_up + 1) <= block_nodes:
        levels_up += 1
    size = fanout ** levels_up
    kept = rows.select(F.col(id_col).alias("id"), F.col(group_col).alias("group"), leaf.alias("leaf"),
                       (F.lit(None).cast("string") if claim is None else claim).alias("claim"))
    leaves, trees = _placed(work.store(kept, "leaves"), work)
    block = F.floor(F.col("place") / size).cast("long").alias("block")

    def build(table: pa.Table) -> tuple[pa.Table, Block]:
        table = table.sort_by("place")
        digests = [d.encode() for d in table.column("digest").to_pylist()]
        return table, Block(digests, fanout, levels_up if table.column("width")[0].as_py() > size else None)

    def merge(table: pa.Table) -> pa.Table:
        table, part = build(table)
        return pa.table({"tree": table.column("tree")[:1], "place": table.column("block")[:1],
                         "width": [-(-table.column("width")[0].as_py() // size)], "digest": [part.top.decode()]})

    def up(nodes: DataFrame) -> list[DataFrame]:
        """The nodes at the foot of each layer of blocks, and finally each tree's single node."""
        layers, width = [nodes], nodes.agg(F.max("width")).first()[0] or 0
        while width > 1:
            nodes = work.store(nodes.select("*", block).groupBy("tree", "block").applyInArrow(
                merge, "tree long, place long, width long, digest string"), "nodes")
            layers.append(nodes)
            width = -(-width // size)
        return layers

    def hand_down(nodes: pa.Table, above: pa.Table) -> pa.Table:
        nodes, part = build(nodes)
        rest = above.column("steps")[0].as_py()
        steps = [[{"left": a.decode(), "right": b.decode()} for a, b in part.siblings(i)] + rest
                 for i in range(len(nodes))]
        kind = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))
        return pa.table({"tree": nodes.column("tree"), "place": nodes.column("place"), "steps": pa.array(steps, kind)})

    def down(layers: list[DataFrame], paths: DataFrame) -> DataFrame:
        """The steps from the nodes of the lowest layer to the root, given those of the highest."""
        for nodes in reversed(layers):
            paths = work.store(nodes.select("*", block).groupBy("tree", "block").cogroup(
                paths.groupBy("tree", "place")).applyInArrow(hand_down, f"tree long, place long, steps {STEPS}"), "paths")
        return paths

    lower = up(leaves.select("tree", "place", "width", F.col("leaf").alias("digest")))
    subroots = lower[-1].select("tree", F.col("digest").alias("subroot"))
    upper = up(subroots.select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("place"),
                               F.lit(trees.count()).cast("long").alias("width"), F.col("subroot").alias("digest")))
    root = upper[-1].first()  # a single row, or none for an empty table
    top = upper[-1].select("tree", "place", F.array().cast(STEPS).alias("steps"))
    paths = down(upper[:-1], top).select(F.col("place").alias("tree"), F.lit(0).cast("long").alias("place"), "steps")
    paths = down(lower[1:-1], paths)

    def prove(nodes: pa.Table, above: pa.Table) -> pa.Table:
        nodes, part = build(nodes)
        rest = [(s["left"].encode(), s["right"].encode()) for s in above.column("steps")[0].as_py()]
        higher = [sha256(left) for left, _ in rest]
        tail = b"".join(left + right for left, right in rest)
        proofs, folded = [], []
        for i, (digest, claimed) in enumerate(zip(nodes.column("digest").to_pylist(), nodes.column("claim").to_pylist())):
            steps = part.siblings(i)
            proofs.append(b"".join([*(side for step in steps for side in step), tail]).decode())
            folded.append(fold((claimed or digest).encode(), part.before(i) + higher, steps + rest).decode())
        return pa.table({"id": nodes.column("id"), "leaf": nodes.column("digest"), "tree": nodes.column("tree"),
                         "proof": pa.array(proofs, pa.string()), "folded_root": pa.array(folded, pa.string())})

    kind = kept.schema["id"].dataType.simpleString()
    proved = (leaves.withColumnRenamed("leaf", "digest").select("*", block).groupBy("tree", "block")
              .cogroup(paths.groupBy("tree", "place"))
              .applyInArrow(prove, f"id {kind}, leaf string, tree long, proof string, folded_root string"))
    return (proved.join(subroots, "tree")
            .select(F.col("id").alias(id_col), "leaf", "subroot", F.lit(root and root["digest"]).cast("string").alias("root"),
                    "proof", "folded_root"))


def document_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The manifest of ``documents`` by language, tested with altered rows.

    Of about every seventh document, a copy whose ``n_chars`` is one too high is held against the manifest.
    Such documents do not verify; all others do.
    """
    docs = read_table(spark, tables_dir, "documents")
    altered = F.crc32(F.col("doc_id").cast("string")) % 7 == 0

    def digest(n_chars: Column) -> Column:
        return field_digest(F.col("doc_id"), F.col("source"), F.col("lang"), n_chars, F.col("text"))

    return (merkle_manifest(docs, digest(F.col("n_chars")), "lang",
                            claim=F.when(altered, digest(F.col("n_chars") + 1)))
            .select("doc_id", "leaf", "subroot", "root", F.sha2("proof", 256).alias("proof_sha256"), "folded_root",
                    (F.col("folded_root") == F.col("root")).alias("verified")))
