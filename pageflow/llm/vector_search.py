"""Exact top-k by inner product with a Voronoi join.

A fixed number of pivots divides the vectors into groups. A summary of each
group, its radius and size, bounds the scores that its members can reach. From
these bounds follows a score that each query's k-th best is sure to reach,
and the query visits only groups that can exceed it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from pageflow.llm.tables import Workspace, read_table

PIVOTS = 64
BLOCK_ROWS = 8_192
BLOCK_QUERIES = 1_024


def whole_components(vectors: DataFrame, id_col: str, vector_col: str, scale: int) -> DataFrame:
    """Rows ``row``, ``id`` and ``v``, each component x as floor(scale * x).

    Leaves out vectors that are null or empty or hold null, infinite or NaN components.
    """
    bad = F.exists("x", lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    return (vectors.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
                           F.col(vector_col).cast("array<double>").alias("x"))
            .where((F.size("x") > 0) & ~bad)
            .select("row", "id", F.transform("x", lambda c: F.floor(c * scale).cast("long")).alias("v")))


def _matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows of whole numbers, with 0 for components that a shorter one lacks."""
    values = column.to_pylist()
    out = np.zeros((len(values), width), np.int64)
    for i, v in enumerate(values):
        out[i, :len(v)] = v
    return out


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products; through floats where those hold every sum exactly."""
    if not a.size or not b.size:
        return np.zeros((len(a), len(b)), np.int64)
    if float(np.abs(a).max()) * float(np.abs(b).max()) * a.shape[1] < 2**53:
        return (a.astype(float) @ b.astype(float).T).astype(np.int64)
    return a @ b.T


def query_parts(queries: list[int], pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first part and the number of parts that the queries of each cell are dealt to.

    Queries of near cells visit much the same cells, so they share parts of about ``BLOCK_QUERIES``. Cells are
    taken in a chain, each followed by the nearest one left.
    """
    order, left = [], list(range(len(queries)))
    while left:
        here = pivots[order[-1]] if order else pivots[0]
        order.append(min(left, key=lambda i: float(((pivots[i] - here)**2).sum())))
        left.remove(order[-1])
    number = np.array(queries, np.int64)[order]
    before = np.cumsum(number) - number
    first, parts = np.empty(len(order), np.int64), np.empty(len(order), np.int64)
    first[order] = before // BLOCK_QUERIES
    parts[order] = np.maximum(before + number - 1, before) // BLOCK_QUERIES - before // BLOCK_QUERIES + 1
    return first, parts


def copies_to_visitors(data: DataFrame, asked: DataFrame) -> DataFrame:
    """A copy of each row for every part of the queries that visits its block of its cell, and no other."""
    # The alias makes it a column of its own, so that the result can be grouped together with ``asked``.
    visited = asked.select("cell", "block", F.col("part").alias("part")).distinct()
    return data.join(visited, ["cell", "block"])


def top_inner_products(vectors: DataFrame, is_query, k: int = 10, id_col: str = "vec_id",
                       vector_col: str = "embedding", scale: int = 1024) -> DataFrame:
    """The ``k`` highest inner products of each query row with all other rows.

    ``is_query`` is a condition on the column ``id``. Returns ``query_id``, ``rank`` (from 1), the
    id and ``score``; ties go to the smaller id. Components are made whole first, see
    ``whole_components``. Rows that repeat an id are rows of their own: each repeated
    query has its own ranks, and its copies are candidates. Rows without an id take no part.
    With fewer rows than ``k`` all are returned; an empty table gives an empty result.
    """
    work = Workspace(vectors.sparkSession, "vector-search")
    rows = work.store(whole_components(vectors, id_col, vector_col, scale).where("id is not null"), "rows")
    width = rows.agg(F.max(F.size("v"))).first()[0] or 1
    chosen = rows.orderBy(F.xxhash64("row"), "row").limit(PIVOTS).collect()
    pivots = np.zeros((max(1, len(chosen)), width))
    for i, r in enumerate(chosen):
        pivots[i, :len(r["v"])] = r["v"]

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            m = _matrix(batch.column("v"), width).astype(float)
            far = np.sqrt(np.maximum(0, (m**2).sum(1)[:, None] - 2 * m @ pivots.T + (pivots**2).sum(1)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(far.argmin(1)), pa.array(far.min(1))],
                                             names=[*batch.schema.names, "cell", "away"])

    placed = work.store(rows.mapInArrow(nearest, "row long, id long, v array<long>, cell long, away double"),
                        "placed")
    # One summary for each pivot.
    cells = placed.groupBy("cell").agg(F.count("*").alias("n"), F.max("away").alias("radius")).collect()
    cell = np.array([c["cell"] for c in cells], np.int64)
    size = np.array([c["n"] for c in cells], np.int64)
    radius = np.array([c["radius"] for c in cells], float)
    blocks = -(-size // BLOCK_ROWS)
    queries = placed.where(is_query)
    asking = {r["cell"]: r["count"] for r in queries.groupBy("cell").count().collect()}
    first_part, parts = query_parts([asking.get(int(c), 0) for c in cell], pivots[cell])

    def visits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            q = _matrix(batch.column("v"), width).astype(float)
            middle, spread = q @ pivots[cell].T, np.linalg.norm(q, axis=1)[:, None] * radius
            # The summed squares are rounded; one unit is far more than that can amount to.
            low, high = middle - spread - 1, middle + spread + 1
            order = np.argsort(-low, axis=1)
            enough = np.cumsum(size[order], axis=1) > k  # k besides the query itself
            last = np.where(enough.any(1), enough.argmax(1), len(cell) - 1)
            sure = np.where(enough.any(1), low[np.arange(len(q)), order[np.arange(len(q)), last]], -np.inf)
            who, where = np.nonzero(high >= sure[:, None])
            who, where = np.repeat(who, blocks[where]), np.repeat(where, blocks[where])
            new = np.r_[True, (who[1:] != who[:-1]) | (where[1:] != where[:-1])][:len(who)]
            start = np.maximum.accumulate(np.where(new, np.arange(len(who)), 0)) if len(who) else who
            taken = batch.select(["row", "id", "v", "part"]).take(pa.array(who))
            yield pa.RecordBatch.from_arrays(
                [*taken.columns, pa.array(cell[where]), pa.array(np.arange(len(who)) - start)],
                names=["row", "id", "v", "part", "cell", "block"])

    def of_cell(values: np.ndarray, default: int) -> Column:
        """A number for the row's own cell; there are only as many as pivots."""
        pairs = [F.lit(int(x)) for pair in zip(cell, values) for x in pair]
        return F.element_at(F.create_map(*pairs), F.col("cell").cast("int")) if pairs else F.lit(default)

    part = of_cell(first_part, 0) + F.pmod(F.xxhash64("row"), of_cell(parts, 1))
    asked = work.store(queries.withColumn("part", part)
                       .mapInArrow(visits, "row long, id long, v array<long>, part long, cell long, block long"),
                       "asked")
    data = copies_to_visitors(
        placed.select("row", "id", "v", "cell", F.pmod(F.xxhash64("row"), of_cell(blocks, 1)).alias("block")), asked)

    def solve(left: pa.Table, right: pa.Table) -> pa.Table:
        ids, own = right.column("id").to_numpy(), right.column("row").to_numpy()
        order = np.argsort(ids, kind="stable")
        ids, own, m = ids[order], own[order], _matrix(right.column("v"), width)[order]
        out = []
        for q_row, q_id, scores in zip(left.column("row").to_pylist(), left.column("id").to_pylist(),
                                       _products(_matrix(left.column("v"), width), m)):
            others = np.flatnonzero(own != q_row)
            best = others[np.argsort(-scores[others], kind="stable")[:k]]
            out += [(q_row, q_id, i, s) for i, s in zip(ids[best].tolist(), scores[best].tolist())]
        columns = list(zip(*out)) or [[]] * 4
        return pa.table({n: pa.array(c, pa.int64()) for n, c in zip(("q", "query_id", "id", "score"), columns)})

    keys = ["cell", "block", "part"]
    found = asked.groupBy(*keys).cogroup(data.groupBy(*keys)).applyInArrow(
        solve, "q long, query_id long, id long, score long")
    best = Window.partitionBy("q").orderBy(F.desc("score"), "id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(id_col), "score"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best matches of every hundredth row of ``embeddings`` among all others."""
    return top_inner_products(read_table(spark, tables_dir, "embeddings"), F.col("id") % 100 == 0)
