"""Hard negatives by a vertical scan of vectors.

Vectors are stored by dimension, in blocks of rows with each dimension's least and greatest number. An anchor reads
the dimensions one after another, the ones that weigh most in it first. What the others can still
add at least and at most bounds every row's score, and rows that cannot be wanted any more are left out of
the next dimensions. The rows that remain have their exact scores.

A first scan finds each anchor's nearest rows of its own label. Their scores set windows, and a second scan
finds the best rows of other labels within these.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from pageflow.llm.tables import Workspace, read_table
from pageflow.llm.vector_search import whole_components

#: Numbers in one block of rows, and in the vectors of the anchors that scan it together.
BLOCK_NUMBERS = 1 << 20
#: Dimensions read before rows are left out.
STEP = 8


class Columns:
    """One block of rows, by dimension."""

    def __init__(self, table: pa.Table):
        table = table.sort_by("dim")
        numbers = [np.frombuffer(v.as_buffer(), np.int64) for v in table.column("numbers")]
        self.row, self.id, self.label, *self.dims = numbers
        self.low, self.high = (table.column(c).to_numpy()[3:] for c in ("low", "high"))

    def scan(self, anchor: np.ndarray, rows: np.ndarray, wanted: Callable) -> tuple[np.ndarray, np.ndarray]:
        """Those of ``rows`` that stay wanted, and their exact inner products with the anchor.

        ``wanted`` takes the least and the greatest score that each row can reach.
        """
        order = np.argsort(-np.abs(anchor), kind="stable")
        ends = np.stack([anchor * self.low, anchor * self.high])[:, order]
        least, most = (np.r_[np.cumsum(e[::-1])[::-1], 0] for e in (ends.min(0), ends.max(0)))
        scores = np.zeros(len(rows), np.int64)
        for start in range(0, len(order) + STEP, STEP):
            at = min(start, len(order))
            keep = wanted(scores + least[at], scores + most[at])
            rows, scores = rows[keep], scores[keep]
            if not len(rows):
                break
            for d in order[start:start + STEP]:
                scores += anchor[d] * self.dims[d][rows]
        return rows, scores

    def best(self, rows: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
        """Places of the ``k`` highest scores, ties by smaller id."""
        return np.lexsort((self.row[rows], self.id[rows], -scores))[:k]


def _among_best(k: int) -> Callable:
    def wanted(lower: np.ndarray, upper: np.ndarray) -> np.ndarray:
        return upper >= np.partition(lower, -k)[-k] if len(lower) > k else np.ones(len(lower), bool)
    return wanted


def _in_windows(tops: list[int], k: int, percent: int) -> Callable:
    """Whether a row can be one of the ``k`` best of some window, from ``percent`` of its top to the top."""
    def wanted(lower: np.ndarray, upper: np.ndarray) -> np.ndarray:
        any_window = np.zeros(len(lower), bool)
        for top in tops:
            can = (100 * upper >= percent * top) & (lower <= top)
            sure = lower[can & (100 * lower >= percent * top) & (upper <= top)]
            if len(sure) > k:
                can &= upper >= np.partition(sure, -k)[-k]
            any_window |= can
        return any_window
    return wanted


def stored_columns(rows: DataFrame, width: int, blocks: int) -> DataFrame:
    """``block``, ``dim``, ``low``, ``high`` and ``numbers`` (binary, 64-bit) of rows with ``row``, ``id``, ``label``, ``v``.

    Dimensions -3 to -1 hold the row numbers, ids and labels.
    """
    def turn(table: pa.Table) -> pa.Table:
        m = np.zeros((width + 3, table.num_rows), np.int64)
        for i, name in enumerate(("row", "id", "label")):
            m[i] = table.column(name).to_numpy()
        for i, v in enumerate(table.column("v")):
            v = v.values.to_numpy()
            m[3:3 + len(v), i] = v
        return pa.table({"block": np.full(len(m), table.column("block")[0].as_py()), "dim": np.arange(-3, width),
                         "low": m.min(1), "high": m.max(1), "numbers": pa.array([c.tobytes() for c in m], pa.binary())})

    block = F.pmod(F.xxhash64("row"), F.lit(blocks)).alias("block")
    return rows.select("*", block).groupBy("block").applyInArrow(
        turn, "block long, dim long, low long, high long, numbers binary")


def hard_negatives(vectors: DataFrame, is_anchor: Column, label: Column, id_col: str = "vec_id",
                   vector_col: str = "embedding", scale: int = 256, positives: int = 5, negatives: int = 5,
                   percent: int = 80, block_numbers: int = BLOCK_NUMBERS) -> DataFrame:
    """For each anchor and each of its best rows of the same label, the best rows of other labels that are close behind.

    ``is_anchor`` is a condition on the column ``id``, and ``label`` a whole number. Scores are inner products
    of whole components, see ``whole_components``. A negative scores at most as high as the positive, and at least
    ``percent`` of it. Ties go to the smaller id. Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1),
    ``negative_id``, ``positive_score`` and ``negative_score``.

    Rows take part if they have an id, a label, and a vector of finite components. Shorter vectors
    count as ending in zeros. Rows that repeat an id are rows of their own, also as anchors. With fewer rows than asked
    for all are returned; an empty table gives an empty result.
    """
    work = Workspace(vectors.sparkSession, "hard-negatives")
    named = vectors.select(F.struct(F.col(id_col).cast("long").alias("id"), label.cast("long").alias("label")).alias("who"),
                           F.col(vector_col).alias("x"))
    rows = work.store(whole_components(named, "who", "x", scale)
                      .select("row", "id.id", "id.label", "v").where("id is not null and label is not null"), "rows")
    count, width = rows.agg(F.count("*"), F.max(F.size("v"))).first()
    width = width or 1
    anchors = rows.where(is_anchor)
    blocks, parts = (n * width // block_numbers + 1 for n in (count, anchors.count()))
    # Every anchor scans every block. Both are dealt in parts of bounded size that meet in tasks of their own.
    columns = work.store(stored_columns(rows, width, blocks), "columns").select(
        "*", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part")).groupBy("block", "part")
    dealt = [F.pmod(F.xxhash64("row"), F.lit(parts)).cast("int").alias("part"),
             F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block")]
    kind = "anchor long, anchor_id long, top long, row long, id long, score long"

    def scanned(asked: DataFrame, search: Callable[[Columns, np.ndarray, dict], Iterator[tuple]]) -> DataFrame:
        """What ``search`` finds for each anchor in each block: a top score or None, places and scores."""
        def solve(left: pa.Table, right: pa.Table) -> pa.Table:
            out = [np.empty((6, 0), np.int64)]
            if right.num_rows:
                block = Columns(right)
                for a in left.to_pylist():
                    anchor = np.zeros(width, np.int64)
                    anchor[:len(a["v"])] = a["v"]
                    for top, places, scores in search(block, anchor, a):
                        same = np.ones(len(places), np.int64)
                        out.append(np.stack([same * a["row"], same * a["id"], same * top,
                                             block.row[places], block.id[places], scores]))
            return pa.table(dict(zip(("anchor", "anchor_id", "top", "row", "id", "score"), np.concatenate(out, 1))))

        return asked.select("*", *dealt).groupBy("block", "part").cogroup(columns).applyInArrow(solve, kind)

    def near(block: Columns, anchor: np.ndarray, a: dict) -> Iterator[tuple]:
        found, scores = block.scan(anchor, np.flatnonzero((block.label == a["label"]) & (block.row != a["row"])),
                                   _among_best(positives))
        best = block.best(found, scores, positives)
        yield 0, found[best], scores[best]

    def close_behind(block: Columns, anchor: np.ndarray, a: dict) -> Iterator[tuple]:
        found, scores = block.scan(anchor, np.flatnonzero(block.label != a["label"]),
                                   _in_windows(a["tops"], negatives, percent))
        for top in a["tops"]:
            inside = (100 * scores >= percent * top) & (scores <= top)
            rows, exact = found[inside], scores[inside]
            best = block.best(rows, exact, negatives)
            yield top, rows[best], exact[best]

    def ranked(found: DataFrame, k: int) -> DataFrame:
        order = Window.partitionBy("anchor", "top").orderBy(F.desc("score"), "id", "row")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    same = work.store(ranked(scanned(anchors, near), positives), "positives")
    tops = same.groupBy(F.col("anchor").alias("row")).agg(F.collect_set("score").alias("tops"))
    other = ranked(scanned(anchors.join(tops, "row"), close_behind), negatives)
    return (same.select("anchor", F.col("id").alias("positive_id"), F.col("score").alias("top"))
            .join(other, ["anchor", "top"])
            .select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"),
                    F.col("top").alias("positive_score"), F.col("score").alias("negative_score")))


def embedding_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives for every hundredth row of ``embeddings``.

    A seventh of the rows gets the next label first, so that near neighbours with another label occur.
    """
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(read_table(spark, tables_dir, "embeddings"), F.col("id") % 100 == 0, label)
