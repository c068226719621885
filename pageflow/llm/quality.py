"""Text quality by a factorisation machine.

A text is described by hashed words, statistics of its structure and
metadata. Besides a weight, each of these features has a short vector, and
two features interact by the product of their vectors. The sum over all pairs
follows from the squares of two sums, in time linear in the features.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from pageflow.llm.tables import read_table, slices

#: Texts with a lower score are rejected.
ACCEPT_FROM = 0.7
WORD_BUCKETS = 512
#: Labelled rows used for training at most: those whose ids have the smallest hashes.
TRAINING_ROWS = 10_000
GROUPS = {"upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digit": b"0123456789", "stop": b".!?", "comma": b",;:",
          "symbol": b"#$%&*|@^~<>=+_/\\{}[]", "quote": b"\"'()", "line": b"\n\r", "mark": b"!"}
_LETTER_GROUPS = np.zeros((256, len(GROUPS) + 1))
for _i, _g in enumerate(GROUPS.values()):
    _LETTER_GROUPS[list(_g), _i] = 1
_LETTER_GROUPS[128:, -1] = 1


def features(text: str, size: float | None) -> np.ndarray:
    """Structure statistics, metadata (the stated size), then hashed words by frequency."""
    data = text.encode()
    words = data.lower().split()
    n = len(words)
    shares = np.bincount(np.frombuffer(data, np.uint8), minlength=256) @ _LETTER_GROUPS / max(1, len(data))
    h = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, n)
    counts = np.bincount((h % np.uint64(WORD_BUCKETS)).astype(np.int64), minlength=WORD_BUCKETS)
    triples = h[2:] * np.uint64(3) + h[1:-1] * np.uint64(5) + h[:-2] * np.uint64(7) if n > 2 else h[:0]
    lines = data.split(b"\n")
    known = size is not None and np.isfinite(size) and size >= 0
    structure = [
        np.log1p(len(data)), np.log1p(n), min(40, len(data) / (n + 1)), len(set(words)) / max(1, n),
        len(np.unique(triples)) / len(triples) if len(triples) else 1.0,
        float(np.mean(h[1:] == h[:-1])) if n > 1 else 0.0, counts.max() / max(1, n),
        len(set(lines)) / len(lines), np.log1p(len(data) / len(lines)),
        float(known), np.log1p(size) if known else 0.0]
    return np.concatenate([structure, np.sqrt(shares), np.sqrt(counts / max(1, n))]).astype(np.float32)


@dataclass(frozen=True)
class FactorisationMachine:
    """score = sigmoid(bias + x w + half of the sum of (x v)^2 - x^2 v^2)."""

    mean: np.ndarray
    spread: np.ndarray
    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def scores(self, x: np.ndarray) -> np.ndarray:
        x = np.clip((x - self.mean) / self.spread, -6, 6)
        pairs = ((x @ self.vectors) ** 2 - x**2 @ self.vectors**2).sum(1) / 2
        return 1 / (1 + np.exp(-np.clip(self.bias + x @ self.weights + pairs, -30, 30)))


def fit(x: np.ndarray, y: np.ndarray, rank: int = 6, epochs: int = 25, rate: float = 0.01,
        decay: float = 0.03, seed: int = 1) -> FactorisationMachine:
    """Trains on rows ``x`` with labels 0 or 1 by stochastic gradients with adaptive rates."""
    rng = np.random.default_rng(seed)
    width = x.shape[1]
    mean, spread = (x.mean(0), x.std(0) + 1e-3) if len(x) else (np.zeros(width), np.ones(width))
    share = (y.sum() + 1) / (len(y) + 2)
    theta = [np.array([np.log(share / (1 - share))]), np.zeros(width), rng.normal(0, 0.01, (width, rank))]
    first, second = [np.zeros_like(t) for t in theta], [np.zeros_like(t) for t in theta]
    z, step = np.clip((x - mean) / spread, -6, 6), 0
    for _ in range(epochs if len(set(y.tolist())) > 1 else 0):
        for rows in np.array_split(rng.permutation(len(z)), max(1, len(z) // 128)):
            a, (bias, w, v) = z[rows], theta
            av = a @ v
            out = bias[0] + a @ w + ((av**2) - a**2 @ v**2).sum(1) / 2
            error = (1 / (1 + np.exp(-np.clip(out, -30, 30))) - y[rows]) / len(rows)
            slopes = [np.array([error.sum()]), a.T @ error + decay * w,
                      a.T @ (error[:, None] * av) - v * (a**2).T.dot(error)[:, None] + decay * v]
            step += 1
            for t, g, m, s in zip(theta, slopes, first, second):
                m += 0.1 * (g - m)
                s += 0.001 * (g * g - s)
                t -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)
    return FactorisationMachine(mean, spread, float(theta[0][0]), theta[1], theta[2])


def _mapped(docs: DataFrame, keep: list[str], text_col: str, size_col: str | None, name: str, kind: str,
            change: Callable[[np.ndarray], pa.Array]) -> DataFrame:
    """Columns ``keep`` of ``docs`` and what ``change`` makes of the rows' features."""
    size = F.col(f"`{size_col}`").cast("double") if size_col else F.lit(None).cast("double")
    source = docs.select(*(F.col(f"`{c}`") for c in keep), size.alias("__size"), F.col(f"`{text_col}`").alias("__text"))
    schema = ", ".join([*(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in keep), f"`{name}` {kind}"])

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(parts, "__text", 8 << 20):
            rows = np.stack([features(t or "", s) for t, s in zip(
                batch.column("__text").to_pylist(), batch.column("__size").to_pylist())])
            yield pa.RecordBatch.from_arrays([*batch.columns[:-2], change(rows)], names=[*keep, name])

    return source.mapInArrow(batches, schema)


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          size_col: str | None = "n_chars", label_col: str = "quality",
          most_rows: int = TRAINING_ROWS) -> FactorisationMachine:
    """Learns from up to ``most_rows`` labelled rows.

    Rows with a null id or label are passed over. Without both labels the machine scores every
    text alike.
    """
    chosen = (labels.select(F.col(id_col), F.col(label_col).cast("int").alias("label")).dropna()
              .dropDuplicates([id_col]).orderBy(F.xxhash64(id_col), id_col).limit(most_rows))
    joined = docs.select(id_col, text_col, *([size_col] if size_col else [])).join(
        F.broadcast(chosen), id_col)  # most_rows bounds its size
    rows = _mapped(joined, ["label"], text_col, size_col, "x", "binary",
                   lambda x: pa.array([r.tobytes() for r in x], pa.binary())).limit(2 * most_rows).collect()
    width = len(features("", None))
    x = np.frombuffer(b"".join(r["x"] for r in rows), np.float32).reshape(-1, width).astype(float)
    return fit(x, np.array([r["label"] for r in rows], float))


def with_quality(docs: DataFrame, machine: FactorisationMachine, text_col: str = "text",
                 size_col: str | None = "n_chars", score_col: str = "score",
                 keep: list[str] | None = None) -> DataFrame:
    """Adds ``score``, from 0 to 1, to the columns ``keep`` (all by default).

    A null text counts as empty and has a score as well. The stated size may be null. A column
    that is named like ``score_col`` is replaced.
    """
    keep = [c for c in keep or docs.columns if c != score_col]
    return _mapped(docs, keep, text_col, size_col, score_col, "double", lambda x: pa.array(machine.scores(x)))


def scored_documents(spark: SparkSession, tables_dir: str, accept_from: float = ACCEPT_FROM) -> DataFrame:
    """Quality of every document, learned without those whose id falls into the third of four parts."""
    docs, labels = (read_table(spark, tables_dir, t) for t in ("documents", "labels"))
    held_out: Column = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    machine = train(docs, labels.where(~held_out))
    return with_quality(docs, machine, keep=["doc_id"]).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= accept_from).cast("int").alias("predicted"))
