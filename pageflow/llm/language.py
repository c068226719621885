"""Language identification for texts that may mix languages.

The script of a word leaves only the languages written in it. Each of them
scores the word by its letter triples. Along the text, the best sequence of
languages is found with a penalty for each switch (Viterbi), which gives spans
of one language; the one with the most letters is the text's language.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from pageflow.llm.tables import read_table, slices

#: First code points of ranges and the script written there; ranges end where the next begins.
SCRIPTS = ((0x0, "latin"), (0x370, "greek"), (0x400, "cyrillic"), (0x530, "armenian"), (0x590, "hebrew"),
           (0x600, "arabic"), (0x900, "devanagari"), (0x980, "other indic"), (0xE00, "thai"), (0xE80, "other"),
           (0x10A0, "georgian"), (0x1100, "hangul"), (0x1200, "other"), (0x1E00, "latin"), (0x1F00, "greek"),
           (0x2000, "other"), (0x3040, "kana"), (0x3100, "han"), (0xAC00, "hangul"), (0xD7B0, "other"),
           (0xF900, "han"), (0xFB00, "other"), (0x20000, "han"))
STARTS = np.array([s for s, _ in SCRIPTS])
NAMES = [name for _, name in SCRIPTS]
#: For each range, a number that ranges of one script share.
SAME_SCRIPT = np.unique(NAMES, return_inverse=True)[1]
UNKNOWN = "und"
#: Labelled documents of each language used for training at most: those whose ids have the smallest hashes.
TRAINING_ROWS = 1_000
#: Letter triples are told apart by a hash of so many bits.
TRIPLE_BITS = 18
#: Words after which the search for the best path of a long text is cut and joined again.
BLOCK_WORDS = 256


@cache
def letters() -> np.ndarray:
    """For each code point, whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(sys.maxunicode + 1)), bool, sys.maxunicode + 1)


@dataclass(frozen=True)
class Words:
    """The words of several texts, one behind the other. A word is a run of letters."""

    triples: np.ndarray  # for each letter, the hash of it and its neighbours; 0 stands for what is no letter
    first: np.ndarray  # place of each word's first letter in ``triples``
    scripts: np.ndarray  # for each word, the range in SCRIPTS of its first letter
    lengths: np.ndarray  # words in each text

    @classmethod
    def of(cls, texts: list[str | None]) -> Words:
        lower = [(t or "").lower() for t in texts]
        points = np.frombuffer("\n".join(["", *lower, ""]).encode("utf-32-le"), np.uint32)
        letter = letters()[points]
        p = points * letter
        mixed = (p[:-2] * np.uint32(0x9E3779B1) + p[1:-1]) * np.uint32(0x85EBCA77) + p[2:]
        at = np.flatnonzero(letter)
        triples = (mixed[at - 1] * np.uint32(0xC2B2AE3D)) >> np.uint32(32 - TRIPLE_BITS)
        first = np.flatnonzero(~letter[at - 1])
        ends = np.cumsum([len(t) + 1 for t in lower])
        return cls(triples, first, np.searchsorted(STARTS, points[at[first]], "right") - 1,
                   np.diff(np.searchsorted(at[first], ends), prepend=0))

    def sizes(self) -> np.ndarray:
        return np.diff(self.first, append=len(self.triples))


@dataclass(frozen=True)
class LanguageModel:
    """Log probabilities of letter triples by language, and the scripts of each language."""

    languages: list[str]
    logs: np.ndarray  # a row for each language
    scripts: np.ndarray  # for each range, 0 for languages that use its script, else a large penalty
    known: np.ndarray  # whether any language uses the script of a range

    def scores(self, words: Words) -> np.ndarray:
        """A row for each word. One in an unknown script is no evidence for any language."""
        if not len(words.first):
            return np.zeros((0, len(self.languages)), np.float32)
        sums = [np.add.reduceat(logs[words.triples], words.first) for logs in self.logs]
        return np.stack(sums, 1) * self.known[words.scripts, None] + self.scripts[words.scripts]


def train(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Counts the letter triples of each language. Rows without text or language are passed over."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 4 << 20):
            langs = np.array(batch.column("lang").to_pylist(), object)
            for lang in set(langs):
                words = Words.of([t for t, k in zip(batch.column("text").to_pylist(), langs) if k == lang])
                for kind, values in (("triple", words.triples), ("script", words.scripts)):
                    seen, times = np.unique(values, return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang] * len(seen), pa.string()), pa.array([kind] * len(seen), pa.string()),
                         pa.array(seen.astype(np.int32)), pa.array(times)], names=["lang", "kind", "value", "n"])

    rows = (docs.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).dropna()
            .mapInArrow(count, "lang string, kind string, value int, n long")
            .groupBy("lang", "kind", "value").agg(F.sum("n").alias("n")).toArrow().to_pandas())
    languages = sorted(set(rows["lang"]))
    logs, used = np.full((len(languages), 1 << TRIPLE_BITS), 0.5), np.zeros((len(set(NAMES)), len(languages)))
    place = rows["lang"].map({lang: i for i, lang in enumerate(languages)}).to_numpy(np.int64)
    value, n, triple = rows["value"].to_numpy(np.int64), rows["n"].to_numpy(), (rows["kind"] == "triple").to_numpy()
    logs[place[triple], value[triple]] += n[triple]
    np.add.at(used, (SAME_SCRIPT[value[~triple]], place[~triple]), n[~triple])
    # A hundredth of a language's words may be quotations in another script.
    uses = (used >= 0.01 * used.sum(0)) & (used > 0)
    known = uses.any(1)
    return LanguageModel(languages, np.log(logs / logs.sum(1, keepdims=True)).astype(np.float32),
                         np.where(uses | ~known[:, None], 0.0, -50.0)[SAME_SCRIPT], known[SAME_SCRIPT])


def best_paths(scores: np.ndarray, lengths: np.ndarray, switch: float, block: int = BLOCK_WORDS) -> np.ndarray:
    """The best language of each word, for texts that lie one behind the other in ``scores``.

    Texts are cut into blocks, and the n-th word of every block is handled at once. So that the
    path is the best of the whole text, each block is first searched from every language that the
    word before it may have.
    """
    blocks, count = -(-lengths // block), scores.shape[1]
    rank = np.arange(blocks.sum()) - np.repeat(np.cumsum(blocks) - blocks, blocks)
    starts = np.repeat(np.cumsum(lengths) - lengths, blocks) + rank * block
    sizes = np.minimum(block, np.repeat(lengths, blocks) - rank * block)
    later = [np.flatnonzero(rank == r) for r in range(1, blocks.max(initial=0))]

    # What a block adds between the language before it (first axis) and that of its last word.
    inner = np.flatnonzero(np.r_[rank[1:] > 0, False][:len(rank)])
    gain = np.repeat(np.where(np.eye(count, dtype=bool), 0.0, -np.inf)[:, :, None], len(inner), 2)
    for t in range(block if len(inner) else 0):
        np.maximum(gain, gain.max(1, keepdims=True) - switch, out=gain)
        gain += scores[starts[inner] + t].T
    across = np.empty((count, count, len(rank)))
    across[:, :, inner] = gain
    entry = np.zeros((count, len(rank)))
    for b in later:
        entry[:, b] = (entry[:, None, b - 1] + across[:, :, b - 1]).max(0)

    order = np.argsort(-sizes, kind="stable")
    starts, total = starts[order], entry[:, order]
    active = np.searchsorted(-sizes[order], -np.arange(sizes.max(initial=0)), "left")
    # The language before the block, on the best way to each language.
    before = np.repeat(np.arange(count, dtype=np.int16)[:, None], len(rank), 1)
    steps, each = [], np.arange(len(rank))
    for t, n in enumerate(active):
        now = total[:, :n]
        top = now.argmax(0).astype(np.int16)
        best = now.max(0) - switch
        stay = now >= best
        steps.append((top, stay))
        before[:, :n] = np.where(stay, before[:, :n], before[top, each[:n]])
        total[:, :n] = np.maximum(now, best) + scores[starts[:n] + t].T
    last = np.zeros(len(rank), np.int16)
    last[order], before[:, order] = total.argmax(0) if count else 0, before.copy()
    for b in reversed(later):
        last[b - 1] = before[last[b], b]
    path, current = np.empty(len(scores), np.int16), last[order]
    for t, (top, stay) in reversed(list(enumerate(steps))):
        now = current[:len(top)]
        path[starts[:len(top)] + t] = now
        current[:len(top)] = np.where(stay[now, each[:len(top)]], now, top)
    return path


SPANS = "array<struct<lang: string, first_word: int, words: int>>"


def identify(docs: DataFrame, model: LanguageModel, keep: list[str], text_col: str = "text",
             switch: float = 12.0) -> DataFrame:
    """Columns ``keep``, ``lang_pred``, ``score`` (its share of the letters) and ``lang_spans``.

    Spans count words, which are runs of letters. A text that is null or has no letter is ``und``
    with score 0 and no span, as is every text if the model knows no language. Ties go to the
    language that comes first by name. Columns named like a result are replaced.
    """
    names = ["lang_pred", "score", "lang_spans"]
    keep = [c for c in keep if c not in names]
    source = docs.select(*(F.col(f"`{c}`") for c in keep), F.col(f"`{text_col}`").alias("__text"))
    schema = ", ".join([*(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in keep),
                        f"lang_pred string, score double, lang_spans {SPANS}"])
    count = len(model.languages)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Every word has a score for each language.
        for batch in slices(batches, "__text", (32 << 20) // max(4, count)):
            texts = batch.column("__text").to_pylist() if count else [None] * batch.num_rows
            words = Words.of(texts)
            lengths, sizes = words.lengths, words.sizes()
            path = best_paths(model.scores(words), lengths, switch)
            owner = np.repeat(np.arange(len(texts)), lengths)
            found = np.bincount(owner * max(1, count) + path, sizes, len(texts) * max(1, count)).reshape(
                len(texts), -1)
            some = lengths > 0
            best = found.argmax(1)
            share = np.where(some, found.max(1) / np.maximum(1, found.sum(1)), 0.0)
            langs = pa.array([*model.languages, UNKNOWN])
            # A span begins with each text and at each switch.
            begin = np.flatnonzero(np.r_[True, (owner[1:] != owner[:-1]) | (path[1:] != path[:-1])][:len(path)])
            offsets = np.searchsorted(owner[begin], np.arange(len(texts) + 1))
            text_start = (np.cumsum(lengths) - lengths)[owner[begin]]
            spans = pa.StructArray.from_arrays(
                [langs.take(pa.array(path[begin])), pa.array((begin - text_start).astype(np.int32)),
                 pa.array(np.diff(np.r_[begin, len(path)]).astype(np.int32))], names=["lang", "first_word", "words"])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], langs.take(pa.array(np.where(some, best, count))), pa.array(share),
                 pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), spans)], names=[*keep, *names])

    return source.mapInArrow(label, schema)


def training_ids(docs: DataFrame, most: int) -> DataFrame:
    """``doc_id`` and ``lang`` of up to ``most`` documents of each language, however rare it is."""
    ids = docs.where("doc_id is not null and lang is not null").select("doc_id", "lang").distinct()
    # Hashes below a language's bound are about twice as many as needed, so no task sorts a whole language.
    sizes = ids.groupBy("lang").agg(F.count("*").alias("n"))
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 32))
    first = Window.partitionBy("lang").orderBy("place", "doc_id")
    return (ids.withColumn("place", place).join(F.broadcast(sizes), "lang")
            .where(F.col("place") / 2.0**32 * F.col("n") < 2 * most + 100)
            .withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= most).select("doc_id", "lang"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned without those in the first of five parts by id."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    model = train(docs.join(F.broadcast(training_ids(docs.where(~held_out), TRAINING_ROWS)), ["doc_id", "lang"]))
    return identify(docs, model, ["doc_id"]).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "lang_spans")
