"""Byte-level BPE without merging: longest matches and backtracking.

A sequence of tokens is what the merges would give exactly when each two
neighbours stay apart on their own. So a text piece is covered by the longest
tokens, shorter ones are tried where neighbours are not compatible, and places
that led nowhere are never tried again. That takes linear time, also for a
piece without any break.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession, functions as F

from pageflow.llm.remembered import Remembered
from pageflow.llm.tables import read_table, slices

#: The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Bytes that each table of remembered results may take, about.
REMEMBERED_BYTES = 160 << 20


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """Token bytes to rank, from the lines of a rank file."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}


class ByteEncoder:
    """Encodes and decodes text by a table of ranks.

    The automaton takes text, so inside this class a byte string is written with the Latin-1
    character of each byte's number.
    """

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN):
        self.token = {rank: token for token, rank in ranks.items()}
        self.ranks = {token.decode("latin-1"): rank for token, rank in ranks.items()}
        self.split = regex.compile(pattern).findall
        self.tokens = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for token in self.ranks:
            self.tokens.add_word(token, len(token))
        self.longest = max(map(len, ranks))
        self.halves: dict[str, tuple[str, str] | None] = {}
        self.shorter: dict[str, str] = {}
        self.names = {rank: token for token, rank in self.ranks.items()}
        self.fits = Remembered(lambda pair: self.compatible(self.names[pair >> 32], self.names[pair & 0xFFFFFFFF]),
                               REMEMBERED_BYTES)
        self.pieces = Remembered(lambda piece: np.array(self.encode_piece(piece.encode()), "<u4").tobytes(), REMEMBERED_BYTES)

    def last_merge(self, token: str) -> tuple[str, str] | None:
        """The two parts that the merges join last to make this token.

        None for a single byte, and for a token that the merges never make.
        """
        if token not in self.halves:
            parts, none = list(token), len(self.ranks)
            while len(parts) > 2:
                rank, i = min((self.ranks.get(a + b, none), i)
                              for i, (a, b) in enumerate(zip(parts, parts[1:])))
                if rank == none:
                    break
                parts[i:i + 2] = [parts[i] + parts[i + 1]]
            self.halves[token] = tuple(parts) if len(parts) == 2 else None
        return self.halves[token]

    def compatible(self, left: str, right: str) -> bool:
        """Whether the merges leave these two neighbours as they are.

        Undoes the merges inside both, latest first. At each moment the parts that touch
        must not have been a pair that is merged before either of them is used up.
        """
        ranks = self.ranks
        if any(len(t) > 1 and self.last_merge(t) is None for t in (left, right)):
            return False
        used_left = used_right = len(ranks)  # rank of the merge that uses up the part
        while True:
            joint = ranks.get(left + right)
            # Among equal ranks the leftmost pair is merged first.
            if joint is not None and joint < used_left and joint <= used_right:
                return False
            if len(left) == len(right) == 1:
                return True
            if len(right) == 1 or len(left) > 1 and ranks[left] > ranks[right]:
                used_left, left = ranks[left], self.last_merge(left)[1]
            else:
                used_right, right = ranks[right], self.last_merge(right)[0]

    def next_shorter(self, token: str) -> str:
        """The longest token that this one begins with; empty if none."""
        found = self.shorter.get(token)
        if found is None:
            found = self.shorter[token] = self.match(token[:-1])
        return found

    def match(self, text: str) -> str:
        """The longest token that the text begins with; empty if none."""
        while text:
            text = text[:self.tokens.longest_prefix(text)]
            if text in self.ranks:
                return text
            text = text[:-1]  # the beginning of a token, but none itself
        return text

    def encode_piece(self, piece: bytes) -> list[int]:
        """Ids of one match of the split pattern."""
        text = piece.decode("latin-1")
        if text in self.ranks:
            return [self.ranks[text]]
        chosen, start, dead = [], 0, set()
        ranks, fits = self.ranks, self.fits
        token = self.match(text[start:start + self.longest])
        while start < len(text):
            if not token:
                if not chosen:
                    raise ValueError("the ranks lack a token for some byte")
                # No token continues from here: go back and shorten the one before.
                dead.add(start)
                last = chosen.pop()
                start -= len(last)
                token = self.next_shorter(last)
            elif start + len(token) in dead or chosen and not fits[ranks[chosen[-1]] << 32 | ranks[token]]:
                token = self.next_shorter(token)
            else:
                chosen.append(token)
                start += len(token)
                token = self.match(text[start:start + self.longest])
        return [self.ranks[t] for t in chosen]

    def encode(self, text: str) -> bytes:
        """Ids of a text, as little-endian unsigned 32-bit integers."""
        return b"".join(map(self.pieces.__getitem__, self.split(text)))

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.token.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=2)
def _encoder(content: bytes, pattern: str) -> ByteEncoder:
    return ByteEncoder(parse_ranks(content), pattern)


def _change_column(df: DataFrame, source: str, targets: list[str], change) -> DataFrame:
    """Replaces column ``source`` by binary ``targets``; ``change()`` makes a function from a value to theirs."""
    names = [c for c in df.columns if c not in (source, *targets)]
    rows = df.select(*(F.col(f"`{c}`") for c in names), F.col(f"`{source}`").alias("__in"))
    schema = ", ".join([*(f"`{c}` {df.schema[c].dataType.simpleString()}" for c in names),
                        *(f"`{t}` binary" for t in targets)])

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        apply = change()
        for batch in slices(parts, "__in", 2 << 20):
            new = [apply(v.as_py()) for v in batch.column("__in")]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], *(pa.array([n[i] for n in new], pa.binary()) for i in range(len(targets)))],
                names=[*names, *targets])

    return rows.mapInArrow(batches, schema)


def encode_texts(docs: DataFrame, ranks: bytes, text_col: str = "text", ids_col: str = "ids",
                 pattern: str = PATTERN, decoded_col: str | None = None) -> DataFrame:
    """Replaces the text by its ids (binary, little-endian unsigned 32-bit).

    ``ranks`` is the content of a rank file. A null text counts as empty and has no ids. The
    names of special tokens are ordinary text. Other columns stay. With ``decoded_col``, that column
    holds the bytes which the ids stand for, so a round trip takes one pass and one table of tokens.
    """
    def change():
        encoder = _encoder(ranks, pattern)

        def apply(text: str | None) -> tuple[bytes, ...]:
            ids = encoder.encode(text or "")
            return (ids, encoder.decode(ids)) if decoded_col else (ids,)
        return apply

    return _change_column(docs, text_col, [ids_col, *([decoded_col] if decoded_col else [])], change)


def decode_ids(rows: DataFrame, ranks: bytes, ids_col: str = "ids", bytes_col: str = "decoded",
               ) -> DataFrame:
    """Adds the bytes that the ids stand for; null ids count as none. Other columns stay."""
    def change():
        encoder = _encoder(ranks, PATTERN)
        return lambda ids: (encoder.decode(ids or b""),)

    return _change_column(rows.withColumn("__ids", F.col(f"`{ids_col}`")), "__ids", [bytes_col], change)


def read_ranks(name: str = "byte_bpe_multi_50k.tiktoken", folder: str | None = None) -> bytes:
    """A rank file's content; the folder defaults to the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count and digests of each document's ids and of what they decode to."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return (encode_texts(docs, read_ranks(), decoded_col="decoded")
            .select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"),
                    F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")))
