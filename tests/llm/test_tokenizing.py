"""Byte-level BPE and packing against the tokenizer libraries themselves."""

from __future__ import annotations

import hashlib
import os
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings, strategies as st
from tokenizers import Tokenizer

from pageflow.llm import byte_bpe, packing

PARTS = st.lists(st.sampled_from([
    "the", "ing", "Th", " ", "  ", "\n", "\t", "\x1c", "　", "é", "ß", "İ", "Σ", "́", "日本", "का",
    "'s", "'", ".", "!!", "12", "½", "_", "😀", "<|endoftext|>", "x" * 70]) | st.text(max_size=5),
    max_size=30).map("".join)


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.read_ranks()


def test_encoding_equals_the_merges(ranks):
    table = byte_bpe.parse_ranks(ranks)
    ours = byte_bpe.ByteEncoder(table)
    theirs = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=table, special_tokens={})

    @settings(max_examples=400, deadline=None)
    @given(PARTS)
    def same(text):
        ids = ours.encode(text)
        assert np.frombuffer(ids, "<u4").tolist() == theirs.encode_ordinary(text)
        assert ours.decode(ids) == text.encode()

    same()
    same.hypothesis.inner_test("thetionandé" * 5000)


def test_stretches_equal_the_whole_text():
    content = packing.read_tokenizer()
    stretches, whole = packing.stretch_encoder(content), Tokenizer.from_str(content)
    whole.encode_special_tokens = True

    @settings(max_examples=400, deadline=None)
    @given(st.lists(PARTS | st.none(), min_size=1, max_size=4), st.integers(0, 3))
    def same(texts, skipped):
        column = pa.array(["left out"] * skipped + texts, pa.string()).slice(skipped)
        ids, starts = packing.encode_texts(column, stretches, 1)
        assert len(starts) == len(texts) + 1 and starts[-1] == len(ids)
        for text, first, last in zip(texts, starts, starts[1:]):
            assert ids[first:last].tolist() == [*whole.encode(text or "", add_special_tokens=False).ids, 1]

    same()


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(1, 12), max_size=9), st.integers(0, 30))
def test_fullest_combination_equals_trying_all(lengths, room):
    counts = np.bincount(lengths, minlength=31) if lengths else np.zeros(31, np.int64)
    chosen = packing.fullest(counts, room)
    sums = {sum(some) for n in range(len(lengths) + 1) for some in combinations(lengths, n)}
    assert sum(chosen) == max(s for s in sums if s <= room)
    assert not Counter(chosen) - Counter(lengths)


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_encoded_documents(spark, data_root, ranks, tables):
    folder = os.path.join(data_root, tables)
    theirs = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, special_tokens={},
                               mergeable_ranks=byte_bpe.parse_ranks(ranks))
    want = []
    for doc_id, text in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect():
        ids = np.array(theirs.encode_ordinary(text or ""), "<u4").tobytes()
        want.append((doc_id, len(ids) // 4, hashlib.sha256(ids).hexdigest(),
                     hashlib.sha256((text or "").encode()).hexdigest()))
    got = [tuple(r) for r in byte_bpe.encoded_documents(spark, folder).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def check_packing(rows, capacity):
    """Sequences are gapless from 0, and only a few of them are not full."""
    bins = defaultdict(list)
    for r in rows:
        bins[r["sequence_id"]].append((r["offset"], r["length"]))
    for parts in bins.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= capacity
    return len(bins)


def test_packed_documents(spark, data_root):
    folder = os.path.join(data_root, "odd")
    whole = Tokenizer.from_str(packing.read_tokenizer())
    whole.encode_special_tokens = True
    want = []
    for doc_id, text in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect():
        ids = [*whole.encode(text or "", add_special_tokens=False).ids, 1]
        for k, start in enumerate(range(0, len(ids), 4096)):
            part = np.array(ids[start:start + 4096], "<u4")
            want.append((doc_id, k, start, len(part), zlib.crc32(part.tobytes())))
    rows = packing.pack_documents(spark, folder).collect()
    assert sorted((tuple(r[:5]) for r in rows), key=str) == sorted(want, key=str)
    assert check_packing(rows, 4096) <= sum(w[3] for w in want) / 4096 * 1.01 + 1


def test_packing_odd_lengths(spark):
    lengths = [1] * 50 + [10] * 7 + [6, 4, 3, 3, 9, 7, 2, 8, 5]
    df = spark.createDataFrame([(n, "x") for n in lengths], "length long, offset string")
    rows = packing.pack_pieces(df, capacity=10).collect()
    assert sorted(r["length"] for r in rows) == sorted(lengths)
    assert check_packing(rows, 10) == -(-sum(lengths) // 10)
    assert packing.pack_pieces(df.limit(0), capacity=10).count() == 0
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert packing.packed_documents(empty, packing.read_tokenizer()).count() == 0
