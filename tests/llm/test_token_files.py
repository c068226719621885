"""Token files against the tokenizer itself, and what a reader can skip in them."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pageflow.llm.packing import read_tokenizer
from pageflow.llm.token_files import document_tokens, read_token_files, with_checksum, write_token_files

SCHEMA = "doc_id long, text string, part string"


def expected(docs: list[tuple]) -> list[tuple]:
    """(id, start, number of ids, checksum) of documents in ascending order of their ids."""
    tokenizer = Tokenizer.from_str(read_tokenizer())
    tokenizer.encode_special_tokens = True
    out, start = [], 0
    for doc_id, text in docs:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        out.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    return out


def test_documents(spark, data_root):
    for name in ("sf0.001", "odd"):
        folder = os.path.join(data_root, name)
        docs = pq.read_table(os.path.join(folder, "documents.parquet"), columns=["doc_id", "text"]).to_pylist()
        got = document_tokens(spark, folder).collect()
        assert sorted(map(tuple, got)) == expected(sorted((d["doc_id"], d["text"]) for d in docs))


def test_odd_rows(spark, tmp_path):
    rows = [(None, "first"), (1, None), (2, ""), (2, ""), (7, "long " * 50_000), (9, "Ünï <|endoftext|>")]
    write_token_files(spark.createDataFrame([(*r, "x") for r in rows], SCHEMA).repartition(3), f"{tmp_path}/a",
                      read_tokenizer())
    got = with_checksum(read_token_files(spark, f"{tmp_path}/a")).collect()
    # Of two equal rows, either can come first.
    assert sorted(map(tuple, got), key=lambda r: r[1]) == expected(rows)
    write_token_files(spark.createDataFrame([], SCHEMA), f"{tmp_path}/b", read_tokenizer())
    assert read_token_files(spark, f"{tmp_path}/b").collect() == []


def test_a_reader_skips_rows_by_document_id(spark, tmp_path):
    rows = spark.range(0, 40_000, 2).select(F.col("id").alias("doc_id"), F.lit("a few words").alias("text"))
    write_token_files(rows.coalesce(1), str(tmp_path / "t"), read_tokenizer())
    one = read_token_files(spark, str(tmp_path / "t")).where("doc_id = 20002")
    assert [r.doc_id for r in one.collect()] == [20002]
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(doc_id,20002)" in plan
    # Ids within a stripe's range that it does not hold are ruled out by its Bloom filter.
    orc, conf = spark._jvm.org.apache.orc, spark._jsc.hadoopConfiguration()
    names = [str(p) for p in (tmp_path / "t").glob("*.orc")]
    kinds = set()
    for name in names:
        reader = orc.OrcFile.createReader(spark._jvm.org.apache.hadoop.fs.Path(name), orc.OrcFile.readerOptions(conf))
        for stripe in reader.getStripes():
            footer = reader.rows().readStripeFooter(stripe)
            kinds |= {str(s.getKind()) for s in footer.getStreamsList()}
    assert {"ROW_INDEX", "BLOOM_FILTER_UTF8"} <= kinds
