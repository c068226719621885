"""Token ids in ORC files that can be read in parts.

Documents are written in the order of their ids, with their token ids as integers, which ORC stores by
run-length encoding. Each stripe carries row indexes and a Bloom filter on document ids, so a reader
that asks for some documents skips the stripes and row groups without them, and stripes
are read side by side.

A document's place in the whole run of token ids follows from what the files say: each row holds the number of
ids before it in its part, and the parts follow each other.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from pageflow.llm.packing import TEXT_BYTES, encode_texts, read_tokenizer, stretch_encoder
from pageflow.llm.tables import Workspace, gathered, read_table

STRIPE_BYTES = 64 << 20
ROWS_INDEXED = 1000


def write_token_files(docs: DataFrame, path: str, tokenizer_json: str, id_col: str = "doc_id",
                      text_col: str = "text", end_id: int = 2) -> None:
    """Tokenises every text, adds ``end_id``, and writes the ids as new ORC files in ``path``.

    Rows hold the id, ``part`` (files in ascending order of ids), ``before`` (token ids earlier in the part),
    ``n_tokens`` and ``ids``. A null or empty text holds ``end_id`` alone. Document ids may be null, which come first,
    or repeat. Other columns are ignored.
    """
    plain = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
             .repartitionByRange("id").sortWithinPartitions("id").withColumn("part", F.spark_partition_id()))

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, before = stretch_encoder(tokenizer_json), 0
        for batch in gathered(batches, "text", TEXT_BYTES):
            ids, ends = encode_texts(batch.column("text"), encoder, end_id)
            numbers = pa.array(ids.view("<i4"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("part"), pa.array(before + ends[:-1]), pa.array(np.diff(ends)),
                 pa.ListArray.from_arrays(pa.array(ends, pa.int32()), numbers)],
                names=["id", "part", "before", "n_tokens", "ids"])
            before += int(ends[-1])

    kind = plain.schema["id"].dataType.simpleString()
    (plain.mapInArrow(encoded, f"id {kind}, part int, before long, n_tokens long, ids array<int>")
     .withColumnRenamed("id", id_col)
     .write.option("orc.bloom.filter.columns", id_col).option("orc.stripe.size", STRIPE_BYTES)
     .option("orc.row.index.stride", ROWS_INDEXED).option("compression", "zstd").orc(path))


def read_token_files(spark: SparkSession, path: str, id_col: str = "doc_id") -> DataFrame:
    """The id, ``start`` (token ids of all documents before it), ``n_tokens`` and ``ids`` of each document.

    A filter on the id is passed on to the files. Where each part starts is read from two
    columns of small integers; there is one such number for each part.
    """
    files = spark.read.orc(path)
    sizes = files.groupBy("part").agg(F.max(F.col("before") + F.col("n_tokens")).alias("size"))
    before = F.sum("size").over(Window.orderBy("part")) - F.col("size")
    return (files.join(F.broadcast(sizes.select("part", before.alias("shift"))), "part")
            .select(id_col, (F.col("shift") + F.col("before")).alias("start"), "n_tokens", "ids"))


def with_checksum(tokens: DataFrame, ids_col: str = "ids", checksum_col: str = "ids_crc32") -> DataFrame:
    """Replaces token ids by the CRC-32 of them as little-endian unsigned 32-bit integers."""
    names = [c for c in tokens.columns if c not in (ids_col, checksum_col)]

    def checked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(len(names))
            numbers, ends = ids.values.to_numpy().astype("<i4", copy=False), ids.offsets.to_numpy()
            sums = [zlib.crc32(numbers[a:b]) for a, b in zip(ends, ends[1:])]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(sums, pa.int64())],
                                             names=[*names, checksum_col])

    schema = ", ".join([*(f"`{c}` {tokens.schema[c].dataType.simpleString()}" for c in names), f"`{checksum_col}` long"])
    return tokens.select(*names, ids_col).mapInArrow(checked, schema)


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the token ids of all ``documents`` to files and describes what these hold."""
    path = f"{Workspace(spark, 'token-files').root}/documents"
    write_token_files(read_table(spark, tables_dir, "documents"), path, read_tokenizer())
    return with_checksum(read_token_files(spark, path))
