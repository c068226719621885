"""Exact duplicates by deterministic block naming.

A text is cut into blocks of a fixed size. Sorting all blocks gives every
distinct block an integer name, its rank. Then adjacent names are joined in
pairs, and sorting the pairs names them again, until each document is left
with one name: two texts have the same number of blocks and the same name
exactly when they are identical.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from pageflow.llm.tables import Workspace, read_table

BLOCK_BYTES = 16_384
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def normalized(text: Column) -> Column:
    """The text with each run of ASCII white space as one space; null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, " ")


def _ranks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Numbers the distinct blocks of a sorted partition from 0.

    ``edge`` keeps the first and the last block of the partition, to tell
    whether a run of equal blocks goes on in the next one.
    """
    part, rank, last, held = TaskContext.get().partitionId(), -1, None, None

    def edged(batch: pa.RecordBatch, row: int, block: pa.Scalar) -> pa.RecordBatch:
        edge = batch.column("edge").to_pylist()
        edge[row] = block.as_py()
        return batch.set_column(batch.schema.get_field_index("edge"), "edge",
                                pa.array(edge, pa.binary()))

    for batch in batches:
        if not batch.num_rows:
            continue
        block = batch.column("block")
        new = pc.not_equal(block.slice(1), block.slice(0, len(block) - 1))
        first = last is None or last != block[0]
        steps = pa.concat_arrays([pa.array([int(first)], pa.int64()), new.cast(pa.int64())])
        ranks = pc.add(pc.cumulative_sum(steps), rank)
        n = batch.num_rows
        out = pa.RecordBatch.from_arrays(
            [*(c for c, name in zip(batch.columns, batch.schema.names) if name != "block"),
             pa.array([part] * n, pa.int32()), ranks, pa.nulls(n, pa.binary())],
            names=[*(name for name in batch.schema.names if name != "block"), "part", "rank", "edge"])
        if last is None:
            out = edged(out, 0, block[0])
        if held is not None:
            yield held
        held, last, rank = out, block[n - 1], ranks[n - 1].as_py()
    if held is not None:
        yield edged(held, held.num_rows - 1, last)


def name_blocks(work: Workspace, rows: DataFrame) -> DataFrame:
    """Replaces the binary column ``block`` by ``name``: equal for equal blocks only.

    Rows are dealt out by ranges of (two hashes of the block, row), so a block
    that a third of all rows share spreads over many tasks. Within a task the
    blocks themselves are compared.
    """
    keys = [F.xxhash64("block"), F.xxhash64("block", F.lit(1))]
    ordered = (rows.repartitionByRange(*keys, "row").sortWithinPartitions(*keys, "block"))
    kept = [f for f in rows.schema.fields if f.name != "block"]
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept),
                        "part int, rank long, edge binary"])
    ranked = work.store(ordered.mapInArrow(_ranks, schema), "ranks")
    # One row for each partition that has any.
    edges = (ranked.where("edge is not null").groupBy("part")
             .agg(F.max("rank").alias("last_rank"),
                  F.min_by("edge", "rank").alias("first_block"),
                  F.max_by("edge", "rank").alias("last_block")))
    order = Window.orderBy("part")
    starts = (edges
              .withColumn("goes_on", F.coalesce(
                  F.col("first_block") == F.lag("last_block").over(order), F.lit(False)))
              .select("part", (F.sum(F.col("last_rank") + F.when(F.col("goes_on"), 0).otherwise(1))
                               .over(order) - F.col("last_rank")).alias("start")))
    return (ranked.join(starts, "part")
            .select(*(f.name for f in kept), (F.col("start") + F.col("rank")).alias("name")))


def text_identities(docs: DataFrame, text: Column, carried: dict[str, Column],
                    block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per row of ``docs``: ``row``, the carried columns, ``blocks`` and ``name``.

    Two rows have equal (``blocks``, ``name``) exactly when their texts are equal.
    """
    work = Workspace(docs.sparkSession, "block-names")
    blocks = F.greatest(F.lit(1), F.ceil(F.length("bytes") / block_bytes)).cast("int")
    cut = (docs.select(F.monotonically_increasing_id().alias("row"), text.alias("text"),
                       *(c.alias(name) for name, c in carried.items()))
           .withColumn("bytes", F.encode("text", "UTF-8"))
           .select("row", *carried, blocks.alias("blocks"), F.posexplode(F.transform(
               F.sequence(F.lit(0), blocks - 1),
               lambda i: F.substring("bytes", i * block_bytes + 1, F.lit(block_bytes)))
           ).alias("pos", "block")))
    names = name_blocks(work, cut.withColumn("left", F.col("blocks")))
    found = []
    while True:
        found.append(names.where("left = 1").select("row", *carried, "blocks", "name"))
        open_rows = names.where("left > 1")
        if open_rows.isEmpty():
            break
        pair = [F.max(F.when(F.col("pos") % 2 == side, F.col("name"))) for side in (0, 1)]
        paired = (open_rows.groupBy("row", F.floor(F.col("pos") / 2).cast("int").alias("pair"))
                  .agg(*(F.any_value(c).alias(c) for c in [*carried, "blocks", "left"]),
                       F.concat_ws(":", pair[0], pair[1]).cast("binary").alias("block")))
        names = name_blocks(work, paired.withColumnRenamed("pair", "pos")
                            .withColumn("left", F.ceil(F.col("left") / 2).cast("int")))
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Groups rows with equal texts and keeps the one with the smallest id.

    Texts are compared after turning each run of ASCII white space into one
    space; a null text counts as empty, so null, empty and no text at all form
    one group. Returns one row per input row: the id, ``keep_id``,
    ``group_size``, ``kept`` and ``text_sha256``. Rows that repeat an id are
    separate members of a group, of which one is kept. A null id is kept only if its
    whole group has none. Other columns of ``docs`` are ignored; an empty table gives
    an empty result.
    """
    plain = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("source_text"))
    text = normalized(F.col("source_text"))
    rows = text_identities(plain, text, {"id": F.col("id"), "digest": F.unhex(F.sha2(text, 256))},
                           block_bytes)
    rows = Workspace(docs.sparkSession, "identities").store(rows)
    groups = (rows.groupBy("blocks", "name")
              .agg(F.count("*").alias("group_size"),
                   F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "row")).alias("first")))
    return (rows.join(groups, ["blocks", "name"])
            .select(F.col("id").alias(id_col), F.col("first.id").alias("keep_id"), "group_size",
                    (F.col("row") == F.col("first.row")).alias("kept"),
                    F.lower(F.hex("digest")).alias("text_sha256")))


def duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which of the ``documents`` repeat another one's text, and which row stays."""
    return exact_duplicates(read_table(spark, tables_dir, "documents"))
