"""From raw documents to packed training sequences.

Each stage takes the session, the documents that the stage before it kept, and
the folder of input tables. Its result is written as Parquet and read again, so
a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F

from pageflow.llm import exact_dedup, near_dedup, packing, quality, secrets
from pageflow.llm.tables import Workspace, read_table


def _with_key(docs: DataFrame) -> DataFrame:
    """Adds a key that orders rows by id and tells apart rows that repeat one."""
    place = [F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("at")]
    return docs.select("*", F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", *place).alias("row_key"))


def _without(docs: DataFrame, judged: DataFrame) -> DataFrame:
    """The rows of ``docs`` except those that ``judged`` does not keep."""
    dropped = Workspace(docs.sparkSession, "dropped").store(judged.where("not kept").select("row_key"))
    return _with_key(docs).join(dropped, "row_key", "left_anti").select(*docs.columns)


def keep_good_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that the quality classifier rejects."""
    machine = quality.train(docs, read_table(spark, tables_dir, "labels"))
    return (quality.with_quality(docs, machine, score_col="text_quality")
            .where(F.col("text_quality") >= quality.ACCEPT_FROM).select(*docs.columns))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of documents with the same text, keeps the one with the smallest id."""
    return _without(docs, exact_dedup.exact_duplicates(_with_key(docs), id_col="row_key"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of each group of near duplicates, keeps the document with the smallest id."""
    return _without(docs, near_dedup.near_duplicates(_with_key(docs), id_col="row_key"))


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replaces secrets inside the texts; the documents stay."""
    clean = secrets.find_secrets(docs, mask="[secret]", spans_col="secret_spans")
    return clean.withColumn("n_chars", F.when(F.size("secret_spans") > 0, F.length("text")).otherwise(
        F.col("n_chars")).cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenises the documents and places them in sequences."""
    return packing.packed_documents(docs, packing.read_tokenizer())


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality classifier", keep_good_texts),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("secret scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to ``documents``."""
    work = Workspace(spark, "corpus")
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = work.store(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
