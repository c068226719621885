"""The landing zone: one JSON report document per file.

Documents are written by the executors, each to its own file under the name
the caller gives (``landing_file_name``), never split or reformatted; files
already present are kept. They are read back either with the fixed nested
report schema (multi-line JSON, one document per file) or as whole texts.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from pageflow.functions.names import PROPERTY_FOLDER_PATTERN
from pageflow.operators.landing import parse_documents
from pageflow.session import settings

_SCHEME = r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?"

# What a Python worker gets at a time. A document can hold a whole report, so the usual 10,000 may be gigabytes.
FEW_DOCUMENTS = {"spark.sql.execution.arrow.maxRecordsPerBatch": "16",
                 "spark.sql.execution.arrow.maxBytesPerBatch": str(8 << 20)}

WRITTEN = T.StructType([T.StructField("file_path", T.StringType()),
                        T.StructField("bytes", T.LongType()),
                        T.StructField("written", T.BooleanType())])


def _local_path(uri: str) -> str:
    """The path part of a folder URI (``file:/x``, ``file:///x`` or ``/x``)."""
    return re.sub(_SCHEME, "", uri).rstrip("/") or "/"


def _document_writer(root: str):
    """The per-partition writer; self-contained so executors need only pyarrow."""
    scheme = _SCHEME

    def write(batches):
        import re as _re
        import uuid

        import pyarrow as pa
        import pyarrow.fs as pafs

        if root.startswith("/") or _re.match(r"^file:", root):
            fs, base = pafs.LocalFileSystem(), _re.sub(scheme, "", root).rstrip("/")
        else:
            fs, base = pafs.FileSystem.from_uri(root)
            base = base.rstrip("/")
        for batch in batches:
            sizes, written = [], []
            for rel, body in zip(batch.column("file_path"), batch.column("body")):
                data = body.as_buffer()
                target = f"{base}/{rel.as_py().lstrip('/')}"
                parent, name = target.rsplit("/", 1)
                info = fs.get_file_info(target)
                if info.type != pafs.FileType.NotFound:
                    sizes.append(info.size)
                    written.append(False)
                    continue
                fs.create_dir(parent, recursive=True)
                # Written under a hidden name, then moved into place, so a
                # reader never sees half a document and a retried task
                # finds the finished file.
                tmp = f"{parent}/.{name}.{uuid.uuid4().hex}.tmp"
                with fs.open_output_stream(tmp) as out:
                    out.write(data)
                fs.move(tmp, target)
                sizes.append(data.size)
                written.append(True)
            yield pa.RecordBatch.from_arrays(
                [batch.column("file_path"), pa.array(sizes, pa.int64()), pa.array(written, pa.bool_())],
                ["file_path", "bytes", "written"])
        pa.default_memory_pool().release_unused()
    return write


def write_landing(docs: DataFrame, root: str, manifest: str | None = None) -> DataFrame | None:
    """Stores each ``body`` as the file ``root/file_path``; runs as soon as called.

    The writes are spread over the executors, which hold a few documents at a
    time; an existing file of the same name is kept as it is. When
    ``manifest`` names a folder, one row per document (its byte size and
    whether this run wrote it) is appended there as Parquet and returned; the
    list never passes through the driver.
    """
    spark = docs.sparkSession
    out = docs.select("file_path", "body").mapInArrow(_document_writer(root), WRITTEN)
    with settings(spark, FEW_DOCUMENTS):
        if manifest is None:
            out.write.format("noop").mode("overwrite").save()
            return None
        out.write.mode("append").parquet(manifest)
    return spark.read.schema(WRITTEN).parquet(manifest)


def relative_path(file_uri, root: str):
    """The path of a file below ``root``, from a reader's ``_metadata.file_path``."""
    base = _local_path(root)
    stripped = F.regexp_replace(file_uri, _SCHEME, "")
    return F.when(F.startswith(stripped, F.lit(base + "/")),
                  F.substring(stripped, len(base) + 2, 1 << 30))


def read_landing(spark: SparkSession, root: str) -> DataFrame:
    """Landing documents read with the fixed report schema, one row per file.

    Columns: ``file_path`` below the root, ``property_id`` from the folder
    name, ``corrupt`` (the file is not one JSON object) and ``rows``.
    """
    return documents_from_text(read_landing_text(spark, root))


def documents_from_text(files: DataFrame) -> DataFrame:
    """Parses whole landing files (``file_path``, ``text``), in batches or as a stream."""
    prop = F.regexp_extract("file_path", PROPERTY_FOLDER_PATTERN, 1)
    return parse_documents(files, "text").select(
        "file_path", F.when(prop != "", prop.try_cast("bigint")).alias("property_id"),
        (~F.col("valid")).alias("corrupt"), "rows")


def read_landing_text(spark: SparkSession, root: str) -> DataFrame:
    """Every landing file as one whole text, with its path below the root; files without any bytes are passed over."""
    df = spark.read.text(root, wholetext=True, recursiveFileLookup=True, pathGlobFilter="*.json")
    return df.select(relative_path(F.col("_metadata.file_path"), root).alias("file_path"),
                     F.col("value").alias("text"))


def stream_landing_text(spark: SparkSession, root: str, folders: str, files_per_batch: int) -> DataFrame:
    """New landing files in these folders below the root as a stream of whole texts.

    The pattern names folders, which are listed whole; one that names files would look up each of them alone.
    """
    df = (spark.readStream.option("maxFilesPerTrigger", files_per_batch)
          .text(f"{root.rstrip('/')}/{folders}", wholetext=True, pathGlobFilter="*.json"))
    return df.select(relative_path(F.col("_metadata.file_path"), root).alias("file_path"), F.col("value").alias("text"))
