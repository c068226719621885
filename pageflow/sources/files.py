"""Files that a run has written: which are still there, and deleting them."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs as pafs
from pyspark.sql import DataFrame, SparkSession, functions as F


def open_path(uri: str) -> tuple[pafs.FileSystem, str]:
    """The file system of a path or URI, and the path there."""
    if uri.startswith("/") or uri.startswith("file:"):
        return pafs.LocalFileSystem(), re.sub("^file:/*", "/", uri)
    return pafs.FileSystem.from_uri(uri)


def existing_files(files: DataFrame) -> DataFrame:
    """Those rows whose ``path`` is a file; looked up by the executors."""
    def present(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for uri in batch.column("path").to_pylist():
                system, path = open_path(uri)
                found.append(system.get_file_info(path).type == pafs.FileType.File)
            yield batch.filter(pa.array(found, pa.bool_()))

    return files.mapInArrow(present, files.schema)


def delete_files(files: DataFrame) -> None:
    """Deletes the file at each ``path``, on the executors; one that is gone already does no harm."""
    def delete(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri in batch.column("path").to_pylist():
                system, path = open_path(uri)
                folder, _, name = path.rpartition("/")
                # On local disks, a checksum file may lie beside it.
                for target in (path, f"{folder}/.{name}.crc"):
                    if system.get_file_info(target).type == pafs.FileType.File:
                        system.delete_file(target)
            yield batch.select(["path"])

    files.select("path").mapInArrow(delete, "path string").write.format("noop").mode("overwrite").save()


def remove_empty_folders(spark: SparkSession, files: DataFrame) -> None:
    """Removes the folders that held these files, unless something is left in them."""
    for (uri,) in files.select(F.regexp_replace("path", "/[^/]*$", "")).distinct().toLocalIterator():
        folder = spark._jvm.org.apache.hadoop.fs.Path(uri)
        system = folder.getFileSystem(spark._jsc.hadoopConfiguration())
        if system.exists(folder) and not len(system.listStatus(folder)):
            system.delete(folder, False)
