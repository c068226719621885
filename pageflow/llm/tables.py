"""Reading input tables and writing intermediate ones to shared storage."""

from __future__ import annotations

import ctypes
import posixpath
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from pageflow.session import scratch_dir


BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
#: Rows that an executor hands to a Python worker at a time. Texts and sets of n-grams are large, and their
#: batches lie outside the executor's heap.
TEXTS_IN_BATCH = 1000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One input table, ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


class Workspace:
    """A fresh folder on the session's shared checkpoint storage for one run.

    Writing an intermediate table there and reading it back cuts its lineage: a
    lost executor then repeats only the tasks that were running.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.root = scratch_dir(spark, name)
        self._count = 0
        self._made: dict[str, str] = {}

    def store(self, df: DataFrame, name: str = "table") -> DataFrame:
        self._count += 1
        path = posixpath.join(self.root, f"{self._count:03d}-{name}")
        batch_rows = self.spark.conf.get(BATCH_ROWS)
        self.spark.conf.set(BATCH_ROWS, min(TEXTS_IN_BATCH, int(batch_rows)))
        try:
            df.write.parquet(path)
        finally:
            self.spark.conf.set(BATCH_ROWS, batch_rows)
        self._made[name] = path
        return self.spark.read.schema(df.schema).parquet(path)

    def remove(self, name: str) -> None:
        """Deletes the table stored last under this name; nothing may read it any more."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self._made.pop(name))
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)


def give_back_memory() -> None:
    """Returns freed memory to the system.

    Worker processes serve many tasks in turn, and what the largest one needed stays with them otherwise.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # not every C library needs it
    if trim:
        trim(0)


def slices(batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = 16 << 20
           ) -> Iterator[pa.RecordBatch]:
    """Cuts record batches so that ``column`` holds about ``max_bytes`` at most in each.

    A value longer than that comes alone; nothing is dropped or shortened.
    """
    give_back_memory()
    for batch in batches:
        start = 0
        while start < batch.num_rows:
            rows = batch.num_rows - start
            while rows > 1 and batch.column(column).slice(start, rows).nbytes > max_bytes:
                rows = (rows + 1) // 2
            yield batch.slice(start, rows)
            start += rows
    give_back_memory()


def gathered(batches: Iterable[pa.RecordBatch], column: str, bytes_together: int) -> Iterator[pa.RecordBatch]:
    """Joins small record batches and cuts large ones, so that ``column`` holds one to two times ``bytes_together``.

    Only the last batch has less, and a longer value comes alone.
    """
    def joined() -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += batch.column(column).nbytes
            if size >= bytes_together:
                yield pa.concat_batches(held)
                held, size = [], 0
        if held:
            yield pa.concat_batches(held)

    return slices(joined(), column, 2 * bytes_together)
