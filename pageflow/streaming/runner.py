"""Running a stream to the end of the available input, with a checkpoint."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.utils import AnalysisException

from pageflow.session import settings


def run_available(stream: DataFrame, checkpoint: str,
                  handler: Callable[[DataFrame, int], None] | None = None,
                  sink: dict | None = None) -> None:
    """Processes everything available now, then stops.

    ``handler(batch, batch_id)`` runs per micro-batch (``foreachBatch``);
    otherwise ``sink`` gives a file sink's ``format``, ``path`` and
    ``partitionBy``. The checkpoint records which input each batch read, so a
    rerun with no new input adds nothing.
    """
    writer = stream.writeStream.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if handler is not None:
        writer = writer.foreachBatch(handler)
    else:
        writer = (writer.format(sink.get("format", "parquet")).option("path", sink["path"])
                  .outputMode("append"))
        if sink.get("partitionBy"):
            writer = writer.partitionBy(*sink["partitionBy"])
    query = writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Counting the keys would look up each one again when it is stored.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


# A batch of many small files is looked up by a few tasks; by default every file is a task of its own.
SMALL_FILES_CONF = {"spark.sql.sources.parallelPartitionDiscovery.parallelism": "64"}


def keyed_state(spark: SparkSession) -> AbstractContextManager[None]:
    """Streams started inside keep their state on executors' disks and save only each batch's changes."""
    return settings(spark, STATE_CONF)


def small_files(spark: SparkSession) -> AbstractContextManager[None]:
    """Streams and reads started inside expect many small files."""
    return settings(spark, SMALL_FILES_CONF)


def _nothing_stored(err: AnalysisException) -> bool:
    """Whether a read failed only for want of a folder or of files in it; any other failure must surface."""
    return err.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def read_store(spark: SparkSession, path: str, schema, *folders: str) -> DataFrame:
    """A batch-keyed store read back, or an empty frame when nothing is stored yet.

    With ``folders`` (names or patterns below the store), only these are listed and read.
    """
    try:
        return spark.read.schema(schema).option("basePath", path).parquet(*[f"{path}/{f}" for f in folders] or [path])
    except AnalysisException as err:
        if not _nothing_stored(err):
            raise
        return spark.createDataFrame([], schema)


def read_batch(spark: SparkSession, path: str, schema, batch_id: int) -> DataFrame:
    """One batch of a store, without looking at the others; empty when it has no rows."""
    return read_store(spark, f"{path}/batch_id={batch_id}", schema)


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by: tuple[str, ...] = ()) -> None:
    """Stores one batch's rows under ``batch_id=<id>``, replacing an earlier try of it."""
    out = df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by, "batch_id").parquet(path))


def read_output(spark: SparkSession, path: str) -> DataFrame | None:
    """Rows a job emitted batch by batch, or None when it has emitted none."""
    try:
        return spark.read.option("basePath", path).parquet(path).drop("batch_id")
    except AnalysisException as err:
        if not _nothing_stored(err):
            raise
        return None
