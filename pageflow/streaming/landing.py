"""Incremental jobs over the landing zone: append new documents, restate days."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from pageflow.functions.names import landing_name_parts
from pageflow.operators import flatten as FL, landing as L
from pageflow.plans.zones import Zones
from pageflow.schemas import RAW, RAW_COLUMNS, REPORT_ROWS
from pageflow.sources import catalog
from pageflow.sources.landing import documents_from_text, stream_landing_text
from pageflow.streaming.runner import read_store, run_available, small_files, write_batch

LANDING_FOLDERS = "landing/ga_events/*"
RESTATED_DATABASE = "analytics_raw"
RESTATED_TABLE = f"{RESTATED_DATABASE}.ga_events_restated"


def landing_stream(spark: SparkSession, root: str, files_per_batch: int = 50) -> DataFrame:
    """Landing documents as a stream: one row per file with path, property and rows."""
    return documents_from_text(stream_landing_text(spark, root, LANDING_FOLDERS, files_per_batch))


def incremental_ingest(spark: SparkSession, landing_root: str, zones: Zones,
                       files_per_batch: int = 50) -> DataFrame:
    """Flattens each new landing file exactly once, appending raw rows by date.

    The file sink and the checkpoint commit together at the end of a batch,
    so a rerun with no new files adds nothing and a restart repeats nothing.
    Returns the raw zone read back.
    """
    out = zones.path("raw_incremental")
    with small_files(spark):
        docs = landing_stream(spark, landing_root, files_per_batch)
        rows = FL.flatten_report(docs.where(~F.col("corrupt")), F.current_timestamp(),
                                 keep=["file_path", "property_id"])
        run_available(rows, zones.checkpoints, sink={"path": out, "partitionBy": ["date"]})
    schema = T.StructType([T.StructField("file_path", T.StringType()),
                           T.StructField("property_id", T.LongType())] + RAW.fields)
    return spark.read.schema(schema).parquet(out).select(*[f.name for f in schema.fields])


DOC_STORE = T.StructType([
    T.StructField("file_path", T.StringType()), T.StructField("property_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()), T.StructField("rows", REPORT_ROWS),
    T.StructField("report_date", T.DateType()), T.StructField("batch_id", T.LongType())])

RESTATED_DDL = ("date STRING, page_path STRING, source STRING, medium STRING, sessions STRING, "
                "total_users STRING, screen_page_views STRING, event_count STRING, "
                "processed_at TIMESTAMP, property_id BIGINT, report_date DATE")


def restate_days(spark: SparkSession, landing_root: str, zones: Zones,
                 files_per_batch: int = 50, table_name: str | None = None) -> DataFrame:
    """Keeps the raw zone equal to the newest valid fetch of each property and day.

    Valid documents are kept by report date. Only a document of the batch can
    take over a day, so a batch compares names and fetch times with those
    kept for its own dates, reads the rows of its own winners alone, and
    rewrites just their days: an older fetch arriving late changes nothing,
    and a day whose newest fetch is empty loses its partition.
    """
    store = zones.path("state", "documents")
    table_name = table_name or zones.table(RESTATED_TABLE)
    catalog.create_database(spark, RESTATED_DATABASE, zones.path("catalog", f"{RESTATED_DATABASE}.db"))
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table_name} ({RESTATED_DDL}) USING parquet "
              "OPTIONS ('partitionOverwriteMode' 'dynamic') PARTITIONED BY (property_id, report_date)")
    columns = spark.table(table_name).columns
    day = ["property_id", "report_date"]

    def handle(batch: DataFrame, batch_id: int) -> None:
        parts = landing_name_parts("file_path")
        docs = (batch.where(~F.col("corrupt"))
                .withColumn("report_date", parts["report_date"])
                .withColumn("fetched_at", parts["fetched_at"])
                .where(F.col("report_date").isNotNull())
                .select("file_path", "property_id", "fetched_at", "rows", "report_date"))
        write_batch(docs, store, batch_id, ("report_date",))
        arrived = read_store(spark, store, DOC_STORE, f"report_date=*/batch_id={batch_id}")
        dates = [r[0] for r in arrived.select("report_date").distinct().collect()]
        if not dates:
            return
        # Only the folders of the batch's own dates are listed, however much is stored.
        seen = read_store(spark, store, DOC_STORE, *[f"report_date={d.isoformat()}" for d in dates])
        known = seen.where(F.col("batch_id") <= batch_id).withColumn("valid", F.lit(True))
        newest = L.newest_valid(known, ["file_path", "batch_id"]).where(F.col("batch_id") == batch_id)
        changed = arrived.join(newest.select(*day, "file_path"), [*day, "file_path"], "left_semi")
        rows = FL.flatten_report(changed, F.current_timestamp(), keep=day)
        rows.select(*columns).write.insertInto(table_name, overwrite=True)
        # Days whose newest document holds no rows: their partitions are dropped.
        empty = changed.where(F.coalesce(F.size("rows"), F.lit(0)) == 0).select(*day).collect()
        if empty:
            gone = ", ".join(f"PARTITION (property_id={int(p)}, report_date='{d.isoformat()}')" for p, d in empty)
            spark.sql(f"ALTER TABLE {table_name} DROP IF EXISTS {gone}")

    with small_files(spark):
        run_available(landing_stream(spark, landing_root, files_per_batch), zones.checkpoints, handle)
    return spark.table(table_name).select(
        "property_id", "report_date", *RAW_COLUMNS)
