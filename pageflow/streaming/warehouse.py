"""Incremental load of raw rows into the warehouse, replacing whole dates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from pageflow.operators import clean as C
from pageflow.plans.refresh import distinct_dates, load, replace_dates
from pageflow.plans.zones import Zones
from pageflow.schemas import CLEANED, CLEANED_COLUMNS, RAW
from pageflow.streaming.runner import read_store, run_available, write_batch

MERGED_TABLE = "analytics.ga4_events_merged"
KEPT = T.StructType(CLEANED.fields + [T.StructField("batch_id", T.LongType())])
LOADS = T.StructType([f for f in KEPT if f.name in ("event_date", "processed_at", "batch_id")])


def raw_stream(spark: SparkSession, folder: str, files_per_batch: int = 1) -> DataFrame:
    """Raw rows read as a stream from a folder of Parquet files, oldest file first."""
    return (spark.readStream.schema(RAW).option("maxFilesPerTrigger", files_per_batch)
            .parquet(folder))


def incremental_warehouse_merge(spark: SparkSession, stream: DataFrame, start: DataFrame,
                                zones: Zones, table_name: str | None = None) -> DataFrame:
    """Loads raw rows as they arrive; each batch replaces the dates it carries.

    ``start`` is the table's content before the first batch. For every date,
    the table holds the loadable rows of that date's latest ``processed_at``
    seen so far, whichever batch brought them, so an older load arriving
    late never replaces a newer one and a load split over batches stays
    whole. Over-long rows go to the quarantine, but their load still counts. The table is seeded with
    ``start`` only when it is created, so a restart keeps what was merged.
    """
    table_name = table_name or zones.table(MERGED_TABLE)
    if not spark.catalog.tableExists(table_name):
        load(spark, start.select(*CLEANED_COLUMNS), zones, table_name, mode="truncate")
    store, loads = zones.path("state", "loadable"), zones.path("state", "loads")

    def handle(batch: DataFrame, batch_id: int) -> None:
        cleaned = C.clean(batch)
        ok, bad = C.split_by_limits(cleaned)
        write_batch(bad, zones.path("quarantine", "over_long_rows"), batch_id)
        write_batch(ok.select(*CLEANED_COLUMNS), store, batch_id, ("event_date",))
        write_batch(cleaned.select("event_date", "processed_at").distinct(), loads, batch_id)
        dates = distinct_dates(cleaned)
        if not dates:
            return

        def so_far(path: str, schema: T.StructType) -> DataFrame:
            return read_store(spark, path, schema).where(
                (F.col("batch_id") <= batch_id) & F.col("event_date").isin(*dates))

        latest = so_far(loads, LOADS).groupBy("event_date").agg(F.max("processed_at").alias("_latest"))
        current = (so_far(store, KEPT).join(latest, "event_date")
                   .where(F.col("processed_at").eqNullSafe(F.col("_latest")))
                   .select(*CLEANED_COLUMNS))
        replace_dates(spark, current, dates, zones, table_name)

    run_available(stream, zones.checkpoints, handle)
    return spark.table(table_name).select(*CLEANED_COLUMNS)
