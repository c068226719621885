"""Jobs over landing documents: flattening, snapshots, audits and the zone files.

``report_files`` holds one row per landing file: its path below the landing
root, property, storage time and body text.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, functions as F

from pageflow.functions.names import landing_name_parts
from pageflow.operators import flatten as FL, landing as L
from pageflow.operators.discovery import discovered_fields, schema_of
from pageflow.plans.params import clock_date, span, table
from pageflow.session import scratch_dir
from pageflow.sources import catalog, landing as LZ

LANDING_RETENTION_DAYS = 30
LANDING_TABLE = "analytics_landing.ga_events_landing"


def report_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "report_files")


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing files with name parts, validity and parsed rows (no body text)."""
    files = report_files(spark, tables_dir).select("file_path", "property_id", "body")
    return L.with_name_parts(L.parse_documents(files))


def _valid_rows(spark, tables_dir):
    docs = documents(spark, tables_dir).where("valid")
    return FL.explode_rows(docs, ["file_path"])


def explode_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per report row of every valid document, with its value counts."""
    docs = documents(spark, tables_dir).where("valid")
    return FL.row_shape(docs, ["file_path"])


def extract_dimensions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dimension positions 0-3 of every report row, bound to their names."""
    rows = _valid_rows(spark, tables_dir)
    r = F.col("row")
    return rows.select("file_path", F.col("row_index").cast("int").alias("row_index"),
                       *[FL.dimension(r, i).alias(n) for i, n in
                         enumerate(["date", "page_path", "source", "medium"])])


def extract_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metric positions 0-3 of every report row, bound to their names."""
    rows = _valid_rows(spark, tables_dir)
    r = F.col("row")
    return rows.select("file_path", F.col("row_index").cast("int").alias("row_index"),
                       *[FL.metric(r, i).alias(n) for i, n in
                         enumerate(["sessions", "total_users", "screen_page_views", "event_count"])])


def empty_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flattening the valid documents that hold no report rows: no rows, full schema."""
    docs = documents(spark, tables_dir).where(
        F.col("valid") & (F.col("rows").isNull() | (F.size("rows") == 0)))
    return FL.flatten_report(docs)


def landing_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report date, fetch time and property read back out of each file path."""
    parts = landing_name_parts("file_path")
    return report_files(spark, tables_dir).select(
        "file_path", *[parts[k].alias(k) for k in
                       ("path_property_id", "report_date", "fetched_at", "rebuilt_name")])


def decode_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each body parsed into the fixed report structure, with its row count."""
    docs = L.parse_documents(report_files(spark, tables_dir).select("file_path", "body"))
    return docs.select("file_path", "rows", F.size("rows").cast("int").alias("row_count"))


def ingest_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file: report date, row count and status as the ingest step reports it."""
    return L.ingest_summary(documents(spark, tables_dir))


def zone_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files, bytes and report-date range per property in the landing zone."""
    files = report_files(spark, tables_dir).select(
        "file_path", "property_id", F.octet_length("body").alias("bytes"))
    return L.zone_inventory(L.with_name_parts(files))


def latest_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest valid fetch of each property and report date."""
    return L.latest_snapshot(documents(spark, tables_dir))


def refetch_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How repeated fetches of a report date differ, and which one counts."""
    return L.refetch_audit(documents(spark, tables_dir))


def data_freshness(spark: SparkSession, tables_dir: str, clock: datetime | None = None) -> DataFrame:
    """Per property: how current its valid landed reports are."""
    return L.data_freshness(table(spark, tables_dir, "properties"), documents(spark, tables_dir),
                            clock_date(spark, clock))


def ingest_gaps(spark: SparkSession, tables_dir: str, clock: datetime | None = None) -> DataFrame:
    """The stretches of report dates a backfill has to fetch, per property."""
    return L.ingest_gaps(table(spark, tables_dir, "properties"), documents(spark, tables_dir), *span(spark, clock))


def landing_retention(spark: SparkSession, tables_dir: str, clock: datetime | None = None,
                      days: int = LANDING_RETENTION_DAYS) -> DataFrame:
    """Landing files the 30-day retention keeps as of the clock date."""
    files = L.with_name_parts(report_files(spark, tables_dir).select("file_path", "property_id"))
    return L.landing_retention(files, clock_date(spark, clock), days)


def write_zone(spark: SparkSession, tables_dir: str, root: str | None = None) -> str:
    """Writes every report file below a landing root; returns the root."""
    root = root or scratch_dir(spark, "landing")
    LZ.write_landing(report_files(spark, tables_dir), root)
    return root


def landing_sink(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Stores each document as its own file, then reads the zone back as text.

    Per file: the path below the root, its UTF-8 size and whether its text
    equals the document exactly.
    """
    root = write_zone(spark, tables_dir, root)
    # Texts are compared by SHA-256 digest, so the join moves digests, not documents.
    back = LZ.read_landing_text(spark, root).select(
        "file_path", F.octet_length("text").cast("bigint").alias("bytes"),
        F.sha2("text", 256).alias("_read"))
    bodies = report_files(spark, tables_dir).select("file_path", F.sha2("body", 256).alias("_sent"))
    return (back.join(bodies, "file_path", "left")
            .select("file_path", "bytes",
                    F.coalesce(F.col("_read") == F.col("_sent"), F.lit(False)).alias("same_text")))


def landing_scan(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """The landing zone read with the fixed nested schema, marking corrupt files."""
    root = write_zone(spark, tables_dir, root)
    return LZ.read_landing(spark, root).select("file_path", "corrupt", "rows")


def schema_discovery(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """The landing schema inferred over every valid document, one row per leaf field.

    The landing table definition in the catalog is created or replaced with it.
    """
    root = write_zone(spark, tables_dir, root)
    # Fields are metadata of bounded size; their types were found by the executors.
    fields = [tuple(r) for r in discovered_fields(LZ.read_landing_text(spark, root), "text").collect()]
    if fields:
        schema = schema_of([(tuple(path), kind) for _, kind, path in fields])
        catalog.create_database(spark, LANDING_TABLE.split(".")[0], f"{root}/../catalog/landing.db")
        catalog.define_table(spark, LANDING_TABLE, root, schema,
                             options={"recursiveFileLookup": "true", "pathGlobFilter": "*.json"})
    return spark.createDataFrame([f[:2] for f in fields], "field string, type string")


def report_source(spark: SparkSession, tables_dir: str, clock: datetime | None = None) -> DataFrame:
    """One report fetch per property and day of the span, answered from recorded responses.

    The landing files stand in for the remote service's recorded answers;
    with ``http_fetcher`` the same job queries the live service.
    """
    from pageflow.sources.report_service import fetch_reports, recorded_fetcher, requests_for

    root = write_zone(spark, tables_dir)
    start, end = span(spark, clock)
    requests = requests_for(table(spark, tables_dir, "properties"), start, end)
    return fetch_reports(requests, recorded_fetcher(root), parallelism=spark.sparkContext.defaultParallelism)
