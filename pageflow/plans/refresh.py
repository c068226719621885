"""The pipeline's jobs that write zones and tables.

daily ingest (hits -> landing documents), landing to raw, raw to warehouse,
the enhanced model, the scheduled refresh that chains them, the warehouse
upsert and loads, and the backfill. Each job works in a set of zones
(``Zones``) on shared storage and returns what it stored, read back.
"""

from __future__ import annotations

import uuid
from datetime import date, datetime, timedelta, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession, functions as F, types as T

from pageflow.functions.parsing import utc_date
from pageflow.functions.names import FILE_PREFIX, FILE_SUFFIX, landing_name_parts
from pageflow.operators import clean as C, flatten as FL, hits as H, landing as L, model as M
from pageflow.operators import quality as Q, report as R
from pageflow.operators.merge import newest_by_key
from pageflow.operators.sessions import sessionize as sessionize_hits
from pageflow.plans.params import report_day, run_clock, span, table
from pageflow.plans.traffic import day_report, distinct_hits
from pageflow.plans.zones import Zones
from pageflow.schemas import CLEANED_COLUMNS, CLEANED_DDL, RAW, RAW_COLUMNS, REPORT_ROWS
from pageflow.sources import catalog, landing as LZ, raw_zone, warehouse as W
from pageflow.sources.versions import VersionedTable

LANDING_FOLDER = "landing/ga_events"
RAW_TABLE = "analytics_raw.ga_events_raw"
PROPERTY_CLEANED_TABLE = "analytics.property_events_cleaned"
PROPERTY_ENHANCED_TABLE = "analytics.property_events_enhanced"
PROPERTY_CLEANED_DDL = f"property_id BIGINT, {CLEANED_DDL}"


def _utc(ts: datetime) -> datetime:
    return ts.astimezone(timezone.utc) if ts.tzinfo else ts.replace(tzinfo=timezone.utc)


def landing_documents(report: DataFrame, fetched_at) -> DataFrame:
    """Report rows nested into documents with their landing path and JSON body.

    ``fetched_at`` is a UTC datetime for all documents, or a Column holding
    each document's fetch time as ``yyyyMMdd_HHmmss`` text.
    """
    fetch = (F.lit(_utc(fetched_at).strftime("%Y%m%d_%H%M%S"))
             if isinstance(fetched_at, datetime) else fetched_at)
    docs = R.to_documents(report)
    name = F.concat(F.lit(FILE_PREFIX), F.date_format("report_date", "yyyy-MM-dd"), F.lit("_"),
                    fetch, F.lit(FILE_SUFFIX))
    path = F.concat(F.lit(f"{LANDING_FOLDER}/property_id="), F.col("property_id").cast("string"),
                    F.lit("/"), name)
    return docs.select("property_id", "report_date", path.alias("file_path"),
                       F.to_json(F.struct("rows"), {"pretty": "true"}).alias("body"),
                       F.size("rows").cast("int").alias("rows_count"))


def store_documents(docs: DataFrame, zones: Zones) -> DataFrame:
    """Writes documents to the landing zone and appends their ingest summary.

    The summary (name, report date, rows_count and status 200) is stored as
    Parquet in the audit zone and returned.
    """
    written = LZ.write_landing(docs.select("file_path", "body"), zones.landing,
                               manifest=zones.path("audit", "landing_writes"))
    summary = (docs.select("file_path", "property_id", "report_date", "rows_count")
               .withColumn("status", F.lit(200)))
    summary.write.mode("append").parquet(zones.path("audit", "ingest_summary"))
    return written


def daily_ingest(spark: SparkSession, tables_dir: str, clock: datetime | None = None,
                 zones: Zones | None = None, row_limit: int = R.DEFAULT_ROW_LIMIT) -> DataFrame:
    """Yesterday's per-property report from hits, stored as one landing document each.

    Returns the stored report rows (at most ``row_limit`` per property).
    """
    zones = zones or Zones.fresh(spark, "daily_ingest")
    now = run_clock(spark, clock)
    day = report_day(spark, now)
    report = day_report(spark, tables_dir, day, row_limit).checkpoint()
    store_documents(landing_documents(report, now), zones)
    return report.select("property_id", "report_date", *R.REPORT_DIMENSIONS, *R.REPORT_METRICS)


def backfill_reports(spark: SparkSession, tables_dir: str, clock: datetime | None = None,
                     zones: Zones | None = None, row_limit: int = R.DEFAULT_ROW_LIMIT) -> DataFrame:
    """The daily report for every day of the span, as each next morning's run made it.

    Each day's document is named with the fetch time of that following
    morning, so a rerun finds every file present and writes nothing, and a
    resumed run computes only the property-days still missing a document.
    Returns the reports of the whole span, read back from the documents.
    """
    zones = zones or Zones.fresh(spark, "backfill")
    now = run_clock(spark, clock)
    start, end = span(spark, now)
    hits = (H.in_window(distinct_hits(table(spark, tables_dir, "hits")), start, end)
            .withColumn("report_date", utc_date("ts")))
    done = _documented_days(spark, zones)
    if done is not None:
        hits = hits.join(done, ["property_id", "report_date"], "left_anti")
    report = R.daily_report(sessionize_hits(hits), row_limit=row_limit).checkpoint()
    time_of_day = now.strftime("%H%M%S")
    fetch = F.concat(F.date_format(F.date_add("report_date", 1), "yyyyMMdd"), F.lit("_" + time_of_day))
    store_documents(landing_documents(report, fetch), zones)
    if _documented_days(spark, zones) is None:  # no hits, so no documents
        return report.select("property_id", "report_date", *R.REPORT_DIMENSIONS, *R.REPORT_METRICS)
    return documented_reports(spark, zones).where(F.col("report_date").between(F.lit(start), F.lit(end)))


def documented_reports(spark: SparkSession, zones: Zones) -> DataFrame:
    """The typed report rows of each property and day's newest document in the landing zone."""
    docs = L.with_name_parts(LZ.read_landing(spark, zones.landing)).withColumn("valid", ~F.col("corrupt"))
    day = ["property_id", "report_date"]
    rows = FL.flatten_report(L.newest_valid(docs, ["rows"]), keep=day)
    return rows.select(*day, *R.REPORT_DIMENSIONS, *[F.col(m).cast("bigint").alias(m) for m in R.REPORT_METRICS])


def _documented_days(spark: SparkSession, zones: Zones) -> DataFrame | None:
    """(property_id, report_date) pairs that already have a landing document."""
    try:
        files = (spark.read.format("binaryFile").option("recursiveFileLookup", True)
                 .option("pathGlobFilter", "*.json").load(zones.landing).select("path"))
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    parts = landing_name_parts(F.col("path"))
    return files.select(parts["path_property_id"].alias("property_id"),
                        parts["report_date"].alias("report_date")).distinct()


def flatten_newest(docs: DataFrame, processed_at: datetime) -> DataFrame:
    """Raw rows of the newest valid document of each property and report date.

    A document without report rows gives one row that is not ``reported``, so
    that it, too, replaces what an earlier fetch of its day left in the zone.
    """
    newest = L.newest_valid(docs, ["rows"]).withColumn("reported", F.coalesce(F.size("rows") > 0, F.lit(False)))
    nothing = F.array(F.lit(None).cast(REPORT_ROWS.elementType))
    return FL.flatten_report(newest.withColumn("rows", F.when(F.col("reported"), F.col("rows")).otherwise(nothing)),
                             F.lit(processed_at), keep=["property_id", "report_date", "reported"])


def landing_to_raw(spark: SparkSession, tables_dir: str, clock: datetime | None = None,
                   zones: Zones | None = None) -> DataFrame:
    """Flattens the newest valid landing document of each property and day into raw rows.

    Invalid documents are counted in the audit zone instead of failing the
    run. The raw zone is partitioned by property and the report date of the
    document's name, since rows write their date in two forms, and only the
    partitions written are replaced. Returns the raw zone read back.
    """
    zones = zones or Zones.fresh(spark, "landing_to_raw")
    processed_at = run_clock(spark, clock)
    files = table(spark, tables_dir, "report_files").select("file_path", "property_id", "body")
    seen = Observation()
    docs = L.with_name_parts(L.parse_documents(files))
    totals = [F.count(F.lit(1)).alias("documents"), F.count_if(~F.col("valid")).alias("invalid_documents")]
    raw = flatten_newest(docs.observe(seen, *totals), processed_at)
    raw_zone.write_raw(raw, zones.raw, mode="overwrite", partition_by=("property_id", "report_date"))
    # Counted while flattening; only where no document is valid, in a pass of its own.
    counts = Q.observed(seen) or docs.agg(*totals).first().asDict()
    (spark.createDataFrame([(counts["documents"], counts["invalid_documents"], processed_at)], "documents long, invalid_documents long, processed_at timestamp")
     .write.mode("append").parquet(zones.path("audit", "landing_to_raw")))
    return read_property_raw(spark, zones.raw)


def read_property_raw(spark: SparkSession, path: str) -> DataFrame:
    """A raw zone partitioned by property and report date, read with its fixed schema."""
    schema = T.StructType(RAW.fields + [T.StructField("reported", T.BooleanType()),
                                        T.StructField("property_id", T.LongType()),
                                        T.StructField("report_date", T.DateType())])
    df = spark.read.schema(schema).option("basePath", path).parquet(path).where("reported")
    return df.select("property_id", *RAW_COLUMNS)


def warehouse_home(spark: SparkSession, zones: Zones, database: str) -> str:
    """Where a new database keeps its tables: below ``spark.pageflow.warehouse``, else below the zones."""
    home = spark.conf.get("spark.pageflow.warehouse", None)
    return f"{home.rstrip('/')}/{database}.db" if home else zones.path("catalog", f"{database}.db")


def warehouse(spark: SparkSession, zones: Zones, table_name: str | None = None,
              ddl: str = CLEANED_DDL) -> VersionedTable:
    """The warehouse table of these zones, or another one with its columns in ``ddl``.

    A later load in the same zones finds what is there, and one in other zones leaves it alone.
    """
    table_name = table_name or zones.table(W.CLEANED_TABLE)
    home = warehouse_home(spark, zones, table_name.split(".")[0])
    return VersionedTable(spark, table_name, ddl, zones.path("manifests", table_name), home)


def load(spark: SparkSession, rows: DataFrame, zones: Zones, table_name: str | None = None,
         mode: str = "truncate", ddl: str = CLEANED_DDL) -> DataFrame:
    """Loads cleaned rows into the warehouse table and returns the table read back.

    ``truncate`` puts the rows in place of all others, ``append`` adds them, and ``replace_dates`` puts them in
    place of the event dates that they carry. The rows are written once, and readers see them only when
    all are there. Text longer than its column fails the load and changes nothing.
    """
    if mode not in ("truncate", "replace_dates", "append"):
        raise ValueError(f"unknown load mode {mode!r}")
    target = warehouse(spark, zones, table_name, ddl)
    target.publish(rows, None if mode == "truncate" else set(), replace_loaded=mode == "replace_dates")
    return target.read()


def replace_dates(spark: SparkSession, rows: DataFrame, dates: set[date], zones: Zones,
                  table_name: str | None = None) -> DataFrame:
    """Puts ``rows`` in place of all rows of ``dates``; a date that has none of them ends up empty."""
    target = warehouse(spark, zones, table_name)
    target.publish(rows, dates, replace_loaded=True)
    return target.read()


def distinct_dates(rows: DataFrame) -> set[date]:
    """The event dates of ``rows``: one value per calendar day at most."""
    return {r[0] for r in rows.select("event_date").distinct().collect()}


def loadable(raw: DataFrame, zones: Zones, name: str = "over_long_rows", keep: list[str] | None = None) -> DataFrame:
    """Cleaned raw rows that fit the table; over-long rows go to the quarantine."""
    ok, bad = C.split_by_limits(C.clean(raw, keep))
    bad.write.mode("append").parquet(zones.path("quarantine", name))
    return ok


def raw_to_warehouse(spark: SparkSession, tables_dir: str, zones: Zones | None = None) -> DataFrame:
    """Types raw rows, drops those without date or page, and fully refreshes the table."""
    zones = zones or Zones.fresh(spark, "raw_to_warehouse")
    rows = loadable(table(spark, tables_dir, "raw_rows").select(*RAW_COLUMNS), zones)
    return load(spark, rows, zones, mode="truncate")


def _start_target(spark: SparkSession, tables_dir: str, zones: Zones) -> None:
    """Fills the warehouse table with the rows it starts from, unless it exists already."""
    if warehouse(spark, zones).exists():
        return
    before = table(spark, tables_dir, "warehouse_rows").select(*CLEANED_COLUMNS)
    load(spark, before, zones, mode="truncate")


def warehouse_table(spark: SparkSession, tables_dir: str, zones: Zones | None = None) -> DataFrame:
    """Creates the analytics schema and typed table if absent, loads rows, reads them back."""
    zones = zones or Zones.fresh(spark, "warehouse_table")
    rows = table(spark, tables_dir, "warehouse_rows").select(*CLEANED_COLUMNS)
    return load(spark, rows, zones, mode="truncate")


def truncate_load(spark: SparkSession, tables_dir: str, zones: Zones | None = None) -> DataFrame:
    """Full refresh: the table ends up holding exactly the newly cleaned rows."""
    zones = zones or Zones.fresh(spark, "truncate_load")
    _start_target(spark, tables_dir, zones)
    rows = loadable(table(spark, tables_dir, "raw_rows").select(*RAW_COLUMNS), zones)
    return load(spark, rows, zones, mode="truncate")


def append_load(spark: SparkSession, tables_dir: str, zones: Zones | None = None) -> DataFrame:
    """Loads newly cleaned rows without emptying the table first."""
    zones = zones or Zones.fresh(spark, "append_load")
    _start_target(spark, tables_dir, zones)
    rows = loadable(table(spark, tables_dir, "raw_rows").select(*RAW_COLUMNS), zones)
    return load(spark, rows, zones, mode="append")


def warehouse_upsert(spark: SparkSession, tables_dir: str, zones: Zones | None = None) -> DataFrame:
    """Replaces every event date the fresh rows carry and keeps all other dates.

    Over-long rows are not loaded, but their dates are replaced as well.
    """
    zones = zones or Zones.fresh(spark, "warehouse_upsert")
    _start_target(spark, tables_dir, zones)
    raw = table(spark, tables_dir, "raw_rows").select(*RAW_COLUMNS)
    return replace_dates(spark, loadable(raw, zones), distinct_dates(C.clean(raw)), zones)


def warehouse_key_merge(spark: SparkSession, tables_dir: str, zones: Zones | None = None) -> DataFrame:
    """Merges the raw zone's newest figures into the warehouse table, one row for each report key.

    Only the event dates that raw rows carry are compared, and dates that other loads wrote since the last
    merge. Of these, only dates where a key changed are written again, so a second merge writes nothing.
    """
    zones = zones or Zones.fresh(spark, "warehouse_key_merge")
    _start_target(spark, tables_dir, zones)
    target = warehouse(spark, zones)
    run = zones.staging(f"key-merge-{uuid.uuid4().hex[:12]}")
    incoming = W.stage(loadable(table(spark, tables_dir, "raw_rows").select(*RAW_COLUMNS), zones), f"{run}/incoming")
    dates = distinct_dates(incoming) | {day for day, _, one_row_per_key in target.manifest() if not one_row_per_key}
    current = target.read().where(F.col("event_date").isin(*dates))
    merged = W.stage(newest_by_key(current, incoming), f"{run}/merged")
    changed = distinct_dates(merged.where("changed"))
    if changed:
        target.publish(merged.where(F.col("event_date").isin(*changed)).select(*CLEANED_COLUMNS), changed,
                       one_row_per_key=True)
    target.note_one_row_per_key(dates)
    return target.read()


def record_not_null_checks(df: DataFrame, zones: Zones, now: datetime) -> DataFrame:
    """Runs the six not-null tests and appends their results to the audit zone."""
    return _record_checks(Q.not_null_checks(df), zones, now)


def _record_checks(checks: DataFrame, zones: Zones, now: datetime) -> DataFrame:
    checks = checks.withColumn("tested_at", F.lit(now))
    checks.write.mode("append").parquet(zones.path("audit", "not_null_checks"))
    return checks


def enhanced_model_build(spark: SparkSession, tables_dir: str, clock: datetime | None = None,
                         zones: Zones | None = None) -> DataFrame:
    """Tests the cleaned rows for nulls, then materializes the enhanced model table."""
    zones = zones or Zones.fresh(spark, "enhanced_model_build")
    now = run_clock(spark, clock)
    cleaned = table(spark, tables_dir, "warehouse_rows").select(*CLEANED_COLUMNS)
    record_not_null_checks(cleaned, zones, now)
    return materialize_enhanced(spark, M.enhance(cleaned, now), zones)


def materialize_enhanced(spark: SparkSession, enhanced: DataFrame, zones: Zones,
                         table_name: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Replaces the enhanced table as a whole and returns it read back."""
    table_name = table_name or zones.table(W.ENHANCED_TABLE)
    db = table_name.split(".")[0]
    catalog.create_database(spark, db, warehouse_home(spark, zones, db))
    staged = W.stage(enhanced, zones.staging(table_name))
    (staged.write.format(fmt).mode("overwrite")
     .option("path", zones.path("warehouse", table_name)).saveAsTable(table_name))
    return spark.table(table_name).select(*[c for c in enhanced.columns])


def materialize_model(spark: SparkSession, tables_dir: str, clock: datetime | None = None,
                      zones: Zones | None = None, fmt: str = "parquet") -> DataFrame:
    """Stores the enhanced model as a table under schema analytics and reads it back."""
    zones = zones or Zones.fresh(spark, "materialize_model")
    now = run_clock(spark, clock)
    cleaned = table(spark, tables_dir, "warehouse_rows").select(*CLEANED_COLUMNS)
    return materialize_enhanced(spark, M.enhance(cleaned, now), zones, fmt=fmt)


def scheduled_refresh(spark: SparkSession, tables_dir: str, clock: datetime | None = None,
                      zones: Zones | None = None) -> DataFrame:
    """Landing to raw, raw to warehouse, the not-null tests and the model, in order.

    Any failing stage raises and stops the run. The tables keep the property
    of each row, since one deployment serves many properties. Rows are tested for nulls
    while they are loaded, and over-long ones go to the quarantine.
    """
    zones = zones or Zones.fresh(spark, "scheduled_refresh")
    now = run_clock(spark, clock)
    raw = landing_to_raw(spark, tables_dir, now, zones)
    rows, nulls = Q.observe_nulls(loadable(raw, zones, keep=["property_id"]))
    cleaned = load(spark, rows, zones, table_name=zones.table(PROPERTY_CLEANED_TABLE), mode="truncate",
                   ddl=PROPERTY_CLEANED_DDL)
    _record_checks(Q.observed_checks(spark, nulls), zones, now)
    enhanced = M.enhance(cleaned, now, keep=["property_id"])
    return materialize_enhanced(spark, enhanced, zones, zones.table(PROPERTY_ENHANCED_TABLE))
