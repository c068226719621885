"""Operators over landing documents: parsing, snapshots, audits and inventory.

A landing document is one fetched report. Its file name gives the report
date and the fetch time; its body is valid when it parses as one JSON object.
A report date can be fetched several times, and only the newest valid fetch
counts for that day.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window, functions as F, types as T

from pageflow.functions.names import landing_name_parts
from pageflow.functions.parsing import utc_date
from pageflow.schemas import REPORT_DOCUMENT

STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_WRAPPED = T.StructType([T.StructField("document", REPORT_DOCUMENT), T.StructField("complete", T.BooleanType())])


def parse_body(body) -> Column:
    """The fixed-schema document struct of a JSON text column; NULL unless the text is exactly one JSON object.

    The parser stops after the first value. So the text is read as a member of a larger object, and a
    member after it is only found where nothing else follows the text's own value.
    """
    body = F.col(body) if isinstance(body, str) else body
    wrapped = F.from_json(F.concat(F.lit('{"document":'), body, F.lit(',"complete":true}')), _WRAPPED, STRICT_JSON)
    return F.when(wrapped["complete"], wrapped["document"])


def parse_documents(files: DataFrame, body: str = "body") -> DataFrame:
    """Adds ``valid`` and ``rows`` parsed from the body text, and drops the body.

    ``valid`` is false for text that is not one JSON object; ``rows`` is NULL
    then, and also when a valid document has no ``rows`` field.
    """
    parsed = files.withColumn("_doc", parse_body(body))
    return parsed.withColumns({"valid": F.col("_doc").isNotNull(), "rows": F.col("_doc.rows")}).drop("_doc", body)


def with_name_parts(files: DataFrame, path: str = "file_path") -> DataFrame:
    """Adds ``report_date`` and ``fetched_at`` read from the file name."""
    parts = landing_name_parts(path)
    return (files.withColumn("report_date", parts["report_date"])
            .withColumn("fetched_at", parts["fetched_at"]))


def newest_valid(docs: DataFrame, carry: list[str]) -> DataFrame:
    """Per (property_id, report_date), the newest valid document's ``carry`` columns.

    Newest is the latest fetch time, ties by file path descending. The choice
    is an aggregate with a map-side partial step, so only each partition's
    current winner of a day crosses the shuffle.
    """
    order = F.struct(F.col("fetched_at"), F.col("file_path"))
    won = F.max_by(F.struct(*[F.col(c) for c in carry]), order)
    return (docs.where(F.col("valid") & F.col("report_date").isNotNull())
            .groupBy("property_id", "report_date")
            .agg(won.alias("_w"), F.count(F.lit(1)).cast("int").alias("valid_fetches"))
            .select("property_id", "report_date", "valid_fetches",
                    *[F.col(f"_w.{c}").alias(c) for c in carry]))


def latest_snapshot(docs: DataFrame) -> DataFrame:
    """The winning file of each property and report date, with the valid fetch count."""
    return newest_valid(docs, ["file_path", "fetched_at"]).select(
        "property_id", "report_date", "file_path", "fetched_at", "valid_fetches")


def ingest_summary(docs: DataFrame) -> DataFrame:
    """Per file: report date, number of report rows and the ingest status.

    Status 200 with the row count (0 without rows) for a valid body, status
    500 and no count for one that does not parse.
    """
    return docs.select(
        "file_path", "property_id", "report_date",
        F.when(F.col("valid"), F.coalesce(F.size("rows"), F.lit(0))).cast("int").alias("rows_count"),
        F.when(F.col("valid"), F.lit(200)).otherwise(F.lit(500)).cast("int").alias("status"))


def refetch_audit(docs: DataFrame) -> DataFrame:
    """Per property and report date fetched more than once: how the fetches differ.

    The window holds one day's fetches of one property (a handful of rows of
    metadata), never report bodies.
    """
    meta = (docs.where(F.col("report_date").isNotNull())
            .select("property_id", "report_date", "file_path", "fetched_at", "valid",
                    F.coalesce(F.size("rows"), F.lit(0)).alias("n_rows")))
    day = ["property_id", "report_date"]
    valid_sorted = Window.partitionBy(*day, "valid").orderBy(
        F.col("fetched_at").asc(), F.col("file_path").desc())
    valid_latest = Window.partitionBy(*day, "valid").orderBy(
        F.col("fetched_at").desc(), F.col("file_path").desc())
    marked = (meta.withColumn("_first", F.row_number().over(valid_sorted) == 1)
              .withColumn("_last", F.row_number().over(valid_latest) == 1))
    return (marked.groupBy(*day).agg(
        F.count(F.lit(1)).cast("int").alias("fetches"),
        F.count_if("valid").cast("int").alias("valid_fetches"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
        F.max(F.when(F.col("valid") & F.col("_first"), F.col("n_rows"))).cast("int").alias("first_rows"),
        F.max(F.when(F.col("valid") & F.col("_last"), F.col("n_rows"))).cast("int").alias("last_rows"))
        .where(F.col("fetches") >= 2))


def zone_inventory(files: DataFrame) -> DataFrame:
    """Files, UTF-8 bytes and the report-date range each property holds."""
    return files.groupBy("property_id").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("bytes").cast("bigint").alias("bytes"),
        F.min("report_date").alias("first_report_date"),
        F.max("report_date").alias("last_report_date"))


def data_freshness(properties: DataFrame, docs: DataFrame, as_of: date) -> DataFrame:
    """Per property: latest valid report date and fetch, and days behind the clock."""
    latest = (docs.where(F.col("valid")).groupBy("property_id")
              .agg(F.max("report_date").alias("last_report_date"),
                   F.max("fetched_at").alias("last_fetched_at")))
    return (properties.select("property_id").join(latest, "property_id", "left")
            .select("property_id", "last_report_date", "last_fetched_at",
                    F.datediff(F.lit(as_of), F.col("last_report_date")).cast("int")
                    .alias("days_behind")))


def ingest_gaps(properties: DataFrame, docs: DataFrame, start: date, end: date) -> DataFrame:
    """Per property: the unbroken stretches of report dates without a valid document.

    A property's dates run from ``start``, or from the day it was set up if later, to ``end``.
    ``failed_files`` counts the invalid documents of the stretch.
    """
    day = ["property_id", "report_date"]
    files = docs.where(F.col("report_date").isNotNull()).groupBy(*day).agg(
        F.max("valid").alias("covered"), F.count(F.lit(1)).alias("files"))
    first = F.greatest(F.lit(start), utc_date("created_at"))
    dates = properties.where(first <= F.lit(end)).select(
        "property_id", F.explode(F.sequence(first, F.lit(end))).alias("report_date"))
    open_dates = dates.join(files, day, "left").where(~F.coalesce("covered", F.lit(False)))
    # Dates of one stretch grow in step with their rank, so the difference names the stretch.
    rank = F.row_number().over(Window.partitionBy("property_id").orderBy("report_date"))
    return (open_dates.withColumn("_stretch", F.date_sub("report_date", rank))
            .groupBy("property_id", "_stretch").agg(
                F.min("report_date").alias("gap_start"), F.max("report_date").alias("gap_end"),
                F.count(F.lit(1)).cast("int").alias("days"),
                F.coalesce(F.sum("files"), F.lit(0)).alias("failed_files"))
            .drop("_stretch"))


def retention_cutoff(as_of: date, days: int) -> date:
    """Oldest date still kept: ``days`` old is kept, one more day expires."""
    return as_of - timedelta(days=days)


def landing_retention(files: DataFrame, as_of: date, days: int = 30) -> DataFrame:
    """Landing files kept by the retention: recent ones and those without a date."""
    cutoff = retention_cutoff(as_of, days)
    keep = F.col("report_date").isNull() | (F.col("report_date") >= F.lit(cutoff))
    return files.where(keep).select("file_path", "property_id", "report_date")
