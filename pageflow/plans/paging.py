"""Ingest of reports that are longer than one request."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession, functions as F

from pageflow.functions.names import FILE_PREFIX, FILE_SUFFIX
from pageflow.operators import flatten as FL, paging as P
from pageflow.operators.quality import observed
from pageflow.plans.params import table
from pageflow.plans.refresh import LANDING_FOLDER
from pageflow.plans.zones import Zones
from pageflow.sources import landing as LZ, warehouse as W


def paged_report_ingest(spark: SparkSession, tables_dir: str, zones: Zones | None = None) -> DataFrame:
    """Joins recorded answers into complete reports and flattens the newest one of each property and day.

    Each of these is stored as one landing document. The audit zone gets the number of failed and
    unreadable answers, and the rows that incomplete runs lack.
    """
    zones = zones or Zones.fresh(spark, "paged_reports")
    seen = Observation()
    good = F.coalesce(F.col("status") == 200, F.lit(False))
    read = P.read_responses(table(spark, tables_dir, "report_responses")).observe(
        seen, F.count(F.lit(1)).alias("responses"), F.count_if(~good).alias("failed"),
        F.count_if(good & ~F.col("usable")).alias("unreadable"))
    read = W.stage(read, zones.staging("responses"))
    found = observed(seen)
    counts = [found.get(c, 0) for c in ("responses", "failed", "unreadable")]
    spark.createDataFrame([counts], "responses long, failed long, unreadable long").write.mode("append").parquet(
        zones.path("audit", "paged_responses"))

    coverage = P.run_coverage(read)
    P.missing_rows(read, coverage).write.mode("overwrite").parquet(zones.path("audit", "missing_rows"))
    runs = W.stage(P.newest_complete(coverage), zones.staging("complete_runs"))
    rows = W.stage(P.report_rows(read, runs), zones.staging("report_rows"))
    LZ.write_landing(complete_documents(runs, rows), zones.landing, manifest=zones.path("audit", "landing_writes"))
    return FL.bind_values(rows, [*P.DAY, "row_number"])


def complete_documents(runs: DataFrame, rows: DataFrame) -> DataFrame:
    """One landing document for each run, named by report date and start of the run; empty reports have no rows."""
    ordered = F.sort_array(F.collect_list(F.struct("row_number", "row")))
    # A landing document is one file, so the rows of one report come together here.
    bodies = rows.groupBy(*P.RUN).agg(F.transform(ordered, lambda r: r["row"]).alias("rows"))
    seconds = F.timestamp_seconds(F.unix_seconds("run_at"))
    fetched = F.date_format(F.convert_timezone(F.current_timezone(), F.lit("UTC"), seconds.cast("timestamp_ntz")),
                            "yyyyMMdd_HHmmss")
    name = F.concat(F.lit(f"{LANDING_FOLDER}/property_id="), F.col("property_id").cast("string"), F.lit(f"/{FILE_PREFIX}"),
                    F.date_format("report_date", "yyyy-MM-dd"), F.lit("_"), fetched, F.lit(FILE_SUFFIX))
    return runs.join(bodies, P.RUN, "left").select(
        name.alias("file_path"), F.to_json(F.struct("rows", F.col("row_count").alias("rowCount"))).alias("body"))
