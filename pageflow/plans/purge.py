"""Retention that removes stored files: old landing documents and old raw rows."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession, functions as F

from pageflow.functions.names import landing_name_parts
from pageflow.functions.parsing import parse_date
from pageflow.operators.landing import retention_cutoff
from pageflow.plans.landing import LANDING_RETENTION_DAYS, report_files
from pageflow.plans.params import clock_date, table
from pageflow.plans.warehouse import RAW_RETENTION_DAYS
from pageflow.plans.zones import Zones
from pageflow.schemas import RAW_COLUMNS
from pageflow.sources import landing as LZ, raw_zone
from pageflow.sources.files import delete_files, existing_files, remove_empty_folders


class RetainedZones:
    """Landing and raw zones that one run fills, and that it may purge.

    A list of the files written is kept. Only these are ever deleted, whatever else
    lies in the folders.
    """

    def __init__(self, spark: SparkSession, name: str = "retained"):
        self.spark = spark
        self.zones = Zones.fresh(spark, name)
        self.purges = 0

    def fill(self, documents: DataFrame, raw: DataFrame) -> None:
        """Stores landing documents (``file_path``, ``body``) and raw rows, and lists the new files."""
        landing = LZ.write_landing(documents, self.zones.landing, manifest=self.zones.path("audit", "landing_writes"))
        raw_zone.write_raw(raw, self.zones.raw)
        files = landing.where("written").select(
            F.lit("landing").alias("zone"), F.concat(F.lit(f"{self.zones.landing}/"), "file_path").alias("path"),
            landing_name_parts("file_path")["report_date"].alias("report_date"), F.lit(1).cast("long").alias("held"))
        parts = (raw_zone.read_raw(self.spark, self.zones.raw, with_file=True).groupBy("date", "file")
                 .agg(F.count(F.lit(1)).alias("held"))
                 .select(F.lit("raw").alias("zone"), F.url_decode(F.replace("file", F.lit("+"), F.lit("%2B"))).alias("path"),
                         parse_date("date").alias("report_date"), "held"))
        files.unionByName(parts).write.parquet(self.zones.path("audit", "files_written"))

    def purge(self, as_of: date, landing_days: int = LANDING_RETENTION_DAYS,
              raw_days: int = RAW_RETENTION_DAYS) -> DataFrame:
        """Deletes expired files for good; ``removed`` files or raw rows per zone and report date.

        Files without a valid report date stay. What is to go is listed first, so a task that
        runs again finds the same list, and the report is right although its files are gone.
        """
        self.purges += 1
        cutoff = F.when(F.col("zone") == "landing", F.lit(retention_cutoff(as_of, landing_days))).otherwise(
            F.lit(retention_cutoff(as_of, raw_days)))
        written = self.spark.read.parquet(self.zones.path("audit", "files_written"))
        listed = self.zones.path("audit", f"purged-{self.purges}")
        existing_files(written.where(F.col("report_date") < cutoff)).write.parquet(listed)
        expired = self.spark.read.schema(written.schema).parquet(listed)
        delete_files(expired)
        # One folder for each spelling of an expired date.
        remove_empty_folders(self.spark, expired.where("zone = 'raw'"))
        return expired.groupBy("zone", "report_date").agg(F.sum("held").alias("removed"))


def purge_expired(spark: SparkSession, tables_dir: str, clock: datetime | None = None) -> DataFrame:
    """Fills both zones, then deletes landing files older than 30 days and raw rows older than 90 days."""
    run = RetainedZones(spark, "purge_expired")
    run.fill(report_files(spark, tables_dir), table(spark, tables_dir, "raw_rows").select(*RAW_COLUMNS))
    return run.purge(clock_date(spark, clock))
