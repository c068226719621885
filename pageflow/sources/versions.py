"""Warehouse tables whose loads become visible all at once.

Every load writes its rows as a new version, beside the earlier ones, and never touches stored files. A
small manifest says which version counts for each event date. The table that readers use is a view over
the versions and one manifest, so a load is published by one change in the catalog: until then
readers find the old rows, also when the load fails midway. A result returned earlier keeps its rows.
"""

from __future__ import annotations

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from pageflow.sources.catalog import create_database, quote

MANIFEST = "event_date date, version string, one_row_per_key boolean"


class VersionedTable:
    """A table by event date, with columns as in ``ddl``, that keeps its manifests in ``folder``."""

    def __init__(self, spark: SparkSession, name: str, ddl: str, folder: str, db_location: str | None = None):
        self.spark, self.name, self.ddl, self.folder = spark, name, ddl, folder.rstrip("/")
        self.columns = [part.strip().split()[0] for part in ddl.split(",") if part.strip()]
        self.versions = f"{name}_versions"
        create_database(spark, name.split(".")[0], db_location)

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.name)

    def read(self) -> DataFrame:
        return self.spark.table(self.name).select(*self.columns)

    def manifest(self) -> list[tuple[date, str, bool]]:
        """What counts now: one entry for each event date and load that it holds rows of."""
        if not self.exists():
            return []
        path = self.spark.sql(f"SHOW TBLPROPERTIES {quote(self.name)} ('manifest')").first()["value"]
        return [tuple(r) for r in self.spark.read.schema(MANIFEST).parquet(path).collect()]

    def _write(self, rows: DataFrame, version: str) -> set[date]:
        """Stores rows as a version that nobody reads yet, and returns their event dates."""
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {quote(self.versions)} ({self.ddl}, version STRING) "
                       "USING parquet PARTITIONED BY (version, event_date)")
        stored = rows.selectExpr("*", f"'{version}' AS version").select(*self.spark.table(self.versions).columns)
        # Clustered by date, so that a date has few files; a date far larger than the rest is shared by tasks.
        stored.hint("rebalance", "event_date").write.insertInto(self.versions)
        found = self.spark.sql(f"SHOW PARTITIONS {quote(self.versions)} PARTITION (version='{version}')")
        return {r[0] for r in found.selectExpr("try_to_date(split_part(partition, 'event_date=', 2))").collect()}

    def publish(self, rows: DataFrame, replaced: set[date] | None = frozenset(), replace_loaded: bool = False,
                one_row_per_key: bool = False) -> None:
        """Adds rows to the table, and takes out what it held of the ``replaced`` dates (None: of all).

        With ``replace_loaded``, the dates of the rows are replaced as well. ``one_row_per_key`` notes that
        their dates hold no report key twice.
        """
        version = f"v{uuid.uuid4().hex[:12]}"
        before = self.manifest()
        loaded = self._write(rows, version)
        gone = set(replaced or ()) | (loaded if replace_loaded else set())
        kept = [] if replaced is None else [entry for entry in before if entry[0] not in gone]
        self._switch([*kept, *((day, version, one_row_per_key) for day in loaded)], version)

    def note_one_row_per_key(self, dates: set[date]) -> None:
        """Notes that these dates hold no report key twice; the rows stay as they are."""
        before = self.manifest()
        after = [(day, version, unique or day in dates) for day, version, unique in before]
        if after != before:
            self._switch(after, f"n{uuid.uuid4().hex[:12]}")

    def _switch(self, entries: list[tuple[date, str, bool]], name: str) -> None:
        path = f"{self.folder}/{name}"
        self.spark.createDataFrame(entries, MANIFEST).coalesce(1).write.parquet(path)
        # The list of versions lets the scan leave out the others' folders.
        versions = ", ".join(sorted({f"'{version}'" for _, version, _ in entries})) or "''"
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {quote(self.name)} TBLPROPERTIES ('manifest' = '{path}') AS "
            f"SELECT {', '.join(f's.{c}' for c in self.columns)} FROM {quote(self.versions)} s "
            f"LEFT SEMI JOIN parquet.`{path}` m ON s.version = m.version AND s.event_date <=> m.event_date "
            f"WHERE s.version IN ({versions})")
