"""The stored daily summaries of each property's users, and the periods reported from them."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from pageflow.operators import audience
from pageflow.plans.params import table
from pageflow.plans.zones import Zones
from pageflow.sources.versions import VersionedTable


class AudienceStore:
    """One summary per property and day, in a catalog table that belongs to the zones."""

    def __init__(self, spark: SparkSession, zones: Zones):
        self.spark, self.zones = spark, zones
        name = zones.table("analytics.daily_audience")
        self.table = VersionedTable(spark, name, audience.SUMMARY, zones.path("manifests", name),
                                    zones.path("catalog", "analytics.db"))

    def add(self, hits: DataFrame) -> None:
        """Adds hits to the summaries of their days; other days are neither read nor written.

        Hits of a stored day, late ones for instance, join its summary. Hits that were added before change nothing,
        so a load that failed can simply run again.
        """
        staged = self.zones.staging(f"audience-{uuid.uuid4().hex[:12]}")
        audience.summarize_days(hits).write.parquet(staged)
        new = self.spark.read.parquet(staged)
        if self.table.exists():
            same_days = self.table.read().join(new.select("event_date").distinct(), "event_date", "left_semi")
            new = audience.unite_days(new.unionByName(same_days))
        self.table.publish(new, replace_loaded=True)

    def summaries(self) -> DataFrame:
        return self.table.read()


def audience_rollup(spark: SparkSession, tables_dir: str, zones: Zones | None = None) -> DataFrame:
    """Estimated weekly and monthly users of each property, from daily summaries that are stored first."""
    store = AudienceStore(spark, zones or Zones.fresh(spark, "audience_rollup"))
    store.add(table(spark, tables_dir, "hits"))
    return audience.users_by_period(store.summaries())
