"""Jobs over the raw zone as files: writing it, registering it and scanning it by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from pageflow.plans.params import table
from pageflow.plans.zones import Zones
from pageflow.schemas import RAW, RAW_COLUMNS
from pageflow.sources import catalog, raw_zone

RAW_DATABASE = "analytics_raw"
RAW_TABLE = f"{RAW_DATABASE}.ga_events_raw"


def _raw_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "raw_rows").select(*RAW_COLUMNS)


def raw_sink(spark: SparkSession, tables_dir: str, zones: Zones | None = None) -> DataFrame:
    """Writes raw rows into an empty raw zone by date value and reads the zone back."""
    zones = zones or Zones.fresh(spark, "raw_sink")
    raw_zone.write_raw(_raw_rows(spark, tables_dir), zones.raw, mode="append")
    return raw_zone.read_raw(spark, zones.raw)


def register_raw_zone(spark: SparkSession, zones: Zones) -> DataFrame:
    """Registers the raw zone as the external raw table and discovers its partitions.

    An earlier registration is replaced; dropping an external table removes
    only its definition, never its files.
    """
    catalog.create_database(spark, RAW_DATABASE, zones.path("catalog", f"{RAW_DATABASE}.db"))
    spark.sql(f"DROP TABLE IF EXISTS {catalog.quote(RAW_TABLE)}")
    return catalog.register_external(spark, RAW_TABLE, zones.raw, RAW, ("date",))


def partition_discovery(spark: SparkSession, tables_dir: str, zones: Zones | None = None) -> DataFrame:
    """Rows held by each discovered date partition of the registered raw table."""
    zones = zones or Zones.fresh(spark, "partition_discovery")
    raw_zone.write_raw(_raw_rows(spark, tables_dir), zones.raw, mode="append")
    raw = register_raw_zone(spark, zones)
    return raw.groupBy("date").agg(F.count(F.lit(1)).alias("rows"))


def raw_scan(spark: SparkSession, tables_dir: str, zones: Zones | None = None) -> DataFrame:
    """The whole raw table read by its catalog name, with the fixed raw columns."""
    zones = zones or Zones.fresh(spark, "raw_scan")
    raw_zone.write_raw(_raw_rows(spark, tables_dir), zones.raw, mode="append")
    register_raw_zone(spark, zones)
    return spark.table(RAW_TABLE).select(*RAW_COLUMNS)
