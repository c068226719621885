"""Catalog registration of the zones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, types as T

from pageflow.schemas import RAW

def quote(name: str) -> str:
    return ".".join(f"`{p}`" for p in name.split("."))


def create_database(spark: SparkSession, name: str, location: str | None = None) -> None:
    """Creates a zone database if it is absent."""
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote(name)}{loc}")


def register_external(spark: SparkSession, table: str, location: str,
                      schema: T.StructType = RAW, partition_by: tuple[str, ...] = ("date",),
                      fmt: str = "parquet") -> DataFrame:
    """Registers a folder as an external table and discovers its partitions.

    Re-running it after new partition folders arrive makes them visible
    without rewriting any data.
    """
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    part = f" PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {quote(table)} ({cols}) USING {fmt}"
              f"{part} LOCATION '{location}'")
    if partition_by:
        spark.catalog.recoverPartitions(table)
    return spark.table(table)


def define_table(spark: SparkSession, table: str, location: str, schema: T.StructType,
                 fmt: str = "json", options: dict | None = None) -> None:
    """Creates or updates a table definition over a folder with a given schema."""
    opts = {"multiLine": "true", **(options or {})}
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    opt_sql = ", ".join(f"'{k}' '{v}'" for k, v in opts.items())
    spark.sql(f"DROP TABLE IF EXISTS {quote(table)}")
    spark.sql(f"CREATE TABLE {quote(table)} ({cols}) USING {fmt} OPTIONS ({opt_sql}) "
              f"LOCATION '{location}'")


def purge_partitions(spark: SparkSession, table: str, expired: DataFrame, column: str = "date",
                     enabled: bool = False) -> DataFrame:
    """Drops the partitions whose ``column`` value is in ``expired``, when enabled.

    Returns the partition values concerned either way, so a dry run lists
    what a purge would remove. The statements act on the catalog table; the
    storage's lifecycle rules remove files of external tables.
    """
    values = expired.select(column).distinct()
    if enabled:
        # One statement per expired partition: at most one per calendar day.
        for (value,) in values.collect():
            literal = "NULL" if value is None else "'" + str(value).replace("'", "''") + "'"
            spark.sql(f"ALTER TABLE {quote(table)} DROP IF EXISTS PARTITION ({column} = {literal})")
    return values
