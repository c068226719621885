"""Names of the warehouse tables, staging, and loads into a database."""

from __future__ import annotations

from pyspark.sql import DataFrame

CLEANED_TABLE = "analytics.ga4_events_cleaned"
ENHANCED_TABLE = "analytics.ga4_events_enhanced"


def stage(df: DataFrame, staging_dir: str) -> DataFrame:
    """Writes ``df`` to a staging folder and reads it back, cutting its lineage."""
    df.write.mode("overwrite").parquet(staging_dir)
    return df.sparkSession.read.schema(df.schema).parquet(staging_dir)


def load_over_jdbc(rows: DataFrame, table: str, truncate: bool = True, **connection: str) -> None:
    """Loads rows into a database table in parallel batched inserts; ``truncate`` empties it first, keeping its definition.

    ``connection`` holds the ``url``, ``user``, ``password`` and such. Pass rows that are stored already: a failing
    computation would leave the table empty.
    """
    (rows.write.format("jdbc").options(dbtable=table, batchsize="10000", truncate=str(truncate).lower(), **connection)
     .mode("overwrite" if truncate else "append").save())
