"""Merging report rows by key: the newest figures of each key count."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from pageflow.schemas import CLEANED_COLUMNS, RAW_METRICS

REPORT_KEY = ["event_date", "page_path", "traffic_source", "traffic_medium"]


def newest_by_key(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """One whole row for each report key of both, and whether ``current`` held another or several (``changed``).

    The latest ``processed_at`` wins, then the greatest metrics in their order; NULL is less than any value, and
    equals NULL in a key.
    """
    # Key and values together are the whole row, so the greatest values are the winning row.
    values = F.struct("processed_at", *RAW_METRICS).alias("row")
    both = (current.select(*REPORT_KEY, values, F.lit(True).alias("held"))
            .unionByName(incoming.select(*REPORT_KEY, values, F.lit(False).alias("held"))))
    won = both.groupBy(*REPORT_KEY).agg(
        F.max("row").alias("row"), F.count_if("held").alias("copies"), F.max(F.when(F.col("held"), F.col("row"))).alias("old"))
    changed = (F.col("copies") != 1) | ~F.col("old").eqNullSafe(F.col("row"))
    return won.select(*REPORT_KEY, "row.*", changed.alias("changed")).select(*CLEANED_COLUMNS, "changed")
