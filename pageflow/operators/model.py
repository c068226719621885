"""The enhanced model: valid cleaned rows with three rounded ratio KPIs."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, functions as F

from pageflow.functions.parsing import safe_ratio
from pageflow.operators.clean import valid_rows
from pageflow.schemas import CLEANED_COLUMNS, ENHANCED_COLUMNS

KPIS = {
    "pages_per_session": ("screen_page_views", "sessions"),
    "sessions_per_user": ("sessions", "total_users"),
    "events_per_session": ("event_count", "sessions"),
}


def kpi(name: str) -> Column:
    num, den = KPIS[name]
    return safe_ratio(num, den).alias(name)


def clock(now: datetime | None = None) -> Column:
    """A fixed timestamp literal, or the query's run time when none is given.

    ``current_timestamp`` is evaluated once per query, so all rows share it.
    """
    return F.lit(now).cast("timestamp") if now is not None else F.current_timestamp()


def stamp(df: DataFrame, name: str, now: datetime | None = None) -> DataFrame:
    """Adds an audit timestamp column: the given clock or the run time."""
    return df.withColumn(name, clock(now))


def enhance(cleaned: DataFrame, now: datetime | None = None,
            keep: list[str] | None = None) -> DataFrame:
    """Valid rows, the three KPIs, the carried ``processed_at`` and ``updated_at``.

    ``keep`` names extra key columns carried in front of the model's columns.
    """
    keep = keep or []
    rows = valid_rows(cleaned)
    return rows.select(
        *keep, *CLEANED_COLUMNS[:8], *[kpi(k) for k in KPIS], "processed_at",
        clock(now).alias("updated_at")).select(*keep, *ENHANCED_COLUMNS)


def summarize(enhanced: DataFrame, by: list[str]) -> DataFrame:
    """Metric sums and KPIs per group: ratios of sums, never averages of ratios."""
    sums = enhanced.groupBy(*by).agg(
        *[F.sum(m).cast("bigint").alias(m) for m in
          ("sessions", "total_users", "screen_page_views", "event_count")])
    return sums.select(*by, "sessions", "total_users", "screen_page_views", "event_count",
                       *[kpi(k) for k in KPIS])
