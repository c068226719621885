"""Warehouse summaries: daily totals, weekly KPIs, day-over-day trend and raw reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from pageflow.operators.model import KPIS, kpi

METRICS = ("sessions", "total_users", "screen_page_views", "event_count")


def daily_totals(cleaned: DataFrame) -> DataFrame:
    """Sessions, users and page views summed per day.

    ``total_users`` sums the per-row user counts, so a user is counted once
    for every page, source and medium row of the day.
    """
    return cleaned.groupBy("event_date").agg(
        F.sum("sessions").cast("bigint").alias("total_sessions"),
        F.sum("total_users").cast("bigint").alias("total_users"),
        F.sum("screen_page_views").cast("bigint").alias("total_page_views"))


def daily_totals_sorted(cleaned: DataFrame) -> DataFrame:
    """Daily totals, newest day first."""
    return daily_totals(cleaned).orderBy(F.col("event_date").desc())


def weekly_kpis(enhanced: DataFrame) -> DataFrame:
    """Metric sums and KPIs per ISO week (Monday to Sunday).

    The rows are summed per day first, then the one-row-per-day table is
    rolled up, so the weekly step never touches the rows again and
    ``active_days`` (days of the week holding rows) needs no DISTINCT.
    KPIs are ratios of the weekly sums. ``iso_year`` is the year of the
    week's Thursday, so a week across New Year belongs to one year only.
    """
    daily = enhanced.groupBy("event_date").agg(*[F.sum(m).alias(m) for m in METRICS])
    week = F.date_trunc("week", "event_date").cast("date").alias("week_start")
    sums = daily.groupBy(week).agg(
        F.count(F.lit(1)).alias("active_days"),
        *[F.sum(m).cast("bigint").alias(m) for m in METRICS])
    return sums.select(
        "week_start",
        F.year(F.date_add("week_start", 3)).alias("iso_year"),
        F.weekofyear("week_start").alias("iso_week"),
        "active_days", *METRICS, *[kpi(k) for k in KPIS])


def daily_trend(cleaned: DataFrame) -> DataFrame:
    """Each day's session total next to the previous calendar day's.

    The previous day is found by a self-join on ``event_date - 1`` over the
    per-day totals (one row per day), so a missing day gives NULL rather
    than the last day that exists.
    """
    totals = cleaned.groupBy("event_date").agg(
        F.sum("sessions").cast("bigint").alias("total_sessions"))
    prev = totals.select(F.date_add("event_date", 1).alias("event_date"),
                         F.col("total_sessions").alias("previous_sessions"))
    return (totals.join(prev, "event_date", "left")
            .select("event_date", "total_sessions", "previous_sessions",
                    (F.col("total_sessions") - F.col("previous_sessions")).alias("change")))


def reconcile(raw_cleaned: DataFrame, warehouse: DataFrame) -> DataFrame:
    """Per day, rows and sessions the raw zone would load against the warehouse's.

    Both sides are reduced to one row per day before the full outer join.
    """
    def side(df, tag):
        return df.groupBy("event_date").agg(
            F.count(F.lit(1)).alias(f"{tag}_rows"),
            F.coalesce(F.sum("sessions"), F.lit(0)).cast("bigint").alias(f"{tag}_sessions"))

    both = side(raw_cleaned, "raw").join(side(warehouse, "warehouse"), "event_date", "full")
    out = both.select(
        "event_date",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in
          ("raw_rows", "warehouse_rows", "raw_sessions", "warehouse_sessions")])
    return out.withColumn("difference", F.col("raw_sessions") - F.col("warehouse_sessions"))
