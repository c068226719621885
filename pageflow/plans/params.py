"""Run parameters of the jobs: the logical clock and the tracked span.

A scheduled run is reproducible when it is given its logical time. The
clock is taken, in this order, from an explicit argument, the session
setting ``spark.pageflow.clock``, the environment variable
``PAGEFLOW_CLOCK`` (ISO 8601, UTC when no offset is written), and only then
the current time. The first tracked day comes from ``spark.pageflow.span_start``
or ``PAGEFLOW_SPAN_START``.
"""

from __future__ import annotations

import os
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession

DEFAULT_SPAN_DAYS = 152


def _setting(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(f"spark.pageflow.{key}", None)
    return value or os.environ.get(f"PAGEFLOW_{key.upper()}")


def run_clock(spark: SparkSession, clock: datetime | None = None) -> datetime:
    """The logical run time, in UTC."""
    if clock is None:
        text = _setting(spark, "clock")
        clock = datetime.fromisoformat(text) if text else datetime.now(timezone.utc)
    if clock.tzinfo is None:
        clock = clock.replace(tzinfo=timezone.utc)
    return clock.astimezone(timezone.utc)


def clock_date(spark: SparkSession, clock: datetime | None = None) -> date:
    return run_clock(spark, clock).date()


def report_day(spark: SparkSession, clock: datetime | None = None) -> date:
    """Yesterday relative to the clock: the day a daily run reports on."""
    return clock_date(spark, clock) - timedelta(days=1)


def span(spark: SparkSession, clock: datetime | None = None,
         start: date | None = None, end: date | None = None) -> tuple[date, date]:
    """First and last tracked day: a configured start, up to yesterday."""
    end = end or report_day(spark, clock)
    if start is None:
        text = _setting(spark, "span_start")
        start = date.fromisoformat(text) if text else end - timedelta(days=DEFAULT_SPAN_DAYS - 1)
    return start, end


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One input table of a tables folder (``<dir>/<name>.parquet``)."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
