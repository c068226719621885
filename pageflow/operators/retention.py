"""Retention of the raw zone: rows of report dates older than the window expire."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, functions as F

from pageflow.functions.parsing import parse_date
from pageflow.operators.landing import retention_cutoff


def apply_retention(raw: DataFrame, as_of: date, days: int = 90,
                    date_col: str = "date") -> DataFrame:
    """Raw rows kept by the retention window.

    A row whose date text does not parse cannot be aged and is kept.
    """
    d = parse_date(date_col)
    return raw.where(d.isNull() | (d >= F.lit(retention_cutoff(as_of, days))))


def expired_dates(raw: DataFrame, as_of: date, days: int = 90,
                  date_col: str = "date") -> DataFrame:
    """Distinct date values whose partitions the retention would remove."""
    d = parse_date(date_col)
    return (raw.where(d.isNotNull() & (d < F.lit(retention_cutoff(as_of, days))))
            .select(date_col).distinct())
