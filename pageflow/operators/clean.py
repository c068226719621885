"""Typing raw rows into the warehouse layout, and the load and model filters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from pageflow.functions.parsing import parse_date, parse_metric
from pageflow.schemas import (
    CLEANED_COLUMNS, MEDIUM_LIMIT, PAGE_PATH_LIMIT, RAW_METRICS, SOURCE_LIMIT,
)


def typed_projection(raw: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Renames and types raw columns; bad values become NULL, no row is dropped.

    ``keep`` names extra columns (such as ``property_id``) carried in front.
    """
    return raw.select(
        *(keep or []),
        parse_date("date").alias("event_date"),
        F.col("page_path"),
        F.col("source").alias("traffic_source"),
        F.col("medium").alias("traffic_medium"),
        *[parse_metric(m).alias(m) for m in RAW_METRICS],
        F.col("processed_at"),
    )


def has_required_keys() -> Column:
    return F.col("event_date").isNotNull() & F.col("page_path").isNotNull()


def required_keys_filter(typed: DataFrame) -> DataFrame:
    """Rows with a parsed date and a page path; any metric passes."""
    return typed.where(has_required_keys())


def clean(raw: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Typed raw rows that have a date and a page: what the loader writes."""
    return required_keys_filter(typed_projection(raw, keep))


def has_valid_metrics() -> Column:
    cond = has_required_keys()
    for m in RAW_METRICS:
        cond = cond & F.col(m).isNotNull() & (F.col(m) >= 0)
    return cond


def valid_rows(cleaned: DataFrame) -> DataFrame:
    """Rows with date, page and four present, non-negative metrics."""
    return cleaned.where(has_valid_metrics())


def length_violations(cleaned: DataFrame) -> Column:
    """Names of the text columns longer than the warehouse limits, in column order.

    Lengths count Unicode characters.
    """
    checks = [("page_path", PAGE_PATH_LIMIT), ("traffic_source", SOURCE_LIMIT),
              ("traffic_medium", MEDIUM_LIMIT)]
    return F.array_compact(F.array(*[
        F.when(F.char_length(c) > n, F.lit(c)) for c, n in checks]))


def fits_limits() -> Column:
    return ((F.coalesce(F.char_length("page_path"), F.lit(0)) <= PAGE_PATH_LIMIT)
            & (F.coalesce(F.char_length("traffic_source"), F.lit(0)) <= SOURCE_LIMIT)
            & (F.coalesce(F.char_length("traffic_medium"), F.lit(0)) <= MEDIUM_LIMIT))


def split_by_limits(cleaned: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(loadable rows, over-long rows with the ``violated`` columns listed)."""
    ok = cleaned.where(fits_limits())
    bad = cleaned.where(~fits_limits()).withColumn("violated", length_violations(cleaned))
    return ok, bad
