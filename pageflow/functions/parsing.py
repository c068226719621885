"""Typing of raw report text, KPI ratios and time bucketing.

The expressions do not depend on the session time zone: dates and hours of a
timestamp are taken in UTC from its epoch microseconds.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

_DASHED = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_COMPACT = r"^[0-9]{8}$"
_INTEGER = r"^[+-]?[0-9]+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date(c) -> Column:
    """Date from text written exactly ``yyyy-MM-dd`` or ``yyyyMMdd``.

    Anything else, including impossible calendar dates such as 2024-02-30,
    becomes NULL instead of failing the job.
    """
    c = _col(c)
    return (F.when(c.rlike(_DASHED), F.try_to_date(c, "yyyy-MM-dd"))
             .when(c.rlike(_COMPACT), F.try_to_date(c, "yyyyMMdd")))


def parse_metric(c) -> Column:
    """32-bit integer from count text.

    Surrounding blanks are ignored; an optional sign and decimal digits are
    required. Fractions (12.5), words, empty text and values outside the
    signed 32-bit range become NULL.
    """
    t = F.trim(_col(c))
    return F.when(t.rlike(_INTEGER), t.try_cast("int"))


def safe_ratio(num, den, places: int = 2) -> Column:
    """``num / den`` rounded half away from zero, or 0.0 when ``den`` is not positive.

    The quotient of two decimal(20,0) values keeps 18 decimal places, so the
    rounding acts on the exact ratio of any 64-bit counts: 23/40 gives 0.58.
    """
    num, den = _col(num), _col(den)
    q = F.round(num.cast("decimal(20,0)") / den.cast("decimal(20,0)"), places)
    return F.when(den > 0, q.cast("double")).otherwise(F.lit(0.0))


def epoch_micros(ts) -> Column:
    """Microseconds since the epoch of a timestamp."""
    return F.unix_micros(_col(ts))


def utc_date(ts) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    us = epoch_micros(ts)
    return F.date_from_unix_date(
        ((us - F.pmod(us, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)).cast("int"))


def floor_micros(ts, width_micros: int) -> Column:
    """Epoch microseconds of a timestamp rounded down to a multiple of a width."""
    us = epoch_micros(ts)
    return us - F.pmod(us, F.lit(width_micros))


def hour_start(ts) -> Column:
    """Start of the whole UTC hour holding a timestamp."""
    return F.timestamp_micros(floor_micros(ts, MICROS_PER_HOUR))
