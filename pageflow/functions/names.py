"""Landing file names: ``ga4_events_<report date>_<fetch time>.json``.

The report date is written ``yyyy-MM-dd`` and the fetch time (UTC) as
``yyyyMMdd_HHmmss``. Files of a property live under a ``property_id=<id>``
folder of the landing zone.
"""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import Column, functions as F

FILE_PREFIX = "ga4_events_"
FILE_SUFFIX = ".json"
# Last path segment of a landing file: report date, then fetch time.
LANDING_NAME_PATTERN = r"(?:^|/)ga4_events_([0-9]{4}-[0-9]{2}-[0-9]{2})_([0-9]{8}_[0-9]{6})\.json$"
PROPERTY_FOLDER_PATTERN = r"(?:^|/)property_id=([0-9]+)(?:/|$)"


def landing_file_name(report_date: date, fetched_at: datetime) -> str:
    """The standard landing file name of one fetched report."""
    if fetched_at.tzinfo is not None:
        fetched_at = fetched_at.astimezone(timezone.utc)
    return (f"{FILE_PREFIX}{report_date:%Y-%m-%d}_"
            f"{fetched_at:%Y%m%d_%H%M%S}{FILE_SUFFIX}")


def landing_name_parts(path) -> dict[str, Column]:
    """Columns read back out of a landing file path.

    ``report_date`` and ``fetched_at`` are NULL when the name does not match or
    holds an impossible date or time; ``path_property_id`` comes from the
    ``property_id=<digits>`` folder; ``rebuilt_name`` is the standard name.
    """
    path = F.col(path) if isinstance(path, str) else path
    date_text = F.regexp_extract(path, LANDING_NAME_PATTERN, 1)
    time_text = F.regexp_extract(path, LANDING_NAME_PATTERN, 2)
    report_date = F.when(date_text != "", F.try_to_date(date_text, "yyyy-MM-dd"))
    # Parsed with an explicit UTC offset so the session time zone plays no part.
    fetched_at = F.when(
        time_text != "",
        F.try_to_timestamp(F.concat(time_text, F.lit("+0000")), F.lit("yyyyMMdd_HHmmssZ")))
    prop_text = F.regexp_extract(path, PROPERTY_FOLDER_PATTERN, 1)
    prop = F.when(prop_text != "", prop_text.try_cast("bigint"))
    rebuilt = F.when(
        report_date.isNotNull() & fetched_at.isNotNull(),
        F.concat(F.lit(FILE_PREFIX), date_text, F.lit("_"), time_text, F.lit(FILE_SUFFIX)))
    return {"path_property_id": prop, "report_date": report_date,
            "fetched_at": fetched_at, "rebuilt_name": rebuilt}
