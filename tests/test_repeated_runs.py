"""Jobs that run again in the zones of an earlier run."""

from __future__ import annotations

import json
from datetime import date, datetime, timezone

import pytest

from pageflow.plans import refresh
from pageflow.plans.zones import Zones
from pageflow.schemas import CLEANED, HITS, RAW

TS = datetime(2024, 1, 2, 6, tzinfo=timezone.utc)


def fetched(spark, folder, fetches):
    """A made-up table of landing files of one property and day, by fetch hour."""
    rows = []
    for hour, (day, pages) in fetches.items():
        body = {"rows": [{"dimensionValues": [{"value": v} for v in (day, page, "s", "m")],
                          "metricValues": [{"value": str(hour)}] * 4} for page in pages]}
        path = f"landing/ga_events/property_id=7/ga4_events_2024-01-01_20240102_{hour:02}0000.json"
        rows.append((path, 7, TS, json.dumps(body)))
    spark.createDataFrame(rows, "file_path string, property_id long, modified_at timestamp, body string").write.mode(
        "overwrite").parquet(f"{folder}/report_files.parquet")
    return str(folder)


@pytest.mark.parametrize("job", [refresh.landing_to_raw, refresh.scheduled_refresh])
def test_a_newer_fetch_replaces_its_day(spark, tmp_path, job):
    zones = Zones.fresh(spark, "test-refetch")
    first = {6: ("2024-01-01", ["/a", "/b"])}
    assert job(spark, fetched(spark, tmp_path / "1", first), zones=zones).count() == 2
    second = first | {12: ("20240101", ["/a"])}
    rows = job(spark, fetched(spark, tmp_path / "2", second), zones=zones).collect()
    assert [(r.page_path, int(r.sessions)) for r in rows] == [("/a", 12)]
    third = second | {18: ("20240101", [])}
    assert job(spark, fetched(spark, tmp_path / "3", third), zones=zones).count() == 0


def test_a_resumed_backfill_returns_the_whole_span(spark, tmp_path):
    hits = [(i, 7, 1, datetime(2024, 1, day, 12, tzinfo=timezone.utc), TS, "page_view", "/a", None, None, None, None)
            for i, day in enumerate([1, 1, 3])]
    names = ["hit_id", "property_id", "user_id", "ts", "received_at", "event_name", "page_path", "source", "medium",
             "device_category", "country"]
    spark.createDataFrame([dict(zip(names, h)) for h in hits], HITS).write.parquet(f"{tmp_path}/hits.parquet")
    zones = Zones.fresh(spark, "test-backfill")
    first = sorted(refresh.backfill_reports(spark, str(tmp_path), zones=zones).collect())
    assert [(r.report_date, r.event_count, r.source) for r in first] == [
        (date(2024, 1, 1), 2, None), (date(2024, 1, 3), 1, None)]
    assert sorted(refresh.backfill_reports(spark, str(tmp_path), zones=zones).collect()) == first


def test_an_append_adds_to_the_standing_table_of_its_own_zones(spark, tmp_path):
    spark.createDataFrame([(date(2024, 1, 1), "/old", None, None, 1, 1, 1, 1, TS)], CLEANED).write.parquet(
        f"{tmp_path}/warehouse_rows.parquet")
    spark.createDataFrame([("20240102", "/new", None, None, "1", "1", "1", "1", TS)], RAW).write.parquet(
        f"{tmp_path}/raw_rows.parquet")
    zones = Zones.fresh(spark, "test-append")
    once = refresh.append_load(spark, str(tmp_path), zones)
    assert once.count() == 2
    refresh.truncate_load(spark, str(tmp_path), Zones.fresh(spark, "test-other"))
    assert once.count() == 2
    assert refresh.append_load(spark, str(tmp_path), zones).count() == 3
