"""Loads become visible all at once, merges write only what changed, and a purge removes only its run's files."""

from __future__ import annotations

import json
import os
from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from pageflow.operators import paging
from pageflow.plans import refresh
from pageflow.plans.purge import RetainedZones
from pageflow.plans.paging import paged_report_ingest
from pageflow.plans.zones import Zones
from pageflow.schemas import CLEANED, RAW
from pageflow.sources import raw_zone

TS = datetime(2024, 1, 5, 6, tzinfo=timezone.utc)


def cleaned(spark, *rows):
    """(day of January, page, sessions, hours after TS)"""
    return spark.createDataFrame([(date(2024, 1, d), page, None, "m", n, 1, 1, 1, TS + timedelta(hours=h))
                                  for d, page, n, h in rows], CLEANED)


def raw(spark, *rows):
    return spark.createDataFrame([(f"2024010{d}", page, None, "m", str(n), "1", "1", "1", TS + timedelta(hours=h))
                                  for d, page, n, h in rows], RAW)


def held(df):
    return sorted((r.event_date.day, r.page_path, r.sessions) for r in df.collect())


@pytest.mark.parametrize("mode", ["truncate", "append", "replace_dates"])
def test_a_load_that_fails_midway_leaves_the_old_rows(spark, mode):
    zones = Zones.fresh(spark, "test-failing")
    before = refresh.load(spark, cleaned(spark, (1, "/a", 1, 0), (2, "/b", 2, 0)), zones)
    broken = cleaned(spark, *[(1, f"/{i}", i, 0) for i in range(50)]).repartition(4).withColumn(
        "page_path", F.when(F.col("sessions") == 40, F.raise_error(F.lit("lost"))).otherwise(F.col("page_path")))
    with pytest.raises(Exception, match="lost"):
        refresh.load(spark, broken, zones, mode=mode)
    assert held(before) == held(refresh.warehouse(spark, zones).read()) == [(1, "/a", 1), (2, "/b", 2)]
    refresh.load(spark, cleaned(spark, (3, "/c", 3, 0)), zones)
    assert held(before) == [(1, "/a", 1), (2, "/b", 2)]  # what was returned earlier keeps its rows
    assert held(refresh.warehouse(spark, zones).read()) == [(3, "/c", 3)]
    assert held(refresh.load(spark, cleaned(spark), zones)) == []


def test_a_second_merge_writes_nothing(spark, tmp_path):
    folder, zones = str(tmp_path), Zones.fresh(spark, "test-merge")
    cleaned(spark, (1, "/a", 1, 0), (1, "/a", 2, 0), (2, "/b", 5, 3), (3, "/c", 1, 0)).write.parquet(
        f"{folder}/warehouse_rows.parquet")
    raw(spark, (2, "/b", 9, 1), (2, "/B", 1, 1), (3, "/c", 4, 1), (3, "/" * 501, 1, 1)).write.parquet(f"{folder}/raw_rows.parquet")
    first = refresh.warehouse_key_merge(spark, folder, zones)
    expected = [(1, "/a", 2), (2, "/B", 1), (2, "/b", 5), (3, "/c", 4)]
    assert held(first) == expected
    manifest = refresh.warehouse(spark, zones).manifest()
    assert held(refresh.warehouse_key_merge(spark, folder, zones)) == expected
    assert refresh.warehouse(spark, zones).manifest() == manifest
    # A newer figure for one date leaves the versions of the other dates alone.
    raw(spark, (3, "/c", 7, 9)).write.mode("append").parquet(f"{folder}/raw_rows.parquet")
    assert held(refresh.warehouse_key_merge(spark, folder, zones)) == [*expected[:3], (3, "/c", 7)]
    after = refresh.warehouse(spark, zones).manifest()
    assert {m for m in after if m[0].day < 3} == {m for m in manifest if m[0].day < 3} and set(after) != set(manifest)
    assert held(first) == expected


def test_over_long_rows_are_set_aside_by_the_refresh(spark, tmp_path):
    pages = ["/ok", "/" * 500, "/" * 501]
    body = {"rows": [{"dimensionValues": [{"value": v} for v in ("20240101", page, source, "m")],
                      "metricValues": [{"value": "1"}] * 4} for page in pages for source in ("s", "s" * 101)]}
    path = "landing/ga_events/property_id=7/ga4_events_2024-01-01_20240102_060000.json"
    spark.createDataFrame([(path, 7, TS, json.dumps(body))],
                          "file_path string, property_id long, modified_at timestamp, body string").write.parquet(
        f"{tmp_path}/report_files.parquet")
    zones = Zones.fresh(spark, "test-limits")
    got = refresh.scheduled_refresh(spark, str(tmp_path), zones=zones).collect()
    assert sorted(len(r.page_path) for r in got) == [3, 500]
    aside = spark.read.parquet(zones.path("quarantine", "over_long_rows")).collect()
    assert len(aside) == 4 and {r.property_id for r in aside} == {7}
    assert spark.read.parquet(zones.path("audit", "not_null_checks")).where("passed").count() == 6


def test_a_purge_removes_its_own_expired_files_for_good(spark):
    run = RetainedZones(spark, "test-purge")
    names = [f"landing/p/ga4_events_{day}_20240131_060000.json" for day in ("2023-12-31", "2024-01-01", "2024-02-31")]
    dates = ["2023-11-01", "20231101", "20231101", "2023-11-02", None, "(other)", "2023-02-30"]
    rows = spark.createDataFrame([(d, f"/{i}", None, None, "1", "1", "1", "1", TS) for i, d in enumerate(dates)], RAW)
    run.fill(spark.createDataFrame([(n, "{}") for n in names], "file_path string, body string"), rows)
    # A file that another run left in an expired folder.
    other = f"{run.zones.raw.removeprefix('file:')}/date=2023-11-01/other.parquet"
    with open(other, "wb") as file:
        file.write(b"not ours")
    got = {tuple(r) for r in run.purge(date(2024, 1, 31)).collect()}
    assert got == {("landing", date(2023, 12, 31), 1), ("raw", date(2023, 11, 1), 3)}
    assert run.purge(date(2024, 1, 31)).collect() == []
    assert os.path.exists(other) and not os.path.exists(f"{os.path.dirname(os.path.dirname(other))}/date=20231101")
    os.remove(other)
    assert sorted(str(r.date) for r in raw_zone.read_raw(spark, run.zones.raw).collect()) == [
        "(other)", "2023-02-30", "2023-11-02", "None"]
    landed = [f for _, _, found in os.walk(run.zones.landing.removeprefix("file:")) for f in found]
    assert sorted(landed) == sorted(n.rsplit("/", 1)[1] for n in names[1:])


def responses(spark, *answers):
    """Made-up answers of one property and day: (run hour, first row, pages, row count, status)."""
    rows = []
    for i, (hour, first, pages, count, status) in enumerate(answers):
        body = json.dumps({"rowCount": count, "rows": [
            {"dimensionValues": [{"value": "20240101"}, {"value": p}], "metricValues": [{}]} for p in pages]})
        rows.append((i, 7, date(2024, 1, 1), TS + timedelta(hours=hour), first, 3, TS + timedelta(hours=hour, seconds=i),
                     status, body if status == 200 else None))
    return spark.createDataFrame(rows, "response_id long, property_id long, report_date date, run_at timestamp, row_offset long, "
                                 "row_limit long, received_at timestamp, status int, body string")


def test_the_newest_complete_run_counts(spark, tmp_path):
    responses(spark, (0, 0, ["/old"], 1, 200),
              (1, 0, ["/a", "/b", "/c"], 5, 200), (1, 3, [], 5, 503), (1, 2, ["/C", "/d", "/e"], 5, 200),
              (2, 1, ["/b"], 9, 200), (2, 4, ["/e", "/f"], 9, 200), (3, 0, [], 0, 429)).write.parquet(
        f"{tmp_path}/report_responses.parquet")
    zones = Zones.fresh(spark, "test-paging")
    got = paged_report_ingest(spark, str(tmp_path), zones).orderBy("row_number").collect()
    assert [r.page_path for r in got] == ["/a", "/b", "/C", "/d", "/e"]
    assert {(r.sessions, r.total_users) for r in got} == {(None, "0")}
    missing = spark.read.parquet(zones.path("audit", "missing_rows")).orderBy("run_at", "first_missing").collect()
    assert [(r.first_missing, r.last_missing) for r in missing] == [(0, 0), (2, 3), (6, 8), (0, None)]
    assert tuple(spark.read.parquet(zones.path("audit", "paged_responses")).first()) == (7, 2, 0)
    (document,) = spark.read.text(zones.landing, wholetext=True, recursiveFileLookup=True).select(
        "value", F.col("_metadata.file_name")).collect()
    assert document.file_name == "ga4_events_2024-01-01_20240105_070000.json"
    assert json.loads(document.value)["rowCount"] == len(json.loads(document.value)["rows"]) == 5


def test_an_empty_report_is_complete(spark):
    read = paging.read_responses(responses(spark, (0, 0, [], 0, 200), (1, 0, ["/a"], 2, 200)))
    assert [r.row_count for r in paging.newest_complete(paging.run_coverage(read)).collect()] == [0]
