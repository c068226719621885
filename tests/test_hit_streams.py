"""The hit streams, stopped and started again on made-up hits."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

import pytest

from pageflow.plans.zones import Zones
from pageflow.schemas import HITS
from pageflow.streaming import hits as SH

START = datetime(2024, 1, 1, tzinfo=timezone.utc)


def made_up_hits():
    """Three files of hits in order of arrival; some ids come again in the same or a later file."""
    def hit(i, minute, after=1, user=None):
        values = {"hit_id": i, "property_id": i % 2, "user_id": i % 3 if user is None else user,
                  "ts": START + timedelta(minutes=minute), "received_at": START + timedelta(minutes=minute + after),
                  "event_name": "page_view" if i % 4 else "scroll", "page_path": f"/{i % 5}", "source": "a",
                  "medium": None, "device_category": "mobile", "country": "NL"}
        return tuple(values[f.name] for f in HITS.fields)

    first = [hit(i, i * 7) for i in range(40)]
    second = [hit(i, i * 7) for i in range(40, 400, 3)] + [hit(i, i * 7, 300) for i in range(0, 40, 5)]
    # Copies in one file, of which the earlier counts, and copies that come a day later.
    second += [hit(49, 343, 90), hit(52, 364, 90)]
    third = [hit(i, i * 7) for i in range(401, 1000, 9)] + [hit(i, i * 7, 1500) for i in range(0, 400, 4)]
    return [first, second, third]


def add_file(spark, folder, rows):
    spark.createDataFrame(rows, HITS).coalesce(1).write.mode("append").parquet(folder)


@pytest.mark.parametrize("job", [SH.dedupe_hits, SH.hourly_traffic, SH.daily_report, SH.sessionize])
def test_a_restarted_stream_ends_like_an_unbroken_one(spark, tmp_path, job):
    results = []
    for stops in (True, False):
        zones, folder = Zones.fresh(spark, f"hits-{job.__name__}"), str(tmp_path / f"stops-{stops}")
        for rows in made_up_hits():
            add_file(spark, folder, rows)
            if stops:
                job(spark, SH.hit_stream(spark, folder), zones)
        results.append(sorted(map(str, job(spark, SH.hit_stream(spark, folder), zones).collect())))
    assert results[0] == results[1] and results[0]


def test_every_hit_passes_once_as_its_first_arrival_in_a_batch(spark, tmp_path):
    zones, folder = Zones.fresh(spark, "hits-once"), str(tmp_path / "hits")
    earliest = {}
    names = [f.name for f in HITS.fields]
    for rows in made_up_hits():
        add_file(spark, folder, rows)
        new = {}
        for row in rows:
            h = dict(zip(names, row))
            if h["hit_id"] not in earliest:
                new[h["hit_id"]] = min(new.get(h["hit_id"], h["received_at"]), h["received_at"])
        earliest |= new
        passed = SH.dedupe_hits(spark, SH.hit_stream(spark, folder), zones).collect()
        assert {r["hit_id"]: r["received_at"].astimezone(timezone.utc) for r in passed} == earliest
        assert len(passed) == len(earliest)


def test_a_batch_hands_on_only_hits_of_open_days(spark, tmp_path):
    zones, folder, first = Zones.fresh(spark, "hits-open"), str(tmp_path / "hits"), {}
    names = [f.name for f in HITS.fields]
    for rows in made_up_hits():
        add_file(spark, folder, rows)
        new = {}
        for h in (dict(zip(names, row)) for row in rows):
            if h["hit_id"] not in first and (h["hit_id"] not in new or h["received_at"] < new[h["hit_id"]]["received_at"]):
                new[h["hit_id"]] = h
        first |= new
    SH.daily_report(spark, SH.hit_stream(spark, folder, files_per_batch=1000), zones)
    latest = max(h["received_at"] for h in first.values())
    still_open = {i for i, h in first.items() if h["ts"].replace(hour=0, minute=0) + timedelta(days=3) > latest}
    kept = spark.read.parquet(zones.path("state", "open"))
    assert {r["hit_id"] for r in kept.collect()} == still_open and 0 < len(still_open) < len(first)


def test_state_keeps_every_id_but_no_hit(spark, tmp_path):
    zones, folder = Zones.fresh(spark, "hits-ids"), str(tmp_path / "hits")
    for rows in made_up_hits():
        add_file(spark, folder, rows)
    SH.daily_report(spark, SH.hit_stream(spark, folder), zones)
    state = spark.read.format("statestore").load(zones.checkpoints)
    at = [f.name for f in HITS.fields].index("hit_id")
    assert sorted(r["key"]["hit_id"] for r in state.collect()) == sorted({h[at] for rows in made_up_hits() for h in rows})
    assert not {"page_path", "received_at"} & set(state.select("key.*", "value.*").columns)
    assert "page_path" not in state.schema.json()
