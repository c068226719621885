"""Raw zone files, warehouse loads, retention and the shape of the query plans."""

from __future__ import annotations

from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F

from pageflow.operators import hits as H
from pageflow.operators.retention import apply_retention
from pageflow.plans import refresh
from pageflow.plans.zones import Zones
from pageflow.schemas import CLEANED, RAW
from pageflow.sources import raw_zone
from pageflow.sources.warehouse import CLEANED_TABLE
from pageflow.streaming.warehouse import incremental_warehouse_merge, raw_stream

TS = datetime(2024, 1, 2, 6, tzinfo=timezone.utc)


def raw_rows(spark, dates):
    return spark.createDataFrame(
        [(d, f"/p{i}", " Src ", None, "1", "1", "1", "1", TS) for i, d in enumerate(dates)], RAW)


def cleaned_rows(spark, n, day=date(2024, 1, 1), page="/"):
    return spark.createDataFrame([(day, page, "s", "m", i, 1, 1, 1, TS) for i in range(n)], CLEANED)


def test_raw_zone_round_trip_keeps_text(spark):
    zones = Zones.fresh(spark, "test-raw")
    df = raw_rows(spark, ["20240101", "2024-01-01", None, "(other)", "20240101"])
    raw_zone.write_raw(df, zones.raw, mode="append")
    back = raw_zone.read_raw(spark, zones.raw)
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)
    raw_zone.write_raw(raw_rows(spark, ["20240101"]), zones.raw, mode="overwrite")
    assert raw_zone.read_raw(spark, zones.raw).where(F.col("date") == "20240101").count() == 1
    assert raw_zone.read_raw(spark, zones.raw).count() == 4


def test_reading_one_day_prunes_partitions(spark):
    zones = Zones.fresh(spark, "test-prune")
    raw_zone.write_raw(raw_rows(spark, ["2024-01-15", "20240115", "2024-01-16"]), zones.raw)
    q = raw_zone.on_date(raw_zone.read_raw(spark, zones.raw), date(2024, 1, 15))
    plan = q._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "2024-01-15" in plan
    assert q.count() == 2


def test_hit_window_is_pushed_to_the_scan(spark, data_root):
    hits = spark.read.parquet(f"{data_root}/sf0.001/hits.parquet")
    q = H.in_window(hits, date(2024, 1, 30), date(2024, 1, 30)).select("hit_id")
    plan = q._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "GreaterThanOrEqual(ts" in plan
    assert "ReadSchema: struct<hit_id:bigint,ts:timestamp>" in plan


def test_transforms_run_without_python(spark, data_root):
    from pageflow.plans import traffic, warehouse

    for job in (traffic.run_report, traffic.session_summary, warehouse.enhanced_model,
                warehouse.rejected_rows):
        plan = job(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
        assert "Python" not in plan and "ArrowEval" not in plan


def test_truncate_and_append_loads(spark):
    zones = Zones.fresh(spark, "test-load")
    refresh.load(spark, cleaned_rows(spark, 3), zones, mode="truncate")
    assert refresh.load(spark, cleaned_rows(spark, 2), zones, mode="truncate").count() == 2
    refresh.load(spark, cleaned_rows(spark, 3), zones, mode="truncate")
    assert refresh.load(spark, cleaned_rows(spark, 2), zones, mode="append").count() == 5


def test_upsert_replaces_only_the_dates_loaded(spark):
    zones = Zones.fresh(spark, "test-upsert")
    start = cleaned_rows(spark, 3, date(2024, 1, 1)).unionByName(cleaned_rows(spark, 2, date(2024, 1, 2)))
    refresh.load(spark, start, zones, mode="truncate")
    out = refresh.load(spark, cleaned_rows(spark, 1, date(2024, 1, 2), "/new"), zones, mode="replace_dates")
    got = sorted((r.event_date, r.page_path) for r in out.collect())
    assert got == [(date(2024, 1, 1), "/")] * 3 + [(date(2024, 1, 2), "/new")]


def test_over_long_insert_fails_and_adds_nothing(spark):
    zones = Zones.fresh(spark, "test-limit")
    refresh.load(spark, cleaned_rows(spark, 1), zones, mode="truncate")
    with pytest.raises(Exception):
        refresh.load(spark, cleaned_rows(spark, 1, page="/" * 501), zones, mode="append")
    assert spark.table(zones.table(CLEANED_TABLE)).count() == 1


def test_retention_keeps_the_boundary_day(spark):
    df = raw_rows(spark, ["2023-11-02", "2023-11-01", "20231102", None, "(other)"])
    kept = apply_retention(df, date(2024, 1, 31), 90)
    assert sorted((r.date or "") for r in kept.collect()) == ["", "(other)", "2023-11-02", "20231102"]


def test_purge_is_opt_in_and_drops_only_expired_partitions(spark):
    from pageflow.operators.retention import expired_dates
    from pageflow.plans import lake
    from pageflow.sources import catalog

    zones = Zones.fresh(spark, "test-purge")
    raw_zone.write_raw(raw_rows(spark, ["2023-10-01", "20231001", "2024-01-20", None]), zones.raw)
    table = lake.register_raw_zone(spark, zones)
    expired = expired_dates(table, date(2024, 1, 31), 90)
    dry = catalog.purge_partitions(spark, lake.RAW_TABLE, expired)
    assert sorted(r.date for r in dry.collect()) == ["2023-10-01", "20231001"]
    assert spark.table(lake.RAW_TABLE).count() == 4
    catalog.purge_partitions(spark, lake.RAW_TABLE, expired_dates(spark.table(lake.RAW_TABLE),
                                                                  date(2024, 1, 31), 90), enabled=True)
    assert sorted(r.date or "" for r in spark.table(lake.RAW_TABLE).collect()) == ["", "2024-01-20"]


def test_dates_with_only_over_long_rows_are_replaced(spark, tmp_path):
    long = raw_rows(spark, ["20240102"]).withColumn("page_path", F.repeat(F.lit("x"), 501))
    raw_rows(spark, ["20240101"]).union(long).write.parquet(str(tmp_path / "raw_rows.parquet"))
    before = [cleaned_rows(spark, 2, date(2024, 1, d), "/old") for d in (1, 2, 3)]
    before[0].union(before[1]).union(before[2]).write.parquet(str(tmp_path / "warehouse_rows.parquet"))
    out = refresh.warehouse_upsert(spark, str(tmp_path), Zones.fresh(spark, "test-over-long"))
    assert sorted((r["event_date"].day, r["page_path"]) for r in out.collect()) == [
        (1, "/p0"), (3, "/old"), (3, "/old")]


def test_a_newer_load_of_over_long_rows_replaces_an_older_one(spark, tmp_path):
    folder = str(tmp_path / "in")
    older = raw_rows(spark, ["20240101", "20240102"])
    newer = (raw_rows(spark, ["20240102"]).withColumn("page_path", F.repeat(F.lit("x"), 501))
             .withColumn("processed_at", F.col("processed_at") + F.expr("interval 6 hours")))
    zones = Zones.fresh(spark, "test-newer-load")
    for rows, days in ((older, [1, 2, 3]), (newer, [1, 3]), (older.where("date = '20240102'"), [1, 3])):
        rows.coalesce(1).write.mode("append").parquet(folder)
        out = incremental_warehouse_merge(spark, raw_stream(spark, folder), cleaned_rows(spark, 1, date(2024, 1, 3)),
                                          zones, "analytics.test_newer_load")
        assert sorted(r["event_date"].day for r in out.collect()) == days
