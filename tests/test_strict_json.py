"""Bodies that are not exactly one JSON object, in each job that reads landing documents. All bodies are made up."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest

from pageflow.plans import landing, refresh
from pageflow.plans.zones import Zones
from pageflow.streaming.landing import incremental_ingest

ROW = '{"dimensionValues":[{"value":"20240101"},{"value":"/a"}],"metricValues":[{"value":"1"}]}'
GOOD = f'{{"rows":[{ROW}]}}'
INVALID = [f"{GOOD} trailing", GOOD + GOOD, f"[{GOOD}]", f"[{GOOD},{GOOD}]", "null", "", "7", GOOD[:-1], f"{GOOD}}} x",
           f"{GOOD} ] x", GOOD.replace('"', "'")]


def write_files(spark, folder, bodies):
    rows = [(f"landing/ga_events/property_id={i}/ga4_events_2024-01-01_20240102_060000.json", i,
             datetime(2024, 1, 2, 6, tzinfo=timezone.utc), body) for i, body in enumerate(bodies)]
    spark.createDataFrame(rows, "file_path string, property_id long, modified_at timestamp, body string").write.parquet(
        f"{folder}/report_files.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def files(spark, tmp_path_factory):
    return write_files(spark, tmp_path_factory.mktemp("files"), [GOOD, *INVALID, GOOD.replace(",", ",\n ")])


def test_only_whole_objects_are_valid(spark, files):
    good = {0, len(INVALID) + 1}
    assert {r.property_id for r in landing.ingest_summary(spark, files).collect() if r.status == 200} == good
    assert {r.property_id for r in landing.latest_snapshot(spark, files).collect()} == good
    assert {r.property_id for r in refresh.landing_to_raw(spark, files).collect()} == good
    assert sum(r.rows is not None for r in landing.decode_report(spark, files).collect()) == 2
    scan = landing.landing_scan(spark, files).collect()
    # Spark's readers pass over the file without any bytes.
    assert len(scan) == len(INVALID) + 1 and sum(not r.corrupt for r in scan) == 2


def test_the_stream_takes_the_same_documents(spark, files):
    root = landing.write_zone(spark, files)
    rows = incremental_ingest(spark, root, Zones.fresh(spark, "test-strict")).collect()
    assert {r.property_id for r in rows} == {0, len(INVALID) + 1}


def test_invalid_documents_are_counted(spark, files, tmp_path):
    for folder, valid in ((files, 2), (write_files(spark, tmp_path, INVALID), 0)):
        zones = Zones.fresh(spark, "test-count")
        refresh.landing_to_raw(spark, folder, zones=zones)
        counts = spark.read.parquet(zones.path("audit", "landing_to_raw")).first()
        assert (counts.documents, counts.invalid_documents) == (len(INVALID) + valid, len(INVALID))


def test_discovered_types(spark, tmp_path):
    bodies = ['{"a":1,"Rows":[{"v":"x"}],"rows":[],"t":true}', '{"a":1.5,"rows":[{"v":"y","w":2}],"n":null}',
              '{"a":2,"big":12345678901,"d":0.5,"t":false,"o":{"p":[[1]]}}', '{"a":"x"} trailing']
    got = dict(landing.schema_discovery(spark, write_files(spark, tmp_path, bodies)).collect())
    assert got == {"a": "STRING", "Rows[].v": "STRING", "rows[].v": "STRING", "rows[].w": "BIGINT", "t": "BOOLEAN",
                   "big": "BIGINT", "d": "DOUBLE", "o.p[][]": "BIGINT"}
    assert spark.table(landing.LANDING_TABLE).columns == ["Rows", "a", "big", "d", "o", "t"]
