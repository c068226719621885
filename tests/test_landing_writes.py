"""Writing landing documents, which can be large."""

from __future__ import annotations

from pageflow.sources import landing as LZ


def test_a_worker_gets_few_documents_at_a_time(spark, tmp_path, monkeypatch):
    def note_batch_size(root):
        def write(batches):
            import pyarrow as pa

            for batch in batches:
                n = batch.num_rows
                yield pa.RecordBatch.from_arrays(
                    [batch.column("file_path"), pa.array([n] * n, pa.int64()), pa.array([True] * n)],
                    ["file_path", "bytes", "written"])
        return write

    monkeypatch.setattr(LZ, "_document_writer", note_batch_size)
    docs = spark.range(0, 200, 1, 1).selectExpr("concat('d', id, '.json') AS file_path", "repeat('x', 1000) AS body")
    got = LZ.write_landing(docs, str(tmp_path / "zone"), manifest=str(tmp_path / "manifest")).collect()
    assert len(got) == 200 and max(r["bytes"] for r in got) <= 16


def test_documents_are_written_whole_and_kept(spark, tmp_path):
    root = str(tmp_path / "zone")
    body = '{"rows": ["é"]}'
    docs = spark.createDataFrame([(f"a/{i}.json", body * (i + 1)) for i in range(40)], "file_path string, body string")
    first = LZ.write_landing(docs, root, manifest=str(tmp_path / "first")).collect()
    assert {r["file_path"]: r["bytes"] for r in first} == {f"a/{i}.json": len(body.encode()) * (i + 1) for i in range(40)}
    again = LZ.write_landing(docs.selectExpr("file_path", "'other' AS body"), root, manifest=str(tmp_path / "again"))
    assert again.where("written").count() == 0
    assert (tmp_path / "zone/a/3.json").read_text(encoding="utf-8") == body * 4


def test_retained_zones_keep_every_document_and_purge_old_ones(spark):
    from datetime import date

    from pageflow.plans.purge import RetainedZones
    from pageflow.schemas import RAW

    names = [f"landing/ga_events/property_id=1/ga4_events_2024-01-{d:02d}_20240131_0600{d:02d}.json" for d in range(1, 31)]
    docs = spark.createDataFrame([(n, '{"rows": []}') for n in names], "file_path string, body string").coalesce(1)
    run = RetainedZones(spark, "test-retained")
    run.fill(docs, spark.createDataFrame([], RAW))
    assert spark.read.text(run.zones.landing, wholetext=True, recursiveFileLookup=True).count() == 30
    removed = run.purge(date(2024, 2, 10)).collect()
    assert sorted(r["report_date"].day for r in removed) == list(range(1, 11)) and {r["removed"] for r in removed} == {1}
