"""Report fetches spread over executors, answered from recorded responses."""

from __future__ import annotations

import json
from datetime import date

from pageflow.plans.zones import Zones
from pageflow.sources.landing import write_landing
from pageflow.sources.report_service import fetch_reports, http_fetcher, recorded_fetcher, requests_for


def test_recorded_responses_answer_each_request(spark):
    zones = Zones.fresh(spark, "test-fetch")
    base = "landing/ga_events/property_id=5/ga4_events_"
    # Made-up recorded responses: two fetches of one day, a cut-off body on another.
    docs = spark.createDataFrame([
        (base + "2024-01-01_20240102_060000.json", '{"rows": [{}, {}]}'),
        (base + "2024-01-01_20240102_120000.json", '{"rows": [{}]}'),
        (base + "2024-01-02_20240103_060000.json", '{"rows": ['),
    ], "file_path string, body string")
    write_landing(docs, zones.landing)
    props = spark.createDataFrame([(5,), (6,)], "property_id long")
    got = {(r.property_id, r.report_date): (r.status, r.rows_count) for r in
           fetch_reports(requests_for(props, date(2024, 1, 1), date(2024, 1, 3)),
                         recorded_fetcher(zones.landing), parallelism=3).collect()}
    assert got[(5, date(2024, 1, 1))] == (200, 1)
    assert got[(5, date(2024, 1, 2))] == (500, None)
    assert got[(5, date(2024, 1, 3))] == (404, None)
    assert {got[(6, d)] for d in (date(2024, 1, 1), date(2024, 1, 2), date(2024, 1, 3))} == {(404, None)}
    assert len(got) == 6


def test_unreachable_service_is_reported_not_raised(spark):
    props = spark.createDataFrame([(5,)], "property_id long")
    # A closed local port: the request fails at once without any network.
    fetch = http_fetcher("http://127.0.0.1:9/properties/{property_id}:runReport", "token", 2.0)
    row = fetch_reports(requests_for(props, date(2024, 1, 1), date(2024, 1, 1)), fetch).first()
    assert (row.status, row.body) == (502, None)


def test_long_reports_are_fetched_page_by_page():
    # A made-up service with a report of five rows.
    def service(total, broken_from=None):
        def send(url, token, request, timeout):
            start, end = request["offset"], request["offset"] + request["limit"]
            if broken_from is not None and start >= broken_from:
                return 503, None
            return 200, json.dumps({"rowCount": total, "rows": [{"n": i} for i in range(start, min(end, 5))]})
        return http_fetcher("{property_id}", "token", row_limit=2, send=send)

    status, body = service(5)(1, date(2024, 1, 1))
    assert status == 200
    assert json.loads(body) == {"rowCount": 5, "rows": [{"n": i} for i in range(5)]}
    assert service(5, broken_from=4)(1, date(2024, 1, 1)) == (503, None)
    assert service(7)(1, date(2024, 1, 1)) == (502, None)
