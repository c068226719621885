"""Jobs without reference SQL, checked against exact or brute-force results."""

from __future__ import annotations

import json
import math
import os
from collections import defaultdict

import pytest

from pageflow.plans import landing, traffic


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.01")


def test_sketched_daily_users_within_five_percent(spark, small):
    est = {(r.property_id, r.date): r.users_estimate for r in traffic.approx_daily_users(spark, small).collect()}
    exact = {(r.property_id, r.date): r.users for r in traffic.true_daily_users(spark, small).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_sketched_report_within_five_percent(spark, small):
    keys = ["property_id", "date", "page_path", "source", "medium"]
    est = {tuple(r[k] for k in keys): r for r in traffic.approx_run_report(spark, small).collect()}
    exact = {tuple(r[k] for k in keys): r for r in traffic.run_report(spark, small).collect()}
    assert est.keys() == exact.keys()
    for k, e in exact.items():
        a = est[k]
        assert abs(a.sessions_estimate - e.sessions) <= 0.05 * e.sessions
        assert abs(a.users_estimate - e.total_users) <= 0.05 * e.total_users
        assert (a.screen_page_views, a.event_count) == (e.screen_page_views, e.event_count)


def test_top_pages_stay_within_their_stated_bounds(spark, small):
    hits = spark.read.parquet(f"{small}/hits.parquet").collect()
    first = {}
    for h in sorted(hits, key=lambda h: h.received_at):
        first.setdefault(h.hit_id, h)
    views = defaultdict(int)
    for h in first.values():
        if h.event_name == "page_view" and h.page_path is not None:
            views[(h.property_id, h.page_path)] += 1
    got = traffic.approx_top_pages(spark, small).collect()
    by_prop = defaultdict(list)
    for (p, page), n in views.items():
        by_prop[p].append(n)
    for p, counts in by_prop.items():
        counts.sort(reverse=True)
        twentieth = counts[min(20, len(counts)) - 1]
        mine = [r for r in got if r.property_id == p]
        assert len(mine) == min(20, len(counts))
        for r in mine:
            true = views[(p, r.page_path)]
            assert abs(r.views_estimate - true) <= 0.01 * true
            assert true >= 0.98 * twentieth
        returned = {r.page_path for r in mine}
        for (q, page), n in views.items():
            if q == p and n > 1.02 * twentieth:
                assert page in returned


def test_duration_quantiles_follow_the_rank_rule(spark, small):
    durations = defaultdict(list)
    for r in traffic.session_summary(spark, small).collect():
        durations[r.property_id].append(r.duration_seconds)
    for r in traffic.session_duration_quantiles(spark, small).collect():
        ds = sorted(durations[r.property_id])
        n = len(ds)
        for q, value in ((0.5, r.p50_seconds), (0.9, r.p90_seconds), (0.99, r.p99_seconds)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, d in enumerate(ds) if d == value]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n


def _bodies(spark, tables_dir):
    return {r.file_path: r.body for r in spark.read.parquet(f"{tables_dir}/report_files.parquet").collect()}


def _parse(body):
    try:
        doc = json.loads(body)
    except ValueError:
        return None
    return doc if isinstance(doc, dict) else None


def _shape(rows):
    if rows is None:
        return None
    out = []
    for r in rows:
        out.append(tuple(None if r.get(k) is None else tuple(v.get("value") for v in r[k])
                         for k in ("dimensionValues", "metricValues")))
    return out


def _spark_shape(rows):
    if rows is None:
        return None
    return [tuple(None if getattr(r, k) is None else tuple(v.value for v in getattr(r, k))
                  for k in ("dimensionValues", "metricValues")) for r in rows]


def test_decode_and_scan_match_a_json_parser(spark, data_root):
    tables_dir = os.path.join(data_root, "sf0.001")
    bodies = _bodies(spark, tables_dir)
    decoded = {r.file_path: r for r in landing.decode_report(spark, tables_dir).collect()}
    scanned = {r.file_path: r for r in landing.landing_scan(spark, tables_dir).collect()}
    assert decoded.keys() == scanned.keys() == bodies.keys()
    for path, body in bodies.items():
        doc = _parse(body)
        want = _shape(doc.get("rows")) if doc is not None else None
        assert _spark_shape(decoded[path].rows) == want
        assert decoded[path].row_count == (None if want is None else len(want))
        assert scanned[path].corrupt == (doc is None)
        assert _spark_shape(scanned[path].rows) == want


def _leaves(value, path, out):
    if isinstance(value, dict):
        for k, v in value.items():
            _leaves(v, f"{path}.{k}" if path else k, out)
    elif isinstance(value, list):
        for v in value:
            _leaves(v, path + "[]", out)
    elif value is not None:
        kind = ("BOOLEAN" if isinstance(value, bool) else "BIGINT" if isinstance(value, int)
                else "DOUBLE" if isinstance(value, float) else "STRING")
        out[path].add(kind)


def test_schema_discovery_finds_every_leaf(spark, data_root):
    tables_dir = os.path.join(data_root, "sf0.001")
    seen = defaultdict(set)
    for body in _bodies(spark, tables_dir).values():
        doc = _parse(body)
        if doc is not None:
            _leaves(doc, "", seen)
    want = {k: (next(iter(v)) if len(v) == 1 else "STRING") for k, v in seen.items()}
    got = {r.field: r.type for r in landing.schema_discovery(spark, tables_dir).collect()}
    assert got == want
