"""Flattening, typing, filters, the model and quality checks on built report rows.

Each case changes one row of a report; together they cover missing and extra
positions, value-less elements, malformed and overflowing counts, negative
counts, rounding ties and zero denominators.
"""

from __future__ import annotations

import json
from datetime import date

import pytest

from pageflow.operators import clean as C

BASE_DIMS = ["2024-01-01", "/home", "search", "organic"]
BASE_METS = ["10", "8", "25", "40"]


def row(dims=BASE_DIMS, mets=BASE_METS, raw_dims=None, raw_mets=None):
    r = {}
    r["dimensionValues"] = raw_dims if raw_dims is not None else [{"value": v} for v in dims]
    if raw_mets is not False:
        r["metricValues"] = raw_mets if raw_mets is not None else [{"value": v} for v in mets]
    return r


def without(d, key):
    return {k: v for k, v in d.items() if k != key}


CASES = [
    row(),                                                   # 1 unchanged
    row(dims=["20240101", *BASE_DIMS[1:]]),                  # 2 compact date
    row(dims=["20240230", *BASE_DIMS[1:]]),                  # 3 impossible date
    row(dims=BASE_DIMS[:2]),                                 # 4 two dimensions
    row(dims=BASE_DIMS[:1]),                                 # 5 one dimension
    without(row(), "dimensionValues"),                       # 6 no dimensions
    row(dims=["2024-01-01", "", "search", "organic"]),       # 7 empty page
    row(mets=BASE_METS[:2]),                                 # 8 two metrics
    without(row(), "metricValues"),                          # 9 no metrics
    row(raw_mets=[{}, {"value": "8"}, {"value": "25"}, {"value": "40"}]),  # 10 value-less
    row(mets=["abc", "8", "25", "40"]),                      # 11 word
    row(mets=["2147483648", "8", "25", "40"]),               # 12 overflow
    row(mets=["12.5", "8", "25", "40"]),                     # 13 fraction
    row(mets=["10", "8", "25", "-1"]),                       # 14 negative
    row(mets=["40", "3", "23", "41"]),                       # 15 rounding ties
    row(mets=["10", "0", "25", "40"]),                       # 16 no users
    row(dims=BASE_DIMS + ["extra"], mets=BASE_METS + ["99"]),  # 17 extra positions
]


def test_length_limits_count_unicode_characters(spark):
    rows = spark.createDataFrame(
        [(date(2024, 1, 1), "é" * 500, "s", "m"), (date(2024, 1, 1), "é" * 501, "s", "m"),
         (date(2024, 1, 1), "/", "x" * 101, None)],
        "event_date date, page_path string, traffic_source string, traffic_medium string")
    ok, bad = C.split_by_limits(rows)
    assert ok.count() == 1
    assert sorted(r.violated for r in bad.collect()) == [["page_path"], ["traffic_source"]]
