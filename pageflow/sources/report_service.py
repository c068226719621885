"""Fetching reports from a remote reporting service, one request per property and day.

Requests are a DataFrame (one row per property and report date), so they are
spread over the executors and retried with their task. A fetcher turns one
request into the response text; two are provided:

- ``http_fetcher`` POSTs the report request (date range, the four
  dimensions and metrics, the row limit) as JSON to an endpoint URL built
  from a template, with a bearer token, page by page.
- ``recorded_fetcher`` answers from recorded responses stored as landing
  files (the newest fetch of the day), for replays and tests.

A missing response gives status 404, a failed request 502, and a body that
is not one JSON object 500; the body is kept as received.
"""

from __future__ import annotations

import json
import urllib.error
import urllib.request
from datetime import date

from pyspark.sql import DataFrame, functions as F, types as T

from pageflow.schemas import DIMENSIONS, METRICS

RESPONSES = T.StructType([
    T.StructField("property_id", T.LongType()),
    T.StructField("report_date", T.DateType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("rows_count", T.IntegerType()),
    T.StructField("body", T.StringType()),
])


def report_request(day: date, row_limit: int = 10_000, offset: int = 0) -> dict:
    """The JSON request for one day's report, from row ``offset`` on, with the standard fields."""
    iso = day.isoformat()
    return {"dateRanges": [{"startDate": iso, "endDate": iso}],
            "dimensions": [{"name": d} for d in DIMENSIONS],
            "metrics": [{"name": m} for m in METRICS],
            "limit": row_limit, "offset": offset}


def post_json(url: str, token: str, request: dict, timeout_seconds: float) -> tuple[int, str | None]:
    """Sends one request; 502 if no answer comes."""
    message = urllib.request.Request(
        url, data=json.dumps(request).encode("utf-8"), method="POST",
        headers={"Authorization": f"Bearer {token}", "Content-Type": "application/json"})
    try:
        with urllib.request.urlopen(message, timeout=timeout_seconds) as answer:
            return answer.status, answer.read().decode("utf-8")
    except urllib.error.HTTPError as err:
        return err.code, None
    except OSError:
        return 502, None


def http_fetcher(url_template: str, token: str, timeout_seconds: float = 60.0,
                 row_limit: int = 10_000, send=post_json):
    """A fetcher that POSTs report requests to ``url_template.format(property_id=...)``.

    One request returns ``row_limit`` rows at most, so it asks again from the next row on until
    it has ``rowCount`` rows, and joins them into one document. If a later page
    fails or is not a report, that page's status and body are the answer: a part of a report
    never passes for the whole.
    """
    def fetch(property_id: int, day: date) -> tuple[int, str | None]:
        url, whole = url_template.format(property_id=property_id), None
        while True:
            offset = len(whole["rows"]) if whole else 0
            status, body = send(url, token, report_request(day, row_limit, offset), timeout_seconds)
            try:
                page = json.loads(body) if status == 200 and body else None
            except ValueError:
                page = None
            if not isinstance(page, dict):
                return status, body
            rows = page.get("rows") or []
            if whole is None:
                if len(rows) >= int(page.get("rowCount") or 0):
                    return status, body
                whole = {**page, "rows": []}
            elif not rows:
                return 502, None  # fewer rows than announced
            whole["rows"] += rows
            if len(whole["rows"]) >= int(page.get("rowCount") or whole["rowCount"]):
                return status, json.dumps({**whole, "rowCount": len(whole["rows"])}, ensure_ascii=False)
    return fetch


def recorded_fetcher(root: str, folder: str = "landing/ga_events"):
    """A fetcher answering from ``<root>/<folder>/property_id=<id>/ga4_events_<date>_*.json``.

    The newest recorded fetch of the day answers; none gives 404.
    """
    def fetch(property_id: int, day: date) -> tuple[int, str | None]:
        import re

        import pyarrow.fs as pafs

        base = re.sub(r"^file:(//)?", "", root).rstrip("/")
        fs = pafs.LocalFileSystem()
        where = f"{base}/{folder}/property_id={property_id}"
        prefix = f"ga4_events_{day.isoformat()}_"
        found = fs.get_file_info(pafs.FileSelector(where, allow_not_found=True))
        names = sorted(i.base_name for i in found
                       if i.base_name.startswith(prefix) and i.base_name.endswith(".json"))
        if not names:
            return 404, None
        with fs.open_input_stream(f"{where}/{names[-1]}") as f:
            return 200, f.read().decode("utf-8")
    return fetch


def _fetch_partitions(fetcher):
    """The per-partition request loop; only the standard library and pandas inside."""
    columns = [f.name for f in RESPONSES.fields]

    def fetch(batches):
        import json as _json

        import pandas as pd

        for pdf in batches:
            out = []
            for prop, day in zip(pdf["property_id"], pdf["report_date"]):
                status, body = fetcher(int(prop), day)
                count = None
                if body is not None:
                    try:
                        doc = _json.loads(body)
                    except ValueError:
                        doc = None
                    if isinstance(doc, dict):
                        count = len(doc.get("rows") or [])
                    else:
                        status = 500
                out.append((int(prop), day, int(status), count, body))
            yield pd.DataFrame(out, columns=columns)
    return fetch


def requests_for(properties: DataFrame, start: date, end: date) -> DataFrame:
    """One request per property and day from ``start`` to ``end``."""
    return properties.select(
        "property_id", F.explode(F.sequence(F.lit(start), F.lit(end))).alias("report_date"))


def fetch_reports(requests: DataFrame, fetcher, parallelism: int | None = None) -> DataFrame:
    """Runs ``fetcher`` for every request on the executors; one response row each.

    ``parallelism`` bounds how many requests run at once against the service
    (the number of partitions); by default the requests keep their partitions.
    """
    if parallelism:
        requests = requests.repartition(parallelism, "property_id", "report_date")
    return requests.select("property_id", "report_date").mapInPandas(
        _fetch_partitions(fetcher), RESPONSES)
