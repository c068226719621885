"""Jobs over tracked hits: reports, sessions, traffic counts and audits.

Each job takes a session and the folder holding the input tables, and
returns a DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, functions as F

from pageflow.functions.parsing import utc_date
from pageflow.operators import approx, hits as H, marketing as M, navigation, report as R, sessions as S, specs as SP
from pageflow.plans.params import clock_date, report_day, span, table
from pageflow.plans.zones import Zones

REPORT_KEYS = ["property_id", "date", "page_path", "source", "medium"]
SESSION_COLUMNS = ["hit_id", "property_id", "user_id", "ts", "event_name",
                   "page_path", "source", "medium"]


def hits_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "hits")


def distinct_hits(hits: DataFrame, columns: list[str] = SESSION_COLUMNS) -> DataFrame:
    """One row per ``hit_id``, the earliest arrival of its copies, with ``columns``.

    Copies are grouped by ``hit_id`` (a shuffle on a uniformly spread key)
    before anything else reads them, so a copy that differs from the first
    arrival in any column never counts.
    """
    return H.first_arrivals(hits.select(*columns, "received_at")).select(*columns)


def session_hits(hits: DataFrame, columns: list[str] = SESSION_COLUMNS) -> DataFrame:
    """Distinct hits with their session index, keeping only ``columns``."""
    return S.sessionize(distinct_hits(hits, columns))


def report_window(spark: SparkSession, tables_dir: str, clock: datetime | None = None) -> DataFrame:
    """Hits whose event time falls on the report day (yesterday), all columns."""
    day = report_day(spark, clock)
    return H.in_window(hits_table(spark, tables_dir), day, day)


def sessionize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct hit numbered with its visit within (property, user)."""
    s = session_hits(hits_table(spark, tables_dir), ["hit_id", "property_id", "user_id", "ts"])
    return s.select("hit_id", "property_id", "user_id", "ts", "session_index")


def run_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The traffic report per property, day, page, source and medium, all days."""
    s = session_hits(hits_table(spark, tables_dir)).withColumn("date", utc_date("ts"))
    return R.run_report(s, REPORT_KEYS).select(*REPORT_KEYS, *R.REPORT_METRICS)


def day_report(spark: SparkSession, tables_dir: str, day, row_limit) -> DataFrame:
    """One day's per-property report, capped per property.

    Copies of a hit carry the same event time, so the day's hits are selected
    first (a pushed-down filter on the only scan) and then de-duplicated.
    The visits touching a day are separated only by gaps inside that day, so
    sessionizing the day's distinct hits alone gives the whole-table counts.
    """
    day_hits = distinct_hits(H.in_window(hits_table(spark, tables_dir), day, day))
    s = S.sessionize(day_hits).withColumn("report_date", F.lit(day))
    return R.daily_report(s, row_limit=row_limit)


def report_limit(spark: SparkSession, tables_dir: str, n: int = 20,
                 clock: datetime | None = None) -> DataFrame:
    """Yesterday's report cut to each property's ``n`` rows with most sessions."""
    rep = day_report(spark, tables_dir, report_day(spark, clock), n)
    return rep.drop("report_date")


def encode_report(spark: SparkSession, tables_dir: str, zones: Zones | None = None) -> DataFrame:
    """The whole report nested into one document per property and day.

    Each document is also serialized as one JSON object under a ``rows``
    field, one per line, in the zones' ``documents`` folder.
    """
    zones = zones or Zones.fresh(spark, "encode_report")
    s = session_hits(hits_table(spark, tables_dir)).withColumn("report_date", utc_date("ts"))
    rep = R.run_report(s, ["property_id", "report_date", *R.REPORT_DIMENSIONS])
    docs = R.to_documents(rep).checkpoint()
    docs.select(R.document_json(docs)).write.mode("overwrite").text(zones.path("documents"))
    return docs


def dedupe_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each hit once: the first arrival of re-sent copies."""
    return H.first_arrivals(hits_table(spark, tables_dir))


def true_daily_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct users, hits and page-view users per property and day."""
    return H.true_daily_users(hits_table(spark, tables_dir))


def new_vs_returning_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per property and day: active users split into first-time and returning users.

    Hits count once, as their first arrival, so a re-sent copy can neither
    make a user active on another day nor move their first day.
    """
    firsts = distinct_hits(hits_table(spark, tables_dir), ["hit_id", "property_id", "user_id", "ts"])
    return H.new_and_returning_users(firsts)


def retention_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users of each first-week cohort active in each later week, per property."""
    firsts = distinct_hits(hits_table(spark, tables_dir), ["hit_id", "property_id", "user_id", "ts"])
    return H.retention_cohorts(firsts)


def property_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per property: name, distinct hits and users, first and last event time."""
    return H.property_overview(table(spark, tables_dir, "properties"),
                               hits_table(spark, tables_dir))


def hourly_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hits, page views and users per property and UTC hour."""
    return H.hourly_traffic(hits_table(spark, tables_dir))


def late_hits_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late and clock-ahead hits per property and day."""
    return H.late_hits_audit(hits_table(spark, tables_dir))


def rolling_active_users(spark: SparkSession, tables_dir: str, clock: datetime | None = None) -> DataFrame:
    """1, 7 and 28-day active users per property for every day of the span."""
    start, end = span(spark, clock)
    return H.rolling_active_users(hits_table(spark, tables_dir), start, end)


def session_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per visit: times, length, hits, page views, landing page and source."""
    return S.session_table(session_hits(hits_table(spark, tables_dir)))


def landing_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits, bounces, bounce rate and page views per landing page and source."""
    return S.landing_pages(S.session_table(session_hits(hits_table(spark, tables_dir))))


def exit_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exits, page views and exit rate per property and page, from visits."""
    cols = ["hit_id", "property_id", "user_id", "ts", "event_name", "page_path"]
    firsts = distinct_hits(hits_table(spark, tables_dir), cols)
    return S.exit_pages(S.sessionize(firsts), firsts)


def page_flow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often one page is followed by another within a visit."""
    cols = ["hit_id", "property_id", "user_id", "ts", "event_name", "page_path"]
    return navigation.page_flow(session_hits(hits_table(spark, tables_dir), cols))


def channel_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits, users and ratios per property and channel group."""
    return M.channel_groups(S.session_table(session_hits(hits_table(spark, tables_dir))))


def campaign_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits, users, page views and conversions per campaign tagged in page addresses."""
    return M.campaign_report(session_hits(hits_table(spark, tables_dir)))


def conversion_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits and users that view, scroll, click and submit a form, per property."""
    return M.conversion_funnel(session_hits(
        hits_table(spark, tables_dir), ["hit_id", "property_id", "user_id", "ts", "event_name"]))


def conversion_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each form submission credited to the last non-direct visit of its user."""
    hits = session_hits(hits_table(spark, tables_dir))
    return M.conversion_attribution(hits, S.session_table(hits))


def traffic_alerts(spark: SparkSession, tables_dir: str, clock: datetime | None = None) -> DataFrame:
    """Days on which a property's traffic left its recent level."""
    hits = distinct_hits(hits_table(spark, tables_dir), ["hit_id", "property_id", "ts"])
    return H.traffic_alerts(hits, *span(spark, clock))


def session_duration_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, p90 and p99 visit length per property."""
    cols = ["hit_id", "property_id", "user_id", "ts", "event_name", "page_path", "source", "medium"]
    return S.duration_quantiles(S.session_table(session_hits(hits_table(spark, tables_dir), cols)))


def approx_daily_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketched distinct users per property and day."""
    return approx.approx_daily_users(hits_table(spark, tables_dir))


def approx_run_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The traffic report with sketched sessions and users."""
    s = session_hits(hits_table(spark, tables_dir)).withColumn("date", utc_date("ts"))
    return approx.approx_run_report(s, REPORT_KEYS).select(
        *REPORT_KEYS, "sessions_estimate", "users_estimate", "screen_page_views", "event_count")


def approx_top_pages(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """Each property's most viewed pages over the whole span."""
    return approx.top_pages(hits_table(spark, tables_dir), n).select(
        "property_id", "page_path", "views_estimate")


def spec_validation(spark: SparkSession, tables_dir: str, clock: datetime | None = None) -> DataFrame:
    """Every report request checked, with resolved dates and row cap."""
    v = SP.validate_specs(table(spark, tables_dir, "report_specs"), clock_date(spark, clock))
    return v.select("spec_id", "start", "end", "row_cap", "problems", "valid")


def report_by_spec(spark: SparkSession, tables_dir: str, clock: datetime | None = None) -> DataFrame:
    """Every valid report request run against the hits."""
    specs, day = table(spark, tables_dir, "report_specs"), clock_date(spark, clock)
    firsts = distinct_hits(hits_table(spark, tables_dir), SESSION_COLUMNS + ["device_category", "country"])
    return SP.report_by_spec(specs, S.sessionize(SP.requested_hits(specs, firsts, day)), day)
