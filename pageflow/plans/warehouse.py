"""Jobs over the raw zone and the warehouse table: typing, filters, KPIs,
summaries and data-quality checks. They read the tables and return
DataFrames; the loads that write tables are in ``pageflow.plans.refresh``.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession, functions as F

from pageflow.functions.parsing import parse_date, parse_metric
from pageflow.operators import clean as C, model as M, quality as Q, summaries as SU
from pageflow.operators.retention import apply_retention
from pageflow.plans.params import clock_date, run_clock, table
from pageflow.plans.zones import Zones
from pageflow.schemas import CLEANED_COLUMNS, RAW_COLUMNS, RAW_METRICS
from pageflow.sources.raw_zone import on_date, since

# Example days of the warehouse's documented queries.
EXAMPLE_DAY = date(2024, 1, 15)
EXAMPLE_SINCE = date(2024, 1, 1)
RAW_RETENTION_DAYS = 90


def raw_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "raw_rows").select(*RAW_COLUMNS)


def warehouse_table_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "warehouse_rows").select(*CLEANED_COLUMNS)


def typed_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows renamed and typed into the warehouse layout; none dropped."""
    return C.typed_projection(raw_table(spark, tables_dir))


def required_keys_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed raw rows with a date and a page, whatever their metrics."""
    return C.clean(raw_table(spark, tables_dir))


def valid_metrics_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Warehouse rows with date, page and four present, non-negative metrics."""
    return C.valid_rows(warehouse_table_rows(spark, tables_dir))


def enhanced_model(spark: SparkSession, tables_dir: str, clock: datetime | None = None) -> DataFrame:
    """The enhanced model rows: valid rows with the three KPIs and an update time.

    The update time is the run's clock (the current time unless configured).
    """
    return M.enhance(warehouse_table_rows(spark, tables_dir), run_clock(spark, clock))


def audit_timestamps(spark: SparkSession, tables_dir: str, clock: datetime | None = None) -> DataFrame:
    """Model rows with the carried processing time and the run's update time."""
    rows = M.enhance(warehouse_table_rows(spark, tables_dir), run_clock(spark, clock))
    return rows.select("event_date", "page_path", "traffic_source", "traffic_medium",
                       "processed_at", "updated_at")


def _per_row_kpi(spark, tables_dir, name, inputs):
    rows = warehouse_table_rows(spark, tables_dir)
    return rows.select("event_date", "page_path", "traffic_source", "traffic_medium",
                       *inputs, M.kpi(name))


def pages_per_session(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page views per session of every warehouse row."""
    return _per_row_kpi(spark, tables_dir, "pages_per_session", ["sessions", "screen_page_views"])


def sessions_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions per user of every warehouse row."""
    return _per_row_kpi(spark, tables_dir, "sessions_per_user", ["sessions", "total_users"])


def events_per_session(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events per session of every warehouse row."""
    return _per_row_kpi(spark, tables_dir, "events_per_session", ["sessions", "event_count"])


def raw_on_date(spark: SparkSession, tables_dir: str, day: date = EXAMPLE_DAY) -> DataFrame:
    """Every raw row of one report day, in either date form."""
    return on_date(raw_table(spark, tables_dir), day)


def raw_since_date(spark: SparkSession, tables_dir: str, day: date = EXAMPLE_SINCE) -> DataFrame:
    """Raw date, page and sessions of report days on or after ``day``."""
    return since(raw_table(spark, tables_dir), day, ["date", "page_path", "sessions"])


def cleaned_since_date(spark: SparkSession, tables_dir: str, day: date = EXAMPLE_SINCE) -> DataFrame:
    """Warehouse date, page, sessions and users of days on or after ``day``."""
    rows = warehouse_table_rows(spark, tables_dir)
    return (rows.where(F.col("event_date") >= F.lit(day))
            .select("event_date", "page_path", "sessions", "total_users"))


def daily_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions, users and page views summed per day."""
    return SU.daily_totals(warehouse_table_rows(spark, tables_dir))


def daily_totals_sorted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily totals, newest day first."""
    return SU.daily_totals_sorted(warehouse_table_rows(spark, tables_dir))


def daily_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily sessions with the previous calendar day's total and the change."""
    return SU.daily_trend(warehouse_table_rows(spark, tables_dir))


def _model_input(spark, tables_dir):
    return C.valid_rows(warehouse_table_rows(spark, tables_dir))


def traffic_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metric totals and KPIs per traffic source and medium."""
    return M.summarize(_model_input(spark, tables_dir), ["traffic_source", "traffic_medium"])


def page_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metric totals and KPIs per page path."""
    return M.summarize(_model_input(spark, tables_dir), ["page_path"])


def daily_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metric totals and KPIs per day."""
    return M.summarize(_model_input(spark, tables_dir), ["event_date"])


def weekly_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metric totals and KPIs per ISO week, with the number of days holding data."""
    return SU.weekly_kpis(_model_input(spark, tables_dir))


def parse_date_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct raw date text with the date it parses to."""
    raw = raw_table(spark, tables_dir).select(F.col("date").alias("raw_date")).distinct()
    return raw.select("raw_date", parse_date("raw_date").alias("parsed"))


def parse_metric_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct raw metric text with the integer it parses to."""
    raw = raw_table(spark, tables_dir)
    values = raw.select(F.explode(F.array(*[F.col(m) for m in RAW_METRICS])).alias("raw_value"))
    return values.distinct().select("raw_value", parse_metric("raw_value").alias("parsed"))


def not_null_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six not-null tests on typed raw rows before any filter."""
    return Q.not_null_checks(C.typed_projection(raw_table(spark, tables_dir)))


def rejected_rows(spark: SparkSession, tables_dir: str, zones: Zones | None = None) -> DataFrame:
    """Typed raw rows the load or model would drop, with the rules each breaks.

    The rows are written to the quarantine table of the zones and returned
    read back from it.
    """
    zones = zones or Zones.fresh(spark, "rejected_rows")
    rejected = Q.rejected_rows(C.typed_projection(raw_table(spark, tables_dir)))
    path = zones.path("quarantine", "rejected_rows")
    rejected.write.mode("overwrite").parquet(path)
    return spark.read.schema(rejected.schema).parquet(path)


def length_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loadable raw rows whose text exceeds the warehouse column limits."""
    rows = C.clean(raw_table(spark, tables_dir))
    _, bad = C.split_by_limits(rows)
    return bad.select("event_date", "page_path", "traffic_source", "traffic_medium",
                      "processed_at", F.char_length("page_path").cast("int").alias("page_path_length"),
                      "violated")


def raw_duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report keys held by more than one loadable raw row."""
    raw = raw_table(spark, tables_dir)
    rows = raw.select(parse_date("date").alias("event_date"), "page_path", "source", "medium",
                      "processed_at").where(C.has_required_keys())
    return Q.duplicate_keys(rows)


def raw_vs_warehouse_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, the sessions raw would load against those the warehouse holds."""
    return SU.reconcile(C.clean(raw_table(spark, tables_dir)), warehouse_table_rows(spark, tables_dir))


def retention_purge(spark: SparkSession, tables_dir: str, clock: datetime | None = None,
                    days: int = RAW_RETENTION_DAYS) -> DataFrame:
    """Raw rows that the 90-day retention keeps as of the clock date.

    ``pageflow.sources.catalog.purge_partitions`` removes the expired date
    partitions from a registered raw table when purging is switched on; the
    warehouse table is never touched.
    """
    return apply_retention(raw_table(spark, tables_dir), clock_date(spark, clock), days)
