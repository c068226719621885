"""Schemas of the zones: hits, landing documents, raw, cleaned and enhanced rows."""

from pyspark.sql import types as T

HITS = T.StructType([
    T.StructField("hit_id", T.LongType()),
    T.StructField("property_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("event_name", T.StringType()),
    T.StructField("page_path", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("medium", T.StringType()),
    T.StructField("device_category", T.StringType()),
    T.StructField("country", T.StringType()),
])

HIT_COLUMNS = [f.name for f in HITS.fields]

# One element of a dimensionValues or metricValues array.
VALUE = T.StructType([T.StructField("value", T.StringType())])

# One element of a report's rows array; values are bound by position.
REPORT_ROW = T.StructType([
    T.StructField("dimensionValues", T.ArrayType(VALUE)),
    T.StructField("metricValues", T.ArrayType(VALUE)),
])

REPORT_ROWS = T.ArrayType(REPORT_ROW)

# The only parts of a report document that the pipeline reads.
REPORT_DOCUMENT = T.StructType([
    T.StructField("rows", REPORT_ROWS),
    T.StructField("rowCount", T.LongType()),
])

# Report dimensions and metrics, in request order, and the raw column each
# position is bound to.
DIMENSIONS = ["date", "pagePath", "source", "medium"]
METRICS = ["sessions", "totalUsers", "screenPageViews", "eventCount"]
RAW_DIMENSIONS = ["date", "page_path", "source", "medium"]
RAW_METRICS = ["sessions", "total_users", "screen_page_views", "event_count"]

RAW = T.StructType(
    [T.StructField(c, T.StringType()) for c in RAW_DIMENSIONS + RAW_METRICS]
    + [T.StructField("processed_at", T.TimestampType())]
)
RAW_COLUMNS = [f.name for f in RAW.fields]

CLEANED = T.StructType([
    T.StructField("event_date", T.DateType()),
    T.StructField("page_path", T.StringType()),
    T.StructField("traffic_source", T.StringType()),
    T.StructField("traffic_medium", T.StringType()),
    T.StructField("sessions", T.IntegerType()),
    T.StructField("total_users", T.IntegerType()),
    T.StructField("screen_page_views", T.IntegerType()),
    T.StructField("event_count", T.IntegerType()),
    T.StructField("processed_at", T.TimestampType()),
])
CLEANED_COLUMNS = [f.name for f in CLEANED.fields]
CLEANED_METRICS = RAW_METRICS

KPI_COLUMNS = ["pages_per_session", "sessions_per_user", "events_per_session"]

ENHANCED = T.StructType(
    CLEANED.fields[:8]
    + [T.StructField(c, T.DoubleType()) for c in KPI_COLUMNS]
    + [T.StructField("processed_at", T.TimestampType()),
       T.StructField("updated_at", T.TimestampType())]
)
ENHANCED_COLUMNS = [f.name for f in ENHANCED.fields]

# Column limits of the warehouse table (VARCHAR lengths).
PAGE_PATH_LIMIT = 500
SOURCE_LIMIT = 100
MEDIUM_LIMIT = 100

# DDL of the typed warehouse table; string limits are enforced on insert.
CLEANED_DDL = (
    "event_date DATE, page_path VARCHAR(500), traffic_source VARCHAR(100), "
    "traffic_medium VARCHAR(100), sessions INT, total_users INT, "
    "screen_page_views INT, event_count INT, processed_at TIMESTAMP"
)
