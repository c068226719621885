"""Estimated traffic counts for very large hit tables.

Distinct counts use DataSketches HLL sketches (``hll_sketch_agg``): they
merge map-side, so the distinct values themselves are never shuffled; they
count small groups exactly (list and set modes); and stored sketches can be
unioned later (``hll_union_agg``) to roll days up into weeks or months.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from pageflow.functions.parsing import utc_date
from pageflow.operators.report import top_n_per_group

# Sketch size: 2^16 buckets once a group leaves the exact modes, a relative
# standard error of about 0.4%, so a 5% bound holds with a wide margin.
DEFAULT_LG_K = 16


def distinct_estimate(col, lg_k: int = DEFAULT_LG_K):
    """Estimated number of distinct values of ``col`` in a group, as a double."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k)).cast("double")


def approx_daily_users(hits: DataFrame, lg_k: int = DEFAULT_LG_K) -> DataFrame:
    """Estimated distinct users per property and UTC day."""
    return (hits.withColumn("date", utc_date("ts")).groupBy("property_id", "date")
            .agg(distinct_estimate("user_id", lg_k).alias("users_estimate")))


def approx_run_report(session_hits: DataFrame, keys: list[str], lg_k: int = DEFAULT_LG_K) -> DataFrame:
    """The traffic report with sketched session and user counts.

    Page views and hits stay exact; copies must already be removed.
    """
    session_key = F.xxhash64("user_id", "session_index")
    return session_hits.groupBy(*keys).agg(
        distinct_estimate(session_key, lg_k).alias("sessions_estimate"),
        distinct_estimate("user_id", lg_k).alias("users_estimate"),
        F.count_if(F.col("event_name") == "page_view").alias("screen_page_views"),
        F.count(F.lit(1)).alias("event_count"))


def top_pages(hits: DataFrame, n: int = 20) -> DataFrame:
    """Each property's ``n`` most viewed pages with their view counts.

    The counts are exact and cost as much as an exact report: every page view's
    id is shuffled once, so that re-sent copies count once. The cut is the salted
    two-pass top-n, so a property with millions of pages is not sorted in one task.
    """
    views = (hits.where((F.col("event_name") == "page_view") & F.col("page_path").isNotNull())
             .groupBy("property_id", "page_path")
             .agg(F.count_distinct("hit_id").cast("double").alias("views_estimate")))
    order = [F.col("views_estimate").desc(), F.col("page_path").asc()]
    return top_n_per_group(views, ["property_id"], order, n, salt_by=["page_path"])
