"""Sessionization of hits: a new visit starts after more than 30 minutes idle.

Hits are ordered per (property_id, user_id) by ``ts``, then ``hit_id``. A hit
opens a session when it is the user's first or comes more than ``gap`` after
the previous hit; a gap of exactly ``gap`` continues the session.

One client can send a large share of all hits (a monitoring probe, a bot), so
nothing is partitioned or sorted by user alone. Each user's timeline is cut
into cells of at most ``gap`` width: two hits in one cell are less than
``gap`` apart, so a visit can only start at a cell's first hit, and it does
exactly when the previous non-empty cell ended more than ``gap`` earlier.
A plain aggregate gives each cell its first and last time; a window over the
cells (a few per active user-hour) numbers the visits; an equi-join on the
cell carries the number to every hit. No per-hit sort by user is needed.

The input must hold one row per hit; ``hits.first_arrivals`` removes
re-sent copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from pageflow.functions.parsing import MICROS_PER_SECOND, epoch_micros, floor_micros, safe_ratio

USER_KEYS = ["property_id", "user_id"]
DEFAULT_GAP_SECONDS = 30 * 60


def sessionize(hits: DataFrame, gap_seconds: int = DEFAULT_GAP_SECONDS,
               bucket_seconds: int | None = None) -> DataFrame:
    """Every hit with its 1-based ``session_index`` within (property_id, user_id).

    ``bucket_seconds`` (at most ``gap_seconds``, which is the default) sets
    the cell width; narrower cells only make the cell table larger.
    """
    width = min(bucket_seconds or gap_seconds, gap_seconds)
    gap_us = gap_seconds * MICROS_PER_SECOND
    cell = USER_KEYS + ["_bucket"]
    us = epoch_micros("ts")
    bucketed = hits.withColumn("_bucket", floor_micros("ts", width * MICROS_PER_SECOND))

    cells = bucketed.groupBy(*cell).agg(F.min(us).alias("_first_us"), F.max(us).alias("_last_us"))
    along = Window.partitionBy(*USER_KEYS).orderBy("_bucket")
    so_far = along.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prev_last = F.lag("_last_us").over(along)
    opens = (prev_last.isNull() | ((F.col("_first_us") - prev_last) > gap_us)).cast("int")
    numbered = (cells.withColumn("_opens", opens)
                .withColumn("session_index", F.sum("_opens").over(so_far).cast("int"))
                .select(*cell, "session_index"))
    return bucketed.join(numbered, cell).select(*hits.columns, "session_index")


def session_table(session_hits: DataFrame) -> DataFrame:
    """One row per visit from sessionized hits.

    ``landing_page``, ``source`` and ``medium`` are those of the visit's first
    hit (by ``ts``, then ``hit_id``); ``duration_seconds`` keeps microseconds.
    """
    first = F.min_by(F.struct("page_path", "source", "medium"),
                     F.struct("ts", "hit_id"))
    s = session_hits.groupBy("property_id", "user_id", "session_index").agg(
        F.min("ts").alias("started_at"), F.max("ts").alias("ended_at"),
        F.count(F.lit(1)).alias("hits"),
        F.count_if(F.col("event_name") == "page_view").alias("page_views"),
        first.alias("_first"))
    return s.select(
        "property_id", "user_id", "session_index", "started_at", "ended_at",
        ((epoch_micros("ended_at") - epoch_micros("started_at")) / F.lit(float(MICROS_PER_SECOND)))
        .alias("duration_seconds"),
        "hits", "page_views",
        F.col("_first.page_path").alias("landing_page"),
        F.col("_first.source").alias("source"),
        F.col("_first.medium").alias("medium"),
    )


def duration_quantiles(sessions: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 visit length per property.

    ``percentile_approx`` returns a duration whose rank is within
    ``n / accuracy`` of the exact rank; the sketches merge map-side, so one
    very busy property costs no more than a small one.
    """
    q = F.percentile_approx("duration_seconds", [0.5, 0.9, 0.99], accuracy)
    return sessions.groupBy("property_id").agg(q.alias("_q")).select(
        "property_id",
        F.col("_q")[0].alias("p50_seconds"),
        F.col("_q")[1].alias("p90_seconds"),
        F.col("_q")[2].alias("p99_seconds"),
    )


def landing_pages(sessions: DataFrame) -> DataFrame:
    """Visits per landing page and traffic source, with their bounce rate.

    A bounce is a visit of a single hit; ``bounce_rate`` is bounces over
    visits, rounded half away from zero to 2 places. Grouping is exact
    (NULL is its own value).
    """
    keys = ["property_id", "landing_page", "source", "medium"]
    out = sessions.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(F.col("hits") == 1).alias("bounces"),
        F.sum("page_views").cast("bigint").alias("page_views"),
        F.sum("hits").cast("bigint").alias("hits"))
    return out.withColumn("bounce_rate", safe_ratio("bounces", "sessions"))


def exit_pages(session_hits: DataFrame, hits: DataFrame | None = None) -> DataFrame:
    """Visits that ended on each page, the page's views, and its exit rate.

    A visit's exit page is the ``page_path`` of its last hit (by ``ts``, then
    ``hit_id``); ``exit_rate`` is exits over the page's page-view hits,
    rounded half away from zero to 2 places, 0.0 for a page never viewed.
    Page views are counted from ``hits`` (the same distinct hits before
    sessionization) when given, which spares that count the session join.
    Both counts are reduced to one row per (property, page) before they are
    joined, and NULL is a page of its own on both sides.
    """
    last = F.max_by("page_path", F.struct("ts", "hit_id"))
    exits = (session_hits.groupBy("property_id", "user_id", "session_index")
             .agg(last.alias("page_path"))
             .groupBy("property_id", "page_path").agg(F.count(F.lit(1)).alias("exits")))
    views = ((session_hits if hits is None else hits).where(F.col("event_name") == "page_view")
             .groupBy("property_id", "page_path").agg(F.count(F.lit(1)).alias("page_views")))
    e, v = exits.alias("e"), views.alias("v")
    on = (F.col("e.property_id") == F.col("v.property_id")) & \
        F.col("e.page_path").eqNullSafe(F.col("v.page_path"))
    out = e.join(v, on, "full").select(
        F.coalesce("e.property_id", "v.property_id").alias("property_id"),
        F.when(F.col("e.property_id").isNotNull(), F.col("e.page_path"))
        .otherwise(F.col("v.page_path")).alias("page_path"),
        F.coalesce("exits", F.lit(0)).alias("exits"),
        F.coalesce("page_views", F.lit(0)).alias("page_views"))
    return out.withColumn("exit_rate", safe_ratio("exits", "page_views"))
