"""How visitors move from page to page."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from pageflow.functions.parsing import MICROS_PER_SECOND, floor_micros

VISIT = ["property_id", "user_id", "session_index"]
CELL_SECONDS = 30 * 60


def page_moves(session_hits: DataFrame, cell_seconds: int = CELL_SECONDS) -> DataFrame:
    """One row per move: a page view and the next one of the same visit, as ``from_page`` and ``to_page``.

    Only the views of one stretch of time are sorted together. A stretch's last view is followed by the first of
    the next stretch with any, so a client whose visit never ends is shared among tasks.
    """
    views = (session_hits.where(F.col("event_name") == "page_view")
             .select(*VISIT, "ts", "hit_id", F.struct("page_path").alias("page"),
                     floor_micros("ts", cell_seconds * MICROS_PER_SECOND).alias("cell")))
    at = F.struct("ts", "hit_id")
    inside = views.select(*VISIT, "page", F.lead("page").over(
        Window.partitionBy(*VISIT, "cell").orderBy("ts", "hit_id")).alias("next"))
    cells = views.groupBy(*VISIT, "cell").agg(F.min_by("page", at).alias("first"), F.max_by("page", at).alias("page"))
    between = cells.select(*VISIT, "page", F.lead("first").over(
        Window.partitionBy(*VISIT).orderBy("cell")).alias("next"))
    return (inside.unionByName(between).where(F.col("next").isNotNull())
            .select(*VISIT, F.col("page.page_path").alias("from_page"), F.col("next.page_path").alias("to_page")))


def page_flow(session_hits: DataFrame) -> DataFrame:
    """Moves between each two pages, the visits and users that make them, and their share of all moves from the page.

    Pages count as written, and NULL is a page of its own.
    """
    pair = ["property_id", "from_page", "to_page"]
    visits = page_moves(session_hits).groupBy(*pair, "user_id", "session_index").agg(F.count(F.lit(1)).alias("moves"))
    users = visits.groupBy(*pair, "user_id").agg(F.sum("moves").alias("moves"), F.count(F.lit(1)).alias("sessions"))
    flow = users.groupBy(*pair).agg(F.sum("moves").alias("moves"), F.sum("sessions").alias("sessions"),
                                    F.count(F.lit(1)).alias("total_users"))
    from_page = F.sum("moves").over(Window.partitionBy("property_id", "from_page"))
    return flow.withColumn("share", F.col("moves") / from_page)
