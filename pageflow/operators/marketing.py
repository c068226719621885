"""Reports on where visits come from and what they lead to.

All take sessionized hits, one row per hit. A single client can send a large
share of them, so hits are reduced to one row per visit by plain aggregates
before anything is sorted, joined or counted by user.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window, functions as F

from pageflow.functions.parsing import MICROS_PER_SECOND, epoch_micros, safe_ratio

VISIT = ["property_id", "user_id", "session_index"]
FUNNEL_STEPS = ("page_view", "scroll", "click", "form_submit")
CONVERSION = "form_submit"
CHANNELS = {
    "Organic Search": ("organic",),
    "Paid Search": ("cpc", "ppc", "paidsearch"),
    "Referral": ("referral",),
    "Email": ("email",),
    "Social": ("social",),
}


def channel(source: str, medium: str) -> Column:
    """The channel group of a visit's source and medium, whatever their case and outer blanks."""
    s, m = F.lower(F.trim(source)), F.lower(F.trim(medium))
    out = F.when((s == "(direct)") & (m.isNull() | m.isin("(none)", "(not set)")), "Direct")
    for name, mediums in CHANNELS.items():
        out = out.when(m.isin(*mediums), name)
    return out.otherwise("Unassigned")


def _visits_and_users(visits: DataFrame, keys: list[str], sums: list[str]) -> DataFrame:
    """Visits, distinct users and sums per group, counted in two levels without DISTINCT."""
    users = visits.groupBy(*keys, "user_id").agg(
        F.count(F.lit(1)).alias("sessions"), *[F.sum(c).alias(c) for c in sums])
    return users.groupBy(*keys).agg(
        F.sum("sessions").alias("sessions"), F.count(F.lit(1)).alias("total_users"),
        *[F.sum(c).alias(c) for c in sums])


def channel_groups(sessions: DataFrame) -> DataFrame:
    """Visits, users, views, hits and their ratios per property and channel group."""
    visits = sessions.select("property_id", "user_id", channel("source", "medium").alias("channel"),
                             F.col("page_views").alias("screen_page_views"), F.col("hits").alias("event_count"))
    out = _visits_and_users(visits, ["property_id", "channel"], ["screen_page_views", "event_count"])
    return (out.withColumn("pages_per_session", safe_ratio("screen_page_views", "sessions"))
            .withColumn("sessions_per_user", safe_ratio("sessions", "total_users"))
            .withColumn("events_per_session", safe_ratio("event_count", "sessions")))


def campaign(path: str) -> Column:
    """The first ``utm_campaign`` of an address's query string, as written; NULL if absent or empty."""
    query = F.regexp_extract(path, r"^[^?]*\?([^#]*)", 1)
    tag = "utm_campaign="
    first = F.get(F.filter(F.split(query, "&"), lambda piece: F.startswith(piece, F.lit(tag))), F.lit(0))
    return F.nullif(F.substring(first, len(tag) + 1, 1 << 30), F.lit(""))


def campaign_report(session_hits: DataFrame) -> DataFrame:
    """Visits, users, views and conversions per campaign; a visit belongs to its first tagged hit's."""
    tagged = session_hits.withColumn("campaign", campaign("page_path"))
    first = F.min(F.when(F.col("campaign").isNotNull(), F.struct("ts", "hit_id", "campaign")))
    visits = tagged.groupBy(*VISIT).agg(
        first.alias("first"),
        F.count_if(F.col("event_name") == "page_view").alias("screen_page_views"),
        F.count_if(F.col("event_name") == CONVERSION).alias("conversions"))
    visits = visits.where("first is not null").withColumn("campaign", F.col("first.campaign"))
    return _visits_and_users(visits, ["property_id", "campaign"], ["screen_page_views", "conversions"])


def conversion_funnel(session_hits: DataFrame) -> DataFrame:
    """How many visits and users get through each of ``FUNNEL_STEPS``, in this order.

    A visit reaches a step with the first hit of that name after the one that took it to the
    step before. Each step is a minimum per visit over the hits of one name, so a visit of any
    length is never sorted or gathered. The hits are stored once, as all steps read them.
    """
    hits = session_hits.select(*VISIT, "event_name", F.struct("ts", "hit_id").alias("at")).checkpoint()
    reached = None
    steps = []
    for number, name in enumerate(FUNNEL_STEPS, 1):
        named = hits.where(F.col("event_name") == name)
        if reached is not None:
            named = named.join(reached.withColumnRenamed("at", "since"), VISIT).where(F.col("at") > F.col("since"))
        reached = named.groupBy(*VISIT).agg(F.min("at").alias("at"))
        steps.append(_visits_and_users(reached, ["property_id"], []).withColumn("step", F.lit(number)))
    names = F.array(*[F.lit(n) for n in FUNNEL_STEPS])
    every = hits.select("property_id").distinct().select(
        "property_id", F.posexplode(names).alias("place", "event_name")).withColumn("step", F.col("place") + 1)
    counted = every.join(reduce(DataFrame.unionByName, steps), ["property_id", "step"], "left").select(
        "property_id", "step", "event_name", F.coalesce("sessions", F.lit(0)).alias("sessions"),
        F.coalesce("total_users", F.lit(0)).alias("total_users"))
    entered = F.max(F.when(F.col("step") == 1, F.col("sessions"))).over(Window.partitionBy("property_id"))
    return counted.withColumn("conversion_rate", F.when(entered > 0, F.col("sessions") / entered).otherwise(0.0))


def conversion_attribution(session_hits: DataFrame, sessions: DataFrame, days: int = 30) -> DataFrame:
    """Each form submission with the last non-direct visit, at most ``days`` old, that led to it.

    The latest non-direct visit up to each visit comes from a window over a user's visits. If it
    is too old, so are all before it, and the submission counts as direct.
    """
    direct = F.col("source").isNull() | (F.lower(F.trim("source")) == "(direct)")
    touch = F.when(~direct, F.struct("source", "medium", "started_at"))
    so_far = Window.partitionBy("property_id", "user_id").orderBy("session_index").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    touches = sessions.select(*VISIT, F.last(touch, ignorenulls=True).over(so_far).alias("touch"))
    age = epoch_micros("ts") - epoch_micros("touch.started_at")
    counts = F.coalesce(age <= days * 86_400 * MICROS_PER_SECOND, F.lit(False))
    return (session_hits.where(F.col("event_name") == CONVERSION).join(touches, VISIT)
            .select("hit_id", "property_id", "user_id", F.col("ts").alias("converted_at"),
                    F.when(counts, F.col("touch.source")).otherwise("(direct)").alias("source"),
                    F.when(counts, F.col("touch.medium")).otherwise("(none)").alias("medium"),
                    F.when(counts, F.col("touch.started_at")).alias("touch_started_at"),
                    (F.col("session_index") - 1).cast("bigint").alias("prior_sessions")))
