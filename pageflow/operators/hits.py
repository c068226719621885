"""Operators over tracked hits: de-duplication, date windows and traffic counts."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame, Window, functions as F

from pageflow.functions.parsing import MICROS_PER_SECOND, epoch_micros, hour_start, utc_date

PAGE_VIEW = "page_view"


def first_arrivals(hits: DataFrame) -> DataFrame:
    """One row per ``hit_id``: the copy with the earliest ``received_at``.

    The aggregate takes the smallest (``received_at``, other columns) struct,
    so copies that arrived at the same instant but differ elsewhere resolve
    to the same copy in every plan that reads the hits, whatever order the
    shuffle delivers them in. Few hits are re-sent, so combining them before
    the shuffle would sort all hits for little gain: they are partitioned by
    id first, and sorted once.

    The struct is never pruned, so when a plan reads the de-duplicated hits
    twice (sessionization numbers cells on one branch and labels hits on the
    other) both branches hold the same exchange, which adaptive execution
    writes once and reads twice instead of scanning and shuffling the hits
    again.
    """
    others = [c for c in hits.columns if c not in ("hit_id", "received_at")]
    first = F.min(F.struct(F.col("received_at").alias("_at"), *others))
    return (hits.repartition("hit_id").groupBy("hit_id").agg(first.alias("_h"))
            .select("hit_id", *[F.col(f"_h.{c}").alias(c) for c in others],
                    F.col("_h._at").alias("received_at"))
            .select(*hits.columns))


def in_window(hits: DataFrame, start: date, end: date) -> DataFrame:
    """Hits whose ``ts`` lies in the UTC days ``start`` to ``end`` inclusive.

    The bounds are literal instants, so the comparison is pushed to the
    Parquet scan as row-group filters.
    """
    lo = datetime(start.year, start.month, start.day, tzinfo=timezone.utc)
    hi = datetime(end.year, end.month, end.day, tzinfo=timezone.utc) + timedelta(days=1)
    return hits.where((F.col("ts") >= F.lit(lo)) & (F.col("ts") < F.lit(hi)))


def yesterday(clock: datetime) -> date:
    """The report date the daily ingest uses: the UTC day before the clock."""
    if clock.tzinfo is not None:
        clock = clock.astimezone(timezone.utc)
    return clock.date() - timedelta(days=1)


def true_daily_users(hits: DataFrame) -> DataFrame:
    """Distinct users, hits and page-view users per property and UTC day.

    Each distinct count groups by its own value first, so copies of a hit
    and repeated hits of the busiest client collapse map-side.
    """
    pv = F.col("event_name") == PAGE_VIEW
    return hits.withColumn("date", utc_date("ts")).groupBy("property_id", "date").agg(
        F.count_distinct("user_id").alias("users"),
        F.count_distinct("hit_id").alias("hits"),
        F.count_distinct(F.when(pv, F.col("user_id"))).alias("page_view_users"))


def property_overview(properties: DataFrame, hits: DataFrame) -> DataFrame:
    """One line per property: its name, distinct hits and users, first and last ts.

    Hits are aggregated per property before the join, so the join input is
    one row per property on both sides.
    """
    per_prop = hits.groupBy("property_id").agg(
        F.count_distinct("hit_id").alias("hits"), F.count_distinct("user_id").alias("users"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    return properties.select("property_id", "property_name").join(
        per_prop, "property_id", "left").select(
        "property_id", "property_name",
        F.coalesce("hits", F.lit(0)).alias("hits"),
        F.coalesce("users", F.lit(0)).alias("users"),
        "first_ts", "last_ts")


def hourly_traffic(hits: DataFrame) -> DataFrame:
    """Distinct hits, page views and distinct users per property and UTC hour."""
    pv = F.col("event_name") == PAGE_VIEW
    return (hits.withColumn("window_start", hour_start("ts"))
            .groupBy("property_id", "window_start").agg(
                F.count_distinct("hit_id").alias("hits"),
                F.count_distinct(F.when(pv, F.col("hit_id"))).alias("page_views"),
                F.count_distinct("user_id").alias("users")))


def new_and_returning_users(hits: DataFrame) -> DataFrame:
    """Per property and UTC day: active users, those new that day, and returning ones.

    A user is new on the first day they have a hit in the property (over the
    whole input) and returning on each later day they are active. The work
    runs over user-days (one row per user and active day), so the busiest
    client adds one row per day however many hits it sends, and its first
    day comes from a window over those few rows rather than from a join.
    """
    days = hits.select("property_id", "user_id", utc_date("ts").alias("date")).distinct()
    first = F.min("date").over(Window.partitionBy("property_id", "user_id"))
    return (days.withColumn("_first", first)
            .groupBy("property_id", "date").agg(
                F.count(F.lit(1)).alias("users"),
                F.count_if(F.col("date") == F.col("_first")).alias("new_users"))
            .withColumn("returning_users", F.col("users") - F.col("new_users")))


def retention_cohorts(hits: DataFrame) -> DataFrame:
    """Weekly retention: users by the ISO week they were first active, per later week.

    ``cohort_week`` is the Monday of a user's first active week in the
    property, ``week_offset`` the number of weeks from it to an active week
    (0 for the first), ``users`` the cohort's users active that week and
    ``cohort_users`` the cohort's size, so ``users / cohort_users`` is the
    retention. The work runs over user-weeks, one row per user and active
    week, and the first week comes from a window over those rows.
    """
    week = F.date_trunc("week", utc_date("ts")).cast("date")
    weeks = hits.select("property_id", "user_id", week.alias("week")).distinct()
    first = F.min("week").over(Window.partitionBy("property_id", "user_id"))
    marked = (weeks.withColumn("cohort_week", first)
              .withColumn("week_offset", (F.datediff("week", "cohort_week") / 7).cast("int")))
    counts = marked.groupBy("property_id", "cohort_week", "week_offset").agg(
        F.count(F.lit(1)).alias("users"))
    size = Window.partitionBy("property_id", "cohort_week")
    return counts.withColumn(
        "cohort_users", F.sum(F.when(F.col("week_offset") == 0, F.col("users"))).over(size))


def traffic_alerts(hits: DataFrame, start: date, end: date, days: int = 28) -> DataFrame:
    """Daily hits per property against the mean of the ``days`` before, from ``start`` + ``days`` on.

    ``hits`` holds one row per hit. More than twice the mean is a spike, less than half of it a
    drop; days without hits count as 0. The window runs over one row per property and day.
    """
    counts = in_window(hits, start, end).groupBy("property_id", utc_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("hits"))
    calendar = (hits.select("property_id").distinct()
                .select("property_id", F.explode(F.sequence(F.lit(start), F.lit(end))).alias("day")))
    before = Window.partitionBy("property_id").orderBy("day").rowsBetween(-days, -1)
    n, total = F.col("hits"), F.col("_before")
    return (calendar.join(counts, ["property_id", "day"], "left")
            .withColumn("hits", F.coalesce("hits", F.lit(0)))
            .withColumn("_before", F.sum("hits").over(before))
            .where(F.col("day") >= F.lit(start + timedelta(days=days)))
            .select("property_id", "day", "hits", (total / days).alias("expected"),
                    F.when(n * days > total * 2, "spike").when(n * days * 2 < total, "drop").alias("alert")))


def late_hits_audit(hits: DataFrame, late_seconds: int = 3_600) -> DataFrame:
    """Per property and UTC day: hits, late hits, hits ahead of arrival, max delay.

    Copies count once, as their earliest arrival. A hit is late when it
    arrived more than ``late_seconds`` after its ``ts``.
    """
    first = first_arrivals(hits.select("hit_id", "property_id", "ts", "received_at"))
    delay_us = epoch_micros("received_at") - epoch_micros("ts")
    return (first.withColumn("date", utc_date("ts"))
            .groupBy("property_id", "date").agg(
                F.count(F.lit(1)).alias("hits"),
                F.count_if(delay_us > late_seconds * MICROS_PER_SECOND).alias("late_hits"),
                F.count_if(delay_us < 0).alias("ahead_hits"),
                F.max(F.floor(delay_us / F.lit(MICROS_PER_SECOND))).cast("bigint")
                .alias("max_delay_seconds")))


def rolling_active_users(hits: DataFrame, start: date, end: date,
                         windows: tuple[int, ...] = (1, 7, 28)) -> DataFrame:
    """Distinct active users per property over trailing windows, for every day.

    Exact and linear in user-days: for each window length W, a user's active
    days are merged into runs where consecutive active days lie less than W
    apart; a run covers [first day, last day + W - 1]. Each run adds +1 on its
    first covered day and -1 after its last, and a running sum over a
    property's calendar gives the count. No user's history is ever expanded
    per day, and the busiest user adds one row per active day.
    """
    days = (in_window(hits, start, end).select("property_id", "user_id", utc_date("ts").alias("day"))
            .distinct())
    per_user = Window.partitionBy("property_id", "user_id").orderBy("day")
    prev = F.lag("day").over(per_user)
    nxt = F.lead("day").over(per_user)
    marks = days
    deltas = []
    for w in windows:
        opens = prev.isNull() | (F.datediff("day", prev) >= w)
        closes = nxt.isNull() | (F.datediff(nxt, "day") >= w)
        marks = marks.withColumn(f"_o{w}", opens).withColumn(f"_c{w}", closes)
        deltas.append(F.struct(F.col("day").alias("d"), F.lit(w).alias("w"),
                               F.when(F.col(f"_o{w}"), 1).otherwise(0).alias("v")))
        deltas.append(F.struct(F.date_add("day", w).alias("d"), F.lit(w).alias("w"),
                               F.when(F.col(f"_c{w}"), -1).otherwise(0).alias("v")))
    changes = (marks.select("property_id", F.explode(F.array(*deltas)).alias("_e"))
               .where(F.col("_e.v") != 0)
               .groupBy("property_id", F.col("_e.d").alias("day"))
               .pivot("_e.w", list(windows)).agg(F.sum("_e.v")))
    calendar = (days.select("property_id").distinct()
                .select("property_id", F.explode(F.sequence(F.lit(start), F.lit(end))).alias("day")))
    running = Window.partitionBy("property_id").orderBy("day").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    out = calendar.join(changes, ["property_id", "day"], "left")
    cols = [F.coalesce(F.sum(F.coalesce(F.col(str(w)), F.lit(0))).over(running), F.lit(0))
            .cast("bigint").alias(f"active_{w}d") for w in windows]
    return out.select("property_id", "day", *cols)
