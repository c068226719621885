"""Users of any period from small daily summaries.

A summary is a sketch of the distinct users of one property and day. Sketches can be
united without counting anyone twice, so weeks, months and any other range of days follow from
the days' summaries, and hits are read once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from pageflow.functions.parsing import utc_date

#: 2^14 places, 8 KB at most for a day. The standard error of a union is 0.8 %.
LG_PLACES = 14
SUMMARY = "property_id bigint, users binary, event_date date"


def summarize_days(hits: DataFrame) -> DataFrame:
    """One summary of the users per property and UTC day."""
    return (hits.groupBy("property_id", utc_date("ts").alias("event_date"))
            .agg(F.hll_sketch_agg("user_id", LG_PLACES).alias("users")).select("property_id", "users", "event_date"))


def unite_days(summaries: DataFrame) -> DataFrame:
    """Summaries of the same property and day as one."""
    return (summaries.groupBy("property_id", "event_date").agg(F.hll_union_agg("users").alias("users"))
            .select("property_id", "users", "event_date"))


def users_by_period(summaries: DataFrame, periods: tuple[str, ...] = ("week", "month")) -> DataFrame:
    """Estimated users per property and calendar period that has any.

    A week starts on Monday. Periods are units of date truncation, such as ``quarter``.
    """
    starts = F.array(*(F.struct(F.lit(p).alias("period"), F.trunc("event_date", p).alias("period_start"))
                       for p in periods))
    return (summaries.select("property_id", "users", F.inline(starts)).groupBy("property_id", "period", "period_start")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("users")).cast("double").alias("users_estimate")))


def users_between(summaries: DataFrame, first, last) -> DataFrame:
    """Estimated users per property from the day ``first`` to the day ``last``, both included."""
    return (summaries.where(F.col("event_date").between(F.lit(first), F.lit(last))).groupBy("property_id")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("users")).cast("double").alias("users_estimate")))
