"""Users of weeks, months and other ranges from stored daily summaries."""

from __future__ import annotations

from collections import defaultdict
from datetime import date, datetime, timedelta, timezone

from pageflow.operators.audience import users_between
from pageflow.plans.audience import AudienceStore, audience_rollup
from pageflow.plans.zones import Zones


def hits_of(spark, rows):
    """Hits made up for the tests: (property, user, day of January 2024)."""
    return spark.createDataFrame([(p, u, datetime(2024, 1, d, 23, 59, tzinfo=timezone.utc)) for p, u, d in rows],
                                 "property_id bigint, user_id string, ts timestamp")


def test_periods_lie_within_five_percent_of_exact_counts(spark, data_root):
    for name in ("sf0.001", "odd"):
        users = defaultdict(set)
        hits = spark.read.parquet(f"{data_root}/{name}/hits.parquet")
        for p, u, day in hits.selectExpr("property_id", "user_id", "date(ts)").distinct().collect():
            users[p, "week", day - timedelta(days=day.weekday())].add(u)
            users[p, "month", day.replace(day=1)].add(u)
        got = {tuple(r)[:3]: r.users_estimate for r in audience_rollup(spark, f"{data_root}/{name}").collect()}
        assert got.keys() == users.keys()
        assert all(abs(got[k] - len(users[k])) <= 0.05 * len(users[k]) for k in got)


def test_new_and_late_hits_touch_only_their_days(spark):
    store = AudienceStore(spark, Zones.fresh(spark, "audience_test"))
    store.add(hits_of(spark, [(1, "a", 1), (1, "b", 1), (2, "a", 1), (1, "a", 2)]))
    before = {day: version for day, version, _ in store.table.manifest()}
    store.add(hits_of(spark, [(1, "c", 2), (1, "a", 3)]))
    after = {day: version for day, version, _ in store.table.manifest()}
    assert after[date(2024, 1, 1)] == before[date(2024, 1, 1)]
    assert after[date(2024, 1, 2)] != before[date(2024, 1, 2)]

    def users(first, last):
        days = users_between(store.summaries(), date(2024, 1, first), date(2024, 1, last))
        return {r.property_id: round(r.users_estimate) for r in days.collect()}

    assert users(1, 3) == {1: 3, 2: 1}
    assert users(2, 2) == {1: 2}
    store.add(hits_of(spark, [(2, "z", 1), (1, "c", 2)]))  # late, and once more
    assert users(1, 1) == {1: 2, 2: 2}
    assert users(2, 3) == {1: 2}
    assert store.summaries().count() == 4


def test_no_hits_give_no_periods(spark):
    store = AudienceStore(spark, Zones.fresh(spark, "audience_test"))
    store.add(hits_of(spark, []))
    assert store.summaries().count() == 0
