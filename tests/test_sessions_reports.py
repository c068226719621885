"""Sessionization, capped reports and rolling counts against brute-force versions."""

from __future__ import annotations

import json
import random
from collections import defaultdict
from datetime import date, datetime, timedelta, timezone

import pytest
from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from pageflow.operators import hits as H, sessions as S
from pageflow.schemas import HITS
from pageflow.streaming.hits import merge_visits

T0 = datetime(2024, 1, 1, 23, 0, tzinfo=timezone.utc)
GAP = timedelta(minutes=30)


def brute_sessions(hits):
    """Session index per hit_id, by sorting each user's distinct hits in Python."""
    first = {}
    for h in sorted(hits, key=lambda h: h["received_at"]):
        first.setdefault(h["hit_id"], h)
    by_user = defaultdict(list)
    for h in first.values():
        by_user[(h["property_id"], h["user_id"])].append(h)
    out = {}
    for hs in by_user.values():
        hs.sort(key=lambda h: (h["ts"], h["hit_id"]))
        n, prev = 0, None
        for h in hs:
            if prev is None or h["ts"] - prev > GAP:
                n += 1
            out[h["hit_id"]] = n
            prev = h["ts"]
    return out


def make_hits(offsets, users, copies):
    rows = []
    for i, (minutes, user) in enumerate(zip(offsets, users)):
        ts = T0 + timedelta(minutes=minutes)
        base = dict(hit_id=i, property_id=1, user_id=user, ts=ts, received_at=ts + timedelta(seconds=1),
                    event_name="page_view" if i % 2 else "click", page_path=f"/p{i % 3}",
                    source="s", medium=None, device_category=None, country=None)
        rows.append(base)
        if i in copies:
            rows.append({**base, "received_at": ts + timedelta(hours=2)})
    return rows


# Gaps of exactly 30 minutes, equal timestamps and hour borders are all likely.
offsets = st.lists(st.sampled_from([0, 15, 29, 30, 31, 45, 60, 90, 120, 181, 600]), min_size=1, max_size=25)


@settings(max_examples=12, deadline=None)
@given(steps=offsets, seed=st.integers(0, 1000))
def test_sessionize_matches_brute_force(spark, steps, seed):
    rnd = random.Random(seed)
    mins, t = [], 0
    for s in steps:
        t += s
        mins.append(t)
    users = [rnd.choice([1, 2]) for _ in mins]
    copies = {i for i in range(len(mins)) if rnd.random() < 0.3}
    rows = make_hits(mins, users, copies)
    df = spark.createDataFrame(rows, HITS)
    got = {r.hit_id: r.session_index for r in
           S.sessionize(H.first_arrivals(df), bucket_seconds=rnd.choice([60, 600, 1800, 3600])).collect()}
    assert got == brute_sessions(rows)


def test_hot_user_spanning_many_buckets(spark):
    # One client every 20 minutes for two days: a single visit across many cells.
    mins = list(range(0, 48 * 60, 20)) + [48 * 60 + 31]
    rows = make_hits(mins, [7] * len(mins), set())
    got = S.sessionize(spark.createDataFrame(rows, HITS)).groupBy("session_index").count().collect()
    assert sorted((r.session_index, r["count"]) for r in got) == [(1, len(mins) - 1), (2, 1)]


def test_simultaneous_copies_resolve_to_one_copy_everywhere(spark):
    # Made-up copies that arrive at the same instant but disagree on ts, user
    # and page: every plan over them must pick the same copy, so each hit is
    # sessionized exactly once.
    rows = []
    for i in range(40):
        base = make_hits([i * 7], [i % 3], set())[0]
        base["hit_id"] = i
        rows.append(base)
        rows.append({**base, "ts": base["ts"] + timedelta(hours=5), "user_id": 9,
                     "page_path": "/other"})
    df = spark.createDataFrame(rows, HITS).repartition(7)
    firsts = H.first_arrivals(df)
    got = S.sessionize(firsts).select("hit_id", "user_id", "ts").collect()
    assert sorted(r.hit_id for r in got) == list(range(40))
    picked = {r.hit_id: (r.user_id, r.ts) for r in firsts.collect()}
    assert {r.hit_id: (r.user_id, r.ts) for r in got} == picked
    # The smaller of the tied rows (the lower user_id here) is the one kept.
    assert all(user == i % 3 for i, (user, _) in picked.items())


def test_rolling_active_users_matches_brute_force(spark):
    rnd = random.Random(5)
    start, end = date(2024, 1, 1), date(2024, 2, 15)
    rows = []
    for i in range(300):
        d = start + timedelta(days=rnd.randint(-3, 50))
        ts = datetime(d.year, d.month, d.day, 12, tzinfo=timezone.utc)
        rows.append(dict(hit_id=i, property_id=rnd.choice([1, 2]), user_id=rnd.randint(1, 15), ts=ts,
                         received_at=ts, event_name="click", page_path=None, source=None, medium=None,
                         device_category=None, country=None))
    got = {(r.property_id, r.day): (r.active_1d, r.active_7d, r.active_28d) for r in
           H.rolling_active_users(spark.createDataFrame(rows, HITS), start, end).collect()}
    active = defaultdict(set)
    for r in rows:
        d = r["ts"].date()
        if start <= d <= end:
            active[(r["property_id"], d)].add(r["user_id"])
    props = {p for p, _ in active}
    day = start
    while day <= end:
        for p in props:
            counts = []
            for w in (1, 7, 28):
                users = set()
                for k in range(w):
                    users |= active.get((p, day - timedelta(days=k)), set())
                counts.append(len(users))
            assert got[(p, day)] == tuple(counts)
        day += timedelta(days=1)
    assert len(got) == len(props) * ((end - start).days + 1)


def test_new_and_returning_users_match_brute_force(spark):
    # Made-up hits over four days; hit 5 is re-sent hours later as a copy that
    # names another user and day, which must not count.
    rnd = random.Random(11)
    rows = []
    for i in range(60):
        ts = T0 + timedelta(hours=rnd.randint(0, 96))
        rows.append(dict(hit_id=i, property_id=rnd.choice([1, 2]), user_id=rnd.choice([1, 2, 3, 4]),
                         ts=ts, received_at=ts + timedelta(seconds=5), event_name="page_view",
                         page_path="/", source=None, medium=None, device_category=None, country=None))
    copy = {**rows[5], "user_id": 99, "ts": rows[5]["ts"] - timedelta(days=3),
            "received_at": rows[5]["received_at"] + timedelta(hours=6)}
    df = spark.createDataFrame(rows + [copy, dict(rows[7])], HITS)
    firsts = H.first_arrivals(df)
    got = {(r.property_id, r.date): (r.users, r.new_users, r.returning_users)
           for r in H.new_and_returning_users(firsts).collect()}
    days = defaultdict(set)
    for r in rows:
        days[(r["property_id"], r["user_id"])].add(r["ts"].date())
    expected = defaultdict(lambda: [0, 0, 0])
    for (prop, _), ds in days.items():
        for d in ds:
            e = expected[(prop, d)]
            e[0] += 1
            e[1 if d == min(ds) else 2] += 1
    assert got == {k: tuple(v) for k, v in expected.items()}


@pytest.mark.parametrize("seed, parts", [(5, 2), (8, 3), (13, 4)])
def test_merged_visit_summaries_equal_visits_of_all_hits(spark, seed, parts):
    # Made-up hits of three users split into arrival groups; merging the visit
    # summaries of the groups must give the visits of all hits at once.
    rnd = random.Random(seed)
    mins = sorted(rnd.choice(range(0, 600, 7)) for _ in range(80))
    rows = make_hits(mins, [rnd.choice([1, 2, 3]) for _ in mins], set())
    df = spark.createDataFrame(rows, HITS)

    def summaries(hits):
        s = S.session_table(S.sessionize(hits))
        return s.select("property_id", "user_id", "started_at", "ended_at",
                        F.col("hits").cast("bigint").alias("hits"),
                        F.col("page_views").cast("bigint").alias("page_views"))

    groups = [summaries(df.where(F.col("hit_id") % parts == k)) for k in range(parts)]
    union = groups[0]
    for g in groups[1:]:
        union = union.unionByName(g)
    merged = merge_visits(union, 1800)
    assert sorted(tuple(r) for r in merged.collect()) == \
        sorted(tuple(r) for r in summaries(df).collect())
