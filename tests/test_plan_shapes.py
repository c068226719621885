"""Plan shapes the jobs rely on at scale, checked on small tables.

Broadcasts are switched off so the plans take the shape they have when no
side is small enough to broadcast.
"""

from __future__ import annotations

import os
from contextlib import contextmanager

from pageflow.plans import traffic
from pageflow.plans.params import report_day

NO_BROADCAST = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
}


@contextmanager
def settings(spark, values):
    before = {k: spark.conf.get(k, None) for k in values}
    for k, v in values.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def final_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_sessionized_report_shuffles_its_hits_once_for_deduplication(spark, data_root):
    with settings(spark, NO_BROADCAST):
        plan = final_plan(traffic.run_report(spark, os.path.join(data_root, "sf0.001")))
    assert "ReusedExchange" in plan


def test_day_report_reads_only_the_day(spark, data_root):
    df = traffic.day_report(spark, os.path.join(data_root, "sf0.001"), report_day(spark), 10_000)
    plan = df._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "FileScan" in line]
    assert scans and all("GreaterThanOrEqual(ts" in line for line in scans)


def test_copies_of_hits_are_removed_with_one_sort(spark, data_root):
    plan = traffic.dedupe_hits(spark, os.path.join(data_root, "sf0.001"))._jdf.queryExecution().executedPlan()
    assert plan.toString().split("Initial Plan")[0].count("Sort [") == 1
