"""Every batch job runs over the copy of the tables with nulls, repeated
rows and repeated keys, and the all-time counts still add up."""

from __future__ import annotations

import inspect

import pytest
from pyspark.sql import functions as F

from clickpulse.plans import jobs
from clickpulse.sources import tables

JOBS = [n for n, f in inspect.getmembers(jobs, inspect.isfunction) if f.__module__ == jobs.__name__ and not n.startswith("_")]


@pytest.mark.parametrize("name", JOBS)
def test_job_runs_on_odd_rows(spark, odd, name):
    getattr(jobs, name)(spark, odd).collect()


def test_counts_add_up_on_odd_rows(spark, odd):
    feed = tables.event_feed(spark, odd)
    rows = feed.count()
    assert jobs.event_counts(spark, odd).agg(F.sum("n")).first()[0] == rows
    assert jobs.user_counts(spark, odd).agg(F.sum("total")).first()[0] == rows
    fused = jobs.fused_rollup(spark, odd)
    per = {r.grouping: r.s for r in fused.groupBy("grouping").agg(F.sum("n").alias("s")).collect()}
    assert per["event_type"] == per["user_id"] == per["user_id,event_type"] == rows
    assert per["page_url"] == feed.filter(F.col("page_url").isNotNull()).count()
    assert per["page_url,device"] == per["device,event_type"] - feed.filter(
        F.col("device").isNotNull() & F.col("page_url").isNull()).count()
