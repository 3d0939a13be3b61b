"""Physical plan shapes: one scan for the ten breakdowns, pruned columns,
partition pruning on the archive, and no Python evaluation anywhere."""

from __future__ import annotations

import datetime as dt
import inspect

import pytest

from clickpulse.plans import jobs
from clickpulse.session import work_dir
from clickpulse.sources import archive as archive_io
from clickpulse.sources import tables

LIGHT_JOBS = [
    "event_counts", "fused_rollup", "overview_totals", "top_pages", "top_users", "filter_options", "drill_user",
    "error_rate_timeline", "unique_users_timeline", "window_expiry", "live_error_rate", "summary_report",
    "metric_snapshots", "decode_messages", "ingest_event_batches", "validate_events", "new_users_per_batch",
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_fused_rollup_scans_once_and_prunes_columns(spark, sf001):
    plan = plan_text(jobs.fused_rollup(spark, sf001))
    assert plan.count("FileScan parquet") == 1
    assert "Expand" in plan
    assert "ReadSchema: struct<user_id:string,event_type:string,page_url:string,device:string>" in plan


def test_filters_reach_the_scan(spark, sf001):
    plan = plan_text(jobs.page_hits(spark, sf001))
    assert "PushedFilters: [IsNotNull(page_url)]" in plan
    plan = plan_text(jobs.subscribe_topics(spark, sf001))
    assert "StringStartsWith(topic,events.)" in plan


@pytest.mark.parametrize("name", ["live_error_rate", "live_unique_users", "window_expiry", "running_totals"])
def test_reports_as_of_a_moment_skip_later_rows(spark, sf001, name):
    plan = plan_text(getattr(jobs, name)(spark, sf001))
    assert "LessThan(received_at," in plan


@pytest.mark.parametrize("name", LIGHT_JOBS)
def test_no_python_evaluation(spark, sf001, name):
    plan = plan_text(getattr(jobs, name)(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "CartesianProduct"):
        assert node not in plan, node


def test_archive_read_prunes_partitions(spark, sf001):
    path = work_dir(spark, "archive-test")
    archive_io.write_archive(tables.event_feed(spark, sf001), path)
    df = archive_io.read_archive(spark, path, event_types=["click", ""], dates=[dt.date(2026, 3, 5)])
    plan = plan_text(df)
    assert "PartitionFilters: [" in plan and "event_type" in plan.split("PartitionFilters: [")[1].split("]")[0]
    rows = df.collect()
    assert rows and {r.event_type for r in rows} <= {"click", ""}
    assert {r.date for r in rows} == {dt.date(2026, 3, 5)}


def test_every_job_is_documented():
    missing = [n for n, f in inspect.getmembers(jobs, inspect.isfunction)
               if f.__module__ == jobs.__name__ and not n.startswith("_") and not (f.__doc__ or "").strip()]
    assert not missing, missing
