"""Compacting the counting stream's tables changes nothing that is read from
them.  The records are made up for the tests."""

from __future__ import annotations

import json
import os
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from clickpulse.functions.timeparse import instant
from clickpulse.operators.batches import window_error_deltas
from clickpulse.operators.decode import decode_messages
from clickpulse.operators.expiry import live_error_rate, window_expiry
from clickpulse.operators.windows import windowed
from clickpulse.session import work_dir
from clickpulse.sources.topics import RECORD_SCHEMA
from clickpulse.streaming import generations, views
from clickpulse.streaming.compaction import compact
from clickpulse.streaming.counting import CountingStream
from clickpulse.streaming.views import first_time_users

START = datetime(2026, 3, 10, 10, tzinfo=timezone.utc)


def records(spark, *offsets):
    """One event per offset: five users, two types, a window for every third."""
    rows = []
    for o in offsets:
        event = {"user_id": f"u{o % 5}", "event_type": ("click", "error")[o % 2], "timestamp": f"2026-03-10T10:0{o % 3}:00Z", "device": "TV"}
        rows.append(("events.click", 0, o, START, json.dumps(event).encode()))
    return spark.createDataFrame(rows, RECORD_SCHEMA)


def reports(spark, root, as_of):
    live = views.live_windows(spark, root, as_of)
    frames = [views.rollup(spark, root), views.window_counts(spark, root), views.unique_users(spark, root), views.archive(spark, root), live]
    return [sorted(map(str, frame.collect())) for frame in frames]


def test_compaction_changes_no_report(spark):
    # The first batch is written long before the others, so its counters have expired.
    clock = iter([START + timedelta(hours=h) for h in (0, 5, 5.5, 6, 6.2)])
    stream = CountingStream(work_dir(spark, "compaction-test"), archive=True, snapshots=True, clock=lambda: next(clock))
    assert compact(spark, stream.root) is None
    for batch in range(3):
        stream.process(records(spark, *range(batch * 4, batch * 4 + 4 + batch)), batch)
    now = START + timedelta(hours=5.6)
    before = reports(spark, stream.root, now)
    assert compact(spark, stream.root) == 1
    assert reports(spark, stream.root, now) == before
    # The newest batch runs again, then one with copies of folded records comes.
    stream.process(records(spark, *range(8, 14)), 2)
    assert reports(spark, stream.root, now) == before
    stream.process(records(spark, 0, 1, 2, 50), 3)
    assert compact(spark, stream.root) == 2
    assert compact(spark, stream.root) is None
    stream.process(records(spark, 60), 4)
    last = views.snapshot_store(spark, stream.root).orderBy(F.desc("batch_id")).first()
    assert (last.total_events, last.total_unique_users, last.device_counts) == (16, 5, {"TV": 16})
    assert views.archive(spark, stream.root).count() == 16


def test_finished_batches_keep_one_write_per_window(spark):
    stream = CountingStream(work_dir(spark, "compaction-windows"), clock=lambda: START)
    for batch in range(3):
        stream.process(records(spark, batch * 6), batch)
    compact(spark, stream.root)
    assert views.window_deltas(spark, stream.root).count() == 2
    assert views.window_counts(spark, stream.root).first().n == 3


def test_an_old_stream_lists_no_more_than_a_new_one(spark, monkeypatch):
    """Batches compact by themselves; the last one is then run again, and
    copies of the oldest records come."""
    monkeypatch.setattr(generations, "COMMITS", 2)
    clock = iter([START + timedelta(minutes=m) for m in range(0, 250, 25)])
    root = work_dir(spark, "compaction-age")
    stream, listed = CountingStream(root, archive=True, snapshots=True, clock=lambda: next(clock), compact_every=1), []
    for batch in range(7):
        stream.process(records(spark, *range(batch * 3, batch * 3 + 3)), batch)
        folder = generations.current(spark, root).folder
        listed.append(sum(len(files) for *_, files in os.walk(folder)))
    assert max(listed[4:]) <= max(listed[:4])
    now = START + timedelta(minutes=6 * 25)
    before = reports(spark, root, now)
    stream.process(records(spark, *range(18, 21)), 6)
    assert reports(spark, root, now) == before
    stream.process(records(spark, *range(0, 22)), 7)
    assert {r.event_type: r.n for r in views.event_counts(spark, root).collect()} == {"click": 11, "error": 11}
    store = views.snapshot_store(spark, root).orderBy("snapshot_ts").collect()
    assert [s.total_events for s in store] == [*range(3, 22, 3), 22]
    assert views.archive(spark, root).count() == 22


def test_live_counters_equal_expiry_over_all_writes(spark):
    """Windows that are written to again before and after they expire."""
    minutes = (0, 20, 75, 80, 150, 215, 300)
    offsets = ((0, 1, 2), (3, 4), (6, 7, 12), (5,), (8, 9), (10, 11, 15), (13,))
    stream = CountingStream(work_dir(spark, "live"), clock=iter([START + timedelta(minutes=m) for m in minutes]).__next__)
    written = None
    for batch, (minute, own) in enumerate(zip(minutes, offsets)):
        new = records(spark, *own)
        stream.process(new, batch)
        at = instant(START + timedelta(minutes=minute)).alias("processed_at")
        counts = windowed(decode_messages(new)).groupBy("window_start", "event_type").agg(F.count("*").alias("n"))
        rows = counts.select(F.lit(batch).alias("batch_id"), at, "window_start", "event_type", "n")
        written = rows if written is None else written.union(rows)
    written = written.cache()
    seen = 0
    for minute in (10, 79, 80, 135, 141, 210, 276, 359, 361):
        now = START + timedelta(minutes=minute)
        counters = views.live_counters(spark, stream.root, now)
        same = lambda a, b: sorted(map(str, a.collect())) == sorted(map(str, b.select(*a.columns).collect()))
        assert same(views.live_types(counters), window_expiry(written, now)), minute
        assert same(views.live_errors(counters), live_error_rate(window_error_deltas(written), now)), minute
        seen += counters.count()
    assert seen


def test_reports_before_any_event(spark):
    """Nothing is subscribed, or all that came was rejected."""
    root = work_dir(spark, "empty")
    frames = lambda: [views.rollup, views.event_counts, views.window_counts, views.error_rates, views.unique_users, views.archive, views.profiles]
    for batch in (spark.createDataFrame([], RECORD_SCHEMA), spark.createDataFrame([("events.x", 0, 1, START, b"{bad")], RECORD_SCHEMA)):
        assert all(view(spark, root).count() == 0 for view in frames())
        assert views.live_windows(spark, root, START).count() == 0
        summary = views.summary(spark, root, START).first()
        assert (summary.total_events, summary.total_errors, summary.event_breakdown, summary.top_pages) == (0, 0, {}, [])
        assert (summary.devices.counts, summary.latest_error_rate, summary.error_timeline) == ({}, 0.0, [])
        CountingStream(root, archive=True, snapshots=True).process(batch, 0)
    assert views.positions(spark, root).collect() == [("events.x", 0, 1, False)]
    assert views.latest_snapshot(spark, root).first().total_events == 0


def test_seen_users_are_not_shuffled(spark, tmp_path):
    """The plan's estimate for the batch is large, its real size is small."""
    spark.range(1000).select(F.col("id").cast("string").alias("user_id")).write.parquet(f"{tmp_path}/seen")
    few = spark.range(10**8).filter("id % 20000000 = 990").select(F.col("id").cast("string").alias("user_id"))
    users = few.distinct().persist()
    new = first_time_users(users, spark.read.parquet(f"{tmp_path}/seen"))
    plan = new._jdf.queryExecution().executedPlan().toString().splitlines()
    assert any("BroadcastHashJoin" in line for line in plan if "LeftSemi" in line)
    assert sorted(r.user_id for r in new.collect()) == ["20000990", "40000990", "60000990", "80000990"]
    users.unpersist()
