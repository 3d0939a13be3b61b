"""Inputs the landed tables hold none of: bodies with text after the first
JSON value, late copies of records, and writes on an already stored day.  All
rows are made up for the tests."""

from __future__ import annotations

import json
import os
import time
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from clickpulse.functions.events import check_event_bytes, check_event_text
from clickpulse.functions.timeparse import event_time
from clickpulse.operators import snapshots as S
from clickpulse.operators.ordering import global_rank, with_previous
from clickpulse.session import work_dir
from clickpulse.sources.topics import RECORD_SCHEMA
from clickpulse.streaming import views
from clickpulse.streaming.counting import CountingStream

EVENT = json.dumps({"user_id": "u", "event_type": "click", "timestamp": "2026-03-10T10:00:00Z"})

BODIES = {
    EVENT: True,
    f" \n{EVENT}\t": True,
    f'{EVENT}{{"x":1}}': False,
    f"{EVENT}\n{EVENT}": False,
    f"{EVENT},{EVENT}": False,
    f"{EVENT} junk }}": False,
    f"{EVENT}]": False,
    f'{EVENT},"x"]': False,
    f"[{EVENT}]": False,
    "": False,
}


def test_an_event_is_exactly_one_json_object(spark):
    rows = spark.createDataFrame([(b,) for b in BODIES], "body string")
    assert {r.body: r.is_valid for r in check_event_text(rows, "body").collect()} == BODIES
    values = rows.select(F.encode("body", "utf-8").alias("value"))
    assert {bytes(r.value).decode(): r.is_valid for r in check_event_bytes(values, "value").collect()} == BODIES


def test_a_time_with_a_newline_is_no_time(spark):
    texts = ["2026-03-02T12:00:00Z", "2026-03-02T12:00:00Z\n", "2026-03-02T12:00:00\n"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r.ok for r in rows.select(event_time("t").isNotNull().alias("ok")).collect()] == [True, False, False]


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_ranks_have_no_gaps_with_other_columns(spark, reuse):
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        rows = spark.range(1_200_000).select(F.xxhash64("id").alias("key"), F.col("id").alias("payload"))
        ranked = global_rank(rows, [F.asc("key")], partitions=64)
        n, distinct, least, most = ranked.agg(F.count("*"), F.count_distinct("rank"), F.min("rank"), F.max("rank")).first()
        assert (n, distinct, least, most) == (1_200_000, 1_200_000, 1, 1_200_000)
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")


def test_previous_row_across_blocks(spark):
    rows = spark.createDataFrame([(i,) for i in (1, 2, 15, 16, 90, -4)], "n long")
    found = {r.n: r.previous and r.previous.n for r in with_previous(rows, F.col("n"), ["n"], block=10).collect()}
    assert found == {-4: None, 1: -4, 2: 1, 15: 2, 16: 15, 90: 16}


def test_snapshot_store_is_an_upsert(spark):
    path = work_dir(spark, "store")

    def write(second, batch_id, total):
        row = spark.createDataFrame([(second, batch_id, total)], "second string, batch_id long, total_events long")
        store = row.select(F.col("second").cast("timestamp").alias("snapshot_ts"), "batch_id", "total_events")
        S.write_snapshot_store(store, path)
        return store.schema

    write("2026-03-10T10:00:00Z", 5, 50)
    write("2026-03-10T11:00:00Z", 7, 70)
    write("2026-03-10T11:00:00Z", 6, 60)
    schema = write("2026-03-10T10:00:00Z", 5, 50)
    write("2026-03-12T00:00:00Z", 9, 90)
    totals = lambda df: sorted(r.total_events for r in df.collect())
    assert totals(S.read_snapshot_store(spark, path, schema)) == [50, 70, 90]
    day = S.read_snapshot_store(spark, path, schema, "2026-03-10T00:00:00Z", "2026-03-11T00:00:00Z")
    assert totals(day) == [50, 70]
    plan = day._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: []" not in plan


def records(spark, *offsets, day=10):
    at = datetime(2026, 3, day, 10, tzinfo=timezone.utc)
    return spark.createDataFrame([("events.click", 0, o, at, EVENT.encode()) for o in offsets], RECORD_SCHEMA)


def test_every_record_position_counts_once(spark):
    """A record days behind the newest is counted; a copy at any distance is not."""
    stream = CountingStream(work_dir(spark, "positions"))
    stream.process(records(spark, 1, 2, 2), 0)
    stream.process(records(spark, 3_000_000, 2, day=20), 1)
    stream.process(records(spark, 4, 1, day=7), 2)
    stream.process(records(spark, 3_000_000, day=20), 3)
    total = lambda: {r.event_type: r.n for r in views.event_counts(spark, stream.root).collect()}
    assert total() == {"click": 4}
    stream.process(records(spark, 4, 1, day=7), 2)
    assert total() == {"click": 4}


def test_a_replayed_batch_keeps_its_processing_time(spark):
    zone = os.environ.get("TZ")
    os.environ["TZ"] = "America/New_York"
    time.tzset()
    try:
        start = datetime(2026, 3, 10, 20, tzinfo=timezone.utc)
        clock = iter([start, start + timedelta(hours=9)])
        stream = CountingStream(work_dir(spark, "replay"), snapshots=True, clock=lambda: next(clock))
        state = lambda: [
            [str(r) for r in views.live_counters(spark, stream.root, start).withColumn("last_write", F.unix_micros("last_write")).collect()],
            [str(r) for r in views.snapshot_store(spark, stream.root).collect()],
            [str(r) for r in views.live_windows(spark, stream.root, "2026-03-10T20:30:00Z").collect()],
        ]
        stream.process(records(spark, 1, 2), 0)
        first = state()
        stream.process(records(spark, 1, 2), 0)
        assert state() == first and first[2]
    finally:
        os.environ["TZ"] = zone or "UTC"
        time.tzset()
