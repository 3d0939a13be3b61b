"""Cleaning, related pages, anomalies and the offset audit on small rows made
up for the tests."""

from __future__ import annotations

import datetime as dt
import itertools
import random
import re

import pytest
from pyspark.sql import functions as F

from clickpulse.functions.events import EVENT_FIELDS
from clickpulse.operators.batches import ranges_by_part
from clickpulse.operators.cleaning import clean_events, page_path
from clickpulse.operators.commerce import daily_revenue, related_pages
from clickpulse.operators.monitoring import error_groups, offset_audit, traffic_anomalies

FEED = ", ".join(f"{c} string" for c in EVENT_FIELDS) + ", received_at timestamp"


def feed(spark, rows):
    """Events from dictionaries; what they leave out is null."""
    base = {"user_id": "u", "event_type": "click", "timestamp": "2026-03-10T10:00:00Z", "received_at": dt.datetime(2026, 3, 10, 10)}
    return spark.createDataFrame([[(base | r).get(c) for c in (*EVENT_FIELDS, "received_at")] for r in rows], FEED)


def test_page_spellings(spark):
    urls = {
        "/Shop/": "/shop", "/": "/", "///": "/", "": "", " /a?b#c": "/a", "/a#x?y": "/a", "?q": "", "/a /": "/a ",
        "/café/": "/café", "/CAFÉ": "/café", "/a//b//": "/a//b", None: None,
    }
    df = spark.createDataFrame([(u,) for u in urls], "url string").select("url", page_path("url").alias("path"))
    assert {r.url: r.path for r in df.collect()} == urls


def test_resent_events_are_one_and_keep_their_first_arrival(spark):
    later = dt.datetime(2026, 3, 12)
    rows = [{"device": " TV"}, {"device": " TV", "received_at": later}, {"device": "tv"}, {"timestamp": "soon"}]
    found = sorted((r.device or "", str(r.ts), r.copies, r.received_at.day) for r in clean_events(feed(spark, rows)).collect())
    assert found == [("", "None", 1, 10), ("tv", "2026-03-10 10:00:00", 1, 10), ("tv", "2026-03-10 10:00:00", 2, 10)]


def test_revenue_counts_an_order_once_and_keeps_undated_ones(spark):
    order = {"event_type": "purchase", "metadata": '{"amount": 5, "currency": "EUR", "lines": [{"qty": 2}, {"qty": "3"}, 7, {"qty": 1}]}'}
    rows = [order, order | {"received_at": dt.datetime(2026, 3, 11)}, order | {"user_id": "v"}, order | {"timestamp": ""},
            order | {"metadata": '{"amount": "5", "currency": "EUR"}'}, order | {"metadata": None}, order | {"metadata": "[1]"},
            order | {"metadata": '{"amount": 1.5, "currency": "EUR", "lines": {}}'}, order | {"event_type": "Purchase"}]
    found = {str(r.date): tuple(r)[1:] for r in daily_revenue(feed(spark, rows)).collect()}
    assert found == {"2026-03-10": ("EUR", 3, 2, 6, 11.5), "None": ("EUR", 1, 1, 3, 5.0)}


def test_errors_that_differ_in_numbers_are_one_group(spark):
    error = lambda meta, **more: {"event_type": "error", "metadata": meta} | more
    rows = [error('{"code": 500, "message": "no row 12", "stack": " at f:10 \\n at g"}'), error(None),
            error('{"code": 500, "message": "no row 7", "stack": "at f:9"}', user_id="v", timestamp="2026-03-09 08:00:00"),
            error('{"code": "500", "message": 1}', timestamp="never"), error("{"), {"metadata": '{"code": 500}'}]
    found = {tuple(r)[:3]: (r.n, r.users, str(r.first_seen)) for r in error_groups(feed(spark, rows)).collect()}
    assert found == {(500, "no row #", "at f:#"): (2, 2, "2026-03-09 08:00:00"), (None, None, None): (3, 1, "2026-03-10 10:00:00")}


@pytest.mark.parametrize("busy", [0, 1, 3, 100])
def test_related_pages_equal_all_pairs(spark, busy):
    rng = random.Random(busy)
    visits = [(f"u{u}", f"/{rng.randrange(25)}") for u in range(12) for _ in range(rng.choice([1, 2, 3, 15]))] + [("u0", None), ("u0", "")]
    ev = spark.createDataFrame(visits, "user_id string, page_url string")
    pages = {}
    for user, page in visits:
        if page is not None:
            pages.setdefault(page, set()).add(user)
    expected = set()
    for page, users in pages.items():
        scored = [(-len(users & other) / len(users | other), name, len(users & other)) for name, other in pages.items() if name != page and users & other]
        expected |= {(page, i + 1, name, common, -score) for i, (score, name, common) in enumerate(sorted(scored)[:3])}
    assert {tuple(r) for r in related_pages(ev, limit=3, busy=busy).collect()} == expected


def test_pairs_of_pages_are_counted_without_a_shuffle_of_their_own(spark):
    ev = spark.createDataFrame([("u", "/a"), ("u", "/b")], "user_id string, page_url string")
    plan = related_pages(ev)._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(a#" in plan and not re.search(r"hashpartitioning\(a#\d+L?, b#", plan)


def test_silence_and_surges_are_unusual(spark):
    hits = [{"received_at": dt.datetime(2026, 3, day, 9, i % 60)} for day in (1, 2, 3, 5) for i in range(25)]
    hits += [{"received_at": dt.datetime(2026, 3, 2, 23, 59), "event_type": ""}] * 5 + [{"received_at": dt.datetime(2026, 3, 3, 0, 0), "event_type": ""}] * 4
    rows = traffic_anomalies(feed(spark, hits))
    assert rows.count() == 2 * 5 * 24
    unusual = {(r.event_type, str(r.hour_start), r.n, r.usual) for r in rows.filter("unusual").collect()}
    assert unusual == {("click", "2026-03-04 09:00:00", 0, 25.0), ("", "2026-03-02 23:00:00", 5, 0.0)}
    assert traffic_anomalies(feed(spark, [])).count() == 0


@pytest.mark.parametrize("span", [1, 3, 1000])
def test_offset_audit_equals_sets(spark, span):
    rng = random.Random(span)
    records = [("events.a", p, rng.randrange(40)) for p in (0, 1) for _ in range(30)] + [("events.b", 0, 5), ("events", 0, 1)]
    ranges = [("events.a", p, b, lo := rng.randrange(45), lo + rng.randrange(-1, 9)) for p in (0, 1) for b in range(6)]
    ranges += [ranges[0], ("events.a", 0, 3, 0, 4), ("events.c", 2, 1, 5, 4)]
    read = {}
    for topic, part, batch, lo, hi in ranges:
        for offset in range(lo, hi + 1):
            read.setdefault((topic, part, offset), set()).add(batch)
    sent = {r for r in records if r[0].startswith("events.")}
    expected = set()
    for source in {r[:2] for r in itertools.chain(sent, ranges)}:
        own = {r for r in sent if r[:2] == source}
        absent = sum(r[:2] == source and r not in sent for r in read)
        expected.add((*source, len(own), sum(r not in read for r in own), sum(len(read.get(r, ())) > 1 for r in own), absent))
    topics = spark.createDataFrame(records, "topic string, topic_partition int, record_offset long")
    log = spark.createDataFrame(ranges, "topic string, topic_partition long, batch_id long, first_offset long, last_offset long")
    assert {tuple(r) for r in offset_audit(topics, log.withColumn("processed_at", F.lit(None)), span=span).collect()} == expected


def test_records_meet_few_of_many_short_ranges(spark):
    log = spark.range(5000).selectExpr("'events.a' topic", "0 topic_partition", "id batch_id", "id first_offset", "id last_offset")
    assert ranges_by_part(log).groupBy("topic", "topic_partition", "part").count().agg(F.max("count")).first()[0] <= 100
