"""Event validation against a plain-Python statement of the rules, over the
request and record tables and over made-up edge cases."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from clickpulse.functions.events import check_event_text
from clickpulse.operators import decode as D
from clickpulse.sources import tables

OPTIONAL = ("session_id", "page_url", "device", "ip_address")


def _no_dup(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise ValueError("repeated field name")
    return dict(pairs)


def valid_event_obj(o) -> bool:
    if not isinstance(o, dict):
        return False
    if not all(isinstance(o.get(f), str) for f in ("user_id", "event_type", "timestamp")):
        return False
    if any(o.get(f) is not None and not isinstance(o[f], str) for f in OPTIONAL):
        return False
    return o.get("metadata") is None or isinstance(o["metadata"], dict)


def parse(text):
    try:
        return json.loads(text, object_pairs_hook=_no_dup)
    except ValueError:
        return None


def valid_event_text(text) -> bool:
    o = parse(text)
    return o is not None and valid_event_obj(o)


def valid_event_bytes(raw) -> bool:
    try:
        return valid_event_text(bytes(raw).decode("utf-8"))
    except UnicodeDecodeError:
        return False


# Request bodies made up for the test, each with at most one fault.
CASES = [
    ('{"user_id":"u","event_type":"click","timestamp":"t"}', True),
    ('{"user_id":"","event_type":"odd one","timestamp":"not-a-time","extra":1}', True),
    ('{"user_id":"u","event_type":"click","timestamp":"t","metadata":{"a":{"b":[1]}},"device":null}', True),
    ('{"user_id":7,"event_type":"click","timestamp":"t"}', False),
    ('{"event_type":"click","timestamp":"t"}', False),
    ('{"user_id":null,"event_type":"click","timestamp":"t"}', False),
    ('{"user_id":"u","event_type":"click","timestamp":"t","device":3}', False),
    ('{"user_id":"u","event_type":"click","timestamp":"t","metadata":[1]}', False),
    ('{"user_id":"u","event_type":"click","timestamp":"t","metadata":"x"}', False),
    ('{"user_id":"u","user_id":"v","event_type":"click","timestamp":"t"}', False),
    ('{"user_id":"u","event_type":"click","timestamp":"t"} trailing', False),
    ("{bad", False),
    ("[]", False),
    ("null", False),
    ("42", False),
    ('""', False),
]


def test_edge_cases(spark):
    df = spark.createDataFrame([(i, b) for i, (b, _) in enumerate(CASES)], "i int, body string")
    got = {r.i: (r.is_valid, r.reason) for r in check_event_text(df, "body").collect()}
    for i, (body, want) in enumerate(CASES):
        ok, reason = got[i]
        assert ok == want, body
        assert (reason is None) == want, (body, reason)


def test_records_split_into_events_and_rejects(spark, sf01):
    recs = tables.wire_messages(spark, sf01)
    subscribed = D.subscribe_topics(recs).collect()
    want_ok = sum(1 for r in subscribed if valid_event_bytes(r.value))
    assert D.decode_messages(recs).count() == want_ok
    rejects = D.reject_messages(recs)
    assert rejects.count() == len(subscribed) - want_ok
    assert rejects.filter(F.col("reason").isNull() | (F.col("reason") == "")).count() == 0


@pytest.mark.parametrize("prefix", ["events"])
def test_subscription_is_a_literal_prefix(spark, sf01, prefix):
    topics = {r.topic for r in D.subscribe_topics(tables.wire_messages(spark, sf01), prefix).select("topic").distinct().collect()}
    assert topics and all(t.startswith(prefix + ".") for t in topics)
