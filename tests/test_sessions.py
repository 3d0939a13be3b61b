"""Journeys over several hours and days, with equal times.  The events are
made up for the tests."""

from __future__ import annotations

from pyspark.sql import functions as F

from clickpulse.operators.sessions import page_transitions, purchase_attribution


def events(spark, rows, columns):
    times = ("ts", "received_at")
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in columns))
    return df.select(*[F.to_timestamp(c).alias(c) if c in times else c for c in columns])


def test_transitions_across_hours(spark):
    hits = [
        ("u", "s", "2026-03-10 10:00:00", "/a"), ("u", "s", "2026-03-10 10:59:59", "/b"), ("u", "s", "2026-03-10 11:00:00", "/c"),
        ("u", "s", "2026-03-10 14:00:00", "/c"), ("u", "s", "2026-03-11 00:10:00", "/b"), ("u", "s", "2026-03-11 00:10:00", "/a"),
        ("u", "t", "2026-03-10 10:30:00", "/b"), ("u", "t", "2026-03-10 12:30:00", "/c"), ("v", "s", "2026-03-10 10:00:00", "/a"),
    ]
    ev = events(spark, [(u, s, t, t, p) for u, s, t, p in hits], ["user_id", "session_id", "ts", "received_at", "page_url"])
    found = {(r.from_page, r.to_page): (r.n, r.sessions) for r in page_transitions(ev).collect()}
    # Hits of the same time come in the order of their pages.
    assert found == {("/a", "/b"): (2, 1), ("/b", "/c"): (2, 2), ("/c", "/a"): (1, 1)}


def test_referrers_are_carried_over_hours_and_days(spark):
    came = '{"referrer": "%s"}'
    rows = [
        ("u", "2026-03-10 09:00:00", "purchase", None), ("u", "2026-03-10 10:00:00", "page_view", came % "mail"),
        ("u", "2026-03-10 10:30:00", "purchase", None), ("u", "2026-03-10 13:00:00", "purchase", None),
        ("u", "2026-03-12 08:00:00", "purchase", None), ("u", "2026-03-12 08:30:00", "purchase", came % "ad"),
        ("v", "2026-03-12 08:00:00", "purchase", None),
    ]
    ev = events(spark, [(u, t, t, e, m) for u, t, e, m in rows], ["user_id", "ts", "received_at", "event_type", "metadata"])
    found = {(str(r.date), r.referrer): (r.purchases, r.users) for r in purchase_attribution(ev).collect()}
    assert found == {
        ("2026-03-10", None): (1, 1), ("2026-03-10", "mail"): (2, 1),
        ("2026-03-12", "mail"): (1, 1), ("2026-03-12", "ad"): (1, 1), ("2026-03-12", None): (1, 1),
    }
