"""Hand-built events that pin nulls, ties, zone offsets, a duplicate, a late
arrival and unparsable time text."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from clickpulse.functions.rounding import round_half_even, round_half_up
from clickpulse.operators import batches as B
from clickpulse.operators import expiry as X
from clickpulse.operators import reports as R
from clickpulse.operators import rollups as A
from clickpulse.operators import windows as W

UTC = dt.timezone.utc
FEED_SCHEMA = (
    "user_id string, event_type string, timestamp string, session_id string, page_url string, device string, "
    "ip_address string, metadata string, topic string, received_at timestamp"
)


def _t(h, m, s=0, us=0):
    return dt.datetime(2026, 4, 13, h, m, s, us, tzinfo=UTC)


# Events made up for the test, in two one-minute batches: the first lands
# before 12:02, the second before 12:04.
GOLDEN = [
    ("u1", "page_view", "2026-04-13T12:00:00Z", "/home", "mobile", _t(12, 1, 30)),
    ("u1", "click", "2026-04-13T12:00:10.500Z", "/home", "mobile", _t(12, 1, 30)),
    ("u2", "page_view", "2026-04-13T12:00:30.123456+00:00", "/cart", "desktop", _t(12, 1, 30)),
    ("u2", "error", "2026-04-13T12:00:59.999999Z", "/cart", "desktop", _t(12, 1, 30)),
    ("u3", "click", "2026-04-13T12:01:00Z", None, "tablet", _t(12, 1, 30)),
    ("u1", "purchase", "2026-04-13T14:01:20+02:00", "/checkout", None, _t(12, 1, 30)),
    ("u10", "Error", "2026-04-13T12:01:45Z", None, None, _t(12, 1, 50)),
    ("u1", "click", "2026-04-13T12:00:10.500Z", "/home", "mobile", _t(12, 3, 10)),
    ("u2", "error", "2026-04-13T12:03:05Z", "/cart", "TV", _t(12, 3, 10)),
    ("u3", "scroll", "not-a-time", "/blog", "tablet", _t(12, 3, 10)),
]


@pytest.fixture(scope="module")
def feed(spark):
    rows = [(u, e, t, None, p, d, None, None, f"events.{e}", r) for u, e, t, p, d, r in GOLDEN]
    return spark.createDataFrame(rows, FEED_SCHEMA)


def as_dict(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_counts(feed):
    assert as_dict(A.event_counts(feed), "event_type", "n") == {
        "click": 3, "error": 2, "page_view": 2, "Error": 1, "purchase": 1, "scroll": 1}
    assert as_dict(A.user_counts(feed), "user_id", "total") == {"u1": 4, "u2": 3, "u3": 2, "u10": 1}
    assert as_dict(A.device_counts(feed), "device", "n") == {"mobile": 3, "desktop": 2, "tablet": 2, "TV": 1}
    sizes = [A.page_event_counts, A.page_device_counts, A.user_event_counts, A.user_device_counts,
             A.user_page_counts, A.device_event_counts, A.device_page_counts]
    assert [f(feed).count() for f in sizes] == [6, 4, 8, 4, 4, 7, 4]


def test_fused_rollup_equals_separate_groupings(feed):
    fused = A.fused_rollup(feed)
    assert fused.filter(F.col("grouping") == "page_url,device").count() == 4
    assert fused.filter(F.col("grouping") == "device,event_type").count() == 7
    assert fused.groupBy("grouping").agg(F.sum("n")).filter(F.col("grouping") == "event_type").first()[1] == 10


def test_totals_and_stats(feed):
    t = A.overview_totals(feed).first()
    assert (t.total_events, t.total_unique_users, t.total_unique_pages) == (10, 4, 4)
    s = A.user_stats(feed).first()
    assert (s.avg_events_per_user, s.max_events_per_user) == (2.5, 4)


def test_empty_input_gives_zeros(spark):
    empty = spark.createDataFrame([], FEED_SCHEMA)
    assert tuple(A.overview_totals(empty).first()) == (0, 0, 0)
    assert tuple(A.user_stats(empty).first()) == (0.0, 0)
    report = R.summary_report(empty, "2026-04-13T12:05:00Z").first()
    assert report.total_events == 0 and report.total_errors == 0 and report.latest_error_rate == 0.0
    assert report.event_breakdown == {} and report.top_pages == [] and report.error_timeline == []


def test_top_lists_and_ties(feed):
    pages = [(r.page_url, r.hits) for r in R.top_pages(feed).orderBy("rank").collect()]
    assert pages == [("/home", 3), ("/cart", 3), ("/checkout", 1), ("/blog", 1)]
    users = [r.user_id for r in R.top_users(feed).orderBy("rank").collect()]
    assert users == ["u1", "u2", "u3", "u10"]
    share = as_dict(R.device_share(feed), "device", "pct")
    assert share == {"mobile": 37.5, "desktop": 25.0, "tablet": 25.0, "TV": 12.5}


def test_filter_options(feed):
    opts = R.filter_options(feed)
    users = [r.value for r in opts.filter("dimension = 'user'").orderBy("rank").collect()]
    devices = [r.value for r in opts.filter("dimension = 'device'").orderBy("rank").collect()]
    assert users == ["u1", "u10", "u2", "u3"]
    assert devices == ["TV", "desktop", "mobile", "tablet"]


def test_drill_downs(feed):
    cart = R.drill_page(feed, "/cart").first()
    assert (cart.total_hits, cart.events, cart.devices) == (3, {"error": 2, "page_view": 1}, {"desktop": 2, "TV": 1})
    assert R.drill_page(feed, "/checkout").first().devices == {}
    assert R.drill_page(feed, "/nowhere").count() == 0
    u1 = R.drill_user(feed, "u1").first()
    assert u1.total_events == 4 and u1.devices == {"mobile": 3}
    assert [(p.name, p["count"]) for p in u1.pages] == [("/home", 3), ("/checkout", 1)]
    u10 = R.drill_user(feed, "u10").first()
    assert (u10.devices, u10.pages) == ({}, [])
    tablet = R.drill_device(feed, "tablet").first()
    assert tablet.events == {"click": 1, "scroll": 1} and [p.name for p in tablet.pages] == ["/blog"]


def test_error_timeline(feed):
    rows = {r.window_start.strftime("%H:%M"): (r.total, r.errors, r.rate) for r in W.error_rate_timeline(feed).collect()}
    assert rows == {"12:00": (5, 1, 0.2), "12:01": (3, 0, 0.0), "12:03": (1, 1, 1.0)}
    sev = {r.window_start.strftime("%H:%M"): r.severity for r in W.error_severity(W.error_rate_timeline(feed)).collect()}
    assert sev == {"12:00": "danger", "12:01": "success", "12:03": "danger"}
    users = {r.window_start.strftime("%H:%M"): r.unique_users for r in W.unique_users_timeline(feed).collect()}
    assert users == {"12:00": 2, "12:01": 3, "12:03": 1}


def test_live_windows_and_latest(feed):
    deltas = B.window_deltas(feed)
    live = X.live_error_rate(B.window_error_deltas(deltas), "2026-04-13T12:05:00Z")
    assert X.live_error_total(live).first().total_errors == 2
    latest = X.latest_window(live, X.live_unique_users(B.window_user_sketches(feed), "2026-04-13T12:05:00Z")).first()
    assert (latest.latest_error_rate, latest.latest_unique_users) == (1.0, 1)
    # Long after the last write every counter has expired.
    assert X.live_error_rate(B.window_error_deltas(deltas), "2026-04-13T14:00:00Z").count() == 0


def test_idle_expiry_restarts_from_zero(spark):
    # Writes made up for the test: one key written at 12:00:30 (two events),
    # 12:50, 13:50 and 14:50:01.
    writes = [(_t(12, 0, 30), 2), (_t(12, 50), 1), (_t(13, 50), 1), (_t(14, 50, 1), 1)]
    d = spark.createDataFrame(
        [("click", _t(12, 0), p, n) for p, n in writes], "event_type string, window_start timestamp, processed_at timestamp, n long"
    )
    expected = {"12:30": 2, "13:30": 3, "14:00": 4, "15:00": 1, "16:00": None}
    for hm, want in expected.items():
        h, m = map(int, hm.split(":"))
        got = X.window_expiry(d, _t(h, m)).collect()
        assert (got[0].n if got else None) == want, hm


@pytest.mark.parametrize(
    "value,places,half_even,half_up",
    [(1 / 32, 4, 0.0312, 0.0313), (1 / 160, 4, 0.0063, 0.0063), (43 / 40, 2, 1.07, 1.07), (0.0625 * 100, 1, 6.2, 6.3)],
)
def test_rounding_of_exact_binary_values(spark, value, places, half_even, half_up):
    row = spark.range(1).select(
        round_half_even(F.lit(value), places).alias("e"), round_half_up(F.lit(value), places).alias("u")
    ).first()
    assert (row.e, row.u) == (half_even, half_up)


def test_event_time_parsing(spark):
    texts = {
        "2026-03-02T12:00:00Z": dt.datetime(2026, 3, 2, 12),
        "2026-03-02 12:00:00": dt.datetime(2026, 3, 2, 12),
        "2026-03-02T12:00:00.5+09:00": dt.datetime(2026, 3, 2, 3, 0, 0, 500000),
        "2026-03-02T12:00:00-05:00": dt.datetime(2026, 3, 2, 17),
        "2026-02-30T12:00:00Z": None,
        "2026-03-02T12:00:00.1234567Z": None,
        "12:34:56": None,
        "1772925681": None,
        "": None,
        "not-a-time": None,
    }
    df = spark.createDataFrame([(t, "x", t, None, None, None, None, None, "events.x", None) for t in texts], FEED_SCHEMA)
    got = {r.timestamp: r.ts for r in W.parse_event_time(df).collect()}
    assert got == texts


def test_empty_user_id_counts_as_a_user(spark):
    # Three events made up for the test, two of them from the user ''.
    rows = [(u, "click", "2026-04-13T12:00:00Z", None, None, None, None, None, "events.click", _t(12, 1)) for u in ["", "a", ""]]
    feed = spark.createDataFrame(rows, FEED_SCHEMA)
    assert W.unique_users_timeline(feed).first().unique_users == 2
    assert A.overview_totals(feed).first().total_unique_users == 2
    live = X.live_unique_users(B.window_user_sketches(feed), "2026-04-13T12:05:00Z").first()
    assert live.unique_users == 2
