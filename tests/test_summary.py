"""Each field of the summary report equals the job that states it alone."""

from __future__ import annotations

from clickpulse.plans import jobs


def test_summary_fields_match_their_jobs(spark, sf01):
    s = jobs.summary_report(spark, sf01).first()
    totals = jobs.overview_totals(spark, sf01).first()
    assert (s.total_events, s.total_unique_users, s.total_unique_pages) == tuple(totals)
    assert s.total_errors == jobs.live_error_total(spark, sf01).first().total_errors
    latest = jobs.latest_window(spark, sf01).first()
    assert (s.latest_error_rate, s.latest_unique_users) == tuple(latest)
    assert s.event_breakdown == {r.event_type: r.n for r in jobs.event_counts(spark, sf01).collect()}
    share = jobs.device_share(spark, sf01).collect()
    assert s.devices.counts == {r.device: r.n for r in share}
    assert s.devices.percentages == {r.device: r.pct for r in share}
    top = jobs.top_pages(spark, sf01, 5).orderBy("rank").collect()
    assert [(p.page_url, p.hits) for p in s.top_pages] == [(r.page_url, r.hits) for r in top]
    users = jobs.top_users(spark, sf01, 5).orderBy("rank").collect()
    assert [(u.user_id, u.total) for u in s.top_users] == [(r.user_id, r.total) for r in users]
    assert tuple(s.user_stats) == tuple(jobs.user_stats(spark, sf01).first())
    errors = jobs.live_error_rate(spark, sf01).orderBy("window_start").collect()
    assert [tuple(e) for e in s.error_timeline] == [tuple(r) for r in errors]
    tp = jobs.live_throughput(spark, sf01).orderBy("window_start").collect()
    assert [(t.window_start, t.by_type, t.total) for t in s.throughput_timeline] == [tuple(r) for r in tp]
    uu = jobs.live_unique_users(spark, sf01).orderBy("window_start").collect()
    assert [tuple(u) for u in s.unique_users_timeline] == [tuple(r) for r in uu]
