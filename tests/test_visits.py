"""Visits and snapshots equal a plain walk over the events.  The events of the
first test are made up."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest

from clickpulse.operators import decode as D
from clickpulse.plans import jobs
from clickpulse.session import work_dir
from clickpulse.sources import tables
from clickpulse.streaming import views
from clickpulse.streaming.compaction import compact
from clickpulse.streaming.counting import CountingStream

PAUSE = dt.timedelta(minutes=30)


def walked(events):
    """Visits of ``(user_id, ts, event_type, page_url)`` rows."""
    found, current = [], None
    for user, ts, kind, page in sorted((e for e in events if e[1] is not None), key=lambda e: e[:2]):
        if current is None or current[0] != user or ts - current[2] > PAUSE:
            found.append(current := [user, ts, ts, 0, 0, set()])
        current[2] = ts
        current[3] += 1
        current[4] += kind == "error"
        current[5] |= {page} - {None}
    return {(*v[:5], len(v[5])) for v in found}


@pytest.fixture(scope="module")
def decoded(spark, sf001):
    events = D.decode_messages(tables.wire_messages(spark, sf001)).dropDuplicates(list(D.POSITION))
    return events.collect()


def test_visits_over_batches_in_any_order_replayed_and_compacted(spark, sf001, decoded):
    records = tables.wire_messages(spark, sf001)
    sink = CountingStream(work_dir(spark, "visits-test"), visits=True)
    pieces = [D.subscribe_topics(records).filter(f"pmod(hash(value), 3) = {i}") for i in range(3)]
    sink.process(pieces[0], 0)
    sink.process(pieces[1], 1)
    sink.process(pieces[1], 1)
    assert compact(spark, sink.root) == 0
    sink.process(pieces[2], 2)
    expected = walked((e.user_id, e.ts, e.event_type, e.page_url) for e in decoded)
    assert {tuple(r) for r in views.visits(spark, sink.root).collect()} == expected


def snapshots_by_hand(events, ranges):
    """One snapshot per time at which records were processed, each over all events so far."""
    processed = []
    for e in events:
        times = [r.processed_at for r in ranges if (r.topic, r.topic_partition) == (e.topic, e.topic_partition) and r.first_offset <= e.record_offset <= r.last_offset]
        if times:
            processed.append((min(times), e))
    hour, found = dt.timedelta(hours=1), {}
    for now in {t for t, _ in processed}:
        so_far = [(t, e) for t, e in processed if t <= now]
        windows = {}
        for t, e in so_far:
            if e.ts is not None:
                windows.setdefault(e.ts.replace(second=0, microsecond=0), []).append((t, e.event_type == "error"))
        live = {}
        for window, writes in windows.items():
            times = sorted({t for t, _ in writes}, reverse=True)
            if now - times[0] <= hour:
                first = times[0]
                for t in times[1:]:
                    if first - t > hour:
                        break
                    first = t
                run = [error for t, error in writes if t >= first]
                live[window] = (sum(run), len(run))
        errors, total = live[max(live)] if live else (0, 1)
        found[now] = (
            len(so_far), len({e.user_id for _, e in so_far}), sum(e for e, _ in live.values()), float(f"{errors / total:.4f}"),
            dict(Counter(e.event_type for _, e in so_far)), dict(Counter(e.device for _, e in so_far if e.device is not None)), now + dt.timedelta(days=7),
        )
    return found


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_snapshots_of_real_batches(spark, folder, request):
    root = request.getfixturevalue(folder)
    events = D.decode_messages(tables.wire_messages(spark, root)).dropDuplicates(list(D.POSITION)).collect()
    ranges = tables.read_table(spark, root, "batch_offsets").distinct().collect()
    found = jobs.snapshot_backfill(spark, root).collect()
    assert {r.snapshot_ts: tuple(r)[1:] for r in found} == snapshots_by_hand(events, ranges)
    assert len(found) == len({r.snapshot_ts for r in found}) > 0
