"""The tables of the counting stream.

Those in ``KEPT`` are read again by later batches and reports.  Each batch
writes its own ``batch_id`` partition of them, which is why that column comes
last when they are read.
"""

from __future__ import annotations

from clickpulse.operators.batches import DELTA_KEYS

#: A record position: its bit in the map of a span of 32,768 offsets.
POSITION_KEYS = ("topic", "topic_partition", "offset_range", "span")

BATCHES = "processed_at timestamp, batch_id long"
ROLLUP_DELTAS = f"{', '.join(f'{c} string' for c in DELTA_KEYS)}, n long, batch_id long"
WINDOW_DELTAS = "window_start timestamp, event_type string, n long, batch_id long"
WINDOW_SKETCHES = "window_start timestamp, users_sketch binary, batch_id long"
POSITIONS = "topic string, topic_partition int, offset_range long, span long, offsets binary, batch_id long"
SEEN_USERS = "user_id string, batch_id long"
VISITS = "user_id string, page_url string, began timestamp, ended timestamp, events long, errors long, batch_id long"

#: Counters that had not expired after the batch: of a window and type, or of
#: the whole window where ``event_type`` is null.
LIVE = (
    "window_start timestamp, event_type string, n long, errors long, users_sketch binary, last_write timestamp, batch_id long"
)
SNAPSHOTS = (
    "snapshot_ts timestamp, total_events long, total_unique_users long, total_errors long, error_rate double, "
    "event_breakdown map<string,bigint>, device_counts map<string,bigint>, expires_at timestamp, batch_id long"
)

KEPT = {
    "batches": BATCHES,
    "rollup_deltas": ROLLUP_DELTAS,
    "window_deltas": WINDOW_DELTAS,
    "window_sketches": WINDOW_SKETCHES,
    "positions": POSITIONS,
    "seen_users": SEEN_USERS,
    "visits": VISITS,
    "live": LIVE,
    "snapshots": SNAPSHOTS,
}

#: Written once and read by users alone.
HANDLED = "topic string, topic_partition int, record_offset long, batch_id long"
