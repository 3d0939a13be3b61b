"""Batch jobs over the landed tables.

Each job reads what it needs from ``root`` (the folder holding
``event_feed``, ``wire_messages``, ``ingest_requests`` and
``snapshot_writes``), runs its operators and returns a DataFrame.  Jobs with
side outputs (archive, rejects, deltas, published topics, the snapshot
store) write them to a new folder under the shared checkpoint folder and
return what they read back.

The reporting moments below are those of the landed tables: the live-window
reports are taken at ``REPORT_AS_OF``; deltas are merged and compacted at
``DELTA_CUTOFF``; snapshot history is read for ``HISTORY_START`` to
``HISTORY_END`` as of ``HISTORY_AS_OF``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.functions.timeparse import instant
from clickpulse.operators import batches as B
from clickpulse.operators import cleaning, commerce
from clickpulse.operators import decode as D
from clickpulse.operators import erasure
from clickpulse.operators import expiry as X
from clickpulse.operators import ingest as I
from clickpulse.operators import monitoring
from clickpulse.operators import reports as R
from clickpulse.operators import rollups as A
from clickpulse.operators import sessions
from clickpulse.operators import snapshots as S
from clickpulse.operators import windows as W
from clickpulse.operators.ordering import global_rank
from clickpulse.session import work_dir
from clickpulse.sources import archive as archive_io
from clickpulse.sources import deltas as delta_io
from clickpulse.sources import tables
from clickpulse.sources import topics as topic_io
from clickpulse.sources import versions

REPORT_AS_OF = "2026-03-15T20:00:00Z"
WINDOW_TTL = "1 hour"
DELTA_CUTOFF = "2026-03-09T00:00:00Z"
HISTORY_START = "2026-03-10T00:00:00Z"
HISTORY_END = "2026-03-10T06:00:00Z"
HISTORY_AS_OF = "2026-03-12T00:00:00Z"
HISTORY_LIMIT = 60


def _feed(spark: SparkSession, root: str, before: str | None = None) -> DataFrame:
    """The event feed, or its rows that batches processed by ``before`` hold:
    the scan skips later row groups, since the feed is in broker-time order."""
    feed = tables.event_feed(spark, root)
    return feed if before is None else feed.filter(F.col("received_at") < instant(before))


# --- all-time breakdowns -------------------------------------------------

def event_counts(spark, root):
    """All-time events per exact event type."""
    return A.event_counts(_feed(spark, root))


def user_counts(spark, root):
    """All-time events per user id ('' is a user)."""
    return A.user_counts(_feed(spark, root))


def page_hits(spark, root):
    """All-time hits per page: any event carrying a page counts."""
    return A.page_hits(_feed(spark, root))


def device_counts(spark, root):
    """All-time events per device, for events that carry one."""
    return A.device_counts(_feed(spark, root))


def page_event_counts(spark, root):
    """Event-type mix of each page."""
    return A.page_event_counts(_feed(spark, root))


def page_device_counts(spark, root):
    """Device mix of each page."""
    return A.page_device_counts(_feed(spark, root))


def user_event_counts(spark, root):
    """Event-type mix of each user."""
    return A.user_event_counts(_feed(spark, root))


def user_device_counts(spark, root):
    """Device mix of each user."""
    return A.user_device_counts(_feed(spark, root))


def user_page_counts(spark, root):
    """Page mix of each user."""
    return A.user_page_counts(_feed(spark, root))


def device_event_counts(spark, root):
    """Event-type mix of each device."""
    return A.device_event_counts(_feed(spark, root))


def device_page_counts(spark, root):
    """Page mix of each device."""
    return A.device_page_counts(_feed(spark, root))


def fused_rollup(spark, root):
    """The ten all-time breakdowns in one long table, from one scan."""
    return A.fused_rollup(_feed(spark, root))


def drop_null_dims(spark, root, cols=("page_url", "device")):
    """Events carrying every column in ``cols`` (page and device by default)."""
    return A.drop_null_dims(_feed(spark, root), cols)


def overview_totals(spark, root):
    """Grand totals: events, exact distinct users, exact distinct pages."""
    return A.overview_totals(_feed(spark, root))


def user_stats(spark, root):
    """Mean (2 places) and maximum events per user."""
    return A.user_stats(_feed(spark, root))


def page_error_share(spark, root):
    """Per page: hits, errors and the share of hits that are errors."""
    return A.page_error_share(_feed(spark, root))


# --- shares, rankings, profiles -------------------------------------------

def device_share(spark, root):
    """Each device's percent of the events that carry a device."""
    return R.device_share(_feed(spark, root))


def share_of_max(spark, root):
    """Each event type's count scaled against the largest, as bars are drawn."""
    return R.share_of_max(A.event_counts(_feed(spark, root)))


def sorted_breakdown(spark, root):
    """Event-type and device breakdowns ranked by count."""
    return R.sorted_breakdown(_feed(spark, root))


def top_pages(spark, root, limit=10):
    """The ``limit`` most-hit pages, ties by URL descending."""
    return R.top_pages(_feed(spark, root), limit)


def top_users(spark, root, limit=20):
    """The ``limit`` most active users, ties by id ascending."""
    return R.top_users(_feed(spark, root), limit)


def filter_options(spark, root):
    """Every page, user and device a report can be filtered by, ranked."""
    return R.filter_options(_feed(spark, root))


def drill_page(spark, root, url=None):
    """Profile of every page (or of ``url``): hits, type mix, device mix."""
    return R.drill_page(_feed(spark, root), url)


def drill_user(spark, root, user_id=None):
    """Profile of every user (or of ``user_id``): events, type and device mix, 20 busiest pages."""
    return R.drill_user(_feed(spark, root), user_id)


def drill_device(spark, root, device=None):
    """Profile of every device (or of ``device``): events, type mix, 20 busiest pages."""
    return R.drill_device(_feed(spark, root), device)


def top_pages_per_user(spark, root, limit=20):
    """Each user's ``limit`` busiest pages, ranked."""
    return R.top_pages_per_entity(_feed(spark, root), "user_id", limit).select("user_id", "page_url", "n", "rank")


def top_pages_per_device(spark, root, limit=20):
    """Each device's ``limit`` busiest pages, ranked."""
    return R.top_pages_per_entity(_feed(spark, root), "device", limit).select("device", "page_url", "n", "rank")


# --- event-time windows -----------------------------------------------------

def parse_event_time(spark, root):
    """Each distinct client timestamp text with the instant it names (or null)."""
    return W.parse_event_time(_feed(spark, root))


def window_key(spark, root):
    """Each parsable timestamp text with the start of its one-minute window."""
    return W.window_key(_feed(spark, root))


def window_type_counts(spark, root):
    """Events per one-minute event-time window and event type."""
    return W.window_type_counts(_feed(spark, root))


def error_rate_timeline(spark, root):
    """Events, errors and error rate in every one-minute event-time window."""
    return W.error_rate_timeline(_feed(spark, root))


def unique_users_timeline(spark, root):
    """Approximate distinct users in every one-minute event-time window."""
    return W.unique_users_timeline(_feed(spark, root))


def throughput_timeline(spark, root):
    """Per one-minute window: a map of events per type and the total."""
    return W.throughput_timeline(_feed(spark, root))


def hourly_throughput(spark, root):
    """Events per one-hour event-time window and event type."""
    return W.window_type_counts(_feed(spark, root), "1 hour")


def hourly_error_rate(spark, root):
    """Events, errors and error rate per one-hour event-time window."""
    return W.error_rate_timeline(_feed(spark, root), "1 hour")


def hourly_unique_users(spark, root):
    """Approximate distinct users per one-hour event-time window."""
    return W.unique_users_timeline(_feed(spark, root), "1 hour")


def error_severity(spark, root, threshold=0.05):
    """Dashboard colour of each minute's error rate, and the rate in percent."""
    return W.error_severity(W.error_rate_timeline(_feed(spark, root)), threshold)


def error_incidents(spark, root):
    """Runs of consecutive minutes with a dangerous error rate."""
    return W.error_incidents(W.error_rate_timeline(_feed(spark, root)))


def late_events(spark, root):
    """Windows that got rows after they ended, with totals over all arrivals."""
    return W.late_events(_feed(spark, root))


def daily_active_users(spark, root):
    """Exact distinct users and events per UTC event date."""
    return W.daily_active_users(_feed(spark, root))


def arrival_lateness(spark, root):
    """Events per broker-arrival delay bucket with the largest delay seen."""
    return W.arrival_lateness(_feed(spark, root))


# --- batches, deltas, expiry -----------------------------------------------

def batch_event_counts(spark, root):
    """Per one-minute arrival batch: events, errors and distinct users."""
    return B.batch_event_counts(_feed(spark, root))


def new_users_per_batch(spark, root):
    """Users first seen in each arrival batch and the running distinct total."""
    return B.new_users_per_batch(_feed(spark, root))


def _packed(spark, deltas, name, placed=False):
    path = work_dir(spark, name)
    delta_io.write_packed(deltas, path, placed=placed)
    return delta_io.read_packed(spark, path, deltas.schema)


def rollup_deltas(spark, root):
    """Per-batch breakdown deltas, written by days of batches and read back."""
    return _packed(spark, B.rollup_deltas(_feed(spark, root)), "rollup_deltas", placed=True)


def window_deltas(spark, root):
    """Per-batch window deltas, written by days of batches and read back."""
    return _packed(spark, B.window_deltas(_feed(spark, root)), "window_deltas")


def running_totals(spark, root, upto=DELTA_CUTOFF):
    """All-time breakdowns merged from the per-batch deltas processed by ``upto``."""
    return B.running_totals(B.rollup_deltas(_feed(spark, root, upto)), upto)


def delta_compaction(spark, root, cutoff=DELTA_CUTOFF):
    """Persist the per-batch deltas, then fold everything before ``cutoff``
    into base rows as a new committed version, and read it back."""
    table = work_dir(spark, "rollup_deltas_table")
    deltas = B.rollup_deltas(_feed(spark, root))
    versions.commit(spark, table, 0, versions.write_parts(deltas.withColumn("day", B.batch_day()), table, "day", placed=True))
    B.compact_table(spark, table, deltas.schema, cutoff)
    return versions.read_current(spark, table, deltas.schema)


def _live_feed(spark, root, as_of, ttl):
    return X.live_events(_feed(spark, root), as_of, ttl)


def _type_deltas(spark, root, as_of, ttl):
    return B.window_deltas(_live_feed(spark, root, as_of, ttl))


def window_expiry(spark, root, as_of=REPORT_AS_OF, ttl=WINDOW_TTL):
    """Per-type window counters still visible at ``as_of`` (idle expiry after ``ttl``)."""
    return X.window_expiry(_type_deltas(spark, root, as_of, ttl), as_of, ttl).select("event_type", "window_start", "n")


def live_error_rate(spark, root, as_of=REPORT_AS_OF, ttl=WINDOW_TTL):
    """Error rate of each one-minute window live at ``as_of``, over its last run of writes."""
    return X.live_error_rate(B.window_error_deltas(_type_deltas(spark, root, as_of, ttl)), as_of, ttl)


def live_unique_users(spark, root, as_of=REPORT_AS_OF, ttl=WINDOW_TTL):
    """Approximate distinct users of each window live at ``as_of``."""
    return X.live_unique_users(B.window_user_sketches(_live_feed(spark, root, as_of, ttl)), as_of, ttl)


def live_throughput(spark, root, as_of=REPORT_AS_OF, ttl=WINDOW_TTL):
    """Throughput timeline over the window counters visible at ``as_of``."""
    return X.live_throughput(_type_deltas(spark, root, as_of, ttl), as_of, ttl)


def live_error_total(spark, root, as_of=REPORT_AS_OF, ttl=WINDOW_TTL):
    """Errors summed over the windows live at ``as_of``."""
    return X.live_error_total(live_error_rate(spark, root, as_of, ttl))


def latest_window(spark, root, as_of=REPORT_AS_OF, ttl=WINDOW_TTL):
    """Error rate and distinct users of the newest live window."""
    return X.latest_window(live_error_rate(spark, root, as_of, ttl), live_unique_users(spark, root, as_of, ttl))


def summary_report(spark, root, as_of=REPORT_AS_OF, ttl=WINDOW_TTL):
    """The one-row dashboard summary at ``as_of``.

    Its two inputs, the single-dimension breakdowns and the per-batch window
    basis, are each computed in one scan of the feed and written first; the
    summary's many parts then read those small tables."""
    feed = _feed(spark, root)
    singles_path, basis_path = work_dir(spark, "summary_singles"), work_dir(spark, "summary_basis")
    A.fused_rollup(feed, groupings=A.SINGLE_GROUPINGS).write.parquet(singles_path)
    B.window_basis(_live_feed(spark, root, as_of, ttl)).write.parquet(basis_path)
    basis = spark.read.parquet(basis_path)
    return R.summary_from(spark.read.parquet(singles_path), *X.live_parts(basis, as_of, ttl))


# --- archive ------------------------------------------------------------------

def archive_events(spark, root):
    """Append the feed to a new archive and read it back."""
    path = work_dir(spark, "archive")
    archive_io.write_archive(_feed(spark, root), path)
    return archive_io.read_archive(spark, path)


def archive_daily_type_counts(spark, root, event_types=None, dates=None):
    """Archive the feed, then count events per type and UTC date with a batch
    scan of the archive; ``event_types`` and ``dates`` prune partitions."""
    path = work_dir(spark, "archive")
    archive_io.write_archive(_feed(spark, root), path)
    return archive_io.archive_daily_type_counts(archive_io.read_archive(spark, path, event_types, dates))


def inactive_user_erasure(spark, root, cutoff=DELTA_CUTOFF):
    """Archive and count the feed, erase the users who have stayed away since
    ``cutoff`` from both, and read the counts back."""
    table = work_dir(spark, "erasable_archive")
    erasure.create(_feed(spark, root), table)
    erasure.erase_inactive(spark, table, cutoff)
    return erasure.counts(spark, table)


# --- snapshots ----------------------------------------------------------------

def _store(spark, root, start=None, end=None):
    """Resolve the snapshot writes into the store table (keyed by second)
    and read back the days from ``start`` to ``end``."""
    store = S.snapshot_store(tables.snapshot_writes(spark, root))
    path = work_dir(spark, "snapshot_store")
    S.write_snapshot_store(store, path)
    return S.read_snapshot_store(spark, path, store.schema, start, end)


def snapshot_store(spark, root):
    """Snapshot writes resolved into the store: one row per second, latest batch wins."""
    return _store(spark, root)


def snapshot_retention(spark, root, as_of=HISTORY_AS_OF):
    """Stored snapshots still inside the seven-day retention at ``as_of``.

    The store is kept as committed versions of days; retention drops the days
    that have expired and rewrites only the one that ``as_of`` falls on."""
    store = S.snapshot_store(tables.snapshot_writes(spark, root))
    table = work_dir(spark, "snapshot_store_table")
    versions.commit(spark, table, 0, versions.write_parts(store.withColumn("day", S.expiry_day()), table, "day"))
    S.drop_expired(spark, table, store.schema, as_of)
    return versions.read_current(spark, table, store.schema).select("snapshot_ts", "batch_id", "expires_at")


def snapshot_history(spark, root, start=HISTORY_START, end=HISTORY_END, limit=HISTORY_LIMIT, as_of=HISTORY_AS_OF):
    """Stored snapshots in ``[start, end]``, newest first, at most ``limit``."""
    hist = S.snapshot_history(_store(spark, root, start, end), start, end, limit, as_of)
    return hist.select(
        F.col("rank").cast("int"),
        "snapshot_ts",
        "batch_id",
        "total_events",
        "total_unique_users",
        "total_errors",
        "error_rate",
        "event_breakdown",
        "device_counts",
        "returned",
    )


def metric_snapshots(spark, root, ttl=WINDOW_TTL):
    """Backfill one snapshot per batch, write the series keyed by snapshot
    time, and read it back.

    The per-batch basis is computed in one scan of the feed and written
    first, so the several views built from it read that small table
    instead of the feed."""
    basis_path = work_dir(spark, "snapshot_basis")
    S.snapshot_basis(_feed(spark, root)).write.parquet(basis_path)
    path = work_dir(spark, "metric_snapshots")
    snapshots = S.snapshots_from_basis(spark.read.parquet(basis_path), ttl)
    S.write_snapshot_store(snapshots, path)
    return S.read_snapshot_store(spark, path, snapshots.schema)


def snapshot_backfill(spark, root, ttl=WINDOW_TTL):
    """Rebuild the snapshots of the counting stream's real batches, whose times
    come from its offset log; written keyed by snapshot time and read back."""
    events = D.decode_messages(tables.wire_messages(spark, root))
    events_path, basis_path, path = (work_dir(spark, f"backfill_{part}") for part in ("events", "basis", "snapshots"))
    S.processed_events(events, tables.read_table(spark, root, "batch_offsets")).write.parquet(events_path)
    events = spark.read.parquet(events_path)
    times = global_rank(events.select("processed_at").distinct(), [F.col("processed_at")], "batch_id")
    S.basis_of_batches(events.join(times, "processed_at")).write.parquet(basis_path)
    snapshots = S.snapshots_from_basis(spark.read.parquet(basis_path), ttl, times=times)
    S.write_snapshot_store(snapshots, path)
    return S.read_snapshot_store(spark, path, snapshots.schema).drop("batch_id")


def snapshot_gaps(spark, root, threshold="1 hour"):
    """Periods without a stored snapshot that exceed ``threshold``."""
    return S.snapshot_gaps(S.snapshot_store(tables.snapshot_writes(spark, root)), threshold)


def counter_resets(spark, root):
    """Snapshot writes whose all-time totals fall below the previous write's."""
    return S.counter_resets(tables.snapshot_writes(spark, root))


def batch_lag(spark, root):
    """Per micro-batch, how long its records had waited when it began."""
    return B.batch_lag(tables.wire_messages(spark, root), tables.read_table(spark, root, "batch_offsets"))


# --- sessions and journeys ------------------------------------------------------

def _timed_feed(spark, root):
    return tables.with_event_time(tables.event_feed(spark, root))


def session_summary(spark, root):
    """One row per user session: its times, events, and entry and exit page."""
    return sessions.session_summary(_timed_feed(spark, root))


def page_transitions(spark, root):
    """How often one page follows another within a session."""
    return sessions.page_transitions(_timed_feed(spark, root))


def conversion_funnel(spark, root):
    """Per entry page: users who entered, submitted a form and purchased."""
    return sessions.conversion_funnel(_timed_feed(spark, root))


def user_retention(spark, root):
    """Of the users first seen on a day, how many came back on each later day."""
    return sessions.user_retention(_timed_feed(spark, root))


def purchase_attribution(spark, root):
    """Purchases per day and the referrer that last brought their user in."""
    return sessions.purchase_attribution(_timed_feed(spark, root))


# --- cleaning, sales, monitoring -------------------------------------------------

def clean_events(spark, root):
    """Events once each, with parsed times and one spelling per value."""
    return cleaning.clean_events(_feed(spark, root))


def daily_revenue(spark, root):
    """Orders, buyers, units and revenue per day and currency."""
    return commerce.daily_revenue(_feed(spark, root))


def related_pages(spark, root, limit=10):
    """For every page, the ``limit`` pages that share most of its visitors."""
    return commerce.related_pages(_feed(spark, root), limit)


def error_groups(spark, root):
    """Error events grouped by cause, with their users and first and last time."""
    return monitoring.error_groups(_feed(spark, root))


def traffic_anomalies(spark, root, factor=4):
    """Arrivals per event type and hour against what is usual at that time of day."""
    return monitoring.traffic_anomalies(_feed(spark, root), factor)


def offset_audit(spark, root):
    """Per topic partition: records the counting stream skipped or read again."""
    return monitoring.offset_audit(tables.wire_messages(spark, root), tables.read_table(spark, root, "batch_offsets"))


# --- topic records --------------------------------------------------------------

def subscribe_topics(spark, root, prefix="events"):
    """Records of every topic named ``prefix`` + '.' + anything."""
    return D.subscribe_topics(tables.wire_messages(spark, root), prefix)


def decode_messages(spark, root, prefix="events"):
    """Decode subscribed records; rejects go to their own partition of the
    same table, so that every value is parsed once."""
    checked = D.checked_records(D.subscribe_topics(tables.wire_messages(spark, root), prefix))
    return D.accepted(delta_io.write_and_read(checked, work_dir(spark, "decoded"), "is_valid"))


def reject_messages(spark, root, prefix="events"):
    """Quarantine invalid subscribed records into a rejects table; read back."""
    path = work_dir(spark, "rejects")
    D.reject_messages(tables.wire_messages(spark, root), prefix).write.parquet(path)
    return spark.read.parquet(path)


def topic_intake_counts(spark, root, prefix="events"):
    """Per subscribed topic: records decoded into events and records rejected."""
    return D.topic_intake_counts(tables.wire_messages(spark, root), prefix)


# --- ingest routes ------------------------------------------------------------

def validate_events(spark, root):
    """Whether each single-event request body is a valid event, and why not."""
    return I.validate_events(tables.ingest_requests(spark, root))


def route_topics(spark, root, prefix="events"):
    """The topic of every event the ingest routes accept."""
    return I.route_topics(tables.ingest_requests(spark, root), prefix)


def encode_events(spark, root):
    """The message text of each valid single event, with all eight fields."""
    return I.encode_events(tables.ingest_requests(spark, root))


def _publish(spark, checked, path):
    """Store the checked requests, publish their messages from there, and
    return them, so that every body is parsed once."""
    stored = work_dir(spark, "requests")
    checked.write.parquet(stored)
    checked = spark.read.parquet(stored)
    topic_io.publish(I.messages(checked), path)
    return checked


def ingest_single_events(spark, root, prefix="events"):
    """Validate single-event requests, publish the valid ones to their topic
    folders, and report each request's status."""
    checked = I.checked_single_events(tables.ingest_requests(spark, root), prefix)
    return I.single_statuses(_publish(spark, checked, work_dir(spark, "topics")))


def ingest_event_batches(spark, root, prefix="events"):
    """Validate batch requests, publish every event of accepted batches, and
    report each request's status and count."""
    checked = I.checked_event_batches(tables.ingest_requests(spark, root), prefix)
    return I.batch_statuses(_publish(spark, checked, work_dir(spark, "topics")))


def ingested_event_counts(spark, root, prefix="events"):
    """Publish everything both routes accept, then count per topic from the
    published messages."""
    requests = tables.ingest_requests(spark, root)
    path = work_dir(spark, "topics")
    topic_io.publish(I.accepted_events(requests, prefix), path)
    return topic_io.read_published(spark, path).groupBy("topic").agg(F.count(F.lit(1)).alias("n"))
