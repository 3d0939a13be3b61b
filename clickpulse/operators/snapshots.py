"""Metric snapshots: the state of the counters after each micro-batch.

The counting stream writes one snapshot per non-empty batch, keyed by the
wall-clock second of the write; a later write in the same second replaces
the earlier one (highest ``batch_id`` wins).  Snapshots expire seven days
after their second.

``metric_snapshots`` rebuilds the whole series from landed events in one
job: running totals come from per-batch counts with a block-wise running
sum, breakdown maps from per-key running counts carried forward to every
later batch, and the live error figures from the per-window write history,
where each write is live for at most ``ttl`` after it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickpulse.functions.timeparse import duration_micros, event_time, instant, minute_end, utc_date, window_start
from clickpulse.operators import batches as B
from clickpulse.operators.decode import POSITION
from clickpulse.operators.ordering import running_sum, with_previous
from clickpulse.operators.windows import error_rate
from clickpulse.sources import versions

SNAPSHOT_VALUES = (
    "batch_id",
    "total_events",
    "total_unique_users",
    "total_errors",
    "error_rate",
    "event_breakdown",
    "device_counts",
)


def snapshot_store(writes: DataFrame) -> DataFrame:
    """Resolve raw snapshot writes into the store: one row per second (the
    highest batch_id wins), with ``snapshot_ts`` and ``expires_at``."""
    latest = writes.groupBy("sk").agg(F.max_by(F.struct(*SNAPSHOT_VALUES, "ttl"), "batch_id").alias("s"))
    return latest.select(
        event_time("sk").alias("snapshot_ts"),
        *[F.col(f"s.{c}").alias(c) for c in SNAPSHOT_VALUES],
        F.timestamp_seconds(F.col("s.ttl")).alias("expires_at"),
    )


def with_store_date(store: DataFrame) -> DataFrame:
    """Add the store's partition column: the UTC day of ``snapshot_ts``."""
    return store.withColumn("date", utc_date("snapshot_ts"))


def write_snapshot_store(store: DataFrame, path: str) -> None:
    """Add snapshots to the store at ``path``, partitioned by UTC day.

    Writes are appended and resolved on reading, so a write never touches
    earlier ones, and writing the same snapshots again changes nothing.
    """
    (
        with_store_date(store)
        .hint("rebalance", "date")
        .write.mode("append")
        .partitionBy("date")
        .parquet(path)
    )


def read_snapshot_store(spark, path: str, schema, start=None, end=None) -> DataFrame:
    """The store at ``path``: of each second the write with the highest
    ``batch_id``.  Only the days from ``start`` to ``end`` are read."""
    columns = schema.fieldNames()
    writes = spark.read.schema(f"{schema.toDDL()}, date date").parquet(path)
    if start is not None:
        writes = writes.filter(F.col("date") >= F.to_date(instant(start)))
    if end is not None:
        writes = writes.filter(F.col("date") <= F.to_date(instant(end)))
    latest = writes.groupBy("snapshot_ts").agg(F.max_by(F.struct(*columns), "batch_id").alias("s"))
    return latest.select(*[F.col(f"s.{c}").alias(c) for c in columns])


def snapshot_retention(store: DataFrame, as_of) -> DataFrame:
    """Snapshots still kept at ``as_of`` (expiring exactly then is gone)."""
    return store.filter(F.col("expires_at") > instant(as_of))


def expiry_day() -> Column:
    """The day a snapshot expires on, counted from 1970."""
    return F.floor(F.unix_seconds("expires_at") / 86_400)


def drop_expired(spark: SparkSession, table: str, schema, as_of) -> None:
    """``snapshot_retention`` on the versioned ``table``, kept by
    ``expiry_day``: only the day of ``as_of`` is read and written again."""
    version, parts = versions.current(spark, table)
    day = spark.range(1).select(F.floor(F.unix_seconds(instant(as_of)) / 86_400)).first()[0]
    kept = {d: folder for d, folder in parts.items() if d > day}
    cut = versions.read_parts(spark, [parts[day]] if day in parts else [], schema)
    left = snapshot_retention(cut, as_of).withColumn("day", expiry_day())
    versions.commit(spark, table, version + 1, kept | versions.write_parts(left, table, "day"))


def snapshot_history(store: DataFrame, start=None, end=None, limit: int = 60, as_of=None) -> DataFrame:
    """Unexpired snapshots with ``start <= snapshot_ts <= end``, newest first,
    at most ``limit``; ``rank`` and ``returned`` (rows kept) added.

    ``start`` defaults to 2000-01-01 and ``end`` and ``as_of`` to now.
    """
    if limit < 0:
        raise ValueError("limit must be >= 0")
    now = F.current_timestamp()
    lo = instant(start) if start is not None else instant("2000-01-01T00:00:00Z")
    hi = instant(end) if end is not None else now
    at = instant(as_of) if as_of is not None else now
    kept = store.filter((F.col("expires_at") > at) & F.col("snapshot_ts").between(lo, hi))
    ranked = kept.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("snapshot_ts"))))
    top = ranked.filter(F.col("rank") <= limit)
    # At most ``limit`` rows remain, so the count over them is a small window.
    return top.withColumn("returned", F.count(F.lit(1)).over(Window.partitionBy()).cast("long"))


def cumulative_maps(per: DataFrame, key: str, batches: DataFrame, alias: str) -> DataFrame:
    """For each batch in ``batches``, a map of every ``key`` value seen so far
    to its running count, from per-batch counts ``key, batch_id, n``.

    Each key's running count changes only in batches where it occurs; the
    value is carried forward to every batch up to its next change (or the
    last batch), so the work is one row per (batch, key seen so far): the
    size of the output maps.
    """
    per = running_sum(per.filter(F.col(key).isNotNull()), "batch_id", ["n"], ["_cum"], partition_by=(key,))
    last_batch = batches.agg(F.max("batch_id")).scalar()
    nxt = F.lead("batch_id").over(Window.partitionBy(key).orderBy("batch_id"))
    spans = per.withColumn("_until", F.coalesce(nxt - 1, last_batch))
    filled = spans.select(key, "_cum", F.explode(F.sequence("batch_id", "_until")).alias("batch_id"))
    return (
        filled.join(batches.select("batch_id"), "batch_id")
        .groupBy("batch_id")
        .agg(F.map_from_entries(F.array_sort(F.collect_list(F.struct(F.col(key), F.col("_cum"))))).alias(alias))
    )


def sees_until(times: DataFrame, ttl="1 hour") -> DataFrame:
    """For each batch of ``times`` (``batch_id``, ascending with
    ``processed_at``), the last one at most ``ttl`` after it: ``live_until``."""
    ttl_us = duration_micros(ttl)
    at = F.unix_micros("processed_at")
    times = times.select("batch_id", at.alias("at"), F.floor(at / ttl_us).alias("block"))
    # What is at most one ``ttl`` later lies in the same block or the next.
    later = times.select("block", F.col("batch_id").alias("other"), F.col("at").alias("other_at"))
    near = times.withColumn("block", F.explode(F.array("block", F.col("block") + 1))).join(later, "block")
    return near.filter(F.col("other_at").between(F.col("at"), F.col("at") + ttl_us)).groupBy("batch_id").agg(F.max("other").alias("live_until"))


def live_errors_at_batches(error_deltas: DataFrame, batches: DataFrame) -> DataFrame:
    """For each batch, errors summed over the windows live at its
    processing time and the rate of the newest live window.

    A write of batch ``p`` is the latest one of its window from snapshot ``p``
    until the window's next write, and live up to batch ``live_until``; each
    write is expanded over those snapshots.  A write that comes later than that
    starts its window's counters again.
    """
    w = Window.partitionBy("window_start").orderBy("batch_id")
    seen = F.col("batch_id") <= F.lag("live_until").over(w)
    d = error_deltas.withColumn("_new_run", F.when(seen, 0).otherwise(1))
    d = d.withColumn("_run", F.sum("_new_run").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    d = d.withColumn("_next", F.lead("batch_id").over(w))
    run = Window.partitionBy("window_start", "_run").orderBy("batch_id").rowsBetween(Window.unboundedPreceding, 0)
    d = d.withColumn("_total", F.sum("total").over(run)).withColumn("_errors", F.sum("errors").over(run))
    until = F.least(F.col("_next") - 1, "live_until")
    live = d.select(
        "window_start",
        "_errors",
        error_rate("_errors", "_total").alias("_rate"),
        F.explode(F.sequence("batch_id", until)).alias("batch_id"),
    )
    return (
        live.join(batches.select("batch_id"), "batch_id")
        .groupBy("batch_id")
        .agg(
            F.sum("_errors").cast("long").alias("total_errors"),
            F.max_by("_rate", "window_start").alias("error_rate"),
        )
    )


# The four per-batch views a snapshot series is built from, as grouping sets
# of one aggregation.
BASIS_SETS = {
    "type": ("batch_id", "event_type"),
    "device": ("batch_id", "device"),
    "user": ("user_id",),
    "window": ("batch_id", "window_start"),
}
_BASIS_COLS = ("batch_id", "event_type", "device", "user_id", "window_start")


def snapshot_basis(ev: DataFrame) -> DataFrame:
    """Everything the snapshot series needs, from one scan of the events:
    per batch and type, per batch and device, per user (the first batch it
    appears in) and per batch and window (events and errors).

    Columns: ``part`` (type, device, user or window), the five key columns
    (null outside the part), ``n``, ``errors``, ``first_batch``.
    """
    return basis_of_batches(B.with_batch(ev))


def basis_of_batches(ev: DataFrame) -> DataFrame:
    """``snapshot_basis`` of events that carry their ``batch_id``."""
    rows = ev.withColumn("ts", event_time("timestamp"))
    rows = rows.withColumn("window_start", F.when(F.col("ts").isNotNull(), window_start("ts")))
    sets = [list(v) for v in BASIS_SETS.values()]
    agg = rows.groupingSets(sets, *_BASIS_COLS).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("event_type") == "error").cast("long").alias("errors"),
        F.min("batch_id").alias("first_batch"),
        *[F.grouping(c).alias(f"_g_{c}") for c in _BASIS_COLS],
    )
    part = F.lit(None).cast("string")
    for name, cols in BASIS_SETS.items():
        cond = F.lit(True)
        for c in _BASIS_COLS:
            cond = cond & (F.col(f"_g_{c}") == (0 if c in cols else 1))
        part = F.when(cond, F.lit(name)).otherwise(part)
    return agg.select(part.alias("part"), *_BASIS_COLS, "n", "errors", "first_batch")


def snapshots_from_basis(basis: DataFrame, ttl="1 hour", retention="7 days", times: DataFrame | None = None) -> DataFrame:
    """One snapshot per non-empty batch, from ``snapshot_basis`` rows.

    ``times`` gives each batch's ``processed_at``; without it, batches are the
    minutes of arrival."""
    part = F.col("part")
    per_type = basis.filter(part == "type").select("event_type", "batch_id", "n")
    per_device = basis.filter(part == "device").select("device", "batch_id", "n")
    firsts = basis.filter(part == "user").select(F.col("first_batch").alias("batch_id"))
    windows = basis.filter((part == "window") & F.col("window_start").isNotNull()).select(
        "batch_id", "window_start", F.col("n").alias("total"), "errors"
    )
    per_batch = per_type.groupBy("batch_id").agg(F.sum("n").alias("events"))
    batches = per_batch.select("batch_id")
    new = firsts.groupBy("batch_id").agg(F.count(F.lit(1)).alias("new_users"))
    counts = per_batch.join(new, "batch_id", "left").fillna(0, ["new_users"])
    totals = running_sum(counts, "batch_id", ["events", "new_users"], ["total_events", "total_unique_users"])
    types = cumulative_maps(per_type, "event_type", batches, "event_breakdown")
    devices = cumulative_maps(per_device, "device", batches, "device_counts")
    if times is None:
        times = batches.withColumn("processed_at", minute_end("batch_id"))
        minutes = duration_micros(ttl) // duration_micros("1 minute")
        windows = windows.withColumn("live_until", F.col("batch_id") + minutes)
    else:
        windows = windows.join(sees_until(times, ttl), "batch_id")
    errs = live_errors_at_batches(windows, batches)
    totals = totals.join(times, "batch_id")
    snap = totals.join(types, "batch_id", "left").join(devices, "batch_id", "left").join(errs, "batch_id", "left")
    snapshot_ts = F.col("processed_at")
    empty = F.create_map().cast("map<string,bigint>")
    return snap.select(
        "batch_id",
        snapshot_ts.alias("snapshot_ts"),
        "total_events",
        "total_unique_users",
        F.coalesce("total_errors", F.lit(0)).cast("long").alias("total_errors"),
        F.coalesce("error_rate", F.lit(0.0)).alias("error_rate"),
        F.coalesce("event_breakdown", empty).alias("event_breakdown"),
        F.coalesce("device_counts", empty).alias("device_counts"),
        F.timestamp_micros(F.unix_micros(snapshot_ts) + duration_micros(retention)).alias("expires_at"),
    )


def metric_snapshots(ev: DataFrame, ttl="1 hour", retention="7 days") -> DataFrame:
    """One snapshot per non-empty one-minute batch of arrivals, as of the end
    of that batch."""
    return snapshots_from_basis(snapshot_basis(ev), ttl, retention)


def processed_events(events: DataFrame, offsets: DataFrame, span: int = B.READ_SPAN) -> DataFrame:
    """Events of distinct record positions with the time ``processed_at`` of the
    batch that read them, the earliest if several did.  Events that no batch in
    ``offsets`` read are left out."""
    ranges = B.ranges_by_part(offsets.select("topic", "topic_partition", "first_offset", "last_offset", "processed_at"), span)
    read = events.withColumn("part", F.floor(F.col("record_offset") / span)).join(ranges, ["topic", "topic_partition", "part"])
    read = read.filter(F.col("record_offset").between(F.col("first_offset"), F.col("last_offset")))
    values = ["user_id", "event_type", "device", "timestamp"]
    once = read.groupBy(*POSITION).agg(F.min("processed_at").alias("processed_at"), F.min(F.struct(*values)).alias("event"))
    return once.select("processed_at", "event.*")


def snapshot_gaps(store: DataFrame, threshold="1 hour") -> DataFrame:
    """Times between consecutive snapshots longer than ``threshold``: the
    counting stream was stopped."""
    seconds = F.unix_seconds("snapshot_ts")
    spaced = with_previous(store.select("snapshot_ts"), seconds, ["snapshot_ts"], block=86_400)
    gaps = spaced.select(F.col("previous.snapshot_ts").alias("gap_start"), F.col("snapshot_ts").alias("gap_end"))
    gaps = gaps.withColumn("gap_seconds", F.unix_seconds("gap_end") - F.unix_seconds("gap_start"))
    return gaps.filter(F.col("gap_seconds") * 1_000_000 > duration_micros(threshold))


def counter_resets(writes: DataFrame) -> DataFrame:
    """Snapshot writes with lower all-time totals than the write before:
    the counter store was reset."""
    totals = ["batch_id", "total_events", "total_unique_users"]
    d = with_previous(writes.select("batch_id", "written_at", *totals[1:]), F.col("batch_id"), totals)
    lower = [F.col(c) < F.col(f"previous.{c}") for c in totals[1:]]
    return d.filter(lower[0] | lower[1]).select(
        "batch_id", "written_at", *totals[1:], *[F.col(f"previous.{c}").alias(f"previous_{c}") for c in totals]
    )
