"""Results read from the counting stream's per-batch tables.

Each view sums the deltas of all batches written so far, so late records of
any age count in their window and replays (which replace their own batch)
change nothing.
"""

from __future__ import annotations

import json
from datetime import datetime
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.functions.timeparse import duration_micros, instant
from clickpulse.operators import batches as B
from clickpulse.operators import expiry as X
from clickpulse.operators import reports as R
from clickpulse.operators import snapshots as S
from clickpulse.operators import visits as V
from clickpulse.operators.windows import error_rate
from clickpulse.sources import archive as archive_io
from clickpulse.sources import deltas as delta_io
from clickpulse.streaming import generations, tables
from clickpulse.streaming.generations import Generation


def _read(spark: SparkSession, root: str, table: str) -> DataFrame:
    return generations.current(spark, root).read(spark, table, tables.KEPT[table])


def rollup_deltas(spark, root) -> DataFrame:
    return _read(spark, root, "rollup_deltas")


def window_deltas(spark, root) -> DataFrame:
    return _read(spark, root, "window_deltas")


def window_sketches(spark, root) -> DataFrame:
    return _read(spark, root, "window_sketches")


def rollup(spark, root) -> DataFrame:
    """The ten all-time breakdowns over every batch written."""
    return B.merge_deltas(rollup_deltas(spark, root))


def event_counts(spark, root) -> DataFrame:
    deltas = rollup_deltas(spark, root).filter(F.col("grouping") == "event_type")
    return deltas.groupBy("event_type").agg(F.sum("n").cast("long").alias("n"))


def window_counts(spark, root) -> DataFrame:
    return window_deltas(spark, root).groupBy("window_start", "event_type").agg(F.sum("n").cast("long").alias("n"))


def error_rates(spark, root) -> DataFrame:
    errors = F.sum(F.when(F.col("event_type") == "error", F.col("n")).otherwise(0))
    agg = window_deltas(spark, root).groupBy("window_start").agg(F.sum("n").cast("long").alias("total"), errors.cast("long").alias("errors"))
    return agg.withColumn("rate", error_rate("errors", "total"))


def unique_users(spark, root) -> DataFrame:
    return window_sketches(spark, root).groupBy("window_start").agg(
        F.hll_sketch_estimate(F.hll_union_agg("users_sketch")).alias("unique_users")
    )


def visits(spark, root) -> DataFrame:
    """Visits over every batch written, if the stream keeps them."""
    return V.visits(_read(spark, root, "visits"))


def _since(at, ttl: str) -> Column:
    return F.timestamp_micros(F.unix_micros(instant(at)) - duration_micros(ttl))


def live_after(spark: SparkSession, now: Generation, batch_id: int, processed_at: datetime, ttl: str) -> DataFrame:
    """The window counters that are live after ``batch_id``: those that were
    live before it, with what the batch adds to them, and those it starts."""
    read = lambda table: now.read(spark, table, tables.KEPT[table])
    own, earlier = F.col("batch_id") == batch_id, F.col("batch_id") < batch_id
    before = read("batches").filter(earlier).agg(F.max("batch_id")).first()[0]
    live = read("live").filter((F.col("batch_id") == (-1 if before is None else before)) & (F.col("last_write") >= _since(processed_at, ttl)))
    at, none = instant(processed_at).alias("last_write"), F.lit(None)
    sketch = none.cast("binary").alias("users_sketch")
    types = read("window_deltas").filter(own)
    errors = F.when(F.col("event_type") == "error", F.col("n")).otherwise(0).alias("errors")
    window = none.cast("string").alias("event_type")
    writes = [
        live.select("window_start", "event_type", "n", "errors", "users_sketch", "last_write"),
        types.select("window_start", "event_type", "n", errors, sketch, at),
        types.select("window_start", window, "n", errors, sketch, at),
        read("window_sketches").filter(own).select("window_start", window, F.lit(0).alias("n"), F.lit(0).alias("errors"), "users_sketch", at),
    ]
    return reduce(DataFrame.union, writes).groupBy("window_start", "event_type").agg(
        F.sum("n").alias("n"),
        F.sum("errors").alias("errors"),
        F.hll_union_agg("users_sketch").alias("users_sketch"),
        F.max("last_write").alias("last_write"),
    )


def live_counters(spark, root, as_of, ttl="1 hour") -> DataFrame:
    """Counters visible at ``as_of``, from what the last batch before it left.

    ``ttl`` is the stream's; ``as_of`` may go back to the last compaction."""
    batches = _read(spark, root, "batches").filter(F.col("processed_at") <= instant(as_of))
    last = batches.agg(F.max("batch_id")).first()[0]
    return _read(spark, root, "live").filter((F.col("batch_id") == (-1 if last is None else last)) & (F.col("last_write") >= _since(as_of, ttl)))


def live_types(counters: DataFrame) -> DataFrame:
    """Visible counters per window and type: ``event_type, window_start, n``."""
    return counters.filter(F.col("event_type").isNotNull()).select("event_type", "window_start", "n")


def live_errors(counters: DataFrame) -> DataFrame:
    """Visible windows: ``window_start, total, errors, rate``."""
    windows = counters.filter(F.col("event_type").isNull())
    return windows.select("window_start", F.col("n").alias("total"), "errors", error_rate("errors", "n").alias("rate"))


def live_users(counters: DataFrame) -> DataFrame:
    """Visible windows: ``window_start, unique_users``."""
    windows = counters.filter(F.col("event_type").isNull())
    return windows.select("window_start", F.hll_sketch_estimate("users_sketch").alias("unique_users"))


def live_windows(spark, root, as_of, ttl="1 hour") -> DataFrame:
    """The live-window report a dashboard polls: per live window, its
    counts since it last expired, error rate and distinct users."""
    counters = live_counters(spark, root, as_of, ttl)
    return live_errors(counters).join(live_users(counters), "window_start", "left")


def summary(spark, root, as_of, ttl="1 hour") -> DataFrame:
    """The dashboard summary from the stored counters; no event is read."""
    counters = live_counters(spark, root, as_of, ttl)
    return R.summary_from(rollup(spark, root), live_errors(counters), live_users(counters), X.fold_type_counts(live_types(counters)))


def profiles(spark, root, limit: int = 20) -> DataFrame:
    """Profiles of all pages, users and devices from the stored counters."""
    return R.entity_profiles(rollup(spark, root), limit)


def archive(spark, root) -> DataFrame:
    """The archived events."""
    now = generations.current(spark, root)
    finished = archive_io.read_parts(spark, f"{root.rstrip('/')}/archive", "generation")
    finished = finished.filter(F.col("generation") <= now.number).drop("generation")
    return finished.union(archive_io.read_parts(spark, f"{now.folder}/archive", "batch_id").drop("batch_id"))


def snapshots(spark, root) -> DataFrame:
    """All snapshots written, one or more per batch."""
    now, schema = generations.current(spark, root), f"{tables.SNAPSHOTS}, generation int"
    finished = delta_io.read_if_present(spark, f"{root.rstrip('/')}/snapshots", schema).filter(F.col("generation") <= now.number)
    return finished.drop("generation").union(now.read(spark, "snapshots", tables.SNAPSHOTS))


def snapshot_store(spark, root) -> DataFrame:
    """Snapshots as stored: per second, the write of the highest batch."""
    written = snapshots(spark, root)
    latest = written.groupBy("snapshot_ts").agg(F.max_by(F.struct(*written.columns), "batch_id").alias("s"))
    return latest.select("s.*")


def positions(spark, root) -> DataFrame:
    """Every handled record position with ``accepted``."""

    def handled(table: str, accepted: bool) -> DataFrame:
        rows = delta_io.read_if_present(spark, f"{root.rstrip('/')}/{table}", tables.HANDLED)
        return rows.select("topic", "topic_partition", "record_offset", F.lit(accepted).alias("accepted"))

    return handled("events", True).union(handled("rejects", False))


def _count_map(deltas: DataFrame, dim: str, alias: str) -> DataFrame:
    per = deltas.filter(F.col("grouping") == dim).groupBy(dim).agg(F.sum("n").cast("long").alias("n"))
    return per.agg(F.map_from_entries(F.array_sort(F.collect_list(F.struct(dim, "n")))).alias(alias))


def _merge_maps(a: Column, b: str) -> Column:
    return F.map_zip_with(a, F.col(b), lambda k, x, y: F.coalesce(x, F.lit(0)) + F.coalesce(y, F.lit(0)))


def first_time_users(users: DataFrame, seen: DataFrame) -> DataFrame:
    """Those of the persisted ``users`` of a batch that ``seen`` does not hold.

    Counting them first tells Spark their size, so it sends them to where the
    seen users are read and shuffles only those found again: never more than
    the batch holds.  Seen users move only if the batch has too many of its own
    to broadcast, as after a long stop.
    """
    users.count()
    return users.join(seen.join(users, "user_id", "left_semi"), "user_id", "left_anti")


def snapshot_at(spark, now: Generation, batch_id: int, processed_at: datetime, retention_days: int = 7) -> DataFrame:
    """The metric snapshot after ``batch_id``: running totals over all
    batches up to it and the live error figures at its processing time,
    keyed by the processing time cut to the second.

    When an earlier snapshot exists, the totals are that snapshot plus the
    deltas of the batches since it, so each snapshot reads only new deltas;
    the users of those batches are checked against ``seen_users``, which
    holds every earlier user once.  Otherwise the totals are summed from all
    deltas and ``seen_users`` is started.
    """
    batch = F.col("batch_id")
    upto = now.read(spark, "rollup_deltas", tables.ROLLUP_DELTAS).filter(batch <= batch_id)
    earlier = now.read(spark, "snapshots", tables.SNAPSHOTS).filter(batch.between(now.finished, batch_id - 1))
    previous = earlier.orderBy(F.desc("batch_id")).limit(1).collect()
    since = previous[0]["batch_id"] if previous else -1
    new = upto.filter(batch > since)
    # The users of the new batches are used twice; they are few unless this is
    # the first snapshot, and spill to disk then.
    users = new.filter(F.col("grouping") == "user_id").select("user_id").distinct().persist(StorageLevel.MEMORY_AND_DISK)
    try:
        seen = now.read(spark, "seen_users", tables.SEEN_USERS).filter(batch <= since).select("user_id")
        rows = first_time_users(users, seen).withColumn("batch_id", F.lit(batch_id).cast("long"))
        delta_io.write_batches(rows, f"{now.folder}/seen_users")
        n_new_users = now.read(spark, "seen_users", tables.SEEN_USERS).filter(batch == batch_id).count()
    finally:
        users.unpersist()
    windows = live_errors(now.read(spark, "live", tables.LIVE).filter(batch == batch_id))
    parts = [
        new.filter(F.col("grouping") == "event_type").agg(F.sum("n").cast("long").alias("events")),
        _count_map(new, "event_type", "types"),
        _count_map(new, "device", "devices"),
        X.live_error_total(windows),
        windows.agg(F.coalesce(F.max_by("rate", "window_start"), F.lit(0.0)).alias("error_rate")),
    ]
    was = previous[0] if previous else {"total_events": 0, "total_unique_users": 0, "event_breakdown": {}, "device_counts": {}}
    counts = lambda name: F.from_json(F.lit(json.dumps(was[name])), "map<string,bigint>")
    second = instant(processed_at.replace(microsecond=0))
    return X.combine_rows(parts).select(
        second.alias("snapshot_ts"),
        (F.lit(was["total_events"]) + F.coalesce("events", F.lit(0))).cast("long").alias("total_events"),
        F.lit(was["total_unique_users"] + n_new_users).cast("long").alias("total_unique_users"),
        "total_errors",
        "error_rate",
        _merge_maps(counts("event_breakdown"), "types").alias("event_breakdown"),
        _merge_maps(counts("device_counts"), "devices").alias("device_counts"),
        (second + F.make_dt_interval(F.lit(retention_days))).alias("expires_at"),
    )


def latest_snapshot(spark, root) -> DataFrame:
    """The stored snapshot of the last batch."""
    return S.snapshot_history(snapshot_store(spark, root), limit=1).select(
        "snapshot_ts", "total_events", "total_unique_users", "total_errors", "error_rate", "event_breakdown", "device_counts"
    )
