"""Idle expiry of window counters, in processing time.

A counter (per window, or per window and type) is written by every batch
that brings rows for it.  It stays visible while its last write is at most
``ttl`` old; once it has been idle for longer it is gone, and a later write
starts it again from zero.  This is not a watermark: late rows of any age
still update their window, they only restart an expired counter.

Given the writes at or before ``as_of``, a key is visible when its last
write plus ``ttl`` is at or after ``as_of``; its value sums the writes of
its last run, where a run is a chain of writes at most ``ttl`` apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.functions.timeparse import MICROS_PER_MINUTE, duration_micros, instant, minute_batch_id, minute_end
from clickpulse.operators import batches as B
from clickpulse.operators.windows import error_rate, fold_type_counts, windowed


def last_run(deltas: DataFrame, keys, as_of, ttl="1 hour", time_col: str = "processed_at") -> DataFrame:
    """The delta rows of each visible key's last run of writes at ``as_of``.

    One pass: the writes at or before ``as_of`` are clustered by key once;
    over that partitioning each key's last write decides whether it is
    visible, and the latest gap larger than ``ttl`` marks where its last run
    starts.
    """
    keys = list(keys)
    ttl_us = duration_micros(ttl)
    t = F.col(time_col)
    at = instant(as_of)
    written = deltas.filter(t <= at)
    by_key = Window.partitionBy(*keys)
    ordered = by_key.orderBy(time_col)
    gap = F.unix_micros(t) - F.unix_micros(F.lag(t).over(ordered))
    d = written.select(
        "*",
        F.when(gap.isNull() | (gap > ttl_us), t).alias("_starts"),
        F.max(t).over(by_key).alias("_last"),
    )
    d = d.filter(F.unix_micros("_last") >= F.unix_micros(at) - ttl_us)
    d = d.withColumn("_run_start", F.max("_starts").over(by_key))
    return d.filter(t >= F.col("_run_start")).drop("_starts", "_last", "_run_start")


def live_events(ev: DataFrame, as_of, ttl="1 hour") -> DataFrame:
    """The events of all windows that are live at ``as_of``.

    A window is live if a batch of the last ``ttl`` wrote to it, so the live
    ones are found from the newest arrivals alone, and nothing is counted or
    sketched for the others.
    """
    at, end = instant(as_of), minute_end(minute_batch_id("received_at"))
    arrived = F.col("received_at") < at
    recent = F.col("received_at") >= F.timestamp_micros(F.unix_micros(at) - duration_micros(ttl) - MICROS_PER_MINUTE)
    fresh = windowed(ev.filter(arrived & recent)).filter(F.unix_micros(end) >= F.unix_micros(at) - duration_micros(ttl))
    live = fresh.select(F.col("window_start").alias("live_window")).distinct()
    events = windowed(ev.filter(arrived))
    return events.join(live, events["window_start"] == live["live_window"], "left_semi")


def window_expiry(type_deltas: DataFrame, as_of, ttl="1 hour") -> DataFrame:
    """Visible (event_type, window_start) counters: ``event_type,
    window_start, n``."""
    run = last_run(type_deltas, ["event_type", "window_start"], as_of, ttl)
    return run.groupBy("event_type", "window_start").agg(F.sum("n").cast("long").alias("n"))


def live_error_rate(error_deltas: DataFrame, as_of, ttl="1 hour") -> DataFrame:
    """Live windows with totals over their last run: ``window_start, total,
    errors, rate``."""
    run = last_run(error_deltas, ["window_start"], as_of, ttl)
    agg = run.groupBy("window_start").agg(
        F.sum("total").cast("long").alias("total"), F.sum("errors").cast("long").alias("errors")
    )
    return agg.withColumn("rate", error_rate("errors", "total"))


def live_unique_users(sketch_deltas: DataFrame, as_of, ttl="1 hour") -> DataFrame:
    """Live windows with distinct users over their last run, merged from the
    per-batch sketches: ``window_start, unique_users``."""
    run = last_run(sketch_deltas, ["window_start"], as_of, ttl)
    return run.groupBy("window_start").agg(
        F.hll_sketch_estimate(F.hll_union_agg("users_sketch")).alias("unique_users")
    )


def live_throughput(type_deltas: DataFrame, as_of, ttl="1 hour") -> DataFrame:
    """Per window with a visible counter: map of visible types and total."""
    return fold_type_counts(window_expiry(type_deltas, as_of, ttl))


def live_parts(basis: DataFrame, as_of, ttl="1 hour") -> tuple[DataFrame, DataFrame, DataFrame]:
    """Error rates, distinct users and throughput of the live windows, from
    ``window_basis`` rows."""
    types = B.basis_type_deltas(basis)
    return (
        live_error_rate(B.window_error_deltas(types), as_of, ttl),
        live_unique_users(B.basis_user_sketches(basis), as_of, ttl),
        live_throughput(types, as_of, ttl),
    )


def live_error_total(live_errors: DataFrame) -> DataFrame:
    """One row: errors summed over the live windows (0 when none)."""
    return live_errors.agg(F.coalesce(F.sum("errors"), F.lit(0)).cast("long").alias("total_errors"))


def latest_window(live_errors: DataFrame, live_users: DataFrame) -> DataFrame:
    """One row: rate and distinct users of the newest live window (by
    window_start, even if unfinished), 0 when none is live."""
    rate = live_errors.agg(F.max_by("rate", "window_start").alias("latest_error_rate"))
    users = live_users.agg(F.max_by("unique_users", "window_start").alias("latest_unique_users"))
    return combine_rows([rate, users]).select(
        F.coalesce("latest_error_rate", F.lit(0.0)).alias("latest_error_rate"),
        F.coalesce("latest_unique_users", F.lit(0)).cast("long").alias("latest_unique_users"),
    )


def combine_rows(parts: list[DataFrame]) -> DataFrame:
    """Merge one-row frames with disjoint columns into one row, without a
    join: union them (missing columns null) and take each column's only
    non-null value."""
    merged = parts[0]
    for p in parts[1:]:
        merged = merged.unionByName(p, allowMissingColumns=True)
    cols = []
    for p in parts:
        cols.extend(p.columns)
    return merged.agg(*[F.first(c, ignorenulls=True).alias(c) for c in cols])
