"""Event-time window aggregations.

Windows are tumbling, epoch-aligned and half-open in UTC (``size`` defaults
to one minute).  Events whose time text does not parse have a null ``ts``
and belong to no window; they still count in all-time totals.  Late events
of any age count in their own window: there is no watermark in batch form,
and the stream keeps per-batch deltas instead (see ``batches``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.functions.rounding import round_half_even, round_half_up
from clickpulse.functions.timeparse import (
    MICROS_PER_MINUTE,
    duration_micros,
    event_time,
    utc_date,
    window_start,
)
from clickpulse.operators.ordering import running_sum

HLL_LG_K = 14


def users_sketch(user_id="user_id", lg_k: int = HLL_LG_K):
    """HLL sketch of distinct user ids.

    The sketch library skips empty strings, but '' is a real user id here,
    so every id is sketched with a fixed one-character prefix: distinct ids
    stay distinct and none is empty.
    """
    uid = F.col(user_id) if isinstance(user_id, str) else user_id
    return F.hll_sketch_agg(F.concat(F.lit("u"), uid), lg_k)


def _with_ts(ev: DataFrame) -> DataFrame:
    return ev if "ts" in ev.columns else ev.withColumn("ts", event_time("timestamp"))


def windowed(ev: DataFrame, size="1 minute") -> DataFrame:
    """Events with a parsed time, labelled with ``window_start``; null-ts rows
    are dropped."""
    ev = _with_ts(ev)
    return ev.filter(F.col("ts").isNotNull()).withColumn("window_start", window_start("ts", size))


def error_rate(errors, total):
    """errors / total to 4 places (exact-binary half-even); 0.0 without errors."""
    errors = F.col(errors) if isinstance(errors, str) else errors
    total = F.col(total) if isinstance(total, str) else total
    return F.when(errors > 0, round_half_even(errors / total, 4)).otherwise(F.lit(0.0))


def parse_event_time(ev: DataFrame) -> DataFrame:
    """Each distinct timestamp text with its parsed instant (null if none)."""
    return ev.select("timestamp").distinct().withColumn("ts", event_time("timestamp"))


def window_key(ev: DataFrame, size="1 minute") -> DataFrame:
    """Each distinct parsable timestamp text with its window start."""
    texts = ev.select("timestamp").distinct().withColumn("ts", event_time("timestamp"))
    return texts.filter(F.col("ts").isNotNull()).select("timestamp", window_start("ts", size).alias("window_start"))


def window_type_counts(ev: DataFrame, size="1 minute") -> DataFrame:
    """Events per window and exact event type: ``window_start, event_type, n``."""
    return windowed(ev, size).groupBy("window_start", "event_type").agg(F.count(F.lit(1)).alias("n"))


def error_rate_timeline(ev: DataFrame, size="1 minute") -> DataFrame:
    """Per window: ``window_start, total, errors, rate``; an error is
    event_type exactly 'error'."""
    agg = windowed(ev, size).groupBy("window_start").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("event_type") == "error").cast("long").alias("errors"),
    )
    return agg.withColumn("rate", error_rate("errors", "total"))


def unique_users_timeline(ev: DataFrame, size="1 minute", lg_k: int = HLL_LG_K) -> DataFrame:
    """Approximate distinct users per window from a mergeable HLL sketch
    (built map-side, merged on reduce)."""
    return (
        windowed(ev, size)
        .groupBy("window_start")
        .agg(F.hll_sketch_estimate(users_sketch("user_id", lg_k)).alias("unique_users"))
    )


def fold_type_counts(counts: DataFrame, keys=("window_start",)) -> DataFrame:
    """Fold ``keys..., event_type, n`` rows into ``keys..., by_type, total``.

    The map per key holds one entry per event type present (a small, bounded
    set), sorted by type.
    """
    return counts.groupBy(*keys).agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("event_type", "n")))).alias("by_type"),
        F.sum("n").cast("long").alias("total"),
    )


def throughput_timeline(ev: DataFrame, size="1 minute") -> DataFrame:
    """Per window: a map of events per type and the window total."""
    return fold_type_counts(window_type_counts(ev, size))


def error_severity(timeline: DataFrame, threshold: float = 0.05) -> DataFrame:
    """Dashboard colour of each window's (already rounded) rate: 'danger'
    above ``threshold``, 'warning' above 0, else 'success'; with the rate in
    percent to one place, exact ties upward."""
    sev = (
        F.when(F.col("rate") > threshold, F.lit("danger"))
        .when(F.col("rate") > 0, F.lit("warning"))
        .otherwise(F.lit("success"))
    )
    return timeline.select(
        "window_start", "rate", sev.alias("severity"), round_half_up(F.col("rate") * 100.0, 1).alias("rate_pct")
    )


def error_incidents(timeline: DataFrame, threshold: float = 0.05) -> DataFrame:
    """Runs of consecutive one-minute windows whose rate is above ``threshold``.

    Within a run the minute and the window's place among all dangerous windows
    grow in step, so their difference names the run.
    """
    minute = F.floor(F.unix_micros("window_start") / MICROS_PER_MINUTE)
    danger = timeline.filter(F.col("rate") > threshold).withColumn("minute", minute).withColumn("one", F.lit(1))
    placed = running_sum(danger, "minute", ["one"], ["place"])
    return placed.groupBy((F.col("minute") - F.col("place")).alias("run")).agg(
        F.min("window_start").alias("started_at"),
        (F.max("window_start") + F.expr("interval 1 minute")).alias("ended_at"),
        F.count(F.lit(1)).alias("windows"),
        F.sum("total").alias("total"),
        F.sum("errors").alias("errors"),
        F.max("rate").alias("peak_rate"),
    ).drop("run")


def late_events(ev: DataFrame, size="1 minute") -> DataFrame:
    """Windows that received rows after they ended (broker minute at or after
    the window end), with totals and rate over all their rows."""
    size_us = duration_micros(size)
    w = windowed(ev, size)
    arrival_minute = F.unix_micros("received_at") - F.pmod(F.unix_micros("received_at"), F.lit(MICROS_PER_MINUTE))
    is_late = arrival_minute >= F.unix_micros("window_start") + size_us
    agg = w.groupBy("window_start").agg(
        F.count_if(is_late).cast("long").alias("late_rows"),
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("event_type") == "error").cast("long").alias("errors"),
    )
    return agg.filter(F.col("late_rows") > 0).withColumn("rate", error_rate("errors", "total"))


def daily_active_users(ev: DataFrame) -> DataFrame:
    """Per UTC event date: exact distinct users and events."""
    ev = _with_ts(ev).filter(F.col("ts").isNotNull())
    return ev.groupBy(utc_date("ts").alias("date")).agg(
        F.count_distinct("user_id").alias("users"), F.count(F.lit(1)).alias("events")
    )


# Arrival-delay buckets: name and lower bound in seconds (upper bound is the
# next bucket's lower bound).
LATENESS_BUCKETS = (("on_time", 0), ("minutes", 60), ("hours", 3600), ("days", 86400))


def arrival_lateness(ev: DataFrame) -> DataFrame:
    """Events per broker-arrival delay bucket, with the largest delay seen in
    whole seconds (truncated toward zero)."""
    ev = _with_ts(ev).filter(F.col("ts").isNotNull())
    delay = F.unix_micros("received_at") - F.unix_micros("ts")
    bucket = F.when(delay < 0, F.lit("ahead"))
    for (name, low), nxt in zip(LATENESS_BUCKETS, LATENESS_BUCKETS[1:] + ((None, None),)):
        cond = delay < nxt[1] * 1_000_000 if nxt[0] else F.lit(True)
        bucket = bucket.when(cond, F.lit(name))
    return (
        ev.select(bucket.alias("bucket"), delay.alias("_delay_us"))
        .groupBy("bucket")
        .agg(F.count(F.lit(1)).alias("n"), F.max("_delay_us").alias("_max_us"))
        .select("bucket", "n", F.expr("_max_us div 1000000").alias("max_delay_seconds"))
    )
