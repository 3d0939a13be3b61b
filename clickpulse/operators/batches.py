"""Micro-batch views of the event feed.

A landed record belongs to the one-minute batch of its broker time:
``batch_id`` is the epoch minute of ``received_at`` and ``processed_at`` the
start of the next minute.  Per-batch deltas are what the counting stream
persists; summing them over batches gives the all-time breakdowns, and
re-aggregating them by window handles late data of any age without a
watermark.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.functions.timeparse import instant, minute_batch_id, minute_end
from clickpulse.operators import rollups
from clickpulse.operators.ordering import running_sum
from clickpulse.operators.windows import HLL_LG_K, users_sketch, windowed
from clickpulse.sources import versions

DELTA_KEYS = ("grouping",) + rollups.DIMENSIONS


def with_batch(ev: DataFrame, time_col: str = "received_at") -> DataFrame:
    """Add ``batch_id`` and ``processed_at`` from broker time."""
    return ev.withColumn("batch_id", minute_batch_id(time_col)).withColumn("processed_at", minute_end("batch_id"))


def batch_event_counts(ev: DataFrame) -> DataFrame:
    """Per batch: events, errors and exact distinct users."""
    return (
        with_batch(ev)
        .groupBy("batch_id", "processed_at")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count_if(F.col("event_type") == "error").cast("long").alias("errors"),
            F.count_distinct("user_id").alias("users"),
        )
    )


def first_seen_batches(ev: DataFrame) -> DataFrame:
    """``user_id, batch_id`` of each user's earliest broker time."""
    return with_batch(ev).groupBy("user_id").agg(F.min("batch_id").alias("batch_id"))


def new_users_per_batch(ev: DataFrame) -> DataFrame:
    """Per batch with rows: users new in it and the running distinct total."""
    batches = with_batch(ev).select("batch_id").distinct()
    new = first_seen_batches(ev).groupBy("batch_id").agg(F.count(F.lit(1)).alias("new_users"))
    per_batch = batches.join(new, "batch_id", "left").select("batch_id", F.coalesce("new_users", F.lit(0)).alias("new_users"))
    return running_sum(per_batch, "batch_id", ["new_users"], ["total_users"]).select(
        "batch_id", F.col("new_users").cast("long"), "total_users"
    )


def _deltas_by(ev: DataFrame, key: str, groupings) -> DataFrame:
    """Per-batch counts of ``groupings``, which all have the column ``key``.

    Events are shuffled once, to the others of their batch and key, and counted
    there for every grouping: ranges of batches, so that a day's counts lie
    together, and a batch of many events is split between keys."""
    others = [c for c in rollups.DIMENSIONS if c != key]

    def counted(grouping):
        values = [(F.col(c) if c in grouping else F.lit(None).cast("string")).alias(c) for c in others]
        row = F.struct(F.lit(rollups.grouping_name(grouping)).alias("grouping"), *values)
        return F.when(F.concat(*grouping).isNotNull(), row)

    near = with_batch(rollups.drop_null_dims(ev, [key])).repartitionByRange(_partitions(ev), "batch_id", key)
    rows = near.select("batch_id", key, F.explode(F.array(*map(counted, groupings))).alias("row")).filter("row is not null")
    counts = rows.select("batch_id", key, "row.*").groupBy("batch_id", key, "grouping", *others).agg(F.count(F.lit(1)).alias("n"))
    return counts.select("batch_id", *DELTA_KEYS, "n")


def _partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def rollup_deltas(ev: DataFrame) -> DataFrame:
    """Per-batch counts of the ten breakdowns:
    ``batch_id, grouping, event_type, user_id, page_url, device, n``.

    Rows lie in ranges of batches, so they can be written by day as they are."""
    by_user = [g for g in rollups.GROUPINGS if "user_id" in g]
    by_page = [g for g in rollups.GROUPINGS if "page_url" in g and g not in by_user]
    # A batch has few types and devices, so these are counted before the shuffle.
    few = [g for g in rollups.GROUPINGS if g not in by_user + by_page]
    rest = rollups.fused_rollup(with_batch(ev), extra_keys=["batch_id"], groupings=few).repartitionByRange("batch_id")
    return _deltas_by(ev, "user_id", by_user).union(_deltas_by(ev, "page_url", by_page)).union(rest)


def merge_deltas(deltas: DataFrame) -> DataFrame:
    """Sum per-batch deltas into all-time breakdowns (rows keep their
    grouping; ``batch_id`` may be null for a compacted base)."""
    return deltas.groupBy(*DELTA_KEYS).agg(F.sum("n").cast("long").alias("n"))


def running_totals(deltas: DataFrame, upto) -> DataFrame:
    """All-time breakdowns from the batches processed by ``upto``."""
    upto = instant(upto)
    processed = minute_end("batch_id")
    return merge_deltas(deltas.filter(F.col("batch_id").isNull() | (processed <= upto)))


def compact_deltas(deltas: DataFrame, cutoff) -> DataFrame:
    """Fold deltas of batches starting before ``cutoff`` into base rows with a
    null ``batch_id``; later batches stay as they are.  Totals are unchanged."""
    cutoff = instant(cutoff)
    start = F.timestamp_seconds(F.col("batch_id") * 60)
    old = deltas.filter(F.col("batch_id").isNull() | (start < cutoff))
    keep = deltas.filter(F.col("batch_id").isNotNull() & (start >= cutoff))
    base = merge_deltas(old).select(F.lit(None).cast("long").alias("batch_id"), *DELTA_KEYS, "n")
    return base.unionByName(keep.select("batch_id", *DELTA_KEYS, "n"))


#: The part of a versioned table that holds the base rows.
BASE = -1


def batch_day() -> Column:
    """The day a batch starts on, counted from 1970."""
    return F.floor(F.col("batch_id") / 1440)


def compact_table(spark: SparkSession, table: str, schema, cutoff) -> None:
    """``compact_deltas`` on the versioned ``table``, kept by ``batch_day``.

    Days after the cutoff keep their folders; only the day it falls on is
    split."""
    version, parts = versions.current(spark, table)
    day = spark.range(1).select(F.floor(F.unix_seconds(instant(cutoff)) / 86_400)).first()[0]
    kept = {d: folder for d, folder in parts.items() if d > day}
    touched = [folder for d, folder in parts.items() if d <= day]
    rows = compact_deltas(versions.read_parts(spark, touched, schema), cutoff)
    new = versions.write_parts(rows.withColumn("day", F.coalesce(batch_day(), F.lit(BASE))), table, "day", placed=True)
    versions.commit(spark, table, version + 1, kept | new)


def window_deltas(ev: DataFrame, size="1 minute") -> DataFrame:
    """Per batch, window and exact type: ``batch_id, processed_at,
    window_start, event_type, n``."""
    return (
        with_batch(windowed(ev, size))
        .groupBy("batch_id", "processed_at", "window_start", "event_type")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def window_user_sketches(ev: DataFrame, size="1 minute", lg_k: int = HLL_LG_K) -> DataFrame:
    """Per batch and window, an HLL sketch of the users seen:
    ``batch_id, processed_at, window_start, users_sketch``."""
    return (
        with_batch(windowed(ev, size))
        .groupBy("batch_id", "processed_at", "window_start")
        .agg(users_sketch("user_id", lg_k).alias("users_sketch"))
    )


def window_error_deltas(type_deltas: DataFrame) -> DataFrame:
    """Fold per-type window deltas into ``batch_id, processed_at,
    window_start, total, errors``."""
    return type_deltas.groupBy("batch_id", "processed_at", "window_start").agg(
        F.sum("n").cast("long").alias("total"),
        F.sum(F.when(F.col("event_type") == "error", F.col("n")).otherwise(0)).cast("long").alias("errors"),
    )


def window_basis(ev: DataFrame, size="1 minute", lg_k: int = HLL_LG_K) -> DataFrame:
    """Per batch, window and exact type: the count and a sketch of the users,
    from one scan.  Type deltas, error deltas and per-window user sketches
    all follow from it (``basis_*``), so the live reports need one pass."""
    return (
        with_batch(windowed(ev, size))
        .groupBy("batch_id", "processed_at", "window_start", "event_type")
        .agg(F.count(F.lit(1)).alias("n"), users_sketch("user_id", lg_k).alias("users_sketch"))
    )


def basis_type_deltas(basis: DataFrame) -> DataFrame:
    return basis.select("batch_id", "processed_at", "window_start", "event_type", "n")


def basis_user_sketches(basis: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    return basis.groupBy("batch_id", "processed_at", "window_start").agg(
        F.hll_union_agg("users_sketch", True).alias("users_sketch")
    )


#: Offsets in a part where records and ranges of read offsets meet.  Every record
#: is compared with the ranges in its part, so a part of short ranges stays small.
READ_SPAN = 100


def ranges_by_part(offsets: DataFrame, span: int = READ_SPAN) -> DataFrame:
    """Distinct ranges of read offsets, one row for each ``part`` of ``span``
    offsets that they touch; ranges that hold none are left out."""
    ends = [F.floor(F.col(c) / span) for c in ("first_offset", "last_offset")]
    return offsets.distinct().filter("first_offset <= last_offset").withColumn("part", F.explode(F.sequence(*ends)))


def batch_lag(records: DataFrame, offsets: DataFrame, span: int = READ_SPAN) -> DataFrame:
    """Per micro-batch, how long its records had waited when it began.

    ``offsets`` gives the range of record offsets each batch read from each
    topic partition.  Ranges are cut at multiples of ``span`` offsets, so that
    records and ranges meet by equality and no topic partition is one task.
    """
    position = ["topic", "topic_partition", "record_offset"]
    arrived = records.select(*position, "received_at").dropDuplicates(position)
    arrived = arrived.withColumn("part", F.floor(F.col("record_offset") / span))
    read = arrived.join(ranges_by_part(offsets, span), ["topic", "topic_partition", "part"]).filter(
        F.col("record_offset").between(F.col("first_offset"), F.col("last_offset"))
    )
    lag = F.unix_micros("processed_at") - F.unix_micros("received_at")
    lags = read.select("batch_id", lag.alias("lag")).groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("records"), F.min("lag").alias("low"), F.max("lag").alias("high"), F.avg("lag").alias("mean")
    )
    return lags.selectExpr(
        "batch_id", "records", "low div 1000 as min_lag_ms", "high div 1000 as max_lag_ms", "mean / 1000 as avg_lag_ms"
    )
