"""Erased users leave the archive and the counts together; nothing else changes."""

from __future__ import annotations

from pyspark.sql import functions as F

from clickpulse.operators import erasure
from clickpulse.operators.rollups import fused_rollup
from clickpulse.session import work_dir
from clickpulse.sources import tables, versions

CUTOFF = "2026-03-09T13:30:00Z"


def rows(df):
    return sorted(map(str, df.collect()))


def test_only_inactive_users_are_erased(spark, sf001):
    feed, table = tables.event_feed(spark, sf001), work_dir(spark, "erasure-test")
    erasure.create(feed, table)
    before, (_, parts) = erasure.archived(spark, table), versions.current(spark, table)
    assert rows(before.select(*feed.drop("topic").columns)) == rows(feed.drop("topic"))
    active = {r.user_id for r in feed.filter(F.col("received_at") >= F.lit(CUTOFF).cast("timestamp")).collect()}
    assert 0 < len(active) < feed.select("user_id").distinct().count()
    kept = rows(before.filter(F.col("user_id").isin(list(active))))

    superseded = erasure.erase_inactive(spark, table, CUTOFF)
    version, after = versions.current(spark, table)
    assert rows(erasure.archived(spark, table)) == kept
    assert rows(erasure.counts(spark, table)) == rows(fused_rollup(erasure.archived(spark, table)))
    cut = 20521  # 2026-03-09
    assert {d: f for d, f in after.items() if d > cut} == {d: f for d, f in parts.items() if d > cut}
    assert set(superseded) == set(parts.values()) - set(after.values())

    assert erasure.erase_inactive(spark, table, CUTOFF) == [] and versions.current(spark, table) == (version, after)
    assert erasure.erase_inactive(spark, table, "2030-01-01T00:00:00Z")
    assert erasure.archived(spark, table).count() == erasure.counts(spark, table).count() == 0
    assert erasure.erase_inactive(spark, table, "2030-01-01T00:00:00Z") == []


def test_empty_archive(spark, sf001):
    table = work_dir(spark, "erasure-empty")
    erasure.create(tables.event_feed(spark, sf001).limit(0), table)
    assert erasure.erase_inactive(spark, table, CUTOFF) == [] and erasure.counts(spark, table).count() == 0


def test_counts_are_stored_without_another_shuffle(spark):
    table = work_dir(spark, "erasure-counts")
    rows = spark.range(0, 30, 1, 3).select(*[F.col("id").cast("string").alias(c) for c in erasure.DELTA_KEYS], F.lit(1).cast("long").alias("n"))
    folders = erasure._write_counts(rows, table)
    assert versions.read_parts(spark, folders.values(), erasure.COUNTS_SCHEMA).select(F.input_file_name()).distinct().count() == 3
