"""A change of a versioned table writes only the parts it touches and commits
last, so readers never see a half-made one.  The deltas are made up."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from clickpulse.operators import batches as B
from clickpulse.operators import snapshots as S
from clickpulse.session import work_dir
from clickpulse.sources import deltas as delta_io
from clickpulse.sources import tables, versions

KEYS = ["grouping", "event_type", "user_id", "page_url", "device"]


def totals(deltas):
    return sorted(map(str, deltas.groupBy(*KEYS).agg(F.sum("n").alias("n")).collect()))


@pytest.mark.parametrize("cutoff", ["2026-03-09T00:00:00Z", "2026-03-09T13:30:00Z"])
def test_compaction_keeps_later_days_and_all_totals(spark, sf001, cutoff):
    table = work_dir(spark, "versions-test")
    deltas = B.rollup_deltas(tables.event_feed(spark, sf001)).cache()
    versions.commit(spark, table, 0, versions.write_parts(deltas.withColumn("day", B.batch_day()), table, "day"))
    _, before = versions.current(spark, table)
    B.compact_table(spark, table, deltas.schema, cutoff)
    version, after = versions.current(spark, table)
    cut = 20521  # 2026-03-09
    assert version == 1 and {d: f for d, f in after.items() if d > cut} == {d: f for d, f in before.items() if d > cut}
    assert set(after) == {B.BASE} | {d for d in before if d > cut or d == cut}
    current = versions.read_current(spark, table, deltas.schema)
    assert totals(current) == totals(deltas)
    expected = B.compact_deltas(deltas, cutoff)
    assert current.exceptAll(expected).count() == 0 and expected.exceptAll(current).count() == 0
    # Folders without a commit don't count.
    versions.write_parts(deltas.withColumn("day", B.batch_day()), table, "day")
    assert versions.current(spark, table) == (version, after)


def test_retention_rewrites_one_day(spark, sf001):
    store, table = S.snapshot_store(tables.snapshot_writes(spark, sf001)), work_dir(spark, "retention-test")
    versions.commit(spark, table, 0, versions.write_parts(store.withColumn("day", S.expiry_day()), table, "day"))
    _, before = versions.current(spark, table)
    S.drop_expired(spark, table, store.schema, "2026-03-12T09:00:00Z")
    _, after = versions.current(spark, table)
    assert set(after) <= {d for d in before if d >= 20524} and sum(before[d] != after[d] for d in after) <= 1
    kept = versions.read_current(spark, table, store.schema)
    assert kept.count() == S.snapshot_retention(store, "2026-03-12T09:00:00Z").count() > 0
    S.drop_expired(spark, table, store.schema, "2030-01-01T00:00:00Z")
    assert versions.read_current(spark, table, store.schema).count() == 0


def test_the_newest_attempt_of_a_batch_counts(spark):
    path = work_dir(spark, "packed-test")
    deltas = lambda rows: spark.createDataFrame(rows, "batch_id long, n long")
    first = deltas([(1, 10), (1, 11), (2, 20), (1500, 5)])
    delta_io.write_packed(first, path)
    read = lambda: sorted(map(tuple, delta_io.read_packed(spark, path, first.schema).collect()))
    assert read() == [(1, 10), (1, 11), (2, 20), (1500, 5)]
    delta_io.write_packed(deltas([(1, 10), (1, 11)]), path, attempt=1)
    assert read() == [(1, 10), (1, 11), (2, 20), (1500, 5)]
    delta_io.write_packed(deltas([(2, 7)]), path, attempt=2)
    assert read() == [(1, 10), (1, 11), (2, 7), (1500, 5)]


def test_placed_rows_are_written_where_they_lie(spark):
    table = work_dir(spark, "versions-placed")
    folders = versions.write_parts(spark.range(0, 30, 1, 3).withColumn("day", F.lit(7)), table, "day", placed=True)
    files = versions.read_parts(spark, folders.values(), "id long").groupBy(F.input_file_name()).count()
    assert sorted(r["count"] for r in files.collect()) == [10, 10, 10]


def test_deltas_are_counted_after_one_shuffle_by_batch(spark, sf001):
    plan = B.rollup_deltas(tables.event_feed(spark, sf001).drop("metadata"))._jdf.queryExecution().executedPlan().toString()
    # By user, by page, and the few counts of types and devices, which are counted first.
    assert plan.count("Exchange rangepartitioning(batch_id") == 3 and plan.count("Exchange hashpartitioning(") == 1
