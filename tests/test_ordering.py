"""Distributed ranks and running sums equal a plain sort and cumulative sum,
also with many partitions and small blocks."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import functions as F

from clickpulse.operators.ordering import global_rank, running_sum
from clickpulse.sources import tables


def test_global_rank_over_many_partitions(spark, sf01):
    users = tables.event_feed(spark, sf01).select("user_id").distinct()
    ranked = global_rank(users, [F.asc("user_id")], partitions=64).collect()
    by_rank = sorted(ranked, key=lambda r: r["rank"])
    assert [r["rank"] for r in by_rank] == list(range(1, len(by_rank) + 1))
    assert [r.user_id for r in by_rank] == sorted(u.user_id for u in users.collect())


def test_running_sum_across_blocks(spark, sf01):
    per = tables.event_feed(spark, sf01).groupBy(F.floor(F.unix_seconds("received_at") / 60).alias("b")).count()
    out = running_sum(per, "b", ["count"], ["cum"], block=64).orderBy("b").collect()
    assert [r.cum for r in out] == list(accumulate(r["count"] for r in out))
