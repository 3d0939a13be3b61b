"""Compaction of the counting stream's tables.

The stream compacts them itself every so many batches, or ``compact`` is run
between its runs.  All finished batches become one, in the tables of a new
generation; one commit row then makes readers and later batches go on there
(see ``generations``).  Until then they see the tables as they were, so nobody
meets a mix.  A copy of a record from before the compaction still counts once.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.operators import batches as B
from clickpulse.operators.visits import merged_parts
from clickpulse.sources import archive as archive_io
from clickpulse.sources import deltas as delta_io
from clickpulse.streaming import generations, tables

#: How rows of finished batches become one: their keys, and the column that is merged.
FOLDS = {
    "rollup_deltas": (B.DELTA_KEYS, F.sum, "n"),
    "window_deltas": (("window_start", "event_type"), F.sum, "n"),
    "window_sketches": (("window_start",), F.hll_union_agg, "users_sketch"),
    "positions": (tables.POSITION_KEYS, F.bitmap_or_agg, "offsets"),
}

#: Tables of which only the newest finished batch is needed.
LATEST = ("batches", "live", "snapshots")


def folded(rows: DataFrame, name: str, finished: int) -> DataFrame:
    """``rows`` with those of the batches up to ``finished`` made one batch."""
    batch, last = F.col("batch_id"), F.lit(finished).cast("long").alias("batch_id")
    if name in LATEST:
        return rows.filter(batch >= finished)
    old, new = rows.filter(batch <= finished), rows.filter(batch > finished)
    if name in FOLDS:
        keys, merge, column = FOLDS[name]
        old = old.groupBy(*keys).agg(merge(column).alias(column))
    if name == "visits":
        old = merged_parts(old)
    return old.withColumn("batch_id", last).unionByName(new)


def compact(spark: SparkSession, root: str, upto: int | None = None) -> int | None:
    """Fold every batch up to ``upto``, or all but the newest, which a
    restarted stream may run again.

    Returns the last batch folded, or None if there was nothing new to fold.
    """
    root, now = root.rstrip("/"), generations.current(spark, root)
    started = now.read(spark, "batches", tables.BATCHES).select("batch_id").orderBy(F.desc("batch_id"))
    found = started.filter(F.col("batch_id") <= upto).take(1) if upto is not None else started.take(2)[1:]
    if not found or found[0][0] <= now.finished:
        return None
    finished, number = found[0][0], now.number + 1
    later = generations.Generation(number, f"{root}/generations/{number}-{uuid.uuid4().hex[:12]}", finished)
    for name, schema in tables.KEPT.items():
        rows = folded(now.read(spark, name, schema), name, finished)
        if name == "positions":
            # Ranges lie together, so that batches read only those they touch.
            rows = rows.repartitionByRange("offset_range").sortWithinPartitions("offset_range")
        delta_io.write_batches(rows, f"{later.folder}/{name}", cluster=name != "positions")
    # Snapshots and archived events of finished batches are written once more and stay.
    old = now.read(spark, "snapshots", tables.SNAPSHOTS).filter(F.col("batch_id") <= finished)
    delta_io.write_batches(old.withColumn("generation", F.lit(number)), f"{root}/snapshots", "generation", cluster=True)
    archived = archive_io.read_parts(spark, f"{now.folder}/archive", "batch_id")
    done = archived.filter(F.col("batch_id") <= finished).withColumn("generation", F.lit(number))
    archive_io.write_archive(done, f"{root}/archive", "generation")
    archive_io.write_archive(archived.filter(F.col("batch_id") > finished), f"{later.folder}/archive", "batch_id")
    generations.commit(spark, root, later)
    return finished
