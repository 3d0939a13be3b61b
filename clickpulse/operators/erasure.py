"""Erasing users from the event archive and from the stored counts.

Archive and counts are one versioned table (``sources.versions``): a part for
each day of arrival, partitioned by event type and date like any archive, and
one part with the counts.  An erasure writes only what it changes and then
commits archive and counts together, so readers see both before or after it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.functions.timeparse import instant
from clickpulse.operators import rollups
from clickpulse.operators.batches import DELTA_KEYS, merge_deltas
from clickpulse.sources import archive as archive_io
from clickpulse.sources import versions

#: The part that holds the counts; no day has this number.
COUNTS = -(2**62)
COUNTS_SCHEMA = f"{', '.join(f'{c} string' for c in DELTA_KEYS)}, n long"


def _write_days(events: DataFrame, table: str) -> dict[int, str]:
    day = F.floor(F.unix_seconds("received_at") / 86_400)
    return versions.write_parts(archive_io.archive_files(events, "received_at").withColumn("day", day), table, "day", archive_io.LAYOUT)


def _write_counts(counts: DataFrame, table: str) -> dict[int, str]:
    return versions.write_parts(counts.select(*DELTA_KEYS, "n").withColumn("part", F.lit(COUNTS)), table, "part", placed=True)


def create(events: DataFrame, table: str) -> None:
    """Archive ``events`` in a new ``table`` and count what was archived."""
    spark = events.sparkSession
    days = _write_days(events, table)
    versions.commit(spark, table, 0, days | _write_counts(rollups.fused_rollup(_events(spark, table, days)), table))


def _events(spark: SparkSession, table: str, days: dict[int, str]) -> DataFrame:
    return archive_io.read_folders(spark, list(days.values()), versions.data_folder(table), "received_at")


def archived(spark: SparkSession, table: str) -> DataFrame:
    """The events in the current version of the archive, with ``received_at``."""
    _, parts = versions.current(spark, table)
    return _events(spark, table, {day: folder for day, folder in parts.items() if day != COUNTS})


def counts(spark: SparkSession, table: str) -> DataFrame:
    """The stored counts that belong to the current version of the archive."""
    _, parts = versions.current(spark, table)
    return versions.read_parts(spark, [folder for part, folder in parts.items() if part == COUNTS], COUNTS_SCHEMA)


def erase_inactive(spark: SparkSession, table: str, cutoff) -> list[str]:
    """Erase every user without an event that arrived at or after ``cutoff``.

    They have no rows on later days, so those are only read for the users who
    came back.  The counts lose what the erased rows had added; nothing else is
    counted again.  Returns the folders that hold the erased rows: the new
    version no longer names them, and they are to be deleted once nobody reads
    the version before.  Without anyone to erase nothing is written.
    """
    version, parts = versions.current(spark, table)
    cut = spark.range(1).select(F.floor(F.unix_seconds(instant(cutoff)) / 86_400)).first()[0]
    recent = {day: folder for day, folder in parts.items() if day >= cut}
    older = {day: folder for day, folder in parts.items() if COUNTS < day <= cut}
    active = _events(spark, table, recent).filter(F.col("received_at") >= instant(cutoff)).select("user_id").distinct().checkpoint()
    day = F.floor(F.unix_seconds("received_at") / 86_400).alias("day")
    # Looked up once, for the days and for the counts; only what these need is kept.
    gone = _events(spark, table, older).join(active, "user_id", "left_anti").select(day, *rollups.DIMENSIONS).checkpoint()
    # One number per day.
    touched = {day for (day,) in gone.select("day").distinct().collect()}
    if not touched:
        return []
    changed = {day: folder for day, folder in older.items() if day in touched}
    kept = _write_days(_events(spark, table, changed).join(active, "user_id", "left_semi"), table)
    less = rollups.fused_rollup(gone).withColumn("n", -F.col("n"))
    left = merge_deltas(counts(spark, table).unionByName(less)).filter("n > 0")
    same = {day: folder for day, folder in parts.items() if day != COUNTS and day not in touched}
    versions.commit(spark, table, version + 1, same | kept | _write_counts(left, table))
    return [*changed.values(), parts[COUNTS]]
