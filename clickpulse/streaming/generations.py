"""Where the counting stream keeps the tables that it reads again.

They lie in the folder of one generation.  A compaction writes those tables
anew, with all finished batches folded into one, into the folder of the next
generation and then commits it; batches go on there.  So neither a batch nor a
report ever lists more than the folders of one generation, however old the
stream is.  Folders of earlier generations are not read any more and may be
deleted whole.

The commit log is kept in parts of ``COMMITS`` commits, of which only the last
is read.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from clickpulse.sources.deltas import read_if_present

COMMITS = 50
COMMIT_SCHEMA = "number int, folder string, finished long"


class Generation(NamedTuple):
    """``finished`` is the last batch that was folded, or -1."""

    number: int
    folder: str
    finished: int

    def read(self, spark: SparkSession, table: str, schema: str) -> DataFrame:
        """A table of this generation, empty as long as no batch wrote it."""
        return read_if_present(spark, f"{self.folder}/{table}", schema)


def _part(root: str, number: int) -> str:
    return f"{root.rstrip('/')}/commits/{number // COMMITS}"


def current(spark: SparkSession, root: str) -> Generation:
    """The generation that batches write to and reports read."""
    newest, part = Generation(0, f"{root.rstrip('/')}/generations/0", -1), 0
    while found := read_if_present(spark, _part(root, part), COMMIT_SCHEMA).orderBy("number", ascending=False).take(1):
        newest, part = Generation(*found[0]), part + COMMITS
    return newest


def commit(spark: SparkSession, root: str, generation: Generation) -> None:
    row = spark.createDataFrame([tuple(generation)], COMMIT_SCHEMA)
    row.coalesce(1).write.mode("append").parquet(_part(root, generation.number - 1))
