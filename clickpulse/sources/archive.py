"""The event archive: decoded events as Parquet, partitioned by event type
and UTC event date, for later batch scans with partition pruning.

Partition directories cannot carry every string faithfully (an empty type
lands in the default partition and reads back as null), so each file also
keeps the exact ``event_type``; the reader returns that copy and uses the
directory value only for pruning.  Rows with a null date go to the
default partition of ``date`` and read back with a null date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickpulse.functions.events import EVENT_FIELDS
from clickpulse.functions.timeparse import event_time, utc_date
from clickpulse.sources.deltas import read_if_present

_EXACT_TYPE = "event_type_exact"

ARCHIVE_FILE_SCHEMA = T.StructType(
    [T.StructField(f, T.StringType()) for f in EVENT_FIELDS if f != "event_type"]
    + [
        T.StructField("ts", T.TimestampType()),
        T.StructField(_EXACT_TYPE, T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("date", T.DateType()),
    ]
)


def archive_rows(ev: DataFrame, *more: str) -> DataFrame:
    """Events in archive layout: the eight fields, ``ts``, ``more`` and ``date``."""
    ts = F.col("ts") if "ts" in ev.columns else event_time("timestamp")
    return ev.select(*EVENT_FIELDS, ts.alias("ts"), *more).withColumn("date", utc_date("ts"))


#: The columns an archive is partitioned by.
LAYOUT = ("event_type", "date")


def archive_files(ev: DataFrame, *more: str) -> DataFrame:
    """Events as archive files hold them, with the exact type beside the
    partition's."""
    return archive_rows(ev, *more).withColumn(_EXACT_TYPE, F.col("event_type"))


def write_archive(ev: DataFrame, path: str, part: str | None = None) -> None:
    """Append events to the archive at ``path``.

    With ``part``, a column of ``ev``, the rows become that part of the
    archive: its values get sub-partitions of their own, and writing a part
    again replaces its files instead of adding a copy.
    """
    rows = archive_files(ev, *([part] if part else []))
    # Rebalanced by partition so each (type, date) gets few, full files;
    # adaptive execution splits a type or day holding many rows.
    writer = rows.hint("rebalance", "event_type", "date").write
    if part is None:
        writer.mode("append").partitionBy("event_type", "date").parquet(path)
    else:
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("event_type", "date", part).parquet(path)


def _exact(files: DataFrame, *more: str) -> DataFrame:
    """Rows of archive files with the event type as it was sent."""
    return files.select(*[F.col(_EXACT_TYPE).alias(c) if c == "event_type" else F.col(c) for c in EVENT_FIELDS], "ts", "date", *more)


def read_archive(spark: SparkSession, path: str, event_types=None, dates=None) -> DataFrame:
    """Read the archive back with the exact types; ``event_types`` and
    ``dates`` (lists) prune partitions."""
    df = spark.read.option("basePath", path).schema(ARCHIVE_FILE_SCHEMA).parquet(path)
    if event_types is not None:
        names = list(event_types)
        # '' is stored in the default (null) partition.
        cond = F.col("event_type").isin([t for t in names if t != ""]) if any(t != "" for t in names) else F.lit(False)
        if "" in names:
            cond = cond | F.col("event_type").isNull()
        df = df.filter(cond)
    if dates is not None:
        df = df.filter(F.col("date").isin(list(dates)))
    return _exact(df)


def read_parts(spark: SparkSession, path: str, part: str) -> DataFrame:
    """Events of an archive written in parts, with their ``part``; none if
    nothing was archived."""
    schema = T.StructType([*ARCHIVE_FILE_SCHEMA, T.StructField(part, T.LongType())])
    return _exact(read_if_present(spark, path, schema), part)


def read_folders(spark: SparkSession, folders: list[str], base: str, *times: str) -> DataFrame:
    """Events in some ``folders`` of archives below ``base``, with the timestamp
    columns ``times`` that were written beside them."""
    schema = T.StructType([*ARCHIVE_FILE_SCHEMA, *[T.StructField(c, T.TimestampType()) for c in times]])
    files = spark.read.option("basePath", base).schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)
    return _exact(files, *times)


def archive_daily_type_counts(archived: DataFrame) -> DataFrame:
    """Events per exact event type and UTC event date (null date its own group)."""
    return archived.groupBy("event_type", "date").agg(F.count(F.lit(1)).alias("n"))
