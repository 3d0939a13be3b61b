"""Readers for the landed clickstream tables.

Every reader returns a lazy DataFrame over Parquet, so Catalyst prunes
columns and pushes filters into the scan.  ``root`` is the folder holding
the tables (local path, HDFS or object-store URI).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickpulse.functions.timeparse import event_time

EVENT_FEED = "event_feed"
WIRE_MESSAGES = "wire_messages"
INGEST_REQUESTS = "ingest_requests"
SNAPSHOT_WRITES = "snapshot_writes"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def event_feed(spark: SparkSession, root: str) -> DataFrame:
    """Decoded events as landed from the topics: the eight event fields plus
    ``topic`` and broker time ``received_at``."""
    return read_table(spark, root, EVENT_FEED)


def wire_messages(spark: SparkSession, root: str) -> DataFrame:
    """Raw topic records: topic, partition, offset, broker time, bytes."""
    return read_table(spark, root, WIRE_MESSAGES)


def ingest_requests(spark: SparkSession, root: str) -> DataFrame:
    """HTTP requests to the ingest routes: id, arrival time, route, body."""
    return read_table(spark, root, INGEST_REQUESTS)


def snapshot_writes(spark: SparkSession, root: str) -> DataFrame:
    """Metric snapshots as written by the counting stream."""
    return read_table(spark, root, SNAPSHOT_WRITES)


def with_event_time(ev: DataFrame, text_col: str = "timestamp") -> DataFrame:
    """Add ``ts``, the parsed event time (null for unparsable text)."""
    return ev.withColumn("ts", event_time(text_col))
