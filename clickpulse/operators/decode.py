"""Decoding subscribed topic records into events, with quarantine.

One validation pass yields both outputs: valid records become flat event
rows with a parsed event time, invalid ones keep their raw bytes and a
reason.  Every subscribed record lands in exactly one of the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.functions.events import EVENT_FIELDS, check_event_bytes
from clickpulse.functions.timeparse import event_time

POSITION = ("topic", "topic_partition", "record_offset")


def topic_filter(prefix: str = "events"):
    """Topics named by ``prefix`` taken literally, a dot, then anything.

    A prefix test rather than a pattern, so Parquet can skip row groups by
    the topic column's statistics."""
    return F.col("topic").startswith(prefix + ".")


def subscribe_topics(records: DataFrame, prefix: str = "events") -> DataFrame:
    """Records of the subscribed topics, copies included."""
    return records.filter(topic_filter(prefix))


def checked_records(records: DataFrame) -> DataFrame:
    """Records with ``is_valid``, ``reason`` and the decoded event fields."""
    return check_event_bytes(records, "value")


def accepted(checked: DataFrame, keep=POSITION) -> DataFrame:
    """Valid records as event rows: ``keep`` columns, the eight fields, ``ts``."""
    return checked.filter("is_valid").select(*keep, *EVENT_FIELDS, event_time("timestamp").alias("ts"))


def rejected(checked: DataFrame, keep=POSITION) -> DataFrame:
    """Invalid records: ``keep`` columns, the raw ``value`` and ``reason``."""
    return checked.filter(~F.col("is_valid")).select(*keep, "value", "reason")


def decode_messages(records: DataFrame, prefix: str = "events") -> DataFrame:
    return accepted(checked_records(subscribe_topics(records, prefix)))


def reject_messages(records: DataFrame, prefix: str = "events") -> DataFrame:
    return rejected(checked_records(subscribe_topics(records, prefix)))


def topic_intake_counts(records: DataFrame, prefix: str = "events") -> DataFrame:
    """Per subscribed topic: valid and rejected record counts."""
    checked = checked_records(subscribe_topics(records, prefix).select("topic", "value"))
    return checked.groupBy("topic").agg(
        F.count_if("is_valid").cast("long").alias("accepted"),
        F.count_if(~F.col("is_valid")).cast("long").alias("rejected"),
    )
