"""The event table analysts work on.

The feed keeps every row as it landed: retries and redelivered records, odd
spellings, times as text.  ``clean_events`` gives one row per event with one
spelling per value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpulse.functions.events import EVENT_FIELDS
from clickpulse.functions.timeparse import event_time


def sent_once(ev: DataFrame) -> DataFrame:
    """One row per event: rows equal in all eight event fields are copies of it,
    however far apart they arrived.  Adds ``copies`` and keeps the earliest
    ``received_at``.  A hot user's rows spread by their other fields."""
    return ev.groupBy(*EVENT_FIELDS).agg(F.min("received_at").alias("received_at"), F.count(F.lit(1)).alias("copies"))


def composed(text: Column) -> Column:
    """``text`` in Unicode form NFC.

    Spark SQL has no function for it, so this calls the Unicode library that
    Spark ships for its collations; plain ASCII text skips the call."""
    nfc = F.reflect(F.lit("com.ibm.icu.text.Normalizer"), F.lit("compose"), text, F.lit(False))
    return F.when(text.rlike(r"[^\x00-\x7F]"), nfc).otherwise(text)


def plain_name(text) -> Column:
    """A type or device in lower case, without spaces at either end."""
    return F.lower(F.trim(text))


def page_path(url) -> Column:
    """A page without query, fragment, outer spaces and closing slashes, in
    lower case and form NFC.  The first character stays, so '/' is a page."""
    path = F.trim(F.substring_index(F.substring_index(url, "?", 1), "#", 1))
    path = F.concat(F.substring(path, 1, 1), F.rtrim(F.substr(path, F.lit(2)), F.lit("/")))
    return composed(F.lower(path))


def clean_events(ev: DataFrame) -> DataFrame:
    """Events once each, with parsed time and one spelling per value.

    Null stays null and '' stays ''.  Text that is no time gives a null ``ts``
    and keeps its row.  Events that become equal only by cleaning stay apart."""
    return sent_once(ev).select(
        "user_id",
        plain_name("event_type").alias("event_type"),
        event_time("timestamp").alias("ts"),
        "session_id",
        page_path("page_url").alias("page_url"),
        plain_name("device").alias("device"),
        "ip_address",
        "metadata",
        "received_at",
        "copies",
    )
