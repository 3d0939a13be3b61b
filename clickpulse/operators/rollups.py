"""All-time breakdowns of events.

Every count treats values as exact strings (case, spaces and Unicode form
kept) and counts every row: nothing is deduplicated.  A null page or device
drops a row only from the counts keyed on that field.

The ten breakdowns the counting job maintains are computed in one
``GROUPING SETS`` pass (``fused_rollup``): one scan, one shuffle, with
map-side partial aggregation, so a hot key (a monitoring user holding a
large share of rows) is pre-aggregated before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.functions.rounding import round_half_even

DIMENSIONS = ("event_type", "user_id", "page_url", "device")

# The ten breakdowns the counting job keeps, named by their columns.
GROUPINGS = (
    ("event_type",),
    ("user_id",),
    ("page_url",),
    ("device",),
    ("page_url", "event_type"),
    ("page_url", "device"),
    ("user_id", "event_type"),
    ("user_id", "device"),
    ("user_id", "page_url"),
    ("device", "event_type"),
)


def grouping_name(cols) -> str:
    return ",".join(cols)


def drop_null_dims(ev: DataFrame, cols=("page_url", "device")) -> DataFrame:
    """Keep rows whose listed columns are all non-null ('' is kept)."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return ev.filter(cond) if cols else ev


def _count_by(ev: DataFrame, keys, n: str = "n", non_null=()) -> DataFrame:
    return drop_null_dims(ev, non_null).groupBy(*keys).agg(F.count(F.lit(1)).alias(n))


def event_counts(ev: DataFrame) -> DataFrame:
    """Events per event type: ``event_type, n``."""
    return _count_by(ev, ["event_type"])


def user_counts(ev: DataFrame) -> DataFrame:
    """Events per user: ``user_id, total``."""
    return _count_by(ev, ["user_id"], "total")


def page_hits(ev: DataFrame) -> DataFrame:
    """Hits per page, any event carrying a page: ``page_url, hits``."""
    return _count_by(ev, ["page_url"], "hits", ["page_url"])


def device_counts(ev: DataFrame) -> DataFrame:
    """Events per device: ``device, n``."""
    return _count_by(ev, ["device"], "n", ["device"])


def page_event_counts(ev: DataFrame) -> DataFrame:
    return _count_by(ev, ["page_url", "event_type"], "n", ["page_url"])


def page_device_counts(ev: DataFrame) -> DataFrame:
    return _count_by(ev, ["page_url", "device"], "n", ["page_url", "device"])


def user_event_counts(ev: DataFrame) -> DataFrame:
    return _count_by(ev, ["user_id", "event_type"])


def user_device_counts(ev: DataFrame) -> DataFrame:
    return _count_by(ev, ["user_id", "device"], "n", ["device"])


def user_page_counts(ev: DataFrame) -> DataFrame:
    return _count_by(ev, ["user_id", "page_url"], "n", ["page_url"])


def device_event_counts(ev: DataFrame) -> DataFrame:
    return _count_by(ev, ["device", "event_type"], "n", ["device"])


def device_page_counts(ev: DataFrame) -> DataFrame:
    return _count_by(ev, ["device", "page_url"], "n", ["device", "page_url"])


SINGLE_GROUPINGS = GROUPINGS[:4]


def fused_rollup(ev: DataFrame, extra_keys=(), groupings=GROUPINGS) -> DataFrame:
    """The ten breakdowns in one long table.

    Columns: ``[extra_keys...], grouping, event_type, user_id, page_url,
    device, n``; dimension columns outside the grouping are null.  A row with
    a null in one of a grouping's columns is left out of that grouping.
    ``extra_keys`` (such as ``batch_id``) are added to every grouping set, so
    the same pass yields per-batch deltas.
    """
    extra = list(extra_keys)
    sets = [extra + list(g) for g in groupings]
    agg = ev.groupingSets(sets, *(extra + list(DIMENSIONS))).agg(
        F.count(F.lit(1)).alias("n"), *[F.grouping(c).alias(f"_g_{c}") for c in DIMENSIONS]
    )
    name = F.lit(None).cast("string")
    for g in groupings:
        cond = F.lit(True)
        for c in DIMENSIONS:
            cond = cond & (F.col(f"_g_{c}") == (0 if c in g else 1))
        name = F.when(cond, F.lit(grouping_name(g))).otherwise(name)
    keep = F.lit(True)
    for c in DIMENSIONS:
        keep = keep & ((F.col(f"_g_{c}") == 1) | F.col(c).isNotNull())
    return agg.filter(keep).select(*extra, name.alias("grouping"), *DIMENSIONS, "n")


def overview_totals(ev: DataFrame) -> DataFrame:
    """One row: all events, exact distinct users, exact distinct pages
    (non-null pages; '' counts).  All three are 0 on empty input.

    Catalyst plans the two distinct counts as one Expand plus a two-level
    aggregation keyed on the distinct value, so a hot user is pre-aggregated
    map-side like any other key.
    """
    return ev.agg(
        F.count(F.lit(1)).alias("total_events"),
        F.count_distinct("user_id").alias("total_unique_users"),
        F.count_distinct("page_url").alias("total_unique_pages"),
    )


def user_stats(ev: DataFrame) -> DataFrame:
    """One row: mean events per user (2 places, exact-binary half-even) and
    the busiest user's count; both 0 on empty input."""
    per_user = user_counts(ev)
    return per_user.agg(
        F.coalesce(round_half_even(F.try_divide(F.sum("total"), F.count(F.lit(1))), 2), F.lit(0.0)).alias(
            "avg_events_per_user"
        ),
        F.coalesce(F.max("total"), F.lit(0)).cast("long").alias("max_events_per_user"),
    )


def page_error_share(ev: DataFrame) -> DataFrame:
    """Per page: hits, errors (event_type exactly 'error') and their share."""
    return (
        ev.filter(F.col("page_url").isNotNull())
        .groupBy("page_url")
        .agg(
            F.count(F.lit(1)).alias("hits"),
            F.count_if(F.col("event_type") == "error").alias("errors"),
        )
        .withColumn("error_share", round_half_even(F.col("errors") / F.col("hits"), 4))
        .select("page_url", "hits", F.col("errors").cast("long"), "error_share")
    )
