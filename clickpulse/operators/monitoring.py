"""Watching the service: what fails and how often, whether traffic is as
usual, and whether the counting stream read every record once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.functions.events import parse_json_text
from clickpulse.functions.timeparse import event_time, utc_date, window_start
from clickpulse.operators.batches import READ_SPAN, ranges_by_part
from clickpulse.operators.decode import subscribe_topics


def without_numbers(text: Column) -> Column:
    """``text`` with every run of digits as one '#'."""
    return F.regexp_replace(text, "[0-9]+", "#")


def error_groups(ev: DataFrame) -> DataFrame:
    """Error events grouped by cause: the code, the message and the first line of
    the stack, with numbers blanked so that one fault is one group.

    Metadata that is missing or no JSON object gives a group without a cause."""
    metadata, _ = parse_json_text("metadata")
    field = lambda name: F.try_variant_get("parsed", f"$.{name}", "variant")
    typed = lambda name, kind, to: F.when(F.schema_of_variant(field(name)) == kind, field(name).cast(to))
    causes = ev.filter("event_type = 'error'").withColumn("parsed", metadata).select(
        typed("code", "BIGINT", "long").alias("code"),
        without_numbers(typed("message", "STRING", "string")).alias("message"),
        without_numbers(F.trim(F.substring_index(typed("stack", "STRING", "string"), "\n", 1))).alias("origin"),
        "user_id",
        event_time("timestamp").alias("ts"),
    )
    # One row per cause and user first, so users are counted without a set.
    users = causes.groupBy("code", "message", "origin", "user_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("ts").alias("first_seen"), F.max("ts").alias("last_seen")
    )
    return users.groupBy("code", "message", "origin").agg(
        F.sum("n").alias("n"), F.count("user_id").alias("users"), F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen")
    )


def traffic_anomalies(ev: DataFrame, factor: float = 4) -> DataFrame:
    """Each event type's arrivals in every hour against the median of the same
    hour of day, marked where they differ by more than ``factor`` times the
    usual number's square root (taken as 1 below 1).

    Hours without arrivals count as 0, so a source that fell silent shows."""
    hour = window_start("received_at", "1 hour").alias("hour_start")
    counts = ev.groupBy("event_type", hour).agg(F.count(F.lit(1)).alias("n"))
    edge = lambda side: F.unix_date(utc_date(counts.agg(side("hour_start")).scalar())) * 24
    hours = F.explode(F.sequence(edge(F.min), edge(F.max) + 23)).alias("hour")
    grid = counts.select("event_type").distinct().select("event_type", hours)
    counts = counts.select("event_type", F.floor(F.unix_seconds("hour_start") / 3600).cast("int").alias("hour"), "n")
    filled = grid.join(counts, ["event_type", "hour"], "left").withColumn("n", F.coalesce("n", F.lit(0)))
    # A type has one row per day in each of these groups.
    usual = F.median("n").over(Window.partitionBy("event_type", F.pmod("hour", F.lit(24))))
    apart = F.abs(F.col("n") - F.col("usual")) > factor * F.sqrt(F.greatest("usual", F.lit(1.0)))
    return filled.withColumn("usual", usual).select(
        "event_type", F.timestamp_seconds(F.col("hour").cast("long") * 3600).alias("hour_start"), "n", "usual", apart.alias("unusual")
    )


def offset_audit(records: DataFrame, offsets: DataFrame, prefix: str = "events", span: int = READ_SPAN) -> DataFrame:
    """Per topic partition: its records, those no batch read, those several
    batches read, and offsets that a batch read but that hold no record.

    Records and ranges of read offsets meet in parts of ``span`` offsets, so a
    busy topic partition is spread over tasks."""
    source = ["topic", "topic_partition"]
    offsets = offsets.withColumn("topic_partition", F.col("topic_partition").cast("long"))
    ranges = ranges_by_part(offsets.select(*source, "batch_id", "first_offset", "last_offset"), span)
    positions = subscribe_topics(records, prefix).select(
        "topic", F.col("topic_partition").cast("long").alias("topic_partition"), "record_offset", F.floor(F.col("record_offset") / span).alias("part")
    )
    part = [*source, "part"]
    inside = F.col("record_offset").between(F.col("first_offset"), F.col("last_offset"))
    reads = positions.alias("r").join(ranges.alias("o"), [F.col(f"r.{c}") == F.col(f"o.{c}") for c in part] + [inside], "left")
    # Copies of a record fall together here.
    reads = reads.groupBy(*[F.col(f"r.{c}") for c in part], "record_offset").agg(F.min("batch_id").alias("low"), F.max("batch_id").alias("high"))
    found = reads.groupBy(*source).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("low").isNull()).alias("skipped"),
        F.count_if(F.col("low") < F.col("high")).alias("reread"),
    )
    # Offsets that ranges add to those before them, within each part.
    first = F.greatest(F.col("first_offset"), F.col("part") * span)
    last = F.least(F.col("last_offset"), (F.col("part") + 1) * span - 1)
    before = Window.partitionBy(*part).orderBy("first", "last").rowsBetween(Window.unboundedPreceding, -1)
    cut = ranges.select(*part, first.alias("first"), last.alias("last"))
    added = F.col("last") - F.greatest(F.col("first") - 1, F.max("last").over(before))
    covered = cut.select(*source, F.greatest(added, F.lit(0)).alias("covered")).groupBy(*source).agg(F.sum("covered").alias("covered"))
    zero = lambda *names: [F.lit(0).cast("long").alias(c) for c in names]
    rows = found.select(*source, "records", "skipped", "reread", *zero("covered")).union(
        covered.select(*source, *zero("records", "skipped", "reread"), "covered")
    ).union(offsets.select(*source, *zero("records", "skipped", "reread", "covered")).distinct())
    totals = rows.groupBy(*source).agg(*[F.sum(c).alias(c) for c in ("records", "skipped", "reread", "covered")])
    return totals.select(*source, "records", "skipped", "reread", (F.col("covered") - F.col("records") + F.col("skipped")).alias("absent"))
