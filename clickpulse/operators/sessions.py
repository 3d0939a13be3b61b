"""User sessions and journeys: what happened in each session, which pages
follow each other, who converts, what brought them, and who comes back."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.functions.events import evaluated_once, parse_json_text
from clickpulse.functions.timeparse import utc_date


def hour() -> Column:
    """Hours from 1970 to ``ts``."""
    return F.floor(F.unix_seconds("ts") / 3600)


def session_summary(ev: DataFrame) -> DataFrame:
    """One row per ``user_id`` and ``session_id`` of events that carry both a
    session and a parsable time ``ts``.

    The entry and exit pages are those of the first and last event with a
    page, by time, broker time and page.  Everything is a partial aggregate,
    so a session of any length is never gathered in one task.
    """
    key = ["user_id", "session_id"]
    d = ev.filter("session_id is not null and ts is not null")
    paged = F.when(F.col("page_url").isNotNull(), F.struct("ts", "received_at", "page_url"))
    # Distinct pages are counted from one row per page.
    pages = d.groupBy(*key, "page_url").agg(
        F.min("ts").alias("began"),
        F.max("ts").alias("ended"),
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("event_type") == "error").alias("errors"),
        F.min(paged).alias("first"),
        F.max(paged).alias("last"),
    )
    return pages.groupBy(*key).agg(
        F.min("began").alias("started_at"),
        F.max("ended").alias("ended_at"),
        F.sum("n").alias("events"),
        F.sum("errors").alias("errors"),
        F.count("page_url").alias("pages"),
        F.min("first").getField("page_url").alias("entry_page"),
        F.max("last").getField("page_url").alias("exit_page"),
    )


def page_transitions(ev: DataFrame) -> DataFrame:
    """How often one page directly follows another within a session, and in
    how many sessions; hits that stay on their page make no transition."""
    hits = ev.filter("session_id is not null and page_url is not null and ts is not null")
    session, order = ["user_id", "session_id"], ["ts", "received_at", "page_url"]
    # Hits are ordered within each hour of a session, and one row an hour links
    # the hours, so a session with very many hits is spread over tasks.
    in_hour = Window.partitionBy(*session, "hour").orderBy(*order)
    hits = hits.select(*session, *order, hour().alias("hour")).select(
        *session, "hour", "page_url", F.lag("page_url").over(in_hour).alias("before"), F.lead("page_url").over(in_hour).alias("after")
    )
    ends = hits.filter("before is null or after is null").groupBy(*session, "hour").agg(
        F.max(F.when(F.col("before").isNull(), F.col("page_url"))).alias("first"),
        F.max(F.when(F.col("after").isNull(), F.col("page_url"))).alias("last"),
    )
    last_before = F.lag("last").over(Window.partitionBy(*session).orderBy("hour"))
    moves = hits.select(*session, F.col("before").alias("from_page"), F.col("page_url").alias("to_page")).union(
        ends.select(*session, last_before, "first")
    )
    moves = moves.filter("from_page <> to_page").groupBy("from_page", "to_page", "user_id", "session_id").agg(F.count(F.lit(1)).alias("n"))
    return moves.groupBy("from_page", "to_page").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("sessions"))


def conversion_funnel(ev: DataFrame) -> DataFrame:
    """Per entry page, the users whose first page view was there, and how many
    of them later submitted a form and then purchased."""
    d = ev.filter("ts is not null")
    viewed = (F.col("event_type") == "page_view") & F.col("page_url").isNotNull()
    users = d.groupBy("user_id").agg(
        F.min(F.when(viewed, F.struct("ts", "received_at", "page_url"))).alias("entry"),
        F.max(F.when(F.col("event_type") == "purchase", F.col("ts"))).alias("last_purchase"),
    )
    users = users.filter("entry is not null")
    forms = d.filter("event_type = 'form_submit'").select("user_id", "ts").distinct()
    submitted = forms.join(users, "user_id").filter("ts > entry.ts").groupBy("user_id").agg(F.min("ts").alias("first_submit"))
    return users.join(submitted, "user_id", "left").groupBy(F.col("entry.page_url").alias("entry_page")).agg(
        F.count(F.lit(1)).alias("users"),
        F.count("first_submit").alias("submitted"),
        F.count_if(F.col("last_purchase") > F.col("first_submit")).alias("purchased"),
    )


def user_retention(ev: DataFrame) -> DataFrame:
    """Of the users first seen on a UTC day, how many were seen on each later one."""
    days = ev.filter("ts is not null").select("user_id", utc_date("ts").alias("date")).distinct()
    # A user has one row a day here, however many events they sent.
    first = F.min("date").over(Window.partitionBy("user_id"))
    seen = days.withColumn("first_date", first).groupBy("first_date", F.date_diff("date", "first_date").alias("days_after")).agg(
        F.count(F.lit(1)).alias("users")
    )
    cohorts = seen.filter("days_after = 0").select("first_date", F.col("users").alias("cohort_users"))
    return seen.join(cohorts, "first_date").select("first_date", "days_after", "users", "cohort_users")


def purchase_attribution(ev: DataFrame) -> DataFrame:
    """Purchases per UTC day and the referrer that last brought their user in;
    a null referrer stands for purchases no referrer came before.

    A referrer found earlier in the same hour is carried within that hour's
    events of the user, one found before it by one row per user and hour, so a
    user with very many events is spread over hours.
    """
    metadata, _ = parse_json_text("metadata")
    referrer = F.try_variant_get(metadata, "$.referrer", "variant")
    rows = ev.filter("ts is not null").select(
        "user_id",
        "ts",
        hour().alias("hour"),
        (F.col("event_type") == "purchase").alias("bought"),
        F.when(F.schema_of_variant(referrer) == "STRING", F.struct("ts", "received_at", referrer.cast("string").alias("referrer"))).alias("brought"),
    )
    rows = evaluated_once(rows).filter("bought or brought is not null")
    # The window's default frame includes events of the same time.
    latest = F.max("brought").over(Window.partitionBy("user_id", "hour").orderBy("ts"))
    purchases = rows.withColumn("latest", latest).filter("bought").groupBy("user_id", "hour", F.col("latest.referrer").alias("latest")).agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("user_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = rows.groupBy("user_id", "hour").agg(F.max("brought").alias("last"))
    earlier = hours.select("user_id", "hour", F.max("last").over(before).getField("referrer").alias("earlier"))
    date = utc_date(F.timestamp_seconds(F.col("hour") * 3600)).alias("date")
    return purchases.join(earlier, ["user_id", "hour"]).groupBy(date, F.coalesce("latest", "earlier").alias("referrer")).agg(
        F.sum("n").alias("purchases"), F.count_distinct("user_id").alias("users")
    )
