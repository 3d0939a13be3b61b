"""Report operators: shares, rankings, top lists and drill-down profiles.

Orders on strings are by Unicode code point (Spark compares UTF-8 bytes).
Top-k with a limit is ``row_number() <= k``, which Catalyst turns into a
per-partition group limit before the exchange, so only ``k`` rows per
partition move.  Windows without ``partitionBy`` are used only on bounded
aggregates (event types, devices); unbounded sets such as users are ranked
with ``global_rank``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.functions.rounding import round_half_even
from clickpulse.operators import rollups
from clickpulse.operators.ordering import global_rank


def device_share(ev: DataFrame) -> DataFrame:
    """Each device's percent of events carrying a device, to one place."""
    counts = rollups.device_counts(ev)
    total = F.sum("n").over(Window.partitionBy())  # devices: a small, bounded set
    return counts.select("device", "n", round_half_even(F.col("n") / total * 100.0, 1).alias("pct"))


def share_of_max(counts: DataFrame, n_col: str = "n", by=()) -> DataFrame:
    """Scale ``n_col`` against the largest count in its breakdown (at least 1)."""
    m = F.greatest(F.max(n_col).over(Window.partitionBy(*by)), F.lit(1))
    return counts.withColumn("pct_of_max", F.col(n_col) / m * 100.0)


def sorted_breakdown(ev: DataFrame) -> DataFrame:
    """Event-type and device breakdowns ranked by count, ties by name."""
    types = rollups.event_counts(ev).select(F.lit("event_type").alias("dimension"), F.col("event_type").alias("name"), "n")
    devices = rollups.device_counts(ev).select(F.lit("device").alias("dimension"), F.col("device").alias("name"), "n")
    w = Window.partitionBy("dimension").orderBy(F.desc("n"), F.asc("name"))
    return types.unionByName(devices).withColumn("rank", F.row_number().over(w))


#: Up to this many rows Spark cuts each partition to the top before it gathers
#: them (``spark.sql.optimizer.windowGroupLimitThreshold``); longer lists are
#: ranked where they are.
GROUP_LIMIT = 1000


def _top(counts: DataFrame, order, limit: int | None) -> DataFrame:
    if limit is not None and limit < 0:
        raise ValueError("limit must be None (all) or >= 0")
    if limit is None or limit > GROUP_LIMIT:
        ranked = global_rank(counts, order).withColumn("rank", F.col("rank").cast("int"))
        return ranked if limit is None else ranked.filter(F.col("rank") <= limit)
    ranked = counts.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.filter(F.col("rank") <= limit)


def top_pages(ev: DataFrame, limit: int | None = 10) -> DataFrame:
    """Most-hit pages, ties by URL descending: ``rank, page_url, hits``."""
    hits = rollups.page_hits(ev)
    return _top(hits, [F.desc("hits"), F.desc("page_url")], limit).select("rank", "page_url", "hits")


def top_users(ev: DataFrame, limit: int | None = 20) -> DataFrame:
    """Most active users, ties by id ascending: ``rank, user_id, total``."""
    totals = rollups.user_counts(ev)
    return _top(totals, [F.desc("total"), F.asc("user_id")], limit).select("rank", "user_id", "total")


def filter_options(ev: DataFrame) -> DataFrame:
    """Every page, user and device seen, ranked within its dimension: pages by
    hits, then URL descending, the others by name.

    All come from one pass over the events and one ranking, from which each
    dimension's first rank is taken off.
    """
    names = {"page_url": "page", "user_id": "user", "device": "device"}
    counts = rollups.fused_rollup(ev, groupings=[(c,) for c in names])
    page, of = F.col("grouping") == "page_url", F.create_map(*[F.lit(x) for pair in names.items() for x in pair])
    seen = counts.select(of[F.col("grouping")].alias("dimension"), F.coalesce(*names).alias("value"), F.when(page, F.col("n")).alias("hits"))
    by_hits = F.when(F.col("hits").isNotNull(), F.col("value"))
    ranked = global_rank(seen, [F.asc("dimension"), F.desc("hits"), by_hits.desc(), F.asc("value")])
    # One row per dimension.
    first = ranked.groupBy(F.col("dimension").alias("of")).agg(F.min("rank").alias("first"))
    ranked = ranked.join(F.broadcast(first), F.col("dimension") == F.col("of"))
    return ranked.select("dimension", "value", "hits", (F.col("rank") - F.col("first") + 1).alias("rank"))


def top_pages_per_entity(ev: DataFrame, dim: str, limit: int = 20) -> DataFrame:
    """Each user's or device's busiest pages: ``dim, page_url, n, rank``.

    The window runs over (entity, page) counts, so a hot entity brings at
    most one row per distinct page to its task, and the group limit is
    applied before the shuffle.
    """
    counts = rollups.drop_null_dims(ev, [dim, "page_url"]).groupBy(dim, "page_url").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy(dim).orderBy(F.desc("n"), F.asc("page_url"))
    return counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= limit)


def _profiles(ev: DataFrame, dimension: str, column: str, value: str | None, others: tuple[str, ...], limit: int = 20) -> DataFrame:
    """Profiles of one dimension's entities (or of ``value``), from one pass
    over the events that name one."""
    ev = ev.filter(F.col(column).isNotNull() if value is None else F.col(column) == value)
    groupings = [g for g in rollups.GROUPINGS if set(g) in [{column, o} for o in others]]
    profiles = entity_profiles(rollups.fused_rollup(ev, groupings=groupings), limit, (dimension,))
    return profiles.withColumnRenamed("value", column)


def drill_page(ev: DataFrame, url: str | None = None) -> DataFrame:
    """Profile of each page (or of ``url``): total hits, type mix, device mix."""
    found = _profiles(ev, "page", "page_url", url, ("event_type", "device"))
    return found.select("page_url", F.col("total").alias("total_hits"), "events", "devices")


def drill_user(ev: DataFrame, user_id: str | None = None, limit: int = 20) -> DataFrame:
    """Profile of each user (or of ``user_id``): total events, type mix,
    device mix and the ``limit`` busiest pages."""
    found = _profiles(ev, "user", "user_id", user_id, ("event_type", "device", "page_url"), limit)
    return found.select("user_id", F.col("total").alias("total_events"), "events", "devices", "pages")


def drill_device(ev: DataFrame, device: str | None = None, limit: int = 20) -> DataFrame:
    """Profile of each device (or of ``device``): total events, type mix and
    the ``limit`` busiest pages."""
    found = _profiles(ev, "device", "device", device, ("event_type", "page_url"), limit)
    return found.select("device", F.col("total").alias("total_events"), "events", "pages")


def _sorted_structs(df: DataFrame, order_col: str, fields: list[str], alias: str) -> DataFrame:
    """Collect a small frame into one array of ``struct(fields)`` ordered by
    ``order_col``."""
    def by_key(a, b):
        return F.when(a["_o"] < b["_o"], -1).when(a["_o"] > b["_o"], 1).otherwise(0)

    return df.agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct(F.col(order_col).alias("_o"), *fields)), by_key),
            lambda x: F.struct(*[x[f].alias(f) for f in fields]),
        ).alias(alias)
    )


def summary_report(ev: DataFrame, as_of, ttl="1 hour") -> DataFrame:
    """The dashboard summary in one row (see ``summary_from``)."""
    from clickpulse.operators import batches as B
    from clickpulse.operators import expiry as X

    singles = rollups.fused_rollup(ev, groupings=rollups.SINGLE_GROUPINGS)
    return summary_from(singles, *X.live_parts(B.window_basis(ev), as_of, ttl))


def summary_from(singles: DataFrame, live_err: DataFrame, live_users: DataFrame, live_tp: DataFrame) -> DataFrame:
    """The dashboard summary in one row: totals, breakdowns, top-5 lists,
    user stats and the live timelines, with zeros and empty collections on
    empty input.

    ``singles`` holds the four single-dimension breakdowns (a grouping-sets
    rollup); the others are the live windows' error rates, distinct users and
    throughput.  A job or a stream can store them and build the summary
    without the events.  The all-time parts come from one
    aggregation and one top-k window over ``singles``; each part is a
    one-row aggregate, and they are combined without a join.
    """
    from clickpulse.operators import expiry as X

    g = F.col("grouping")

    def entries(dim: str, value) -> Column:
        return F.map_from_entries(F.array_sort(F.collect_list(F.when(g == dim, F.struct(F.col(dim), value)))))

    # One aggregation over the four single breakdowns gives every total,
    # map and statistic; devices are a small, bounded set, so their shares
    # are computed from the collected map.
    user_n, user_rows = F.sum(F.when(g == "user_id", F.col("n"))), F.count_if(g == "user_id")
    totals = singles.agg(
        F.coalesce(F.sum(F.when(g == "event_type", F.col("n"))), F.lit(0)).cast("long").alias("total_events"),
        user_rows.cast("long").alias("total_unique_users"),
        F.count_if(g == "page_url").cast("long").alias("total_unique_pages"),
        entries("event_type", F.col("n")).alias("event_breakdown"),
        entries("device", F.col("n")).alias("_device_counts"),
        F.struct(
            F.coalesce(round_half_even(F.try_divide(user_n, user_rows), 2), F.lit(0.0)).alias("avg_events_per_user"),
            F.coalesce(F.max(F.when(g == "user_id", F.col("n"))), F.lit(0)).cast("long").alias("max_events_per_user"),
        ).alias("user_stats"),
    )
    device_total = F.aggregate(F.map_values("_device_counts"), F.lit(0).cast("long"), lambda acc, x: acc + x)
    totals = totals.withColumn(
        "devices",
        F.struct(
            F.col("_device_counts").alias("counts"),
            F.transform_values("_device_counts", lambda k, v: round_half_even(v / device_total * 100.0, 1)).alias(
                "percentages"
            ),
        ),
    ).drop("_device_counts")

    # Both top-5 lists in one window pass: pages tie by URL descending,
    # users by id ascending; each order key is null outside its grouping.
    w = Window.partitionBy("grouping").orderBy(
        F.desc("n"), F.when(g == "page_url", F.col("page_url")).desc(), F.when(g == "user_id", F.col("user_id")).asc()
    )
    tops = singles.filter(g.isin("page_url", "user_id")).withColumn("rank", F.row_number().over(w)).filter("rank <= 5")

    def top_list(dim: str, n_name: str, alias: str) -> Column:
        picked = F.array_sort(F.collect_list(F.when(g == dim, F.struct("rank", F.col(dim), F.col("n")))))
        return F.transform(picked, lambda x: F.struct(x[dim].alias(dim), x["n"].alias(n_name))).alias(alias)

    top_lists = tops.agg(top_list("page_url", "hits", "top_pages"), top_list("user_id", "total", "top_users"))

    parts = [
        totals,
        top_lists,
        X.live_error_total(live_err),
        X.latest_window(live_err, live_users),
        _sorted_structs(live_tp, "window_start", ["window_start", "by_type", "total"], "throughput_timeline"),
        _sorted_structs(live_users, "window_start", ["window_start", "unique_users"], "unique_users_timeline"),
        _sorted_structs(live_err, "window_start", ["window_start", "total", "errors", "rate"], "error_timeline"),
    ]
    order = [
        "total_events", "total_unique_users", "total_unique_pages", "total_errors", "latest_unique_users",
        "latest_error_rate", "event_breakdown", "devices", "top_pages", "top_users", "user_stats",
        "throughput_timeline", "unique_users_timeline", "error_timeline",
    ]
    return X.combine_rows(parts).select(*order)


def entity_profiles(rollup: DataFrame, limit: int = 20, dimensions=("page", "user", "device")) -> DataFrame:
    """Profiles of every page, user and device from the stored breakdowns:
    ``dimension, value, total, events, devices, pages``.

    Each breakdown row becomes a fact about the entities it names; pages are
    cut to the ``limit`` busiest of an entity before they are gathered.
    """
    names = {"page": "page_url", "user": "user_id", "device": "device"}
    wanted = [(d, "event_type") for d in names]
    wanted += [("page", "device"), ("user", "device"), ("user", "page_url"), ("device", "page_url")]
    wanted = [w for w in wanted if w[0] in dimensions]

    def fact(dimension: str, other: str) -> Column:
        own = {names[dimension], other}
        groupings = [rollups.grouping_name(g) for g in rollups.GROUPINGS if set(g) == own]
        row = F.struct(
            F.lit(dimension).alias("dimension"), F.col(names[dimension]).alias("value"),
            F.lit(other).alias("kind"), F.col(other).alias("name"), F.col("n").alias("n"),
        )
        return F.when(F.col("grouping").isin(groupings), row)

    facts = rollup.select(F.inline(F.array_compact(F.array(*[fact(*w) for w in wanted]))))
    busiest = Window.partitionBy("dimension", "value").orderBy(F.desc("n"), "name")
    pages = facts.filter("kind = 'page_url'").withColumn("rank", F.row_number().over(busiest)).filter(F.col("rank") <= limit)
    facts = facts.filter("kind <> 'page_url'").withColumn("rank", F.lit(0)).unionByName(pages)

    def counts(kind: str) -> Column:
        return F.map_from_entries(F.collect_list(F.when(F.col("kind") == kind, F.struct("name", "n"))))

    ranked = F.array_sort(F.collect_list(F.when(F.col("kind") == "page_url", F.struct("rank", "name", "n"))))
    profiles = facts.groupBy("dimension", "value").agg(
        # Every event has a type.
        F.sum(F.when(F.col("kind") == "event_type", F.col("n"))).alias("total"),
        counts("event_type").alias("events"),
        counts("device").alias("devices"),
        F.transform(ranked, lambda x: F.struct(x["name"].alias("name"), x["n"].alias("count"))).alias("pages"),
    )
    return profiles.withColumn("devices", F.when(F.col("dimension") != "device", F.col("devices"))).withColumn(
        "pages", F.when(F.col("dimension") != "page", F.col("pages"))
    )
