"""What the shop sells, and which pages attract the same visitors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.functions.events import evaluated_once, parse_json_text
from clickpulse.functions.timeparse import event_time, utc_date
from clickpulse.operators.cleaning import sent_once
from clickpulse.operators.ordering import global_rank


def daily_revenue(ev: DataFrame) -> DataFrame:
    """Orders, buyers, units and revenue per UTC day and currency.

    An order is a purchase event whose metadata names a numeric ``amount`` and a
    ``currency``; one that was sent again counts once.  Orders without a
    readable time have a null date, so no revenue is lost.
    """
    metadata, _ = parse_json_text("metadata")
    amount, currency = (F.try_variant_get("parsed", f"$.{name}", "variant") for name in ("amount", "currency"))
    quantity = lambda line: F.try_variant_get(line, "$.qty", "variant")
    whole = lambda line: F.when(F.schema_of_variant(quantity(line)) == "BIGINT", quantity(line).cast("long")).otherwise(F.lit(0).cast("long"))
    lines = F.try_variant_get("parsed", "$.lines", "array<variant>")
    orders = sent_once(ev.filter("event_type = 'purchase'")).withColumn("parsed", metadata).select(
        utc_date(event_time("timestamp")).alias("date"),
        "user_id",
        F.when(F.schema_of_variant(currency) == "STRING", currency.cast("string")).alias("currency"),
        F.when(F.schema_of_variant(amount).rlike("^(BIGINT|DECIMAL|DOUBLE|FLOAT)"), amount.cast("double")).alias("amount"),
        F.coalesce(F.aggregate(lines, F.lit(0).cast("long"), lambda n, line: n + whole(line)), F.lit(0)).alias("units"),
    )
    return evaluated_once(orders).filter("amount is not null and currency is not null").groupBy("date", "currency").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_distinct("user_id").alias("buyers"),
        F.sum("units").alias("units"),
        F.sum("amount").alias("revenue"),
    )


#: Bits of a page's code that hold its number; those above hold its visitors.
_NUMBER_BITS = 32


def _visitors(code: str) -> Column:
    return F.shiftright(code, _NUMBER_BITS)


def _number(code: str) -> Column:
    return F.col(code).bitwiseAND(F.lit(2**_NUMBER_BITS - 1))


def _met(visits: DataFrame) -> DataFrame:
    """Per pair of page codes ``a < b`` in ``user_id, code``: the ``common`` visitors.

    A visitor's codes travel as one list per page, to the page with the fewest
    visitors, so a pair costs one number and no page gathers very many.  They
    are counted where they arrive."""
    lists = visits.groupBy("user_id").agg(F.array_sort(F.collect_list("code")).alias("codes"))
    later = lists.select("codes", F.posexplode("codes").alias("at", "a")).filter(F.col("at") + 1 < F.size("codes"))
    later = later.select("a", F.slice("codes", F.col("at") + 2, F.size("codes")).alias("others")).repartition("a")
    return later.select("a", F.explode("others").alias("b")).groupBy("a", "b").agg(F.count(F.lit(1)).alias("common"))


def _with_crowds(met: DataFrame, pages: DataFrame, limit: int) -> DataFrame:
    """``met`` with the visitors that ``pages`` have in common in their ``crowd``,
    and with the pairs that share only such visitors and can be among the best."""
    crowded = pages.filter("size(crowd) > 0")
    smallest = Window.partitionBy("crowd").orderBy("code")
    heads = crowded.withColumn("place", F.row_number().over(smallest)).filter(F.col("place") <= limit + 1)
    members = crowded.select("crowd").distinct().withColumn("user_id", F.explode("crowd"))
    meeting = members.join(members.withColumnRenamed("crowd", "other"), "user_id").select("crowd", "other").distinct()
    pairs = crowded.select("crowd", F.col("code").alias("p")).join(meeting, "crowd").join(
        heads.select(F.col("crowd").alias("other"), F.col("code").alias("q")), "other"
    )
    pairs = pairs.filter("p <> q").select(F.least("p", "q").alias("a"), F.greatest("p", "q").alias("b"), F.lit(0).alias("common"))
    pairs = met.union(pairs).groupBy("a", "b").agg(F.sum("common").alias("common"))
    for side in "ab":
        pairs = pairs.join(pages.select(F.col("code").alias(side), F.col("crowd").alias(f"{side}_crowd")), side)
    return pairs.select("a", "b", (F.col("common") + F.size(F.array_intersect("a_crowd", "b_crowd"))).alias("common"))


def related_pages(ev: DataFrame, limit: int = 10, busy: int = 1000) -> DataFrame:
    """For every page, the ``limit`` pages whose visitors overlap most with its
    own: users who visited both over users who visited either, ties by page.

    Pages meet through their common visitors, as codes: the number of visitors,
    then the page's place among all pages by name.  So a pair is scored and
    ranked without looking its pages up.

    A visitor of more than ``busy`` pages would bring the square of that many
    pairs, so pages that only such visitors share are found another way.  Pages
    with the same busy visitors (``crowd``) overlap with a given page in the same
    number of them, so those with the fewest visitors come first, and ``limit`` of
    each crowd are enough (one more, as a page is not related to itself).  The
    result is the same.
    """
    visits = ev.filter("page_url is not null").select("user_id", "page_url").distinct()
    visits = visits.withColumn("is_busy", F.count(F.lit(1)).over(Window.partitionBy("user_id")) > busy)
    # Every part below reads the visits, so they are computed once.
    visits = visits.checkpoint()
    pages = visits.groupBy("page_url").agg(
        F.count(F.lit(1)).alias("visitors"), F.array_sort(F.collect_set(F.when(F.col("is_busy"), F.col("user_id")))).alias("crowd")
    )
    pages = global_rank(pages, [F.col("page_url")], "number")
    pages = pages.withColumn("code", F.shiftleft("visitors", _NUMBER_BITS).bitwiseOR(F.col("number"))).checkpoint()
    few = visits.filter("not is_busy and user_id is not null").join(pages.select("page_url", "code"), "page_url")
    pairs = _met(few.select("user_id", "code"))
    if not pages.filter("size(crowd) > 0").isEmpty():
        pairs = _with_crowds(pairs, pages, limit)

    score = F.col("common") / (_visitors("a") + _visitors("b") - F.col("common"))
    ways = F.inline(F.array(*[F.struct(_number(p).alias("page"), _number(q).alias("related")) for p, q in ("ab", "ba")]))
    scored = pairs.select(ways, F.col("common").alias("common_users"), score.alias("score"))
    best = Window.partitionBy("page").orderBy(F.desc("score"), "related")
    top = scored.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= limit)
    for number, name in (("page", "page_url"), ("related", "related_page")):
        top = top.join(pages.select(F.col("number").alias(number), F.col("page_url").alias(name)), number)
    return top.select("page_url", "rank", "related_page", "common_users", "score")
