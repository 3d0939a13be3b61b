"""Mixing sources to target weights by Poisson replication.

Each document is repeated a Poisson-distributed number of times whose mean is
its source's target repetition rate, so the expected share of every source in
the mix equals its weight.  The number is found by inverting the distribution
at a hash of the document, which makes it the same on every run and on every
executor.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Exponent applied to each source's size when no weights are given: 1 keeps
#: the corpus as it is, 0 gives every source the same weight.
SMOOTHING = 0.5

#: Largest mean inverted at once; a larger one is drawn as a sum of parts,
#: each with a hash of its own (sums of Poisson numbers are Poisson).
MAX_MEAN = 32.0

#: Entries of each cumulative table.  Beyond the last one, less than 2^-53 of
#: the probability is left at a mean of ``MAX_MEAN``, finer than the hash.
TABLE_SIZE = 128

#: The table of sources (about 1 KB each) is broadcast up to this many rows,
#: and joined by a shuffle beyond.
BROADCAST_SOURCES = 10_000


def uniform(*parts: Column) -> Column:
    """A number in [0, 1) that depends on the values of ``parts`` alone."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 11).cast("double") / F.lit(float(2**53))


def poisson_cdf(mean: Column) -> Column:
    """Array of P(count <= k) for k from 0 to ``TABLE_SIZE`` - 1."""
    start = F.struct(F.exp(-mean).alias("p"), F.array(F.exp(-mean)).alias("cdf"))
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(TABLE_SIZE - 1)),
        start,
        lambda acc, k: F.struct(
            (acc["p"] * mean / k).alias("p"),
            F.concat(acc["cdf"], F.array(F.element_at(acc["cdf"], -1) + acc["p"] * mean / k)).alias("cdf"),
        ),
        lambda acc: acc["cdf"],
    )


def repetition_rates(docs: DataFrame, weights: dict[str, float] | None = None, smoothing: float = SMOOTHING) -> DataFrame:
    """Per source: its size in characters and its mean number of repetitions.

    The mix is as large as the corpus in expectation.  ``weights`` maps
    sources to relative weights; sources it leaves out get none.  Without it,
    a source's weight is its size to the power ``smoothing``.  A null source
    is a source like any other.
    """
    sizes = docs.groupBy("source").agg(F.sum(F.length(F.coalesce("text", F.lit(""))) + F.lit(1)).cast("double").alias("size"))
    if weights is None:
        weight = F.pow("size", F.lit(smoothing))
    else:
        weight = F.lit(0.0)
        for name, value in weights.items():
            weight = F.when(F.col("source") == name, F.lit(float(value))).otherwise(weight)
    weighted = sizes.withColumn("weight", weight)
    totals = weighted.agg(F.sum("size").alias("size"), F.sum("weight").alias("weight"))
    total = totals.select(F.col("size") / F.nullif(F.col("weight"), F.lit(0.0))).scalar()
    return weighted.select("source", "size", F.coalesce(F.col("weight") * total / F.col("size"), F.lit(0.0)).alias("rate"))


def number_of_copies(rate: Column, cdf: Column, identity: Column, seed: int) -> Column:
    """Poisson-distributed number of copies of the document hashed in ``identity``."""
    parts = F.greatest(F.ceil(rate / MAX_MEAN), F.lit(1)).cast("int")
    draws = F.transform(F.sequence(F.lit(1), parts), lambda part: uniform(F.lit(seed), part, identity))
    return F.aggregate(draws, F.lit(0), lambda total, u: total + F.size(F.filter(cdf, lambda below: below <= u)))


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None, smoothing: float = SMOOTHING, seed: int = 42) -> DataFrame:
    """Every document as often as its source's target weight asks, in random order.

    Returns the columns of ``docs`` unchanged, one row per copy; documents
    whose number is 0 are left out.  The order is a global shuffle: every
    partition holds random documents, sorted by a hash.  Rows that repeat both
    id and text get the same number each.  A null id or source is a value like
    any other, empty and null texts count one character, an empty table gives
    an empty result.
    """
    rates = repetition_rates(docs, weights, smoothing).checkpoint()
    parts = F.greatest(F.ceil(F.col("rate") / MAX_MEAN), F.lit(1))
    table = rates.select(F.col("source").alias("of"), "rate", poisson_cdf(F.col("rate") / parts).alias("cdf"))
    if rates.count() <= BROADCAST_SOURCES:
        table = F.broadcast(table)
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64("doc_id", "text").alias("identity"))
    joined = rows.join(table, rows["row.source"].eqNullSafe(table["of"]))
    count = number_of_copies(F.col("rate"), F.col("cdf"), F.col("identity"), seed)
    copies = joined.select("row", "identity", F.explode(F.sequence(F.lit(1), F.nullif(count, F.lit(0)))).alias("copy"))
    order = F.xxhash64(F.lit(seed + 1), "copy", "identity")
    return copies.select("row", order.alias("order")).repartition("order").sortWithinPartitions("order").select("row.*")
