import math

from pyspark.sql import functions as F

from clickpulse.llm.mixing import MAX_MEAN, mix_sources, poisson_cdf, repetition_rates
from tests.llm.rows import documents


def corpus(spark, n=4000):
    """Three of four documents come from one source."""
    return spark.range(n).select(F.col("id").alias("doc_id"), F.lit("some words").alias("text"), F.lit("en").alias("lang"), F.when(F.col("id") % 4 > 0, "big").otherwise("small").alias("source"), F.lit(10).alias("n_chars"))


def test_sources_reach_their_weights(spark):
    docs = corpus(spark)
    mixed = mix_sources(docs, {"big": 1.0, "small": 3.0})
    assert mixed.columns == docs.columns
    n = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert abs(n["big"] - 1000) < 5 * math.sqrt(1000) and abs(n["small"] - 3000) < 5 * math.sqrt(3000)


def test_counts_are_poisson_and_repeatable(spark):
    docs = corpus(spark, 20_000)
    counts = lambda: {(r.n): r["count"] for r in mix_sources(docs, smoothing=1.0).groupBy("doc_id").agg(F.count("*").alias("n")).groupBy("n").count().collect()}
    first = counts()
    assert first == counts()
    for k in (1, 2, 3, 4):
        mean = 20_000 * math.exp(-1) / math.factorial(k)
        assert abs(first[k] - mean) < 5 * math.sqrt(mean)


def test_cdf_reaches_one_at_the_largest_mean(spark):
    cdf = spark.range(1).select(poisson_cdf(F.lit(MAX_MEAN)).alias("c")).first().c
    assert abs(cdf[0] - math.exp(-MAX_MEAN)) < 1e-15 and abs(cdf[-1] - 1) < 1e-12 and cdf == sorted(cdf)


def test_a_tiny_source_may_repeat_often(spark):
    docs = corpus(spark, 4000).withColumn("source", F.when(F.col("doc_id") == 0, "tiny").otherwise("big"))
    n = {r.source: r["count"] for r in mix_sources(docs, {"big": 1, "tiny": 1}).groupBy("source").count().collect()}
    assert abs(n["tiny"] - 2000) < 5 * math.sqrt(2000)


def test_odd_rows(spark):
    docs = documents(spark, [(1, None), (1, None), (None, ""), (3, "x" * 100_000)], source=[None, None, "a", "b"]).withColumn("order", F.lit(1)).withColumn("of", F.lit("x"))
    mixed = mix_sources(docs)
    assert mixed.columns == docs.columns
    assert mixed.filter("doc_id = 1").count() % 2 == 0
    assert mix_sources(docs.limit(0)).count() == 0
    assert mix_sources(docs, {}).count() == 0
    assert {r.source: r.rate for r in repetition_rates(docs, {"b": 1.0}).collect()}["a"] == 0.0
