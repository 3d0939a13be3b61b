import random

import numpy as np
from pyspark.sql import functions as F

from clickpulse.llm.quality import fit, fit_quality, keep_good, quality_score
from tests.llm.rows import by_id, documents


def test_trees_learn_an_interaction():
    rng = np.random.default_rng(0)
    x = rng.normal(size=(4000, 5))
    y = ((x[:, 0] > 0) ^ (x[:, 3] > 0.5)).astype(float)
    model = fit(x[:3000], y[:3000])
    assert np.mean((model.scores(x[3000:]) > 0.5) == y[3000:]) > 0.97


def test_flat_trees_equal_a_walk_node_by_node():
    rng = np.random.default_rng(1)
    x, y = rng.normal(size=(500, 4)), rng.integers(0, 2, 500).astype(float)
    model = fit(x, y, trees=5, depth=3)

    def walk(row):
        total = model.base
        for feature, threshold, value in zip(model.feature, model.threshold, model.value):
            node = 0
            while node < len(feature):
                node = 2 * node + (2 if row[feature[node]] > threshold[node] else 1)
            total += value[node - len(feature)]
        return 1 / (1 + np.exp(-total))

    assert np.allclose(model.scores(x), [walk(r) for r in x])


def junk(rng, text):
    """Clean words with marks stuck to them, made up for the test."""
    return " ".join(w + rng.choice(["***", "$$$"]) for w in text.split())


def test_held_out_accuracy(spark):
    rng = random.Random(3)
    clean = [" ".join(rng.choices(["the", "of", "river", "stone", "walks", "blue"], k=rng.randint(5, 80))) for _ in range(300)]
    texts = [junk(rng, t) if i % 3 == 0 else t for i, t in enumerate(clean)] + [None, "", "x" * 200_000]
    docs = documents(spark, texts).withColumn("label", F.lit("own"))
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(200)] + [(250, None), (None, 1), (99_999, 1)], "doc_id long, quality int")
    model = fit_quality(docs, labels)
    scores = {i: r.score for i, r in by_id(docs.select("doc_id", quality_score("text", model).alias("score"))).items()}
    assert all((scores[i] > 0.5) == (i % 3 > 0) for i in range(200, 300)) and all(0 <= s <= 1 for s in scores.values())
    kept = keep_good(docs, model, 0.5)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {i for i, s in scores.items() if s >= 0.5}


def test_no_labels_and_empty_tables(spark):
    docs = documents(spark, ["a", "a", None])
    none = spark.createDataFrame([], "doc_id long, quality int")
    model = fit_quality(docs, none)
    assert {r.s for r in docs.select(quality_score("text", model).alias("s")).collect()} == {0.5}
    assert keep_good(docs.limit(0), fit_quality(docs.limit(0), none)).count() == 0
