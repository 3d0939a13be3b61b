import random

import numpy as np
from pyspark.sql import functions as F

from clickpulse.llm import negatives
from clickpulse.llm.negatives import Node, hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int"


def expected(rows, anchors, k=5):
    """All inner products of all rows."""
    fits = lambda r: r[0] is not None and r[1] is not None and r[2] is not None and all(x is not None and np.isfinite(x) for x in r[1])
    whole = {(i, tuple(np.floor(256 * np.float32(x).astype(float)) for x in v), label) for i, v, label in filter(fits, rows)}
    result = set()
    for i, v, label in whole:
        if i not in anchors:
            continue
        scored = sorted((-int(sum(a * b for a, b in zip(v, w))), j, other) for j, w, other in whole if j != i)
        for score, j, _ in [s for s in scored if s[2] == label][:k]:
            near = [s for s in scored if s[2] != label and 80 * -score <= 100 * -s[0] <= 100 * -score][:k]
            result |= {(i, j, rank, n, -score, -own) for rank, (own, n, _) in enumerate(near, 1)}
    return result


def vectors(seed, n, size=6):
    """Clusters of near vectors, some of them equal."""
    rng = random.Random(seed)
    centres = [[rng.gauss(0, 1) for _ in range(size)] for _ in range(5)]
    rows = [(i, [x + rng.gauss(0, 0.2) for x in rng.choice(centres)], rng.randrange(3)) for i in range(n)]
    return rows + [(n + i, rows[0][1], i % 3) for i in range(40)]


def check(spark, rows, every=10):
    table = spark.createDataFrame(rows, SCHEMA).withColumn("cell", F.lit("own")).repartition(5)
    found = [tuple(r) for r in hard_negatives(table, table.filter(F.col("vec_id") % every == 0)).collect()]
    assert len(found) == len(set(found))
    assert set(found) == expected(rows, {i for i, *_ in rows if i is not None and i % every == 0})


def test_equals_brute_force_over_many_parts(spark, monkeypatch):
    for name, value in {"PART_ROWS": 60, "ANCHOR_ROWS": 20, "LEAF_ROWS": 10, "SAMPLE": 50, "HELD": 30}.items():
        monkeypatch.setattr(negatives, name, value)
    check(spark, vectors(1, 400))


def test_odd_rows(spark):
    rows = vectors(2, 60, 3)
    rows += [rows[0], rows[10], (None, [1.0, 0.0, 0.0], 1), (200, None, 1), (210, [1.0, None, 0.0], 1), (220, [float("nan"), 0.0, 0.0], 2)]
    rows += [(230, [float("inf"), 0.0, 0.0], 2), (240, [0.0, 0.0, 0.0], 2), (250, [1.0, 0.0, 0.0], None), (260, [], 0)]
    check(spark, rows)


def test_few_and_no_rows(spark):
    check(spark, [(0, [1.0], 1), (1, [0.9], 1), (2, [0.85], 2)])
    check(spark, [(0, [1.0], 1)])
    check(spark, [])


def test_no_reached_vector_is_left_out():
    rng = np.random.default_rng(3)
    centres = rng.integers(-300, 300, (8, 4)).astype(float)
    data, anchors = (np.repeat(centres, n, axis=0) + rng.integers(-20, 20, (8 * n, 4)) for n in (60, 5))
    node = Node(centres)
    under, products = node.deal(data), anchors @ data.T
    low, high = np.percentile(products, 90, axis=1), np.percentile(products, 95, axis=1)
    alive = node.reached(anchors, low, high)
    anchor, vector = np.nonzero((products >= low[:, None]) & (products <= high[:, None]))
    assert alive[anchor, under[vector]].all() and not alive.all()
