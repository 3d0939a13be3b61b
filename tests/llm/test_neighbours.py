import numpy as np
from pyspark.sql import functions as F

from clickpulse.llm import neighbours
from clickpulse.llm.neighbours import nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>"


def exact(rows, queries, k=10):
    """Brute force in double precision."""
    ids = np.array([i for i, _ in rows])
    data = np.array([v for _, v in rows], np.float32).astype(float)
    result = {}
    for q, v in queries:
        score = np.sqrt(((data - np.array(v, np.float32).astype(float)) ** 2).sum(1))
        order = [i for i in np.lexsort((ids, score)) if ids[i] != q][:k]
        result[q] = [(int(ids[i]), float(score[i])) for i in order]
    return result


def found(df):
    result = {}
    for r in sorted(df.collect(), key=lambda r: (r.query_id, r.rank)):
        result.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(result[r.query_id])
    return result


def test_recall_over_several_shards(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SHARD_ROWS", 700)
    monkeypatch.setattr(neighbours, "QUERY_ROWS", 20)
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(40, 32)) * 2
    rows = [(i, (centres[i % 40] + rng.normal(size=32)).tolist()) for i in range(3000)]
    queries = rows[::50]
    got = found(nearest_neighbours(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(queries, SCHEMA)))
    wanted = exact(rows, queries)
    assert got.keys() == wanted.keys() and all(len(x) == 10 for x in got.values())
    assert np.mean([len({i for i, _ in got[q]} & {i for i, _ in wanted[q]}) / 10 for q in wanted]) > 0.95


def test_copies_ties_and_unusable_vectors(spark):
    same, nan, inf = [1.0, 2.0], float("nan"), float("inf")
    rows = [(i, same) for i in range(1000, 1400)] + [(1, [1.0, 3.0]), (2, [1.0, 1.0]), (3, [5.0, 5.0])]
    odd = [(50, None), (51, [0.0, 0.0]), (52, [1.0, None]), (53, [nan, 1.0]), (54, [inf, 1.0]), (None, same), (55, [1.0, 2.0, 3.0]), (1000, same)]
    table = spark.createDataFrame(rows + odd, SCHEMA).withColumn("rank", F.lit("own")).withColumn("ids", F.lit(0))
    got = found(nearest_neighbours(table, table.filter("vec_id in (1, 1000, 50, 51, 52, 53, 54, 55)")))
    queries = [r for r in rows if r[0] in (1, 1000)]
    assert got == exact(rows, queries)


def test_small_and_empty_tables(spark):
    rows = [(1, [1.0, 0.0]), (2, [0.0, 1.0]), (3, [1.0, 1.0])]
    table = spark.createDataFrame(rows, SCHEMA)
    assert found(nearest_neighbours(table, table)) == exact(rows, rows)
    assert nearest_neighbours(table.limit(1), table.limit(1)).count() == 0
    assert nearest_neighbours(table.limit(0), table.limit(0)).count() == 0
