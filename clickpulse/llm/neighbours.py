"""Approximate nearest neighbours with one small-world graph per shard.

Distinct vectors are dealt evenly over shards of bounded size.  A shard's
graph has layers, each with a sixteenth of the nodes of the one below; nodes
link to near neighbours in different directions, held in flat arrays.  Queries
walk from the top layer to the nearest node they find, then search the lowest
layer from there, all queries of a block in step.  The results of all shards
are merged.
"""

from __future__ import annotations

import io
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Distinct vectors in a shard, and queries in a block, on average.
SHARD_ROWS = 4000
QUERY_ROWS = 2000

#: Links a node makes in each layer; the lowest has room for twice as many.
LINKS = 16
#: Near nodes that a node chooses its links from.
CANDIDATES = 64
#: Nodes that a search keeps in view.
BREADTH = 96

#: Rows whose distances are computed at once.
STEP = 256

FOUND = "query_id long, vec_id long, score double"


def usable(vector: str) -> Column:
    """Whether a vector can be compared: neither null nor zero, and no
    component null, infinite or not a number."""
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~odd & F.exists(vector, lambda x: x != 0), F.lit(False))


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared Euclidean distances of all rows of ``a`` to all of ``b``."""
    return np.maximum((a * a).sum(1)[:, None] - 2 * a @ b.T + (b * b).sum(1), 0)


def linked(vectors: np.ndarray, nodes: np.ndarray, room: int) -> np.ndarray:
    """The links of a layer's ``nodes``: ``room`` columns, filled up with the node itself.

    Of the nearest candidates a node takes each that is nearer to it than to
    any taken before, so that links lead in different directions; links are
    then made mutual, the shortest first if there is no room for all.
    """
    own, n = vectors[nodes], len(nodes)
    count = min(CANDIDATES, n - 1)
    sources, targets, lengths = [], [], []
    for begin in range(0, n, STEP):
        part = np.arange(begin, min(n, begin + STEP))
        far = distances(own[part], own)
        far[np.arange(len(part)), part] = np.inf
        near = np.argpartition(far, count - 1, axis=1)[:, :count] if count < n - 1 else np.argsort(far, axis=1)[:, :count]
        length = np.take_along_axis(far, near, 1)
        order = np.argsort(length, axis=1, kind="stable")
        near, length = np.take_along_axis(near, order, 1), np.take_along_axis(length, order, 1)
        held = own[near]
        size = (held * held).sum(2)
        between = size[:, :, None] - 2 * held @ held.transpose(0, 2, 1) + size[:, None]
        taken = np.zeros(near.shape, bool)
        blocked = np.zeros(near.shape, bool)
        for i in range(count):
            taken[:, i] = ~blocked[:, i] & (taken[:, :i].sum(1) < LINKS)
            blocked |= taken[:, i, None] & (between[:, i] < length)
        row, column = np.nonzero(taken)
        sources.append(part[row])
        targets.append(near[row, column])
        lengths.append(length[row, column])
    source, target, length = map(np.concatenate, (sources, targets, lengths))
    pairs, first = np.unique(np.concatenate([source * n + target, target * n + source]), return_index=True)
    length = np.concatenate([length, length])[first]
    source, target = pairs // n, pairs % n
    order = np.lexsort((length, source))
    source, target = source[order], target[order]
    place = np.arange(len(source)) - np.searchsorted(source, source)
    links = np.repeat(nodes[:, None], room, axis=1)
    links[source[place < room], place[place < room]] = nodes[target[place < room]]
    return links


def build(vectors: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Layers of the graph, highest first: its nodes, and their links.

    Vectors come in random order, so each layer is a prefix of the one below.
    """
    layers, n = [], len(vectors)
    while n > 1:
        layers.append((np.arange(n), linked(vectors, np.arange(n), LINKS if layers else 2 * LINKS)))
        n //= LINKS
    return layers[::-1] or [(np.arange(n), np.zeros((n, 1), np.int64))]


def search(vectors: np.ndarray, links: np.ndarray, queries: np.ndarray, start: np.ndarray, breadth: int) -> np.ndarray:
    """For each query up to ``breadth`` near nodes of a layer, nearest first,
    found along links from ``start``; missing ones are -1."""
    n, rows = len(queries), np.arange(len(queries))
    seen = np.zeros((n, len(vectors)), bool)
    seen[rows, start] = True
    nodes = np.full((n, breadth), -1)
    length = np.full((n, breadth), np.inf)
    open_ = np.zeros((n, breadth), bool)
    nodes[:, 0], length[:, 0], open_[:, 0] = start, ((vectors[start] - queries) ** 2).sum(1), True
    while len(rows):
        slot = open_[rows].argmax(1)
        more = open_[rows, slot]
        rows, slot = rows[more], slot[more]
        if not len(rows):
            break
        open_[rows, slot] = False
        near = np.sort(links[nodes[rows, slot]], axis=1)
        new = ~seen[rows[:, None], near]
        new[:, 1:] &= near[:, 1:] != near[:, :-1]
        seen[rows[:, None], near] = True
        far = np.where(new, ((vectors[near] - queries[rows][:, None]) ** 2).sum(2), np.inf)
        all_length = np.concatenate([length[rows], far], axis=1)
        best = np.argsort(all_length, axis=1, kind="stable")[:, :breadth]
        length[rows] = np.take_along_axis(all_length, best, 1)
        nodes[rows] = np.where(np.isinf(length[rows]), -1, np.take_along_axis(np.concatenate([nodes[rows], near], axis=1), best, 1))
        open_[rows] = np.take_along_axis(np.concatenate([open_[rows], new], axis=1), best, 1) & (nodes[rows] >= 0)
    return nodes


def nearest(vectors: np.ndarray, layers: list[np.ndarray], queries: np.ndarray, breadth: int = BREADTH) -> np.ndarray:
    """Up to ``breadth`` near vectors for each query, nearest first."""
    start = np.zeros(len(queries), np.int64)
    for links in layers[:-1]:
        start = search(vectors[: len(links)], links, queries, start, 1)[:, 0]
    return search(vectors, layers[-1], queries, start, breadth)


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10, breadth: int = BREADTH) -> DataFrame:
    """The ``k`` nearest vectors found for each query, by Euclidean distance.

    Both tables have ``vec_id`` and ``embedding``; a query is compared with
    every vector of its dimension that has another id.  Returns ``query_id``,
    ``rank`` from 1, ``vec_id`` and ``score``, the distance in double
    precision; ties go to the smaller id.

    Vectors that are null or zero, or hold null, infinite or undefined
    components, and rows without an id take no part.  Equal vectors are one
    node that carries its ``k + 1`` smallest ids, which is all a result can
    show.  Other columns are ignored; an empty table gives an empty result.
    """
    rows = vectors.filter(usable("embedding") & F.col("vec_id").isNotNull()).select("vec_id", "embedding").distinct()
    place = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    distinct = rows.withColumn("place", place).filter(F.col("place") <= k + 1).groupBy("embedding").agg(F.array_sort(F.collect_list("vec_id")).alias("ids"))
    asked = queries.filter(usable("embedding") & F.col("vec_id").isNotNull()).select(F.col("vec_id").alias("query_id"), "embedding").distinct()
    shards = max(1, math.ceil(rows.count() / SHARD_ROWS))
    parts = max(1, math.ceil(asked.count() / QUERY_ROWS))

    def index(table: pa.Table) -> pa.Table:
        table = table.sort_by("mark")
        data, graph = matrix(table["embedding"]), io.BytesIO()
        layers = build(data.astype(np.float64))
        ids = table["ids"].combine_chunks()
        np.savez(graph, data, ids.offsets.to_numpy(), ids.flatten().to_numpy(), *[links.astype(np.int32) for _, links in layers])
        return table.select(["dimension", "shard"]).slice(0, 1).append_column("graph", pa.array([graph.getvalue()], pa.binary()))

    def find(graphs: pa.Table, table: pa.Table) -> pa.Table:
        result: list[tuple[np.ndarray, ...]] = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        if len(graphs) and len(table):
            data, offsets, ids, *layers = np.load(io.BytesIO(graphs["graph"][0].as_py())).values()
            data, query, wanted = data.astype(np.float64), table["query_id"].to_numpy(), matrix(table["embedding"]).astype(np.float64)
            for begin in range(0, len(query), STEP):
                part = slice(begin, begin + STEP)
                near = nearest(data, layers, wanted[part], max(breadth, k + 1))
                row, column = np.nonzero(near >= 0)
                node = near[row, column]
                score = np.sqrt(((data[node] - wanted[part][row]) ** 2).sum(1))
                size = np.diff(offsets)[node]
                held = np.repeat(offsets[node] - np.cumsum(size) + size, size) + np.arange(size.sum())
                row, other, score = np.repeat(row, size), ids[held], np.repeat(score, size)
                differs = other != query[part][row]
                row, other, score = row[differs], other[differs], score[differs]
                order = np.lexsort((other, score, row))
                row = row[order]
                first = np.arange(len(row)) - np.searchsorted(row, row) < k
                result.append((query[part][row][first], other[order][first], score[order][first]))
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*result, strict=True)), strict=True)))

    mark = F.xxhash64("embedding")
    dealt = distinct.select(F.size("embedding").alias("dimension"), F.pmod(mark, F.lit(shards)).cast("int").alias("shard"), F.xxhash64(mark).alias("mark"), "embedding", "ids")
    graphs = dealt.groupBy("dimension", "shard").applyInArrow(index, "dimension int, shard int, graph binary")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    graphs = graphs.select("*", every(parts).alias("part"))
    asked = asked.select("query_id", "embedding", F.size("embedding").alias("dimension"), F.pmod(F.xxhash64("query_id"), F.lit(parts)).cast("int").alias("part"), every(shards).alias("shard"))
    key = ["dimension", "shard", "part"]
    found = graphs.groupBy(*key).cogroup(asked.groupBy(*key)).applyInArrow(find, FOUND)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
