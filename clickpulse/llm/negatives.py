"""Hard negatives for contrastive training, by a tree of near neighbours.

Vectors are compared by inner products of their components in whole numbers,
which are exact everywhere.  A window of inner products around an anchor is a
ring of distances.  Every node of the tree has split points; each vector goes
to the nearest of them, and for each split point the node keeps how far from it
the vectors under every other one lie.  A subtree whose distances can't meet
the ring is left out; what remains is compared in full, so results are exact.

The first node deals vectors into cells over the cluster, and cells into parts
of bounded size; the other nodes are built in the task that searches a part.
An anchor is sent only to the cells that its ring meets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Components are multiplied by this and rounded down.
SCALE = 256

#: Largest size of a component, so that inner products stay exact.
LARGEST = 2**16

#: Split points of the first node and of those below it.
CELLS, SPLITS = 32, 8

#: Vectors that split points and first bounds are chosen from.
SAMPLE = 2000

#: Vectors in a part, anchors in a block, and vectors in a leaf, on average.
PART_ROWS, ANCHOR_ROWS, LEAF_ROWS = 10_000, 1000, 1000

#: Results held before all but the best are dropped.
HELD = 1_000_000

FOUND = "anchor_id long, place int, vec_id long, score long"


def whole(column: pa.Array | pa.ChunkedArray, size: int) -> np.ndarray:
    """Vectors in whole numbers; missing components are 0."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    values = np.floor(SCALE * column.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
    lengths = np.diff(column.offsets.to_numpy()) if len(column) else np.empty(0, np.int64)
    result = np.zeros((len(column), size))
    result[np.repeat(np.arange(len(column)), lengths), np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = values
    return result


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum((a * a).sum(1)[:, None] - 2 * a @ b.T + (b * b).sum(1), 0))


def split_points(vectors: np.ndarray, count: int) -> np.ndarray:
    """Up to ``count`` vectors far from each other, each the farthest from those before."""
    chosen, far = [0], distances(vectors, vectors[:1])[:, 0]
    while len(chosen) < count and far.max() > 0:
        chosen.append(int(far.argmax()))
        far = np.minimum(far, distances(vectors, vectors[chosen[-1:]])[:, 0])
    return vectors[chosen]


class Node:
    """Split points with what lies under them: ``near[i, j]`` and ``far[i, j]``
    bound the distances of the vectors under ``j`` from split point ``i``, and
    ``short[j]`` and ``long[j]`` their lengths."""

    def __init__(self, points: np.ndarray):
        self.points, n = points, len(points)
        self.near, self.far = np.full((n, n), np.inf), np.full((n, n), -np.inf)
        self.short, self.long = np.full(n, np.inf), np.full(n, -np.inf)

    def deal(self, vectors: np.ndarray) -> np.ndarray:
        """Which split point each vector is nearest to; takes note of the distances."""
        apart = distances(vectors, self.points)
        under, length = apart.argmin(1), np.sqrt((vectors * vectors).sum(1))
        for j in np.unique(under):
            own = under == j
            self.near[:, j] = np.minimum(self.near[:, j], apart[own].min(0))
            self.far[:, j] = np.maximum(self.far[:, j], apart[own].max(0))
            self.short[j], self.long[j] = min(self.short[j], length[own].min()), max(self.long[j], length[own].max())
        return under

    def reached(self, anchors: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """For each anchor and split point: may an inner product from ``low``
        to ``high`` occur under it?"""
        size = (anchors * anchors).sum(1)[:, None]
        with np.errstate(invalid="ignore"):
            inner = np.sqrt(np.maximum(size + self.short**2 - 2 * high[:, None], 0))
            outer = np.sqrt(np.maximum(size + self.long**2 - 2 * low[:, None], -1))
        away = distances(anchors, self.points)
        slack = 1e-6 * (1 + away.max(initial=0) + np.nanmax(np.abs(self.far), initial=0, where=np.isfinite(self.far)))
        alive = (outer >= 0) & (self.long >= 0)
        for i in range(len(self.points)):
            least = np.maximum(away[:, i, None] - outer, inner - away[:, i, None])
            alive &= (self.far[i] >= least - slack) & (self.near[i] <= away[:, i, None] + outer + slack)
        return alive


class Search:
    """The best matches of each anchor in each of its windows.

    ``low`` and ``high`` have a row per anchor and a column per window of inner
    products; a match has the anchor's label if ``same``, else another one.
    """

    def __init__(self, table: pa.Table, size: int, same: bool, k: int):
        self.ids, self.labels = table["anchor_id"].to_numpy(), table["label"].to_numpy()
        self.anchors = whole(table["embedding"], size)
        windows = table["windows"].combine_chunks()
        bounds = lambda name: windows.flatten().field(name).to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(table), -1)
        self.low, self.high = bounds("low"), bounds("high")
        self.least, self.most = self.low.min(1), self.high.max(1)
        self.same, self.k, self.held, self.size = same, k, [], 0

    def best(self) -> tuple[np.ndarray, ...]:
        """The first ``k`` matches of each anchor and window: both, id and score."""
        anchor, window, vec_id, score = (np.concatenate(x) for x in zip(*self.held, strict=True)) if self.held else [np.empty(0, np.int64)] * 4
        order = np.lexsort((vec_id, -score, window, anchor))
        key = anchor[order] * self.low.shape[1] + window[order]
        order = order[np.arange(len(key)) - np.searchsorted(key, key) < self.k]
        return anchor[order], window[order], vec_id[order], score[order]

    def compare(self, some: np.ndarray, vectors: np.ndarray, ids: np.ndarray, labels: np.ndarray) -> None:
        product = self.anchors[some] @ vectors.T
        fits = (product >= self.least[some, None]) & (product <= self.most[some, None]) & ((self.labels[some, None] == labels) == self.same)
        anchor, column = np.nonzero(fits)
        score, vec_id, anchor = product[anchor, column].astype(np.int64), ids[column], some[anchor]
        for window in range(self.low.shape[1]):
            own = (score >= self.low[anchor, window]) & (score <= self.high[anchor, window]) & (vec_id != self.ids[anchor])
            self.held.append((anchor[own], np.full(own.sum(), window), vec_id[own], score[own]))
            self.size += own.sum()
        if self.size > HELD:
            self.held = [self.best()]
            self.size = len(self.held[0][0])

    def visit(self, some: np.ndarray, vectors: np.ndarray, ids: np.ndarray, labels: np.ndarray) -> None:
        """Search the tree over ``vectors`` for the anchors in ``some``."""
        if len(ids) > LEAF_ROWS:
            node = Node(split_points(vectors[:: max(1, len(vectors) // 64)], SPLITS))
            under = node.deal(vectors)
            if np.bincount(under).max() < len(ids):
                alive = node.reached(self.anchors[some], self.least[some], self.most[some])
                for j in np.unique(under):
                    own, left = under == j, some[alive[:, j]]
                    if len(left):
                        self.visit(left, vectors[own], ids[own], labels[own])
                return
        for begin in range(0, len(ids), LEAF_ROWS):
            part = slice(begin, begin + LEAF_ROWS)
            self.compare(some, vectors[part], ids[part], labels[part])


def hard_negatives(vectors: DataFrame, anchors: DataFrame, k: int = 5, least: int = 80) -> DataFrame:
    """For each anchor and each of its ``k`` best positives, the ``k`` best
    negatives that score at least ``least`` percent of the positive, and no
    more than it.

    Both tables have ``vec_id``, ``embedding`` and ``label``.  The score of two
    vectors is the inner product of their components, multiplied by ``SCALE``
    and rounded down; higher scores come first, ties by smaller ``vec_id``.
    Positives have the anchor's label and another id, negatives another label.
    Returns ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``,
    ``positive_score`` and ``negative_score``.

    Rows take no part if their id, label or vector is null, or a component is
    null, not finite or beyond ``LARGEST``.  Components that a shorter vector
    lacks count as 0.  Rows that repeat id and vector count once; of anchors
    with the same id the one with the smallest label and vector counts.  Other
    columns are ignored; an empty table gives an empty result.
    """
    fits = F.forall("embedding", lambda x: F.coalesce(F.abs(x) <= LARGEST, F.lit(False)))
    usable = lambda df: df.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & fits).select(F.col("vec_id").cast("long"), F.col("label").cast("long"), "embedding")
    rows = usable(vectors)
    asked = usable(anchors).groupBy(F.col("vec_id").alias("anchor_id")).agg(F.min(F.struct("label", "embedding")).alias("own")).select("anchor_id", "own.*").checkpoint()
    size = max(1, rows.agg(F.max(F.size("embedding"))).first()[0] or 0)
    chosen = rows.orderBy(F.xxhash64("vec_id", "embedding")).limit(SAMPLE).toArrow()
    if not len(chosen):
        return rows.sparkSession.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    sample, sample_ids, sample_labels = whole(chosen["embedding"], size), chosen["vec_id"].to_numpy(), chosen["label"].to_numpy()
    points = split_points(sample, CELLS)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """What this partition adds to the bounds of the first node."""
        node, counts = Node(points), np.zeros(len(points), np.int64)
        for batch in batches:
            if len(batch):
                counts += np.bincount(node.deal(whole(batch["embedding"], size)), minlength=len(points))
        i, j = np.indices(node.near.shape).reshape(2, -1)
        bounds = [node.near.ravel(), node.far.ravel(), node.short[j], node.long[j]]
        yield pa.record_batch([i, j, *bounds, counts[j]], ["i", "j", "near", "far", "short", "long", "rows"])

    measured = rows.select("embedding").mapInArrow(measure, "i long, j long, near double, far double, short double, long double, rows long")
    top, counts = Node(points), np.zeros(len(points), np.int64)
    # One row for each pair of split points.
    bounds = measured.groupBy("i", "j").agg(F.min("near"), F.max("far"), F.min("short"), F.max("long"), F.sum("rows")).collect()
    for i, j, near, far, short, long, n in bounds:
        top.near[i, j], top.far[i, j], top.short[j], top.long[j], counts[j] = near, far, short, long, n
    parts = [max(1, math.ceil(n / PART_ROWS)) for n in counts.tolist()]
    anchor_blocks = max(1, math.ceil(asked.count() / ANCHOR_ROWS))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cell = Node(points).deal(whole(batch["embedding"], size)) if len(batch) else np.empty(0, np.int64)
            yield batch.append_column("cell", pa.array(cell, pa.int32()))

    def bound(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A score that the anchor's ``k``-th positive reaches, from the sample."""
        for batch in batches:
            scores = whole(batch["embedding"], size) @ sample.T
            own = (batch["label"].to_numpy()[:, None] == sample_labels) & (batch["anchor_id"].to_numpy()[:, None] != sample_ids)
            # Repeated ids count once.
            own &= np.isin(np.arange(len(sample_ids)), np.unique(sample_ids, return_index=True)[1])
            scores = np.sort(np.where(own, scores, -np.inf), axis=1)
            low = scores[:, -k] if scores.shape[1] >= k else np.full(len(batch), -np.inf)
            window = pa.StructArray.from_arrays([pa.array(low), pa.array(np.full(len(low), np.inf))], ["low", "high"])
            yield batch.append_column("windows", pa.ListArray.from_arrays(pa.array(np.arange(len(low) + 1), pa.int32()), window))

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Add the cells that an anchor's windows reach."""
        for batch in batches:
            table = pa.Table.from_batches([batch])
            search = Search(table, size, True, k)
            alive = top.reached(search.anchors, search.least, search.most)
            yield batch.append_column("cells", pa.array([np.flatnonzero(x).tolist() for x in alive], pa.list_(pa.int32())))

    def matches(windows: DataFrame, same: bool) -> DataFrame:
        """``anchor_id``, number of the window, and the best matches in it."""

        def find(table: pa.Table, own: pa.Table) -> pa.Table:
            if not len(table) or not len(own):
                return pa.table([[]] * 4, pa.schema([("anchor_id", pa.int64()), ("place", pa.int32()), ("vec_id", pa.int64()), ("score", pa.int64())]))
            search, data = Search(own, size, same, k), whole(table["embedding"], size)
            ids, labels = table["vec_id"].to_numpy(), table["label"].to_numpy()
            # Copies of a row lie in the same part.
            once = np.unique(np.column_stack([ids, labels, data]), axis=0, return_index=True)[1] if len(np.unique(ids)) < len(ids) else slice(None)
            search.visit(np.arange(len(own)), data[once], ids[once], labels[once])
            anchor, window, vec_id, score = search.best()
            return pa.table([search.ids[anchor], window.astype(np.int32), vec_id, score], ["anchor_id", "place", "vec_id", "score"])

        every = lambda n: F.explode(F.sequence(F.lit(0), n - 1))
        n_parts = F.get(F.array(*map(F.lit, parts)), F.col("cell"))
        dealt = rows.mapInArrow(deal, "vec_id long, label long, embedding " + rows.schema["embedding"].dataType.simpleString() + ", cell int")
        dealt = dealt.withColumn("part", F.pmod(F.xxhash64("vec_id"), n_parts).cast("int")).select("*", every(F.lit(anchor_blocks)).alias("block"))
        sent = windows.mapInArrow(route, f"{windows.schema.toDDL()}, cells array<int>")
        sent = sent.withColumn("block", F.pmod(F.xxhash64("anchor_id"), F.lit(anchor_blocks)).cast("int"))
        sent = sent.select("*", F.explode("cells").alias("cell")).drop("cells").select("*", every(n_parts).alias("part"))
        key = ["cell", "part", "block"]
        found = dealt.groupBy(*key).cogroup(sent.groupBy(*key)).applyInArrow(find, FOUND)
        rank = F.row_number().over(Window.partitionBy("anchor_id", "place").orderBy(F.desc("score"), "vec_id"))
        return found.withColumn("rank", rank).filter(F.col("rank") <= k)

    bounded = asked.mapInArrow(bound, "anchor_id long, label long, embedding " + rows.schema["embedding"].dataType.simpleString() + ", windows array<struct<low:double,high:double>>")
    positives = matches(bounded, True).groupBy("anchor_id").agg(F.array_sort(F.collect_list(F.struct("rank", "vec_id", "score"))).alias("positives")).checkpoint()
    # Windows with no positive behind them are empty.
    ends = F.transform(F.sequence(F.lit(0), F.lit(k - 1)), lambda i: F.get("positives", i)["score"])
    low = lambda s: F.coalesce(F.ceil(s * least / 100).cast("double"), F.lit(math.inf))
    windows = F.transform(ends, lambda s: F.struct(low(s).alias("low"), F.coalesce(s.cast("double"), F.lit(-math.inf)).alias("high")))
    narrowed = asked.join(positives, "anchor_id").select("anchor_id", "label", "embedding", windows.alias("windows"))
    negatives = matches(narrowed, False).join(positives, "anchor_id")
    positive = F.get("positives", F.col("place"))
    return negatives.select(
        "anchor_id",
        positive["vec_id"].alias("positive_id"),
        "rank",
        F.col("vec_id").alias("negative_id"),
        positive["score"].alias("positive_score"),
        F.col("score").alias("negative_score"),
    )
