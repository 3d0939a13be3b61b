"""Near-duplicate documents by SimHash.

Fingerprints of eight bytes that differ in at most ``max_distance`` bits share
at least ``8 - max_distance`` bytes in place.  An inverted index lists
fingerprints under their bytes at several positions, chosen so that such a
pair meets in at least one list.  In each list the bytes that a pair shares in
place are tallied; pairs that reach the guaranteed number are verified bit by
bit and passed on as the fewest links that keep the list's near-duplicates
together.  Equal fingerprints enter the index once.

Fingerprints of a long list are listed again under every choice of the
guaranteed number of positions.  Only the few bytes left over can differ then,
which bounds a list to 65,536 fingerprints at a distance of 2 however many
documents there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.llm.components import connected_components
from clickpulse.llm.rows import row_key, without_rows

#: Words in a shingle.
SHINGLE = 3

#: Bits in which the fingerprints of near-duplicates may differ.
MAX_DISTANCE = 2

#: Fingerprints in a list that are compared without listing them again.
LONG_LIST = 4000

#: Shingles whose bits are counted at once.
COUNTED = 100_000


def fingerprint(text: str | None, shingle: int) -> int:
    """SimHash over the word shingles of ``text``, with ASCII letters lower-cased.

    A bit is 1 if more than half of the shingles' XXH64 hashes (seed 42) have
    it.  A text with fewer words than a shingle is one shingle; one without
    words has fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    width = min(shingle, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(width)), strict=False))
    n = len(words) - width + 1
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, 42) for s in shingles), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for begin in range(0, n, COUNTED):
        part = hashes[begin : begin + COUNTED]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle: int = SHINGLE, *carried: Column) -> DataFrame:
    """``doc_id``, the ``carried`` columns and ``print``, the fingerprint as a
    signed number, of each row."""
    rows = docs.select("text", F.col("doc_id").cast("long").alias("doc_id"), *carried)
    own = rows.drop("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(text.as_py(), shingle) for text in batch["text"]], np.uint64)
            yield pa.record_batch([*batch.columns[1:], pa.array(prints.view(np.int64))], [*batch.schema.names[1:], "print"])

    return rows.mapInArrow(run, own.schema.add("print", "long"))


def spanning_links(prints: np.ndarray, ends: np.ndarray, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between fingerprints of one list at most ``max_distance`` bits apart.

    Lists follow each other in ``prints`` and end at ``ends``.  All are
    compared in step: shared bytes are tallied first, and only pairs with
    enough of them are compared by bits.  A link is kept only if it joins two
    groups.
    """
    stop = np.repeat(ends, np.diff(ends, prepend=0))
    parent = list(range(len(prints)))
    left, right = [], []

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    here, step = np.arange(len(prints)), 1
    while len(here := here[here + step < stop[here]]):
        differ = prints[here] ^ prints[here + step]
        tally = (differ.view(np.uint8).reshape(-1, 8) == 0).sum(1)
        enough = tally >= 8 - max_distance
        near = np.bitwise_count(differ[enough]) <= max_distance
        for i in here[enough][near].tolist():
            a, b = root(i), root(i + step)
            if a != b:
                parent[max(a, b)] = min(a, b)
                left.append(i)
                right.append(i + step)
        step += 1
    return prints[left], prints[right]


def listed(prints: DataFrame, groups: int, max_distance: int) -> DataFrame:
    """``print`` under each ``posting`` of the index: its bytes in all but
    ``max_distance`` of ``groups`` groups of positions.

    So many differing bytes leave that many groups whole, whichever they are.
    """
    parts = np.array_split(np.arange(8), groups)
    masks = [sum(0xFF << 8 * int(i) for part in kept for i in part) for kept in combinations(parts, groups - max_distance)]
    signed = [m - 2**64 if m >= 2**63 else m for m in masks]
    postings = [F.struct(F.lit(i).alias("positions"), F.col("print").bitwiseAND(F.lit(m)).alias("shared")) for i, m in enumerate(signed)]
    return prints.select("print", F.explode(F.array(*postings)).alias("posting"))


def near_prints(prints: DataFrame, max_distance: int = MAX_DISTANCE, long_list: int = LONG_LIST) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints in column
    ``print`` that are at most ``max_distance`` bits apart."""
    if not 0 <= max_distance < 8:
        raise ValueError("fingerprints that differ in 8 bits may share no byte")
    # Fingerprints are few bytes, so Spark would list them all in a task or two.
    tasks = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    size = F.count(F.lit(1)).over(Window.partitionBy("posting"))
    first = listed(prints.repartition(tasks, "print"), min(8, max_distance + 2), max_distance).withColumn("size", size)
    again = listed(first.filter(F.col("size") > long_list).select("print").distinct(), 8, max_distance)
    gather = lambda postings: postings.groupBy("posting").agg(F.collect_list("print").alias("prints")).filter(F.size("prints") > 1)
    lists = gather(first.filter(F.col("size").between(2, long_list))).union(gather(again))

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch["prints"]
            ends = np.cumsum([len(x) for x in column], dtype=np.int64)
            a, b = spanning_links(column.flatten().to_numpy().view(np.uint64), ends, max_distance)
            yield pa.record_batch({"a": pa.array(a.view(np.int64)), "b": pa.array(b.view(np.int64))})

    return lists.select("prints").mapInArrow(verify, "a long, b long")


def with_first(printed: DataFrame, first: Column, max_distance: int) -> DataFrame:
    """``printed`` rows with ``first``, the smallest value of that aggregate in
    their group of near-duplicates."""
    classes = printed.groupBy("print").agg(first.alias("first"))
    grouped = connected_components(near_prints(classes.select("print"), max_distance))
    labelled = classes.join(grouped, classes["print"] == grouped["node"], "left").select("print", "first", F.coalesce("component", "print").alias("component"))
    smallest = labelled.groupBy("component").agg(F.min("first").alias("smallest"))
    named = labelled.join(smallest, "component").select(F.col("print").alias("of"), F.col("smallest").alias("first"))
    return printed.join(named, printed["print"] == named["of"]).drop("of")


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """The group of near-duplicates that each document belongs to.

    Returns one row per input row: ``doc_id``; ``print``, the SimHash
    fingerprint as a signed number; ``component_id``, the smallest ``doc_id``
    that links between fingerprints at most ``max_distance`` bits apart reach.

    Texts without words (null, empty, white space) have fingerprint 0 and link
    like any other.  Rows that repeat a ``doc_id`` are judged each by their
    text.  A null ``doc_id`` gets its group's smallest id, and null if no other
    is there.  Other columns are ignored; an empty table gives an empty result.
    """
    printed = fingerprints(docs, shingle).checkpoint()
    return with_first(printed, F.min("doc_id"), max_distance).select("doc_id", "print", F.col("first").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, shingle: int = SHINGLE, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``docs`` with exactly one row of each group of near-duplicates, all
    columns unchanged: one with the smallest id, and a null id only where the
    group has no other."""
    printed = fingerprints(docs, shingle, row_key().alias("row_key")).checkpoint()
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key"))
    return without_rows(docs, with_first(printed, first, max_distance).filter("row_key <> first.row_key"))
