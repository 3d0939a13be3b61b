"""Finding what documents share, with each text shuffled once.

Documents are dealt into blocks of a few megabytes by a hash of their id.
Each block reduces what it looks for to 64-bit fingerprints and sends every
distinct one to the bucket that its leading bits name; a bucket sees all the
blocks that hold a fingerprint and answers with one bit for each.  Answers
come in the order the block sent the fingerprints in, so they need no
addresses, and a passage that a third of all documents share costs one entry a
block, not one a document.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bytes of text in a block, on average; tasks hold one block at a time.
BLOCK_BYTES = 4_000_000

#: Leading bits of a fingerprint that name its bucket, at least.
LEAST_BUCKET_BITS = 8

POSTINGS = "block int, bucket int, marks binary, ids binary"
ANSWERS = "block int, bucket int, answers binary"


def in_blocks(docs: DataFrame) -> tuple[DataFrame, int]:
    """``doc_id``, ``text`` and ``block`` of each row, and the number of bits for buckets.

    Both frames that group by ``block`` afterwards share one shuffle.
    """
    size = docs.agg(F.sum(F.octet_length(F.coalesce("text", F.lit(""))) + F.lit(16))).first()[0] or 0
    blocks = max(1, math.ceil(size / BLOCK_BYTES))
    block = F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).cast("int")
    return docs.select("doc_id", "text", block.alias("block")), max(LEAST_BUCKET_BITS, math.ceil(math.log2(blocks)))


def rows_of(table: pa.Table) -> tuple[list[int | None], np.ndarray, list[bytes]]:
    """A block's documents by id, then text: ids, ids as unsigned sort keys, and
    texts as UTF-8.  Null ids come last; null texts are empty."""
    ids, texts = table["doc_id"].to_pylist(), table["text"].cast(pa.binary()).to_pylist()
    rows = sorted((i is None, i or 0, t or b"") for i, t in zip(ids, texts, strict=True))
    keys = np.array([2**64 - 1 if null else i + 2**63 for null, i, _ in rows], np.uint64)
    return [None if null else i for null, i, _ in rows], keys, [t for *_, t in rows]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def rolling(values: np.ndarray, width: int) -> np.ndarray:
    """Rabin-Karp hash, modulo 2^64, of every ``width`` consecutive values.

    Hashes of spans of 1, 2, 4, ... values are joined into those of ``width``.
    """
    if len(values) < width:
        return np.empty(0, np.uint64)
    base, n = 0x9E3779B97F4A7C15, len(values) - width + 1
    done, offset, span, hashes = np.zeros(n, np.uint64), 0, 1, values
    while True:
        if width & span:
            done = done * np.uint64(pow(base, span, 2**64)) + hashes[offset : offset + n]
            offset += span
        if 2 * span > width:
            return done
        hashes = hashes[:-span] * np.uint64(pow(base, span, 2**64)) + hashes[span:]
        span *= 2


def planes(values: np.ndarray, width: int = 8) -> bytes:
    """The lowest ``width`` bytes of 64-bit values, bytes of equal rank together,
    so that leading zeros compress away."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(-1, 8)[:, :width].T).tobytes()


def from_planes(data: bytes, width: int = 8) -> np.ndarray:
    values = np.zeros((len(data) // width, 8), np.uint8)
    values[:, :width] = np.frombuffer(data, np.uint8).reshape(width, -1).T
    return values.view(np.uint64).ravel()


def increasing(values: np.ndarray) -> bytes:
    """Values that don't decrease, as planes of their differences."""
    return planes(np.diff(values, prepend=np.uint64(0)))


def from_increasing(data: bytes) -> np.ndarray:
    return np.cumsum(from_planes(data), dtype=np.uint64)


def by_bucket(marks: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The order that puts fingerprints by bucket and keeps it otherwise, and where each bucket begins."""
    buckets = (marks >> np.uint64(64 - bits)).astype(np.uint16 if bits <= 16 else np.uint32)
    return np.argsort(buckets, kind="stable"), np.concatenate([[0], np.cumsum(np.bincount(buckets, minlength=2**bits))])


def postings(block: int, marks: np.ndarray, ids: np.ndarray | None, bits: int) -> pa.Table:
    """What a block sends: its distinct fingerprints and, where given, the
    non-decreasing sort keys of the documents that hold them first."""
    order, begin = by_bucket(marks, bits)
    marks = marks[order]
    ids = ids[order] if ids is not None else None
    full = np.flatnonzero(np.diff(begin))
    cut = lambda values, pack: [pack(values[begin[b] : begin[b + 1]]) for b in full]
    return pa.table(
        {
            "block": pa.array([block] * len(full), pa.int32()),
            "bucket": pa.array(full, pa.int32()),
            # The bucket names the leading byte.
            "marks": pa.array(cut(marks, lambda x: planes(x, 7)), pa.binary()),
            "ids": pa.array(cut(ids, increasing) if ids is not None else [b""] * len(full), pa.binary()),
        }
    )


def answer(table: pa.Table) -> pa.Table:
    """For each fingerprint of a bucket: did another block send it, for a
    smaller document where documents are given?"""
    sent = [from_planes(x, 7) for x in table["marks"].to_pylist()]
    marks = np.concatenate(sent)
    order = np.argsort(marks)
    ranked = marks[order]
    begin = np.flatnonzero(np.concatenate([[True], ranked[1:] != ranked[:-1]]))
    size = np.diff(np.append(begin, len(marks)))
    yes = np.empty(len(marks), bool)
    ids = np.concatenate([from_increasing(x) for x in table["ids"].to_pylist()])
    if len(ids):
        yes[order] = ids[order] > np.repeat(np.minimum.reduceat(ids[order], begin), size)
    else:
        yes[order] = np.repeat(size > 1, size)
    ends = np.cumsum([len(x) for x in sent])[:-1]
    return table.select(["block", "bucket"]).append_column("answers", pa.array([np.packbits(x).tobytes() for x in np.split(yes, ends)], pa.binary()))


def answered(table: pa.Table, marks: np.ndarray, bits: int) -> np.ndarray:
    """The answers to a block, in the order of the ``marks`` it made its postings from."""
    order, begin = by_bucket(marks, bits)
    yes = np.zeros(len(marks), bool)
    for bucket, packed in zip(table["bucket"].to_pylist(), table["answers"].to_pylist(), strict=True):
        own = order[begin[bucket] : begin[bucket + 1]]
        yes[own] = np.unpackbits(np.frombuffer(packed, np.uint8), count=len(own)).astype(bool)
    return yes


def covered(starts: np.ndarray, width: int) -> np.ndarray:
    """Which places lie within ``width`` of a marked start at or before them."""
    total = np.cumsum(starts, dtype=np.int64)
    total[width:] -= total[:-width].copy()
    return total > 0


def spans(mask: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Maximal runs of ``mask`` that don't cross ``ends``: starts, stops, and the number before each end."""
    edge = np.zeros(len(mask) + 1, bool)
    edge[ends] = True
    edge[0] = True
    before, here = np.concatenate([[False], mask]), np.concatenate([mask, [False]])
    start = np.flatnonzero(here & (~before | edge))
    stop = np.flatnonzero(before & (~here | edge))
    return start, stop, np.searchsorted(start, ends)


def span_lists(mask: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Per document that ends at ``ends``, its runs of ``mask`` as ``{start, stop}`` from its own start."""
    start, stop, upto = spans(mask, ends)
    counts = np.diff(upto, prepend=0)
    origin = np.repeat(np.concatenate([[0], ends[:-1]]), counts) if len(ends) else start
    items = pa.StructArray.from_arrays([pa.array(start - origin, pa.int64()), pa.array(stop - origin, pa.int64())], ["start", "stop"])
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], upto]), pa.int32()), items)
