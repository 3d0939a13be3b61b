"""Removing long byte strings that documents share, with suffix arrays.

A string of ``LENGTH`` bytes that two documents share has the same smallest
``GRAM``-byte hash inside it in both, so shared strings can only lie around
grams that occur in more than one document.  The text around those is sent to
one place per gram, where a suffix array brings equal strings together:
suffixes smaller than their successor are sorted directly, all others are
induced from them by a scan over the buckets of first bytes, and common
prefixes of neighbours show which strings are equal and which document has
each first.  A block sends text that it repeats only once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from clickpulse.llm import blocks

#: Bytes that two documents must share.
LENGTH = 50

#: Bytes of the grams that route shared strings.
GRAM = 20

REGIONS = "block int, bucket int, regions array<binary>, places binary, ids binary, spans binary, sources binary"
FOUND = "block int, places binary, spans binary, sources binary"
RESULT = "doc_id long, n_bytes long, removed array<struct<start:long,stop:long>>, kept binary"


# --- suffix array ---------------------------------------------------------


def byte_words(text: np.ndarray) -> np.ndarray:
    """At each position the next 8 bytes as one big-endian number, zero-padded."""
    padded = np.concatenate([text, np.zeros(8, np.uint8)]).astype(np.uint64)
    pairs = padded[:-1] << np.uint64(8) | padded[1:]
    fours = pairs[:-2] << np.uint64(16) | pairs[2:]
    return (fours[:-4] << np.uint64(32) | fours[4:])[: len(text)]


def sort_directly(words: np.ndarray, suffixes: np.ndarray, depth: int) -> np.ndarray:
    """``suffixes`` by their first ``depth`` bytes or more, 8 at a time; later
    rounds sort only what is still tied."""
    key = words[suffixes]
    order = np.argsort(key, kind="stable")
    suffixes, key = suffixes[order], key[order]
    new = np.concatenate([[True], key[1:] != key[:-1]])
    for offset in range(8, depth, 8):
        tied = ~new | np.append(~new[1:], False)
        at = np.flatnonzero(tied)
        if not len(at):
            break
        group, items = np.cumsum(new)[at], suffixes[at]
        key = np.where(items + offset < len(words), words[np.minimum(items + offset, len(words) - 1)], 0)
        order = np.lexsort((key, group))
        suffixes[at] = items[order]
        key = key[order]
        new[at[1:]] |= key[1:] != key[:-1]
    return suffixes


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """All suffixes of ``text`` sorted by their first ``depth`` bytes at least.

    Two-stage sorting.  A suffix is smaller than its successor if the first
    byte that differs from its own is larger.  Those are sorted directly; they
    end each bucket of suffixes with the same first byte.  Read from the
    smallest bucket on, every suffix in its final place then puts its
    predecessor, if that is no such suffix, next in the predecessor's bucket.
    """
    n = len(text)
    if not n:
        return np.empty(0, np.int64)
    runs = np.flatnonzero(np.concatenate([[True], text[1:] != text[:-1]]))
    heads = text[runs]
    smaller = np.repeat(np.append(heads[:-1] < heads[1:], False), np.diff(np.append(runs, n)))
    sizes = np.bincount(text, minlength=256)
    begin = np.cumsum(sizes) - sizes
    direct = sort_directly(byte_words(text), np.flatnonzero(smaller), depth)
    n_direct = np.bincount(text[direct], minlength=256)
    upto = np.cumsum(n_direct)
    ranked = np.empty(n, np.int64)
    filled = begin.copy()
    ranked[filled[text[-1]]] = n - 1
    filled[text[-1]] += 1
    for byte in np.flatnonzero(sizes):
        last = ranked[begin[byte] : filled[byte]]
        while len(last):  # a run of equal bytes induces within its own bucket
            last = last[last > 0] - 1
            last = last[(text[last] == byte) & ~smaller[last]]
            ranked[filled[byte] : filled[byte] + len(last)] = last
            filled[byte] += len(last)
        ranked[filled[byte] : begin[byte] + sizes[byte]] = direct[upto[byte] - n_direct[byte] : upto[byte]]
        before = ranked[begin[byte] : begin[byte] + sizes[byte]]
        before = before[before > 0] - 1
        before = before[text[before] > byte]
        heads = text[before]
        order = np.argsort(heads, kind="stable")
        counts = np.bincount(heads, minlength=256)
        within = np.arange(len(before)) - np.repeat(np.cumsum(counts) - counts, counts)
        ranked[np.repeat(filled, counts) + within] = before[order]
        filled += counts
    return ranked


def common_prefixes(text: np.ndarray, ranked: np.ndarray, most: int) -> np.ndarray:
    """Length of the prefix that each suffix shares with the one before it, up to ``most``."""
    shared = np.zeros(len(ranked), np.int64)
    equal = np.arange(1, len(ranked))
    for length in range(most):
        left, right = ranked[equal - 1] + length, ranked[equal] + length
        same = (left < len(text)) & (right < len(text))
        same[same] = text[left[same]] == text[right[same]]
        equal = equal[same]
        shared[equal] += 1
    return shared


# --- routing --------------------------------------------------------------


def grams(text: np.ndarray, ends: np.ndarray, length: int, gram: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of consecutive ``length``-byte strings that share their smallest
    gram: first string, last string, and the gram's fingerprint."""
    hashes = blocks.mixed(blocks.rolling(text.astype(np.uint64) + np.uint64(1), gram))
    if len(text) < length:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64)
    # The position in the lower half breaks ties and names the smallest gram.
    least = hashes & np.uint64(0xFFFFFFFF00000000) | np.arange(len(hashes), dtype=np.uint64)
    width, span = length - gram + 1, 1
    while 2 * span <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if width > span:
        least = np.minimum(least[: span - width], least[width - span :])
    at = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    for end in ends:  # strings that would cross the end of a document
        at[max(0, end - length + 1) : end] = -1
    first = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1]]))
    last = np.append(first[1:], len(at)) - 1
    inside = at[first] >= 0
    first, last = first[inside], last[inside]
    return first, last, blocks.mixed(hashes[at[first]] + np.uint64(1))


def _block(table: pa.Table, length: int, gram: int):
    ids, keys, texts = blocks.rows_of(table)
    ends = np.cumsum([len(t) for t in texts])
    text = np.frombuffer(b"".join(texts), np.uint8)
    first, last, marks = grams(text, ends, length, gram)
    return ids, keys, text, ends, first, last, marks, np.searchsorted(ends, first, "right")


def earliest_holders(regions: pa.Array, ids: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every ``length``-byte string in distinct ``regions``, the smallest of
    the ``ids`` of regions that hold it.  ``ids`` has each region's smallest.

    Returns the holders of all strings, region after region, and where each
    region's strings begin, and their number.
    """
    offsets = np.frombuffer(regions.buffers()[1], np.int32, len(regions) + 1, regions.offset * 4).astype(np.int64)
    text = np.frombuffer(regions.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    offsets -= offsets[0]
    strings = np.diff(offsets) - length + 1
    ranked = suffix_array(text, length)
    shared = common_prefixes(text, ranked, length)
    owner = np.searchsorted(offsets, ranked, "right") - 1
    whole = ranked + length <= offsets[owner + 1]
    # Suffixes too near a region's end hold no whole string.  They may stand
    # between equal ones, all of whose prefixes they then share.
    new = np.cumsum(shared < length)[whole]
    ranked, owner = ranked[whole], owner[whole]
    begin = np.flatnonzero(np.concatenate([[True], new[1:] != new[:-1]]))
    least = np.repeat(np.minimum.reduceat(ids[owner], begin), np.diff(np.append(begin, len(ranked))))
    firsts = np.cumsum(strings) - strings
    holders = np.empty(strings.sum(), np.uint64)
    holders[firsts[owner] + ranked - offsets[owner]] = least
    return holders, firsts, strings


def routed_regions(dealt: DataFrame, bits: int, length: int, gram: int) -> DataFrame:
    """The text around shared grams, by the bucket that compares it.

    Each block sends a distinct region once, from its first place.  Its repeats
    go to a bucket of the block's own, past the number of the others, which
    hands them back: ``places``, ``spans`` (in starts of strings) and
    ``sources``, one more than the place whose losses they share, or 0 if all
    their strings go.
    """

    def send(key: tuple, table: pa.Table) -> pa.Table:
        *_, marks, _ = _block(table, length, gram)
        return blocks.postings(key[0].as_py(), np.unique(marks), None, bits)

    def route(key: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
        _, keys, text, _, first, last, marks, doc = _block(table, length, gram)
        known, which = np.unique(marks, return_inverse=True)
        low, high = np.full(len(known), len(keys)), np.full(len(known), -1)
        np.minimum.at(low, which, doc)
        np.maximum.at(high, which, doc)
        shared = blocks.answered(answers, known, bits) | (low < high)
        own = np.flatnonzero(shared[which])
        order, begin = blocks.by_bucket(marks[own], bits)
        own, data = own[order], text.tobytes()
        seen: dict[bytes, int] = {}
        same = np.fromiter((seen.setdefault(data[a : b + length], i) for i, (a, b) in enumerate(zip(first[own], last[own], strict=True))), np.int64, len(own))
        new = same == np.arange(len(own))
        begin = np.concatenate([[0], np.cumsum(new)])[begin]
        regions, sent = list(seen), own[new]
        full = np.flatnonzero(np.diff(begin))
        cut = lambda values: [values[begin[b] : begin[b + 1]] for b in full]
        # A repeat goes whole if its document comes later than the region's
        # first; in the same document it loses what the first place loses.
        again = np.flatnonzero(~new)
        again = again[np.argsort(own[again])]
        copy, origin = own[again], own[same[again]]
        source = np.where(keys[doc[copy]] > keys[doc[origin]], 0, first[origin] + 1)
        block, none = key[0].as_py(), [None] * len(full)
        return pa.table(
            {
                "block": pa.array([block] * (len(full) + 1), pa.int32()),
                "bucket": pa.array([*full.tolist(), 2**bits + block], pa.int32()),
                "regions": pa.array([*cut(regions), []], pa.list_(pa.binary())),
                "places": pa.array([blocks.increasing(x.astype(np.uint64)) for x in [*cut(first[sent]), first[copy]]], pa.binary()),
                "ids": pa.array([*map(blocks.increasing, cut(keys[doc[sent]])), None], pa.binary()),
                "spans": pa.array([*none, blocks.planes((last[copy] - first[copy] + 1).astype(np.uint64))], pa.binary()),
                "sources": pa.array([*none, blocks.planes(source.astype(np.uint64))], pa.binary()),
            }
        )

    answers = dealt.groupBy("block").applyInArrow(send, blocks.POSTINGS).groupBy("bucket").applyInArrow(blocks.answer, blocks.ANSWERS)
    return dealt.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(route, REGIONS)


def shared_strings(docs: DataFrame, length: int = LENGTH, gram: int = GRAM) -> DataFrame:
    """Each document without the byte strings that an earlier one holds too.

    A byte goes if it lies in a string of ``length`` bytes that also starts in
    a document with a smaller ``doc_id``.  Strings never cross documents, may
    overlap, and are judged on the input.

    Returns one row per input row: ``doc_id``; ``n_bytes`` of the UTF-8 text;
    ``removed``, the maximal runs of removed bytes, from 0, ``stop``
    exclusive; ``kept``, the remaining bytes, which may split characters.
    Null and empty texts have no bytes.  Rows that repeat a ``doc_id`` take
    nothing from each other; a null id is larger than all others.  Other
    columns are ignored; an empty table gives an empty result.
    """
    dealt, bits = blocks.in_blocks(docs)

    def compare(key: tuple, table: pa.Table) -> pa.Table:
        if key[0].as_py() >= 2**bits:
            return table.select(["block", "places", "spans", "sources"])
        places = [blocks.from_increasing(x) for x in table["places"].to_pylist()]
        ids = np.concatenate([blocks.from_increasing(x) for x in table["ids"].to_pylist()])
        regions = table["regions"].combine_chunks()
        coded = pc.dictionary_encode(regions.flatten())
        coded = coded.combine_chunks() if isinstance(coded, pa.ChunkedArray) else coded
        which = coded.indices.to_numpy(zero_copy_only=False)
        smallest = np.full(len(coded.dictionary), 2**64 - 1, np.uint64)
        np.minimum.at(smallest, which, ids)
        holders, firsts, strings = earliest_holders(coded.dictionary, smallest, length)
        # Each region's strings that an earlier document holds, as runs of starts.
        n = strings[which]
        inner = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        gone = holders[np.repeat(firsts[which], n) + inner] < np.repeat(ids, n)
        start, stop, upto = blocks.spans(gone, np.cumsum(n))
        region = np.repeat(np.arange(len(n)), np.diff(upto, prepend=0))
        at = np.concatenate(places).astype(np.int64)[region] + start - (np.cumsum(n) - n)[region]
        sent = np.repeat(np.arange(len(places)), [len(x) for x in places])[region]
        cut = np.searchsorted(sent, np.arange(1, len(places)))
        return pa.table(
            {
                "block": table["block"],
                "places": pa.array([blocks.increasing(x.astype(np.uint64)) for x in np.split(at, cut)], pa.binary()),
                "spans": pa.array([blocks.planes(x.astype(np.uint64)) for x in np.split(stop - start, cut)], pa.binary()),
                "sources": pa.nulls(len(places), pa.binary()),
            }
        )

    def cut(table: pa.Table, found: pa.Table) -> pa.Table:
        ids, _, texts = blocks.rows_of(table)
        ends = np.cumsum([len(t) for t in texts])
        starts, repeats = np.zeros(ends[-1], bool), []
        for places, sizes, sources in zip(*(found[c].to_pylist() for c in ("places", "spans", "sources")), strict=True):
            place, size = blocks.from_increasing(places).astype(np.int64), blocks.from_planes(sizes).astype(np.int64)
            inner = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
            at = np.repeat(place, size) + inner
            if sources is None:
                starts[at] = True
            else:
                source = np.repeat(blocks.from_planes(sources).astype(np.int64), size)
                repeats.append((at, source == 0, np.maximum(source - 1, 0) + inner))
        for at, whole, source in repeats:
            starts[at] = whole | starts[source]
        gone = blocks.covered(starts, length)
        kept, begin = [], 0
        for text, end in zip(texts, ends, strict=True):
            own = gone[begin:end]
            kept.append(np.frombuffer(text, np.uint8)[~own].tobytes() if own.any() else text)
            begin = end
        return pa.table(
            {
                "doc_id": pa.array(ids, pa.int64()),
                "n_bytes": pa.array(np.diff(ends, prepend=0), pa.int64()),
                "removed": blocks.span_lists(gone, ends),
                "kept": pa.array(kept, pa.binary()),
            }
        )

    found = routed_regions(dealt, bits, length, gram).groupBy("bucket").applyInArrow(compare, FOUND)
    return dealt.groupBy("block").cogroup(found.groupBy("block")).applyInArrow(cut, RESULT)
