"""Removing passages that repeat across or within documents.

The Rabin-Karp hash of every window of ``WINDOW`` consecutive words is counted
over all documents; a window whose words also start earlier is a repeat, and
overlapping repeats merge into maximal intervals, which are cut out.

Windows are equal when their 64-bit hashes are.  Over n windows in the corpus,
a window that is no repeat is taken for one with probability n / 2^64: one in
10^10 at 2 billion windows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from clickpulse.llm import blocks

#: Words in a window.
WINDOW = 20

RESULT = "doc_id long, n_words long, removed array<struct<start:long,stop:long>>, text string"


def window_marks(texts: list[bytes], window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Over the words of all texts in a row: where each text ends, the starts
    of the windows that lie in one text, and their hashes."""
    hashes, ends, n = [], [], 0
    for text in texts:
        words = text.split()
        hashes.append(np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words)))
        ends.append(n := n + len(words))
    ends = np.array(ends, np.int64)
    marks = blocks.mixed(blocks.rolling(np.concatenate(hashes), window))
    inside = np.ones(len(marks), bool)
    for end in ends:
        inside[max(0, end - window + 1) : end] = False
    starts = np.flatnonzero(inside)
    return ends, starts, marks[starts]


def distinct(marks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each distinct value occurs first, in order, and which values came before."""
    first = np.sort(np.unique(marks, return_index=True)[1])
    again = np.ones(len(marks), bool)
    again[first] = False
    return first, again


def repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Each document without the words of its repeated windows.

    Words are runs of anything but ASCII white space.  A word goes if it lies
    in a window of ``window`` words that also starts earlier: in a document
    with a smaller ``doc_id``, or earlier in the same one.  All windows are
    judged on the input.

    Returns one row per input row: ``doc_id``; ``n_words``; ``removed``, the
    maximal intervals of removed words, from 0, ``stop`` exclusive; ``text``,
    the words that stay, joined by single spaces.  Null and empty texts have no
    words; texts shorter than a window lose none.  Rows that repeat a
    ``doc_id`` count as one document's parts in the order of their text, null
    ids as one last document.  Other columns are ignored; an empty table gives
    an empty result.
    """
    dealt, bits = blocks.in_blocks(docs)

    def send(key: tuple, table: pa.Table) -> pa.Table:
        _, keys, texts = blocks.rows_of(table)
        ends, starts, marks = window_marks(texts, window)
        first, _ = distinct(marks)
        return blocks.postings(key[0].as_py(), marks[first], keys[np.searchsorted(ends, starts[first], "right")], bits)

    def cut(table: pa.Table, answers: pa.Table) -> pa.Table:
        ids, _, texts = blocks.rows_of(table)
        ends, starts, marks = window_marks(texts, window)
        first, again = distinct(marks)
        again[first] = blocks.answered(answers, marks[first], bits)
        repeats = np.zeros(ends[-1], bool)
        repeats[starts[again]] = True
        gone = blocks.covered(repeats, window)
        kept, begin = [], 0
        for text, end in zip(texts, ends, strict=True):
            words = text.split()
            own = gone[begin:end]
            kept.append(b" ".join([words[i] for i in np.flatnonzero(~own)] if own.any() else words))
            begin = end
        return pa.table(
            {
                "doc_id": pa.array(ids, pa.int64()),
                "n_words": pa.array(np.diff(ends, prepend=0), pa.int64()),
                "removed": blocks.span_lists(gone, ends),
                "text": pa.array(kept, pa.binary()).cast(pa.string()),
            }
        )

    sent = dealt.groupBy("block").applyInArrow(send, blocks.POSTINGS)
    answers = sent.groupBy("bucket").applyInArrow(blocks.answer, blocks.ANSWERS)
    return dealt.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(cut, RESULT)
