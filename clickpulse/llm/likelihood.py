"""Log-likelihood of texts by prediction by partial matching.

Every byte is predicted from the five bytes before it.  A trie holds how often
each byte followed each context of five to two bytes in the training texts;
a byte that never followed the longest context is coded by an escape to the
next shorter one, where the bytes just ruled out are excluded, and at last as
any byte left.  An escape is as likely as all first occurrences in its
context together.

Documents are dealt into blocks.  A block sends each distinct string of six
bytes with its count to the part of the trie that holds its context's last two
bytes, which answers with the string's log-probability.  Words go the same way
by their hash and come back with their count, so texts are shuffled once and
the trie is as large as the corpus makes it.

Words are equal when their 64-bit hashes are: among n distinct words a word is
taken for another with probability n / 2^64.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpulse.llm import blocks

#: Bytes that never occur in UTF-8: before a text begins, and after it ends.
BEFORE, END = b"\xff", b"\xfe"

#: Bytes of the longest and the shortest context.
LONGEST, SHORTEST = 5, 2

#: Leading bits of a mark that hold the last two bytes before a predicted one.
CONTEXT_BITS = 16

#: Trailing bits of a mark of a context and its next byte that hold nothing.
UNUSED = np.uint64(64 - 8 * (LONGEST + 1))

POSTINGS = "block int, bucket int, marks binary, counts binary"
ANSWERS = "block int, bucket int, answers binary, total long, distinct long"
SCORED = "doc_id long, n_tokens long, n_known long, log_counts double, score double, total long, distinct long"


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def word_marks(texts: list[list[bytes]]) -> np.ndarray:
    """Hashes of all words, each text followed by the hash of its end."""
    place, distinct = pd.factorize(np.array([w for words in texts for w in (*words, b"")], object))
    return np.array([xxhash.xxh64_intdigest(w) for w in distinct], np.uint64)[place]


def byte_marks(texts: list[list[bytes]]) -> np.ndarray:
    """A mark for every byte of all texts and for their ends: the two bytes
    before it, spread over the leading bits, the others before those, and itself."""
    joined = b"".join(BEFORE * LONGEST + b" ".join(words) + END for words in texts)
    data = np.frombuffer(joined, np.uint8)
    place = np.flatnonzero(data != BEFORE[0])
    back = lambda n: data[place - n].astype(np.uint64)
    near = (back(1) << np.uint64(8) | back(2)) * np.uint64(40503) & np.uint64(0xFFFF)
    string = near
    for n in (*range(3, LONGEST + 1), 0):
        string = string << np.uint64(8) | back(n)
    return string << UNUSED


def counted(marks: np.ndarray, learned: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct marks in order, and how often each occurs where ``learned``."""
    known, first = grouped(np.sort(marks[learned]))
    every, _ = grouped(np.sort(np.concatenate([known, marks[~learned]])))
    result = np.zeros(len(every), np.uint64)
    result[np.searchsorted(every, known)] = np.diff(np.append(first, learned.sum()))
    return every, result


def grouped(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values of sorted ``keys`` and where each begins."""
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.empty(0, np.int64)
    return keys[first], first


def look_up(keys: np.ndarray, wanted: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The values of ``wanted`` in sorted ``keys``, 0 where they are missing."""
    at = np.searchsorted(keys, wanted)
    at[at == len(keys)] = 0
    return np.where(keys[at] == wanted, values[at], 0) if len(keys) else np.zeros(len(wanted), values.dtype)


def log_probabilities(strings: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Log10 probability of the last byte of each distinct string given those
    before it, the nearest first; ``counts`` are their numbers in training."""
    byte = strings & np.uint64(0xFF)
    result, open_ = np.zeros(len(strings)), np.ones(len(strings), bool)
    seen = counts > 0
    # Of the context one byte longer: bytes that followed it, and their count in this one.
    longer, after, held = np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
    entries, long_entries = None, None
    for order in range(LONGEST, SHORTEST - 1, -1):
        cut = np.uint64(8 * (LONGEST - order))
        context = strings >> np.uint64(8) >> cut
        key = context << np.uint64(8) | byte
        rank = np.argsort(key[seen], kind="stable")
        entries, first = grouped(key[seen][rank])
        number = np.add.reduceat(counts[seen][rank].astype(np.int64), first) if len(first) else np.empty(0, np.int64)
        nodes, first = grouped(entries >> np.uint64(8))
        total = np.add.reduceat(number, first) if len(first) else np.empty(0, np.int64)
        kinds = np.diff(np.append(first, len(entries)))
        if long_entries is not None and len(long_entries):
            same = (long_entries >> np.uint64(16)) << np.uint64(8) | (long_entries & np.uint64(0xFF))
            longer, first = grouped(long_entries >> np.uint64(8))
            held = np.add.reduceat(look_up(entries, same, number), first)
            after = np.diff(np.append(first, len(long_entries)))
        child = strings >> np.uint64(8) >> (cut - np.uint64(8)) if order < LONGEST else None
        left = look_up(nodes, context, total)
        new = look_up(nodes, context, kinds)
        if child is not None:
            left = left - look_up(longer, child, held)
            new = new - look_up(longer, child, after)
        own = look_up(entries, key, number)
        found = open_ & (own > 0)
        result[found] += np.log10(own[found] / (left + new)[found])
        open_ &= ~found
        escaped = open_ & (new > 0)
        result[escaped] += np.log10(new[escaped] / (left + new)[escaped])
        long_entries = entries
    rest = 256 - look_up(nodes, context, kinds)
    result[open_] -= np.log10(rest[open_])
    return result


def score_texts(docs: DataFrame, learned: Column) -> DataFrame:
    """How likely each text is, by a model of the texts where ``learned`` holds.

    A text is the sequence of its words, runs of anything but ASCII white
    space with A-Z lower-cased, and an end.  Returns one row per input row:
    ``doc_id``; ``n_tokens``, its words and the end; ``n_known``, those that
    occur in training; ``train_tokens``, the number of all in training;
    ``base_score``, the log10 probability of the words by their counts alone,
    each raised by a half; ``score``, the log10 probability of the words,
    joined by single spaces, and the end by partial matching.

    Null and empty texts are just an end.  A null ``learned`` counts as false.
    Rows that repeat a ``doc_id`` are scored and learned each; other columns
    are ignored; an empty table gives an empty result.
    """
    size = docs.agg(F.sum(F.octet_length(F.coalesce("text", F.lit(""))) + F.lit(16))).first()[0] or 0
    count = max(1, -(-size // blocks.BLOCK_BYTES))
    bits = min(CONTEXT_BITS, max(blocks.LEAST_BUCKET_BITS, count.bit_length()))
    block = F.pmod(F.xxhash64("doc_id", "text"), F.lit(count)).cast("int")
    dealt = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.coalesce(learned, F.lit(False)).alias("learned"), block.alias("block"))

    def marks(table: pa.Table) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Lengths of the texts in marks, and all marks: of words, then of bytes."""
        texts = [words_of(t) for t in table["text"].to_pylist()]
        sizes = [len(words) + 1 for words in texts], [sum(map(len, words)) + max(1, len(words)) for words in texts]
        learned = table["learned"].to_numpy()
        return [(np.array(n), make(texts), np.repeat(learned, n)) for n, make in zip(sizes, (word_marks, byte_marks), strict=True)]

    def send(key: tuple, table: pa.Table) -> pa.Table:
        parts = []
        for kind, (_, found, learned) in enumerate(marks(table)):
            every, counts = counted(found, learned)
            _, begin = blocks.by_bucket(every, bits)
            full = np.flatnonzero(np.diff(begin))
            cut = lambda values, pack: pa.array([pack(values[begin[b] : begin[b + 1]]) for b in full], pa.binary())
            number = pa.array([key[0].as_py()] * len(full), pa.int32())
            parts.append(pa.table([number, pa.array(full + (kind << bits), pa.int32()), cut(every, blocks.increasing), cut(counts, blocks.planes)], ["block", "bucket", "marks", "counts"]))
        return pa.concat_tables(parts)

    def answer(key: tuple, table: pa.Table) -> pa.Table:
        sent = [blocks.from_increasing(x) for x in table["marks"].to_pylist()]
        counts = np.concatenate([blocks.from_planes(x) for x in table["counts"].to_pylist()])
        every, place = np.unique(np.concatenate(sent), return_inverse=True)
        total = np.bincount(place, counts, len(every)).astype(np.int64)
        words = key[0].as_py() >> bits == 0
        values = total.astype(np.uint64) if words else log_probabilities(every >> UNUSED, total).astype(np.float32)
        pack = blocks.planes if words else np.ndarray.tobytes
        answers = [pack(x) for x in np.split(values[place], np.cumsum([len(x) for x in sent])[:-1])]
        # What a bucket adds to the corpus's totals travels with its first answer.
        once = lambda n: pa.array([int(n) if words else 0] + [0] * (len(sent) - 1), pa.int64())
        return table.select(["block", "bucket"]).append_column("answers", pa.array(answers, pa.binary())).append_column("total", once(total.sum())).append_column("distinct", once((total > 0).sum()))

    def score(table: pa.Table, answers: pa.Table) -> pa.Table:
        back = answers.sort_by("bucket")
        buckets, packed = back["bucket"].to_numpy(), back["answers"].to_pylist()
        values: list[np.ndarray] = []
        for kind, (n, found, _) in enumerate(marks(table)):
            unpack: Callable = (lambda x: np.frombuffer(x, np.float32)) if kind else blocks.from_planes
            own = np.concatenate([unpack(x) for b, x in zip(buckets, packed, strict=True) if b >> bits == kind])
            place, distinct = pd.factorize(found)
            value = own[np.argsort(np.argsort(distinct))][place].astype(np.float64)
            begin = np.cumsum(n) - n
            sums = (value > 0, np.log10(value + 0.5)) if kind == 0 else (value,)
            values += [n, *(np.add.reduceat(x.astype(np.float64), begin) for x in sums)]
        n_tokens, known, logs, _, scores = values
        once = lambda name: np.concatenate([[back[name].to_numpy().sum()], np.zeros(len(table) - 1, np.int64)])
        return pa.table([table["doc_id"], n_tokens, known.astype(np.int64), logs, scores, once("total"), once("distinct")], [c.split()[0] for c in SCORED.split(", ")])

    answers = dealt.groupBy("block").applyInArrow(send, POSTINGS).groupBy("bucket").applyInArrow(answer, ANSWERS)
    scored = dealt.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(score, SCORED).checkpoint()
    total, distinct = scored.agg(F.coalesce(F.sum("total"), F.lit(0)), F.coalesce(F.sum("distinct"), F.lit(0))).first()
    base = F.col("log_counts") - F.col("n_tokens") * F.log10(F.lit(total + 0.5 * (distinct + 1)))
    return scored.select("doc_id", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), base.alias("base_score"), "score")
