"""Language identification that labels spans of mixed-language text.

A word's script leaves only the languages that are written in it.  Each of
these scores the word by its letter sequences, and the best path through all
words, where every change of language costs a penalty, labels the spans.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Texts that the letter statistics are learned from, at most.
SAMPLE = 20_000

#: Buckets for hashed letter sequences.
BUCKETS = 2**15

#: What a change of language costs, in units of log-likelihood.
PENALTY = 12.0

#: A language is written in a script that holds this share of its letters.
SCRIPT_SHARE = 0.001

#: Characters that are scored at once, and texts that are labelled at once.
CHARACTERS = 1_000_000
GROUP_BYTES = 8_000_000

#: First and last code point of ranges of letters, with their script.  All
#: other letters have the script that their Unicode name begins with.
SCRIPTS = [
    (0x41, 0x5A, "Latin"), (0x61, 0x7A, "Latin"), (0xAA, 0xAA, "Latin"), (0xBA, 0xBA, "Latin"), (0xC0, 0xD6, "Latin"), (0xD8, 0xF6, "Latin"), (0xF8, 0x2AF, "Latin"),
    (0x370, 0x373, "Greek"), (0x376, 0x377, "Greek"), (0x386, 0x386, "Greek"), (0x388, 0x3FF, "Greek"), (0x400, 0x481, "Cyrillic"), (0x48A, 0x52F, "Cyrillic"),
    (0x531, 0x556, "Armenian"), (0x561, 0x587, "Armenian"), (0x5D0, 0x5EA, "Hebrew"), (0x620, 0x64A, "Arabic"), (0x66E, 0x6D3, "Arabic"), (0x750, 0x77F, "Arabic"),
    (0x900, 0x963, "Devanagari"), (0x980, 0x9E3, "Bengali"), (0xA00, 0xA5F, "Gurmukhi"), (0xA80, 0xAE3, "Gujarati"), (0xB80, 0xBE3, "Tamil"), (0xC00, 0xC63, "Telugu"),
    (0xE01, 0xE4E, "Thai"), (0x10A0, 0x10FF, "Georgian"), (0x1100, 0x11FF, "Hangul"), (0x1E00, 0x1EFF, "Latin"), (0x1F00, 0x1FFF, "Greek"),
    (0x3041, 0x30FF, "Kana"), (0x3400, 0x4DBF, "Han"), (0x4E00, 0x9FFF, "Han"), (0xAC00, 0xD7A3, "Hangul"), (0x20000, 0x323AF, "Han"),
]
#: Letters and signs lie in the first four planes of Unicode.
PLANES = 4 * 2**16

#: Scripts that Unicode names spell otherwise.
SPELLED = {"Cjk": "Han", "Ideographic": "Han", "Hiragana": "Kana", "Katakana": "Kana"}


def script_table() -> tuple[list[str], np.ndarray]:
    """The names of all scripts, and the number of each code point's script: 0
    for what is no letter.  Signs that are written onto letters belong to the
    words of their script."""
    listed = np.zeros(sys.maxunicode + 1, bool)
    numbers = {"": 0}
    table = np.zeros(sys.maxunicode + 1, np.int16)
    for first, last, name in SCRIPTS:
        listed[first : last + 1] = True
        table[first : last + 1] = numbers.setdefault(name, len(numbers))
    n_listed = len(numbers)
    signs = []
    for point in np.flatnonzero(~listed[:PLANES]).tolist():
        kind = unicodedata.category(chr(point))
        if kind[0] == "L" or kind in ("Mn", "Mc"):
            words = unicodedata.name(chr(point), "Other").title().split()
            name = words[1] if words[0] in ("Halfwidth", "Fullwidth") else words[0]
            name = SPELLED.get(name, name)
            if kind[0] == "L":
                table[point] = numbers.setdefault(name, len(numbers))
            else:
                signs.append((point, name))
    for point, name in signs:
        if numbers.get(name, 0) >= n_listed:
            table[point] = numbers[name]
    return list(numbers), table


NAMES, _SCRIPT = script_table()


@dataclass
class Words:
    """The words of some texts, and the hashed letter sequences of each."""

    text: np.ndarray  # number of each word's text
    begin: np.ndarray  # first and last letter within it
    stop: np.ndarray
    script: np.ndarray
    sequences: np.ndarray  # of every word in turn
    first: np.ndarray  # where each word's sequences begin


def words_of(texts: list[str]) -> Words:
    """Words are runs of letters of one script.  A letter's sequence is the
    letter, the two before it, and whether the word begins there."""
    lowered = [t.lower() if len(t.lower()) == len(t) else t for t in texts]
    points = np.frombuffer("\0".join([*lowered, ""]).encode("utf-32-le", "surrogatepass"), np.uint32)
    script = _SCRIPT[points]
    change = np.flatnonzero(np.concatenate([[True], script[1:] != script[:-1]])) if len(points) else np.empty(0, np.int64)
    stop = np.append(change[1:], len(points))
    change, stop = change[script[change] > 0], stop[script[change] > 0]
    letter = np.flatnonzero(script)
    value = np.where(script > 0, points, 0).astype(np.uint64)
    before = lambda n: np.concatenate([np.zeros(n, np.uint64), value[: len(value) - n]])
    mixed = (value << np.uint64(42) | before(1) << np.uint64(21) | before(2)) * np.uint64(0x9E3779B97F4A7C15)
    sequences = (mixed[letter] >> np.uint64(64 - BUCKETS.bit_length() + 1)).astype(np.int64)
    ends = np.cumsum([len(t) + 1 for t in texts])
    text = np.searchsorted(ends, change, "right")
    origin = np.concatenate([[0], ends])[text]
    size = stop - change
    return Words(text, change - origin, stop - origin, script[change], sequences, np.cumsum(size) - size)


@dataclass
class Languages:
    """Log-likelihoods of letter sequences, and the scripts of each language."""

    names: list[str]
    table: np.ndarray  # (buckets, languages)
    written: np.ndarray  # (scripts, languages)

    def scores(self, words: Words) -> np.ndarray:
        """A score for each word and language, relative to the word's best."""
        if not len(words.first):
            return np.zeros((0, len(self.names)), np.float32)
        scores = np.add.reduceat(self.table[words.sequences], words.first, axis=0)
        known = self.written[words.script]
        scores = np.where(known | ~known.any(1, keepdims=True), scores, -np.inf)
        return scores - scores.max(1, keepdims=True)


def fit_languages(docs: DataFrame, sample: int = SAMPLE) -> Languages:
    """Learn the languages in column ``lang`` from whole texts.

    The ``sample`` texts whose ids have the smallest hashes are used; sequences
    are counted by Spark, and what reaches the driver is a table of fixed size
    for each language.  Rows without a language or a text count for nothing.
    """
    chosen = docs.filter("lang is not null and text is not null").select("doc_id", "lang", F.xxhash64("doc_id").alias("rank"))
    chosen = chosen.orderBy("rank", "doc_id", "lang").limit(sample).select(F.col("doc_id").alias("chosen_id"), F.col("lang").alias("label"))
    texts = docs.select("doc_id", "lang", "text").join(F.broadcast(chosen.distinct()), (F.col("doc_id") == F.col("chosen_id")) & (F.col("lang") == F.col("label")))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[tuple[str, bool], np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist(), strict=True):
                words = words_of([text or ""])
                for scripts, keys, size in ((False, words.sequences, BUCKETS), (True, np.repeat(words.script, words.stop - words.begin), len(NAMES))):
                    total = seen.setdefault((lang, scripts), np.zeros(size, np.int64))
                    total += np.bincount(keys, minlength=size)
        for (lang, scripts), total in seen.items():
            full = np.flatnonzero(total)
            yield pa.record_batch({"lang": pa.array([lang] * len(full), pa.string()), "scripts": pa.array([scripts] * len(full)), "key": pa.array(full), "n": pa.array(total[full])})

    counts = texts.select("lang", "text").mapInArrow(count, "lang string, scripts boolean, key long, n long").groupBy("lang", "scripts", "key").agg(F.sum("n").alias("n")).toArrow()
    lang, scripts, key, n = (counts[c].to_numpy() for c in ("lang", "scripts", "key", "n"))
    names = sorted(set(lang.tolist()))
    column = np.array([names.index(x) for x in lang], np.int64)
    table, written = np.full((BUCKETS, len(names)), 0.5), np.zeros((len(NAMES), len(names)))
    if names:
        scripts = scripts.astype(bool)
        table[key[~scripts], column[~scripts]] += n[~scripts]
        written[key[scripts], column[scripts]] = n[scripts]
    return Languages(names, np.log(table / table.sum(0)).astype(np.float32), written > SCRIPT_SHARE * written.sum(0))


def best_path(scores: np.ndarray, texts: np.ndarray, n_texts: int, penalty: float) -> np.ndarray:
    """The language of each word on its text's best path, all texts in step."""
    size = np.bincount(texts, minlength=n_texts)
    order = np.argsort(-size, kind="stable")
    begin = (np.cumsum(size) - size)[order]
    longest = size[order]
    best = np.zeros((n_texts, scores.shape[1]), np.float32)
    came = np.empty(scores.shape, np.int8 if scores.shape[1] < 128 else np.int32)
    own = np.arange(scores.shape[1])
    active = np.searchsorted(-longest, -np.arange(longest[0] if n_texts else 0), "left")
    for step, n in enumerate(active):
        at, now = begin[:n] + step, best[:n]
        top = now.argmax(1)
        switched = now[np.arange(n), top] - penalty
        came[at] = np.where(now >= switched[:, None], own, top[:, None])
        best[:n] = np.maximum(now, switched[:, None]) + scores[at]
    path, here = np.empty(len(scores), np.int64), best.argmax(1)
    for step in range(len(active) - 1, -1, -1):
        n = active[step]
        at = begin[:n] + step
        path[at] = here[:n]
        here[:n] = came[at, here[:n]]
    return path


RESULT = "doc_id long, lang_pred string, score double, spans array<struct<start:long,stop:long,lang:string>>"


def identify_languages(docs: DataFrame, model: Languages, penalty: float = PENALTY) -> DataFrame:
    """The language of each whole text, and the spans of each language in it.

    Returns one row per input row: ``doc_id``; ``lang_pred``, the language with
    the most letters, ``und`` if the text is null or has no letters (or nothing
    was learned); ``score``, its share of the letters; ``spans``, in characters
    from 0, ``stop`` exclusive, from the first to the last letter of each.
    Other columns are ignored; an empty table gives an empty result.
    """

    def label(texts: list[str]) -> pa.Table | tuple:
        groups, size, begin = [], 0, 0
        for i, text in enumerate(texts):
            size += len(text)
            if size > CHARACTERS or i == len(texts) - 1:
                groups.append((begin, i + 1))
                begin, size = i + 1, 0
        parts = [(a, words_of(texts[a:b])) for a, b in groups]
        text = np.concatenate([w.text + a for a, w in parts])
        first, stop = (np.concatenate([getattr(w, c) for _, w in parts]) for c in ("begin", "stop"))
        n = len(model.names)
        if not n or not len(text):
            return ["und"] * len(texts), np.zeros(len(texts)), [[] for _ in texts]
        path = best_path(np.concatenate([model.scores(w) for _, w in parts]), text, len(texts), penalty)
        letters = np.bincount(text * n + path, stop - first, len(texts) * n).reshape(-1, n)
        total = letters.sum(1)
        share = letters.max(1) / np.maximum(total, 1)
        found = [model.names[i] if t else "und" for i, t in zip(letters.argmax(1), total, strict=True)]
        new = np.flatnonzero(np.concatenate([[True], (text[1:] != text[:-1]) | (path[1:] != path[:-1])]))
        last = np.append(new[1:], len(text)) - 1
        spans: list[list[dict]] = [[] for _ in texts]
        for t, a, b, lang in zip(text[new].tolist(), first[new].tolist(), stop[last].tolist(), path[new].tolist(), strict=True):
            spans[t].append({"start": a, "stop": b, "lang": model.names[lang]})
        return found, share, spans

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64()), ("lang", pa.string())]))
        for batch in batches:
            rows = max(1, batch.num_rows * GROUP_BYTES // max(1, batch.nbytes))
            for begin in range(0, batch.num_rows, rows):
                part = batch.slice(begin, rows)
                found, share, spans = label([t or "" for t in part["text"].to_pylist()])
                yield pa.record_batch({"doc_id": part["doc_id"].cast(pa.int64()), "lang_pred": pa.array(found, pa.string()), "score": pa.array(share), "spans": pa.array(spans, kind)})

    return docs.select("doc_id", "text").mapInArrow(run, RESULT)
