"""Licence scan by a positional rare-token index.

The index lists, for the rarest words of every licence phrase, which phrases
hold the word and where in them.  A document's licence words are looked up
rarest first; each posting proposes where its phrase would have to begin, and
only places that every indexed word of the phrase agrees on are compared with
the whole phrase.  A licence is named when all its mandatory phrases occur.

Everything runs as built-in expressions on the row that holds the text, so a
scan needs no shuffle and no document or source can be a hot key.
"""

from __future__ import annotations

import math
import string
from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What separates words, in text of either case; A-Z is lower-cased in words.
SEPARATOR = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"

#: Phrases whose places are counted, with the labels they give.
BASE_PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

#: Mandatory phrases per licence: the wording its notice cannot do without.
LICENSES = {
    "agpl": ["gnu affero general public license"],
    "apache-2.0": ["apache license", "version 2 0"],
    "bsd": ["redistribution and use in source and binary forms", "this list of conditions"],
    "cc-by-nc": ["cc by nc"],
    "cc-by-sa": ["cc by sa"],
    "cc0": ["cc0 1 0 universal"],
    "isc": ["permission to use copy modify and or distribute this software for any purpose"],
    "lgpl": ["gnu lesser general public license"],
    "mit": ["permission is hereby granted free of charge", "the software is provided as is"],
    "mit-notice": ["mit license"],
    "mpl-2.0": ["mozilla public license"],
    "public-domain": ["released into the public domain"],
    "unlicense": ["this is free and unencumbered software"],
}

#: Words of each phrase that the index holds.
RARE_WORDS = 2


def rarest_words(phrases: list[str], count: int = RARE_WORDS) -> list[list[str]]:
    """Each phrase's ``count`` rarest distinct words, rarest first.

    Rarity is the inverse document frequency over the phrases; ties go to the
    longer, then the earlier word.
    """
    split = [p.split() for p in phrases]
    seen_in = Counter(w for words in split for w in set(words))
    idf = {w: math.log(len(phrases) / n) for w, n in seen_in.items()}
    return [sorted(set(words), key=lambda w: (-idf[w], -len(w), words.index(w)))[:count] for words in split]


def phrase_index(phrases: list[str]) -> dict[str, list[tuple[int, int]]]:
    """Postings ``word -> [(phrase number, position)]`` of each phrase's rarest
    words; a word that its phrase repeats is indexed at its first position."""
    postings: dict[str, list[tuple[int, int]]] = {}
    for number, words in enumerate(rarest_words(phrases)):
        for word in words:
            postings.setdefault(word, []).append((number, phrases[number].split().index(word)))
    return postings


def _postings_map(postings: dict[str, list[tuple[int, int]]]) -> Column:
    entries = []
    for word, places in postings.items():
        entries += [F.lit(word), F.array(*[F.struct(F.lit(n).alias("phrase"), F.lit(at).alias("at")) for n, at in places])]
    return F.create_map(*entries)


def lower_ascii(word: Column) -> Column:
    return F.translate(word, string.ascii_uppercase, string.ascii_lowercase)


def words_of(text: Column) -> Column:
    """The words of ``text`` in order, in their original case."""
    split = F.split(text, SEPARATOR + "+")
    before, after = (F.get(split, F.lit(0)) == "").cast("int"), (F.element_at(split, -1) == "").cast("int")
    return F.slice(split, before + 1, F.greatest(F.size(split) - before - after, F.lit(0)))


def with_phrase_places(docs: DataFrame, phrases: list[str]) -> DataFrame:
    """Add ``places`` to ``docs``, which holds ``text`` and its ``words``: an
    array of ``(phrase, start)`` for every place where one of ``phrases`` stands."""
    postings = phrase_index(phrases)
    index = _postings_map(postings)
    needed = F.array(*[F.lit(min(RARE_WORDS, len(set(p.split())))) for p in phrases])
    spelled = F.array(*[F.array(*[F.lit(w) for w in p.split()]) for p in phrases])
    # Unlike $, \z doesn't match before a line separator that ends the word.
    indexed = "^(?i)(?:" + "|".join(sorted(postings)) + r")\z"
    at = F.transform("words", lambda w, i: F.when(w.rlike(indexed), i))
    # Most texts hold no phrase's rarest word and are done after one look.
    rarest = "|".join(sorted({words[0] for words in rarest_words(phrases)}))
    at = F.when(F.col("text").rlike(f"(?i)(?:^|{SEPARATOR})(?:{rarest})(?:$|{SEPARATOR})"), at).otherwise(F.array().cast("array<int>"))
    hits = docs.withColumn("hits", F.array_compact(at))
    # Each posting of a hit proposes a start; sorted, equal proposals are
    # neighbours, and a start stands if every indexed word of its phrase made it.
    proposals = F.flatten(
        F.transform(
            "hits",
            lambda i: F.transform(index[lower_ascii(F.get("words", i))], lambda p: F.struct(p["phrase"].alias("phrase"), (i - p["at"]).alias("start"))),
        )
    )
    proposed = hits.withColumn("proposals", F.array_sort(proposals))
    # The words of a phrase propose a start once each, so each start stands once.
    agreed = F.filter("proposals", lambda p, i: (p["start"] >= 0) & (F.get("proposals", i + F.get(needed, p["phrase"]) - 1) == p))
    places = F.filter(
        agreed,
        lambda p: F.transform(F.slice("words", p["start"] + 1, F.size(F.get(spelled, p["phrase"]))), lower_ascii) == F.get(spelled, p["phrase"]),
    )
    return proposed.withColumn("places", places).drop("hits", "proposals")


def scan_licenses(docs: DataFrame) -> DataFrame:
    """The licences that each document's whole text names.

    Words are runs of ASCII letters and digits and of all non-ASCII
    characters, with A-Z lower-cased.  Returns one row per input row:
    ``doc_id``; ``n_words``; ``n_base``, the number of places of the base
    phrases; ``first_word`` and ``last_word``, their smallest and largest
    start in words from 0 (null without any); ``base_labels``; ``labels``,
    with the licences whose mandatory phrases all occur; ``score``, the
    largest share of a licence's mandatory phrases found.  Label lists are
    distinct, sorted and joined by commas.

    A null text counts as empty and has no words, empty labels and score 0.
    Repeated rows are scanned each; other columns are ignored; an empty table
    gives an empty result.
    """
    phrases = list(BASE_PHRASES)
    for wanted in LICENSES.values():
        phrases += [p for p in wanted if p not in phrases]
    number = {p: i for i, p in enumerate(phrases)}
    words = words_of(F.coalesce("text", F.lit("")))
    found = with_phrase_places(docs.select("doc_id", "text", words.alias("words")), phrases)

    base = F.filter("places", lambda p: p["phrase"] < len(BASE_PHRASES))
    starts = F.transform(base, lambda p: p["start"].cast("long"))
    has = lambda p: F.exists("places", lambda x: x["phrase"] == number[p])
    shares = {name: [has(p).cast("int") for p in wanted] for name, wanted in LICENSES.items()}
    shares |= {label: [has(p).cast("int")] for p, label in BASE_PHRASES.items()}
    share = {name: sum(parts[1:], parts[0]) / F.lit(float(len(parts))) for name, parts in shares.items()}

    def joined(names: list[str]) -> Column:
        return F.concat_ws(",", *[F.when(share[n] == 1, F.lit(n)) for n in sorted(names)])

    return found.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.size(base).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        joined(list(BASE_PHRASES.values())).alias("base_labels"),
        joined(list(share)).alias("labels"),
        F.greatest(*share.values()).alias("score"),
    )
