import random
import sys
import unicodedata
from itertools import product

import numpy as np
from pyspark.sql import functions as F

from clickpulse.llm.language import best_path, fit_languages, identify_languages, words_of
from tests.llm.rows import by_id, documents

SYLLABLES = {"aa": ["ka", "to", "ri", "mo"], "bb": ["sch", "en", "ung", "ver"], "cc": ["при", "вет", "мир", "но"]}


def text(rng, lang, words):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(words))


def model_for(spark, rng):
    langs = [lang for lang in SYLLABLES for _ in range(40)]
    return fit_languages(documents(spark, [text(rng, lang, 60) for lang in langs], lang=langs))


def test_labels_texts_and_spans(spark):
    rng = random.Random(1)
    model = model_for(spark, rng)
    first, second = text(rng, "aa", 40), text(rng, "bb", 60)
    texts = [text(rng, "aa", 5), text(rng, "bb", 5), text(rng, "cc", 1), f"{first}. {second}!", None, "", "123 ... \n", "\U0001f600", text(rng, "bb", 60_000), "ΑΒΓ"]
    docs = documents(spark, texts).withColumn("spans", F.lit(1))
    found = by_id(identify_languages(docs, model))
    assert [found[i].lang_pred for i in range(9)] == ["aa", "bb", "cc", "bb", "und", "und", "und", "und", "bb"]
    spans = [(s.lang, s.start, s.stop) for s in found[3].spans]
    assert [s[0] for s in spans] == ["aa", "bb"]
    assert abs(spans[0][2] - len(first)) < 12 and spans[1][2] == len(first) + 2 + len(second)
    assert all(0 <= r.score <= 1 for r in found.values()) and found[9].lang_pred in SYLLABLES


def test_best_path_equals_trying_every_path():
    rng = np.random.default_rng(2)
    texts = np.repeat([0, 2, 3], [6, 1, 4])
    scores = rng.normal(size=(11, 3)).astype(np.float32) * 3
    path = best_path(scores, texts, 4, 2.0)

    def value(part, own):
        return sum(own[i, p] for i, p in enumerate(part)) - 2.0 * sum(a != b for a, b in zip(part, part[1:]))

    for t in (0, 2, 3):
        own = scores[texts == t]
        assert np.isclose(value(path[texts == t], own), max(value(p, own) for p in product(range(3), repeat=len(own))), atol=1e-4)


def test_words_are_runs_of_one_script():
    words = words_of(["ab1 Ж世", "", "é"])
    assert list(zip(words.text.tolist(), words.begin.tolist(), words.stop.tolist())) == [(0, 0, 2), (0, 4, 5), (0, 5, 6), (2, 0, 1)]


def test_every_letter_belongs_to_a_word():
    letters = [chr(c) for c in range(sys.maxunicode + 1) if unicodedata.category(chr(c))[0] == "L"]
    assert len(words_of(letters).text) == len(letters)
    assert not len(words_of(["\u0301 \ufe0f 12 \u0ce6 \u20ac"]).text)


def test_learns_languages_of_any_script(spark):
    texts = {"kn": "ಕನ್ನಡ ಭಾಷೆ", "ml": "മലയാളം ഭാഷ", "lo": "ພາສາລາວ", "my": "မြန်မာဘာသာ", "km": "ភាសាខ្មែរ", "bo": "བོད་སྐད", "am": "አማርኛ ቋንቋ", "si": "සිංහල භාෂාව", "or": "ଓଡ଼ିଆ ଭାଷା"}
    docs = documents(spark, list(texts.values()), lang=list(texts))
    found = by_id(identify_languages(docs, fit_languages(docs)))
    assert [(found[i].lang_pred, found[i].score) for i in range(len(texts))] == [(lang, 1.0) for lang in texts]


def test_nothing_learned_and_empty_tables(spark):
    docs = documents(spark, ["abc", "abc", None])
    model = fit_languages(docs)
    assert [r.lang_pred for r in identify_languages(docs, model).collect()] == ["und"] * 3
    assert identify_languages(docs.limit(0), fit_languages(docs.limit(0))).count() == 0
