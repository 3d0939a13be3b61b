import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickpulse.llm import blocks
from clickpulse.llm.suffixes import common_prefixes, routed_regions, shared_strings, suffix_array
from tests.llm.rows import by_id, documents


@pytest.mark.parametrize("letters", ["ab", "abcd", "a", "ba\x00", "abcdefghijklmnop"])
def test_suffix_array_equals_a_plain_sort(letters):
    rng = random.Random(1)
    for n in (0, 1, 2, 3, 17, 300):
        text = "".join(rng.choices(letters, k=n)).encode()
        ranked = suffix_array(np.frombuffer(text, np.uint8), 1000).tolist()
        assert ranked == sorted(range(n), key=lambda i: text[i:])
        shared = common_prefixes(np.frombuffer(text, np.uint8), np.array(ranked, np.int64), 5).tolist()
        plain = [0] * min(n, 1) + [next((k for k in range(5) if (text[a + k : a + k + 1] or b"<") != (text[b + k : b + k + 1] or b">")), 5) for a, b in zip(ranked, ranked[1:])]
        assert shared == plain


def expected(texts, length):
    """Brute force over all strings."""
    data, seen, result = [(t or "").encode() for t in texts], set(), []
    for text in data:
        own = {text[i : i + length] for i in range(len(text) - length + 1)}
        gone = {j for i in range(len(text) - length + 1) if text[i : i + length] in seen for j in range(i, i + length)}
        seen |= own
        result.append((len(text), len(gone), bytes(b for i, b in enumerate(text) if i not in gone), sum(i - 1 not in gone for i in gone)))
    return result


def check(spark, texts, length, gram):
    found = by_id(shared_strings(documents(spark, texts), length, gram))
    for i, (n, removed, kept, runs) in enumerate(expected(texts, length)):
        row = found[i]
        assert (row.n_bytes, sum(s.stop - s.start for s in row.removed), bytes(row.kept), len(row.removed)) == (n, removed, kept, runs), i


def corpus(rng, n):
    passages = ["".join(rng.choices("abcé ", k=rng.randint(10, 200))) for _ in range(12)]
    texts = ["".join(rng.choice(passages) if rng.random() < 0.4 else "".join(rng.choices("abcdefghij ", k=rng.randint(0, 90))) for _ in range(rng.randint(0, 6))) for _ in range(n)]
    return texts + [None, "", texts[0], texts[0], "a" * 500, "a" * 700, "ab" * 400, "b" * 49, "b" * 50, "b" * 50]


def test_equals_brute_force_over_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 3000)
    check(spark, corpus(random.Random(7), 120), 50, 20)


def test_short_strings_in_one_block(spark):
    check(spark, corpus(random.Random(8), 60), 12, 5)


def test_a_block_sends_repeated_text_once(spark):
    passage = "".join(random.Random(3).choices("abcdefghij ", k=200))
    texts = [passage] * 300 + ["=" * 2000] * 3
    dealt, bits = blocks.in_blocks(documents(spark, texts))
    sent = [r for row in routed_regions(dealt, bits, 50, 20).collect() for r in row.regions]
    assert 0 < len(sent) == len(set(sent)) < 200
    check(spark, texts, 50, 20)


def test_odd_rows(spark):
    run = "".join(map(chr, range(40, 120)))
    docs = documents(spark, [(None, run), (7, run), (7, run), (-9, "short")]).withColumn("block", F.lit("own")).withColumn("regions", F.lit(1))
    rows = shared_strings(docs).collect()
    assert sorted((r.doc_id or 0, len(r.kept)) for r in rows) == [(-9, 5), (0, 0), (7, 80), (7, 80)]
    assert shared_strings(docs.limit(0)).count() == 0
