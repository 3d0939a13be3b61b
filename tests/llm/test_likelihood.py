import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from clickpulse.llm import blocks
from clickpulse.llm.likelihood import LONGEST, SHORTEST, score_texts
from tests.llm.rows import documents


def trie(texts):
    counts = defaultdict(Counter)
    for text in texts:
        data = b"\xff" * LONGEST + text + b"\xfe"
        for i in range(LONGEST, len(data)):
            for order in range(SHORTEST, LONGEST + 1):
                counts[data[i - order : i]][data[i]] += 1
    return counts


def probability(counts, context, byte):
    """Partial matching by its definition: escapes with exclusion, context by context."""
    result, excluded = 1.0, set()
    for order in range(LONGEST, SHORTEST - 1, -1):
        node = counts.get(context[-order:], {})
        left = {b: n for b, n in node.items() if b not in excluded}
        if byte in left:
            return result * left[byte] / (sum(left.values()) + len(left))
        if left:
            result *= len(left) / (sum(left.values()) + len(left))
        excluded |= set(node)
    return result / (256 - len(excluded))


def expected(rows):
    """``n_tokens, n_known, train_tokens, base_score, score`` of ``(text, learned)`` rows."""
    words = [((t or "").encode().lower().split(), learned) for t, learned in rows]
    counts = Counter(w for own, learned in words if learned for w in (*own, None))
    model, total = trie(b" ".join(own) for own, learned in words if learned), sum(counts.values())
    for own, _ in words:
        data = b"\xff" * LONGEST + b" ".join(own) + b"\xfe"
        score = sum(math.log10(probability(model, data[:i], data[i])) for i in range(LONGEST, len(data)))
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in (*own, None))
        yield len(own) + 1, sum(w in counts for w in (*own, None)), total, base, score


def check(spark, rows):
    docs = documents(spark, [t for t, _ in rows], source=["train" if learned else "other" for _, learned in rows])
    found = {r.doc_id: r for r in score_texts(docs.withColumn("score", F.lit("x")), F.col("source") == "train").collect()}
    assert len(found) == len(rows)
    for i, want in enumerate(expected(rows)):
        assert tuple(found[i][1:]) == pytest.approx(want, rel=1e-5), i


def corpus(seed, n):
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcé", k=rng.randint(1, 5))) for _ in range(60)]
    return [(rng.choice([" ", "\n"]).join(rng.choices(words, k=rng.randint(0, 60))), rng.random() < 0.7) for _ in range(n)]


def test_equals_the_definition_over_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 2000)
    odd = [(None, True), ("", False), (" \x0b ", True), ("AB ab Ab", True), ("a" * 50_000, False), ("new words only", False), ("ab", None)]
    check(spark, corpus(1, 80) + odd + corpus(2, 3) * 3)


def test_without_training_texts_any_byte_is_as_likely(spark):
    check(spark, [("ab", False), (None, None)])


def test_an_empty_table_has_no_scores(spark):
    assert score_texts(documents(spark, []), F.lit(True)).count() == 0
