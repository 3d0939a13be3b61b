import random
import re

from pyspark.sql import functions as F

from clickpulse.llm import blocks
from clickpulse.llm.passages import repeated_passages
from tests.llm.rows import by_id, documents


def expected(texts, window):
    """Brute force over all windows."""
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    seen, result = set(), []
    for own in words:
        gone = set()
        for i in range(len(own) - window + 1):
            key = tuple(own[i : i + window])
            if key in seen:
                gone.update(range(i, i + window))
            seen.add(key)
        result.append((len(own), len(gone), " ".join(w for i, w in enumerate(own) if i not in gone)))
    return result


def check(spark, texts, window):
    found = by_id(repeated_passages(documents(spark, texts), window))
    for i, (n, removed, text) in enumerate(expected(texts, window)):
        row = found[i]
        assert (row.n_words, sum(s.stop - s.start for s in row.removed), row.text) == (n, removed, text), i
        assert all(a.stop < b.start for a, b in zip(row.removed, row.removed[1:]))


def corpus(rng, n):
    pool = ["".join(rng.choices("abcé", k=rng.randint(1, 4))) for _ in range(30)]
    passages = [" ".join(rng.choices(pool, k=rng.randint(5, 40))) for _ in range(12)]
    texts = []
    for _ in range(n):
        parts = [rng.choice(passages) if rng.random() < 0.5 else " ".join(rng.choices(pool, k=rng.randint(0, 30))) for _ in range(rng.randint(0, 6))]
        texts.append(rng.choice([" ", "\n", "\t "]).join(parts))
    return texts + [None, "", " \x0b", texts[0], texts[0], "a b " * 3000, "a b " * 3000, "x\x1fy\xa0z " * 30]


def test_equals_brute_force_over_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 3000)
    check(spark, corpus(random.Random(3), 150), 5)


def test_windows_of_twenty_words_in_one_block(spark):
    check(spark, corpus(random.Random(4), 80), 20)


def test_odd_rows(spark):
    run = " ".join(map(str, range(25)))
    docs = documents(spark, [(None, run), (7, run), (7, run), (9, "short")]).withColumn("block", F.lit("own")).withColumn("removed", F.lit(1))
    rows = sorted(repeated_passages(docs).collect(), key=lambda r: (r.doc_id is None, r.doc_id or 0, -len(r.text)))
    assert [(r.doc_id, r.text) for r in rows] == [(7, run), (7, ""), (9, "short"), (None, "")]
    assert repeated_passages(docs.limit(0)).count() == 0


def test_rolling_hash_tells_spans_by_their_values():
    import numpy as np

    values = np.arange(100, dtype=np.uint64) % np.uint64(10)
    for width in (1, 2, 7, 20, 50):
        marks = blocks.rolling(values, width)
        assert len(marks) == 101 - width and (marks[10:] == marks[:-10]).all() and len(set(marks.tolist())) == min(10, len(marks))
