import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from clickpulse.llm.components import connected_components
from clickpulse.llm.simhash import drop_near_duplicates, fingerprint, near_duplicates, near_prints
from tests.llm.rows import by_id, documents


def components(nodes, linked):
    """Brute force: the smallest node that each reaches."""
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if linked(a, b) and label[a] > label[b]:
                    label[a] = label[b]
                    changed = True
    return label


def test_fingerprint_counts_bits():
    text = "One two\tTHREE four one two three é É"
    words = text.encode().lower().split()
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + 3]), 42) for i in range(len(words) - 2)]
    assert fingerprint(text, 3) == sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert fingerprint("One Two", 3) == xxhash.xxh64_intdigest(b"one two", 42)
    assert fingerprint(None, 3) == fingerprint(" \n", 3) == 0
    assert fingerprint("a b c " * 100_000, 3) == fingerprint("a b c " * 10_000, 3)


@pytest.mark.parametrize(("distance", "long_list"), [(0, 4000), (1, 4000), (2, 4000), (2, 1), (2, 3), (3, 4000), (7, 40)])
def test_every_near_pair_is_connected(spark, distance, long_list):
    rng = random.Random(distance)
    prints = {0, 2**64 - 1}
    for _ in range(12):
        p = rng.getrandbits(64)
        for _ in range(10):
            prints.add(p)
            for _ in range(rng.randint(1, 4)):
                p ^= 1 << rng.randrange(64)
    signed = sorted(p - 2**64 if p >= 2**63 else p for p in prints)
    found = {r.node: r.component for r in connected_components(near_prints(spark.createDataFrame([(p,) for p in signed], "print long"), distance, long_list)).collect()}
    expected = components(signed, lambda a, b: (a ^ b).bit_count() <= distance if (a < 0) == (b < 0) else ((a ^ b) & (2**64 - 1)).bit_count() <= distance)
    assert {p: found.get(p, p) for p in signed} == expected


def test_long_chains_and_stars_are_one_component(spark):
    chain = [(i, i + 1) for i in range(100, 400)]
    star = [(1000, i) for i in range(1001, 1500)] + [(2, 1200), (7, 7)]
    rng = random.Random(1)
    links = [rng.choice([(a, b), (b, a)]) for a, b in chain + star]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 100 for i in range(100, 401)} | {i: 2 for i in range(1000, 1500)} | {2: 2}


def test_groups_equal_brute_force(spark):
    rng = random.Random(4)
    base = [" ".join(rng.choices("abcdefghijklmnop", k=400)) for _ in range(6)]
    texts = [None, "", "word", "Word", *base, *base]
    for text in base * 6:
        words = text.split()
        words[rng.randrange(400)] = "zz"
        texts.append(" ".join(words))
    prints = [fingerprint(t, 3) for t in texts]
    expected = components(range(len(texts)), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 2)
    docs = documents(spark, texts).withColumn("print", F.lit("own"))
    found = by_id(near_duplicates(docs))
    assert {i: r.component_id for i, r in found.items()} == expected
    assert {i: r.print for i, r in found.items()} == dict(enumerate(np.array(prints, np.uint64).view(np.int64).tolist()))
    left = drop_near_duplicates(docs)
    assert left.columns == docs.columns and sorted(r.doc_id for r in left.collect()) == sorted(set(expected.values()))


def test_odd_rows(spark):
    docs = documents(spark, [(None, "a b c"), (5, "a b c"), (5, "a b c"), (None, "x y z")])
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in near_duplicates(docs).collect()) == [(0, 0), (0, 5), (5, 5), (5, 5)]
    assert near_duplicates(docs.limit(0)).count() == 0


def test_drop_decides_by_row_where_ids_repeat_or_are_null(spark):
    rows = [(1, "a b c"), (2, "A b c"), (2, "x y z"), (None, "x y  z"), (None, "k l m"), (None, "K l m"), (None, "p q r"), (7, "s t u"), (7, "s t u")]
    left = drop_near_duplicates(documents(spark, rows)).collect()
    assert sorted(r.text.lower() for r in left) == ["a b c", "k l m", "p q r", "s t u", "x y z"]
    assert {(1, "a b c"), (2, "x y z"), (None, "p q r")} <= {(r.doc_id, r.text) for r in left}
