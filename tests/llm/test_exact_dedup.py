import hashlib
import random
import re

from pyspark.sql import functions as F

from clickpulse.llm import exact_dedup
from tests.llm.rows import by_id, documents


def expected(rows):
    """Brute force: group by the text without white space."""
    groups = {}
    for doc_id, text in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), doc_id))
    return {
        doc_id: (min(g)[1], len(g), doc_id == min(g)[1], hashlib.sha256(norm.encode()).hexdigest())
        for norm, g in groups.items()
        for _, doc_id in g
    }


def check(spark, texts):
    rows = list(enumerate(texts))
    found = by_id(exact_dedup.exact_copies(documents(spark, texts)))
    assert {k: tuple(r)[1:] for k, r in found.items()} == expected(rows)


def test_groups_equal_texts(spark):
    rng = random.Random(5)
    long = " ".join("".join(rng.choices("abcdeé,.", k=6)) for _ in range(4000))
    check(
        spark,
        ["a b", "ab", "a  b\n", None, "", " \t\x0b", "a b", "A b", long, long + " ", long[:-1] + "z", "x" * 30_000, "x" * 30_000, "x" * 30_001, "\x1f", "\U0001f600 a", "\U0001f600a"],
    )


def test_chunks_join_to_the_text(spark):
    rng = random.Random(6)
    texts = ["".join(rng.choices("ab.é\U0001f600,", weights=[500, 500, 1, 9, 1, 1], k=n)) for n in (0, 1, 511, 512, 513, 20_000)]
    row = documents(spark, texts).select("text", exact_dedup.chunks(F.col("text")).alias("c")).collect()
    assert all("".join(r.c) == r.text for r in row)
    assert max(len(c) for r in row for c in r.c) <= exact_dedup.MAX_CHUNK


def test_chunks_that_share_an_identifier_are_spelled_out(spark, monkeypatch):
    """With every identifier equal, texts of as many chunks still stay apart."""
    monkeypatch.setattr(exact_dedup, "identifier", lambda chunk: F.length(chunk).cast("long"))
    check(spark, ["one", "two", "two ", "six", "three"])


def test_drop_keeps_columns_and_one_row_of_each_group(spark):
    docs = documents(spark, ["a b", "ab", "c", None, ""]).withColumn("kept", F.lit("own")).withColumn("recipe", F.lit(1))
    left = exact_dedup.drop_exact_copies(docs)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == [0, 2, 3]


def test_drop_decides_by_row_where_ids_repeat_or_are_null(spark):
    rows = [(1, "a b"), (1, "c"), (2, "a  b"), (None, "d"), (None, "e"), (3, "e "), (4, "f"), (4, "f"), (None, "g"), (None, "g"), (5, "h i"), (5, "hi "), (6, None), (6, "")]
    left = exact_dedup.drop_exact_copies(documents(spark, rows)).collect()
    assert sorted("".join((r.text or "").split()) for r in left) == ["", "ab", "c", "d", "e", "f", "g", "hi"]
    assert {(2, "a  b"), (1, "c"), (None, "d"), (3, "e ")} <= {(r.doc_id, r.text) for r in left}


def test_repeated_rows_null_ids_and_an_empty_table(spark):
    docs = documents(spark, [(1, "a"), (1, "a"), (None, "b"), (2, "a")])
    found = sorted(exact_dedup.exact_copies(docs).collect(), key=str)
    assert sorted((r.doc_id or 0, r.keep_id or 0, r.group_size, r.kept) for r in found) == [(0, 0, 1, True), (1, 1, 3, True), (1, 1, 3, True), (2, 1, 3, False)]
    assert exact_dedup.exact_copies(docs.limit(0)).count() == 0
