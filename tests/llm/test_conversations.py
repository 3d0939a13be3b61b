"""The conversations are made up for the tests."""

import hashlib
import random
import re
from heapq import heappop, heappush

from pyspark.sql import functions as F

from clickpulse.llm.conversations import audit_conversations, cheapest_edits, repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string"


def cheapest(symbols):
    """Tries all edits by rising cost, then by letters."""
    heap = [(0, "", 0, "")]
    while True:
        cost, letters, at, roles = heappop(heap)
        if at == len(symbols) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, letters
        edits = [(2, "I", at, r) for r in "ua"] if letters.count("I") < 4 else []
        if at < len(symbols):
            edits.append((3, "D", at + 1, ""))
            if (symbol := symbols[at]) != "x":
                extra = int(symbol.isupper())
                edits += [(2 + extra, "R", at + 1, r) for r in "ua"]
                edits += [(extra, "K", at + 1, symbol.lower())] if symbol.lower() != "o" else []
        for price, letter, after, role in edits:
            if re.fullmatch("s?(ua)*u?", roles + role):
                heappush(heap, (cost + price, letters + letter, after, roles + role))


def test_edits_equal_brute_force():
    rng = random.Random(5)
    for _ in range(400):
        symbols = "".join(rng.choices("suaxoUAS", k=rng.randint(0, 6)))
        assert cheapest_edits(symbols) == cheapest(symbols), symbols


def test_long_runs():
    cost, letters = cheapest_edits("u" * 100_001)
    assert cost == 2 * 50_001 and letters.count("I") + letters.count("R") == 50_001
    assert cheapest_edits("x" * 100_000) == (300_000, "D" * 100_000)
    assert cheapest_edits("ua" * 50_000) == (0, "K" * 100_000)


def audits(spark, rows):
    return {r.conv_id: r for r in audit_conversations(spark.createDataFrame(rows, SCHEMA).withColumn("part", F.lit("own"))).collect()}


def sha(*lines):
    return hashlib.sha256("\n".join(lines).encode()).hexdigest()


def test_faults_and_repairs(spark):
    rows = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello. \n"),
        (2, 0, "user", "Hi!"), (2, 3, "user", "Hi!"), (2, 5, "assistant", "and then"), (2, 6, "user", " \t"),
        (3, 4, "user", "Why?"),
        (4, 1, "tool", "42."), (4, 2, "assistant", "It is 42."),
        (5, 0, "user", None), (5, None, None, "x."), (5, None, None, "x."),
        (None, 7, "user", "Hi."), (None, 8, "assistant", "Hi."),
    ]
    found = audits(spark, rows)
    value = lambda conv: tuple(found[conv][1:])
    assert value(1) == (0, 0, 0, 0, 0, 0, "KKK", sha("system:Be brief.", "user:Hi!", "assistant:Hello. \n"))
    assert value(2) == (3, 1, 1, 1, 1, 7, "KDKD", sha("user:Hi!", "assistant:and then"))
    assert value(3) == (0, 0, 0, 0, 0, 2, "KI", sha("user:Why?", "assistant:"))
    assert value(4) == (0, 0, 0, 0, 1, 2, "RK", sha("user:42.", "assistant:It is 42."))
    assert value(5) == (0, 1, 1, 0, 2, 9, "DDD", sha(""))
    assert value(None) == (0, 0, 0, 0, 0, 0, "KK", sha("user:Hi.", "assistant:Hi."))
    repaired = repair_conversations(spark.createDataFrame(rows, SCHEMA)).filter("conv_id in (3, 4, 5)").orderBy("conv_id", "turn").collect()
    assert [tuple(r) for r in repaired] == [
        (3, 0, "user", "Why?", "K"), (3, 1, "assistant", "", "I"), (4, 0, "user", "42.", "R"), (4, 1, "assistant", "It is 42.", "K"),
    ]


def test_long_conversations_and_texts(spark):
    rows = [(1, i, ("user", "assistant")[i % 2], f"{i}.") for i in range(30_000)] + [(2, 0, "user", "a" * 3_000_000), (2, 1, "assistant", ".")]
    found = audits(spark, rows)
    assert found[1].audit == "K" * 30_000 and found[1].repaired_sha256 == sha(*(f"{r}:{t}" for _, _, r, t in rows[:30_000]))
    assert (found[2].truncated, found[2].cost, found[2].audit) == (1, 1, "KK")


def test_an_empty_table_has_no_conversations(spark):
    assert audits(spark, []) == {}
