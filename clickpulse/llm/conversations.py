"""Repair of the structure of conversations.

A repaired conversation is empty, or an optional system message followed by
pairs of a user's and an assistant's message.  Of all edits that lead there the
cheapest are found by a shortest path over the roles: the cost of what follows
is held for each of the four places a conversation can be in, and a message
changes it by a min-plus matrix.  Equal messages in a row are one run, which is
advanced by cached binary powers of its matrix; the choices within it are then
unrolled by halves.

A conversation's messages come to one task in order, first their faults, one
letter each, and then their texts, which are read as a stream.  So a task holds
no more of a conversation than the audit that it returns.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import cache, lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SPACE = " \t\n\x0b\x0c\r"

#: Costs of the edits, and of leaving a truncated message in.
REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1

#: Where a conversation can be: before its first message, or after one of a system, user or assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = (USER, USER, ASSISTANT, USER)
ROLES = {USER: "user", ASSISTANT: "assistant"}
NEVER = 10**15

#: What is left to pay at the end of the messages: the missing half or whole pair.
ENDED = (0, 2 * INSERT, INSERT, 0)

Costs = tuple[int, ...]
Matrix = tuple[Costs, ...]

REPORT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"


def kept(place: int, symbol: str) -> int | None:
    """The place after a message that keeps its role, if it may stand there."""
    role = symbol.lower()
    if role == "s":
        return SYSTEM if place == START else None
    return FOLLOWS[place] if role == ("a" if place == USER else "u") else None


def choices(place: int, symbol: str) -> list[tuple[str, int, int]]:
    """Edits of one message at ``place``: letter, cost and the place after it."""
    edits = [("D", DELETE, place)]
    if symbol != "x":
        extra = TRUNCATED if symbol.isupper() else 0
        if (after := kept(place, symbol)) is not None:
            edits.append(("K", extra, after))
        edits.append(("R", REROLE + extra, FOLLOWS[place]))
    return edits


def times(a: Matrix, b: Matrix) -> Matrix:
    return tuple(tuple(min(x + y for x, y in zip(row, column, strict=True)) for column in zip(*b, strict=True)) for row in a)


def through(matrix: Matrix, after: Costs) -> Costs:
    """The costs before a step, given those after it."""
    return tuple(min(x + y for x, y in zip(row, after, strict=True)) for row in matrix)


@cache
def power(symbol: str, doublings: int) -> Matrix:
    """The min-plus matrix of ``2 ** doublings`` messages of one kind, with
    messages inserted before them where that is cheaper."""
    if doublings:
        half = power(symbol, doublings - 1)
        return times(half, half)
    one = [[NEVER] * 4 for _ in range(4)]
    for place in range(4):
        for _, cost, after in choices(place, symbol):
            one[place][after] = min(one[place][after], cost)
    insert = tuple(tuple(0 if i == j else INSERT if FOLLOWS[i] == j else NEVER for j in range(4)) for i in range(4))
    return times(times(insert, insert), tuple(map(tuple, one)))


def advance(symbol: str, length: int, after: Costs) -> Costs:
    for bit in range(length.bit_length()):
        if length >> bit & 1:
            after = through(power(symbol, bit), after)
    return after


@lru_cache(100_000)
def unroll(symbol: str, length: int, place: int, after: Costs) -> tuple[str, int]:
    """The cheapest edits of a run from ``place`` on, of equal ones the first
    by letter, and the place after it.  ``after`` holds the costs of what
    follows the run, less the smallest of them."""
    if length > 1:
        half = length // 2
        left, middle = unroll(symbol, half, place, relative(advance(symbol, length - half, after)))
        right, end = unroll(symbol, length - half, middle, after)
        return left + right, end
    before, letters = through(power(symbol, 0), after), ""
    while True:
        options = [*choices(place, symbol)]
        found = [(letter, end) for letter, cost, end in options if cost + after[end] == before[place]]
        if INSERT + before[FOLLOWS[place]] == before[place]:
            found.append(("I", FOLLOWS[place]))
        letter, place = min(found)
        letters += letter
        if letter != "I":
            return letters, place


def relative(costs: Costs) -> Costs:
    least = min(costs)
    return tuple(c - least for c in costs)


def cheapest_edits(symbols: str) -> tuple[int, str]:
    """Cost and letters of the cheapest edits of a conversation.

    ``symbols`` has a letter for each message: the initial of its role (``s``,
    ``u``, ``a``, or ``o`` for others), in upper case if it is truncated, or
    ``x`` if it has to go.  Edits are Keep, Rerole, Delete and Insert; of
    equally cheap ones those whose letters come first in ASCII order win.
    """
    runs = [(symbol, len(list(same))) for symbol, same in groupby(symbols)]
    after = [ENDED]
    for symbol, length in reversed(runs):
        after.append(advance(symbol, length, after[-1]))
    place, letters = START, []
    for (symbol, length), costs in zip(runs, after[-2::-1], strict=True):
        edits, place = unroll(symbol, length, place, relative(costs))
        letters.append(edits)
    letters.append("I" * (ENDED[place] // INSERT))
    return after[-1][START], "".join(letters)


short_edits = lru_cache(100_000)(cheapest_edits)


class Conversation:
    """What is known of a conversation while its messages pass by in order."""

    def __init__(self, conv_id):
        self.conv_id = conv_id
        self.symbols = bytearray()
        self.faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
        self.turns, self.first, self.last = 0, None, None
        self.illegal, self.initial = 0, None
        self.cost, self.audit = 0, None
        self.place, self.next = START, 0

    def see(self, turn: int | None, initial: str, fault: str | None) -> None:
        """Take in the faults of the next message."""
        if turn is not None and turn != self.last:
            self.first, self.last, self.turns = turn if self.first is None else self.first, turn, self.turns + 1
        if self.initial is not None and self.initial + initial not in ("su", "ua", "au"):
            self.illegal += 1
        self.initial = initial
        symbol = initial if initial in ("s", "u", "a") else "o"
        if fault:
            self.faults[fault] += 1
            symbol = symbol.upper() if fault == "truncated" else "x"
        self.symbols += symbol.encode()

    def decide(self) -> None:
        find = short_edits if len(self.symbols) <= 64 else cheapest_edits
        self.cost, self.audit = find(self.symbols.decode())

    def put(self, edit: str, role: str | None, text: str) -> tuple[str, str, str]:
        self.place = kept(self.place, role[:1]) if edit == "K" else FOLLOWS[self.place]
        return edit, role if edit == "K" else ROLES[self.place], text

    def inserted(self) -> Iterator[tuple[str, str, str]]:
        while self.audit[self.next : self.next + 1] == "I":
            self.next += 1
            yield self.put("I", None, "")

    def edited(self, role: str, text: str) -> Iterator[tuple[str, str, str]]:
        """What the repaired conversation holds up to the next message, that included."""
        yield from self.inserted()
        self.next += 1
        if (edit := self.audit[self.next - 1]) != "D":
            yield self.put(edit, role, text)

    def report(self, digest: str) -> tuple:
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        return self.conv_id, gaps, *self.faults.values(), self.illegal, self.cost, self.audit, digest


def in_order(messages: DataFrame) -> DataFrame:
    """Each conversation's messages in one partition, in order: first all their
    faults (``part`` 0), then all their texts (``part`` 1)."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = messages.select("conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"))
    end = F.rtrim("text", F.lit(SPACE))
    # Equal messages of a turn are neighbours, so the first of them is no copy.
    number = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text"))
    copy = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("number"))
    fault = (
        F.when(end == "", "blank")
        .when(F.col("copy") > 1, "duplicate")
        .when(~F.substring(end, -1, 1).isin(".", "!", "?"), "truncated")
    )
    rows = rows.withColumn("number", number).withColumn("copy", copy).withColumn("fault", fault)
    parts = F.array(
        F.struct(F.lit(0).alias("part"), F.substring("role", 1, 1).alias("role"), F.lit(None).cast("string").alias("text")),
        F.struct(F.lit(1).alias("part"), F.col("role"), F.col("text")),
    )
    rows = rows.select("conv_id", "turn", "fault", "number", F.inline(parts))
    return rows.sortWithinPartitions("conv_id", "part", "number").drop("number")


def conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Conversation, tuple[str, str, str] | None]]:
    """Each conversation with its repaired messages as ``(edit, role, text)``
    one by one, and with None after the last."""
    now = None
    for batch in batches:
        for conv_id, turn, fault, part, role, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if now is None or (part == 0 and now.audit is not None):
                if now is not None:
                    yield from ((now, message) for message in now.inserted())
                    yield now, None
                now = Conversation(conv_id)
            if part == 0:
                now.see(turn, role, fault)
                continue
            if now.audit is None:
                now.decide()
            yield from ((now, message) for message in now.edited(role, text))
    if now is not None:
        yield from ((now, message) for message in now.inserted())
        yield now, None


def _run(messages: DataFrame, columns: str, rows: Callable[[Iterator], Iterator[tuple]]) -> DataFrame:
    """``rows`` of the conversations in each partition, sent on a few thousand at a time."""
    id_type = messages.schema["conv_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, full, size = ["conv_id", *(c.split()[0] for c in columns.split(", "))], [], 0
        types = {"string": pa.string(), "long": pa.int64()}
        wanted = [None, *(types[c.split()[1]] for c in columns.split(", "))]

        def packed() -> pa.RecordBatch:
            return pa.record_batch([pa.array(c, own_id if t is None else t) for c, t in zip(zip(*full, strict=True), wanted, strict=True)], names)

        own_id = None

        def noted() -> Iterator[pa.RecordBatch]:
            nonlocal own_id
            for batch in batches:
                own_id = batch.schema.field("conv_id").type
                yield batch

        for row in rows(conversations(noted())):
            full.append(row)
            size += 100 + sum(len(v) for v in row if isinstance(v, str))
            if size > 4_000_000:
                yield packed()
                full, size = [], 0
        if full:
            yield packed()

    return in_order(messages).mapInArrow(run, f"conv_id {id_type}, {columns}")


def audit_conversations(messages: DataFrame) -> DataFrame:
    """The faults of each conversation and the cheapest edits that repair it.

    ``messages`` has ``conv_id``, ``turn``, ``role`` and ``text``; messages of
    a turn come by role and text, those without a turn first.  A message's
    first fault counts: ``blank``, ``duplicate`` (role and text of an earlier
    message) or ``truncated`` (no ``.``, ``!`` or ``?`` at its end).  Blank and
    duplicate messages have to go; see ``cheapest_edits`` for the others.

    Returns one row per conversation: ``conv_id``; ``gaps``, the turns missing
    between its first and last; the number of messages with each fault;
    ``illegal``, the number of neighbours whose roles may not follow each
    other; ``cost`` and ``audit``, the edits' letters; ``repaired_sha256`` of
    the repaired messages as lines of ``role:text``.

    Null texts are blank, and null or empty roles fit nowhere.  Rows without
    ``conv_id`` are one conversation.  Other columns are ignored; an empty
    table gives an empty result.
    """

    def reports(found: Iterator) -> Iterator[tuple]:
        digest, first = hashlib.sha256(), True
        for conversation, message in found:
            if message is None:
                yield conversation.report(digest.hexdigest())
                digest, first = hashlib.sha256(), True
            else:
                digest.update(f"{'' if first else chr(10)}{message[1]}:{message[2]}".encode())
                first = False

    return _run(messages, REPORT, reports)


def repair_conversations(messages: DataFrame) -> DataFrame:
    """The repaired conversations, a row per message: ``conv_id``, ``turn``
    from 0, ``role``, ``text`` and ``edit``, the letter of what was done to it.

    Faults, edits and odd rows are as in ``audit_conversations``; conversations
    that nothing is left of have no rows.
    """

    def lines(found: Iterator) -> Iterator[tuple]:
        turn = 0
        for conversation, message in found:
            if message is None:
                turn = 0
                continue
            edit, role, text = message
            yield conversation.conv_id, turn, role, text, edit
            turn += 1

    return _run(messages, "turn long, role string, text string, edit string", lines)
