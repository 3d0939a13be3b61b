"""Exact deduplication by content-defined chunk recipes.

Every text is cut into chunks at places its own content decides, so equal
texts always give equal chunk lists.  The distinct chunks form a dictionary
that verifies their 64-bit identifiers: where two different chunks share an
identifier, the chunk itself takes its place.  Two texts are then equal
exactly when their ordered identifier lists (recipes) are, and documents are
grouped, counted and joined by recipe: a long text crosses the network once,
as distinct chunks, never again as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpulse.llm.rows import row_key, without_rows

#: A chunk ends at the first punctuation mark after ``MIN_CHUNK`` characters,
#: and after ``MAX_CHUNK`` at the latest.
MIN_CHUNK = 512
MAX_CHUNK = 4096

#: ASCII white space, commonest first.
WHITESPACE = " \n\t\r\x0b\x0c"


def without_whitespace(text: Column) -> Column:
    """The text less every ASCII white-space character; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    for space in WHITESPACE:
        text = F.replace(text, F.lit(space), F.lit(""))
    return text


def chunks(text: Column) -> Column:
    """Content-defined chunks that concatenate to ``text``; none if it is empty."""
    pattern = rf"(?s).{{{MIN_CHUNK},{MAX_CHUNK - 1}}}?\p{{Punct}}|.{{1,{MAX_CHUNK}}}"
    return F.regexp_extract_all(text, F.lit(pattern), F.lit(0))


def identifier(chunk: Column) -> Column:
    return F.xxhash64(chunk)


def disputed_identifiers(pieces: Column, docs: DataFrame) -> DataFrame:
    """Identifiers that more than one distinct chunk of ``docs`` has.

    With 64-bit identifiers this table is empty or nearly so: even 10^12
    distinct chunks are expected to give some 30,000 rows.
    """
    dictionary = docs.select(F.explode(pieces).alias("chunk")).select(identifier(F.col("chunk")).alias("id"), "chunk").distinct()
    return dictionary.groupBy("id").agg(F.count(F.lit(1)).alias("variants")).filter("variants > 1").select("id")


def with_first(docs: DataFrame, *carried: Column) -> DataFrame:
    """``doc_id``, ``text_sha256`` and the ``carried`` columns of each row, the
    ``group_size`` of its equal texts, and ``first``: the ``doc_id`` and
    ``carried`` columns of the row that stays.  ``carried`` also breaks ties."""
    texts = docs.select("doc_id", F.length(F.coalesce("text", F.lit(""))).alias("length"), without_whitespace(F.col("text")).alias("norm"), *carried)
    own = ["doc_id", *texts.columns[3:]]
    disputed = disputed_identifiers(chunks(F.col("norm")), texts).agg(F.collect_list("id")).scalar()
    recipes = texts.select(*own, "length", F.sha2("norm", 256).alias("text_sha256"), chunks(F.col("norm")).alias("chunks"), disputed.alias("disputed")).select(
        *own,
        "length",
        "text_sha256",
        F.transform("chunks", identifier).alias("recipe"),
        F.filter("chunks", lambda c: F.array_contains("disputed", identifier(c))).alias("spelled_out"),
    )
    # Both sides of the join below read the recipes, which are small, so they
    # are kept; a lost part is made anew from the documents.
    recipes = recipes.persist()
    key = ["recipe", "spelled_out"]
    groups = recipes.groupBy(*key).agg(
        F.count(F.lit(1)).alias("group_size"),
        F.min(F.struct((-F.col("length")).alias("shorter"), *own)).alias("first"),
    )
    return recipes.join(groups, key)


def exact_copies(docs: DataFrame) -> DataFrame:
    """The group of equal texts that each document belongs to.

    Texts are equal when they are identical without ASCII white space; a null
    text counts as empty, and all empty texts form one group.  Of each group
    the row with the most characters in its original text stays, then the
    smallest ``doc_id``.

    Returns one row per input row: ``doc_id``, ``keep_id`` (the row that
    stays), ``group_size``, ``kept``, ``text_sha256`` (of the text without
    white space).  Other columns of ``docs`` are ignored.  Rows that repeat a
    ``doc_id`` are counted each, and all are ``kept`` if that id stays; a null
    ``doc_id`` sorts before all others.  An empty table gives an empty result.
    """
    return with_first(docs).select(
        "doc_id",
        F.col("first.doc_id").alias("keep_id"),
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("first.doc_id")).alias("kept"),
        "text_sha256",
    )


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with exactly one row of each group of equal texts, all columns
    unchanged, also where ids repeat or are null."""
    return without_rows(docs, with_first(docs, row_key().alias("row_key")).filter("row_key <> first.row_key"))
