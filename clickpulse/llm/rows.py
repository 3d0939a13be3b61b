"""Dropping single rows of a documents table whose ids may repeat or be null."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def row_key() -> Column:
    """A digest that only rows with the same ``doc_id`` and the same text share.

    It is never null: a null id differs from all others, and a null text
    counts as empty.
    """
    return F.unhex(F.sha2(F.concat(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.lit(" "), F.coalesce("text", F.lit(""))), 256))


def without_rows(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` without the rows whose ``row_key`` is in ``dropped``, and with
    one row of those that repeat both id and text; all columns unchanged."""
    rows = docs.select(F.struct("*").alias("row"), row_key().alias("key"))
    gone = dropped.select(F.col("row_key").alias("gone"))
    left = rows.join(gone, rows["key"] == gone["gone"], "left_anti")
    # The join has already brought equal keys together.
    number = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    return left.select("row", number.alias("number")).filter("number = 1").select("row.*")
