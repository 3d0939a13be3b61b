"""Small document tables made up for the tests."""

from __future__ import annotations

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts, **columns):
    """A documents table with one row per text, numbered from 0.  A text may
    be a ``(doc_id, text)`` pair; ``columns`` gives lists for other columns."""
    rows = []
    for i, text in enumerate(texts):
        doc_id, text = text if isinstance(text, tuple) else (i, text)
        value = lambda name, default: columns[name][i] if name in columns else default
        rows.append((doc_id, text, value("lang", None), value("source", "web"), len(text or "")))
    return spark.createDataFrame(rows, SCHEMA)


def by_id(df, key="doc_id"):
    return {row[key]: row for row in df.collect()}
