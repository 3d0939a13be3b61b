"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from pathlib import Path

import duckdb

TABLES = ("event_feed", "wire_messages", "ingest_requests", "snapshot_writes", "batch_offsets")

# Columns holding sketch estimates: allowed 2% of the exact count, or 1.
APPROX_COLUMNS = {"unique_users", "latest_unique_users"}


def duck(root: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        if Path(f"{root}/{t}.parquet").exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    rel = con.sql(sql)
    cols = rel.columns
    return cols, rel.fetchall()


def norm(v):
    """A hashable, engine-neutral form of one value."""
    if v is None:
        return None
    if hasattr(v, "asDict"):
        return tuple(sorted((k, norm(x)) for k, x in v.asDict().items()))
    if isinstance(v, dict):
        return tuple(sorted((str(k), norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, float):
        return float(f"{v:.12g}") if math.isfinite(v) else v
    if hasattr(v, "__int__") and not isinstance(v, (bool, int, dt.date)):
        return int(v)
    return v


def spark_rows(df):
    cols = df.columns
    return cols, [tuple(norm(x) for x in r) for r in df.collect()]


def assert_same(df, root: str, sql: str):
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duck(root, sql)
    d_rows = [tuple(norm(x) for x in r) for r in d_rows]
    assert list(s_cols) == list(d_cols), (s_cols, d_cols)
    approx = [i for i, c in enumerate(s_cols) if c in APPROX_COLUMNS]
    if not approx:
        missing = Counter(d_rows) - Counter(s_rows)
        extra = Counter(s_rows) - Counter(d_rows)
        assert not missing and not extra, f"missing={list(missing)[:5]} extra={list(extra)[:5]}"
        return
    key = [i for i in range(len(s_cols)) if i not in approx]

    def keyed(rows):
        return {tuple(r[i] for i in key): r for r in rows}

    s_map, d_map = keyed(s_rows), keyed(d_rows)
    assert len(s_map) == len(s_rows) and len(d_map) == len(d_rows)
    assert s_map.keys() == d_map.keys()
    for k, d in d_map.items():
        s = s_map[k]
        for i in approx:
            assert abs(s[i] - d[i]) <= max(1, 0.02 * d[i]), (k, s[i], d[i])
