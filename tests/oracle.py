"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ("match_payloads", "regional_payloads", "loaded_matches", "landed_files", "league_files")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if hasattr(v, "asDict"):
        return _norm(v.asDict())
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def spark_rows(df) -> list[tuple]:
    return [tuple(_norm(x) for x in row) for row in df.collect()]


def duck_rows(con, sql: str) -> list[tuple]:
    return [tuple(_norm(x) for x in row) for row in con.execute(sql).fetchall()]


def assert_same(df, con, sql: str, ordered: bool = False) -> None:
    got, want = spark_rows(df), duck_rows(con, sql)
    if ordered:
        assert got == want
        return
    g, w = Counter(got), Counter(want)
    missing, extra = w - g, g - w
    assert not missing and not extra, (
        f"rows: spark {len(got)}, sql {len(want)}; missing {list(missing.items())[:5]}, "
        f"extra {list(extra.items())[:5]}")
